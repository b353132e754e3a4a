"""Test the daily pipeline and the CLI."""

from shelflift import cli, jobs
from shelflift.plans import daily
from tests.support import column, collect_rows

LOW_MINIMUMS = {"customers": 10, "products": 10, "campaigns": 5, "purchases": 100}


def test_failed_validation_writes_nothing_and_logs_all_undersized_inputs(
    spark, small, tmp_path, caplog
):
    rows = collect_rows(jobs.daily_measurement_run(spark, small, str(tmp_path)))
    assert [(row["status"], row["row_count"]) for row in rows] == [
        ("MISSING", None)
    ] * 10
    assert all(name in caplog.text for name in ("customers", "products", "purchases"))
    assert not list(tmp_path.iterdir())


def test_failed_warehouse_load_skips_downstream_analyses(spark, small, monkeypatch):
    def fail_load(change, **kwargs):
        raise OSError("no space")

    calls = []
    monkeypatch.setattr(daily, "load_warehouse", fail_load)
    monkeypatch.setattr(
        daily, "deliver_attribution", lambda change, sales: calls.append(sales)
    )
    report_df = jobs.daily_measurement_run(
        spark, small, minimums=LOW_MINIMUMS, retry_seconds=0
    )
    assert set(column(report_df, "output_name", "status").values()) == {"MISSING"}
    assert not calls


def test_exit_code_reflects_input_validation_result(spark, small, medium):
    assert (cli.main(["input_gate", small]), cli.main(["input_gate", medium])) == (1, 0)
