"""Test file ingestion, quarantining of rejected rows and input validation."""

import gzip
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelflift import jobs
from shelflift.plans.quality.gate import InputValidationError, validate_inputs
from shelflift.schemas import CUSTOMERS, PRODUCTS, PURCHASES
from shelflift.sources.csv_lines import read_lines
from shelflift.sources.inputs import read_input
from shelflift.sources.sales import Sales
from shelflift.sources.store import Store
from tests.support import (
    add_file,
    make_arrow_table,
    index_by_key,
    campaign,
    column,
    customers,
    make_delivery,
    make_purchase,
    collect_rows,
    run_sql,
    session_with,
    write_inputs,
)

HEADER = ",".join(PURCHASES.columns)
VALID_LINE = "t1,c1,p1,2024-03-10 02:30:00,2,1.25,0.00,2.50,web,,False"


def test_every_purchase_line_is_loaded_or_quarantined(spark, awkward, tmp_path):
    loaded = index_by_key(
        jobs.purchase_csv_ingest(spark, awkward, str(tmp_path)), "line_id"
    )
    rejected = index_by_key(
        Store(spark, str(tmp_path)).read("purchases_quarantine"), "line_id"
    )
    sql = "FROM csv_lines WHERE feed = 'purchases' AND line_no > 1"
    lines = index_by_key(run_sql(awkward, sql), "line_id")
    assert sorted([*loaded, *rejected]) == sorted(lines)
    for line_id, row in rejected.items():
        assert row["reason"]
        assert all(
            row[name] == lines[line_id][name] for name in ("line_no", "line_text")
        )


def test_product_load_quarantines_bad_prices_long_names_and_duplicates(
    spark, awkward, tmp_path
):
    loaded_count = jobs.product_csv_load(spark, awkward, str(tmp_path)).count()
    quarantine_df = Store(spark, str(tmp_path)).read("dim_product_quarantine")
    reasons = column(quarantine_df, "line_id", "reason")
    lines = run_sql(awkward, "FROM csv_lines WHERE feed = 'products' AND line_no > 1")
    assert loaded_count + len(reasons) == lines.num_rows
    expected_reasons = {
        "bad base_price",
        "product_name is too long",
        "product_id came before",
    }
    assert expected_reasons <= set(reasons.values())


def test_csv_directory_is_ingested_like_csv_lines_table(spark, tmp_path):
    input_dir = tmp_path / "till exports"
    input_dir.mkdir()
    # The line with the unclosed quote is intentionally malformed.
    (input_dir / "day 1+2.csv").write_text(
        f'{HEADER}\r\n"t0,broken\r\n\r\n{VALID_LINE}\r\n'
    )
    (input_dir / "customers.csv").write_text(
        f"{','.join(CUSTOMERS.columns)}\nc1,,,,,,\n"
    )
    output_dir = str(tmp_path / "out")

    (valid_row,) = collect_rows(
        jobs.purchase_csv_ingest(spark, str(input_dir), output_dir)
    )
    assert valid_row["transaction_date"] == datetime(2024, 3, 10, 2, 30)
    rejected = index_by_key(
        Store(spark, output_dir).read("purchases_quarantine"), "file_name", "line_no"
    )
    assert {key: row["line_text"] for key, row in rejected.items()} == {
        ("day 1+2.csv", 2): '"t0,broken',
        ("day 1+2.csv", 3): "",
    }


def test_every_input_file_is_read_or_reported_regardless_of_name(spark, tmp_path):
    input_dir = tmp_path / "in"
    content = f"{HEADER}\n{VALID_LINE}\n"
    input_dir.mkdir()
    for name in ("a.csv", "campaigns_q1_purchases.csv", ".hidden.csv"):
        (input_dir / name).write_text(content)
    (input_dir / "B.CSV").write_text(content.replace(HEADER, HEADER.upper()))
    (input_dir / "c.csv.gz").write_bytes(gzip.compress(content.encode()))
    (input_dir / "notes.txt").write_text("call the till vendor\n")

    assert (
        jobs.purchase_csv_ingest(spark, str(input_dir), str(tmp_path / "out")).count()
        == 4
    )
    quarantine_df = Store(spark, str(tmp_path / "out")).read("purchases_quarantine")
    assert column(quarantine_df, "file_name", "reason") == {"notes.txt": "bad header"}
    feeds = column(jobs.csv_file_audit(spark, str(input_dir)), "file_name", "feed")
    assert sorted(feeds.values()) == ["purchases"] * 4 + ["unknown"]


def test_csv_without_multiline_fields_is_split_across_partitions(spark, tmp_path):
    lines = "".join(f'p{i},"5"" nail, steel",,,,\n' for i in range(500))
    (tmp_path / "products.csv").write_text(f"{','.join(PRODUCTS.columns)}\n{lines}")
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "2000"})
    products_df = read_input(session, str(tmp_path), PRODUCTS)
    assert len(index_by_key(products_df, "product_id")) == 500
    assert products_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in ("products_a.csv", "products_b.csv"):
        body = "".join(f"{name}:{line_no}\n" for line_no in range(2, 301))
        (tmp_path / name).write_text(f"{','.join(PRODUCTS.columns)}\n{body}")
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "1000"})
    lines = index_by_key(read_lines(session, str(tmp_path)), "line_id")
    assert sorted(lines) == list(range(1, 601))
    for line_id, line in lines.items():
        text = f"{line['file_name']}:{line['line_no']}"
        assert line["line_text"] == (
            text if line["line_no"] > 1 else ",".join(PRODUCTS.columns)
        )
        assert (line["feed"], line["line_no"]) == ("products", (line_id - 1) % 300 + 1)


def test_csv_columns_are_matched_by_header_and_exposure_defaults_to_false(
    spark, tmp_path
):
    names = PURCHASES.columns[-2::-1]
    values = VALID_LINE.split(",")[-2::-1]
    (tmp_path / "transactions.csv").write_text(
        f"{','.join(names)}\n{','.join(values)}\n"
    )
    (row,) = collect_rows(read_input(spark, str(tmp_path), PURCHASES))
    assert list(row) == PURCHASES.columns
    assert (row["total_amount"], row["ad_exposed"]) == (Decimal("2.50"), False)


def test_feed_without_exposure_column_defaults_to_organic(spark, tmp_path):
    feed = make_arrow_table(
        "purchase_feed", [make_delivery(1, make_purchase(1, campaign="A"))]
    )
    pq.write_table(feed.drop_columns("ad_exposed"), tmp_path / "purchase_feed.parquet")
    conformed_df = jobs.conform_purchase_feed(spark, str(tmp_path))
    assert column(conformed_df, "delivery_id", "ad_exposed") == {1: False}


def test_quarantined_rows_preserve_raw_values_and_list_all_reasons(spark, tmp_path):
    invalid_row = make_purchase(1, unit_price="99999999.9950", ad_exposed=None)
    input_dir = write_inputs(
        tmp_path / "in", purchase_feed=[make_delivery(1, invalid_row)]
    )
    assert jobs.conform_purchase_feed(spark, input_dir, str(tmp_path / "out")).isEmpty()
    (row,) = collect_rows(
        Store(spark, str(tmp_path / "out")).read("purchase_feed_quarantine")
    )
    assert row["unit_price"] == Decimal("99999999.9950")
    assert row["reason"] == "ad_exposed is missing; unit_price is too large"


def test_validation_reports_missing_and_undersized_inputs_together(spark, tmp_path):
    add_file(tmp_path, "customers", customers("c1", "c2"))
    add_file(tmp_path, "campaigns", [campaign("A")])
    add_file(tmp_path, "purchases", [make_purchase(1)] * 3)
    min_rows = {"customers": 3, "products": 2, "campaigns": 1, "purchases": 2}

    report = index_by_key(jobs.input_gate(spark, str(tmp_path), min_rows), "input_name")
    assert {
        name: (row["status"], row["rows_short"]) for name, row in report.items()
    } == {
        "customers": ("TOO FEW ROWS", 1),
        "products": ("MISSING", 2),
        "campaigns": ("OK", 0),
        "purchases": ("OK", 0),
    }
    assert not any(row["gate_passed"] for row in report.values())
    with pytest.raises(
        InputValidationError, match="customers: TOO FEW ROWS.*products: MISSING"
    ):
        validate_inputs(spark, Sales.from_folder(spark, str(tmp_path)), min_rows)


def test_unreadable_input_does_not_affect_status_of_other_inputs(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, products=[{"product_id": "p1"}], customers=customers("c1")
    )
    # Truncate the file to make it unreadable.
    file = tmp_path / "products.parquet" / "part-0.parquet"
    file.write_bytes(file.read_bytes()[:-20])
    report_df = jobs.input_gate(
        spark, input_dir, {"products": 1, "customers": 1, "campaigns": 1}
    )
    assert column(report_df, "input_name", "status") == {
        "customers": "OK",
        "products": "MISSING",
        "campaigns": "TOO FEW ROWS",
        "purchases": "OK",
    }


def test_validation_stops_counting_at_minimum_row_count(spark):
    huge_df = spark.range(10**15, numPartitions=4).selectExpr(
        "string(id) AS customer_id"
    )
    customers_df = huge_df.withColumns(
        {name: F.lit(None) for name in CUSTOMERS.columns[1:]}
    )
    report_df = jobs.input_gate(spark, Sales.from_frames(customers=customers_df))
    assert column(report_df, "input_name", "status")["customers"] == "OK"
