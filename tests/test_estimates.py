"""Test that sketch-based jobs stay within their error bounds of the exact results."""

from collections import Counter

import pytest

from shelflift import jobs
from shelflift.schemas import CAMPAIGNS, PURCHASES
from shelflift.sources.sales import Sales
from tests.support import index_by_key, collect_rows, run_sql

PURCHASES_WITH_CHANNEL_SQL = """
    SELECT p.* EXCLUDE (channel), coalesce(c.channel, 'organic') AS channel
    FROM (SELECT DISTINCT * FROM purchases) p LEFT JOIN campaigns c USING (campaign_id)"""


@pytest.fixture(params=["awkward", "medium"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_reach_is_within_five_percent(spark, folder):
    sql = """
        SELECT grain, group_name, count(DISTINCT customer_id) AS buyers
        FROM (SELECT customer_id, campaign_id AS campaign, coalesce(c.channel, 'None') AS channel,
                     strftime(transaction_date, '%Y-%m') AS month, 'ALL' AS total
              FROM purchases JOIN campaigns c USING (campaign_id)
              WHERE ad_exposed AND customer_id IS NOT NULL AND transaction_date IS NOT NULL)
        UNPIVOT (group_name FOR grain IN (campaign, channel, month, total))
        GROUP BY ALL"""
    exact = index_by_key(run_sql(folder, sql), "grain", "group_name")
    estimates = index_by_key(
        jobs.approx_campaign_reach(spark, folder), "grain", "group_name"
    )
    assert estimates.keys() == exact.keys()
    for group, row in estimates.items():
        assert row["buyers"] >= 1
        assert row["buyers"] == pytest.approx(exact[group]["buyers"], rel=0.05, abs=2)


def test_approx_top_products_finds_all_heavy_hitters(spark, folder):
    rows = collect_rows(
        run_sql(folder, PURCHASES_WITH_CHANNEL_SQL + " WHERE product_id IS NOT NULL")
    )
    totals = Counter(row["channel"] for row in rows)
    counts = Counter((row["channel"], row["product_id"]) for row in rows)
    estimates = index_by_key(
        jobs.approx_top_products(spark, folder), "channel", "product_id"
    )
    assert {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    } <= estimates.keys()
    for key, row in estimates.items():
        total = totals[row["channel"]]
        assert row["channel_count"] == total
        assert counts[key] >= 0.005 * total
        assert abs(row["txn_count"] - counts[key]) <= 0.001 * total


def test_heavy_hitter_is_found_when_cardinality_far_exceeds_sketch_size(spark, empty):
    purchases_df = spark.range(200_000).selectExpr(
        "string(id) AS transaction_id",
        "if(id % 100 = 0, 'hit', string(id)) AS product_id",
    )
    empty_sales = Sales.from_folder(spark, empty)
    sales = Sales.from_frames(
        purchases=purchases_df.to(PURCHASES.schema),
        campaigns=empty_sales.table(CAMPAIGNS),
        repeats=False,
    )
    (row,) = collect_rows(jobs.approx_top_products(spark, sales))
    assert (row["product_id"], row["txn_count"]) == (
        "hit",
        pytest.approx(2_000, abs=200),
    )
