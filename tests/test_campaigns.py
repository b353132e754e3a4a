"""Test campaign jobs with non-default settings."""

from pyspark.sql import functions as F

from shelflift import jobs
from tests.support import assert_matches_sql, assert_same, run_sql, session_with


def test_tag_exposure_accepts_custom_eligibility_condition(spark, awkward):
    condition = (
        "md5(transaction_id || ':' || campaign_id) < '5' AND customer_id <> 'house'"
    )
    sql = f"""
        SELECT transaction_id, min(campaign_id) AS tagged_campaign_id,
               count(campaign_id) > 0 AS tagged_exposed, count(campaign_id) AS eligible_campaigns
        FROM (SELECT DISTINCT transaction_id, customer_id, transaction_date FROM purchases)
        LEFT JOIN campaigns
            ON transaction_date::DATE BETWEEN start_date AND end_date AND {condition}
        GROUP BY transaction_id"""
    assert_same(
        jobs.tag_exposure(spark, awkward, F.expr(condition)), run_sql(awkward, sql)
    )


def test_campaign_overlap_aggregates_across_arrow_batches(spark, small):
    session = session_with(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "65"}
    )
    assert_matches_sql(
        jobs.campaign_overlap(session, small), jobs.campaign_overlap, small
    )
