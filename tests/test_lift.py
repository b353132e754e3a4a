"""Test lift estimates and significance tests against hand-computed and brute-force results."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflift import jobs
from shelflift.functions.kernels import resampled_sums
from shelflift.operators.bootstrap import bootstrap_sums
from shelflift.operators.raking import raked_means
from shelflift.session import create_literal_df
from tests.brute_force import design_matrix, fit_logistic_regression
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same,
    index_by_key,
    column,
    customers,
    make_purchase,
    collect_rows,
    run_sql,
    session_with,
    write_inputs,
)


@pytest.mark.parametrize("inputs", ["awkward", "small"])
def test_raking_matches_row_level_reweighting(request, spark, inputs):
    input_dir = request.getfixturevalue(inputs)
    sql = """
        SELECT coalesce(c.channel, 'organic') AS channel, loyalty_tier, region, category,
               month(transaction_date) AS month, total_amount::DOUBLE AS amount
        FROM (SELECT DISTINCT * FROM purchases) JOIN customers USING (customer_id)
        JOIN products USING (product_id) LEFT JOIN campaigns c USING (campaign_id)
        WHERE year(transaction_date) = 2024 AND total_amount IS NOT NULL"""
    rows = collect_rows(run_sql(input_dir, sql))
    organic_rows = [row for row in rows if row["channel"] == "organic"]

    actual = index_by_key(jobs.raked_aov_lift(spark, input_dir), "channel")
    assert actual.keys() == {row["channel"] for row in rows} - {"organic"}
    for channel, result in actual.items():
        channel_rows, weights = [row for row in rows if row["channel"] == channel], [
            1.0
        ] * len(organic_rows)
        for margin in ["loyalty_tier", "region", "category", "month"] * 20:
            levels, target_totals = [row[margin] for row in organic_rows], Counter(
                row[margin] for row in channel_rows
            )
            current_totals = Counter()
            for level, weight in zip(levels, weights, strict=True):
                current_totals[level] += weight
            weights = [
                weight and weight * target_totals[level] / current_totals[level]
                for level, weight in zip(levels, weights, strict=True)
            ]
        mean = np.mean([row["amount"] for row in channel_rows])
        raked_mean = np.average(
            [row["amount"] for row in organic_rows], weights=weights
        )
        expected = (len(channel_rows), mean, raked_mean, 100 * (mean / raked_mean - 1))
        assert tuple(result.values())[1:] == pytest.approx(expected, rel=1e-9)


def test_raking_reweights_baseline_to_group_margins_and_treats_null_as_a_level(spark):
    rows = [
        ("base", "a", 10),
        ("base", "a", 20),
        ("base", None, 100),
        ("base", "b", 999),
    ]
    rows += [
        ("ad", "a", 1),
        ("ad", None, 2),
        ("ad", None, 3),
        ("ad", None, 6),
        ("apart", "z", 5),
    ]
    df = create_literal_df(spark, rows, "group string, tier string, amount int")
    assert index_by_key(raked_means(df, "base", ["tier"], sweeps=2), "group") == {
        "ad": {"group": "ad", "n": 4, "mean": 3, "raked_mean": (15 + 3 * 100) / 4},
        "apart": {"group": "apart", "n": 1, "mean": 5, "raked_mean": None},
    }


def test_propensity_weights_match_reference_logistic_regression_odds(spark, small):
    sql = """
        SELECT age, email_opt_in, isodow(transaction_date) - 1 AS weekday, weekday >= 5 AS weekend,
               month(transaction_date) AS month, quarter(transaction_date) AS quarter,
               dense_rank() OVER (ORDER BY coalesce(loyalty_tier, 'None')) - 1 AS tier,
               ad_exposed, total_amount::DOUBLE AS amount
        FROM (SELECT DISTINCT * FROM purchases) JOIN customers USING (customer_id)
        WHERE year(transaction_date) = 2024 AND total_amount IS NOT NULL AND age IS NOT NULL
          AND email_opt_in IS NOT NULL"""
    table = run_sql(small, sql)
    design = design_matrix(collect_rows(table), table.column_names[:7])
    exposed = table["ad_exposed"].to_numpy()
    amounts = table["amount"].to_numpy()
    odds = np.exp(design @ fit_logistic_regression(design, exposed))
    weighted_mean = np.average(amounts[~exposed], weights=odds[~exposed])

    (row,) = collect_rows(jobs.propensity_weighted_lift(spark, small))
    means = amounts[exposed].mean(), amounts[~exposed].mean()
    expected = (exposed.sum(), (~exposed).sum(), *means, weighted_mean)
    assert tuple(row.values())[:5] == pytest.approx(expected, rel=1e-5)
    assert row["lift_pct"] == pytest.approx(
        100 * (means[0] / row["weighted_organic_aov"] - 1)
    )


def test_bootstrap_interval_matches_exact_bootstrap_distribution(spark, tmp_path):
    spend = {
        "a": (9, 5),
        "b": (20, 31),
        "c": (7, 2),
        "d": (55, 40),
        "e": (13, 17),
        "f": (30, 11),
    }
    rows = [
        make_purchase(
            2 * i + arm, customer_id, amount=amounts[arm], ad_exposed=arm == 0
        )
        for i, (customer_id, amounts) in enumerate(spend.items())
        for arm in (0, 1)
    ]
    input_dir = write_inputs(tmp_path, purchases=rows, customers=customers(*spend))
    (row,) = collect_rows(jobs.bootstrap_lift_interval(spark, input_dir))

    sums = np.array(list(product(spend.values(), repeat=len(spend)))).sum(axis=1)
    lifts = 100 * (sums[:, 0] / sums[:, 1] - 1)
    assert (row["customer_count"], row["lift_pct"]) == (
        6,
        pytest.approx(100 * (134 / 106 - 1)),
    )
    assert 0.01 < np.mean(lifts < row["ci_low"]) < 0.045
    assert 0.955 < np.mean(lifts < row["ci_high"]) < 0.99


def test_combined_block_draws_follow_multinomial_distribution():
    num_units = 23
    block_size = 4
    num_resamples = 4_000
    identity = np.eye(num_units, dtype=np.int64)
    draws = sum(
        resampled_sums(
            identity[start : start + block_size],
            start,
            num_units,
            block_size,
            num_resamples,
            1,
        )
        for start in range(0, num_units, block_size)
    )
    assert (draws.sum(axis=1) == num_units).all()
    assert np.abs(draws.mean(axis=0) - 1).max() < 0.07
    assert np.abs(np.cov(draws.T) - (np.eye(num_units) - 1 / num_units)).max() < 0.12


def test_resamples_do_not_depend_on_partitioning(spark):
    def run_bootstrap(session, num_partitions):
        units_df = (
            session.range(300).repartition(num_partitions).withColumn("one", F.lit(1))
        )
        values_df = units_df.withColumn("value", F.col("id") * 7)
        return bootstrap_sums(
            values_df, "id", ["one", "value"], 20, seed=3, block_size=64
        ).toArrow()

    sums = run_bootstrap(spark, 1)
    assert set(sums["one"].to_pylist()) == {300}
    assert_same(run_bootstrap(session_with(spark, LARGE_INPUT_CONF), 5), sums)


def test_adjusted_lifts_are_undefined_for_empty_input(spark, empty):
    (interval,) = collect_rows(jobs.bootstrap_lift_interval(spark, empty))
    assert tuple(interval.values()) == (0, None, None, None)
    assert jobs.raked_aov_lift(spark, empty).isEmpty()
