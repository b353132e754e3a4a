"""Join days and purchases to campaigns by flight date range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflift.functions.money import coalesce_zero
from shelflift.operators.joins import KeyProfile, lookup_join
from shelflift.sources.scratch import checkpoint


def capped_flights(campaigns: DataFrame, cutoff_date: Column) -> DataFrame:
    """Add ``booked_days``, plus ``flight_end`` and ``flight_days`` capped at ``cutoff_date``."""
    booked_days = F.datediff("end_date", "start_date")
    flight_end = F.when(booked_days.isNotNull(), F.least("end_date", cutoff_date))
    return campaigns.withColumns(
        {
            "booked_days": booked_days,
            "flight_end": flight_end,
            "flight_days": F.greatest(
                F.datediff(flight_end, "start_date") + 1, F.lit(0)
            ),
        }
    )


def join_days_to_flights(
    days: DataFrame,
    campaigns: DataFrame,
    first: str = "start_date",
    last: str = "end_date",
) -> DataFrame:
    """Join daily summaries to campaigns where ``day`` is between ``first`` and ``last`` inclusive.

    A plain range join would compare every day with every campaign. Exploding each flight into
    months turns it into an equi-join. A flight can span any number of months, so the exploded
    rows are shuffled rather than broadcast.
    """
    flights = campaigns.filter(F.col(first) <= F.col(last)).withColumn(
        "_month", F.explode(F.sequence(_month_number(first), _month_number(last)))
    )
    days_by_month = days.withColumn("_month", _month_number("day")).hint("shuffle_hash")
    joined_df = days_by_month.join(flights, "_month").drop("_month")
    return joined_df.filter(F.col("day").between(F.col(first), F.col(last)))


def join_active_campaigns(
    purchases: DataFrame, schedule: DataFrame, days: DataFrame
) -> DataFrame:
    """Return one row per purchase and campaign that ``schedule`` lists for the purchase's ``day``.

    ``days`` holds the day of every purchase and is used to detect hot keys.
    """
    return _lookup_by_day(purchases, schedule, ["day"], "inner", days)


def tag_first_active_campaign(
    purchases: DataFrame,
    schedule: DataFrame,
    days: DataFrame,
    match_cols: Sequence[str] = (),
) -> DataFrame:
    """Tag each purchase with the lowest campaign ID that matches on ``day`` and ``match_cols``.

    The campaign is selected once per join key rather than once per purchase.
    """
    join_keys = ["day", *match_cols]
    choices = schedule.groupBy(*join_keys).agg(*_campaign_choice_aggs())
    return _select_tag_columns(
        _lookup_by_day(purchases, choices, join_keys, "left", days)
    )


def tag_first_eligible_campaign(
    purchases: DataFrame, pairs: DataFrame, is_eligible: Column
) -> DataFrame:
    """Tag each purchase with the lowest campaign ID that satisfies ``is_eligible``.

    ``pairs`` is the output of ``join_active_campaigns``; ``is_eligible`` can be any predicate.
    """
    choices = (
        pairs.filter(is_eligible)
        .groupBy("transaction_id")
        .agg(*_campaign_choice_aggs())
    )
    return _select_tag_columns(
        purchases.select("transaction_id").join(choices, "transaction_id", "left")
    )


def _campaign_choice_aggs() -> list[Column]:
    return [F.min("campaign_id").alias("lowest"), F.count("*").alias("candidates")]


def _select_tag_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "transaction_id",
        F.col("lowest").alias("tagged_campaign_id"),
        F.col("lowest").isNotNull().alias("tagged_exposed"),
        coalesce_zero("candidates").alias("eligible_campaigns"),
    )


def _lookup_by_day(
    purchases: DataFrame,
    daily_df: DataFrame,
    keys: list[str],
    how: str,
    days: DataFrame,
) -> DataFrame:
    lookup_df = checkpoint(daily_df)
    profile = KeyProfile(days, "day")
    return lookup_join(
        purchases, lookup_df, keys, how, profile=profile, table_rows=lookup_df.count()
    )


def _month_number(date_col: str) -> Column:
    return F.year(date_col) * 12 + F.month(date_col)
