"""Link each purchase to the customer's prior ad exposures.

A *step* is a purchase with ``transaction_id``, ``customer_id``, a timestamp ``at`` in wall-clock
microseconds, and a ``campaign_id`` that is null unless the step is a touch. No operator here
collects a customer's steps in one task, so a house account with billions needs no special handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflift.functions.dates import MICROS_PER_DAY
from shelflift.operators.joins import KeyProfile, lookup_join
from shelflift.operators.ordering import with_previous_non_null, with_prefix_sum
from shelflift.sources.scratch import materialize

_MAX_TIME_MICROS = 2**63 - 1


def with_last_touch(
    steps: DataFrame, lookback_days: int, copies: str | None = None
) -> DataFrame:
    """Add the ``touch`` struct: the customer's latest touch within ``lookback_days``, or null.

    A touch is its own last touch. Timestamp ties are broken by the highest transaction ID.
    If ``copies`` names a column, steps are deduplicated on all other columns and it is summed.
    """
    previous = F.col("previous")
    recent_touch = F.when(
        F.col("at") - previous["at"] <= lookback_days * MICROS_PER_DAY, previous
    )
    touch = F.coalesce(_touch_struct(), recent_touch)
    return _with_previous_touch(steps, copies).select(
        *steps.columns, touch.alias("touch")
    )


def with_campaigns_seen(
    steps: DataFrame,
    touches: DataFrame,
    lookback_days: int,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Return steps exposed to a campaign within ``lookback_days``, listing those in ``seen``.

    Time is split into buckets of ``lookback_days``. A step has seen a campaign if and only if the
    campaign's first touch in the step's bucket is at or before the step, or its last touch in the
    previous bucket is within the lookback window. Two timestamps per customer, bucket and campaign
    therefore summarize any number of touches, so steps are never joined to individual touches.
    ``touches`` may contain duplicates.
    """
    lookback_micros = lookback_days * MICROS_PER_DAY
    bucket_start = F.col("at") - F.pmod("at", F.lit(lookback_micros))
    bucketed_touches = touches.withColumn(
        "span", F.explode(F.array(bucket_start, bucket_start + lookback_micros))
    )
    in_bucket = F.col("at") >= F.col("span")
    exposures = (
        bucketed_touches.groupBy("customer_id", "span", "campaign_id")
        .agg(
            F.min(F.when(in_bucket, F.col("at"))).alias("seen_from"),
            F.max(F.when(~in_bucket, F.col("at") + lookback_micros)).alias(
                "seen_until"
            ),
        )
        .groupBy("customer_id", "span")
        .agg(
            F.collect_list(F.struct("campaign_id", "seen_from", "seen_until")).alias(
                "sightings"
            )
        )
    )
    bucketed_steps = steps.withColumn("span", bucket_start)
    matched_df = lookup_join(
        bucketed_steps,
        materialize(exposures),
        ["customer_id", "span"],
        "inner",
        profile=profile,
    )
    step_time = F.col("at")
    seen = F.filter(
        "sightings",
        lambda x: (x["seen_from"] <= step_time) | (step_time <= x["seen_until"]),
    )
    return matched_df.select(*steps.columns, seen["campaign_id"].alias("seen"))


def with_impression_counts(
    steps: DataFrame, ads: DataFrame, lookback_days: int
) -> DataFrame:
    """Add the customer's impression counts within ``lookback_days``, overall and for the campaign.

    Each ad contributes +1 at its timestamp and -1 at expiry, so the running sum in time order is
    the number of ads in the lookback window, and returns to 0 before the next customer. This
    avoids joining steps to ads.
    """

    def explode_count_groups(df: DataFrame) -> DataFrame:
        """Emit each row once for the customer's overall count and once for its campaign, if any."""
        count_groups = F.array_distinct(F.array(F.lit(None), "campaign_id"))
        return df.withColumn("tally", F.explode(count_groups))

    expiry = F.col("at") + lookback_days * MICROS_PER_DAY + 1
    deltas = explode_count_groups(ads).withColumn(
        "change", F.explode(F.array(F.lit(1), F.lit(-1)))
    )
    event_time = F.when(F.col("change") > 0, F.col("at")).otherwise(expiry).alias("at")
    events = explode_count_groups(steps).unionByName(
        deltas.select("customer_id", "tally", event_time, "change"),
        allowMissingColumns=True,
    )
    # Ads sort first on timestamp ties because their transaction ID is null.
    order_by = ["customer_id", "tally", "at", "transaction_id"]
    running_counts = with_prefix_sum(
        events, order_by, F.col("change"), "ads", keep=F.col("change").isNull()
    )
    is_overall = F.col("tally").isNull()
    return running_counts.groupBy(*steps.columns).agg(
        F.sum(F.when(is_overall, F.col("ads"))).alias("impressions"),
        F.sum(F.when(is_overall, 0).otherwise(F.col("ads"))).alias(
            "campaign_impressions"
        ),
    )


def campaign_transitions(touches: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count campaign-to-campaign transitions across all customer paths.

    A null ``origin`` marks the start of a path and a null ``target`` its end. ``successes`` counts
    the ``moves`` to the end that were followed by an organic purchase. ``purchases`` holds
    ``customer_id``, ``at`` and ``ad_exposed`` for all purchases, and may contain duplicates.
    """
    path_ends = purchases.groupBy("customer_id").agg(
        F.lit(_MAX_TIME_MICROS).alias("at"),
        F.max(F.when(~F.col("ad_exposed"), F.col("at"))).alias("last_organic"),
    )
    linked_df = _with_previous_touch(
        touches.unionByName(path_ends, allowMissingColumns=True)
    )
    transitions = linked_df.select(
        F.col("previous.campaign_id").alias("origin"),
        F.col("campaign_id").alias("target"),
        (F.col("last_organic") > F.col("previous.at")).alias("returned"),
    ).dropna("all", subset=["origin", "target"])
    return transitions.groupBy("origin", "target").agg(
        F.count("*").alias("moves"), F.count_if("returned").alias("successes")
    )


def _touch_struct() -> Column:
    touch = F.struct("customer_id", "at", "transaction_id", "campaign_id")
    return F.when(F.col("campaign_id").isNotNull(), touch)


def _with_previous_touch(steps: DataFrame, copies: str | None = None) -> DataFrame:
    """Add ``previous``, the customer's preceding touch. Touches sort first on timestamp ties."""
    flagged_df = steps.withColumn("_untouched", F.col("campaign_id").isNull())
    order_by = ["customer_id", "at", "_untouched", "transaction_id"]
    linked_df = with_previous_non_null(
        flagged_df, order_by, _touch_struct(), "previous", copies
    )
    is_same_customer = F.col("previous.customer_id") == F.col("customer_id")
    return linked_df.select(
        *steps.columns, F.when(is_same_customer, F.col("previous")).alias("previous")
    )
