"""Removal effects for Markov chain campaign attribution.

The chain has one state per campaign, regardless of the number of purchases. The conversion
probability *without* a campaign is the overall probability minus the probability of converting
through that campaign, so the chain does not have to be solved again for each removal.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.functions import kernels
from shelflift.functions.money import ratio
from shelflift.sources.scratch import checkpoint

_EFFECT_TOLERANCE = 1e-9


def removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute ``touches``, ``removal_effect`` and ``credit_share`` for each campaign.

    The chain is solved in a single task. The matrix size depends only on the number of campaigns:
    3,000 campaigns take 72 MB.
    """
    transitions = checkpoint(transitions)
    touch_counts = (
        transitions.where(F.col("origin").isNotNull())
        .groupBy(F.col("origin").alias("campaign_id"))
        .agg(F.sum("moves").alias("touches"))
    )
    schema = "campaign_id string, chance double"
    probabilities = checkpoint(
        transitions.groupBy().applyInPandas(kernels.chain_odds, schema)
    )

    overall_probability = (
        probabilities.where(F.col("campaign_id").isNull()).agg(F.max("chance")).scalar()
    )
    effect = ratio("chance", overall_probability)
    effects = touch_counts.join(probabilities, "campaign_id").select(
        "campaign_id",
        "touches",
        F.when(effect < _EFFECT_TOLERANCE, 0.0)
        .otherwise(effect)
        .alias("removal_effect"),
    )
    total_effect = effects.agg(F.sum("removal_effect")).scalar()
    return effects.withColumn("credit_share", ratio("removal_effect", total_effect))
