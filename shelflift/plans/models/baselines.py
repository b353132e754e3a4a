"""Model-free baselines for evaluating ad exposure classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.dates import to_calendar_date, wall_clock_micros
from shelflift.functions.money import to_cents
from shelflift.operators.metrics import area_under_roc, class_report, confusion_counts
from shelflift.session import create_literal_df
from shelflift.sources.sales import Source, open_inputs, open_sales


def roc_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact ROC AUC of each of five purchase columns used as a standalone score."""
    # Integer microseconds, units and hundredths preserve ordering and ties, and share one type.
    score_cols = {
        "transaction_date": wall_clock_micros(),
        "quantity": F.col("quantity"),
        **{
            name: to_cents(name)
            for name in ("unit_price", "discount_pct", "total_amount")
        },
    }
    purchases = open_inputs(spark, source).purchases(
        F.col("ad_exposed").cast("int").alias("label"),
        *(column.cast("bigint").alias(name) for name, column in score_cols.items()),
    )
    scores = purchases.unpivot("label", list(score_cols), "score_name", "score")
    score_names = create_literal_df(
        spark, [(name,) for name in score_cols], "score_name string"
    )
    auc_by_score = score_names.join(
        area_under_roc(scores, "score_name"), "score_name", "left"
    )
    return auc_by_score.fillna(0, ["positives", "negatives", "distinct_scores"])


def classification_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compute precision, recall, F1 and accuracy for a per-day majority-class baseline."""
    purchases = open_sales(spark, source).purchases(
        to_calendar_date().alias("day"),
        "ad_exposed",
        where=F.col("transaction_date").isNotNull(),
    )
    exposed_count = F.count_if("ad_exposed")
    organic_count = F.count_if(~F.col("ad_exposed"))
    daily = purchases.groupBy("day").agg(
        (exposed_count > organic_count).alias("predicted"),
        F.array(organic_count, exposed_count).alias("by_label"),
    )
    outcomes = daily.select(
        "predicted", F.posexplode("by_label").alias("label", "purchases")
    )
    return class_report(
        outcomes.agg(*confusion_counts(F.col("predicted"), F.col("purchases")))
    )
