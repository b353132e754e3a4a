"""Rank customers by conversion probability for campaign targeting."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.dates import REPORTING_PERIOD, Period, to_calendar_date
from shelflift.functions.money import coalesce_zero, ratio
from shelflift.operators.classifiers import LogisticModel
from shelflift.operators.metrics import area_under_roc
from shelflift.operators.ordering import number_rows
from shelflift.operators.splitting import SEED, fold_of
from shelflift.schemas import CAMPAIGNS, PRODUCTS
from shelflift.session import run_concurrently
from shelflift.sources.sales import Sales, Source, open_inputs
from shelflift.sources.scratch import freeing_stages, materialize
from shelflift.sources.store import Store

CONVERSION_RANKING = "conversion_ranking"
CONVERSION_MODEL = "conversion_model"
CONVERSION_AUC = "conversion_auc"

_HOLDOUT_FOLDS = 5


@freeing_stages()
def customer_conversion_ranking(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
    horizon_days: int = 60,
    seed: int = SEED,
) -> DataFrame:
    """Rank all customers by probability of an ad-exposed purchase in the next ``horizon_days``.

    Trains a logistic model with labels from the last ``horizon_days`` of ``period`` and features
    from the preceding days. Scoring uses a feature window of the same length that ends with the
    period. One fifth of customers are held out, and their AUC is written to ``conversion_auc``.

    These tables do not record ads that failed to convert, so this predicts response, not causal
    uplift.
    """
    sales = open_inputs(spark, source)
    horizon = timedelta(horizon_days)
    training_period = Period(period.start, period.end - horizon)
    scoring_period = Period(period.start + horizon, period.end)
    purchase_history = (
        _enrich_purchases(sales, period)
        .groupBy("customer_id")
        .agg(
            _aggregate_history(training_period).alias("past"),
            _aggregate_history(scoring_period).alias("latest"),
            F.bool_or(F.col("touch") & (F.col("day") > training_period.last_day))
            .cast("int")
            .alias("label"),
        )
    )
    profiles = sales.customers.select("customer_id", "age", "email_opt_in")
    customers = materialize(
        profiles.join(purchase_history, "customer_id", "left").fillna({"label": 0})
    )

    training_features = _build_features(F.col("past"), training_period)
    examples = customers.withColumns(training_features)
    is_holdout = fold_of("customer_id", _HOLDOUT_FOLDS, seed) == 0
    model = LogisticModel.fit(examples.filter(~is_holdout), list(training_features))

    def rank_customers() -> DataFrame:
        scored = customers.withColumns(
            _build_features(F.col("latest"), scoring_period)
        ).select("customer_id", model.probability().alias("probability"))
        ranked = number_rows(scored, [F.desc("probability"), "customer_id"], "place")
        decile = F.expr(f"int((place - 1) * 10 div {max(customers.count(), 1)}) + 1")
        return ranked.select(
            "customer_id", "probability", "place", decile.alias("decile")
        )

    holdout_scores = examples.filter(is_holdout).select(
        F.lit("holdout").alias("customers"), "label", model.probability().alias("score")
    )
    store = Store(spark, output_dir)
    with store.change() as txn:
        run_concurrently(
            spark,
            lambda: txn.replace(CONVERSION_RANKING, rank_customers()),
            lambda: txn.report(CONVERSION_MODEL, model.to_table(spark), "term"),
            lambda: txn.report(
                CONVERSION_AUC, area_under_roc(holdout_scores, "customers"), "customers"
            ),
        )
    return store.read(CONVERSION_RANKING)


def _enrich_purchases(sales: Sales, period: Period) -> DataFrame:
    purchases = sales.purchases(
        "customer_id",
        "product_id",
        F.when(F.col("ad_exposed"), F.col("campaign_id")).alias("campaign_id"),
        to_calendar_date().alias("day"),
        (F.col("discount_pct") > 0).alias("discounted"),
        where=period.contains(),
    )
    with_campaigns = sales.attach(
        purchases, CAMPAIGNS, "target_category", F.lit(True).alias("touch")
    )
    return sales.attach(with_campaigns, PRODUCTS, "category")


def _aggregate_history(period: Period) -> Column:
    """Return an aggregate expression summarising a customer's purchases within ``period``."""
    in_period = F.col("day").between(period.first_day, period.last_day)
    return F.struct(
        F.count_if(in_period).alias("purchases"),
        F.count_if(in_period & F.col("touch")).alias("touches"),
        F.count_if(in_period & (F.col("category") == F.col("target_category"))).alias(
            "on_target"
        ),
        F.count_if(in_period & F.col("discounted")).alias("discounted"),
        F.min(F.when(in_period, F.datediff(period.last_day, "day"))).alias("days_idle"),
    )


def _build_features(history: Column, period: Period) -> dict[str, Column]:
    """Build non-null features, so customers without purchases or profile data are ranked too."""
    purchases = coalesce_zero(history["purchases"])
    touches = coalesce_zero(history["touches"])
    return {
        "log_purchases": F.log1p(purchases),
        "log_touches": F.log1p(touches),
        "touch_share": coalesce_zero(ratio(touches, purchases)),
        "on_target_share": coalesce_zero(ratio(history["on_target"], touches)),
        "discounted_share": coalesce_zero(ratio(history["discounted"], purchases)),
        "idle_share": F.coalesce(history["days_idle"] / period.days, F.lit(1.0)),
        "opted_in": coalesce_zero(F.col("email_opt_in").cast("int")),
        "age_in_decades": coalesce_zero(F.col("age") / 10),
        "age_unknown": F.col("age").isNull().cast("int"),
    }
