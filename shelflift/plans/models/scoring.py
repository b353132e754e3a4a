"""Batch-score the purchase feed with a saved gradient-boosted model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflift.functions.dates import REPORTING_PERIOD, Period
from shelflift.operators.classifiers import (
    BOOSTING,
    BoostedModel,
    Boosting,
    training_set,
)
from shelflift.operators.splitting import SEED
from shelflift.plans.models.examples import deliveries_to_score, encoded, examples
from shelflift.schemas import PURCHASE_FEED
from shelflift.sources.sales import Source, open_inputs
from shelflift.sources.scratch import freeing_stages, materialize
from shelflift.sources.store import Store

BOOSTED_MODEL = "boosted_model"
GBT_CATEGORY_ENCODING = "boosted_code_book"
DELIVERY_SCORES = "delivery_scores"


@freeing_stages()
def boosted_batch_scoring(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
    boosting: Boosting = BOOSTING,
    seed: int = SEED,
    retrain: bool = False,
) -> DataFrame:
    """Write each feed record's predicted exposure probability to ``delivery_scores``.

    If ``retrain`` is set or the output directory has no model, one is trained on all examples and
    saved with its category index. A record is ``scorable`` if it would qualify as a training
    example and its tier and category are in the index.
    """
    sales = open_inputs(spark, source)
    store = Store(spark, output_dir)
    if retrain or not store.has(BOOSTED_MODEL):
        feature_matrix, category_index = encoded(materialize(examples(sales, period)))
        trained_model = BoostedModel.fit(
            training_set(feature_matrix, boosting.tasks), boosting, seed
        )
        with store.change() as txn:
            txn.replace(GBT_CATEGORY_ENCODING, category_index)
            if trained_model.ensemble is not None:
                trained_model.save(spark, txn.model_folder(BOOSTED_MODEL))

    with store.change() as txn:
        model = BoostedModel(None)
        if BOOSTED_MODEL in txn.tables:
            model = BoostedModel.load(spark, *txn.folders(BOOSTED_MODEL))
        category_index = txn.read(GBT_CATEGORY_ENCODING)
        feed_records = deliveries_to_score(
            sales.table(PURCHASE_FEED), sales, category_index, period
        )
        probability = F.when(F.col("scorable"), F.col("score")).alias("probability")
        scores = model.score(feed_records, "score").select(
            "delivery_id", "scorable", probability
        )
        txn.replace(DELIVERY_SCORES, scores)
    return store.read(DELIVERY_SCORES)
