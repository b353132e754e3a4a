"""Score streaming purchases for ad exposure."""

from pyspark.sql import DataFrame, SparkSession

from shelflift.functions.dates import REPORTING_PERIOD, Period
from shelflift.operators.classifiers import LogisticModel
from shelflift.plans.models.examples import deliveries_to_score
from shelflift.plans.models.training import fit_logistic
from shelflift.schemas import PURCHASE_FEED
from shelflift.sources.scratch import freeing_stages
from shelflift.sources.store import Transaction
from shelflift.streaming.runner import AVAILABLE_NOW, StreamRunner, TriggerConfig

LOGISTIC_MODEL = "logistic_model"
LOGISTIC_CATEGORY_ENCODING = "logistic_code_book"
STREAMED_SCORES = "streamed_scores"


def stream_exposure_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each delivery's exposure probability, predicted by a stored logistic model.

    The model and its category encoding are stored before the first batch and never refitted, so a
    delivery's score does not depend on when it arrives.
    """
    runner = StreamRunner(spark, PURCHASE_FEED, input_dir, output_dir, pace)
    sales, store = runner.sales, runner.store
    if not store.has(LOGISTIC_MODEL):
        with freeing_stages(), store.change() as setup_txn:
            model, fitted_encoding_df = fit_logistic(sales, period)
            setup_txn.replace(LOGISTIC_MODEL, model.to_table(spark).coalesce(1))
            setup_txn.replace(LOGISTIC_CATEGORY_ENCODING, fitted_encoding_df)
    probability = LogisticModel.from_table(store.read(LOGISTIC_MODEL)).probability()
    encoding_df = store.read(LOGISTIC_CATEGORY_ENCODING)

    def score_batch(txn: Transaction, batch_df: DataFrame) -> None:
        features_df = deliveries_to_score(batch_df, sales, encoding_df, period)
        scores_df = features_df.select(
            "delivery_id", "scorable", probability.alias("probability")
        )
        txn.append(STREAMED_SCORES, scores_df)

    return runner.maintain(STREAMED_SCORES, runner.rows(), score_batch)
