"""Fraud scoring with a logistic regression trained on labelled transactions.

Two models share the training code: one includes features from card and client history, and the
other uses only transaction-level features, so it can score a stream statelessly.
"""

import json
import logging
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    hour_of_day,
    seconds_between,
    wall_clock,
)
from cardledger.functions.money import log_purchase
from cardledger.functions.text import is_online, place_name
from cardledger.operators.labels import resolve_labels
from cardledger.operators.ordered import EVENT_ORDER, SlicedWindow
from cardledger.session import (
    cached,
    run_concurrently,
    materialize_parquet,
    new_scratch_path,
    estimate_task_count,
)
from cardledger.sources.datasets import load_dataset, load_history
from cardledger.sources.folder import Folder
from cardledger.sources.store import Store
from cardledger.streaming.replay import replay_stored
from cardledger.streaming.sink import (
    SERVICE_SETTINGS,
    StreamSettings,
    start_append_stream,
)

TRAINING_CUTOFF = datetime(2024, 10, 1)
REGULARISATION = 0.001
SCORES_DATASET = "fraud_scores"

NIGHT_END_HOUR = 6
CARD_TEST_AMOUNT_THRESHOLD = 2
TYPICAL_LOG_AMOUNT = 3.5
MAX_LOG_AMOUNT = 8.0
RAPID_USE_SECONDS = 5 * MINUTE
LONG_GAP_SECONDS = 14 * DAY

_MODEL_FILE = "weights.json"
_METRICS_FILE = "quality.json"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FraudModel:
    """A linear model of the log odds of fraud: an intercept and weights keyed by feature name.

    An ``examples`` DataFrame has ``id``, ``date`` and one column per feature.
    """

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, labels: DataFrame) -> "FraudModel":
        """Train on labelled examples only; a missing label does not imply a legitimate one."""
        feature_names = examples.drop("id", "date").columns
        training_df = examples.join(labels, "id").select(
            array_to_vector(F.array(*feature_names)).alias("features"),
            F.col("is_fraud").cast("double").alias("label"),
        )
        with cached(training_df):
            row_count = training_df.count()
            if not row_count:
                _log.warning(
                    "no training transaction has a label, so all scores will be equal"
                )
                return cls(0.0, dict.fromkeys(feature_names, 0.0))
            estimator = LogisticRegression(
                family="binomial", regParam=REGULARISATION, tol=1e-4
            )
            model = estimator.fit(
                training_df.coalesce(
                    estimate_task_count(training_df.sparkSession, row_count)
                )
            )
        weights = model.coefficients.toArray().tolist()
        return cls(model.intercept, dict(zip(feature_names, weights, strict=True)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        """Load a saved model from the directory ``path``."""
        return cls(**json.loads(Folder(spark, path).read_text(_MODEL_FILE)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory ``path``, which must not already contain one."""
        Folder(spark, path).create_text(_MODEL_FILE, json.dumps(asdict(self)))

    def score(self, examples: DataFrame) -> DataFrame:
        """Return each ``id`` and its fraud probability as ``score``, using a column expression."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        log_odds = sum(terms, F.lit(self.intercept))
        return examples.select("id", (1 / (1 + F.exp(-log_odds))).alias("score"))


def build_transaction_features(txns: DataFrame) -> DataFrame:
    """Build the features that depend only on the transaction itself."""
    return txns.select("id", "date", *_transaction_feature_columns())


def build_behaviour_features(txns: DataFrame) -> DataFrame:
    """Build transaction features plus card velocity and amount relative to the client's average.

    Only earlier transactions are used, so the features are point-in-time correct.
    """
    log_amount = F.when(F.isnotnull("client_id"), _capped_log_amount())
    events = txns.withColumns(
        {"state": place_name(F.col("merchant_state")), "size": log_amount}
    )
    card_window, client_window = run_concurrently(
        txns.sparkSession,
        partial(SlicedWindow, events, ["card_id"], EVENT_ORDER),
        partial(SlicedWindow, events, ["client_id"], EVENT_ORDER),
    )
    card_event = F.when(F.isnotnull("card_id"), F.struct("date", "state"))
    purchase_measures = {"count": F.isnotnull("size").cast("int"), "sum": F.col("size")}
    with_client_history = client_window.look_back(events, purchase_measures)
    with_client_history = with_client_history.withColumn(
        "excess", F.col("size") - F.try_divide("sum", "count")
    )
    enriched = card_window.look_back(
        with_client_history, latest={"previous": card_event}, source=events
    )

    gap_seconds = seconds_between(F.col("previous.date"), F.col("date"))
    history_features = _to_feature_columns(
        log_pause=F.log1p(F.least(gap_seconds, F.lit(LONG_GAP_SECONDS))),
        rapid_use=gap_seconds < RAPID_USE_SECONDS,
        state_hop=(gap_seconds < HOUR) & (F.col("state") != F.col("previous.state")),
        above_own_level=F.col("excess"),
    )
    return enriched.select(
        "id", "date", *_transaction_feature_columns(), *history_features
    )


def _transaction_feature_columns() -> list[Column]:
    amount = F.col("amount")
    return _to_feature_columns(
        log_size=_capped_log_amount(),
        above_usual_level=F.greatest(
            _capped_log_amount() - TYPICAL_LOG_AMOUNT, F.lit(0.0)
        ),
        card_test=(amount > 0) & (amount < CARD_TEST_AMOUNT_THRESHOLD),
        refund=amount < 0,
        no_amount=amount.isNull(),
        night=hour_of_day(F.col("date")) < NIGHT_END_HOUR,
        chip=F.col("use_chip"),
        online=is_online(F.col("merchant_city")),
    )


def _capped_log_amount() -> Column:
    """Return the log purchase amount, capped so that a mistyped amount cannot dominate the fit."""
    log_amount = log_purchase(F.col("amount"))
    return F.when(log_amount > MAX_LOG_AMOUNT, MAX_LOG_AMOUNT).otherwise(log_amount)


def _to_feature_columns(**features: Column) -> list[Column]:
    return [
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
        for name, value in features.items()
    ]


def evaluate_scores(scores: DataFrame, labels: DataFrame, model_path: str) -> dict:
    """Evaluate scores against held-out labels and save the metrics alongside the model."""
    labelled_scores = scores.join(labels, "id").select(
        "score", F.col("is_fraud").cast("double")
    )
    with cached(labelled_scores):
        labelled_count, fraud_count = labelled_scores.agg(
            F.count("*"), F.count_if(F.col("is_fraud") == 1)
        ).first()
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="is_fraud"
        )
        auc = (
            evaluator.evaluate(labelled_scores)
            if 0 < fraud_count < labelled_count
            else None
        )
    metrics = {"labelled": labelled_count, "frauds": fraud_count, "area_under_roc": auc}
    Folder(scores.sparkSession, model_path).create_text(
        _METRICS_FILE, json.dumps(metrics)
    )
    _log.info("held-out quality of %s: %s", model_path, metrics)
    return metrics


def start_scoring(
    txns: DataFrame,
    store: Store,
    settings: StreamSettings = SERVICE_SETTINGS,
    *,
    model_path: str
) -> StreamingQuery:
    """Score a stream with a saved model trained on ``build_transaction_features`` output."""
    scores = FraudModel.load(store.spark, model_path).score(
        build_transaction_features(txns)
    )
    return start_append_stream(scores, store, SCORES_DATASET, settings)


def fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train on the stored transactions before ``cutoff`` and score the rest for fraud."""
    model_path = model_path or new_scratch_path(spark, "fraud-model")
    examples = materialize_parquet(
        build_behaviour_features(load_history(spark, data_dir)), "fraud-features"
    )
    labels = resolve_labels(load_dataset(spark, data_dir, "fraud_labels"))
    before_cutoff = F.col("date") < wall_clock(cutoff)
    model = FraudModel.fit(examples.filter(before_cutoff), labels)
    model.save(spark, model_path)
    scores = model.score(examples.filter(~before_cutoff))
    evaluate_scores(scores, labels, model_path)
    return scores


def stream_fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train on the stored transactions before ``cutoff`` and score the rest as a stream."""
    model_path = model_path or new_scratch_path(spark, "fraud-model")
    txns = load_history(spark, data_dir)
    before_cutoff = F.col("date") < wall_clock(cutoff)
    labels = resolve_labels(load_dataset(spark, data_dir, "fraud_labels"))
    model, replay = run_concurrently(
        spark,
        partial(
            FraudModel.fit,
            build_transaction_features(txns.filter(before_cutoff)),
            labels,
        ),
        partial(replay_stored, txns.filter(~before_cutoff)),
    )
    model.save(spark, model_path)
    store = replay.run(partial(start_scoring, model_path=model_path))
    return store.snapshot().read(SCORES_DATASET, "id bigint, score double")
