"""Judging valid payments as they stream by, against what was learned from the stored ones."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnsieve.config import DEFAULT_POLICY, Policy
from txnsieve.operators.baselines import (
    MAX_Z_SCORE,
    labelled_payments,
    stored_payments,
    compute_user_baselines,
    z_score,
)
from txnsieve.operators.classification import VALIDATION_RESULT_COLUMNS, accepted_events
from txnsieve.operators.lookup import LookupTable
from txnsieve.plans.anomalies.classifier import AnomalyModel
from txnsieve.sinks.batches import AppendOnlyTable
from txnsieve.sinks.side_outputs import write_new_table
from txnsieve.sources.tables import read_table
from txnsieve.streaming.job import MicroBatchJob, run_over_input
from txnsieve.workspace import cached, new_run_path

_ALERTS_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, user_id string, event_time timestamp, amount double, "
    "mean_amount double, stddev_amount double, z_score double"
)
_SCORES_SCHEMA = "kafka_partition int, kafka_offset bigint, user_id string, amount double, history_count bigint, score double"


def _cache_for_join_if_needed(
    events: DataFrame, facts: LookupTable
) -> AbstractContextManager[DataFrame]:
    """Cache the events only if joining them to `facts` would otherwise parse the micro-batch twice."""
    return nullcontext(events) if facts.is_broadcast else cached(events)


class AmountAlertJob(MicroBatchJob):
    """Raises one alert for each valid amount far from its user's stored baseline. Routing is not affected."""

    columns = (*VALIDATION_RESULT_COLUMNS, "amount")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        policy: Policy = DEFAULT_POLICY,
        *,
        baselines: DataFrame,
        max_deviations: float = MAX_Z_SCORE,
    ) -> None:
        super().__init__(spark, path, policy)
        self._baselines = LookupTable(
            baselines.select("user_id", "mean_amount", "stddev_amount"), ["user_id"]
        )
        self._max_deviations = max_deviations
        self._alerts = AppendOnlyTable(self.folder / "alerts", _ALERTS_SCHEMA)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        with _cache_for_join_if_needed(
            accepted_events(rows, self.policy), self._baselines
        ) as events:
            scored = self._baselines.join(events).withColumn("z_score", z_score())
            self._alerts.append(
                scored.filter(F.abs("z_score") > self._max_deviations), batch_id
            )

    def result(self) -> DataFrame:
        return self._alerts.read()


class ModelScoringJob(MicroBatchJob):
    """Scores each valid payment once with the `AnomalyModel` saved at `model_path`."""

    columns = (*VALIDATION_RESULT_COLUMNS, "amount")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        policy: Policy = DEFAULT_POLICY,
        *,
        model_path: str,
    ) -> None:
        super().__init__(spark, path, policy)
        self._model = AnomalyModel.load(spark, model_path)
        self._scores = AppendOnlyTable(self.folder / "scores", _SCORES_SCHEMA)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        with _cache_for_join_if_needed(
            accepted_events(rows, self.policy), self._model.profiles
        ) as events:
            self._scores.append(self._model.score(events), batch_id)

    def result(self) -> DataFrame:
        return self._scores.read()


def stream_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid input payments more than three standard deviations from their user's stored mean."""
    path = new_run_path(spark, "amount-alerts")
    payments = stored_payments(read_table(spark, data_dir, "txn_history"), "user_id")
    baselines = write_new_table(compute_user_baselines(payments), f"{path}/baselines")
    return run_over_input(AmountAlertJob(spark, path, baselines=baselines), data_dir)


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """An anomaly score for every valid input payment, from a model trained on all labelled stored ones."""
    path = new_run_path(spark, "model-scoring")
    history = read_table(spark, data_dir, "txn_history")
    reviews = read_table(spark, data_dir, "amount_reviews")
    payments = stored_payments(history, "user_id")
    examples = labelled_payments(history, reviews, "user_id")
    AnomalyModel.train(payments, examples, f"{path}/model")
    return run_over_input(
        ModelScoringJob(spark, path, model_path=f"{path}/model"), data_dir
    )
