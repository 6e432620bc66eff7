"""Anomaly classifier for payment amounts, trained on analyst labels.

The model is a logistic regression on how far a log amount is above or below the user's baseline.
"""

from __future__ import annotations

import json
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, ln, rint, zeroifnull

from txnsieve.functions.times import DAY, add_seconds
from txnsieve.operators.baselines import labelled_payments, stored_payments
from txnsieve.operators.lookup import LookupTable
from txnsieve.schemas import POSITION_COLUMNS
from txnsieve.sinks.side_outputs import write_new_table
from txnsieve.sources.tables import read_table
from txnsieve.workspace import Folder, materialize, new_run_path

log = logging.getLogger(__name__)

_PROFILE_SCHEMA = "user_id string, history_count bigint, log_sum double"

# Each user's mean is smoothed toward a global prior with a weight of 0.25 payments. The deviation is
# scaled down for users with little history, so new users get a conservative score instead of none.
_FEATURES_SQL = """
    SELECT *, greatest(deviation, 0) AS above, greatest(-deviation, 0) AS below
    FROM (
        SELECT *, (ln(amount) - (known_log_sum + 0.25D * {level}D) / (known + 0.25D))
                  * sqrt((known + 0.25D) / (known + 1.25D)) AS deviation
        FROM __THIS__
    )
"""


def _with_user_history(
    payments: DataFrame, profiles: LookupTable, are_stored: bool
) -> DataFrame:
    """Add the user's history statistics to each payment. A stored payment is excluded from its own baseline."""
    history_count = zeroifnull("history_count")
    return profiles.join(payments, "left").withColumns(
        {
            "history_count": history_count,
            "known": history_count - int(are_stored),
            "known_log_sum": zeroifnull("log_sum")
            - (ln("amount") if are_stored else 0.0),
        }
    )


class AnomalyModel:
    """The feature pipeline, fitted regression and user profiles, saved together in one directory."""

    def __init__(self, stages: PipelineModel, profiles: LookupTable) -> None:
        self._stages = stages
        self.profiles = profiles

    @classmethod
    def train(cls, payments: DataFrame, examples: DataFrame, path: str) -> AnomalyModel:
        """Build user profiles from all stored `payments`, fit on the labelled subset `examples`, and save to `path`.

        If `examples` does not contain both classes, the model scores every payment 0.5.
        """
        user_stats_df = payments.groupBy("user_id").agg(
            count("*").alias("history_count"), F.sum(ln("amount")).alias("log_sum")
        )
        profiles = LookupTable(
            write_new_table(user_stats_df, f"{path}/profiles"), ["user_id"]
        )
        (prior_mean,) = profiles.facts.agg(
            zeroifnull(avg(col("log_sum") / col("history_count")))
        ).first()

        training_df = _with_user_history(examples, profiles, are_stored=True)
        training_df = materialize(
            training_df.select(
                "amount", "known", "known_log_sum", col("label").cast("double")
            )
        )
        if training_df.select("label").distinct().count() < 2:
            placeholder_exprs = [
                "1D AS amount",
                "0 AS known",
                "0D AS known_log_sum",
                "double(id) AS label",
            ]
            training_df = payments.sparkSession.range(2).selectExpr(*placeholder_exprs)
        stages = [
            SQLTransformer(statement=_FEATURES_SQL.format(level=f"{prior_mean:.4f}")),
            VectorAssembler(inputCols=["above", "below"], outputCol="features"),
            LogisticRegression(regParam=0.01, maxIter=30),
        ]
        pipeline_model = Pipeline(stages=stages).fit(training_df)
        pipeline_model.save(f"{path}/stages")
        return cls(pipeline_model, profiles)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AnomalyModel:
        profiles_df = spark.read.schema(_PROFILE_SCHEMA).parquet(f"{path}/profiles")
        return cls(
            PipelineModel.load(f"{path}/stages"), LookupTable(profiles_df, ["user_id"])
        )

    def score(self, payments: DataFrame, are_stored: bool = False) -> DataFrame:
        """Add the user's `history_count` and a `score` from 0 to 1 to payments with a positive amount."""
        predictions_df = self._stages.transform(
            _with_user_history(payments, self.profiles, are_stored)
        )
        # Round the score because its last digits depend on floating-point summation order.
        score = rint(vector_to_array(col("probability"))[1] * 1e7) / 1e7
        return predictions_df.select(
            *payments.columns, "history_count", score.alias("score")
        )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the area under the ROC curve, or None unless both classes are present."""
    if predictions.select("label").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    return evaluator.evaluate(predictions.select("score", col("label").cast("double")))


def train_and_evaluate(
    history: DataFrame, reviews: DataFrame, path: str, holdout_days: int = 7
) -> DataFrame:
    """Train on all but the last `holdout_days` of labelled payments and return the holdout scores.

    The model is saved to `path`, with its holdout ROC AUC in `evaluation.json`.
    """
    labelled_df = materialize(
        labelled_payments(history, reviews, "user_id", "event_time")
    )
    is_holdout = (
        col("event_time")
        > labelled_df.agg(
            add_seconds(F.max("event_time"), -holdout_days * DAY)
        ).scalar()
    )
    model = AnomalyModel.train(
        stored_payments(history, "user_id"), labelled_df.filter(~is_holdout), path
    )
    scored_df = materialize(
        model.score(labelled_df.filter(is_holdout), are_stored=True).select(
            *POSITION_COLUMNS, "label", "score"
        )
    )

    auc = area_under_roc(scored_df)
    log.info("held-out area under the ROC curve: %s", auc)
    Folder(history.sparkSession, path).write_file(
        "evaluation.json", json.dumps({"area_under_roc": auc})
    )
    return scored_df


def amount_anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest week of labelled payments with an anomaly model trained on the earlier ones."""
    history_df = read_table(spark, data_dir, "txn_history")
    reviews_df = read_table(spark, data_dir, "amount_reviews")
    return train_and_evaluate(
        history_df, reviews_df, new_run_path(spark, "anomaly-model")
    )
