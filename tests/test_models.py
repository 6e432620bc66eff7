"""Test the ML jobs against held-out labels and their documented guarantees."""

import json
import math
import statistics
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql.functions import col, isnotnull, lit

from tests.building import BASE_TIME, make_df
from tests.comparing import run_sql, to_sorted_tuples
from txnsieve.plans.anomalies.classifier import (
    amount_anomaly_classifier,
    train_and_evaluate,
)
from txnsieve.plans.anomalies.clusters import (
    amount_cluster_anomalies,
    find_cluster_outliers,
)
from txnsieve.schemas import POSITION_COLUMNS, TABLE_SCHEMAS
from txnsieve.sources.tables import read_table
from txnsieve.sql import load_sql
from txnsieve.streaming.scoring import stream_model_scoring


def pairwise_auc(
    positive_scores: Sequence[float], negative_scores: Sequence[float]
) -> float:
    """Compute ROC AUC over all positive-negative score pairs, counting ties as 0.5."""
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


def amounts_by_user(data_dir: str) -> dict[str, list[float]]:
    amounts = defaultdict(list)
    for user, amount in to_sorted_tuples(
        run_sql(load_sql("stored_payments"), data_dir), "user_id", "amount"
    ):
        amounts[user].append(amount)
    return amounts


@pytest.mark.parametrize("folder", ["odd_dir", "larger_dir"])
def test_clusters_are_compact_and_farthest_one_percent_is_flagged(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    result_pdf = (
        amount_cluster_anomalies(spark, data_dir).orderBy(*POSITION_COLUMNS).toPandas()
    )
    columns = "kafka_partition, kafka_offset, ln(amount) AS x, avg(ln(amount)) OVER (PARTITION BY user_id) AS y"
    expected = run_sql(
        f"SELECT {columns} FROM ({load_sql('stored_payments')})", data_dir
    )
    assert np.allclose(
        result_pdf[[*POSITION_COLUMNS, "log_amount", "user_level"]],
        to_sorted_tuples(expected),
        rtol=0,
        atol=1e-9,
    )

    points = result_pdf[["log_amount", "user_level"]].to_numpy()
    assigned_centroids = result_pdf[["centre_amount", "centre_level"]].to_numpy()
    centroids = np.unique(assigned_centroids, axis=0)
    assert len(centroids) == result_pdf.cluster_id.nunique() <= 8
    assert np.allclose(
        result_pdf.distance, np.linalg.norm(points - assigned_centroids, axis=1)
    )
    assert np.allclose(
        result_pdf.distance,
        np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1),
    )
    quantile_bins = np.array_split(points[points[:, 0].argsort()], 8)
    assert (result_pdf.distance**2).sum() <= 0.9 * sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quantile_bins
    )

    outlier_indices = result_pdf.sort_values(
        "distance", ascending=False, kind="stable"
    ).index[: math.ceil(len(result_pdf) / 100)]
    assert set(result_pdf.index[result_pdf.is_anomaly]) == set(outlier_indices)


def test_identical_payments_form_one_cluster_and_ties_break_by_lowest_offset(
    spark, tmp_path
):
    history = make_df(
        spark,
        TABLE_SCHEMAS["txn_history"],
        [(offset, 0, BASE_TIME, "ann", 5.0, BASE_TIME, None) for offset in range(150)],
    )
    clustered = find_cluster_outliers(history, str(tmp_path / "model"))
    assert to_sorted_tuples(clustered.where("is_anomaly"), "kafka_offset") == [
        (0,),
        (1,),
    ]
    assert len(KMeansModel.load(str(tmp_path / "model")).clusterCenters()) == 1


def test_classifier_meets_holdout_auc_threshold_without_label_leakage(
    spark, larger_dir, tmp_path
):
    history = read_table(spark, larger_dir, "txn_history")
    reviews = read_table(spark, larger_dir, "amount_reviews")
    scored = train_and_evaluate(history, reviews, str(tmp_path / "model"))
    labelled_scores = to_sorted_tuples(scored, "label", "score")
    auc = pairwise_auc(
        *(
            [score for label, score in labelled_scores if label == target_label]
            for target_label in (True, False)
        )
    )
    assert auc >= 0.8
    assert json.loads((tmp_path / "model" / "evaluation.json").read_text()) == {
        "area_under_roc": pytest.approx(auc)
    }

    reviews_with_scores = reviews.join(
        scored.select(*POSITION_COLUMNS, "score"), list(POSITION_COLUMNS), "left"
    )
    flipped_reviews = reviews_with_scores.withColumn(
        "is_anomaly", col("is_anomaly") != isnotnull("score")
    )
    rescored = train_and_evaluate(history, flipped_reviews, str(tmp_path / "flipped"))
    assert to_sorted_tuples(
        rescored.withColumn("label", ~col("label"))
    ) == to_sorted_tuples(scored)


def test_latest_week_of_labels_is_held_out(spark, odd_dir):
    is_held_out = "event_time > max(event_time) OVER () - INTERVAL 7 DAY"
    expected = run_sql(
        f"FROM ({load_sql('labelled_payments')}) QUALIFY {is_held_out}", odd_dir
    )
    scored = amount_anomaly_classifier(spark, odd_dir).where("score BETWEEN 0 AND 1")
    assert to_sorted_tuples(scored, *POSITION_COLUMNS, "label") == to_sorted_tuples(
        expected, *POSITION_COLUMNS, "label"
    )


def test_single_class_training_data_yields_constant_scores(spark, odd_dir, tmp_path):
    reviews = read_table(spark, odd_dir, "amount_reviews").withColumn(
        "is_anomaly", lit(True)
    )
    scored = train_and_evaluate(
        read_table(spark, odd_dir, "txn_history"), reviews, str(tmp_path / "model")
    )
    assert set(to_sorted_tuples(scored, "score")) == {(0.5,)}


@pytest.mark.parametrize("folder", ["odd_dir", "larger_dir"])
def test_every_valid_event_is_scored_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored = stream_model_scoring(spark, data_dir)
    history = amounts_by_user(data_dir)
    valid_events = run_sql(
        f"FROM ({load_sql('classify_messages')}) WHERE is_valid", data_dir
    )
    assert to_sorted_tuples(
        scored, *POSITION_COLUMNS, "user_id", "amount"
    ) == to_sorted_tuples(valid_events, *POSITION_COLUMNS, "user_id", "amount")

    outlier_scores, inlier_scores = [], []
    medians = {
        user: statistics.median(amounts)
        for user, amounts in history.items()
        if len(amounts) >= 10
    }
    for user, amount, history_count, score in to_sorted_tuples(
        scored, "user_id", "amount", "history_count", "score"
    ):
        assert history_count == len(history[user]) and 0 <= score <= 1
        if user in medians and amount > 8 * medians[user]:
            outlier_scores.append(score)
        elif user in medians and medians[user] / 2 <= amount <= medians[user] * 2:
            inlier_scores.append(score)
    # The edge-case tables have random labels, so there is no signal for the model to learn.
    if folder == "larger_dir":
        assert pairwise_auc(outlier_scores, inlier_scores) >= 0.9
