"""Unsupervised anomaly detection: cluster payments with k-means and flag those far from every centroid.

Each payment has two features: its log amount and its user's mean log amount.
"""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    lit,
    ln,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
)

from txnsieve.operators.baselines import stored_payments
from txnsieve.operators.evaluation import with_columns_evaluated_once
from txnsieve.operators.lookup import LookupTable
from txnsieve.operators.ranking import rank_distinct_values, value_at_rank
from txnsieve.schemas import POSITION_COLUMNS
from txnsieve.sources.tables import read_table
from txnsieve.workspace import materialize, new_run_path

_FEATURE_COLUMNS = ["log_amount", "user_level"]
_CELLS_PER_STDDEV = 16


def build_payment_features(history: DataFrame) -> DataFrame:
    """Return the position columns and both features for every stored payment."""
    payments_df = materialize(stored_payments(history, "user_id")).withColumn(
        "log_amount", ln("amount")
    )
    user_means_df = materialize(
        payments_df.groupBy("user_id").agg(avg("log_amount").alias("user_level"))
    )
    return (
        LookupTable(user_means_df, ["user_id"])
        .join(payments_df)
        .select(*POSITION_COLUMNS, *_FEATURE_COLUMNS)
    )


def fit_kmeans(points: DataFrame, num_clusters: int = 8, seed: int = 7) -> KMeansModel:
    """Bin the points into a fine grid and fit k-means on the cells, weighted by point count.

    The input is read twice; the iterations then run over a few thousand cells regardless of input size.
    """
    (stddev,) = points.agg(stddev_pop("log_amount")).first()
    cell_size = (stddev or 1.0) / _CELLS_PER_STDDEV
    cells_df = points.groupBy(
        *[floor(col(feature) / cell_size) for feature in _FEATURE_COLUMNS]
    ).agg(
        *[avg(feature).alias(feature) for feature in _FEATURE_COLUMNS],
        count("*").alias("weight"),
    )
    features_df = VectorAssembler(
        inputCols=_FEATURE_COLUMNS, outputCol="features"
    ).transform(cells_df)
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        weightCol="weight",
        seed=seed,
        tol=cell_size / 4,
        maxIter=40,
        solver="row",
    )
    return kmeans.fit(materialize(features_df))


def with_nearest_centroid(
    points: DataFrame, centroids: list[tuple[float, float]]
) -> DataFrame:
    """Add the `cluster_id` and coordinates of the nearest centroid, and the Euclidean `distance` to it."""
    deltas = [(col("log_amount") - x, col("user_level") - y) for x, y in centroids]
    distances = array(*[sqrt(dx * dx + dy * dy) for dx, dy in deltas]).cast(
        "array<double>"
    )
    distances_df = with_columns_evaluated_once(points, distances=distances).withColumn(
        "distance", array_min("distances")
    )
    cluster_id = (array_position("distances", col("distance")) - 1).cast("int")
    centroid = lit([list(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )[cluster_id]
    centroid_cols = [
        cluster_id.alias("cluster_id"),
        centroid[0].alias("centre_amount"),
        centroid[1].alias("centre_level"),
    ]
    return distances_df.select(*points.columns, *centroid_cols, "distance")


def _is_top_n_by_distance(
    clustered_points: DataFrame, n: int, fraction: float
) -> Column:
    """Return a predicate matching exactly the top `n` rows by distance, breaking ties by lowest position."""
    # Prefilter with an approximate percentile, lowered by more than its error bound, so most rows skip exact ranking.
    (min_distance,) = clustered_points.agg(
        percentile_approx("distance", max(0.0, 1 - fraction - 0.005), 1_000)
    ).first()
    sort_key = struct((-col("distance")).alias("nearness"), *POSITION_COLUMNS)
    candidates_df = rank_distinct_values(
        clustered_points.filter(col("distance") >= min_distance), [], sort_key
    )
    return sort_key <= candidates_df.agg(value_at_rank(lit(n))).scalar()


def find_cluster_outliers(
    history: DataFrame, model_path: str, percent: int = 1
) -> DataFrame:
    """Assign every stored payment to its nearest centroid and flag the farthest `percent`. Saves the model."""
    points_df = materialize(build_payment_features(history))
    point_count, centroids = points_df.count(), []
    if point_count:
        model = fit_kmeans(points_df)
        model.save(model_path)
        centroids = [(float(x), float(y)) for x, y in model.clusterCenters()]
    clustered_df = with_nearest_centroid(points_df, centroids)
    outlier_count = math.ceil(point_count * percent / 100)
    is_anomaly = (
        _is_top_n_by_distance(clustered_df, outlier_count, outlier_count / point_count)
        if outlier_count
        else lit(False)
    )
    return clustered_df.withColumn("is_anomaly", is_anomaly)


def amount_cluster_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every stored payment to one of eight clusters and flag the 1% farthest from their centroid."""
    return find_cluster_outliers(
        read_table(spark, data_dir, "txn_history"),
        new_run_path(spark, "amount-clusters"),
    )
