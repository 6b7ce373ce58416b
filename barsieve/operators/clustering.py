"""Reproducible k-means on standardised features."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    count,
    lit,
    row_number,
    sqrt,
    stddev_pop,
    struct,
)

from barsieve.sources.scratch import checkpoint_reliably

POINTS_PER_PARTITION = 500_000
MAX_ATTEMPTS = 20


def build_kmeans(k: int, **options) -> KMeans:
    """Build a KMeans estimator that uses the row solver.

    Spark's block solver fails if initialisation yields fewer than `k` distinct centroids.
    """
    return KMeans(k=k, solver="row", **options)


def with_clusters(
    df: DataFrame, feature_cols: Sequence[str], k: int, id_col: str
) -> DataFrame:
    """Add `cluster_id` and the `distance` to the cluster centroid, in standard deviations.

    Produces `k` clusters, or one per distinct point if there are fewer. Clusters are numbered from
    0, ordered by their minimum value of the unique column `id_col`.
    """
    df = checkpoint_reliably(df)
    n_rows, *moments = df.agg(
        count("*"), *(struct(avg(name), stddev_pop(name)) for name in feature_cols)
    ).first()
    scaled = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(feature_cols, moments)
    ]
    points = df.withColumn("_point", array(*scaled))
    labelled = _with_cluster_labels(
        points, id_col, k, math.ceil(n_rows / POINTS_PER_PARTITION) or 1
    )

    axes = range(len(feature_cols))
    centroids = (
        labelled.groupBy("_label")
        .agg(
            F.min(id_col).alias("_first"),
            array(*(avg(col("_point")[axis]) for axis in axes)).alias("_centre"),
        )
        .withColumn("cluster_id", row_number().over(Window.orderBy("_first")) - 1)
    )
    squared_diffs = [
        F.pow(col("_point")[axis] - col("_centre")[axis], 2) for axis in axes
    ]
    # Safe to broadcast: there are at most `k` centroids.
    return labelled.join(broadcast(centroids), "_label").select(
        *df.columns, "cluster_id", sqrt(sum(squared_diffs)).alias("distance")
    )


def _with_cluster_labels(
    points: DataFrame, id_col: str, k: int, n_partitions: int
) -> DataFrame:
    """Add `_label` by fitting on count-weighted distinct points, retrying if a cluster is empty."""
    # Seeded initialisation depends on row order, so partition and sort deterministically.
    distinct_points = checkpoint_reliably(
        points.groupBy("_point")
        .agg(count("*").alias("_weight"), F.min(id_col).alias("_first"))
        .repartition(n_partitions, "_first")
        .sortWithinPartitions("_first")
    )
    first_points = [row["_point"] for row in distinct_points.take(k + 1)]
    if len(first_points) <= k:
        centroids = lit(first_points).cast("array<array<double>>")
        return points.withColumn("_label", array_position(centroids, col("_point")))

    vector = array_to_vector("_point")
    column_params = {
        "featuresCol": "_vector",
        "predictionCol": "_label",
        "weightCol": "_weight",
    }
    for seed in range(MAX_ATTEMPTS):
        init_mode = "random" if seed else "k-means||"
        estimator = build_kmeans(
            k, initMode=init_mode, seed=seed, maxIter=300, **column_params
        )
        model = estimator.fit(distinct_points.withColumn("_vector", vector))
        if all(model.summary.clusterSizes):
            return model.transform(points.withColumn("_vector", vector))
    raise RuntimeError(
        f"k-means left a cluster empty in each of {MAX_ATTEMPTS} attempts"
    )
