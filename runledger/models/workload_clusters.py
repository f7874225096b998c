"""Cluster production queries by frequency, latency and result size, and select a representative per cluster."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    log1p,
    min_by,
    sqrt,
    struct,
    when,
)

from runledger.functions.digests import digest
from runledger.functions.numbers import exact_mean
from runledger.functions.times import MICROS_PER_MILLI
from runledger.operators.history import filter_successful, user_queries
from runledger.scratch import checkpoint
from runledger.sources.history import History
from runledger.sources.tables import write_table

_LOG = logging.getLogger(__name__)

_FEATURE_COLUMNS = ("num_queries", "mean_ms", "mean_size")
_SCALED_COLUMNS = tuple(f"{feature}_score" for feature in _FEATURE_COLUMNS)
# K-means converges when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


def cluster_workload(
    history: History,
    num_clusters: int = 8,
    seed: int = 0,
    max_iterations: int = 300,
    num_partitions: int = 8,
) -> DataFrame:
    """Assign each successful query text a k-means ``cluster_id`` and flag the text nearest each centroid.

    Results are deterministic for a given ``seed`` and ``num_partitions`` (use about one per million distinct texts).
    Logs a warning if the fit reaches ``max_iterations`` before converging.
    """
    if num_clusters < 2:
        raise ValueError(f"At least two clusters are needed, got {num_clusters}.")
    query_stats = checkpoint(
        user_queries(
            filter_successful(history).where(query_results=col("result_size") >= 0)
        )
        .where(col("elapsed_us") > 0)
        .groupBy("query_hash")
        .agg(
            count("*").alias("num_queries"),
            (exact_mean("elapsed_us") / MICROS_PER_MILLI).alias("mean_ms"),
            exact_mean("result_size").alias("mean_size"),
        )
    )
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=max_iterations,
        tol=_TOLERANCE,
        predictionCol="cluster_id",
    )
    clustered = _with_centroid_distance(
        _fill_empty_clusters(
            _assign_clusters(
                _standardize_features(query_stats, num_partitions), kmeans
            ),
            num_clusters,
        )
    )
    representatives = clustered.groupBy("cluster_id").agg(
        min_by("query_hash", struct("distance", "query_hash")).alias("nearest")
    )
    return clustered.join(broadcast(representatives), "cluster_id").select(
        "query_hash",
        *_FEATURE_COLUMNS,
        "cluster_id",
        (col("query_hash") == col("nearest")).alias("representative"),
    )


def write_representatives(
    history: History, clustered: DataFrame, output: str
) -> DataFrame:
    """Write ``representative_workload``, with one row per representative query text, cube and query language."""
    representatives = clustered.where("representative").select(
        "query_hash", "cluster_id"
    )
    # Safe to broadcast: there is only one representative per cluster.
    queries = history.queries.withColumn("query_hash", digest("query_text")).join(
        broadcast(representatives), "query_hash"
    )
    workload = (
        user_queries(filter_successful(history.with_tables(queries=queries)))
        .groupBy(
            "cluster_id", "cube_name", "query_language", "query_hash", "query_text"
        )
        .agg(F.max("query_id").alias("source_query_id"))
    )
    return write_table(workload, output, "representative_workload")


def _deterministic_mean(value: Column) -> Column:
    """Return a mean aggregate that uses fixed-point arithmetic, so the result is independent of summation order."""
    return avg(value.cast("decimal(28,16)")).cast("double")


def _standardize_features(query_stats: DataFrame, num_partitions: int) -> DataFrame:
    """Add the z-score of each log-transformed feature, then repartition and sort deterministically.

    K-means samples its initial centroids per partition, so reproducibility requires fixed partitioning and row order.
    """
    log_features = {
        name: log1p(feature) for name, feature in zip(_SCALED_COLUMNS, _FEATURE_COLUMNS)
    }
    means = query_stats.agg(*map(_deterministic_mean, log_features.values())).first()
    deviations = {
        name: value - (mean or 0)
        for (name, value), mean in zip(log_features.items(), means)
    }
    stddevs = query_stats.agg(
        *(
            sqrt(_deterministic_mean(deviation**2)).alias(name)
            for name, deviation in deviations.items()
        )
    ).first()
    z_scores = {
        name: deviation / stddevs[name] if stddevs[name] else lit(0.0)
        for name, deviation in deviations.items()
    }
    return (
        query_stats.withColumns(z_scores)
        .repartition(num_partitions, "query_hash")
        .sortWithinPartitions("query_hash")
    )


def _assign_clusters(points: DataFrame, kmeans: KMeans) -> DataFrame:
    if points.select(*_SCALED_COLUMNS).distinct().limit(2).count() < 2:
        return points.withColumn("cluster_id", lit(0))
    vectors = points.withColumn("features", array_to_vector(array(*_SCALED_COLUMNS)))
    model = kmeans.fit(vectors)
    if model.summary.numIter >= kmeans.getMaxIter():
        _LOG.warning(
            "The clusters had not converged after %d iterations.", kmeans.getMaxIter()
        )
    return checkpoint(model.transform(vectors).drop("features"))


def _fill_empty_clusters(clustered: DataFrame, num_clusters: int) -> DataFrame:
    """Fill each cluster that k-means left empty with the point farthest from its current centroid."""
    point = struct(*_SCALED_COLUMNS)
    used_ids = {
        row.cluster_id for row in clustered.select("cluster_id").distinct().collect()
    }
    for empty_id in sorted(set(range(num_clusters)) - used_ids):
        cluster_stats = (
            _with_centroid_distance(clustered)
            .groupBy("cluster_id")
            .agg(
                F.max(struct("distance", *_SCALED_COLUMNS)).alias("farthest"),
                (F.min(point) != F.max(point)).alias("varied"),
            )
        )
        (farthest,) = cluster_stats.where("varied").agg(F.max("farthest")).first()
        if farthest is None:
            break
        is_farthest = point == struct(
            *(lit(farthest[name]).alias(name) for name in _SCALED_COLUMNS)
        )
        clustered = clustered.withColumn(
            "cluster_id", when(is_farthest, empty_id).otherwise(col("cluster_id"))
        )
    return clustered


def _with_centroid_distance(clustered: DataFrame) -> DataFrame:
    """Add each point's squared ``distance`` to its cluster centroid. Broadcasts one row per cluster."""
    centroid = struct(
        *(_deterministic_mean(col(name)).alias(name) for name in _SCALED_COLUMNS)
    )
    centroids = clustered.groupBy("cluster_id").agg(centroid.alias("mean"))
    squared_distance = sum(
        (col(name) - col("mean")[name]) ** 2 for name in _SCALED_COLUMNS
    )
    return (
        clustered.join(broadcast(centroids), "cluster_id")
        .withColumn("distance", squared_distance)
        .drop("mean")
    )
