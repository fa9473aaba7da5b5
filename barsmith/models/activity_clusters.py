"""Cluster symbols by their intraday trading activity."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    expr,
    get,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from barsmith.functions.times import interval_floor_div
from barsmith.operators.sessions import with_session
from barsmith.operators.ticks import distinct_ticks, is_valid_tick
from barsmith.sources.scratch import materialize

SLICES = 8

_MAX_ITERATIONS = 200


def activity_profiles(
    ticks: DataFrame, sessions: DataFrame, min_ticks: int = 20
) -> DataFrame:
    """Compute each symbol's ``profile``: its share of trades in each eighth of regular hours."""
    reg_open = col("reg_open")
    bucket = interval_floor_div(
        (col("ts") - reg_open) * SLICES, col("reg_close") - reg_open
    )
    fractions_sql = ", ".join(f"count_if(part = {i}) / count(*)" for i in range(SLICES))
    return (
        with_session(distinct_ticks(ticks.where(is_valid_tick())), sessions)
        .withColumn("part", bucket)
        .groupBy("symbol")
        .agg(expr("count(*) AS tick_count"), expr(f"array({fractions_sql}) AS profile"))
        .where(col("tick_count") >= min_ticks)
    )


def cluster_profiles(
    profiles: DataFrame, k: int = 4, tolerance: float = 0.008
) -> DataFrame:
    """Add each profile's k-means ``cluster`` and its ``distance`` from that cluster's centroid.

    Each iteration is one Spark aggregation that returns ``k`` centroids. Iteration stops when no
    centroid moves by more than ``tolerance``, so a profile's assigned centroid is at most
    ``2 * tolerance`` farther away than its nearest one. Unlike MLlib's k-means, this never leaves
    a cluster empty and does not depend on partitioning. Clusters are numbered in order of their
    minimum symbol.
    """
    profiles = materialize(profiles, "profiles")
    centroids = _seed_centres(profiles, k)
    k = len(centroids)
    if not k:
        return profiles.selectExpr(
            "*", "int(NULL) AS cluster", "double(NULL) AS distance"
        )

    for _ in range(_MAX_ITERATIONS):
        assigned = profiles.withColumn("nearest", _nearest_centroid(centroids))
        clusters = _compute_centroids(assigned)
        means = np.array([row.mean for row in clusters])
        if len(clusters) < k:
            centroids = np.vstack(
                [means, _find_farthest_profile(profiles, means).profile]
            )
            continue
        centroid_ids = [row.centre for row in clusters]
        if np.linalg.norm(means - centroids[centroid_ids], axis=1).max() <= tolerance:
            break
        centroids = means
    else:
        raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} steps")

    cluster_id = (
        array_position(lit(centroid_ids), col("nearest.centre")).cast("int") - 1
    )
    return (
        assigned.withColumn("cluster", cluster_id)
        .withColumn("distance", get(array(*map(_distance, means)), "cluster"))
        .drop("nearest")
    )


def _distance(centre: np.ndarray) -> Column:
    squared_diffs = (
        f"pow(profile[{i}] - {fraction:.17e}, 2)" for i, fraction in enumerate(centre)
    )
    return expr(f"sqrt({' + '.join(squared_diffs)})")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the ``distance`` to the nearest centroid and its index, ``centre``."""
    candidates = (
        struct(_distance(centroid).alias("distance"), lit(i).alias("centre"))
        for i, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))


def _compute_centroids(assigned: DataFrame) -> list:
    """Collect cluster means, sorted by minimum symbol. Decimal sums do not depend on row order."""
    means = ", ".join(
        f"double(avg(cast(profile[{i}] AS decimal(18, 17))))" for i in range(SLICES)
    )
    clusters = assigned.groupBy("nearest.centre").agg(
        expr(f"array({means}) AS mean"), F.min("symbol").alias("least_symbol")
    )
    return sorted(clusters.collect(), key=lambda row: row.least_symbol)


def _find_farthest_profile(profiles: DataFrame, centroids: np.ndarray) -> Row:
    return profiles.orderBy(
        _nearest_centroid(centroids)["distance"].desc(), "symbol"
    ).first()


def _seed_centres(profiles: DataFrame, k: int) -> np.ndarray:
    """Sample up to ``k`` distinct initial centroids from all profiles using k-means++.

    Each profile is weighted by its squared distance to the nearest centroid chosen so far.
    Sampling picks the smallest exponential variate. The variates are derived from symbol hashes,
    so the result is deterministic.
    """
    centroids = np.empty((0, SLICES))
    for i in range(k):
        uniform = (pmod(xxhash64("symbol", lit(i)), 2**32) + 1) / (2**32 + 1)
        weight = _nearest_centroid(centroids)["distance"] ** 2 if i else lit(1.0)
        sampled_row = (
            profiles.where(weight > 0).orderBy(-log(uniform) / weight, "symbol").first()
        )
        if sampled_row is None:
            break
        centroids = np.vstack([centroids, sampled_row.profile])
    return centroids
