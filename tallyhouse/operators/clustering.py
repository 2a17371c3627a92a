"""Deterministic k-means for low-dimensional data.

A single random start often converges to a poor local optimum, and Spark's own initialisation
depends on partitioning. This module samples multiple k-means++ starts by hash and fits them
together, so they share each pass over the data. Points stay distributed; only centroids are
collected to the driver.
"""

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_STARTS = 24
MOST_PASSES = 1_000

# A start has converged once at most this fraction of the points would change cluster.
CONVERGENCE_TOLERANCE = 0.001

# Means are rounded to this many decimals so that summation order cannot affect the result.
DECIMALS = 12


def k_means(points: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Add each point's ``cluster``, numbered from 1 by descending mean of the first column.

    Each column is first scaled by its standard deviation. There are fewer than ``k`` clusters only
    if there are fewer distinct points. ``points`` is read many times and should be materialised.

    Raises:
        ArithmeticError: The clusters have not converged after ``MOST_PASSES`` iterations.
    """
    stat_exprs = (
        F.struct(F.min(name), F.max(name), F.stddev_pop(name)) for name in columns
    )
    count, *column_stats = points.agg(F.count("*"), *stat_exprs).first()
    if count == 0:
        return points.withColumn("cluster", F.lit(1))
    features = [
        (F.col(name) - low) / (_round_significant_digits(stddev) if low < high else 1.0)
        for name, (low, high, stddev) in zip(columns, column_stats)
    ]
    scaled = points.withColumn("point", F.array(*features))

    centroids, means = _fit_best_centroids(
        scaled, _init_centroids(scaled, k), CONVERGENCE_TOLERANCE * count
    )
    cluster_order = sorted(
        range(len(means)), key=lambda i: (-means[i][0], *means[i][1:])
    )
    labels = F.lit([cluster_order.index(i) + 1 for i in range(len(means))])
    assigned = _with_nearest_centroid(
        scaled.withColumn("start", F.lit(0)), "nearest", {0: centroids}
    )
    return assigned.select(
        *points.columns, labels[F.col("nearest.index")].alias("cluster")
    )


def _init_centroids(points: DataFrame, k: int) -> dict[int, np.ndarray]:
    """Sample k-means++ centroids, weighting points by squared distance to the nearest centroid.

    Each point draws an exponential sampling key with its weight as the rate. The smallest key is
    selected, so the weighted sampling needs only an aggregation.
    """
    centroids = {}
    for step in range(k):
        candidates = _explode_starts(points, range(NUM_STARTS))
        weight = F.lit(1.0)
        if centroids:
            candidates = _with_nearest_centroid(candidates, "nearest", centroids)
            weight = F.col("nearest.distance")
        sample_key = (
            -F.log(F.xxhash64("start", F.lit(step), "point") / 2.0**64 + 0.5) / weight
        )
        sampled = (
            candidates.filter(weight > 0)
            .groupBy("start")
            .agg(F.min_by("point", sample_key))
        )
        centroids |= {
            start: np.array([*centroids.get(start, ()), point])
            for start, point in sampled.collect()
        }
    return centroids


def _fit_best_centroids(
    points: DataFrame, centroids: Mapping[int, np.ndarray], max_reassigned: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm per start and return the lowest-cost centroids and cluster means."""
    prev_centroids, converged = centroids, []
    mean_expr = F.array(
        *(F.avg(F.col("point")[dim]) for dim in range(centroids[0].shape[1]))
    )
    for iteration in range(MOST_PASSES):
        assigned = _with_nearest_centroid(
            _explode_starts(points, centroids), "before", prev_centroids
        )
        clusters = _with_nearest_centroid(assigned, "now", centroids).groupBy(
            "start", "now.index"
        )
        agg_exprs = (
            mean_expr,
            F.sum("now.distance"),
            F.expr("count_if(now.index != before.index)"),
        )
        means = {start: coords.copy() for start, coords in centroids.items()}
        totals = {start: np.zeros(3) for start in centroids}
        for start, index, mean, cost, num_reassigned in clusters.agg(
            *agg_exprs
        ).collect():
            means[start][index] = np.round(mean, DECIMALS)
            totals[start] += 1, cost, num_reassigned
        for start, (num_nonempty, cost, num_reassigned) in totals.items():
            if iteration and num_reassigned <= max_reassigned:
                converged.append(
                    (
                        -num_nonempty,
                        _round_significant_digits(cost),
                        start,
                        prev_centroids[start],
                        centroids[start],
                    )
                )
                del means[start]
        if not means:
            return min(converged)[3:]
        prev_centroids, centroids = centroids, means
    raise ArithmeticError(f"the clusters did not settle in {MOST_PASSES} passes")


def _explode_starts(points: DataFrame, starts: Iterable[int]) -> DataFrame:
    return points.select(
        "point", F.explode(F.lit(np.array(list(starts), np.int32))).alias("start")
    )


def _with_nearest_centroid(
    points: DataFrame, name: str, centroids: Mapping[int, np.ndarray]
) -> DataFrame:
    """Add the squared ``distance`` and ``index`` of the nearest centroid for each row's start."""
    k, num_dims = next(iter(centroids.values())).shape
    all_centroids = np.zeros((NUM_STARTS, k, num_dims))
    all_centroids[list(centroids)] = list(centroids.values())

    def build_distance_struct(index: int) -> str:
        offset = f"(start * {k} + {index}) * {num_dims}"
        squared_diffs = (
            f"pow(point[{dim}] - centres[{offset} + {dim}], 2)"
            for dim in range(num_dims)
        )
        return f"struct({' + '.join(squared_diffs)} AS distance, {index} AS index)"

    # A single array literal is not inlined in generated code, so every pass can reuse that code.
    centroid_array = F.expr(
        f"array({', '.join(f'{value!r}D' for value in all_centroids.ravel().tolist())})"
    )
    nearest = F.expr(
        f"array_min(array({', '.join(map(build_distance_struct, range(k)))}))"
    )
    return points.withColumn("centres", centroid_array).withColumn(name, nearest)


def _round_significant_digits(value: float) -> float:
    return float(f"{value:.9g}")
