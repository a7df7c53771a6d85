"""K-means clustering in which each centre is exactly the mean of its assigned points.

MLlib's implementation uses a single initialization, which often converges to a poor local optimum,
and it can leave clusters empty. Here multiple initializations share each pass over the data. Each
is seeded with k-means++ and runs a few iterations of Lloyd's algorithm, then the best one runs to
convergence. Every iteration scans all points, and only centres are collected to the driver.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.workspace import materialize

# Clustering has converged once at most this fraction of points would be reassigned.
CONVERGENCE_TOLERANCE = 0.005

_NUM_INITS = 16
_TRIAL_ITERATIONS = 4
_MOST_STEPS = 1_000


class _IterationResult(NamedTuple):
    """Non-empty cluster means and convergence metrics for one initialization after an iteration."""

    means: np.ndarray
    cost: float
    moved_share: float


def k_means(df: DataFrame, point_col: str, k: int) -> DataFrame:
    """Add a zero-based `cluster_id` and the `distance` from the `point_col` array to its centre.

    No cluster is empty if there are enough distinct points, and identical points share a cluster.
    """
    df = materialize(df)
    if df.isEmpty():
        return df.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})
    points = materialize(df.groupBy(F.col(point_col).alias("point")).count())
    centres = _best_start(points, k)
    prev_centres = None
    for _ in range(_MOST_STEPS):
        (result,) = _lloyd_step(points, [centres], prev_centres)
        if len(result.means) < len(centres):
            (centres,), prev_centres = (
                _init_centres(points, [result.means], len(centres)),
                None,
            )
        elif result.moved_share > CONVERGENCE_TOLERANCE:
            centres, prev_centres = result.means, centres
        else:
            # The current centres are the means of the points assigned to the previous centres.
            dist = F.sqrt(
                F.get(
                    _squared_distances(point_col, _centres_literal(centres)),
                    "cluster_id",
                )
            )
            assigned = df.withColumn(
                "cluster_id", _nearest_centre(point_col, prev_centres)
            )
            return assigned.withColumn("distance", dist)
    raise RuntimeError(f"the clusters did not settle in {_MOST_STEPS} passes")


def _best_start(points: DataFrame, k: int) -> np.ndarray:
    inits = _init_centres(points, [np.zeros(0)] * _NUM_INITS, k)
    for _ in range(_TRIAL_ITERATIONS):
        results = _lloyd_step(points, inits)
        inits = [result.means for result in results]
    return _init_centres(
        points, [min(results, key=lambda result: result.cost).means], k
    )[0]


def _init_centres(
    points: DataFrame, inits: list[np.ndarray], k: int
) -> list[np.ndarray]:
    """Extend all initializations to the same number of centres, at most `k`, using k-means++.

    Points are weighted by squared distance to their nearest centre. Weighted sampling picks the
    point with the smallest exponential variate, using each point's weight as the rate.
    """
    while len(inits[0]) < k:
        uniform = (
            F.pmod(F.xxhash64("point", "start", F.size("centres")), 2**32) + 1
        ) / (2**32 + 1)
        min_sq_distance = F.coalesce(
            F.array_min(_squared_distances("point", "centres")), F.lit(1.0)
        )
        sampled = sorted(
            _explode_by_init(points, inits)
            .withColumn(
                "clock", F.try_divide(-F.log(uniform), F.col("count") * min_sq_distance)
            )
            .groupBy("start")
            .agg(F.min_by("point", "clock").alias("point"))
            .collect()
        )
        if any(row.point is None for row in sampled):
            break
        inits = [
            np.array([*centres, row.point]) for centres, row in zip(inits, sampled)
        ]
    return inits


def _lloyd_step(
    points: DataFrame, inits: list[np.ndarray], prev_centres: np.ndarray | None = None
) -> list[_IterationResult]:
    count, cluster = F.col("count"), F.col("cluster")
    prev_cluster = (
        F.lit(-1) if prev_centres is None else _nearest_centre("point", prev_centres)
    )
    sums = [F.sum(count * F.col("point")[axis]) for axis in range(inits[0].shape[1])]
    stats = sorted(
        _explode_by_init(points, inits)
        .withColumn("distances", _squared_distances("point", "centres"))
        .withColumn("cluster", _argmin("distances"))
        .groupBy("start", "cluster")
        .agg(
            F.sum(count).alias("size"),
            F.sum(count * F.array_min("distances")).alias("cost"),
            F.sum(F.when(cluster == prev_cluster, 0).otherwise(count)).alias("moved"),
            F.array(*sums).alias("sums"),
        )
        .collect()
    )

    def build_result(init_id: int) -> _IterationResult:
        _, _, sizes, costs, moved, sums = map(
            np.array, zip(*(r for r in stats if r[0] == init_id))
        )
        return _IterationResult(
            sums / sizes[:, None], costs.sum(), moved.sum() / sizes.sum()
        )

    return [build_result(init_id) for init_id in range(len(inits))]


def _explode_by_init(points: DataFrame, inits: list[np.ndarray]) -> DataFrame:
    exploded_inits = F.posexplode(F.array(*map(_centres_literal, inits))).alias(
        "start", "centres"
    )
    return points.select("point", "count", exploded_inits)


def _centres_literal(centres: np.ndarray) -> Column:
    """Encode the centres as a single literal to avoid one JVM call per coordinate."""
    return F.from_json(F.lit(str(centres.tolist())), "array<array<double>>")


def _nearest_centre(point_col: str, centres: np.ndarray) -> Column:
    return _argmin(_squared_distances(point_col, _centres_literal(centres)))


def _argmin(distances: Column | str) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(point_col: str, centres: Column | str) -> Column:
    def squared_distance(centre: Column) -> Column:
        squared_diffs = F.zip_with(point_col, centre, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(centres, squared_distance)
