"""Approximate nearest neighbour search for points in the unit ball.

Points are Z-ordered along randomly rotated axes, which tends to preserve locality, and split into
equal-sized blocks. Each point's candidate neighbours come from its own block. The search is
repeated over several orderings and the closest candidates are kept. Blocks stay balanced even with
many duplicate points, and the complexity is O(n log n).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.functions.batches import as_lists, as_matrix
from epiledger.operators.ordering import with_global_row_number
from epiledger.workspace import materialize

BLOCK_SIZE = 512


def nearest_neighbours(
    points: DataFrame, k: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each point's `k` nearest neighbours as `id`, `position`, `neighbour` and `distance`.

    `points` must have a unique string `id` and a `point` column of equal-length double arrays.
    Distances are exact and Euclidean; only the choice of neighbours is approximate.
    """
    if block_size < 2 * (k + 1):
        raise ValueError(
            f"blocks of {block_size} points are too small for {k} neighbours"
        )
    points = materialize(points)
    n = max(points.count(), 1)
    num_blocks = math.ceil(n / block_size)
    # More blocks put more neighbours across block boundaries, so add orderings to maintain recall.
    num_orderings = 2 + math.ceil(math.log2(num_blocks))

    z_value_udf = F.arrow_udf(_z_values, "binary")
    keyed = points.withColumn(
        "order", F.explode(F.sequence(F.lit(0), F.lit(num_orderings - 1)))
    )
    keyed = keyed.withColumn("z_value", z_value_udf("point", "order"))
    numbered = with_global_row_number(keyed, ["order", "z_value", "id"], "place")
    candidates = (
        numbered.select(
            F.expr(f"(place - 1) * {num_blocks} div {n}").alias("block"), "id", "point"
        )
        .groupBy("block")
        .applyInArrow(
            lambda block: _nearest_in_block(block, k),
            "id string, finds array<struct<distance: double, neighbour: string>>",
        )
    )
    sorted_candidates = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("finds")))
    )
    return (
        candidates.groupBy("id")
        .agg(F.slice(sorted_candidates, 1, k).alias("finds"))
        .select("id", F.posexplode("finds"))
        .select(
            "id", (F.col("pos") + 1).alias("position"), "col.neighbour", "col.distance"
        )
    )


def _z_values(points: pa.Array, orders: pa.Array) -> pa.Array:
    """Rotate and shift points per ordering, then bit-interleave their 16-bit coordinates."""
    coordinates = as_matrix(points)
    num_rows, num_dims = coordinates.shape
    orders = orders.to_numpy()
    for order in np.unique(orders):
        rng = np.random.default_rng(order)
        rotation, _ = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))
        rotated = coordinates[orders == order] @ rotation
        coordinates[orders == order] = (rotated + 1) / 4 + rng.random(num_dims) / 2
    quantized = (coordinates.clip(0, 1) * 0xFFFF).astype(">u2")
    bits = np.unpackbits(
        quantized.view(np.uint8).reshape(num_rows, num_dims, 2), axis=2
    )
    keys = np.packbits(bits.transpose(0, 2, 1).reshape(num_rows, 16 * num_dims), axis=1)
    return pa.array([key.tobytes() for key in keys], pa.binary())


def _nearest_in_block(block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("id")
    ids = block["id"].combine_chunks()
    points = as_matrix(block["point"].combine_chunks())
    k = min(k, len(points) - 1)
    # Squared distances minus the query point's squared norm, which does not affect the ranking.
    partial_sq_distances = (points**2).sum(axis=1) - 2 * points @ points.T
    np.fill_diagonal(partial_sq_distances, np.inf)
    nearest = np.argpartition(partial_sq_distances, k, axis=1)[:, :k]
    distances = np.linalg.norm(points[:, None] - points[nearest], axis=2)
    candidates = pa.StructArray.from_arrays(
        [distances.ravel(), ids.take(nearest.ravel())], ["distance", "neighbour"]
    )
    return pa.table({"id": ids, "finds": as_lists(candidates, len(points))})
