"""Test that the skew-safe operators return the same results as their naive equivalents."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from epiledger.ingest import resends
from epiledger.operators import ordering
from epiledger.operators.components import connected_components
from epiledger.operators.skew import (
    ROWS_PER_SALT_SETTING,
    lookup_join,
    with_group_aggregates,
)
from epiledger.sources.tables import DAILY_LINES
from tests.helpers import assert_same_rows, settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with about half its rows in one group, mostly with tied scores."""
    rng = random.Random(3)
    rows = [
        (row_id, rng.choice([7, rng.randrange(20)]), rng.choice([0, 0, row_id % 9 - 3]))
        for row_id in range(600)
    ]
    return spark.createDataFrame(rows, "id int, team int, score int")


def test_global_row_number(skewed, as_if_huge):
    order_by = [F.desc("score"), "id"]
    assert_same_rows(
        ordering.with_global_row_number(skewed, order_by, "position"),
        skewed.withColumn("position", F.row_number().over(Window.orderBy(*order_by))),
    )


@pytest.mark.parametrize("group_by", [[], ["team"]])
def test_ordered_scan_across_partitions(skewed, as_if_huge, group_by):
    window = Window.partitionBy(*group_by).orderBy("id")
    nullable_score = F.nullif("score", F.lit(0))
    assert_same_rows(
        ordering.ordered_scan(
            skewed, group_by, ["id"], {"sum": F.col("score")}, {"next": nullable_score}
        ),
        skewed.select(
            "*", F.sum("score").over(window), F.lead(nullable_score).over(window)
        ),
    )


def test_rank_with_ties_across_partitions(skewed, as_if_huge):
    window = Window.partitionBy("team").orderBy(F.desc("score"))
    assert_same_rows(
        ordering.with_descending_rank(skewed, ["team"], "score", "id", "rank"),
        skewed.withColumn("rank", F.rank().over(window)),
    )


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group_avoids_shuffling_whole_group_to_one_task(
    spark, as_if_huge, count
):
    df = spark.range(6000).withColumn("team", (F.col("id") % 6 == 0).cast("int"))
    top_n_df = ordering.top_n_per_group(df, ["team"], [F.desc("id")], count, "place")
    row_number = F.row_number().over(Window.partitionBy("team").orderBy(F.desc("id")))
    assert_same_rows(
        top_n_df, df.withColumn("place", row_number).where(F.col("place") <= count)
    )
    plan = top_n_df._jdf.queryExecution().executedPlan().toString()
    assert f"{count}, Partial" in plan if count <= 1000 else "row_number" not in plan


def test_group_aggregates(skewed, as_if_huge):
    window = Window.partitionBy("team")
    assert_same_rows(
        with_group_aggregates(
            skewed, ["team"], "id", sum=(F.sum, "score"), first=(F.min, "id")
        ),
        skewed.select(
            "team", "id", "score", F.sum("score").over(window), F.min("id").over(window)
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_join(spark, skewed, as_if_huge, how):
    df = skewed.withColumn("team", F.when(F.col("id") % 4 > 0, F.col("team")))
    names = [(n, f"team {n}") for n in range(5, 30)]
    lookup_df = spark.createDataFrame(names, "team int, name string")
    assert_same_rows(
        lookup_join(df, lookup_df, ["team"], how), df.join(lookup_df, "team", how)
    )


@pytest.mark.parametrize("key", [1, None])
def test_lookup_join_distributes_identical_rows_across_partitions(
    spark, as_if_huge, key
):
    df = spark.createDataFrame([(key,)] * 32_000, "key int").repartition(8)
    lookup_df = spark.createDataFrame([(1, 2)], "key int, value int")
    joined = lookup_join(df, lookup_df, ["key"], "left")
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 32_000 and max(partition_sizes) <= 16_000


@pytest.mark.parametrize("links_per_block", [150, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_block):
    rng = np.random.default_rng(5)
    path_nodes = rng.permutation(200).tolist()
    edges = list(zip(path_nodes, path_nodes[1:]))
    edges += [(600, leaf) for leaf in range(300, 900)]
    edges += [tuple(pair) for pair in rng.integers(1000, 1200, (130, 2)).tolist()]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    edges_df = spark.createDataFrame(rng.permutation(edges).tolist(), "a int, b int")
    assert_same_rows(
        connected_components(edges_df.repartition(8), links_per_block), expected
    )


def test_find_resent_files_handles_hash_collisions(spark, awkward_dir, monkeypatch):
    lines = DAILY_LINES.read(spark, awkward_dir)
    expected = resends.find_resent_files(lines).collect()
    real_hash = resends._line_hash
    monkeypatch.setattr(
        resends, "_line_hash", lambda seed: real_hash(seed) if seed else F.lit(0)
    )
    assert_same_rows(resends.find_resent_files(lines), expected)


def test_lookup_join_salts_estimated_hot_key_without_losing_rows(spark, as_if_huge):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(90_000).select("id", key)
    lookup_df = spark.range(90_000).toDF("key")
    with settings(spark, {ROWS_PER_SALT_SETTING: "4000"}):
        joined = lookup_join(df, lookup_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        joined = joined.toPandas()
    assert sorted(joined.id) == list(range(90_000))
    assert joined[joined.key == 0].task.value_counts().max() < 15_000
