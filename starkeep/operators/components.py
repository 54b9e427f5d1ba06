"""Connected components by randomised contraction.

In each iteration, every node picks as its leader the node with the lowest random priority among
itself and its neighbours, and edges are rewritten to connect leaders. The graph shrinks by a
constant factor per iteration regardless of topology, so even a long chain takes O(log n) iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.operators.joins import Lookup, join_lookups, skew_join
from starkeep.sources.scratch import materialize, scratch_tables


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add `component`, a node ID that two rows share if and only if their nodes are connected.

    `edges` has the bigint columns `source` and `target` and is treated as undirected.
    """
    with scratch_tables(df.sparkSession) as write_scratch:
        leader_dfs = []
        while not leader_dfs or not edges.isEmpty():
            leader_dfs.append(
                write_scratch(_choose_leaders(edges, seed=len(leader_dfs)))
            )
            edges = write_scratch(_contract(edges, leader_dfs[-1]))

        roots_df = leader_dfs.pop()
        for leaders_df in reversed(leader_dfs):
            roots_df = write_scratch(_map_to_leaders(leaders_df, "leader", roots_df))
        roots_df = materialize(roots_df)
    return _map_to_leaders(
        df.withColumn("component", F.col(node_col)), "component", roots_df
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = ("source", "target")
    priorities = [F.xxhash64(F.lit(seed), col) for col in endpoints]
    candidates_df = edges.select(
        F.explode(F.array(*endpoints)).alias("node"),
        F.when(priorities[0] <= priorities[1], edges.source)
        .otherwise(edges.target)
        .alias("offer"),
        F.least(*priorities).alias("priority"),
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("offer", "priority").alias("leader")
    )


def _contract(edges: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Map edge endpoints to their leaders, dropping self-loops and duplicate edges."""
    lookups = [
        Lookup(leaders_df.toDF(col, f"{col}_leader"), [col])
        for col in ("source", "target")
    ]
    leader_edges = join_lookups(edges, lookups).where("source_leader != target_leader")
    return leader_edges.selectExpr(
        "least(source_leader, target_leader) AS source",
        "greatest(source_leader, target_leader) AS target",
    ).distinct()


def _map_to_leaders(df: DataFrame, node_col: str, leaders_df: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its leader, leaving unmatched nodes unchanged."""
    joined_df = skew_join(df, leaders_df.toDF(node_col, "_leader"), [node_col], "left")
    return joined_df.withColumn(node_col, F.coalesce("_leader", node_col)).drop(
        "_leader"
    )
