"""Directed graph traversal by iterative joins over distinct (`source`, `target`) edges.

Each iteration is materialized before the next is planned, so query plans stay small at any depth
and losing an executor costs at most one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from legwork.operators.joins import join_lookup
from legwork.operators.sets import union_all
from legwork.sources.frames import materialize

# Each iteration joins against all earlier levels, so they are compacted once there are this many.
_MAX_UNMERGED_LEVELS = 12


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse every edge, for upstream traversal."""
    return edges.selectExpr("target AS source", "source AS target")


def find_reachable_nodes(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Run a breadth-first search from all nodes in the `start` column at once.

    Returns one row per `start` and other reachable `node`, with the minimum number of `hops` and,
    as `via`, the node's smallest predecessor on a shortest path.
    """
    frontier = start_nodes.selectExpr("start", "start AS node")
    levels: list[DataFrame] = []
    for hops in count(1):
        discovered = (
            join_lookup(
                edges, frontier.withColumnRenamed("node", "source"), ["source"], "inner"
            )
            .filter("target != start")
            .groupBy("start", col("target").alias("node"))
            .agg(lit(hops).alias("hops"), F.min("source").alias("via"))
        )
        if levels:
            discovered = discovered.join(union_all(levels), ["start", "node"], "anti")
        level = materialize(discovered)
        levels.append(level.rows)
        if level.count == 0:
            return union_all(levels)
        if len(levels) == _MAX_UNMERGED_LEVELS:
            levels = [materialize(union_all(levels).hint("rebalance")).rows]
        frontier = level.rows.select("start", "node")


def compute_topological_levels(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each `node` with its topological level, `wave`: the longest path length to it.

    Nodes on or downstream of a cycle have no longest path and get NULL.
    """
    # A node is still pending after level n if any predecessor was pending after level n - 1.
    level_dfs = [nodes.selectExpr("node", "0 AS wave")]
    remaining_edges, previous_count = edges, None
    for level in count(1):
        pending = materialize(
            remaining_edges.selectExpr("target AS node", f"{level} AS wave").distinct()
        )
        level_dfs.append(pending.rows)
        if pending.count in (0, previous_count):
            # Any node that is still pending is blocked by a cycle.
            final_level = nullif(F.max("wave"), lit(level))
            return union_all(level_dfs).groupBy("node").agg(final_level.alias("wave"))
        previous_count = pending.count
        remaining_edges = join_lookup(
            edges, pending.rows.selectExpr("node AS source"), ["source"], "semi"
        )
