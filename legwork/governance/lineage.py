"""Table lineage derived from a log with one event per table or file read."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_sub,
    isnotnull,
    lit,
    split_part,
    when,
)

from legwork.functions.text import is_filled
from legwork.operators.columns import filter_nonblank_keys
from legwork.operators.graph import (
    find_reachable_nodes,
    reverse_edges,
    compute_topological_levels,
)
from legwork.operators.joins import join_lookup
from legwork.operators.sets import distinct_keys_across_columns
from legwork.sources.frames import materialize, create_literal_df

SOURCE = "source_table_full_name"
TARGET = "target_table_full_name"

# Placeholder source label for tables loaded from a file.
FILE_SOURCE = "(arquivo no volume)"


def edge_display_columns() -> list[Column]:
    """Return an event's source and target as the report columns `origem` and `destino`."""
    source = when(is_filled(SOURCE), col(SOURCE)).otherwise(FILE_SOURCE)
    return [source.alias("origem"), col(TARGET).alias("destino")]


def get_recent_edges(
    lineage_df: DataFrame,
    prefix: str,
    as_of: date | None = None,
    lookback_days: int = 7,
) -> DataFrame:
    """Return distinct edges into tables under `prefix` for `as_of` and the prior `lookback_days`.

    `as_of` defaults to the latest event date, which is collected first so that the date filter can
    be pushed down to the scan.
    """
    end_date = lit(as_of or lineage_df.agg(F.max("event_date")).first()[0]).cast("date")
    in_period = col("event_date").between(date_sub(end_date, lookback_days), end_date)
    recent_df = lineage_df.filter(in_period & col(TARGET).startswith(prefix))
    return (
        recent_df.select(*edge_display_columns())
        .distinct()
        .orderBy("destino", "origem")
    )


def get_last_write_times(lineage_df: DataFrame) -> DataFrame:
    """Return the latest write time (`last_written`) of each target table (`table_full_name`)."""
    by_table = lineage_df.filter(isnotnull(TARGET)).groupBy(
        col(TARGET).alias("table_full_name")
    )
    return by_table.agg(F.max("event_time").alias("last_written"))


class LineageGraph:
    """A graph of distinct source-target pairs, materialized so traversals do not rescan the log."""

    def __init__(self, lineage_df: DataFrame):
        by_edge = lineage_df.groupBy(
            col(SOURCE).alias("source"), col(TARGET).alias("target")
        )
        self._pairs = materialize(
            by_edge.agg(F.max("event_time").alias("last_seen"))
        ).rows

    @property
    def edges(self) -> DataFrame:
        """Distinct table-to-table edges as `source` and `target`, excluding self-loops."""
        edges_df = self._pairs.select("source", "target")
        return filter_nonblank_keys(edges_df, "source", "target").filter(
            "source != target"
        )

    def downstream_impact(self, table: str) -> DataFrame:
        """Return all tables transitively downstream of `table`, with `hops` and `via` columns."""
        return _find_reachable_tables(self.edges, table)

    def upstream_of(self, table: str) -> DataFrame:
        """Return all tables transitively upstream of `table`, with `hops` and `via` columns."""
        return _find_reachable_tables(reverse_edges(self.edges), table)

    def upstream_provenance(self, layer: str = "gold") -> DataFrame:
        """Return the ancestors of each table in `layer`, with file source flag and last write."""
        in_layer = split_part("target", lit("."), lit(2)) == layer
        start_nodes_df = (
            self.edges.filter(in_layer).selectExpr("target AS start").distinct()
        )
        writes_df = self._pairs.groupBy(col("target").alias("node")).agg(
            bool_or(~is_filled("source")).alias("from_file"),
            F.max("last_seen").alias("last_written"),
        )
        ancestors_df = find_reachable_nodes(reverse_edges(self.edges), start_nodes_df)
        return join_lookup(ancestors_df, writes_df, ["node"]).select(
            col("start").alias(f"{layer}_table"),
            col("node").alias("ancestor"),
            "hops",
            col("from_file").eqNullSafe(True).alias("from_file"),
            "last_written",
        )

    def rebuild_order(self) -> DataFrame:
        """Return each table's topological level (`wave`), which comes after all of its sources.

        Tables in or downstream of a cycle are marked `blocked`.
        """
        nodes_df = distinct_keys_across_columns(
            self._pairs, ["source", "target"], "node"
        )
        levels_df = compute_topological_levels(self.edges, nodes_df)
        return levels_df.selectExpr(
            "node AS table_full_name", "wave", "wave IS NULL AS blocked"
        )


def _find_reachable_tables(edges_df: DataFrame, table: str) -> DataFrame:
    start_df = create_literal_df(edges_df.sparkSession, [(table,)], "start string")
    return find_reachable_nodes(edges_df, start_df).selectExpr(
        "node AS table_full_name", "hops", "via"
    )
