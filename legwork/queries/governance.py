"""Data governance reports over a company's catalog export and lineage log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from legwork.governance import documentation, lineage
from legwork.sources.datasets import read_dataset


def catalog_table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table with its column count, tag count and last write time."""
    names = ("catalog_columns", "catalog_tags", "lineage_log")
    return documentation.catalog_inventory(
        *[read_dataset(spark, data_dir, name) for name in names]
    )


def documentation_coverage(
    spark: SparkSession,
    data_dir: str,
    schemas: Sequence[str] = documentation.GOVERNED_LAYERS,
) -> DataFrame:
    """Return the percentage of documented columns per table (silver and gold by default)."""
    columns = read_dataset(spark, data_dir, "catalog_columns")
    return documentation.documentation_coverage(columns, schemas)


def tag_report(
    spark: SparkSession,
    data_dir: str,
    catalog: str = "aviacao",
    schemas: Sequence[str] = documentation.GOVERNED_LAYERS,
) -> DataFrame:
    """List the table tags in one catalog (silver and gold by default)."""
    return documentation.tag_report(
        read_dataset(spark, data_dir, "catalog_tags"), catalog, schemas
    )


def tag_policy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver and gold tables with a missing or empty required tag, or a wrong layer tag."""
    columns = read_dataset(spark, data_dir, "catalog_columns")
    return documentation.find_tag_violations(
        columns, read_dataset(spark, data_dir, "catalog_tags")
    )


def column_comment_inheritance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose comments for undocumented columns based on their direct upstream tables."""
    columns = read_dataset(spark, data_dir, "catalog_columns")
    return documentation.propose_comments(
        columns, _load_lineage_graph(spark, data_dir).edges
    )


def lineage_recent_edges(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "aviacao.",
    as_of: date | None = None,
    days: int = 7,
) -> DataFrame:
    """Return the table and file lineage edges into one catalog over the last `days` days."""
    return lineage.get_recent_edges(
        read_dataset(spark, data_dir, "lineage_log"), prefix, as_of, days
    )


def lineage_downstream_impact(
    spark: SparkSession, data_dir: str, start: str = "aviacao.bronze.etapas"
) -> DataFrame:
    """Return all downstream tables that depend on `start`, directly or transitively."""
    return _load_lineage_graph(spark, data_dir).downstream_impact(start)


def lineage_upstream_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each gold table's full upstream lineage back to the tables ingested from files."""
    return _load_lineage_graph(spark, data_dir).upstream_provenance()


def lineage_rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all tables into topological levels for a rebuild, flagging those blocked by cycles."""
    return _load_lineage_graph(spark, data_dir).rebuild_order()


def _load_lineage_graph(spark: SparkSession, data_dir: str) -> lineage.LineageGraph:
    return lineage.LineageGraph(read_dataset(spark, data_dir, "lineage_log"))
