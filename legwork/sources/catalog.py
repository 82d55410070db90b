"""Register tables and their metadata in the Spark catalog, and read that metadata back.

Tags are table properties whose key starts with `tag.`. Comments and tags are part of the table's
DDL statement, so a refresh cannot lose them.
"""

import hashlib
import json
import logging
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from legwork.functions.text import quoted
from legwork.sources.datasets import SCHEMAS
from legwork.sources.frames import create_literal_df

logger = logging.getLogger(__name__)

BATCH = "_batch"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_TAG_PREFIX = "tag."
_DEFINITION_PROPERTY = "legwork.definition"
_catalog_lock = threading.Lock()


@dataclass(frozen=True)
class Table:
    """A table's name, catalog metadata and optional partition column.

    The partition column must hold integers, dates or timestamps at midnight.
    """

    layer: str
    name: str
    comment: str = field(default="", compare=False)
    column_comments: Mapping[str, str] = field(default_factory=dict, compare=False)
    tags: Mapping[str, str] = field(default_factory=dict, compare=False)
    partitioned_by: str | None = field(default=None, compare=False)

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def identifier(self) -> str:
        """The quoted, schema-qualified name for use in SQL."""
        return f"{quoted(self.layer)}.{quoted(self.name)}"


def register_external_table(
    spark: SparkSession, table: Table, schema: StructType, folder: str
) -> None:
    """Register an external table over all Parquet files under a folder.

    If the schema and metadata are unchanged, only the location is updated, in a single statement,
    so readers see either the old rows or the new ones.
    """
    column_ddl = ", ".join(
        f"{quoted(column.name)} {column.dataType.simpleString()}{_column_comment_clause(table, column.name)}"
        for column in schema
    )
    definition_hash = hashlib.sha256(
        f"{column_ddl}{_table_metadata_clauses(table)}".encode()
    ).hexdigest()
    with _catalog_lock:
        existing = _describe_table_if_exists(spark, table)
        if (
            existing
            and existing.get("table_properties", {}).get(_DEFINITION_PROPERTY)
            == definition_hash
        ):
            spark.sql(
                f"ALTER TABLE {table.identifier} SET LOCATION {_sql_string_literal(folder)}"
            )
            return
        _drop_catalog_entry(spark, table, existing)
        spark.sql(
            f"CREATE TABLE {table.identifier} ({column_ddl}) USING parquet"
            " OPTIONS (recursiveFileLookup true)"
            f" LOCATION {_sql_string_literal(folder)}{_table_metadata_clauses(table, {_DEFINITION_PROPERTY: definition_hash})}"
        )


def expose_batches(
    spark: SparkSession,
    table: Table,
    schema: StructType,
    folder: str,
    since: Mapping[str, str],
    last: str | None,
) -> None:
    """Register a view over a folder partitioned by batch and by the table's partition column.

    Each partition includes the batches from its entry in `since`, if any, through `last`. Without
    `last`, the view is empty. All partitions switch atomically, and filters on the partition column
    still allow partition pruning.
    """
    select_list = ", ".join(
        f"CAST({quoted(column.name) if last else 'NULL'} AS {column.dataType.simpleString()})"
        f" AS {quoted(column.name)}"
        for column in schema
    )
    source_sql = "WHERE false"
    if last:
        source_sql = f"FROM parquet.{quoted(folder)} WHERE {BATCH} <= {_sql_string_literal(last)}"
    if last and since:
        partition_expr = (
            f"coalesce(string({quoted(table.partitioned_by)}), '{NULL_PARTITION}')"
        )
        when_clauses = " ".join(
            f"WHEN {_sql_string_literal(k)} THEN {_sql_string_literal(v)}"
            for k, v in since.items()
        )
        source_sql += (
            f" AND {BATCH} >= CASE {partition_expr} {when_clauses} ELSE '' END"
        )
    register_view(spark, table, schema.names, f"SELECT {select_list} {source_sql}")


def register_view(
    spark: SparkSession, table: Table, columns: Sequence[str], query: str
) -> None:
    """Create or replace a view with its comments and tags."""
    column_ddl = ", ".join(
        f"{quoted(name)}{_column_comment_clause(table, name)}" for name in columns
    )
    with _catalog_lock:
        existing = _describe_table_if_exists(spark, table)
        if not existing or existing["type"] != "VIEW":
            _drop_catalog_entry(spark, table, existing)
        spark.sql(
            f"CREATE OR REPLACE VIEW {table.identifier} ({column_ddl}){_table_metadata_clauses(table)}"
            f" AS {query}"
        )


def read_table(
    spark: SparkSession, table: Table, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Read a published table by its name in the catalog."""
    return spark.table(table.identifier).select(*columns)


def list_tables(spark: SparkSession, layer: str) -> DataFrame:
    """Return the `table_schema` and `table_name` of each published table in a layer."""
    return (
        spark.sql(f"SHOW TABLES IN {quoted(layer)}")
        .filter("NOT isTemporary")
        .selectExpr("namespace AS table_schema", "tableName AS table_name")
    )


def log_layer_tables(spark: SparkSession, layer: str) -> None:
    """Log a layer's table names, typically after a job has built that layer."""
    table_names = sorted(row.table_name for row in list_tables(spark, layer).collect())
    logger.info("The %s layer holds: %s", layer, ", ".join(table_names))


class CatalogExport:
    """Catalog metadata for the given tables, in the schemas used by the governance reports."""

    def __init__(self, spark: SparkSession, tables: Sequence[Table]):
        self._spark = spark
        with _catalog_lock:
            entries = [_describe_table(spark, table) for table in tables]
        self._entries = {
            (entry["catalog_name"], entry["schema_name"], entry["table_name"]): entry
            for entry in entries
        }

    def columns(self) -> DataFrame:
        """Return one row per column, using the `catalog_columns` schema."""
        rows = [
            (
                *name_parts,
                column["name"],
                position,
                column["type"]["name"],
                column.get("comment"),
            )
            for name_parts, entry in self._entries.items()
            for position, column in enumerate(entry["columns"])
        ]
        return create_literal_df(self._spark, rows, SCHEMAS["catalog_columns"])

    def tags(self) -> DataFrame:
        """Return one row per tag, using the `catalog_tags` schema plus `table_comment`."""
        rows = [
            (*name_parts, key.removeprefix(_TAG_PREFIX), value, entry.get("comment"))
            for name_parts, entry in self._entries.items()
            for key, value in entry.get("table_properties", {}).items()
            if key.startswith(_TAG_PREFIX)
        ]
        return create_literal_df(
            self._spark, rows, f"{SCHEMAS['catalog_tags']}, table_comment string"
        )


def _describe_table(spark: SparkSession, table: Table) -> dict[str, Any]:
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {table.identifier} AS JSON").first()[0]
    )


def _describe_table_if_exists(
    spark: SparkSession, table: Table
) -> dict[str, Any] | None:
    return (
        _describe_table(spark, table)
        if spark.catalog.tableExists(table.identifier)
        else None
    )


def _drop_catalog_entry(
    spark: SparkSession, table: Table, existing: Mapping[str, Any] | None
) -> None:
    """Drop the catalog entry, or ensure the schema exists if there is none. Never deletes data."""
    if existing is None:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(table.layer)}")
    elif existing["type"] == "VIEW":
        spark.sql(f"DROP VIEW {table.identifier}")
    elif existing["type"] == "EXTERNAL":
        spark.sql(f"DROP TABLE {table.identifier}")
    else:
        raise ValueError(
            f"{table} is a managed table; replacing it would delete its files."
        )


def _sql_string_literal(text: str) -> str:
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def _column_comment_clause(table: Table, column_name: str) -> str:
    comment = table.column_comments.get(column_name)
    return f" COMMENT {_sql_string_literal(comment)}" if comment else ""


def _table_metadata_clauses(
    table: Table, extra_properties: Mapping[str, str] | None = None
) -> str:
    properties = {_TAG_PREFIX + name: value for name, value in table.tags.items()}
    properties.update(extra_properties or {})
    pairs = ", ".join(
        f"{_sql_string_literal(key)} = {_sql_string_literal(value)}"
        for key, value in properties.items()
    )
    return f" COMMENT {_sql_string_literal(table.comment)}" + (
        f" TBLPROPERTIES ({pairs})" if pairs else ""
    )
