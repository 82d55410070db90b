"""Expose published tables to SQL queries in any Spark session."""

from legwork.plans import tables
from legwork.sources.catalog import CatalogExport, Table
from legwork.sources.frames import register_temp_view
from legwork.sources.warehouse import Warehouse


def register_sql_tables(warehouse: Warehouse) -> list[Table]:
    """Register all published tables in the session catalog and return them.

    Their metadata is exposed through the temporary views `catalog_columns`, `catalog_tags`,
    `table_history` and `lineage_log`.
    """
    published = [table for table in tables.ALL_TABLES if warehouse.has(table)]
    if not published:
        raise LookupError(f"No table has been published in {warehouse.root}.")
    for table in published:
        warehouse.attach(table)
    export = CatalogExport(warehouse.spark, published)
    register_temp_view(export.columns(), "catalog_columns")
    register_temp_view(export.tags(), "catalog_tags")
    register_temp_view(warehouse.history(*published), "table_history")
    register_temp_view(warehouse.lineage_log(*published), "lineage_log")
    return published
