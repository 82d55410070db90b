"""Versioning of raw legs whose source files are republished across numbered loads.

A corrected file is delivered in full and replaces all earlier rows with the same file name.
*Deliveries* are the raw rows of all loads, with the load number in `versao`. The snapshot as of a
load contains the latest version of each file up to and including that load.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, count_if, lit, when

from legwork.functions.times import utc_now, timestamp_literal
from legwork.operators.changes import SIGN, row_differences
from legwork.operators.dedupe import dedupe_exact
from legwork.operators.joins import join_lookup
from legwork.operators.sets import explode_variants
from legwork.plans.schema import SOURCE_FILE, INGESTED_AT, SOURCE_COLUMNS, VERSION
from legwork.plans.tables import (
    CURRENT_LEGS,
    DELIVERED_LEGS,
    CURRENT_FILE_VERSIONS,
    LOAD_HISTORY,
)
from legwork.sources.catalog import register_view
from legwork.sources.frames import materialize, create_literal_df
from legwork.sources.warehouse import Warehouse

_LOAD, _ROLLBACK = "REPLACE FILES", "ROLLBACK"
_HISTORY_SCHEMA = """
    versao int, carregado_em timestamp_ntz, operacao string, arquivos_recebidos bigint,
    linhas_recebidas bigint, linhas_na_tabela bigint, edicao int"""


def union_deliveries(initial_load: DataFrame, reloads: DataFrame) -> DataFrame:
    """Union the initial load, as version 0, with the versioned reloads."""
    return initial_load.withColumn(VERSION, lit(0)).unionByName(reloads)


class Deliveries:
    """Computes changes between loads using only the republished files."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        index = materialize(
            rows.select(SOURCE_FILE, VERSION).distinct(), loads=collect_set(VERSION)
        )
        self._index = index.rows
        self.versions: list[int] = sorted(index.metrics["loads"])

    def changes(self, before: int | None, after: int) -> DataFrame:
        """Return signed row changes from version `before` (None for an empty table) to `after`."""
        version = col(VERSION)
        file_versions = self._index.groupBy(SOURCE_FILE).agg(
            F.max(when(version <= lit(before), version)).alias("old"),
            F.max(when(version <= after, version)).alias("new"),
        )
        variants = [
            {VERSION: col("old"), SIGN: lit(-1)},
            {VERSION: col("new"), SIGN: lit(1)},
        ]
        changed_files = file_versions.filter("old IS DISTINCT FROM new").select(
            SOURCE_FILE, explode_variants(variants)
        )
        rows = self.rows.filter(version <= after)
        if before is not None:
            rows = self._narrow_to_files_delivered(rows, before, after)
        return join_lookup(rows, changed_files, [SOURCE_FILE, VERSION], "inner")

    def row_diff(self, before: int, after: int) -> DataFrame:
        """Return raw rows whose counts differ between two versions, ignoring audit columns."""
        differences = row_differences(
            self.changes(before, after), [SOURCE_FILE, *SOURCE_COLUMNS]
        )
        return differences.withColumnsRenamed(
            {"before": "linhas_antes", "after": "linhas_depois"}
        )

    def _narrow_to_files_delivered(
        self, rows: DataFrame, before: int, after: int
    ) -> DataFrame:
        """Filter on the delivered file name range so predicate pushdown skips other row groups."""
        delivered = self._index.filter(col(VERSION).between(before + 1, after))
        return rows.filter(
            col(SOURCE_FILE).between(
                *delivered.agg(F.min(SOURCE_FILE), F.max(SOURCE_FILE)).first()
            )
        )


class VersionedLegs:
    """Stored raw legs with time travel and rollback to any load.

    Delivered rows are append-only. A load or rollback replaces only the manifest, a small table
    listing the active version of each file, so readers never see a mix of a file's old and new
    rows. The load history records each edition of the manifest.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def apply(self, deliveries: DataFrame) -> None:
        """Store new loads and activate them in version order.

        Loads already applied are skipped, so this is safe to rerun after an interruption.
        """
        stored_versions = self._store(deliveries)
        for version in sorted(stored_versions - self._editions().keys()):
            self._put_in_force(version)
        if stored_versions:
            self._expose_current(deliveries.columns)

    def current(self) -> DataFrame:
        """Return the current snapshot."""
        return self._rows(self._warehouse.edition(CURRENT_FILE_VERSIONS))

    def snapshot_as_of(self, version: int) -> DataFrame:
        """Return the snapshot as of a load, regardless of later loads or rollbacks."""
        editions = self._editions()
        return self._rows(
            editions.get(max((n for n in editions if n <= version), default=None))
        )

    def roll_back(self, version: int) -> None:
        """Restore the snapshot as of a load. Rolled-back loads remain in the history."""
        editions = self._editions()
        if eligible_versions := [load for load in editions if load <= version]:
            manifest = self._warehouse.read(
                CURRENT_FILE_VERSIONS, editions[max(eligible_versions)]
            )
            self._switch_to(manifest, max(eligible_versions), _ROLLBACK)
        elif editions:
            raise LookupError(f"No load up to version {version} has been applied.")

    def load_history(self) -> DataFrame:
        """Return one row per load or rollback, in order, with delivered and total row counts."""
        return self._history().orderBy("edicao").drop("edicao")

    def _store(self, deliveries: DataFrame) -> set[int]:
        warehouse = self._warehouse
        stored_versions = (
            warehouse.partitions(DELIVERED_LEGS)
            if warehouse.has(DELIVERED_LEGS)
            else ()
        )
        new_rows = deliveries.filter(~col(VERSION).isin(*map(int, stored_versions)))
        staged = warehouse.write(DELIVERED_LEGS, new_rows)
        if staged.rows or not stored_versions:
            warehouse.append(staged)
        return set(map(int, warehouse.partitions(DELIVERED_LEGS)))

    def _put_in_force(self, version: int) -> None:
        warehouse = self._warehouse
        manifest = (
            warehouse.read(DELIVERED_LEGS, partitions=[str(version)])
            .groupBy(SOURCE_FILE, VERSION)
            .agg(count("*").alias("linhas"), F.min(INGESTED_AT).alias("carregado_em"))
        )
        if warehouse.has(CURRENT_FILE_VERSIONS):
            combined = manifest.unionByName(warehouse.read(CURRENT_FILE_VERSIONS))
            manifest = dedupe_exact(combined, [SOURCE_FILE], [-col(VERSION)])
        self._switch_to(manifest, version, _LOAD)

    def _switch_to(self, manifest: DataFrame, version: int, operation: str) -> None:
        warehouse = self._warehouse
        warehouse.full_refresh(CURRENT_FILE_VERSIONS, manifest, [DELIVERED_LEGS])
        in_load = (col(VERSION) == version) & lit(operation == _LOAD)
        loaded_at = F.min(when(in_load, col("carregado_em")))
        history_entry = warehouse.read(CURRENT_FILE_VERSIONS).agg(
            lit(version).alias(VERSION),
            coalesce(loaded_at, timestamp_literal(utc_now())).alias("carregado_em"),
            lit(operation).alias("operacao"),
            count_if(in_load).alias("arquivos_recebidos"),
            F.sum(when(in_load, col("linhas")).otherwise(0)).alias("linhas_recebidas"),
            F.sum("linhas").alias("linhas_na_tabela"),
            lit(warehouse.edition(CURRENT_FILE_VERSIONS)).alias("edicao"),
        )
        warehouse.append(
            warehouse.write(LOAD_HISTORY, history_entry), [CURRENT_FILE_VERSIONS]
        )

    def _expose_current(self, columns: list[str]) -> None:
        for table in (DELIVERED_LEGS, CURRENT_FILE_VERSIONS):
            self._warehouse.attach(table)
        register_view(
            self._warehouse.spark,
            CURRENT_LEGS,
            columns,
            f"SELECT {', '.join(columns)} FROM {DELIVERED_LEGS.identifier}"
            f" LEFT SEMI JOIN {CURRENT_FILE_VERSIONS.identifier} USING ({SOURCE_FILE}, {VERSION})",
        )

    def _history(self) -> DataFrame:
        if not self._warehouse.has(LOAD_HISTORY):
            return create_literal_df(self._warehouse.spark, [], _HISTORY_SCHEMA)
        return self._warehouse.read(LOAD_HISTORY)

    def _editions(self) -> dict[int, int]:
        """Map each applied load version to the manifest edition it created."""
        loads = self._history().filter(col("operacao") == _LOAD)
        return dict(loads.select(VERSION, "edicao").collect())

    def _rows(self, edition: int | None) -> DataFrame:
        if edition is None:
            return self._warehouse.read(DELIVERED_LEGS, partitions=[])
        manifest = self._warehouse.read(CURRENT_FILE_VERSIONS, edition).select(
            SOURCE_FILE, VERSION
        )
        versions = manifest.agg(collect_set(col(VERSION).cast("string"))).first()[0]
        delivered = self._warehouse.read(DELIVERED_LEGS, partitions=versions)
        return join_lookup(delivered, manifest, [SOURCE_FILE, VERSION], "semi").select(
            *delivered.columns
        )
