"""Audit registry source files and propagate registry reloads through to the gold layer."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    xxhash64,
    zeroifnull,
)

from legwork.functions.delays import ON_TIME_MINUTES
from legwork.operators.dedupe import count_rows_per_key
from legwork.operators.joins import enrich_from_lookup
from legwork.operators.sets import cross_join_summaries, union_summaries
from legwork.plans import bronze, gold, incremental, quality, silver, tables
from legwork.plans.bronze import Registry
from legwork.plans.incremental import FactLabels
from legwork.session import run_concurrently
from legwork.sources.delimited import audit_layout, parse_lines
from legwork.sources.frames import materialize
from legwork.sources.warehouse import Warehouse


def audit_registries(
    spark: SparkSession, folder: str, registries: Sequence[Registry] = bronze.REGISTRIES
) -> DataFrame:
    """Return one row of layout and duplicate metrics per registry file, including missing files.

    A `max_copies` far above 1 indicates that the file's contents were delivered many times.
    `conflicting_codes` counts the ICAO codes that appear in more than one distinct row.
    """

    def audit_registry(registry: Registry) -> DataFrame:
        lines = bronze.read_registry_lines(spark, folder, registry)
        file_format = registry.file_format
        layout = audit_layout(lines.withColumn("file_name", lit("")), file_format)
        rows = parse_lines(lines, lines, file_format).rows
        dup_stats = (
            count_rows_per_key(rows, list(file_format.headers.values()), "copies")
            .groupBy("icao")
            .agg(count("*").alias("rows"), F.max("copies").alias("copies"))
            .agg(
                zeroifnull(F.sum("rows")).alias("distinct_rows"),
                zeroifnull(F.max("copies")).alias("max_copies"),
                count_if(expr("icao IS NOT NULL AND rows > 1")).alias(
                    "conflicting_codes"
                ),
            )
        )
        # Materialize in the reader's session: line numbers depend on its file split settings.
        return materialize(
            cross_join_summaries([layout.drop("file_name", "extra_headers"), dup_stats])
        ).rows

    audits = run_concurrently(
        spark, [partial(audit_registry, registry) for registry in registries]
    )
    file_names = [registry.file_name for registry in registries]
    return union_summaries(dict(zip(file_names, audits, strict=True)), "file_name")


def reload_registry(
    warehouse: Warehouse,
    folder: str,
    registry: Registry,
    threshold: int = ON_TIME_MINUTES,
) -> bool:
    """Fully refresh one registry and update its downstream tables without ingesting any flights.

    If the file is rejected or missing, report it, leave the data unchanged and return False.
    Rerun to recover from an interruption. `threshold` must match the value used to build gold.
    """
    parsed = bronze.scan_registry(warehouse.spark, folder, registry)
    bronze.report_refused(warehouse, registry.table, parsed)
    if parsed.refused_count:
        return False
    warehouse.full_refresh(registry.table, registry.raw_rows(parsed))
    is_airports = registry.table == tables.BRONZE_AIRPORTS
    silver_table = tables.SILVER_AIRPORTS if is_airports else tables.SILVER_CARRIERS
    silver.silver_build_steps(warehouse, bronze.RawTables.read(warehouse))[
        silver_table
    ]()
    typed = silver.TypedTables.read(warehouse)

    def update_gold() -> None:
        if is_airports:
            incremental.upsert_airport_dimension(
                warehouse, typed.flights.limit(0), typed.airports
            )
        else:
            incremental.refresh_fact_labels(
                warehouse, FactLabels(typed.carriers, typed.codes, threshold)
            )
            incremental.refresh_wide_table(warehouse)

    update_quarantine = partial(
        quality.publish_quarantine,
        warehouse,
        typed.flights,
        typed.airports,
        typed.carriers,
    )
    run_concurrently(warehouse.spark, [update_gold, update_quarantine])
    return True


def flag_changed_labels(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the wide table rows `after` a reload, flagging those whose labels changed.

    A reload preserves every leg, and legs with the same code share the same labels. A row has
    therefore changed if and only if it has a (code, labels) pair that is absent from `before`.
    Looking up these pairs avoids shuffling the legs.
    """
    pair_hashes = {
        f"_{key}": xxhash64(lit(key), key, *labels, *map(isnull, (key, *labels)))
        for key, labels in gold.WIDE_LABELS.items()
    }
    previous_hashes = before.select(
        explode(array(*pair_hashes.values())).alias("pairing")
    )
    lookup = materialize(previous_hashes.distinct()).rows.withColumn("known", lit(True))
    enriched = after.withColumns(pair_hashes)
    has_changed = lit(False)
    for name in pair_hashes:
        enriched = enrich_from_lookup(
            enriched, lookup, (name, "pairing"), {"known": f"{name}_known"}
        )
        has_changed |= isnull(f"{name}_known")
    return enriched.select(*gold.WIDE_COLUMNS, has_changed.alias("relabelled"))
