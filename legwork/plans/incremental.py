"""Incremental updates to the stored fact, dimension and wide table.

The fact and the wide table are partitioned by month. The month is derived from the leg key, so an
update reads and writes only the partitions of the affected legs.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    struct,
    to_json,
    unix_date,
    when,
    xxhash64,
)

from legwork.functions.delays import ON_TIME_MINUTES, on_time
from legwork.functions.times import month_start
from legwork.operators.changes import SIGN, compare_by_key, upsert
from legwork.operators.columns import with_audit_timestamp, try_parse_timestamps
from legwork.operators.joins import join_lookup, split_by_ids
from legwork.operators.sets import distinct_keys_across_columns
from legwork.plans import gold, tables
from legwork.plans.gold import AIRPORT_KEY, WideSources
from legwork.plans.loads import Deliveries
from legwork.plans.schema import (
    AIRPORTS,
    COPIES,
    LEG_KEY,
    MONTH,
    PROCESSED_AT,
    TIME_COLUMNS,
    VERSION,
)
from legwork.plans.tables import (
    AIRPORT_DIMENSION,
    FLIGHT_FACT,
    LEG_COPIES,
    MERGED_LOADS,
    WIDE_TABLE,
)
from legwork.session import run_concurrently
from legwork.sources.catalog import Table
from legwork.sources.frames import MaterializedResult, materialize
from legwork.sources.warehouse import Warehouse, partition_label

LEG_ID = ["_id_1", "_id_2"]

_FACT_SOURCES = (tables.DELIVERED_LEGS, tables.SILVER_CARRIERS, tables.SILVER_CODES)
_LABEL_COLUMNS = (
    "nome_companhia",
    "cadastro_companhia",
    "descricao_di",
    "descricao_tipo_linha",
)


@dataclass(frozen=True)
class FactLabels:
    """The reference data and on-time threshold needed to derive a fact row from a leg key."""

    carriers: DataFrame
    codes: DataFrame
    threshold: int = ON_TIME_MINUTES

    def fact_rows(self, legs: DataFrame) -> DataFrame:
        """Build fact rows with an audit timestamp from deduplicated legs."""
        rows = gold.fact_rows(
            legs.select(*LEG_KEY), self.carriers, self.codes, self.threshold
        )
        return with_audit_timestamp(rows, PROCESSED_AT)

    def digest(self) -> str:
        lookups = [
            self.carriers.select("icao", "razao_social", "situacao", "origem_cadastro"),
            self.codes.select("dominio", "codigo", "descricao"),
        ]
        carriers, codes = (
            df.select(to_json(struct("*")).alias("entry")) for df in lookups
        )
        checksum = carriers.union(codes).agg(
            F.sum(xxhash64("entry").cast("decimal(20)"))
        )
        return f"{self.threshold}:{checksum.first()[0]}"


def leg_id() -> list[Column]:
    """Hash the leg key to 128 bits so that joins shuffle two integers instead of the full key."""
    # `xxhash64` skips NULLs, so also hash a null indicator for each column.
    hash_inputs = [*LEG_KEY, *map(isnull, LEG_KEY)]
    return [xxhash64(lit(name), *hash_inputs).alias(name) for name in LEG_ID]


def leg_month() -> Column:
    return month_start(col("partida_prevista")).alias(MONTH)


def find_new_legs(warehouse: Warehouse, table: Table, flights: DataFrame) -> DataFrame:
    """Return the distinct keys of typed legs that are not yet in a month-partitioned table."""
    keys = flights.select(*LEG_KEY).distinct()
    if not warehouse.has(table):
        return keys
    incoming = materialize(
        keys.select("*", *leg_id(), leg_month()), **_date_span_aggregates(lit(True))
    )
    return _anti_join_stored(warehouse, table, incoming.rows, incoming).select(*LEG_KEY)


def exclude_legs(legs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the legs with the given IDs, shuffling only candidate matches."""
    candidates, unmatched = split_by_ids(legs.select("*", *leg_id()), ids, LEG_ID)
    return unmatched.unionByName(candidates.join(ids, LEG_ID, "anti")).drop(*LEG_ID)


def get_stored_copy_counts(copy_counts: DataFrame, legs: DataFrame) -> DataFrame:
    """Sum the copy counts of `legs` per ID as `held`. The scan filters out nearly all other IDs."""
    candidates, _ = split_by_ids(copy_counts, legs, LEG_ID)
    return candidates.groupBy(*LEG_ID).agg(F.sum(COPIES).alias("held"))


def merge_loads(
    warehouse: Warehouse,
    deliveries: Deliveries,
    labels: FactLabels,
    airports: DataFrame | None = None,
) -> None:
    """Merge pending loads into the fact one at a time, with the same result as a full rebuild.

    A narrow state table tracks the raw row count of each leg. Loads increment and decrement it,
    and a leg is deleted when its count across all source files reaches zero. New legs are appended;
    a month partition is rewritten only if it has deletes. If `airports` is given, the dimension and
    wide table are refreshed after each load. Loads already merged are skipped, so this is safe to
    rerun after an interruption.
    """
    # Start over if the fact was rebuilt elsewhere, since that discards previously merged loads.
    merged_batches = warehouse.batches(MERGED_LOADS)
    can_resume = merged_batches and merged_batches[-1] in warehouse.batches(FLIGHT_FACT)
    last_version = int(merged_batches[-1].removeprefix("load.")) if can_resume else None
    if can_resume:
        refresh_fact_labels(warehouse, labels)
        if airports is not None:
            refresh_downstream_tables(warehouse, airports)
    for version in deliveries.versions or [0]:
        if last_version is not None and version <= last_version:
            continue
        publish = warehouse.replace if last_version is None else warehouse.append
        merge = _merge_initial_load if last_version is None else _merge_incremental_load
        summary = merge(
            warehouse,
            _compute_net_changes(deliveries.changes(last_version, version)),
            labels,
            version,
        )
        if airports is not None:
            refresh_downstream_tables(warehouse, airports)
        staged = warehouse.write(
            MERGED_LOADS, summary.withColumn(VERSION, lit(version))
        )
        publish(staged, [FLIGHT_FACT], f"load.{version}")
        last_version = version


def refresh_fact_labels(warehouse: Warehouse, labels: FactLabels) -> None:
    """Recompute the month partitions that contain stale labels or on-time flags."""
    history = warehouse.records("fact_labels", "edition int, digest string")
    latest = history.orderBy(desc("written_at")).first()
    if latest and (latest.edition, latest.digest) == (
        warehouse.edition(FLIGHT_FACT),
        labels.digest(),
    ):
        return
    flags_match = lit(True)
    for event in ("partida", "chegada"):
        expected_flag = on_time(col(f"atraso_{event}_min"), labels.threshold)
        flags_match &= expected_flag.eqNullSafe(col(f"{event}_pontual"))
    stored = warehouse.read(FLIGHT_FACT).select(
        MONTH,
        "icao_empresa",
        "codigo_di",
        "codigo_tipo_linha",
        array(*_LABEL_COLUMNS).alias("names"),
        flags_match.alias("judged"),
    )
    enriched = gold.add_carrier_names(stored.distinct(), labels.carriers)
    enriched = gold.add_operation_descriptions(enriched, labels.codes)
    is_stale = ~col("judged") | (col("names") != array(*_LABEL_COLUMNS))
    if months := enriched.agg(_collect_months(is_stale)).first()[0]:
        existing = warehouse.read(FLIGHT_FACT, partitions=months)
        staged = warehouse.write(FLIGHT_FACT, labels.fact_rows(existing)).expect_rows(
            existing.count()
        )
        warehouse.append(staged, [FLIGHT_FACT, *_FACT_SOURCES[1:]], rewriting=months)
    _record_label_digest(warehouse, labels)


def refresh_downstream_tables(warehouse: Warehouse, airports: DataFrame) -> None:
    """Propagate fact changes to the dimension and then to the wide table."""
    months = _find_stale_months(warehouse, WideSources.used(warehouse))
    changed = warehouse.read(FLIGHT_FACT, partitions=months)
    if months is None:
        gold.publish_dimension(warehouse, changed, airports)
        gold.publish_wide_table(warehouse)
    else:
        upsert_airport_dimension(warehouse, changed, airports)


def refresh_wide_table(warehouse: Warehouse) -> None:
    """Rewrite the month partitions affected by changes to the fact or the airport dimension."""
    built_from = WideSources.used(warehouse)
    months = _find_stale_months(warehouse, built_from)
    if months is not None and built_from.dimension_edition != warehouse.edition(
        AIRPORT_DIMENSION
    ):
        months |= _months_of_changed_airports(warehouse, built_from.dimension_edition)
    if months is None or months:
        gold.publish_wide_table(warehouse, months)
    else:
        warehouse.attach(WIDE_TABLE)


def upsert_airport_dimension(
    warehouse: Warehouse, new_flights: DataFrame, airports: DataFrame
) -> DataFrame:
    """Insert airports from new legs into the dimension and update all rows from the registry.

    No rows are deleted, and unchanged rows keep their audit timestamp. The wide table is refreshed
    if it exists. Returns the stored dimension with a `change_type` of 'inserted', 'updated' or
    'unchanged'.
    """
    table = AIRPORT_DIMENSION
    existing = warehouse.read(table)
    attributes = _attribute_columns(existing)
    codes = distinct_keys_across_columns(new_flights, AIRPORTS, AIRPORT_KEY).union(
        existing.select(AIRPORT_KEY)
    )
    incoming = with_audit_timestamp(
        gold.airport_dimension(codes, airports, (AIRPORT_KEY,)), PROCESSED_AT
    )
    sources = [table, tables.SILVER_FLIGHTS, tables.SILVER_AIRPORTS]
    warehouse.full_refresh(
        table, upsert(existing, incoming, AIRPORT_KEY, attributes), sources
    )
    if warehouse.has(WIDE_TABLE):
        refresh_wide_table(warehouse)
    return (
        compare_by_key(existing, warehouse.read(table), AIRPORT_KEY, attributes)
        .select("new.*", "change_type")
        .replace({"added": "inserted", "changed": "updated"}, subset="change_type")
    )


def with_refresh_version(warehouse: Warehouse, legs: DataFrame) -> DataFrame:
    """Add `refreshed_in`, the last merged load that inserted or deleted legs in the row's month."""
    loads_by_month = warehouse.read(MERGED_LOADS).groupBy(
        _month_label().alias("_month")
    )
    latest_versions = loads_by_month.agg(F.max(VERSION).alias("refreshed_in"))
    legs_with_month = legs.withColumn("_month", _month_label())
    return join_lookup(legs_with_month, latest_versions, ["_month"]).drop("_month")


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    """Compute the net change in copy count per leg, dropping legs with no net change."""
    typed = try_parse_timestamps(changes.select(*LEG_KEY, SIGN), TIME_COLUMNS)
    net = (
        typed.groupBy(*LEG_KEY).agg(F.sum(SIGN).alias(COPIES)).filter(col(COPIES) != 0)
    )
    return net.select("*", *leg_id(), leg_month())


def _merge_initial_load(
    warehouse: Warehouse, legs: DataFrame, labels: FactLabels, version: int
) -> DataFrame:
    # Hash IDs do not compress, so recomputing them is cheaper than materializing them.
    legs = materialize(gold.sort_partitions_by_route(legs.drop(*LEG_ID))).rows.select(
        "*", *leg_id()
    )
    writes = {
        LEG_COPIES: _copy_counts(legs, version),
        FLIGHT_FACT: labels.fact_rows(legs),
    }
    steps = [partial(warehouse.write, table, rows) for table, rows in writes.items()]
    for staged in run_concurrently(warehouse.spark, steps):
        warehouse.replace(staged, _FACT_SOURCES, f"load.{version}")
    _record_label_digest(warehouse, labels)
    return _summarize_changes(legs)


def _merge_incremental_load(
    warehouse: Warehouse, net: DataFrame, labels: FactLabels, version: int
) -> DataFrame:
    net_changes = materialize(net, months=_collect_months(lit(True)))
    counts = warehouse.read(LEG_COPIES, partitions=net_changes.metrics["months"])
    prior_counts = get_stored_copy_counts(
        counts.filter(col(VERSION) < version), net_changes.rows
    )
    prior_count = coalesce("held", lit(0))
    is_added = col(COPIES) > 0
    fact_changes = materialize(
        net_changes.rows.join(prior_counts, LEG_ID, "left").filter(
            (prior_count == 0) | (prior_count == -col(COPIES))
        ),
        losing=_collect_months(~is_added),
        **_date_span_aggregates(is_added),
    )
    months_with_deletes = fact_changes.metrics["losing"]
    stored = warehouse.read(FLIGHT_FACT, partitions=months_with_deletes)
    deleted_ids = fact_changes.rows.filter(~is_added).select(*LEG_ID)
    retained = exclude_legs(stored, deleted_ids)
    inserts = _anti_join_stored(
        warehouse, FLIGHT_FACT, fact_changes.rows.filter(is_added), fact_changes
    )
    staged_counts, staged_fact = run_concurrently(
        warehouse.spark,
        [
            partial(
                warehouse.write, LEG_COPIES, _copy_counts(net_changes.rows, version)
            ),
            partial(
                warehouse.write,
                FLIGHT_FACT,
                retained.unionByName(labels.fact_rows(inserts)),
            ),
        ],
    )
    warehouse.append(staged_counts, _FACT_SOURCES[:1], f"load.{version}")
    warehouse.append(
        staged_fact, _FACT_SOURCES, f"load.{version}", rewriting=months_with_deletes
    )
    return _summarize_changes(fact_changes.rows)


def _copy_counts(net_changes: DataFrame, version: int) -> DataFrame:
    return net_changes.select(*LEG_ID, COPIES, lit(version).alias(VERSION), MONTH)


def _summarize_changes(fact_changes: DataFrame) -> DataFrame:
    is_added = col(COPIES) > 0
    return fact_changes.groupBy(MONTH).agg(
        count_if(is_added).alias("legs_added"),
        count_if(~is_added).alias("legs_removed"),
    )


def _record_label_digest(warehouse: Warehouse, labels: FactLabels) -> None:
    warehouse.record(
        "fact_labels", edition=warehouse.edition(FLIGHT_FACT), digest=labels.digest()
    )


def _month_label() -> Column:
    return partition_label(col(MONTH).cast("date"))


def _departure_epoch_day() -> Column:
    return unix_date(col("partida_prevista").cast("date"))


def _collect_months(condition: Column) -> Column:
    return collect_set(when(condition, _month_label()))


def _date_span_aggregates(condition: Column) -> dict[str, Column]:
    """Return aggregates collecting the scheduled months and days of legs matching `condition`."""
    return {
        "months": _collect_months(condition),
        "days": collect_set(when(condition, _departure_epoch_day())),
    }


def _anti_join_stored(
    warehouse: Warehouse, table: Table, legs: DataFrame, date_span: MaterializedResult
) -> DataFrame:
    """Return the legs missing from `table`, anti-joining only candidate IDs from the same days."""
    days = ", ".join(map(str, date_span.metrics["days"])) or "NULL"
    stored = warehouse.read(table, partitions=date_span.metrics["months"]).withColumn(
        "day", _departure_epoch_day()
    )
    same_day_legs = stored.filter(f"day IS NULL OR day IN ({days})")
    candidates, _ = split_by_ids(same_day_legs.select(*leg_id()), legs, LEG_ID)
    return legs.join(candidates, LEG_ID, "anti")


def _find_stale_months(
    warehouse: Warehouse, built_from: WideSources | None
) -> set[str] | None:
    """Return fact months written since the last wide table refresh, or None for a full rebuild."""
    if built_from is None or built_from.fact_edition != warehouse.edition(FLIGHT_FACT):
        return None
    return warehouse.partitions(FLIGHT_FACT, skip_batches=built_from.fact_batches)


def _months_of_changed_airports(warehouse: Warehouse, edition: int) -> set[str]:
    old = warehouse.read(AIRPORT_DIMENSION, edition)
    new = warehouse.read(AIRPORT_DIMENSION)
    diff = compare_by_key(old, new, AIRPORT_KEY, _attribute_columns(old))
    changed_keys = diff.filter(col("change_type").isin("changed", "removed")).select(
        AIRPORT_KEY
    )
    if changed_keys.isEmpty():
        return set()
    airport = explode(array(*AIRPORTS)).alias(AIRPORT_KEY)
    airport_months = warehouse.read(FLIGHT_FACT).select(MONTH, airport)
    affected = airport_months.distinct().join(changed_keys, AIRPORT_KEY, "semi")
    return set(affected.agg(_collect_months(lit(True))).first()[0])


def _attribute_columns(dimension: DataFrame) -> Collection[str]:
    return [
        name for name in dimension.columns if name not in (AIRPORT_KEY, PROCESSED_AT)
    ]
