"""Data quality checks, profiling and diagnostics for flight legs and registries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from legwork.governance import claims
from legwork.operators import profiling
from legwork.operators.quality import compute_rule_metrics
from legwork.plans import bronze, diagnostics, gold, quality, registries, tables
from legwork.plans.schema import (
    SOURCE_FILE,
    INGESTED_AT,
    QUARANTINED_AT,
    SOURCE_COLUMNS,
)
from legwork.queries.inputs import Inputs
from legwork.sources.delimited import audit_layout
from legwork.sources.frames import register_temp_view
from legwork.sources.warehouse import Warehouse


def quality_reference_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the three registry flags to the typed legs and register the temp view vra_marcado."""
    inputs = Inputs(spark, data_dir)
    return register_temp_view(inputs.flagged(inputs.flights()), "vra_marcado")


def quality_contract_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record how many legs pass and fail each rule. The view vra_auditado keeps every row."""
    inputs = Inputs(spark, data_dir)
    audited_flights = register_temp_view(
        inputs.flagged(inputs.flights()), "vra_auditado"
    )
    metrics = compute_rule_metrics(audited_flights, quality.leg_rules())
    return quality.record_metrics(Warehouse(spark, output_dir), metrics.collect())


def quality_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a copy of every failing leg, with all its reasons, as silver.vra_quarentena."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    quality.publish_quarantine(
        warehouse, inputs.flights(), inputs.airports(), inputs.carriers()
    )
    return warehouse.read(tables.QUARANTINE).drop(QUARANTINED_AT)


def quarantine_decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per failure category and report how the gold layer handles each category."""
    inputs = Inputs(spark, data_dir)
    flights = gold.select_leg_keys(inputs.raw_flights())
    return diagnostics.decision_summary(flights, inputs.airports(), inputs.carriers())


def quarantine_reason_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count combinations of failed rules, to tell independent issues from overlapping rules."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.count_failure_combinations(
        inputs.flagged(inputs.timed_flights())
    )


def carrier_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing rows per source file and reporting carrier, by rule category."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.carrier_scorecard(inputs.flagged(inputs.timed_flights()))


def unregistered_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List codes in the legs that have no registry match, with row counts and where they occur."""
    return diagnostics.find_unregistered_codes(Inputs(spark, data_dir).typed_tables())


def duplicate_legs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate legs and the record that deduplication keeps for each."""
    return diagnostics.find_duplicate_legs(Inputs(spark, data_dir).timed_flights())


def punctuality_nulls_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legs with NULL punctuality per status. Cancelled legs must not count as late."""
    legs = Inputs(spark, data_dir).legs()
    return profiling.nulls_by_group(
        legs, "situacao_voo", "partida_pontual", total="voos"
    )


def file_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source flight file's banner, header and field counts before ingestion."""
    return audit_layout(
        Inputs(spark, data_dir).table("leg_file_lines"), bronze.FLIGHT_FILE_FORMAT
    )


def registry_file_audit(
    spark: SparkSession, data_dir: str, registry_files: Sequence[str] | None = None
) -> DataFrame:
    """Check the source registry files' headers, field counts and duplicates before ingestion."""
    with Inputs(spark, data_dir).registry_files() as folder:
        return registries.audit_registries(
            spark, folder, bronze.registries_with_file_names(registry_files)
        )


def description_claim_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the legs that violate the rules implied by the wide table's descriptions."""
    wide_table = Inputs(spark, data_dir).published_wide_table(output_dir)
    return claims.evaluate_rules(wide_table, claims.get_wide_table_rules())


def reported_figure_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each carrier's monthly metrics back to their source files."""
    return claims.metric_provenance(Inputs(spark, data_dir).raw_flights())


def rows_per_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's row count and latest ingestion time, to confirm every month loaded."""
    return profiling.rows_per_file(
        Inputs(spark, data_dir).raw_flights(), SOURCE_FILE, INGESTED_AT
    )


def raw_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NULLs, 'null' strings and values with fractional seconds in the raw departure times."""
    return diagnostics.profile_raw_timestamps(Inputs(spark, data_dir).raw_flights())


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: NULLs, placeholders, max length and approximate distinct count."""
    raw_flights = Inputs(spark, data_dir).raw_flights()
    return profiling.text_profile(raw_flights, SOURCE_COLUMNS, diagnostics.PLACEHOLDERS)


def cast_success_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the timestamps and delay metrics that are non-NULL after casting."""
    return diagnostics.cast_success_counts(Inputs(spark, data_dir).timed_flights())


def unreadable_time_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparseable timestamps by pattern, to detect new source formats."""
    return diagnostics.find_unparseable_timestamps(
        Inputs(spark, data_dir).raw_flights()
    )


def reporting_lag_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's legs by the lag in months between scheduled departure and ingestion."""
    return diagnostics.reporting_lag(Inputs(spark, data_dir).timed_flights())


def earliest_scheduled_legs(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Preview the first `k` typed legs, ordered by scheduled departure."""
    return diagnostics.earliest_scheduled_legs(Inputs(spark, data_dir).flights(), k)


def registry_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each carrier registry that have a usable ICAO join key."""
    national, foreign = Inputs(spark, data_dir).raw_carriers()
    carrier_registries = {"nacional": national, "estrangeira": foreign}
    return profiling.key_coverage(carrier_registries, "icao", label="origem_cadastro")


def registry_lookup(
    spark: SparkSession,
    data_dir: str,
    airport_codes: Sequence[str] = ("SB5T", "SB8K", "SB9R", "SB7Y"),
    carrier_codes: Sequence[str] = ("QGL", "YIE", "XKB", "QHQ"),
) -> DataFrame:
    """Spot-check the raw registries by fetching all rows for the given codes."""
    inputs = Inputs(spark, data_dir)
    table_names = (
        tables.BRONZE_NATIONAL_CARRIERS.name,
        tables.BRONZE_FOREIGN_CARRIERS.name,
    )
    carriers = dict(zip(table_names, inputs.raw_carriers(), strict=True))
    airports = inputs.table("airports")
    return diagnostics.registry_lookup(airports, carriers, airport_codes, carrier_codes)


def registry_fanout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate registry keys and the extra rows a join without deduplication would add."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.fanout_risk(
        inputs.raw_flights(), inputs.airports(), inputs.carriers()
    )
