"""Check that every query with a SQL equivalent matches the DuckDB reference result."""

import pytest

from legwork.queries import (
    governance,
    governance_sql,
    layers,
    layers_sql,
    loads,
    loads_sql,
    punctuality,
    punctuality_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
)
from tests.builders import write_tables
from tests.oracle import assert_matches_sql

CASES = [
    (layers.bronze_flights_load, layers_sql.BRONZE_FLIGHTS_LOAD),
    (layers.bronze_airports_load, layers_sql.BRONZE_AIRPORTS_LOAD),
    (layers.bronze_carriers_load, layers_sql.BRONZE_CARRIERS_LOAD),
    (layers.bronze_references_load, layers_sql.BRONZE_REFERENCES_LOAD),
    (layers.silver_flights_mirror, layers_sql.SILVER_FLIGHTS_MIRROR),
    (layers.silver_carriers_union, layers_sql.SILVER_CARRIERS_UNION),
    (layers.carrier_union_reconciliation, layers_sql.CARRIER_UNION_RECONCILIATION),
    (layers.silver_airports_mirror, layers_sql.SILVER_AIRPORTS_MIRROR),
    (layers.silver_codes_mirror, layers_sql.SILVER_CODES_MIRROR),
    (layers.silver_layer_build, layers_sql.SILVER_LAYER_BUILD),
    (layers.gold_airport_dimension, layers_sql.GOLD_AIRPORT_DIMENSION),
    (layers.gold_flight_fact, layers_sql.GOLD_FLIGHT_FACT),
    (layers.gold_flight_wide_table, layers_sql.GOLD_FLIGHT_WIDE_TABLE),
    (layers.gold_grain_reconciliation, layers_sql.GOLD_GRAIN_RECONCILIATION),
    (layers.files_to_gold_run, layers_sql.FILES_TO_GOLD_RUN),
    (layers.files_to_gold_resume, layers_sql.FILES_TO_GOLD_RESUME),
    (quality.quality_reference_flags, quality_sql.QUALITY_REFERENCE_FLAGS),
    (quality.quality_contract_metrics, quality_sql.QUALITY_CONTRACT_METRICS),
    (quality.quality_quarantine, quality_sql.QUALITY_QUARANTINE),
    (quality.quarantine_decision_summary, quality_sql.QUARANTINE_DECISION_SUMMARY),
    (
        quality.quarantine_reason_combinations,
        quality_sql.QUARANTINE_REASON_COMBINATIONS,
    ),
    (quality.carrier_quality_scorecard, quality_sql.CARRIER_QUALITY_SCORECARD),
    (quality.unregistered_codes_report, quality_sql.UNREGISTERED_CODES_REPORT),
    (quality.duplicate_legs_report, quality_sql.DUPLICATE_LEGS_REPORT),
    (quality.punctuality_nulls_by_status, quality_sql.PUNCTUALITY_NULLS_BY_STATUS),
    (quality.file_layout_audit, quality_sql.FILE_LAYOUT_AUDIT),
    (quality.registry_file_audit, quality_sql.REGISTRY_FILE_AUDIT),
    (quality.description_claim_audit, quality_sql.DESCRIPTION_CLAIM_AUDIT),
    (quality.reported_figure_provenance, quality_sql.REPORTED_FIGURE_PROVENANCE),
    (quality.rows_per_source_file, quality_sql.ROWS_PER_SOURCE_FILE),
    (quality.raw_time_profile, quality_sql.RAW_TIME_PROFILE),
    (quality.cast_success_counts, quality_sql.CAST_SUCCESS_COUNTS),
    (quality.unreadable_time_shapes, quality_sql.UNREADABLE_TIME_SHAPES),
    (quality.reporting_lag_by_file, quality_sql.REPORTING_LAG_BY_FILE),
    (quality.earliest_scheduled_legs, quality_sql.EARLIEST_SCHEDULED_LEGS),
    (quality.registry_key_coverage, quality_sql.REGISTRY_KEY_COVERAGE),
    (quality.registry_lookup, quality_sql.REGISTRY_LOOKUP),
    (quality.registry_fanout_risk, quality_sql.REGISTRY_FANOUT_RISK),
    (loads.republished_file_replace, loads_sql.REPUBLISHED_FILE_REPLACE),
    (loads.load_snapshot_as_of, loads_sql.LOAD_SNAPSHOT_AS_OF),
    (loads.load_history, loads_sql.LOAD_HISTORY),
    (loads.load_rollback, loads_sql.LOAD_ROLLBACK),
    (loads.load_row_diff, loads_sql.LOAD_ROW_DIFF),
    (loads.gold_fact_incremental_merge, loads_sql.GOLD_FACT_INCREMENTAL_MERGE),
    (loads.gold_wide_incremental_refresh, loads_sql.GOLD_WIDE_INCREMENTAL_REFRESH),
    (loads.registry_reload_to_gold, loads_sql.REGISTRY_RELOAD_TO_GOLD),
    (loads.airport_dimension_upsert, loads_sql.AIRPORT_DIMENSION_UPSERT),
    (loads.carrier_registry_changes, loads_sql.CARRIER_REGISTRY_CHANGES),
    (governance.catalog_table_inventory, governance_sql.CATALOG_TABLE_INVENTORY),
    (governance.documentation_coverage, governance_sql.DOCUMENTATION_COVERAGE),
    (governance.tag_report, governance_sql.TAG_REPORT),
    (governance.tag_policy_gaps, governance_sql.TAG_POLICY_GAPS),
    (governance.column_comment_inheritance, governance_sql.COLUMN_COMMENT_INHERITANCE),
    (governance.lineage_recent_edges, governance_sql.LINEAGE_RECENT_EDGES),
    (governance.lineage_downstream_impact, governance_sql.LINEAGE_DOWNSTREAM_IMPACT),
    (
        governance.lineage_upstream_provenance,
        governance_sql.LINEAGE_UPSTREAM_PROVENANCE,
    ),
    (governance.lineage_rebuild_order, governance_sql.LINEAGE_REBUILD_ORDER),
    (punctuality.delay_by_hour, punctuality_sql.DELAY_BY_HOUR),
    (punctuality.delay_trend_daily, punctuality_sql.DELAY_TREND_DAILY),
    (punctuality.delay_trend_monthly, punctuality_sql.DELAY_TREND_MONTHLY),
    (punctuality.punctuality_cube, punctuality_sql.PUNCTUALITY_CUBE),
    (punctuality.carrier_performance, punctuality_sql.CARRIER_PERFORMANCE),
    (punctuality.scope_comparison, punctuality_sql.SCOPE_COMPARISON),
    (
        punctuality.operation_type_performance,
        punctuality_sql.OPERATION_TYPE_PERFORMANCE,
    ),
    (punctuality.punctuality_by_threshold, punctuality_sql.PUNCTUALITY_BY_THRESHOLD),
    (punctuality.carrier_monthly_ranking, punctuality_sql.CARRIER_MONTHLY_RANKING),
    (punctuality.carrier_adjusted_lateness, punctuality_sql.CARRIER_ADJUSTED_LATENESS),
    (punctuality.approx_delay_percentiles, punctuality_sql.APPROX_DELAY_PERCENTILES),
    (punctuality.route_performance, punctuality_sql.ROUTE_PERFORMANCE),
    (punctuality.state_flow_performance, punctuality_sql.STATE_FLOW_PERFORMANCE),
    (punctuality.airport_performance, punctuality_sql.AIRPORT_PERFORMANCE),
    (punctuality.critical_hours_by_airport, punctuality_sql.CRITICAL_HOURS_BY_AIRPORT),
    (punctuality.approx_top_late_routes, punctuality_sql.APPROX_TOP_LATE_ROUTES),
    (punctuality.recovery_outcomes, punctuality_sql.RECOVERY_OUTCOMES),
    (punctuality.recovery_by_flight_length, punctuality_sql.RECOVERY_BY_FLIGHT_LENGTH),
    (
        punctuality.delay_cascade_between_legs,
        punctuality_sql.DELAY_CASCADE_BETWEEN_LEGS,
    ),
    (streams.stream_files_to_silver, streams_sql.STREAM_FILES_TO_SILVER),
    (streams.stream_quality_quarantine, streams_sql.STREAM_QUALITY_QUARANTINE),
    (streams.stream_gold_fact, streams_sql.STREAM_GOLD_FACT),
    (
        streams.stream_airport_daily_punctuality,
        streams_sql.STREAM_AIRPORT_DAILY_PUNCTUALITY,
    ),
    (streams.stream_republished_files, streams_sql.STREAM_REPUBLISHED_FILES),
    (streams.stream_lineage_edges, streams_sql.STREAM_LINEAGE_EDGES),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_sql(spark, request, query, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    "query",
    [
        layers.files_to_gold_run,
        loads.load_history,
        loads.load_rollback,
        loads.gold_fact_incremental_merge,
        governance.lineage_recent_edges,
        streams.stream_files_to_silver,
        streams.stream_airport_daily_punctuality,
    ],
)
def test_jobs_return_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).count() == 0
