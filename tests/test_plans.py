"""Check the physical plan properties that the jobs rely on to scale."""

import inspect
import re

import pytest

from legwork.plans import gold, silver
from legwork.queries import governance, layers, punctuality, quality
from legwork.queries.inputs import Inputs
from legwork.session import with_settings
from tests.builders import get_physical_plan

REPORTS = [query for _, query in inspect.getmembers(punctuality, inspect.isfunction)]


@pytest.fixture(scope="module")
def verbose(spark):
    """Return a session that does not truncate filters or column lists in plan output."""
    settings = {
        "spark.sql.maxMetadataStringLength": "5000",
        "spark.sql.debug.maxToStringFields": "500",
    }
    return with_settings(spark, settings)


@pytest.fixture(scope="module")
def inputs(verbose, small_dir):
    return Inputs(verbose, small_dir)


def _count_leg_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning\([^)]*chegada_real", plan))


def test_silver_type_casting_does_not_shuffle(inputs):
    assert "Exchange" not in get_physical_plan(
        silver.silver_flights(inputs.raw_flights())
    )


def test_reference_flags_broadcast_registries(inputs):
    plan = get_physical_plan(inputs.flagged(inputs.flights()))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_fact_shuffles_legs_once_after_partial_aggregation(inputs):
    plan = get_physical_plan(
        gold.flight_fact(inputs.flights(), inputs.carriers(), inputs.codes())
    )
    assert _count_leg_shuffles(plan) == 1
    assert re.search(
        r"Exchange hashpartitioning\([^)]*chegada_real.*\n.*HashAggregate", plan
    )
    assert plan.count("BroadcastHashJoin") == 3


def test_fact_deduplicates_once_with_broadcast_disabled(verbose, small_dir):
    spark = with_settings(verbose, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inputs = Inputs(spark, small_dir)
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    plan = get_physical_plan(
        gold.flight_fact(inputs.flights(), inputs.carriers(), inputs.codes())
    )
    assert _count_leg_shuffles(plan) == 1 and "Broadcast" not in plan
    assert set(tracker.getJobIdsForGroup()) == job_ids_before


def test_month_filter_prunes_partitions_of_catalog_tables(verbose, small_dir):
    layers.gold_flight_wide_table(verbose, small_dir)
    for table_name in ("gold.fato_voos", "gold.obt_voos"):
        month_df = verbose.table(table_name).where(
            "mes_referencia = TIMESTAMP_NTZ '2026-01-01'"
        )
        assert re.search(
            r"PartitionFilters: \[[^\]]*mes_referencia", get_physical_plan(month_df)
        )
        assert 0 < month_df.count() < verbose.table(table_name).count() / 6


def test_column_comments_are_not_broadcast(verbose, small_dir):
    plan = get_physical_plan(governance.column_comment_inheritance(verbose, small_dir))
    assert re.search(r"\w+Join", plan)[0] == "SortMergeJoin"


@pytest.mark.parametrize("report", REPORTS)
def test_reports_prune_columns_and_avoid_python_udfs_and_expensive_joins(
    verbose, small_dir, report
):
    plan = get_physical_plan(report(verbose, small_dir))
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SortMergeJoin", plan
    )
    assert "codigo_justificativa" not in plan


def test_recent_lineage_pushes_down_filters(verbose, small_dir):
    plan = get_physical_plan(governance.lineage_recent_edges(verbose, small_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(event_date", plan)
    assert re.search(r"PushedFilters: .*StringStartsWith\(target_table_full_name", plan)


def test_preview_takes_top_rows_without_full_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        quality.earliest_scheduled_legs(spark, small_dir)
    )


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (quality.rows_per_source_file, [0]),
        (governance.documentation_coverage, [0, 1, 2]),
        (governance.tag_report, [0, 1, 2]),
        (governance.lineage_recent_edges, [1, 0]),
    ],
)
def test_report_rows_are_sorted(spark, small_dir, report, order):
    sort_keys = [
        [row[position] for position in order]
        for row in report(spark, small_dir).collect()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)
