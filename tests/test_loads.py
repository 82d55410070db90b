import pytest
from pyspark.sql.functions import col

from legwork.plans import bronze, gold, incremental, silver, tables
from legwork.plans.incremental import FactLabels, merge_loads
from legwork.plans.loads import Deliveries, VersionedLegs
from legwork.queries import layers_sql, loads
from legwork.sources.warehouse import Warehouse
from tests.builders import (
    make_airport,
    make_carrier,
    make_df,
    make_leg,
    collect_sorted_rows,
)
from tests.oracle import run_sql


def _make_versioned_leg(
    version: int,
    file_name: str,
    flight_number: str,
    departure: str = "2026-01-05 10:00:00",
) -> dict:
    return make_leg(
        departure, numero_voo=flight_number, _arquivo_origem=file_name, versao=version
    )


@pytest.fixture
def deliveries(spark):
    rows = [
        _make_versioned_leg(0, "a", "in both"),
        _make_versioned_leg(0, "b", "in both"),
        _make_versioned_leg(0, "a", "dropped", "2026-02-05 10:00:00"),
        _make_versioned_leg(0, "b", "untouched", "2026-03-05 10:00:00"),
        _make_versioned_leg(1, "a", "added"),
        _make_versioned_leg(1, "a", "added"),
        _make_versioned_leg(3, "c", "added"),
        _make_versioned_leg(3, "c", "late report", "2026-03-06 10:00:00"),
    ]
    return make_df(spark, "leg_reloads", rows)


def _count_by_file_version(df):
    return collect_sorted_rows(df.groupBy("_arquivo_origem", "versao").count())


def _fail_on_call(monkeypatch, method_name: str, call_number: int) -> None:
    """Make the nth call to a Warehouse method raise, simulating a crash just before it runs."""
    original_method = getattr(Warehouse, method_name)
    call_counter = iter(range(1, 1000))

    def failing_method(*args, **kwargs):
        if next(call_counter) == call_number:
            raise RuntimeError("stopped midway")
        return original_method(*args, **kwargs)

    monkeypatch.setattr(Warehouse, method_name, failing_method)


def test_loads_resume_after_failure_and_are_idempotent(
    warehouse, deliveries, monkeypatch
):
    legs = VersionedLegs(warehouse)
    _fail_on_call(monkeypatch, "full_refresh", 2)
    with pytest.raises(RuntimeError, match="midway"):
        legs.apply(deliveries)
    assert _count_by_file_version(legs.current()) == [("a", 0, 2), ("b", 0, 2)]

    for _ in range(2):
        legs.apply(deliveries)
    assert _count_by_file_version(legs.current()) == [
        ("a", 1, 2),
        ("b", 0, 2),
        ("c", 3, 2),
    ]
    assert _count_by_file_version(legs.snapshot_as_of(2)) == [("a", 1, 2), ("b", 0, 2)]
    assert _count_by_file_version(legs.snapshot_as_of(-1)) == []
    assert legs.load_history().count() == 3


def test_rollback_is_recorded_and_reverted_loads_are_not_reapplied(
    spark, warehouse, deliveries
):
    legs = VersionedLegs(warehouse)
    legs.apply(deliveries)
    legs.roll_back(0)
    assert _count_by_file_version(spark.table(str(tables.CURRENT_LEGS))) == [
        ("a", 0, 2),
        ("b", 0, 2),
    ]

    legs.apply(
        deliveries.union(
            make_df(spark, "leg_reloads", [_make_versioned_leg(4, "b", "later")])
        )
    )
    assert _count_by_file_version(legs.current()) == [("a", 0, 2), ("b", 4, 1)]
    history_df = legs.load_history().drop("carregado_em", "arquivos_recebidos")
    assert history_df.collect()[-2:] == [
        (0, "ROLLBACK", 0, 4),
        (4, "REPLACE FILES", 1, 3),
    ]


def _make_fact_labels(spark, name="Aérea", threshold=15):
    registry_df = make_df(spark, "carriers_national", [make_carrier("AAA", name)])
    carriers_df = silver.silver_carriers(registry_df, registry_df)
    return FactLabels(carriers_df, bronze.build_default_codes(spark), threshold)


def _make_silver_airports(spark, name="Campo"):
    return silver.silver_airports(
        make_df(spark, "airports", [make_airport("SBAA", name)])
    )


# Each load appends to the copy counts, fact table, wide table and load log, in that order.
@pytest.mark.parametrize("stop_before_append", [2, 3, 4])
def test_merge_resumes_and_rewrites_only_changed_partitions(
    spark, warehouse, deliveries, monkeypatch, stop_before_append
):
    def run_merge():
        merge_loads(
            warehouse,
            Deliveries(deliveries),
            _make_fact_labels(spark),
            _make_silver_airports(spark),
        )

    def list_march_files():
        return warehouse.read(
            tables.FLIGHT_FACT, partitions=["2026-03-01"]
        ).inputFiles()

    _fail_on_call(monkeypatch, "append", stop_before_append)
    with pytest.raises(RuntimeError, match="midway"):
        run_merge()
    initial_files = list_march_files()
    initial_timestamps = dict(
        collect_sorted_rows(
            warehouse.read(tables.FLIGHT_FACT), "numero_voo", "_processado_em"
        )
    )

    run_merge()
    run_merge()
    fact_df = warehouse.read(tables.FLIGHT_FACT)
    assert fact_df.columns == [*gold.FACT_COLUMNS, "_processado_em"]
    assert initial_files and set(initial_files) < set(list_march_files())
    assert ("in both", initial_timestamps["in both"]) in collect_sorted_rows(
        fact_df, "numero_voo", "_processado_em"
    )
    wide_df = incremental.with_refresh_version(
        warehouse, warehouse.read(tables.WIDE_TABLE)
    )
    refresh_versions = collect_sorted_rows(wide_df, "numero_voo", "refreshed_in")
    assert refresh_versions == [
        ("added", 1),
        ("in both", 1),
        ("late report", 3),
        ("untouched", 3),
    ]
    rewritten_partitions = collect_sorted_rows(
        warehouse.history(tables.WIDE_TABLE), "rewritten"
    )
    assert rewritten_partitions == [
        ([],),
        (["2026-01-01", "2026-02-01"],),
        (["2026-03-01"],),
    ]


@pytest.mark.parametrize("change", [{"name": "Renamed"}, {"threshold": -1}])
def test_merge_matches_full_rebuild_when_labels_change_between_loads(
    spark, warehouse, deliveries, change
):
    initial_deliveries = Deliveries(deliveries.filter(col("versao") <= 1))
    merge_loads(
        warehouse,
        initial_deliveries,
        _make_fact_labels(spark),
        _make_silver_airports(spark),
    )
    rebuilt = Warehouse(spark)
    labels = _make_fact_labels(spark, **change)
    airports_df = _make_silver_airports(spark, "Renamed")
    for target in (warehouse, rebuilt):
        merge_loads(target, Deliveries(deliveries), labels, airports_df)
    for table in (tables.FLIGHT_FACT, tables.WIDE_TABLE):
        columns = rebuilt.read(table).drop("_processado_em").columns
        assert collect_sorted_rows(
            warehouse.read(table), *columns
        ) == collect_sorted_rows(rebuilt.read(table), *columns)


@pytest.mark.parametrize(
    "times",
    [["null"], ["0001-01-05 10:00:00", "1582-10-09 10:00:00", "9999-12-31 10:00:00"]],
)
def test_null_and_extreme_month_partitions_are_stored_and_rewritten(
    spark, warehouse, times
):
    rows = [
        make_leg(partida_prevista=departure, numero_voo=str(version), versao=version)
        for departure in times
        for version in (0, 1)
    ]
    merge_loads(
        warehouse,
        Deliveries(make_df(spark, "leg_reloads", rows)),
        _make_fact_labels(spark),
    )
    expected = [
        ("1", None if departure == "null" else f"{departure[:8]}01 00:00:00")
        for departure in times
    ]
    for fact_df in (
        warehouse.read(tables.FLIGHT_FACT),
        spark.table(str(tables.FLIGHT_FACT)),
    ):
        assert (
            collect_sorted_rows(
                fact_df.selectExpr("numero_voo", "string(mes_referencia)")
            )
            == expected
        )


def test_dimension_upsert_preserves_unchanged_row_timestamps_and_is_idempotent(
    spark, warehouse
):
    def make_registry_df(*rows):
        return silver.silver_airports(make_df(spark, "airports", list(rows)))

    existing_legs_df = make_df(spark, "flight_legs", [make_leg()])
    gold.publish_dimension(
        warehouse,
        existing_legs_df,
        make_registry_df(make_airport("SBAA"), make_airport("SBBB")),
    )
    initial_timestamp = warehouse.read(tables.AIRPORT_DIMENSION).first()[
        "_processado_em"
    ]
    incoming_legs_df = make_df(
        spark, "flight_legs", [make_leg(icao_origem="SBCC", icao_destino="")]
    )

    def run_upsert():
        return incremental.upsert_airport_dimension(
            warehouse, incoming_legs_df, make_registry_df(make_airport("SBAA"))
        )

    first_result = collect_sorted_rows(
        run_upsert(), "icao_aeroporto", "change_type", "_processado_em"
    )
    assert [
        (code, change_type, timestamp == initial_timestamp)
        for code, change_type, timestamp in first_result
    ] == [
        ("SBAA", "unchanged", True),
        ("SBBB", "updated", False),
        ("SBCC", "inserted", False),
    ]
    second_result = collect_sorted_rows(
        run_upsert(), "icao_aeroporto", "change_type", "_processado_em"
    )
    assert second_result == [
        (code, "unchanged", timestamp) for code, _, timestamp in first_result
    ]


def test_reloading_same_files_changes_only_load_timestamp(spark, odd_dir):
    expected_count = run_sql(layers_sql.BRONZE_FLIGHTS_LOAD, odd_dir).num_rows
    first_load, current_load = collect_sorted_rows(
        loads.load_compare_first_current(spark, odd_dir)
    )
    assert (first_load[0], current_load[0]) == ("versao 0 (1a carga)", "versao atual")
    assert (
        (first_load[1], first_load[3])
        == (current_load[1], current_load[3])
        == (expected_count, 0)
    )
    assert first_load[2] < current_load[2]
