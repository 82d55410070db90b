"""Test streaming recovery by restarting each job after a partially committed micro-batch."""

import os
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from legwork.plans import bronze, gold, tables
from legwork.plans.incremental import merge_loads
from legwork.plans.loads import Deliveries
from legwork.queries import layers_sql, quality_sql, streams, streams_sql
from legwork.queries.inputs import Inputs
from legwork.sources.datasets import SCHEMAS
from legwork.sources.line_archive import restore_files
from legwork.sources.warehouse import Warehouse
from legwork.streaming import jobs
from legwork.streaming.inputs import replay_as_stream, stream_parquet
from tests.builders import (
    BANNER,
    FLIGHT_HEADER,
    csv_line,
    make_df,
    make_leg,
    collect_sorted_rows,
    write_file,
    write_flight_file,
)
from tests.oracle import assert_matches_sql


@pytest.fixture
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


@pytest.fixture
def backwards(spark, odd_dir, tmp_path):
    """Return a function that streams a table as three micro-batches in reverse order."""

    def stream_in_reverse(dataset):
        table = pq.read_table(Path(odd_dir, f"{dataset}.parquet"))
        input_dir = tmp_path / "inbox"
        batch_size = table.num_rows // 3 + 1
        input_dir.mkdir()
        for part in range(3):
            pq.write_table(
                table.slice(part * batch_size, batch_size),
                input_dir / f"{part}.parquet",
            )
            os.utime(input_dir / f"{part}.parquet", (0, 1000 - part))
        return stream_parquet(
            spark, str(input_dir), SCHEMAS[dataset], files_per_batch=1
        )

    return stream_in_reverse


@pytest.fixture
def run_interrupted(monkeypatch):
    """Return a runner that fails a job on its third write, before checkpointing, then reruns it."""

    def run_with_restart(job):
        original_record = Warehouse.record
        call_counter = iter(range(1, 1000))

        def fail_on_third_call(*args, **kwargs):
            if next(call_counter) == 3:
                raise RuntimeError("stopped midway")
            original_record(*args, **kwargs)

        monkeypatch.setattr(Warehouse, "record", fail_on_third_call)
        with pytest.raises(StreamingQueryException, match="stopped midway"):
            job()
        return job()

    return run_with_restart


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (streams.stream_files_to_silver, streams_sql.STREAM_FILES_TO_SILVER),
        (streams.stream_quality_quarantine, streams_sql.STREAM_QUALITY_QUARANTINE),
        (streams.stream_gold_fact, streams_sql.STREAM_GOLD_FACT),
        (
            streams.stream_airport_daily_punctuality,
            streams_sql.STREAM_AIRPORT_DAILY_PUNCTUALITY,
        ),
        (streams.stream_republished_files, streams_sql.STREAM_REPUBLISHED_FILES),
        (streams.stream_lineage_edges, streams_sql.STREAM_LINEAGE_EDGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_interrupted_backfill_resumes(
    spark, odd_dir, tmp_path, run_interrupted, query, sql
):
    assert_matches_sql(
        run_interrupted(lambda: query(spark, odd_dir, str(tmp_path))), sql, odd_dir
    )
    assert len(list(tmp_path.glob("checkpoints/*/commits/[0-9]"))) >= 3


def test_multipart_file_is_ingested_in_one_batch(spark, warehouse, tmp_path):
    lines = [BANNER, FLIGHT_HEADER, *[csv_line(make_leg())] * 30_000]
    rows = [
        {"file_name": "[a].csv", "line_no": n, "line_text": t}
        for n, t in enumerate(lines, 1)
    ]
    landing_dir = str(tmp_path / "landing")
    restore_files(
        make_df(spark, "leg_file_lines", rows),
        "line_text",
        landing_dir,
        lines_per_part=10_000,
    )
    jobs.start_files_to_silver(
        warehouse, landing_dir, files_per_batch=1
    ).awaitTermination()
    assert collect_sorted_rows(
        warehouse.history(tables.SILVER_FLIGHTS), "rows_written"
    ) == [(0,), (30_000,)]


@pytest.mark.parametrize("merged", [False, True])
def test_stream_extends_existing_fact_and_wide_tables(
    spark, warehouse, inputs, odd_dir, merged
):
    subset_filter = "hash(numero_voo, icao_origem) % 2 = 0"
    if merged:
        deliveries = Deliveries(
            inputs.deliveries().filter(f"versao = 0 AND {subset_filter}")
        )
        merge_loads(warehouse, deliveries, inputs.fact_labels(), inputs.airports())
    else:
        silver_tables = inputs.typed_tables()
        gold.build_gold(
            warehouse,
            replace(silver_tables, flights=silver_tables.flights.filter(subset_filter)),
        )
    streams.stream_gold_fact(spark, odd_dir, warehouse.root, batches=2)
    wide_df = spark.table(str(tables.WIDE_TABLE)).drop("_processado_em")
    assert_matches_sql(wide_df, layers_sql.GOLD_FLIGHT_WIDE_TABLE, odd_dir)


def test_files_are_ingested_exactly_once_regardless_of_age(
    warehouse, tmp_path, run_interrupted
):
    landing_dir = tmp_path / "landing"
    write_flight_file(landing_dir / "a.csv", make_leg(), make_leg())
    write_file(landing_dir / "refused.csv", BANNER, "Other;Header", "1;2")
    run_interrupted(
        lambda: jobs.start_files_to_silver(
            warehouse, str(landing_dir)
        ).awaitTermination()
    )

    os.utime(write_flight_file(landing_dir / "old.csv", make_leg(dep=7)), (0, 1000))
    jobs.start_files_to_silver(warehouse, str(landing_dir)).awaitTermination()
    silver_rows = collect_sorted_rows(
        warehouse.read(tables.SILVER_FLIGHTS), "_arquivo_origem", "atraso_partida_min"
    )
    assert silver_rows == [("a.csv", 0), ("a.csv", 0), ("old.csv", 7)]
    assert warehouse.read(tables.BRONZE_FLIGHTS).count() == 3
    assert collect_sorted_rows(warehouse.read(tables.REJECTED_FILES), "file_name") == [
        ("refused.csv",)
    ]


def test_running_stream_ingests_new_files(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = jobs.start_files_to_silver(warehouse, str(landing_dir), every="1 second")
    try:
        assert warehouse.read(tables.SILVER_FLIGHTS).count() == 0
        Path(write_flight_file(tmp_path / "upload.csv", make_leg())).rename(
            landing_dir / "a.csv"
        )
        # The first call may return early if a trigger listed the directory before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.read(tables.SILVER_FLIGHTS).count() == 1


def test_streaming_ingestion_raises_after_full_load(warehouse, tmp_path):
    path = write_flight_file(tmp_path / "landing" / "a.csv", make_leg())
    bronze.load_flights(warehouse, path)
    with pytest.raises(ValueError, match="full load"):
        jobs.start_files_to_silver(warehouse, str(tmp_path / "landing"))


def test_restart_raises_when_checkpoint_is_missing(warehouse, backwards, tmp_path):
    lineage_stream = backwards("lineage_log")
    jobs.lineage_edges(lineage_stream, warehouse).awaitTermination()
    shutil.rmtree(tmp_path / "warehouse" / "checkpoints")
    with pytest.raises(FileNotFoundError, match="lineage_edges"):
        jobs.lineage_edges(lineage_stream, warehouse)


def test_quarantine_and_metrics_match_sql_after_restart(
    warehouse, inputs, odd_dir, backwards, run_interrupted
):
    raw_stream = backwards("flight_legs")
    registries = (inputs.airports(), inputs.carriers())
    run_interrupted(
        lambda: jobs.start_quality_quarantine(
            raw_stream, warehouse, *registries
        ).awaitTermination()
    )
    quarantine_df = warehouse.read(tables.QUARANTINE).drop("_quarentenado_em")
    assert_matches_sql(quarantine_df, quality_sql.QUALITY_QUARANTINE, odd_dir)
    metrics_df = warehouse.read(tables.FILE_RULE_METRICS)
    assert_matches_sql(metrics_df, streams_sql.STREAM_QUALITY_QUARANTINE, odd_dir)


def test_flight_fact_matches_sql_after_restart(
    warehouse, inputs, odd_dir, backwards, run_interrupted
):
    raw_stream = backwards("flight_legs")
    run_interrupted(
        lambda: jobs.start_flight_fact(
            raw_stream, warehouse, inputs.fact_labels()
        ).awaitTermination()
    )
    fact_df = warehouse.read(tables.FLIGHT_FACT).drop("_processado_em")
    assert_matches_sql(fact_df, streams_sql.STREAM_GOLD_FACT, odd_dir)
    assert len(warehouse.batches(tables.FLIGHT_FACT)) == 3


def test_airport_daily_stats_match_sql_after_restart(
    warehouse, odd_dir, backwards, run_interrupted
):
    raw_stream = backwards("flight_legs")
    run_interrupted(
        lambda: jobs.start_airport_daily_stats(raw_stream, warehouse).awaitTermination()
    )
    daily_stats_df = warehouse.read(tables.AIRPORT_BOARD).drop(
        "dep_minutes", "mes_referencia"
    )
    assert_matches_sql(
        daily_stats_df, streams_sql.STREAM_AIRPORT_DAILY_PUNCTUALITY, odd_dir
    )


def test_file_totals_handle_out_of_order_versions(
    warehouse, inputs, odd_dir, backwards, run_interrupted
):
    reload_stream = backwards("leg_reloads")
    initial_df = inputs.raw_flights()
    run_interrupted(
        lambda: jobs.file_carrier_totals(
            reload_stream, warehouse, initial_df
        ).awaitTermination()
    )
    totals_df = warehouse.read(tables.FILE_CARRIER_TOTALS)
    assert_matches_sql(totals_df, streams_sql.STREAM_REPUBLISHED_FILES, odd_dir)


def test_lineage_edges_match_sql_after_restart(
    warehouse, odd_dir, backwards, run_interrupted
):
    lineage_stream = backwards("lineage_log")
    run_interrupted(
        lambda: jobs.lineage_edges(lineage_stream, warehouse).awaitTermination()
    )
    edges_df = warehouse.read(tables.LINEAGE_EDGES).drop("bucket")
    assert_matches_sql(edges_df, streams_sql.STREAM_LINEAGE_EDGES, odd_dir)


@pytest.mark.parametrize("files", [1, 6])
def test_replay_streams_all_rows_in_multiple_batches(
    spark, warehouse, inputs, odd_dir, tmp_path, files
):
    lineage_df = inputs.table("lineage_log")
    path = str(tmp_path / "log")
    lineage_df.repartition(files).write.parquet(path)
    lineage_stream = replay_as_stream(
        spark.read.parquet(path), str(tmp_path / "inbox"), batches=3
    )
    jobs.lineage_edges(lineage_stream, warehouse).awaitTermination()
    assert len(warehouse.batches(tables.LINEAGE_EDGES)) == 3
    edges_df = warehouse.read(tables.LINEAGE_EDGES).drop("bucket")
    assert_matches_sql(edges_df, streams_sql.STREAM_LINEAGE_EDGES, odd_dir)
