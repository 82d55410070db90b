"""Scalability tests covering what jobs sort, shuffle and store. All test data is synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from legwork.analytics.assistant import answer_questions
from legwork.governance.documentation import propose_comments
from legwork.operators.changes import row_differences, build_signed_changes
from legwork.plans import gold, incremental, registries, tables
from legwork.queries import layers, loads, quality
from legwork.session import MAX_FILE_WRITERS_KEY, unsorted_writes, with_settings
from legwork.sources.frames import materialize, create_literal_df
from legwork.sources.warehouse import Warehouse
from tests.builders import (
    make_airport,
    make_carrier,
    make_df,
    make_leg,
    get_physical_plan,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def untuned(spark):
    """Return a session with Spark's default file writer limit and auto-broadcast joins disabled."""
    return with_settings(
        spark,
        {MAX_FILE_WRITERS_KEY: None, "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )


@pytest.fixture
def sorted_writes(monkeypatch):
    """Record whether each subsequent partitioned write requires Spark to sort all rows first."""
    sort_flags = []
    original_parquet = DataFrameWriter.parquet
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, columns):
        writer.columns = columns
        return original_partition_by(writer, columns)

    def spy_parquet(writer, *args, **kwargs):
        if getattr(writer, "columns", None):
            sort_flags.append(writer._spark.conf.get(MAX_FILE_WRITERS_KEY) == "0")
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return sort_flags


def _write_input_tables(data_dir, town="Vila"):
    legs = [
        make_leg(numero_voo="1"),
        make_leg(
            "2026-02-05 10:00:00",
            numero_voo="2",
            icao_empresa="BBB",
            icao_origem="SBCC",
        ),
        make_leg(
            numero_voo="3", icao_empresa=None, icao_origem=None, icao_destino="SBAA"
        ),
        make_leg(
            numero_voo="4", icao_empresa="", icao_origem="", partida_prevista="null"
        ),
    ]
    return write_tables(
        data_dir,
        flight_legs=legs,
        leg_reloads=[
            make_leg(numero_voo=f"v{version}", versao=version) for version in (1, 2, 3)
        ],
        airports=[make_airport("SBAA", municipio=town)],
        carriers_national=[make_carrier("AAA"), make_carrier("BBB")],
    )


def test_changed_labels_are_flagged_without_joining_old_and_new_legs(spark, tmp_path):
    before_df = layers.gold_flight_wide_table(
        spark, _write_input_tables(tmp_path / "old", town=None)
    )
    after_df = layers.gold_flight_wide_table(
        spark, _write_input_tables(tmp_path / "new", town="")
    )
    flagged_df = registries.flag_changed_labels(before_df, after_df)
    assert collect_sorted_rows(flagged_df.filter("relabelled"), "numero_voo") == [
        ("1",),
        ("3",),
    ]
    assert collect_sorted_rows(flagged_df.filter("NOT relabelled"), "numero_voo") == [
        ("2",),
        ("4",),
    ]
    assert not set(before_df.inputFiles()) & set(flagged_df.inputFiles())
    renamed_df = before_df.replace("Aérea", "Nova", "nome_companhia")
    flagged_df = registries.flag_changed_labels(before_df, renamed_df)
    assert collect_sorted_rows(flagged_df.filter("relabelled"), "numero_voo") == [
        ("1",),
        ("2",),
    ]


def test_table_writes_skip_sort_and_use_zstd(untuned, sorted_writes, tmp_path):
    df = make_df(untuned, "leg_reloads", [make_leg(versao=1), make_leg(versao=2)])
    Warehouse(untuned, str(tmp_path)).write(tables.DELIVERED_LEGS, df)
    row_groups = [
        pq.read_metadata(path).row_group(0) for path in tmp_path.rglob("part-*.parquet")
    ]
    assert {row_group.column(0).compression for row_group in row_groups} == {"ZSTD"}
    assert sorted_writes == [False]


def test_unsorted_writes_restores_session_config(untuned):
    with unsorted_writes(untuned):
        with pytest.raises(RuntimeError), unsorted_writes(untuned):
            raise RuntimeError
        assert untuned.conf.get(MAX_FILE_WRITERS_KEY) == "64"
    assert untuned.conf.get(MAX_FILE_WRITERS_KEY, None) is None
    untuned.conf.set(MAX_FILE_WRITERS_KEY, "3")
    with unsorted_writes(untuned):
        assert untuned.conf.get(MAX_FILE_WRITERS_KEY) == "3"
    assert untuned.conf.get(MAX_FILE_WRITERS_KEY) == "3"


def test_exclude_legs_avoids_shuffling_retained_rows(untuned):
    rows = [make_leg(numero_voo=str(number)) for number in range(200)] + [
        make_leg(numero_voo=None)
    ]
    legs_df = materialize(
        gold.select_leg_keys(make_df(untuned, "flight_legs", rows))
    ).rows
    is_excluded = col("numero_voo").isNull() | (col("numero_voo") == "7")
    excluded_ids_df = legs_df.filter(is_excluded).select(*incremental.leg_id())
    retained_df = incremental.exclude_legs(legs_df, excluded_ids_df)
    assert re.search(r"Union|Exchange", get_physical_plan(retained_df))[0] == "Union"
    assert collect_sorted_rows(retained_df) == collect_sorted_rows(
        legs_df.filter(~is_excluded)
    )
    assert incremental.exclude_legs(legs_df, excluded_ids_df.limit(0)).count() == 201
    # These unrelated IDs fill the bitmap enough to cause false positives for retained legs.
    unrelated_ids_df = untuned.range(2_000_000).select("id", "id")
    assert (
        incremental.exclude_legs(
            legs_df, excluded_ids_df.union(unrelated_ids_df)
        ).count()
        == 199
    )


def test_publish_column_comments_skips_sort_on_write(untuned, sorted_writes, tmp_path):
    assert (
        layers.publish_column_comments(untuned, _write_input_tables(tmp_path)).count()
        == 131
    )
    assert sorted_writes == [False] * 4


def test_publish_table_tags_skips_sort_on_write(untuned, sorted_writes, tmp_path):
    assert (
        layers.publish_table_tags(untuned, _write_input_tables(tmp_path)).count() == 31
    )
    assert sorted_writes == [False] * 4


def test_stored_copy_counts_are_summed_only_for_legs_in_the_load(untuned):
    copy_counts_df = untuned.range(3000).selectExpr(
        "id % 1000 AS _id_1", "0L AS _id_2", "1 AS _copias"
    )
    totals_df = incremental.get_stored_copy_counts(
        copy_counts_df, copy_counts_df.filter("_id_1 < 2")
    )
    assert collect_sorted_rows(totals_df) == [(0, 0, 3), (1, 0, 3)]


def test_broad_questions_use_pre_aggregated_totals(spark, tmp_path):
    wide_df = layers.gold_flight_wide_table(spark, _write_input_tables(tmp_path))
    questions_df = create_literal_df(
        spark, [("How many flights in January 2026?",)], "question string"
    )
    answers_df = answer_questions(questions_df, wide_df)
    plan = get_physical_plan(answers_df)
    assert (
        re.search(r"HashAggregate|FileScan", plan[plan.index("Generate") :])[0]
        != "FileScan"
    )
    assert collect_sorted_rows(answers_df, "value", "based_on_legs") == [(2, 2)]


def test_row_differences_rebalances_partitions_before_aggregating(spark):
    before_df = spark.range(4)
    after_df = spark.range(1, 5).union(spark.range(3, 4))
    diff_df = row_differences(build_signed_changes(before_df, after_df), ["id"])
    plan = get_physical_plan(diff_df)
    assert plan.rindex("HashAggregate") < plan.index("REBALANCE_PARTITIONS_BY_COL")
    assert collect_sorted_rows(diff_df) == [(0, 1, 0), (3, 1, 2), (4, 0, 1)]


def test_grain_reconciliation_skips_sort_on_write(untuned, sorted_writes, tmp_path):
    counts_df = layers.gold_grain_reconciliation(untuned, _write_input_tables(tmp_path))
    assert collect_sorted_rows(counts_df) == [(4, 0, 4, 4, 3, 2, 0, 2)]
    assert sorted_writes == [False] * 2


def test_rollback_skips_sort_on_write(untuned, sorted_writes, tmp_path):
    assert collect_sorted_rows(
        loads.load_rollback(untuned, _write_input_tables(tmp_path)), "versao", "linhas"
    ) == [(1, 1)]
    assert sorted_writes == [False]


def test_wide_table_is_clustered_by_route(spark, tmp_path):
    legs = [
        make_leg(numero_voo=str(number), icao_origem=f"SBA{number % 3}")
        for number in range(30)
    ]
    data_dir = write_tables(
        tmp_path / "data", flight_legs=legs, carriers_national=[make_carrier("AAA")]
    )
    layers.gold_flight_wide_table(spark, data_dir, str(tmp_path / "output"))
    (part_file,) = (tmp_path / "output/gold/obt_voos").rglob("part-*.parquet")
    origins = pq.ParquetFile(part_file).read()["icao_origem"].to_pylist()
    assert len(origins) == 30 and origins == sorted(origins, key=origins.index)


def test_propose_comments_does_not_broadcast_catalog(spark):
    column = {"table_catalog": "c", "table_schema": "s", "column_name": "x"}
    comments = {"a": "First", "b": "Second", "heir": ""}
    rows = [
        {**column, "table_name": name, "comment": text}
        for name, text in comments.items()
    ]
    edges = [("c.s.a", "c.s.heir"), ("c.s.b", "c.s.heir")]
    edges_df = create_literal_df(spark, edges, "source string, target string")
    proposals_df = propose_comments(make_df(spark, "catalog_columns", rows), edges_df)
    assert "Broadcast" not in get_physical_plan(proposals_df)
    assert collect_sorted_rows(proposals_df) == [("c.s.heir", "x", 2, "c.s.a", "First")]


def test_load_history_skips_sort_on_write(untuned, sorted_writes, tmp_path):
    history_df = loads.load_history(untuned, _write_input_tables(tmp_path))
    assert collect_sorted_rows(history_df, "versao", "linhas_na_tabela") == [
        (0, 4),
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert sorted_writes == [False]


def test_snapshot_skips_sort_on_write(untuned, sorted_writes, tmp_path):
    assert collect_sorted_rows(
        loads.load_snapshot_as_of(untuned, _write_input_tables(tmp_path)), "numero_voo"
    ) == [("v2",)]
    assert sorted_writes == [False]


def test_claim_audit_skips_sort_on_write(untuned, sorted_writes, tmp_path):
    audit_df = quality.description_claim_audit(untuned, _write_input_tables(tmp_path))
    assert ("every_leg_has_month", 4, 1, False) in collect_sorted_rows(audit_df)
    assert sorted_writes == [False] * 2
