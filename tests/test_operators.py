import random
from datetime import datetime

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from legwork.operators import changes, columns, dedupe, joins, quality, reconcile, sets
from legwork.operators.sketches import histogram_percentiles
from legwork.session import with_settings
from legwork.sources.frames import create_literal_df
from tests.builders import get_physical_plan, collect_sorted_rows


@pytest.fixture
def shuffling(spark):
    """Return a session with automatic broadcast joins and partition coalescing disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return with_settings(spark, settings)


def test_rename_checked_reports_all_missing_columns(spark):
    df = create_literal_df(spark, [("1", "2")], "`Número Voo` string, `a.b` string")
    assert columns.rename_checked(df, {"a.b": "x", "Número Voo": "y"}).first() == (
        "2",
        "1",
    )
    with pytest.raises(columns.MissingColumnsError) as exc_info:
        columns.rename_checked(df, {"gone": "x", "a.b": "y", "lost": "z"})
    assert exc_info.value.missing == ["gone", "lost"]


def test_audit_timestamp_round_trips(spark):
    timestamp = datetime(2026, 3, 8, 2, 30)
    assert (
        columns.with_audit_timestamp(spark.range(1), "at", timestamp).first().at
        == timestamp
    )


def test_dedupe_keeps_first_row_in_sort_order_and_treats_nulls_as_equal(spark):
    rows = [
        (None, 2, "late"),
        (None, 1, "b"),
        (None, 1, "a"),
        ("k", None, "z"),
        ("k", 0, "y"),
    ]
    df = create_literal_df(spark, rows, "key string, at int, file string")
    deduped_df = dedupe.dedupe_exact(df, ["key"], ["at"])
    assert collect_sorted_rows(deduped_df) == [(None, 1, "a"), ("k", None, "z")]


def test_preferred_per_key_keeps_preferred_row_and_drops_blank_keys(spark):
    rows = [("k", None, "a"), ("k", "on", "Á"), ("k", "on", "Z")]
    rows += [("", "on", "x"), (None, "on", "x")]
    df = create_literal_df(spark, rows, "key string, status string, name string")
    preferred_df = dedupe.preferred_per_key(df, "key", col("status") == "on", ["name"])
    assert collect_sorted_rows(preferred_df) == [("k", "on", "Z")]


def test_small_lookup_is_broadcast_without_shuffle(spark):
    plan = get_physical_plan(
        joins.join_lookup(spark.range(10**9), spark.range(10), ["id"])
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_shuffled_lookup_join_matches_plain_join(shuffling, how):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 4 = 0 THEN NULL ELSE id % 50 END AS key"
    )
    df = shuffling.range(0, 600, 1, 8).selectExpr(key_expr, "id")
    lookup_df = shuffling.range(60).selectExpr(
        "nullif(id % 40, 7) AS key", "id AS value"
    )
    expected = collect_sorted_rows(df.join(lookup_df, ["key"], how))
    assert (
        collect_sorted_rows(joins.join_lookup(df, lookup_df, ["key"], how)) == expected
    )


def test_skewed_key_is_split_across_tasks_with_aggregated_lookup(shuffling):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    spark = with_settings(shuffling, skew_settings)
    skewed_df = spark.range(0, 8000, 1, 16).selectExpr(
        "if(id % 10 = 0, id, 1) AS key", "id"
    )
    lookup_df = spark.range(9000).groupBy((col("id") % 8999).alias("key")).count()
    joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = Counter(row.task for row in joined_df.collect()).items()
    assert max(count for _, count in rows_per_task) < 0.6 * 8000


def test_reference_flags_are_non_null_and_preserve_row_count(spark):
    df = create_literal_df(
        spark, [("A",), ("A",), ("a",), ("",), (None,)], "code string"
    )
    registry_df = create_literal_df(
        spark, [("A",), ("A",), ("",), (None,)], "icao string"
    )
    flagged_df = joins.add_reference_flags(df, {"known": ("code", registry_df)}, "icao")
    assert collect_sorted_rows(flagged_df) == [
        (None, False),
        ("", False),
        ("A", True),
        ("A", True),
        ("a", False),
    ]


def test_distinct_keys_across_columns_excludes_blanks(spark):
    df = create_literal_df(
        spark, [("A", "B"), ("B", ""), (None, "C")], "x string, y string"
    )
    assert collect_sorted_rows(
        sets.distinct_keys_across_columns(df, ["x", "y"], "key")
    ) == [("A",), ("B",), ("C",)]


def test_null_rule_result_counts_as_failure_in_metrics_and_quarantine(spark):
    df = create_literal_df(
        spark, [("ok", 1), (None, 1), ("bad", 9), ("ok", None)], "s string, n int"
    )
    rules = {
        "known": quality.expect_one_of("s", ["ok"]),
        "small": quality.expect_between("n", 0, 5),
    }
    assert collect_sorted_rows(quality.compute_rule_metrics(df, rules)) == [
        ("known", 2, 2),
        ("small", 3, 1),
    ]
    assert collect_sorted_rows(quality.quarantine(df, rules, "why")) == [
        (None, 1, "known"),
        ("bad", 9, "known | small"),
    ]


def test_reconciliation_reports_missing_rows(spark):
    sources = {"x": spark.range(3), "y": spark.range(0)}
    assert collect_sorted_rows(
        reconcile.reconcile_row_counts(spark.range(5), spark.range(4))
    ) == [(5, 4, 1)]
    assert collect_sorted_rows(reconcile.reconcile_union(sources, spark.range(1))) == [
        (3, 0, 3, 1, 2)
    ]


def test_compare_loads_matches_rows_one_to_one(spark):
    schema = "value string, at int"
    first_df = create_literal_df(
        spark, [("a", 1), ("a", 2), ("a", 2), (None, 1), ("", 1)], schema
    )
    second_df = create_literal_df(spark, [("a", 5), (None, 6), ("b", 7)], schema)
    comparison_df = changes.compare_loads(
        {"first": first_df, "second": second_df}, "at"
    )
    assert collect_sorted_rows(comparison_df) == [
        ("first", 5, 1, 3),
        ("second", 3, 5, 1),
    ]


def test_upsert_applies_only_new_and_changed_rows(spark):
    schema = "key int, value string, stamp string"
    existing_df = create_literal_df(
        spark, [(1, None, "old"), (2, None, "old"), (3, "x", "old")], schema
    )
    incoming_df = create_literal_df(
        spark, [(1, None, "new"), (2, "", "new"), (4, "y", "new")], schema
    )
    assert collect_sorted_rows(
        changes.upsert(existing_df, incoming_df, "key", ["value"])
    ) == [
        (1, None, "old"),
        (2, "", "new"),
        (3, "x", "old"),
        (4, "y", "new"),
    ]


def test_histogram_percentiles_match_exact_percentiles(spark):
    rng = random.Random(3)
    values = [rng.randint(-5, 40) for _ in range(301)]
    rows = [("g", value) for value in values] + [
        ("g", None),
        ("nulls", None),
        (None, 4),
    ]
    df = create_literal_df(spark, rows, "key string, value int")
    values.sort()
    assert collect_sorted_rows(
        histogram_percentiles(df, ["key"], "value", {"p50": 50, "p99": 99})
    ) == [
        (None, 1, 4, 4),
        ("g", 301, values[150], values[297]),
    ]
