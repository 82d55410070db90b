"""Legs without duplicates must not be shuffled. All test data is synthetic."""

from contextlib import contextmanager
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from legwork.operators import dedupe
from legwork.queries import layers, quality
from legwork.session import with_settings
from legwork.sources.frames import create_literal_df
from tests.builders import (
    make_airport,
    make_arrow_table,
    make_carrier,
    make_leg,
    collect_sorted_rows,
    write_tables,
)

MONTHS, LEGS_PER_MONTH = 6, 1_000
TOTAL_LEGS = MONTHS * LEGS_PER_MONTH

# Shuffle budget: fits a hash and a count, but not a flight number of 64 random characters.
BYTES_PER_LEG = 25


@pytest.fixture
def spread(spark):
    """Return a session with one scan task and shuffle partition per month, as on a large table."""
    settings = {
        "spark.sql.leafNodeDefaultParallelism": str(MONTHS),
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.shuffle.partitions": str(MONTHS),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return with_settings(spark, settings)


@pytest.fixture
def data(tmp_path):
    """Write legs in month order, then a duplicate of the first in a different timestamp format."""
    legs = [
        make_leg(
            f"2026-0{1 + n // LEGS_PER_MONTH}-05 10:00",
            numero_voo=sha256(b"%d" % n).hexdigest(),
        )
        for n in range(TOTAL_LEGS)
    ]
    legs.append({**legs[0], "partida_real": "2026-01-05 10:00:00.000"})
    data_dir = write_tables(
        tmp_path,
        airports=[make_airport("SBAA")],
        carriers_national=[make_carrier("AAA")],
    )
    legs_table = make_arrow_table("flight_legs", legs)
    pq.write_table(
        legs_table, tmp_path / "flight_legs.parquet", row_group_size=LEGS_PER_MONTH
    )
    return data_dir


@contextmanager
def bytes_shuffled(spark):
    """Yield a list that is filled on exit with the shuffle write bytes of each stage in the block."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    stage_bytes = []
    yield stage_bytes
    context.listenerBus().waitUntilEmpty()
    job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage_bytes.append(
                context.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
            )


@pytest.mark.parametrize("words", [1, 2**18])
def test_low_shuffle_count_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(dedupe, "_BITMAP_WORDS", words)
    # Hashing skips NULLs, so the first two keys collide.
    expected = {(None, "x"): 1, ("x", None): 1, (None, None): 2, ("", ""): 500}
    expected |= {(str(number), "y"): 1 if number % 10 else 3 for number in range(300)}
    rows = [(*key, i) for key, count in expected.items() for i in range(count)]
    df = create_literal_df(spark, rows, "a string, b string, other int")
    actual = collect_sorted_rows(
        dedupe.count_rows_per_key_low_shuffle(df, ["a", "b"], "n")
    )
    assert (
        len(actual) == len(expected) and {(a, b): n for a, b, n in actual} == expected
    )


@pytest.mark.parametrize("size", [0, 3])
def test_low_shuffle_count_keeps_all_rows_when_keys_are_unique(spark, size):
    counts_df = dedupe.count_rows_per_key_low_shuffle(spark.range(size), ["id"], "n")
    assert collect_sorted_rows(counts_df) == [(number, 1) for number in range(size)]


def test_both_refreshes_of_tagged_tables_shuffle_hashes_instead_of_full_rows(
    spread, data
):
    with bytes_shuffled(spread) as stage_bytes:
        assert layers.publish_table_tags(spread, data).count() == 31
    assert 0 < sum(stage_bytes) < 2 * TOTAL_LEGS * BYTES_PER_LEG
    assert spread.table("gold.fato_voos").count() == TOTAL_LEGS


def test_wide_table_build_writes_about_one_file_per_month(spread, data, tmp_path):
    assert (
        layers.gold_flight_wide_table(spread, data, str(tmp_path / "output")).count()
        == TOTAL_LEGS
    )
    for table in ("fato_voos", "obt_voos"):
        files = list((tmp_path / "output/gold" / table).rglob("part-*.parquet"))
        assert MONTHS <= len(files) <= MONTHS + 1


def test_claim_audit_shuffles_hashes_instead_of_full_rows(spread, data):
    with bytes_shuffled(spread) as stage_bytes:
        audit_rows = quality.description_claim_audit(spread, data).collect()
    assert ("every_leg_has_month", TOTAL_LEGS, 0, True) in audit_rows
    assert 0 < sum(stage_bytes) < TOTAL_LEGS * BYTES_PER_LEG
