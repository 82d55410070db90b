"""Check that task count, not task size, grows with the input. All data is synthetic."""

from contextlib import contextmanager
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from legwork import session
from legwork.queries import layers, quality
from tests.builders import (
    make_airport,
    make_arrow_table,
    make_carrier,
    make_leg,
    write_tables,
)

LEGS = 12_000
LEGS_PER_TASK = 2_000
LEGS_PER_GROUP = 500


@pytest.fixture
def narrow(spark, monkeypatch):
    """Return a session that defaults to a single partition for scans and shuffles."""
    monkeypatch.setattr("legwork.session.ROWS_PER_TASK", LEGS_PER_TASK, raising=False)
    monkeypatch.setattr(
        "legwork.sources.warehouse.ROWS_PER_GROUP", LEGS_PER_GROUP, raising=False
    )
    settings = {
        "spark.sql.leafNodeDefaultParallelism": "1",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    return session.with_settings(spark, settings)


@pytest.fixture
def data(tmp_path):
    """Write legs with one duplicate. Long flight numbers keep Parquet footer overhead small."""
    flight_numbers = [
        sha256(b"%d" % (number % (LEGS - 1))).hexdigest() for number in range(LEGS)
    ]
    legs = [make_leg(numero_voo=number) for number in flight_numbers]
    data_dir = write_tables(
        tmp_path,
        airports=[make_airport("SBAA")],
        carriers_national=[make_carrier("AAA")],
    )
    arrow_table = make_arrow_table("flight_legs", legs)
    pq.write_table(
        arrow_table, tmp_path / "flight_legs.parquet", row_group_size=LEGS_PER_GROUP
    )
    return data_dir


@contextmanager
def rows_shuffled(spark):
    """Yield a list, filled on exit with the shuffle records written and read by each new task."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    sc.listenerBus().waitUntilEmpty()
    job_ids_before = set(tracker.getJobIdsForGroup())
    record_counts = []
    yield record_counts
    sc.listenerBus().waitUntilEmpty()
    for job_id in set(tracker.getJobIdsForGroup()) - job_ids_before:
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            tasks = sc.statusStore().taskList(stage_id, 0, 1000)
            for task_index in range(tasks.size()):
                metrics = tasks.apply(task_index).taskMetrics()
                if metrics.isDefined():
                    record_counts.append(
                        metrics.get().shuffleWriteMetrics().recordsWritten()
                    )
                    record_counts.append(
                        metrics.get().shuffleReadMetrics().recordsRead()
                    )


def test_nested_bounded_tasks_use_max_partition_count_and_restore_config(narrow):
    config_keys = (
        session.MIN_SCAN_PARTITIONS_KEY,
        session.INITIAL_SHUFFLE_PARTITIONS_KEY,
    )
    with session.bounded_tasks(narrow, 1000 * LEGS_PER_TASK):
        with pytest.raises(RuntimeError), session.bounded_tasks(
            narrow, 2000 * LEGS_PER_TASK
        ):
            with session.bounded_tasks(narrow, 0):
                assert [narrow.conf.get(key) for key in config_keys] == ["2000", "2000"]
            raise RuntimeError
        assert [narrow.conf.get(key) for key in config_keys] == ["1000", "1000"]
    narrow.conf.set(session.MIN_SCAN_PARTITIONS_KEY, "3")
    with session.bounded_tasks(narrow, 1000 * LEGS_PER_TASK):
        assert [narrow.conf.get(key) for key in config_keys] == ["3", "1000"]
    assert [narrow.conf.get(key, None) for key in config_keys] == ["3", None]


def test_publish_column_comments_limits_rows_per_task(narrow, data):
    with rows_shuffled(narrow) as rows_per_task:
        assert layers.publish_column_comments(narrow, data).count() == 131
    assert 0 < max(rows_per_task) <= 2 * LEGS_PER_TASK


def test_publish_table_tags_limits_rows_per_task(narrow, data):
    with rows_shuffled(narrow) as rows_per_task:
        assert layers.publish_table_tags(narrow, data).count() == 31
    assert 0 < max(rows_per_task) <= 2 * LEGS_PER_TASK


def test_grain_reconciliation_limits_rows_per_task(narrow, data):
    with rows_shuffled(narrow) as rows_per_task:
        counts = layers.gold_grain_reconciliation(narrow, data).collect()
    assert counts == [(LEGS, 1, LEGS - 1, LEGS - 1, 2, 1, 0, 0)]
    assert 0 < max(rows_per_task) <= 2 * LEGS_PER_TASK


def test_wide_table_build_limits_rows_per_task(narrow, data):
    with rows_shuffled(narrow) as rows_per_task:
        assert layers.gold_flight_wide_table(narrow, data).count() == LEGS - 1
    assert 0 < max(rows_per_task) <= 2 * LEGS_PER_TASK


def test_description_claim_audit_limits_rows_per_task(narrow, data):
    with rows_shuffled(narrow) as rows_per_task:
        audit_rows = quality.description_claim_audit(narrow, data).collect()
    assert ("every_leg_has_month", LEGS - 1, 0, True) in audit_rows
    assert 0 < max(rows_per_task) <= 2 * LEGS_PER_TASK
