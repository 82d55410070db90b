from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from legwork.governance.documentation import require_documented
from legwork.session import run_concurrently, with_settings
from legwork.sources import catalog, folders
from legwork.sources.catalog import CatalogExport, Table
from legwork.sources.frames import materialize
from legwork.sources.warehouse import PublishError, Warehouse
from tests.builders import collect_sorted_rows

SPECIAL_CHARS_TEXT = 'It\'s "São Paulo" \\ 100% ${spark.app.name}'
TABLE = Table(
    "trial",
    "numbers",
    SPECIAL_CHARS_TEXT,
    {"id": SPECIAL_CHARS_TEXT},
    {"owner's": SPECIAL_CHARS_TEXT},
)
PARTITIONED_TABLE = replace(TABLE, partitioned_by="part")


def _ids(df):
    return [row[0] for row in collect_sorted_rows(df, "id")]


def _write_partitioned_table(warehouse, *range_args):
    df = warehouse.spark.range(*range_args).selectExpr(
        "nullif(id % 3, 2) AS part", "id"
    )
    return warehouse.write(PARTITIONED_TABLE, df)


def _read_visible_ids(warehouse, table=TABLE):
    """Return the published IDs, asserting that reads by path and by catalog name match."""
    ids = _ids(warehouse.read(table))
    assert _ids(catalog.read_table(warehouse.spark, TABLE, ["id"])) == ids
    return ids


def test_full_refresh_overwrites_rows_and_schema_and_retains_history(spark, warehouse):
    warehouse.full_refresh(TABLE, spark.range(2))
    assert _read_visible_ids(warehouse) == [0, 1]
    warehouse.full_refresh(TABLE, spark.range(3, 4))
    assert _read_visible_ids(warehouse) == [3]
    warehouse.full_refresh(TABLE, spark.range(5, 6).withColumn("extra", lit("x")))
    assert spark.table(str(TABLE)).columns == ["id", "extra"]
    assert _ids(warehouse.read(TABLE, edition=0)) == [0, 1]
    assert collect_sorted_rows(warehouse.history(TABLE), "edition", "rows_written") == [
        (0, 2),
        (1, 1),
        (2, 1),
    ]


def test_failed_write_or_row_count_check_leaves_table_unchanged(spark, warehouse):
    warehouse.full_refresh(TABLE, spark.range(2))
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "if(id = 7, raise_error('broken'), id) AS id"
    )
    with pytest.raises(Exception, match="broken"):
        warehouse.full_refresh(TABLE, failing_df)
    with pytest.raises(PublishError, match="wrote 9 rows, expected 10"):
        warehouse.replace(warehouse.write(TABLE, spark.range(9)).expect_rows(10))
    assert _read_visible_ids(warehouse) == [0, 1]


def test_task_retries_do_not_duplicate_or_miscount_rows(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    flaky_df = spark.range(0, 100, 1, 4).mapInArrow(fail_on_first_attempt, "id bigint")
    staged_write = warehouse.write(TABLE, flaky_df, total=F.sum("id"))
    warehouse.replace(staged_write.expect_rows(100))
    assert staged_write.metrics == {"total": 4950}
    assert _read_visible_ids(warehouse) == list(range(100))


@pytest.mark.parametrize("earlier", [Warehouse.replace, Warehouse.append])
@pytest.mark.parametrize("later", [Warehouse.replace, Warehouse.append])
def test_table_can_be_republished_after_its_files_are_deleted(
    spark, warehouse, earlier, later
):
    with folders.temporary_folder(spark, "trial") as folder:
        temp_warehouse = Warehouse(spark, folder)
        earlier(temp_warehouse, temp_warehouse.write(TABLE, spark.range(1)))
        assert _read_visible_ids(temp_warehouse) == [0]
    later(warehouse, warehouse.write(TABLE, spark.range(2)))
    assert _read_visible_ids(warehouse) == [0, 1]


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    for batch_id in (0, 1, 1, 0):
        staged_write = warehouse.write(TABLE, spark.range(batch_id, batch_id + 1))
        warehouse.append(staged_write, batch=f"job.{batch_id}")
        assert _read_visible_ids(warehouse)[0] == 0
    warehouse.append(warehouse.write(TABLE, spark.range(9, 10)), batch="other.0")
    assert _read_visible_ids(warehouse) == [0, 1, 9]
    assert warehouse.batches(TABLE) == ["job.0", "job.1", "other.0"]
    warehouse.full_refresh(TABLE, spark.range(1))
    assert "job.0" not in warehouse.batches(TABLE)


def test_view_and_metadata_file_sizes_do_not_grow_with_batch_count(
    spark, warehouse, tmp_path
):
    sizes = []
    for _ in range(6):
        warehouse.append(_write_partitioned_table(warehouse, 6), rewriting=["0"])
        view_ddl = spark.sql(f"SHOW CREATE TABLE {TABLE}").first()[0]
        sizes.append(
            (
                len(view_ddl),
                max(path.stat().st_size for path in tmp_path.rglob("*.json")),
            )
        )
    assert sizes[1] == sizes[-1]


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.full_refresh(TABLE, spark.range(2))
    with pytest.raises(PublishError, match="other columns"):
        warehouse.append(warehouse.write(TABLE, spark.range(2).toDF("other")))


def test_partition_overwrite_preserves_files_in_other_partitions(spark, warehouse):
    warehouse.replace(_write_partitioned_table(warehouse, 6))
    untouched_files = warehouse.read(PARTITIONED_TABLE, partitions=["0"]).inputFiles()
    warehouse.append(
        _write_partitioned_table(warehouse, 6, 8),
        rewriting=["1", catalog.NULL_PARTITION],
    )
    assert _read_visible_ids(warehouse, PARTITIONED_TABLE) == [0, 3, 6, 7]
    assert (
        warehouse.read(PARTITIONED_TABLE).columns
        == spark.table(str(TABLE)).columns
        == ["part", "id"]
    )
    assert set(untouched_files) < set(warehouse.read(PARTITIONED_TABLE).inputFiles())
    warehouse.append(_write_partitioned_table(warehouse, 0), rewriting=["0", "1"])
    assert _read_visible_ids(warehouse, PARTITIONED_TABLE) == []


def test_failure_before_catalog_update_keeps_old_rows_visible_in_catalog(
    spark, warehouse, monkeypatch
):
    warehouse.replace(_write_partitioned_table(warehouse, 3))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(catalog, "expose_batches", lambda *_: 1 / 0)
        warehouse.append(
            _write_partitioned_table(warehouse, 3, 5),
            batch="job.1",
            rewriting=["0", "1"],
        )
    assert _ids(spark.table(str(TABLE))) == [0, 1, 2]
    warehouse.append(
        _write_partitioned_table(warehouse, 3, 5), batch="job.1", rewriting=["0", "1"]
    )
    assert _read_visible_ids(warehouse, PARTITIONED_TABLE) == [2, 3, 4]


@pytest.mark.parametrize("publish", [Warehouse.replace, Warehouse.append])
def test_republishing_preserves_comments_and_tags_verbatim(spark, warehouse, publish):
    for _ in range(2):
        publish(warehouse, warehouse.write(TABLE, spark.range(1)))
    export = CatalogExport(spark, [TABLE])
    assert collect_sorted_rows(export.columns(), "column_name", "comment") == [
        ("id", SPECIAL_CHARS_TEXT)
    ]
    tags = collect_sorted_rows(export.tags(), "tag_name", "tag_value", "table_comment")
    assert tags == [("owner's", SPECIAL_CHARS_TEXT, SPECIAL_CHARS_TEXT)]


def test_full_refresh_updates_catalog_tags(spark, warehouse):
    warehouse.full_refresh(TABLE, spark.range(1))
    warehouse.full_refresh(replace(TABLE, tags={"new": "tag"}), spark.range(1))
    assert collect_sorted_rows(CatalogExport(spark, [TABLE]).tags(), "tag_name") == [
        ("new",)
    ]


def test_documentation_audit_reports_column_without_comment(spark, warehouse):
    warehouse.full_refresh(TABLE, spark.range(1).withColumn("bare", lit(1)))
    with pytest.raises(ValueError, match="trial.numbers.bare"):
        require_documented(CatalogExport(spark, [TABLE]).columns(), ["trial"])


def test_attach_restores_table_dropped_from_catalog(spark, warehouse):
    warehouse.full_refresh(TABLE, spark.range(2))
    spark.sql(f"DROP TABLE {TABLE}")
    reopened = Warehouse(spark, warehouse.root)
    reopened.attach(TABLE)
    assert _read_visible_ids(reopened) == [0, 1]
    assert ("trial", "numbers") in collect_sorted_rows(
        catalog.list_tables(spark, "trial")
    )


def test_reading_unpublished_table_or_version_raises(spark, warehouse):
    with pytest.raises(LookupError):
        warehouse.read(TABLE)
    warehouse.full_refresh(TABLE, spark.range(1))
    with pytest.raises(LookupError, match="edition 1"):
        warehouse.read(TABLE, edition=1)


def test_managed_table_with_same_name_is_not_dropped(spark, warehouse):
    spark.range(3).write.saveAsTable("default.precious")
    with pytest.raises(ValueError, match="managed"):
        warehouse.full_refresh(Table("default", "precious"), spark.range(1))
    assert spark.table("default.precious").count() == 3


def test_root_path_supports_spaces_commas_and_accents(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "são, a b"))
    for start in (0, 3):
        warehouse.append(
            _write_partitioned_table(warehouse, start, start + 3), rewriting=["0"]
        )
    assert _read_visible_ids(warehouse, PARTITIONED_TABLE) == [1, 2, 3, 4, 5]


def test_atomic_create_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "entry.json")
    folders.create_text_file_atomically(spark, path, "ação")
    with pytest.raises(FileExistsError):
        folders.create_text_file_atomically(spark, path, "other")
    assert folders.read_text(spark, path) == "ação"


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(4), total=F.sum("id"))
    assert (materialized.count, materialized.metrics) == (4, {"total": 6})
    assert all(
        spark.conf.get("spark.checkpoint.dir") in f
        for f in materialized.rows.inputFiles()
    )


def test_temporary_folder_cleanup_preserves_parent(spark):
    with folders.temporary_folder(spark, "trial") as folder:
        assert Path(folder).is_dir()
    assert not Path(folder).exists()
    assert Path(folder).parent.is_dir()


def test_scratch_scope_cleans_up_folders_created_by_its_threads(spark):
    unscoped_df = materialize(spark.range(3)).rows
    with folders.scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, [lambda: materialize(spark.range(3)).rows.inputFiles()[0]]
        )
        assert folders.exists(spark, scoped_file)
    assert not folders.exists(spark, scoped_file)
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(cluster_session)


def test_derived_session_inherits_config_without_modifying_parent(spark):
    derived_session = with_settings(spark, {"spark.sql.shuffle.partitions": "3"})
    assert (
        with_settings(derived_session, {}).conf.get("spark.sql.shuffle.partitions")
        == "3"
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_run_concurrently_finishes_other_steps_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(2).count())]
        )
    assert finished == [2]
