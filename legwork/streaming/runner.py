"""Write streams to warehouse tables with exactly-once semantics.

After a restart, Spark replays the interrupted batch from its checkpoint. Writes are idempotent:
each batch is committed to a directory named after it, so replaying a committed batch is a no-op.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from legwork.sources import folders
from legwork.sources.catalog import Table
from legwork.sources.frames import materialize
from legwork.sources.warehouse import Warehouse, partition_label


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    batch_handler: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming job, storing its checkpoint alongside its output tables.

    `batch_handler` receives each micro-batch and its name. The query processes the available data
    and stops, unless a `trigger_interval` such as '1 minute' is given.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with folders.scratch_scope(batch_df.sparkSession):
            batch_handler(batch_df, f"{job_name}.{batch_id}")

    checkpoint_dir = _resolve_checkpoint_dir(warehouse, job_name)
    return (
        stream.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )


def merge_batch_totals(
    warehouse: Warehouse,
    table: Table,
    totals: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch_name: str,
) -> None:
    """Merge a batch's totals into the stored totals, using `combine` to aggregate their union.

    For a partitioned table, only the affected partitions are read and rewritten.
    """
    if batch_name in warehouse.batches(table):
        warehouse.attach(table)
        return
    affected_partitions = None
    if table.partitioned_by:
        label = partition_label(col(table.partitioned_by))
        materialized = materialize(totals, touched=collect_set(label))
        totals = materialized.rows
        affected_partitions = materialized.metrics["touched"]
    if warehouse.has(table):
        existing_df = warehouse.read(table, partitions=affected_partitions)
        totals = totals.unionByName(existing_df.select(*totals.columns))
    draft = warehouse.write(table, combine(totals))
    if affected_partitions is None:
        warehouse.replace(draft, batch=batch_name)
    else:
        warehouse.append(draft, batch=batch_name, rewriting=affected_partitions)


def _resolve_checkpoint_dir(warehouse: Warehouse, job_name: str) -> str:
    """Return the job's checkpoint directory, which must still exist if the job has run before.

    Without it, Spark would restart batch IDs at 0 and new batches would be skipped as replays.
    """
    spark = warehouse.spark
    checkpoint_dir = f"{warehouse.root}/checkpoints/{job_name}"
    marker_path = f"{warehouse.root}/streams/{job_name}"
    if not folders.exists(spark, marker_path):
        folders.make_folder(spark, checkpoint_dir)
        folders.create_text_file_atomically(spark, marker_path, checkpoint_dir)
    elif not folders.exists(spark, checkpoint_dir):
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone. Restore it, or stream into a new folder."
        )
    return checkpoint_dir
