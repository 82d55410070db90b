"""Write-audit-publish for Parquet tables: replace and append without exposing partial writes.

Spark's overwrite mode deletes the old files first, so a failed job destroys the table. Here rows
are staged in a draft folder, validated, and renamed into place. Nothing is overwritten or deleted.

    <root>/<layer>/<table>/edition-<n>/_batch=<n>-<name>/[<partition column>=<value>/]

A full refresh creates a new edition (table version), and the highest-numbered one is current. Each
append adds a batch folder to that edition, so appends with a batch name are idempotent. Only one
application may write to a table at a time.
"""

import json
import logging
import threading
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, explode_outer, lit
from pyspark.sql.types import StructType, TimestampNTZType

from legwork.functions.text import quoted
from legwork.functions.times import utc_now
from legwork.session import unsorted_writes
from legwork.sources import catalog, folders
from legwork.sources.catalog import BATCH, NULL_PARTITION, Table
from legwork.sources.frames import observe, create_literal_df

logger = logging.getLogger(__name__)

FULL_LOAD = "full"

# Readers cannot split a row group, and Parquet's byte limit alone allows millions of legs in one.
ROWS_PER_GROUP = 250_000

# Marker file indicating that a partition folder supersedes that partition in all earlier batches.
_REWRITTEN = "_rewritten"
_HISTORY_SCHEMA = """
    table string, edition int, batch string, operation string, rewritten array<string>,
    rows_written bigint, run int, sources array<string>"""


class PublishError(RuntimeError):
    """Raised when staged data fails validation. The published table is left unchanged."""


@dataclass(frozen=True)
class Draft:
    """Staged data that is not yet published, with the metrics collected while writing it."""

    table: Table
    schema: StructType
    folder: str
    rows: int
    metrics: dict[str, Any]

    def expect_rows(self, expected: int) -> "Draft":
        """Raise `PublishError` unless the staged row count equals `expected`."""
        if self.rows != expected:
            raise PublishError(
                f"{self.table}: wrote {self.rows} rows, expected {expected}."
            )
        return self


def partition_label(value: Column) -> Column:
    """Format a number or date as the partition value string that `read` and `append` expect."""
    return coalesce(value.cast("string"), lit(NULL_PARTITION))


class Warehouse:
    """Tables stored under `root`, which defaults to a scratch folder deleted on application exit.

    `run` is recorded in the table history so that each write can be traced to its run.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, run: int | None = None
    ):
        self.spark = spark
        self.root = folders.qualify_path(
            spark, root or folders.scratch_folder(spark, "warehouse")
        )
        self.run = run
        self._publishing = threading.RLock()

    def write(self, table: Table, df: DataFrame, **metrics: Column) -> Draft:
        """Stage `df` for `replace` or `append`, computing aggregate `metrics` in the same pass."""
        folder = f"{self._home(table)}/draft-{uuid.uuid4().hex}"
        observed_df, observation = observe(df, **metrics)
        partition_cols = [table.partitioned_by] if table.partitioned_by else []
        if (
            partition_cols
            and df.schema[partition_cols[0]].dataType == TimestampNTZType()
        ):
            observed_df = observed_df.withColumn(
                partition_cols[0], col(partition_cols[0]).cast("date")
            )
        writer = observed_df.write.option(
            "parquet.block.row.count.limit", ROWS_PER_GROUP
        )
        with unsorted_writes(df.sparkSession):
            writer.partitionBy(partition_cols).parquet(folder, compression="zstd")
        metric_values = dict(observation.get)
        return Draft(table, df.schema, folder, metric_values.pop("rows"), metric_values)

    def read_draft(self, draft: Draft) -> DataFrame:
        """Read staged data for validation or downstream use before it is published."""
        return self.spark.read.schema(draft.schema).parquet(draft.folder)

    def replace(
        self, draft: Draft, sources: Sequence[Table] = (), batch: str = FULL_LOAD
    ) -> None:
        """Publish the draft as a new edition, replacing the table's data and schema."""
        spark = self.spark
        table = draft.table
        staging_folder = f"{draft.folder}-edition"
        folders.create_text_file_atomically(
            spark, f"{staging_folder}/_schema.json", draft.schema.json()
        )
        folders.rename(
            spark, draft.folder, f"{staging_folder}/{_batch_folder(0, batch)}"
        )
        with self._publishing:
            edition = self.edition(table) + 1 if self.has(table) else 0
            folders.rename(
                spark, staging_folder, f"{self._home(table)}/edition-{edition:08d}"
            )
            self._announce(draft, "replace", sources, batch)

    def full_refresh(
        self, table: Table, df: DataFrame, sources: Sequence[Table] = ()
    ) -> None:
        """Replace the entire table with the contents of `df`."""
        self.replace(self.write(table, df), sources)

    def append(
        self,
        draft: Draft,
        sources: Sequence[Table] = (),
        batch: str | None = None,
        rewriting: Collection[str] = (),
    ) -> None:
        """Append the draft to the table, unless a `batch` with that name is already published.

        Partitions listed in `rewriting` have their existing rows replaced in the same atomic step.
        """
        table = draft.table
        batch = batch or uuid.uuid4().hex
        with self._publishing:
            if not self.has(table):
                return self.replace(draft, sources, batch)
            existing_batches = self.batches(table)
            edition_folder = self._edition_folder(table)
            if batch in existing_batches:
                return self.attach(table)
            if (
                self._schema(edition_folder).simpleString()
                != draft.schema.simpleString()
            ):
                raise PublishError(
                    f"{table}: new rows have other columns than the stored ones."
                )
            for partition in rewriting:
                marker_path = (
                    f"{draft.folder}/{table.partitioned_by}={partition}/{_REWRITTEN}"
                )
                folders.create_text_file_atomically(self.spark, marker_path, "")
            batch_path = (
                f"{edition_folder}/{_batch_folder(len(existing_batches), batch)}"
            )
            folders.rename(self.spark, draft.folder, batch_path)
            self._announce(draft, "append", sources, batch, rewriting)

    def read(
        self,
        table: Table,
        edition: int | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current or an earlier edition, optionally limited to the given partitions."""
        folder = self._edition_folder(table, edition)
        schema = self._schema(folder)
        reader = self.spark.read.schema(schema)
        if not table.partitioned_by:
            return reader.parquet(folder, recursiveFileLookup=True)
        latest_rewrites = dict(self._partition_folders(folder, _REWRITTEN))
        paths = [
            folders.escape_glob(
                f"{folder}/{BATCH}={batch}/{table.partitioned_by}={partition}"
            )
            for partition, batch in self._partition_folders(folder)
            if batch >= latest_rewrites.get(partition, "")
            and (partitions is None or partition in partitions)
        ]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return (
            reader.option("basePath", folder)
            .parquet(*paths)
            .select(*map(quoted, schema.names))
        )

    def edition(self, table: Table) -> int | None:
        """Return the table's current edition number, or None if it was never published."""
        paths = folders.list_matching_paths(self.spark, self._home(table), "edition-*")
        return int(paths[-1].removeprefix("edition-")) if paths else None

    def has(self, table: Table) -> bool:
        return self.edition(table) is not None

    def batches(self, table: Table) -> list[str]:
        """Return the current edition's batch names, oldest first."""
        if not self.has(table):
            return []
        paths = folders.list_matching_paths(
            self.spark, self._edition_folder(table), f"{BATCH}=*"
        )
        return [path.partition("-")[2] for path in paths]

    def partitions(self, table: Table, skip_batches: int = 0) -> set[str]:
        """Return the partitions written to the table, ignoring the first `skip_batches` batches."""
        partition_batches = self._partition_folders(self._edition_folder(table))
        return {
            value
            for value, batch in partition_batches
            if int(batch.partition("-")[0]) >= skip_batches
        }

    def attach(self, table: Table) -> None:
        """Create or update the table's catalog entry to point to the latest published data."""
        folder = self._edition_folder(table)
        schema = self._schema(folder)
        if not table.partitioned_by:
            return catalog.register_external_table(self.spark, table, schema, folder)
        file_count = folders.count_matching_paths(self.spark, folder, "*/*/*.parquet")
        last_batch = self._partition_folders(folder)[-1][1] if file_count else None
        latest_rewrites = dict(self._partition_folders(folder, _REWRITTEN))
        catalog.expose_batches(
            self.spark, table, schema, folder, latest_rewrites, last_batch
        )

    def record(self, audit_table: str, **row: Any) -> None:
        """Append a timestamped row to an audit table, as a JSON file to avoid a Spark job."""
        payload = json.dumps({"written_at": utc_now().isoformat(), **row})
        path = f"{self.root}/audit/{audit_table}/{uuid.uuid4().hex}.json"
        folders.create_text_file_atomically(self.spark, path, payload)

    def records(self, audit_table: str, schema: str) -> DataFrame:
        """Read all rows of an audit table, including their `written_at` timestamp."""
        folder = f"{self.root}/audit/{audit_table}"
        schema = f"written_at timestamp_ntz, {schema}"
        if not folders.exists(self.spark, folder):
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).json(folder)

    def history(self, *tables: Table) -> DataFrame:
        """Return one row per publish event for the tables, with its time, operation and sources."""
        return self.records("publications", _HISTORY_SCHEMA).filter(
            col("table").isin(*map(str, tables))
        )

    def lineage_log(self, *tables: Table) -> DataFrame:
        """Return the tables' lineage events for the lineage reports. File sources are NULL."""
        prefix = lit(f"{self.spark.catalog.currentCatalog()}.")
        return (
            self.history(*tables)
            .withColumn("source", explode_outer("sources"))
            .select(
                concat(prefix, "source").alias("source_table_full_name"),
                concat(prefix, "table").alias("target_table_full_name"),
                col("written_at").alias("event_time"),
                col("written_at").cast("date").alias("event_date"),
            )
        )

    def _announce(
        self,
        draft: Draft,
        operation: str,
        sources: Sequence[Table],
        batch: str,
        rewritten_partitions: Collection[str] = (),
    ) -> None:
        self.attach(draft.table)
        self.record(
            "publications",
            table=str(draft.table),
            edition=self.edition(draft.table),
            batch=batch,
            operation=operation,
            rewritten=sorted(rewritten_partitions),
            rows_written=draft.rows,
            run=self.run,
            sources=[str(source) for source in sources],
        )
        logger.info("%s: %s, %d rows", draft.table, operation, draft.rows)

    def _home(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def _edition_folder(self, table: Table, edition: int | None = None) -> str:
        target_edition = (self.edition(table) or 0) if edition is None else edition
        folder = f"{self._home(table)}/edition-{target_edition:08d}"
        if not folders.exists(self.spark, folder):
            raise LookupError(
                f"{table} has no edition {target_edition} in {self.root}."
            )
        return folder

    def _schema(self, edition_folder: str) -> StructType:
        schema_json = folders.read_text(self.spark, f"{edition_folder}/_schema.json")
        return StructType.fromJson(json.loads(schema_json))

    def _partition_folders(
        self, edition_folder: str, marker: str = ""
    ) -> list[tuple[str, str]]:
        """List (partition value, batch) pairs, oldest first, optionally requiring a `marker` file."""
        paths = folders.list_matching_paths(
            self.spark, edition_folder, f"{BATCH}=*/*=*/{marker}"
        )
        path_values = [
            [segment.partition("=")[2] for segment in path.split("/")] for path in paths
        ]
        return [(values[1], values[0]) for values in path_values]


def _batch_folder(index: int, name: str) -> str:
    return f"{BATCH}={index:08d}-{name}"
