"""Resumable end-to-end pipeline from source files to the wide table."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, max_by, struct

from legwork.functions.delays import ON_TIME_MINUTES
from legwork.governance.documentation import require_documented
from legwork.operators.profiling import row_count
from legwork.operators.sets import union_summaries
from legwork.plans import bronze, gold, quality, silver, tables
from legwork.session import run_concurrently
from legwork.sources.catalog import CatalogExport, Table
from legwork.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def run_all(
    spark: SparkSession,
    flights_dir: str,
    registries_dir: str,
    output_dir: str | None = None,
    *,
    registry_files: Sequence[str] | None = None,
    codes: DataFrame | None = None,
    threshold: int = ON_TIME_MINUTES,
    stop_after: Literal["bronze", "silver"] | None = None,
    resume: bool = True,
) -> Warehouse:
    """Ingest the source files and overwrite every bronze, silver, quarantine and gold table.

    `registry_files` lists the airport, national carrier and foreign carrier file names. Each
    table's row count is validated against its source before publishing, and its lineage is recorded
    in the history. If the previous run on `output_dir` had the same arguments and did not finish,
    its completed tables are reused; pass `resume=False` if the files have changed since.
    """
    registries = bronze.registries_with_file_names(registry_files)
    bronze.require_folder(spark, registries_dir)
    arguments = [
        flights_dir,
        registries_dir,
        str(threshold),
        *(r.file_name for r in registries),
    ]
    run = _PipelineRun(Warehouse(spark, output_dir), arguments, resume)
    warehouse = run.warehouse
    codes = bronze.build_default_codes(spark) if codes is None else codes

    run.build(
        {
            tables.BRONZE_FLIGHTS: partial(bronze.load_flights, warehouse, flights_dir),
            **bronze.registry_load_steps(warehouse, registries_dir, codes, registries),
        }
    )
    if stop_after == "bronze":
        return warehouse

    run.build(silver.silver_build_steps(warehouse, bronze.RawTables.read(warehouse)))
    if stop_after == "silver":
        return warehouse

    silver_tables = silver.TypedTables.read(warehouse)
    quarantine_step = partial(
        quality.publish_quarantine,
        warehouse,
        silver_tables.flights,
        silver_tables.airports,
        silver_tables.carriers,
    )
    run.build(
        {
            **gold.star_schema_steps(warehouse, silver_tables, threshold),
            tables.QUARANTINE: quarantine_step,
        }
    )
    run.build({tables.WIDE_TABLE: partial(gold.publish_wide_table, warehouse)})
    require_documented(CatalogExport(spark, tables.FULL_RUN_TABLES).columns())
    run.finish()
    return warehouse


def run_summary(warehouse: Warehouse) -> DataFrame:
    """Summarize a completed run: each `tabela`, its row count (`linhas`) and which run wrote it."""
    run_ids = _get_latest_run_ids(warehouse)

    def summarize_table(table: Table) -> DataFrame:
        run_id = lit(run_ids.get(str(table))).cast("int")
        return row_count(warehouse.read(table)).withColumn("built_in_run", run_id)

    return union_summaries(
        {str(t): summarize_table(t) for t in tables.FULL_RUN_TABLES}, "tabela"
    )


def run_lineage(warehouse: Warehouse) -> DataFrame:
    """Return the latest run's table lineage with source and target row counts.

    The counts show where rows were added or dropped.
    """
    latest_writes_df = _get_latest_writes(warehouse)
    source_counts_df = latest_writes_df.selectExpr(
        "table AS origem", "rows_written AS linhas_origem"
    )
    edges_df = latest_writes_df.selectExpr(
        "explode_outer(sources) AS origem",
        "table AS destino",
        "rows_written AS linhas_destino",
    )
    return edges_df.join(source_counts_df, "origem", "left").select(
        "origem", "destino", "linhas_origem", "linhas_destino"
    )


def _get_latest_writes(warehouse: Warehouse) -> DataFrame:
    latest_write = max_by(struct("run", "rows_written", "sources"), "written_at").alias(
        "last"
    )
    history_df = warehouse.history(*tables.FULL_RUN_TABLES)
    return history_df.groupBy("table").agg(latest_write).select("table", "last.*")


def _get_latest_run_ids(warehouse: Warehouse) -> dict[str, int | None]:
    return dict(_get_latest_writes(warehouse).select("table", "run").collect())


class _PipelineRun:
    """A single invocation of `run_all`. Runs are numbered from 1 in the `runs` audit table."""

    def __init__(self, warehouse: Warehouse, arguments: list[str], resume: bool):
        schema = "run int, first_attempt int, arguments array<string>, finished boolean"
        last_run = (
            warehouse.records("runs", schema)
            .orderBy(desc("run"), desc("finished"))
            .first()
        )
        run_id = last_run.run + 1 if last_run else 1
        resuming = (
            resume
            and last_run
            and not last_run.finished
            and last_run.arguments == arguments
        )
        first_attempt = last_run.first_attempt if resuming else run_id
        run_ids = _get_latest_run_ids(warehouse) if resuming else {}
        self._finished = {
            table for table, run in run_ids.items() if (run or 0) >= first_attempt
        }
        self._entry = {
            "run": run_id,
            "first_attempt": first_attempt,
            "arguments": arguments,
        }
        self.warehouse = Warehouse(warehouse.spark, warehouse.root, run=run_id)
        self.warehouse.record("runs", **self._entry, finished=False)

    def build(self, steps: Mapping[Table, Callable[[], None]]) -> None:
        """Run the steps concurrently, skipping those completed by an earlier attempt."""
        pending = []
        for table, step in steps.items():
            if str(table) in self._finished:
                logger.info("%s: kept from an earlier attempt", table)
                self.warehouse.attach(table)
            else:
                pending.append(step)
        run_concurrently(self.warehouse.spark, pending)

    def finish(self) -> None:
        self.warehouse.record("runs", **self._entry, finished=True)
