"""Read the tables in a data directory and prepare them as query inputs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from legwork.plans import gold, loads, quality, silver, tables
from legwork.plans.bronze import RawTables
from legwork.plans.incremental import FactLabels
from legwork.sources.datasets import dataset_path, read_dataset
from legwork.sources.folders import exists, temporary_folder
from legwork.sources.line_archive import restore_files
from legwork.sources.warehouse import Warehouse

# Maps input dataset names to the bronze tables published by a full run.
_PUBLISHED_TABLES = {
    "flight_legs": tables.BRONZE_FLIGHTS,
    "airports": tables.BRONZE_AIRPORTS,
    "carriers_national": tables.BRONZE_NATIONAL_CARRIERS,
    "carriers_foreign": tables.BRONZE_FOREIGN_CARRIERS,
    "operation_codes": tables.BRONZE_CODES,
}


class Inputs:
    """Lazy readers for `data_dir`, which holds Parquet input tables or the output of a full run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        has_inputs = exists(spark, dataset_path(data_dir, "flight_legs"))
        is_warehouse = not has_inputs and exists(
            spark, f"{data_dir}/{tables.FLIGHT_FACT.layer}"
        )
        self._warehouse = Warehouse(spark, data_dir) if is_warehouse else None

    def table(self, name: str) -> DataFrame:
        if self._warehouse and name in _PUBLISHED_TABLES:
            return self._warehouse.read(_PUBLISHED_TABLES[name])
        return read_dataset(self._spark, self._data_dir, name)

    def raw_flights(self) -> DataFrame:
        return self.table("flight_legs")

    def raw_carriers(self) -> tuple[DataFrame, DataFrame]:
        """Return the national and foreign carrier registries."""
        return self.table("carriers_national"), self.table("carriers_foreign")

    def raw_tables(self) -> RawTables:
        airports = self.table("airports")
        return RawTables(
            self.raw_flights(), airports, *self.raw_carriers(), self.codes()
        )

    def deliveries(self) -> DataFrame:
        """Union the raw legs (as version 0) with the rows of all republished files."""
        return loads.union_deliveries(self.raw_flights(), self.table("leg_reloads"))

    def timed_flights(self) -> DataFrame:
        return silver.timed_flights(self.raw_flights())

    def flights(self) -> DataFrame:
        return silver.silver_flights(self.raw_flights())

    def carriers(self) -> DataFrame:
        return silver.silver_carriers(*self.raw_carriers())

    def airports(self) -> DataFrame:
        return silver.silver_airports(self.table("airports"))

    def codes(self) -> DataFrame:
        return self.table("operation_codes")

    def fact_labels(self) -> FactLabels:
        return FactLabels(self.carriers(), self.codes())

    def typed_tables(self) -> silver.TypedTables:
        return silver.TypedTables(
            self.flights(), self.carriers(), self.airports(), self.codes()
        )

    def flagged(self, flights: DataFrame) -> DataFrame:
        return quality.add_registry_flags(flights, self.airports(), self.carriers())

    def legs(self) -> DataFrame:
        """Return deduplicated legs with the business rules applied.

        Reads the published fact table when available to avoid a shuffle.
        """
        if self._warehouse:
            return self._warehouse.read(tables.FLIGHT_FACT)
        return gold.build_leg_metrics(self.raw_flights())

    def published_wide_table(self, output_dir: str | None) -> DataFrame:
        """Read the wide table from a full run if available, otherwise build it in `output_dir`."""
        if self._warehouse:
            return self._warehouse.read(tables.WIDE_TABLE)
        return gold.build_gold(Warehouse(self._spark, output_dir), self.typed_tables())

    @contextmanager
    def flight_files(self) -> Iterator[str]:
        """Restore the archived flight files to a temporary directory and yield its path."""
        with temporary_folder(self._spark, "flights") as temp_dir:
            yield restore_files(
                self.table("leg_file_lines"), "line_text", f"{temp_dir}/files"
            )

    @contextmanager
    def registry_files(self) -> Iterator[str]:
        """Restore the archived registry files to a temporary directory and yield its path."""
        with temporary_folder(self._spark, "registries") as temp_dir:
            yield restore_files(
                self.table("registry_file_lines"), "line_bytes", f"{temp_dir}/files"
            )
