"""Command-line interface. See `python -m legwork --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from legwork.analytics.assistant import answer_questions
from legwork.functions.delays import ON_TIME_MINUTES
from legwork.plans import tables
from legwork.plans.bronze import FLIGHT_FILE_FORMAT
from legwork.plans.full_run import run_all, run_summary
from legwork.plans.sql_access import register_sql_tables
from legwork.queries import (
    governance,
    layers,
    loads,
    models,
    punctuality,
    quality,
    questions,
    streams,
)
from legwork.session import build_session
from legwork.sources.delimited import audit_layout, read_lines
from legwork.sources.frames import materialize, create_literal_df
from legwork.sources.warehouse import Warehouse
from legwork.streaming.jobs import start_files_to_silver

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("legwork").setLevel(logging.INFO)
    return options.command(options) or 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            layers,
            quality,
            loads,
            punctuality,
            governance,
            streams,
            models,
            questions,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="legwork")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, **positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument, help_text in positionals.items():
            subparser.add_argument(argument, help=help_text)
        subparser.set_defaults(command=handler)
        return subparser

    flights_help = "folder of flight CSV files"
    output_help = "folder that holds the published tables"
    audit = add_command("audit", _audit, flights=flights_help)

    run = add_command(
        "run",
        _run,
        flights=flights_help,
        registries="folder of registry files",
        output=output_help,
    )
    run.add_argument(
        "--threshold", type=int, default=ON_TIME_MINUTES, help="minutes still on time"
    )
    run.add_argument(
        "--registry-files",
        nargs=3,
        metavar=("AIRPORTS", "NATIONAL", "FOREIGN"),
        help="the names of the registry files, if not the usual ones",
    )
    run.add_argument(
        "--fresh", action="store_true", help="do not continue an unfinished run"
    )

    watch = add_command("watch", _watch, flights=flights_help, output=output_help)
    watch.add_argument(
        "--every", help="keep watching at an interval such as '5 minutes'"
    )

    ask = add_command("ask", _ask, output=output_help)
    ask.add_argument("questions", nargs="+")
    sql = add_command(
        "sql",
        _sql,
        output=output_help,
        statement="such as 'SELECT * FROM gold.obt_voos'",
    )
    add_command("list", _list)

    query = add_command("query", _query)
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="see the command 'list'",
    )
    query.add_argument(
        "data", help="folder of Parquet input tables, or the output of 'run'"
    )
    for command in (audit, ask, sql, query):
        command.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
    return parser


def _audit(options: argparse.Namespace) -> int:
    """Check the layout of flight files; exit with 1 if any would be refused."""
    lines_df = read_lines(build_session(), options.flights, FLIGHT_FILE_FORMAT.encoding)
    renamed_df = lines_df.withColumnRenamed("file_path", "file_name")
    audit = materialize(
        audit_layout(renamed_df, FLIGHT_FILE_FORMAT), refused=count_if(~col("accepted"))
    )
    _output_result(audit.rows.orderBy("accepted", "file_name"), options.save)
    return int(audit.metrics["refused"] > 0)


def _run(options: argparse.Namespace) -> None:
    """Build all layers from delivered files, continuing an unfinished run."""
    directories = (options.flights, options.registries, options.output)
    warehouse = run_all(
        build_session(),
        *directories,
        registry_files=options.registry_files,
        threshold=options.threshold,
        resume=not options.fresh,
    )
    _output_result(run_summary(warehouse))


def _watch(options: argparse.Namespace) -> None:
    """Load and type each flight file that has landed since the last call."""
    warehouse = Warehouse(build_session(), options.output)
    start_files_to_silver(
        warehouse, options.flights, every=options.every
    ).awaitTermination()


def _ask(options: argparse.Namespace) -> None:
    """Answer questions from the published wide table."""
    spark = build_session()
    questions_df = create_literal_df(
        spark, [(text,) for text in options.questions], "question string"
    )
    answers_df = answer_questions(
        questions_df, Warehouse(spark, options.output).read(tables.WIDE_TABLE)
    )
    _output_result(
        answers_df.drop("subject_meaning").orderBy("question", "place"), options.save
    )


def _sql(options: argparse.Namespace) -> None:
    """Run Spark SQL over the published tables, their documentation, history and lineage."""
    spark = build_session()
    register_sql_tables(Warehouse(spark, options.output))
    _output_result(spark.sql(options.statement), options.save)


def _list(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:34}{query.__doc__.splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query."""
    _output_result(
        discover_queries()[options.name](build_session(), options.data), options.save
    )


def _output_result(df: DataFrame, output_path: str | None = None) -> None:
    """Write the full result to `output_path` as Parquet if given, otherwise show the first rows."""
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
