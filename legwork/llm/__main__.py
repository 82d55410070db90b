"""Command-line interface for the corpus operators. See `python -m legwork.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from legwork.llm import queries
from legwork.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m legwork.llm")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument(
                "corpus", help="folder of the corpus's Parquet tables"
            )
            subparser.add_argument(
                "output", help="new Parquet folder for the whole result"
            )
            subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(build_session(), options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
