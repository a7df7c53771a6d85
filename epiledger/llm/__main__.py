"""Run a text operator over a data folder and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from epiledger.llm import queries
from epiledger.session import build_session
from epiledger.sinks.folders import ensure_no_input_overlap, write_table

NAMED_QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m epiledger.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="name")
    for name, query in NAMED_QUERIES.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "data_dir", help="the folder that holds the Parquet tables"
        )
        subparser.add_argument("output", help="the folder to write to")
    args = parser.parse_args(argv)
    spark = build_session(f"epiledger {args.name}")
    ensure_no_input_overlap(spark, args.output, args.data_dir)
    write_table(NAMED_QUERIES[args.name](spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
