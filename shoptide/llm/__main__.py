"""Command-line interface for the corpus queries: ``python -m shoptide.llm NAME FOLDER OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from shoptide.llm import queries
from shoptide.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoptide.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            command = subparsers.add_parser(
                name.replace("_", "-"), help=query.__doc__, description=query.__doc__
            )
            command.add_argument(
                "folder", help="the corpus, one Parquet table per name"
            )
            command.add_argument(
                "output", help="a new folder for the result, as Parquet"
            )
            command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"shoptide {args.query.__name__}")
    args.query(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
