"""Run a built-in corpus query and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillwatch.llm import queries
from tillwatch.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillwatch.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if "data_dir" in query.__annotations__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("data_dir", help="folder of the input tables")
            subparser.add_argument("output", help="new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
