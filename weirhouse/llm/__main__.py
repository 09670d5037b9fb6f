"""Run one corpus operator on a dataset folder, and write its report as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from weirhouse.llm import queries
from weirhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="weirhouse.llm", description=__doc__)
    commands = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            command = commands.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            command.add_argument("data_dir")
            command.add_argument("output", help="a new folder")
    args = parser.parse_args(argv)
    spark = build_session(f"weirhouse {args.name}")
    getattr(queries, args.name)(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
