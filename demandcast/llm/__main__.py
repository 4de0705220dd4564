"""The command line: ``python -m demandcast.llm <query> <tables> <output>`` publishes a corpus query's rows."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from demandcast.llm import queries
from demandcast.session import build_session
from demandcast.sources.tables import publish_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="demandcast.llm",
        description="Prepare a text corpus for training language models.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(
        queries, lambda member: inspect.getmodule(member) is queries
    ):
        if inspect.isfunction(query):
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument("tables", help="folder of Parquet tables")
            subparser.add_argument("output")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    print(publish_table(args.query(build_session(), args.tables), args.output))


if __name__ == "__main__":
    main()
