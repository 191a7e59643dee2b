"""Run a corpus operator on a directory of tables and write the result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from lobbygraph.llm import queries
from lobbygraph.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="lobbygraph.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if (
            query.__module__ == queries.__name__
            and "data_dir" in inspect.signature(query).parameters
        ):
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument(
                "--data", required=True, metavar="PATH", help="folder of the tables"
            )
            subparser.add_argument(
                "--output",
                required=True,
                metavar="PATH",
                help="new folder for the result",
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
