"""Run one corpus query on a folder of Parquet tables, and store its result."""

import argparse
from collections.abc import Sequence

from tillhouse.llm.queries import QUERIES
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="tillhouse.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("folder", help="holds documents.parquet and the other tables")
    parser.add_argument("output", help="a new Parquet folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
