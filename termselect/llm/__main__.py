"""Run one corpus query and save its result as Parquet."""

from __future__ import annotations

import argparse

from termselect.llm.queries import QUERIES
from termselect.session import get_or_create_session
from termselect.sources.results import write_results


def main(argv: list[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser("python -m termselect.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data", help="the folder of the Parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    write_results(
        queries_by_name[args.query](get_or_create_session(), args.data), args.output
    )


if __name__ == "__main__":
    main()
