"""Run a named text query against a directory of tables and write the result as Parquet."""

import argparse
import inspect

from tickloom.llm import queries
from tickloom.session import build_session


def main() -> None:
    """Parse command-line arguments and run the selected query."""
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser("tickloom.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder with the text tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args()
    queries_by_name[args.name](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
