"""List the predefined queries, or run one: ``python -m starmart.queries NAME --data FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starmart.queries import discover_queries
from starmart.session import build_session
from starmart.sources import filesystem
from starmart.sources.files import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Show or write the named query's result, or list all queries if no name is given."""
    queries = discover_queries()
    parser = argparse.ArgumentParser(
        prog="starmart.queries", description="Run a ready-made query."
    )
    parser.add_argument(
        "name", nargs="?", choices=queries, metavar="NAME", help="omit to list all"
    )
    parser.add_argument(
        "--data", metavar="FOLDER", help="folder with the input tables as Parquet"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result"
    )
    args = parser.parse_args(argv)

    if args.name is None:
        for name, query in queries.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    if args.data is None:
        parser.error("a query needs --data")
    spark = SparkSession.getActiveSession() or build_session()
    if args.output and filesystem.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    result = queries[args.name](spark, args.data)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
