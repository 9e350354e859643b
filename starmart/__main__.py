"""Run a refresh stage from a scheduler or a shell: ``python -m starmart STAGE --root FOLDER``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starmart.plans.refresh import STAGES, count_outputs, refresh
from starmart.session import build_session
from starmart.sources.deliveries import read_deliveries
from starmart.sources.tables import Feeds, InputTables
from starmart.synthetic.feeds import generate_feeds
from starmart.warehouse.marts import MART_SQL_DIR


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="starmart", description="Refresh the warehouse."
    )
    parser.add_argument("stage", choices=[*STAGES, "all"])
    parser.add_argument(
        "--root", required=True, help="folder or URI that holds the layers"
    )
    parser.add_argument(
        "--sql-dir", default=MART_SQL_DIR, help="folder of mart SQL files"
    )
    feeds = ("COMPANIES", "REVIEWS", "POLICIES")
    source = parser.add_argument_group(
        "input of the bronze stage"
    ).add_mutually_exclusive_group()
    source.add_argument(
        "--tables", metavar="FOLDER", help="folder with the feeds as Parquet"
    )
    source.add_argument(
        "--files", nargs=3, metavar=feeds, help="JSON lines, JSON lines and CSV"
    )
    source.add_argument(
        "--generate", nargs=3, metavar=feeds, type=int, help="sizes of test feeds"
    )
    parser.add_argument(
        "--multi-line", action="store_true", help="CSV values hold line breaks"
    )
    args = parser.parse_args(argv)
    has_input = bool(args.tables or args.files or args.generate)
    if has_input != (args.stage in ("bronze", "all")):
        parser.error(
            "bronze and all, and only they, take --tables, --files or --generate"
        )
    return args


def _load_feeds(spark: SparkSession, args: argparse.Namespace) -> Feeds | None:
    if args.tables:
        return InputTables(spark, args.tables)
    if args.files:
        return read_deliveries(spark, *args.files, multi_line=args.multi_line)
    if args.generate:
        return generate_feeds(spark, *args.generate)
    return None


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stage; after a full refresh, print every output's row count."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    refresh(spark, args.root, args.stage, _load_feeds(spark, args), args.sql_dir)
    if args.stage == "all":
        count_outputs(spark, args.root, args.sql_dir).show(1000, truncate=False)


if __name__ == "__main__":
    main()
