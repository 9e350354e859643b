"""The bronze stage: land the raw feeds unmodified as gzipped text files."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import run_concurrently
from starmart.sources.files import (
    read_csv,
    read_jsonl,
    write_counted,
    write_csv,
    write_jsonl,
)
from starmart.sources.layers import Layer
from starmart.sources.tables import INPUT_SCHEMAS, Feeds


class BronzeTable(NamedTuple):
    """The table name, writer and reader used to store a feed."""

    name: str
    write: Callable[[DataFrame, str], None]
    read: Callable[[SparkSession, str, str], DataFrame]


BRONZE_TABLES = {
    "company_feed": BronzeTable(
        "companies", partial(write_jsonl, compressed=True), read_jsonl
    ),
    "review_feed": BronzeTable(
        "reviews", partial(write_jsonl, compressed=True), read_jsonl
    ),
    "policy_feed": BronzeTable(
        "policies", partial(write_csv, compressed=True), read_csv
    ),
}


def land_bronze(spark: SparkSession, root: str, feeds: Feeds) -> dict[str, int]:
    """Overwrite the bronze layer with ``feeds`` and return the row count of each table.

    Each record includes its ``seq``, so row order is recoverable without sorting any file.
    """
    with Layer(spark, root, "bronze").replacing() as folder:
        writes = {
            table.name: partial(
                write_counted, table.write, feeds[feed], f"{folder}/{table.name}"
            )
            for feed, table in BRONZE_TABLES.items()
        }
        return run_concurrently(spark, writes)


def read_bronze(spark: SparkSession, root: str) -> Feeds:
    """Read the bronze feeds. A malformed record or missing ``seq`` fails the job that reads it."""
    layer = Layer(spark, root, "bronze")

    def read_feed(feed: str, table: BronzeTable) -> DataFrame:
        records = table.read(
            spark, layer.readable_path(table.name), INPUT_SCHEMAS[feed]
        )
        missing_seq_error = F.raise_error(
            f"A record of bronze {table.name} has no seq."
        )
        return records.withColumn("seq", F.coalesce("seq", missing_seq_error))

    return {feed: read_feed(feed, table) for feed, table in BRONZE_TABLES.items()}


def feeds_by_table_name(feeds: Feeds) -> dict[str, DataFrame]:
    """Return the feeds keyed by their bronze and silver table name."""
    return {table.name: feeds[feed] for feed, table in BRONZE_TABLES.items()}
