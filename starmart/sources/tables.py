"""Input table schemas and readers."""

from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.relational import union_labelled
from starmart.sources.files import read_parquet

# The string columns that each source system sends.
FEED_FIELDS = {
    "company_feed": ("company_id", "name", "industry", "city", "created_at"),
    "review_feed": ("event_id", "company_id", "rating", "review_date", "channel"),
    "policy_feed": (
        "policy_id",
        "company_id",
        "premium_amount",
        "start_date",
        "status",
    ),
}

_LINES_SCHEMA = "seq bigint, file_name string, line_text string"


def text_schema(feed_name: str) -> str:
    """Return the DDL schema of a raw feed, with every column typed as string."""
    return ", ".join(f"{field} string" for field in FEED_FIELDS[feed_name])


# Ingestion adds two columns to each feed: a unique sequence number (send order) and a landing date.
INPUT_SCHEMAS = {
    **{
        feed: f"seq bigint, landed_on date, {text_schema(feed)}" for feed in FEED_FIELDS
    },
    "review_lines": _LINES_SCHEMA,
    "policy_lines": _LINES_SCHEMA,
    "archive_company": (
        "company_key bigint, company_id string, name string, city string, industry string, "
        "valid_from date, valid_to date, is_current boolean"
    ),
    "archive_review": (
        "review_key bigint, event_id string, date_key bigint, company_key bigint, "
        "channel_key bigint, rating int"
    ),
    "archive_premium": (
        "policy_id string, date_key bigint, company_key bigint, status_key bigint, "
        "premium_amount double"
    ),
    "archive_date": "date_key bigint, calendar_date date",
    "archive_channel": "channel_key bigint, channel_name string",
    "archive_status": "status_key bigint, status string",
}


Feeds = Mapping[str, DataFrame]
"""Raw feeds before casting and cleaning, keyed by the feed names in ``FEED_FIELDS``."""


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table at ``data_dir/name.parquet``, which may be a file or a folder."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name])


class InputTables(Mapping[str, DataFrame]):
    """A lazy mapping of names to input tables. Only the tables that are accessed must exist."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_SCHEMAS)

    def __len__(self) -> int:
        return len(INPUT_SCHEMAS)


def stack_feeds(feeds: Feeds, order_col: str) -> DataFrame:
    """Union the three feeds into columns ``feed``, ``order_col`` and ``field_1`` to ``field_5``."""
    field_cols = [f"field_{i}" for i in range(1, 6)]
    renamed_feeds = {
        feed_name: feeds[feed_name]
        .select(order_col, *fields)
        .toDF(order_col, *field_cols)
        for feed_name, fields in FEED_FIELDS.items()
    }
    return union_labelled("feed", renamed_feeds)


def split_by_landing(feed_df: DataFrame, *cutoffs: date) -> list[DataFrame]:
    """Split a feed into loads by landing date at the given ascending cutoffs.

    Rows that land on a cutoff date go to the later load.
    """
    landed_on = F.col("landed_on")
    lower_bounds = [F.lit(True), *(landed_on >= cutoff for cutoff in cutoffs)]
    upper_bounds = [*(landed_on < cutoff for cutoff in cutoffs), F.lit(True)]
    return [
        feed_df.filter(lower & upper)
        for lower, upper in zip(lower_bounds, upper_bounds)
    ]
