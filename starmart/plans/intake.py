"""Ingest a backlog of source files, accepting or rejecting each file as a whole."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import parse_number
from starmart.operators.relational import union_labelled
from starmart.session import run_concurrently
from starmart.sources.files import read_parquet, write_parquet
from starmart.sources.lines import parse_valid_files, parse_csv_lines, parse_json_lines
from starmart.sources.tables import FEED_FIELDS


def review_records(lines: DataFrame) -> DataFrame:
    """Parse reviews from JSON lines. Some sources quote the rating, so convert it to a number."""
    records = parse_json_lines(lines, FEED_FIELDS["review_feed"], numeric=["rating"])
    return records.withColumn("rating", parse_number("rating"))


def policy_records(lines: DataFrame) -> DataFrame:
    """Parse policies from the lines of CSV files whose columns may be in any order."""
    return parse_csv_lines(lines, FEED_FIELDS["policy_feed"])


def accept_files(
    lines: DataFrame, parse: Callable[[DataFrame], DataFrame], path: str
) -> DataFrame:
    """Overwrite ``path`` with the records from files that have no malformed lines.

    Returns each file's validation result, with the ``stored_count`` of records read back.
    """
    valid_df, file_results = parse_valid_files(lines, parse)
    write_parquet(valid_df, path)
    stored_counts = (
        read_parquet(lines.sparkSession, path, valid_df.schema)
        .groupBy("file_name")
        .count()
    )
    return file_results.join(stored_counts, "file_name", "left").select(
        *file_results.columns, F.zeroifnull("count").alias("stored_count")
    )


def ingest_backlog(
    review_lines: DataFrame, policy_lines: DataFrame, root: str
) -> DataFrame:
    """Ingest review and policy files into bronze and return one validation result per file."""
    sources = {
        "review_lines": (review_lines, review_records),
        "policy_lines": (policy_lines, policy_records),
    }
    jobs = {
        name: partial(accept_files, lines, parse, f"{root}/bronze/{name}")
        for name, (lines, parse) in sources.items()
    }
    return union_labelled("source", run_concurrently(review_lines.sparkSession, jobs))
