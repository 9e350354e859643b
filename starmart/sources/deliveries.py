"""Readers for raw source files, which have no ``seq`` column and are ordered by line position."""

import logging
from functools import partial
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.skew import join_skewed
from starmart.session import run_concurrently
from starmart.sources.files import file_position, read_csv
from starmart.sources.lines import (
    CSV_NULL_WORDS,
    parse_valid_files,
    parse_csv_lines,
    parse_json_lines,
)
from starmart.sources.scratch import materialize
from starmart.sources.tables import FEED_FIELDS, Feeds

_PARSERS = {
    "company_feed": parse_json_lines,
    "review_feed": partial(parse_json_lines, numeric=["rating"]),
    "policy_feed": parse_csv_lines,
}

_log = logging.getLogger(__name__)


class Delivery(NamedTuple):
    """Feed records from the accepted files, and the validation result for every file."""

    feed: DataFrame
    verdicts: DataFrame


def in_file_order(scan: DataFrame, name: str) -> DataFrame:
    """Number the rows of a file scan 1..N by file name, then by position in the file.

    A scan reads each file split in order, so only the splits are sorted and no rows are
    shuffled. The result is materialized and cheap to read repeatedly.
    """
    split_cols = ["_file", "_start"]
    with_position = (
        scan.withColumn("_place", file_position())
        .select("_place.*", "*")
        .drop("_place")
    )
    df = materialize(with_position.toDF(*split_cols, "_row", *scan.columns))
    split_stats = df.groupBy(split_cols).agg(
        F.max("_row").alias("last"), F.count("*").alias("size")
    )
    splits = split_stats.toArrow().sort_by([(col, "ascending") for col in split_cols])
    offsets = pc.subtract(pc.cumulative_sum(splits["size"]), splits["last"])
    offsets_df = scan.sparkSession.createDataFrame(
        splits.select(split_cols).append_column("_shift", offsets)
    )
    row_number = (F.col("_row") + F.col("_shift")).alias(name)
    return (
        df.join(F.broadcast(offsets_df), split_cols)
        .select(row_number, "*")
        .drop(*split_cols, "_row", "_shift")
    )


def read_deliveries(
    spark: SparkSession,
    companies_path: str,
    reviews_path: str,
    policies_path: str,
    multi_line: bool = False,
) -> Feeds:
    """Read companies and reviews from JSON lines and policies from CSV; see :func:`read_delivery`.

    Set ``multi_line`` only if CSV values contain line breaks. Each CSV file is then read by a
    single task, all must have the same header, and a row with the wrong column count fails the job.
    """
    paths = dict(zip(FEED_FIELDS, (companies_path, reviews_path, policies_path)))

    def read_feed(feed: str) -> DataFrame:
        if multi_line and feed == "policy_feed":
            return _read_multi_line_policies(spark, policies_path)
        return read_delivery(spark, feed, paths[feed]).feed

    return run_concurrently(spark, {feed: partial(read_feed, feed) for feed in paths})


def read_delivery(spark: SparkSession, feed: str, path: str) -> Delivery:
    """Read one line-delimited feed from a file, folder or glob. Large files are split.

    Columns are resolved by name, using each file's own header for CSV, and short rows are padded
    with nulls. A file with a malformed line is rejected entirely and logged. ``landed_on`` is the
    UTC date on which the row's file was last modified.
    """
    lines = read_lines(spark, path)
    records, file_results = parse_valid_files(
        lines, partial(_PARSERS[feed], fields=FEED_FIELDS[feed])
    )
    for rejected in file_results.filter(~F.col("accepted")).toLocalIterator():
        _log.warning(
            "Refused %s: line %d is malformed.",
            rejected.file_name,
            rejected.first_bad_line,
        )
    landing_dates = materialize(lines.select("file_name", "landed_on").distinct())
    dated_records = join_skewed(records, landing_dates, ["file_name"], "seq")
    return Delivery(
        dated_records.select("seq", "landed_on", *FEED_FIELDS[feed]), file_results
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as lines for :mod:`starmart.sources.lines` to parse, adding ``landed_on``."""
    lines = spark.read.text(path, recursiveFileLookup=True).withColumns(
        {
            "file_name": F.col("_metadata.file_path"),
            "landed_on": _file_modification_date(),
        }
    )
    numbered = in_file_order(lines, "seq")
    return numbered.selectExpr("seq", "file_name", "value AS line_text", "landed_on")


def _read_multi_line_policies(spark: SparkSession, path: str) -> DataFrame:
    scan = read_csv(spark, path, schema=None).withColumn(
        "landed_on", _file_modification_date()
    )
    value_cols = (
        F.when(~F.col(field).isin(*CSV_NULL_WORDS), F.col(field)).alias(field)
        for field in FEED_FIELDS["policy_feed"]
    )
    return in_file_order(scan, "seq").select("seq", "landed_on", *value_cols)


def _file_modification_date() -> Column:
    epoch_days = F.floor(F.unix_seconds("_metadata.file_modification_time") / 86400)
    return F.date_from_unix_date(epoch_days.cast("int"))
