"""Exact deduplication by most-significant-digit (MSD) radix partitioning.

All documents start in one bucket. Each iteration splits every bucket by the next *digit* (a chunk
of bytes) of its texts, and stops processing buckets that hold a single document or whose texts are
fully consumed. Documents in the same final bucket have been compared byte for byte, so no digest is
involved and no hash collision can merge different texts.

The digit width grows with each iteration. A narrow first digit eliminates most of a corpus cheaply,
and a 1 MB text still completes within five iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName
from starmart.llm.tables import (
    broadcast_if_small,
    columns_except,
    deduplicate_by_id,
    self_cleaning,
    exclude_documents,
)
from starmart.operators.relational import union_all, with_columns_no_pushdown
from starmart.operators.skew import join_groups
from starmart.sources.scratch import materialize

_INITIAL_DIGIT_BYTES = 32
_DIGIT_GROWTH = 16
_MAX_DIGIT_BYTES = 1 << 21


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of ASCII whitespace with one space, without trimming. Null becomes empty."""
    # Skip single spaces, which are already normalised, to save one replacement per word.
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " "
    )


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, marking the smallest ``doc_id`` per text.

    Texts are compared after :func:`collapse_whitespace`, so null and empty texts are equal. Rows
    with a null ``doc_id`` are dropped. Rows with the same ``doc_id`` are deduplicated, keeping the
    greatest text. Empty input produces an empty result.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    passthrough_cols = columns_except(docs, ["keep_id", "group_size", "kept"])
    keep_id = F.coalesce("keep_id", "doc_id")
    return (
        docs.select(passthrough_cols)
        .join(_copies(docs), "doc_id", "left")
        .select(
            *passthrough_cols,
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` marks as kept, with columns unchanged."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return exclude_documents(docs, _copies(docs).filter("doc_id != keep_id"))


@self_cleaning
def _copies(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size)`` for each document that has an exact duplicate."""
    initial_cols = {
        "bucket": F.lit(0),
        "rest": collapse_whitespace("text").cast("binary"),
    }
    pending = with_columns_no_pushdown(docs.select("doc_id", "text"), initial_cols)
    completed, digit_bytes = [], _INITIAL_DIGIT_BYTES
    while not completed or not pending.isEmpty():
        buckets = _split_buckets(pending, digit_bytes)
        completed.append(buckets.filter(F.col("length") <= digit_bytes))
        pending = buckets.filter(F.col("length") > digit_bytes)
        digit_bytes = min(digit_bytes * _DIGIT_GROWTH, _MAX_DIGIT_BYTES)
    return union_all(completed).select(
        "doc_id", F.col("bucket").alias("keep_id"), "group_size"
    )


def _split_buckets(pending: DataFrame, digit_bytes: int) -> DataFrame:
    """Split buckets by the next ``digit_bytes`` bytes of ``rest`` and drop single-row buckets.

    The grouping key includes the remaining length, which immediately separates texts that share a
    prefix but differ in length. A bucket is identified by its smallest ``doc_id``. Buckets are only
    counted, never collected, so a single bucket can hold any fraction of the corpus.
    """
    group_keys = ["bucket", "length", "digit"]
    digits = pending.select(
        "doc_id",
        "bucket",
        F.length("rest").alias("length"),
        F.substring("rest", 1, digit_bytes).alias("digit"),
        F.substr("rest", F.lit(digit_bytes + 1)).alias("rest"),
    )
    group_stats = digits.groupBy(group_keys).agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("group_size")
    )
    candidate_groups = materialize(group_stats.filter("group_size > 1"))
    if digit_bytes == _INITIAL_DIGIT_BYTES:
        candidate_groups = broadcast_if_small(candidate_groups)
    members = join_groups(digits, candidate_groups, group_keys, "doc_id", "group_size")
    return materialize(
        members.select(
            "doc_id", F.col("smallest").alias("bucket"), "group_size", "length", "rest"
        )
    )
