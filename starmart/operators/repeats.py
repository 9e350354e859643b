"""Duplicate key detection for materialized tables, so that only affected rows need a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.membership import prefilter_by_keys
from starmart.operators.relational import latest_per_key
from starmart.sources.scratch import materialize


def find_duplicate_keys(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Materialize duplicate keys with their count (``_copies``) and max ``order`` (``_last``)."""
    key_counts = df.groupBy(*key).agg(
        F.max(order).alias("_last"), F.count("*").alias("_copies")
    )
    return materialize(key_counts.filter("_copies > 1"))


def drop_superseded(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Like :func:`latest_per_key`, but scan a materialized table three times to avoid a full sort.

    Rows whose key is known to be unique are already the latest, so they skip the shuffle.
    """
    candidates, unique_rows = prefilter_by_keys(
        df, find_duplicate_keys(df, key, order), key
    )
    return unique_rows.unionByName(latest_per_key(candidates, key, [order]))
