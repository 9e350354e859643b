"""Hot key detection and salted joins for skewed data."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName

HOT_KEY_SETTING = "spark.starmart.hotKeyRows"
"""Session setting: the approximate row count below which a key is never worth salting."""

_DEFAULT_HOT_KEY_ROWS = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 100

# A salt bucket holds at most 1/N of an average task's rows, so buckets balance evenly across tasks.
_SALT_BUCKETS_PER_TASK = 4


def estimate_salt_buckets(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return an expression for the salt bucket count of a row's key, or None if no key is hot.

    Keys are measured by their share of a sample, so only a few per shuffle partition can be hot,
    regardless of table size. They are embedded in the expression as literals, so it is
    deterministic and gives the same result on any table with these columns.
    """
    min_rows, total_buckets = _get_skew_limits(df)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    sampled = df.sample(fraction, seed=0).select(_hash_key(key).alias("key"))
    counts = dict(
        sampled.rollup("key").count().orderBy(F.desc("count")).take(total_buckets + 1)
    )
    bucket_size = counts.pop(None, 0) / total_buckets
    hot_counts = {
        key_hash: count
        for key_hash, count in counts.items()
        if count > min_rows * fraction
    }
    return _salt_bucket_count(key, hot_counts, bucket_size)


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    row_id: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left-sided equi-join where ``left`` may be skewed on the join key.

    If ``right`` is within the broadcast threshold, nothing is shuffled and skew is harmless.
    Otherwise, hot keys are salted by ``row_id`` and their matches are replicated to each salt
    bucket. Detecting hot keys takes an extra scan of ``left``, so it should be materialized.
    """
    salt_buckets = None if fits_broadcast(right) else estimate_salt_buckets(left, on)
    return _salted_join(left, right, on, row_id, how, salt_buckets)


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    on: Sequence[str],
    row_id: ColumnOrName,
    count_column: str,
    how: str = "inner",
) -> DataFrame:
    """Like :func:`join_skewed`, for materialized ``groups`` with row counts in ``count_column``.

    Hot keys are identified from those counts, so ``df`` is evaluated only once.
    """
    salt_buckets = None
    if not fits_broadcast(groups):
        min_rows, total_buckets = _get_skew_limits(groups)
        hot_groups = groups.filter(F.col(count_column) > min_rows).select(
            _hash_key(on), count_column
        )
        hot_counts = dict(hot_groups.orderBy(F.desc(count_column)).take(total_buckets))
        salt_buckets = _salt_bucket_count(
            on, hot_counts, sum(hot_counts.values()) / total_buckets
        )
    return _salted_join(df, groups, on, row_id, how, salt_buckets)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the table's estimated size is within Spark's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _get_skew_limits(df: DataFrame) -> tuple[int, int]:
    """Return the hot key row threshold and the target number of salt buckets for a whole table."""
    conf = df.sparkSession.conf
    min_rows = int(conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))
    return min_rows, _SALT_BUCKETS_PER_TASK * int(
        conf.get("spark.sql.shuffle.partitions")
    )


def _hash_key(key: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(name).cast("string") for name in key))


def _salt_bucket_count(
    key: Sequence[str], key_counts: Mapping[int, int], bucket_size: float
) -> Column | None:
    # Rounding up to powers of two keeps the expression to a handful of set lookups.
    keys_by_bucket_count = defaultdict(list)
    for key_hash, count in key_counts.items():
        if count > bucket_size:
            keys_by_bucket_count[2 ** math.ceil(math.log2(count / bucket_size))].append(
                key_hash
            )
    if not keys_by_bucket_count:
        return None
    cases = (
        F.when(_hash_key(key).isin(hashes), n)
        for n, hashes in keys_by_bucket_count.items()
    )
    return F.coalesce(*cases, F.lit(1))


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    row_id: ColumnOrName,
    how: str,
    salt_buckets: Column | None,
) -> DataFrame:
    if salt_buckets is None:
        return left.join(right, list(on), how)
    salted = left.withColumn("_salt", F.pmod(F.hash(row_id), salt_buckets))
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")
