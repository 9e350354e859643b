"""Exact semi and anti joins that avoid shuffling most of a large materialized table.

A key set too large to broadcast is hashed into a fixed-size bitmap (a single-hash Bloom filter),
which is broadcast instead. Rows whose bit is unset cannot match, so only the remaining rows are
joined. A fuller bitmap lets more false positives into the join but never changes the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.skew import fits_broadcast

# Maximum number of 64-bit words in the bitmap, which limits the broadcast to tens of megabytes.
_WORDS = 1 << 20


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys`` (left semi join). Null keys never match."""
    keys = keys.select(key)
    if fits_broadcast(keys):
        return rows.join(keys, key, "left_semi").select(rows.columns)
    candidates, _ = prefilter_by_keys(rows, keys, [key])
    # Spark would push a semi or anti join below the prefilter, but leaves other joins in place.
    return candidates.join(keys.distinct(), key).select(rows.columns)


def rows_without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows that :func:`rows_with_keys` excludes (left anti join)."""
    keys = keys.select(key)
    if fits_broadcast(keys):
        return rows.join(keys, key, "left_anti").select(rows.columns)
    candidates, unmatched = prefilter_by_keys(rows, keys, [key])
    joined = candidates.join(
        keys.distinct().withColumn("_listed", F.lit(True)), key, "left"
    )
    return unmatched.unionByName(joined.filter("_listed IS NULL").drop("_listed"))


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate matches and definite non-matches. Matching is null-safe."""
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in on)
    )
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_WORDS)).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap = keys.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined = rows.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    is_set = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined.filter(is_set).select(rows.columns), joined.filter(~is_set).select(
        rows.columns
    )
