"""Deterministic, exact-size sampling without sorting or shuffling the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.draws import Draws
from starmart.operators.numbering import number_rows

# Each pass narrows the search to one of 2^12 hash buckets, until one is small enough to rank.
_BITS_PER_PASS = 12
_RANKED_ROWS = 20_000


def exact_sample_condition(df: DataFrame, size: int, draws: Draws) -> Column:
    """Return a predicate matching exactly ``size`` uniformly sampled rows, or all rows if fewer.

    ``draws`` must be keyed by a unique ``bigint`` column. The sample consists of the rows with the
    smallest hashes. Only the cutoff hash is computed, using histograms of the hashed key, so the
    sample itself is a plain filter that is cheap to re-evaluate.
    """
    if size <= 0:
        return F.lit(False)
    candidates = df.select(draws.bits().alias("bits"))
    remaining = size
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        prefix = F.shiftright("bits", shift)
        for bucket, row_count in sorted(candidates.groupBy(prefix).count().collect()):
            if row_count >= remaining:
                break
            remaining -= row_count
        else:
            return F.lit(True)
        candidates = candidates.filter(prefix == bucket)
        if row_count <= _RANKED_ROWS:
            (cutoff,) = sorted(candidates.collect())[remaining - 1]
            return draws.bits() <= cutoff
    raise ValueError("An exact sample needs a unique key, but many rows share one.")


def sample_exact(df: DataFrame, size: int, draws: Draws) -> DataFrame:
    """Sample exactly ``size`` rows without replacement; see :func:`exact_sample_condition`."""
    return df.filter(exact_sample_condition(df, size, draws))


def assign_random_parents(
    children: DataFrame, parents: DataFrame, parent_order: Sequence[str], draws: Draws
) -> DataFrame:
    """Join each child to a parent row, sampled uniformly with replacement.

    ``parent_order`` must be a total ordering. If ``parents`` is empty, its columns are null.
    """
    numbered = number_rows(parents, parent_order, "_parent")
    assignments = children.withColumn(
        "_parent", draws.integer(1, max(numbered.count(), 1))
    )
    return assignments.join(numbered, "_parent", "left").drop("_parent")
