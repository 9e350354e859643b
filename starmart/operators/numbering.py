"""Consecutive row numbering without shuffling a table into a single partition.

``row_number`` over an unpartitioned window runs on a single core. Instead, a distributed sort
range-partitions the table, each partition numbers its own rows, and offsets are computed from the
partition row counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName
from starmart.sources.scratch import materialize


def number_rows(df: DataFrame, order: Sequence[ColumnOrName], name: str) -> DataFrame:
    """Prepend a ``bigint`` column that numbers the rows 1..N, sorted by ``order``.

    Ties are broken by source partition ID, so even a table of identical rows is spread across
    many partitions. The result is materialized and cheap to read repeatedly.
    """
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order, "_origin"
    )
    return number_as_ordered(sorted_df.drop("_origin"), name)


def number_as_ordered(df: DataFrame, name: str) -> DataFrame:
    """Number the rows 1..N in their existing order, such as that of an ``ORDER BY``.

    A sort picks its partition boundaries by sampling, so recomputing it could partition the rows
    differently. The data is therefore materialized before the rows in each partition are counted.
    """
    partitioned_df = materialize(
        df.withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    row_number = F.col("_row") + _partition_offsets(partitioned_df)[F.col("_slice")]
    return partitioned_df.select(row_number.alias(name), "*").drop("_slice", "_row")


def top_n_rows(df: DataFrame, order: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a leading ``position``, coalescing only those rows."""
    top_rows = df.orderBy(*order).limit(limit).coalesce(1).sortWithinPartitions(*order)
    return top_rows.select((F.monotonically_increasing_id() + 1).alias("position"), "*")


def _partition_offsets(partitioned_df: DataFrame) -> Column:
    """Return a constant array of offsets to add to the row IDs, indexed by partition ID."""
    partition_stats = sorted(
        partitioned_df.groupBy("_slice").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += row_count
    return F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
