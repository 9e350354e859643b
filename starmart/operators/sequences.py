"""Process each key's rows in order, even when the keys are heavily skewed.

A window puts all rows of a key into one task. That is the cheapest plan for regular keys but fails
on a hot key, so :func:`apply_in_key_order` splits the table in two and applies the caller's
transform to each part with a suitable :class:`Sequencer`. Both sequencers produce the same rows.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName
from starmart.operators.numbering import number_rows
from starmart.operators.skew import estimate_salt_buckets

_BLOCK_ROWS = 128


class Sequencer(Protocol):
    """Adds ``position`` (1-based per key) and the lag and lead of the ``carry`` columns.

    These are the structs ``previous`` and ``next``, null on a key's first and last row respectively.
    """

    def __call__(
        self, rows: DataFrame, order: Sequence[ColumnOrName], carry: Sequence[str]
    ) -> DataFrame: ...


def apply_in_key_order(
    df: DataFrame, key: str, transform: Callable[[DataFrame, Sequencer], DataFrame]
) -> DataFrame:
    """Apply ``transform(rows, sequencer)``, which must treat keys independently, to non-null keys.

    Regular keys are shuffled once, however often ``transform`` sequences or groups by key.
    Hot keys are detected from a sample; misclassifying a key affects performance but not results.
    """
    non_null_df = df.filter(F.col(key).isNotNull())

    def transform_regular_keys(regular_df: DataFrame) -> DataFrame:
        return transform(regular_df.repartition(key), partial(_sequence_by_window, key))

    salt_buckets = estimate_salt_buckets(non_null_df, [key])
    if salt_buckets is None:
        return transform_regular_keys(non_null_df)
    hot_result = transform(
        non_null_df.filter(salt_buckets > 1), partial(_sequence_by_blocks, key)
    )
    return transform_regular_keys(non_null_df.filter(salt_buckets == 1)).unionByName(
        hot_result
    )


def _sequence_by_window(
    key: str, rows: DataFrame, order: Sequence[ColumnOrName], carry: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(*order)
    carry_struct = F.struct(*carry)
    return rows.withColumns(
        {
            "position": F.row_number().over(window).cast("bigint"),
            "previous": F.lag(carry_struct).over(window),
            "next": F.lead(carry_struct).over(window),
        }
    )


def _sequence_by_blocks(
    key: str, rows: DataFrame, order: Sequence[ColumnOrName], carry: Sequence[str]
) -> DataFrame:
    """Number the rows with a distributed sort, then compute lag and lead in fixed-size blocks.

    Boundary rows are replicated to the adjacent blocks, and the replicas are dropped afterwards.
    Only hot keys take this path, and there are few enough to broadcast their start offsets safely.
    """
    numbered = number_rows(rows, [key, *order], "_number")
    start_offsets = F.broadcast(
        numbered.groupBy(key).agg(F.min("_number").alias("_start"))
    )
    lag_block, own_block, lead_block = (
        F.expr(f"(_number + {step}) div {_BLOCK_ROWS}") for step in (-1, 0, 1)
    )
    window = Window.partitionBy(key, "_block").orderBy("_number")
    carry_struct = F.struct(*carry)
    return (
        numbered.join(start_offsets, key)
        .withColumn(
            "_block",
            F.explode(F.array_distinct(F.array(lag_block, own_block, lead_block))),
        )
        .withColumns(
            {
                "position": F.col("_number") - F.col("_start") + 1,
                "previous": F.lag(carry_struct).over(window),
                "next": F.lead(carry_struct).over(window),
            }
        )
        .filter(F.col("_block") == own_block)
        .drop("_number", "_start", "_block")
    )
