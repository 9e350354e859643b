"""Small relational building blocks: unions, projections, sums and deduplication."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName, to_column


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def union_labelled(label_column: str, tables: Mapping[object, DataFrame]) -> DataFrame:
    """Union tables, adding a leading ``label_column`` that identifies each row's source table."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in tables.items()
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown through expensive expressions.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. It can't push a filter on a generator's output, so these are evaluated once per row.
    """
    unchanged = [name for name in df.columns if name not in columns]
    struct_array = F.array(
        F.struct(*(expr.alias(name) for name, expr in columns.items()))
    )
    return df.select(*unchanged, F.inline(struct_array)).select(
        *dict.fromkeys([*df.columns, *columns])
    )


def sum_measures(
    df: DataFrame, keys: Sequence[ColumnOrName], measures: Sequence[str]
) -> DataFrame:
    """Sum additive measures to a coarser grain, keeping their names."""
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def latest_per_key(
    df: DataFrame, key: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row for each key by ``order``, treating nulls as oldest.

    Spark plans this filter as a window group limit that also runs before the shuffle, so even a
    hot key contributes only one row per input partition. Unlike ``max_by`` over a struct, it
    lets unused columns be pruned from the scan.
    """
    window = Window.partitionBy(*key).orderBy(*(to_column(c).desc() for c in order))
    ranked = df.withColumn("_recency", F.row_number().over(window))
    return ranked.filter("_recency = 1").drop("_recency")


def dedup_exact(df: DataFrame, order: str) -> DataFrame:
    """Deduplicate rows that differ only in ``order``, keeping its highest value."""
    group_columns = [column for column in df.columns if column != order]
    return df.groupBy(*group_columns).agg(F.max(order).alias(order)).select(*df.columns)
