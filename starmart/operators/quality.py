"""Data quality checks. Each returns its results as a DataFrame for the caller to act on."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import strip_text
from starmart.operators.membership import prefilter_by_keys
from starmart.operators.relational import union_all
from starmart.operators.repeats import find_duplicate_keys
from starmart.operators.sequences import apply_in_key_order
from starmart.operators.skew import fits_broadcast, join_groups, join_skewed
from starmart.session import with_settings
from starmart.sources.files import read_parquet, write_parquet
from starmart.sources.scratch import materialize, create_scratch_folder

# Aggregating this many short, distinct values takes a few hundred megabytes per task.
_VALUES_PER_TASK = 2_000_000


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``row_count`` and ``null_rows`` for each ``column_name``, in a single scan."""
    totals = df.agg(
        F.count("*").alias("row_count"),
        *(F.count_if(F.col(column).isNull()).alias(column) for column in columns),
    )
    return totals.unpivot("row_count", list(columns), "column_name", "null_rows")


def count_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Return one row counting the duplicated values (including null) and their surplus rows."""
    occurrences = F.col("count")
    return (
        df.groupBy(column)
        .count()
        .agg(
            F.count_if(occurrences > 1).alias("repeated_values"),
            F.zeroifnull(F.sum(occurrences - 1)).alias("surplus_rows"),
        )
    )


def flag_superseded(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Add ``superseded``: whether the row's non-null key also occurs with a higher ``order``.

    Joins against the duplicate keys, which are usually few, instead of running a window over
    every key. If they are too large to broadcast, only the rows that may match them are shuffled.
    ``order`` must be unique.
    """
    duplicate_keys = find_duplicate_keys(df, key, order)
    if fits_broadcast(duplicate_keys):
        joined = df.join(duplicate_keys, list(key), "left")
    else:
        candidates, unique_rows = prefilter_by_keys(df, duplicate_keys, key)
        joined_candidates = join_groups(
            candidates, duplicate_keys, key, order, "_copies", "left"
        )
        joined = joined_candidates.unionByName(unique_rows, allowMissingColumns=True)
    is_superseded = (F.col(order) < F.col("_last")).eqNullSafe(True)
    return joined.select(*df.columns, is_superseded.alias("superseded"))


def count_broken_references(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Check integer foreign keys, each named as in its dimension, in one scan of the fact table.

    Returns, per ``column_name``, the fact table's ``row_count`` and ``null_rows``, the number of
    distinct ``missing_keys`` and the number of ``orphan_rows`` that reference them.
    """
    is_missing = F.col("key").isNotNull() & ~F.col("defined")
    return (
        _count_key_usage(fact, dimensions)
        .groupBy("column_name")
        .agg(
            F.sum("uses").alias("row_count"),
            _sum_uses_where(F.col("key").isNull()).alias("null_rows"),
            F.count_if(is_missing).alias("missing_keys"),
            _sum_uses_where(is_missing).alias("orphan_rows"),
        )
    )


def orphan_rows(
    fact: DataFrame, id_column: str, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``id_column``, ``column_name`` and ``key`` of each orphaned reference.

    The missing keys are computed first, so the fact table joins to them instead of the dimensions.
    """
    unmatched = _count_key_usage(fact, dimensions).filter(
        "key IS NOT NULL AND NOT defined"
    )
    missing_keys = materialize(unmatched.select("column_name", "key"))
    references = _unpivot_foreign_keys(fact, dimensions, id_column)
    orphans = join_skewed(
        references, missing_keys, missing_keys.columns, id_column, "left_semi"
    )
    return orphans.select(references.columns)


def find_current_version_violations(history: DataFrame, key: str) -> DataFrame:
    """Return the entities without exactly one current version, with total and current counts."""
    return (
        history.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("version_count"),
            F.count_if("is_current").alias("current_count"),
        )
        .filter("current_count != 1")
    )


def find_gaps_and_overlaps(
    history: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return the versions that don't end on the day before the entity's next version starts.

    Versions are sorted by ``order``, nulls last. Adds ``position``, ``next_valid_from``,
    ``day_gap`` and ``kind``: ``gap``, ``overlap`` or, where a date is missing, ``undated``.
    """
    nulls_last = [F.asc_nulls_last(column) for column in order]
    sequenced = apply_in_key_order(
        history, key, lambda df, sequencer: sequencer(df, nulls_last, ["valid_from"])
    )
    gap = F.datediff("next.valid_from", "valid_to")
    kind = F.when(gap > 1, "gap").when(gap < 1, "overlap").otherwise("undated")
    return (
        sequenced.filter(F.col("next").isNotNull() & ~gap.eqNullSafe(1))
        .withColumns(
            {"next_valid_from": F.col("next.valid_from"), "day_gap": gap, "kind": kind}
        )
        .drop("previous", "next")
    )


def profile_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile text columns: nulls, blanks, padding, exact cardinality, maximum length and mode.

    One scan computes the value frequencies of all columns, and every metric is derived from them.
    Tasks hold the values they aggregate in memory, which takes far more than their compressed size,
    so for large tables the partition count on both sides of the shuffle is set by value count.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(df.count() * len(columns) / _VALUES_PER_TASK)
    if num_partitions <= 1:
        return _compute_text_profile(df, columns)
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    # Salt the hash with the source partition ID so that identical rows are also spread out.
    salted = df.select(*columns, F.spark_partition_id().alias("_origin"))
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    profile = _compute_text_profile(
        salted.repartition(num_partitions, *columns, "_origin"), columns
    )
    folder = create_scratch_folder(spark, "table")
    write_parquet(with_settings(profile, shuffle_settings), folder)
    return read_parquet(spark, folder, profile.schema)


def _compute_text_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    value = F.col("value")
    stripped = F.col("stripped")
    frequencies = (
        df.unpivot([], list(columns), "column_name", "value")
        .withColumn("uses", F.lit(1))
        .unionByName(_placeholder_rows(df, columns), allowMissingColumns=True)
        .groupBy("column_name", "value")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("stripped", strip_text(value))
    )
    mode = F.min(
        F.when(value.isNotNull(), F.struct((-F.col("uses")).alias("rank"), value))
    )
    return frequencies.groupBy("column_name").agg(
        F.sum("uses").alias("row_count"),
        _sum_uses_where(value.isNull()).alias("null_count"),
        _sum_uses_where(stripped == "").alias("blank_count"),
        _sum_uses_where((stripped != "") & (stripped != value)).alias("padded_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        mode["value"].alias("top_value"),
        F.zeroifnull(-mode["rank"]).alias("top_count"),
    )


def _unpivot_foreign_keys(
    fact: DataFrame, columns: Iterable[str], *id_columns: str
) -> DataFrame:
    """Unpivot the fact table's foreign keys into rows of ``column_name`` and ``key``."""
    keys = [F.col(column).cast("bigint").alias(column) for column in columns]
    return fact.unpivot(list(id_columns), keys, "column_name", "key")


def _count_key_usage(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``uses`` per ``column_name`` and ``key``, and flag keys ``defined`` in the dimension.

    Uses a union and an aggregation instead of a join, so hot keys are partially aggregated before
    the shuffle and duplicate dimension keys cause no fan-out.
    """
    fact_keys = _unpivot_foreign_keys(fact, dimensions).withColumns(
        {"uses": F.lit(1), "defined": F.lit(False)}
    )
    dim_keys = union_all(
        _unpivot_foreign_keys(table, [column]) for column, table in dimensions.items()
    )
    return (
        fact_keys.unionByName(
            dim_keys.withColumns({"uses": F.lit(0), "defined": F.lit(True)})
        )
        .unionByName(_placeholder_rows(fact, dimensions), allowMissingColumns=True)
        .groupBy("column_name", "key")
        .agg(F.sum("uses").alias("uses"), F.bool_or("defined").alias("defined"))
    )


def _placeholder_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return one zero-count row per column, so that an empty table still produces results."""
    names = F.explode(F.lit(list(columns))).alias("column_name")
    return df.sparkSession.range(0, 1, numPartitions=1).select(
        names, F.lit(0).alias("uses")
    )


def _sum_uses_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("uses")).otherwise(0))
