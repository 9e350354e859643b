"""Calendar and lookup dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_attributes, date_key, to_day
from starmart.operators.numbering import number_rows
from starmart.operators.relational import union_all


def day_range(*time_dfs: DataFrame) -> tuple[date | None, date | None]:
    """Return the min and max date across single-column DataFrames; both None if there are none."""
    days = union_all(df.toDF("time") for df in time_dfs).select(
        to_day("time").alias("day")
    )
    return tuple(days.agg(F.min("day"), F.max("day")).first())


def build_calendar_dimension(
    spark: SparkSession, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Build one row per day in the inclusive date range, or no rows if either bound is None."""
    num_days = (
        0
        if start_date is None or end_date is None
        else (end_date - start_date).days + 1
    )
    day = F.date_add(F.lit(start_date).cast("date"), F.col("id").cast("int"))
    return spark.range(0, num_days, numPartitions=1).select(
        date_key(day).alias("date_key"),
        day.alias("date"),
        *calendar_attributes(day, "year", "month", "day", "week", "weekday_name"),
    )


def build_lookup_dimension(df: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Return a column's distinct non-null values with surrogate keys 1..N in sort order."""
    return number_rows(df.select(value_col).dropna().distinct(), [value_col], key_col)
