"""The mart stage: run each SQL file in a folder and publish its result as a table."""

import threading
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from starmart.functions.numbers import register_money_functions
from starmart.operators.numbering import number_as_ordered
from starmart.operators.relational import union_all
from starmart.plans.gold import read_gold
from starmart.session import run_concurrently
from starmart.sources import filesystem
from starmart.sources.files import read_csv, read_parquet, write_csv, write_parquet
from starmart.sources.layers import Layer
from starmart.warehouse.gold import Tables
from starmart.warehouse.marts import MART_SQL_DIR, MARTS
from starmart.warehouse.report import (
    DEFAULT_MIN_REVIEWS,
    PREVIEW_ROWS,
    summarize,
    top_companies_view,
)

_SUMMARY = "summary"

# Temp views are session-scoped, so two refreshes must not register their tables concurrently.
_temp_view_lock = threading.Lock()


def list_mart_files(spark: SparkSession, sql_dir: str) -> dict[str, str]:
    """Return the path of each ``*.sql`` file in ``sql_dir``, keyed and sorted by mart name."""
    paths = filesystem.glob_paths(spark, sql_dir, "*.sql")
    if not paths:
        raise FileNotFoundError(f"No SQL files in {sql_dir}.")
    return {path.rpartition("/")[2].removesuffix(".sql"): path for path in paths}


def run_sql_marts(
    spark: SparkSession, tables: Mapping[str, DataFrame], sql_dir: str
) -> Tables:
    """Register ``tables`` as temp views and analyse each SQL file. Marts can't read each other."""
    files = list_mart_files(spark, sql_dir)
    statements = {
        name: filesystem.read_text(spark, path) for name, path in files.items()
    }
    with _temp_view_lock:
        register_money_functions(spark)
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
        return {name: spark.sql(statement) for name, statement in statements.items()}


def publish_marts(
    spark: SparkSession, root: str, marts: Mapping[str, DataFrame]
) -> None:
    """Write each mart as Parquet and CSV, preserving its row order, plus a summary of all marts.

    Every mart is first materialized to scratch space, so each query runs once and a query failure
    leaves the published marts unchanged.
    """
    staged = run_concurrently(
        spark,
        {
            name: partial(number_as_ordered, df, "_position")
            for name, df in marts.items()
        },
    )
    with Layer(spark, root, "marts").replacing() as folder:
        writes = {_SUMMARY: (write_parquet, _build_summary(staged))}
        for name, mart_df in staged.items():
            ordered = mart_df.orderBy("_position").drop("_position")
            writes[f"{name}.parquet"] = (write_parquet, ordered)
            writes[f"{name}.csv"] = (write_csv, _nested_columns_to_json(ordered))
        run_concurrently(
            spark,
            {
                dest: partial(writer, df, f"{folder}/{dest}")
                for dest, (writer, df) in writes.items()
            },
        )


def refresh_marts(spark: SparkSession, root: str, sql_dir: str = MART_SQL_DIR) -> None:
    """Run a folder of SQL files over the stored gold tables and publish the results."""
    gold_tables = read_gold(spark, root, with_months=True)
    publish_marts(spark, root, run_sql_marts(spark, gold_tables, sql_dir))


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet output of a published mart."""
    return read_parquet(
        spark, Layer(spark, root, "marts").readable_path(f"{name}.parquet")
    )


def read_marts(spark: SparkSession, root: str, sql_dir: str = MART_SQL_DIR) -> Tables:
    """Read each SQL file's published mart. Raises if a Parquet, CSV or summary output is missing."""
    names = list_mart_files(spark, sql_dir)
    for required_output in (_SUMMARY, *(f"{name}.csv" for name in names)):
        Layer(spark, root, "marts").readable_path(required_output)
    return run_concurrently(
        spark, {name: partial(read_mart, spark, root, name) for name in names}
    )


def read_report_marts(spark: SparkSession, root: str) -> Tables:
    """Read the CSV outputs of the three built-in marts, as delivered to report consumers."""
    layer = Layer(spark, root, "marts")
    return {
        mart.name: read_csv(
            spark,
            layer.readable_path(f"{mart.name}.csv"),
            mart.schema,
            keep_empty_text=True,
        )
        for mart in MARTS
    }


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """Read each published mart's title, row count and preview rows (as JSON in ``content``)."""
    return read_parquet(spark, Layer(spark, root, "marts").readable_path(_SUMMARY))


def export_top_companies(
    top_companies: DataFrame, path: str, min_reviews: int = DEFAULT_MIN_REVIEWS
) -> DataFrame:
    """Overwrite ``path`` with a CSV of top companies meeting ``min_reviews``; return them ranked."""
    filtered_df = top_companies_view(top_companies, min_reviews)
    write_csv(filtered_df.orderBy("position").drop("position"), path)
    return filtered_df


def _build_summary(staged: Tables) -> DataFrame:
    def build_preview(df: DataFrame) -> DataFrame:
        content = F.struct("*").dropFields("_position")
        return df.filter(F.col("_position") <= PREVIEW_ROWS).select(
            F.col("_position").alias("position"),
            F.to_json(content, {"ignoreNullFields": "false"}).alias("content"),
        )

    return union_all(
        summarize(name, df, build_preview(df)) for name, df in staged.items()
    )


def _nested_columns_to_json(df: DataFrame) -> DataFrame:
    """Serialize nested columns as JSON strings, since CSV doesn't support nested types."""
    nested = (
        f.name
        for f in df.schema
        if isinstance(f.dataType, (ArrayType, MapType, StructType))
    )
    return df.withColumns({name: F.to_json(f"`{name}`") for name in nested})
