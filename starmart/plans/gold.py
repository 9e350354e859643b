"""The gold stage: build the star schema, and publish it only if it passes the quality gate."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.relational import sum_measures, union_all
from starmart.plans.silver import read_silver
from starmart.session import run_concurrently, with_settings
from starmart.sources.files import (
    UNSORTED_PARTITION_WRITES,
    read_parquet,
    write_parquet,
)
from starmart.sources.layers import Layer
from starmart.sources.scratch import materialize
from starmart.warehouse.audit import count_foreign_key_violations
from starmart.warehouse.gold import (
    FACT_MONTH,
    FACT_SCHEMAS,
    GOLD,
    StarLayout,
    Tables,
    build_star,
    compute_record_stats,
)

ProgressCallback = Callable[[str], None]


class QualityGateError(ValueError):
    """A star schema failed the quality gate. ``findings`` covers all six foreign keys."""

    def __init__(self, message: str, findings: DataFrame):
        super().__init__(message)
        self.findings = findings


def enforce_quality_gate(
    tables: Tables,
    layout: StarLayout = GOLD,
    fact_rows: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return findings for the six foreign keys; raise :class:`QualityGateError` on any violation.

    A violation is a null or orphaned key, or a fact row count that differs from ``fact_rows``.
    Only the row count check detects records dropped for having no matching company version.
    """
    findings = materialize(count_foreign_key_violations(tables, layout))
    violations = set()
    for finding in findings.collect():
        if finding.null_rows or finding.missing_keys:
            violations.add(
                f"{finding.table_name}.{finding.column_name} has {finding.null_rows} null rows "
                f"and {finding.missing_keys} missing keys"
            )
        expected = (fact_rows or {}).get(finding.table_name, finding.row_count)
        if finding.row_count != expected:
            violations.add(
                f"{finding.table_name} has {finding.row_count} rows instead of {expected}"
            )
    if violations:
        raise QualityGateError(
            f"Nothing was published: {'; '.join(sorted(violations))}.", findings
        )
    return findings


def publish_star(
    spark: SparkSession,
    root: str,
    tables: Tables,
    layout: StarLayout = GOLD,
    fact_rows: Mapping[str, int] | None = None,
    on_written: ProgressCallback | None = None,
) -> DataFrame:
    """Validate a star schema with :func:`enforce_quality_gate`, then publish it as the gold layer.

    Dimensions are written before facts, and facts are partitioned by month. ``on_written`` is
    called with the name of each completed table. Returns the quality gate's findings.
    """
    findings = enforce_quality_gate(tables, layout, fact_rows)
    gold_tables = {
        name: tables[source] for name, source in zip(GOLD.tables, layout.tables)
    }
    facts = list(GOLD.foreign_keys)
    dimensions = [name for name in GOLD.tables if name not in facts]

    with Layer(spark, root, "gold").replacing() as folder:

        def write_table(name: str) -> None:
            writer = (
                partial(_write_fact, FACT_SCHEMAS[name])
                if name in facts
                else write_parquet
            )
            writer(gold_tables[name], f"{folder}/{name}")
            if on_written:
                on_written(name)

        for group in (dimensions, facts):
            run_concurrently(
                spark, {name: partial(write_table, name) for name in group}
            )
    return findings


def refresh_gold(
    spark: SparkSession, root: str, on_written: ProgressCallback | None = None
) -> dict[str, int]:
    """Rebuild all six gold tables from the stored silver tables.

    Returns the row counts of both fact tables, as verified by the quality gate.
    """
    silver = read_silver(spark, root)
    stats = compute_record_stats(silver["reviews"], silver["policies"])
    totals = dict(sum_measures(stats, ["fact"], ["row_count"]).collect())
    fact_rows = {fact: totals.get(fact, 0) for fact in FACT_SCHEMAS}
    publish_star(
        spark, root, build_star(**silver, outline=stats), GOLD, fact_rows, on_written
    )
    return fact_rows


def read_gold(spark: SparkSession, root: str, with_months: bool = False) -> Tables:
    """Read the six gold tables. ``with_months`` keeps the fact partition column, ``month_key``."""
    layer = Layer(spark, root, "gold")

    def read_table(name: str, path: str) -> DataFrame:
        if name not in FACT_SCHEMAS:
            return read_parquet(spark, path)
        fact = read_parquet(spark, path, f"{FACT_SCHEMAS[name]}, month_key int")
        return fact if with_months else fact.drop("month_key")

    scans = {
        name: partial(read_table, name, layer.readable_path(name))
        for name in GOLD.tables
    }
    return run_concurrently(spark, scans)


def describe_gold(spark: SparkSession, root: str) -> DataFrame:
    """Compute control totals for each gold key column. Identical builds give identical totals."""
    return union_all(
        table.agg(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(column).alias("distinct_keys"),
            F.zeroifnull(F.sum(F.col(column).cast("decimal(38,0)"))).alias("key_sum"),
        )
        for name, table in read_gold(spark, root).items()
        for column in table.columns
        if column.endswith("_key")
    )


def export_by_month(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with Parquet partitioned by ``year`` and ``month``, and read it back.

    Rebalancing gives each month a few well-sized files, and splits a month that is too large.
    """
    write_parquet(
        df.hint("rebalance", "year", "month"), path, partition_by=["year", "month"]
    )
    return read_parquet(df.sparkSession, path, df.schema).select(*df.columns)


def _write_fact(schema: str, fact: DataFrame, path: str) -> None:
    """Write a fact table by month without a shuffle: each task writes a file per month it holds."""
    monthly = fact.to(StructType.fromDDL(schema)).withColumn(
        "month_key", F.expr(FACT_MONTH)
    )
    write_parquet(
        with_settings(monthly, UNSORTED_PARTITION_WRITES), path, ["month_key"]
    )
