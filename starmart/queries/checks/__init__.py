"""Data quality checks on the archived and the newly built star schema."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import quality
from starmart.operators.relational import union_labelled
from starmart.plans.gold import QualityGateError, publish_star
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.tables import InputTables, read_input
from starmart.warehouse import archive, audit
from starmart.warehouse.archive import ARCHIVE
from starmart.warehouse.derived import Derived
from starmart.warehouse.gold import GOLD, StarLayout, Tables

_log = logging.getLogger(__name__)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the archive's required columns for nulls."""
    return audit.check_not_null(InputTables(spark, data_dir), ARCHIVE)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check archived facts for foreign keys with no matching dimension row."""
    return audit.check_foreign_keys(InputTables(spark, data_dir), ARCHIVE)


def list_dangling_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived reviews and policies with orphaned foreign keys that need repair."""
    return audit.find_orphan_facts(InputTables(spark, data_dir), ARCHIVE)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for duplicates in archive columns that must be unique."""
    return audit.check_unique(InputTables(spark, data_dir), ARCHIVE)


def check_one_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived companies that do not have exactly one current version."""
    return quality.find_current_version_violations(
        read_input(spark, data_dir, ARCHIVE.company), "company_id"
    )


def check_contiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps between consecutive versions of each archived company."""
    order_cols = ["valid_from", "company_key", "valid_to"]
    history = read_input(spark, data_dir, ARCHIVE.company).select(
        "company_id", *order_cols
    )
    position = F.col("position").cast("int")
    return quality.find_gaps_and_overlaps(history, "company_id", order_cols).select(
        "company_id",
        position,
        "company_key",
        "valid_to",
        "next_valid_from",
        "day_gap",
        "kind",
    )


def repair_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve overlaps, close gaps and assign new unique keys in the archived company history."""
    return archive.repair_history(read_input(spark, data_dir, ARCHIVE.company))


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that gold table row counts are plausible given the source feeds."""
    tables = Derived.over(spark, data_dir)
    return audit.check_row_counts(tables.feeds, tables.star)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish a fresh build, then the archive, to one gold layer; return the findings."""
    root = create_scratch_folder(spark, "warehouse")

    def try_publish(tables: Tables, layout: StarLayout) -> DataFrame:
        try:
            findings, published = publish_star(spark, root, tables, layout), True
        except QualityGateError as error:
            _log.warning("%s", error)
            findings, published = error.findings, False
        fact = F.when(F.col("table_name") == layout.review, "review").otherwise(
            "premium"
        )
        summary = findings.select(
            fact.alias("fact"), "column_name", "null_rows", "missing_keys"
        )
        return summary.withColumn("published", F.lit(published))

    fresh_findings = try_publish(Derived.over(spark, data_dir).star, GOLD)
    archive_findings = try_publish(InputTables(spark, data_dir), ARCHIVE)
    return union_labelled(
        "candidate", {"fresh": fresh_findings, "archive": archive_findings}
    )


def compare_current_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's latest archived state with its current state in the company feed."""
    archived = read_input(spark, data_dir, ARCHIVE.company)
    return archive.compare_current(archived, Derived.over(spark, data_dir).observations)
