"""Queries that run each layer's job in a scratch folder and report on its stored output."""

from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.numbering import number_rows
from starmart.operators.relational import union_labelled
from starmart.plans import bronze, gold, marts, migration, refresh, silver
from starmart.queries import LOAD_CUTOFFS
from starmart.session import run_concurrently
from starmart.sources.deliveries import in_file_order
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.tables import (
    FEED_FIELDS,
    InputTables,
    read_input,
    split_by_landing,
    stack_feeds,
)
from starmart.warehouse.archive import ARCHIVE
from starmart.warehouse.audit import audit_star, totals_by_industry
from starmart.warehouse.gold import GOLD
from starmart.warehouse.marts import MARTS
from starmart.warehouse.report import to_common_schema

ARCHIVE_MART_DIR = f"file:{Path(__file__).with_name('archive_marts')}"


def land_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feeds as JSON lines and CSV, then read all records back, numbered per feed."""
    root = create_scratch_folder(spark, "warehouse")
    bronze.land_bronze(spark, root, InputTables(spark, data_dir))
    numbering_jobs = {
        feed: partial(number_rows, records.drop("landed_on"), ["seq"], "position")
        for feed, records in bronze.read_bronze(spark, root).items()
    }
    return stack_feeds(run_concurrently(spark, numbering_jobs), "position")


def refresh_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feeds, build the three silver tables from bronze and return their control totals."""
    root = create_scratch_folder(spark, "warehouse")
    bronze.land_bronze(spark, root, InputTables(spark, data_dir))
    silver.refresh_silver(spark, root)
    return silver.describe_silver(spark, root)


def refresh_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from stored silver tables and return control totals of its keys."""
    return gold.describe_gold(spark, _build_scratch_star(spark, data_dir))


def audit_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the acceptance checks on a newly written star schema and return one row per check."""
    return audit_star(gold.read_gold(spark, _build_scratch_star(spark, data_dir)))


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the built-in SQL marts and return all their rows, numbered in file order."""
    root = _build_scratch_star(spark, data_dir)
    marts.refresh_marts(spark, root)
    published = marts.read_report_marts(spark, root)
    numbered = run_concurrently(
        spark,
        {
            name: partial(in_file_order, df, "position")
            for name, df in published.items()
        },
    )
    return union_labelled(
        "mart", {m.name: to_common_schema(m, numbered[m.name]) for m in MARTS}
    )


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all four layers from the feeds and return the row count of every stored output."""
    root = create_scratch_folder(spark, "warehouse")
    refresh.refresh(spark, root, "all", InputTables(spark, data_dir))
    return refresh.count_outputs(spark, root)


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh, then reconcile review and policy row counts from bronze to the marts."""
    root = create_scratch_folder(spark, "warehouse")
    refresh.refresh(spark, root, "all", InputTables(spark, data_dir))
    return refresh.reconcile_layers(spark, root)


def restart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by interrupting a refresh between two gold writes and restarting from gold.

    Returns both fact tables' totals per industry, which would be wrong if stale facts were joined
    to new dimension keys.
    """
    root = create_scratch_folder(spark, "warehouse")
    feeds = InputTables(spark, data_dir)
    first_load = {
        name: split_by_landing(feeds[name], *LOAD_CUTOFFS)[0] for name in FEED_FIELDS
    }

    def fail_after_company_write(table: str) -> None:
        if table == GOLD.company:
            raise InterruptedError(f"Drill: stopped after writing {table}.")

    refresh.refresh(spark, root, "all", first_load)
    try:
        refresh.refresh(
            spark, root, "all", feeds, on_gold_written=fail_after_company_write
        )
    except InterruptedError:
        refresh.refresh(spark, root, "gold")
        refresh.refresh(spark, root, "marts")
        return totals_by_industry(gold.read_gold(spark, root))
    raise RuntimeError("The drill proves nothing: its refresh was never stopped.")


def migrate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the archive to a valid star schema and return the outcome per review and policy."""
    root = create_scratch_folder(spark, "warehouse")
    return migration.migrate_archive(spark, root, InputTables(spark, data_dir))


def run_added_sql_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a folder of SQL marts over the archive and return premiums by status and year."""
    root = create_scratch_folder(spark, "warehouse")
    table_names = (ARCHIVE.premium, ARCHIVE.date, ARCHIVE.status)
    tables = {name: read_input(spark, data_dir, name) for name in table_names}
    marts.publish_marts(
        spark, root, marts.run_sql_marts(spark, tables, ARCHIVE_MART_DIR)
    )
    return marts.read_mart(spark, root, "premium_by_status_year")


def _build_scratch_star(spark: SparkSession, data_dir: str) -> str:
    """Run the silver and gold stages in a scratch folder and return its path."""
    root = create_scratch_folder(spark, "warehouse")
    silver.write_silver(spark, root, InputTables(spark, data_dir))
    gold.refresh_gold(spark, root)
    return root
