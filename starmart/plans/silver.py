"""The silver stage, and the side tables for its rejected and early-arriving rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.relational import union_labelled
from starmart.plans.bronze import feeds_by_table_name, read_bronze
from starmart.session import run_concurrently
from starmart.sources.files import read_parquet, write_counted, write_parquet
from starmart.sources.layers import Layer
from starmart.sources.scratch import materialize
from starmart.sources.tables import Feeds
from starmart.warehouse import diagnostics
from starmart.warehouse.audit import count_table_rows
from starmart.warehouse.gold import Tables
from starmart.warehouse.silver import (
    POLICIES,
    REVIEWS,
    RecordRules,
    clean_companies,
    get_known_company_ids,
    get_valid_observations,
)

SILVER_SCHEMAS = {
    "companies": (
        "seq bigint, company_id string, name string, industry string, city string, "
        "created_at timestamp_ntz"
    ),
    "reviews": (
        "event_id string, company_id string, rating tinyint, review_date timestamp_ntz, "
        "channel string"
    ),
    "policies": (
        "policy_id string, company_id string, premium_amount double, start_date timestamp_ntz, "
        "status string"
    ),
}


def refresh_silver(spark: SparkSession, root: str) -> dict[str, int]:
    """Rebuild the three silver tables from the bronze files and return their row counts."""
    return write_silver(spark, root, read_bronze(spark, root))


def write_silver(spark: SparkSession, root: str, feeds: Feeds) -> dict[str, int]:
    """Clean the feeds, write them to the silver layer and return the row counts.

    Companies are written first because the other feeds are validated against their ids. Reviews and
    policies are read repeatedly, so those feeds should be materialized.
    """
    with Layer(spark, root, "silver").replacing() as folder:
        companies = clean_companies(feeds["company_feed"])
        counts = {
            "companies": write_counted(write_parquet, companies, f"{folder}/companies")
        }
        known_ids = get_known_company_ids(
            read_parquet(spark, f"{folder}/companies", SILVER_SCHEMAS["companies"])
        )

        def write_table(name: str, rules: RecordRules) -> int:
            cleaned = rules.clean(feeds[rules.feed], known_ids, stored=True)
            return write_counted(write_parquet, cleaned, f"{folder}/{name}")

        write_tasks = {
            name: partial(write_table, name, rules)
            for name, rules in (("reviews", REVIEWS), ("policies", POLICIES))
        }
        return counts | run_concurrently(spark, write_tasks)


def read_silver(spark: SparkSession, root: str) -> Tables:
    """Read the silver ``companies``, ``reviews`` and ``policies`` tables."""
    layer = Layer(spark, root, "silver")
    return {
        name: read_parquet(spark, layer.readable_path(name), schema)
        for name, schema in SILVER_SCHEMAS.items()
    }


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """Read the silver reviews and policies and union them under common column names."""
    tables = read_silver(spark, root)
    columns = ("record_id", "company_id", "measure", "event_time", "label")
    records = {name: tables[name].toDF(*columns) for name in ("reviews", "policies")}
    return union_labelled("table_name", records)


def describe_silver(spark: SparkSession, root: str) -> DataFrame:
    """Return control totals per table: rows in and out, companies, time range and measure sum."""
    tables = read_silver(spark, root)

    def compute_totals(name: str, time_column: str, measure: str | None) -> DataFrame:
        measure_sum = F.zeroifnull(F.sum(measure)) if measure else F.lit(None)
        return tables[name].agg(
            F.count("*").alias("rows_out"),
            F.count_distinct("company_id").alias("company_count"),
            F.min(time_column).alias("first_time"),
            F.max(time_column).alias("last_time"),
            measure_sum.cast("double").alias("measure_sum"),
        )

    output_totals = {
        "companies": compute_totals("companies", "created_at", None),
        "reviews": compute_totals("reviews", REVIEWS.time, REVIEWS.measure),
        "policies": compute_totals("policies", POLICIES.time, POLICIES.measure),
    }
    input_counts = count_table_rows(feeds_by_table_name(read_bronze(spark, root)))
    return input_counts.toDF("table_name", "rows_in").join(
        union_labelled("table_name", output_totals), "table_name"
    )


def quarantine_rows(feeds: Feeds, path: str) -> DataFrame:
    """Overwrite ``path`` with every row that cleaning discards, and return that table."""
    known_ids = get_known_company_ids(get_valid_observations(feeds["company_feed"]))
    discarded = diagnostics.discarded_rows(feeds, known_ids)
    write_parquet(discarded, path)
    return read_parquet(discarded.sparkSession, path, discarded.schema)


def hold_early_arriving_records(feeds: Feeds, path: str) -> DataFrame:
    """Overwrite ``path`` with records still missing their company; return all early arrivals."""
    early_records = materialize(diagnostics.find_early_arriving_records(feeds))
    write_parquet(
        early_records.filter("released_on IS NULL").drop("released_on", "waited_days"),
        path,
    )
    return early_records.select(
        "feed", "record_id", "company_id", "parked_on", "released_on", "waited_days"
    )
