"""Silver table queries and data quality reports on the feeds."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.silver import hold_early_arriving_records, quarantine_rows
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.tables import InputTables, read_input
from starmart.warehouse import diagnostics, silver
from starmart.warehouse.derived import Derived


def clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated company observations with normalised ids, defaults and UTC timestamps."""
    return silver.clean_companies(read_input(spark, data_dir, "company_feed"))


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's latest record if it parses, is in range and has a known company."""
    return Derived.over(spark, data_dir).reviews


def clean_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's latest record if it parses, has a premium > 0 and a known company."""
    return Derived.over(spark, data_dir).policies


def parse_feed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row's time into a UTC timestamp and a date key, or null if unparseable."""
    return diagnostics.parse_times(InputTables(spark, data_dir)).drop("landed_on")


def parse_feed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw rating and premium into a number, or null if unparseable."""
    return diagnostics.parse_numbers(InputTables(spark, data_dir))


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows rejected by cleaning and return their ids and rejection reasons."""
    quarantined = quarantine_rows(
        InputTables(spark, data_dir), create_scratch_folder(spark, "quarantine")
    )
    return quarantined.select("feed", "seq", "raw_id", "reason")


def release_parked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wait times of records that arrived before their company; store those still pending."""
    return hold_early_arriving_records(
        InputTables(spark, data_dir), create_scratch_folder(spark, "parked")
    )


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company ids in reviews or policies that match no clean company, with the reason."""
    return diagnostics.find_orphan_ids(InputTables(spark, data_dir))


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records redelivered with conflicting values or dropped for an invalid latest copy."""
    tables = Derived.over(spark, data_dir)
    return diagnostics.find_redelivery_conflicts(tables.feeds, tables.known)


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column for nulls, blanks, padding, cardinality, length and skew."""
    return diagnostics.profile(InputTables(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delays in days per feed and month, to size the refresh lookback window."""
    return diagnostics.compute_arrival_delays(InputTables(spark, data_dir))
