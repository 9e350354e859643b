"""Dimension and fact tables of the star schema, and their underlying change histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.dimensions import build_calendar_dimension
from starmart.operators.intervals import AsOfIndex
from starmart.plans.gold import export_by_month
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize, create_scratch_folder
from starmart.sources.tables import read_input
from starmart.warehouse import archive, changes, gold
from starmart.warehouse.derived import Derived


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, spanning the earliest to the latest clean review or policy."""
    tables = Derived.over(spark, data_dir)
    return build_calendar_dimension(
        spark, *gold.fact_day_range(tables.reviews, tables.policies)
    )


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 company dimension: a surrogate key and validity range per version."""
    tables = Derived.over(spark, data_dir)
    jobs = {
        "floor": lambda: gold.fact_day_range(tables.reviews, tables.policies)[0],
        "keyed_versions": lambda: gold.build_keyed_company_versions(
            tables.observations
        ),
    }
    return gold.dim_company(**run_concurrently(spark, jobs))


def dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review channel dimension, with surrogate keys in code point order."""
    return gold.dim_channel(Derived.over(spark, data_dir).reviews)


def dim_policy_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the policy status dimension, with surrogate keys in alphabetical order."""
    return gold.dim_policy_status(Derived.over(spark, data_dir).policies)


def fact_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact per clean review, with date, channel and point-in-time company keys."""
    tables = Derived.over(spark, data_dir)
    reviews = materialize(tables.reviews)
    dimension_jobs = {
        "companies": lambda: _build_company_key_index(tables),
        "channels": lambda: gold.dim_channel(reviews),
    }
    return gold.fact_review(reviews, **run_concurrently(spark, dimension_jobs))


def fact_policy_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact per clean policy, with start date, status and point-in-time company keys."""
    tables = Derived.over(spark, data_dir)
    policies = materialize(tables.policies)
    dimension_jobs = {
        "companies": lambda: _build_company_key_index(tables),
        "statuses": lambda: gold.dim_policy_status(policies),
    }
    return gold.fact_policy_premium(policies, **run_concurrently(spark, dimension_jobs))


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clean reviews to the archived company version valid on the review date.

    The archive's validity ranges have overlaps and gaps.
    """
    history = read_input(spark, data_dir, "archive_company")
    return archive.join_reviews_to_archived_versions(
        Derived.over(spark, data_dir).reviews, history
    )


def export_wide_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export denormalised reviews partitioned by month and read the export back."""
    tables = Derived.over(spark, data_dir)
    wide_reviews = gold.wide_reviews(tables.reviews, tables.observations)
    return export_by_month(wide_reviews, create_scratch_folder(spark, "wide-reviews"))


def company_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change to a company's name, city or industry, with the old and new values."""
    return changes.company_change_log(Derived.over(spark, data_dir).observations)


def policy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per version of a policy's status and premium, valid from its landing date."""
    version_no = F.col("version_no").cast("int")
    return _load_policy_versions(spark, data_dir).select(
        "policy_id", version_no, "status", "premium_amount", *gold.VALIDITY
    )


def policy_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy count and total premium per status transition and month."""
    return changes.count_status_transitions(_load_policy_versions(spark, data_dir))


def _build_company_key_index(tables: Derived) -> AsOfIndex:
    return gold.build_company_key_index(
        gold.build_keyed_company_versions(tables.observations)
    )


def _load_policy_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Derived.over(spark, data_dir)
    return changes.build_policy_versions(tables.feeds["policy_feed"], tables.known)
