"""Incremental loads, demonstrated by replaying the feeds in batches split at ``LOAD_CUTOFFS``."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.relational import union_labelled
from starmart.plans.company_dimension import CompanyDimension
from starmart.plans.merged_star import IncrementalStarSchema
from starmart.plans.premium_mart import PremiumMart, diff_premium_marts
from starmart.plans.record_table import LatestRecordTable
from starmart.queries import LOAD_CUTOFFS
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.tables import FEED_FIELDS, read_input, split_by_landing
from starmart.warehouse import changes
from starmart.warehouse.derived import Derived
from starmart.warehouse.silver import (
    POLICIES,
    REVIEWS,
    RecordRules,
    get_valid_observations,
)
from starmart.warehouse.star_facts import totals_by_version


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load into a stored review table and return the final table."""
    return _merged(spark, data_dir, REVIEWS).rows(Derived.over(spark, data_dir).known)


def merge_policy_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load into a stored policy table and return the changes after the first load."""
    later_loads = range(1, len(LOAD_CUTOFFS) + 1)
    known_companies = Derived.over(spark, data_dir).known
    return _merged(spark, data_dir, POLICIES).changes(known_companies, *later_loads)


def merge_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each load into a company dimension with stable surrogate keys and return the result."""
    dimension = CompanyDimension(spark, create_scratch_folder(spark, "companies"))
    feed = read_input(spark, data_dir, "company_feed")
    for load_no, batch in enumerate(split_by_landing(feed, *LOAD_CUTOFFS)):
        dimension.merge(load_no, batch)
    return dimension.rows()


def merge_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each load into a stored star schema and return fact totals per version after each."""
    star = IncrementalStarSchema(spark, create_scratch_folder(spark, "star"))
    totals = {}
    feeds = (read_input(spark, data_dir, feed) for feed in FEED_FIELDS)
    for load_no, batches in enumerate(
        zip(*(split_by_landing(feed, *LOAD_CUTOFFS) for feed in feeds))
    ):
        star.merge(load_no, dict(zip(FEED_FIELDS, batches)))
        totals[load_no] = totals_by_version(star.tables())
    return union_labelled("load_no", totals)


def refresh_premium_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the premium mart from the first load, refresh it with the rest and return the diff."""
    company_loads, policy_loads = (
        split_by_landing(read_input(spark, data_dir, feed), LOAD_CUTOFFS[0])
        for feed in ("company_feed", "policy_feed")
    )
    mart = PremiumMart(spark, create_scratch_folder(spark, "premiums"))
    mart.refresh(0, company_loads[0], policy_loads[0])
    initial_snapshot = mart.rows()
    mart.refresh(1, company_loads[1], policy_loads[1])
    return diff_premium_marts(initial_snapshot, mart.rows())


def restate_review_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews whose company attributes change once later company loads are applied."""
    tables = Derived.over(spark, data_dir)
    return changes.find_restated_reviews(
        tables.reviews, _get_first_load_companies(tables), tables.observations
    )


def remap_company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map company surrogate keys built from the first load to their keys in a full rebuild."""
    tables = Derived.over(spark, data_dir)
    return changes.build_company_key_map(
        _get_first_load_companies(tables), tables.observations
    )


def _merged(
    spark: SparkSession, data_dir: str, rules: RecordRules
) -> LatestRecordTable:
    table = LatestRecordTable(spark, create_scratch_folder(spark, "records"), rules)
    feed = read_input(spark, data_dir, rules.feed)
    for load_no, batch in enumerate(split_by_landing(feed, *LOAD_CUTOFFS)):
        table.merge(load_no, batch)
    return table


def _get_first_load_companies(tables: Derived) -> DataFrame:
    return get_valid_observations(
        split_by_landing(tables.feeds["company_feed"], *LOAD_CUTOFFS)[0]
    )
