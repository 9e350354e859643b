"""Deterministic sampling, fault injection and synthetic data, sized from the input feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.draws import Draws
from starmart.operators.relational import union_labelled
from starmart.operators.sampling import assign_random_parents, sample_exact
from starmart.sources.scratch import materialize
from starmart.sources.tables import read_input, stack_feeds
from starmart.synthetic import faults, feeds
from starmart.synthetic.faults import percent_of
from starmart.synthetic.feeds import DEFAULT_SEED, POLICY_FEED_SPEC, REVIEW_FEED_SPEC
from starmart.synthetic.tables import generate_table
from starmart.warehouse.derived import Derived
from starmart.warehouse.silver import current_companies

SAMPLE_PERCENT = 10


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of exactly 10% of the raw reviews."""
    feed = read_input(spark, data_dir, "review_feed")
    return sample_exact(
        feed, percent_of(feed.count(), SAMPLE_PERCENT), Draws(DEFAULT_SEED, "seq")
    )


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append exact duplicates of some rows to the review feed to stress-test deduplication."""
    feed = read_input(spark, data_dir, "review_feed")
    count = percent_of(feed.count(), REVIEW_FEED_SPEC.duplicates_percent)
    return faults.inject_duplicates(feed, count, DEFAULT_SEED)


def inject_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append policies that reference a nonexistent company to the policy feed."""
    feed = read_input(spark, data_dir, "policy_feed")
    count = percent_of(feed.count(), POLICY_FEED_SPEC.orphans_percent)
    return faults.inject_orphans(
        feed, "policy_id", "company_id", feeds.MISSING_COMPANY_ID, count, DEFAULT_SEED
    )


def corrupt_policy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out or corrupt exact numbers of policy feed cells to stress-test cleaning."""
    feed = read_input(spark, data_dir, "policy_feed")
    return faults.corrupt_cells(feed, POLICY_FEED_SPEC.cell_faults, DEFAULT_SEED)


def derive_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's current state, plus a later city or industry update for some."""
    current = materialize(current_companies(Derived.over(spark, data_dir).observations))
    count = percent_of(current.count(), feeds.CHANGED_COMPANIES_PERCENT)
    changes = faults.derive_changes(current, count, feeds.LAST_CHANGE_DAY, DEFAULT_SEED)
    return union_labelled("is_update", {False: current, True: changes}).select(
        "company_id", "is_update", "name", "industry", "city", "created_at"
    )


def draw_company_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a random company feed row to every policy row."""
    children = read_input(spark, data_dir, "policy_feed").select("seq")
    company_feed = read_input(spark, data_dir, "company_feed")
    parents = company_feed.select(F.col("seq").alias("parent_seq"), "company_id")
    return assign_random_parents(
        children, parents, ["parent_seq"], Draws(DEFAULT_SEED, "seq")
    )


def generate_test_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic policies with the same row count as the policy feed."""
    row_count = read_input(spark, data_dir, "policy_feed").count()
    return generate_table(spark, row_count, POLICY_FEED_SPEC.columns, DEFAULT_SEED)


def generate_test_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate three dirty feeds for the known companies, sized to match the real feeds."""
    tables = Derived.over(spark, data_dir)
    row_counts = (tables.feeds[feed].count() for feed in ("review_feed", "policy_feed"))
    generated = feeds.generate_feeds_for_companies(
        current_companies(tables.observations), *row_counts
    )
    return stack_feeds(generated, "seq")
