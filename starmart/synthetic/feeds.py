"""Generate dirty company, review and policy feeds of any size for demos and load tests."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.draws import Draws
from starmart.operators.numbering import number_rows
from starmart.operators.sampling import assign_random_parents
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize
from starmart.sources.tables import FEED_FIELDS, Feeds
from starmart.synthetic import faults
from starmart.synthetic.faults import CellFault, percent_of
from starmart.synthetic.tables import (
    ColumnSpec,
    uniform_date,
    gamma_amount,
    generate_table,
    random_phrase,
    row_number,
    sequential_id,
    weighted_choice,
)

DEFAULT_SEED = 7

# The company id that orphan records reference. Generated companies use the ids below it.
MISSING_COMPANY_ID = "C999999"
MAX_GENERATED_COMPANIES = 999_998

# Date range of generated records, latest date of a company change, and the landing date.
RECORD_DAYS = (date(2025, 1, 1), date(2026, 1, 31))
LAST_CHANGE_DAY = date(2026, 1, 15)
LANDING_DAY = date(2026, 2, 1)

CHANGED_COMPANIES_PERCENT = 11


class FeedSpec(NamedTuple):
    """Column specs and fault rates for a feed. Percentages are relative to the clean row count."""

    feed: str
    columns: dict[str, ColumnSpec]
    duplicates_percent: float
    orphans_percent: float
    cell_faults: tuple[CellFault, ...]


# Default value distributions and fault rates for each feed. Names and places are fictional.
COMPANY_FEED_SPEC = FeedSpec(
    feed="company_feed",
    columns={
        "company_id": sequential_id("C", 6),
        "name": random_phrase(
            ("Amber", "Birch", "Cobalt", "Dune", "Ember", "Fjord", "Granite", "Heron"),
            (
                "Bakery",
                "Freight",
                "Foundry",
                "Mutual",
                "Press",
                "Studio",
                "Supply",
                "Yard",
            ),
        ),
        "industry": random_phrase(
            ("Building", "Catering", "Farming", "Media", "Shipping", "Software")
        ),
        "city": random_phrase(
            ("Ashby", "Brookvale", "Dunmere", "Eastwick", "Kelby", "Marlow", "Oakham")
        ),
        "created_at": uniform_date(date(2019, 1, 1), date(2025, 12, 31)),
    },
    duplicates_percent=1.25,
    orphans_percent=0,
    cell_faults=(CellFault("A", "city", None, 1),),
)

REVIEW_FEED_SPEC = FeedSpec(
    feed="review_feed",
    columns={
        "event_id": sequential_id("E", 7),
        "rating": weighted_choice({1: 8, 2: 12, 3: 20, 4: 30, 5: 30}),
        "review_date": uniform_date(*RECORD_DAYS),
        "channel": weighted_choice(
            {"web": 40, "mobile": 25, "email": 15, "partner": 10, "call_center": 10}
        ),
    },
    duplicates_percent=0.8,
    orphans_percent=0.5,
    cell_faults=(
        CellFault("A", "rating", None, 0.5),
        CellFault("B", "rating", "6", 0.3),
    ),
)

POLICY_FEED_SPEC = FeedSpec(
    feed="policy_feed",
    columns={
        "policy_id": sequential_id("P", 7),
        "premium_amount": gamma_amount(shape=3.2, scale=320),
        "start_date": uniform_date(*RECORD_DAYS),
        "status": weighted_choice(
            {"active": 58, "lapsed": 18, "cancelled": 14, "pending": 10}
        ),
    },
    duplicates_percent=1.5,
    orphans_percent=1,
    cell_faults=(
        CellFault("A", "premium_amount", None, 0.7),
        CellFault("B", "premium_amount", "-100.0", 0.5),
        CellFault("C", "status", "in_review", 1),
        CellFault("D", "start_date", None, 0.4),
    ),
)


def generate_feeds(
    spark: SparkSession,
    companies: int = 2_000,
    reviews: int = 50_000,
    policies: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> Feeds:
    """Generate feeds of the given sizes, then add changes, duplicates, orphans and invalid values."""
    if companies > MAX_GENERATED_COMPANIES:
        raise ValueError(f"Company ids must stay below {MISSING_COMPANY_ID}.")
    base_companies = _generate_clean_rows(spark, COMPANY_FEED_SPEC, companies, seed)
    base_companies = base_companies.withColumn(
        "created_at", F.col("created_at").cast("timestamp_ntz")
    )
    return generate_feeds_for_companies(base_companies, reviews, policies, seed)


def generate_feeds_for_companies(
    companies_df: DataFrame,
    reviews: int,
    policies: int,
    seed: int = DEFAULT_SEED,
    orphan_id: str = MISSING_COMPANY_ID,
) -> Feeds:
    """Like :func:`generate_feeds`, but start from typed company feed rows, one per company.

    Orphan records reference ``orphan_id``, which must not be an existing company id.
    """
    spark = companies_df.sparkSession
    base_companies = number_rows(
        companies_df.select(*FEED_FIELDS["company_feed"]), ["company_id"], "seq"
    )
    if not base_companies.filter(F.col("company_id") == orphan_id).isEmpty():
        raise ValueError(
            f"{orphan_id} is a registered company; choose another orphan_id."
        )
    num_companies = base_companies.count()
    changes = faults.derive_changes(
        base_companies,
        percent_of(num_companies, CHANGED_COMPANIES_PERCENT),
        LAST_CHANGE_DAY,
        seed,
    )
    observations = base_companies.unionByName(
        changes.withColumn("seq", F.col("seq") + num_companies)
    )
    company_feed = _inject_faults(
        observations, COMPANY_FEED_SPEC, num_companies, seed, orphan_id
    )
    parents = company_feed.select(F.col("seq").alias("owner_seq"), "company_id")

    def generate_record_feed(
        spec: FeedSpec, num_rows: int, feed_seed: int
    ) -> DataFrame:
        records = _generate_clean_rows(spark, spec, num_rows, feed_seed)
        assigned = assign_random_parents(
            records, parents, ["owner_seq"], Draws(feed_seed, "seq").fork("owner")
        )
        return _inject_faults(assigned, spec, num_rows, feed_seed, orphan_id)

    jobs = {
        "review_feed": lambda: generate_record_feed(
            REVIEW_FEED_SPEC, reviews, seed + 1
        ),
        "policy_feed": lambda: generate_record_feed(
            POLICY_FEED_SPEC, policies, seed + 2
        ),
    }
    return {"company_feed": company_feed, **run_concurrently(spark, jobs)}


def _generate_clean_rows(
    spark: SparkSession, spec: FeedSpec, num_rows: int, seed: int
) -> DataFrame:
    return generate_table(spark, num_rows, {"seq": row_number(), **spec.columns}, seed)


def _inject_faults(
    df: DataFrame, spec: FeedSpec, num_rows: int, seed: int, orphan_id: str
) -> DataFrame:
    """Cast the feed's fields to strings and inject the faults defined in ``spec``."""
    fields = FEED_FIELDS[spec.feed]
    string_columns = (F.col(field).cast("string") for field in fields)
    feed = materialize(
        df.select("seq", F.lit(LANDING_DAY).alias("landed_on"), *string_columns)
    )
    columns = feed.columns
    num_duplicates = percent_of(num_rows, spec.duplicates_percent)
    feed = faults.inject_duplicates(feed, num_duplicates, seed).select(columns)
    if num_orphans := percent_of(num_rows, spec.orphans_percent):
        feed = faults.inject_orphans(
            feed, fields[0], "company_id", orphan_id, num_orphans, seed
        )
    return faults.corrupt_cells(feed, spec.cell_faults, seed, rows=num_rows).select(
        columns
    )
