"""Cleaning rules that turn raw text feeds into typed silver tables.

Reviews and policies are deduplicated before they are validated. The latest delivery is
authoritative, so if it is invalid the record is dropped even if an earlier version was valid.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_utc_timestamp
from starmart.functions.numbers import parse_number
from starmart.functions.text import normalise_text, matches_fully, strip_text
from starmart.operators.relational import (
    dedup_exact,
    latest_per_key,
    with_columns_no_pushdown,
)
from starmart.operators.repeats import drop_superseded
from starmart.sources.tables import FEED_FIELDS

# The company id format, and the cardinality limit it implies regardless of data volume.
COMPANY_ID_PATTERN = r"C\d{6}"
MAX_COMPANIES = 10**6

# Placeholders for missing or unrecognised values.
UNKNOWN_NAME = "Unknown Company"
UNKNOWN_ATTRIBUTE = "Unknown"
UNKNOWN_STATUS = "unknown"
MISSING_EVENT_ID = "None"
MISSING_POLICY_ID = "nan"
MISSING_CHANNEL = "none"

# Accepted policy statuses.
POLICY_STATUSES = ("active", "lapsed", "cancelled", "pending")

# Validation failures for a review or policy, in reporting order.
RECORD_FAULTS = ("bad_number", "bad_date", "out_of_range", "unknown_company")


def normalize_company_id() -> Column:
    """Trim and uppercase a feed's ``company_id``."""
    return F.upper(strip_text("company_id"))


def is_valid_company_id() -> Column:
    """Check whether the normalized ``company_id`` is well formed."""
    return matches_fully("company_id", COMPANY_ID_PATTERN)


def parse_company_feed(company_feed: DataFrame) -> DataFrame:
    """Normalize text and parse timestamps in the company feed, keeping invalid rows."""
    parsed_columns = {
        "company_id": normalize_company_id(),
        "created_at": parse_utc_timestamp("created_at"),
    }
    return with_columns_no_pushdown(company_feed, parsed_columns).withColumns(
        {
            "name": strip_text("name", UNKNOWN_NAME),
            "industry": strip_text("industry", UNKNOWN_ATTRIBUTE),
            "city": strip_text("city", UNKNOWN_ATTRIBUTE),
        }
    )


def get_valid_observations(company_feed: DataFrame) -> DataFrame:
    """Return parsed company rows with a valid id and timestamp, including duplicates."""
    return parse_company_feed(company_feed).filter(
        is_valid_company_id() & F.col("created_at").isNotNull()
    )


def clean_companies(company_feed: DataFrame) -> DataFrame:
    """Build the silver company table from distinct valid observations, preserving history."""
    observations = get_valid_observations(company_feed).select(
        "seq", *FEED_FIELDS["company_feed"]
    )
    return dedup_exact(observations, "seq")


def current_companies(companies: DataFrame) -> DataFrame:
    """Return each company's latest observation by event time; delivery order only breaks ties."""
    return latest_per_key(companies, ["company_id"], ["created_at", "seq"])


def get_known_company_ids(companies: DataFrame) -> DataFrame:
    """Return the distinct ids of valid observations: at most ``MAX_COMPANIES`` narrow rows."""
    return companies.select("company_id").distinct()


@dataclass(frozen=True)
class RecordRules:
    """Cleaning rules for a feed whose records reference a company and may be redelivered.

    ``known`` is always a result of :func:`get_known_company_ids`, whose bounded size makes it
    safe to broadcast. The company check therefore needs no shuffle and a hot key causes no skew.
    """

    feed: str
    key: str
    measure: str
    measure_type: str
    time: str
    category: str
    standard_key: Callable[[], Column]
    standard_category: Callable[[], Column]
    in_range: Callable[[], Column]

    @property
    def fields(self) -> tuple[str, ...]:
        """The five columns shared by the feed and its silver table."""
        return FEED_FIELDS[self.feed]

    def typed(self, feed: DataFrame) -> DataFrame:
        """Normalize text and parse values in every row; unparseable values become null."""
        return self.with_typed_values(feed.withColumn(self.key, self.standard_key()))

    def with_typed_values(self, df: DataFrame) -> DataFrame:
        """Normalize and parse the four non-key fields; see :meth:`typed`."""
        parsed_columns = {
            "company_id": normalize_company_id(),
            self.measure: parse_number(self.measure),
            self.time: parse_utc_timestamp(self.time),
        }
        return with_columns_no_pushdown(df, parsed_columns).withColumn(
            self.category, self.standard_category()
        )

    def last_copies(self, feed: DataFrame, stored: bool = False) -> DataFrame:
        """Deduplicate by key, returning the typed row with the highest ``seq``, valid or not.

        A ``stored`` feed is scanned eagerly for duplicate keys, so that most rows avoid a shuffle.
        """
        keyed = feed.withColumn(self.key, self.standard_key())
        if stored:
            return self.with_typed_values(drop_superseded(keyed, [self.key], "seq"))
        return self.with_typed_values(latest_per_key(keyed, [self.key], ["seq"]))

    def has_sound_values(self) -> Column:
        """Check whether a typed row has a valid measure and date; null counts as a failure."""
        return self.in_range() & F.col(self.time).isNotNull()

    def valid(self, typed_df: DataFrame, known: DataFrame) -> DataFrame:
        """Return the typed rows that pass all checks, with the measure cast to its storage type."""
        return (
            typed_df.filter(self.has_sound_values())
            .join(F.broadcast(known), "company_id", "left_semi")
            .withColumn(self.measure, F.col(self.measure).cast(self.measure_type))
        )

    def clean(
        self, feed: DataFrame, known: DataFrame, stored: bool = False
    ) -> DataFrame:
        """Build the silver table, keeping each record's latest version if it is valid."""
        return self.valid(self.last_copies(feed, stored), known).select(*self.fields)

    def with_faults(self, typed_df: DataFrame, known: DataFrame) -> DataFrame:
        """Add a non-null flag for each of ``RECORD_FAULTS``, plus an overall ``is_valid`` flag."""
        known_companies = F.broadcast(known.withColumn("is_known", F.lit(True)))
        flags = {
            "bad_number": F.col(self.measure).isNull(),
            "bad_date": F.col(self.time).isNull(),
            "out_of_range": self.in_range().eqNullSafe(False),
            "unknown_company": F.col("is_known").isNull(),
            "is_valid": (self.has_sound_values() & F.col("is_known")).eqNullSafe(True),
        }
        return (
            typed_df.join(known_companies, "company_id", "left")
            .withColumns(flags)
            .drop("is_known")
        )


def _conformed_status() -> Column:
    status = F.lower(strip_text("status"))
    return F.when(status.isin(*POLICY_STATUSES), status).otherwise(UNKNOWN_STATUS)


REVIEWS = RecordRules(
    feed="review_feed",
    key="event_id",
    measure="rating",
    measure_type="tinyint",
    time="review_date",
    category="channel",
    standard_key=lambda: strip_text("event_id", MISSING_EVENT_ID),
    standard_category=lambda: F.coalesce(
        normalise_text("channel", "_"), F.lit(MISSING_CHANNEL)
    ),
    in_range=lambda: F.col("rating").between(1, 5),
)

POLICIES = RecordRules(
    feed="policy_feed",
    key="policy_id",
    measure="premium_amount",
    measure_type="double",
    time="start_date",
    category="status",
    # Policies are delivered as CSV, which can't distinguish an empty id from a null one.
    standard_key=lambda: strip_text(
        F.nullif(F.col("policy_id"), F.lit("")), MISSING_POLICY_ID
    ),
    standard_category=_conformed_status,
    in_range=lambda: F.col("premium_amount") > 0,
)

RECORD_FEEDS = (REVIEWS, POLICIES)
