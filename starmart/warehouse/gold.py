"""The dimensional model: four dimensions and two facts, built from the silver tables."""

from collections.abc import Mapping
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import EARLIEST_DAY, calendar_attributes, date_key, to_day
from starmart.operators.dimensions import (
    build_calendar_dimension,
    day_range,
    build_lookup_dimension,
)
from starmart.operators.history import (
    backdate_first_versions,
    build_timeline,
    build_versions,
)
from starmart.operators.intervals import AsOfIndex
from starmart.operators.numbering import number_rows
from starmart.operators.relational import union_labelled
from starmart.operators.skew import join_skewed
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize
from starmart.warehouse.silver import MAX_COMPANIES

COMPANY_ATTRIBUTES = ("name", "city", "industry")
VALIDITY = ("valid_from", "valid_to", "is_current")

# Order a company's observations by event time, breaking ties by delivery sequence.
_OBSERVATION_ORDER = ("created_at", "seq")

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class StarLayout:
    """The six table names of a star schema, so that checks work with any naming scheme."""

    date: str
    company: str
    channel: str
    status: str
    review: str
    premium: str

    @property
    def tables(self) -> tuple[str, ...]:
        """All six table names, dimensions first."""
        return astuple(self)

    @property
    def foreign_keys(self) -> dict[str, dict[str, str]]:
        """For each fact table, a mapping from foreign key column to dimension table."""
        shared_keys = {"date_key": self.date, "company_key": self.company}
        return {
            self.review: {**shared_keys, "channel_key": self.channel},
            self.premium: {**shared_keys, "status_key": self.status},
        }


GOLD = StarLayout(
    date="dim_date",
    company="dim_company",
    channel="dim_channel",
    status="dim_policy_status",
    review="fact_review",
    premium="fact_policy_premium",
)

FACT_SCHEMAS = {
    GOLD.review: (
        "review_key bigint, event_id string, date_key int, company_key bigint, "
        "channel_key bigint, rating tinyint"
    ),
    GOLD.premium: (
        "policy_id string, date_key int, company_key bigint, status_key bigint, "
        "premium_amount double"
    ),
}

FACT_MONTH = "int(date_key div 100)"
"""SQL expression for the ``YYYYMM`` month by which fact tables are partitioned."""


def fact_day_range(
    reviews: DataFrame, policies: DataFrame
) -> tuple[date | None, date | None]:
    """Return the earliest and latest date across review dates and policy start dates."""
    return day_range(reviews.select("review_date"), policies.select("start_date"))


def build_company_versions(companies: DataFrame) -> DataFrame:
    """Build the SCD Type 2 company history without surrogate keys; see :func:`build_versions`."""
    observations = companies.withColumn("day", to_day("created_at"))
    return build_versions(
        observations, "company_id", "day", _OBSERVATION_ORDER, COMPANY_ATTRIBUTES
    )


def build_company_index(history: DataFrame) -> AsOfIndex:
    """Index a company history for as-of lookups by day. All company ids must be well formed."""
    return AsOfIndex.of(history, "company_id", max_keys=MAX_COMPANIES)


def build_company_states(companies: DataFrame) -> DataFrame:
    """Build date ranges of each company's attributes, with an open-ended start on the first."""
    observations = companies.withColumn("day", to_day("created_at"))
    return build_timeline(
        observations,
        "company_id",
        "day",
        _OBSERVATION_ORDER,
        COMPANY_ATTRIBUTES,
        EARLIEST_DAY,
    )


def build_company_timeline(companies: DataFrame) -> AsOfIndex:
    """Build an as-of index of company attributes.

    It returns the same attributes as the company dimension, but needs neither surrogate keys nor
    a scan of the facts to find their earliest date.
    """
    return build_company_index(build_company_states(companies))


def build_keyed_company_versions(
    companies: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build company versions with surrogate keys 1..N.

    Every rebuild reassigns the keys, so the facts must be rebuilt as well.
    """
    columns = [
        "company_id",
        "version_no",
        *COMPANY_ATTRIBUTES,
        *VALIDITY,
        *extra_columns,
    ]
    return number_rows(
        build_company_versions(companies).select(columns), columns[:2], "company_key"
    )


def dim_company(keyed_versions: DataFrame, floor: date | None) -> DataFrame:
    """Build the SCD Type 2 company dimension.

    First versions are backdated to ``floor``, the earliest fact date.
    """
    return backdate_first_versions(keyed_versions, floor).drop("version_no")


def build_company_key_index(keyed_versions: DataFrame) -> AsOfIndex:
    """Build an as-of index of company surrogate keys, which backdating does not affect."""
    backdated = backdate_first_versions(keyed_versions, EARLIEST_DAY)
    return build_company_index(backdated.select("company_id", "company_key", *VALIDITY))


def dim_channel(reviews: DataFrame) -> DataFrame:
    """Build the channel dimension from the distinct channels of cleaned reviews."""
    channels = reviews.withColumnRenamed("channel", "channel_name")
    return build_lookup_dimension(channels, "channel_name", "channel_key")


def dim_policy_status(policies: DataFrame) -> DataFrame:
    """Build the status dimension from the distinct statuses of cleaned policies."""
    return build_lookup_dimension(policies, "status", "status_key")


def fact_review(
    reviews: DataFrame, companies: AsOfIndex, channels: DataFrame
) -> DataFrame:
    """Build one fact row per materialized review, with company, channel and date keys.

    Channels are free text, so their dimension is broadcast only if it is small enough.
    """
    with_day = reviews.withColumns(
        {"day": to_day("review_date"), "channel_name": F.col("channel")}
    )
    with_channel = join_skewed(with_day, channels, ["channel_name"], "event_id", "left")
    with_keys = (
        companies.attach(with_channel, "day", "company_key", salt_by="event_id")
        .withColumn("date_key", date_key("day"))
        .select("event_id", "date_key", "company_key", "channel_key", "rating")
    )
    return number_rows(with_keys, ["event_id"], "review_key")


def fact_policy_premium(
    policies: DataFrame, companies: AsOfIndex, statuses: DataFrame
) -> DataFrame:
    """Build one fact row per materialized policy, with company, status and date keys.

    Cleaning leaves five statuses at most, so their dimension is always broadcast.
    """
    with_day = policies.withColumn("day", to_day("start_date"))
    return (
        companies.attach(with_day, "day", "company_key", salt_by="policy_id")
        .join(F.broadcast(statuses), "status", "left")
        .withColumn("date_key", date_key("day"))
        .select("policy_id", "date_key", "company_key", "status_key", "premium_amount")
    )


def compute_record_stats(reviews: DataFrame, policies: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``first_time`` and ``last_time`` per ``fact`` and ``label``.

    Each input is scanned once. The materialized result holds everything that the dimensions and
    the quality gate need from the inputs.
    """

    def aggregate_by_label(
        records: DataFrame, label_col: str, time_col: str
    ) -> DataFrame:
        return records.groupBy(F.col(label_col).alias("label")).agg(
            F.count("*").alias("row_count"),
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
        )

    stats_by_fact = {
        GOLD.review: aggregate_by_label(reviews, "channel", "review_date"),
        GOLD.premium: aggregate_by_label(policies, "status", "start_date"),
    }
    return materialize(union_labelled("fact", stats_by_fact))


def build_dimensions(
    companies: DataFrame, reviews: DataFrame, policies: DataFrame
) -> Tables:
    """Build the four dimensions. The silver tables are read repeatedly, so materialize them."""
    spark = companies.sparkSession
    results = run_concurrently(
        spark,
        {
            "versions": lambda: build_keyed_company_versions(companies),
            "days": lambda: fact_day_range(reviews, policies),
            "channels": lambda: dim_channel(reviews),
            "statuses": lambda: dim_policy_status(policies),
        },
    )
    first_day, last_day = results["days"]
    return {
        GOLD.date: build_calendar_dimension(spark, first_day, last_day),
        GOLD.company: dim_company(results["versions"], first_day),
        GOLD.channel: results["channels"],
        GOLD.status: results["statuses"],
    }


def build_star(
    companies: DataFrame,
    reviews: DataFrame,
    policies: DataFrame,
    outline: DataFrame | None = None,
) -> Tables:
    """Build all six gold tables from materialized silver tables.

    Every result except the premium fact is materialized. ``outline`` is an optional precomputed
    result of :func:`compute_record_stats`.
    """
    if outline is None:
        outline = compute_record_stats(reviews, policies)

    def get_time_bounds(fact: str) -> DataFrame:
        timestamps = F.explode(F.array("first_time", "last_time"))
        return outline.filter(F.col("fact") == fact).select("label", timestamps)

    # The earliest and latest timestamps per label yield the same dimensions as the full data.
    dims = build_dimensions(
        companies,
        get_time_bounds(GOLD.review).toDF("channel", "review_date"),
        get_time_bounds(GOLD.premium).toDF("status", "start_date"),
    )
    return {**dims, **build_facts(dims, reviews, policies)}


def build_facts(
    dims: Tables,
    reviews: DataFrame,
    policies: DataFrame,
    max_companies: int | None = MAX_COMPANIES,
) -> Tables:
    """Build both fact tables from materialized records and the given dimensions."""
    history = dims[GOLD.company].drop(*COMPANY_ATTRIBUTES)
    company_index = AsOfIndex.of(history, "company_id", max_companies).stored()
    return {
        GOLD.review: fact_review(reviews, company_index, dims[GOLD.channel]),
        GOLD.premium: fact_policy_premium(policies, company_index, dims[GOLD.status]),
    }


def wide_reviews(reviews: DataFrame, companies: DataFrame) -> DataFrame:
    """Denormalize reviews with their dimension attributes, without generating surrogate keys."""
    company_index = build_company_index(
        backdate_first_versions(build_company_versions(companies), EARLIEST_DAY)
    )
    with_date = reviews.withColumn("date", to_day("review_date"))
    enriched = company_index.attach_records(
        with_date, "event_id", "date", *COMPANY_ATTRIBUTES, "is_current"
    )
    return enriched.select(
        "event_id",
        "rating",
        "date",
        *calendar_attributes("date", "year", "month", "week", "weekday_name"),
        "company_id",
        F.col("name").alias("company_name"),
        "city",
        "industry",
        "is_current",
        F.col("channel").alias("channel_name"),
    )
