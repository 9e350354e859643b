"""The three KPI marts, computed from additive subtotals.

Each mart is built in two stages. The first aggregates records into subtotals that can be summed
or, with a ``weight`` of -1, retracted; the second derives the published metrics from them. Full
builds, incremental loads and streaming jobs all share these stages. The files in ``mart_sql``
define the same marts over a persisted star schema, and analysts can add their own there.

Records are pre-aggregated per company and day before the join to the company history, so even a
company with a third of all records does not skew that join.
"""

from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_attributes, to_day
from starmart.functions.numbers import round_scaled, split_money_units, total_money
from starmart.operators.intervals import AsOfIndex
from starmart.operators.relational import sum_measures

MART_SQL_DIR = f"file:{Path(__file__).with_name('mart_sql')}"

# Leaderboard defaults: lookback window, minimum reviews to qualify and maximum number of rows.
TRAILING_DAYS = 90
MIN_REVIEWS = 5
LEADERBOARD_SIZE = 20


@dataclass(frozen=True)
class Mart:
    """A built-in mart's schema, report column roles and output sort order."""

    name: str
    schema: str
    label: str
    value: str
    count: str
    sort_columns: tuple[str, ...]

    def order(self) -> list[Column]:
        """Return the output sort order: metrics descending, other columns ascending."""
        metrics = (self.value, self.count)
        return [
            F.desc(name) if name in metrics else F.asc(name)
            for name in self.sort_columns
        ]


RATING_MART = Mart(
    name="avg_rating_by_industry",
    schema="industry string, avg_rating double, review_count bigint",
    label="industry",
    value="avg_rating",
    count="review_count",
    sort_columns=("avg_rating", "review_count", "industry"),
)
PREMIUM_MART = Mart(
    name="premium_sum_by_city_month",
    schema="city string, year smallint, month tinyint, premium_sum double, policy_count bigint",
    label="city",
    value="premium_sum",
    count="policy_count",
    sort_columns=("year", "month", "premium_sum", "city"),
)
TOP_MART = Mart(
    name="top_companies_by_rating_last_90_days",
    schema="company_id string, company_name string, avg_rating_90d double, review_count_90d bigint",
    label="company_id",
    value="avg_rating_90d",
    count="review_count_90d",
    sort_columns=("avg_rating_90d", "review_count_90d", "company_id", "company_name"),
)
MARTS = (RATING_MART, PREMIUM_MART, TOP_MART)

# Additive measures used to compute the marts. The record count comes first in each tuple.
RATING_MEASURES = ("review_count", "rating_sum")
PREMIUM_MEASURES = ("policy_count", "units")


def mean_rating() -> Column:
    """Return the unrounded mean from ``RATING_MEASURES``, or null if there are no reviews."""
    return F.try_divide("rating_sum", "review_count")


def aggregate_daily_ratings(
    reviews: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Aggregate ``RATING_MEASURES`` per ``company_id`` and ``review_day``."""
    weight = F.lit(1) if weight is None else weight
    return reviews.groupBy("company_id", to_day("review_date").alias("review_day")).agg(
        F.sum(weight).alias("review_count"),
        F.sum(weight * F.col("rating")).alias("rating_sum"),
    )


def avg_rating_by_industry(daily_ratings: DataFrame, timeline: AsOfIndex) -> DataFrame:
    """Compute the rounded mean rating and review count per industry as of the review date.

    ``daily_ratings`` is the output of :func:`aggregate_daily_ratings`.
    """
    with_industry = timeline.attach(daily_ratings, "review_day", "industry")
    mean = round_scaled(mean_rating()).alias("avg_rating")
    return sum_measures(with_industry, ["industry"], RATING_MEASURES).select(
        "industry", mean, "review_count"
    )


def aggregate_premiums_by_city_month(
    policies: DataFrame, timeline: AsOfIndex, weight: Column | None = None
) -> DataFrame:
    """Compute ``PREMIUM_MEASURES`` subtotals, tagged with the month and city as of the start date.

    Subtotals are also grouped by ``unit``; see :func:`split_money_units`.
    """
    weight = F.lit(1) if weight is None else weight
    unit, units = split_money_units("premium_amount")
    subtotals = policies.groupBy(
        "company_id", to_day("start_date").alias("start_day"), unit
    ).agg(
        F.sum(weight).alias("policy_count"),
        F.sum(F.when(weight < 0, -units).otherwise(units)).alias("units"),
    )
    return timeline.attach(subtotals, "start_day", "city").select(
        "city",
        *calendar_attributes("start_day", "year", "month"),
        "unit",
        *PREMIUM_MEASURES,
    )


def build_premium_mart(subtotals: DataFrame) -> DataFrame:
    """Build the premium mart from :func:`aggregate_premiums_by_city_month` rows or their sums."""
    grain = ["city", "year", "month"]
    per_unit = sum_measures(subtotals, [*grain, "unit"], PREMIUM_MEASURES)
    return per_unit.groupBy(grain).agg(
        total_money().alias("premium_sum"), F.sum("policy_count").alias("policy_count")
    )


def premium_sum_by_city_month(policies: DataFrame, timeline: AsOfIndex) -> DataFrame:
    """Compute total premium and policy count per city and start month, across all statuses."""
    return build_premium_mart(aggregate_premiums_by_city_month(policies, timeline))


def build_leaderboard_entries(
    daily_ratings: DataFrame, min_reviews: int, *group_columns: str
) -> DataFrame:
    """Aggregate daily ratings with company names into unranked leaderboard rows.

    A renamed company is aggregated separately under each name.
    """
    totals = sum_measures(
        daily_ratings, [*group_columns, "company_id", "name"], RATING_MEASURES
    )
    return totals.filter(F.col("review_count") >= min_reviews).select(
        *group_columns,
        "company_id",
        F.col("name").alias("company_name"),
        round_scaled(mean_rating()).alias("avg_rating_90d"),
        F.col("review_count").alias("review_count_90d"),
    )


def filter_trailing_days(
    daily_ratings: DataFrame, days: int = TRAILING_DAYS
) -> DataFrame:
    """Keep rows at most ``days`` days before the latest ``review_day``. Scans the input twice."""
    latest_day = daily_ratings.agg(F.max("review_day")).scalar()
    return daily_ratings.filter(F.col("review_day") >= F.date_sub(latest_day, days))


def top_companies(
    daily_ratings: DataFrame,
    timeline: AsOfIndex,
    days: int = TRAILING_DAYS,
    min_reviews: int = MIN_REVIEWS,
    limit: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top-rated companies over the trailing window.

    ``daily_ratings`` is the materialized output of :func:`aggregate_daily_ratings`.
    """
    recent = timeline.attach(
        filter_trailing_days(daily_ratings, days), "review_day", "name"
    )
    return (
        build_leaderboard_entries(recent, min_reviews)
        .orderBy(*TOP_MART.order())
        .limit(limit)
    )
