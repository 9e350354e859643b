"""Exact analyses of ratings, premiums and the company population."""

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import companies, linking, premiums, ratings
from starmart.queries.reporting import premium_sum_by_city_month
from starmart.warehouse.derived import Derived


def idle_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered companies that lack reviews, policies or both."""
    tables = Derived.over(spark, data_dir)
    return companies.find_inactive_companies(
        tables.observations, tables.reviews, tables.policies
    )


def company_month_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review and policy metrics per company and month."""
    tables = Derived.over(spark, data_dir)
    return companies.monthly_scorecard(tables.reviews, tables.policies)


def company_census_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies per city and industry at each month end."""
    return companies.company_counts_by_month(Derived.over(spark, data_dir).observations)


def link_duplicate_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company ids that likely refer to the same company."""
    return linking.link_duplicate_companies(Derived.over(spark, data_dir).observations)


def weekly_channel_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating distribution and share of reviews per channel and ISO week."""
    return ratings.weekly_channel_ratings(Derived.over(spark, data_dir).reviews)


def rating_as_was_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings by industry at review time (as-was) and by current industry (as-is)."""
    tables = Derived.over(spark, data_dir)
    return ratings.rating_as_was_as_is(tables.reviews, tables.timeline)


def rolling_company_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's trailing 90-day rating for every day it was reviewed."""
    return ratings.rolling_company_rating(Derived.over(spark, data_dir).reviews)


def top_companies_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the leaderboard as of the end of every past month."""
    return ratings.monthly_leaderboards(
        *Derived.over(spark, data_dir).stored_daily_ratings
    )


def premium_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate premiums by industry, status and start year, with subtotals and a grand total."""
    tables = Derived.over(spark, data_dir)
    return premiums.premium_cube(tables.policies, tables.timeline)


def premium_growth_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's gap-filled monthly premiums, with growth and year-to-date total."""
    return premiums.growth_by_city(premium_sum_by_city_month(spark, data_dir))


def forecast_city_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's premiums for the next three months from its linear trend."""
    return premiums.forecast_by_city(premium_sum_by_city_month(spark, data_dir))
