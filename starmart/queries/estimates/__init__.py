"""Approximate aggregations and fitted models. Results are estimates with error bounds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import estimates, models
from starmart.sources.tables import InputTables
from starmart.warehouse.derived import Derived
from starmart.warehouse.diagnostics import map_record_feeds

# The lapse model is trained on policies that start before this date and scores the rest.
LAPSE_TRAINING_CUTOFF = date(2025, 3, 1)


def approx_active_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewed companies per channel and month, with subtotals for each."""
    return estimates.estimate_active_companies(Derived.over(spark, data_dir).reviews)


def approx_premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of premiums per industry."""
    tables = Derived.over(spark, data_dir)
    return estimates.premium_quantiles(tables.policies, tables.timeline)


def approx_hot_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company ids that account for about 1% or more of the review or policy feed."""
    feeds = InputTables(spark, data_dir)
    return map_record_feeds(
        feeds, lambda _, feed: estimates.find_frequent_companies(feed)
    )


def channel_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's rating, adjusted for review channel bias."""
    return models.channel_adjusted_ratings(Derived.over(spark, data_dir).reviews)


def predict_policy_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on older policies and predict the lapse or cancellation probability of newer ones."""
    tables = Derived.over(spark, data_dir)
    return models.predict_policy_lapse(
        tables.policies, tables.reviews, tables.timeline, LAPSE_TRAINING_CUTOFF
    )


def segment_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reviewed companies into five segments by review volume, rating and premium."""
    tables = Derived.over(spark, data_dir)
    return models.segment_companies(tables.reviews, tables.policies)
