"""Queries that replay stored feeds through a streaming job in batches and return its final table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.session import run_concurrently
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.tables import read_input
from starmart.streaming.inbox import FileFormat, Inbox
from starmart.streaming.job import StreamJob
from starmart.streaming.marts import (
    CityMonthPremiums,
    DailyIndustryRatings,
    Leaderboard,
)
from starmart.streaming.tables import CleanReviews, CurrentCompanies, FeedHealth
from starmart.warehouse.derived import Derived

REPLAY_BATCHES = 3


def stream_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver review table by cleaning reviews as they arrive."""
    job_factory = partial(CleanReviews, known=Derived.over(spark, data_dir).known)
    return _replay_feeds(job_factory, spark, data_dir, "review_feed")


def stream_current_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each company's current state from out-of-order observations."""
    return _replay_feeds(CurrentCompanies, spark, data_dir, "company_feed")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid values and unknown companies in reviews and policies, per landing date."""
    job_factory = partial(FeedHealth, known=Derived.over(spark, data_dir).known)
    return _replay_feeds(job_factory, spark, data_dir, "review_feed", "policy_feed")


def stream_rating_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily ratings per industry, retracting reviews superseded by corrections."""
    job_factory = partial(
        DailyIndustryRatings, timeline=Derived.over(spark, data_dir).timeline
    )
    return _replay_feeds(job_factory, spark, data_dir, "review_feed")


def stream_premium_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the premium mart incrementally from monthly CSV files."""
    job_factory = partial(
        CityMonthPremiums, timeline=Derived.over(spark, data_dir).timeline
    )
    return _replay_feeds(job_factory, spark, data_dir, "policy_feed", file_format="csv")


def stream_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the trailing 90-day leaderboard, overwriting it after every batch of reviews."""
    job_factory = partial(Leaderboard, timeline=Derived.over(spark, data_dir).timeline)
    return _replay_feeds(job_factory, spark, data_dir, "review_feed")


def _replay_feeds(
    job_factory: Callable[[SparkSession, str], StreamJob],
    spark: SparkSession,
    data_dir: str,
    *feeds: str,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    def replay(feed: str) -> DataFrame:
        inbox = Inbox(spark, create_scratch_folder(spark, "inbox"), feed, file_format)
        return inbox.replay(read_input(spark, data_dir, feed), REPLAY_BATCHES)

    setup_tasks = {
        "job": partial(job_factory, spark, create_scratch_folder(spark, "stream"))
    }
    setup_tasks |= {feed: partial(replay, feed) for feed in feeds}
    job, *streams = run_concurrently(spark, setup_tasks).values()
    return job.catch_up(*streams)
