"""Warehouse tables computed directly from the feeds, for jobs that need no persisted layers."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.intervals import AsOfIndex
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize, materialize_all
from starmart.sources.tables import Feeds, InputTables
from starmart.warehouse import gold, marts, silver
from starmart.warehouse.gold import Tables


class Derived:
    """Build each table lazily, materializing shared intermediate results."""

    def __init__(self, feeds: Feeds):
        self.feeds = feeds

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> "Derived":
        """Create an instance that reads the feeds in ``data_dir``."""
        return cls(InputTables(spark, data_dir))

    @cached_property
    def observations(self) -> DataFrame:
        """The cleaned company feed, including exact duplicates.

        All downstream tables deduplicate anyway, so skipping that step here saves a shuffle.
        """
        return silver.get_valid_observations(self.feeds["company_feed"])

    @cached_property
    def known(self) -> DataFrame:
        """The registered company ids."""
        return silver.get_known_company_ids(self.observations)

    @cached_property
    def reviews(self) -> DataFrame:
        """The silver review table."""
        return silver.REVIEWS.clean(self.feeds["review_feed"], self.known)

    @cached_property
    def policies(self) -> DataFrame:
        """The silver policy table."""
        return silver.POLICIES.clean(self.feeds["policy_feed"], self.known)

    @cached_property
    def timeline(self) -> AsOfIndex:
        """The as-of index for looking up company attributes by date."""
        return gold.build_company_timeline(self.observations)

    @cached_property
    def stored_daily_ratings(self) -> tuple[DataFrame, AsOfIndex]:
        """The daily ratings per company and the company timeline, both materialized."""
        daily_ratings = marts.aggregate_daily_ratings(self.reviews)
        jobs = {
            "daily": lambda: materialize(daily_ratings),
            "timeline": lambda: self.timeline.stored(),
        }
        return tuple(run_concurrently(daily_ratings.sparkSession, jobs).values())

    @cached_property
    def star(self) -> Tables:
        """The six gold tables."""
        materialized = materialize_all(
            {"reviews": self.reviews, "policies": self.policies}
        )
        return gold.build_star(self.observations, **materialized)

    @cached_property
    def marts(self) -> Tables:
        """The three materialized KPI marts, keyed by name."""
        daily_ratings, timeline = self.stored_daily_ratings
        return materialize_all(
            {
                marts.RATING_MART.name: marts.avg_rating_by_industry(
                    daily_ratings, timeline
                ),
                marts.PREMIUM_MART.name: marts.premium_sum_by_city_month(
                    self.policies, timeline
                ),
                marts.TOP_MART.name: marts.top_companies(daily_ratings, timeline),
            }
        )
