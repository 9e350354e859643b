"""Streaming jobs that maintain marts incrementally, retracting records that are later corrected.

Streaming aggregations don't support retractions. Each batch is therefore merged into a record
table, which reports the rows it added and removed, and only that delta is applied to the totals.

The company ``timeline`` is fixed while a job runs. A record must be retracted from the group it
was added to, so totals are stored per timeline: a job restarted with a different timeline first
recomputes its totals from the stored records.
"""

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.intervals import AsOfIndex
from starmart.operators.numbering import top_n_rows
from starmart.plans.premium_mart import PREMIUM_TOTALS_MONTH, PREMIUM_TOTALS_SCHEMA
from starmart.plans.record_table import LatestRecordTable
from starmart.plans.running_totals import RunningTotals
from starmart.sources.loads import LoadLog
from starmart.streaming.job import StreamJob
from starmart.warehouse import marts
from starmart.warehouse.marts import LEADERBOARD_SIZE, MIN_REVIEWS, TOP_MART
from starmart.warehouse.silver import POLICIES, REVIEWS, RecordRules

_DAILY_RATINGS_SCHEMA = "review_day date, review_count bigint, rating_sum bigint"
_REVIEW_MONTH = "year(review_day) * 100 + month(review_day)"

# Upper bound on the number of calendar months that the trailing window can span.
_TRAILING_MONTHS = marts.TRAILING_DAYS // 28 + 2


class MartStream(StreamJob):
    """Maintains running totals of ``measures`` for the feed defined by ``rules``.

    The totals are stored with the schema ``totals_schema``.
    """

    rules: RecordRules
    totals_schema: str
    totals_month: str
    measures: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str, timeline: AsOfIndex):
        super().__init__(folder)
        self._timeline = timeline.stored()
        self._known = self._timeline.open_versions().select("company_id")
        self._records = LatestRecordTable(
            spark, f"{folder}/records", self.rules, retained_loads=self.retained_batches
        )
        self._results = f"{folder}/timeline_{self._timeline.fingerprint()}"
        self._totals = RunningTotals(
            spark,
            f"{self._results}/totals",
            self.totals_schema,
            self.measures,
            self.totals_month,
            self.retained_batches,
        )
        if self._records.loads():
            self._update_results()

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._records.merge(batch_id, batch_df)
        self._update_results()

    @abstractmethod
    def _subtotals(self, changes_df: DataFrame) -> DataFrame:
        """Compute deltas to the totals from cleaned records with a ``weight`` of 1 or -1."""

    def _update_results(self) -> None:
        *previous_load_ids, latest_load_id = self._records.loads()
        last_applied = self._totals.loads()[-1:]
        if last_applied == previous_load_ids[-1:]:
            changes_df = self._records.signed_changes(self._known, latest_load_id)
            self._totals.add(latest_load_id, self._subtotals(changes_df))
        elif last_applied != [latest_load_id]:
            all_records_df = self._records.rows(self._known).withColumn(
                "weight", F.lit(1)
            )
            self._totals.replace(latest_load_id, self._subtotals(all_records_df))


class DailyIndustryRatings(MartStream):
    """Maintains review count and mean rating per industry and day from a stream of raw reviews."""

    rules = REVIEWS
    totals_schema = f"industry string, {_DAILY_RATINGS_SCHEMA}"
    totals_month = _REVIEW_MONTH
    measures = marts.RATING_MEASURES

    def table(self) -> DataFrame:
        avg_rating = marts.mean_rating().alias("avg_rating")
        return self._totals.current().select(
            "industry", "review_day", "review_count", avg_rating
        )

    def _subtotals(self, changes_df: DataFrame) -> DataFrame:
        daily_df = marts.aggregate_daily_ratings(changes_df, F.col("weight"))
        return self._timeline.attach(daily_df, "review_day", "industry").drop(
            "company_id"
        )


class CityMonthPremiums(MartStream):
    """Maintains the premium mart from a stream of raw policies."""

    rules = POLICIES
    totals_schema = PREMIUM_TOTALS_SCHEMA
    totals_month = PREMIUM_TOTALS_MONTH
    measures = marts.PREMIUM_MEASURES

    def table(self) -> DataFrame:
        return marts.build_premium_mart(self._totals.current())

    def _subtotals(self, changes_df: DataFrame) -> DataFrame:
        return marts.aggregate_premiums_by_city_month(
            changes_df, self._timeline, F.col("weight")
        )


class Leaderboard(MartStream):
    """Maintains the trailing-window leaderboard from a stream of raw reviews.

    Totals for days before the window are retained, because retracting the latest reviews can
    shift the window back to include them.
    """

    rules = REVIEWS
    totals_schema = f"company_id string, name string, {_DAILY_RATINGS_SCHEMA}"
    totals_month = _REVIEW_MONTH
    measures = marts.RATING_MEASURES

    def table(self) -> DataFrame:
        return self._boards.latest()

    @cached_property
    def _boards(self) -> LoadLog:
        schema = f"position int, {TOP_MART.schema}"
        return LoadLog(self._known.sparkSession, f"{self._results}/leaderboard", schema)

    def _subtotals(self, changes_df: DataFrame) -> DataFrame:
        daily_df = marts.aggregate_daily_ratings(changes_df, F.col("weight"))
        return self._timeline.attach(daily_df, "review_day", "name")

    def _update_results(self) -> None:
        super()._update_results()
        trailing_df = marts.filter_trailing_days(self._totals.current(_TRAILING_MONTHS))
        entries_df = marts.build_leaderboard_entries(trailing_df, MIN_REVIEWS)
        leaderboard_df = top_n_rows(entries_df, TOP_MART.order(), LEADERBOARD_SIZE)
        leaderboard_df = leaderboard_df.withColumn(
            "position", F.col("position").cast("int")
        )
        self._boards.append(self._totals.loads()[-1], leaderboard_df)
