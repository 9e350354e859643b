"""Streaming jobs that maintain the cleaned tables and feed health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.record_table import LatestRecordTable
from starmart.sources.loads import KeyedTable, LoadLog
from starmart.sources.scratch import materialize
from starmart.streaming.job import StreamJob, drain
from starmart.warehouse.diagnostics import compute_daily_health
from starmart.warehouse.silver import REVIEWS, get_valid_observations


class CleanReviews(StreamJob):
    """Maintain the silver review table from a raw stream and static ``known`` company ids."""

    def __init__(self, spark: SparkSession, base_dir: str, known: DataFrame):
        super().__init__(base_dir)
        self._known = known
        self._reviews = LatestRecordTable(
            spark, f"{base_dir}/reviews", REVIEWS, retained_loads=self.retained_batches
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._reviews.merge(batch_id, batch_df)

    def table(self) -> DataFrame:
        return self._reviews.rows(self._known).drop("load_no")


class CurrentCompanies(StreamJob):
    """Upsert the latest state of each company from feed rows that may arrive out of order.

    Spark's state store holds one row per valid company id, so the id format bounds its size.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(base_dir)
        schema = (
            "company_id string, name string, industry string, city string, "
            "first_seen timestamp_ntz, last_seen timestamp_ntz, seq bigint"
        )
        self._companies = KeyedTable(
            spark,
            f"{base_dir}/companies",
            schema,
            "company_id",
            retained_loads=self.retained_batches,
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        state = F.struct(
            F.col("created_at").alias("last_seen"), "seq", "name", "industry", "city"
        )
        return (
            get_valid_observations(super().prepare(*streams))
            .groupBy("company_id")
            .agg(F.min("created_at").alias("first_seen"), F.max(state).alias("newest"))
            .select("company_id", "first_seen", "newest.*")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._companies.loads():
            drain(batch_df)
        self._companies.upsert(batch_id, batch_df)

    def table(self) -> DataFrame:
        return self._companies.current()


class FeedHealth(StreamJob):
    """Count validation failures per feed and landing date.

    Expects two streams, in order: raw reviews and raw policies. The state is only two rows per
    day, so each batch writes a full snapshot.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, base_dir: str, known: DataFrame):
        super().__init__(base_dir)
        schema = (
            "feed string, landed_on date, row_count bigint, bad_number bigint, "
            "out_of_range bigint, bad_date bigint, unknown_company bigint, valid_count bigint"
        )
        self._known = materialize(known)
        self._counts = LoadLog(spark, f"{base_dir}/counts", schema)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        reviews, policies = streams
        return compute_daily_health(
            {"review_feed": reviews, "policy_feed": policies}, self._known
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._counts.loads():
            drain(batch_df)
        self._counts.append(batch_id, batch_df)

    def table(self) -> DataFrame:
        return self._counts.latest()
