"""Rating trends over time, by channel and by slowly changing company attributes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_attributes, to_day, month_index
from starmart.operators.intervals import AsOfIndex
from starmart.operators.relational import sum_measures
from starmart.sources.scratch import materialize
from starmart.warehouse import marts
from starmart.warehouse.marts import (
    LEADERBOARD_SIZE,
    MIN_REVIEWS,
    RATING_MEASURES,
    TOP_MART,
    TRAILING_DAYS,
)


def weekly_channel_ratings(reviews: DataFrame) -> DataFrame:
    """Compute each channel's rating distribution and share of reviews per Monday-to-Sunday week."""
    day = to_day("review_date")
    weekly = materialize(
        reviews.groupBy(
            "channel", F.date_sub(day, F.weekday(day)).alias("week_start")
        ).agg(
            *(
                F.count_if(F.col("rating") == n).alias(f"stars_{n}")
                for n in range(1, 6)
            ),
            F.count("*").alias("review_count"),
            F.avg("rating").alias("avg_rating"),
        )
    )
    # Channels are free text with unbounded cardinality, so aggregate and join instead of using a
    # window. The totals are safe to broadcast because there is only one row per week.
    totals = weekly.groupBy("week_start").agg(F.sum("review_count").alias("week_count"))
    return weekly.join(F.broadcast(totals), "week_start").select(
        "channel",
        "week_start",
        *calendar_attributes("week_start", "week"),
        *weekly.columns[2:],
        (F.col("review_count") / F.col("week_count")).alias("week_share"),
    )


def rolling_company_rating(
    reviews: DataFrame, days: int = TRAILING_DAYS, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Compute each company's rolling review count and mean rating for every day it was reviewed.

    The window runs over daily totals, so even the most-reviewed company has at most one row a day.
    """
    window = Window.partitionBy("company_id").orderBy("day_no")

    def rolling_sum(measure: str) -> Column:
        # Two running sums take one pass; a sliding frame would be re-aggregated for each row.
        running_total = F.sum(measure).over(
            window.rangeBetween(Window.unboundedPreceding, 0)
        )
        expired = F.sum(measure).over(
            window.rangeBetween(Window.unboundedPreceding, -days - 1)
        )
        return running_total - F.zeroifnull(expired)

    has_min_reviews = F.col("review_count") >= min_reviews
    return (
        marts.aggregate_daily_ratings(reviews)
        .withColumns(
            {"day_no": F.unix_date("review_day"), "day_count": F.col("review_count")}
        )
        .withColumns({measure: rolling_sum(measure) for measure in RATING_MEASURES})
        .select(
            "company_id",
            "review_day",
            "day_count",
            F.col("review_count").alias("review_count_90d"),
            F.when(has_min_reviews, marts.mean_rating()).alias("avg_rating_90d"),
        )
    )


def monthly_leaderboards(
    daily_ratings: DataFrame,
    timeline: AsOfIndex,
    days: int = TRAILING_DAYS,
    min_reviews: int = MIN_REVIEWS,
    size: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Build the leaderboard as of each month's last review day from stored daily ratings.

    Each daily total is exploded to the few months whose trailing window can include it. The last
    review days are safe to broadcast because there is only one row per month.
    """
    day = F.col("review_day")
    as_of_dates = daily_ratings.groupBy(month_index(day).alias("month")).agg(
        F.max(day).alias("as_of")
    )
    candidate_months = F.sequence(month_index(day), month_index(F.date_add(day, days)))
    in_period = (
        timeline.attach(daily_ratings, "review_day", "name")
        .withColumn("month", F.explode(candidate_months))
        .join(F.broadcast(as_of_dates), "month")
        .filter(F.datediff("as_of", day).between(0, days))
    )
    position = F.row_number().over(
        Window.partitionBy("as_of").orderBy(*TOP_MART.order())
    )
    entries = marts.build_leaderboard_entries(in_period, min_reviews, "as_of")
    ranked = entries.select("as_of", position.alias("position"), *entries.columns[1:])
    return ranked.filter(F.col("position") <= size)


def rating_as_was_as_is(reviews: DataFrame, timeline: AsOfIndex) -> DataFrame:
    """Aggregate ratings by the industry at review time (was) and by the current industry (now)."""
    current = timeline.open_versions().select(
        "company_id", F.col("industry").alias("now")
    )
    enriched = timeline.attach(
        marts.aggregate_daily_ratings(reviews), "review_day", "industry"
    )
    per_company = sum_measures(
        enriched, ["company_id", F.col("industry").alias("was")], RATING_MEASURES
    )
    matches_was, matches_now = (
        F.col(view) == F.col("industry") for view in ("was", "now")
    )

    def sum_if(measure: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(measure)).otherwise(0))

    def build_metrics(view: str, condition: Column) -> list[Column]:
        count = sum_if("review_count", condition)
        mean = F.try_divide(sum_if("rating_sum", condition), count)
        return [count.alias(f"{view}_count"), mean.alias(f"{view}_avg_rating")]

    return (
        per_company.join(current, "company_id")
        .withColumn("industry", F.explode(F.array_distinct(F.array("was", "now"))))
        .groupBy("industry")
        .agg(
            *build_metrics("was", matches_was),
            *build_metrics("now", matches_now),
            sum_if("review_count", matches_was & matches_now).alias("unmoved_count"),
        )
    )
