"""Company counts and activity metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import to_day, month_from_index, month_index, month_of
from starmart.operators.relational import latest_per_key
from starmart.sources.scratch import materialize


def union_activity(reviews: DataFrame, policies: DataFrame) -> DataFrame:
    """Union reviews and policies, with shared ``company_id`` and ``time`` columns.

    Aggregating the union combines both fact tables in one shuffle; a join would fan out to every
    review-policy pair within a company.
    """
    review_events = reviews.select(
        "company_id", F.col("review_date").alias("time"), "rating"
    )
    policy_events = policies.select(
        "company_id", F.col("start_date").alias("time"), "premium_amount", "status"
    )
    return review_events.unionByName(policy_events, allowMissingColumns=True)


def monthly_scorecard(reviews: DataFrame, policies: DataFrame) -> DataFrame:
    """Aggregate review and policy metrics for each company and month with any activity."""
    active_premium = F.when(F.col("status") == "active", F.col("premium_amount"))
    return (
        union_activity(reviews, policies)
        .groupBy("company_id", month_of("time").alias("month_start"))
        .agg(
            F.count("rating").alias("review_count"),
            F.avg("rating").alias("avg_rating"),
            F.count("premium_amount").alias("policy_count"),
            F.zeroifnull(F.sum("premium_amount")).alias("premium_sum"),
            F.zeroifnull(F.sum(active_premium)).alias("active_premium"),
        )
    )


def find_inactive_companies(
    companies: DataFrame, reviews: DataFrame, policies: DataFrame
) -> DataFrame:
    """Return registered companies that lack reviews, policies or both."""
    return (
        companies.select("company_id", "created_at")
        .unionByName(
            union_activity(reviews, policies).drop("time"), allowMissingColumns=True
        )
        .groupBy("company_id")
        .agg(
            (F.count("rating") == 0).alias("no_reviews"),
            (F.count("premium_amount") == 0).alias("no_policies"),
            F.min("created_at").alias("first_seen"),
        )
        .filter("no_reviews OR no_policies")
    )


def company_counts_by_month(companies: DataFrame) -> DataFrame:
    """Count total and newly registered companies per city and industry at each month end.

    To avoid exploding companies by month, each emits a +1 delta when it enters a group and a -1
    delta when it leaves. A running sum of the deltas gives each group's size.
    """
    group_cols = ["city", "industry"]
    with_month = companies.withColumn("month", month_index(to_day("created_at")))
    company_window = Window.partitionBy("company_id").orderBy("month")
    intervals = latest_per_key(
        with_month, ["company_id", "month"], ["created_at", "seq"]
    ).select(
        *group_cols,
        F.col("month").alias("joined"),
        F.lead("month").over(company_window).alias("ended"),
        F.lag("month").over(company_window).isNull().cast("int").alias("is_new"),
    )
    deltas = materialize(
        intervals.selectExpr(
            *group_cols,
            "stack(2, joined, 1, is_new, ended, -1, 0) AS (month, net, new)",
        )
        .filter(F.col("month").isNotNull())
        .groupBy(*group_cols, "month")
        .agg(F.sum("net").alias("net"), F.sum("new").alias("new"))
    )
    last_month = deltas.agg(F.max("month")).scalar()
    group_window = Window.partitionBy(*group_cols).orderBy("month")
    return (
        deltas.withColumns(
            {
                "company_count": F.sum("net").over(group_window),
                "next_move": F.lead("month").over(group_window),
            }
        )
        .filter("company_count > 0")
        .withColumn("until", F.coalesce(F.col("next_move") - 1, last_month))
        .withColumn("counted", F.explode(F.sequence("month", "until")))
        .select(
            F.last_day(month_from_index("counted")).alias("month_end"),
            *group_cols,
            "company_count",
            F.expr("if(counted = month, new, 0)").alias("new_count"),
        )
    )
