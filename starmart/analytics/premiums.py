"""Premium subtotals, growth and forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import (
    calendar_attributes,
    to_day,
    month_from_index,
    month_index,
    month_start,
)
from starmart.operators.intervals import AsOfIndex
from starmart.operators.relational import sum_measures
from starmart.sources.scratch import materialize


def enrich_policies(
    attributes: Sequence[str], policies: DataFrame, timeline: AsOfIndex
) -> DataFrame:
    """Add each policy's ``start_day`` and its company's attributes as of that day."""
    with_start_day = policies.withColumn("start_day", to_day("start_date"))
    return timeline.attach_records(
        with_start_day, "policy_id", "start_day", *attributes
    )


def premium_cube(policies: DataFrame, timeline: AsOfIndex) -> DataFrame:
    """Aggregate policies, companies and premiums over a cube of industry, status and start year.

    ``level`` is the grouping id, with a bit per rolled-up dimension: 4, 2 and 1 in that order.
    Policies are pre-aggregated per company, so the cube expands totals rather than policy rows.
    """
    daily = policies.groupBy(
        "company_id", "status", to_day("start_date").alias("day")
    ).agg(F.count("*").alias("policies"), F.sum("premium_amount").alias("premiums"))
    grain = ["industry", "status", *calendar_attributes("day", "year"), "company_id"]
    per_company = sum_measures(
        timeline.attach(daily, "day", "industry"), grain, ["policies", "premiums"]
    )
    cube = per_company.cube("industry", "status", "year").agg(
        F.sum("policies").alias("policy_count"),
        F.count_distinct("company_id").alias("company_count"),
        F.sum("premiums").alias("premium_sum"),
        F.grouping_id().cast("int").alias("level"),
    )
    return cube.select("level", *cube.columns[:-1])


def growth_by_city(premium_mart: DataFrame) -> DataFrame:
    """Return each city's premium, growth and year-to-date total for every month the mart spans."""
    monthly, first, last = _add_month_index(premium_mart)
    cities = monthly.select("city").distinct()
    month_spine = cities.withColumn(
        "month", F.explode(F.sequence(F.lit(first), F.lit(last)))
    )
    city_window = Window.partitionBy("city").orderBy("month")
    ytd_window = Window.partitionBy("city", F.year("month_start")).orderBy("month")
    return (
        month_spine.join(monthly, ["city", "month"], "left")
        .withColumns(
            {
                "month_start": month_from_index("month"),
                "premium_sum": F.zeroifnull("premium_sum"),
            }
        )
        .withColumn("previous_sum", F.lag("premium_sum").over(city_window))
        .select(
            "city",
            "month_start",
            "premium_sum",
            "previous_sum",
            F.try_divide("premium_sum", "previous_sum").alias("growth_factor"),
            F.sum("premium_sum").over(ytd_window).alias("year_to_date"),
        )
    )


def forecast_by_city(premium_mart: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Extrapolate each city's least-squares trend past the mart's last month, floored at 0.

    All cities share the same month range, and months without premiums count as 0. With time
    centred on the midpoint, those months add nothing to either sum, so no gap filling is needed.
    """
    monthly, first, last = _add_month_index(premium_mart)
    num_months = last - first + 1
    midpoint = (first + last) / 2
    sum_squares = num_months * (num_months**2 - 1) / 12
    sum_products = F.sum((F.col("month") - midpoint) * F.col("premium_sum"))
    trends = monthly.groupBy("city").agg(
        (F.sum("premium_sum") / num_months).alias("level"),
        (sum_products / sum_squares if num_months > 1 else F.lit(0.0)).alias("slope"),
    )
    month = F.col("horizon") + last
    forecast = F.col("level") + F.col("slope") * (month - midpoint)
    return trends.withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(months_ahead)))
    ).select(
        "city",
        "horizon",
        month_from_index(month).alias("month_start"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast"),
    )


def _add_month_index(premium_mart: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the mart with ``month`` as a sequential index, plus the first and last index."""
    month = month_index(month_start("year", "month")).alias("month")
    monthly = materialize(premium_mart.select("city", month, "premium_sum"))
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    return monthly, first or 0, last or 0
