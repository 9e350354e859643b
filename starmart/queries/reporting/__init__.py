"""The three KPI marts and their report views, with the default filters applied."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.marts import export_top_companies, publish_marts, read_report_marts
from starmart.sources.scratch import materialize, create_scratch_folder
from starmart.warehouse import marts, report
from starmart.warehouse.derived import Derived


def avg_rating_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and review count per industry (as of the review date)."""
    tables = Derived.over(spark, data_dir)
    return marts.avg_rating_by_industry(
        marts.aggregate_daily_ratings(tables.reviews), tables.timeline
    )


def premium_sum_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total premium and policy count per month and city (as of the policy start date)."""
    tables = Derived.over(spark, data_dir)
    return marts.premium_sum_by_city_month(tables.policies, tables.timeline)


def top_companies_by_rating_last_90_days(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the 20 top-rated companies with at least five reviews in the trailing 90 days."""
    return marts.top_companies(*Derived.over(spark, data_dir).stored_daily_ratings)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options and defaults for the industry, city and review threshold filters."""
    return report.filter_options(Derived.over(spark, data_dir).marts)


def rating_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all named industries by mean rating."""
    return report.rating_view(avg_rating_by_industry(spark, data_dir))


def premium_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly premiums for the default cities."""
    return report.premium_timeseries(
        materialize(premium_sum_by_city_month(spark, data_dir))
    )


def premium_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot premiums for the default cities to one row per month and one column per city."""
    return report.premium_pivot(materialize(premium_sum_by_city_month(spark, data_dir)))


def top_companies_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export top companies that meet the review threshold as CSV and return the numbered rows."""
    top_companies = top_companies_by_rating_last_90_days(spark, data_dir)
    return export_top_companies(
        top_companies, create_scratch_folder(spark, "top-companies")
    )


def kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts and compute the report's three headline KPIs from their CSV files."""
    root = create_scratch_folder(spark, "warehouse")
    mart_dfs = Derived.over(spark, data_dir).marts
    publish_marts(
        spark, root, {m.name: mart_dfs[m.name].orderBy(*m.order()) for m in marts.MARTS}
    )
    return report.kpi_tiles(read_report_marts(spark, root))


def mart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mart's title, row count and first ten rows."""
    return report.mart_summary(Derived.over(spark, data_dir).marts)
