"""Datasets for the KPI report: filter options, filtered views, tiles and summaries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.operators.dimensions import build_lookup_dimension
from starmart.operators.numbering import top_n_rows, number_rows
from starmart.operators.relational import union_all, union_labelled
from starmart.warehouse.marts import MARTS, PREMIUM_MART, RATING_MART, TOP_MART, Mart

# Report defaults, used unless the user overrides them.
DEFAULT_CITY_COUNT = 5
DEFAULT_MIN_REVIEWS = 10
PREVIEW_ROWS = 10

Marts = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Filters:
    """User-selected filters. None means the default: all industries, or the first few cities."""

    industries: Sequence[str] | None = None
    cities: Sequence[str] | None = None
    min_reviews: int = DEFAULT_MIN_REVIEWS


def default_cities(premiums: DataFrame) -> list[str]:
    """Return the first ``DEFAULT_CITY_COUNT`` non-empty city names, in code point order."""
    cities = (
        _drop_empty_labels(premiums, "city").select("city").distinct().orderBy("city")
    )
    return [row.city for row in cities.take(DEFAULT_CITY_COUNT)]


def filter_options(marts: Marts) -> DataFrame:
    """List every filter option and whether it is selected by default."""

    def build_options(mart: Mart, selected: Column) -> DataFrame:
        options = build_lookup_dimension(
            _drop_empty_labels(marts[mart.name], mart.label), mart.label, "position"
        )
        return options.withColumnRenamed(mart.label, "value").withColumns(
            {"selected": selected, "max_value": F.lit(None).cast("bigint")}
        )

    threshold = marts[TOP_MART.name].agg(
        F.lit(1).cast("bigint").alias("position"),
        F.lit(str(DEFAULT_MIN_REVIEWS)).alias("value"),
        F.lit(True).alias("selected"),
        F.max(TOP_MART.count).alias("max_value"),
    )
    return union_labelled(
        "filter_name",
        {
            "industry": build_options(RATING_MART, F.lit(True)),
            "city": build_options(
                PREMIUM_MART, F.col("position") <= DEFAULT_CITY_COUNT
            ),
            "min_reviews": threshold,
        },
    )


def rating_view(
    ratings: DataFrame, industries: Sequence[str] | None = None
) -> DataFrame:
    """Filter the rating mart to the selected industries and rank them, highest rating first."""
    return number_rows(
        _filter_by_industries(ratings, industries), RATING_MART.order(), "position"
    )


def premium_timeseries(
    premiums: DataFrame, cities: Sequence[str] | None = None
) -> DataFrame:
    """Filter the premium mart to the selected cities and number the rows by month and city."""
    series = _filter_by_cities(premiums, cities).select(
        "city", _month_start(), "year", "month", "premium_sum", "policy_count"
    )
    return number_rows(series, ["month_start", "city"], "position")


def premium_pivot(
    premiums: DataFrame, cities: Sequence[str] | None = None
) -> DataFrame:
    """Pivot premium totals to one row per month, with columns ``city_1``, ``city_2``, ...

    Columns are numbered because city names are free text that may differ only in case. They are
    padded to at least ``DEFAULT_CITY_COUNT`` columns to keep chart layouts stable.
    """
    cities = default_cities(premiums) if cities is None else list(dict.fromkeys(cities))
    padded_cities = cities + [None] * (DEFAULT_CITY_COUNT - len(cities))
    city_totals = (
        F.sum(F.when(F.col("city") == F.lit(city), F.col("premium_sum"))).alias(
            f"city_{n}"
        )
        for n, city in enumerate(padded_cities, start=1)
    )
    return _filter_by_cities(premiums, cities).groupBy(_month_start()).agg(*city_totals)


def top_companies_view(
    leaderboard: DataFrame, min_reviews: int = DEFAULT_MIN_REVIEWS
) -> DataFrame:
    """Filter a leaderboard by ``min_reviews`` and re-rank it. Dropped rows are not replaced."""
    return number_rows(
        _filter_by_min_reviews(leaderboard, min_reviews), TOP_MART.order(), "position"
    )


def kpi_tiles(marts: Marts, filters: Filters = Filters()) -> DataFrame:
    """Compute the report's three headline KPIs as one row; each is 0 if nothing is selected."""
    industries = _filter_by_industries(marts[RATING_MART.name], filters.industries)
    premiums = _filter_by_cities(marts[PREMIUM_MART.name], filters.cities)
    leaderboard = _filter_by_min_reviews(marts[TOP_MART.name], filters.min_reviews)
    return (
        industries.select("industry")
        .unionByName(premiums.select("premium_sum"), allowMissingColumns=True)
        .unionByName(leaderboard.select("company_id"), allowMissingColumns=True)
        .agg(
            F.count("industry").alias("industry_count"),
            F.zeroifnull(F.sum("premium_sum")).alias("premium_total"),
            F.count("company_id").alias("top_company_count"),
        )
    )


def to_common_schema(mart: Mart, df: DataFrame) -> DataFrame:
    """Project a built-in mart's numbered rows to a common schema so that marts can be unioned."""

    def col_or_null(name: str, data_type: str) -> Column:
        return (
            (F.col(name) if name in df.columns else F.lit(None))
            .cast(data_type)
            .alias(name)
        )

    return df.select(
        "position",
        F.col(mart.label).alias("label"),
        col_or_null("company_name", "string"),
        col_or_null("year", "smallint"),
        col_or_null("month", "tinyint"),
        F.col(mart.value).alias("value"),
        F.col(mart.count).alias("item_count"),
    )


def summarize(name: str, mart_df: DataFrame, preview: DataFrame) -> DataFrame:
    """Add a mart's name, title and row count to its preview rows, which need a ``position``.

    An empty mart produces one placeholder row at position 0.
    """
    row_count = mart_df.agg(F.count("*").alias("row_count"))
    placeholder = row_count.filter("row_count = 0").withColumn("position", F.lit(0))
    return (
        preview.withColumn("row_count", row_count.scalar())
        .unionByName(placeholder, allowMissingColumns=True)
        .select(
            F.lit(name).alias("mart"),
            "position",
            F.lit(name.replace("_", " ").title()).alias("title"),
            "row_count",
            *preview.drop("position").columns,
        )
    )


def mart_summary(marts: Marts, preview_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the title, row count and preview rows of each built-in mart."""

    def summarize_mart(mart: Mart) -> DataFrame:
        preview = top_n_rows(marts[mart.name], mart.order(), preview_rows)
        return summarize(mart.name, marts[mart.name], to_common_schema(mart, preview))

    return union_all(map(summarize_mart, MARTS))


def _drop_empty_labels(mart_df: DataFrame, label_col: str) -> DataFrame:
    return mart_df.filter(F.col(label_col) != "")


def _filter_by_industries(
    ratings: DataFrame, industries: Sequence[str] | None
) -> DataFrame:
    if industries is None:
        return _drop_empty_labels(ratings, "industry")
    return ratings.filter(F.col("industry").isin(list(industries)))


def _filter_by_cities(premiums: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    selected_cities = default_cities(premiums) if cities is None else list(cities)
    return premiums.filter(F.col("city").isin(selected_cities))


def _filter_by_min_reviews(leaderboard: DataFrame, min_reviews: int) -> DataFrame:
    return leaderboard.filter(F.col(TOP_MART.count) >= min_reviews)


def _month_start() -> Column:
    return month_start("year", "month").alias("month_start")
