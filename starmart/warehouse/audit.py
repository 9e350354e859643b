"""Data quality checks for a star schema of companies, reviews and policies.

The checks take the six tables by name and a layout that maps roles to table names, so they also
work on external warehouses. Failed checks are reported as rows and never raise.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators import quality
from starmart.operators.relational import sum_measures, union_all, union_labelled
from starmart.sources.tables import Feeds
from starmart.warehouse.gold import GOLD, StarLayout, Tables
from starmart.warehouse.silver import (
    POLICIES,
    REVIEWS,
    is_valid_company_id,
    normalize_company_id,
)

# Expected row count range of each fact table, per 1,000 distinct ids in its source feed.
REVIEW_YIELD_BOUNDS = (980, 1005)
POLICY_YIELD_BOUNDS = (960, 1010)


def check_not_null(tables: Tables, layout: StarLayout) -> DataFrame:
    """Check for nulls in fact foreign keys and in the company dimension's ``valid_from``."""
    required = {**layout.foreign_keys, layout.company: ["valid_from"]}
    null_counts = {
        name: quality.count_nulls(tables[name], list(required[name]))
        for name in required
    }
    return _format_check_results(
        union_labelled("table_name", null_counts),
        "row_count",
        F.col("null_rows").alias("violations"),
    )


def count_foreign_key_violations(tables: Tables, layout: StarLayout) -> DataFrame:
    """Count null and dangling values in all six foreign keys, scanning each fact table once."""
    violations = {
        fact: quality.count_broken_references(
            tables[fact], _get_referenced_dimensions(fact, tables, layout)
        )
        for fact in layout.foreign_keys
    }
    return union_labelled("table_name", violations)


def find_orphan_facts(tables: Tables, layout: StarLayout) -> DataFrame:
    """Return the reviews and policies that fail foreign key checks, with their missing keys."""
    orphans = {
        fact: quality.orphan_rows(
            tables[fact], id_column, _get_referenced_dimensions(fact, tables, layout)
        )
        .toDF("record_id", "column_name", "missing_key")
        .groupBy("record_id", "column_name", "missing_key")
        .agg(F.count("*").alias("row_count"))
        for fact, id_column in (
            (layout.review, REVIEWS.key),
            (layout.premium, POLICIES.key),
        )
    }
    return union_labelled("table_name", orphans)


def check_foreign_keys(tables: Tables, layout: StarLayout) -> DataFrame:
    """Check referential integrity, counting missing keys and the fact rows that reference them."""
    results = count_foreign_key_violations(tables, layout)
    return _format_check_results(
        results, F.col("missing_keys").alias("violations"), "orphan_rows"
    )


def check_unique(tables: Tables, layout: StarLayout) -> DataFrame:
    """Check for duplicates in dimension keys, lookup names, current company ids and fact grains."""
    grain_columns = [
        (layout.review, "review_key"),
        (layout.review, "event_id"),
        (layout.premium, "policy_id"),
    ]
    duplicate_counts = _count_duplicates(
        tables, [*_unique_dimension_columns(layout), *grain_columns]
    )
    results = duplicate_counts.unionByName(_count_duplicate_current_ids(tables, layout))
    return _format_check_results(results, "violations", "surplus_rows")


def audit_star(tables: Tables, layout: StarLayout = GOLD) -> DataFrame:
    """Run acceptance checks on keys, references and company history; return one row per check."""
    companies = tables[layout.company].select(
        "company_id", "company_key", "valid_from", "valid_to", "is_current"
    )

    def count_company_violations(violations: DataFrame) -> DataFrame:
        return violations.agg(
            F.lit(layout.company).alias("table_name"),
            F.lit("company_id").alias("column_name"),
            F.count("*").alias("violations"),
        )

    checks = {
        "not_null": check_not_null(tables, layout),
        "foreign_key": check_foreign_keys(tables, layout),
        "unique": _count_duplicates(tables, _unique_dimension_columns(layout)),
        "unique_current": _count_duplicate_current_ids(tables, layout),
        "one_current": count_company_violations(
            quality.find_current_version_violations(companies, "company_id")
        ),
        "contiguous": count_company_violations(
            quality.find_gaps_and_overlaps(companies, "company_id", ["company_key"])
        ),
    }
    common_columns = ["table_name", "column_name", "violations"]
    results = union_labelled(
        "check_name", {name: checks[name].select(common_columns) for name in checks}
    )
    row_counts = count_table_rows({name: tables[name] for name in layout.tables})
    return results.join(F.broadcast(row_counts), "table_name").select(
        "check_name", "table_name", "column_name", "row_count", "violations"
    )


def count_table_rows(
    tables: Tables, known: Mapping[str, int] | None = None
) -> DataFrame:
    """Return ``table_name`` and ``row_count`` per table. Counts given in ``known`` skip the scan."""

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        if known and name in known:
            single_row = df.sparkSession.range(0, 1, numPartitions=1)
            return single_row.select(F.lit(known[name]).cast("bigint"))
        return df.agg(F.count("*"))

    counts = {
        name: count_rows(name, df).toDF("row_count") for name, df in tables.items()
    }
    return union_labelled("table_name", counts)


def check_row_counts(feeds: Feeds, gold: Tables) -> DataFrame:
    """Reconcile gold table row counts with the number of distinct ids in the source feeds."""
    source_count = F.col("source_count")
    target_count = F.col("row_count")

    def compare_counts(
        source_ids: DataFrame, target: DataFrame, pass_condition: Column
    ) -> DataFrame:
        combined = union_labelled(
            "is_source", {True: source_ids.distinct().select(), False: target.select()}
        )
        return combined.agg(
            F.count_if("is_source").alias("source_count"),
            F.count_if(~F.col("is_source")).alias("row_count"),
        ).withColumn("passed", pass_condition)

    def within_bounds(lower: int, upper: int) -> Column:
        return (target_count * 1000).between(source_count * lower, source_count * upper)

    event_ids = feeds["review_feed"].select(REVIEWS.standard_key())
    policy_ids = feeds["policy_feed"].select(POLICIES.standard_key())
    company_ids = feeds["company_feed"].select(
        normalize_company_id().alias("company_id")
    )
    company_ids = company_ids.filter(is_valid_company_id())
    versions = gold[GOLD.company]
    current = versions.filter("is_current")
    return union_labelled(
        "check_name",
        {
            GOLD.review: compare_counts(
                event_ids, gold[GOLD.review], within_bounds(*REVIEW_YIELD_BOUNDS)
            ),
            GOLD.premium: compare_counts(
                policy_ids, gold[GOLD.premium], within_bounds(*POLICY_YIELD_BOUNDS)
            ),
            GOLD.company: compare_counts(
                company_ids, versions, target_count > source_count
            ),
            "current_companies": compare_counts(
                company_ids, current, target_count == source_count
            ),
        },
    )


def totals_by_industry(gold: Tables) -> DataFrame:
    """Aggregate counts and sums from both fact tables by industry.

    The totals are incorrect if the facts and the company dimension are out of sync.
    """
    facts = gold[GOLD.review].unionByName(gold[GOLD.premium], allowMissingColumns=True)
    version_totals = facts.groupBy("company_key").agg(
        F.count("rating").alias("review_count"),
        F.zeroifnull(F.sum("rating")).alias("rating_sum"),
        F.count("premium_amount").alias("policy_count"),
        F.zeroifnull(F.sum("premium_amount")).alias("premium_sum"),
    )
    joined = version_totals.join(gold[GOLD.company], "company_key")
    return sum_measures(joined, ["industry"], version_totals.columns[1:])


def _get_referenced_dimensions(fact: str, tables: Tables, layout: StarLayout) -> Tables:
    return {column: tables[name] for column, name in layout.foreign_keys[fact].items()}


def _unique_dimension_columns(layout: StarLayout) -> list[tuple[str, str]]:
    return [
        (layout.date, "date_key"),
        (layout.company, "company_key"),
        (layout.channel, "channel_key"),
        (layout.channel, "channel_name"),
        (layout.status, "status_key"),
        (layout.status, "status"),
    ]


def _count_duplicates(tables: Tables, columns: Iterable[tuple[str, str]]) -> DataFrame:
    return union_all(
        quality.count_duplicates(tables[table], column).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("repeated_values").alias("violations"),
            "surplus_rows",
        )
        for table, column in columns
    )


def _count_duplicate_current_ids(tables: Tables, layout: StarLayout) -> DataFrame:
    current = {layout.company: tables[layout.company].filter("is_current")}
    return _count_duplicates(current, [(layout.company, "company_id")])


def _format_check_results(results: DataFrame, *metrics: Column | str) -> DataFrame:
    selected = results.select("table_name", "column_name", *metrics)
    return selected.withColumn("passed", F.col("violations") == 0)
