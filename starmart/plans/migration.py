"""Migrate the legacy, hand-maintained warehouse to a star schema that passes the quality gate."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.dimensions import build_calendar_dimension
from starmart.operators.relational import union_labelled
from starmart.operators.skew import join_skewed
from starmart.plans.gold import publish_star, read_gold
from starmart.session import run_concurrently
from starmart.sources.files import write_parquet
from starmart.sources.layers import Layer
from starmart.sources.scratch import materialize, materialize_all
from starmart.warehouse import gold
from starmart.warehouse.archive import ARCHIVE, repair_history
from starmart.warehouse.gold import GOLD, Tables
from starmart.warehouse.star_facts import (
    PREMIUM_FACT,
    REVIEW_FACT,
    FactSpec,
    denormalize_fact,
)


class _ArchiveSource(NamedTuple):
    """An archived fact table, its lookup dimension, and the spec of the target fact table."""

    fact: str
    labels: str
    kind: FactSpec


_ARCHIVE_SOURCES = {
    "review": _ArchiveSource(ARCHIVE.review, ARCHIVE.channel, REVIEW_FACT),
    "premium": _ArchiveSource(ARCHIVE.premium, ARCHIVE.status, PREMIUM_FACT),
}


def migrate_archive(spark: SparkSession, root: str, archive: Tables) -> DataFrame:
    """Publish the archive's valid records as the gold layer, and quarantine all other rows.

    Archived surrogate keys are not trusted. Each is resolved to its natural key, and facts are
    joined to the repaired company history by company and day to avoid fan-out. Returns one row per
    ``fact`` and ``record_id`` with its ``copies``, its ``outcome`` and, if migrated, its stored
    values.
    """
    history = repair_history(archive[ARCHIVE.company])
    tasks = {
        name: partial(_classify_records, source, archive, history)
        for name, source in _ARCHIVE_SOURCES.items()
    }
    classified = run_concurrently(spark, tasks)
    reviews, policies = (
        _to_silver_schema(_ARCHIVE_SOURCES[name].kind, classified[name])
        for name in _ARCHIVE_SOURCES
    )
    row_counts = {GOLD.review: reviews.count(), GOLD.premium: policies.count()}
    publish_star(
        spark, root, _build_star(history, reviews, policies), fact_rows=row_counts
    )

    with Layer(spark, root, "quarantine").replacing() as folder:
        for name, source in _ARCHIVE_SOURCES.items():
            write_parquet(
                _get_rejected_rows(source, archive, classified[name]),
                f"{folder}/{source.fact}",
            )

    star = read_gold(spark, root)

    def get_outcomes(name: str) -> DataFrame:
        records = classified[name].select("record_id", "copies", "outcome")
        migrated = denormalize_fact(
            _ARCHIVE_SOURCES[name].kind, star, ["company_id", "company_key"]
        )
        return records.join(migrated, "record_id", "left")

    return union_labelled(
        "fact", {name: get_outcomes(name) for name in _ARCHIVE_SOURCES}
    )


def _classify_records(
    source: _ArchiveSource, archive: Tables, history: DataFrame
) -> DataFrame:
    """Return one row per record, with its resolved dimension values and migration ``outcome``."""
    kind = source.kind
    measure = F.col(kind.rules.measure).cast("double").alias(kind.rules.measure)
    values = F.struct("date_key", "company_key", kind.label_key, measure)
    grouped = archive[source.fact].groupBy(F.col(kind.rules.key).alias("record_id"))
    companies = _build_key_lookup(archive[ARCHIVE.company], "company_key", "company_id")
    materialized = materialize_all(
        {
            "records": grouped.agg(
                F.count("*").alias("copies"),
                F.min(values).alias("values"),
                (F.min(values) != F.max(values)).alias("differs"),
            ),
            "date_key": _build_key_lookup(
                archive[ARCHIVE.date], "date_key", "calendar_date"
            ),
            "company_key": companies.join(history, "company_id", "left_semi"),
            kind.label_key: _build_key_lookup(
                archive[source.labels], kind.label_key, kind.label
            ),
        }
    )
    records = materialized.pop("records").select(
        "record_id", "copies", "differs", "values.*"
    )
    for join_key, lookup in materialized.items():
        records = join_skewed(records, lookup, [join_key], "record_id", "left")
    is_valid_measure = kind.rules.in_range() & (
        F.col(kind.rules.measure) < float("inf")
    )
    outcome = (
        F.when(F.col("record_id").isNull(), "no_id")
        .when(F.col("differs"), "conflict")
        .when(~is_valid_measure.eqNullSafe(True), "bad_measure")
        .when(F.col("calendar_date").isNull(), "no_date")
        .when(F.col("company_id").isNull(), "no_company")
        .otherwise("migrated")
    )
    return materialize(records.withColumn("outcome", outcome))


def _build_key_lookup(dimension: DataFrame, key: str, value: str) -> DataFrame:
    """Build a key-to-value lookup from the keys that have exactly one distinct non-null value."""
    bounds = dimension.groupBy(key).agg(
        F.min(value).alias(value), F.max(value).alias("highest")
    )
    return bounds.filter(F.col(value) == F.col("highest")).drop("highest")


def _to_silver_schema(kind: FactSpec, classified: DataFrame) -> DataFrame:
    rules = kind.rules
    migrated = classified.filter("outcome = 'migrated'").select(
        F.col("record_id").alias(rules.key),
        "company_id",
        F.col(rules.measure).cast(rules.measure_type),
        F.col("calendar_date").alias(rules.time),
        F.col(kind.label).alias(rules.category),
    )
    return migrated.withColumn(rules.category, rules.standard_category())


def _build_star(history: DataFrame, reviews: DataFrame, policies: DataFrame) -> Tables:
    first_day, last_day = gold.fact_day_range(reviews, policies)
    # After repair, a company has at most one version per day, which bounds each window partition.
    version_no = F.row_number().over(
        Window.partitionBy("company_id").orderBy("valid_from")
    )
    versions = history.drop("archive_key").withColumn("version_no", version_no)
    dimensions = {
        GOLD.date: build_calendar_dimension(history.sparkSession, first_day, last_day),
        GOLD.company: materialize(gold.dim_company(versions, first_day)),
        GOLD.channel: gold.dim_channel(reviews),
        GOLD.status: gold.dim_policy_status(policies),
    }
    # Archived ids have no fixed format, so their cardinality is unbounded.
    return {
        **dimensions,
        **gold.build_facts(dimensions, reviews, policies, max_companies=None),
    }


def _get_rejected_rows(
    source: _ArchiveSource, archive: Tables, classified: DataFrame
) -> DataFrame:
    """Return the archived rows that were not migrated, with the rejection ``reason``."""
    # Wrap the join key in an array to make the join null-safe: array(null) matches itself.
    rejected = classified.filter("outcome != 'migrated'")
    reasons = materialize(
        rejected.selectExpr("array(record_id) AS record", "outcome AS reason")
    )
    fact = archive[source.fact]
    rows = fact.withColumn("record", F.array(source.kind.rules.key))
    return join_skewed(rows, reasons, ["record"], F.struct(*fact.columns)).drop(
        "record"
    )
