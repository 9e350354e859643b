"""Shared specs and helpers for jobs that process both fact tables the same way."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.relational import union_labelled
from starmart.operators.skew import join_skewed
from starmart.warehouse.gold import GOLD, Tables
from starmart.warehouse.silver import POLICIES, REVIEWS, RecordRules


class FactSpec(NamedTuple):
    """A fact table's name, source record rules, lookup dimension and optional surrogate key."""

    table: str
    rules: RecordRules
    lookup: str
    label_key: str
    label: str
    own_key: str | None


REVIEW_FACT = FactSpec(
    GOLD.review, REVIEWS, GOLD.channel, "channel_key", "channel_name", "review_key"
)
PREMIUM_FACT = FactSpec(
    GOLD.premium, POLICIES, GOLD.status, "status_key", "status", None
)
FACT_SPECS = {"review": REVIEW_FACT, "premium": PREMIUM_FACT}


def denormalize_fact(
    spec: FactSpec, star: Tables, company_columns: Sequence[str]
) -> DataFrame:
    """Join a materialized fact table to its dimensions.

    The result has ``record_id``, ``day``, the given company columns, ``label`` and ``measure``.
    """
    df = star[spec.table]
    for key, dimension in GOLD.foreign_keys[spec.table].items():
        df = join_skewed(df, star[dimension], [key], spec.rules.key)
    return df.select(
        F.col(spec.rules.key).alias("record_id"),
        F.col("date").alias("day"),
        *company_columns,
        F.col(spec.label).alias("label"),
        F.col(spec.rules.measure).cast("double").alias("measure"),
    )


def totals_by_version(star: Tables) -> DataFrame:
    """Compute counts, sums and date ranges for both facts per company version and label.

    Facts are pre-aggregated by foreign key, so only the totals are joined to the company dimension.
    """

    def aggregate_fact(spec: FactSpec) -> DataFrame:
        with_date = join_skewed(
            star[spec.table], star[GOLD.date], ["date_key"], spec.rules.key
        )
        totals = with_date.groupBy("company_key", spec.label_key).agg(
            F.count("*").alias("fact_count"),
            F.sum(F.col(spec.rules.measure).cast("double")).alias("measure_sum"),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
        )
        with_label = totals.join(star[spec.lookup], spec.label_key)
        version_key = ["company_id", "valid_from"]
        attributes = ["name", "city", "industry"]
        return with_label.join(star[GOLD.company], "company_key").select(
            *version_key,
            F.col(spec.label).alias("label"),
            *attributes,
            *totals.columns[2:],
        )

    return union_labelled(
        "fact", {name: aggregate_fact(spec) for name, spec in FACT_SPECS.items()}
    )
