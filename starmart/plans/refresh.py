"""The full refresh: raw feeds to bronze, silver, gold and marts under one root folder."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.relational import union_labelled
from starmart.plans.bronze import feeds_by_table_name, land_bronze, read_bronze
from starmart.plans.gold import ProgressCallback, read_gold, refresh_gold
from starmart.plans.marts import read_mart, read_marts, refresh_marts
from starmart.plans.silver import read_silver, refresh_silver
from starmart.sources.tables import Feeds
from starmart.warehouse.audit import count_table_rows
from starmart.warehouse.diagnostics import discarded_records
from starmart.warehouse.gold import GOLD, Tables
from starmart.warehouse.marts import MART_SQL_DIR, PREMIUM_MART, RATING_MART, Mart
from starmart.warehouse.silver import (
    POLICIES,
    REVIEWS,
    RecordRules,
    get_known_company_ids,
)

STAGES = ("bronze", "silver", "gold", "marts")

_log = logging.getLogger(__name__)


def refresh(
    spark: SparkSession,
    root: str,
    stage: str = "all",
    feeds: Feeds | None = None,
    sql_dir: str = MART_SQL_DIR,
    on_gold_written: ProgressCallback | None = None,
) -> dict[str, dict[str, int]]:
    """Run one stage, or ``all`` in order, stopping at the first failure.

    Each stage reads only the previous stage's output and fully overwrites its own layer. To resume
    an interrupted refresh, run the interrupted stage and those after it. Only the bronze stage
    needs ``feeds``. A failed stage leaves its layer unchanged.

    Logs and returns the row count of every table written, by stage. Only dimensions and marts are
    read back for counting; :func:`count_outputs` reads back every table.
    """
    if stage not in (*STAGES, "all"):
        raise ValueError(
            f"Unknown stage {stage!r}; choose all or one of {', '.join(STAGES)}."
        )
    stages = STAGES if stage == "all" else (stage,)
    if "bronze" in stages and feeds is None:
        raise ValueError("The bronze stage needs feeds to land.")
    jobs = {
        "bronze": lambda: land_bronze(spark, root, feeds),
        "silver": lambda: refresh_silver(spark, root),
        "gold": lambda: refresh_gold(spark, root, on_gold_written),
        "marts": lambda: refresh_marts(spark, root, sql_dir),
    }
    counts = {}
    for name in stages:
        write_counts = jobs[name]()
        counts[name] = dict(
            count_table_rows(
                read_layer(spark, root, name, sql_dir), write_counts
            ).collect()
        )
        _log.info("Refreshed %s/%s, rows: %s", root, name, counts[name])
    return counts


def read_layer(
    spark: SparkSession, root: str, layer: str, sql_dir: str = MART_SQL_DIR
) -> Tables:
    """Read the tables of one layer in ``STAGES``. Raises if any table is missing."""
    readers = {
        "bronze": lambda: feeds_by_table_name(read_bronze(spark, root)),
        "silver": lambda: read_silver(spark, root),
        "gold": lambda: read_gold(spark, root),
        "marts": lambda: read_marts(spark, root, sql_dir),
    }
    return readers[layer]()


def count_outputs(
    spark: SparkSession, root: str, sql_dir: str = MART_SQL_DIR
) -> DataFrame:
    """Return the row count of every stored table, by layer. Raises if any table is missing."""
    counts = {
        layer: count_table_rows(read_layer(spark, root, layer, sql_dir))
        for layer in STAGES
    }
    return union_labelled("layer", counts)


def reconcile_layers(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile review and policy row counts across the stored layers.

    A feed is ``balanced`` if each bronze row was either loaded to silver or discarded with a
    reason, and the fact and mart counts both match silver. Layers written by different runs don't
    balance.
    """
    bronze, silver, gold = (
        read(spark, root) for read in (read_bronze, read_silver, read_gold)
    )
    known_ids = get_known_company_ids(silver["companies"])

    def count_by_layer(
        rules: RecordRules, table: str, fact: str, mart: Mart
    ) -> DataFrame:
        tables = {
            "bronze_rows": bronze[rules.feed],
            "discarded_rows": discarded_records(rules, bronze[rules.feed], known_ids),
            "silver_rows": silver[table],
            "fact_rows": gold[fact],
        }
        mart_count = read_mart(spark, root, mart.name).agg(
            F.lit("mart_rows"), F.sum(mart.count)
        )
        counts = count_table_rows(tables).union(mart_count)
        return (
            counts.groupBy().pivot("table_name", [*tables, "mart_rows"]).sum().fillna(0)
        )

    counts_by_feed = {
        REVIEWS.feed: count_by_layer(REVIEWS, "reviews", GOLD.review, RATING_MART),
        POLICIES.feed: count_by_layer(POLICIES, "policies", GOLD.premium, PREMIUM_MART),
    }
    is_balanced = F.expr(
        "bronze_rows = discarded_rows + silver_rows "
        "AND silver_rows = fact_rows AND fact_rows = mart_rows"
    )
    return union_labelled("feed", counts_by_feed).withColumn("balanced", is_balanced)
