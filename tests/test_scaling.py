"""Test that hot keys are distributed or pre-aggregated and that scans read only required data."""

import re

import pytest
from pyspark.sql import functions as F

from starmart.operators import quality
from starmart.operators.history import build_versions
from starmart.operators.intervals import AsOfIndex
from starmart.operators.numbering import number_rows
from starmart.operators.skew import HOT_KEY_SETTING
from starmart.queries import discover_queries, cleaning, load_testing, reporting
from starmart.session import session_settings
from tests.support import (
    assert_same_rows,
    run_named_sql,
    get_query_plan,
    recorded_plans,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def max_partition_fraction(df, partition_col):
    sizes = [
        row["count"]
        for row in df.withColumn("part", partition_col)
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_feed_is_deduplicated_map_side_before_single_shuffle(spark, small_data):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(cleaning.clean_reviews(spark, small_data))
    feed_plan = plan[: plan.index("BroadcastExchange")]
    assert feed_plan.count("Exchange") == 1
    assert re.search(
        r"Exchange hashpartitioning\(event_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_rating_mart_scans_reviews_once_and_prunes_channel_column(spark, small_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(reporting.avg_rating_by_industry(spark, small_data))
    (read_schema,) = re.findall(r"review_feed\.parquet.*ReadSchema: (.*)", plan)
    assert "rating" in read_schema and "channel" not in read_schema
    assert "policy_feed" not in plan


@pytest.mark.parametrize(
    ("name", "foreign_column"),
    [("fact_review", "policy_id"), ("fact_policy_premium", "event_id")],
)
def test_fact_query_does_not_scan_unrelated_feed(
    spark, small_data, name, foreign_column
):
    with recorded_plans(spark) as plans:
        discover_queries()[name](spark, small_data).toArrow()
    assert foreign_column not in "".join(plans)


@pytest.mark.parametrize(
    ("name", "hot_keys"),
    [
        ("point_in_time_join", ["company_id"]),
        ("export_wide_reviews", ["company_id"]),
        ("restate_review_facts", ["company_id"]),
        ("approx_premium_quantiles", ["company_id"]),
        ("predict_policy_lapse", ["company_id", "industry"]),
        ("list_dangling_facts", ["column_name"]),
    ],
)
def test_row_level_joins_salt_hot_keys(spark, cluster_like, small_data, name, hot_keys):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        with recorded_plans(spark) as plans:
            discover_queries()[name](spark, small_data).toArrow()
    for key in hot_keys:
        assert re.search(rf"SortMergeJoin \[{key}#[^\]]*_salt", "".join(plans))


@pytest.mark.parametrize(
    "query", [load_testing.sample_reviews, load_testing.corrupt_policy_cells]
)
def test_sampling_does_not_shuffle(spark, small_data, query):
    assert "Exchange" not in get_query_plan(query(spark, small_data))


def test_number_rows_distributes_repeated_value_across_partitions(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        df = spark.range(0, 80_000, 1, 16).selectExpr("id div 80000 AS value")
        numbered_df = number_rows(df, ["value"], "n")
        assert max_partition_fraction(numbered_df, F.input_file_name()) < 0.25


def test_same_day_versions_of_hot_key_are_distributed_across_tasks(spark):
    log = spark.range(240_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key",
        "date'2025-01-01' AS day",
        "id AS seq",
        "id AS state",
    )
    with session_settings(spark, {**NO_COALESCE_CONF, HOT_KEY_SETTING: "10000"}):
        hot_key_df = build_versions(log, "key", "day", ["seq"], ["state"]).where(
            "key = -1"
        )
        correctly_numbered_df = hot_key_df.where("version_no = state div 3 + 1")
        assert correctly_numbered_df.count() == 80_000
        assert (
            max_partition_fraction(correctly_numbered_df, F.spark_partition_id()) < 0.25
        )


def test_as_of_join_compares_at_most_32_versions_per_event(spark):
    daily_changes = spark.range(5000).selectExpr(
        "'hot' AS key",
        "date_add(date'2010-01-01', int(id)) AS valid_from",
        "if(id < 4999, valid_from, null) AS valid_to",
    )
    events = daily_changes.selectExpr("key", "valid_from AS day")
    index = AsOfIndex.of(daily_changes, "key")
    assert (
        index.attach(events, "day", "valid_from").where("day = valid_from").count()
        == 5000
    )
    assert index.pieces.count() == 5000
    assert (
        index.pieces.groupBy("key", "_period").count().agg(F.max("count")).first()[0]
        == 32
    )


@pytest.mark.parametrize("salt_by", [None, "text"])
def test_hot_key_is_split_when_history_cannot_be_broadcast(spark, salt_by):
    events = spark.range(0, 600_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key",
        "date'2025-01-01' AS day",
        "sha1(string(id)) AS text",
    )
    history = spark.range(1000).selectExpr(
        "id AS key", "date'2020-01-01' AS valid_from", "date(null) AS valid_to"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": str(salt_by is None),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "512k",
    }
    with session_settings(spark, settings):
        index = AsOfIndex.of(history, "key", max_keys=1000)
        joined = index.attach(events, "day", "valid_from", salt_by=salt_by)
        rows = joined.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    assert len(rows) == 600_000
    assert rows[rows.key == 0].task.value_counts(normalize=True).max() < 0.25


def test_profile_task_count_scales_with_value_count(spark, monkeypatch):
    monkeypatch.setattr(quality, "_VALUES_PER_TASK", 100)
    num_tasks = spark.sparkContext.defaultParallelism + 5
    with recorded_plans(spark) as plans:
        df = spark.range(100 * num_tasks).selectExpr("string(id) AS text")
        (profile,) = quality.profile_text(df, ["text"]).collect()
    assert profile.distinct_count == 100 * num_tasks
    assert re.search(
        rf"Exchange hashpartitioning\(text.*, {num_tasks}\)", "".join(plans)
    )


def test_profile_is_independent_of_task_count(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(quality, "_VALUES_PER_TASK", 500)
    expected = run_named_sql("profile_feeds", awkward_data)
    assert_same_rows(cleaning.profile_feeds(spark, awkward_data), expected)
