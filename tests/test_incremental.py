"""Incrementally loaded tables must match full rebuilds, regardless of load order or failures."""

from datetime import date
from itertools import count

import pytest

from starmart.plans import merged_star
from starmart.plans.company_dimension import CompanyDimension
from starmart.plans.merged_star import IncrementalStarSchema
from starmart.plans.premium_mart import PremiumMart
from starmart.plans.record_table import LatestRecordTable
from starmart.queries import incremental
from starmart.sources.scratch import materialize
from starmart.sources.tables import (
    FEED_FIELDS,
    InputTables,
    read_input,
    split_by_landing,
)
from starmart.warehouse.derived import Derived
from starmart.warehouse.silver import REVIEWS
from starmart.warehouse.star_facts import totals_by_version
from tests.support import (
    assert_same_rows,
    run_named_sql,
    delivered,
    feed,
    snapshot_files,
    recorded_plans,
    count_rows_read,
    fail_before_commit,
    collect_tuples,
)

CUTOFFS = (date(2024, 12, 1), date(2025, 3, 1), date(2025, 7, 25))
VERSION_COLUMNS = ["company_id", "version_no", "name", "city", "industry"]


def split_input_into_loads(spark, data_dir, table_name):
    return split_by_landing(read_input(spark, data_dir, table_name), *CUTOFFS)


def assert_contains_all_versions(dimension_df, data_dir):
    columns = ["register", *VERSION_COLUMNS, "observed_on", "valid_to", "is_current"]
    expected = collect_tuples(
        run_named_sql("register_versions", data_dir).select(columns)
    )
    assert_same_rows(
        dimension_df.drop("company_key"), [v[1:] for v in expected if v[0] == "whole"]
    )
    assert (
        dimension_df.select("company_key").dropna().distinct().count()
        == dimension_df.count()
    )


@pytest.mark.parametrize("order", [(3, 2, 1, 0), (1, 3, 1, 0, 2, 3)])
def test_review_merge_is_order_independent_and_idempotent(
    spark, awkward_data, tmp_path, order
):
    loads = split_input_into_loads(spark, awkward_data, "review_feed")
    for load_no, index in enumerate(order):
        LatestRecordTable(spark, str(tmp_path), REVIEWS).merge(load_no, loads[index])
    actual_df = LatestRecordTable(spark, str(tmp_path), REVIEWS).rows(
        Derived.over(spark, awkward_data).known
    )
    assert_same_rows(
        actual_df.drop("load_no"), run_named_sql("stream_clean_reviews", awkward_data)
    )


def test_replayed_load_writes_nothing(spark, awkward_data, tmp_path):
    companies_df, reviews_df, policies_df = (
        split_input_into_loads(spark, awkward_data, f"{name}_feed")[0]
        for name in ("company", "review", "policy")
    )

    def load_and_snapshot():
        LatestRecordTable(spark, f"{tmp_path}/reviews", REVIEWS).merge(0, reviews_df)
        CompanyDimension(spark, f"{tmp_path}/companies").merge(0, companies_df)
        PremiumMart(spark, f"{tmp_path}/premiums").refresh(0, companies_df, policies_df)
        return snapshot_files(tmp_path)

    assert load_and_snapshot() == load_and_snapshot()


def test_merged_company_history_matches_full_rebuild(spark, small_data):
    assert_contains_all_versions(
        incremental.merge_company_history(spark, small_data), small_data
    )


@pytest.mark.usefixtures("cluster_like")
def test_company_surrogate_keys_are_stable_and_never_reused(
    spark, awkward_data, tmp_path
):
    before, issued_keys, retired_count = {}, set(), 0
    for load_no, load_df in enumerate(
        split_input_into_loads(spark, awkward_data, "company_feed")
    ):
        if load_no == 2:
            with fail_before_commit("versions"), pytest.raises(InterruptedError):
                CompanyDimension(spark, str(tmp_path)).merge(load_no, load_df)
        dimension = CompanyDimension(spark, str(tmp_path))
        dimension.merge(load_no, load_df)
        after = {
            (v.company_id, v.valid_from, v.name, v.city, v.industry): v.company_key
            for v in dimension.rows().collect()
        }
        assert all(
            after[version] == before[version]
            for version in after.keys() & before.keys()
        )
        assert not issued_keys & {
            after[version] for version in after.keys() - before.keys()
        }
        retired_count += len(before.keys() - after.keys())
        before, issued_keys = after, issued_keys | set(after.values())
    assert retired_count > 0
    assert issued_keys == set(range(1, len(issued_keys) + 1))
    assert_contains_all_versions(dimension.rows(), awkward_data)


def test_late_arriving_record_splits_version_without_rewriting_other_companies(
    spark, tmp_path
):
    seq = count(1)

    def make_row(company_id, city, day):
        return (
            next(seq),
            date(2025, 1, 1),
            company_id,
            "Alder",
            "Farming",
            city,
            f"2020-01-{day}",
        )

    dimension = CompanyDimension(spark, str(tmp_path))
    initial_rows = [make_row("C000001", "A", 10), make_row("C000001", "A", 30)]
    initial_rows.append(make_row("C000002", "A", 10))
    dimension.merge(0, feed(spark, "company_feed", initial_rows))
    dimension.merge(1, feed(spark, "company_feed", [make_row("C000001", "B", 20)]))
    assert sorted(
        collect_tuples(
            dimension.rows().selectExpr("company_key", "city", "day(valid_to)")
        )
    ) == [
        (1, "A", 19),
        (2, "A", None),
        (3, "B", 29),
        (4, "A", None),
    ]
    rewritten_df = spark.read.parquet(f"{tmp_path}/versions/changes/000000001_load_1")
    assert {row.company_id for row in rewritten_df.collect()} == {"C000001"}


def test_retired_max_surrogate_key_is_not_reused(spark, tmp_path):
    loads = [
        ["A 2020-01-01", "B 2020-01-01T10:00", "A 2020-01-09"],
        ["A 2020-01-01T12:00"],
    ]
    dimension = CompanyDimension(spark, str(tmp_path))
    seq = count(1, 10)
    for load_no, updates in enumerate([*loads, ["C 2020-02-01"]]):
        observations = (
            ("C000001", "Alder", "Farming", *update.split()) for update in updates
        )
        rows = delivered(*observations, first_seq=next(seq))
        dimension.merge(load_no, feed(spark, "company_feed", rows))
    keys = sorted(
        collect_tuples(dimension.rows().select("version_no", "city", "company_key"))
    )
    assert keys == [(1, "B", 2), (2, "A", 1), (3, "C", 4)]


def test_premium_mart_handles_late_arriving_policies_and_companies(
    spark, awkward_data, tmp_path
):
    loads = zip(
        *(
            split_input_into_loads(spark, awkward_data, name)
            for name in ("company_feed", "policy_feed")
        )
    )
    mart = PremiumMart(spark, str(tmp_path))
    for load_no, load in reversed(list(enumerate(loads))):
        if load_no == 1:
            with fail_before_commit("mart"), pytest.raises(InterruptedError):
                mart.refresh(load_no, *load)
            with pytest.raises(RuntimeError, match="Load 1 was stopped"):
                mart.refresh(9, *load)
        mart.refresh(load_no, *load)
    assert_same_rows(
        mart.rows(), run_named_sql("premium_sum_by_city_month", awkward_data)
    )


def test_correcting_extreme_premiums_does_not_lose_precision(spark, tmp_path):
    def make_policies(first_seq, *premiums):
        rows = (
            (f"P{n}", "C000001", p, "2025-01-01", "active")
            for n, p in enumerate(premiums)
        )
        return feed(spark, "policy_feed", delivered(*rows, first_seq=first_seq))

    companies_df = feed(
        spark, "company_feed", delivered(("C000001", "A", "B", "Ashby", "2020-01-01"))
    )
    mart = PremiumMart(spark, str(tmp_path))
    mart.refresh(0, companies_df, make_policies(1, "1e300", "3e40", "0.10"))
    mart.refresh(1, companies_df.limit(0), make_policies(10, "1.00"))
    mart.refresh(2, companies_df.limit(0), make_policies(20, "1.00", "2.00"))
    assert collect_tuples(mart.rows()) == [("Ashby", 2025, 1, 3.1, 3)]


def list_written_months(table_dir, load_no):
    return sorted(
        partition.name[-6:] for partition in table_dir.glob(f"*_load_{load_no}/_part=*")
    )


def test_small_load_rewrites_only_affected_month_partitions(spark, tmp_path):
    def make_policies(first_seq, *months):
        rows = (
            (f"P{n}", "C000001", "1", f"2025-{m}-01", "active")
            for n, m in enumerate(months)
        )
        return feed(spark, "policy_feed", delivered(*rows, first_seq=first_seq))

    companies_df = feed(
        spark, "company_feed", delivered(("C000001", "A", "B", "Ashby", "2020-01-01"))
    )
    mart = PremiumMart(spark, str(tmp_path))
    mart.refresh(0, companies_df, make_policies(1, "01", "02", "03"))
    mart.refresh(1, companies_df.limit(0), make_policies(10, "02"))
    assert list_written_months(tmp_path / "mart", 1) == ["202502"]
    assert sorted(collect_tuples(mart.rows().select("month", "policy_count"))) == [
        (2, 2),
        (3, 1),
    ]


def test_incremental_star_matches_full_rebuild_and_preserves_keys(
    spark, awkward_data, tmp_path
):
    full_feeds = {name: read_input(spark, awkward_data, name) for name in FEED_FIELDS}
    loads = zip(*(split_by_landing(df, CUTOFFS[1]) for df in full_feeds.values()))
    first_load, second_load = (dict(zip(full_feeds, load)) for load in loads)

    def get_review_keys(tables):
        return dict(
            collect_tuples(tables["fact_review"].select("event_id", "review_key"))
        )

    star = IncrementalStarSchema(spark, str(tmp_path))
    star.merge(0, first_load)
    before = get_review_keys(star.tables())
    with fail_before_commit("fact_review"), pytest.raises(InterruptedError):
        star.merge(1, second_load)
    assert_same_rows(
        totals_by_version(star.tables()), totals_by_version(Derived(first_load).star)
    )
    with pytest.raises(RuntimeError, match="Load 1 was stopped"):
        star.merge(2, second_load)

    star = IncrementalStarSchema(spark, str(tmp_path))
    star.merge(1, second_load)
    merged = star.tables()
    rebuilt = Derived(full_feeds).star
    after = get_review_keys(star.tables())
    assert_same_rows(totals_by_version(merged), totals_by_version(rebuilt))
    for name in ("dim_date", "dim_company", "dim_channel", "dim_policy_status"):
        key_column = merged[name].columns[0]
        assert_same_rows(merged[name].drop(key_column), rebuilt[name].drop(key_column))
    assert len(set(after.values())) == len(after)
    assert all(after[event] == before[event] for event in after.keys() & before.keys())
    assert all(
        after[event] > max(before.values()) for event in after.keys() - before.keys()
    )

    star.merge(2, second_load)
    assert list_written_months(tmp_path / "fact_review", 1)
    assert not list_written_months(tmp_path / "fact_review", 2)


def test_late_dimension_change_reprocesses_only_affected_facts(
    spark, tmp_path, monkeypatch
):
    def make_load(first_seq, companies, reviews=()):
        feeds = zip(FEED_FIELDS, (companies, reviews, ()))
        return {
            n: feed(spark, n, delivered(*records, first_seq=first_seq))
            for n, records in feeds
        }

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    reviews = [
        (f"R{day}", "C000001", "4", f"2025-01-{day}", "web") for day in range(10, 30)
    ]
    reviews.append(("R30", "C000002", "4", "2025-01-01", "web"))
    star = IncrementalStarSchema(spark, str(tmp_path))
    row_counts = []
    star.merge(
        0, make_load(1, [("C000001", "Alder", "Farming", "A", "2020-01-01")], reviews)
    )
    monkeypatch.setattr(merged_star, "materialize", materialize_and_count)
    star.merge(
        1,
        make_load(
            50, [(f"C00000{n}", "Alder", "Farming", "B", "2025-01-28") for n in (1, 2)]
        ),
    )
    keys = sorted(
        collect_tuples(star.tables()["fact_review"].select("review_key", "company_key"))
    )
    assert keys == list(enumerate([1] * 18 + [2, 2, 3], 1))
    assert max(row_counts) == 3


def test_merge_limits_scans_of_source_and_fact_tables(spark, inputs, tmp_path):
    # Synthetic records. The second load is the last row of the same landing table.
    reviews = [(f"R{n}", "C000001", "4", "2025-01-10", "web") for n in range(3000)]
    late_rows = delivered(reviews[-1], landed_on=CUTOFFS[2], first_seq=len(reviews))
    company_rows = delivered(("C000001", "Alder", "Farming", "A", "2020-01-01"))
    data_dir = inputs(
        company_feed=company_rows, review_feed=delivered(*reviews[:-1]) + late_rows
    )
    loads = zip(
        *(
            split_by_landing(InputTables(spark, data_dir)[n], CUTOFFS[1])
            for n in FEED_FIELDS
        )
    )
    first_load, second_load = (dict(zip(FEED_FIELDS, load)) for load in loads)

    star = IncrementalStarSchema(spark, str(tmp_path))
    assert (
        1
        < count_rows_read(spark, lambda: star.merge(0, first_load)) / len(reviews)
        < 12
    )
    assert (
        1
        < count_rows_read(spark, lambda: star.merge(1, second_load)) / len(reviews)
        < 8
    )
    assert star.tables()["fact_review"].count() == len(reviews)


def test_edge_case_records_keep_keys_after_failure_between_fact_and_dim_commits(
    spark, tmp_path
):
    def make_load(companies, reviews):
        return {
            n: feed(spark, n, rows)
            for n, rows in zip(FEED_FIELDS, (companies, reviews, []))
        }

    # Synthetic records: null ID and channel, duplicate rows, and a retraction of the latest review.
    company_rows = delivered(("C000001", "Alder", "Farming", "A", "2020-01-01"))
    initial = [
        (None, "C000001", "4", "2025-01-30", None),
        ("R1", "C000001", "5", "2025-03-01", "tv"),
    ]
    updates = [
        ("R1", "C000001", None, None, "tv"),
        ("R2", "C000001", "3", "2025-02-01", "app"),
    ]
    star = IncrementalStarSchema(spark, str(tmp_path))
    second_load = make_load([], delivered(*updates, first_seq=9) * 2)
    star.merge(0, make_load(company_rows, delivered(*initial) * 2))
    with fail_before_commit("dim_channel"), pytest.raises(InterruptedError):
        star.merge(1, second_load)
    IncrementalStarSchema(spark, str(tmp_path)).merge(1, second_load)

    tables = star.tables()
    facts_df = tables["fact_review"].select("review_key", "event_id", "channel_key")
    assert_same_rows(facts_df, [(1, "None", 1), (3, "R2", 3)])
    assert_same_rows(tables["dim_channel"], [(1, "none"), (3, "app")])
    assert_same_rows(
        tables["dim_date"].select("date_key"), [(20250130,), (20250131,), (20250201,)]
    )
    assert (
        tables["fact_policy_premium"].isEmpty()
        and tables["dim_policy_status"].isEmpty()
    )


@pytest.mark.usefixtures("cluster_like")
def test_large_loads_are_merged_without_a_second_shuffle(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr("starmart.sources.loads._BROADCAST_KEY_BYTES", 0)
    with recorded_plans(spark) as plans:
        merged_df = incremental.upsert_reviews(spark, awkward_data)
    assert "REPARTITION" not in "".join(plans)
    assert_same_rows(merged_df, run_named_sql("upsert_reviews", awkward_data))
