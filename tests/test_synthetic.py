"""Tests for sampling, fault injection and data generation: counts, distribution and determinism."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from starmart.functions.draws import Draws
from starmart.operators.sampling import assign_random_parents, sample_exact
from starmart.queries import load_testing as queries
from starmart.session import session_settings
from starmart.sources.tables import read_input
from starmart.synthetic import faults
from starmart.synthetic.feeds import POLICY_FEED_SPEC, generate_feeds
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    run_named_sql,
    delivered,
    collect_tuples,
)


@pytest.fixture(params=["awkward_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_rows_by_seq(spark, data_dir, name):
    return {
        seq: tuple(rest)
        for seq, *rest in collect_tuples(read_input(spark, data_dir, name))
    }


def assert_uniform_sample(sample, population, size):
    assert len(sample) == len(set(sample)) == size
    lower_half = set(sorted(population)[: len(population) // 2])
    assert abs(len(lower_half & set(sample)) - size / 2) <= 2.5 * math.sqrt(size) + 1


def test_percent_of_rounds_down_without_float_error():
    assert [faults.percent_of(count, 0.7) for count in (142, 143, 1000, 90_000)] == [
        0,
        1,
        7,
        630,
    ]


def test_sample_reviews(spark, data_dir):
    source = read_rows_by_seq(spark, data_dir, "review_feed")
    sample = collect_tuples(queries.sample_reviews(spark, data_dir))
    assert all(row[1:] == source[row[0]] for row in sample)
    assert_uniform_sample([row[0] for row in sample], source, len(source) // 10)


def get_appended_rows(result_df, source, size):
    rows = collect_tuples(result_df)
    originals = [row for row in rows if not row[1]]
    assert_same_rows(
        originals, [(seq, False, seq, *values) for seq, values in source.items()]
    )
    copies = [row for row in rows if row[1]]
    assert_uniform_sample([row[0] for row in copies], source, size)
    assert len({row[2] for row in copies if row[2] > max(source)}) == size
    return [(source[row[0]], row[3:]) for row in copies]


def test_inject_duplicates(spark, data_dir):
    source = read_rows_by_seq(spark, data_dir, "review_feed")
    result_df = queries.inject_duplicates(spark, data_dir)
    for original, copy in get_appended_rows(result_df, source, len(source) * 8 // 1000):
        assert copy == original


def test_inject_orphans(spark, data_dir):
    source = read_rows_by_seq(spark, data_dir, "policy_feed")
    result_df = queries.inject_orphans(spark, data_dir)
    for (landed_on, policy_id, _, *rest), copy in get_appended_rows(
        result_df, source, len(source) // 100
    ):
        assert copy == (landed_on, f"ORPH_{policy_id}", "C999999", *rest)


def test_corrupt_policy_cells(spark, data_dir):
    source = read_rows_by_seq(spark, data_dir, "policy_feed")
    rules = {
        "A": (3, None, 7),
        "B": (3, "-100.0", 5),
        "C": (5, "in_review", 10),
        "D": (4, None, 4),
    }
    rows = collect_tuples(queries.corrupt_policy_cells(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(source)
    for seq, *values, fault_labels in rows:
        expected = list(source[seq])
        for col_index, value, _ in map(rules.get, fault_labels):
            expected[col_index] = value
        assert values == expected
    for label, (_, _, per_mille) in rules.items():
        corrupted_seqs = [row[0] for row in rows if label in row[-1]]
        assert_uniform_sample(corrupted_seqs, source, len(source) * per_mille // 1000)


def test_later_fault_overwrites_earlier_fault(spark):
    df = spark.range(100).selectExpr("id AS seq", "'ok' AS cell")
    rules = [
        faults.CellFault("A", "cell", None, 100),
        faults.CellFault("B", "cell", "bad", 30),
    ]
    result = collect_tuples(faults.corrupt_cells(df, rules, seed=1).drop("seq"))
    assert Counter(result) == {(None, "A"): 70, ("bad", "AB"): 30}


def test_derive_change_feed(spark, data_dir):
    columns = ["company_id", "name", "industry", "city", "last_seen"]
    current = run_named_sql("stream_current_companies", data_dir).select(columns)
    base = {key: rest for key, *rest in collect_tuples(current)}
    rows = sorted(collect_tuples(queries.derive_change_feed(spark, data_dir)))
    assert {key: rest for key, is_update, *rest in rows if not is_update} == base
    updates = [(key, rest) for key, is_update, *rest in rows if is_update]
    assert_uniform_sample([key for key, _ in updates], base, len(base) * 11 // 100)
    for i, (key, update) in enumerate(updates):
        expected, col_index = list(base[key]), 1 if i % 2 else 2
        domain = sorted({values[col_index] for values in base.values()})
        expected[col_index] = domain[
            (domain.index(expected[col_index]) + 1) % len(domain)
        ]
        assert update[:3] == expected[:3]
        candidate_times = (expected[3] + timedelta(days) for days in range(45, 420))
        assert update[3] in {
            min(time, datetime(2026, 1, 15)) for time in candidate_times
        }


def test_parents_are_sampled_uniformly(spark, data_dir):
    parents = read_rows_by_seq(spark, data_dir, "company_feed")
    rows = collect_tuples(queries.draw_company_ids(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(
        read_rows_by_seq(spark, data_dir, "policy_feed")
    )
    assert all(parents[parent][1] == company_id for _, parent, company_id in rows)
    decile_by_seq = {
        seq: n * 10 // len(parents) for n, seq in enumerate(sorted(parents))
    }
    counts = Counter(decile_by_seq[parent] for _, parent, _ in rows)
    expected = len(rows) / 10
    assert all(
        abs(counts[n] - expected) <= 5 * math.sqrt(expected) + 5 for n in range(10)
    )


def test_child_rows_are_kept_when_parent_table_is_empty(spark, inputs):
    data_dir = inputs(policy_feed=delivered([None] * 5))
    assert collect_tuples(queries.draw_company_ids(spark, data_dir)) == [
        (1, None, None)
    ]


def test_generated_policies_match_expected_distributions(spark, data_dir):
    policies = queries.generate_test_policies(spark, data_dir).toPandas()
    size = read_input(spark, data_dir, "policy_feed").count()
    assert sorted(policies.policy_id) == [f"P{n:07d}" for n in range(1, size + 1)]
    assert policies.notna().all(axis=None)

    def assert_proportion(mask, expected):
        assert abs(mask.mean() - expected) <= 5 * math.sqrt(
            expected * (1 - expected) / size
        )

    proportions = {"active": 0.58, "lapsed": 0.18, "cancelled": 0.14, "pending": 0.1}
    for status, proportion in proportions.items():
        assert_proportion(policies.status == status, proportion)
    days = [date(2025, 1, 1) + timedelta(n) for n in range(396)]
    assert set(policies.start_date) <= set(days)
    for month, num_days in Counter(f"{day:%Y-%m}" for day in days).items():
        assert_proportion(
            policies.start_date.astype(str).str.startswith(month), num_days / 396
        )
    premiums = policies.premium_amount
    assert ((premiums >= 0.01) & (premiums == premiums.round(2))).all()
    assert abs(premiums.mean() - 1024) <= 5 * 320 * math.sqrt(3.2 / size)
    assert_proportion(premiums > 1024, 0.426)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df, seed: sample_exact(df, 50, Draws(seed, "seq")),
        lambda df, seed: faults.inject_duplicates(df, 50, seed),
        lambda df, seed: faults.corrupt_cells(df, POLICY_FEED_SPEC.cell_faults, seed),
        lambda df, seed: assign_random_parents(
            df, df.selectExpr("seq AS p"), ["p"], Draws(seed, "seq")
        ),
    ],
)
def test_output_depends_on_seed_but_not_partitioning(spark, awkward_data, operator):
    df = read_input(spark, awkward_data, "policy_feed")
    baseline = set(collect_tuples(operator(df, 1)))
    assert set(collect_tuples(operator(df, 2))) != baseline
    with session_settings(spark, CLUSTER_LIKE_CONF):
        assert set(collect_tuples(operator(df.repartition(7, "status"), 1))) == baseline


def test_generated_feeds_are_deterministic_and_sized_from_inputs(spark, awkward_data):
    rows = collect_tuples(queries.generate_test_feeds(spark, awkward_data))
    sizes = Counter(feed for feed, _ in {row[:2] for row in rows})
    assert (sizes["review_feed"], sizes["policy_feed"]) == (
        3000 + 24 + 15,
        900 + 13 + 9,
    )
    company_ids = set(
        run_named_sql("clean_companies", awkward_data)["company_id"].to_pylist()
    )
    assert {row[2] for row in rows if row[0] == "company_feed"} == company_ids
    assert {row[3] for row in rows if row[0] != "company_feed"} == company_ids | {
        "C999999"
    }
    with session_settings(
        spark, {**CLUSTER_LIKE_CONF, "spark.sql.leafNodeDefaultParallelism": "3"}
    ):
        assert_same_rows(queries.generate_test_feeds(spark, awkward_data), rows)


def test_generated_ids_cannot_collide_with_orphan_company_id(spark):
    with pytest.raises(ValueError, match="C999999"):
        generate_feeds(spark, companies=999_999)
