"""Test the generic operators against brute-force Python reference implementations."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.functions.draws import Draws
from starmart.operators import effects, sampling, sequences
from starmart.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from starmart.operators.history import (
    attribute_changes,
    backdate_first_versions,
    build_timeline,
    build_versions,
)
from starmart.operators.intervals import AsOfIndex, diff_histories, resolve_overlaps
from starmart.operators.numbering import top_n_rows, number_rows
from starmart.operators.relational import dedup_exact, latest_per_key
from starmart.operators.sequences import apply_in_key_order
from starmart.operators.skew import HOT_KEY_SETTING, join_skewed
from starmart.session import session_settings
from tests.support import assert_same_rows, make_df, get_query_plan, collect_tuples

pytestmark = pytest.mark.usefixtures("cluster_like")

LOG_SCHEMA = "key string, day date, seq bigint, state string"
RANGES_SCHEMA = "key string, valid_from date, valid_to date, state int"


def day(offset):
    return None if offset is None else date(2025, 1, 1) + timedelta(offset)


def is_valid_at(valid_from, valid_to, as_of):
    return valid_from is not None and valid_from <= as_of <= (valid_to or as_of)


def generate_change_log(seed, size=600):
    rng = random.Random(seed)
    keys = ["hot"] * 40 + [f"k{n}" for n in range(80)] + [None]
    days = [*range(12), None]
    return [
        (
            rng.choice(keys),
            day(rng.choice(days)),
            seq,
            rng.choice(["a", "a", "b", "c", None]),
        )
        for seq in rng.sample(range(size), size)
    ]


def reference_versions(log, floor):
    valid_rows = sorted(row for row in log if row[0] and row[1])
    for key, rows in groupby(valid_rows, lambda row: row[0]):
        latest_by_day_and_state = {
            (d, state): (d, seq, state) for _, d, seq, state in rows
        }
        runs = groupby(sorted(latest_by_day_and_state.values()), lambda row: row[2])
        starts = [(next(run)[0], state) for state, run in runs]
        for n, (start, state) in enumerate(starts, 1):
            end = starts[n][0] - timedelta(1) if n < len(starts) else None
            yield key, n, state, (
                min(start, floor) if n == 1 and floor else start
            ), end, end is None


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_rows_are_numbered_without_gaps(spark, size):
    values = random.Random(size).choices(
        ["R10", "R9", "\uff37", "\U0001f332", "", "a"], k=size
    )
    df = make_df(spark, "value string", [(value,) for value in values]).repartition(7)
    assert sorted(collect_tuples(number_rows(df, ["value"], "n"))) == list(
        enumerate(sorted(values), 1)
    )


def test_top_n_rows(spark):
    assert collect_tuples(top_n_rows(spark.range(50), [F.desc("id")], 2)) == [
        (1, 49),
        (2, 48),
    ]


def test_deduplication_keeps_latest_row_per_key(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 3, "x"),
        ("a", 2, "y"),
        ("a", None, "z"),
        (None, 4, None),
    ]
    df = make_df(spark, "key string, seq int, value string", rows)
    assert_same_rows(latest_per_key(df, ["key"], ["seq"]), [rows[1], rows[4]])
    assert_same_rows(dedup_exact(df, "seq"), rows[1:])


@pytest.mark.parametrize("hot_from", [1, 2, 7, 150, 10**6])
def test_apply_in_key_order_is_independent_of_hot_key_threshold(
    spark, monkeypatch, hot_from
):
    monkeypatch.setattr(sequences, "_BLOCK_ROWS", hot_from)
    rows = [(key, seq % 50) for key, _, seq, _ in generate_change_log(seed=1)]
    expected = []
    for key, group in groupby(
        sorted(row for row in rows if row[0]), lambda row: row[0]
    ):
        padded = [None, *({"value": value} for _, value in group), None]
        positions = range(1, len(padded) - 1)
        expected += [
            (key, padded[n]["value"], n, padded[n - 1], padded[n + 1])
            for n in positions
        ]
    hot_key_conf = {
        HOT_KEY_SETTING: str(hot_from),
        "spark.sql.shuffle.partitions": "40",
    }
    with session_settings(spark, hot_key_conf):
        df = make_df(spark, "key string, value bigint", rows).repartition(4)
        actual = apply_in_key_order(
            df, "key", lambda part, scan: scan(part, ["value"], ["value"])
        )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = [1] * 300 + [2] * 150 + [3] * 150 + [None] * 150 + list(range(50))
    skewed_df = make_df(spark, "id int, key int", enumerate(keys))
    other_df = make_df(
        spark, "value int, key bigint", enumerate([1, 1, 2, None, *range(30, 70)])
    )
    salted_df = join_skewed(skewed_df, other_df, ["key"], "id", how)
    assert "_salt" in get_query_plan(salted_df)
    assert_same_rows(salted_df, skewed_df.join(other_df, ["key"], how))


@pytest.mark.parametrize(("seed", "floor"), [(1, None), (2, day(3)), (3, day(-9))])
def test_build_versions_matches_reference(spark, seed, floor):
    log = generate_change_log(seed)
    versions = build_versions(
        make_df(spark, LOG_SCHEMA, log), "key", "day", ["seq"], ["state"]
    )
    backdated = backdate_first_versions(versions, floor).drop("previous")
    assert_same_rows(backdated, list(reference_versions(log, floor)))


def test_attribute_changes_include_null_transitions(spark):
    states = [None, None, "a", None]
    log = make_df(
        spark, LOG_SCHEMA, [("k", day(n), n, state) for n, state in enumerate(states)]
    )
    changes = attribute_changes(
        build_versions(log, "key", "day", ["seq"], ["state"]), ["state"]
    )
    assert_same_rows(
        changes.select("old_value", "new_value"), [(None, "a"), ("a", None)]
    )


@pytest.mark.parametrize(("seed", "floor"), [(4, day(3)), (5, day(-9))])
def test_timeline_matches_version_state_on_each_day(spark, seed, floor):
    def expand_to_days(ranges):
        days = [day(n) for n in range(-12, 15)]
        return [
            (key, d, state)
            for key, state, *span in ranges
            for d in days
            if is_valid_at(*span, d)
        ]

    log = generate_change_log(seed)
    actual = build_timeline(
        make_df(spark, LOG_SCHEMA, log), "key", "day", ["seq"], ["state"], floor
    )
    expected = [
        (key, state, *span)
        for key, _, state, *span, _ in reference_versions(log, floor)
    ]
    assert_same_rows(expand_to_days(collect_tuples(actual)), expand_to_days(expected))


def generate_disjoint_ranges(rng, key, count, gaps=(0, 0, 0, 5, 90)):
    start = rng.randint(-20300, -20000) if key == "old" else rng.randint(-50, 50)
    for n in range(count):
        end = start + rng.choice([-1, 0, 0, 3, 70])
        yield key, day(start), (
            None if n == count - 1 and key != "closed" else day(end)
        ), n % 3
        start = end + 1 + rng.choice(gaps)


@pytest.mark.parametrize("max_keys", [None, 10])
def test_as_of_join_with_short_and_long_histories(spark, max_keys):
    rng = random.Random(1)
    lengths = {
        "single": 1,
        "short": 20,
        "long": 120,
        "closed": 120,
        "old": 120,
        None: 3,
    }
    history = [
        row
        for key, count in lengths.items()
        for row in generate_disjoint_ranges(rng, key, count)
    ]
    offsets = [*range(-20400, -19000, 7), *range(-60, 5000, 3), 80_000]
    events = [(key, day(n)) for key in [*lengths, "absent"] for n in offsets]
    expected = [
        (key, event_date, start)
        for key, event_date in events
        for history_key, start, end, _ in history
        if key and key == history_key and is_valid_at(start, end, event_date)
    ]
    index = AsOfIndex.of(make_df(spark, RANGES_SCHEMA, history), "key", max_keys)
    events_df = make_df(spark, "key string, day date", [*events, ("long", None)])
    assert_same_rows(index.attach(events_df, "day", "valid_from"), expected)
    open_versions = [row for row in history if row[0] and row[2] is None]
    assert_same_rows(index.stored().open_versions(), open_versions)


def test_overlaps_resolve_to_highest_priority(spark):
    rng = random.Random(1)
    history = [
        ("k0", None, None, 99),
        (None, day(0), None, 99),
        ("far", day(5), date.max, 1),
    ]
    for key in ["hot"] * 400 + [f"k{n % 20}" for n in range(80)]:
        start = rng.randrange(300)
        end = rng.choice(
            [None] + [start + rng.randint(-2, limit) for limit in (3, 3, 3, 9, 150)]
        )
        history.append(
            (key, day(start), day(end), rng.randrange(1000) - (end is None) * 900)
        )
    days = [day(n) for n in range(-2, 460)]
    candidates = defaultdict(list)
    for key, *span, state in history:
        for d in days:
            if key and is_valid_at(*span, d):
                candidates[key, d].append(state)

    resolved = collect_tuples(
        resolve_overlaps(make_df(spark, RANGES_SCHEMA, history), "key", ["state"])
    )
    assert_same_rows(
        [
            (key, d, attrs["state"])
            for key, *span, attrs in resolved
            for d in days
            if is_valid_at(*span, d)
        ],
        [(key, d, max(states)) for (key, d), states in candidates.items()],
    )


def test_diff_histories_returns_changed_ranges(spark):
    rng = random.Random(1)
    old, new = (
        [
            row
            for key in keys
            for row in generate_disjoint_ranges(rng, key, 15, gaps=[0])
        ]
        for keys in ("abcd", "bcde")
    )

    def expand_to_days(ranges):
        days = [day(n) for n in range(-60, 700)]
        return {
            (key, d): rest
            for key, start, end, *rest in ranges
            for d in days
            if is_valid_at(start, end, d)
        }

    before = expand_to_days(old)
    after = expand_to_days(new)
    histories = (make_df(spark, RANGES_SCHEMA, ranges) for ranges in (old, new))
    actual = diff_histories(*histories, "key", ["state"])
    assert expand_to_days(collect_tuples(actual)) == {
        key_day: [{"state": before[key_day][0]}, {"state": after[key_day][0]}]
        for key_day in before.keys() & after.keys()
        if before[key_day] != after[key_day]
    }


@pytest.mark.parametrize("shape", ["chain", "sparse", "none"])
def test_connected_components(spark, shape):
    rng = random.Random(1)
    nodes = rng.sample(range(300), 300)
    edges = {
        "chain": list(zip(nodes, nodes[1:])),
        "sparse": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(170)] * 2,
        "none": [(1, 1)],
    }[shape]
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    assert_same_rows(
        connected_components(make_df(spark, "a int, b int", edges)),
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


def test_shared_value_edges_form_star_graph_instead_of_all_pairs(spark):
    members = spark.range(500).withColumn("name", F.lit("same"))
    edges = build_edges_by_shared_value(members, "id", ["name"])
    assert_same_rows(edges, [(n, 0) for n in range(1, 500)])


@pytest.mark.parametrize("size", [0, 1, 777, 4999, 5000, 6000])
def test_sample_exact_selects_rows_with_smallest_hashes(spark, monkeypatch, size):
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", 3)
    monkeypatch.setattr(sampling, "_RANKED_ROWS", 20)
    df = spark.range(0, 15_000, 3, 4)
    draws = Draws(1, "id")
    smallest = sorted(collect_tuples(df.select(draws.bits(), "id")))[:size]
    assert_same_rows(
        sampling.sample_exact(df, size, draws), [(key,) for _, key in smallest]
    )


def test_sample_exact_rejects_heavily_duplicated_key(spark):
    with pytest.raises(ValueError, match="unique key"):
        sampling.sample_exact(spark.range(30_000), 5, Draws(1, F.col("id") * 0))


@pytest.mark.parametrize(("rows", "columns"), [(30, 4), (3, 25)])
def test_crossed_effects_match_direct_solution(spark, rows, columns):
    rng = random.Random(1)
    pairs = {(rng.randrange(rows), rng.randrange(columns)) for _ in range(70)} | {
        (rows, columns)
    }
    weights = {pair: rng.choice([1, 2, 30, 10**6]) for pair in sorted(pairs)}
    cells = [
        (a, b, weight, weight * rng.uniform(-2, 2))
        for (a, b), weight in weights.items()
    ]
    normal_matrix = 5.0 * np.eye(rows + columns + 2)
    rhs = np.zeros(rows + columns + 2)
    for a, b, weight, total in cells:
        indices = [a, rows + 1 + b]
        normal_matrix[np.ix_(indices, indices)] += weight
        rhs[indices] += total
    solution = np.linalg.solve(normal_matrix, rhs)

    df = make_df(spark, "a int, b int, weight bigint, total double", cells)
    actual = dict(
        collect_tuples(effects.fit_crossed_effects(df, "a", "b", penalty=5.0))
    )
    assert actual == pytest.approx({a: solution[a] for a, _ in pairs}, abs=1e-8)
