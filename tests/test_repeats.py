"""Test that deduplication shuffles only resent records and stays exact. Rows are synthetic."""

from random import Random

import pytest

from starmart.operators import membership
from starmart.operators.quality import flag_superseded
from starmart.operators.relational import latest_per_key
from starmart.operators.repeats import drop_superseded
from starmart.plans.bronze import land_bronze
from starmart.plans.refresh import reconcile_layers, refresh
from starmart.plans.silver import read_silver, refresh_silver
from starmart.sources.tables import InputTables
from tests.support import (
    assert_same_rows,
    delivered,
    make_df,
    collect_tuples,
    write_inputs,
)

COMPANIES = delivered(("C000001", "Acme", "Retail", "Aarhus", "2024-01-01"))
RECORDS, RESENT = 2000, 20

# Total random bytes in the reviews: a lower bound on the size of a full shuffle with any codec.
NOISE_BYTES = 640_000


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


@pytest.fixture(scope="module")
def wide_root(spark, tmp_path_factory):
    """Build a warehouse from reviews with long, unparseable dates and a few later corrections."""
    noise = (Random(n).randbytes(NOISE_BYTES // RECORDS).hex() for n in range(RECORDS))
    originals = [(f"R{n}", "C000001", "5", text, "web") for n, text in enumerate(noise)]
    corrections = [
        (f"R{n}", "C000001", "4", "2024-02-01", "web") for n in range(RESENT)
    ]
    tables = {
        "company_feed": COMPANIES,
        "review_feed": delivered(*originals, *corrections),
    }
    data_dir = write_inputs(tmp_path_factory.mktemp("inputs"), **tables)
    root = str(tmp_path_factory.mktemp("wide"))
    refresh(spark, root, "all", InputTables(spark, data_dir))
    return root


def test_silver_refresh_does_not_shuffle_unique_records(spark, wide_root, cluster_like):
    before = get_shuffle_write_bytes(spark)
    refresh_silver(spark, wide_root)
    assert 0 < get_shuffle_write_bytes(spark) - before < NOISE_BYTES / 4
    assert (
        collect_tuples(read_silver(spark, wide_root)["reviews"].select("rating"))
        == [(4,)] * RESENT
    )


def test_reconciliation_does_not_shuffle_unique_records(spark, wide_root, cluster_like):
    before = get_shuffle_write_bytes(spark)
    report_rows = collect_tuples(reconcile_layers(spark, wide_root))
    assert 0 < get_shuffle_write_bytes(spark) - before < NOISE_BYTES / 4
    assert (
        "review_feed",
        RECORDS + RESENT,
        RECORDS,
        RESENT,
        RESENT,
        RESENT,
        True,
    ) in report_rows


@pytest.mark.parametrize("words", [1, 1000])
def test_drop_superseded_is_exact_with_nulls_ties_and_collisions(
    spark, monkeypatch, words
):
    monkeypatch.setattr(membership, "_WORDS", words)
    edge_cases = [
        (None, 1),
        (None, 2),
        ("tie", 3),
        ("tie", 3),
        ("late", None),
        ("late", 4),
        ("one", None),
    ]
    df = make_df(
        spark,
        "key string, seq bigint",
        edge_cases + [(str(n % 180), n) for n in range(200)],
    )
    expected = latest_per_key(df, ["key"], ["seq"])
    assert_same_rows(drop_superseded(df, ["key"], "seq"), expected)


@pytest.mark.parametrize("words", [1, 1000])
def test_flag_superseded_with_null_hot_and_colliding_keys(
    spark, cluster_like, monkeypatch, words
):
    monkeypatch.setattr(membership, "_WORDS", words)
    keys = [("hot", 0), (None, 0), ("a", None)] * 30 + [
        ("a", n % 180) for n in range(200)
    ]
    rows = [(*key, n) for n, key in enumerate(keys)]
    expected = [
        (*key, n, None not in key and key in keys[n + 1 :])
        for n, key in enumerate(keys)
    ]
    df = make_df(spark, "name string, part int, seq bigint", rows)
    assert_same_rows(flag_superseded(df, ["name", "part"], "seq"), expected)


def test_unique_record_still_requires_seq(spark, inputs, tmp_path):
    null_seq_rows = [(None, None, "R1", "C000001", "5", "2024-02-01", "web")]
    data_dir = inputs(company_feed=COMPANIES, review_feed=null_seq_rows)
    land_bronze(spark, str(tmp_path), InputTables(spark, data_dir))
    with pytest.raises(Exception, match="has no seq"):
        refresh_silver(spark, str(tmp_path))
