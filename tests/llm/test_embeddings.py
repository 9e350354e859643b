import math
from unittest import mock

import numpy as np

from starmart.llm import embeddings, queries
from starmart.llm.embeddings import StableHashes, near_duplicate_vectors
from tests.llm.corpora import brute_force_components
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_pairs_with_cosine(cosine, count, rng):
    base = unit(rng.normal(size=(count, 64)))
    orthogonal = rng.normal(size=(count, 64))
    orthogonal = unit(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def make_labelled_vectors_and_expected(spark, vectors, rng):
    """Return a DataFrame of the vectors with random binary labels, and the expected output rows."""
    labels = rng.integers(0, 2, len(vectors))
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    roots = brute_force_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (n, int(adjacency[n].sum()) - 1, roots[n], roots[n] == n) for n in roots
    ]
    rows = [(n, vector.tolist(), int(labels[n])) for n, vector in enumerate(vectors)]
    return spark.createDataFrame(rows, VECTORS_SCHEMA).coalesce(2), expected


def test_recall_at_threshold_holds_across_dataset_sizes():
    first, second = make_pairs_with_cosine(0.93, 500, np.random.default_rng(1))
    for num_vectors in (10, 10**5, 10**9):
        hashes = StableHashes.tuned(0.93, 0.99, num_vectors)
        assert (hashes.keys(first) == hashes.keys(second)).any(axis=1).mean() > 0.97


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(2)
    vectors = np.concatenate(
        [
            *make_pairs_with_cosine(0.9301, 200, rng),
            *make_pairs_with_cosine(0.9299, 200, rng),
        ]
    )
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    result_df = near_duplicate_vectors(
        spark.createDataFrame(rows, VECTORS_SCHEMA)
    ).orderBy("vec_id")
    link_counts = np.array([row.n_links for row in result_df.collect()])
    assert (
        link_counts[:400].mean() > 0.95
        and link_counts.max() == 1
        and not link_counts[400:].any()
    )


def test_large_buckets_and_exact_duplicates_match_brute_force(spark, cluster_like):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 32))
    clustered = centres[rng.integers(0, 3, 200)] + rng.normal(
        scale=0.05, size=(200, 32)
    )
    vectors = np.concatenate(
        [clustered, centres[[0] * 60], centres * 3, rng.normal(size=(50, 32))]
    )
    vectors_df, expected = make_labelled_vectors_and_expected(spark, vectors, rng)
    assert_same_rows(near_duplicate_vectors(vectors_df, tile_size=10), expected)


def test_large_buckets_match_brute_force_when_dense_cluster_is_undetected(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "_SCOUTS", 1)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=32) + rng.normal(scale=0.05, size=(80, 32))
    vectors_df, expected = make_labelled_vectors_and_expected(spark, vectors, rng)
    assert_same_rows(near_duplicate_vectors(vectors_df, tile_size=10), expected)


def test_dense_cluster_is_compared_only_with_neighbouring_vectors(spark):
    rng = np.random.default_rng(5)
    centre = unit(rng.normal(size=(1, 64)))
    orthogonal = rng.normal(size=(610, 64))
    orthogonal = unit(orthogonal - orthogonal @ centre.T * centre)
    cosines = np.repeat([0.99, 0.94], [600, 10])[:, None]
    vectors = cosines * centre + np.sqrt(1 - cosines**2) * orthogonal
    vectors_df, expected = make_labelled_vectors_and_expected(spark, vectors, rng)
    with mock.patch.object(
        embeddings, "map_groups", wraps=embeddings.map_groups
    ) as map_groups_spy:
        # Bypass the cleanup decorator so the intermediate tables can be inspected.
        result_df = near_duplicate_vectors.__wrapped__(
            vectors_df, recall=1 - 1e-7, tile_size=20
        )
    assert_same_rows(result_df, expected)
    replication_df = (
        map_groups_spy.call_args.args[0]
        .filter("id < 600")
        .groupBy("id", "table")
        .count()
    )
    assert replication_df.agg({"count": "max"}).first()[0] == 1


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (None, [1.0, 2.0], 0)]
    rows += [(30, [1.0, 2.0], 0)] * 2 + [
        (31, [1e300, 2e300], 0),
        (32, [1.0, 2.0, 0.0], 0),
    ]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "'x' id", "'x' kept", "1 digest"
    )
    singletons = [(n, 0, n, True) for n in (*range(12), 20, 21, 32)]
    expected = [*singletons, (30, 1, 30, True), (31, 1, 30, False)]
    assert_same_rows(near_duplicate_vectors(vectors_df), expected)


def test_handles_empty_input(spark):
    assert (
        near_duplicate_vectors(spark.createDataFrame([], VECTORS_SCHEMA)).collect()
        == []
    )


def test_query_matches_brute_force(spark, small_data):
    ids, vectors, labels = zip(
        *queries.read_table(spark, small_data, "embeddings").collect()
    )
    unit_vectors = unit(np.array(vectors))
    labels = np.array(labels)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    result_df = queries.embedding_groups(spark, small_data).select("vec_id", "n_links")
    assert dict(result_df.collect()) == dict(zip(ids, adjacency.sum(axis=1) - 1))
