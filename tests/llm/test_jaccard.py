import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from starmart.llm import jaccard, links, queries, voronoi
from starmart.llm.definitions import JACCARD_GROUPS_SQL
from starmart.llm.jaccard import near_duplicate_groups
from starmart.operators.relational import sum_measures
from starmart.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_words,
    brute_force_components,
)
from tests.support import assert_same_rows


def find_similar_pairs(sets, threshold):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def degrees(pairs):
    return Counter(node for pair in pairs for node in pair)


def make_overlapping_sets(rng, count):
    """Generate overlapping integer ranges, so that many links cross Voronoi cell boundaries."""
    starts = [rng.randrange(400) for _ in range(count)]
    return [set(range(start, start + rng.randint(45, 55))) for start in starts]


def brute_force_groups(texts):
    sets = [
        {tuple(t[n : n + 5]) for n in range(max(1, len(t) - 4))} - {()} for t in texts
    ]
    pairs = find_similar_pairs(sets, Fraction(4, 5))
    roots = brute_force_components(range(len(sets)), pairs)
    counts = degrees(pairs)
    return [
        (n, len(shingles), counts[n], roots[n], roots[n] == n)
        for n, shingles in enumerate(sets)
    ]


def test_query_matches_reference_sql(spark, medium_data, duck):
    assert_same_rows(
        queries.jaccard_groups(spark, medium_data), duck(JACCARD_GROUPS_SQL)
    )


@pytest.mark.parametrize("threshold", ["1/3", "4/5", "17/20", "19/20", "1"])
def test_recursive_partitioning_within_task_finds_each_link_once(threshold):
    sets = make_overlapping_sets(random.Random(2), 400)
    leaf = {
        "id": np.arange(400),
        "copies": np.ones(400),
        "visits": np.zeros(400, np.int64),
        "earlier": np.zeros((400, 0), np.int64),
        "elements": np.array([np.array(sorted(elements)) for elements in sets], object),
    }
    with mock.patch.object(voronoi, "_presence", wraps=voronoi._presence) as split_spy:
        ids, _, counts = voronoi._join_leaf(Fraction(threshold), leaf)
    assert dict(zip(ids, counts)) == degrees(
        find_similar_pairs(sets, Fraction(threshold))
    )
    assert split_spy.call_count > 1 or threshold == "1/3"


def test_recursive_partitioning_across_tasks_finds_each_link_once(spark, cluster_like):
    sets = make_overlapping_sets(random.Random(3), 300)
    rows = [
        ([0], n, 1, len(elements), sorted(elements)) for n, elements in enumerate(sets)
    ]
    schema = (
        "regions array<long>, id long, copies long, size long, elements array<long>"
    )
    members_df = materialize(spark.createDataFrame(rows, schema))
    threshold = Fraction(9, 10)
    with mock.patch.object(
        voronoi, "_enter_cells", wraps=voronoi._enter_cells
    ) as split_spy:
        summaries_df = voronoi.join_regions(members_df, threshold, task_load=20_000)
    link_counts = dict(sum_measures(summaries_df, ["id"], ["links"]).collect())
    assert split_spy.called and link_counts == degrees(
        find_similar_pairs(sets, threshold)
    )


def test_duplicates_chains_and_boilerplate_match_brute_force(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr(links, "EDGES_PER_TASK", 150)
    rng = random.Random(4)
    base_doc = generate_words(rng, 120)
    boilerplate = generate_words(rng, 40)
    chain = [generate_words(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    threshold_doc = [f"w{n}" for n in range(14)]
    texts = [
        *[base_doc] * 30,
        *(apply_random_edits(rng, base_doc, rng.randint(1, 4)) for _ in range(60)),
        *(
            boilerplate + generate_words(rng, rng.choice([0, 2, 5, 30, 200]))
            for _ in range(40)
        ),
        *chain,
        *(
            threshold_doc,
            threshold_doc[:12],
            threshold_doc[:10],
            ["a"],
            ["a"],
            ["a", "b"],
            [],
            [],
        ),
    ]
    rng.shuffle(texts)
    docs_df = documents(spark, [" ".join(words) for words in texts])
    assert_same_rows(
        near_duplicate_groups(docs_df, task_load=12_000), brute_force_groups(texts)
    )


def test_dense_cluster_and_long_revision_chain_avoid_all_pairs_join(spark):
    rng = random.Random(6)
    base_doc = generate_words(rng, 150)
    long_doc = [f"w{n}" for n in range(4000)]
    texts = [
        *(apply_random_edits(rng, base_doc, 1) for _ in range(400)),
        *(apply_random_edits(rng, base_doc, rng.randint(2, 4)) for _ in range(8)),
        *(long_doc[start : start + 54] for start in rng.sample(range(0, 2000, 2), 700)),
    ]
    texts += texts[::100]
    rng.shuffle(texts)
    docs_df = documents(spark, [" ".join(words) for words in texts])
    with (
        mock.patch.object(
            jaccard, "join_regions", wraps=voronoi.join_regions
        ) as join_spy,
        mock.patch.object(
            voronoi, "map_groups", wraps=voronoi.map_groups
        ) as map_groups_spy,
    ):
        # Bypass the cleanup decorator so the intermediate tables can be inspected.
        groups_df = jaccard._build_duplicate_groups.__wrapped__(
            docs_df, 5, 0.8, task_load=8_000
        )
    assert_same_rows(groups_df, brute_force_groups(texts))
    assert not join_spy.call_args.args[0].filter("size(regions) > 1").isEmpty()
    # Tiling the dense cluster alone would replicate each of its sets to 40 tasks.
    assert map_groups_spy.call_args.args[0].count() < 6 * len(texts)


def test_handles_edge_case_rows(odd_docs):
    groups = near_duplicate_groups(odd_docs).select("doc_id", "component_id").collect()
    assert sorted(groups) == list(
        {-9: -9, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7}.items()
    )


def test_handles_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []


def test_rejects_zero_threshold(no_docs):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(no_docs, threshold=0)
