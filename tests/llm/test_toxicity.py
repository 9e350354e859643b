import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.toxicity import (
    ExtremeValues,
    ToxicityModel,
    maximal_segments,
    score_toxicity,
)
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_words,
)

LABELS = "doc_id long, toxic int"

# Synthetic words that stand in for real insults.
TOXIC_WORDS = ["grobble", "snarfish", "blorth"]


def reference_maximal_segments(scores, offset=0):
    """Select the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    return [
        *reference_maximal_segments(scores[:a], offset),
        (offset + a, offset + b - 1, sum(scores[a:b])),
        *reference_maximal_segments(scores[b:], offset + b),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    clean_docs = [generate_words(rng, 80) for _ in range(300)]
    toxic_docs = [
        generate_words(rng, 40)
        + rng.choices(TOXIC_WORDS, k=2)
        + generate_words(rng, 40)
        for _ in range(50)
    ]
    duplicated_doc = generate_words(rng, 100) + ["harmless", *TOXIC_WORDS]
    toxic_docs += [apply_random_edits(rng, duplicated_doc, 1) for _ in range(40)]
    labels = [(n, int(n >= 300)) for n in range(390)] + [(0, None), (None, 1), (300, 0)]
    docs_df = documents(spark, [" ".join(words) for words in clean_docs + toxic_docs])
    return ToxicityModel.fit(docs_df, spark.createDataFrame(labels, LABELS))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=18))
def test_maximal_segments_match_reference(scores):
    assert maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores
    )


def test_p_values_are_calibrated_on_random_scores():
    rng = np.random.default_rng(2)
    segment_scores = [
        [s for *_, s in maximal_segments(rng.normal(-1, 1.4, 300))] for _ in range(600)
    ]
    null_dist = ExtremeValues.fit(np.concatenate(segment_scores), 600 * 300, 0.05)
    false_positive_rate = np.mean(
        [null_dist.p_value(max(scores), 300) <= 0.05 for scores in segment_scores]
    )
    assert 0.01 < false_positive_rate < 0.12


def test_detects_all_toxic_passages_in_long_text(model):
    filler = " ".join(generate_words(random.Random(3), 5000))
    text = f"{filler} Grobble, ka blorth! {filler} 😀 snarfish snarfishes {filler}"
    (score, clean_score), _, (passages, filler_passages) = model.judge([text, filler])
    assert [text[a:b] for a, b, *_ in passages] == [
        "Grobble, ka blorth",
        "snarfish snarfishes",
    ]
    assert score >= 0.7 and clean_score < 0.1 and not filler_passages


def test_benign_words_in_duplicated_toxic_text_are_not_learned_as_toxic(model):
    assert model.judge(["harmless " * 5])[0][0] < 0.1


def test_handles_edge_case_rows(odd_docs, model):
    rows = score_toxicity(odd_docs, model).collect()
    assert len(rows) == len(edge_case_rows())
    assert all(0 < row.score < 0.1 and row.passages == [] for row in rows)


def test_fits_on_edge_case_rows_with_single_class(spark, odd_docs):
    labels_df = spark.createDataFrame([(n, 0) for n in range(9)], LABELS)
    scores = ToxicityModel.fit(odd_docs, labels_df).judge(["", "grobble"])[0]
    assert scores[0] == scores[1] < 0.1


def test_handles_empty_input(spark, no_docs):
    empty_model = ToxicityModel.fit(no_docs, spark.createDataFrame([], LABELS))
    assert empty_model.judge(["grobble"])[0][0] < 0.1
    assert score_toxicity(no_docs, empty_model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, medium_data, duck):
    labels = dict(duck("SELECT doc_id, toxic FROM labels"))
    rows = queries.document_toxicity(spark, medium_data).filter("held_out").collect()
    confusion = Counter(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.7
    ), confusion
