import random
from collections import Counter

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.mixing import (
    DomainClassifier,
    Mixture,
    add_sampling_rates,
    resample,
    temperature_targets,
)
from tests.llm.corpora import SYLLABLES, documents, edge_case_rows, generate_words


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus of three domains of different sizes, plus unlabelled texts mixing two of them."""
    rng = random.Random(1)
    langs = ["aa"] * 300 + ["bb"] * 80 + ["cc"] * 40
    texts = [generate_words(rng, rng.randint(5, 60), lang) for lang in langs]
    texts += [
        generate_words(rng, 10, "aa") + generate_words(rng, rng.randint(5, 20), "bb")
        for _ in range(100)
    ]
    return documents(spark, [" ".join(words) for words in texts], langs + [None] * 100)


@pytest.fixture(scope="module")
def classifier(corpus):
    return DomainClassifier.fit(
        corpus.filter("doc_id % 2 = 0").withColumnRenamed("lang", "domain")
    )


def token_matrix(rows):
    return np.array(
        [[row.n_tokens * row.posteriors[d] for row in rows] for d in SYLLABLES]
    )


def test_meets_feasible_targets(corpus, classifier):
    mixture = Mixture.fit(
        corpus, classifier, {"aa": 2, "bb": 2, "cc": 1}, total_tokens=10_000
    )
    rows = add_sampling_rates(corpus, mixture).collect()
    held_out = [row for row in rows if row.lang and row.doc_id % 2]
    assert np.mean([row.posteriors[row.lang] > 0.5 for row in held_out]) > 0.97
    assert sum(0.1 < row.posteriors["aa"] < 0.9 for row in rows) > 20

    tokens = token_matrix(rows)
    targets = [4000, 4000, 2000]
    assert tokens @ [row.rate for row in rows] == pytest.approx(targets, abs=1.01)
    assert tokens @ [row.copies for row in rows] == pytest.approx(targets, rel=0.2)
    sampled_counts = Counter(row.doc_id for row in resample(corpus, mixture).collect())
    assert sampled_counts == Counter({row.doc_id: row.copies for row in rows})


def test_infeasible_targets_yield_least_squares_optimum(corpus, classifier):
    mixture = Mixture.fit(
        corpus, classifier, {"bb": 1, "cc": 3}, max_rate=2, max_steps=15
    )
    rows = add_sampling_rates(corpus, mixture).collect()
    tokens = token_matrix(rows)
    rates = np.array([row.rate for row in rows])
    scale = tokens.sum(axis=1) ** -0.5
    matrix = tokens * scale[:, None]
    targets = np.array([*mixture.wanted.values()]) * scale
    optimum = np.ones(len(rows))
    for _ in range(100):
        for n, column in enumerate(matrix.T):
            optimum[n] = np.clip(
                optimum[n] - column @ (matrix @ optimum - targets) / (column @ column),
                0,
                2,
            )
    assert rates.min() == 0 and rates.max() == 2
    assert np.sum((matrix @ rates - targets) ** 2) < 1.01 * np.sum(
        (matrix @ optimum - targets) ** 2
    )


@pytest.mark.parametrize("targets", [{"zz": 1}, {"aa": -1, "bb": 2}, {}])
def test_rejects_invalid_weights(corpus, classifier, targets):
    with pytest.raises(ValueError):
        Mixture.fit(corpus, classifier, targets)


def test_temperature_targets():
    weights = temperature_targets(0.5, {"junk": 0.1})(
        {"a": 900, "b": 100, "junk": 500, "absent": 0}
    )
    assert weights == pytest.approx({"a": 0.675, "b": 0.225, "junk": 0.1})


def test_handles_edge_case_rows(odd_docs, classifier):
    rows = add_sampling_rates(
        odd_docs, Mixture.fit(odd_docs, classifier, temperature_targets(1))
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert all(row.copies == (row.doc_id not in (1, 2, 3)) for row in rows)


def test_handles_empty_input(corpus, no_docs):
    empty_model = DomainClassifier.fit(no_docs.withColumnRenamed("lang", "domain"))
    assert (
        resample(
            corpus, Mixture.fit(corpus, empty_model, temperature_targets(0.5))
        ).count()
        == corpus.count()
    )
    assert (
        resample(
            no_docs, Mixture.fit(no_docs, empty_model, temperature_targets(0.5))
        ).collect()
        == []
    )


def test_query_samples_low_quality_text_at_target_share(spark, medium_data):
    rows = queries.mixture_rates(spark, medium_data).collect()
    low_quality_tokens = sum(
        row.rate * row.n_tokens * row.posteriors[queries.LOW_QUALITY] for row in rows
    )
    assert low_quality_tokens / sum(row.n_tokens for row in rows) == pytest.approx(
        0.05, abs=2e-4
    )
