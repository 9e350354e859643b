import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.gram_counts import Sharding
from starmart.llm.kneser_ney import KneserNeyModel, estimate_discounts
from starmart.llm.quality import classify_quality
from starmart.llm.vocabulary import NUM_SHAPES, LargeVocabulary, Vocabulary
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    edge_case_rows,
    generate_words,
)

RNG = random.Random(1)
REFERENCE_CORPUS = [
    " ".join(generate_words(RNG, RNG.randint(0, 120), lang))
    for lang in ["aa"] * 70 + ["bb"] * 5
]


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, sentences, order, vocab_size):
        self.order, self.symbols = order, vocab_size
        counts = {
            order: Counter(
                ngram for sentence in sentences for ngram in self.grams(sentence)
            )
        }
        for n in range(order - 1, 0, -1):
            counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n, ngram_counts in counts.items():
            count_of_counts = Counter(ngram_counts.values())
            self.discounts[n] = (
                0,
                *estimate_discounts([count_of_counts[k] for k in (1, 2, 3, 4)]),
            )
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count

    def grams(self, sentence):
        padded = ["<s>"] * (self.order - 1) + sentence + ["</s>"]
        return list(zip(*(padded[n:] for n in range(self.order))))

    def probability(self, ngram):
        backoff_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / self.symbols
        )
        followers = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not followers:
            return backoff_prob
        count = followers.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(freq, 3)] for freq in followers.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            followers.values()
        )


@pytest.fixture(scope="module")
def model(spark):
    return KneserNeyModel.fit(documents(spark, REFERENCE_CORPUS), broadcast_words=150)


def test_discounts_match_hand_computed_values():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert estimate_discounts([3, 0, 0, 0]) == (0.5, 1.0, 1.5)


@pytest.mark.parametrize(
    "order, words, task_load",
    [(2, 150, 9999), (3, 9999, 40), (4, 150, 500), (8, 0, 500)],
)
def test_scores_match_reference_model(spark, cluster_like, order, words, task_load):
    model = KneserNeyModel.fit(
        documents(spark, REFERENCE_CORPUS), order, words, task_load
    )
    word_counts = Counter(" ".join(REFERENCE_CORPUS).split())
    vocabulary = Vocabulary([word for word in word_counts if word_counts[word] > 1])
    assert model.smoothing.per_rare_word == -math.log1p(
        [*word_counts.values()].count(1)
    )

    def encode(text):
        return vocabulary.symbols(text.split()).tolist()

    reference = ReferenceKneserNeyModel(
        list(map(encode, REFERENCE_CORPUS)), order, len(vocabulary) + 1
    )
    context = reference.grams(encode(REFERENCE_CORPUS[0]))[3][:-1]
    all_tokens = [*range(len(vocabulary)), "</s>"]
    assert sum(
        reference.probability((*context, token)) for token in all_tokens
    ) == pytest.approx(1)

    texts = [
        *REFERENCE_CORPUS[:3],
        " ".join(generate_words(random.Random(2), 300)),
        "ka",
        "",
        "NEW!! 12 %% " * 50,
    ]
    scored_df = model.score(documents(spark, texts), waves=2).orderBy("doc_id")
    expected = [
        sum(
            math.log(reference.probability(ngram))
            for ngram in reference.grams(encode(text))
        )
        + model.smoothing.per_rare_word
        * sum(symbol < NUM_SHAPES for symbol in encode(text))
        for text in texts
    ]
    assert [row.log_probability for row in scored_df.collect()] == pytest.approx(
        expected, rel=1e-12
    )


def test_repeated_word_outside_broadcast_vocabulary_outscores_oov_word_of_same_shape(
    spark,
):
    model = KneserNeyModel.fit(documents(spark, ["the cat the dog the cat the"]), 3, 1)
    scored_df = model.score(documents(spark, ["the cat", "the xqz"]), waves=1).orderBy(
        "doc_id"
    )
    known_log_prob, oov_log_prob = (row.log_probability for row in scored_df.collect())
    assert known_log_prob > oov_log_prob


@pytest.mark.parametrize("bits", [22, 40])
def test_ngrams_wider_than_63_bits_are_not_truncated(bits):
    symbols = np.random.default_rng(1).choice(
        [0, 1, 32, 256, 2 ** (bits - 1), 2**bits - 1], 500
    )
    sharding = Sharding.of(order=3, bits=bits, shards=7)
    restored = {}
    *_, ngrams = sharding.grams(symbols)
    for shard, packed in sharding.parcels(*np.unique(ngrams, return_counts=True)):
        keys, (counts,) = sharding.unwrap(packed)
        restored.update(zip(sharding.restore(shard, keys).tolist(), counts.tolist()))
    trigrams = list(zip(np.roll(symbols, 2), np.roll(symbols, 1), symbols))
    assert [restored[ngram] for ngram in ngrams.tolist()] == list(
        map(trigrams.count, trigrams)
    )


@pytest.mark.parametrize(
    "room, known", [(10, "a ö 語 dd"), (3, "a ö"), (1, "a"), (0, "")]
)
def test_vocabulary_keeps_repeated_words_without_splitting_frequency_ties(
    spark, room, known
):
    counts = {"a": 9, "ö": 5, "語": 2, "dd": 2, "once": 1}
    counts_df = spark.createDataFrame(
        [*counts.items()], "word string, uses long"
    ).coalesce(1)
    symbols = LargeVocabulary.of_repeated_words(counts_df, room).symbols(
        [*counts, "unseen"]
    )
    assert [
        word for word, symbol in zip(counts, symbols) if symbol >= NUM_SHAPES
    ] == known.split()
    assert len(set(symbols)) >= len(known.split()) + 1 and symbols[-1] == symbols[-2]


@given(
    st.lists(st.tuples(st.integers(0, 2**63 - 1), st.integers(0, 2**40)), min_size=1)
)
@settings(deadline=None)
def test_shard_serialization_round_trips_ngrams_and_values(pairs):
    sharding = Sharding(order=3, bits=21, shards=300)
    restored = []
    for shard, packed in sharding.parcels(*np.array(sorted(dict(pairs).items())).T):
        keys, (values,) = sharding.unwrap(packed)
        restored += zip(sharding.restore(shard, keys).tolist(), values.tolist())
    assert sorted(restored) == sorted(dict(pairs).items())


def test_high_frequency_word_does_not_skew_shards():
    symbols = np.random.default_rng(1).integers(200, 50_000, 100_000)
    symbols[::2] = 130
    sharding = Sharding(order=3, bits=16, shards=20)
    for ngrams in sharding.grams(symbols):
        sizes = [len(partition) for _, partition in sharding.deal(np.unique(ngrams))]
        assert len(sizes) == 20 and max(sizes) < 1.2 * min(sizes)


def test_scoring_preserves_extra_columns(odd_docs, model):
    rows = model.score(odd_docs, waves=1).collect()
    assert {row[name] for row in rows for name in CLASHING_COLUMNS} == {"mine"}
    assert len({row.log_probability for row in rows if row.doc_id in (4, 5)}) == 1


def test_rejects_highest_perplexity_decile_per_language(spark, model):
    rng = random.Random(3)
    langs = ["aa"] * 20 + ["bb"] * 20 + [None] * 10
    texts = [" ".join(generate_words(rng, 80, lang or "aa")) for lang in langs]
    corrupted_ids = range(0, 50, 10)
    for doc_id in corrupted_ids:
        texts[doc_id] = (
            texts[doc_id].upper().replace(" ", "!! ")
        )  # Simulate low-quality text.
    rows = classify_quality(documents(spark, texts, langs), model).collect()
    assert {row.doc_id for row in rows if not row.kept} == set(corrupted_ids)
    assert all(row.kept == (row.perplexity <= row.threshold) for row in rows)
    assert len({row.threshold for row in rows}) == 3


def test_handles_edge_case_rows(odd_docs):
    rows = classify_quality(
        odd_docs, KneserNeyModel.fit(odd_docs), quantile=1
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert {(row.doc_id, row.perplexity) for row in rows if not row.kept} == {
        (doc_id, None) for doc_id in (1, 2, 3)
    }


def test_handles_empty_input(spark, no_docs):
    uniform_model = KneserNeyModel.fit(no_docs)
    (row,) = uniform_model.score(documents(spark, ["a b"]), waves=1).collect()
    assert row.log_probability == pytest.approx(-3 * math.log(NUM_SHAPES + 1))
    assert classify_quality(no_docs, uniform_model).collect() == []


def test_query_agrees_with_quality_labels(spark, medium_data, duck):
    kept_by_id = dict(
        queries.perplexity_quality(spark, medium_data)
        .select("doc_id", "kept")
        .collect()
    )
    confusion = Counter(
        (label, kept_by_id[n])
        for n, label in duck("SELECT doc_id, quality FROM labels")
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, False] > confusion[0, True]
    )


def test_keeps_high_quality_held_out_documents(spark, medium_data):
    docs_df, labels_df = (
        queries.read_table(spark, medium_data, table)
        for table in ("documents", "labels")
    )
    train_df = docs_df.join(
        labels_df.filter("quality = 1 AND doc_id % 3 > 0"), "doc_id", "left_semi"
    )
    classified_df = classify_quality(docs_df, KneserNeyModel.fit(train_df)).join(
        labels_df, "doc_id"
    )
    confusion = Counter(
        classified_df.filter("doc_id % 3 = 0").select("quality", "kept").collect()
    )
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, False] > confusion[0, True]
    )
