"""Toxic passage detection using maximal scoring segments.

Each word is scored by its log-odds ratio between toxic and clean text, with a Dirichlet prior
(Monroe et al., "Fightin' Words"). Neutral words score slightly below zero. A linear scan finds all
maximal scoring segments (Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring
Subsequences"), so a short insult in a long text is not averaged away.

In clean text of n words, about ``rate * n * exp(-decay * s)`` segments score s or more, so the
maximum follows a Gumbel distribution. Both parameters are fitted on clean documents and determine
which passages are significant. The Karlin-Altschul sum statistic combines a document's passages
into one p-value, and logistic regression maps that to the probability of a toxic label.
All calibration uses out-of-fold scores.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import Columns, annotate_texts, map_batches, iter_text_slices
from starmart.llm.tables import join_labels, sample_per_label
from starmart.llm.words import (
    Words,
    count_words,
    letters_and_digits,
    look_up,
    shingle_sets,
)
from starmart.operators.relational import sum_measures
from starmart.sources.scratch import materialize, scratch_scope

_FOLDS = 5
_NUM_MINHASHES = 12
_STEM_LENGTH = 5
# The prior is the pooled word distribution, weighted by this fraction of the total word count.
_PRIOR_WEIGHT = 0.01
_MIN_LOG_ODDS = 1.0
# Critical value of the likelihood-ratio test at p = 1e-5.
_MIN_SIGNIFICANCE_SCORE = 19.5
_MIN_DRIFT = 1e-3

_SCHEMA = (
    "score double, p_value double, "
    "passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"
)


class Segment(NamedTuple):
    """A text span ``start:end`` in code points, with the sum of its word scores."""

    start: int
    end: int
    log_odds: float


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Find all maximal scoring segments as ``(first, last, total)``, in order, in linear time."""
    cum_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive = np.flatnonzero(scores > 0)
    # Each candidate holds its first and last index, the cumulative sums before and after it, and
    # the stack index of the nearest earlier candidate that starts from a lower sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for last, low, high in zip(
        positive.tolist(), cum_sums[positive], cum_sums[positive + 1]
    ):
        first, prev_idx = last, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= low:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= high:
                break
            merge_idx = prev_idx
            first, _, low, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, last, low, high, prev_idx))
    return [(first, last, float(high - low)) for first, last, low, high, _ in stack]


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of discriminative words, with stems such as "idiot-" as a fallback.

    The last entry of ``log_odds`` is the default for out-of-vocabulary words.
    """

    words: dict[str, int]
    log_odds: np.ndarray

    @classmethod
    def from_counts(
        cls, words: np.ndarray, term_freq: np.ndarray, doc_freq: np.ndarray
    ) -> "Lexicon":
        """Build a lexicon from clean and toxic counts: one row per word, then a row of totals.

        A word is selected if its absolute log-odds are large and statistically significant. The
        test uses document frequency rather than term frequency, so a single text cannot make a
        word significant by repeating it.
        """
        pooled = term_freq.sum(axis=1, keepdims=True)
        probs = (term_freq + _PRIOR_WEIGHT * pooled).clip(1e-9)
        probs = probs[:-1] / probs[-1]
        log_odds = np.log(probs[:, 1] / probs[:, 0])

        expected = (
            doc_freq[:-1].sum(axis=1, keepdims=True)
            * doc_freq[-1]
            / max(doc_freq[-1].sum(), 1)
        )
        g_stat = 2 * (
            doc_freq[:-1] * np.log(doc_freq[:-1].clip(1) / expected.clip(1e-9))
        ).sum(axis=1)
        selected = (g_stat >= _MIN_SIGNIFICANCE_SCORE) & (
            np.abs(log_odds) >= _MIN_LOG_ODDS
        )

        clean_oov_prob, toxic_oov_prob = (1 - probs[selected].sum(axis=0)).clip(1e-9)
        oov_log_odds = min(math.log(toxic_oov_prob / clean_oov_prob), -_MIN_DRIFT)
        word_to_idx = {word: idx for idx, word in enumerate(words[selected])}
        return cls(word_to_idx, np.append(log_odds[selected], oov_log_odds))

    def segments(self, texts: Sequence[str]) -> Iterator[tuple[int, list[Segment]]]:
        """Yield the word count and maximal scoring segments of each text."""
        words = Words.of(texts, letters_and_digits())
        word_idx = look_up(words.vocabulary, self.words)
        stem_idx = look_up(
            [word[:_STEM_LENGTH] + "-" for word in words.vocabulary], self.words
        )
        scores = self.log_odds[np.where(word_idx >= 0, word_idx, stem_idx)][words.codes]
        for start, stop in pairwise(words.bounds.tolist()):
            text_segments = [
                Segment(
                    int(words.starts[start + first]),
                    int(words.ends[start + last]),
                    total,
                )
                for first, last, total in maximal_segments(scores[start:stop])
            ]
            yield stop - start, text_segments


@dataclass(frozen=True)
class ExtremeValues:
    """The null distribution of segment scores, fitted on clean text."""

    rate: float
    decay: float
    significance: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, num_words: int, significance: float
    ) -> "ExtremeValues":
        """Fit the distribution to all segment scores from ``num_words`` words of clean text.

        Smoothing adds one pseudo-segment of score 1 and 100 extra words. This reflects the
        theoretical decay of 1 for log-odds and keeps the fit defined when there are no segments.
        """
        num_segments = len(scores) + 1
        return cls(
            num_segments / (num_words + 100),
            num_segments / (scores.sum() + 1),
            significance,
        )

    def normalised(self, score: float, num_words: int) -> float:
        """Return -log of the expected number of segments reaching ``score`` in a clean text."""
        return self.decay * score - math.log(self.rate * num_words)

    def p_value(self, score: float, num_words: int) -> float:
        """Return the probability that any segment reaches ``score`` in a clean text this long."""
        return -math.expm1(-math.exp(-self.normalised(score, num_words)))

    def evidence(self, scores: Sequence[float], num_words: int) -> float:
        """Return a text's -log p-value, from its best segment or all significant ones combined."""
        if not len(scores):
            return 0.0
        best = self.normalised(max(scores), num_words)
        single_evidence = (
            best if best > 30 else -math.log(self.p_value(max(scores), num_words))
        )
        significant = [
            s for s in scores if self.p_value(s, num_words) <= self.significance
        ]
        count = len(significant)
        total = sum(self.normalised(s, num_words) for s in significant)
        if count < 2 or total <= 0:
            return single_evidence
        log_factorials = math.lgamma(count + 1) + math.lgamma(count)
        return max(
            single_evidence, total - (count - 1) * math.log(total) + log_factorials
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity lexicon and its calibration parameters."""

    lexicon: Lexicon
    extremes: ExtremeValues
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        docs_per_class: int = 20_000,
        max_words: int = 100_000,
        significance: float = 0.05,
    ) -> "ToxicityModel":
        """Train on ``(doc_id, text)`` and ``(doc_id, toxic)``, where ``toxic`` is 0 or 1.

        Samples about ``docs_per_class`` whole documents per class and selects the lexicon from the
        ``max_words`` words with the highest toxic document frequency. Null labels are ignored and
        conflicting labels resolve to 1. If either class is missing, all texts get the same score.
        """
        is_toxic = F.bool_or(F.col("toxic") == 1).cast("int")
        doc_labels = labels.groupBy("doc_id").agg(is_toxic.alias("label"))
        with scratch_scope():
            sampled_labels, class_counts = sample_per_label(
                materialize(doc_labels), docs_per_class
            )
            sample = _deduplicate_by_minhash(
                join_labels(docs.select("doc_id", "text"), sampled_labels)
            )
            words, term_freq, doc_freq = _counts_by_fold(sample, max_words)
            fold_lexicons = [
                Lexicon.from_counts(
                    words,
                    term_freq.sum(1) - term_freq[:, n],
                    doc_freq.sum(1) - doc_freq[:, n],
                )
                for n in range(_FOLDS)
            ]
            out_of_fold = _score_out_of_fold(sample, fold_lexicons)

        toxic = out_of_fold["label"].to_numpy() == 1
        lengths = out_of_fold["words"].to_numpy()
        scores = out_of_fold["scores"].to_numpy()
        clean_scores = np.concatenate([np.zeros(0), *scores[~toxic]])
        extremes = ExtremeValues.fit(clean_scores, lengths[~toxic].sum(), significance)
        evidence = np.array([extremes.evidence(*doc) for doc in zip(scores, lengths)])
        # The classes were sampled at different rates; weights restore their true proportions.
        weights = [
            max(1.0, class_counts.get(label, 0) / docs_per_class) for label in (0, 1)
        ]
        coefs = _fit_logistic(
            np.log1p(evidence), toxic, np.take(weights, toxic.astype(int))
        )
        return cls(
            Lexicon.from_counts(words, term_freq.sum(1), doc_freq.sum(1)),
            extremes,
            *coefs,
        )

    def judge(self, texts: Sequence[str]) -> Columns:
        """Return the toxicity score, p-value and significant passages of each text."""
        evidence, passages = np.zeros(len(texts)), []
        for i, (num_words, segments) in enumerate(self.lexicon.segments(texts)):
            evidence[i] = self.extremes.evidence(
                [seg.log_odds for seg in segments], num_words
            )
            scored = (
                (*seg, self.extremes.p_value(seg.log_odds, num_words))
                for seg in segments
            )
            passages.append(
                [seg for seg in scored if seg[-1] <= self.extremes.significance]
            )
        scores = _sigmoid(self.intercept + self.slope * np.log1p(evidence))
        return scores, np.exp(-evidence), passages


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``p_value`` and ``passages`` columns, computed from ``text`` only.

    ``passages`` lists all significant segments in order, with zero-based ``start`` and ``end`` code
    point offsets, ``log_odds`` and ``p_value``. Ties go to the shortest segment. A text that is
    null or has no words gets no passages and the minimum score. Duplicate rows and null IDs are
    scored like any other row, and an empty input gives an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate_texts(
        docs, lambda texts: broadcast_model.value.judge(texts), _SCHEMA
    )


def _deduplicate_by_minhash(labelled_docs: DataFrame) -> DataFrame:
    """Drop exact and near duplicates within each label, returning ``(doc_id, fold, label, text)``.

    A document is kept if it has the lowest ``doc_id`` for most of its MinHash values. Duplicates
    would otherwise make every word of a repeated text look significant.
    """

    def compute_minhashes(texts: list[str]) -> Columns:
        return [[shingles[:_NUM_MINHASHES] for shingles in shingle_sets(texts, 4)]]

    hashed = annotate_texts(
        labelled_docs, compute_minhashes, "hashes array<long>"
    ).select(
        "label",
        F.struct("doc_id", F.size("hashes").alias("held")).alias("holder"),
        F.explode("hashes").alias("hash"),
    )
    first_docs = (
        hashed.groupBy("label", "hash")
        .agg(F.min("holder").alias("first"))
        .select("first.*")
    )
    unique_ids = (
        first_docs.groupBy("doc_id", "held")
        .count()
        .filter("2 * count > held")
        .select("doc_id")
    )
    deduplicated = join_labels(labelled_docs, materialize(unique_ids), "left_semi")
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(_FOLDS)).cast("int")
    return materialize(
        deduplicated.select("doc_id", fold.alias("fold"), "label", "text")
    )


def _counts_by_fold(sample: DataFrame, max_words: int) -> tuple[np.ndarray, ...]:
    """Return candidate words and stems with their term and document frequencies by fold and class.

    The last row of each frequency array holds the totals.
    """
    fold_label = (2 * F.col("fold") + F.col("label")).alias("label")
    word_counts = materialize(
        count_words(sample.select(fold_label, "text"), letters_and_digits)
    )
    stem = F.concat(F.substring("word", 1, _STEM_LENGTH), F.lit("-"))
    stem_counts = word_counts.filter(F.length("word") > _STEM_LENGTH).withColumn(
        "word", stem
    )
    counts = word_counts.unionByName(stem_counts)

    toxic_counts = sum_measures(
        counts.filter("label % 2 = 1"), ["word"], ["texts"]
    ).filter("texts > 1")
    candidates = (
        toxic_counts.orderBy(F.desc("texts"), "word").limit(max_words).select("word")
    )
    selected = counts.join(F.broadcast(candidates), "word")
    freqs = (
        sum_measures(selected, ["word", "label"], ["uses", "texts"])
        .toArrow()
        .sort_by("word")
    )
    totals = sum_measures(word_counts, ["label"], ["uses", "texts"]).toArrow()
    words = freqs["word"].combine_chunks().dictionary_encode()

    def to_dense(measure: str) -> np.ndarray:
        values = np.zeros((len(words.dictionary) + 1, 2 * _FOLDS))
        values[words.indices.to_numpy(), freqs["label"].to_numpy()] = freqs[
            measure
        ].to_numpy()
        values[-1, totals["label"].to_numpy()] = totals[measure].to_numpy()
        return values.reshape(-1, _FOLDS, 2)

    return (
        words.dictionary.to_numpy(zero_copy_only=False),
        to_dense("uses"),
        to_dense("texts"),
    )


def _score_out_of_fold(sample: DataFrame, fold_lexicons: list[Lexicon]) -> pa.Table:
    """Return each document's ``label``, word count (``words``) and out-of-fold ``scores``."""
    broadcast_lexicons = sample.sparkSession.sparkContext.broadcast(fold_lexicons)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for fold, lexicon in enumerate(broadcast_lexicons.value):
                held_out = batch.filter(batch["fold"].to_numpy() == fold)
                for rows, texts in iter_text_slices(held_out["text"]):
                    results = list(lexicon.segments(texts))
                    scores = [
                        [seg.log_odds for seg in segments] for _, segments in results
                    ]
                    yield held_out["doc_id"][rows], held_out["label"][rows], [
                        n for n, _ in results
                    ], scores

    schema = "doc_id long, label int, words long, scores array<double>"
    return map_batches(sample, score_batches, schema).toArrow().sort_by("doc_id")


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def _fit_logistic(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit an intercept and non-negative slope. A weak prior keeps them finite on separable data."""
    prior, precision = np.array([-3.0, 2.0]), 0.1
    design = np.column_stack([np.ones(len(x)), x])
    # Unlike Newton steps, steps that use this upper bound on the Hessian always improve the fit.
    step = np.linalg.inv((design.T * weights) @ design / 4 + precision * np.eye(2))
    coefs = prior
    for _ in range(500):
        residuals = weights * (y - _sigmoid(design @ coefs))
        coefs = coefs + step @ (residuals @ design - precision * (coefs - prior))
    return float(coefs[0]), max(0.0, float(coefs[1]))
