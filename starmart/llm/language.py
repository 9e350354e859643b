"""Word-based language identification with backoff to progressively shorter character n-grams.

A word found in any language profile is scored by its log frequency in each language. Any other
word is scored by the mean log frequency of its longest known character n-grams. A text's score is
the sum over its words. (Based on Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language
Identification".)
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import Columns, annotate_texts, lengths_to_offsets
from starmart.llm.tables import sample_per_label
from starmart.llm.words import Words, to_code_points, count_words, letters, look_up
from starmart.operators.relational import sum_measures
from starmart.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# A feature missing from a language gets this fraction of the lowest frequency in any profile.
_UNSEEN_FEATURE_FACTOR = 0.2
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NgramProfile:
    """Log frequencies for n-grams of one length, with a row per key and a column per language."""

    keys: pd.Index
    log_frequencies: np.ndarray


@dataclass(frozen=True)
class LanguageProfiles:
    """A trained language identifier. Languages are sorted by descending training document count."""

    languages: list[str]
    words: dict[str, int]
    word_log_frequencies: np.ndarray
    grams: dict[int, NgramProfile]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        docs_per_language: int = 5_000,
        longest_gram: int = 4,
        profile_size: int = 20_000,
    ) -> "LanguageProfiles":
        """Train on ``(doc_id, text, lang)``, ignoring rows with a null ``lang``.

        Samples about ``docs_per_language`` whole documents per language. To bound the model size,
        each profile keeps the ``profile_size`` most frequent words and as many n-grams per length.
        """
        labelled = docs.select(
            "doc_id", "text", F.col("lang").cast("string").alias("label")
        )
        sample, doc_counts = sample_per_label(labelled, docs_per_language)
        with scratch_scope():
            word_counts = materialize(count_words(sample, letters))
            features = (
                _select_top_features(word_counts, longest_gram, profile_size)
                .toArrow()
                .to_pandas()
            )

        languages = [
            language for language in doc_counts if language in set(features["label"])
        ]
        tables = {
            length: _log_frequency_table(rows, languages)
            for length, rows in features.groupby("length")
        }
        vocabulary, word_log_frequencies = tables.pop(0, ([], np.zeros((0, 0))))
        ngram_profiles = {
            length: NgramProfile(
                pd.Index(_hash_ngrams("".join(ngrams), length)[::length]), table
            )
            for length, (ngrams, table) in tables.items()
        }
        word_index = {word: row for row, word in enumerate(vocabulary)}
        return cls(languages, word_index, word_log_frequencies, ngram_profiles)

    def identify(self, texts: Sequence[str]) -> Columns:
        """Return the predicted language of each text and a confidence between 0 and 1."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        words = Words.of(texts, letters())
        totals = words.totals(np.column_stack(self.score_words(words.vocabulary)))
        scores = totals[:, :-1]
        recognised_ratio = totals[:, -1] / np.maximum(words.counts, 1)
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts], bool)
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            posterior * recognised_ratio * has_letter,
        )

    def score_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's per-language scores and whether it or any of its n-grams is known."""
        rows = look_up(words, self.words)
        recognised = rows >= 0
        scores = self.word_log_frequencies.take(rows, axis=0) * recognised[:, None]
        for length in sorted(self.grams, reverse=True):
            pending = np.flatnonzero(~recognised)
            matched, mean_scores = self._score_grams(
                [words[i] for i in pending.tolist()], length
            )
            scores[pending[matched]], recognised[pending[matched]] = mean_scores, True
        return scores, recognised

    def _score_grams(
        self, words: list[str], length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and mean n-gram scores of words with known n-grams of this length."""
        padding = " " if length > 1 else ""
        profile = self.grams[length]
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2 * len(padding)
        word_indices = np.repeat(np.arange(len(words)), sizes)
        starts = np.flatnonzero(
            np.arange(len(word_indices)) + length
            <= lengths_to_offsets(sizes)[1:][word_indices]
        )
        keys = _hash_ngrams(padding + (2 * padding).join(words) + padding, length)
        rows = profile.keys.get_indexer(keys[starts])
        rows, word_indices = rows[rows >= 0], word_indices[starts[rows >= 0]]
        match_counts = np.bincount(word_indices, minlength=len(words))
        matched = np.flatnonzero(match_counts)
        sums = [
            np.bincount(word_indices, column[rows], len(words))
            for column in profile.log_frequencies.T
        ]
        return matched, np.column_stack(sums)[matched] / match_counts[matched, None]


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, based only on its full ``text``.

    ``score`` is the top language's posterior multiplied by the fraction of recognised words, so it
    is near 0 for a script not seen in training. Ties go to the language with more training
    documents. Texts that are null or have no letters get ``und`` with score 0, as do all texts if
    the profiles are empty. Duplicate rows and null ids get no special handling.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    schema = "lang_pred string, score double"
    return annotate_texts(
        docs, lambda texts: broadcast_profiles.value.identify(texts), schema
    )


def drop_unidentified(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language is identified with at least ``min_score``, unchanged.

    If the profiles are empty, only texts with no letters are dropped.
    """
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), profiles
    )
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions.where(is_identified).select("row.*")


def _select_top_features(
    word_counts: DataFrame, longest_gram: int, profile_size: int
) -> DataFrame:
    """Return ``(label, length, feature, frequency)`` for each profile's most frequent features.

    Length 0 denotes whole words. Spaces mark word boundaries in n-grams of two or more characters.
    """
    with_lengths = word_counts.withColumn(
        "length", F.explode(F.lit(list(range(longest_gram + 1))))
    )
    padded = F.when(F.col("length") > 1, F.format_string(" %s ", "word")).otherwise(
        F.col("word")
    )
    ngrams = [
        F.when(
            F.col("length") == n,
            F.regexp_extract_all(padded, F.lit(f"(?=(.{{{n}}}))."), 1),
        )
        for n in range(1, longest_gram + 1)
    ]
    features = with_lengths.withColumn(
        "feature", F.explode(F.coalesce(*ngrams, F.array("word")))
    )
    counts = materialize(
        sum_measures(features, ["label", "length", "feature"], ["uses"])
    )

    # Derive each cutoff from a histogram of the counts, so no task has to rank an entire profile.
    bucket = F.col("uses") * 256 + F.pmod(F.xxhash64("feature"), F.lit(256))
    bucketed = counts.withColumn("level", bucket)
    histogram = bucketed.groupBy("label", "length", "level").agg(
        F.count("*").alias("features"), F.sum("uses").alias("uses")
    )
    profile_window = Window.partitionBy("label", "length").orderBy(F.desc("level"))
    ranked = histogram.withColumn(
        "fits", F.sum("features").over(profile_window) <= profile_size
    )
    cutoffs = ranked.groupBy("label", "length").agg(
        F.min(F.when(F.col("fits"), F.col("level"))).alias("cutoff"),
        F.sum("uses").alias("total"),
    )
    top_features = bucketed.join(F.broadcast(cutoffs), ["label", "length"]).where(
        "level >= cutoff"
    )
    return top_features.selectExpr(
        "label", "length", "feature", "uses / total AS frequency"
    )


def _log_frequency_table(
    rows: pd.DataFrame, languages: list[str]
) -> tuple[list[str], np.ndarray]:
    feature_indices, features = pd.factorize(rows["feature"], sort=True)
    table = np.full(
        (len(features), len(languages)),
        rows["frequency"].min() * _UNSEEN_FEATURE_FACTOR,
    )
    table[feature_indices, pd.Index(languages).get_indexer(rows["label"])] = rows[
        "frequency"
    ]
    return list(features), np.log(table).astype(np.float32)


def _hash_ngrams(text: str, length: int) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` characters starting at each position in the text."""
    code_points = to_code_points(text + " " * length)
    hashes = np.zeros(len(text), np.uint64)
    for offset in range(length):
        hashes = (
            hashes * _NGRAM_HASH_MULTIPLIER + code_points[offset : offset + len(text)]
        )
    return hashes
