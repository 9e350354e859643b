"""Fixed-size vocabularies: frequent words get their own ID, all others are encoded by shape."""

import sys
from collections.abc import Sequence
from functools import cache
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import lengths_to_offsets
from starmart.llm.words import SCRIPT_CODE_POINTS, to_code_points, look_up
from starmart.operators.numbering import number_rows
from starmart.operators.relational import sum_measures

# A word's shape is a bitmask of the character classes it contains.
_LETTER, _INITIAL_CAPITAL, _CAPITAL, _DIGIT, _PAUSE, _OUTCRY, _SIGN = (
    1 << n for n in range(7)
)

NUM_SHAPES = 2 * _SIGN
"""Symbol IDs below this value are word shapes; the rest are vocabulary words."""

_SPARK_HASH_SEED = 42


class Vocabulary:
    """Maps words to symbol IDs, preserving case and punctuation."""

    def __init__(self, words: Sequence[str]):
        self._symbols = {word: symbol for symbol, word in enumerate(words, NUM_SHAPES)}

    @classmethod
    def most_used(cls, counts: DataFrame, size: int) -> "Vocabulary":
        """Build a vocabulary of the top ``size`` words by ``uses``.

        Words that occur once are excluded so that they provide training data for shapes.
        """
        repeated = sum_measures(counts, ["word"], ["uses"]).where("uses > 1")
        top_words = repeated.orderBy(F.desc("uses"), "word").limit(size)
        return cls(sorted(top_words.toArrow()["word"].to_pylist()))

    def __len__(self) -> int:
        return NUM_SHAPES + len(self._symbols)

    def symbols(self, words: Sequence[str]) -> np.ndarray:
        """Return the symbol ID of each word. Words must be non-empty."""
        symbol_ids = look_up(words, self._symbols)
        return np.where(symbol_ids >= 0, symbol_ids, _word_shapes(words))


class LargeVocabulary:
    """Maps millions of words to symbol IDs by 64-bit hash, in descending order of frequency."""

    def __init__(self, hashes: np.ndarray, min_count: int):
        self._hashes = pd.Index(hashes).unique()
        self.least_uses = min_count

    @classmethod
    def of_repeated_words(cls, counts: DataFrame, max_size: int) -> "LargeVocabulary":
        """Build a vocabulary from materialized counts with one row per ``word``.

        Words need at least two ``uses``, and the cutoff is raised as needed to fit ``max_size``.
        The cutoff comes from a histogram of the counts, so no task has to rank the words.
        :meth:`overflow` assigns IDs to the repeated words below it.
        """
        histogram = counts.where("uses > 1").groupBy("uses").count().toArrow()
        histogram = histogram.sort_by([("uses", "descending")])
        overflow_counts = histogram["uses"].to_numpy()[
            histogram["count"].to_numpy().cumsum() > max_size
        ]
        min_count = int(overflow_counts.max(initial=1)) + 1
        frequent_words = counts.where(F.col("uses") >= min_count)
        words = frequent_words.select(
            "uses", F.xxhash64("word").alias("hash")
        ).toArrow()
        ranked = words.sort_by([("uses", "descending"), ("hash", "ascending")])
        return cls(ranked["hash"].to_numpy(), min_count)

    @property
    def overflows(self) -> bool:
        """Whether the size limit excluded any repeated words."""
        return self.least_uses > 2

    def overflow(self, counts: DataFrame) -> DataFrame:
        """Assign each repeated ``word`` that did not fit a ``symbol`` after the in-memory IDs."""
        excluded = counts.where(F.col("uses").between(2, self.least_uses - 1)).select(
            "word", "uses"
        )
        ranked = number_rows(excluded, [F.desc("uses"), "word"], "rank")
        return ranked.select("word", (F.col("rank") + (len(self) - 1)).alias("symbol"))

    def __len__(self) -> int:
        return NUM_SHAPES + len(self._hashes)

    def symbols(self, words: Sequence[str]) -> np.ndarray:
        """Return the symbol ID of each word. Words must be non-empty."""
        hashes = map(
            xxhash.xxh64_intdigest, map(str.encode, words), repeat(_SPARK_HASH_SEED)
        )
        indices = self._hashes.get_indexer(
            np.fromiter(hashes, np.uint64).view(np.int64)
        )
        symbol_ids = indices + NUM_SHAPES
        oov_indices = np.flatnonzero(indices < 0)
        symbol_ids[oov_indices] = _word_shapes([words[i] for i in oov_indices.tolist()])
        return symbol_ids


def _word_shapes(words: Sequence[str]) -> np.ndarray:
    classes = _character_classes().take(to_code_points("".join(words)))
    starts = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))[:-1]
    classes[starts[classes[starts] == _CAPITAL]] = _INITIAL_CAPITAL
    return np.bitwise_or.reduceat(classes, starts)


@cache
def _character_classes() -> np.ndarray:
    def classify(character: str) -> int:
        if character.isalpha():
            return _CAPITAL if character.isupper() else _LETTER
        if character.isdigit():
            return _DIGIT
        if character in ".,;:-'\"()":
            return _PAUSE
        return _OUTCRY if character in "!?" else _SIGN

    classes = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
    classes[:SCRIPT_CODE_POINTS] = [
        classify(chr(code)) for code in range(SCRIPT_CODE_POINTS)
    ]
    return classes
