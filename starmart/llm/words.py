"""Vectorized tokenization and word counts by label.

An *alphabet* is a lookup array that maps every code point to its normalised form, or to a space if
it is a word delimiter.
"""

import sys
import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from starmart.llm.batches import (
    Columns,
    map_batches,
    lengths_to_offsets,
    iter_text_slices,
)
from starmart.operators.relational import sum_measures

SPACE = ord(" ")

SCRIPT_CODE_POINTS = 0x40000
"""All letters and digits are in the first four Unicode planes."""


@cache
def as_written() -> np.ndarray:
    """Return an alphabet that splits on ASCII whitespace only and applies no case folding."""
    alphabet = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    alphabet[0x09:0x0E] = SPACE
    return alphabet


@cache
def ascii_lowered() -> np.ndarray:
    """Return the :func:`as_written` alphabet with A-Z lowercased."""
    alphabet = as_written().copy()
    alphabet[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    return alphabet


@cache
def letters() -> np.ndarray:
    """Return a lowercase alphabet of Unicode letters and combining marks."""
    return _build_lowercase_alphabet("LM")


@cache
def letters_and_digits() -> np.ndarray:
    """Return the :func:`letters` alphabet extended with numeric characters."""
    return _build_lowercase_alphabet("LMN")


def _build_lowercase_alphabet(categories: str) -> np.ndarray:
    alphabet = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    alphabet[:SCRIPT_CODE_POINTS] = [
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in categories
            else SPACE
        )
        for character in map(chr, range(SCRIPT_CODE_POINTS))
    ]
    return alphabet


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def look_up(keys: Sequence[str], mapping: Mapping[str, int]) -> np.ndarray:
    """Return the value of each key in ``mapping``, or -1 if it is missing."""
    return np.fromiter(map(mapping.get, keys, repeat(-1)), np.int64, len(keys))


def encode_spans(code_points: np.ndarray, offsets: np.ndarray) -> pa.DictionaryArray:
    """Dictionary-encode the consecutive spans of code points delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets * code_points.itemsize),
        pa.py_buffer(code_points),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as flat, dictionary-encoded arrays."""

    vocabulary: list[str]
    """The distinct words. Per-word values are computed once here and gathered using ``codes``."""
    codes: np.ndarray
    """The vocabulary index of each word."""
    bounds: np.ndarray
    """Text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""
    starts: np.ndarray
    """The zero-based start offset of each word within its text, in code points."""
    ends: np.ndarray
    """The exclusive end offset of each word, in code points."""

    @classmethod
    def of(cls, texts: Sequence[str], alphabet: np.ndarray) -> "Words":
        """Normalise and tokenize the texts using ``alphabet``."""
        normalised = alphabet.take(to_code_points(f" {' '.join(texts)} "))
        in_word = normalised != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = edges[0::2], edges[1::2]
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        bounds = np.searchsorted(starts, text_offsets)

        in_word[ends] = (
            True  # Keep one trailing space per word to split the vocabulary on below.
        )
        encoded = encode_spans(
            normalised[in_word], lengths_to_offsets(ends - starts + 1)
        )
        distinct = encoded.dictionary
        vocab_bytes = bytes(distinct.buffers()[2] or b"")[
            : distinct.total_values_length
        ]
        vocabulary = vocab_bytes.decode("utf-32-le").split(" ")[:-1]

        offsets = np.repeat(text_offsets[:-1], np.diff(bounds))
        return cls(
            vocabulary,
            encoded.indices.to_numpy(),
            bounds,
            starts - offsets,
            ends - offsets,
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one row per vocabulary entry) over the words of each text."""
        totals = np.zeros((len(self.counts), values.shape[1]))
        for i, (start, stop) in enumerate(pairwise(self.bounds.tolist())):
            totals[i] = values.take(self.codes[start:stop], axis=0).sum(
                axis=0, dtype=float
            )
        return totals


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit values."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def distinct_values(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct integers. Much faster than ``np.unique`` for wide integers."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def shingle_sets(texts: Sequence[str], shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words, as sorted 64-bit hashes.

    Texts are tokenized with :func:`ascii_lowered`. A text shorter than ``shingle_size`` produces
    a single shingle, and a text with no words produces none.
    """
    words = Words.of(texts, ascii_lowered())
    word_bytes = map(str.encode, words.vocabulary)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        words.codes
    ]
    words_remaining = words.bounds[1:][words.owners] - np.arange(len(hashes)) - 1
    shingles = hashes
    for step in range(1, shingle_size):
        extended = mix_hashes(shingles) + np.roll(hashes, -step)
        shingles = np.where(words_remaining >= step, extended, shingles)
    shingles = shingles.view(np.int64)
    return [
        distinct_values(shingles[start:stop][: max(1, stop - start - shingle_size + 1)])
        for start, stop in pairwise(words.bounds.tolist())
    ]


def count_words(
    labelled_docs: DataFrame, alphabet: Callable[[], np.ndarray]
) -> DataFrame:
    """Count words by label in ``(label, text)`` rows.

    Returns the term frequency (``uses``) and document frequency (``texts``) per ``(label, word)``.
    """

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                labels = batch["label"][rows].dictionary_encode()
                label_codes = labels.indices.to_numpy().astype(np.int64)
                words = Words.of(texts, alphabet())
                vocab_size = max(1, len(words.vocabulary))
                label_word_keys = label_codes[words.owners] * vocab_size + words.codes
                keys, term_freq = np.unique(label_word_keys, return_counts=True)
                text_idx, codes = np.divmod(
                    distinct_values(words.owners * vocab_size + words.codes), vocab_size
                )
                _, doc_freq = np.unique(
                    label_codes[text_idx] * vocab_size + codes, return_counts=True
                )
                word_strings = pa.array(words.vocabulary, pa.string()).take(
                    keys % vocab_size
                )
                yield labels.dictionary.take(
                    keys // vocab_size
                ), word_strings, term_freq, doc_freq

    label_type = labelled_docs.schema["label"].dataType.simpleString()
    schema = f"label {label_type}, word string, uses long, texts long"
    partial_counts = map_batches(
        labelled_docs.select("label", "text"), count_per_batch, schema
    )
    return sum_measures(partial_counts, ["label", "word"], ["uses", "texts"])
