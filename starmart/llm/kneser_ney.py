"""An interpolated, modified Kneser-Ney language model with counts stored in a sharded table.

Training counts every n-gram in the trusted corpus, without pruning. Scoring joins the n-grams of
each block of documents with those counts and interpolates from the uniform distribution upwards, so
neither the model nor the corpus has to fit on one machine. (Chen and Goodman, "An Empirical Study
of Smoothing Techniques for Language Modeling".)

Words that occur only once in training are used to model out-of-vocabulary words: both are encoded
by word shape, with a penalty because many words share a shape. Every other word has its own symbol.
The most frequent words are broadcast, and any beyond the broadcast limit are resolved with a join.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import (
    Columns,
    map_batches,
    lengths_to_offsets,
    to_list_array,
    iter_text_slices,
)
from starmart.llm.gram_counts import (
    PACKED_TYPE,
    SHARD_PAYLOAD_SCHEMA,
    LookupResults,
    GramCounts,
    Sharding,
    NgramStats,
    map_rows,
    pack,
    unpack,
)
from starmart.llm.tables import EAGER_SHUFFLE_CLEANUP, columns_except, self_cleaning
from starmart.llm.vocabulary import NUM_SHAPES, LargeVocabulary
from starmart.llm.words import Words, as_written, count_words
from starmart.operators.relational import union_all
from starmart.session import session_settings
from starmart.sources.files import read_parquet, write_parquet
from starmart.sources.scratch import materialize, create_scratch_folder, scratch_scope

_BEGIN, _END, _FIRST_WORD = 0, 1, 2
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


class Block(NamedTuple):
    """A batch of consecutive encoded rows. A row is never split across blocks."""

    own: pa.Array
    symbols: np.ndarray
    """The concatenated texts, each padded with ``order - 1`` begin symbols and one end symbol."""
    undecided: pa.Array
    """The original word for each shape symbol. Empty unless the vocabulary overflows."""

    @classmethod
    def joined(cls, blocks: Iterable["Block"]) -> "Block":
        """Concatenate the blocks into one."""
        passthrough, symbols, unresolved_words = zip(*blocks)
        return cls(
            pa.concat_arrays(passthrough),
            np.concatenate(symbols),
            pa.concat_arrays(unresolved_words),
        )


@dataclass(frozen=True)
class TextEncoder:
    """Encodes texts into blocks of about ``block_size`` symbols."""

    vocabulary: LargeVocabulary
    order: int
    block_size: int

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        """Encode ``(own, text)`` rows into blocks, preserving row order."""
        chunks, size = [], 0
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                chunks.append(self._block(batch["own"][rows], texts))
                if (size := size + len(chunks[-1].symbols)) >= self.block_size:
                    yield Block.joined(chunks)
                    chunks, size = [], 0
        if size:
            yield Block.joined(chunks)

    def _block(self, passthrough: pa.Array, texts: Sequence[str]) -> Block:
        words = Words.of(texts, as_written())
        word_symbols = self.vocabulary.symbols(words.vocabulary)[words.codes]
        offsets = lengths_to_offsets(words.counts + self.order)
        symbols = np.full(offsets[-1], _BEGIN, np.int64)
        positions = np.arange(len(words.codes)) + (words.owners + 1) * self.order - 1
        symbols[positions] = word_symbols + _FIRST_WORD
        symbols[offsets[1:] - 1] = _END
        if not self.vocabulary.overflows:
            return Block(passthrough, symbols, pa.array([], pa.string()))
        distinct_words = pa.array(words.vocabulary, pa.string())
        return Block(
            passthrough,
            symbols,
            distinct_words.take(words.codes[word_symbols < NUM_SHAPES]),
        )


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting n-gram counts to probabilities."""

    tallies: list[NgramStats]
    symbols: int
    per_rare_word: float

    def score(
        self, symbols: np.ndarray, lookups: LookupResults
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count and log probability of each text in a block."""
        n_unigrams, total, (n1, n2, *_) = self.tallies[0]
        discounts = [
            estimate_discounts(stats.counts_of_counts) for stats in self.tallies
        ]
        backoff_mass = np.dot(discounts[0], (n1, n2, n_unigrams - n1 - n2))
        probability = np.full(len(symbols), 1 / self.symbols)
        for order, (counts, ngram_indices) in enumerate(lookups, 1):
            discounted = counts.count - np.take(
                (0, *discounts[order - 1]), counts.count, mode="clip"
            )
            # For an unseen context, fall back to the lower-order probability.
            np.divide(
                discounted[ngram_indices] + backoff_mass * probability,
                total,
                probability,
                where=total > 0,
            )
            if order < len(discounts):
                context_indices, (d1, d2, d3) = (
                    np.roll(ngram_indices, 1),
                    discounts[order],
                )
                backoff_mass = (
                    d1 * counts.once + d2 * counts.twice + d3 * counts.more
                )[context_indices]
                total = counts.total()[context_indices]

        log_probs = (
            np.log(probability) * (symbols != _BEGIN)
            + _is_shape_symbol(symbols) * self.per_rare_word
        )
        offsets = np.append(0, np.flatnonzero(symbols == _END) + 1)
        return np.diff(offsets) - len(self.tallies), np.add.reduceat(
            log_probs, offsets[:-1]
        )


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained Kneser-Ney language model."""

    coder: TextEncoder
    counts: GramCounts
    smoothing: Smoothing
    overflow: DataFrame | None
    """A ``(word, symbol)`` lookup table of repeated words beyond the broadcast limit, if any."""

    @classmethod
    def fit(
        cls,
        trusted_docs: DataFrame,
        order: int = 3,
        broadcast_words: int = 2_000_000,
        task_load: int = 1_000_000,
    ) -> "KneserNeyModel":
        """Train on the ``text`` column, treating nulls as empty. Empty input gives a uniform model.

        Every word that occurs at least twice gets its own symbol, with no vocabulary cap. Up to
        ``broadcast_words`` of them are held in memory and the rest in a table. ``task_load`` is the
        approximate number of n-grams per shard or block. Neither setting affects the results.
        """
        if order < 1:
            raise ValueError("The order must be at least 1.")
        spark = trusted_docs.sparkSession
        texts = trusted_docs.select(F.lit(0).alias("own"), "text")
        overflow_dir = create_scratch_folder(spark, "words")
        overflow = None
        with scratch_scope(), session_settings(spark, EAGER_SHUFFLE_CLEANUP):
            word_counts = materialize(
                count_words(texts.toDF("label", "text"), as_written)
            )
            vocabulary = LargeVocabulary.of_repeated_words(word_counts, broadcast_words)
            vocab_size = len(vocabulary)
            if vocabulary.overflows:
                write_parquet(vocabulary.overflow(word_counts), overflow_dir)
                overflow = read_parquet(spark, overflow_dir)
                vocab_size += overflow.count()
            n_singletons, n_tokens = word_counts.agg(
                F.count_if(F.col("uses") == 1), F.sum("uses")
            ).first()

        coder = TextEncoder(vocabulary, order, task_load)
        symbol_bits = (vocab_size + _FIRST_WORD - 1).bit_length()
        sharding = Sharding.of(
            order, symbol_bits, math.ceil((n_tokens or 1) / task_load)
        )
        counts = GramCounts.of(
            _count_highest_order_ngrams(texts, coder, overflow, sharding), sharding
        )
        smoothing = Smoothing(
            counts.tallies(), vocab_size + 1, -math.log1p(n_singletons)
        )
        return cls(coder, counts, smoothing, overflow)

    def score(self, docs: DataFrame, waves: int = 4) -> DataFrame:
        """Replace ``text`` with ``n_words`` and ``log_probability``, which includes the end symbol.

        Documents are hash-partitioned by ``doc_id`` into ``waves`` batches that are joined
        sequentially. This reduces peak shuffle space without affecting the results. A null text is
        scored as empty.
        """
        coder = docs.sparkSession.sparkContext.broadcast(self.coder)
        passthrough = F.struct(
            columns_except(docs, ["text", "n_words", "log_probability"])
        ).alias("own")
        wave_id = F.pmod(F.xxhash64("doc_id"), F.lit(waves))
        return union_all(
            _score_batch(
                docs.filter(wave_id == wave).select(passthrough, "text"), coder, self
            )
            for wave in range(waves)
        )


def estimate_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from how many n-grams have counts 1 to 4."""
    n = (None, *counts_of_counts)
    if 0 in counts_of_counts:
        return _FALLBACK_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(k - (k + 1) * scale * n[k + 1] / n[k] for k in (1, 2, 3))
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _is_shape_symbol(symbols: np.ndarray) -> np.ndarray:
    return (symbols >= _FIRST_WORD) & (symbols < _FIRST_WORD + NUM_SHAPES)


def _count_highest_order_ngrams(
    texts: DataFrame, coder: TextEncoder, overflow: DataFrame | None, sharding: Sharding
) -> DataFrame:
    """Count each block's highest-order n-grams and return them as shard payloads."""
    broadcast_coder = texts.sparkSession.sparkContext.broadcast(coder)

    def build_payloads(symbols: np.ndarray) -> Iterator[tuple]:
        *_, ngrams = sharding.grams(symbols)
        return sharding.parcels(
            *np.unique(ngrams[symbols != _BEGIN], return_counts=True)
        )

    def count_from_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in broadcast_coder.value.blocks(batches):
            yield list(zip(*build_payloads(block.symbols)))

    def count_from_blocks(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            yield from build_payloads(*unpack(row["packed"]))

    if overflow is None:
        return map_batches(texts, count_from_texts, SHARD_PAYLOAD_SCHEMA)
    return map_rows(
        _encode_blocks(texts, broadcast_coder, overflow).select("packed"),
        count_from_blocks,
        SHARD_PAYLOAD_SCHEMA,
    )


@self_cleaning
def _encode_blocks(
    texts: DataFrame, coder: Broadcast, overflow: DataFrame | None
) -> DataFrame:
    """Encode ``(own, text)`` as one row per ``block`` of ``own`` values and ``packed`` symbols."""
    has_overflow = overflow is not None

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for passthrough, symbols, unresolved_words in coder.value.blocks(batches):
            columns, lookup_words = [symbols], unresolved_words.dictionary_encode()
            if has_overflow:
                # A lookup id is the word's 1-based index in the block's lookup dictionary.
                lookup_ids = np.zeros_like(symbols)
                lookup_ids[_is_shape_symbol(symbols)] = (
                    lookup_words.indices.to_numpy() + 1
                )
                columns.append(lookup_ids)
            list_arrays = (
                to_list_array(arr, np.array([0, len(arr)]))
                for arr in (passthrough, lookup_words.dictionary)
            )
            yield *list_arrays, [pack(columns)]

    passthrough_ddl = texts.select(F.array("own").alias("own")).schema.toDDL()
    encoded = map_batches(
        texts,
        encode_batches,
        f"{passthrough_ddl}, asked array<string>, packed {PACKED_TYPE}",
    )
    # Blocks are materialized with their ids, so a task retry cannot change their boundaries or ids.
    blocks = encoded.withColumn("block", F.monotonically_increasing_id())
    return (
        _resolve_overflow_words(materialize(blocks), overflow)
        if has_overflow
        else blocks.drop("asked")
    )


def _resolve_overflow_words(blocks: DataFrame, overflow: DataFrame) -> DataFrame:
    """Replace the shape symbols of words in ``overflow``, looking up each word once per block."""

    def replace_shapes(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            symbols, lookup_ids = unpack(row["packed"])
            symbol_map = np.zeros(lookup_ids.max() + 1, np.int64)
            if row["tickets"]:
                symbol_map[row["tickets"]] = np.add(row["symbols"], _FIRST_WORD)
            yield row["block"], pack(
                [np.where(symbol_map[lookup_ids] > 0, symbol_map[lookup_ids], symbols)]
            )

    lookup_words = blocks.select("block", F.posexplode("asked").alias("place", "word"))
    mapping = F.struct(
        (F.col("place") + 1).alias("tickets"), F.col("symbol").alias("symbols")
    )
    matched = lookup_words.join(overflow.hint("merge"), "word")
    block_mappings = matched.groupBy("block").agg(
        F.collect_list(mapping).alias("found")
    )
    joined = blocks.select("block", "packed").join(
        block_mappings.hint("merge"), "block", "left"
    )
    lookup_results = joined.select("block", "packed", "found.tickets", "found.symbols")
    resolved = map_rows(
        lookup_results, replace_shapes, f"block long, packed {PACKED_TYPE}"
    )
    return blocks.select("block", "own").join(resolved.hint("merge"), "block")


@self_cleaning
def _score_batch(wave: DataFrame, coder: Broadcast, model: KneserNeyModel) -> DataFrame:
    blocks = _encode_blocks(wave, coder, model.overflow)
    schema = "n_words array<long>, log_probability array<double>"
    scores = model.counts.join(blocks, model.smoothing.score, schema)
    scored = blocks.select("block", "own").join(scores.hint("merge"), "block")
    rows = scored.select(F.inline(F.arrays_zip("own", "n_words", "log_probability")))
    return rows.select("own.*", "n_words", "log_probability")
