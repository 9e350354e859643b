"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

A text starts as single characters. Every adjacent pair that forms a vocabulary piece is added to a
priority queue ordered by that piece's score, with ties broken leftmost first. The best pair is
merged and the pairs it forms with its neighbours are enqueued, until the queue is empty.

Pieces never cross a word boundary, so each distinct word is merged once and cached.
Short words are merged in batches (:mod:`starmart.llm.agendas`); the rest use one heap per word.
Uncached words in every Arrow batch are validated against the sentencepiece library, which also
reads the model file and applies its text normalisation.
"""

import codecs
import os
from array import array
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from starmart.llm.agendas import MergeTable
from starmart.llm.batches import (
    Columns,
    annotate_texts,
    lengths_to_offsets,
    to_list_array,
    add_computed_columns,
)
from starmart.llm.words import to_code_points, encode_spans

DEFAULT_MODEL = "piece_bpe_32k.model"

_WORD_BOUNDARY_MARKER = "▁"
_REMEMBERED_BYTES = 120_000_000
_BYTES_PER_ENTRY = 160
_DECODE_BATCH_SIZE = 500
_SHORT_WORD_LENGTH = 40

# SentencePiece replaces each byte of an invalid UTF-8 sequence; Python replaces the whole sequence.
codecs.register_error(
    "replace-each-byte", lambda error: ("\N{REPLACEMENT CHARACTER}", error.start + 1)
)


class PieceTokenizer:
    """A SentencePiece tokenizer that raises if a word's encoding differs from the library's.

    Each worker caches the token ids of recent words in about ``cache_bytes`` of memory. The cache
    affects performance only.
    """

    def __init__(self, model: bytes, cache_bytes: int | None = None):
        self._model = model
        self._cache_bytes = cache_bytes
        processor = self._library = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(len(processor))))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._ids = {
            p: i
            for i, p in enumerate(pieces)
            if not any(check(i) for check in special_checks)
        }
        self._byte_ids = {
            int(p[1:-1], 16): i for i, p in enumerate(pieces) if processor.is_byte(i)
        }
        scores = {piece: processor.get_score(i) for piece, i in self._ids.items()}
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted({*scores.values()})[::-1], 1)
        }
        self._ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        self._merges = MergeTable(self._ids, self._ranks)
        self._words_are_separate = not any(
            _WORD_BOUNDARY_MARKER in p.lstrip(_WORD_BOUNDARY_MARKER) for p in self._ids
        )
        self._adds_word_mark = processor.normalize("a").startswith(
            _WORD_BOUNDARY_MARKER
        )
        self._is_marked = np.array(
            [piece.startswith(_WORD_BOUNDARY_MARKER) for piece in pieces]
        )
        self._is_control = np.array(
            [processor.is_control(i) for i in range(len(pieces))]
        )
        self._surfaces = pa.array(
            map(self._surface, range(len(pieces))), pa.large_binary()
        )
        self._remembered: dict[bytes, bytes] = {}
        self._remembered_bytes = 0

    @classmethod
    def load(
        cls, path: str | None = None, cache_bytes: int | None = None
    ) -> "PieceTokenizer":
        """Load a model file, by default ``DEFAULT_MODEL`` in the ``$TOKENIZER_DIR`` directory.

        The model bytes are sent to executors, so the file only needs to exist where this is called.
        """
        model = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        return cls(model, cache_bytes)

    def __reduce__(self) -> tuple[Callable, tuple]:
        return type(self), (self._model, self._cache_bytes)

    def encode(self, texts: Sequence[str], add_ends: bool = True) -> pa.ListArray:
        """Encode each text as token ids, adding the BOS and EOS ids if ``add_ends`` is set."""
        normalised = [self._library.normalize(text) for text in texts]
        code_points = to_code_points("".join(normalised))
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        is_marker = code_points == ord(_WORD_BOUNDARY_MARKER)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[1:-1] = is_marker[1:] & ~is_marker[:-1] & self._words_are_separate
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = encode_spans(code_points, word_offsets)
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids_by_word = self._ids_of_words(distinct_words).take(words.indices)
        ids = ids_by_word.flatten().to_numpy()
        token_offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if add_ends:
            bos_eos_ids = np.tile(
                [self._library.bos_id(), self._library.eos_id()], len(texts)
            )
            ids = np.insert(ids, np.repeat(token_offsets, 2)[1:-1], bos_eos_ids)
            token_offsets = token_offsets + 2 * np.arange(len(token_offsets))
        return to_list_array(ids, token_offsets)

    def decode(self, sequences: pa.ListArray) -> list[str]:
        """Decode each id list to text. Null lists are treated as empty; invalid ids raise."""
        ids = sequences.flatten()
        if ids.null_count:
            raise ValueError("A token id is null.")
        surfaces = self._surfaces.take(ids)
        ids = ids.to_numpy()
        text_bytes = bytes(surfaces.buffers()[2] or b"")
        token_offsets = lengths_to_offsets(
            sequences.value_lengths().fill_null(0).to_numpy()
        )
        byte_offsets = lengths_to_offsets(pc.binary_length(surfaces).to_numpy())[
            token_offsets
        ]

        # Strip the boundary marker that normalisation prepended from the first non-control piece.
        non_control_indices = np.flatnonzero(~self._is_control[ids])
        has_marker = (
            np.append(self._is_marked[ids[non_control_indices]], False)
            & self._adds_word_mark
        )
        starts = (
            byte_offsets[:-1]
            + has_marker[np.searchsorted(non_control_indices, token_offsets[:-1])]
        )
        return [
            text_bytes[start:stop].decode(errors="replace-each-byte")
            for start, stop in zip(starts.tolist(), byte_offsets[1:].tolist())
        ]

    def merge(self, word: str) -> list[str]:
        """Apply BPE merges to one span of normalised text and return the resulting symbols."""
        get_rank, size = self._ranks.get, len(word)
        # Symbol boundaries form a doubly linked list. A removed boundary has a next pointer of 0.
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(word[start : start + 2]))
        ]
        heapify(heap)
        while heap:
            _, start, middle, stop = heappop(heap)
            if next_pos[start] != middle or next_pos[middle] != stop:
                continue
            next_pos[start], next_pos[middle], prev_pos[stop] = stop, 0, start
            if start and (rank := get_rank(word[prev_pos[start] : stop])):
                heappush(heap, (rank, prev_pos[start], start, stop))
            if stop < size and (rank := get_rank(word[start : next_pos[stop]])):
                heappush(heap, (rank, start, stop, next_pos[stop]))
        return [word[start:stop] for start, stop in enumerate(next_pos[:size]) if stop]

    def _ids_of_words(self, words: list[bytes]) -> pa.ListArray:
        """Return token ids for distinct UTF-32 words, encoding and validating cache misses."""
        if self._remembered_bytes > (self._cache_bytes or _REMEMBERED_BYTES):
            self._remembered, self._remembered_bytes = {}, 0
        packed_ids = list(map(self._remembered.get, words))
        uncached_indices = [i for i, ids in enumerate(packed_ids) if ids is None]
        uncached_words = [words[i].decode("utf-32-le") for i in uncached_indices]
        encoded = self._merge_all(uncached_words)
        self._check(uncached_words, encoded)
        for i, ids in zip(uncached_indices, encoded):
            packed_ids[i] = self._remembered[words[i]] = array("i", ids).tobytes()
            self._remembered_bytes += (
                _BYTES_PER_ENTRY + len(words[i]) + len(packed_ids[i])
            )
        lengths = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        return to_list_array(
            np.frombuffer(b"".join(packed_ids), np.int32), lengths_to_offsets(lengths)
        )

    def _merge_all(self, words: list[str]) -> list[list[int]]:
        all_chars_known = self._merges.characters.issuperset
        is_batchable = [
            len(word) <= _SHORT_WORD_LENGTH and all_chars_known(word) for word in words
        ]
        batch_results = iter(self._merges.merge(list(compress(words, is_batchable))))
        return [
            next(batch_results) if batchable else self._ids_of_symbols(self.merge(word))
            for word, batchable in zip(words, is_batchable)
        ]

    def _ids_of_symbols(self, symbols: list[str]) -> list[int]:
        ids = list(map(self._ids.get, symbols))
        if None not in ids:
            return ids
        resolved_ids = []
        for symbol, piece_id in zip(symbols, ids):
            if piece_id is not None:
                resolved_ids.append(piece_id)
            elif self._byte_ids:
                resolved_ids.extend(self._byte_ids[byte] for byte in symbol.encode())
            elif resolved_ids[-1:] != [self._library.unk_id()]:
                resolved_ids.append(self._library.unk_id())
        return resolved_ids

    def _check(self, words: list[str], encoded: list[list[int]]) -> None:
        """Raise unless the library returns the same ids for these normalised words."""
        plain_texts = [
            word[self._adds_word_mark :].replace(_WORD_BOUNDARY_MARKER, " ")
            for word in words
        ]
        expected = (
            self._library.encode(plain_texts, num_threads=1) if plain_texts else []
        )
        for text, ids, expected_ids in zip(plain_texts, encoded, expected):
            # Skip a lone boundary marker: its plain text is empty, so the library returns no ids.
            if ids != expected_ids and text:
                raise ValueError(
                    f"Not a merge-type model: {text!r} is {expected_ids}, not {ids}."
                )

    def _surface(self, piece_id: int) -> bytes:
        piece = self._library.id_to_piece(piece_id)
        if self._library.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if piece in self._ids:
            return piece.replace(_WORD_BOUNDARY_MARKER, " ").encode()
        return self._library.decode([piece_id]).encode()


def encode_texts(
    docs: DataFrame, tokenizer: PieceTokenizer, add_ends: bool = True
) -> DataFrame:
    """Tokenize each full text, adding ``ids``, ``n_tokens`` and the round-trip flag ``lossless``.

    Null text is treated as empty, which yields only the BOS and EOS ids. Each row is encoded
    independently, regardless of its other columns, with no shuffle.
    """

    def compute_columns(
        texts: list[str], ids: pa.ListArray, decoded: list[str]
    ) -> Columns:
        return (
            ids,
            ids.value_lengths(),
            [text == decoded_text for text, decoded_text in zip(texts, decoded)],
        )

    schema = "ids array<int>, n_tokens long, lossless boolean"
    return round_trip(docs, tokenizer, compute_columns, schema, add_ends)


def round_trip(
    docs: DataFrame,
    tokenizer: PieceTokenizer,
    compute_columns: Callable[[list[str], pa.ListArray, list[str]], Columns],
    schema: str,
    add_ends: bool = True,
) -> DataFrame:
    """Encode and decode each text, and add the result of ``compute_columns(texts, ids, decoded)``."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip_batch(texts: list[str]) -> Columns:
        ids = broadcast_tokenizer.value.encode(texts, add_ends)
        return compute_columns(texts, ids, broadcast_tokenizer.value.decode(ids))

    return annotate_texts(docs, round_trip_batch, schema)


def decode_ids(sequences: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Decode ``ids`` into a ``text`` column. Null or empty arrays decode to an empty string."""
    broadcast_tokenizer = sequences.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_in_batches(ids: pa.ListArray) -> Iterator[Columns]:
        for start, stop in pairwise(
            [*range(0, max(1, len(ids)), _DECODE_BATCH_SIZE), len(ids)]
        ):
            yield [broadcast_tokenizer.value.decode(ids[start:stop])]

    return add_computed_columns(sequences, "ids", decode_in_batches, "text string")
