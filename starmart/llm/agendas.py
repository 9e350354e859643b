"""Vectorized byte-pair encoding (BPE) merges for batches of short words.

Words of equal length form the rows of a matrix, and a second matrix holds the ranks of their
adjacent pairs. Each iteration merges every word's best pair, then batches the results with the
words that are one symbol shorter. A word is finished once it has no mergeable pairs. The cost per
word is quadratic in its length.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from starmart.llm.batches import lengths_to_offsets
from starmart.llm.words import to_code_points

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Lookup table of piece pairs that concatenate to another piece. Lower ranks merge first."""

    def __init__(self, ids: Mapping[str, int], ranks: Mapping[str, int]):
        characters = {
            piece: piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        pairs = {
            ids[piece[:split]] << 32 | ids[piece[split:]]: piece
            for piece in ids
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self.characters = frozenset(characters)
        self._points = pd.Index(to_code_points("".join(characters)))
        self._character_ids = np.array([*characters.values()], np.int32)
        self._pairs = pd.Index([*pairs], np.int64)
        self._merged = np.array([ids[piece] for piece in pairs.values()], np.int32)
        self._ranks = np.array(
            [*(ranks[piece] for piece in pairs.values()), _NO_MERGE], np.int32
        )

    def merge(self, words: Sequence[str]) -> list[list[int]]:
        """Encode words as piece ids. Words must be non-empty and contain only ``characters``."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = lengths_to_offsets(lengths)
        char_ids = self._character_ids[
            self._points.get_indexer(to_code_points("".join(words)))
        ]
        output = np.full_like(char_ids, -1)

        pending = []
        for length in range(lengths.max(initial=0), 0, -1):
            positions = np.arange(length)
            new_starts = offsets[:-1][lengths == length]
            new_symbols = char_ids[new_starts[:, None] + positions]
            # A pair's rank is stored at its left symbol's index, so the last symbol has no rank.
            new_ranks = np.full_like(new_symbols, _NO_MERGE)
            new_ranks[:, :-1] = self._ranks[
                self._find(new_symbols[:, :-1], new_symbols[:, 1:])
            ]
            starts, symbols, ranks = map(
                np.concatenate, zip((new_starts, new_symbols, new_ranks), *pending)
            )

            can_merge = ranks.min(axis=1) < _NO_MERGE
            output[starts[~can_merge, None] + positions] = symbols[~can_merge]
            pending = [
                (
                    starts[can_merge],
                    *self._merge_best(symbols[can_merge], ranks[can_merge]),
                )
            ]

        ids = output[output >= 0].tolist()
        id_offsets = lengths_to_offsets(output >= 0)[offsets]
        return [ids[start:stop] for start, stop in pairwise(id_offsets.tolist())]

    def _merge_best(
        self, symbols: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's lowest-rank pair (leftmost on ties) and update the adjacent ranks."""
        num_words, length = symbols.shape
        rows = np.arange(num_words)
        best = ranks.argmin(axis=1)
        symbols[rows, best] = self._merged[
            self._find(symbols[rows, best], symbols[rows, best + 1])
        ]
        ranks[rows, best] = _NO_MERGE
        keep_mask = np.arange(length) != best[:, None] + 1
        symbols, ranks = (
            arr[keep_mask].reshape(num_words, length - 1) for arr in (symbols, ranks)
        )
        for left in (best - 1, best):
            in_bounds = (left >= 0) & (left < length - 2)
            row, col = rows[in_bounds], left[in_bounds]
            ranks[row, col] = self._ranks[
                self._find(symbols[row, col], symbols[row, col + 1])
            ]
        return symbols, ranks

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in the merge table, or -1 if it is not found."""
        pairs = left.astype(np.int64) << 32 | right
        return self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
