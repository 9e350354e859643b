"""Licence detection using patience alignment.

A text window is aligned with a licence template by anchoring on the words that occur exactly once
in both, keeping the longest subsequence of anchors that is in order in both, and recursively
aligning the gaps between them; a word that repeats overall is often unique in a gap. *Coverage* is
the fraction of the template's words that were aligned, so reflowed and lightly edited copies match.

Every match includes one of its template's *seeds*: a required word or, if the template has none,
one of a set of rare words too large for a match to omit entirely. Texts are searched for seeds with
vectorized operations, and alignment runs only around seeds with enough template words nearby.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from starmart.llm.batches import Columns, annotate_texts
from starmart.llm.license_texts import COMMON_LICENSES, TERMS, Template
from starmart.llm.words import Words, letters_and_digits, look_up

IndexPairs = list[tuple[int, int]]

# Maximum span of a match, as a multiple of its template's word count.
_MAX_SPAN_RATIO = 1.5

_SCHEMA = (
    "license string, terms string, coverage double, matches array<struct<"
    "license: string, terms: string, coverage: double, start: long, end: long>>"
)


class Match(NamedTuple):
    """A template match at code point offsets ``start:end`` of a text."""

    license: str
    terms: str
    coverage: float
    start: int
    end: int


def patience_alignment(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> IndexPairs:
    """Return the (text, template) index pairs of aligned words, ascending in both indices."""
    aligned = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        if not text_span or not template_span:
            continue
        text_positions, template_positions = _unique_word_positions(
            text, text_span
        ), _unique_word_positions(template, template_span)
        unique_pairs = [
            (pos, template_positions[word])
            for word, pos in text_positions.items()
            if word in template_positions
        ]
        # A gap without a unique common word can still have matching words at its endpoints.
        endpoints = [
            (text_span[0], template_span[0]),
            (text_span[-1], template_span[-1]),
        ]
        matching_endpoints = [(a, b) for a, b in endpoints if text[a] == template[b]]
        if (
            anchors := longest_increasing_subsequence(unique_pairs)
            or matching_endpoints[:1]
        ):
            aligned += anchors
            bounds = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(bounds, bounds[1:])
            ]
    return sorted(aligned)


def longest_increasing_subsequence(pairs: IndexPairs) -> IndexPairs:
    """Return a longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    pile_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        pile_nodes[pile : pile + 1] = [(pair, pile_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = pile_nodes[-1] if pile_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], span: range
) -> dict[Hashable, int]:
    counts = Counter(words[span.start : span.stop])
    return {words[pos]: pos for pos in span if counts[words[pos]] == 1}


class _EncodedTemplate(NamedTuple):
    """A template with its words encoded as integer IDs."""

    template: Template
    words: list[int]
    required: frozenset[int]
    seeds: frozenset[int]
    needed: int


class LicenseScanner:
    """Finds licence templates in texts, ignoring case, punctuation and layout."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        template_words = Words.of(
            [template.text for template in templates], letters_and_digits()
        )
        self._numbers = {
            word: word_id for word_id, word in enumerate(template_words.vocabulary)
        }
        self._patterns: list[_EncodedTemplate] = []
        word_counts = np.bincount(template_words.codes)

        def seed_sort_key(word_id: int) -> tuple:
            # Seeds should be rare in prose, so prefer non-numeric words that templates rarely use.
            return (
                template_words.vocabulary[word_id].isdigit(),
                word_counts[word_id],
                word_id,
            )

        for template, codes in zip(
            templates, np.split(template_words.codes, template_words.bounds[1:-1])
        ):
            required_words = Words.of(
                [template.required], letters_and_digits()
            ).vocabulary
            word_ids = codes.tolist()
            required_ids = frozenset(look_up(required_words, self._numbers).tolist())
            if (
                not word_ids
                or not required_ids <= set(word_ids)
                or template.terms not in TERMS
            ):
                raise ValueError(
                    f"{template.license} has unknown terms or wrong required words."
                )
            min_aligned = max(1, math.ceil(min_coverage * len(word_ids) - 1e-9))
            seeds = sorted(required_ids or word_ids, key=seed_sort_key)
            seeds = frozenset(
                seeds[: 1 if required_ids else len(word_ids) - min_aligned + 1]
            )
            self._patterns.append(
                _EncodedTemplate(template, word_ids, required_ids, seeds, min_aligned)
            )

    def scan(self, texts: Sequence[str]) -> list[list[Match]]:
        """Return each text's matches in offset order, resolving overlaps by most aligned words."""
        words = Words.of(texts, letters_and_digits())
        word_ids = look_up(words.vocabulary, self._numbers)[words.codes]
        known_positions = np.flatnonzero(word_ids >= 0)
        present_ids = set(
            np.flatnonzero(np.bincount(word_ids[known_positions])).tolist()
        )
        candidates_by_text: list[set[tuple[int, Match]]] = [set() for _ in texts]
        for pattern in (p for p in self._patterns if p.seeds & present_ids):
            for text_idx, candidate_start in _find_candidate_starts(
                pattern, word_ids, known_positions, words.bounds
            ):
                text_span = range(words.bounds[text_idx], words.bounds[text_idx + 1])
                for aligned in _iter_alignments(
                    pattern, word_ids, candidate_start, text_span
                ):
                    offsets = int(words.starts[aligned[0]]), int(
                        words.ends[aligned[-1]]
                    )
                    match = Match(
                        *pattern.template[:2],
                        len(aligned) / len(pattern.words),
                        *offsets,
                    )
                    candidates_by_text[text_idx].add((len(aligned), match))
        return [
            _drop_overlapping_matches(candidates) for candidates in candidates_by_text
        ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_LICENSES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add each text's ``matches`` and the strictest match's ``license``, ``terms``, ``coverage``.

    The full text is scanned; ``start`` and ``end`` are zero-based code point offsets. Ties in
    strictness are broken by highest coverage, then earliest position. Texts without a match,
    including null and empty ones, get a null licence, null terms and coverage 0. Duplicate rows and
    null IDs need no special handling, empty input gives an empty result, and there is no shuffle.
    """
    scanner = LicenseScanner(templates, min_coverage)

    def scan_batch(texts: list[str]) -> Columns:
        matches = scanner.scan(texts)
        strictest = [
            max(
                text_matches,
                key=lambda m: (TERMS.index(m.terms), m.coverage),
                default=(None, None, 0.0),
            )
            for text_matches in matches
        ]
        return *([match[field] for match in strictest] for field in range(3)), matches

    return annotate_texts(docs, scan_batch, _SCHEMA)


def _find_candidate_starts(
    pattern: _EncodedTemplate,
    word_ids: np.ndarray,
    known: np.ndarray,
    bounds: np.ndarray,
) -> set[tuple[int, int]]:
    """Return the (text index, template start position) candidates implied by seed occurrences."""
    hit_positions = known[np.isin(word_ids[known], pattern.words)]
    min_aligned = pattern.needed
    # Every word of a match lies in a run of ``min_aligned`` template words within the maximum span.
    run_ends = hit_positions[min_aligned - 1 :]
    dense_runs = np.flatnonzero(
        run_ends - hit_positions[: len(run_ends)] < _MAX_SPAN_RATIO * len(pattern.words)
    )
    seed_indices = np.flatnonzero(np.isin(word_ids[hit_positions], list(pattern.seeds)))
    seed_positions = hit_positions[
        seed_indices[
            dense_runs.searchsorted(seed_indices + 1)
            > dense_runs.searchsorted(seed_indices + 1 - min_aligned)
        ]
    ]
    text_indices = np.searchsorted(bounds, seed_positions, "right") - 1
    return {
        (text_idx, seed_pos - offset)
        for text_idx, seed_pos, seed_id in zip(
            text_indices.tolist(),
            seed_positions.tolist(),
            word_ids[seed_positions].tolist(),
        )
        for offset, word_id in enumerate(pattern.words)
        if word_id == seed_id
    }


def _iter_alignments(
    pattern: _EncodedTemplate,
    word_ids: np.ndarray,
    candidate_start: int,
    text_span: range,
) -> Iterator[list[int]]:
    """Yield the text positions of each valid template alignment around ``candidate_start``."""
    template_len = len(pattern.words)
    max_margin = int((_MAX_SPAN_RATIO - 1) * template_len)
    # Also try without a margin, so words from an adjacent notice cannot interfere with the anchors.
    for margin in (max_margin, 0):
        start = max(text_span.start, candidate_start - margin)
        window = word_ids[
            start : min(text_span.stop, candidate_start + template_len + margin)
        ].tolist()
        if not pattern.required.issubset(window):
            break
        aligned = [pos for pos, _ in patience_alignment(window, pattern.words)]
        if (
            len(aligned) >= pattern.needed
            and pattern.required <= {window[pos] for pos in aligned}
            and aligned[-1] - aligned[0] < template_len + max_margin
        ):
            yield [start + pos for pos in aligned]


def _drop_overlapping_matches(candidates: set[tuple[int, Match]]) -> list[Match]:
    def match_sort_key(candidate: tuple[int, Match]) -> tuple:
        aligned_count, match = candidate
        return -aligned_count, -match.coverage, match.end - match.start, match

    selected: list[Match] = []
    for _, match in sorted(candidates, key=match_sort_key):
        insert_idx = bisect_left(selected, match.end, key=lambda m: m.start)
        if not insert_idx or selected[insert_idx - 1].end <= match.start:
            selected.insert(insert_idx, match)
    return selected
