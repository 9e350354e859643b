"""Main-text extraction from web pages by wrapper induction.

Pages from the same host are aligned by simple tree matching (Yang, "Identifying Syntactic
Differences Between Two Programs") and merged into one tree of *slots*, the wrapper. Text that
repeats in a slot on nearly all pages is template text. Slots whose text varies are content, and the
article is the subtree where that text is concentrated. Ads, menus and comments also vary between
pages, so slots that are marked up as boilerplate or consist mostly of links are excluded.

Each host's pages are hashed into groups of a few dozen, and each group induces its own wrapper from
all its pages. This avoids skew from large hosts, and pages are shuffled once, without markup.
"""

import json
import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import accumulate, islice, takewhile

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import Columns, Group, annotate_texts, map_groups
from starmart.llm.dom import (
    BOILERPLATE_NAMES,
    HEADING_TAGS,
    TEXT_NODE_TAG,
    Node,
    parse_page,
)
from starmart.llm.tables import deduplicate_by_id
from starmart.operators.skew import join_groups
from starmart.sources.scratch import materialize

_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_HEADER_NAMES = frozenset(["banner", "header", "masthead"])
_PROSE_TAGS = HEADING_TAGS | {TEXT_NODE_TAG, "blockquote", "dl", "ol", "p", "pre", "ul"}

_TEMPLATE_TEXT_SHARE = 0.8
# Minimum number of distinct pages a text must appear on to count as template. The threshold is
# higher for plain article text because different articles can quote the same lines.
_WITNESSES, _WITNESSES_IN_ARTICLE = 2, 5
_MAJORITY_SHARE = 0.6
# Above this many child pairs, the vectorized alignment is faster.
_SMALL_ALIGNMENT_PAIRS = 4096

_HOST = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


@dataclass
class Slot:
    """A node of the wrapper tree, with text statistics from the pages aligned to it."""

    tag: str
    names: str
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    pages_with: Counter[str] = field(default_factory=Counter)
    characters: int = 0
    linked: int = 0
    varying: int = 0
    """Number of content characters in this slot's subtree, summed over all pages."""

    def as_node(self) -> Node:
        """Convert this slot's subtree to a ``Node`` tree containing every recorded text."""
        blocks = [(text, 0) for text in self.pages_with]
        return Node(
            self.tag, self.names, blocks, [child.as_node() for child in self.children]
        )


@dataclass
class Placed:
    """A page node paired with the wrapper slot it is aligned to."""

    node: Node
    slot: Slot
    children: list["Placed"]


@dataclass
class Content:
    """A page node's content after template text and boilerplate are removed."""

    placed: Placed
    texts: list[str]
    children: list["Content"]
    size: int
    has_article: bool

    def in_order(self) -> Iterator[str]:
        """Yield all text blocks in this subtree in pre-order."""
        yield from self.texts
        for child in self.children:
            yield from child.in_order()


Matching = dict[int, tuple[int, "Matching"]]
"""Maps the index of each matched child node to its child slot index and their subtree matching."""

Alignment = Iterator[tuple[int, int, int, Matching]]
"""Matched pairs as ``(slot index, node index, score, subtree matching)`` tuples."""


def match_trees(slot: Slot, node: Node) -> tuple[int, Matching]:
    """Return the score and the maximum top-down, order-preserving matching of two trees.

    The roots are assumed to match. Nodes match if their tag and names are equal, and score double
    if they also share a text.
    """
    score = 1 + _has_common_text(slot, node)
    matching: Matching = {}
    if num_pairs := len(slot.children) * len(node.children):
        align = _align_small if num_pairs <= _SMALL_ALIGNMENT_PAIRS else _align_large
        for i, j, child_score, child_matching in align(slot.children, node.children):
            score += child_score
            matching[j] = i, child_matching
    return score, matching


def extract_site_articles(pages: Sequence[Node]) -> list[str]:
    """Induce a wrapper from one site's pages and extract each page's article text."""
    wrapper, distinct_pages, aligned_pages = Slot("body", ""), [], []
    for page in pages:
        blocks = _collect_texts(page)
        # Text shared by near-duplicate articles must not be counted as template text.
        is_distinct = bool(blocks) and not any(
            _is_same_article(blocks, other) for other in distinct_pages
        )
        distinct_pages += [blocks] * is_distinct
        aligned_pages.append(
            _place(wrapper, page, match_trees(wrapper, page)[1], is_distinct)
        )
    contents = [
        _extract_content(page, len(distinct_pages), in_article=False)
        for page in aligned_pages
    ]
    return [" ".join(_find_article(content).in_order()) for content in contents]


def extract_main_text(pages: DataFrame, group_size: int = 32) -> DataFrame:
    """Extract articles from ``(page_id, url, html)`` rows as ``(page_id, url, text, n_chars)``.

    Character references are decoded, whitespace is collapsed, and blocks are joined by a space.
    Each host's pages are aligned in groups of about ``group_size``. A host's only page, or a page
    without a URL, is extracted from its own structure alone. Null or empty HTML yields empty text.
    Rows with a null ``page_id`` are dropped, and the rest are deduplicated by ``page_id``, keeping
    the maximum ``html`` value. Other columns are ignored, and empty input yields an empty result.
    """
    deduplicated = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST, 1)), F.lit(""))
    with_host = deduplicated.withColumn(
        "host", F.coalesce(host, F.format_string("/%s", "page_id"))
    )
    large_hosts = materialize(
        with_host.groupBy("host").count().filter(F.col("count") > group_size)
    )

    trees = annotate_texts(with_host, _serialise_trees, "tree binary", "html").drop(
        "html"
    )
    with_counts = join_groups(trees, large_hosts, ["host"], "page_id", "count", "left")
    num_groups = F.ceil(F.coalesce("count", F.lit(1)) / group_size)
    salted = with_counts.withColumn(
        "group", F.pmod(F.xxhash64("page_id"), num_groups)
    ).drop("count")
    texts = map_groups(
        salted,
        ["host", "group"],
        _extract_page_group,
        "page_id long, url string, text string",
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _serialise_trees(pages: list[str]) -> Columns:
    json_trees = (json.dumps(parse_page(html), ensure_ascii=False) for html in pages)
    return [[zlib.compress(tree.encode(), 1) for tree in json_trees]]


def _extract_page_group(group: Group) -> Columns:
    order = np.argsort(group["page_id"])
    pages = [
        Node.restored(json.loads(zlib.decompress(tree)))
        for tree in group["tree"][order]
    ]
    return (
        group["page_id"][order],
        group["url"][order],
        np.array(extract_site_articles(pages), object),
    )


def _has_common_text(slot: Slot, node: Node) -> bool:
    return any(text in slot.pages_with for text, _ in node.blocks)


def _collect_texts(tree: Node) -> set[str]:
    return {text for node in tree.walk() for text, _ in node.blocks}


def _align_small(slots: list[Slot], nodes: list[Node]) -> Alignment:
    # row[j] holds the score and linked list of pairs for the best matching with the first j nodes.
    row: list[tuple[int, tuple | None]] = [(0, None)] * (len(nodes) + 1)
    for i, slot in enumerate(slots):
        prev_row, row = row, row[:1]
        for j, node in enumerate(nodes):
            cell = prev_row[j + 1] if prev_row[j + 1][0] >= row[j][0] else row[j]
            if (slot.tag, slot.names) == node[:2]:
                score, matching = match_trees(slot, node)
                if prev_row[j][0] + score > cell[0]:
                    cell = prev_row[j][0] + score, (
                        (i, j, score, matching),
                        prev_row[j][1],
                    )
            row.append(cell)
    _, path = row[-1]
    while path:
        pair, path = path
        yield pair


def _align_large(slots: list[Slot], nodes: list[Node]) -> Alignment:
    prefix_len = _count_leading_leaf_matches(slots, nodes)
    suffix_len = _count_leading_leaf_matches(
        reversed(slots[prefix_len:]), reversed(nodes[prefix_len:])
    )
    pairs = [(n, n) for n in range(prefix_len)]
    pairs += [(len(slots) - n, len(nodes) - n) for n in range(1, suffix_len + 1)]
    middle = (
        slots[prefix_len : len(slots) - suffix_len],
        nodes[prefix_len : len(nodes) - suffix_len],
    )
    if all(middle):
        middle_pairs = _backtrack_best_pairs(
            _build_match_scorer(*middle), *map(len, middle)
        )
        pairs += [(prefix_len + i, prefix_len + j) for i, j in middle_pairs]
    return ((i, j, *match_trees(slots[i], nodes[j])) for i, j in pairs)


def _count_leading_leaf_matches(slots: Iterable[Slot], nodes: Iterable[Node]) -> int:
    """Count leading pairs of matching leaves that share a text. No other pairing scores higher."""
    matches = (
        (slot.tag, slot.names) == node[:2]
        and not (slot.children or node.children)
        and _has_common_text(slot, node)
        for slot, node in zip(slots, nodes)
    )
    return sum(takewhile(bool, matches))


def _tree_signature(node: Node, texts: Container[str]) -> Node:
    """Return a hashable copy of a tree, keeping only the text blocks in ``texts``."""
    blocks = frozenset((text, 0) for text, _ in node.blocks if text in texts)
    return Node(
        *node[:2],
        blocks,
        tuple(_tree_signature(child, texts) for child in node.children),
    )


def _deduplicate_trees(
    trees: Iterable[Node], texts: Container[str]
) -> tuple[list[Node], np.ndarray]:
    """Return the distinct tree signatures and each input tree's index into them."""
    signature_ids: dict[Node, int] = {}
    indices = [
        signature_ids.setdefault(_tree_signature(tree, texts), len(signature_ids))
        for tree in trees
    ]
    return list(signature_ids), np.array(indices)


def _build_match_scorer(
    slots: list[Slot], nodes: list[Node]
) -> Callable[[int], np.ndarray]:
    """Build a function that maps a slot index to its match scores against all nodes.

    Scores depend only on tree shape and on texts present on both sides, so trees with the same
    signature are scored once.
    """
    slot_trees = [slot.as_node() for slot in slots]
    shared_texts = set().union(*map(_collect_texts, slot_trees)) & set().union(
        *map(_collect_texts, nodes)
    )
    slot_sigs, slot_sig_ids = _deduplicate_trees(slot_trees, shared_texts)
    node_sigs, node_sig_ids = _deduplicate_trees(nodes, shared_texts)
    shapes, shape_ids = _deduplicate_trees(node_sigs, ())
    slot_by_sig_id = dict(zip(slot_sig_ids, slots))
    inverted_index = defaultdict(list)
    for sig_id, signature in enumerate(node_sigs):
        for text in _collect_texts(signature):
            inverted_index[text].append(sig_id)

    def score_pair(slot: Slot, node: Node) -> int:
        return match_trees(slot, node)[0] if (slot.tag, slot.names) == node[:2] else 0

    @lru_cache
    def score_signature(slot_sig_id: int) -> np.ndarray:
        slot = slot_by_sig_id[slot_sig_id]
        scores = np.array([score_pair(slot, shape) for shape in shapes], np.int32)[
            shape_ids
        ]
        for sig_id in {
            i
            for text in _collect_texts(slot_sigs[slot_sig_id])
            for i in inverted_index[text]
        }:
            scores[sig_id] = score_pair(slot, node_sigs[sig_id])
        return scores[node_sig_ids]

    return lambda slot_index: score_signature(slot_sig_ids[slot_index])


def _backtrack_best_pairs(
    score_row: Callable[[int], np.ndarray], num_rows: int, num_cols: int
) -> Iterator[tuple[int, int]]:
    """Yield the order-preserving (row, column) pairs with the highest total score, in reverse.

    Only checkpoint rows of the dynamic programming table are kept in memory. The rows between them
    are recomputed during backtracking.
    """

    def compute_next_row(prev_row: np.ndarray, i: int) -> np.ndarray:
        row = np.zeros_like(prev_row)
        np.maximum.accumulate(
            np.maximum(prev_row[1:], prev_row[:-1] + score_row(i)), out=row[1:]
        )
        return row

    step, j = math.isqrt(num_rows), num_cols
    dp_rows = accumulate(
        range(num_rows), compute_next_row, initial=np.zeros(num_cols + 1, np.int32)
    )
    for start, checkpoint in reversed(
        list(islice(enumerate(dp_rows), 0, num_rows, step))
    ):
        row_range = range(start, min(start + step, num_rows))
        rows = dict(
            enumerate(
                accumulate(row_range, compute_next_row, initial=checkpoint), start
            )
        )
        for i in reversed(row_range):
            if rows[i + 1][j] > rows[i][j]:
                j = int(rows[i + 1].searchsorted(rows[i + 1][j])) - 1
                yield i, j


def _is_same_article(blocks: set[str], other_blocks: set[str]) -> bool:
    """Check if two pages are near-duplicates: enough identical text, similar words in the rest."""
    if sum(map(len, blocks & other_blocks)) < (1 - _MAJORITY_SHARE) * sum(
        map(len, blocks)
    ):
        return False
    words, other_words = (
        set(" ".join(diff).split())
        for diff in (blocks - other_blocks, other_blocks - blocks)
    )
    return len(words & other_words) >= _TEMPLATE_TEXT_SHARE * min(
        len(words), len(other_words)
    )


def _place(
    slot: Slot, node: Node, matching: Matching, is_distinct_page: bool
) -> Placed:
    """Merge a node into its slot, inserting new slots for unmatched children in order."""
    slot.pages += 1
    slot.characters += sum(len(text) for text, _ in node.blocks)
    slot.linked += sum(link_chars for _, link_chars in node.blocks)
    if is_distinct_page:
        slot.pages_with.update({text for text, _ in node.blocks})
    merged_slots, children, next_index = [], [], 0
    for j, child in enumerate(node.children):
        if j in matching:
            i, child_matching = matching[j]
            merged_slots += slot.children[next_index : i + 1]
            next_index = i + 1
        else:
            merged_slots.append(Slot(child.tag, child.names))
            child_matching = {}
        children.append(
            _place(merged_slots[-1], child, child_matching, is_distinct_page)
        )
    slot.children = merged_slots + slot.children[next_index:]
    return Placed(node, slot, children)


def _is_article(node: Node) -> bool:
    return node.tag in ("article", "main") or node.names == "main"


def _is_boilerplate(node: Node, in_article: bool) -> bool:
    names = {node.tag, *node.names.split()}
    is_header = not in_article and not names.isdisjoint(_HEADER_NAMES)
    if (
        not is_header
        and node.tag not in _BOILERPLATE_TAGS
        and names.isdisjoint(BOILERPLATE_NAMES)
    ):
        return False

    # A form or "with-sidebar" container may wrap the whole page. Comment sections have no <h1>.
    may_wrap_page = not is_header and node.tag in ("form", "div", "section", "table")
    return not any(
        descendant.tag == "main"
        or (
            _is_article(descendant)
            and any(element.tag == "h1" for element in descendant.walk())
        )
        or (
            may_wrap_page
            and descendant is not node
            and {"h1", "p"} <= {c.tag for c in descendant.children}
        )
        for descendant in node.walk()
    )


def _extract_content(
    placed: Placed, num_distinct_pages: int, in_article: bool
) -> Content:
    """Remove template text and boilerplate, adding the remaining length to ``slot.varying``."""
    node, slot = placed.node, placed.slot
    if _is_boilerplate(node, in_article):
        return Content(placed, [], [], 0, False)
    in_article = in_article or _is_article(node)
    is_plain = in_article and (not node.names or _is_article(node))
    threshold = max(
        _WITNESSES_IN_ARTICLE if is_plain else _WITNESSES,
        _TEMPLATE_TEXT_SHARE * num_distinct_pages,
    )
    is_prose = node.tag in HEADING_TAGS or (is_plain and node.tag in _PROSE_TAGS)
    is_menu = slot.linked > _MAJORITY_SHARE * slot.characters and not (
        in_article and is_prose
    )
    texts = [
        text
        for text, _ in node.blocks
        if slot.pages_with[text] < threshold and not is_menu
    ]

    child_contents = (
        _extract_content(child, num_distinct_pages, in_article)
        for child in placed.children
    )
    children = [child for child in child_contents if child.size]
    size = sum(map(len, texts)) + sum(child.size for child in children)
    slot.varying += size
    has_article = _is_article(node) or any(child.has_article for child in children)
    return Content(placed, texts, children, size, has_article)


def _find_article(content: Content) -> Content:
    """Find the subtree that is marked up as the article or holds most of the non-template text."""

    def avg_length(subtree: Content) -> float:
        return subtree.placed.slot.varying / subtree.placed.slot.pages

    while content.placed.node.tag != "article" and content.children:
        with_article = [child for child in content.children if child.has_article]
        candidates = with_article or content.children
        best = max(candidates, key=avg_length)
        has_prose = any(child.placed.node.tag in _PROSE_TAGS for child in candidates)
        if (has_prose and not with_article) or avg_length(best) < _MAJORITY_SHARE * sum(
            map(avg_length, candidates)
        ):
            break
        content = best
    return content
