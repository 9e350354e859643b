"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

All matches between distinct sets are found by the pivot join in :mod:`starmart.llm.voronoi`.
Pivots alone cannot partition a corpus, though, because almost all document pairs are at distance 1.
The join therefore starts with blocking: sets are assigned to *candidate regions* such that every
matching pair is guaranteed to share one. This takes three steps, none of which can miss a match.

1. A document shares at least ``threshold`` of its shingles with any match, so it is pruned if more
   than ``1 - threshold`` of them occur in no other document. Counting the shingles in a fixed part
   of the hash range across the whole corpus is enough to prune most documents.
2. Prefix filtering: sort each remaining set by ascending document frequency. Matching sets share a
   shingle within the first ``1 - threshold`` of both, so each connected component over these prefix
   shingles forms a region. Boilerplate sorts last and creates no edges.
3. Revisions and quotations can chain many unrelated documents into one component. When cheaper, it
   is split into small, overlapping regions: the documents that contain each prefix shingle.
"""

from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import Columns, annotate_texts
from starmart.llm.links import assign_groups, group_by_digest, find_components
from starmart.llm.tables import (
    broadcast_if_small,
    deduplicate_by_id,
    self_cleaning,
    exclude_documents,
)
from starmart.llm.voronoi import join_regions, estimate_set_load, estimate_tiled_load
from starmart.llm.words import shingle_sets
from starmart.operators.relational import sum_measures
from starmart.operators.skew import join_groups
from starmart.sources.scratch import materialize

# Fraction of the hash range sampled in step 1, as a multiple of ``1 - threshold``.
_PREFIX_SCAN_FACTOR = 1.6
# Split a component only if its overlapping regions cost at most this fraction of its load.
_USEFUL_OVERLAP_RATIO = 0.5


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_load: int = 400_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``n_links``, ``component_id`` and ``kept`` per document.

    Two documents are linked if their :func:`~starmart.llm.words.shingle_sets` have a Jaccard
    similarity of at least ``threshold``. The comparison uses integer arithmetic, so pairs exactly
    at the threshold are included. ``n_links`` counts directly linked documents, ``component_id`` is
    the smallest ``doc_id`` in the connected component, and ``kept`` flags that document.
    ``task_load`` limits how many shingles a task compares at a time and does not affect the result.

    Null, empty and blank texts have no shingles and no links. Rows with a null ``doc_id`` are
    dropped. Rows with the same ``doc_id`` are deduplicated, keeping the maximum ``text``.
    Other columns are ignored, and empty input produces an empty result.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    return _build_duplicate_groups(docs, shingle_words, threshold, task_load)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_load: int = 400_000,
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, with their columns unchanged."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    groups = _build_duplicate_groups(docs, shingle_words, threshold, task_load)
    return exclude_documents(docs, groups.filter(~F.col("kept")))


@self_cleaning
def _build_duplicate_groups(
    docs: DataFrame, shingle_words: int, threshold: float, task_load: int
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("The threshold must be in (0, 1], and a shingle needs a word.")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")

    summaries = _summarise_shingle_sets(texts, shingle_words, threshold)
    digest_groups = materialize(group_by_digest(summaries, "size", "private"))
    candidates = digest_groups.filter(
        F.col("size") - F.col("private") >= _min_overlap(exact_threshold)
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("id", "copies", "size")), "id"
    )
    shingled = annotate_texts(
        candidate_texts,
        lambda batch: [shingle_sets(batch, shingle_words)],
        "elements array<long>",
    )
    sets = materialize(shingled.drop("text"))

    regions = broadcast_if_small(
        _assign_candidate_regions(sets, exact_threshold, task_load), listed="regions"
    )
    members = materialize(sets.join(regions, "id"))
    doc_digests = summaries.select("id", "digest", F.col("size").alias("n_shingles"))
    groups = assign_groups(
        doc_digests, digest_groups, join_regions(members, exact_threshold, task_load)
    )
    return groups.withColumnRenamed("id", "doc_id")


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of ``size`` must share with any match."""
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")


@self_cleaning
def _summarise_shingle_sets(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Compute the ``size``, ``digest`` and ``private`` count of each document's shingle set.

    ``private`` is a lower bound on the number of shingles that occur in no other document.
    """
    sample_cutoff = _PREFIX_SCAN_FACTOR * (1 - threshold) * 2**16

    def summarise_batch(batch: list[str]) -> Columns:
        sets = shingle_sets(batch, shingle_words)
        return (
            [len(hashes) for hashes in sets],
            [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in sets
            ],
            [hashes[hashes.astype(np.uint16) < sample_cutoff] for hashes in sets],
        )

    schema = "size long, digest binary, examined array<long>"
    summaries = materialize(annotate_texts(texts, summarise_batch, schema).drop("text"))
    postings = summaries.select("id", F.explode("examined").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(
        F.min("id").alias("id"), F.count("*").alias("docs")
    )
    private_counts = (
        shingle_counts.filter("docs = 1")
        .groupBy("id")
        .agg(F.count("*").alias("private"))
    )
    return (
        summaries.drop("examined")
        .join(private_counts, "id", "left")
        .fillna({"private": 0})
    )


@self_cleaning
def _assign_candidate_regions(
    sets: DataFrame, threshold: Fraction, task_load: int
) -> DataFrame:
    """Return ``(id, regions)`` such that matching sets share a region, omitting isolated sets."""
    set_hubs = materialize(_assign_hubs(sets, threshold))
    edges = set_hubs.select("id", F.explode("hubs").alias("hub")).filter("id != hub")
    members = materialize(set_hubs.join(find_components(edges), "id"))
    sparse_components = materialize(_find_sparse_components(members, task_load))
    joined = join_groups(
        members, sparse_components, ["component"], "id", "rows", "left"
    )
    regions = F.when(F.col("rows").isNull(), F.array("component")).otherwise(
        F.col("hubs")
    )
    return joined.select("id", regions.alias("regions"))


def _find_sparse_components(members: DataFrame, task_load: int) -> DataFrame:
    """Return ``(component, rows)`` for components that are cheaper to join per hub than whole."""
    load = estimate_tiled_load(F.sum(estimate_set_load(task_load)), task_load)
    component_loads = members.groupBy("component").agg(
        load.alias("whole"), F.count("*").alias("rows")
    )
    hub_members = members.select("component", "size", F.explode("hubs").alias("hub"))
    hub_loads = hub_members.groupBy("component", "hub").agg(load.alias("by_hub"))
    loads = component_loads.join(
        sum_measures(hub_loads, ["component"], ["by_hub"]), "component"
    )
    is_cheaper_by_hub = F.col("by_hub") <= _USEFUL_OVERLAP_RATIO * F.col("whole")
    return loads.filter(is_cheaper_by_hub).select("component", "rows")


def _assign_hubs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(id, size, hubs)`` such that any two matching sets share a hub.

    A shingle's *hub* is the smallest id among the sets that contain it. Sets are connected to the
    hubs of their prefix shingles instead of pairwise, so a shingle in n sets produces n edges.
    """
    postings = sets.select("id", "size", F.explode("elements").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(
        F.min("id").alias("hub"), F.count("*").alias("docs")
    )
    shared_shingles = materialize(shingle_counts.filter("docs > 1"))
    shared_postings = join_groups(postings, shared_shingles, ["shingle"], "id", "docs")
    hub_counts = shared_postings.groupBy("id", "size", "docs", "hub").count()

    # A matching pair's entire overlap lies in the suffix starting at their rarest shared shingle.
    frequency_window = Window.partitionBy("id").orderBy(F.desc("docs"), F.desc("hub"))
    suffix_counts = hub_counts.withColumn(
        "onwards", F.sum("count").over(frequency_window)
    )
    prefix_hubs = suffix_counts.filter(F.col("onwards") >= _min_overlap(threshold))
    return prefix_hubs.groupBy("id", "size").agg(
        F.sort_array(F.collect_set("hub")).alias("hubs")
    )
