"""Near-duplicate vector detection using Euclidean p-stable locality-sensitive hashing (LSH).

On the unit sphere a cosine threshold is equivalent to a Euclidean radius. Each hash quantises a
randomly shifted Gaussian projection, and several hashes form a table's bucket key. Using multiple
tables makes it unlikely that a similar pair never collides (Datar et al., "Locality-Sensitive
Hashing Scheme Based on p-Stable Distributions"). Vectors in the same bucket are compared exactly.

Only ids are shuffled to compute bucket sizes, and vectors are sent only to buckets that contain
candidate pairs. Large buckets are compared in tiles, never truncated. A pair is counted only in the
first table where it collides, so links are counted without materialising or deduplicating pairs.

A dense cluster of near duplicates (the ``crowd`` column) would create a hot bucket in every table.
By the triangle inequality, vectors within half the threshold angle of a cluster centre form a
clique. Those links are counted directly, so cluster members are compared only with non-members.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import (
    Columns,
    Group,
    map_groups,
    to_list_array,
    add_computed_columns,
)
from starmart.llm.links import (
    LINK_SUMMARY_SCHEMA,
    assign_groups,
    group_by_digest,
    summarise_cliques,
    summarise_links,
    assign_tiles,
)
from starmart.llm.tables import deduplicate_by_id, self_cleaning
from starmart.operators.skew import join_groups
from starmart.sources.scratch import materialize

_WIDTH_IN_RADII = 4
_FALSE_POSITIVES_PER_BUCKET = 0.25
_HASH_BATCH_SIZE = 1_000_000
# Quantising to this grid makes projections exact in double precision, so all tasks agree on them.
_QUANTISATION_SCALE = 2.0**20

# Sample size for detecting dense clusters. A missed cluster falls back to pairwise comparison.
_SCOUTS = 500
_NO_CLUSTER = -1
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class StableHashes:
    """A family of p-stable LSH tables for unit vectors."""

    width: float
    hashes_per_table: int
    tables: int
    seed: int = 0

    @classmethod
    def tuned(
        cls, threshold: float, recall: float, vectors: int, seed: int = 0
    ) -> "StableHashes":
        """Choose parameters so that a pair at the threshold collides with probability ``recall``.

        Key length grows with the number of ``vectors``, so that orthogonal vectors rarely collide.
        """
        radius = max(math.sqrt(2 - 2 * threshold), 1e-3)
        width = _WIDTH_IN_RADII * radius
        p_near, p_far = (
            _collision_probability(width / dist) for dist in (radius, math.sqrt(2))
        )
        num_hashes = math.ceil(
            math.log(_FALSE_POSITIVES_PER_BUCKET / max(vectors, 1), p_far)
        )
        return cls(
            width,
            num_hashes,
            math.ceil(math.log(1 - recall, 1 - p_near**num_hashes)),
            seed,
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each unit vector (row) in each table (column)."""
        directions, shifts, multipliers = _generate_hash_params(
            self, unit_vectors.shape[1]
        )
        projections = (
            np.round(unit_vectors * _QUANTISATION_SCALE)
            / _QUANTISATION_SCALE
            @ directions
        )
        bins = np.floor(projections / self.width + shifts).astype(np.int64)
        return (
            (bins * multipliers).reshape(len(unit_vectors), self.tables, -1).sum(axis=2)
        )


@self_cleaning
def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    tile_size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate ``(vec_id, embedding, label)`` rows into connected components.

    The result has the columns ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same label and dimension are linked if their cosine similarity is at least
    ``threshold``. Each such pair is found with probability at least ``recall``, increasing with
    similarity, and there are no false positives. ``component_id`` is the smallest ``vec_id`` in the
    component, and that vector is marked ``kept``. A task compares about ``2 * tile_size`` vectors
    at a time.

    A vector is never linked if its label is null, or if it is null, empty, zero or contains a null
    or non-finite value. Rows with a null ``vec_id`` are dropped. Rows with the same ``vec_id`` are
    deduplicated, keeping the greatest embedding. Other columns are ignored, and empty input
    produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1).")
    deduplicated = deduplicate_by_id(
        vectors.select("vec_id", "embedding", "label"), "vec_id", "embedding"
    )
    records = deduplicated.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("string").alias("label"),
        "embedding",
        _embedding_digest().alias("digest"),
    )
    distinct_vectors = materialize(group_by_digest(records, "label", "embedding"))
    max_per_label, total = (
        distinct_vectors.groupBy("label")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    hashes = StableHashes.tuned(threshold, recall, max_per_label or 0, seed)
    exceeds_tile_size = (max_per_label or 0) > tile_size
    centres = (
        _find_dense_cluster_centres(distinct_vectors, threshold, tile_size / total)
        if exceeds_tile_size
        else []
    )
    distinct_vectors = _assign_dense_clusters(distinct_vectors, centres, threshold)

    candidates = _find_candidate_buckets(distinct_vectors, hashes).join(
        distinct_vectors.drop("digest"), "id"
    )
    tiled = assign_tiles(
        candidates,
        *(F.ceil(F.col(count_col) / tile_size) for count_col in ("others", "in_core")),
    )
    bucket_summaries = map_groups(
        tiled.withColumn("length", F.size("embedding")).drop("others", "in_core"),
        ["bucket", "table", "label", "length", "tile_pair"],
        partial(_link_bucket, hashes, threshold),
        LINK_SUMMARY_SCHEMA,
    )
    cluster_members = distinct_vectors.filter(F.col("crowd") != _NO_CLUSTER)
    summaries = bucket_summaries.unionByName(
        summarise_cliques(cluster_members, "label", "crowd")
    )
    groups = assign_groups(
        materialize(records.select("id", "digest")), distinct_vectors, summaries
    )
    return groups.withColumnRenamed("id", "vec_id")


def _embedding_digest() -> Column:
    """Return a 128-bit digest of the label and embedding, or null if the row cannot be linked."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    digest_parts = (
        F.hex(F.xxhash64(F.lit(salt), "label", vector)) for salt in range(2)
    )
    return F.when(is_valid, F.concat_ws(":", *digest_parts))


def _find_dense_cluster_centres(
    distinct_vectors: DataFrame, threshold: float, min_fraction: float
) -> list[np.ndarray]:
    """Return the mean direction of each cluster holding more than ``min_fraction`` of a sample."""
    sample = (
        distinct_vectors.orderBy(F.xxhash64("id"), "id")
        .limit(_SCOUTS)
        .toArrow()["embedding"]
    )
    centres = []
    size_threshold = max(2, min_fraction * len(sample))
    for _, unit_vectors in _iter_unit_vectors(sample.combine_chunks(), _SCOUTS):
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        while (neighbour_counts := adjacency.sum(axis=1)).max() > size_threshold:
            members = np.flatnonzero(adjacency[neighbour_counts.argmax()])
            centres.extend(
                _l2_normalise(unit_vectors[members].sum(axis=0, keepdims=True))
            )
            adjacency[members] = adjacency[:, members] = False
    return centres


def _assign_dense_clusters(
    distinct_vectors: DataFrame, centres: list[np.ndarray], threshold: float
) -> DataFrame:
    """Add ``crowd``: the index of the first centre within half the threshold angle, if any."""
    if not centres:
        return distinct_vectors.withColumn("crowd", F.lit(_NO_CLUSTER))
    min_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN

    def compute_cluster_ids(column: pa.Array) -> Iterator[Columns]:
        cluster_ids = np.full(len(column), _NO_CLUSTER)
        for indices, unit_vectors in _iter_unit_vectors(column, _SCOUTS):
            for cluster_id, centre in reversed(list(enumerate(centres))):
                if len(centre) == unit_vectors.shape[1]:
                    cluster_ids[indices[unit_vectors @ centre >= min_cosine]] = (
                        cluster_id
                    )
        yield [cluster_ids]

    return materialize(
        add_computed_columns(
            distinct_vectors, "embedding", compute_cluster_ids, "crowd int"
        )
    )


def _find_candidate_buckets(
    distinct_vectors: DataFrame, hashes: StableHashes
) -> DataFrame:
    """Return ``(bucket, table, id, core)`` rows for the buckets that contain candidate pairs.

    ``core`` flags members of the bucket's largest dense cluster. The additional columns ``in_core``
    and ``others`` count the bucket's vectors inside and outside that cluster.
    """

    def compute_bucket_keys(column: pa.Array) -> Iterator[Columns]:
        keys = np.empty((len(column), hashes.tables), np.int64)
        batch_size = max(
            1, _HASH_BATCH_SIZE // (hashes.tables * hashes.hashes_per_table)
        )
        for indices, unit_vectors in _iter_unit_vectors(column, batch_size):
            keys[indices] = hashes.keys(unit_vectors)
        yield [to_list_array(keys.ravel(), np.arange(len(keys) + 1) * hashes.tables)]

    hashed = add_computed_columns(
        distinct_vectors, "embedding", compute_bucket_keys, "keys array<long>"
    )
    entries = hashed.select("*", F.posexplode("keys").alias("table", "key")).select(
        "id", "crowd", "table", F.xxhash64("label", "table", "key").alias("bucket")
    )
    cluster_sizes = (
        entries.filter(F.col("crowd") != _NO_CLUSTER).groupBy("bucket", "crowd").count()
    )
    largest_clusters = cluster_sizes.groupBy("bucket").agg(
        F.max_by("crowd", "count").alias("largest"), F.max("count").alias("in_core")
    )
    buckets = (
        entries.groupBy("bucket")
        .count()
        .filter("count > 1")
        .join(largest_clusters, "bucket", "left")
    )
    candidate_buckets = materialize(
        buckets.fillna({"in_core": 0}).filter("count > in_core")
    )
    return join_groups(
        entries, candidate_buckets, ["bucket"], "id", "count"
    ).selectExpr(
        "bucket",
        "table",
        "id",
        "crowd <=> largest AS core",
        "in_core",
        "count - in_core AS others",
    )


def _link_bucket(
    hashes: StableHashes, threshold: float, bucket: Group
) -> Columns | None:
    unit_vectors = _l2_normalise(bucket["embedding"])
    side = bucket["side"]
    cluster_ids = bucket["crowd"]
    left, right = np.nonzero(unit_vectors @ unit_vectors.T >= threshold)
    outside_clique = (cluster_ids[left] != cluster_ids[right]) | (
        cluster_ids[left] == _NO_CLUSTER
    )
    is_eligible = (left < right) & ((side[left] & side[right]) == 0) & outside_clique
    left = left[is_eligible]
    right = right[is_eligible]
    if not len(left):
        return None
    for earlier_keys in hashes.keys(unit_vectors).T[: bucket["table"][0]]:
        is_new_pair = earlier_keys[left] != earlier_keys[right]
        left = left[is_new_pair]
        right = right[is_new_pair]
        if not len(left):
            return None
    return summarise_links(bucket["id"], bucket["copies"], left, right)


def _iter_unit_vectors(
    column: pa.Array, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalised matrix of each batch of same-dimension vectors."""
    embeddings = column.to_numpy(zero_copy_only=False)
    lengths = column.value_lengths().to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        for batch_indices in np.split(
            indices, range(batch_size, len(indices), batch_size)
        ):
            yield batch_indices, _l2_normalise(embeddings[batch_indices])


def _l2_normalise(embeddings: np.ndarray) -> np.ndarray:
    matrix = np.array(list(embeddings), np.float64)
    matrix /= np.abs(matrix).max(
        axis=1, keepdims=True
    )  # Avoid overflow/underflow when squaring.
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _collision_probability(width_over_distance: float) -> float:
    """Return the probability that two points collide under a single hash function."""
    ratio = width_over_distance
    shift_correction = (
        math.sqrt(2 / math.pi) * (1 - math.exp(-ratio * ratio / 2)) / ratio
    )
    return math.erf(ratio / math.sqrt(2)) - shift_correction


@lru_cache(maxsize=4)
def _generate_hash_params(
    hashes: StableHashes, dimensions: int
) -> tuple[np.ndarray, ...]:
    num_hashes = hashes.tables * hashes.hashes_per_table
    rng = np.random.default_rng([hashes.seed, dimensions])
    directions = (
        np.round(rng.standard_normal((dimensions, num_hashes)) * _QUANTISATION_SCALE)
        / _QUANTISATION_SCALE
    )
    return (
        directions,
        rng.random(num_hashes),
        rng.integers(-(2**63), 2**63, num_hashes) | 1,
    )
