"""Shared similarity join utilities: exact duplicates, cliques, tiling and connected components.

Individual links are never materialized. Each task aggregates the links it finds into one row per
linked item, with its minimum locally reachable id and link count, so output size stays linear.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import Columns, map_batches
from starmart.operators.components import connected_components
from starmart.operators.relational import sum_measures
from starmart.operators.skew import join_groups
from starmart.sources.scratch import materialize

LINK_SUMMARY_SCHEMA = "id long, hub long, links long"

EDGES_PER_TASK = 1_000_000
"""Number of edges that one task contracts in memory at a time."""


def group_by_digest(items: DataFrame, *shared_cols: str) -> DataFrame:
    """Aggregate by non-null ``digest`` into the minimum ``id``, ``copies`` and ``shared_cols``."""
    return (
        items.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            *(F.any_value(name).alias(name) for name in shared_cols),
        )
    )


def assign_tiles(
    rows: DataFrame, num_tiles: Column, num_core_tiles: Column
) -> DataFrame:
    """Hash-partition a group that is too large for one task into tiles, and generate tile pairs.

    Rows marked as ``core`` are known to link with each other. They fill ``num_core_tiles`` tiles,
    which are paired only with the ``num_tiles`` tiles of non-core rows. Adds ``tile_pair`` and the
    bitmask ``side``. Any two rows that are not both core share exactly one tile pair in which their
    ``side`` masks are disjoint.
    """
    num_tiles = num_tiles.cast("long")
    num_core_tiles = num_core_tiles.cast("long")
    is_core = F.col("core")
    bucket = F.pmod(
        F.xxhash64("id"), F.when(is_core, num_core_tiles).otherwise(num_tiles)
    )
    own_tile = F.when(is_core, num_tiles).otherwise(0) + bucket
    other_tile = F.col("other_tile")
    num_pairs = F.when(is_core, num_tiles).otherwise(num_tiles + num_core_tiles)
    other_tiles = F.when(num_pairs > 0, F.sequence(F.lit(0), num_pairs - 1))
    paired = rows.withColumn("other_tile", F.explode(other_tiles))
    return paired.withColumns(
        {
            "tile_pair": F.least(own_tile, other_tile) * (num_tiles + num_core_tiles)
            + F.greatest(own_tile, other_tile),
            "side": F.when(own_tile < other_tile, 1)
            .when(own_tile > other_tile, 2)
            .otherwise(0),
        }
    ).drop("other_tile", "core")


def summarise_cliques(members: DataFrame, *clique_keys: str) -> DataFrame:
    """Return ``LINK_SUMMARY_SCHEMA`` rows linking all members with the same ``clique_keys``.

    ``members`` must be materialized.
    """
    members = members.select(*clique_keys, "id", "copies")
    cliques = members.groupBy(*clique_keys).agg(
        F.min("id").alias("hub"),
        F.sum("copies").alias("items"),
        F.count("*").alias("rows"),
    )
    joined = join_groups(members, materialize(cliques), clique_keys, "id", "rows")
    return joined.select("id", "hub", (F.col("items") - F.col("copies")).alias("links"))


def summarise_links(
    ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Columns | None:
    """Return ``LINK_SUMMARY_SCHEMA`` rows for the linked index pairs ``(left[i], right[i])``."""
    if not len(left):
        return None
    count = len(ids)
    link_counts = np.bincount(left, copies[right], count) + np.bincount(
        right, copies[left], count
    )
    roots = _find_roots(count, left, right)
    hubs = ids.copy()
    np.minimum.at(hubs, roots, ids)
    has_links = link_counts > 0
    return (
        ids[has_links],
        hubs[roots[has_links]],
        link_counts[has_links].astype(np.int64),
    )


def find_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from materialized ``(id, hub)`` edges.

    Returns each node's ``id`` and its ``component``, identified by the minimum member id.
    Each task first contracts its edges locally. If there is more than one task, the distributed
    algorithm merges the partial components.
    """
    max_edges = EDGES_PER_TASK

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[np.ndarray] = []
        for batch in batches:
            buffer.append(
                np.column_stack([batch["id"].to_numpy(), batch["hub"].to_numpy()])
            )
            if sum(map(len, buffer)) > max_edges:
                yield _contract_edges(np.concatenate(buffer))
                buffer = []
        if buffer:
            yield _contract_edges(np.concatenate(buffer))

    num_partitions = max(1, math.ceil(edges.count() / max_edges))
    coalesced = edges.select("id", "hub").coalesce(num_partitions)
    local_components = materialize(
        map_batches(coalesced, contract_partition, "id long, component long")
    )
    if num_partitions == 1:
        return local_components
    global_components = connected_components(local_components).toDF("id", "component")
    nodes = (
        local_components.select("id").distinct().join(global_components, "id", "left")
    )
    return materialize(nodes.withColumn("component", F.coalesce("component", "id")))


def assign_groups(
    items: DataFrame, digest_groups: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to items that have ``id`` and ``digest``.

    ``summaries`` holds the links between the representatives of ``digest_groups``. Exact duplicates
    link with each other and inherit their representative's links. Items with a null digest have no
    links.
    """
    summaries = materialize(summaries)
    linked = sum_measures(summaries, ["id"], ["links"]).join(
        find_components(summaries), "id"
    )
    digest_stats = digest_groups.join(linked, "id", "left").select(
        "digest",
        "copies",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    linked_groups = materialize(digest_stats.filter("n_links > 0"))
    has_digest = F.col("digest").isNotNull()
    joined = join_groups(
        items.filter(has_digest), linked_groups, ["digest"], "id", "copies", "left"
    )
    component = F.coalesce("component_id", "id")
    return joined.unionByName(
        items.filter(~has_digest), allowMissingColumns=True
    ).select(
        *items.drop("digest").columns,
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def _contract_edges(edges: np.ndarray) -> Columns:
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    return nodes, nodes[_find_roots(len(nodes), node_indices[0::2], node_indices[1::2])]


def _find_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum index reachable from each node, using hooking and pointer jumping."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots
