"""Exact set similarity join using Voronoi partitioning on Jaccard distance.

Each region is partitioned by pivots, and a set's *home* cell is that of its nearest pivot. By the
triangle inequality, it can be within the join radius r of a set in another cell only if that
cell's pivot is at most 2r farther away than its own. Sets in this window are *replicated* to the
other cell and flagged in the ``visits`` bitmask. Sets are replicated only to later cells, and two
replicas are never compared, so every pair is examined once. Cells are partitioned recursively,
large ones by Spark jobs and small ones within a task, and the leaves are compared exactly. (Based
on Jacox and Samet, "Metric Space Similarity Joins", and Wang, Metwally and Parthasarathy,
"Scalable All-Pairs Similarity Search in Metric Spaces".)

Unrelated sets are equally far from every pivot and would be replicated to every cell. To avoid
this, a final outer cell has a virtual pivot at a constant distance from all sets.

A region that pivots cannot split, such as a cluster of near duplicates, is tiled across tasks
instead. Its *core* is the sets within r/2 of the cluster centre. By the triangle inequality these
all match each other, so their links are counted directly and they are compared only with
non-core sets.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import (
    Columns,
    Group,
    map_groups,
    lengths_to_offsets,
    to_list_array,
)
from starmart.llm.links import (
    LINK_SUMMARY_SCHEMA,
    summarise_cliques,
    summarise_links,
    assign_tiles,
)
from starmart.llm.tables import broadcast_if_small
from starmart.llm.words import distinct_values, mix_hashes
from starmart.operators.relational import union_all
from starmart.operators.skew import join_groups
from starmart.sources.scratch import materialize
from starmart.workers import ship_package

Sets = Sequence[np.ndarray]

_NUM_PIVOTS = 16
_OUTER_DISTANCE = 0.5
_SMALL_REGION_SETS = 8
# A split must reduce the region's comparisons to at most this fraction.
_MAX_SPLIT_WORK_RATIO = 0.75
# Each split level flags its replicas with its own bit. The lowest two bits are reserved for tiles.
_SPARK_LEVELS = range(2, 32)
_TASK_LEVELS = range(32, 63)
# A set's load is its size plus this overhead for its row in the comparison matrix.
_LOAD_PER_SET = 250
_MATRIX_CELLS = 4_000_000
_ROUNDING_MARGIN = 1e-9

_MEMBER_COLUMNS = ["region", "id", "copies", "elements", "earlier", "load", "visits"]


def join_regions(members: DataFrame, threshold: Fraction, task_load: int) -> DataFrame:
    """Return link summaries for sets that share a region and have similarity >= ``threshold``.

    ``members`` is a materialized table of ``id``, ``copies``, ``size``, non-empty ``elements`` and
    the sorted IDs of the set's ``regions``. A pair is counted in the first region containing both.
    Each task holds at most about ``task_load`` elements at a time, or a few sets if they exceed
    that limit.
    """
    ship_package(members.sparkSession)
    members = members.select(
        "*", F.posexplode("regions").alias("place", "region")
    ).withColumns(
        {
            "region": F.col("region").cast("string"),
            "earlier": F.slice("regions", 1, F.col("place")),
            "load": estimate_set_load(task_load),
            "visits": F.lit(0).cast("long"),
        }
    )
    leaves = union_all(_iter_leaf_regions(members, float(1 - threshold), task_load))
    total = F.col("total")
    core_load = F.col("core_load")
    num_tiles = F.when(total <= task_load, 1).otherwise(
        F.ceil(2 * (total - core_load) / task_load)
    )
    tiled = assign_tiles(leaves, num_tiles, F.ceil(2 * core_load / task_load))
    flagged = tiled.withColumn("visits", F.col("visits").bitwiseOR(F.col("side")))
    link_summaries = map_groups(
        flagged.drop("side", "load", "total", "core_load"),
        ["region", "tile_pair"],
        partial(_join_leaf, threshold),
        LINK_SUMMARY_SCHEMA,
    )
    return link_summaries.unionByName(
        summarise_cliques(leaves.filter("core"), "region")
    )


def estimate_set_load(task_load: int) -> Column:
    """Estimate the load a set adds to a task from its ``size`` column."""
    return F.least(
        F.col("size") + _LOAD_PER_SET, F.lit(max(1, task_load // _SMALL_REGION_SETS))
    )


def estimate_tiled_load(total_load: Column, task_load: int) -> Column:
    """Estimate the load a region shuffles to tasks when pivots cannot split it."""
    return total_load * F.when(total_load <= task_load, 1.0).otherwise(
        2 * total_load / task_load
    )


def _iter_leaf_regions(
    members: DataFrame, radius: float, task_load: int
) -> Iterator[DataFrame]:
    """Yield the members of regions that fit in one task or cannot be split further.

    Each row has its region's ``total`` load and ``core_load``, and a ``core`` membership flag.
    """
    core_defaults = {"core": F.lit(False), "core_load": F.lit(0)}
    total = F.col("total")
    core_load = F.col("core_load")
    for level in _SPARK_LEVELS:
        regions = materialize(
            members.groupBy("region").agg(
                F.sum("load").alias("total"), F.count("*").alias("rows")
            )
        )
        oversized = regions.filter(total > task_load)
        if level == _SPARK_LEVELS[-1] or oversized.isEmpty():
            yield _filter_by_regions(members, regions).withColumns(core_defaults)
            return
        yield _filter_by_regions(
            members, regions.filter(total <= task_load)
        ).withColumns(core_defaults)

        placed = _assign_large_region_cells(
            materialize(_filter_by_regions(members, oversized)), radius, task_load
        )
        costs = materialize(oversized.join(_estimate_split_cost(placed), "region"))
        # Core pairs need no comparison, and no split is needed if the non-core sets fit one tile.
        core_work = F.pow(core_load, 2)
        reduces_work = F.col("work") - core_work <= _MAX_SPLIT_WORK_RATIO * (
            F.pow(total, 2) - core_work
        )
        should_split = reduces_work & (total - core_load > task_load / 2)
        yield _filter_by_regions(placed, costs.filter(~should_split), *core_defaults)
        if costs.filter(should_split).isEmpty():
            return
        members = _enter_cells(
            _filter_by_regions(placed, costs.filter(should_split), "cells"), level
        )


def _estimate_split_cost(placed: DataFrame) -> DataFrame:
    """Return each region's ``core_load`` and the comparison ``work`` remaining after a split."""
    cells = placed.select(
        "region", "load", "core", F.posexplode("cells").alias("place", "cell")
    )
    home_core_load = F.when(
        F.col("core") & (F.col("place") == 0), F.col("load")
    ).otherwise(0)
    cell_loads = cells.groupBy("region", "cell").agg(
        F.sum("load").alias("load"), F.sum(home_core_load).alias("core_load")
    )
    return cell_loads.groupBy("region").agg(
        F.sum(F.pow("load", 2)).alias("work"), F.sum("core_load").alias("core_load")
    )


def _filter_by_regions(
    members: DataFrame, regions: DataFrame, *extra_cols: str
) -> DataFrame:
    joined = join_groups(members, broadcast_if_small(regions), ["region"], "id", "rows")
    return joined.select(*_MEMBER_COLUMNS, "total", *extra_cols)


def _assign_large_region_cells(
    members: DataFrame, radius: float, task_load: int
) -> DataFrame:
    """Add the ``cells`` array (home cell first) and the ``core`` flag.

    Each region is hash-partitioned into chunks, and its pivots are replicated to every chunk.
    """
    num_chunks: Column = F.ceil(F.col("total") / task_load)
    window = Window.partitionBy("region").orderBy(F.xxhash64("region", "id"), "id")
    sampled = members.withColumn("turn", F.row_number().over(window)).filter(
        F.col("turn") <= _NUM_PIVOTS
    )
    candidates = sampled.select(
        "region",
        F.explode(F.sequence(F.lit(0), num_chunks - 1)).alias("chunk"),
        "turn",
        "elements",
    )
    chunked = members.select(
        *_MEMBER_COLUMNS, F.pmod(F.xxhash64("id"), num_chunks).alias("chunk")
    )

    def assign_cells(chunk: pa.Table, pivots: pa.Table) -> pa.Table:
        pivot_sets = pivots.sort_by("turn")["elements"].to_numpy()
        sets = chunk["elements"].to_numpy()
        membership = _presence(sets, pivot_sets, radius)
        cells = to_list_array(
            np.nonzero(membership)[1], lengths_to_offsets(membership.sum(axis=1))
        )
        # Replicas and sets that are also in an earlier region have some links counted elsewhere.
        core_eligible = (chunk["visits"].to_numpy() == 0) & (
            _set_sizes(chunk["earlier"].to_numpy()) == 0
        )
        is_core = core_eligible & _is_near_centre(sets, pivot_sets, radius / 2)
        return chunk.append_column("cells", cells).append_column(
            "core", pa.array(is_core)
        )

    keys = ["region", "chunk"]
    cogrouped = chunked.groupBy(keys).cogroup(materialize(candidates).groupBy(keys))
    schema = f"{chunked.schema.toNullable().toDDL()}, cells array<long>, core boolean"
    return materialize(cogrouped.applyInArrow(assign_cells, schema))


def _enter_cells(placed: DataFrame, level: int) -> DataFrame:
    replica_bit = F.when(F.col("cell") != F.col("cells")[0], 1 << level).otherwise(0)
    exploded = placed.withColumn("cell", F.explode("cells")).withColumns(
        {
            "region": F.concat_ws("/", "region", "cell"),
            "visits": F.col("visits").bitwiseOR(replica_bit),
        }
    )
    return materialize(exploded.select(_MEMBER_COLUMNS))


def _join_leaf(threshold: Fraction, leaf: Group) -> Columns | None:
    """Recursively partition a leaf region in memory and summarise its matching pairs."""
    sets = leaf["elements"]
    earlier_regions = leaf["earlier"]
    radius = float(1 - threshold)

    def find_links(
        members: np.ndarray, replica_bits: np.ndarray, level: int
    ) -> Iterator[np.ndarray]:
        if len(members) > _SMALL_REGION_SETS and level in _TASK_LEVELS:
            sort_keys = mix_hashes(
                leaf["id"][members].astype(np.uint64) + np.uint64(level)
            )
            candidates = sets[members[np.argsort(sort_keys)[:_NUM_PIVOTS]]]
            membership = _presence(sets[members], candidates, radius)
            if (membership.sum(axis=0) ** 2).sum() <= _MAX_SPLIT_WORK_RATIO * len(
                members
            ) ** 2:
                home_cells = membership.argmax(axis=1)
                for cell, in_cell in enumerate(membership.T):
                    updated_bits = replica_bits | np.where(
                        home_cells == cell, 0, 1 << level
                    )
                    yield from find_links(
                        members[in_cell], updated_bits[in_cell], level + 1
                    )
                return
        should_compare = np.triu((replica_bits[:, None] & replica_bits) == 0, 1)
        if any(map(len, earlier_regions[members])):
            should_compare &= (
                _intersection_union_sizes(
                    earlier_regions[members], earlier_regions[members]
                )[0]
                == 0
            )
        if should_compare.any():
            intersection, union = _intersection_union_sizes(
                sets[members], sets[members]
            )
            is_similar = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            yield members[np.argwhere(should_compare & is_similar)]

    links = list(find_links(np.arange(len(sets)), leaf["visits"], _TASK_LEVELS[0]))
    return (
        summarise_links(leaf["id"], leaf["copies"], *np.concatenate(links).T)
        if links
        else None
    )


def _presence(sets: Sets, candidates: Sets, radius: float) -> np.ndarray:
    """Return the set-by-cell membership matrix. A set's first cell is its home cell."""
    # Skip pivots within one window width of each other, as they would share all their sets.
    pairwise_distances = _jaccard_distances(candidates, candidates)
    pivots = []
    for candidate in range(len(candidates)):
        if (pairwise_distances[candidate, pivots] > 2 * radius).all():
            pivots.append(candidate)
    pivot_distances = _jaccard_distances(sets, [candidates[pivot] for pivot in pivots])
    distances = np.column_stack([pivot_distances, np.full(len(sets), _OUTER_DISTANCE)])
    # The distance to the virtual pivot is constant, so its cell only needs half the window.
    windows = np.append(np.full(len(pivots), 2 * radius), radius) + _ROUNDING_MARGIN
    in_window = distances - distances.min(axis=1, keepdims=True) <= windows
    return in_window & (
        np.arange(len(windows)) >= distances.argmin(axis=1, keepdims=True)
    )


def _is_near_centre(sets: Sets, candidates: Sets, max_distance: float) -> np.ndarray:
    """Return a mask of the sets within ``max_distance`` of the centre, less a rounding margin.

    The centre is the set of elements that appear in a majority of ``candidates``.
    """
    elements, counts = np.unique(np.concatenate(candidates), return_counts=True)
    centre = elements[2 * counts > len(candidates)]
    if not len(centre):
        return np.zeros(len(sets), bool)
    return _jaccard_distances(sets, [centre])[:, 0] <= max_distance - _ROUNDING_MARGIN


def _set_sizes(sets: Sets) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64, len(sets))


def _jaccard_distances(sets: Sets, other_sets: Sets) -> np.ndarray:
    intersection, union = _intersection_union_sizes(sets, other_sets)
    return 1 - intersection / union


def _intersection_union_sizes(
    sets: Sets, other_sets: Sets
) -> tuple[np.ndarray, np.ndarray]:
    """Compute pairwise intersection and union sizes by multiplying incidence matrices in blocks."""
    universe = distinct_values(np.concatenate(other_sets))
    block_size = min(
        len(universe), max(1, _MATRIX_CELLS // (len(sets) + len(other_sets)))
    )

    def iter_blocks(input_sets: Sets, sizes: np.ndarray) -> Iterator[np.ndarray]:
        elements = np.concatenate(input_sets)
        indices = np.searchsorted(universe, elements) % len(universe)
        in_universe = universe[indices] == elements
        rows = np.repeat(np.arange(len(input_sets)), sizes)[in_universe]
        block_ids, columns = np.divmod(indices[in_universe], block_size)
        for i in range(-(-len(universe) // block_size)):
            incidence = np.zeros((len(input_sets), block_size), np.float32)
            in_block = block_ids == i
            incidence[rows[in_block], columns[in_block]] = 1
            yield incidence

    sizes = _set_sizes(sets)
    other_sizes = _set_sizes(other_sets)
    intersection = np.zeros((len(sets), len(other_sets)), np.int64)
    for left, right in zip(
        iter_blocks(sets, sizes), iter_blocks(other_sets, other_sizes)
    ):
        intersection += (left @ right.T).astype(np.int64)
    return intersection, sizes[:, None] + other_sizes - intersection
