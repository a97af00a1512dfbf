"""Compute exact link counts within groups of candidate sets without materializing pairs.

Each group is split into blocks, and one task compares a pair of blocks (a tile) by matrix
multiplication. For a large group, a centre is computed first. Sets close enough to it (the core)
are guaranteed to be linked to each other, so they are counted without being compared, and large
clusters of near-duplicates take linear time. The cost for non-core sets (the rim) is their count
times the group size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from dimsync.llm.batches import map_groups
from dimsync.llm.components import label_components
from dimsync.llm.salting import with_group_aggregates
from dimsync.plans.small import broadcast_if_small
from dimsync.plans.staging import materialize

# A set with more shingles than this counts as multiple sets when sizing blocks.
_SHINGLES_PER_PLACE = 2048
_CENTRE_SAMPLE_SIZE = 40
_CELLS_PER_MATMUL = 1 << 22


def count_links(members: DataFrame, threshold: float, block_sets: int) -> DataFrame:
    """Return rows of ``set_id``, a partial ``links`` count, and the ID of a ``connected`` set.

    ``members`` is read multiple times. It has one row per ``set_id`` with its ``group``,
    ``shingles`` and number of ``copies``. A set's partial counts sum to the total copies of all
    other sets in its group that meet the similarity threshold. The edges from ``set_id`` to
    ``connected`` span the connected components of these links.
    """
    num_slots = ceil(size("shingles") / _SHINGLES_PER_PLACE).alias("places")
    flagged = _flag_core_sets(members, threshold, block_sets)
    sets = flagged.select("set_id", "group", "copies", num_slots, "in_core")
    in_core = F.col("in_core")
    aggs = {
        "rim_places": (F.sum, when(in_core, 0).otherwise(F.col("places"))),
        "core_places": (F.sum, when(in_core, F.col("places")).otherwise(0)),
        "core_copies": (F.sum, when(in_core, F.col("copies"))),
        "core_lowest": (F.min, when(in_core, F.col("set_id"))),
    }
    sets = materialize(with_group_aggregates(sets, "group", "set_id", **aggs))
    other_copies = F.col("core_copies") - F.col("copies")
    core_links = sets.filter(in_core).select("set_id", other_copies, "core_lowest")

    tiles = _replicate_to_tiles(
        sets.join(members.select("set_id", "shingles"), "set_id"), block_sets
    )
    compare = partial(_compare_tile, threshold=threshold)
    schema = "set_id LONG, links LONG, connected LONG"
    return map_groups(tiles, ["group", "first", "second"], compare, schema).union(
        core_links
    )


def _flag_core_sets(members: DataFrame, threshold: float, block_sets: int) -> DataFrame:
    """Add ``in_core``, which can only be true in groups larger than one block.

    If two sets lack m and m' of a centre's c shingles and have e and e' extra shingles, their
    Jaccard similarity is at least (c - m - m') / (c + e + e'). This bound holds for any centre, so
    building it by majority vote over a sample affects only the size of the core.
    """
    group_sizes = members.groupBy("group").agg(count("*").alias("size"))
    large_groups = materialize(group_sizes.filter(F.col("size") > block_sets))
    centres = materialize(
        members.join(broadcast_if_small(large_groups), "group")
        .filter(pmod(xxhash64("set_id"), "size") < _CENTRE_SAMPLE_SIZE)
        .select("group", "size", explode("shingles").alias("shingle"))
        .groupBy("group", "size", "shingle")
        .count()
        .filter(2 * F.col("count") > least("size", lit(_CENTRE_SAMPLE_SIZE)))
        .groupBy("group")
        .agg(collect_list("shingle").alias("centre"))
    )
    num_shared = size(array_intersect("shingles", "centre"))
    num_missing, num_extra = (
        size(name) - F.col("shared") for name in ("centre", "shingles")
    )
    is_near_centre = 2 * (num_missing + threshold * num_extra) < (1 - threshold) * size(
        "centre"
    )
    return (
        members.join(broadcast_if_small(centres), "group", "left")
        .withColumn("shared", num_shared)
        .withColumn("in_core", F.col("centre").isNotNull() & is_near_centre)
    )


def _replicate_to_tiles(sets: DataFrame, block_sets: int) -> DataFrame:
    """Replicate each set to every block pair that includes its block, except core-core pairs."""
    rim_blocks, core_blocks = (
        ceil(F.col(c) / block_sets) for c in ("rim_places", "core_places")
    )

    def when_in_core(core_value: Column, rim_value: Column) -> Column:
        return when(F.col("in_core"), core_value).otherwise(rim_value)

    set_hash = xxhash64("group", "set_id")
    block = when_in_core(
        rim_blocks + pmod(set_hash, core_blocks), pmod(set_hash, rim_blocks)
    )
    other_block = explode(
        sequence(lit(0), when_in_core(rim_blocks, rim_blocks + core_blocks) - 1)
    )
    return (
        sets.filter(F.col("rim_places") > 0)
        .select(
            "group", "set_id", "copies", "shingles", block.alias("block"), other_block
        )
        .withColumns(
            {"first": least("block", "col"), "second": greatest("block", "col")}
        )
        .drop("col")
    )


def _compare_tile(tile: pa.RecordBatch, threshold: float) -> list[np.ndarray]:
    tile = tile.take(np.argsort(tile["set_id"]))
    ids = tile["set_id"].to_numpy()
    blocks = tile["block"].to_numpy()
    sizes = tile["shingles"].value_lengths().to_numpy()
    overlaps = _pairwise_intersection_sizes(tile["shingles"])
    adjacency = overlaps / (sizes[:, None] + sizes - overlaps) >= threshold
    np.fill_diagonal(adjacency, False)
    if tile["first"][0] != tile["second"][0]:
        adjacency &= blocks[:, None] != blocks
    link_counts = adjacency @ tile["copies"].to_numpy()
    return [
        col[link_counts > 0]
        for col in (ids, link_counts, ids[label_components(adjacency)])
    ]


def _pairwise_intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Count the shingles shared by each pair of sets. Only off-diagonal entries are meaningful."""
    rows = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    rows = rows[is_shared[codes]]
    cols = (is_shared.cumsum() - 1)[codes[is_shared[codes]]]
    order = np.argsort(cols)
    rows = rows[order]
    cols = cols[order]
    num_cols = int(is_shared.sum())

    overlaps = np.zeros((len(sets), len(sets)))
    chunk_size = max(_CELLS_PER_MATMUL // len(sets), 1)
    for start in range(0, num_cols, chunk_size):
        chunk = slice(*cols.searchsorted([start, start + chunk_size]))
        incidence = np.zeros((len(sets), min(chunk_size, num_cols - start)), np.float32)
        incidence[rows[chunk], cols[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
