"""Pack documents into training sequences of several allowed lengths using best-fit bin packing."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from dimsync.llm.tokenizing import count_tokens
from dimsync.plans.staging import materialize

_PLACEMENT_SCHEMA = (
    "doc_id LONG, doc_offset LONG, n_tokens INT, sequence_id LONG, sequence_offset INT, "
    "capacity INT"
)


class Packing(NamedTuple):
    """A bin packing result: each item's bin index and offset, and each bin's capacity."""

    bins: np.ndarray
    offsets: np.ndarray
    capacities: np.ndarray


def sequence_costs(
    capacities: Iterable[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128,
    attention_scale: float = 32768,
) -> dict[int, float]:
    """Return the training cost, in tokens, of each sequence length.

    Every sequence has a fixed ``overhead``, and attention doubles the per-token cost at a length
    of ``attention_scale``. With the defaults, the per-token cost is lowest at a length of 2,048.
    """
    return {
        size: overhead + size + size * size / attention_scale for size in capacities
    }


def pack_texts(
    docs_df: DataFrame, tokenizer_path: str, costs: Mapping[int, float] | None = None
) -> DataFrame:
    """Count each text's tokens, plus one EOS token, and pack with :func:`pack_documents`.

    A null or empty text therefore occupies one token.
    """
    token_counts_df = count_tokens(docs_df.select("doc_id", "text"), tokenizer_path)
    return pack_documents(
        token_counts_df.withColumn("n_tokens", col("n_tokens") + 1), costs
    )


def pack_documents(
    token_counts_df: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_task: int = 10_000,
) -> DataFrame:
    """Pack the ``n_tokens`` of each ``doc_id`` into sequences and return one row per piece.

    ``costs`` maps each allowed sequence length to its cost. A document is split into pieces only
    if it exceeds the maximum length. Each piece starts at ``doc_offset`` in its document and at
    ``sequence_offset`` in sequence ``sequence_id``, whose length is ``capacity``.

    Pieces are hash-partitioned into shards of about ``pieces_per_task``, which have similar length
    distributions and are packed independently. Only ids and lengths are shuffled.

    Ties go to the lower id, then the earlier sequence, so input partitioning does not affect the
    result. Duplicate ids use their maximum token count. Rows with a null id or no tokens are
    dropped; empty input produces empty output. Other columns are ignored.
    """
    costs = dict(sequence_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError(
            "sequence lengths must be positive, and there must be at least one"
        )
    max_length = max(costs)
    total_tokens = col("total")
    pieces_df = materialize(
        token_counts_df.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("n_tokens").cast("long").alias("total"))
        .filter(col("doc_id").isNotNull() & (total_tokens > 0))
        .withColumn(
            "doc_offset", explode(sequence(lit(0), total_tokens - 1, lit(max_length)))
        )
        .withColumn(
            "n_tokens",
            least(total_tokens - col("doc_offset"), lit(max_length)).cast("int"),
        )
        .drop("total")
    )
    num_shards = pieces_df.count() // pieces_per_task + 1

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("doc_offset", "ascending"),
        ]
        shard = shard.sort_by(sort_keys)
        bins, offsets, capacities = find_cheapest_packing(
            shard["n_tokens"].to_pylist(), costs
        )
        return (
            shard.drop_columns("shard")
            .append_column(
                "sequence_id", pa.array(bins * num_shards + shard["shard"].to_numpy())
            )
            .append_column("sequence_offset", pa.array(offsets, pa.int32()))
            .append_column("capacity", pa.array(capacities[bins], pa.int32()))
        )

    sharded_df = pieces_df.withColumn(
        "shard", pmod(xxhash64("doc_id", "doc_offset"), lit(num_shards))
    )
    return sharded_df.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_SCHEMA)


def find_cheapest_packing(sizes: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Try each allowed length as the minimum bin capacity and return the lowest-cost packing.

    Larger bins cost more per token, but can be cheaper overall when smaller ones would waste space.
    """
    packings = (
        pack_best_fit(sizes, costs, min_capacity) for min_capacity in sorted(costs)
    )
    return min(
        packings, key=lambda packing: sum(map(costs.get, packing.capacities.tolist()))
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float], min_capacity: int = 1
) -> Packing:
    """Pack items in the given order using the best-fit heuristic.

    Each item goes to the open bin with the least free space that fits it. If none fits, a new bin
    is opened with the lowest per-token cost among capacities of at least ``min_capacity`` that fit
    the item. Finally, each bin is resized to the cheapest capacity that holds its contents, even
    if that is below ``min_capacity``.
    """
    eligible_capacities = [size for size in costs if size >= min_capacity]
    by_unit_cost = sorted(
        eligible_capacities, key=lambda size: (costs[size] / size, size)
    )
    by_cost = sorted(costs, key=lambda size: (costs[size], size))
    open_bins: list[tuple[int, int]] = []
    loads, bins, offsets = [], [], []
    for size in sizes:
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = next(capacity for capacity in by_unit_cost if capacity >= size)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities = [
        next(capacity for capacity in by_cost if capacity >= load) for load in loads
    ]
    return Packing(
        *(np.array(values, np.int64) for values in (bins, offsets, capacities))
    )


def build_sequences(
    placements_df: DataFrame, tokens_df: DataFrame, pad_id: int
) -> DataFrame:
    """Build the sequences planned by :func:`pack_documents` from each document's ``token_ids``.

    Each row has ``sequence_id``, the ``doc_ids`` and ``piece_lengths`` needed for an attention
    mask, and ``token_ids`` padded to the sequence capacity, which also bounds each group's size.
    """
    doc_tokens_df = tokens_df.groupBy("doc_id").agg(
        max_by("token_ids", struct(F.size("token_ids"), "token_ids")).alias("ids")
    )
    piece_tokens = F.slice(
        "ids", (col("doc_offset") + 1).cast("int"), col("n_tokens")
    ).alias("ids")
    piece = struct("sequence_offset", "doc_id", "n_tokens", piece_tokens)
    sequence_tokens = flatten("pieces.ids")
    padding = array_repeat(lit(pad_id), col("capacity") - F.size(sequence_tokens))
    return (
        placements_df.join(doc_tokens_df, "doc_id")
        .groupBy("sequence_id", "capacity")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.n_tokens").alias("piece_lengths"),
            concat(sequence_tokens, padding).alias("token_ids"),
        )
    )
