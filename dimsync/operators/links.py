"""Traverse graphs in which every node has at most one parent: chains, trees and cycles.

Both traversals use pointer doubling, so a depth of one million takes about twenty joins. Every
iteration is checkpointed and holds one row per node, never one per ancestor.

The input has a unique ``node`` key and a ``parent``, which is null or the key of another row.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    least,
    lit,
    struct,
    when,
)

from dimsync.plans.staging import materialize, materialize_pass

_EXACT_SUM_TYPE = "DECIMAL(38,0)"


def walk_to_end(nodes: DataFrame, label: str, with_path: bool = False) -> DataFrame:
    """Follow parent links from each node to its root.

    Adds the root's ``label`` as ``end`` and the number of hops as ``steps``. ``with_path`` also
    adds ``path``, the nodes from the root down to this one. All are null for nodes that are on a
    cycle or lead into one.
    """
    initial_columns = {"_next": col("parent"), "end": col(label)}
    initial_columns["steps"] = col("parent").isNotNull().cast("BIGINT")
    if with_path:
        initial_columns["path"] = array("node")
    ancestor = col("_ahead")
    updates = {"_next": ancestor["_next"], "end": ancestor["end"]}
    updates["steps"] = col("steps") + ancestor["steps"]
    if with_path:
        updates["path"] = concat(ancestor["path"], "path")

    is_active = col("_next").isNotNull()
    state = materialize(nodes.withColumns(initial_columns))
    active_count = None
    for iteration in count(1):
        active_count, prev_active_count = state.filter(is_active).count(), active_count
        # If no node reached its root in the last iteration, the rest all lead into cycles.
        if active_count in (0, prev_active_count):
            break
        ancestors = state.select(
            col("node").alias("_next"), struct(*initial_columns).alias("_ahead")
        )
        advanced = (
            state.filter(is_active)
            .join(ancestors, "_next")
            .withColumns(updates)
            .drop("_ahead")
        )
        state = materialize_pass(
            state.filter(~is_active).unionByName(advanced), iteration
        )
    result_columns = {name: when(~is_active, col(name)) for name in initial_columns}
    return state.withColumns(result_columns).drop("_next")


def total_subtrees(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``total_<measure>``, the sum of each measure over a node and all its descendants.

    Measures must be integers. Each node is counted once, even in a cycle.
    """
    totals = [f"total_{measure}" for measure in measures]
    initial_totals = {
        total: col(measure).cast(_EXACT_SUM_TYPE)
        for total, measure in zip(totals, measures)
    }
    state = materialize(
        nodes.withColumns(
            {**initial_totals, "_far": col("parent"), "_low": col("node")}
        )
    )
    prev_reached_count = None
    for iteration in count(1):
        state = materialize_pass(_apply_pointer_doubling(state, totals), iteration)
        reached_count, unconverged_count = state.agg(
            count_if("_reached"), count_if("_unsettled")
        ).first()
        if reached_count == 0 or (
            reached_count == prev_reached_count and unconverged_count == 0
        ):
            break
        prev_reached_count = reached_count
    if reached_count:
        state = _aggregate_cycles(state, dict(zip(totals, measures)))
    return state.select(
        *nodes.columns, *(col(total).cast("BIGINT") for total in totals)
    )


def _apply_pointer_doubling(state: DataFrame, totals: Sequence[str]) -> DataFrame:
    """Double the distance covered, from ``n`` hops to ``2n``.

    ``_far`` is the ancestor ``n`` hops up, ``_low`` is the minimum key on the path to it, and the
    totals cover nodes fewer than ``n`` hops down. Nodes that stay ``_reached`` at every distance
    are on a cycle, and have converged on the same ``_low`` once none of them is ``_unsettled``.
    """
    descendant_totals = (
        state.filter(col("_far").isNotNull())
        .groupBy(col("_far").alias("node"))
        .agg(struct(*(F.sum(total).alias(total) for total in totals)).alias("_below"))
    )
    ancestors = state.select(
        col("node").alias("_via"), struct("_far", "_low").alias("_above")
    )
    subtotals = col("_below")
    ancestor = col("_above")
    without_ancestor = state.filter(col("_far").isNull())
    return (
        state.join(ancestors, col("_far") == col("_via"))
        .unionByName(without_ancestor, allowMissingColumns=True)
        .join(descendant_totals, "node", "left")
        .withColumns(
            {
                **{
                    total: col(total) + coalesce(subtotals[total], lit(0))
                    for total in totals
                },
                "_far": ancestor["_far"],
                "_low": least("_low", ancestor["_low"]),
                "_reached": subtotals.isNotNull(),
                "_unsettled": subtotals.isNotNull() & (ancestor["_low"] < col("_low")),
            }
        )
        .drop("_via", "_above", "_below")
    )


def _aggregate_cycles(state: DataFrame, measure_by_total: dict[str, str]) -> DataFrame:
    """Set the totals of each node on a cycle to the sums over its connected component."""
    cycle_ids = state.filter("_reached").select(col("node").alias("_far"), "_low")
    sums = [F.sum(measure).alias(measure) for measure in measure_by_total.values()]
    cycle_totals = (
        state.groupBy("_far")
        .agg(*sums)
        .join(cycle_ids, "_far")
        .groupBy("_low")
        .agg(struct(*sums).alias("_cycle"))
    )
    updates = {
        total: col("_cycle")[measure] for total, measure in measure_by_total.items()
    }
    cycle_nodes = (
        state.filter("_reached")
        .join(materialize(cycle_totals), "_low")
        .withColumns(updates)
    )
    return state.filter(~col("_reached")).unionByName(cycle_nodes.drop("_cycle"))
