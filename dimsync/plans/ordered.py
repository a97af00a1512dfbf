"""Skew-tolerant running aggregates and row numbering that avoid single-task bottlenecks."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    col,
    desc,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from dimsync.plans.small import collect_metadata
from dimsync.plans.staging import materialize

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 20_000
_SKETCHED_ROWS_PER_SLICE = 200
_MIN_HOT_ROWS = 16


class RunningAggregate(NamedTuple):
    """An aggregate over a key's preceding or following rows, excluding the current row."""

    aggregate: Callable[[str], Column]
    value: Column
    looks_ahead: bool


def preceding(aggregate: Callable[[str], Column], value: Column) -> RunningAggregate:
    """Define a running ``F.max``, ``F.min`` or ``F.sum`` of ``value`` over a key's earlier rows."""
    return RunningAggregate(aggregate, value, looks_ahead=False)


def following(aggregate: Callable[[str], Column], value: Column) -> RunningAggregate:
    """Define a running ``F.max``, ``F.min`` or ``F.sum`` of ``value`` over a key's later rows."""
    return RunningAggregate(aggregate, value, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, like a window function but tolerant of key skew.

    Hot keys are split into slices by the first ``order_by`` column, whose values must be integers
    or null. Each slice is pre-aggregated, and a window over these few partial aggregates computes
    the value each slice carries over from the others. That value is prepended to the slice as one
    extra row. Other keys use a regular window. The result does not depend on which keys are
    classified as hot.

    To get the previous row's ``x``, use ``preceding(F.max, F.struct("seq", "x"))``.
    """
    rows = materialize(rows)
    key_hash = xxhash64(*keys)
    hot_hashes, split_points = _find_hot_keys_and_split_points(
        rows, key_hash, order_by[0]
    )
    values = {name: spec.value for name, spec in aggregates.items()}
    if not hot_hashes:
        return rows.withColumns(values).withColumns(
            _build_window_columns(aggregates, keys, order_by)
        )

    slice_index = when(
        key_hash.isin(hot_hashes), _find_slice_index(col(order_by[0]), split_points)
    )
    sliced = rows.withColumns({**values, "_slice": slice_index, "_is_row": lit(True)})
    carryover_rows = (
        sliced.filter(key_hash.isin(hot_hashes))
        .groupBy(*keys, "_slice")
        .agg(*(spec.aggregate(name).alias(name) for name, spec in aggregates.items()))
        .withColumns(
            {
                **_build_window_columns(aggregates, keys, ["_slice"]),
                "_is_row": lit(False),
            }
        )
    )
    return (
        sliced.unionByName(carryover_rows, allowMissingColumns=True)
        .withColumns(
            _build_window_columns(
                aggregates, [*keys, "_slice"], order_by, lead_by=["_is_row"]
            )
        )
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )


def with_row_numbers(
    rows: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Number all rows from 1 by ``order_by``, range partitioning to avoid a single-task sort."""
    # The low 33 bits of a monotonically increasing id are the row index within its partition.
    partitioned = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", spark_partition_id())
        .withColumn(
            output_column, monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        )
    )
    partition_sizes = dict(
        collect_metadata(partitioned.groupBy("_range").count(), "sort ranges")
    )
    offsets = [1]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    row_number = get(_long_array(offsets), "_range") + col(output_column)
    return partitioned.withColumn(output_column, row_number).drop("_range")


def _build_window_columns(
    aggregates: dict[str, RunningAggregate],
    keys: Sequence[str],
    order_by: Sequence[str],
    lead_by: Sequence[str] = (),
) -> dict[str, Column]:
    # Reverse the sort to look ahead: Spark recomputes unbounded-following frames for every row.
    def build_window_column(name: str, spec: RunningAggregate) -> Column:
        direction = desc if spec.looks_ahead else asc
        window = Window.partitionBy(*keys).orderBy(*lead_by, *map(direction, order_by))
        return spec.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return {name: build_window_column(name, spec) for name, spec in aggregates.items()}


def _find_hot_keys_and_split_points(
    rows: DataFrame, key_hash: Column, order_column: str
) -> tuple[list[int], list[int]]:
    """Estimate which key hashes have more rows than one slice, and split points for even slices.

    The sketches use a bounded sample, so the cost of merging them does not grow with the input.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(num_partitions * _SLICES_PER_PARTITION, _MAX_SLICES)
    quantiles = expr(
        f"array({', '.join(f'{n / num_slices}D' for n in range(1, num_slices))})"
    )
    sample_fraction = min(
        num_slices * _SKETCHED_ROWS_PER_SLICE / max(rows.count(), 1), 1.0
    )
    sketches = (
        F.count("*"),
        call_function("approx_top_k", key_hash, lit(num_slices), lit(8 * num_slices)),
        percentile_approx(order_column, quantiles, 4 * num_slices),
    )
    sample_size, top_hashes, split_points = (
        rows.sample(sample_fraction, seed=0).agg(*sketches).first()
    )
    threshold = max(sample_size / num_slices, _MIN_HOT_ROWS)
    return [item for item, count in top_hashes if count > threshold], sorted(
        set(split_points or [0])
    )


def _find_slice_index(position: Column, split_points: list[int]) -> Column:
    """Build a binary search expression for the slice containing ``position``. Null maps to 0."""
    steps = lit([1 << bit for bit in reversed(range(len(split_points).bit_length()))])
    bounds = _long_array(split_points)

    def advance(index: Column, step: Column) -> Column:
        return when(position >= get(bounds, index + step - 1), index + step).otherwise(
            index
        )

    return F.aggregate(steps, lit(0), advance)


def _long_array(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")
