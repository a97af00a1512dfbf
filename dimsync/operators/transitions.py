"""Compute cell-level changes: the old and new value of each cell modified by a write."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    map_entries,
    map_filter,
    struct,
    when,
)

from dimsync.operators.cells import (
    CELL_GROUPING_COLUMNS,
    CELL_KEY_COLUMNS,
    CELL_COLUMNS,
    ROW_KEY_COLUMNS,
    WRITE_COLUMNS,
    is_delete,
    writes_to_entries,
)
from dimsync.plans.ordered import preceding, with_running_aggregates
from dimsync.plans.staging import materialize


def drop_unchanged_values(writes: DataFrame) -> DataFrame:
    """Remove nulls, and values already set by the row's previous write, from each put.

    The CDC feed sends full rows, so this removes most values before they are unpivoted without
    affecting the result. Adds ``follows_put``, which is null for the first write to a row.
    """
    put_entries = when(~is_delete(), map_entries("kept")).alias("columns")
    with_previous = with_running_aggregates(
        writes.select(*WRITE_COLUMNS),
        ROW_KEY_COLUMNS,
        ["seq"],
        previous=preceding(F.max, struct("seq", "family", put_entries)),
    )
    previous_entries = when(
        col("previous.family") == col("family"), col("previous.columns")
    )

    def is_changed(name: Column, value: Column) -> Column:
        is_repeated = array_contains(
            previous_entries, struct(name.alias("key"), value.alias("value"))
        )
        return value.isNotNull() & ~is_repeated.eqNullSafe(True)

    follows_put = when(col("previous").isNotNull(), col("previous.columns").isNotNull())
    updates = {"kept": map_filter("kept", is_changed), "follows_put": follows_put}
    return materialize(with_previous.withColumns(updates).drop("previous"))


def cell_changes(cells: DataFrame, writes: DataFrame) -> DataFrame:
    """Return one row per write and changed cell, using the stored ``cells`` as the initial state.

    ``old_value`` is null for an added cell, and ``new_value`` is null for a deleted cell.
    Both inputs are read twice; pass the writes through :func:`drop_unchanged_values` first.
    """
    cell_values = writes_to_entries(writes.filter(~is_delete())).unionByName(
        cells.select(*CELL_COLUMNS), allowMissingColumns=True
    )
    # Expand each row delete into a null-valued tombstone for every column the row ever has.
    deletes = writes.filter(is_delete()).select("seq", *ROW_KEY_COLUMNS)
    tombstones = deletes.join(
        cell_values.select(*CELL_KEY_COLUMNS).distinct(), list(ROW_KEY_COLUMNS)
    )
    with_previous = with_running_aggregates(
        cell_values.unionByName(tombstones, allowMissingColumns=True),
        CELL_GROUPING_COLUMNS,
        ["seq"],
        previous=preceding(F.max, struct("seq", "value")),
    )
    old_value = col("previous.value")
    new_value = col("value")
    return with_previous.filter(
        col("seq").isNotNull() & ~old_value.eqNullSafe(new_value)
    ).select(
        "seq",
        *CELL_KEY_COLUMNS,
        old_value.alias("old_value"),
        new_value.alias("new_value")
    )
