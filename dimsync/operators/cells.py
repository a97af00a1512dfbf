"""Apply puts and deletes to sparse rows of string cells.

A put sets one cell for each non-null value in ``kept`` and leaves the row's other cells unchanged,
so an update to null does not clear a cell. A delete removes the whole row.

Writes are represented as *entries*: cells with the ``seq`` that set them, and *tombstones*, whose
family, qualifier and value are null. A null ``seq`` is older than every write. ``seq`` may be of
any sortable type.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode_outer,
    lead,
    lit,
    map_entries,
    rank,
    struct,
    when,
)

from dimsync.operators.envelopes import DELETE
from dimsync.plans.pruning import build_key_filter
from dimsync.plans.small import broadcast_if_small

ROW_KEY_COLUMNS = ("sink_table", "row_key")
CELL_KEY_COLUMNS = (*ROW_KEY_COLUMNS, "family", "qualifier")
# The cell key reordered for grouping. Spark sorts by a prefix of the first column, so that column
# should have the highest cardinality.
CELL_GROUPING_COLUMNS = ("row_key", "qualifier", "sink_table", "family")
CELL_COLUMNS = (*CELL_KEY_COLUMNS, "value")
WRITE_COLUMNS = ("seq", "op_type", *ROW_KEY_COLUMNS, "family", "kept")


def is_delete() -> Column:
    """Return a predicate that matches row deletes. All other writes are puts."""
    return col("op_type") == DELETE


def writes_to_entries(writes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode writes into one entry per cell set by a put and one tombstone per delete."""
    cells = when(~is_delete(), col("kept"))
    return (
        writes.select(
            "seq",
            *ROW_KEY_COLUMNS,
            when(~is_delete(), col("family")).alias("family"),
            explode_outer(cells).alias("qualifier", "value"),
            *passthrough_cols,
        )
    ).filter(col("value").isNotNull() | col("family").isNull())


def cells_to_entries(cells: DataFrame) -> DataFrame:
    """Convert stored cells to entries. Cells without a ``seq`` predate every write."""
    return cells if "seq" in cells.columns else cells.withColumn("seq", lit(None))


def drop_tombstones(entries: DataFrame) -> DataFrame:
    """Filter out tombstones, keeping only cell entries."""
    return entries.filter(col("value").isNotNull())


def get_latest_entries(writes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest entry for each cell and the latest tombstone for each row.

    Writes are partially aggregated before the shuffle, so hot row keys do not cause skew.
    """
    latest_entry = F.max(struct("seq", "value")).alias("last")
    latest_df = (
        writes_to_entries(writes, *within)
        .groupBy(*CELL_GROUPING_COLUMNS, *within)
        .agg(latest_entry)
    )
    return latest_df.select(*CELL_KEY_COLUMNS, *within, "last.value", "last.seq")


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return each row's latest delete and its latest put for each distinct set of cells written.

    Writes are reduced map-side before the shuffle, so the cost of a hot row key depends on the
    number of distinct cell sets written, not on the number of writes.
    """
    qualifiers = F.filter(map_entries("kept"), lambda cell: cell["value"].isNotNull())[
        "key"
    ]
    window = Window.partitionBy(
        "row_key", "sink_table", "family", when(~is_delete(), qualifiers)
    )
    ranked_df = writes.select(
        *WRITE_COLUMNS, rank().over(window.orderBy(desc("seq"))).alias("_age")
    )
    return ranked_df.filter(col("_age") == 1).drop("_age")


def settle(entries: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Drop entries superseded by a later entry or tombstone.

    All entries for a row are shuffled to one task, so they must come from
    :func:`get_latest_entries`, :func:`get_latest_writes` or stored tables, never from a raw log.
    """
    row_window = Window.partitionBy(*ROW_KEY_COLUMNS, *within).orderBy(
        "family", "qualifier", "seq", "value"
    )
    running_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    column_key = struct("family", "qualifier")
    is_tombstone = col("value").isNull()
    # Tombstones have a null family and sort first, so the running maximum includes all of them.
    deleted_seq = F.max(when(is_tombstone, col("seq"))).over(running_window)
    is_latest = ~lead(column_key).over(row_window).eqNullSafe(column_key)
    should_keep = is_latest & (
        is_tombstone | deleted_seq.isNull() | (col("seq") > deleted_seq)
    )
    return entries.withColumn("_stands", should_keep).filter("_stands").drop("_stands")


def lookup_cells(entries: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Look up current cells by sink table and row key, without a full scan of stored entries."""
    lookup_df = broadcast_if_small(keys_df.select(*ROW_KEY_COLUMNS))
    pruned_df = entries.filter(build_key_filter(keys_df, "row_key"))
    return drop_tombstones(
        settle(pruned_df.join(lookup_df, list(ROW_KEY_COLUMNS), "left_semi"))
    )


def compact_writes(writes: DataFrame) -> DataFrame:
    """Compact writes into the minimal set of entries with the same effect on any stored table."""
    # Shuffle and sort before exploding, so the far more numerous cells need little further sorting.
    sorted_df = (
        get_latest_writes(writes)
        .repartition(*ROW_KEY_COLUMNS)
        .sortWithinPartitions(*ROW_KEY_COLUMNS)
    )
    return settle(writes_to_entries(sorted_df).select(*CELL_COLUMNS, "seq"))


def apply_writes(
    cells: DataFrame, writes: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Apply writes in ``seq`` order and return the resulting cells, each with the seq that set it.

    ``within`` lists additional key columns, which must be present in both inputs.
    """
    entries = get_latest_entries(writes, within)
    stored_entries = cells_to_entries(cells).select(*entries.columns)
    return drop_tombstones(settle(entries.unionByName(stored_entries), within))


def upsert_cells(cells: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply only the puts, so that historical facts can still join to rows deleted at the source."""
    return apply_writes(cells, writes.filter(~is_delete()))


def delete_rows(cells: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply only the deletes, removing all cells of each deleted row."""
    return cells.join(
        writes.filter(is_delete()).select(*ROW_KEY_COLUMNS).distinct(),
        list(ROW_KEY_COLUMNS),
        "left_anti",
    )


def diff_write_orders(
    cells: DataFrame, writes: DataFrame, **orderings: Column
) -> DataFrame:
    """Apply the writes under two orderings at once and return the cells whose results differ.

    Each keyword maps an output column name to the expression that orders the writes for that
    result. Writes with a null sort key are skipped. Missing cells appear as null.
    """
    left_col, right_col = orderings
    entries = writes_to_entries(writes.withColumns(orderings), *orderings)

    def get_latest_entry(order_col: str) -> Column:
        entry = struct(col(order_col).alias("position"), "value")
        return F.max(when(col(order_col).isNotNull(), entry)).alias(order_col)

    def resolve_value(order_col: str) -> Column:
        entry = col(order_col)
        tombstone_position = when(col("family").isNull(), entry["position"])
        deleted_at = F.max(tombstone_position).over(
            Window.partitionBy(*ROW_KEY_COLUMNS)
        )
        return when(deleted_at.isNull(), coalesce(entry["value"], "value")).when(
            entry["position"] > deleted_at, entry["value"]
        )

    return (
        entries.groupBy(*CELL_GROUPING_COLUMNS)
        .agg(get_latest_entry(left_col), get_latest_entry(right_col))
        .unionByName(cells.select(*CELL_COLUMNS), allowMissingColumns=True)
        .repartition(*ROW_KEY_COLUMNS)
        .groupBy(*CELL_GROUPING_COLUMNS)
        .agg(*(F.max(name).alias(name) for name in (left_col, right_col, "value")))
        .select(
            *CELL_KEY_COLUMNS,
            resolve_value(left_col).alias(left_col),
            resolve_value(right_col).alias(right_col),
        )
        .filter(~col(left_col).eqNullSafe(col(right_col)))
    )
