"""Profiling and data quality audits for the dimension tables."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    length,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    max_by,
    row_number,
    struct,
    try_element_at,
    when,
)

from dimsync.dimensions.replay import Replay
from dimsync.operators.cells import (
    CELL_GROUPING_COLUMNS,
    CELL_KEY_COLUMNS,
    ROW_KEY_COLUMNS,
    WRITE_COLUMNS,
    apply_writes,
    diff_write_orders,
    is_delete,
)
from dimsync.operators.envelopes import UPDATE
from dimsync.operators.rows import RowTracker, get_final_marks
from dimsync.plans.ordered import following, with_running_aggregates
from dimsync.plans.small import broadcast_if_small
from dimsync.plans.staging import materialize

WHOLE_ROW = "*"


class ForeignKey(NamedTuple):
    """A column in one sink table that references the row key of another."""

    sink: str
    column: str
    target: str


def profile_columns(cells: DataFrame) -> DataFrame:
    """Compute each stored column's fill rate, cardinality, length range and most frequent value."""
    column_key = ("sink_table", "family", "qualifier")
    # Flag one cell per row so the same aggregation can also count each sink's rows.
    is_first_cell = (
        row_number().over(
            Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("family", "qualifier")
        )
        == 1
    )
    value_counts = (
        cells.withColumn("opens_row", is_first_cell)
        .groupBy(*column_key, "value")
        .agg(count("*").alias("cells"), count_if("opens_row").alias("rows"))
    )
    column_stats = value_counts.groupBy(*column_key).agg(
        F.sum("cells").alias("cells"),
        F.sum("rows").alias("rows"),
        count("*").alias("distinct_values"),
        F.min(length("value")).alias("min_length"),
        F.max(length("value")).alias("max_length"),
        F.min(struct((-col("cells")).alias("negated_count"), "value")).alias("top"),
    )
    return column_stats.select(
        *column_key,
        "cells",
        (col("cells") / F.sum("rows").over(Window.partitionBy("sink_table"))).alias(
            "fill_rate"
        ),
        "distinct_values",
        "min_length",
        "max_length",
        col("top.value").alias("top_value"),
        (-col("top.negated_count")).alias("top_count"),
    )


def reconcile(
    replay: Replay, sources: Mapping[str, DataFrame], key: str = "id"
) -> DataFrame:
    """Report every ``missing_row``, ``extra_row`` and ``wrong_value`` against the source database.

    ``sources`` maps each sink to its source rows: the ``key`` column plus the columns to compare.
    """

    def to_string_map(columns: Sequence[str]) -> Column:
        values = (col(column).cast("STRING") for column in columns)
        return map_from_arrays(lit(list(columns)), array(*values))

    def normalize_source(sink: str, df: DataFrame) -> DataFrame:
        key_columns = lit(sink).alias("sink_table"), col(key).cast("STRING").alias(
            "row_key"
        )
        return df.select(
            *key_columns, to_string_map(df.drop(key).columns).alias("source")
        )

    value_columns = sorted(
        {column for df in sources.values() for column in df.columns} - {key}
    )
    stored = (
        replay.only(*sources)
        .rows(value_columns)
        .select(*ROW_KEY_COLUMNS, to_string_map(value_columns).alias("stored"))
    )
    source = reduce(
        DataFrame.union, (normalize_source(*item) for item in sources.items())
    )
    finding = (
        when(col("stored").isNull(), "missing_row")
        .when(col("source").isNull(), "extra_row")
        .otherwise("wrong_value")
    )
    mismatches = map_filter(
        "source", lambda name, value: ~value.eqNullSafe(col("stored")[name])
    )
    whole_row_marker = create_map(lit(WHOLE_ROW), lit(None).cast("STRING"))
    diffs = when(finding == "wrong_value", mismatches).otherwise(whole_row_marker)
    return (
        source.join(stored, list(ROW_KEY_COLUMNS), "full")
        .select("*", explode(diffs).alias("column_name", "source_value"))
        .select(
            *ROW_KEY_COLUMNS,
            "column_name",
            finding.alias("finding"),
            "source_value",
            try_element_at("stored", "column_name").alias("stored_value"),
        )
    )


def find_stale_null_cells(replay: Replay) -> DataFrame:
    """Find stale cells that the source later set to null; nulls never overwrite stored values."""
    writes = materialize(replay.writes().select(*WRITE_COLUMNS))
    null_columns = map_keys(map_filter("kept", lambda _, value: value.isNull()))
    null_writes = writes.filter(~is_delete()).select(
        *ROW_KEY_COLUMNS, "family", explode(null_columns).alias("qualifier"), "seq"
    )
    cells = apply_writes(replay.initial_cells, writes)
    with_cleared_seq = with_running_aggregates(
        cells.unionByName(null_writes, allowMissingColumns=True),
        CELL_GROUPING_COLUMNS,
        ["seq"],
        cleared_seq=following(F.min, when(col("value").isNull(), col("seq"))),
    )
    return with_cleared_seq.dropna(subset=["value", "cleared_seq"]).select(
        *CELL_KEY_COLUMNS,
        col("value").alias("stale_value"),
        col("seq").alias("written_seq"),
        "cleared_seq",
    )


def find_key_change_orphans(replay: Replay) -> DataFrame:
    """Find rows orphaned under their old key after a key change in the source."""
    old_key = when(col("op_type") == UPDATE, try_element_at("old", "key_name"))
    writes = materialize(
        replay.writes("old").select(*WRITE_COLUMNS, old_key.alias("old_key"))
    )
    key_changes = materialize(
        writes.filter(col("old_key") != col("row_key"))
        .groupBy("sink_table", "old_key")
        .agg(max_by("row_key", "seq").alias("new_key"), F.max("seq").alias("seq"))
    )
    candidate_keys = broadcast_if_small(
        key_changes.select("sink_table", col("old_key").alias("row_key"))
    )
    cells = apply_writes(
        replay.initial_cells.join(candidate_keys, list(ROW_KEY_COLUMNS), "left_semi"),
        writes.join(candidate_keys, list(ROW_KEY_COLUMNS), "left_semi"),
    )
    # Every put writes the key column, so a row's highest cell seq identifies its last put.
    row_stats = cells.groupBy("sink_table", col("row_key").alias("old_key")).agg(
        count("*").alias("cell_count"), F.max("seq").alias("put_seq")
    )
    return (
        key_changes.join(row_stats, ["sink_table", "old_key"])
        .filter(col("put_seq").isNull() | (col("put_seq") < col("seq")))
        .drop("put_seq")
    )


def find_dangling_foreign_keys(
    replay: Replay, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Find foreign key values with no target row, and the delete that removed it, if any."""
    replay = replay.only(
        *{name for fk in foreign_keys for name in (fk.sink, fk.target)}
    )
    tracker = RowTracker(sorted({fk.column for fk in foreign_keys}))
    writes = replay.writes(exact_only=tracker.columns)
    row_states = materialize(get_final_marks(replay.initial_cells, writes, tracker))

    def build_reference(fk: ForeignKey) -> Column:
        key = when(col("sink_table") == fk.sink, tracker.value(fk.column))
        fk_metadata = lit(fk.column).alias("qualifier"), lit(fk.target).alias("target")
        return struct(*fk_metadata, key.alias("missing_key"))

    references = (
        row_states.select(
            "sink_table", inline(array(*map(build_reference, foreign_keys)))
        )
        .filter(col("missing_key").isNotNull())
        .groupBy("sink_table", "qualifier", "target", "missing_key")
        .agg(count("*").alias("referring_rows"))
    )
    targets = row_states.select(
        col("sink_table").alias("target"),
        col("row_key").alias("missing_key"),
        tracker.exists().alias("is_there"),
        tracker.deleted_seq().alias("deleted_seq"),
    )
    return (
        references.join(targets, ["target", "missing_key"], "left")
        .filter(~col("is_there").eqNullSafe(True))
        .select(
            "sink_table", "qualifier", "missing_key", "referring_rows", "deleted_seq"
        )
    )


def find_commit_order_mismatches(replay: Replay) -> DataFrame:
    """Find cells whose value would differ if writes were applied in commit order."""
    commit_order = ("ts", "xid", "xoffset")
    return diff_write_orders(
        replay.initial_cells,
        replay.writes(*commit_order),
        arrival_value=col("seq"),
        commit_value=struct(*commit_order, "seq"),
    )
