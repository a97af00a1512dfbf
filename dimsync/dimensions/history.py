"""Dimension history: SCD Type 2 versions and point-in-time snapshot diffs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from dimsync.dimensions.replay import Replay
from dimsync.operators.cells import CELL_KEY_COLUMNS, diff_write_orders
from dimsync.operators.rows import BEFORE, RowTracker
from dimsync.plans.ordered import following, preceding, with_running_aggregates


def build_scd2_history(
    replay: Replay, sink: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history, with a new version whenever ``tracked_columns`` change.

    A version is valid from the write that opened it to the write that closed it; current versions
    have a null end. A delete closes a version; the next put opens a new one even with equal values.
    """
    replay = replay.only(sink)
    tracker = RowTracker(tracked_columns)
    initial_marks = tracker.combine(tracker.of_cells(replay.initial_cells))
    write_marks = tracker.of_writes(
        replay.writes(exact_only=tracked_columns), "seq", "arrived_at"
    )
    timeline = tracker.with_earlier_marks(
        write_marks.unionByName(initial_marks, allowMissingColumns=True)
    )

    def build_state(prefix: str) -> Column:
        return when(tracker.exists(prefix), struct(*tracker.values(prefix)))

    transitions = (
        timeline.withColumns(
            {mark: greatest(mark, BEFORE + mark) for mark in tracker.marks}
        )
        .filter(~build_state(BEFORE).eqNullSafe(build_state("")))
        .select("row_key", "seq", "arrived_at", build_state("").alias("state"))
    )
    is_version = col("state").isNotNull()
    intervals = with_running_aggregates(
        transitions,
        ["row_key"],
        ["seq"],
        earlier_versions=preceding(F.sum, is_version.cast("BIGINT")),
        next_turn=following(F.min, struct("seq", "arrived_at")),
    )
    return intervals.filter(is_version).select(
        "row_key",
        (coalesce("earlier_versions", lit(0)) + 1).cast("INT").alias("version_no"),
        "state.*",
        col("seq").alias("from_seq"),
        col("next_turn.seq").alias("to_seq"),
        col("arrived_at").alias("valid_from"),
        col("next_turn.arrived_at").alias("valid_to"),
    )


def diff_snapshots(replay: Replay, from_time: datetime, to_time: datetime) -> DataFrame:
    """Return the cells ``added``, ``removed`` or ``changed`` between two arrival times."""

    def seq_before(cutoff: datetime) -> Column:
        return when(col("arrived_at") < lit(cutoff), col("seq"))

    writes = replay.writes().filter(col("arrived_at") < lit(max(from_time, to_time)))
    changed_cells = diff_write_orders(
        replay.initial_cells,
        writes,
        old_value=seq_before(from_time),
        new_value=seq_before(to_time),
    )
    change_type = (
        when(col("old_value").isNull(), "added")
        .when(col("new_value").isNull(), "removed")
        .otherwise("changed")
    )
    return changed_cells.select(
        *CELL_KEY_COLUMNS, change_type.alias("kind"), "old_value", "new_value"
    )
