"""Publish full end-of-day snapshots of a dimension."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, lit

from dimsync.dimensions.replay import Replay
from dimsync.functions.casts import safe_cast
from dimsync.functions.times import DAY, day_start, to_utc_date
from dimsync.operators.cells import ROW_KEY_COLUMNS
from dimsync.operators.rows import RowTracker
from dimsync.plans.small import collect_metadata
from dimsync.sinks.namespace import Namespace


@dataclass(frozen=True)
class DailySnapshots:
    """Maintain ``table`` with one partition per day: all rows of ``sink``, with typed columns.

    The net effect of each day's writes on each row is stored in ``<table>_marks``, so processing
    or reprocessing a day parses only that day's messages.
    """

    output: Namespace
    table: str
    sink: str
    key_name: str
    column_types: Mapping[str, str]

    def publish(self, replay: Replay, days: Sequence[date] | None = None) -> DataFrame:
        """Overwrite the snapshots for ``days`` (default: all arrival days) and return the table.

        Late messages for an earlier day take effect once that day is reprocessed.
        """
        replay = replay.only(self.sink)
        tracker = RowTracker(list(self.column_types))
        if days is None:
            days = days_to_process = list_arrival_days(replay.messages)
        else:
            days_to_process = sorted(
                {*days, *self._unmarked_days(replay.messages, days)}
            )
        initial_marks = tracker.combine(tracker.of_cells(replay.initial_cells))
        daily_marks = self._mark_days(replay, tracker, days_to_process)
        marks = daily_marks.unionByName(initial_marks, allowMissingColumns=True)
        snapshots = self._closing(marks, tracker, days)
        return self.output.replace_partitions(
            self.table, snapshots, "snapshot_day", days
        )

    @property
    def _marks_table(self) -> str:
        return f"{self.table}_marks"

    def _unmarked_days(self, messages: DataFrame, days: Sequence[date]) -> list[date]:
        """Return the arrival days, up to the last of ``days``, that no run has processed yet."""
        table_info = self.output.describe(self._marks_table)
        processed_days = set(
            map(
                date.fromisoformat,
                self.output.partitions(table_info.name) if table_info else [],
            )
        )
        first_gap = first_day = min(processed_days, default=date.today())
        while first_gap in processed_days:
            first_gap += DAY
        arrived_at = col("arrived_at")
        may_be_unprocessed = (arrived_at < day_start(first_day)) | (
            arrived_at >= day_start(first_gap)
        )
        candidates = messages.filter(
            may_be_unprocessed & (arrived_at < day_start(max(days, default=first_day)))
        )
        return [
            day for day in list_arrival_days(candidates) if day not in processed_days
        ]

    def _mark_days(
        self, replay: Replay, tracker: RowTracker, days: Sequence[date]
    ) -> DataFrame:
        """Store marks pre-aggregated by row and day, which bounds the work for a hot key."""
        messages = replay.messages
        arrived_at = col("arrived_at")
        if days:
            # The range filter is logically redundant, but enables Parquet predicate pushdown.
            start = day_start(days[0])
            end = day_start(days[-1] + DAY)
            messages = messages.filter((arrived_at >= start) & (arrived_at < end))
        writes = replace(
            replay, messages=messages.filter(to_utc_date(arrived_at).isin(*days))
        ).writes()
        marks = tracker.of_writes(
            writes.withColumn("since", to_utc_date(arrived_at)), "since"
        )
        daily_marks = tracker.combine(marks, "since")
        return self.output.replace_partitions(
            self._marks_table, daily_marks, "since", days
        )

    def _closing(
        self, marks: DataFrame, tracker: RowTracker, days: Sequence[date]
    ) -> DataFrame:
        row_window = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("since")
        end_of_day_marks = {
            mark: F.max(mark).over(row_window) for mark in tracker.marks
        }

        def is_valid_on(day: Column) -> Column:
            has_started = col("since").isNull() | (day >= col("since"))
            return has_started & (col("until").isNull() | (day < col("until")))

        snapshot_days = F.filter(
            lit(list(days)).cast("ARRAY<DATE>"), is_valid_on
        ).alias("snapshot_day")
        typed_columns = (
            safe_cast(tracker.value(name), sql_type).alias(name)
            for name, sql_type in self.column_types.items()
        )
        return (
            marks.withColumns(
                {**end_of_day_marks, "until": lead("since").over(row_window)}
            )
            .filter(tracker.exists())
            .select(snapshot_days, col("row_key").alias(self.key_name), *typed_columns)
            .withColumn("snapshot_day", explode("snapshot_day"))
        )


def list_arrival_days(messages: DataFrame) -> list[date]:
    """Return the distinct UTC arrival dates of the messages, in ascending order."""
    days = messages.select(to_utc_date("arrived_at")).distinct()
    return sorted(day for (day,) in collect_metadata(days, "days"))
