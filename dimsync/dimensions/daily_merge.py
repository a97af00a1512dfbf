"""Merge the change feed into stored dimension tables by day, and report daily change statistics."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    lag,
    lit,
    struct,
    unix_date,
    when,
)

from dimsync.functions.times import DAY, day_start, period_index, to_utc_date
from dimsync.operators.cells import (
    CELL_GROUPING_COLUMNS,
    CELL_KEY_COLUMNS,
    ROW_KEY_COLUMNS,
    lookup_cells,
    settle,
    writes_to_entries,
)
from dimsync.operators.routing import read_writes
from dimsync.plans.concurrent import run_concurrently
from dimsync.plans.small import collect_metadata, create_local_dataframe
from dimsync.plans.staging import materialize
from dimsync.sinks.dimensions import CELL_SCHEMA, DimensionTables, collect_sink_names
from dimsync.sinks.namespace import Namespace
from dimsync.sinks.tables import AppendTable, UpsertTable

_REPORT_SCHEMA = (
    "merge_day DATE, sink_table STRING, writes BIGINT, rows_added BIGINT, rows_removed BIGINT, "
    "rows_changed BIGINT, rows_total BIGINT"
)
_MERGED_DAYS_SCHEMA = "merge_day DATE, messages BIGINT, last_seq BIGINT, run_no BIGINT"
_ENTRY_SCHEMA = f"{CELL_SCHEMA}, day_no BIGINT, seq BIGINT, writes BIGINT"


class DailyArrivalStats(NamedTuple):
    """Message count and highest ``seq`` for one day. The day is merged again if these change."""

    day: date
    messages: int
    last_seq: int


class DailyMerge:
    """A scheduled job that incrementally updates the dimension tables in ``output``.

    The result is equivalent to applying writes ordered by UTC arrival day and then by ``seq``,
    regardless of when each day is delivered. Several pending days are merged in one *run*. A run
    commits its days to ``state`` as its final step, so an interrupted run is simply retried.

    A run parses only its own days, and reads only the stored rows that they write to. The latest
    entry per cell and day is retained, so reports for subsequent days can be corrected when a day
    arrives late. After reloading the dimensions by other means, use a new ``state`` namespace.
    """

    def __init__(
        self, rules: DataFrame, database: str, output: Namespace, state: Namespace
    ):
        self._spark = output.spark
        self._rules = rules
        self._database = database
        self.dimensions = DimensionTables(output)
        report_keys = ["merge_day", "sink_table"]
        self._report = UpsertTable(state, "merge_report", _REPORT_SCHEMA, report_keys)
        self._finished = UpsertTable(
            state, "merged_days", _MERGED_DAYS_SCHEMA, ["merge_day"]
        )
        self._entries = AppendTable(
            state, "daily_entries", _ENTRY_SCHEMA, _get_latest_entries, ["row_key"]
        )
        self._inherited = AppendTable(
            state, "inherited", "sink_table STRING, rows BIGINT"
        )

    def merge_pending(
        self,
        messages: DataFrame,
        until: date | None = None,
        days_per_run: int = 31,
        since: date | None = None,
    ) -> list[date]:
        """Merge the days that are new or have received more messages, and return those days.

        ``since`` and ``until`` (exclusive) bound the date range and are pushed down to the scan.
        """
        if self._inherited.is_unwritten():
            # Record the baseline only on first start. Later, data may come from an interrupted run.
            self.dimensions.take_over()
            row_keys = self.dimensions.cells().select(*ROW_KEY_COLUMNS).distinct()
            self._inherited.load(
                row_keys.groupBy("sink_table").agg(count("*").alias("rows"))
            )
        merged_days = collect_metadata(self._finished.rows(), "days")
        arrivals = (
            messages.filter(_arrived_between(since, until))
            .groupBy(to_utc_date("arrived_at"))
            .agg(count("*"), F.max("seq"))
        )
        arrival_stats = {
            DailyArrivalStats(*row) for row in collect_metadata(arrivals, "days")
        }
        pending = sorted(
            arrival_stats - {DailyArrivalStats(*row[:3]) for row in merged_days}
        )
        first_run_no = max((row.run_no for row in merged_days), default=-1) + 1
        for run_no, start in enumerate(
            range(0, len(pending), days_per_run), first_run_no
        ):
            run_stats = pending[start : start + days_per_run]
            self.merge_run(messages, [stats.day for stats in run_stats], run_no)
            self.record_run(run_stats, run_no)
        return [stats.day for stats in pending]

    def report(self) -> DataFrame:
        """Return one row per completed day and sink written to on that day."""
        (last_run_no,) = self._finished.entries().agg(F.max("run_no")).first()
        return self._report.rows(before=0 if last_run_no is None else last_run_no + 1)

    def merge_run(self, messages: DataFrame, days: list[date], run_no: int) -> None:
        """Merge ``days``, which must be sorted, as run ``run_no``."""
        for table in (self.dimensions, self._report, self._entries, self._finished):
            table.discard_from(run_no)
            table.compact_before(run_no)
        self.dimensions.create_all(collect_sink_names(self._rules))
        in_range = _arrived_between(days[0], days[-1] + DAY)
        # The range filter is logically redundant, but enables Parquet predicate pushdown.
        run_messages = messages.filter(in_range & to_utc_date("arrived_at").isin(days))
        entries = materialize(
            _build_daily_entries(read_writes(run_messages, self._rules, self._database))
        )
        report = self._report_from(days, entries, run_no)
        run_concurrently(
            self._spark,
            lambda: self.dimensions.write(settle(_with_merge_seq(entries)), run_no),
            lambda: self._entries.write(entries, run_no),
            lambda: self._report.upsert(report, run_no),
        )

    def record_run(self, run_stats: Sequence[DailyArrivalStats], run_no: int) -> None:
        """Mark the days of a run as completed."""
        merged_days = create_local_dataframe(
            self._spark, [(*stats, run_no) for stats in run_stats], _MERGED_DAYS_SCHEMA
        )
        self._finished.upsert(merged_days.coalesce(1), run_no)

    def _report_from(
        self, days: list[date], entries: DataFrame, run_no: int
    ) -> DataFrame:
        """Build the report for a run's days and for any completed days after its first day."""
        stored_entries = self.dimensions.entries(before=run_no)
        if (
            not self._finished.entries(run_no)
            .filter(col("merge_day") >= days[0])
            .isEmpty()
        ):
            day = date_from_unix_date("day_no")
            later_entries = self._entries.read(run_no).filter(
                col("day_no") > unix_date(lit(days[0]))
            )
            entries = materialize(
                entries.unionByName(later_entries.filter(~day.isin(days)))
            )
            earlier_entries = _with_merge_seq(
                self._entries.entries(run_no).filter(day < days[0])
            )
            stored_entries = self.dimensions.entries(before=0).unionByName(
                earlier_entries
            )
        initial_cells = lookup_cells(
            stored_entries, materialize(entries.select(*ROW_KEY_COLUMNS).distinct())
        )
        previous_totals = self._report.rows(run_no).filter(col("merge_day") < days[0])
        latest_total = F.max(struct("merge_day", "rows"))["rows"].alias("rows_before")
        initial_counts = (
            previous_totals.withColumnRenamed("rows_total", "rows")
            .unionByName(self._inherited.read(), allowMissingColumns=True)
            .groupBy("sink_table")
            .agg(latest_total)
        )
        return _compute_daily_change_stats(initial_cells, entries, initial_counts)


def _arrived_between(since: date | None, until: date | None) -> Column:
    since_filter = col("arrived_at") >= day_start(since) if since else lit(True)
    return (
        since_filter & (col("arrived_at") < day_start(until)) if until else since_filter
    )


def _with_merge_seq(entries: DataFrame) -> DataFrame:
    return entries.select(
        *CELL_KEY_COLUMNS, "value", array("day_no", "seq").alias("seq")
    )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per cell and day.

    A reprocessed day can only have gained writes, so the maximum entry is also the latest.
    """
    latest_entry = F.max(struct("seq", "value", "writes")).alias("last")
    deduplicated = entries.groupBy(*CELL_GROUPING_COLUMNS, "day_no").agg(latest_entry)
    return deduplicated.select(
        *CELL_KEY_COLUMNS, "last.value", "day_no", "last.seq", "last.writes"
    )


def _build_daily_entries(writes: DataFrame) -> DataFrame:
    """Aggregate writes into the latest entry per cell and day.

    Each write is counted once, on its key cell or on its tombstone.
    """
    day_no = period_index("arrived_at", DAY).alias("day_no")
    counts_as_write = col("value").isNull() | (col("qualifier") == col("key_name"))
    latest_entry = F.max(struct("seq", "value")).alias("last")
    return (
        writes_to_entries(writes, "arrived_at", "key_name")
        .groupBy(*CELL_GROUPING_COLUMNS, day_no)
        .agg(latest_entry, count_if(counts_as_write).alias("writes"))
        .select(*CELL_KEY_COLUMNS, "day_no", "last.*", "writes")
    )


def _compute_daily_change_stats(
    initial_cells: DataFrame, entries: DataFrame, initial_counts: DataFrame
) -> DataFrame:
    """Compute change statistics for each sink and each ``day_no`` on which it was written to.

    ``initial_cells`` holds the starting state of the affected rows, and ``initial_counts`` the
    starting row count of each sink.
    """
    existed_before = col("size_before") > 0
    exists_after = col("size") > 0
    is_changed = col("is_altered") | (col("size") != col("size_before"))
    # Stored cells get a null day_no, so they sort before all new entries.
    timeline = entries.unionByName(initial_cells.drop("seq"), allowMissingColumns=True)
    change_counts = (
        _compute_daily_row_changes(
            settle(timeline.repartition(*ROW_KEY_COLUMNS), within=["day_no"])
        )
        .filter(col("day_no").isNotNull())
        .groupBy("day_no", "sink_table")
        .agg(
            count_if(~existed_before & exists_after).alias("rows_added"),
            count_if(existed_before & ~exists_after).alias("rows_removed"),
            count_if(existed_before & exists_after & is_changed).alias("rows_changed"),
        )
    )
    sink_window = Window.partitionBy("sink_table").orderBy("day_no")
    cumulative_delta = F.sum(col("rows_added") - col("rows_removed")).over(sink_window)
    write_counts = entries.groupBy("day_no", "sink_table").agg(
        F.sum("writes").alias("writes")
    )
    return (
        change_counts.join(initial_counts, "sink_table", "left")
        .withColumn("rows_total", coalesce("rows_before", lit(0)) + cumulative_delta)
        .join(write_counts, ["day_no", "sink_table"])
        .withColumn("merge_day", date_from_unix_date("day_no"))
    )


def _compute_daily_row_changes(entries: DataFrame) -> DataFrame:
    """Compute each row's cell count before and after each day, and whether a put changed a cell.

    The entries are compacted within each day, so a row has at most one per column and day, and a
    day's puts follow its delete. All steps share one shuffle on the row key.
    """
    row_window = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("day_no")
    cell_window = Window.partitionBy(*CELL_GROUPING_COLUMNS).orderBy("day_no")
    value = col("value")
    # Each delete starts a new row generation ("life"). Cells carry over only within a generation.
    generation = count_if(value.isNull()).over(row_window)
    deletes_today = count_if(value.isNull()).over(row_window.rangeBetween(0, 0))
    existed_before = lag("life").over(cell_window) == col("life") - col("deletes_today")
    old_value = when(existed_before, lag(value).over(cell_window))
    is_new_cell = value.isNotNull() & ~lag("life").over(cell_window).eqNullSafe(
        col("life")
    )
    cell_count = F.sum("new_cells").over(
        Window.partitionBy(*ROW_KEY_COLUMNS, "life").orderBy("day_no")
    )
    return (
        entries.withColumns({"life": generation, "deletes_today": deletes_today})
        .withColumns(
            {"is_altered": ~old_value.eqNullSafe(value), "is_new": is_new_cell}
        )
        .groupBy(*ROW_KEY_COLUMNS, "day_no", "life")
        .agg(
            bool_or("is_altered").alias("is_altered"),
            count_if("is_new").alias("new_cells"),
        )
        .withColumn("size", cell_count)
        .withColumn("size_before", lag("size", 1, 0).over(row_window))
    )
