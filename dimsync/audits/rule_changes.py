"""Audits for data loss from rule changes. Updating or deleting a rule clears its sink table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct

from dimsync.dimensions.replay import SyncHistory
from dimsync.operators.cells import (
    ROW_KEY_COLUMNS,
    apply_writes,
    compact_writes,
    drop_tombstones,
)
from dimsync.operators.routing import (
    Router,
    exclude_dropped_tables,
    filter_keyed_writes,
)
from dimsync.operators.rows import RowTracker, final_rows
from dimsync.operators.rules import is_table_drop, final_rules
from dimsync.plans.staging import materialize


def summarize_rule_change_losses(history: SyncHistory) -> DataFrame:
    """Count the rows and cells lost in each table drop, and the rows later recreated."""
    dropped_seq = col("dropped_seq")
    writes = history.writes(history.changes(exact_only=()))
    cells = apply_writes(history.stored(), writes, within=["dropped_seq"])
    row_generations = cells.groupBy(*ROW_KEY_COLUMNS, dropped_seq).agg(
        count("*").alias("cells")
    )
    is_recreated = bool_or(dropped_seq.isNull()).over(
        Window.partitionBy(*ROW_KEY_COLUMNS)
    )
    losses = (
        row_generations.withColumn("is_back", is_recreated)
        .groupBy(dropped_seq.alias("seq"))
        .agg(
            count("*").alias("rows_lost"),
            F.sum("cells").alias("cells_lost"),
            count_if("is_back").alias("rows_back"),
        )
    )
    drop_events = (
        history.events().filter(is_table_drop()).select("seq", "op", "sink_table")
    )
    return drop_events.join(losses, "seq", "left").fillna(0)


def find_rows_needing_bootstrap(history: SyncHistory) -> DataFrame:
    """Find rows that a rebuild with the final rules would produce but the live sync is missing."""
    # Parse once for both results. Raw text is only needed for rejects, which are discarded here.
    null_string = lit(None).cast("STRING")
    changes = materialize(
        history.changes(exact_only=()).withColumn("value", null_string)
    )
    stored = exclude_dropped_tables(history.stored())
    writes = exclude_dropped_tables(history.writes(changes))
    synced = final_rows(stored, writes, RowTracker(columns=()))
    rebuild_writes = filter_keyed_writes(
        Router(final_rules(history.events())).route(changes)
    )
    rebuilt = (
        drop_tombstones(
            compact_writes(
                rebuild_writes.withColumn("seq", struct("seq", "source_table"))
            )
        )
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.max("seq").alias("last_put"), count("*").alias("cell_count"))
    )
    return rebuilt.join(synced, list(ROW_KEY_COLUMNS), "left_anti").select(
        *ROW_KEY_COLUMNS,
        "last_put.source_table",
        col("last_put.seq").alias("last_seq"),
        "cell_count"
    )
