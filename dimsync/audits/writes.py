"""Audits for write outcomes, hot rows and key collisions in shared sinks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    max_by,
    row_number,
    size,
    struct,
    when,
)

from dimsync.dimensions.replay import Replay
from dimsync.functions.text import join_names
from dimsync.functions.times import MINUTE, period_index
from dimsync.operators.cells import ROW_KEY_COLUMNS, is_delete
from dimsync.operators.routing import (
    AsOfRouter,
    filter_keyed_writes,
    read_changes_for_rules,
)
from dimsync.operators.transitions import cell_changes, drop_unchanged_values
from dimsync.plans.ordered import preceding, with_running_aggregates
from dimsync.plans.staging import materialize


def count_write_outcomes(replay: Replay) -> DataFrame:
    """Count writes by their effect on the target row.

    Puts are classified as ``created``, ``changed`` or ``no_change``; deletes as ``deleted`` or
    ``nothing_to_delete``.
    """
    writes = drop_unchanged_values(replay.writes())
    effective_seqs = cell_changes(replay.initial_cells, writes).select("seq").distinct()
    # Only a row's first write depends on the initial state, so hot rows do not skew this join.
    first_writes = writes.filter(col("follows_put").isNull())
    matched_seqs = first_writes.join(
        replay.initial_cells, list(ROW_KEY_COLUMNS), "left_semi"
    ).select("seq")
    row_existed = coalesce("follows_put", "meets_stored", lit(False))
    effect = (
        when(is_delete(), when(row_existed, "deleted").otherwise("nothing_to_delete"))
        .when(~row_existed, "created")
        .when(col("alters"), "changed")
        .otherwise("no_change")
    )
    return (
        writes.join(effective_seqs.withColumn("alters", lit(True)), "seq", "left")
        .join(matched_seqs.withColumn("meets_stored", lit(True)), "seq", "left")
        .groupBy("sink_table", "op_type", effect.alias("effect"))
        .agg(count("*").alias("writes"), count_distinct("row_key").alias("row_keys"))
    )


def find_hot_rows(writes: DataFrame, top_n: int) -> DataFrame:
    """Return each sink's ``top_n`` most written rows, with write share and peak per-minute rate."""
    minute_counts = writes.groupBy(
        *ROW_KEY_COLUMNS, period_index("arrived_at", MINUTE)
    ).count()
    row_stats = materialize(
        minute_counts.groupBy(*ROW_KEY_COLUMNS).agg(
            F.sum("count").alias("writes"), F.max("count").alias("peak_minute_writes")
        )
    )
    # Spark applies the rank limit before the shuffle, so no task receives an entire sink.
    rank_window = Window.partitionBy("sink_table").orderBy(desc("writes"), "row_key")
    ranked = row_stats.withColumn("rank_no", row_number().over(rank_window))
    top_rows = ranked.filter(col("rank_no") <= top_n)
    totals = row_stats.groupBy("sink_table").agg(F.sum("writes").alias("all_writes"))
    return top_rows.join(totals, "sink_table").select(
        "sink_table",
        "rank_no",
        "row_key",
        "writes",
        (col("writes") / col("all_writes")).alias("write_share"),
        "peak_minute_writes",
    )


def find_shared_sink_collisions(
    messages: DataFrame, events: DataFrame, database: str
) -> DataFrame:
    """Find rows written by multiple source tables and count how often the source changed."""
    sources = collect_set("source_table")
    with_sources = events.withColumn(
        "sources", sources.over(Window.partitionBy("sink_table"))
    )
    shared_sink_events = with_sources.filter(size("sources") > 1)
    changes = read_changes_for_rules(
        messages, shared_sink_events, database, exact_only=()
    )
    writes = filter_keyed_writes(AsOfRouter(events).route(changes))
    with_previous = with_running_aggregates(
        writes.select(*ROW_KEY_COLUMNS, "seq", "source_table"),
        ROW_KEY_COLUMNS,
        ["seq"],
        previous=preceding(F.max, struct("seq", "source_table")),
    )
    return (
        with_previous.groupBy(*ROW_KEY_COLUMNS)
        .agg(
            sources.alias("source_tables"),
            count("*").alias("writes"),
            count_if(col("source_table") != col("previous.source_table")).alias(
                "handovers"
            ),
            max_by("source_table", "seq").alias("last_source"),
        )
        .filter(size("source_tables") > 1)
        .withColumn("source_tables", join_names(col("source_tables")))
    )
