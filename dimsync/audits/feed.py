"""Audits for missing, duplicate and out-of-order messages in the change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    map_entries,
    map_keys,
    octet_length,
    struct,
    try_add,
    try_subtract,
    when,
)

from dimsync.functions.text import join_names
from dimsync.functions.times import to_utc_date
from dimsync.operators import envelopes
from dimsync.operators.envelopes import (
    DELETE,
    UPDATE,
    drop_resends,
    deduplicate_by_first_seq,
    read_change_headers,
    read_changes,
)
from dimsync.operators.links import walk_to_end
from dimsync.operators.routing import (
    MALFORMED,
    MISSING_ROW_KEY,
    AsOfRouter,
    collect_row_key_columns,
)
from dimsync.plans.ordered import following, preceding, with_running_aggregates

_SOURCE_ROW_KEY = ["source_table", "row_id"]


def count_message_outcomes(
    messages: DataFrame, events: DataFrame, database: str
) -> DataFrame:
    """Count messages by day, table and outcome (routed, or the reason they were dropped)."""
    outcome = (
        when(col("malformed"), MALFORMED)
        .when(~envelopes.is_from_database(database), "other_database")
        .when(~envelopes.has_change_type(), "other_type")
        .when(~envelopes.has_payload(), "empty_payload")
        .when(col("sink_table").isNull(), "no_rule")
        .when(col("row_key").isNull(), MISSING_ROW_KEY)
        .otherwise("routed")
    )
    source_table = coalesce(when(~col("malformed"), col("source_table")), lit(""))
    parsed = envelopes.parse_envelopes(
        messages, exact_only=collect_row_key_columns(events)
    )
    return (
        AsOfRouter(events)
        .route_all(parsed, database)
        .groupBy(
            to_utc_date("arrived_at").alias("arrival_day"),
            source_table.alias("source_table"),
            outcome.alias("outcome"),
        )
        .agg(
            count("*").alias("messages"),
            F.sum(coalesce(octet_length("value"), lit(0))).alias("total_bytes"),
        )
    )


def late_changes(messages: DataFrame, database: str) -> DataFrame:
    """Find changes that arrived after a later-committed change to the same row."""
    changes = read_change_headers(messages, database, ["ts"])
    # Invert seq so the earliest arrival breaks ties on commit time.
    sort_key = struct("ts", bitwise_not("seq").alias("inverted_seq"))
    with_latest_commit = with_running_aggregates(
        changes.select("seq", *_SOURCE_ROW_KEY, "op_type", "ts").dropna(),
        _SOURCE_ROW_KEY,
        ["seq"],
        newest=preceding(F.max, sort_key),
    )
    return with_latest_commit.filter(col("ts") < col("newest.ts")).select(
        "seq",
        *_SOURCE_ROW_KEY,
        "op_type",
        try_subtract("newest.ts", "ts").alias("behind_seconds"),
        bitwise_not("newest.inverted_seq").alias("overtaken_by"),
    )


def find_lost_updates(messages: DataFrame, database: str) -> DataFrame:
    """Find updates whose before image does not match the row state after the previous change.

    ``kind`` is ``after_delete``, or ``mismatch`` with the differing columns listed. Both indicate
    that an intermediate change was lost or arrived out of order.
    """
    changes = read_changes(drop_resends(messages), database, members=["old"])
    row_state = struct("seq", "op_type", map_entries("data").alias("columns"))
    with_previous = with_running_aggregates(
        changes.select("seq", *_SOURCE_ROW_KEY, "op_type", "data", "old").dropna(
            subset=_SOURCE_ROW_KEY
        ),
        _SOURCE_ROW_KEY,
        ["seq"],
        previous=preceding(F.max, row_state),
    )

    def is_mismatch(entry: Column) -> Column:
        def differs_in(image: str) -> Column:
            has_column = array_contains(map_keys(image), entry["key"])
            return when(
                has_column, ~col(image)[entry["key"]].eqNullSafe(entry["value"])
            )

        return coalesce(differs_in("old"), differs_in("data"), lit(False))

    after_delete = col("previous.op_type") == DELETE
    mismatches = F.filter("previous.columns", is_mismatch)["key"]
    is_gap = (col("op_type") == UPDATE) & (after_delete | (array_size(mismatches) > 0))
    return with_previous.filter(is_gap).select(
        "seq",
        *_SOURCE_ROW_KEY,
        col("previous.seq").alias("previous_seq"),
        when(after_delete, "after_delete").otherwise("mismatch").alias("kind"),
        when(after_delete, "").otherwise(join_names(mismatches)).alias("column_names"),
    )


def summarize_transactions(messages: DataFrame, database: str) -> DataFrame:
    """Group changes by source transaction and flag whether each transaction is complete."""
    changes = read_change_headers(messages, database, ["xid", "xoffset", "commit"])
    dedup_keys = ["xid", "xoffset"]
    txn_changes = changes.select(*dedup_keys, "seq", "source_table", "commit").dropna(
        subset=dedup_keys
    )
    received = count("*")
    expected = try_add(F.max(when(col("commit"), col("xoffset"))), lit(1))
    is_contiguous = (F.min("xoffset") == 0) & (F.max("xoffset") == received - 1)
    return (
        deduplicate_by_first_seq(txn_changes, *dedup_keys)
        .groupBy("xid")
        .agg(
            received.alias("received"),
            expected.alias("expected"),
            (is_contiguous & received.eqNullSafe(expected)).alias("is_complete"),
            join_names(collect_set("source_table")).alias("source_tables"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def resolve_key_changes(messages: DataFrame, database: str) -> DataFrame:
    """Resolve each primary key change to the row's final key by following subsequent changes."""
    key_changes = _extract_key_changes(messages, database)
    # Emit each change under its old and new id, to link it to the next change from that new id.
    exploded_id = explode(array("old_id", "new_id")).alias("at_id")
    is_old_id = col("at_id") == col("old_id")
    linked = with_running_aggregates(
        key_changes.select("*", exploded_id),
        ["source_table", "at_id"],
        ["seq"],
        parent=following(F.min, when(is_old_id, col("seq"))),
    )
    chains = walk_to_end(
        linked.filter(~is_old_id).withColumn("node", col("seq")), "new_id"
    )
    return chains.select(
        "seq",
        "source_table",
        "old_id",
        "new_id",
        col("end").alias("final_id"),
        (col("steps") + 1).cast("INT").alias("hops"),
    )


def _extract_key_changes(messages: DataFrame, database: str) -> DataFrame:
    old_id = col("old")["id"]
    is_key_change = (col("op_type") == UPDATE) & (old_id != col("row_id"))
    return (
        read_changes(
            messages.filter(envelopes.may_have_column_in_both_images("id")),
            database,
            members=["old"],
        )
        .filter(is_key_change & col("source_table").isNotNull())
        .groupBy(
            "value",
            "source_table",
            old_id.alias("old_id"),
            col("row_id").alias("new_id"),
        )
        .agg(F.min("seq").alias("seq"))
        .drop("value")
    )
