"""Build the history of routing rules and of the sink tables they create and drop.

A *rule* maps one source table to a sink: it specifies the columns to keep, their column family,
and the row key column. A *rule event* is a rule with an ``op`` and a ``seq``. Preloaded rules are
treated as ``r`` events with a null ``seq``, which sort before all other events.

Rules are edited manually, so their history does not grow with the volume of routed data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from dimsync.functions.json_text import (
    members,
    parse_object,
    wrap_literals,
    text_of,
    texts_of,
)
from dimsync.plans.staging import evaluate_once, let

# The columns of the rule table.
RULE_COLUMNS = (
    "source_table",
    "sink_table",
    "sink_columns",
    "sink_family",
    "sink_row_key",
)
RULE_SCHEMA = ", ".join(f"{column} STRING" for column in RULE_COLUMNS)
EVENT_SCHEMA = f"seq BIGINT, op STRING, {RULE_SCHEMA}"

# CDC op codes: snapshot read, create, delete. Any other code is treated as an update.
READ, CREATE, REMOVE = "r", "c", "d"


def select_cdc_image(records: DataFrame) -> DataFrame:
    """Replace the CDC record in ``value`` with its ``op`` and the relevant row ``image``.

    The image is ``before`` for deletes and ``after`` for all other ops. It maps each column to its
    original text, and is null if that field is not a JSON object.
    """

    def extract_op_and_image(record: Column) -> Column:
        image_json = when(record["op"] == REMOVE, record["before"]).otherwise(
            record["after"]
        )
        image = let(members(image_json), texts_of)
        return struct(text_of(record["op"]).alias("op"), image.alias("image"))

    parsed = parse_object(
        wrap_literals(col("value")), "op STRING, before STRING, after STRING"
    )
    return (
        records.withColumn("_record", evaluate_once(let(parsed, extract_op_and_image)))
        .withColumns({name: col("_record")[name] for name in ("op", "image")})
        .drop("_record", "value")
    )


def parse_rule_log(rule_log: DataFrame) -> DataFrame:
    """Parse every rule log record into rule columns, including incomplete records."""
    rule_columns = (col("image")[column].alias(column) for column in RULE_COLUMNS)
    return select_cdc_image(rule_log).select("seq", "op", *rule_columns)


def is_complete() -> Column:
    """Return whether an event has a source table, sink table and column family."""
    source, sink, family = map(col, ("source_table", "sink_table", "sink_family"))
    return source.isNotNull() & sink.isNotNull() & family.isNotNull()


def is_rule_delete() -> Column:
    """Return whether an event deletes its rule."""
    return col("op").eqNullSafe(REMOVE)


def is_table_drop() -> Column:
    """Return whether an event drops its sink table. Includes updates, which then recreate it."""
    return col("op").isNull() | ~col("op").isin(READ, CREATE)


def parse_valid_events(rule_log: DataFrame) -> DataFrame:
    """Parse the rule log and keep only complete events."""
    return parse_rule_log(rule_log).filter(is_complete())


def rules_to_preload_events(rules: DataFrame) -> DataFrame:
    """Convert a rule table to snapshot read events that precede the rule log."""
    null_seq = lit(None).cast("BIGINT")
    return rules.select(null_seq.alias("seq"), lit(READ).alias("op"), *RULE_COLUMNS)


def rule_events(preloaded_rules: DataFrame, rule_log: DataFrame) -> DataFrame:
    """Return the full event history: the preloaded rules plus the valid rule log events."""
    return rules_to_preload_events(preloaded_rules).unionByName(
        parse_valid_events(rule_log)
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event per source table, including deletes.

    Supports streaming DataFrames in update mode.
    """
    latest = F.max(struct("seq", "op", *RULE_COLUMNS[1:])).alias("last")
    return events.groupBy("source_table").agg(latest).select("source_table", "last.*")


def final_rules(events: DataFrame) -> DataFrame:
    """Return the rules that are active after all events are applied."""
    return get_latest_events(events).filter(~is_rule_delete()).select(*RULE_COLUMNS)


def build_rule_versions(events: DataFrame) -> DataFrame:
    """Return rule versions with validity ranges ``[from_seq, to_seq)``. Null means unbounded."""
    source_window = Window.partitionBy("source_table").orderBy("seq")
    return (
        events.withColumn("to_seq", lead("seq").over(source_window))
        .filter(~is_rule_delete())
        .select(
            "source_table",
            row_number().over(source_window).alias("version_no"),
            when(col("seq").isNull(), "preload").otherwise("live").alias("origin"),
            col("seq").alias("from_seq"),
            "to_seq",
            *RULE_COLUMNS[1:],
        )
    )


def build_table_lifetimes(events: DataFrame) -> DataFrame:
    """Return each sink table lifetime ``[created_seq, dropped_seq)`` with its ``table_family``."""
    lifecycle_events = _with_lifecycle_flags(events).filter(
        col("creates") | col("destroys")
    )
    return (
        lifecycle_events.withColumn(
            "dropped_seq", lead("seq").over(_sink_history_window())
        )
        .filter("creates")
        .select(
            "sink_table",
            col("sink_family").alias("table_family"),
            col("seq").alias("created_seq"),
            "dropped_seq",
        )
    )


def get_table_states(events: DataFrame) -> DataFrame:
    """Return the final state of each sink table referenced by the events.

    ``family`` and ``created_seq`` describe the current table when ``is_live`` is true.
    ``emptied_seq`` is the seq of the last drop event, and ``drop_count`` counts only the drops
    that occurred while the table existed.
    """
    creation = when(col("creates"), struct("seq", "sink_family"))
    states = (
        _with_lifecycle_flags(events)
        .groupBy("sink_table")
        .agg(
            (count_if("creates") > count_if("destroys")).alias("is_live"),
            F.max(creation).alias("creation"),
            count_if("destroys").alias("drop_count"),
            F.max(when(is_table_drop(), col("seq"))).alias("emptied_seq"),
        )
    )
    current_table = when(col("is_live"), col("creation"))
    return states.select(
        "sink_table",
        "is_live",
        current_table["sink_family"].alias("family"),
        current_table["seq"].alias("created_seq"),
        "drop_count",
        "emptied_seq",
    )


def find_affected_sinks(events: DataFrame, seqs: Sequence[int]) -> DataFrame:
    """Return each ``sink_table`` affected by the events at ``seqs``, with its first ``from_seq``.

    An event affects writes to its own sink and to its source table's previous sink, unless it only
    repeats the active rule for a table that already exists.
    """
    rule = struct(*RULE_COLUMNS)
    source_window = Window.partitionBy("source_table").orderBy("seq")
    return (
        _with_lifecycle_flags(events)
        .withColumn("replaced", lag(when(~is_rule_delete(), rule)).over(source_window))
        .filter(col("seq").isin(*seqs))
        .filter(is_table_drop() | col("creates") | ~col("replaced").eqNullSafe(rule))
        .select(
            "seq", explode(array_compact(array("sink_table", "replaced.sink_table")))
        )
        .groupBy(col("col").alias("sink_table"))
        .agg(F.min("seq").alias("from_seq"))
    )


def _sink_history_window():
    return Window.partitionBy("sink_table").orderBy("seq", "source_table")


def _with_lifecycle_flags(events: DataFrame) -> DataFrame:
    """Flag events that drop an existing table (``destroys``) or create one (``creates``)."""
    table_existed = lag(~is_rule_delete(), 1, False).over(_sink_history_window())
    return events.withColumns(
        {
            "destroys": is_table_drop() & table_existed,
            "creates": ~is_rule_delete() & (is_table_drop() | ~table_existed),
        }
    )
