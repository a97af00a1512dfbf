"""Bulk-load dimension tables from the archived feed or from the source tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from dimsync.operators import envelopes
from dimsync.operators.cells import compact_writes, drop_tombstones
from dimsync.operators.routing import (
    Router,
    select_accepted,
    read_writes,
    select_rejected,
)
from dimsync.plans.concurrent import run_concurrently
from dimsync.plans.staging import precomputed
from dimsync.sinks.dimensions import DimensionTables, collect_sink_names
from dimsync.sinks.namespace import Namespace
from dimsync.sinks.quarantine import save_rejects

# Match the date and timestamp formats of the change feed.
_JSON_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def backfill(
    messages: DataFrame,
    rules: DataFrame,
    database: str,
    output: Namespace,
    quarantine: Namespace,
) -> DimensionTables:
    """Rebuild the sinks of ``rules`` from an archive, applying the rules retroactively.

    Each sink is overwritten, with an empty table if nothing is routed to it, so the backfill is
    idempotent. Malformed messages and those without a row key go to ``quarantine``.
    """
    dimensions = DimensionTables(output)
    parsed = envelopes.parse_envelopes(messages)
    with precomputed(Router(rules).triage(parsed, database)) as classified:
        cells = drop_tombstones(compact_writes(select_accepted(classified))).drop("seq")
        run_concurrently(
            output.spark,
            lambda: dimensions.load(cells, collect_sink_names(rules)),
            lambda: save_rejects(quarantine, select_rejected(classified)),
        )
    return dimensions


def bootstrap(
    sources: Mapping[str, DataFrame],
    rules: DataFrame,
    database: str,
    output: Namespace,
    staging_dir: str,
    id_column: str = "id",
) -> DimensionTables:
    """Load full source tables into their sinks via the change feed format.

    The rows are written as JSON lines to ``staging_dir``, which must not exist yet, and read back
    as a feed, so they produce exactly the same output as live changes. Tables are applied in the
    given order and rows by their integer ``id_column``. Only these tables' sinks are overwritten.
    """
    table_messages = (
        build_bootstrap_messages(source_df, database, table, table_index, id_column)
        for table_index, (table, source_df) in enumerate(sources.items())
    )
    reduce(DataFrame.union, table_messages).write.text(staging_dir)
    messages = output.spark.read.schema("value STRING").text(staging_dir)
    rules = rules.filter(col("source_table").isin(*sources))
    writes = read_writes(messages, rules, database, ["xid", "xoffset"])
    cells = compact_writes(writes.withColumn("seq", struct("xid", "xoffset")))
    dimensions = DimensionTables(output)
    dimensions.load(cells.drop("seq"), collect_sink_names(rules))
    return dimensions


def build_bootstrap_messages(
    source_df: DataFrame, database: str, table: str, table_index: int, id_column: str
) -> DataFrame:
    """Serialize a table as feed messages: a start marker, an insert per row and a complete marker.

    Files do not preserve row order, so each row carries its position in ``xid`` and ``xoffset``.
    """

    def build_message(op_type: str, *fields: Column) -> Column:
        header = {
            "database": database,
            "table": table,
            "type": op_type,
            "xid": table_index,
        }
        envelope = struct(
            *(lit(value).alias(name) for name, value in header.items()), *fields
        )
        return to_json(envelope, _JSON_OPTIONS).alias("value")

    def build_marker(op_type: str) -> DataFrame:
        return source_df.sparkSession.range(1, numPartitions=1).select(
            build_message(op_type)
        )

    offset = col(id_column).alias("xoffset")
    data = struct("*").alias("data")
    inserts = source_df.select(build_message(envelopes.BOOTSTRAP_INSERT, offset, data))
    start = build_marker(envelopes.BOOTSTRAP_START)
    complete = build_marker(envelopes.BOOTSTRAP_COMPLETE)
    return start.union(inserts).union(complete)
