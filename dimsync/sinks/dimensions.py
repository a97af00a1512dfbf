"""Dimension tables: sparse rows of string cells that support upserts and deletes."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    get,
    lit,
    when,
)
from pyspark.sql.types import ArrayType

from dimsync.operators.cells import (
    ROW_KEY_COLUMNS,
    cells_to_entries,
    lookup_cells,
    compact_writes,
    settle,
    drop_tombstones,
)
from dimsync.plans.concurrent import map_concurrently
from dimsync.plans.small import collect_metadata
from dimsync.plans.staging import materialize
from dimsync.sinks.batched import SinkTables, Span
from dimsync.sinks.namespace import STORED_ROWS, Namespace

CELL_SCHEMA = (
    "sink_table STRING, row_key STRING, family STRING, qualifier STRING, value STRING"
)
ORDER_TYPE = "ARRAY<BIGINT>"

_TRUNCATED_AT = "emptied_at_seq"
# Latest entry per cell, unless the row was deleted later. Tombstones have no family and sort first.
_CURRENT_CELLS_SQL = f"""
    SELECT sink_table, row_key, family, qualifier, value
    FROM (
        SELECT *,
            max(IF(value IS NULL, seq, NULL)) OVER entries AS deleted_seq,
            lead(struct(family, qualifier)) OVER entries <=> struct(family, qualifier) AS outdated
        FROM {STORED_ROWS}
        WINDOW entries AS (PARTITION BY row_key ORDER BY family, qualifier, seq)
    )
    WHERE value IS NOT NULL AND NOT outdated AND (deleted_seq IS NULL OR seq > deleted_seq)
"""


def collect_sink_names(*dfs: DataFrame) -> list[str]:
    """Collect the sorted, distinct ``sink_table`` values across the DataFrames."""
    results = (
        collect_metadata(df.select("sink_table").distinct(), "sinks") for df in dfs
    )
    return sorted({row.sink_table for rows in results for row in rows})


def with_scalar_seq(entries_df: DataFrame) -> DataFrame:
    """Convert the stored ``seq`` array to a scalar, for writes ordered by a single number."""
    return entries_df.withColumn("seq", get("seq", 0))


class DimensionTables(SinkTables):
    """One table per sink in a namespace, storing cells and tombstones.

    Every entry keeps the ``seq`` of the write that produced it, so the contents are independent
    of batch boundaries and batch order. ``seq`` is stored as an array, which can hold either a
    single sequence number or a broker timestamp, partition and offset.

    Querying a sink by name in SQL returns only its current cells.
    """

    def __init__(self, namespace: Namespace):
        schema = f"{CELL_SCHEMA}, seq {ORDER_TYPE}"
        super().__init__(
            namespace, "dimension", schema, settle, ["row_key"], _CURRENT_CELLS_SQL
        )

    def create_sink(
        self, sink: str, family: str, truncated_at_seq: int | None = None
    ) -> None:
        """Create an empty table with one column family. An existing table is left untouched."""
        properties = (
            {} if truncated_at_seq is None else {_TRUNCATED_AT: str(truncated_at_seq)}
        )
        self.create(sink, {"family": family, **properties})

    def drop_sink(self, sink: str) -> None:
        """Drop a table and its cells if it exists. Tables of other kinds are never dropped."""
        if self.describe(sink):
            self.namespace.drop_table(sink)

    def follow(self, states_df: DataFrame) -> None:
        """Create, truncate and drop tables to match ``get_table_states`` for the rule events.

        Each table records the event that last truncated it, so replaying the same events is
        idempotent.
        """

        def sync_table(state: Row) -> None:
            definition = self.describe(state.sink_table)
            needs_truncate = state.emptied_seq is not None and (
                definition is not None
                and definition.properties.get(_TRUNCATED_AT) != str(state.emptied_seq)
            )
            if needs_truncate or not state.is_live:
                self.drop_sink(state.sink_table)
            if state.is_live:
                self.create_sink(state.sink_table, state.family, state.emptied_seq)

        map_concurrently(
            self.namespace.spark, sync_table, collect_metadata(states_df, "sinks")
        )

    def load(self, df: DataFrame, tables: Iterable[str] | None = None) -> None:
        """Overwrite the given sinks with cells or entries, leaving other sinks untouched."""
        super().load(_with_array_seq(cells_to_entries(df)), tables)

    def apply(
        self,
        writes_df: DataFrame,
        batch: int | Span,
        sinks: Sequence[str] | None = None,
    ) -> None:
        """Apply one batch of puts and deletes idempotently."""
        self.write(_with_array_seq(compact_writes(writes_df)), batch, sinks)

    def cells(
        self, sinks: Sequence[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the stored cells, each with the ``seq`` of its latest put."""
        return drop_tombstones(self.read(before, sinks))

    def look_up(self, requests_df: DataFrame) -> DataFrame:
        """Return the cells for each distinct ``sink_table`` and ``row_key``, with a ``found`` flag.

        A missing row yields one record with an empty family and qualifier and a null value.
        Requests with a null key are ignored. Only pages that may contain the keys are read.
        """
        keys_df = materialize(requests_df.select(*ROW_KEY_COLUMNS).dropna().distinct())
        cells_df = lookup_cells(
            self.entries(tables=collect_sink_names(keys_df)), keys_df
        ).drop("seq")
        result_df = keys_df.join(cells_df, list(ROW_KEY_COLUMNS), "left").fillna(
            "", ["family", "qualifier"]
        )
        return result_df.withColumn("found", col("value").isNotNull())

    def inventory(self) -> DataFrame:
        """Return row and cell counts for every table, including empty ones."""
        names = explode(lit(self.names()).cast("ARRAY<STRING>")).alias("sink_table")
        tables_df = self.namespace.spark.range(1, numPartitions=1).select(names)
        counts = count_distinct("row_key").alias("row_count"), count("value").alias(
            "cell_count"
        )
        combined_df = self.cells().unionByName(tables_df, allowMissingColumns=True)
        return combined_df.groupBy("sink_table").agg(*counts)

    def take_over(self) -> None:
        """Reset ``seq`` and batch IDs from earlier jobs, so that any new write takes precedence."""
        table_spans = {table: spans for table, spans in self.spans().items() if spans}
        if not table_spans:
            return
        tables_with_seqs = collect_sink_names(
            self._scan(table_spans).filter(col("seq").isNotNull())
        )
        tables_with_batches = [
            table for table, spans in table_spans.items() if max(spans).last >= 0
        ]
        if tables_to_reset := sorted({*tables_with_seqs, *tables_with_batches}):
            self.load(self.cells(tables_to_reset).drop("seq"), tables_to_reset)


def _with_array_seq(entries_df: DataFrame) -> DataFrame:
    if isinstance(entries_df.schema["seq"].dataType, ArrayType):
        return entries_df
    return entries_df.withColumn("seq", when(col("seq").isNotNull(), array("seq")))
