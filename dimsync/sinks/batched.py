"""Tables written incrementally, with one partition per batch.

Parquet has no ``MERGE``, and rewriting a large table for every small batch is too slow. Instead
each batch overwrites its own partition, so writes are idempotent and their cost depends only on
the batch size. A view with the table's name merges the partitions on read. The writer periodically
compacts recent partitions into one, so the partition count grows only logarithmically with the
batch count.

Concurrent writers to the same table are not supported.
"""

import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from dimsync.plans.concurrent import map_concurrently
from dimsync.plans.staging import create_empty_dataframe
from dimsync.sinks.namespace import (
    STORED_ROWS,
    TABLE_COLUMN,
    Namespace,
    TableDefinition,
    backquote,
    to_safe_identifier,
)

SPAN_COLUMN = "batches"
COMPACT_EVERY = 16

# A filter on the sort columns reads whole Parquet pages, so sorted tables use small pages.
_ROWS_PER_SORTED_PAGE = 1000

Reducer = Callable[[DataFrame], DataFrame]


def format_column_list(names: Iterable[str]) -> str:
    """Format column names as a quoted, comma-separated SQL list."""
    return ", ".join(map(backquote, names))


class Span(NamedTuple):
    """The inclusive range of batch IDs stored in one partition.

    Negative IDs denote data bulk-loaded before batch 0.
    """

    first: int
    last: int

    @classmethod
    def of(cls, batch: "int | Span") -> "Span":
        """Convert a batch ID to a single-batch span. A span is returned unchanged."""
        return batch if isinstance(batch, Span) else cls(batch, batch)

    @classmethod
    def parse(cls, text: str) -> "Span":
        """Parse a span from a partition value."""
        return cls(*map(int, text.split("_to_")))

    def __str__(self) -> str:
        return f"{self.first}_to_{self.last}"

    def supersedes(self, other: "Span") -> bool:
        """Return whether this span strictly contains ``other``."""
        return self != other and self.first <= other.first and other.last <= self.last

    def widened_over(self, spans: Iterable["Span"]) -> "Span":
        """Return this span extended backwards so that its start splits none of ``spans``."""
        first = self.first
        for span in sorted(spans, reverse=True):
            if span.first < first <= span.last:
                first = span.first
        return Span(first, self.last)


class SinkTables:
    """Tables that share a schema, with rows routed by the ``sink_table`` column.

    ``kind`` distinguishes them from other tables in the namespace. ``reducer`` merges rows from
    several batches into their current state; its result must not depend on how they are grouped.
    ``view`` is the equivalent query over ``STORED_ROWS`` for SQL clients.

    Every file is sorted by ``sort_by``, and loads and compactions also range-partition the data.
    A filter on these columns therefore skips most files, and most pages of the remaining ones.
    """

    def __init__(
        self,
        namespace: Namespace,
        kind: str,
        schema: StructType | str,
        reducer: Reducer | None = None,
        sort_by: Sequence[str] = (),
        view: str | None = None,
    ):
        self.namespace = namespace
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = namespace.spark
        self._kind = kind
        self._fold = reducer
        self._sort_by = sort_by
        self._view = (
            view or f"SELECT {format_column_list(self.schema.names)} FROM {STORED_ROWS}"
        )

    def names(self) -> list[str]:
        """Return the names of the existing tables of this kind."""
        tables = self.namespace.tables().values()
        return [
            table.name for table in tables if table.properties.get("kind") == self._kind
        ]

    def describe(self, table: str) -> TableDefinition | None:
        """Return a table's definition, or ``None`` if missing. Raise if it is of another kind."""
        definition = self.namespace.describe(table)
        if definition and definition.properties.get("kind") != self._kind:
            raise ValueError(f"table {table} exists, but is not a {self._kind} table")
        return definition

    def create(self, table: str, properties: Mapping[str, str] | None = None) -> None:
        """Create an empty table if it does not exist."""
        if not self.describe(table):
            schema = StructType([*self.schema, StructField(SPAN_COLUMN, StringType())])
            properties = {**(properties or {}), "kind": self._kind}
            self.namespace.create_table(
                table, schema, SPAN_COLUMN, properties, self._view
            )

    def create_all(self, tables: Iterable[str]) -> None:
        """Create any of the given tables that do not exist."""
        map_concurrently(self._spark, self.create, set(tables))

    def write(
        self, df: DataFrame, batch: int | Span, tables: Sequence[str] | None = None
    ) -> None:
        """Write a batch's reduced output to ``tables`` (default: all), overwriting that batch."""
        self._store(df, Span.of(batch), self.names() if tables is None else tables)

    def load(self, df: DataFrame, tables: Iterable[str] | None = None) -> None:
        """Overwrite ``tables`` (default: all). Old data stays readable until the load completes."""
        tables = self.names() if tables is None else sorted(set(tables))
        self.create_all(tables)
        # Starting at the negated timestamp makes each load supersede all earlier loads.
        span = Span(-(time.time_ns() // 1000), -1)
        self._write_files(self._lay_out(df) if self._sort_by else df, span, tables)
        self._publish(span, tables, is_obsolete=lambda stored_span: stored_span != span)

    def compact_before(self, batch: int, every: int = COMPACT_EVERY) -> None:
        """Run tiered compaction: by default the last 16 batches every 16, 256 every 256, etc.

        Call this before the batch reads the tables, because it drops the source partitions.
        """
        if every < 2:
            raise ValueError("compaction needs at least two batches at a time")
        num_batches = 1
        while batch > 0 and batch % (num_batches * every) == 0:
            num_batches *= every
        if num_batches == 1:
            return
        table_spans = self.spans(before=batch)
        target = Span(batch - num_batches, batch - 1).widened_over(
            sum(table_spans.values(), [])
        )
        for table in (table for table, spans in table_spans.items() if target in spans):
            # Clean up source partitions left by a run interrupted after writing the target.
            self._drop(table, target.supersedes)
        candidates = {
            table: list(filter(target.supersedes, table_spans[table]))
            for table in table_spans
        }
        if to_compact := {
            table: spans for table, spans in candidates.items() if len(spans) > 1
        }:
            df = self._scan(to_compact)
            reduced_df = self._fold(df) if self._fold else df
            self._store(self._lay_out(reduced_df), target, list(to_compact))

    def discard_from(self, batch: int) -> None:
        """Drop partitions that an interrupted run wrote for ``batch`` and later batches."""
        map_concurrently(
            self._spark,
            lambda table: self._drop(table, lambda span: span.first >= batch),
            self.names(),
        )

    def read(
        self, before: int | None = None, tables: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the reduced rows, optionally limited to batches earlier than ``before``."""
        table_spans = self.spans(before, tables)
        df = self._scan(table_spans)
        needs_reduce = self._fold and any(
            len(spans) > 1 for spans in table_spans.values()
        )
        return self._fold(df) if needs_reduce else df

    def entries(
        self, before: int | None = None, tables: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the stored rows without applying the reducer."""
        return self._scan(self.spans(before, tables))

    def spans(
        self, before: int | None = None, tables: Sequence[str] | None = None
    ) -> dict[str, list[Span]]:
        """Return each table's partition spans, excluding superseded ones."""

        def get_active_spans(table: str) -> list[Span]:
            stored_spans = self._stored_spans(table)
            return [
                span
                for span in stored_spans
                if (before is None or span.last < before)
                and not any(other.supersedes(span) for other in stored_spans)
            ]

        names = [name for name in self.names() if tables is None or name in tables]
        return dict(zip(names, map_concurrently(self._spark, get_active_spans, names)))

    def _table_of_row(self, tables: Sequence[str]) -> Column:
        name = col("sink_table")
        safe_names = [
            when(name == table, to_safe_identifier(table))
            for table in tables
            if to_safe_identifier(table) != table
        ]
        unknown_table_error = raise_error(concat(lit("no such table: "), name))
        return when(name.isin(tables), coalesce(*safe_names, name)).otherwise(
            unknown_table_error
        )

    def _lay_out(self, df: DataFrame) -> DataFrame:
        """Repartition loaded or compacted rows to control the output file layout."""
        partition_columns = ["sink_table"] if "sink_table" in self.schema.names else []
        if self._sort_by:
            return df.repartitionByRange(*partition_columns, *self._sort_by)
        return df.hint("rebalance", *partition_columns)

    def _scan(self, spans: Mapping[str, Sequence[Span]]) -> DataFrame:
        root = self.namespace.folder.location
        paths = [
            f"{root}/{self._path(table, span)}"
            for table in spans
            for span in spans[table]
        ]
        if not paths:
            return create_empty_dataframe(self._spark, self.schema)
        return self._spark.read.schema(self.schema).parquet(*paths)

    def _store(self, df: DataFrame, span: Span, tables: Sequence[str]) -> None:
        self._write_files(df, span, tables)
        if span.first < span.last:
            self._publish(span, tables, is_obsolete=span.supersedes)
        else:
            exists = self.namespace.folder.exists
            self._publish(
                span, [table for table in tables if exists(self._path(table, span))]
            )

    def _write_files(self, df: DataFrame, span: Span, tables: Sequence[str]) -> None:
        output_df = df.select(
            *(
                col(field.name).cast(field.dataType.simpleString())
                for field in self.schema
            ),
            self._table_of_row(tables).alias(TABLE_COLUMN),
            lit(str(span)).alias(SPAN_COLUMN),
        )
        # Dynamic partition overwrite stages the files, then replaces only this span's partitions.
        options = {"partitionOverwriteMode": "dynamic"}
        if self._sort_by:
            output_df = output_df.sortWithinPartitions(
                TABLE_COLUMN, SPAN_COLUMN, *self._sort_by
            )
            options["parquet.page.row.count.limit"] = str(_ROWS_PER_SORTED_PAGE)
        writer = output_df.write.mode("overwrite").options(**options)
        writer.partitionBy(TABLE_COLUMN, SPAN_COLUMN).parquet(
            self.namespace.folder.location
        )

    def _publish(
        self,
        span: Span,
        tables: Sequence[str],
        is_obsolete: Callable[[Span], bool] | None = None,
    ) -> None:
        def publish_partition(table: str) -> None:
            self.namespace.add_partition(table, str(span))
            if is_obsolete:
                self._drop(table, is_obsolete)

        map_concurrently(self._spark, publish_partition, tables)

    def _drop(self, table: str, is_obsolete: Callable[[Span], bool]) -> None:
        obsolete_spans = filter(is_obsolete, self._stored_spans(table))
        self.namespace.drop_partitions(table, map(str, obsolete_spans))

    def _stored_spans(self, table: str) -> list[Span]:
        return sorted(map(Span.parse, self.namespace.partitions(table)))

    def _path(self, table: str, span: Span) -> str:
        return f"{self.namespace.path(table)}/{SPAN_COLUMN}={span}"
