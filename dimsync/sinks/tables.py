"""Single-table sinks for streaming jobs: append-only, upsert, retractable and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct
from pyspark.sql.types import StructType

from dimsync.sinks.batched import Reducer, SinkTables, Span, format_column_list
from dimsync.sinks.namespace import STORED_ROWS, Namespace, to_safe_identifier

WEIGHT_COLUMN = "row_weight"

_VERSION_COLUMN = "row_version"


class AppendTable(SinkTables):
    """A single table, created if missing, to which each batch appends its rows exactly once."""

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        schema: StructType | str,
        reducer: Reducer | None = None,
        sort_by: Sequence[str] = (),
        view: str | None = None,
    ):
        super().__init__(namespace, name, schema, reducer, sort_by, view)
        self.name = name
        self.create(name)

    def names(self) -> list[str]:
        return [self.name]

    def is_unwritten(self, before: int | None = None) -> bool:
        """Return whether the table has never been loaded and no batch has written a row."""
        return not self.spans(before)[self.name]

    def written_by(self, batch: int) -> DataFrame:
        """Return the rows written by ``batch``, which must be the latest batch."""
        span = Span.of(batch)
        has_rows = self.namespace.folder.exists(self._path(self.name, span))
        return self._scan({self.name: [span] if has_rows else []})

    def _table_of_row(self, tables: Sequence[str]) -> Column:
        return lit(to_safe_identifier(self.name))


class UpsertTable(AppendTable):
    """A table that keeps each key's row from the latest batch. Suited to update-mode streams.

    To delete a key, upsert a row for it that fails the SQL predicate ``row_filter``.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        schema: str,
        keys: Sequence[str],
        row_filter: str = "true",
    ):
        columns = format_column_list(StructType.fromDDL(schema).names)
        row_number_sql = f"row_number() OVER (PARTITION BY {format_column_list(keys)} ORDER BY {_VERSION_COLUMN} DESC)"
        ranked_sql = f"SELECT *, {row_number_sql} AS _age FROM {STORED_ROWS}"
        view = f"SELECT {columns} FROM ({ranked_sql}) WHERE _age = 1 AND ({row_filter})"
        super().__init__(
            namespace,
            name,
            f"{schema}, {_VERSION_COLUMN} BIGINT",
            self._latest,
            keys,
            view,
        )
        self._keys = keys
        self._shown = row_filter

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Upsert ``rows``, which must have unique keys."""
        self.write(rows.withColumn(_VERSION_COLUMN, lit(batch)), batch)

    def rows(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were prior to batch ``before``."""
        return self.read(before).filter(self._shown).drop(_VERSION_COLUMN)

    def _latest(self, rows: DataFrame) -> DataFrame:
        value_struct = struct(
            *(column for column in rows.columns if column not in self._keys)
        )
        latest_df = rows.groupBy(*self._keys).agg(
            max_by(value_struct, _VERSION_COLUMN).alias("row")
        )
        return latest_df.select(*self._keys, "row.*").select(*rows.columns)


class RetractableTable(AppendTable):
    """A table whose rows a later batch can retract by writing them again with weight -1.

    The reducer only sums weights, so a filter on any column is pushed down to the files, and the
    changes to a join can be computed incrementally from the changes to its two inputs.
    """

    def __init__(
        self, namespace: Namespace, name: str, schema: str, sort_by: Sequence[str]
    ):
        columns = format_column_list(StructType.fromDDL(schema).names)
        view = f"SELECT {columns} FROM {STORED_ROWS} GROUP BY {columns} HAVING sum({WEIGHT_COLUMN}) > 0"
        super().__init__(
            namespace,
            name,
            f"{schema}, {WEIGHT_COLUMN} BIGINT",
            net_weights,
            sort_by,
            view,
        )

    def revise(self, old_df: DataFrame, new_df: DataFrame, batch: int | Span) -> None:
        """Retract the stored rows ``old_df`` and add ``new_df``. Rows in both are not rewritten."""
        columns = [name for name in self.schema.names if name != WEIGHT_COLUMN]
        added_df = new_df.select(*columns, lit(1).alias(WEIGHT_COLUMN))
        retracted_df = old_df.select(*columns, lit(-1).alias(WEIGHT_COLUMN))
        self.write(net_weights(added_df.unionByName(retracted_df)), batch)

    def rows(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were prior to batch ``before``."""
        return self.read(before).drop(WEIGHT_COLUMN)


class TotalsTable(AppendTable):
    """A table of running totals per key, incremented by each batch."""

    def __init__(
        self, namespace: Namespace, name: str, key_schema: str, measures: Sequence[str]
    ):
        self._keys = StructType.fromDDL(key_schema).names
        self._measures = measures
        schema = ", ".join([key_schema, *(f"{measure} BIGINT" for measure in measures)])
        sums = ", ".join(f"sum({measure}) AS {measure}" for measure in measures)
        view = f"SELECT {format_column_list(self._keys)}, {sums} FROM {STORED_ROWS} GROUP BY ALL"
        super().__init__(namespace, name, schema, self._add_up, view=view)

    def add(self, increments_df: DataFrame, batch: int) -> None:
        """Sum a batch's increments per key and write them. Nulls count as zero."""
        self.write(self._add_up(increments_df), batch)

    def _add_up(self, rows: DataFrame) -> DataFrame:
        sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in self._measures)
        return rows.groupBy(*self._keys).agg(*sums)


def net_weights(rows: DataFrame) -> DataFrame:
    """Sum the weights of identical rows and drop those with a net weight of zero."""
    columns = [column for column in rows.columns if column != WEIGHT_COLUMN]
    return (
        rows.groupBy(*columns)
        .agg(F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN))
        .filter(col(WEIGHT_COLUMN) != 0)
    )
