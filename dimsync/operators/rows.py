"""Track selected columns of dimension rows without unpivoting them into cells.

Row state is stored in *marks*, state columns versioned by the ``seq`` that set them: whether the
last write was a put, the last delete, and the latest value of each column. Marks are merged with
``max``, so the same representation supports final tables, running history and daily snapshots.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from dimsync.operators.cells import ROW_KEY_COLUMNS, is_delete
from dimsync.plans.ordered import preceding, with_running_aggregates

DEFAULT_FAMILY = "info"
BEFORE = "before"


@dataclass(frozen=True)
class RowTracker:
    """Builds and reads row state (marks) for selected columns of one column family."""

    columns: Sequence[str]
    family: str = DEFAULT_FAMILY

    @property
    def marks(self) -> list[str]:
        """The names of the state columns."""
        return ["_last_write", "_deleted_seq", *map(self._mark, self.columns)]

    def of_writes(self, writes: DataFrame, *extra_columns: str) -> DataFrame:
        """Build the state columns for each write."""
        is_family_put = ~is_delete() & (col("family") == self.family)
        values = {name: when(is_family_put, col("kept")[name]) for name in self.columns}
        return writes.select(
            *ROW_KEY_COLUMNS,
            *extra_columns,
            *self._build(col("seq"), is_delete(), values),
        )

    def of_cells(self, cells: DataFrame) -> DataFrame:
        """Build the state columns for each stored cell."""
        value = when(col("family") == self.family, col("value"))
        values = {name: when(col("qualifier") == name, value) for name in self.columns}
        return cells.select(
            *ROW_KEY_COLUMNS, *self._build(lit(None).cast("BIGINT"), lit(False), values)
        )

    def combine(self, states: DataFrame, *extra_keys: str) -> DataFrame:
        """Merge states per row key and ``extra_keys``, aggregating mostly before the shuffle."""
        return states.groupBy(*ROW_KEY_COLUMNS, *extra_keys).agg(
            *(F.max(name).alias(name) for name in self.marks)
        )

    def with_earlier_marks(self, states: DataFrame) -> DataFrame:
        """Add each row's state as of just before ``seq``, in columns prefixed with ``BEFORE``."""
        aggregates = {BEFORE + name: preceding(F.max, col(name)) for name in self.marks}
        return with_running_aggregates(states, ["row_key"], ["seq"], **aggregates)

    def exists(self, prefix: str = "") -> Column:
        """Return whether the row has at least one cell. Never null."""
        return coalesce(col(f"{prefix}_last_write.is_put"), lit(False))

    def deleted_seq(self, prefix: str = "") -> Column:
        """Return the seq of the row's last delete."""
        return col(f"{prefix}_deleted_seq")

    def value(self, column: str, prefix: str = "") -> Column:
        """Return the row's string value for ``column``, or null if it is unset or deleted."""
        latest = col(prefix + self._mark(column))
        deleted_seq = self.deleted_seq(prefix)
        return when(
            deleted_seq.isNull() | (latest["seq"] > deleted_seq), latest["value"]
        )

    def values(self, prefix: str = "") -> list[Column]:
        """Return the values of all tracked columns, aliased to their original names."""
        return [self.value(column, prefix).alias(column) for column in self.columns]

    def _mark(self, column: str) -> str:
        return f"_column_{self.columns.index(column)}"

    def _build(
        self, seq: Column, is_deletion: Column, values: dict[str, Column]
    ) -> list[Column]:
        def tag_with_seq(value: Column) -> Column:
            return when(
                value.isNotNull(), struct(seq.alias("seq"), value.alias("value"))
            )

        return [
            struct(seq.alias("seq"), (~is_deletion).alias("is_put")).alias(
                "_last_write"
            ),
            when(is_deletion, seq).alias("_deleted_seq"),
            *(
                tag_with_seq(value).alias(self._mark(name))
                for name, value in values.items()
            ),
        ]


def get_final_marks(
    cells: DataFrame, writes: DataFrame, tracker: RowTracker
) -> DataFrame:
    """Return the state after all writes for every row that ever existed or was deleted."""
    return tracker.combine(
        tracker.of_cells(cells).unionByName(tracker.of_writes(writes))
    )


def final_rows(cells: DataFrame, writes: DataFrame, tracker: RowTracker) -> DataFrame:
    """Return the rows left after all writes, with tracked columns as strings. Uses one shuffle."""
    states = get_final_marks(cells, writes, tracker)
    return states.filter(tracker.exists()).select(*ROW_KEY_COLUMNS, *tracker.values())


def pivot_cells(cells: DataFrame, tracker: RowTracker) -> DataFrame:
    """Pivot stored cells into rows, with tracked columns as strings."""
    return tracker.combine(tracker.of_cells(cells)).select(
        *ROW_KEY_COLUMNS, *tracker.values()
    )


def look_up_as_of(
    facts: DataFrame,
    join_key: str,
    cells: DataFrame,
    writes: DataFrame,
    tracker: RowTracker,
    output_column: str,
) -> DataFrame:
    """Join each fact on ``join_key`` to its dimension row as of just before the fact's ``seq``.

    ``cells`` and ``writes`` must belong to a single sink table. The dimension row is added as a
    struct in ``output_column``, which is null if the row did not exist. Facts and writes are
    unioned and scanned together, so the cost per key is the sum of its versions and facts rather
    than their product.
    """
    keyed_facts = facts.select(
        col(join_key).alias("row_key"), "seq", struct("*").alias("_fact")
    )
    timeline = (
        tracker.of_writes(writes, "seq")
        .unionByName(tracker.combine(tracker.of_cells(cells)), allowMissingColumns=True)
        .drop("sink_table")
        .unionByName(keyed_facts, allowMissingColumns=True)
    )
    dimension_row = when(tracker.exists(BEFORE), struct(*tracker.values(BEFORE)))
    enriched_facts = tracker.with_earlier_marks(timeline).filter(
        col("_fact").isNotNull()
    )
    return enriched_facts.select("_fact.*", dimension_row.alias(output_column))
