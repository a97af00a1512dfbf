"""Daily order totals per brand, updated incrementally from the stream of order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from dimsync.dimensions.names import ARTICLES, BRANDS
from dimsync.dimensions.views import select_sink
from dimsync.facts.events import ORDER_LINE, line_amount, extract_events, units
from dimsync.functions.casts import safe_cast
from dimsync.functions.times import to_utc_date
from dimsync.operators.cells import lookup_cells
from dimsync.operators.rows import RowTracker, pivot_cells
from dimsync.plans.pruning import build_key_filter, build_range_filter
from dimsync.plans.staging import cached
from dimsync.sinks.dimensions import DimensionTables
from dimsync.sinks.tables import WEIGHT_COLUMN, RetractableTable, UpsertTable
from dimsync.sources.archive import ParquetFeed
from dimsync.streaming.first_seen import stream_first_seen, write_first_seen
from dimsync.streaming.job import JobSettings, StreamJob

_GROUP_KEYS = ("order_day", "brand_id")
_MEASURES = ("line_count", "order_count", "units", "revenue")
_LINES_SCHEMA = (
    "row_id STRING, order_day DATE, brand_id STRING, order_id STRING, units INT, "
    "revenue DECIMAL(27,2)"
)
_TOTALS_SCHEMA = (
    "order_day DATE, brand_id STRING, brand_name STRING, line_count BIGINT, order_count BIGINT, "
    "units BIGINT, revenue DECIMAL(37,2)"
)


class BrandRevenue(StreamJob):
    """Enrich new order lines from the dimensions, and upsert the affected totals.

    Each batch reads the current state of ``dimensions``, so a running sync may update them.
    Lines for unknown articles are grouped under an empty ``brand_id``. Each batch increments the
    stored totals instead of re-aggregating whole days.
    """

    output_mode = "update"

    def __init__(
        self, settings: JobSettings, feed: ParquetFeed, dimensions: DimensionTables
    ):
        super().__init__(settings)
        self._feed = feed
        self._dimensions = dimensions
        self._lines = self.owns(
            RetractableTable(self.state, "lines", _LINES_SCHEMA, ["order_id"])
        )
        totals = UpsertTable(
            self.namespace,
            "dws_brand_revenue",
            _TOTALS_SCHEMA,
            _GROUP_KEYS,
            "line_count > 0",
        )
        self._totals = self.owns(totals)

    def stream(self) -> DataFrame:
        lines = extract_events(self._feed.stream(), self.database, ORDER_LINE).select(
            "row_id",
            "seq",
            "order_id",
            "sku_id",
            to_utc_date(safe_cast(col("create_time"), "TIMESTAMP")).alias("order_day"),
            units().alias("units"),
            line_amount().alias("revenue"),
        )
        return stream_first_seen(lines, ["row_id"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            articles = self._look_up(ARTICLES, batch, "sku_id", brand_id="brand_id")
            # Keep the batch on the right: the left side's session plans the join, and a stateful
            # stream's session would not split skewed partitions.
            enriched_lines = articles.join(batch, "sku_id", "right").fillna(
                {"brand_id": ""}
            )
            revisions = write_first_seen(
                self._lines, enriched_lines, ["row_id"], batch_id
            )
        line_changes = revisions.filter(col("order_day").isNotNull())
        stored_totals = self._totals.rows(before=batch_id).filter(
            build_range_filter(line_changes, "order_day")
        )
        totals = (
            self._increments(line_changes, batch_id)
            .withColumn("is_touched", lit(True))
            .unionByName(stored_totals, allowMissingColumns=True)
            .groupBy(*_GROUP_KEYS)
            .agg(
                F.max("is_touched").alias("is_touched"),
                *(coalesce(F.sum(name), lit(0)).alias(name) for name in _MEASURES),
            )
            .filter("is_touched")
            .join(
                self._look_up(BRANDS, line_changes, "brand_id", brand_name="name"),
                "brand_id",
                "left",
            )
        )
        self._totals.upsert(totals, batch_id)

    def result(self) -> DataFrame:
        return self._totals.rows()

    def _look_up(
        self, sink: str, lines: DataFrame, join_key: str, **columns: str
    ) -> DataFrame:
        """Return the given columns of the sink rows that ``lines`` reference via ``join_key``."""
        lookup_keys = lines.select(
            lit(sink).alias("sink_table"), col(join_key).alias("row_key")
        )
        cells = lookup_cells(
            self._dimensions.entries(tables=[sink]), lookup_keys.distinct()
        )
        rows = pivot_cells(cells, RowTracker(list(columns.values())))
        return select_sink(rows, sink, join_key, **columns)

    def _increments(self, line_changes: DataFrame, batch_id: int) -> DataFrame:
        """Compute measure deltas per order. An order is counted when its first line arrives."""
        weight = col(WEIGHT_COLUMN)
        previous_lines = (
            self._lines.entries(before=batch_id)
            .filter(build_key_filter(line_changes, "order_id"))
            .join(line_changes.select("order_id").distinct(), "order_id", "left_semi")
            .select(*_GROUP_KEYS, "order_id", weight.alias("lines_before"))
        )
        previous_count = coalesce(F.sum("lines_before"), lit(0))
        line_delta = F.sum(weight)
        order_delta = (previous_count + line_delta > 0).cast("INT") - (
            previous_count > 0
        ).cast("INT")
        return (
            line_changes.unionByName(previous_lines, allowMissingColumns=True)
            .groupBy(*_GROUP_KEYS, "order_id")
            .agg(
                line_delta.alias("line_count"),
                when(col("order_id").isNotNull(), order_delta).alias("order_count"),
                F.sum(weight * col("units")).alias("units"),
                F.sum(weight * col("revenue")).alias("revenue"),
            )
            .filter(col("line_count").isNotNull())
        )
