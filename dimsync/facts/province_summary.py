"""End-to-end warehouse pipeline from the change feed to daily trade totals per province."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, zeroifnull

from dimsync.dimensions.names import PROVINCES
from dimsync.dimensions.replay import Replay
from dimsync.facts.order_joins import OrderDetails, OrderLineJoin, PaidLines
from dimsync.facts.trade import (
    CANCELLED_LINES,
    REFUND_PAYOUTS,
    build_cancelled_lines,
    build_refund_payouts,
)
from dimsync.functions.times import to_utc_date
from dimsync.operators.rows import DEFAULT_FAMILY
from dimsync.plans.concurrent import run_concurrently
from dimsync.sinks.dimensions import DimensionTables
from dimsync.sinks.namespace import Namespace
from dimsync.sources.archive import ParquetFeed
from dimsync.streaming.job import JobSettings

PROVINCE_SUMMARY = "dws_trade_province"

# Maps each summary amount column to its source fact table and event time column.
_AMOUNTS = {
    "ordered_amount": (OrderDetails.table, "create_time"),
    "paid_amount": (PaidLines.table, "pay_time"),
    "cancelled_amount": (CANCELLED_LINES, "cancel_time"),
    "refunded_amount": (REFUND_PAYOUTS, "payout_time"),
}


def build_province_summary(
    settings: JobSettings, feed: ParquetFeed, rules: DataFrame, initial_cells: DataFrame
) -> DataFrame:
    """Refresh the province dimension and four fact tables, then replace and return the summary.

    On a rerun with the same settings, the order and payment streams resume where they stopped, and
    late-arriving facts update the totals for their event dates. The previous summary stays readable
    until the new one is fully written.
    """
    warehouse = settings.namespace
    database = settings.database
    messages = feed.history()
    provinces = Replay(initial_cells, messages, rules, database).only(PROVINCES)

    def run_job(job_class: type[OrderLineJoin]) -> DataFrame:
        return job_class(
            replace(settings, name=f"{settings.name}_{job_class.table}"), feed
        ).catch_up()

    run_concurrently(
        warehouse.spark,
        lambda: DimensionTables(warehouse).load(provinces.cells(), [PROVINCES]),
        lambda: run_job(OrderDetails),
        lambda: run_job(PaidLines),
        lambda: warehouse.replace(
            CANCELLED_LINES, build_cancelled_lines(messages, database)
        ),
        lambda: warehouse.replace(
            REFUND_PAYOUTS, build_refund_payouts(messages, database)
        ),
    )
    return warehouse.replace(
        PROVINCE_SUMMARY, aggregate_province_totals(warehouse), "trade_day"
    )


def aggregate_province_totals(warehouse: Namespace) -> DataFrame:
    """Aggregate the stored facts by UTC date and order province (an empty string if unknown)."""
    line_provinces = warehouse.read(OrderDetails.table).select("line_id", "province_id")

    def read_facts(amount_column: str) -> DataFrame:
        table, time_column = _AMOUNTS[amount_column]
        facts = warehouse.read(table).filter(col(time_column).isNotNull())
        if "province_id" not in facts.columns:
            # Join on line_id rather than order_id to avoid skew from very large orders.
            facts = facts.join(line_provinces, "line_id", "left")
        count_columns = ["order_id", "user_id"] if table == OrderDetails.table else []
        trade_day = to_utc_date(time_column).alias("trade_day")
        return facts.select(
            trade_day, "province_id", *count_columns, col("amount").alias(amount_column)
        )

    facts = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(read_facts, _AMOUNTS),
    )
    sums = (
        zeroifnull(F.sum(name)).cast("DECIMAL(37,2)").alias(name) for name in _AMOUNTS
    )
    counts = (
        count_distinct("order_id").alias("order_count"),
        count_distinct("user_id").alias("buyer_count"),
    )
    province_names = (
        warehouse.read(PROVINCES)
        .filter((col("family") == DEFAULT_FAMILY) & (col("qualifier") == "name"))
        .select(
            col("row_key").alias("province_id"), col("value").alias("province_name")
        )
    )
    return (
        facts.fillna("", "province_id")
        .groupBy("trade_day", "province_id")
        .agg(*counts, *sums)
        .join(province_names, "province_id", "left")
        .select(
            "trade_day",
            *province_names.columns,
            "order_count",
            "buyer_count",
            *_AMOUNTS,
        )
    )
