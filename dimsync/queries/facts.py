"""Build the detail-layer (DWD) fact tables and their daily aggregates."""

from pyspark.sql import DataFrame, SparkSession

from dimsync.dimensions.names import ARTICLES, BRANDS
from dimsync.facts import trade
from dimsync.facts.brand_revenue import BrandRevenue
from dimsync.facts.channel_summary import ChannelSummary
from dimsync.facts.first_events import CartAdds, Registrations
from dimsync.facts.order_joins import OrderDetails, PaidLines
from dimsync.facts.province_summary import build_province_summary
from dimsync.facts.traffic import TrafficSplitter
from dimsync.queries.shop import (
    DATABASE,
    LOG_TOPIC,
    Shop,
    create_job_settings,
    create_namespace,
)
from dimsync.sinks.dimensions import DimensionTables
from dimsync.sources.topics import EARLIEST, Subscription


def split_traffic_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the app log into five tables: starts, pages, errors, actions and displays."""
    settings = create_job_settings(spark, "traffic")
    subscription = Subscription(LOG_TOPIC, settings.name, start=EARLIEST)
    return TrafficSplitter(
        settings, Shop(spark, folder).broker(), subscription
    ).catch_up()


def user_register(spark: SparkSession, folder: str) -> DataFrame:
    """Stream deduplicated user registration events."""
    return Registrations(
        create_job_settings(spark, "registrations"), Shop(spark, folder).feed()
    ).catch_up()


def trade_cart_add(spark: SparkSession, folder: str) -> DataFrame:
    """Stream add-to-cart events."""
    return CartAdds(
        create_job_settings(spark, "cart_adds"), Shop(spark, folder).feed()
    ).catch_up()


def trade_order_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Stream order lines joined to their orders, regardless of which arrives first."""
    return OrderDetails(
        create_job_settings(spark, "order_details"), Shop(spark, folder).feed()
    ).catch_up()


def trade_order_payment_success(spark: SparkSession, folder: str) -> DataFrame:
    """Stream successful payments joined to their order lines, waiting up to a day for a match."""
    return PaidLines(
        create_job_settings(spark, "paid_lines"), Shop(spark, folder).feed()
    ).catch_up()


def trade_order_cancel(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order lines of all cancelled orders."""
    cancelled_lines_df = trade.build_cancelled_lines(
        Shop(spark, folder).messages(), DATABASE
    )
    return create_namespace(spark, "facts").replace(
        trade.CANCELLED_LINES, cancelled_lines_df
    )


def trade_order_refund(spark: SparkSession, folder: str) -> DataFrame:
    """Write refund requests enriched with the buyer and refund reason name."""
    requests_df = trade.build_refund_requests(Shop(spark, folder).replay())
    return create_namespace(spark, "facts").replace(
        "dwd_trade_order_refund", requests_df
    )


def trade_refund_payment_success(spark: SparkSession, folder: str) -> DataFrame:
    """Write successful refund payouts joined to the original order and buyer."""
    payouts_df = trade.build_refund_payouts(Shop(spark, folder).messages(), DATABASE)
    return create_namespace(spark, "facts").replace(trade.REFUND_PAYOUTS, payouts_df)


def interaction_comment_info(spark: SparkSession, folder: str) -> DataFrame:
    """Write new product comments enriched with the rating name."""
    comments_df = trade.build_comments(Shop(spark, folder).replay())
    return create_namespace(spark, "facts").replace(
        "dwd_interaction_comment_info", comments_df
    )


def order_lines_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each order line with its article and brand as of the line's arrival."""
    return trade.build_point_in_time_lines(Shop(spark, folder).replay())


def stream_brand_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily order totals per brand using dimension lookups on streaming order lines."""
    shop = Shop(spark, folder)
    dim_tables = DimensionTables(create_namespace(spark, "dimensions"))
    dim_tables.load(shop.replay().only(ARTICLES, BRANDS).cells(), [ARTICLES, BRANDS])
    return BrandRevenue(
        create_job_settings(spark, "brand_revenue"), shop.feed(), dim_tables
    ).catch_up()


def trade_province_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build dimension and fact tables from the feed, then compute daily trade totals per province."""
    shop = Shop(spark, folder)
    settings = create_job_settings(spark, "warehouse")
    return build_province_summary(
        settings, shop.feed(), shop.rules(), shop.initial_cells()
    )


def traffic_channel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the app log stream into daily starts, page views, errors and visitors per channel."""
    settings = create_job_settings(spark, "traffic")
    subscription = Subscription(LOG_TOPIC, settings.name, start=EARLIEST)
    return ChannelSummary(
        settings, Shop(spark, folder).broker(), subscription
    ).catch_up()
