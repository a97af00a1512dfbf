"""Batch trade and interaction fact tables. Missing, unmatched or unparseable values are null."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dimsync.dimensions.names import ARTICLES, BRANDS, DICTIONARY
from dimsync.dimensions.replay import Replay
from dimsync.dimensions.views import select_sink
from dimsync.facts.events import (
    CANCELLATION,
    COMMENT,
    ORDER,
    ORDER_LINE,
    PAYOUT,
    REFUND,
    extract_deduplicated_events,
    line_amount,
    units,
)
from dimsync.facts.extract import FeedExtract
from dimsync.functions.casts import MONEY_TYPE, safe_cast
from dimsync.plans.staging import materialize

CANCELLED_LINES = "dwd_trade_order_cancel"
REFUND_PAYOUTS = "dwd_trade_refund_payment_success"


def build_cancelled_lines(messages: DataFrame, database: str) -> DataFrame:
    """Return the lines of every order whose status changed to cancelled."""
    events = materialize(
        extract_deduplicated_events(messages, database, ORDER_LINE, CANCELLATION)
    )
    lines = ORDER_LINE.pick(events, "line_id", *ORDER_LINE.columns)
    cancellations = CANCELLATION.pick(events, "order_id", "user_id", "commit_time")
    return lines.join(cancellations, "order_id").select(
        "line_id",
        "order_id",
        "user_id",
        "sku_id",
        units().alias("sku_num"),
        line_amount().alias("amount"),
        col("commit_time").alias("cancel_time"),
    )


def build_refund_requests(replay: Replay) -> DataFrame:
    """Return refund requests enriched with the order's buyer and the current reason name."""
    extract = FeedExtract(replay, [REFUND, ORDER], {DICTIONARY: ["name"]})
    events = extract.events
    codes = extract.final_rows(DICTIONARY)
    reasons = select_sink(codes, DICTIONARY, "reason_code", reason_name="name")
    return (
        REFUND.pick(events, "refund_id", *REFUND.columns, "commit_time")
        .join(ORDER.pick(events, "order_id", *ORDER.columns), "order_id", "left")
        .join(reasons, "reason_code", "left")
        .select(
            "refund_id",
            "order_id",
            "user_id",
            "province_id",
            "sku_id",
            "reason_code",
            "reason_name",
            safe_cast(col("refund_amount"), MONEY_TYPE).alias("refund_amount"),
            col("commit_time").alias("refund_time"),
        )
    )


def build_refund_payouts(messages: DataFrame, database: str) -> DataFrame:
    """Return refund payouts joined through their refund request to the order and its buyer."""
    events = materialize(
        extract_deduplicated_events(messages, database, PAYOUT, REFUND, ORDER)
    )
    return (
        PAYOUT.pick(events, "payout_id", *PAYOUT.columns, "commit_time")
        .join(
            REFUND.pick(events, "refund_id", "order_id", "sku_id"), "refund_id", "left"
        )
        .join(ORDER.pick(events, "order_id", *ORDER.columns), "order_id", "left")
        .select(
            "payout_id",
            "refund_id",
            "order_id",
            "sku_id",
            "user_id",
            "province_id",
            safe_cast(col("total_amount"), MONEY_TYPE).alias("amount"),
            col("commit_time").alias("payout_time"),
        )
    )


def build_comments(replay: Replay) -> DataFrame:
    """Return new product comments, each with its rating name as of the comment's arrival."""
    extract = FeedExtract(replay, [COMMENT], {DICTIONARY: ["name"]})
    return extract.look_up_as_of(
        extract.events, "appraise", DICTIONARY, "rating"
    ).select(
        col("row_id").alias("comment_id"),
        "seq",
        "user_id",
        "sku_id",
        "order_id",
        "appraise",
        col("rating.name").alias("appraise_name"),
        "comment_txt",
        col("commit_time").alias("comment_time"),
    )


def build_point_in_time_lines(replay: Replay) -> DataFrame:
    """Join each order line to the article and brand dimensions as of the line's arrival."""
    dimension_columns = {ARTICLES: ["name", "price", "brand_id"], BRANDS: ["name"]}
    extract = FeedExtract(replay, [ORDER_LINE], dimension_columns)
    lines = ORDER_LINE.pick(extract.events, "line_id", "seq", "sku_id")
    with_article = extract.look_up_as_of(lines, "sku_id", ARTICLES, "article").select(
        *lines.columns,
        col("article").isNotNull().alias("sku_found"),
        col("article.name").alias("sku_name"),
        safe_cast(col("article.price"), MONEY_TYPE).alias("list_price"),
        "article.brand_id",
    )
    with_brand = extract.look_up_as_of(with_article, "brand_id", BRANDS, "brand")
    return with_brand.select(
        *with_article.columns, col("brand.name").alias("brand_name")
    )
