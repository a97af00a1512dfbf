"""Audits for offset completeness and per-key ordering in captured topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
    size,
    struct,
    unix_micros,
)

from dimsync.functions.text import decode_utf8
from dimsync.plans.ordered import preceding, with_running_aggregates
from dimsync.sources.topics import RECORD_ID_COLUMNS


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report the offset range, duplicate fetches and offset gaps for each topic partition."""
    partition_keys = ["topic", "topic_partition"]
    offsets = records.groupBy(*RECORD_ID_COLUMNS).agg(
        count("*").alias("fetches"), F.max(octet_length("value")).alias("bytes")
    )
    offset = col("topic_offset")
    with_previous = with_running_aggregates(
        offsets, partition_keys, ["topic_offset"], previous=preceding(F.max, offset)
    )
    gap_size = offset - col("previous") - 1

    def zero_if_null(column: Column) -> Column:
        return coalesce(column, lit(0))

    return with_previous.groupBy(*partition_keys).agg(
        count("*").alias("records"),
        F.sum(col("fetches") - 1).alias("repeats"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        count_if(gap_size > 0).alias("gaps"),
        zero_if_null(F.sum(gap_size)).alias("missing_offsets"),
        zero_if_null(F.max(gap_size)).alias("largest_gap"),
        zero_if_null(F.sum("bytes")).alias("total_bytes"),
    )


def find_cross_partition_keys(records: DataFrame, topic: str) -> DataFrame:
    """Find keys that span multiple partitions of a topic and so have no ordering guarantee."""
    key_text = decode_utf8(col("msg_key")).alias("key_text")
    # Records with the same key, timestamp and partition sort together, so pre-aggregate them.
    record_counts = (
        records.filter((col("topic") == topic) & col("msg_key").isNotNull())
        .groupBy(
            key_text, unix_micros("appended_at").alias("moment"), "topic_partition"
        )
        .agg(count_distinct("topic_offset").alias("records"))
    )
    order_by = ["moment", "topic_partition"]
    with_previous = with_running_aggregates(
        record_counts,
        ["key_text"],
        order_by,
        previous=preceding(F.max, struct(*order_by)),
    )
    partition_changed = col("topic_partition") != col("previous.topic_partition")
    return (
        with_previous.groupBy("key_text")
        .agg(
            size(collect_set("topic_partition"))
            .cast("BIGINT")
            .alias("partition_count"),
            F.sum("records").alias("records"),
            count_if(partition_changed).alias("switches"),
            F.max(struct(*order_by))["topic_partition"].alias("last_partition"),
        )
        .filter(col("partition_count") > 1)
    )
