"""Relational and broker sources. The database is embedded Derby, which opens no port."""

import uuid

import pytest
from pyspark.sql.types import StructType
from dimsync.sources.topics import (
    RECORD_SCHEMA,
    KafkaBroker,
    Subscription,
    from_kafka_columns,
    record_order,
)
from tests.model.values import utc
from tests.support.compare import create_dataframe, collect_rows

KAFKA_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)


def test_kafka_subscription_defaults_to_latest_offsets():
    # The broker address is a placeholder; no connection is made.
    broker = KafkaBroker("broker.invalid:9092")
    assert broker.reader_options(Subscription("topic_db", "dims")) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "topic_db",
        "groupIdPrefix": "dims",
        "maxOffsetsPerTrigger": "5000000",
        "startingOffsets": "latest",
    }
    timestamp_options = broker.reader_options(
        Subscription("topic_db", "dims", utc(1970, 1, 2))
    )
    assert timestamp_options["startingTimestamp"] == "86400000"
    with pytest.raises(ValueError, match="start must be"):
        Subscription("topic_db", "dims", "soon")


def test_kafka_rows_are_converted_to_archive_schema(spark):
    timestamp = utc(2025, 3, 3)
    records_df = from_kafka_columns(
        create_dataframe(spark, [(b"k", b"v", "t", 1, 2, timestamp, 1)], KAFKA_SCHEMA)
    )
    assert records_df.schema == StructType.fromDDL(RECORD_SCHEMA)
    assert collect_rows(records_df) == [("t", 1, 2, timestamp, b"k", b"v")]


@pytest.mark.parametrize(
    ("clock", "winner"), [(0, b"later offset"), (1, b"later append")]
)
def test_record_order_uses_timestamp_only_for_log_append_time(spark, clock, winner):
    rows = [
        (b"k", b"later append", "t", 0, 9, utc(2025, 3, 5), clock),
        (b"k", b"earlier offset", "t", 1, 1, utc(2025, 3, 4 - clock), clock),
        (b"k", b"later offset", "t", 1, 2, utc(2025, 3, 3), clock),
    ]
    records_df = from_kafka_columns(create_dataframe(spark, rows, KAFKA_SCHEMA))
    assert records_df.orderBy(record_order().desc()).first().value == winner
