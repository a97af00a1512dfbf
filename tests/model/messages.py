from tests.model.shop import CHANGE_TYPES
from tests.model.values import decode, to_source_text, utc


def change_stream_source(shop):
    records = shop.records("topic_db")
    max_skipped_offsets = {}
    for row in records:
        partition = row["topic_partition"]
        offset = row["topic_offset"]
        if row["appended_at"] < utc(2025, 3, 5):
            max_skipped_offsets[partition] = max(
                offset, max_skipped_offsets.get(partition, offset)
            )
    for row in records:
        partition = row["topic_partition"]
        offset = row["topic_offset"]
        value = row["value"]
        if (
            partition not in max_skipped_offsets
            or offset > max_skipped_offsets[partition]
        ):
            yield partition, offset, row["appended_at"], (
                None if value is None else len(value)
            )


def decode_messages(shop):
    for row in shop.records():
        text = decode(row["value"])
        is_valid_utf8 = None if text is None else text.encode() == row["value"]
        yield row["topic"], row["topic_partition"], row[
            "topic_offset"
        ], text, is_valid_utf8


def parse_envelopes(shop):
    for m in _get_well_formed_messages(shop):
        yield m.seq, m.database, m.table, m.type, m.time, m.id, m.size_of(
            "data"
        ), m.size_of("old")


def reject_malformed(shop):
    return [(m.seq, "malformed", m.value) for m in shop.messages if m.malformed]


def filter_database(shop):
    return [
        _get_message_header(message)
        for message in _get_well_formed_messages(shop)
        if message.database == "shop"
    ]


def filter_change_types(shop):
    return [
        _get_message_header(message)
        for message in _get_well_formed_messages(shop)
        if message.type in CHANGE_TYPES
    ]


def filter_nonempty_payload(shop):
    return [
        _get_message_header(message)
        for message in _get_well_formed_messages(shop)
        if message.data
    ]


def extract_payload(shop):
    return [(c.seq, c.type, *column) for c in shop.changes for column in c.data.items()]


def clean_changes(shop):
    for c in shop.changes:
        non_null_values = [value for value in c.data.values() if value is not None]
        counts = (
            len(c.data),
            len(c.data) - len(non_null_values),
            sum(map(len, non_null_values)),
        )
        yield c.seq, c.table, c.type, c.id, *counts


def bind_columns(shop):
    for user in shop.table("user_info"):
        passthrough_values = (
            user["id"],
            user["login_name"],
            user["nick_name"],
            user["user_level"],
        )
        string_values = to_source_text(user["province_id"]), to_source_text(
            user["balance"]
        )
        yield *passthrough_values, *string_values, user["create_time"], None, None


def _get_well_formed_messages(shop):
    return [message for message in shop.messages if not message.malformed]


def _get_message_header(message):
    return (
        message.seq,
        message.database,
        message.table,
        message.type,
        message.id,
        message.size_of("data"),
    )
