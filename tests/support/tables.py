"""Write synthetic shop tables as Parquet."""

import json
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.model.shop import Rule, ShopModel
from tests.model.values import compact, utc

START = utc(2025, 3, 3)

_TIME = pa.timestamp("us", "UTC")
_MONEY = pa.decimal128(16, 2)
_TYPES = {
    **dict.fromkeys(("seq", "id", "topic_partition", "topic_offset"), pa.int64()),
    **dict.fromkeys(("province_id", "spu_id", "brand_id", "category_id"), pa.int64()),
    **dict.fromkeys(("poll_no", "event_no"), pa.int64()),
    **dict.fromkeys(("user_level", "stock"), pa.int32()),
    **dict.fromkeys(
        ("arrived_at", "appended_at", "create_time", "operate_time"), _TIME
    ),
    **dict.fromkeys(("balance", "price"), _MONEY),
    **{"last_login": _TIME, "birthday": pa.date32(), "is_sale": pa.bool_()},
}
_COLUMNS = {
    "change_log": "seq arrived_at value",
    "rule_log": "seq arrived_at value",
    "rule_snapshot": " ".join(Rule._fields),
    "fact_rules": "source_table source_type sink_table sink_type sink_columns",
    "dim_cells": "sink_table row_key family qualifier value",
    "topic_records": "topic topic_partition topic_offset appended_at msg_key value",
    "outlet_log": "poll_no topic_partition topic_offset value",
    "outlet_rules": "poll_no event_no value",
    "user_info": (
        "id login_name name nick_name phone_num email user_level birthday gender province_id "
        "balance last_login create_time operate_time"
    ),
    "sku_info": (
        "id spu_id name price stock brand_id category_id is_sale attrs description operate_time"
    ),
}


def write_shop(folder, **tables):
    """Write all shop tables from row tuples. Omitted tables are written empty."""
    for table, columns in _COLUMNS.items():
        names = columns.split()
        overrides = (
            {"msg_key": pa.binary(), "value": pa.binary()}
            if table == "topic_records"
            else {}
        )
        schema = pa.schema(
            (name, (_TYPES | overrides).get(name, pa.string())) for name in names
        )
        rows = [dict(zip(names, row)) for row in tables.get(table, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{table}.parquet")
    return ShopModel(folder)


def message(table, op_type, data, **fields):
    """Serialize a CDC message as JSON."""
    return compact(
        {"database": "shop", "table": table, "type": op_type, "data": data, **fields}
    )


def serialize_rule_event(op, rule):
    """Serialize a rule event as JSON."""
    return json.dumps({"op": op, "before" if op == "d" else "after": rule._asdict()})


def build_feed_rows(messages_by_seq):
    """Build feed rows with an arrival time of ``START`` plus ``seq`` seconds."""
    return [
        (seq, START + timedelta(seconds=seq), text)
        for seq, text in messages_by_seq.items()
    ]
