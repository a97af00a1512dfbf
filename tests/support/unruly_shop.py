"""Generate a small random shop dataset with far more edge cases than production data.

All data is synthetic, including the corrupted text and bytes.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.model.shop import Rule
from tests.model.values import JsonNumber, compact
from tests.support.tables import START, serialize_rule_event, write_shop

NUMBERS = [
    *map(
        JsonNumber,
        "10.50 10.5 -0 -0.0 2.5E-4 1e3 1.005 3000000000 99999999999999.99".split(),
    ),
    JsonNumber("123456789012345678901234567890"),
]
STRINGS = [
    *(
        "",
        " 7",
        "7 ",
        "true",
        "TRUE",
        "null",
        "NaN",
        "张三",
        "🌿",
        "\uffff",
        "é",
        "e\u0301",
    ),
    *(
        'say "a":1.50,',
        "it's [1.50]",
        "back\\slash\\",
        "line\nbreak\t\x01",
        "\\uD83C\\uDF3F",
    ),
    *(
        '{"table":"sku_info","n":1.50}',
        ' {"a": [1.0, "[2]"]}',
        "[1]",
        "{",
        "0000-00-00",
    ),
]
NESTED_VALUES = [
    {},
    [],
    {
        "sizes": ["s", "s", None, NUMBERS[0], {"cm": NUMBERS[4]}],
        "none": [],
        "fake": "[1,2]",
    },
    {
        "leaf": "🌿",
        "care": {"note": 'a "b":1.50 \\uD83C', "wash": False},
        "x,1.5": NUMBERS[2],
    },
]
MALFORMED_MESSAGES = [
    None,
    "",
    " ",
    "not json",
    '{"database":',
    "[{}]",
    "7",
    "null",
    '"{}"',
    '{"data":{"a":01}}',
]
FACT_COLUMNS = {
    "order_info": "user_id province_id order_status",
    "order_detail": "order_id sku_id sku_num order_price create_time",
    "payment_info": "order_id payment_type payment_status",
    "refund_info": "order_id sku_id refund_amount reason_code",
    "refund_payment": "refund_id total_amount refund_status",
    "comment_info": "user_id sku_id order_id appraise comment_txt",
    "cart_info": "user_id sku_id sku_num",
}
DIMENSION_COLUMNS = {
    "user_info": "name email user_level province_id birthday balance create_time",
    "sku_info": "spu_id name price stock brand_id category_id is_sale attrs",
    "spu_info": "name brand_id",
    "brand_info": "name",
    "category_info": "name parent_id",
    "province_info": "name",
    "code_dict": "name",
    "store_info": "name op_type size,1.5",
    "depot_info": "name Name",
}
COLUMNS = FACT_COLUMNS | DIMENSION_COLUMNS
SINKS = [
    "dim_site",
    "Dim_Site",
    "../it's `odd` ${x}",
    "",
    "dim_spu_info",
    "dim_forgotten",
]


class EdgeCaseShopGenerator:
    """Generate random shop tables.

    Arrival times are not ordered by seq, and rule events share seq values with changes.
    """

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def write(self, folder, num_messages=2500):
        changes = self.change_log(num_messages)
        tables = {
            "change_log": changes,
            "rule_log": self.rule_log(changes),
            "rule_snapshot": self.rule_snapshot(),
            "fact_rules": [self.fact_rule() for _ in range(40)],
            "dim_cells": self.dim_cells(),
            "topic_records": self.topic_records(num_messages // 3),
            "user_info": [self.user(key) for key in range(0, 40, 2)],
            "sku_info": [self.article(key) for key in range(1, 40, 2)],
        }
        tables["outlet_log"] = [
            (self.pick([3, 4, 4, 9]), self.pick([0, 1, 7]), seq, text)
            for seq, _, text in changes
        ]
        tables["outlet_rules"] = [
            (self.pick([4, 6, 9]), seq, text)
            for seq, _, text in tables["rule_log"][:20]
        ]
        for rows in tables.values():
            self.random.shuffle(rows)
        return write_shop(folder, **tables)

    def chance(self, probability):
        return self.random.random() < probability

    def mostly(self, default, *alternatives):
        return self.pick(alternatives) if self.chance(0.08) else default

    def key(self):
        return 1 if self.chance(0.3) else self.random.randrange(30)

    def anything(self):
        return self.pick([None, True, -3, *NUMBERS, *STRINGS, *NESTED_VALUES])

    def value(self, column):
        if self.chance(0.15):
            return self.pick([None, self.anything()])
        if column.endswith(("id", "code", "payment_type", "appraise")):
            return self.key()
        if column.endswith(("price", "amount", "balance")):
            return self.pick(NUMBERS)
        if column.endswith("status"):
            return self.pick(["success", "cancelled", "Success", "pending"])
        choices = {
            "create_time": [
                "2025-03-04 23:59:59",
                "2025-03-05 00:00:00",
                "2025-02-30 01:00:00",
            ],
            "birthday": ["1990-02-28", "1990-2-8", "1990", "1500-02-28"],
            "attrs": NESTED_VALUES,
            "is_sale": [True, False],
            "name": ["Ann", "Bo"],
        }
        return self.pick(choices.get(column, [1, 2, 3]))

    def image(self, table, column_probability):
        columns = ["id", *COLUMNS[table].split()]
        return {
            name: self.value(name)
            for name in columns
            if self.chance(column_probability)
        }

    def message(self, arrived_at):
        if self.chance(0.03):
            return self.pick(MALFORMED_MESSAGES)
        table = self.pick(
            [*COLUMNS, "sku_info", "sku_info", "user_info", "order_detail"]
        )
        op_type = self.pick(
            ["insert", "insert", "update", "update", "update", "delete"]
        )
        rare_op_types = (
            "bootstrap-insert",
            "bootstrap-start",
            "bootstrap-complete",
            "DELETE",
            None,
        )
        event_ts = int(arrived_at.timestamp()) - self.pick(
            [0, 1, 1, 3600, 3601, 90000, -500]
        )
        envelope = {
            "database": self.mostly("shop", "SHOP", None),
            "table": self.mostly(table, None, "", table.upper(), NUMBERS[0]),
            "type": self.pick(rare_op_types) if self.chance(0.15) else op_type,
            "ts": self.mostly(
                event_ts, str(event_ts), None, NUMBERS[0], NUMBERS[-1], 10**15, -5
            ),
            "xid": self.mostly(self.random.randrange(900), None, "7", 1),
            "xoffset": self.mostly(self.pick([0, 0, 1, 2]), None, -1),
            "commit": self.pick([True, True, "true", False, None]),
            "data": self.mostly(self.image(table, 0.93), {}, None, [1], "{}", ""),
            "old": self.mostly(self.image(table, 0.5), 3, '{"id":1}'),
        }
        text = compact({name: envelope[name] for name in envelope if self.chance(0.99)})
        variants = text.replace('"table":', '"table" :\n'), text.replace(
            "_info", "\\u005finfo"
        )
        return self.mostly(text, *variants, f" {text} ", text[: len(text) // 2])

    def clock(self, count):
        intervals = [0, 0, 0, 0.001, 1, 60, 300, 600]
        elapsed = 0
        for _ in range(count):
            elapsed += (
                self.pick(intervals) if self.chance(0.95) else 7200 * 2500 / count
            )
            yield START + timedelta(seconds=elapsed - self.mostly(0, 600, 86400))

    def change_log(self, count):
        rows = []
        for index, arrived_at in enumerate(self.clock(count)):
            is_duplicate = rows and self.chance(0.1)
            text = self.pick(rows)[2] if is_duplicate else self.message(arrived_at)
            rows.append((index * 7 - 100, arrived_at, text))
        return rows

    def rule(self, table, sink, family="info"):
        columns = [
            "id",
            *DIMENSION_COLUMNS[table].split(),
            " NAME",
            "",
            "unknown",
            "id",
        ]
        return Rule(table, sink, ",".join(columns), family, "id")

    def rule_snapshot(self):
        shared_sinks = {
            "store_info": ("dim_site", "info"),
            "depot_info": ("dim_sku_info", "geo"),
        }
        sinks = {
            table: (f"dim_{table}", "info") for table in DIMENSION_COLUMNS
        } | shared_sinks
        rules = [self.rule(table, *sink) for table, sink in sinks.items()]
        return [*rules, Rule("cart_info", "dim_keyless", None, "info", None)]

    def rule_log(self, changes):
        rows = []
        for seq, arrived_at, _ in self.random.sample(changes, 40):
            table = self.pick(
                ["store_info", "depot_info", "spu_info", "brand_info", "user_info"]
            )
            rule = self.rule(
                table, self.pick(SINKS), self.pick(["info", "info", "geo"])
            )
            rule = self.mostly(rule, rule._replace(sink_row_key="name"))
            rows.append(
                (
                    seq,
                    arrived_at,
                    serialize_rule_event(self.pick([*"rrcccud", None]), rule),
                )
            )
        return rows

    def fact_rule(self):
        table = self.pick(list(FACT_COLUMNS)[:4])
        columns = ",".join(
            self.random.sample(["id", "op_type", *FACT_COLUMNS[table].split()], 2)
        )
        sink = self.mostly(self.pick(["dwd_a", "dwd_b", "DWD_A"]), None)
        source = self.mostly(table, None), self.pick(
            ["insert", "update", "DELETE", None]
        )
        return (
            *source,
            sink,
            self.mostly("dwd", "dim", None),
            self.mostly(columns, None),
        )

    def dim_cells(self):
        cells = {}
        for _ in range(500):
            table = self.pick(list(DIMENSION_COLUMNS)[:7])
            column = self.pick(DIMENSION_COLUMNS[table].split())
            sink = self.mostly(f"dim_{table}", *SINKS)
            family = self.mostly("info", "geo", "")
            if (value := self.value(column)) is not None:
                text = value if isinstance(value, str) else compact(value)
                row_key = self.mostly(str(self.random.randrange(40)), "")
                cells[sink, row_key, family, self.mostly(column, "")] = text
        return [(*cell_key, value) for cell_key, value in cells.items()]

    def app_log(self, event_time):
        def make_object(*fields):
            return self.mostly(
                {name: self.anything() for name in fields}, "{}", 1, None, []
            )

        def make_array(*fields):
            return self.mostly(
                [make_object(*fields) for _ in range(self.pick([0, 1, 3]))], "[{}]", {}
            )

        channel = self.pick(["web", "Web", "", None])
        log = {
            "common": self.pick(
                [make_object("mid", "uid"), {"mid": self.key(), "channel": channel}]
            ),
            "ts": self.mostly(
                int(event_time.timestamp() * 1000), "soon", 10**18, NUMBERS[0]
            ),
            "start": make_object("entry"),
            "page": make_object("page_id", "stay_ms"),
            "err": make_object("code"),
            "actions": make_array("action_id"),
            "displays": make_array("sku_id"),
        }
        return self.mostly(
            compact({name: log[name] for name in log if self.chance(0.7)}),
            *MALFORMED_MESSAGES,
        )

    def topic_records(self, count):
        rows = []
        for index, appended_at in enumerate(self.clock(count)):
            topic = self.mostly(
                self.pick(["topic_db", "topic_db", "topic_log"]), "TOPIC_DB"
            )
            text = (
                self.app_log(appended_at)
                if topic == "topic_log"
                else self.message(appended_at)
            )
            value = (
                None
                if text is None
                else text.encode().replace(b"Bo", b"B\xe4\xb8o\xff")
            )
            key = self.mostly(b"%d" % self.key(), None, b"", b"\xff", b"\xfe")
            record = (
                topic,
                self.pick([0, 0, 1, 5]),
                2**32 + index,
                appended_at,
                key,
                value,
            )
            rows += [record] * self.mostly(1, 2, 3)
        return rows

    def user(self, key):
        texts = [self.pick([None, "Ann", *STRINGS]) for _ in range(5)]
        balance = self.pick(
            [None, *map(Decimal, ("0.00", "10.50", "-99999999999999.99"))]
        )
        level = self.pick([None, 1, 2, 3])
        ts = START + timedelta(seconds=key + 0.9)
        return (
            key,
            *texts,
            level,
            date(1990, 2, 28),
            None,
            self.key(),
            balance,
            None,
            ts,
            ts,
        )

    def article(self, key):
        attrs = self.pick([None, json.dumps({"cm": 1.5, "leaf": "🌿"})])
        name = self.pick(STRINGS)
        on_sale = self.pick([None, True, False])
        return (
            key,
            self.key(),
            name,
            Decimal("10.50"),
            2,
            1,
            None,
            on_sale,
            attrs,
            "",
            START,
        )
