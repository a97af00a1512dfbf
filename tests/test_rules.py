"""Malformed rule records fail only the sync job; other readers skip them. Test data is synthetic."""

import json

import pytest

from dimsync.operators.routing import AsOfRouter, read_changes_for_rules
from dimsync.operators.rules import parse_valid_events, select_cdc_image
from dimsync.queries import sync
from dimsync.queries.shop import DATABASE, Shop
from tests.model.shop import Rule
from tests.model.values import JsonNumber, compact
from tests.support.compare import assert_rows, create_dataframe, collect_rows
from tests.support.tables import (
    build_feed_rows,
    message,
    serialize_rule_event,
    write_shop,
)

USER_RULE = Rule("user_info", "dim_user", "id,name", "info", "id")
RECORDS = {
    1: "not json",
    2: json.dumps({"op": "d", "before": None, "after": USER_RULE._asdict()}),
    3: json.dumps({"op": "u", "after": json.dumps(USER_RULE._asdict())}),
    4: serialize_rule_event("d", USER_RULE._replace(sink_table=None)),
    5: serialize_rule_event("d", USER_RULE)[:-1],
    6: json.dumps(
        {
            "before": [1],
            "op": "c",
            "after": USER_RULE._replace(source_table=7)._asdict(),
        }
    ),
    7: json.dumps({"after": USER_RULE._replace(sink_columns=None)._asdict()}),
}


@pytest.fixture(scope="module")
def broken_shop(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("broken_rules")
    return write_shop(
        data_dir, rule_log=build_feed_rows(RECORDS), rule_snapshot=[USER_RULE]
    )


def test_parse_valid_events_skips_malformed_records(spark, broken_shop):
    events_df = parse_valid_events(Shop(spark, broken_shop.folder).table("rule_log"))
    assert_rows(
        events_df.select("seq", "op", "source_table"),
        [(6, "c", "7"), (7, None, "user_info")],
    )


def test_selected_cdc_image_preserves_number_formatting(spark):
    before = {"price": JsonNumber("10.50"), "sizes": [JsonNumber("1.0E2")]}
    after = {"price": JsonNumber("12345678901234567.89"), "note": None}
    payloads = [compact({"op": op, "before": before, "after": after}) for op in "du"]
    images_df = select_cdc_image(
        create_dataframe(spark, enumerate(payloads), "seq BIGINT, value STRING")
    )
    assert collect_rows(images_df.orderBy("seq")) == [
        (0, "d", [("price", "10.50"), ("sizes", "[1.0E2]")]),
        (1, "u", [("price", "12345678901234567.89"), ("note", None)]),
    ]


def test_routing_stays_exact_with_large_rule_set(spark, tmp_path):
    rules = [Rule(f"t{n}", "dim", f"k{n}", "info", f"k{n}") for n in range(1500)]
    payloads = {
        n: message(f"t{n}", "insert", {f"k{n}": JsonNumber("1.50")})
        for n in range(0, 1600, 100)
    }
    write_shop(tmp_path, rule_snapshot=rules, change_log=build_feed_rows(payloads))
    shop = Shop(spark, str(tmp_path))
    changes_df = read_changes_for_rules(
        shop.messages(), shop.rule_events(), DATABASE, exact_only=()
    )
    routed_df = AsOfRouter(shop.rule_events()).route(changes_df)
    assert_rows(
        routed_df.select("seq", "row_key"),
        [(seq, "1.50") for seq in payloads if seq < 1500],
    )
