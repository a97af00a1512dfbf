"""Test that envelope parsing is lossless and never raises. All malformed messages are synthetic."""

import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimsync.operators import envelopes
from tests.model.shop import Message
from tests.model.values import JsonNumber
from tests.support.compare import assert_rows, create_dataframe, collect_rows
from tests.support.tables import message

NUMBER_PATTERN = r"-?(0|[1-9][0-9]{0,24})(\.[0-9]{1,22})?([eE][+-]?[0-9]{1,3})?"
FRAGMENTS = [
    *"\"'\\{}[]:,. \n-0张🌿é",
    "1.50",
    ":2.0E-4,",
    "[-0]",
    "\\uD83C\\uDF3F",
    "id",
]

strings = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
scalars = (
    st.none()
    | st.booleans()
    | st.from_regex(NUMBER_PATTERN, fullmatch=True).map(JsonNumber)
    | strings
)
values = st.recursive(
    scalars,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(strings, inner, max_size=3),
    max_leaves=12,
)
payload = st.dictionaries(strings | st.just("id"), values, max_size=5)
payloads = st.lists(payload, min_size=10, max_size=30)


def create_messages_df(spark, messages):
    return create_dataframe(spark, enumerate(messages), "seq BIGINT, value STRING")


def get_json_format_variants(text):
    """Return compact, whitespace-separated and ASCII-escaped variants of the same JSON."""
    tokens = re.findall(r'"(?:[^"\\]|\\.)*"|[{}\[\]:,]|[^"{}\[\]:,]+', text)
    escaped = (
        json.dumps(json.loads(token)) if token[0] == '"' else token for token in tokens
    )
    return text, " \n\t".join(tokens), "".join(escaped)


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(rows=payloads)
def test_payload_round_trip_is_lossless(spark, rows):
    messages = [
        text
        for row in rows
        for text in get_json_format_variants(message("t", "update", row, old=row))
    ]
    expected = [Message(seq, None, text) for seq, text in enumerate(messages)]
    parsed_df = envelopes.parse_envelopes(
        create_messages_df(spark, messages), ["old"]
    ).orderBy("seq")
    assert collect_rows(parsed_df.select("data", "old")) == [
        (list(msg.data.items()), list(msg.old.items())) for msg in expected
    ]
    headers_df = envelopes.parse_headers(create_messages_df(spark, messages))
    assert_rows(
        headers_df.select("seq", "row_id", "column_count"),
        [(msg.seq, msg.id, len(msg.data)) for msg in expected],
    )


@pytest.mark.parametrize("parse", [envelopes.parse_envelopes, envelopes.parse_headers])
def test_flags_malformed_messages(spark, parse):
    invalid = [None, "", "  ", "oops", '{"data":', "[{}]", "1.5", "null"]
    invalid += [
        f'{{"data":{data}}}'
        for data in ("[1]", '"{}"', '""', "1.5", '{"a":01.5}', '{"a":1.}')
    ]
    valid = ["{}", '{"data":null}', '{"data":{},"old":7}', '{"_invalid":"x"}']
    parsed_df = parse(create_messages_df(spark, invalid + valid), ["old"]).select(
        "value", "malformed"
    )
    assert_rows(parsed_df, [(text, text not in valid) for text in invalid + valid])


def test_fast_path_preserves_exact_only_columns(spark):
    numbers = ["1.50", "-0", "1e999", "-1e999", "2.5E-4", "1" * 2000]
    messages = [
        message("t", "insert", {"code": JsonNumber(number)}) for number in numbers
    ]
    parsed_df = envelopes.parse_envelopes(
        create_messages_df(spark, messages), exact_only=["code"]
    )
    assert_rows(parsed_df.select("data.code"), [(number,) for number in numbers])


def test_long_values_are_not_truncated(spark):
    long_value = 'price:1.50,"x"\\ ' * 100_000
    text = message("t", "insert", {"essay": long_value, "price": JsonNumber("10.50")})
    parsed_df = envelopes.parse_envelopes(create_messages_df(spark, [text]))
    assert collect_rows(parsed_df.select("data.essay", "data.price")) == [
        (long_value, "10.50")
    ]


def test_duplicate_json_keys_do_not_fail_the_job(spark):
    parsed_df = envelopes.parse_envelopes(
        create_messages_df(spark, ['{"data":{"a,1.5":1,"a,1.5":2.0}}'])
    )
    assert_rows(
        parsed_df.selectExpr("explode(data)"), [("a,1.5", "1"), ("a,1.5", "2.0")]
    )


def test_table_filter_matches_parsed_name(spark):
    user_message = message("user_info", "insert", {"id": 1})
    messages = [
        user_message.replace("user_info", "\\u0075ser_info"),
        user_message.replace('"table":', '"t\\u0061ble"\n:\t'),
        message("表/x", "insert", {"id": 1}).replace("/", "\\/"),
        message("user_info_old", "insert", {"table": "user_info"}),
    ]
    for table, expected_seqs in {"user_info": [(0,), (1,)], "表/x": [(2,)]}.items():
        changes_df = envelopes.read_changes(
            create_messages_df(spark, messages), "shop", [table]
        )
        assert_rows(changes_df.select("seq"), expected_seqs)


@pytest.mark.parametrize("parse", [envelopes.parse_envelopes, envelopes.parse_headers])
def test_accepts_long_numbers_and_deep_nesting(spark, parse):
    row_ids = ["7" * 100_001, f"0.{'3' * 200_000}", "[" * 1000 + "1.50" + "]" * 1000]
    ignored_value = "[" * 50_000 + "]" * 50_000
    messages = [
        f'{{"extra":{ignored_value},"data":{{"id":{row_id}}}}}' for row_id in row_ids
    ]
    parsed_df = parse(create_messages_df(spark, messages)).select("malformed", "row_id")
    assert_rows(parsed_df, [(False, row_id) for row_id in row_ids])
