"""Parse raw CDC messages, flag malformed ones, and filter for row changes.

A *message* is a row with JSON text in ``value``. It is *malformed* if that text is not a JSON
object, or if its ``data`` is neither an object nor null. A *change* is a well-formed message from
the requested database, with one of the four change types and at least one field in ``data``.

Parsing and filtering work on batch and streaming DataFrames, and pass other columns through.
"""

import re
from collections.abc import Callable, Sequence
from functools import cache, lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_if,
    exists,
    inline,
    lit,
    map_keys,
    min_by,
    octet_length,
    struct,
    substring_index,
    when,
)

from dimsync.functions import json_text
from dimsync.functions.casts import safe_cast
from dimsync.functions.json_text import is_invalid, parse_object, text_of, texts_of
from dimsync.plans.staging import let

# Message types that contain row data.
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
BOOTSTRAP_INSERT = "bootstrap-insert"
CHANGE_TYPES = (INSERT, UPDATE, DELETE, BOOTSTRAP_INSERT)
TYPE_COUNTERS = dict(zip(("inserts", "updates", "deletes", "bootstraps"), CHANGE_TYPES))
# Message types that mark the start and end of a table bootstrap.
BOOTSTRAP_START = "bootstrap-start"
BOOTSTRAP_COMPLETE = "bootstrap-complete"

_ENVELOPE_SCHEMA = (
    "database STRING, table STRING, type STRING, data MAP<STRING, STRING>"
)
_OPTIONAL_FIELDS = {
    "ts": "STRING",
    "xid": "STRING",
    "xoffset": "STRING",
    "commit": "STRING",
    "old": "MAP<STRING, STRING>",
}

Conversion = Callable[[Column], Column]


def parse_envelopes(
    messages: DataFrame,
    members: Sequence[str] = (),
    exact_only: Sequence[str] | None = None,
) -> DataFrame:
    """Parse each message once, without dropping any rows.

    Adds ``malformed``, ``database_name``, ``source_table``, ``op_type``, ``data`` (a map of column
    name to exact text), ``row_id`` and ``column_count``, plus the optional fields listed in
    ``members`` (any of ``ts``, ``xid``, ``xoffset``, ``commit`` and ``old``).

    Preserving the original formatting of decimals accounts for over half the cost. Callers that
    read only a few columns, which rarely contain decimals, can list them in ``exact_only``. Those
    columns, the header, the id, and all column names and nulls are preserved exactly, but decimals
    in other columns may be reformatted.
    """
    envelope = _build_envelope(
        tuple(members), None if exact_only is None else tuple(exact_only)
    )
    return _with_envelope_fields(messages, envelope)


def parse_headers(messages: DataFrame, members: Sequence[str] = ()) -> DataFrame:
    """Like :func:`parse_envelopes`, for callers that read no ``data`` value other than the id."""
    return parse_envelopes(messages, members, exact_only=())


def parse_envelopes_for_tables(
    messages: DataFrame, tables: Sequence[str] | None
) -> DataFrame:
    """Like :func:`parse_envelopes`, for callers that read only ``tables`` (``None`` means all).

    Messages from other tables are still validated, but their decimals may be reformatted.
    """
    if tables is None:
        return parse_envelopes(messages)
    return _with_envelope_fields(messages, _build_envelope_for_tables(tuple(tables)))


def parse_envelopes_with_json_types(messages: DataFrame) -> DataFrame:
    """Like :func:`parse_envelopes`, but leave ``data`` encoded for ``json_text.json_type_of``."""
    encoded = json_text.wrap_typed_literals(col("value"))
    return _with_envelope_fields(
        messages, _parse_encoded_envelope(encoded, (), json_text.with_plain_names)
    )


def is_from_database(database: str) -> Column:
    """Return whether a message is well formed and its database name matches exactly."""
    return ~col("malformed") & col("database_name").eqNullSafe(database)


def has_change_type() -> Column:
    """Return whether a message is an insert, update, delete or bootstrap insert."""
    return col("op_type").isNotNull() & col("op_type").isin(*CHANGE_TYPES)


def has_payload() -> Column:
    """Return whether ``data`` has at least one field, even if its value is null."""
    return coalesce("column_count", lit(0)) > 0


def is_change(database: str) -> Column:
    """Return whether a parsed message is a valid row change. Never null."""
    return is_from_database(database) & has_change_type() & has_payload()


def count_by_type() -> list[Column]:
    """Return one count aggregate per change type, aliased as in ``TYPE_COUNTERS``."""
    return [
        count_if(col("op_type") == op).alias(name) for name, op in TYPE_COUNTERS.items()
    ]


def read_changes(
    messages: DataFrame,
    database: str,
    tables: Sequence[str] | None = None,
    members: Sequence[str] = (),
    exact_only: Sequence[str] | None = None,
) -> DataFrame:
    """Parse messages and return the row changes, optionally filtered by source table."""
    if tables is None:
        return parse_envelopes(messages, members, exact_only).filter(
            is_change(database)
        )
    candidates = messages.filter(may_have_field_value("table", tables))
    changes = read_changes(candidates, database, None, members, exact_only)
    return changes.filter(col("source_table").isin(*tables))


def read_change_headers(
    messages: DataFrame, database: str, members: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`read_changes`, for callers that read no ``data`` value other than the id."""
    return parse_headers(messages, members).filter(is_change(database))


def may_have_field_value(field: str, values: Sequence[str]) -> Column:
    """Build a cheap raw-text prefilter for messages whose ``field`` may be one of ``values``.

    This avoids parsing most other messages. There are no false negatives: a simple identifier
    either appears literally after the field name or contains a Unicode-escaped ASCII character.
    """
    if not all(re.fullmatch(r"[\w-]+", value, re.ASCII) for value in values):
        return lit(True)
    literal_pattern = rf'"{field}"\s*:\s*"?(?:{"|".join(values)})'
    return col("value").rlike(literal_pattern) | _may_have_escaped_ascii()


def may_have_column_in_both_images(name: str) -> Column:
    """Build a cheap raw-text prefilter for messages with a column in both ``data`` and ``old``.

    There are no false negatives as long as ``name`` is a simple identifier.
    """
    raw_json = col("value")
    before_second_match = substring_index(raw_json, f'"{name}"', 2)
    return (
        octet_length(before_second_match) < octet_length(raw_json)
    ) | _may_have_escaped_ascii()


def drop_resends(messages: DataFrame) -> DataFrame:
    """Deduplicate messages, returning each distinct ``value`` with its lowest ``seq``."""
    return messages.groupBy("value").agg(F.min("seq").alias("seq"))


def deduplicate_by_first_seq(df: DataFrame, *keys: str) -> DataFrame:
    """Keep the row with the lowest ``seq`` per key, partially aggregating before the shuffle."""
    non_key_struct = struct(*(column for column in df.columns if column not in keys))
    earliest = df.groupBy(*keys).agg(min_by(non_key_struct, "seq").alias("_first"))
    return earliest.select(*keys, "_first.*")


def _may_have_escaped_ascii() -> Column:
    return col("value").contains("\\u00")


def _with_envelope_fields(messages: DataFrame, envelope: Column) -> DataFrame:
    # The generator stops Catalyst from duplicating the parse in every pushed-down filter.
    return messages.select("*", inline(array(envelope)))


@cache
def _build_envelope(
    members: tuple[str, ...], exact_only: tuple[str, ...] | None
) -> Column:
    """Build the parsed envelope struct. Cached because streams need it for every micro-batch."""
    exact_envelope = _parse_encoded_envelope(
        json_text.wrap_literals(col("value")), members, texts_of
    )
    if exact_only is None:
        return exact_envelope

    def reparse_if_needed(parsed: Column) -> Column:
        header = [parsed[name] for name in ("database", "table", "type")]
        images = [
            parsed[name] for name in ("data", "old") if name in ("data", *members)
        ]
        columns = [
            image[name] for image in images for name in sorted({"id", *exact_only})
        ]
        needs_reparse = exists(array(*header, *columns), json_text.may_be_respelled)
        return when(needs_reparse, exact_envelope).otherwise(
            _fields(parsed, members, _identity, _identity)
        )

    return let(
        parse_object(col("value"), _build_envelope_schema(members)), reparse_if_needed
    )


@lru_cache(maxsize=16)
def _build_envelope_for_tables(tables: tuple[str, ...]) -> Column:
    raw_json = col("value")
    encoded = when(
        may_have_field_value("table", tables), json_text.wrap_literals(raw_json)
    ).otherwise(raw_json)
    return _parse_encoded_envelope(encoded, (), texts_of)


def _parse_encoded_envelope(
    encoded: Column, members: Sequence[str], decode_image: Conversion
) -> Column:
    parsed = parse_object(encoded, _build_envelope_schema(members))
    return let(
        parsed, lambda envelope: _fields(envelope, members, text_of, decode_image)
    )


def _fields(
    parsed: Column,
    members: Sequence[str],
    decode_text: Conversion,
    decode_image: Conversion,
) -> Column:
    malformed = is_invalid(parsed)
    if "old" in members:
        # A non-object ``old`` also violates the schema, but does not make the message malformed.
        malformed &= is_invalid(parse_object(col("value"), _ENVELOPE_SCHEMA))

    def parse_optional_field(name: str) -> Column:
        if name == "old":
            return decode_image(parsed[name])
        return (
            parsed[name] == "true"
            if name == "commit"
            else safe_cast(decode_text(parsed[name]), "BIGINT")
        )

    return struct(
        malformed.alias("malformed"),
        decode_text(parsed["database"]).alias("database_name"),
        decode_text(parsed["table"]).alias("source_table"),
        decode_text(parsed["type"]).alias("op_type"),
        decode_text(parsed["data"]["id"]).alias("row_id"),
        array_size(map_keys(parsed["data"])).alias("column_count"),
        decode_image(parsed["data"]).alias("data"),
        *(parse_optional_field(name).alias(name) for name in members),
    )


def _build_envelope_schema(members: Sequence[str]) -> str:
    return ", ".join(
        [_ENVELOPE_SCHEMA, *(f"`{name}` {_OPTIONAL_FIELDS[name]}" for name in members)]
    )


def _identity(value: Column) -> Column:
    return value
