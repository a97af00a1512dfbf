"""Parse JSON values while preserving their original text.

``from_json`` parses decimals as doubles, so ``10.50`` becomes ``10.5`` and long amounts lose
precision. To prevent this, :func:`wrap_literals` wraps each such number in single quotes and
sentinel markers before parsing, and :func:`text_of` removes the wrapper afterwards. The parser
treats the wrapper as a string in a value position and as plain content inside another string, so
the regex does not need to distinguish the two cases. A string that starts like an object or array
gets an empty wrapper to distinguish it from an actual nested value.

Wrapped text is only valid within the process that wrapped it. Never write it to storage.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    create_map,
    decode,
    from_json,
    lit,
    map_entries,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    replace,
    to_json,
    transform,
    transform_values,
    unhex,
    when,
)

CORRUPT_RECORD_FIELD = "_invalid"
WHITESPACE = " \t\r\n"

# Random, like a MIME boundary, to avoid collisions with message content.
_SENTINEL = secrets.token_hex(8)
_OPEN, _CLOSE = f"~{_SENTINEL}<", f">{_SENTINEL}~"

# Written to fail fast, since it is tried at every character of the feed. In particular, a group
# around the first character would cost a third more than capturing it with a lookbehind.
_NEEDS_WRAPPING_PATTERN = (
    r'[:,\[](?!"\w)'  # Match a possible value start, skipping ordinary strings.
    r"(?=\s*(?:-0|(?>[-0-9]+)[.eE]"  # Require a number that parsing as a double could alter,
    r'|"[\[{\\]))'  # or a string that could be mistaken for an object or array.
    r"(?<=(.))(\s*)"  # Groups 1 and 2: the delimiter and whitespace before the value.
    r'(?:(")'  # Group 3: the string's opening quote.
    r"|(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?))"  # Group 4: the number.
)
_PARSER_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)),
}


def wrap_literals(text: Column) -> Column:
    """Wrap JSON literals in sentinel markers so that parsing preserves numbers exactly."""
    return regexp_replace(text, _NEEDS_WRAPPING_PATTERN, f"$1$2$3'{_OPEN}$4{_CLOSE}'")


def wrap_typed_literals(text: Column) -> Column:
    """Apply :func:`wrap_literals` and also mark strings that look like numbers or booleans."""
    return regexp_replace(
        wrap_literals(text), r':\s*+"(?=[-\dtf])', f"$0'{_OPEN}{_CLOSE}'"
    )


def parse_object(sealed: Column, schema: str) -> Column:
    """Parse a JSON object into a struct of wrapped values; check it with :func:`is_invalid`."""
    options = {**_PARSER_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD}
    return from_json(sealed, f"{schema}, {CORRUPT_RECORD_FIELD} STRING", options)


def is_invalid(parsed: Column) -> Column:
    """Check whether the input was not a JSON object or a member did not match the schema."""
    return parsed.isNull() | parsed[CORRUPT_RECORD_FIELD].isNotNull()


def may_be_respelled(value: Column) -> Column:
    """Check whether a value parsed without wrapping could differ from its original text."""
    looks_like_double = value.contains(".") & (value < ":")
    # A double that overflows is returned as a quoted string, such as "Infinity".
    return (
        looks_like_double | (value == "0") | value.startswith('"') | _is_nested(value)
    )


def is_object(sealed: Column) -> Column:
    """Check whether a parsed value is a JSON object rather than a string that looks like one."""
    return sealed.startswith("{")


def members(sealed: Column) -> Column:
    """Parse a JSON object into a map of member names to wrapped values; null for non-objects."""
    parsed = from_json(sealed, "MAP<STRING, STRING>", _PARSER_OPTIONS)
    return when(is_object(sealed), parsed)


def parse_array(sealed: Column) -> Column:
    """Parse a JSON array into its wrapped elements; null for non-arrays."""
    return when(
        sealed.startswith("["), from_json(sealed, "ARRAY<STRING>", _PARSER_OPTIONS)
    )


def unwrap_literals(sealed: Column) -> Column:
    """Remove sentinel wrappers. This is enough for member names; use :func:`text_of` for values."""
    wrapper_pattern = f"['\"]?{_OPEN}|{_CLOSE}['\"]?"
    return when(
        sealed.contains(_OPEN), regexp_replace(sealed, wrapper_pattern, "")
    ).otherwise(sealed)


def text_of(sealed: Column) -> Column:
    """Return a string's content, a number or boolean verbatim, or a nested value as compact JSON."""
    text = unwrap_literals(sealed)
    has_escaped_surrogates = _is_nested(sealed) & sealed.contains("\\uD")
    return when(has_escaped_surrogates, _unescape_surrogate_pairs(text)).otherwise(text)


def texts_of(sealed_members: Column) -> Column:
    """Apply :func:`text_of` to every value of a map."""
    return transform_values(
        with_plain_names(sealed_members), lambda _, value: text_of(value)
    )


def with_plain_names(sealed_members: Column) -> Column:
    """Unwrap a map's keys, for the rare member name that contains something like ``,1.5``."""
    has_wrapped_keys = array_join(map_keys(sealed_members), "").contains(_OPEN)
    # A JSON round trip tolerates duplicate keys, which would make ``transform_keys`` fail.
    json_entries = transform(
        map_entries(sealed_members),
        lambda entry: btrim(
            to_json(create_map(unwrap_literals(entry["key"]), entry["value"])),
            lit("{}"),
        ),
    )
    rebuilt_map = members(concat(lit("{"), array_join(json_entries, ","), lit("}")))
    return when(has_wrapped_keys, rebuilt_map).otherwise(sealed_members)


def json_type_of(sealed: Column) -> Column:
    """Return the JSON type name of a value parsed from :func:`wrap_typed_literals` output."""
    return (
        when(sealed.isNull(), "null")
        .when(_is_nested(sealed), "nested")
        .when(sealed.isin("true", "false"), "boolean")
        .when(sealed.rlike(rf"^(?:{_OPEN})?-?\d++(?:{_CLOSE})?\z"), "integer")
        .when(sealed.startswith(_OPEN), "decimal")
        .otherwise("string")
    )


def _is_nested(sealed: Column) -> Column:
    return is_object(sealed) | sealed.startswith("[")


def _unescape_surrogate_pairs(json: Column) -> Column:
    """Decode the surrogate pair escapes Spark writes in nested values (e.g. emoji); keep others."""
    tokens = regexp_extract_all(json, lit(r"\\uD[89AB]..\\uD[C-F]..|\\.|[^\\]+"), 0)

    def unescape(token: Column) -> Column:
        code_units = unhex(replace(token, lit("\\u")))
        return when(token.startswith("\\uD"), decode(code_units, "UTF-16BE")).otherwise(
            token
        )

    return array_join(transform(tokens, unescape), "")
