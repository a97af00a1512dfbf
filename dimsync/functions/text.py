"""Column expressions for UTF-8 decoding and comma-separated name lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    sort_array,
    split,
)


def decode_utf8(data: Column) -> Column:
    """Decode UTF-8, replacing each maximal ill-formed subsequence with U+FFFD. Preserves nulls."""
    return make_valid_utf8(data.cast("STRING"))


def split_names(text: Column) -> Column:
    """Split a comma-separated list without trimming. Null input returns an empty array."""
    return coalesce(split(text, ","), array().cast("ARRAY<STRING>"))


def join_names(names: Column) -> Column:
    """Sort names by code point and join them with commas."""
    return array_join(sort_array(names), ",")


def encode_name_set(names: Column) -> Column:
    """Encode names as a delimited string for :func:`is_in_name_set`. Names cannot contain commas."""
    return concat_ws(",", lit(""), names, lit(""))


def is_in_name_set(name: Column, encoded_names: Column) -> Column:
    """Test membership by substring search, which is much faster than ``array_contains`` in a lambda."""
    return encoded_names.contains(concat(lit(","), name, lit(","))) & ~name.contains(
        ","
    )
