"""Build pushdown filters from a batch so that Parquet can skip most of a large sorted table.

The filters match every value in the batch but may have false positives, which the subsequent join
removes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, explode, left, lit

MAX_LISTED_KEYS = 500

# Longer IN lists are pushed down to Parquet only as a min/max range.
_KEYS_PER_LIST = 10
_PREFIX_LENGTHS = (*range(21), 24, 28, 32, 48, 64)


def build_key_filter(
    df: DataFrame, column: str, max_keys: int = MAX_LISTED_KEYS
) -> Column:
    """Build a filter that matches the string keys in ``df``.

    Uses IN lists for up to ``max_keys`` keys, and otherwise the longest prefixes that keep the
    filter small. Unlike with a range filter, an outlier adds at most the keys sharing its prefix.
    """
    key = col(column)
    distinct_keys = df.select(column).dropna().distinct()
    key_values = sorted(value for (value,) in distinct_keys.take(max_keys + 1))
    if len(key_values) <= max_keys:
        offsets = range(0, len(key_values), _KEYS_PER_LIST)
        return _any_of(
            [
                key.isin(key_values[offset : offset + _KEYS_PER_LIST])
                for offset in offsets
            ]
        )

    keys_with_lengths = distinct_keys.select(
        key, explode(lit(list(_PREFIX_LENGTHS))).alias("length")
    )
    prefix_counts = keys_with_lengths.groupBy("length").agg(
        approx_count_distinct(left(key, "length"))
    )
    length = max(
        length
        for length, count in prefix_counts.collect()
        if count <= max(max_keys // 5, 1)
    )
    prefixes = sorted(distinct_keys.select(left(key, lit(length))).distinct().collect())
    return _any_of(
        [key.startswith(p) if len(p) == length else key == p for (p,) in prefixes]
    )


def build_range_filter(df: DataFrame, column: str, margin: int = 0) -> Column:
    """Build a filter for the min/max range of ``column`` in ``df``, widened by ``margin``."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None:
        return lit(False)
    if margin:
        low, high = low - margin, high + margin
    return col(column).between(low, high)


def _any_of(conditions: list[Column]) -> Column:
    """OR conditions as a balanced tree; a chain of hundreds would overflow the planner's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])
