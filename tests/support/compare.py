"""Build test DataFrames and compare them with expected rows, ignoring row order."""

from collections import Counter

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_dataframe(spark, rows, schema_ddl):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_rows(df):
    """Collect rows as tuples via Arrow, which keeps timestamps in UTC, unlike ``collect``."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(df, expected):
    actual = Counter(collect_rows(df))
    expected = Counter(map(tuple, expected))
    missing = list(expected - actual)
    unexpected = list(actual - expected)
    if missing or unexpected:
        raise AssertionError(
            f"of {expected.total()} rows, {len(missing)} are missing, such as {missing[:3]}; "
            f"{len(unexpected)} are unexpected, such as {unexpected[:3]}"
        )
