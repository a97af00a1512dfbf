"""Size-guarded helpers for broadcasting DataFrames and collecting them to the driver."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_METADATA_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the size of ``rows``, estimated on the executors, fits ``max_bytes``.

    Use this for DataFrames that grow with the input. The plan runs twice, so it should be cheap.
    """
    (size_bytes,) = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return broadcast(rows) if (size_bytes or 0) <= max_bytes else rows


def broadcast_metadata(
    rows: DataFrame,
    max_rows: int = MAX_METADATA_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast metadata that does not grow with the input, such as rules, evaluating it only once.

    If either limit is exceeded, return ``rows`` unchanged to fall back to a shuffle join.
    """
    arrow_table = rows.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > max_bytes:
        return rows
    return broadcast(rows.sparkSession.createDataFrame(arrow_table, rows.schema))


def collect_metadata(
    rows: DataFrame, description: str, max_rows: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect job metadata, such as table names or dates. Raise if it exceeds ``max_rows``."""
    collected_rows = rows.take(max_rows + 1)
    if len(collected_rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return collected_rows


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
