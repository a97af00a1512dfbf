"""Feeds archived as Parquet, with batch and streaming reads."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

MESSAGE_SCHEMA = "seq BIGINT, arrived_at TIMESTAMP, value STRING"
# Default maximum bytes per micro-batch. Remaining files are deferred to the next one.
BATCH_BYTES = 1 << 30


def source_file() -> Column:
    """Return each row's source file path. Filtering on it prunes other files from the scan."""
    return col("_metadata.file_path")


@dataclass(frozen=True)
class ParquetFeed:
    """A Parquet file, or an append-only directory of Parquet files.

    The default schema holds messages: JSON text in ``value``, a unique arrival sequence number
    ``seq`` and the ingestion time ``arrived_at``. ``options`` are passed to the reader; use
    ``maxBytesPerTrigger`` or ``maxFilesPerTrigger`` to change the micro-batch size.
    """

    spark: SparkSession
    path: str
    schema: str = MESSAGE_SCHEMA
    options: Mapping[str, str] = field(default_factory=dict)

    def history(self) -> DataFrame:
        """Read all records archived so far as a batch DataFrame."""
        return (
            self.spark.read.schema(self.schema)
            .options(**self.options)
            .parquet(self.path)
        )

    def stream(self) -> DataFrame:
        """Stream the archive from the beginning, including files that arrive later."""
        # The file stream source rejects a single-file path, but accepts a glob that matches it.
        pattern = (
            self.path[:-1] + "[t]" if self.path.endswith(".parquet") else self.path
        )
        rate_limit = (
            {}
            if "maxFilesPerTrigger" in self.options
            else {"maxBytesPerTrigger": BATCH_BYTES}
        )
        reader = self.spark.readStream.schema(self.schema).options(
            **{**rate_limit, **self.options}
        )
        return reader.parquet(pattern)
