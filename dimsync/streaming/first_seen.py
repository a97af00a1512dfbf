"""Deduplicate a stream by key, keeping the lowest ``seq`` however far apart duplicates arrive.

``dropDuplicates`` would keep an arbitrary row and shuffle all duplicates of a key to one task. An
aggregation selects the correct row and combines duplicates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, sha2, struct, unhex

from dimsync.plans.pruning import build_key_filter
from dimsync.plans.staging import cached
from dimsync.sinks.tables import WEIGHT_COLUMN, RetractableTable


def message_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the raw message, for use as a deduplication key."""
    return unhex(sha2("value", 256)).alias("digest")


def stream_first_seen(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return an update-mode stream that emits a key only when its lowest ``seq`` so far arrives.

    ``is_correction`` marks a row that replaces one from an earlier batch, which happens only if
    batches arrive out of ``seq`` order.
    """
    value_columns = [column for column in df.columns if column not in (*keys, "seq")]
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    timestamped = df.withColumn("_batch", current_timestamp())
    aggregated = timestamped.groupBy(*keys).agg(
        F.min(struct("seq", "_batch", *value_columns)).alias("first"),
        F.min("_batch").alias("earliest"),
        F.max("_batch").alias("latest"),
    )
    is_correction = col("earliest") < col("latest")
    new_rows = aggregated.filter(col("first._batch") == col("latest"))
    return new_rows.select(*keys, "first.*", is_correction.alias("is_correction")).drop(
        "_batch"
    )


def write_first_seen(
    table: RetractableTable, batch: DataFrame, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Write a batch from :func:`stream_first_seen`, retracting the rows that it corrects.

    Returns the weighted revisions. Existing rows are read only if the batch contains a correction.
    """
    with cached(batch):
        corrections = batch.filter("is_correction").select(*keys)
        if table.is_unwritten(before=batch_id) or corrections.count() == 0:
            table.write(batch.withColumn(WEIGHT_COLUMN, lit(1)), batch_id)
        else:
            candidates = table.rows(before=batch_id).filter(
                build_key_filter(corrections, keys[-1])
            )
            table.revise(
                candidates.join(corrections, list(keys), "left_semi"), batch, batch_id
            )
    return table.written_by(batch_id)
