"""Measure how much data an action caches on the executors."""

from unittest.mock import patch

from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json


def measure_cached_bytes(spark, action):
    """Run ``action`` and return its result and the total JSON size in bytes of the cached rows."""
    dataframe_class, sizes = type(spark.range(0)), []
    original_persist = dataframe_class.persist

    def persist_and_measure(df, *args):
        original_persist(df, *args)
        (size,) = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
        sizes.append(size or 0)
        return df

    with patch.object(dataframe_class, "persist", persist_and_measure):
        return action(), sum(sizes)
