"""Process rows with NumPy inside Spark tasks, using Arrow batches of bounded size."""

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimsync.plans.staging import evaluate_once

SLICE_BYTES = 4 << 20

Helper = TypeVar("Helper")


def sanitize_text(column_name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column_name), lit("")))


def broadcast_with_code(spark: SparkSession, helper: Helper) -> Broadcast[Helper]:
    """Broadcast a bounded-size object from this package, using cloudpickle to include its code."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(helper),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to ``text`` as a scalar Arrow UDF, a few megabytes of whole texts at a time."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                yield func(texts[row_slice])

    return arrow_udf(run, return_type)(sanitize_text())


def add_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields, replacing columns with the same names."""
    temp_column = f"_{uuid.uuid4().hex}"
    with_struct = rows.select("*", evaluate_once(struct).alias(temp_column))
    field_names = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {name: col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    output_schema: str,
) -> DataFrame:
    """Apply ``func``, which returns one array per output column, to each group of rows.

    Unlike ``applyInArrow``, this sends many groups per Arrow batch, which matters when most have
    two or three rows. The keys must be non-null integers, and the caller must limit group sizes.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def apply_to_groups(groups: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = [np.concatenate(chunks) for chunks in zip(*map(func, groups))]
        return pa.record_batch(columns, schema=arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for input_batch in batches:
            batch = (
                pa.concat_batches([*pending, input_batch]) if pending else input_batch
            )
            key_changed = np.any(
                [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
            )
            group_starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
            pending = [batch[group_starts[-1] :]]
            if len(group_starts) > 1:
                yield apply_to_groups(
                    [batch[start:end] for start, end in pairwise(group_starts)]
                )
        if pending:
            yield apply_to_groups(pending)

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, output_schema)
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of a batch, each about ``SLICE_BYTES`` in size, without splitting any text."""
    yield from slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
    # Workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices that exceed ``limit`` by at most their last item's size."""
    if not len(sizes):
        return []
    split_indices = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(sizes)])
    ]


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_list_segments(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into a single list."""
    return list_array(
        sizes_to_offsets(lists.value_lengths().to_numpy())[offsets], lists.flatten()
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
