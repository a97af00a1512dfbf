"""Helpers to avoid recomputing expressions, micro-batches and intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, transform
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_PASSES_PER_MEASUREMENT = 6


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the context if needed."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="dimsync-")
    checkpoint_dir = checkpoint_dir.rstrip("/")
    active_dir = sc.getCheckpointDir()
    if not active_dir or urlparse(checkpoint_dir).path not in active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under :func:`get_checkpoint_dir`."""
    return f"{get_checkpoint_dir(spark)}/{prefix}_{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_pass(rows: DataFrame, iteration: int) -> DataFrame:
    """Variant of :func:`materialize` for iterative algorithms. ``iteration`` starts at 1.

    A checkpoint retains the optimizer's size estimate, and each self-join squares it until the
    number is too large to compute with. Caching every few iterations resets it to the actual size.
    """
    if iteration % _PASSES_PER_MEASUREMENT:
        return materialize(rows)
    with precomputed(rows):
        return materialize(rows.select("*"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse by sequential consumers, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def precomputed(rows: DataFrame) -> Iterator[DataFrame]:
    """Eager variant of :func:`cached`, so concurrent consumers do not each recompute ``rows``."""
    with cached(rows):
        rows.count()
        yield rows


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that Catalyst does not inline it into downstream filters.

    Predicate pushdown substitutes aliases through projections, but never through a generator.
    """
    return explode(array(expression))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so it can prune joins and unions with it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    )
    return spark.range(1).select(*null_columns).limit(0)
