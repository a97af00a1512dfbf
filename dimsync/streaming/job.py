"""Base class and settings for streaming jobs: naming, checkpointing, internal state and lifecycle."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dimsync.plans.concurrent import map_concurrently
from dimsync.sinks.batched import COMPACT_EVERY, SinkTables
from dimsync.sinks.files import Folder
from dimsync.sinks.namespace import Namespace, to_safe_identifier

Tables = TypeVar("Tables", bound=SinkTables)


@dataclass(frozen=True)
class JobSettings:
    """Settings for a job's checkpoint location, output namespace and source ``database``.

    A job restarted with the same ``name`` and ``checkpoint_folder`` resumes from its checkpoint.
    Set ``compact_every`` to ``None`` if another stream reads the job's output files.
    """

    name: str
    checkpoint_folder: str
    namespace: Namespace
    database: str
    interval: str = "5 seconds"
    compact_every: int | None = COMPACT_EVERY


class StreamJob(ABC):
    """A Structured Streaming query whose micro-batches are written to tables exactly once.

    Spark retries an uncommitted batch with the same batch ID and rows. To stay idempotent,
    :meth:`process` must read its tables only as they were *before* that batch ID, and must write
    to them under that ID.
    """

    output_mode = "append"

    def __init__(self, settings: JobSettings):
        self.settings = settings
        self.namespace = settings.namespace
        self.database = settings.database
        self.spark = settings.namespace.spark
        self._home = Folder(
            self.spark,
            f"{settings.checkpoint_folder}/{to_safe_identifier(settings.name)}",
        )
        self._tables: list[SinkTables] = []

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame that the job consumes."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    @cached_property
    def state(self) -> Namespace:
        """The namespace for the job's internal state tables, stored alongside its checkpoint."""
        location = f"{self._home.location}/state"
        return Namespace(self.spark, f"{self.settings.name} state {location}", location)

    def owns(self, tables: Tables) -> Tables:
        """Register tables that the job writes, so that they are included in compaction."""
        self._tables.append(tables)
        return tables

    def start(self, until_caught_up: bool = False) -> StreamingQuery:
        """Run a batch every ``settings.interval``, or only until the available input is consumed."""
        if not self._home.exists("progress/offsets"):
            self.before_first_start()
        interval_trigger = {"processingTime": self.settings.interval}
        return (
            self.stream()
            .writeStream.queryName(self.settings.name)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._home.location}/progress")
            .trigger(
                **({"availableNow": True} if until_caught_up else interval_trigger)
            )
            .foreachBatch(self._run_batch)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the :meth:`result`."""
        self.start(until_caught_up=True).awaitTermination()
        return self.result()

    def before_first_start(self) -> None:
        """Raise if a table contains another job's batches, which reused batch IDs would overwrite."""
        for sink in self._tables:
            for table, spans in sink.spans().items():
                if any(span.last >= 0 for span in spans):
                    raise ValueError(
                        f"{table} was written by a job with another checkpoint"
                    )

    def compact(self, batch_id: int, compact_every: int | None) -> None:
        """Compact the job's tables if compaction is due before this batch."""
        if compact_every is not None:
            map_concurrently(
                self.spark,
                lambda sink: sink.compact_before(batch_id, compact_every),
                self._tables,
            )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.compact(batch_id, self.settings.compact_every)
        self.process(batch, batch_id)
