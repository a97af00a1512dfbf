"""Simulate incremental input, crashes and restarts with an empty catalog for streaming jobs."""

import random
import shutil
import uuid
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dimsync.queries.shop import DATABASE, Shop
from dimsync.sinks.namespace import Namespace
from dimsync.streaming.job import JobSettings

FEED_ORDER_COLUMNS = {
    "change_log": "seq",
    "rule_log": "seq",
    "topic_records": "topic_offset",
}


class Deployment:
    """A copy of a shop dataset with initially empty feeds, plus one job's working directories."""

    def __init__(self, spark, model, folder):
        self.spark = spark
        self.model = model
        self.folder = folder
        self.shop = Shop(spark, str(folder / "shop"))
        ignore_feeds = shutil.ignore_patterns(
            *(f"{feed}.parquet" for feed in FEED_ORDER_COLUMNS)
        )
        shutil.copytree(model.folder, folder / "shop", ignore=ignore_feeds)
        (folder / "shop").chmod(0o755)
        for feed in FEED_ORDER_COLUMNS:
            (folder / "shop" / f"{feed}.parquet").mkdir()
        self.name = f"job_{uuid.uuid4().hex}"
        self.home = folder / self.name

    def settings(self, **options):
        namespace = Namespace(self.spark, self.home.name, str(self.home / "output"))
        checkpoint_dir = str(self.home / "checkpoints")
        return JobSettings(self.name, checkpoint_dir, namespace, DATABASE, **options)

    def forget_catalog(self):
        """Switch to a copy of the job's files to simulate a restart with an empty catalog."""
        self.home = shutil.copytree(self.home, self.folder / f"job_{uuid.uuid4().hex}")

    def feed(self, name):
        """Return all source rows for a feed in order, including those not yet delivered."""
        return pq.read_table(f"{self.model.folder}/{name}.parquet").sort_by(
            FEED_ORDER_COLUMNS[name]
        )

    def deliver(self, **feeds):
        for name, rows in feeds.items():
            pq.write_table(
                rows, f"{self.shop.folder}/{name}.parquet/{uuid.uuid4().hex}.parquet"
            )

    def instalments(self, num_batches, stragglers=0.0):
        """Split each feed into batches at independently chosen random boundaries.

        ``stragglers`` is the probability that a row arrives one batch late. Rows in the first
        and last batches are never delayed.
        """
        rng = random.Random(num_batches)
        batches = [{} for _ in range(num_batches)]
        for name in FEED_ORDER_COLUMNS:
            rows = self.feed(name)
            indices_by_batch = [[] for _ in batches]
            boundaries = [
                0,
                *sorted(rng.sample(range(len(rows)), num_batches - 1)),
                len(rows),
            ]
            for batch_index, (start, end) in enumerate(pairwise(boundaries)):
                for row_index in range(start, end):
                    is_late = (
                        0 < batch_index < num_batches - 1 and rng.random() < stragglers
                    )
                    indices_by_batch[batch_index + is_late].append(row_index)
            for batch, row_indices in zip(batches, indices_by_batch):
                batch[name] = rows.take(pa.array(row_indices, pa.int64()))
        return batches


def crash_after_writing(job):
    """Run a job and inject a failure after its next batch is written but before it is committed."""
    original_process = job.process

    def process_and_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("planned crash")

    job.process = process_and_crash
    with pytest.raises(StreamingQueryException, match="planned crash"):
        job.catch_up()
