"""Find the sets that may be similar by a chosen-path join (Christiani, Pagh and Sivertsen, 2018).

A run starts with all sets in one bucket. Each bucket samples, on average, ``1 / threshold`` places
of the signatures, and the sets that have the same token in such a place form a child bucket. Two
sets at the threshold therefore stay together in one child on average, and less similar ones soon
part. Buckets are split by shuffles until they fit a task, and within the task until they are small
enough for brute force.

A bucket is *dense* if its sets share about ``threshold`` of their tokens with a common core, so
that splitting would not shrink it. All its sets count as candidates of each other.

Only enough links are kept to connect the candidates, never all the pairs of a group.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, substring, xxhash64

from dimsync.llm.batches import map_groups
from dimsync.llm.components import label_components
from dimsync.llm.salting import salted_lookup, with_group_aggregates
from dimsync.llm.shingles import SIGNATURE_SIZE
from dimsync.plans.staging import materialize, materialize_pass

# Buckets are first counted at this depth, where most sets are alone already.
_INITIAL_DEPTH = 2
# The first runs are planned for this depth. If they go deeper, more runs follow.
_PLANNED_DEPTH = 9
# No further run finds a pair whose signatures are too unlike, so this gets few of the misses.
_SIGNATURE_MISS_RATE = 0.01


def find_candidate_links(
    sets: DataFrame, threshold: float, recall: float, bucket_limit: int, task_limit: int
) -> DataFrame:
    """Links that connect any two sets from ``threshold`` up with at least probability ``recall``.

    ``sets`` has one row per ``set_id``, with its ``signature``. The deeper a run goes, the likelier
    it is to part a pair, so runs are repeated until the recall holds for the depth they reached.
    """
    permitted = (1 - recall) * (1 - _SIGNATURE_MISS_RATE)
    agreements = min_signature_matches(threshold, (1 - recall) * _SIGNATURE_MISS_RATE)
    solver = _BucketSolver(threshold, agreements, bucket_limit)
    links, missed, runs_done, depth = [], 1.0, 0, _PLANNED_DEPTH
    while missed > permitted:
        runs = next(
            n
            for n in count(1)
            if missed * separation_probability(threshold, depth) ** n <= permitted
        )
        links.append(_run(sets, range(runs_done, runs_done + runs), solver, task_limit))
        depth = links[-1].agg(F.max("depth")).first()[0] or _INITIAL_DEPTH
        missed *= separation_probability(threshold, depth) ** runs
        runs_done += runs
    return reduce(DataFrame.union, links).drop("depth")


def separation_probability(threshold: float, depth: int) -> float:
    """The probability that two sets at the threshold share no bucket at a depth of one run."""
    draws, one_more = divmod(1 / threshold, 1)
    parted = 0.0
    for _ in range(depth):
        lost = 1 - threshold * (1 - parted)
        parted = lost**draws * (1 - one_more + one_more * lost)
    return parted


def min_signature_matches(threshold: float, miss: float) -> int:
    """The most equal places to ask of signatures, if sets at the threshold may fail by ``miss``."""
    size, differing = SIGNATURE_SIZE, 1 - threshold
    exactly = (
        math.comb(size, n) * threshold**n * differing ** (size - n) for n in range(size)
    )
    return sum(at_most <= miss for at_most in accumulate(exactly))


@dataclass(frozen=True)
class _BucketSolver:
    """The part of a run that happens within a task."""

    threshold: float
    agreements: int
    limit: int

    def links(self, bucket: pa.RecordBatch) -> list[np.ndarray]:
        """Each set that has a candidate, the lowest id it is connected with, and the depth.

        The lowest set is linked with itself, so that the depth is reported even without a find.
        """
        order = np.argsort(bucket["set_id"].to_numpy())
        ids = bucket["set_id"].to_numpy()[order]
        signatures = _signature_matrix(bucket)[order]
        seed = bucket["bucket"][0].as_py() % 2**64
        depth = bucket["depth"][0].as_py()
        links, deepest = [(ids[:1], ids[:1])], depth
        waiting = [(np.arange(len(ids)), (seed,))]
        while waiting:
            rows, path = waiting.pop()
            if len(rows) <= self.limit:
                lowest = rows[
                    label_components(
                        _count_signature_matches(signatures[rows]) >= self.agreements
                    )
                ]
            elif self.is_dense(signatures[rows]):
                lowest = np.full_like(rows, rows[0])
            else:
                children = self._children(signatures[rows], np.random.default_rng(path))
                waiting += [
                    (rows[child], (*path, n)) for n, child in enumerate(children, 1)
                ]
                deepest = max(deepest, depth + len(path))
                continue
            links.append((ids[rows[rows != lowest]], ids[lowest[rows != lowest]]))
        followers, leaders = map(np.concatenate, zip(*links))
        return [followers, leaders, np.full(len(followers), deepest, np.int32)]

    def is_dense(self, signatures: np.ndarray) -> bool:
        """Judged by comparing each set with one other. No link is lost either way."""
        similarity = np.mean(
            signatures == np.roll(signatures, len(signatures) // 2, axis=0)
        )
        return similarity >= 0.9 * self.threshold / (2 - self.threshold)

    def _children(
        self, signatures: np.ndarray, rng: np.random.Generator
    ) -> list[np.ndarray]:
        children = []
        for place in rng.integers(
            SIGNATURE_SIZE, size=int(1 / self.threshold + rng.random())
        ):
            order = np.argsort(signatures[:, place], kind="stable")
            children += np.split(
                order, np.flatnonzero(np.diff(signatures[order, place])) + 1
            )
        return [child for child in children if len(child) > 1]


def _run(
    sets: DataFrame, numbers: Sequence[int], solver: _BucketSolver, limit: int
) -> DataFrame:
    """Do some runs side by side, level by level, and return their links with their depths."""
    entries = sets.withColumn("bucket", explode(lit(list(numbers))))
    for _ in range(_INITIAL_DEPTH - 1):
        entries = _split_buckets(entries, solver.threshold)
    # Within a bucket, one byte is enough to tell tokens apart.
    sets = sets.withColumn("signature", substring("signature", 1, SIGNATURE_SIZE))
    links = []
    for depth in count(_INITIAL_DEPTH):
        children = _split_buckets(entries, solver.threshold).select("bucket", "set_id")
        totals = {"size": (F.sum, lit(1)), "lowest": (F.min, "set_id")}
        shared = with_group_aggregates(children, "bucket", "set_id", **totals).filter(
            "size > 1"
        )
        members = materialize_pass(shared.join(sets, "set_id"), depth)
        members = members.withColumn("depth", lit(depth))
        small = members.filter(col("size") <= limit)
        large = members.filter(col("size") > limit)
        columns = "set_id LONG, lowest LONG, depth INT"
        links.append(
            map_groups(small.drop("size", "lowest"), ["bucket"], solver.links, columns)
        )
        if large.isEmpty():
            break
        judged = materialize(_flag_dense_buckets(large, solver))
        links.append(judged.filter("is_dense").select("set_id", "lowest", "depth"))
        entries = judged.filter("NOT is_dense").select("set_id", "signature", "bucket")
        if entries.isEmpty():
            break
        sets = entries.drop("bucket").dropDuplicates(["set_id"])
    return materialize(reduce(DataFrame.union, links))


def _split_buckets(entries: DataFrame, threshold: float) -> DataFrame:
    """Move each entry to the children of its bucket."""
    draws, one_more = divmod(1 / threshold, 1)
    gets_more = pmod(xxhash64("bucket"), lit(1 << 20)) < one_more * (1 << 20)
    draw = explode(sequence(lit(1), int(draws) + gets_more.cast("int")))
    place = pmod(F.hash("bucket", "draw"), lit(SIGNATURE_SIZE)) + 1
    token = (substring("signature", place + half, 1) for half in (0, SIGNATURE_SIZE))
    child = xxhash64("bucket", "draw", *token)
    return entries.withColumn("draw", draw).withColumn("bucket", child).drop("draw")


def _flag_dense_buckets(large: DataFrame, solver: _BucketSolver) -> DataFrame:
    """Add ``is_dense`` to the members of buckets that fit no task, going by a sample of each."""

    def density(sample: pa.RecordBatch) -> list[np.ndarray]:
        signatures = _signature_matrix(sample)[np.argsort(sample["set_id"].to_numpy())]
        return [
            sample["bucket"].to_numpy()[:1],
            np.array([solver.is_dense(signatures)]),
        ]

    is_drawn = pmod(xxhash64("bucket", "set_id"), "size") < solver.limit
    sample = large.filter(is_drawn | (col("set_id") == col("lowest")))
    verdicts = map_groups(sample, ["bucket"], density, "bucket LONG, is_dense BOOLEAN")
    return salted_lookup(large, verdicts, "bucket", spread_by="set_id")


def _signature_matrix(bucket: pa.RecordBatch) -> np.ndarray:
    joined = b"".join(bucket["signature"].to_numpy(zero_copy_only=False))
    return np.frombuffer(joined, np.uint8).reshape(-1, SIGNATURE_SIZE)


def _count_signature_matches(signatures: np.ndarray) -> np.ndarray:
    return (signatures[:, None] == signatures).sum(axis=2, dtype=np.uint8)
