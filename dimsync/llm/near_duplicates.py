"""Cluster and drop near-duplicate documents using a Jaccard similarity join on word shingles."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    row_number,
    struct,
    unhex,
    zeroifnull,
)

from dimsync.llm.batches import add_fields
from dimsync.llm.chosen_path import find_candidate_links
from dimsync.llm.components import connected_components
from dimsync.llm.exact_links import count_links
from dimsync.llm.salting import salted_lookup
from dimsync.llm.shingles import shingle_sets, minhash_signatures
from dimsync.plans.small import broadcast_if_small
from dimsync.plans.staging import materialize


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Match criteria, target recall and task size limits for the similarity join.

    ``recall`` is the minimum probability of finding a pair exactly at the threshold. Each task
    handles a bucket of up to ``task_limit`` signatures and compares up to ``bucket_limit`` by brute
    force. Exact comparison runs on blocks of about ``block_sets`` sets. Oversized buckets and
    blocks are split, never truncated.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    bucket_limit: int = 250
    task_limit: int = 4096
    block_sets: int = 512

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1], and recall in (0, 1)")


def cluster_near_duplicates(
    docs_df: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Cluster near duplicates and return ``class_id`` and ``n_links`` for each ``doc_id``.

    Two documents are linked if their similarity meets the threshold. A cluster is a connected
    component of the links, identified by its lowest id. Documents with identical shingles are
    collapsed into one set. A chosen-path join groups the remaining candidates, and each link in a
    group is then verified against the full shingle sets, so there are no false positives.

    Texts that are null or contain no words have no links. Rows with the same id count as one
    document, whose text is chosen deterministically; rows with a null id are dropped.
    Empty input produces empty output. Other columns are ignored.
    """
    texts_df = docs_df.select(col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    signatures_df = add_fields(texts_df, minhash_signatures(settings.shingle_words))
    # Fall back to the id so each document with no words gets its own set. Ids are shorter than
    # digests, so the two cannot collide.
    digest = coalesce("digest", unhex(F.hex("doc_id"))).alias("digest")
    deduped_df = signatures_df.groupBy("doc_id").agg(
        F.max(struct(digest, "signature")).alias("set")
    )
    doc_digests_df = materialize(deduped_df.select("doc_id", "set.*"))
    set_aggs = F.min("doc_id").alias("set_id"), count("*").alias("copies")
    signature = first("signature").alias("signature")
    sets_df = materialize(doc_digests_df.groupBy("digest").agg(*set_aggs, signature))

    candidates_df = _with_shingles(
        _find_candidate_groups(sets_df, settings), texts_df, settings
    )
    link_counts_df = materialize(
        count_links(candidates_df, settings.threshold, settings.block_sets)
    )
    clusters_df = connected_components(
        link_counts_df.select("set_id", "connected")
    ).toDF("set_id", "root")
    linked_sets_df = (
        sets_df.select("set_id", "digest", (col("copies") - 1).alias("links"))
        .unionByName(link_counts_df, allowMissingColumns=True)
        .unionByName(clusters_df, allowMissingColumns=True)
        .groupBy("set_id")
        .agg(F.max("digest"), F.min("root"), F.sum("links"))
        .toDF("set_id", "digest", "root", "links")
        .filter("links > 0")
    )
    return salted_lookup(
        doc_digests_df.drop("signature"), linked_sets_df, "digest", "doc_id"
    ).select(
        "doc_id",
        coalesce("root", "set_id", "doc_id").alias("class_id"),
        zeroifnull("links").alias("n_links"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Keep the row with the lowest id in each cluster from :func:`cluster_near_duplicates`.

    All columns are preserved. If several rows share that id, the one whose text sorts last is kept.
    """
    clusters_df = cluster_near_duplicates(docs_df, settings)
    canonical_ids_df = clusters_df.filter("doc_id = class_id").select("doc_id")
    dedup_window = Window.partitionBy("doc_id").orderBy(desc("row.text"))
    return (
        docs_df.select("doc_id", struct("*").alias("row"))
        .join(canonical_ids_df, "doc_id", "left_semi")
        .withColumn("place", row_number().over(dedup_window))
        .filter("place = 1")
        .select("row.*")
    )


def _find_candidate_groups(
    sets_df: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Return the sets that have candidate links, with their connected component as ``group``."""
    limits = settings.bucket_limit, settings.task_limit
    signatures_df = sets_df.select("set_id", "signature")
    links_df = find_candidate_links(
        signatures_df, settings.threshold, settings.recall, *limits
    )
    non_roots_df = connected_components(links_df).toDF("set_id", "group")
    groups_df = non_roots_df.union(non_roots_df.select("group", "group").distinct())
    return materialize(sets_df.drop("signature").join(groups_df, "set_id"))


def _with_shingles(
    sets_df: DataFrame, texts_df: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Recompute the shingles of each given set from its representative text."""
    lookup_df = broadcast_if_small(sets_df.withColumnRenamed("digest", "wanted"))
    return materialize(
        texts_df.join(lookup_df, col("doc_id") == col("set_id"))
        .transform(add_fields, shingle_sets(settings.shingle_words))
        .filter("digest = wanted")
        .select("set_id", "group", "copies", "shingles")
        .dropDuplicates(["set_id"])
    )
