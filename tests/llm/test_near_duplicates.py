import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from dimsync.llm import chosen_path, queries
from dimsync.llm.batches import add_fields
from dimsync.llm.components import connected_components
from dimsync.llm.exact_links import count_links
from dimsync.llm.near_duplicates import (
    SimilarityJoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from dimsync.llm.shingles import shingle_sets, minhash_signatures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs,
    generate_text,
    sample_folder,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, create_dataframe, collect_rows


def brute_force_near_duplicates(docs, threshold=0.8):
    """Return each document's cluster ID and link count using exact pairwise Jaccard similarity."""
    sizes, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(docs):
        words = (text or "").lower().encode().split()
        shingles = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {
            ()
        }
        sizes[doc_id] = len(shingles)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for ids, shingles in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(dict.fromkeys(combinations(ids, 2), shingles))
    clusters = {doc_id: {doc_id} for doc_id in sizes}
    link_counts = Counter()
    for (a, b), overlap in overlaps.items():
        if overlap / (sizes[a] + sizes[b] - overlap) >= threshold:
            link_counts.update([a, b])
            if clusters[a] is not clusters[b]:
                clusters.update(
                    dict.fromkeys(merged := clusters[a] | clusters[b], merged)
                )
    return [(doc_id, min(clusters[doc_id]), link_counts[doc_id]) for doc_id in sizes]


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}_{n}" for n in range(count))


def test_skewed_groups_chains_and_shared_passages_match_brute_force(spark, monkeypatch):
    chain = [generate_text(3, 200)]
    for n in range(40):
        chain.append(apply_random_edits(chain[-1], 3, n))
    texts = [
        *[generate_text(1)] * 150,
        *(apply_random_edits(generate_text(2, 200), n % 6, n) for n in range(150)),
        *chain,
        *(f"{generate_text(4, 90)} {generate_text(100 + n, 60)}" for n in range(120)),
        *(
            make_numbered_words(n, size)
            for n in range(60)
            for size in (104, 84 - n % 2)
        ),
    ]
    random.Random(1).shuffle(texts)
    run_results, original_run = [], chosen_path._run
    monkeypatch.setattr(
        chosen_path,
        "_run",
        lambda *args: run_results.append(original_run(*args)) or run_results[-1],
    )
    monkeypatch.setattr(chosen_path, "_PLANNED_DEPTH", 5)
    small_task_settings = SimilarityJoinSettings(
        bucket_limit=20, task_limit=70, block_sets=32
    )
    actual = cluster_near_duplicates(make_docs(spark, texts), small_task_settings)
    assert_rows(actual, brute_force_near_duplicates(enumerate(texts)))
    assert len(run_results) > 1 and run_results[0].agg(F.max("depth")).first()[0] > 5


def test_separation_rate_at_threshold_matches_predicted_probability(spark):
    texts = [make_numbered_words(n, size) for n in range(200) for size in (104, 84)]
    entries = add_fields(make_docs(spark, texts), minhash_signatures(5))
    entries = entries.withColumn("run", explode(sequence(lit(1), lit(200))))
    entries = entries.withColumn("bucket", col("run"))
    for _ in range(3):
        entries = chosen_path._split_buckets(entries, 0.8)
    bucket_counts = entries.groupBy(
        expr("doc_id div 2").alias("pair"), "run", "bucket"
    ).count()
    num_collisions = (
        bucket_counts.filter("count = 2").select("pair", "run").distinct().count()
    )
    assert 1 - num_collisions / 200**2 == pytest.approx(
        chosen_path.separation_probability(0.8, 3), abs=0.03
    )


def test_highly_similar_sets_are_counted_without_pairwise_comparison(spark):
    docs = make_docs(
        spark, [apply_random_edits(generate_text(1, 300), 1, n) for n in range(600)]
    )
    members = add_fields(docs, shingle_sets(5)).selectExpr(
        "doc_id AS set_id", "0L AS group", "2L AS copies", "shingles"
    )
    assert_rows(
        count_links(members, 0.8, block_sets=10), [(n, 1198, 0) for n in range(600)]
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    ids = random.Random(1).sample(range(300), 300)
    edges = [*zip(ids, ids[1:]), *((5000, n) for n in range(1000, 3000)), (7000, 7000)]
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 1000) for n in [*range(1001, 3000), 5000]
    ]
    assert_rows(
        connected_components(create_dataframe(spark, edges, "a LONG, b LONG")), expected
    )


def test_keeps_one_document_per_cluster_with_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "X",
        long_text,
        apply_random_edits(long_text, 500, 1),
        "a  B\nc",
        "A b c",
    ]
    docs = with_conflicting_columns(
        make_docs(spark, texts), "digest", "class_id", "set_id", "place"
    )
    null_id_docs = docs.withColumn("doc_id", lit(None))
    duplicate_ids = {len(texts) - 5, len(texts) - 3, len(texts) - 1}
    deduplicated = drop_near_duplicates(docs.union(docs).union(null_id_docs))
    assert_rows(
        deduplicated, [row for row in collect_rows(docs) if row[0] not in duplicate_ids]
    )


def test_sample_corpus_matches_brute_force(spark):
    docs = collect_rows(
        queries.load_documents(spark, sample_folder()).select("doc_id", "text")
    )
    assert_rows(
        queries.near_duplicate_classes(spark, sample_folder()),
        brute_force_near_duplicates(docs),
    )
