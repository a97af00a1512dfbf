"""Queries that run each corpus operator on a data folder's ``documents`` or ``embeddings``."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    sha2,
    size,
    transform,
    when,
)

from dimsync.llm.bpe import encode_texts
from dimsync.llm.language import identify_language, train_language_model
from dimsync.llm.license_examples import (
    license_templates,
    generate_synthetic_paragraphs,
)
from dimsync.llm.license_scan import scan_licenses, train_license_model
from dimsync.llm.near_duplicates import cluster_near_duplicates
from dimsync.llm.neighbours import top_inner_products
from dimsync.llm.packing import pack_texts
from dimsync.llm.pii import find_pii, train_pii_model
from dimsync.llm.pii_examples import generate_synthetic_texts
from dimsync.llm.pii_spans import BASE_KINDS
from dimsync.llm.quality import fit_quality_rules, evaluate_quality
from dimsync.llm.secret_examples import generate_synthetic_findings
from dimsync.llm.secret_scan import scan_secrets, train_secret_filter
from dimsync.llm.token_files import read_token_files, write_token_files
from dimsync.llm.tokenizing import get_tokenizer_path
from dimsync.plans.staging import fresh_folder

EOS_TOKEN_ID = 1

# Brute-force equivalent of nearest_embeddings in DuckDB SQL.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate secrets and classify them with a forest trained on synthetic data."""
    return scan_secrets(
        load_documents(spark, data_dir),
        train_secret_filter(generate_synthetic_findings(spark)),
    )


def license_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each license paragraph with its license family and whether it matches a template."""
    model = train_license_model(
        generate_synthetic_paragraphs(spark), license_templates()
    )
    return scan_licenses(load_documents(spark, data_dir), model)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its rule-based spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    pii_df = find_pii(
        load_documents(spark, data_dir),
        train_pii_model(generate_synthetic_texts(spark)),
    )
    return pii_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(load_documents(spark, data_dir))


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit quality rules to the corpus and return each document's metrics and filter result."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    diagnostic_cols = "reason", "ratio", "repetitive_share", "incompressible_share"
    docs = load_documents(spark, data_dir)
    quality_df = evaluate_quality(docs, fit_quality_rules(docs))
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", *diagnostic_cols
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by quantized inner product."""

    def quantize(x: Column) -> Column:
        return when(F.abs(x) < math.inf, floor(256 * x.cast("double")))

    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % 50 == 0)
    return top_inner_products(queries, vectors, k=5, exclude_own=True)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = load_documents(spark, data_dir).withColumn("held_out", held_out)
    model = train_language_model(docs.filter(~col("held_out")))
    predictions_df = identify_language(docs, model)
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "lang_share"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read them back to get each document's offset, length and checksum."""
    output_dir = fresh_folder(spark, "token_files")
    write_token_files(
        load_documents(spark, data_dir), output_dir, get_tokenizer_path(), EOS_TOKEN_ID
    )
    tokens_df = read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded_df = encode_texts(
        load_documents(spark, data_dir), get_tokenizer_path(), with_decoded=True
    )
    serialized_ids = array_join(col("token_ids").cast("ARRAY<STRING>"), " ")
    return encoded_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in the packed training sequences, including its EOS token."""
    return pack_texts(load_documents(spark, data_dir), get_tokenizer_path())
