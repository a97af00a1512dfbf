"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT

Each stage consumes the previous stage's output. Results are written as Parquet to the shared
directory and read back, so executor loss only recomputes the current stage. All stages except
the last preserve their input columns; empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from dimsync.llm.language import filter_language, train_language_model
from dimsync.llm.near_duplicates import drop_near_duplicates
from dimsync.llm.packing import pack_texts
from dimsync.llm.pii import redact_pii, train_pii_model
from dimsync.llm.pii_examples import generate_synthetic_texts
from dimsync.llm.quality import filter_quality, fit_quality_rules
from dimsync.llm.queries import load_documents
from dimsync.llm.tokenizing import get_tokenizer_path
from dimsync.plans.staging import fresh_folder
from dimsync.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, incompressible, or repetitive relative to this corpus."""
    return filter_quality(docs, fit_quality_rules(docs))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language detector on the ``lang`` labels and drop texts that clearly match none.

    Filtering uses only the text, so a document with a null or incorrect ``lang`` may be kept.
    """
    return filter_language(docs, train_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per group. Null ids are dropped."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted = redact_pii(docs, train_pii_model(generate_synthetic_texts(spark)))
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of each document, plus its EOS token, into training sequences."""
    return pack_texts(docs, get_tokenizer_path())


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", redact_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = load_documents(spark, sf_dir)
    staging_dir = fresh_folder(spark, "corpus")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


if __name__ == "__main__":
    data_folder, output = sys.argv[1:]
    run(build_session("corpus"), data_folder).write.parquet(output)
