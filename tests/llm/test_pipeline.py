"""All PII in this file is synthetic test data."""

import corpus_pipeline
from dimsync.llm.tokenizing import count_tokens, get_tokenizer_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    noise,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, create_dataframe, collect_rows


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path, monkeypatch):
    clean = [
        (generate_text(n, 150, lang), lang) for lang in SYLLABLES for n in range(10)
    ]
    pii_text = f"{generate_text(50)} kim@example.com {generate_text(51)}"
    dirty_texts = [
        pii_text,
        noise(1, alphabet="0123456789"),
        clean[0][0],
        f"{clean[1][0]} more",
    ]
    labelled = clean + [
        (text, None) for text in (*dirty_texts, noise(2), *EDGE_CASE_TEXTS)
    ]
    rows = [
        (n, text, lang, None, len(text or ""))
        for n, (text, lang) in enumerate(labelled)
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, rows + rows[:3], DOCUMENT_SCHEMA),
        "kept",
        "score",
        "n_tokens",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(
        corpus_pipeline, "fresh_folder", lambda *_: f"{tmp_path}/stages"
    )

    packed = corpus_pipeline.run(spark, str(tmp_path))
    stages = [
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    ]
    quality_filtered, language_filtered, deduplicated, redacted, _ = stages
    assert all(stage.dtypes == docs.dtypes for stage in stages[:-1])
    assert set(collect_by_id(quality_filtered)) == set(range(34))
    assert set(collect_by_id(language_filtered)) == set(range(34)) - {31}
    assert_rows(deduplicated, set(collect_rows(docs.filter("doc_id <= 30"))))
    assert_rows(
        redacted.filter("doc_id < 30"), collect_rows(deduplicated.filter("doc_id < 30"))
    )
    redacted_row = collect_by_id(redacted)[30]
    assert redacted_row.text == pii_text.replace("kim@example.com", "[EMAIL]")
    assert redacted_row.n_chars == len(redacted_row.text)
    lengths = count_tokens(redacted, get_tokenizer_path()).selectExpr(
        "doc_id", "n_tokens + 1"
    )
    assert_rows(packed.groupBy("doc_id").sum("n_tokens"), collect_rows(lengths))


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    create_dataframe(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
