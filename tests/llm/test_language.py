import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from dimsync.llm import queries
from dimsync.llm.gru import PAD_ID, BiGru
from dimsync.llm.language import (
    split_into_windows,
    filter_language,
    identify_language,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_docs,
    generate_text,
    sample_folder,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, create_dataframe, collect_rows

LABELLED_SCHEMA = "text STRING, lang STRING"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 80, lang), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    rows += [(None, "dd"), ("123", "ee"), ("unlabelled", None)]
    return train_language_model(
        create_dataframe(spark, rows, LABELLED_SCHEMA), steps=100
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = BiGru(
        *(param.astype(np.float64) for param in BiGru.random(3, 4, rng).weights())
    )
    windows = split_into_windows([b"abcabca", b"ba", b"c" * 64])[0]
    labels = np.array([2, 0, 1])

    def compute_loss():
        label_probs = network.probabilities(windows)[labels, :, np.arange(3)].T
        return -np.log(label_probs[windows != PAD_ID]).mean()

    for weights, gradient in zip(network.weights(), network.gradients(windows, labels)):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        weights += perturbation
        loss_plus = compute_loss()
        weights -= 2 * perturbation
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )
        weights += perturbation


def test_network_ignores_padding_and_uses_bidirectional_context():
    network = BiGru.random(3, 4, np.random.default_rng(1))
    windows = split_into_windows([b"abc", b"xbc", b"abx"])[0]
    padded_probs = network.probabilities(windows)
    np.testing.assert_allclose(
        padded_probs[:, :3], network.probabilities(windows[:3]), atol=1e-6
    )
    assert len({round(float(p), 6) for p in padded_probs[0, 1]}) == 3


def test_identifies_language_of_unseen_texts(spark, model):
    cases = [
        (generate_text(1000 + n, 12, lang), lang)
        for lang in SYLLABLES
        for n in range(50)
    ]
    predicted = identify_language(
        create_dataframe(spark, cases, LABELLED_SCHEMA), model
    )
    assert model.languages == ("aa", "bb", "cc")
    assert predicted.filter("lang = lang_pred").count() >= 148


def test_scores_long_text_without_truncation(spark, model):
    head = generate_text(1, 200_000, "aa")
    tail = generate_text(2, 500_000, "bb")
    row = (
        identify_language(make_docs(spark, [f"{head} {tail}"]), model)
        .drop("text")
        .first()
    )
    expected_share = len(tail.encode()) / len((head + tail).encode())
    assert row.lang_pred == "bb" and row.lang_share == pytest.approx(
        expected_share, abs=0.02
    )


def test_handles_edge_case_and_duplicate_rows(spark, model):
    docs = with_conflicting_columns(
        make_docs(spark, EDGE_CASE_TEXTS, lang=None), "score", "lang_pred"
    )
    rows = identify_language(docs.union(docs), model).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_language(docs.limit(0), model).count() == 0


def test_filter_drops_excluded_mixed_language_and_non_alphabetic_texts(spark, model):
    mixed_text = " ".join(
        generate_text(seed, 300, lang)[:1500] for seed, lang in enumerate(SYLLABLES)
    )
    docs = with_conflicting_columns(
        make_docs(
            spark,
            [generate_text(1), generate_text(2, lang="bb"), mixed_text, "12", None],
        ),
        "score",
    )
    assert_rows(
        filter_language(docs, model), [row for row in collect_rows(docs) if row[0] < 2]
    )
    assert set(collect_by_id(filter_language(docs, model, languages=("bb",)))) == {1}
    untrained_model = train_language_model(docs.limit(0))
    assert set(collect_by_id(filter_language(docs, untrained_model))) == {0, 1, 2}
    assert {
        row.lang_pred for row in identify_language(docs, untrained_model).collect()
    } == {"und"}


def test_held_out_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    docs = queries.load_documents(spark, sample_folder())
    predicted = collect_by_id(queries.document_languages(spark, sample_folder()))
    held_out_ids = {
        doc_id for doc_id in predicted if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert held_out_ids == {doc_id for doc_id, row in predicted.items() if row.held_out}
    ground_truth = collect_by_id(docs)
    assert (
        np.mean(
            [
                predicted[doc_id].lang_pred == ground_truth[doc_id].lang
                for doc_id in held_out_ids
            ]
        )
        > 0.98
    )

    masked_lang = when(col("doc_id").isin(held_out_ids), "zz").otherwise(col("lang"))
    docs.withColumn("lang", masked_lang).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for doc_id, row in collect_by_id(
        queries.document_languages(spark, str(tmp_path))
    ).items():
        assert row.lang_pred == predicted[doc_id].lang_pred
        assert row.score == pytest.approx(predicted[doc_id].score, abs=1e-5)
