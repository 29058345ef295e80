import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    write_table,
)
from tests.support import get_query_plan, collect_sorted_rows
from viewmill.llm import language
from viewmill.llm.language import LanguageModel, identify_language, train_language_model
from viewmill.llm.queries import identify_document_languages

LABELLED_ROWS = [
    (doc_id, generate_text(doc_id, lang=lang), lang)
    for doc_id, lang in enumerate([*SYLLABLES] * 10 + ["en"] * 200)
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    invalid_rows = [
        (900, None, "xx"),
        (901, "12 34", "xx"),
        (902, generate_text(902), None),
    ]
    return train_language_model(
        with_conflicting_columns(
            create_documents_df(spark, LABELLED_ROWS + invalid_rows)
        ),
        steps=200,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_model = LanguageModel.untrained("abc", rng)
    model = LanguageModel(
        initial_model.languages,
        *(weights.astype(float) for weights in initial_model.weights()),
    )
    windows = rng.integers(256, size=(language.WINDOW_BYTES + 4, 5))
    labels = np.array([0, 1, 2, 0, 1])
    weight_names = ["embedding", "kernel", "filter_bias", "output", "output_bias"]
    for name, weights, gradient in zip(
        weight_names, model.weights(), model.gradients(windows, labels)
    ):
        perturbation = (
            1e-7
            * rng.normal(size=weights.shape)
            * ((weights != 0) | (name != "kernel"))
        )
        probs_minus, probs_plus = (
            replace(model, **{name: weights + sign * perturbation}).probabilities(
                windows
            )
            for sign in (-1, 1)
        )
        loss_delta = np.log(probs_minus / probs_plus)[np.arange(5), labels].mean() / 2
        assert (gradient * perturbation).sum() == pytest.approx(loss_delta, rel=1e-4)


def test_classifies_unseen_texts_including_rare_languages(model):
    expected = [*SYLLABLES] * 25
    predictions, scores = model.predict(
        pa.array(
            [
                generate_text(1_000 + seed, 12, lang)
                for seed, lang in enumerate(expected)
            ]
        )
    )
    assert model.languages == ("de", "en", "es", "ru")
    assert predictions.tolist() == expected and 0.5 < scores.min() and scores.max() <= 1


def test_prediction_uses_full_text_and_mixed_language_text_scores_low(model):
    predictions, scores = model.predict(
        pa.array(
            [
                f"{generate_text(1, 4_000)} {generate_text(2, 5_000, 'de')}",
                generate_text(2, 5_000, "de"),
            ]
        )
    )
    assert predictions.tolist() == ["de", "de"]
    assert scores[0] < 0.7 < 0.95 < scores[1]


def test_classifies_edge_case_rows_without_shuffle(spark, model):
    docs = with_conflicting_columns(
        create_documents_df(spark, [*edge_case_rows(), (7, "12 + 3 = 15 🙂")])
    )
    scored_df = identify_language(docs, model, keep=docs.columns)
    results = collect_sorted_rows(scored_df.select("doc_id", "lang_pred", "score"))
    assert [
        doc_id
        for doc_id, lang_pred, score in results
        if (lang_pred, score) == ("und", 0)
    ] == [1, 2, 3, 7, None]
    assert [
        lang_pred for doc_id, lang_pred, _ in results if doc_id in (5, 6, 2**63 - 1)
    ] == ["en", "en", "de", "en", "en"]
    assert "Exchange" not in get_query_plan(scored_df)


def test_ties_resolve_to_first_language(model):
    uniform_model = replace(
        model, output=0 * model.output, output_bias=0 * model.output_bias
    )
    assert [values.tolist() for values in uniform_model.predict(pa.array(["abc"]))] == [
        ["de"],
        [0.25],
    ]


def test_handles_single_language_and_empty_training_sets(spark):
    docs = create_documents_df(spark, [(1, "abc", "en")])
    assert collect_sorted_rows(identify_language(docs, train_language_model(docs))) == [
        (1, "en", 1.0)
    ]
    empty_model = train_language_model(create_documents_df(spark, []))
    assert collect_sorted_rows(identify_language(docs, empty_model)) == [
        (1, "und", 0.0)
    ]
    assert identify_language(create_documents_df(spark, []), empty_model).count() == 0


def test_training_sample_is_bounded_and_ignores_duplicates_and_row_order(
    spark, monkeypatch
):
    monkeypatch.setattr(
        language,
        "train_network",
        lambda texts, labels, *_: list(zip(labels, texts.to_pylist())),
    )
    sample = train_language_model(
        create_documents_df(spark, LABELLED_ROWS), rows_per_language=5, max_rows=12
    )
    assert len(sample) == 12 and {lang for lang, _ in sample} == set(SYLLABLES)
    assert (
        train_language_model(
            create_documents_df(spark, LABELLED_ROWS[::-1] * 2),
            rows_per_language=5,
            max_rows=12,
        )
        == sample
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {
        doc_id
        for doc_id, _, _ in LABELLED_ROWS
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    rows = [
        (doc_id, text, "xx" if doc_id in held_out_ids else lang)
        for doc_id, text, lang in LABELLED_ROWS
    ]
    result_df = identify_document_languages(
        spark, write_table(tmp_path, "documents", rows)
    ).drop("score")
    assert collect_sorted_rows(result_df) == [
        (doc_id, doc_id in held_out_ids, lang) for doc_id, _, lang in LABELLED_ROWS
    ]


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    results = collect_sorted_rows(identify_document_languages(spark, sample_dir))
    label_matches = [
        lang_pred == labels[doc_id]
        for doc_id, held_out, lang_pred, _ in results
        if held_out
    ]
    assert (
        len(results) == len(labels)
        and sum(label_matches) >= 0.97 * len(label_matches) > 0
    )
