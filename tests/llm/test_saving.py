"""Save/load round-trip tests for fitted models and indexes. All PII is synthetic."""

import numpy as np
import pytest

from tests.llm.corpus import SCHEMAS, create_documents_df, generate_text
from tests.support import create_df, collect_sorted_rows
from viewmill.llm.language import (
    identify_language,
    load_language_model,
    save_language_model,
    train_language_model,
)
from viewmill.llm.neighbours import build_index, load_index, save_index, search
from viewmill.llm.pii import detection
from viewmill.llm.pii.labelers import LABELERS


@pytest.mark.parametrize("labels", [("en", "de"), (None, None)])
def test_language_model_round_trip_preserves_predictions(spark, tmp_path, labels):
    docs_df = create_documents_df(
        spark, zip((1, 2), (generate_text(1), generate_text(2, lang="de")), labels)
    )
    path = str(tmp_path / "model.npz")
    model = train_language_model(docs_df, steps=20)
    save_language_model(spark, model, path)
    assert collect_sorted_rows(
        identify_language(docs_df, load_language_model(spark, path))
    ) == collect_sorted_rows(identify_language(docs_df, model))
    with pytest.raises(FileExistsError):
        save_language_model(spark, model, path)


def test_span_classifier_round_trip_preserves_spans_and_requires_same_labelers(
    spark, tmp_path
):
    docs_df = create_documents_df(spark, [(1, "Call me at (415) 555-0134"), (2, None)])
    path = str(tmp_path / "model.npz")
    classifier = detection.train_span_classifier(docs_df)
    detection.save_span_classifier(spark, classifier, path)
    actual = collect_sorted_rows(
        detection.find_personal_data(
            docs_df, detection.load_span_classifier(spark, path)
        )
    )
    assert actual == collect_sorted_rows(
        detection.find_personal_data(docs_df, classifier)
    )
    assert [span["kind"] for _, spans in actual for span in spans] == ["phone"]
    with pytest.raises(ValueError, match="trained with"):
        detection.load_span_classifier(spark, path, LABELERS[::-1])


def test_index_round_trip_preserves_neighbours_and_rejects_incomplete_index(
    spark, tmp_path
):
    vectors = np.random.default_rng(0).normal(size=(60, 12)).tolist()
    embeddings_df = create_df(spark, enumerate(vectors), SCHEMAS["embeddings"])
    index_dir = tmp_path / "index"
    index = build_index(embeddings_df, tiles_per_cell=2)
    save_index(index, str(index_dir))
    actual = collect_sorted_rows(
        search(load_index(spark, str(index_dir)), embeddings_df, k=3, probes=2)
    )
    assert (
        actual == collect_sorted_rows(search(index, embeddings_df, k=3, probes=2))
        and len(actual) == 180
    )
    (index_dir / "layout.npz").unlink()
    with pytest.raises(FileNotFoundError):
        load_index(spark, str(index_dir))
