"""End-to-end pipeline tests on documents with injected data quality issues. All PII is synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support import collect_sorted_rows
from viewmill.llm.tables import WORD_TOKENIZER, tokenizer_file

STAGES = dict(corpus_pipeline.STAGES)

# Ids of the edge-case rows that each stage is expected to drop.
DROPPED_IDS_BY_STAGE = {
    "language_id": [1, 2, 3, None],
    "simhash_near_dedup": [2, 3, 5, None],
    "suffix_array_dedup": [5, 5],
    "pii": [],
}


@pytest.mark.parametrize("name", DROPPED_IDS_BY_STAGE)
def test_stage_drops_expected_edge_case_rows_and_leaves_others_unchanged(spark, name):
    docs = create_documents_df(spark, edge_case_rows())
    result_df = STAGES[name](spark, with_conflicting_columns(docs), "")
    assert result_df.dtypes == docs.dtypes
    dropped_rows = collect_sorted_rows(docs)
    for row in collect_sorted_rows(result_df):
        dropped_rows.remove(row)
    assert [row[0] for row in dropped_rows] == DROPPED_IDS_BY_STAGE[name]


def test_packing_stage_includes_every_edge_case_row(spark):
    pieces_df = STAGES["packing"](
        spark,
        with_conflicting_columns(create_documents_df(spark, edge_case_rows())),
        "",
    )
    assert collect_sorted_rows(
        pieces_df.filter("start = 0").select("doc_id")
    ) == sort_rows(row[:1] for row in edge_case_rows())


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_table(tmp_path, "documents", [])).count() == 0
    )


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, lang=lang), lang)
        for doc_id, lang in enumerate(["en", "de", "es"] * 10)
    ]
    long_text = generate_text(100, 3_000)
    duplicate_passage = f"<{generate_text(101)}>"
    dirty_rows = [
        (40, "12345 !!!", "en"),
        (
            41,
            " ".join(generate_text(102, lang=lang) for lang in ("en", "de", "es")),
            None,
        ),
        (42, long_text, None),
        (43, long_text, "en"),
        (44, long_text + " more", "en"),
        (45, f"{generate_text(103)}1{duplicate_passage}1", "en"),
        (46, f"2{duplicate_passage}2{generate_text(104)}", "en"),
        (47, f"{generate_text(105)} jo@example.org", "en"),
    ]
    expected = {doc_id: text for doc_id, text, _ in clean_rows}
    expected |= {
        42: long_text,
        45: f"{generate_text(103)}11",
        46: f"22{generate_text(104)}",
        47: f"{generate_text(105)} [EMAIL]",
    }

    pieces_df = corpus_pipeline.run(
        spark, write_table(tmp_path, "documents", clean_rows + dirty_rows)
    )
    ids_by_doc = defaultdict(list)
    for doc_id, _, ids in collect_sorted_rows(
        pieces_df.select("doc_id", "start", "ids")
    ):
        ids_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in expected.items()
    }


def test_write_sequences_preserves_token_count_and_is_idempotent(spark, tmp_path):
    data_dir = write_table(
        tmp_path, "documents", [(n, generate_text(n), "en") for n in range(20)]
    )
    work_dir = tmp_path / "work"
    sequence_lengths = collect_sorted_rows(
        corpus_pipeline.write_sequences(spark, data_dir, str(work_dir)).select(
            "n_tokens"
        )
    )
    initial_files = sorted(work_dir.rglob("*"))
    piece_lengths = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, str(work_dir)).select("length")
    )
    assert np.sum(sequence_lengths) == np.sum(piece_lengths) > 0
    assert (
        collect_sorted_rows(
            corpus_pipeline.write_sequences(spark, data_dir, str(work_dir)).select(
                "n_tokens"
            )
        )
        == sequence_lengths
    )
    assert sorted(work_dir.rglob("*")) == initial_files
