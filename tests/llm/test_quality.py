import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    write_table,
)
from tests.support import collect_sorted_rows
from viewmill.llm import quality
from viewmill.llm.quality import (
    RULES,
    RuleEstimate,
    QualityRule,
    estimate_rules,
    evaluate_quality,
    order_rules,
    run_cascade,
)
from viewmill.llm.queries import evaluate_document_quality

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Synthetic low-quality texts, each designed to violate one rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 19),
    "repeated_phrases": f"{generate_text(2, 30)} {generate_text(2, 30)}",
    "odd_word_length": " ".join(
        generate_text(seed, 8).replace(" ", "").replace("\n", "") for seed in range(30)
    ),
    "many_symbols": generate_text(3).replace(" ", "# "),
    "repeated_lines": "".join(
        f"{generate_text(seed, 1)}x{seed}\nmenu\nhome\n" for seed in range(20)
    ),
    "echoed_words": " ".join(f"{word} {word}" for word in generate_text(4).split()),
    "mostly_capitals": generate_text(5).upper(),
    "few_letters": " ".join(map(str, range(100, 140))),
}


def compute_expected_metrics(text: str | None) -> tuple[int, ...]:
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def expected_rows(rows: list[tuple]) -> list[tuple]:
    metric_rows = ((doc_id, *compute_expected_metrics(text)) for doc_id, text in rows)
    return sort_rows(
        (*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in metric_rows
    )


@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(["a ", "a ", "a\n", "é#", "\n", "\r", "\xa0"])).map(
            "".join
        )
    )
)
@settings(deadline=None, database=None, max_examples=200)
def test_metrics_match_brute_force(texts):
    texts = [*texts, *(text and text * 5 for text in texts)]
    *metrics, _, _ = run_cascade(pa.array(texts, pa.string()), RULES, METRIC_COLUMNS)
    assert list(zip(*metrics)) == [compute_expected_metrics(text) for text in texts]


@pytest.mark.parametrize("rules", [RULES, RULES[::-1]])
def test_each_rule_rejects_its_violation_regardless_of_rule_order(rules):
    kept, rejected_by = run_cascade(
        pa.array(
            [
                generate_text(9, 20),
                generate_text(9, lang="ru"),
                *LOW_QUALITY_TEXTS.values(),
            ]
        ),
        rules,
    )
    assert rejected_by.tolist() == [None, None, *LOW_QUALITY_TEXTS]
    assert kept.tolist() == [rule_name is None for rule_name in rejected_by]


def test_skips_metrics_for_later_rules_once_text_is_rejected(monkeypatch):
    measured_texts = []
    original_metric = quality.MEASURES["n_repeat_words"]
    monkeypatch.setitem(
        quality.MEASURES,
        "n_repeat_words",
        lambda texts: measured_texts.extend(texts.to_pylist())
        or original_metric(texts),
    )
    run_cascade(pa.array(["short", generate_text(1), None]), RULES)
    assert measured_texts == [generate_text(1)]


def test_orders_rules_by_rejection_rate_per_cost_and_breaks_ties_by_cost():
    rule_stats = [(0.0, 5.0), (0.5, 10.0), (0.1, 1.0), (0.0, 2.0), (0.0, 2.0)]
    ordered_rules = order_rules(
        [RuleEstimate(rule, *stats) for rule, stats in zip(RULES, rule_stats)]
    )
    assert [RULES.index(rule) for rule in ordered_rules] == [2, 1, 3, 4, 0]


def test_sampling_identifies_most_selective_rule(spark):
    rows = [
        (
            doc_id,
            LOW_QUALITY_TEXTS["many_symbols"] if doc_id % 4 else generate_text(doc_id),
        )
        for doc_id in range(2_000)
    ]
    estimates = estimate_rules(create_documents_df(spark, rows), sample_rows=400)
    assert {e.rule.name: e.rejection for e in estimates if e.rejection} == {
        "many_symbols": pytest.approx(0.75, 0.15)
    }
    assert order_rules(estimates)[0].name == "many_symbols"


def test_edge_case_rows_match_brute_force(spark, tmp_path):
    result_df = evaluate_document_quality(
        spark, write_table(tmp_path, "documents", edge_case_rows())
    )
    assert collect_sorted_rows(result_df) == [
        (*row, not row[-1]) for row in expected_rows(edge_case_rows())
    ]


def test_output_columns_replace_conflicting_input_columns(spark):
    docs = with_conflicting_columns(create_documents_df(spark, [(1, "short")]))
    (row,) = evaluate_quality(docs, keep=docs.columns).collect()
    assert (row.kept, row.rejected_by, row["a.b`c"]) == (
        False,
        "too_few_words",
        "extra",
    )
    assert "Kept" not in row


def test_empty_input_returns_no_rows_and_unknown_metrics_raise(spark):
    assert evaluate_quality(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="n_typos"):
        evaluate_quality(
            create_documents_df(spark, []), [QualityRule("typos", ("n_typos",), bool)]
        )


def test_sample_documents_match_brute_force_and_labels(spark, sample_dir):
    results = collect_sorted_rows(evaluate_document_quality(spark, sample_dir))
    assert [row[:-1] for row in results] == expected_rows(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    label_matches = [
        kept == labels[doc_id]
        for doc_id, *_, failed, kept in results
        if doc_id in labels and not failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches) > 0
