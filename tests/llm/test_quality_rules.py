"""Tests for quality signals and rule-based filtering. The low-quality texts are synthetic."""

import pytest
from pyspark.sql.functions import col

from slipwatch.llm import queries
from slipwatch.llm.quality_rules import (
    DEFAULT_RULES,
    QualityRule,
    assess_quality,
    filter_by_rules,
    evaluate_rules,
)
from tests.llm import brute_force
from tests.llm.made_up import documents, generate_prose
from tests.support.checks import assert_same_rows


def test_sample_signals_and_filter_results(spark, sample_dir, sample_rows):
    texts = dict(sample_rows("documents", "doc_id", "text"))
    labels = dict(sample_rows("labels", "doc_id", "quality"))
    results = queries.rule_verdicts(spark, sample_dir).collect()
    expected = [
        (doc_id, *brute_force.count_quality_signals(text))
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:6] for row in results], expected)
    for row in results:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labeled_rows = [
        row for row in results if row.doc_id in labels and not row.base_failed
    ]
    assert sum(row.kept == labels[row.doc_id] for row in labeled_rows) >= 0.99 * len(
        labeled_rows
    )


def test_edge_case_signals_and_filter_results(spark, rows):
    docs_df = documents(spark, rows)
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    expected = [
        (doc_id, *brute_force.count_quality_signals(text)) for doc_id, text in rows
    ]
    assert_same_rows(
        assess_quality(docs_df).select("doc_id", *signal_columns), expected
    )
    valid_rows = [row for row in rows if len(brute_force.split_words(row[1])) >= 20]
    assert_same_rows(
        filter_by_rules(docs_df, [QualityRule("n_words", 20)]),
        documents(spark, valid_rows),
    )


def test_each_default_rule_flags_violating_text(spark):
    clean_text = generate_prose(90, 1)
    lines = [generate_prose(10, seed) for seed in range(9)]
    invalid_texts = {
        "n_words": generate_prose(19, 1),
        "mean_word_length": clean_text.replace("k", "k" * 99),
        "symbols_per_word": clean_text.replace(" ", " | "),
        "exclamations_per_word": clean_text.replace(" ", "!! "),
        "stop_word_share": clean_text.replace(" ", "x "),
        "repeated_word_share": f"{clean_text} {clean_text}",
        "doubled_word_share": " ".join(
            word for word in clean_text.split() for _ in range(3)
        ),
        "repeated_line_share": clean_text + "\nand on it goes" * 4,
        "bullet_line_share": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_share": "\n".join(f"{line}... " for line in lines),
        "words_per_line": clean_text.replace(" ", "\n"),
    }
    assert list(invalid_texts) == [rule.measure for rule in DEFAULT_RULES]
    docs_df = documents(spark, enumerate([*invalid_texts.values(), clean_text]))
    *invalid_rows, clean_row = sorted(assess_quality(docs_df).collect())
    assert all(
        name in row.failed_rules and not row.kept
        for name, row in zip(invalid_texts, invalid_rows)
    )
    assert clean_row.kept and clean_row.failed_rules == []


def test_rules_compile_to_a_projection_without_python_or_shuffle(
    spark, sample_dir, capsys
):
    queries.rule_verdicts(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Exchange", "Python", "Arrow", "Generate")
    )


def test_rejects_unknown_measure(spark):
    with pytest.raises(ValueError, match="Unknown measures"):
        evaluate_rules(col("text"), [QualityRule("beauty", at_least=1)])
