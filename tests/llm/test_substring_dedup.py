"""Tests that difference-cover substring deduplication matches a brute-force window comparison."""

import hashlib
import random

import pytest

from slipwatch.llm import queries
from slipwatch.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.made_up import documents, generate_prose
from tests.support.checks import assert_same_rows


def assert_removes_repeated_spans(spark, rows, window=35):
    docs_df = documents(spark, rows)
    deduped_df = remove_repeated_passages(docs_df, window)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (doc_id, kept_words)
        for doc_id, _, kept_words in brute_force.remove_repeated_spans(rows, window)
    ]
    assert_same_rows(
        [
            (row.doc_id, brute_force.split_words(row.text))
            for row in deduped_df.collect()
        ],
        expected,
    )


@pytest.mark.parametrize("period, cover", DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(left - right) % period for left in cover for right in cover} == set(
        range(period)
    )


def test_sample_matches_brute_force(spark, sample_dir, sample_rows):
    reference_rows = brute_force.remove_repeated_spans(
        sample_rows("documents", "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, n_words, kept_words in reference_rows
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_edge_case_rows_match_brute_force(spark, rows):
    assert_removes_repeated_spans(spark, rows)


def test_detects_window_length_passages_at_every_offset_pair(spark):
    texts = []
    for length in (34, 35):
        for pair_id in range(21 * 21):
            passage = [f"{length}-{pair_id}-{position}" for position in range(length)]
            for side, offset in enumerate(divmod(pair_id, 21)):
                texts.append(" ".join([f"pad{side}"] * offset + passage))
    assert_removes_repeated_spans(spark, list(enumerate(texts)))


@pytest.mark.parametrize("window", [1, 5, 12, 20])
def test_handles_frequent_matches_in_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", k=rng.randrange(3 * window)))
        for _ in range(3 * window)
    ]
    assert_removes_repeated_spans(spark, list(enumerate(texts)), window)


def test_removes_high_frequency_passage(spark, as_if_large):
    shared_passage = generate_prose(55, "common")
    assert_removes_repeated_spans(
        spark,
        [
            (n, f"{generate_prose(n % 40, n)} {shared_passage} end{n}")
            for n in range(600)
        ],
        window=50,
    )


def test_handles_large_duplicate_groups_and_partial_quote(spark, as_if_large):
    texts = [generate_prose(90, "copied"), generate_prose(34, "too short"), None] * 40
    quote = f"it said {generate_prose(40, 'copied')}"
    assert_removes_repeated_spans(
        spark, [*enumerate(texts), *enumerate(texts[:9]), (None, quote)]
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a\n\nb X Y Z c\td"), (2, "X\nY Z"), (3, "  left  alone \n"), (4, None)]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), window=3, spans_column="spans"
    )
    expected = [
        ("a\n\nb c\td", [(2, 5)]),
        ("", [(0, 3)]),
        ("  left  alone \n", []),
        (None, []),
    ]
    assert_same_rows(deduped_df.select("text", "spans"), expected)
