"""Tests for benchmark decontamination using the positional index."""

import hashlib

from pyspark.sql.functions import col, lit

from slipwatch.llm import queries
from slipwatch.llm.decontamination import drop_contaminated, find_contamination
from slipwatch.llm.positional_index import PositionalIndex
from slipwatch.session import create_local_df
from tests.llm import brute_force
from tests.llm.made_up import documents, generate_prose, rows_with_edge_case_ids
from tests.support.checks import assert_same_rows

# Synthetic benchmark items: long, short, duplicate, without words, unmatched and with a null ID.
BENCHMARK_ITEMS = [
    (10, generate_prose(60, "passage").replace("the", "THE,")),
    (9, generate_prose(25, "passage")),
    (9, generate_prose(25, "passage")),
    (3, "two...words"),
    (4, "École"),
    (5, "word " * 11),
    (6, None),
    (7, "?!"),
    (8, generate_prose(9, "copied") + " nowhere"),
    (11, generate_prose(10, "a")),
    (None, generate_prose(12, "c")),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_local_df(spark, items, "item_id bigint, text string").withColumn(
        "window", lit(1)
    )


def test_sample_matches_brute_force(spark, sample_dir, sample_rows):
    docs = sample_rows("documents", "doc_id", "text")
    reference_rows = brute_force.contamination(
        docs, sample_rows("benchmark", "item_id", "text")
    )
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(ids),
        )
        for *counts, ids in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)


def test_edge_case_rows_match_brute_force(spark, rows):
    contamination_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark)
    )
    assert_same_rows(
        contamination_df.drop("spans"), brute_force.contamination(rows, BENCHMARK_ITEMS)
    )


def test_drops_only_rows_with_contaminated_text(spark):
    rows = rows_with_edge_case_ids()
    match_counts = [
        n_matched
        for _, _, n_matched, _ in brute_force.contamination(rows, BENCHMARK_ITEMS)
    ]
    clean_rows = [row for row, n_matched in zip(rows, match_counts) if not n_matched]
    assert len(clean_rows) == 3
    decontaminated_df = drop_contaminated(
        documents(spark, rows), make_benchmark_df(spark)
    )
    assert_same_rows(decontaminated_df, documents(spark, clean_rows))


def test_empty_benchmark_drops_nothing(spark):
    docs_df = documents(spark, rows_with_edge_case_ids())
    assert_same_rows(drop_contaminated(docs_df, make_benchmark_df(spark, [])), docs_df)


def test_spans_merge_overlapping_and_nested_matches(spark):
    docs_df = documents(spark, [(1, "x a b c d e x x c x")])
    contamination_df = find_contamination(
        docs_df, make_benchmark_df(spark, [(1, "a b c d e"), (2, "c")]), window=4
    )
    assert [tuple(span) for span in contamination_df.first().spans] == [(1, 6), (8, 9)]


def test_stored_index_supports_exact_and_proximity_search(spark, tmp_path):
    texts = ["the rare red fox", "the rare, old red fox", "the red rare fox"]
    docs_df = documents(
        spark, enumerate([*texts, "rare the x x red fox", "the red fox the red fox"])
    )
    PositionalIndex.build(docs_df, col("doc_id"), str(tmp_path / "index"))
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    phrase_rows = [(7, ["the", "rare", "red", "fox"])]
    phrases_df = create_local_df(
        spark, phrase_rows, "phrase_id bigint, terms array<string>"
    )
    assert_same_rows(index.search(phrases_df), [(7, 0, 0, 4, True)])
    assert_same_rows(
        index.search(phrases_df, slop=1), [(7, 0, 0, 4, True), (7, 1, 0, 5, False)]
    )
    assert {match.key for match in index.search(phrases_df, slop=2).collect()} == {
        0,
        1,
        2,
    }
    assert {match.key for match in index.search(phrases_df, slop=3).collect()} == {
        0,
        1,
        2,
        3,
    }
