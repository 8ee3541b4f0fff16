"""Tests that both language models match their reference implementations."""

import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from slipwatch.llm import queries
from slipwatch.llm.lm_scoring import score_log_likelihood
from slipwatch.llm.ppm import compute_ngram_log_probabilities
from slipwatch.operators.joins import BROADCAST_LIMIT_SETTING
from slipwatch.session import create_local_df
from tests.llm.brute_force import PpmByteModel, WordModel
from tests.llm.made_up import documents, edge_case_documents
from tests.support.checks import settings


def assert_scores(spark, rows, order):
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 2]
    word_model = WordModel(train_texts)
    ppm_model = PpmByteModel(train_texts, order)
    expected = [
        (str(doc_id), *word_model.score(text), ppm_model.score(text))
        for doc_id, text in rows
    ]
    scores = score_log_likelihood(
        documents(spark, rows), col("doc_id") % 2 != 0, order
    ).collect()
    actual = sorted((str(row.doc_id), *row[2:7]) for row in scores)
    assert actual == [pytest.approx(row) for row in sorted(expected)]


def test_sample_scores_match_reference(spark, sample_dir, sample_rows):
    texts = dict(sample_rows("documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    word_model = WordModel(train_texts)
    ppm_model = PpmByteModel(train_texts, order=4)
    scores = queries.language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in scores) == sorted(texts)
    for row in scores:
        assert row.held_out == (row.doc_id in held_out_ids)
        assert row[2:6] == pytest.approx(word_model.score(texts[row.doc_id]))
    for row in scores[::20]:
        assert row.score == pytest.approx(ppm_model.score(texts[row.doc_id]))


def test_edge_case_scores_match_reference(spark, rows):
    assert_scores(spark, rows, order=3)


@pytest.mark.parametrize("order", [0, 6])
def test_scores_match_when_models_exceed_broadcast_limit(spark, order):
    with settings(spark, {BROADCAST_LIMIT_SETTING: "700"}):
        assert_scores(spark, edge_case_documents(), order)


def test_handles_empty_training_set(spark):
    assert_scores(spark, [(2, "two words"), (4, None)], order=1)


def test_byte_probabilities_sum_to_one_per_context(spark):
    counts = {b"abc": 5, b"abd": 1, b"xbc": 2, b"xbe": 3, b"yzf": 4}
    contexts = [b"ab", b"xb", b"yz", b"qb", b"qq"]
    ngrams = [context + bytes([byte]) for context in contexts for byte in range(256)]
    rows = [(int.from_bytes(ngram), counts.get(ngram, 0)) for ngram in ngrams]
    log_probs_df = compute_ngram_log_probabilities(
        create_local_df(spark, rows, "event bigint, count bigint"), order=2
    )
    totals_df = log_probs_df.groupBy(shiftright("event", 8)).agg(
        F.sum(F.pow(10, "log_p"))
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx(
        [1] * len(contexts)
    )
