"""Tests for tokenization and sequence packing."""

import math
import os
import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slipwatch.llm import queries
from slipwatch.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
    pack_pieces,
)
from slipwatch.llm.tokens import CachedWordTokenizer
from slipwatch.session import create_local_df
from tests.llm.made_up import documents, edge_case_documents
from tests.support.checks import assert_same_rows


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, tokenizer_path, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = token_ids[start : start + max_tokens]
            yield doc_id, piece_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def validate_sequences(packed_rows, max_tokens):
    """Group pieces by sequence ID, asserting that they are contiguous and within the token limit."""
    sequences = defaultdict(list)
    for piece in sorted(
        packed_rows, key=lambda piece: (piece.offset, piece.length or 0)
    ):
        assert piece.offset == sum(
            other.length or 0 for other in sequences[piece.sequence_id]
        )
        assert piece.offset + (piece.length or 0) <= max_tokens
        sequences[piece.sequence_id].append(piece)
    return sequences


def assert_packs(packed_rows, rows):
    pieces = expected_pieces(rows, tokenizer_file(), 2048)
    expected = [
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in pieces
    ]
    assert_same_rows([piece[:5] for piece in packed_rows], expected)
    min_sequences = math.ceil(sum(piece.length for piece in packed_rows) / 2048)
    assert len(validate_sequences(packed_rows, 2048)) <= math.ceil(
        1.005 * min_sequences
    )


def test_sample_packing_is_lossless_and_near_optimal(spark, sample_dir, sample_rows):
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    assert_packs(packed_rows, sample_rows("documents", "doc_id", "text"))


def test_per_word_tokenization_matches_full_text_tokenization(spark, rows):
    assert_packs(queries.pack_for_training(documents(spark, rows)).collect(), rows)


def test_cached_tokenizer_matches_reference_on_arbitrary_unicode(monkeypatch):
    monkeypatch.setattr("slipwatch.llm.tokens._KNOWN_WORDS", 20)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    cached_tokenizer = CachedWordTokenizer(tokenizer, [])
    # Characters that are composed, decomposed, reordered or removed during text normalization.
    edge_cases = [
        *" \n\xa0\u2000e\u0301\u0323\u0344\u0958\u1100\u1161İ😀's.|<JÉ",
        "<|endoftext|>",
    ]
    text_strategy = st.lists(st.sampled_from(edge_cases) | st.text(max_size=2)).map(
        "".join
    )

    @settings(max_examples=400, deadline=None)
    @given(st.lists(text_strategy, min_size=1))
    def assert_same_token_ids(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert cached_tokenizer.encode(pa.array(texts)).to_pylist() == expected

    assert_same_token_ids()


def test_assembles_sequences_with_whitespace_preserving_tokenizer(spark):
    rows = edge_case_documents()
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_path, 0, SequenceCapacity(tokens=64)
    )
    pieces = packed_df.collect()
    assert_same_rows(
        [(*piece[:4], piece.ids) for piece in pieces],
        expected_pieces(rows, tokenizer_path, 64),
    )
    expected = [
        (
            sequence_id,
            b"".join(p.ids for p in group),
            [p.doc_id for p in group],
            [p.length for p in group],
        )
        for sequence_id, group in validate_sequences(pieces, 64).items()
    ]
    assert_same_rows(assemble_sequences(packed_df), expected)


def test_partitioned_packing_has_unique_sequence_ids_and_low_padding(
    spark, as_if_large
):
    pieces_df = spark.range(20_000).selectExpr("id", "pmod(hash(id), 90) + 1 AS length")
    packed_rows = (
        pack_pieces(pieces_df, SequenceCapacity(tokens=128)).coalesce(1).collect()
    )
    assert sorted(piece.id for piece in packed_rows) == list(range(20_000))
    assert (
        len(validate_sequences(packed_rows, 128))
        < 1.005 * sum(piece.length for piece in packed_rows) / 128
    )


def test_handles_null_lengths_ties_and_column_name_collisions(spark):
    rows = [(None, "old", "a"), (4, "old", "b"), (4, "old", "b"), (4, None, None)]
    pieces_df = create_local_df(
        spark, rows, "length bigint, offset string, serial string"
    )
    packed_df = pack_pieces(pieces_df, SequenceCapacity(tokens=8))
    assert packed_df.columns == ["length", "offset", "serial", "sequence_id"]
    assert len(validate_sequences(packed_df.collect(), 8)) == 2
    assert_same_rows(
        packed_df.select("length", "serial"), pieces_df.select("length", "serial")
    )


@given(st.lists(st.integers(0, 32)), st.integers(1, 6), st.floats(0.05, 1))
def test_best_fit_respects_all_capacity_limits(lengths, max_documents, attention_limit):
    lengths = np.array(lengths, np.int64)
    capacity = SequenceCapacity(32, max_documents, attention_limit)
    sequence_ids, _ = pack_best_fit(lengths, capacity)
    for sequence_id in set(sequence_ids):
        piece_lengths = lengths[sequence_ids == sequence_id]
        assert piece_lengths.sum() <= 32 and len(piece_lengths) <= max_documents
        assert (piece_lengths**2).sum() <= capacity.limits()[2] or np.count_nonzero(
            piece_lengths
        ) == 1


def test_weights_determine_best_fit_sequence():
    lengths = np.array([17, 9, 9, 1])
    assert pack_best_fit(lengths, SequenceCapacity(20, 4, weights=(1, 0, 0)))[
        0
    ].tolist() == [0, 1, 1, 1]
    assert pack_best_fit(lengths, SequenceCapacity(20, 4, weights=(0, 0, 1)))[
        0
    ].tolist() == [0, 1, 1, 0]


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="0 to 8 tokens"):
        pack_best_fit(np.array([9]), SequenceCapacity(tokens=8))
