"""Tokenize documents with a ``tokenizers`` vocabulary file and split the token ids into pieces."""

import re
import string
from collections.abc import Container, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from slipwatch.llm.batches import (
    Batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    get_string_buffers,
    split_words,
    iter_text_chunks,
)
from slipwatch.llm.corpus import doc_id
from slipwatch.llm.text import null_to_empty

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_ID_LIST_TYPE = pa.list_(pa.uint32())
_KNOWN_WORDS, _KNOWN_BATCHES = 700_000, 256
_WORDS_PER_CALL = 512

# Latin-1 letters only: lowercasing these words up front cannot change how they are normalized.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    max_tokens: int = 2048,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it if it exceeds ``max_tokens``.

    Returns one row per piece, with its zero-based index, its ``start`` token offset in the document,
    its ``length`` and its ``ids`` as little-endian uint32 values. Null or empty text yields only the
    EOS token. Each row of ``docs`` is split independently, regardless of its id.

    Set ``by_word`` if the tokenizer drops whitespace, never merges across it, and never merges a
    letter with trailing punctuation. Each distinct word is then tokenized once per worker, which
    produces the same ids several times faster.
    """
    driver_tokenizer = Tokenizer.from_file(tokenizer_file)
    driver_tokenizer.no_truncation()
    driver_tokenizer.no_padding()
    # Each worker deserializes its own copy of the broadcast, so its word cache persists across tasks.
    worker_state = docs.sparkSession.sparkContext.broadcast((driver_tokenizer, []))

    def tokenize_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        tokenizer, word_cache = worker_state.value
        cached_tokenizer = CachedWordTokenizer(tokenizer, word_cache)
        for rows, texts in iter_text_chunks(batches):
            ids = (
                cached_tokenizer.encode(texts)
                if by_word
                else _encode_texts(tokenizer, texts.to_pylist())
            )
            yield _split_into_pieces(rows["doc_id"], ids, eos_token_id, max_tokens)

    texts = docs.select(doc_id(), make_valid_utf8(null_to_empty("text")).alias("text"))
    return texts.mapInArrow(tokenize_partition, PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.ListArray, eos_token_id: int, max_tokens: int
) -> pa.RecordBatch:
    offsets = ids.offsets.to_numpy()
    ids_with_eos = np.insert(ids.values.to_numpy(), offsets[1:], eos_token_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    n_pieces = -(-doc_lengths // max_tokens)
    doc_indices = offsets_to_parent_indices(lengths_to_offsets(n_pieces))
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": piece_lengths,
            "ids": _as_binary(ids_with_eos, lengths_to_offsets(piece_lengths)),
        }
    )


def _as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    return pa.array(ids, _ID_LIST_TYPE)


def _separate_punctuation(
    texts: pa.StringArray, punctuation: set[str]
) -> pa.StringArray:
    """Insert a space between an ASCII letter and trailing ``punctuation`` to reduce word cardinality."""

    def char_mask(data: np.ndarray, characters: Container[str]) -> np.ndarray:
        table = bytes(chr(byte) in characters for byte in range(256))
        return np.frombuffer(data.tobytes().translate(table), bool)

    data, offsets = get_string_buffers(texts)
    split_points = np.flatnonzero(char_mask(data, punctuation))
    split_points = split_points[char_mask(data[split_points - 1], string.ascii_letters)]
    offsets = (offsets + np.searchsorted(split_points, offsets)).astype(np.int32)
    spaced = np.insert(data, split_points, ord(" "))
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(spaced)
    )


class CachedWordTokenizer:
    """Tokenizes texts word by word, storing each word's token ids in a bounded ``cache``."""

    def __init__(self, tokenizer: Tokenizer, cache: list[pa.RecordBatch]):
        self._tokenizer, self._known = tokenizer, cache
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._marks = set(string.punctuation) - set(
            re.findall("(?<=[A-Za-z]).", " ".join(added_tokens))
        )
        normalizer = tokenizer.normalizer
        lowercases_input = (
            normalizer is not None and normalizer.normalize_str("AÉ").islower()
        )
        self._ignores_case = lowercases_input and not any(
            map(str.isalpha, added_tokens)
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids for each text."""
        words, offsets = split_words(_separate_punctuation(texts, self._marks))
        raw_words = words.dictionary_encode()
        normalized_words = self._folded(raw_words.dictionary).dictionary_encode()
        ids = (
            self._ids_of(normalized_words.dictionary)
            .take(normalized_words.indices)
            .take(raw_words.indices)
        )
        data, byte_offsets = get_string_buffers(ids)
        return pa.ListArray.from_arrays(byte_offsets[offsets] // 4, data.view("<u4"))

    def _folded(self, words: pa.StringArray) -> pa.StringArray:
        if not self._ignores_case:
            return words
        return pc.if_else(
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN),
            pc.utf8_lower(words),
            words,
        )

    def _ids_of(self, distinct_words: pa.StringArray) -> pa.BinaryArray:
        hit_indices = []
        cached_ids = []
        is_miss = np.ones(len(distinct_words), bool)
        if self._known:
            cache = pa.Table.from_batches(self._known)
            lookup = pa.table(
                {
                    "place": pc.index_in(cache["word"], distinct_words),
                    "ids": cache["ids"],
                }
            )
            hits = lookup.drop_null()
            hit_indices = [hits["place"].to_numpy()]
            cached_ids = hits["ids"].chunks
            is_miss[hit_indices[0]] = False
        new_words = distinct_words.filter(is_miss)
        new_ids = pa.concat_arrays(
            [pa.array([], pa.binary()), *self._tokenize(new_words)]
        )
        self._known.append(pa.record_batch({"word": new_words, "ids": new_ids}))
        # Evict from the middle: early batches hold the most frequent words, late ones the most recent.
        while (
            len(self._known) > _KNOWN_BATCHES
            or sum(map(len, self._known)) > _KNOWN_WORDS
        ):
            del self._known[len(self._known) // 2]
        order = np.argsort(np.concatenate([*hit_indices, np.flatnonzero(is_miss)]))
        return pa.concat_arrays([*cached_ids, new_ids]).take(order)

    def _tokenize(self, words: pa.StringArray) -> Iterator[pa.BinaryArray]:
        """Tokenize words in batches, mapping each token back to its word by character offset."""
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            boundaries = (
                lengths_to_offsets(np.fromiter(map(len, batch), np.int64) + 1) - 1
            )
            yield _as_binary(
                np.array(encoding.ids, "<u4"), np.searchsorted(token_starts, boundaries)
            )
