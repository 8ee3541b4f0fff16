"""Extracts quality classifier features from each line and its adjacent lines."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slipwatch.llm.batches import (
    segment_sums,
    lengths_to_offsets,
    offsets_to_parent_indices,
    get_string_buffers,
    split_words,
)

# Each class yields one feature: the fraction of a line's bytes that belong to it.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": string.whitespace,
    "punctuation": ".,;:?'\"()-",
    "exclamations": "!",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}

LINE_FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "repeated_words",
    "repeated_word_pairs",
    "ends_sentence",
    "repeated_line",
)

# Features of the current, previous and next lines, plus first-line and last-line flags.
N_FEATURES = 3 * len(LINE_FEATURES) + 2

_SHORT_WORD_BYTES = 3


class LineFeatures(NamedTuple):
    """Per-line feature vectors and byte lengths for a batch of texts, with per-text offsets."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.StringArray) -> LineFeatures:
    """Compute features for each non-blank line, using its own in place of a missing neighbour's."""
    raw_lines = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(raw_lines.values)
    is_nonblank = pc.binary_length(trimmed).to_numpy() > 0
    lines = trimmed.filter(is_nonblank)
    offsets = lengths_to_offsets(is_nonblank)[raw_lines.offsets.to_numpy()]

    text_indices = offsets_to_parent_indices(offsets)
    index = np.arange(len(lines))
    base_features = _compute_base_features(lines, text_indices)
    is_first = index == offsets[text_indices]
    is_last = index == offsets[text_indices + 1] - 1
    prev_features = base_features[index - ~is_first]
    next_features = base_features[index + ~is_last]
    features = np.column_stack(
        [base_features, prev_features, next_features, is_first, is_last]
    )
    return LineFeatures(features, pc.binary_length(lines).to_numpy(), offsets)


def _compute_base_features(
    lines: pa.StringArray, text_indices: np.ndarray
) -> np.ndarray:
    data, byte_offsets = get_string_buffers(lines)
    n_classes = len(BYTE_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, np.uint8)
    for class_id, characters in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(characters.encode())] = class_id
    bins = (
        np.repeat(n_classes * np.arange(len(lines)), np.diff(byte_offsets))
        + byte_to_class[data]
    )
    class_counts = np.bincount(bins, minlength=n_classes * len(lines)).reshape(
        -1, n_classes
    )

    words, word_offsets = split_words(lines)
    n_words = np.diff(word_offsets)
    line_indices = offsets_to_parent_indices(word_offsets)
    word_bytes = pc.binary_length(words).to_numpy()
    word_codes = _dictionary_encode(words)
    same_line = line_indices[1:] == line_indices[:-1]
    bigram_codes = _dictionary_encode(
        pa.array((word_codes[:-1] << 32 | word_codes[1:])[same_line])
    )
    line_codes = _dictionary_encode(
        pa.array(text_indices << 32 | _dictionary_encode(lines))
    )
    columns = [
        class_counts[:, :-1] / np.diff(byte_offsets)[:, None],
        np.log(n_words),
        np.log(segment_sums(word_bytes, word_offsets) / n_words),
        segment_sums(word_bytes <= _SHORT_WORD_BYTES, word_offsets) / n_words,
        _count_repeats(word_codes, line_indices, len(lines)) / n_words,
        _count_repeats(bigram_codes, line_indices[1:][same_line], len(lines)) / n_words,
        np.isin(data[byte_offsets[1:] - 1], list(b'.?"')),
        np.bincount(line_codes)[line_codes] > 1,
    ]
    return np.column_stack(columns).astype(np.float32)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_repeats(
    codes: np.ndarray, line_indices: np.ndarray, n_lines: int
) -> np.ndarray:
    """Count duplicate codes within each line, excluding first occurrences."""
    sorted_keys = np.sort(line_indices << 32 | codes)
    return np.bincount(
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32, minlength=n_lines
    )
