"""Tests for how each task excludes redundant phrase occurrences from counting."""

from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from slipwatch.llm import substring_dedup
from slipwatch.llm.batches import PhraseBuffer


def count_emitted_words(chunks):
    """Count the occurrences of each word that the hasher does not flag as surplus."""
    hasher = substring_dedup.PhraseHasher()
    emitted_counts = Counter()
    for words in chunks:
        phrases = PhraseBuffer(pa.array([" ".join(words)]))
        starts = np.arange(len(words))
        batch = hasher.hashed(pa.array([1]), phrases, np.zeros_like(starts), starts, 1)
        emitted_counts.update(
            words[row["position"]] for row in batch.to_pylist() if not row["surplus"]
        )
    return emitted_counts


def test_frequent_phrase_is_counted_twice_per_task():
    chunks = [["common"] * 5 + [f"rare{i}"] for i in range(40)]
    assert count_emitted_words(chunks) == {"common": 2} | {
        f"rare{i}": 1 for i in range(40)
    }


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from("abcdefgh"))), st.integers(0, 8))
def test_duplicates_are_counted_at_least_twice_for_any_cache_size(chunks, cache_size):
    with mock.patch.object(substring_dedup, "REMEMBERED_PHRASES", cache_size):
        emitted_counts = count_emitted_words(chunks)
    for word, occurrences in Counter(
        word for words in chunks for word in words
    ).items():
        assert min(occurrences, 2) <= emitted_counts[word] <= occurrences
