"""Arrow and NumPy helpers for code that runs on executors.

Ragged data is a flat array plus ``offsets``: segment ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 2 << 20


def iter_text_chunks(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Yield rows and their ``text`` (nulls as empty) in chunks of about ``CHUNK_BYTES`` of text.

    Texts are never split, so task memory scales with the chunk size or the longest text.
    """
    for batch in batches:
        texts = batch["text"].cast(pa.string()).fill_null("")
        byte_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
        for start, stop in pairwise(find_run_offsets(byte_starts // CHUNK_BYTES)):
            yield batch[start:stop], texts[start:stop]


def rebatch_by_size(batches: Batches, size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``size`` rows; the last may be shorter."""
    buffered = None
    for batch in batches:
        buffered = pa.Table.from_batches(
            [*(buffered.to_batches() if buffered else []), batch]
        )
        while len(buffered) >= size:
            yield buffered[:size]
            buffered = buffered[size:]
    if buffered:
        yield buffered


def rebatch_by_key(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by numeric ``keys`` into tables of complete groups, with offsets."""
    buffered = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered, batch])
        offsets = find_run_offsets(*(table[key].to_numpy() for key in keys))
        if len(offsets) > 2:
            yield table[: offsets[-2]], offsets[:-1]
        buffered = table[offsets[-2] :].to_batches()
    if buffered:
        table = pa.Table.from_batches(buffered)
        yield table, np.array([0, len(table)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    size = len(columns[0])
    is_boundary = np.zeros(size + 1, bool)
    is_boundary[[0, size]] = True
    for column in columns:
        is_boundary[1:size] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment's values as floats. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=float)
    return sums


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings, along with their offsets."""
    _, offsets, data = strings.buffers()
    if not len(strings) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    flat = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return flat, offsets.astype(np.int64) - offsets[0]


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts on ASCII whitespace; return the non-empty words and each text's word offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


class PhraseBuffer:
    """A contiguous buffer of words in which any word n-gram is a single byte slice."""

    def __init__(self, texts: pa.StringArray):
        words, offsets = split_words(texts)
        self.first_word = offsets[:-1]
        self.n_words = np.diff(offsets)
        word_bytes, self._begins = get_string_buffers(
            pc.binary_join_element_wise(words, "", " ")
        )
        self._spaced = word_bytes.tobytes()

    def at(self, first_words: np.ndarray, lengths: np.ndarray | int) -> Iterator[bytes]:
        """Yield ``lengths`` words from each of ``first_words`` as UTF-8, joined by single spaces."""
        starts = self._begins[first_words]
        ends = self._begins[first_words + lengths] - 1
        return map(
            self._spaced.__getitem__, map(slice, memoryview(starts), memoryview(ends))
        )
