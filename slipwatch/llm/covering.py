"""Anchor points for Hamming distance search, based on the binary Golay code.

The Golay code is perfect: every 23-bit word is within 3 bits of exactly one of its 4,096 codewords,
called the word's home anchor. All neighbours within ``t`` bits of a word therefore have home
anchors within ``3 + t`` bits of that word.
See Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014.

A fingerprint is split into up to three 23-bit blocks, and an anchor has one codeword per block.
Each additional block gives 4,096 times as many anchors for about five times the replication.
"""

import numpy as np

from slipwatch.llm.batches import lengths_to_offsets, concat_ranges

BLOCK_BITS = 23
MESSAGE_BITS = 12
COVERING_RADIUS = 3
_CHECK_BITS = BLOCK_BITS - MESSAGE_BITS

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101

# Break-even point at which comparisons cost as much as shuffling the replicas of one more block.
_FINGERPRINTS_PER_ANCHOR = 1000


def choose_block_count(n_fingerprints: int) -> int:
    """Return the block count with the lowest cost. The choice does not affect the results."""
    return 1 + sum(
        n_fingerprints > _FINGERPRINTS_PER_ANCHOR << MESSAGE_BITS * n for n in (1, 2)
    )


class GolayAnchors:
    """Assigns fingerprints to anchors so that every pair of neighbours shares an anchor."""

    def __init__(self, threshold: int, blocks: int):
        if threshold < 0 or not 1 <= blocks <= 3:
            raise ValueError(
                "The threshold cannot be negative, and there are 1 to 3 blocks"
            )
        self._threshold, self._blocks = threshold, blocks
        messages = np.arange(1 << MESSAGE_BITS, dtype=np.int32) << _CHECK_BITS
        codewords = messages ^ _compute_syndromes(messages)
        # Row s holds the XOR masks that map a word with syndrome s to each codeword.
        flips = np.arange(1 << _CHECK_BITS, dtype=np.int32)[:, None] ^ codewords
        syndromes, codeword_indices = np.nonzero(
            np.bitwise_count(flips) <= COVERING_RADIUS + threshold
        )
        flips = flips[syndromes, codeword_indices]
        excess = np.maximum(np.bitwise_count(flips), COVERING_RADIUS) - COVERING_RADIUS
        sort_order = np.lexsort((excess, syndromes))
        self._flips = flips[sort_order]
        self._excess = excess[sort_order]
        counts = np.zeros((1 << _CHECK_BITS, threshold + 1), np.int64)
        np.add.at(counts, (syndromes, excess), 1)
        self._n_within = counts.cumsum(axis=1)
        self._first = lengths_to_offsets(self._n_within[:, -1])

    def visits(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the home anchors, plus the fingerprint index and target anchor of each replica.

        The threshold limits the total distance beyond the covering radius, summed over all blocks.
        Only one fingerprint of each pair needs to be replicated, so anchors smaller than the home
        anchor are skipped.
        """
        index = np.arange(len(fingerprints))
        anchors, excess = np.zeros_like(index), np.zeros_like(index)
        for block in range(self._blocks):
            shifted = fingerprints.view(np.uint64) >> np.uint64(block * BLOCK_BITS)
            words = shifted.view(np.int64) & ((1 << BLOCK_BITS) - 1)
            syndromes = _compute_syndromes(words)[index]
            counts = self._n_within[syndromes, self._threshold - excess]
            flip_indices = concat_ranges(self._first[syndromes], counts)
            index, anchors, excess = (
                np.repeat(array, counts) for array in (index, anchors, excess)
            )
            anchors = (
                anchors << MESSAGE_BITS
                | (words[index] ^ self._flips[flip_indices]) >> _CHECK_BITS
            )
            excess += self._excess[flip_indices]
        home_anchors = anchors[excess == 0]
        keep_mask = anchors >= home_anchors[index]
        return home_anchors, index[keep_mask], anchors[keep_mask]


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, BLOCK_BITS)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words
