"""Brute-force reference implementations of the operators, for small inputs."""

import math
import re
import string
from collections import Counter, defaultdict

from xxhash import xxh64_intdigest

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def ngrams(tokens, width):
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def covered_positions(tokens, width, target_ngrams):
    """Return the token positions covered by any of the target n-grams."""
    starts = [
        start
        for start, ngram in enumerate(ngrams(tokens, width))
        if ngram in target_ngrams
    ]
    return {start + offset for start in starts for offset in range(width)}


def find_repeated_ngrams(tokenized_texts, width):
    counts = Counter(
        ngram for tokens in tokenized_texts for ngram in ngrams(tokens, width)
    )
    return {ngram for ngram, count in counts.items() if count > 1}


def simhash(text, width=3):
    words = split_words(lower(text))
    shingles = ngrams(words, min(width, len(words))) if words else []
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("0" + "".join(bits), 2)


def smallest_reachable(nodes, edges):
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    roots = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def hamming_components(fingerprints, max_distance):
    """Cluster fingerprints by Hamming distance and map each key to its component's smallest key."""
    edges = [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if ((fingerprints[left] ^ fingerprints[right]) & (2**64 - 1)).bit_count()
        <= max_distance
    ]
    return smallest_reachable(fingerprints, edges)


def contamination(docs, benchmark_items, width=10):
    """Yield each document's ID, word count, matched word count and leaked benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if terms := extract_terms(text):
            for ngram in ngrams(terms, min(width, len(terms))):
                item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        terms = extract_terms(text)
        matched_positions = {
            position
            for size in sizes
            for position in covered_positions(terms, size, item_ids_by_ngram)
        }
        doc_ngrams = [ngram for size in sizes for ngram in ngrams(terms, size)]
        leaked_ids = {
            item for ngram in doc_ngrams for item in item_ids_by_ngram.get(ngram, ())
        }
        yield doc_id, len(terms), len(matched_positions), sorted(leaked_ids)


def remove_repeated_spans(docs, width=35):
    """Yield each document's ID, word count and the words left after removing repeated spans."""
    tokenized_texts = [split_words(text) for _, text in docs]
    repeated_ngrams = find_repeated_ngrams(tokenized_texts, width)
    for (doc_id, _), words in zip(docs, tokenized_texts):
        removed_positions = covered_positions(words, width, repeated_ngrams)
        yield doc_id, len(words), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def count_quality_signals(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(covered_positions(words, 8, find_repeated_ngrams([words], 8))),
    )


class WordModel:
    def __init__(self, texts):
        self.counts = Counter(
            token for text in texts for token in [*split_words(lower(text)), None]
        )
        self.total = self.counts.total()

    def score(self, text):
        """Return the total, in-vocabulary and training token counts, and the log probability."""
        counts = [self.counts[token] for token in [*split_words(lower(text)), None]]
        denominator = self.total + 0.5 * (len(self.counts) + 1)
        log_p = sum(math.log10((count + 0.5) / denominator) for count in counts)
        return len(counts), sum(map(bool, counts)), self.total, log_p


class PpmByteModel:
    """Textbook prediction by partial matching (PPM): backs off to lower orders with exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.contexts = defaultdict(Counter)
        for text in texts:
            for *context, symbol in self._grams(text):
                for start in range(order + 1):
                    self.contexts[tuple(context[start:])][symbol] += 1

    def _grams(self, text):
        return ngrams([255] * self.order + [*lower(text).encode(), 255], self.order + 1)

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            context_counts = self.contexts.get(tuple(context[start:]), {})
            remaining_counts = {
                byte: count
                for byte, count in context_counts.items()
                if byte not in excluded
            }
            denominator = sum(remaining_counts.values()) + len(remaining_counts)
            if symbol in remaining_counts:
                return escape_prob * remaining_counts[symbol] / denominator
            if remaining_counts:
                escape_prob *= len(remaining_counts) / denominator
                excluded |= set(remaining_counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self._grams(text)
        )
