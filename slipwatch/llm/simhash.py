"""SimHash near-duplicate detection, with candidates bucketed by the anchors of a covering code."""

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from slipwatch.llm.batches import (
    Batches,
    PhraseBuffer,
    rebatch_by_size,
    concat_ranges,
    iter_text_chunks,
    rebatch_by_key,
)
from slipwatch.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_star_edges,
)
from slipwatch.llm.corpus import doc_id, document_key, unpack_row, pack_row
from slipwatch.llm.covering import GolayAnchors, choose_block_count
from slipwatch.llm.staging import materialize
from slipwatch.llm.text import null_to_empty
from slipwatch.operators.joins import broadcast_if_small, skew_safe_join

SHINGLE_SEED = 42

# Approximate number of indexed and probe fingerprints per tile when splitting a skewed anchor.
TILE_RESIDENTS, TILE_VISITORS = 2048, 65_536

_FINGERPRINTS_PER_BATCH = 1024
_COMPARISONS_PER_BATCH = 1 << 19


def find_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 3,
    blocks: int | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    ``component_id`` is the minimum id in the connected component. ``blocks`` overrides the size of
    the covering code, which affects only performance.

    Shingles are ASCII-lowercased n-grams of ``shingle_size`` words; a shorter text is one shingle.
    Each bit is a majority vote over the shingles' XXH64 hashes, with ties giving 0. Null and blank
    texts have fingerprint 0 and are matched normally. Every input row gets a result, including
    duplicates. ``component_id`` is null only if all ids in the component are null.
    """
    fingerprints = _compute_fingerprints(docs.select(doc_id(), "text"), shingle_size)
    return _with_components(fingerprints, max_distance, blocks).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, preserving all columns.

    The row with the smallest id is kept (nulls last). If several share that id, only one is kept.
    """
    key = document_key(docs).alias("key")
    fingerprints = _compute_fingerprints(
        docs.select(doc_id(), key, "text"), shingle_size
    )
    near_duplicates = _with_components(fingerprints, max_distance, None).filter(
        col("root").isNotNull()
    )
    members = materialize(near_duplicates.groupBy("root", "doc_id", "key").count())
    canonical_key = min_by("key", struct(isnull("doc_id"), "doc_id", "key")).alias(
        "first"
    )
    flagged = skew_safe_join(
        members, members.groupBy("root").agg(canonical_key), ["root"], ["key"]
    )
    flagged = flagged.select(
        "key", "count", (col("key") == col("first")).alias("stays")
    )
    affected_keys = materialize(
        flagged.filter(~col("stays") | (col("count") > 1)).drop("count")
    )

    keyed_docs = docs.select(pack_row(), key)
    deduplicated = keyed_docs.join(
        broadcast_if_small(affected_keys), "key", "left_anti"
    )
    if not affected_keys.filter("stays").isEmpty():
        canonical_duplicates = keyed_docs.join(
            broadcast_if_small(affected_keys.filter("stays")), "key", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            canonical_duplicates.dropDuplicates(["key"])
        )
    return unpack_row(deduplicated, {})


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, blocks: int
) -> DataFrame:
    """Return edges that connect distinct fingerprints within Hamming distance ``max_distance``.

    Each fingerprint is indexed under its own anchor (``resides`` is true) and probes the anchors
    that could hold a neighbour. Matching pairs are reduced locally to star graphs, which preserves
    connected components while emitting few edges for dense clusters.
    """
    anchors = GolayAnchors(max_distance, blocks)

    def replicate(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _FINGERPRINTS_PER_BATCH):
            values = batch["fingerprint"].to_numpy()
            index_anchors, source_indices, probe_anchors = anchors.visits(values)
            yield pa.record_batch(
                {
                    "anchor": np.concatenate([index_anchors, probe_anchors]),
                    "fingerprint": np.concatenate([values, values[source_indices]]),
                    "resides": np.arange(len(index_anchors) + len(probe_anchors))
                    < len(index_anchors),
                }
            )

    def find_tile_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
        for tiles, offsets in rebatch_by_key(batches, ["anchor", "tile"]):
            values, is_indexed = (
                tiles["fingerprint"].to_numpy(),
                tiles["resides"].to_numpy(),
            )
            edge_batches = [
                edges
                for start, stop in pairwise(offsets.tolist())
                for edges in _iter_neighbour_star_edges(
                    values[start:stop], is_indexed[start:stop], max_distance
                )
            ]
            if edge_batches:
                high, low = compute_star_edges(*np.concatenate(edge_batches, axis=1))
                yield pa.record_batch({"high": high, "low": low})

    replicas = fingerprints.select("fingerprint").mapInArrow(
        replicate, "anchor bigint, fingerprint bigint, resides boolean"
    )
    tiled = (
        _tile_skewed_anchors(replicas)
        .repartition("anchor", "tile")
        .sortWithinPartitions("anchor", "tile")
    )
    return tiled.mapInArrow(find_tile_edges, EDGE_SCHEMA)


def _compute_fingerprints(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Replace the ``text`` column with its SimHash ``fingerprint``."""
    if shingle_size < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, text_chunk in iter_text_chunks(batches):
            fingerprints = pa.array(_simhash(text_chunk, shingle_size))
            yield batch.drop_columns(["text"]).append_column(
                "fingerprint", fingerprints
            )

    schema = (
        texts.drop("text").withColumn("fingerprint", lit(None).cast("bigint")).schema
    )
    return materialize(
        texts.withColumn("text", null_to_empty("text")).mapInArrow(
            fingerprint_batches, schema
        )
    )


def _simhash(texts: pa.StringArray, shingle_size: int) -> np.ndarray:
    phrases = PhraseBuffer(pc.ascii_lower(texts))
    widths = np.minimum(phrases.n_words, shingle_size)
    n_shingles = phrases.n_words - widths + (widths > 0)
    shingles = phrases.at(
        concat_ranges(phrases.first_word, n_shingles), np.repeat(widths, n_shingles)
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")

    # Count bit votes one byte at a time: multiply a histogram of byte values by a bit lookup table.
    histogram_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        np.int64
    )
    fingerprint_bytes = np.empty((len(texts), 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histograms = np.bincount(
            histogram_offsets + byte_values, minlength=256 * len(texts)
        )
        votes = histograms.reshape(-1, 256) @ bit_table
        fingerprint_bytes[:, byte_index] = np.packbits(2 * votes > n_shingles[:, None])
    return fingerprint_bytes.view("<i8").ravel()


def _with_components(
    fingerprints: DataFrame, max_distance: int, blocks: int | None
) -> DataFrame:
    """Add ``component_id`` and the component's ``root`` fingerprint (null for singletons)."""
    by_fingerprint = fingerprints.groupBy("fingerprint")
    nodes = materialize(
        by_fingerprint.agg(F.min("doc_id").alias("first_id"), count("*").alias("n"))
    )
    edges = find_hamming_edges(
        nodes, max_distance, blocks or choose_block_count(nodes.count())
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    nodes_with_roots = nodes.join(broadcast_if_small(roots), "fingerprint", "left")
    non_singletons = nodes_with_roots.filter(
        col("root").isNotNull() | (col("n") > 1)
    ).select("fingerprint", "first_id", coalesce("root", "fingerprint").alias("root"))
    component_ids = non_singletons.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = skew_safe_join(
        non_singletons.drop("first_id"), component_ids, ["root"], ["fingerprint"]
    )
    joined = skew_safe_join(
        fingerprints, component_lookup, ["fingerprint"], ["doc_id"], "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _tile_skewed_anchors(replicas: DataFrame) -> DataFrame:
    """Split skewed anchors into grids so each (indexed, probe) pair shares exactly one ``tile``."""
    grid_sizes = replicas.groupBy("anchor").agg(
        ceil(count_if("resides") / TILE_RESIDENTS).alias("height"),
        ceil(count_if(~col("resides")) / TILE_VISITORS).alias("width"),
    )
    skewed_anchors = materialize(grid_sizes.filter(greatest("height", "width") > 1))
    height, width = (greatest(col(name), lit(1)) for name in ("height", "width"))
    salt = xxhash64("fingerprint")
    row_tiles = sequence(
        pmod(salt, height) * width, (pmod(salt, height) + 1) * width - 1
    )
    column_tiles = sequence(pmod(salt, width), height * width - 1, width)
    tiles = when(col("resides"), row_tiles).otherwise(column_tiles)
    with_grid_sizes = replicas.join(
        broadcast_if_small(skewed_anchors), "anchor", "left"
    )
    return with_grid_sizes.select(*replicas.columns, explode(tiles).alias("tile"))


def _iter_neighbour_star_edges(
    fingerprints: np.ndarray, resides: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    indexed = fingerprints[resides]
    probes = fingerprints[~resides]
    batch_size = _COMPARISONS_PER_BATCH // (len(probes) + 1) + 1
    for start in range(0, len(indexed), batch_size):
        batch = indexed[start : start + batch_size]
        distances = np.bitwise_count((batch[:, None] ^ probes).view(np.uint64))
        matches = np.flatnonzero((distances > 0) & (distances <= max_distance))
        if len(matches):
            yield compute_star_edges(
                batch[matches // len(probes)], probes[matches % len(probes)]
            )
