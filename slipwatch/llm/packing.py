"""Packs document pieces into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, documents and attention cost. With attention masked at
document boundaries, that cost is the sum of the squared piece lengths. Pieces are assigned longest
first, each to the feasible sequence that would have the smallest weighted residual norm.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from slipwatch.llm.batches import Batches, rebatch_by_size
from slipwatch.llm.corpus import unpack_row, pack_row
from slipwatch.llm.tokens import tokenize_documents

PIECES_PER_POOL = 8192

_PIECES_PER_BATCH = 256


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one sequence.

    ``attention`` is a fraction of the attention cost of a single full-length piece. A piece that
    exceeds it gets its own sequence. ``weights`` apply to the squared residual fractions of tokens,
    documents and attention; by default the last two only break near ties.
    """

    tokens: int = 2048
    documents: int = 512
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)

    def __post_init__(self):
        if min(self.tokens, self.documents, self.attention) <= 0:
            raise ValueError("Every capacity must be positive")

    def limits(self) -> np.ndarray:
        """Return the token, document and attention limits as integers."""
        return np.array(
            [self.tokens, self.documents, math.ceil(self.attention * self.tokens**2)]
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
    by_word: bool = False,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and pack the resulting pieces into sequences.

    Returns the ``tokenize_documents`` rows with an ``ids_crc32`` checksum, ``sequence_id`` and
    ``offset``.

    A null or empty text yields a piece containing only the end token. Rows with duplicate or null
    ids are all packed, and ties go to the earlier sequence. If ``keep_ids`` is false, token ids are
    dropped before the shuffle, producing a packing plan for a loader that does its own tokenizing.
    """
    pieces = tokenize_documents(docs, tokenizer_file, end_id, capacity.tokens, by_word)
    metadata_columns = [*pieces.drop("ids").columns, "ids_crc32"]
    token_columns = ["ids"] if keep_ids else []
    pieces = pieces.withColumn("ids_crc32", crc32("ids")).select(
        *metadata_columns, *token_columns
    )
    packed = pack_pieces(pieces, capacity, expected_pieces=docs.count())
    return packed.select(*metadata_columns, "sequence_id", "offset", *token_columns)


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    expected_pieces: int | None = None,
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and a contiguous, zero-based ``offset``.

    Pieces are hash-partitioned into pools of ``PIECES_PER_POOL``, which are packed independently.
    Each pool is a representative sample of the lengths, so little space is wasted outside its last
    sequence. The result is deterministic for the same rows and session settings, even on retries.

    Duplicate rows are all packed, a null length is treated as 0, and a length over the capacity
    raises an error. Other columns are preserved, except that existing ``sequence_id`` and
    ``offset`` columns are replaced. Pass ``expected_pieces`` to avoid a ``count()`` action.
    """
    n_pools = (
        pieces.count() if expected_pieces is None else expected_pieces
    ) // PIECES_PER_POOL + 1
    length = coalesce(col("length").cast("bigint"), lit(0))
    hashed = pieces.select(
        pack_row(), length.alias("length"), xxhash64("*").alias("draw")
    )
    partitioned = (
        hashed.repartition(pmod("draw", lit(n_pools)))
        .sortWithinPartitions("draw")
        .select("row", "length", monotonically_increasing_id().alias("serial"))
    )

    def pack_pool(pool: pa.Table) -> list[pa.RecordBatch]:
        sequences, offsets = pack_best_fit(pool["length"].to_numpy(), capacity)
        assignments = {"sequence_id": pool["serial"].take(sequences), "offset": offsets}
        return pa.table({"row": pool["row"], **assignments}).to_batches(
            _PIECES_PER_BATCH
        )

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from chain.from_iterable(
            map(pack_pool, rebatch_by_size(batches, PIECES_PER_POOL))
        )
        # Release unused Arrow memory, since the Python worker stays alive during later jobs.
        pa.default_memory_pool().release_unused()

    schema = (
        StructType([partitioned.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = partitioned.mapInArrow(pack_partition, schema)
    return unpack_row(packed, {name: col(name) for name in ("sequence_id", "offset")})


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and offset. Ties go to the earlier sequence."""
    if len(lengths) and not 0 <= lengths.min() <= lengths.max() <= capacity.tokens:
        raise ValueError(f"A piece must have 0 to {capacity.tokens} tokens")
    limits = capacity.limits()
    weights = np.array(capacity.weights) / limits.astype(float) ** 2
    demands = np.stack(
        [lengths, np.ones_like(lengths), np.minimum(lengths**2, limits[2])]
    )
    residuals = np.repeat(limits[:, None], len(lengths), axis=1)
    sequences = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    n_open = 0
    for piece in np.argsort(-lengths, kind="stable"):
        demand = demands[:, piece, None]
        candidates = np.flatnonzero((residuals[:, :n_open] >= demand).all(axis=0))
        if len(candidates):
            target = candidates[
                np.argmin(weights @ (residuals[:, candidates] - demand) ** 2.0)
            ]
        else:
            target, n_open = n_open, n_open + 1
        sequences[piece], offsets[piece] = (
            target,
            capacity.tokens - residuals[0, target],
        )
        residuals[:, target] -= demand[:, 0]
    return sequences, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, plus piece ``doc_ids`` and ``lengths``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
