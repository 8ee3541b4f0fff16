"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing.

Document groups are assigned largest first, each to the shard whose residual capacity has the
highest weighted dot product with the group's demand. Groups are processed in tiers of decreasing
size. Each tier is hash-partitioned into lanes that run in parallel, each filling its share of the
capacity left by earlier tiers. Lanes do not coordinate, so enough groups are reserved for later
tiers to rebalance any overshoot, and the last tier runs as a single lane.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    floor,
    greatest,
    lit,
    log2,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
)

from slipwatch.functions.columns import ColumnOrName, as_column
from slipwatch.llm.corpus import doc_id, unpack_row
from slipwatch.llm.staging import materialize
from slipwatch.llm.text import null_to_empty, extract_words
from slipwatch.operators.joins import skew_safe_join
from slipwatch.operators.ranking import add_row_numbers

DIMENSIONS = ("size", "tokens", "rows")
DEFAULT_WEIGHTS = (1.0, 0.1, 0.001)

ROW_OVERHEAD_BYTES = 16
LANE_GROUPS = 20_000


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group_by: ColumnOrName = "text",
    tokens: ColumnOrName | None = None,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    columns: Sequence[ColumnOrName] = ("*",),
) -> DataFrame:
    """Return ``columns`` with each row's ``size``, ``shard`` and ``slot`` (index within the shard).

    A row's size is its text's UTF-8 bytes plus ``ROW_OVERHEAD_BYTES``. ``tokens`` defaults to the
    word count. ``weights`` sets the importance of bytes, tokens and rows; the default favours
    bytes. Rows with the same ``group_by`` value are co-located, so a group above the target shard
    size produces an oversized shard, and the other shards are balanced among themselves. Slots are
    consecutive from 0 and ordered by a hash of the id, which spreads out duplicate texts.

    Null texts and group keys are treated as empty, and null token counts as 0. Duplicate rows each
    get a slot. If there are more shards than groups, the extra shards are empty. Existing ``size``,
    ``shard`` and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    n_tokens = size(extract_words("text")) if tokens is None else as_column(tokens)
    sized_docs = materialize(
        docs.select(
            struct(*columns).alias("row"),
            doc_id(),
            unhex(sha2(null_to_empty(group_by), 256)).alias("group"),
            (
                octet_length(null_to_empty("text")).cast("bigint") + ROW_OVERHEAD_BYTES
            ).alias("size"),
            coalesce(n_tokens.cast("bigint"), lit(0)).alias("tokens"),
            lit(1).alias("rows"),
        )
    )
    assignments = _assign_groups_to_shards(
        materialize(sized_docs.groupBy("group").agg(*_sum_dimensions())),
        n_shards,
        weights,
    )
    sharded_docs = skew_safe_join(sized_docs, assignments, ["group"], ["doc_id"])
    sort_keys = [xxhash64("doc_id"), "doc_id", "group"]
    numbered = add_row_numbers(sharded_docs, sort_keys, by=["shard"], name="number")
    output_columns = {
        "size": col("size"),
        "shard": col("shard"),
        "slot": col("number") - 1,
    }
    return unpack_row(numbered, output_columns)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def place_by_dot_product(
    demands: np.ndarray, room: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Greedily assign each row of ``demands`` to a shard and return the shard indices.

    ``room`` is the available capacity of each shard. Ties go to the lowest shard index.
    """
    residuals = room.copy()
    assignments = np.empty(len(demands), np.int32)
    for group in np.argsort(-(demands**2 @ weights), kind="stable"):
        assignments[group] = shard = np.argmax(residuals @ (weights * demands[group]))
        residuals[shard] -= demands[group]
    return assignments


def _sum_dimensions() -> list[Column]:
    return [F.sum(name).alias(name) for name in DIMENSIONS]


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, weights: Sequence[float]
) -> DataFrame:
    """Map each ``group`` to a ``shard``, collecting only per-band and per-shard aggregates."""
    target_load = (
        np.maximum([total or 0 for total in groups.agg(*_sum_dimensions()).first()], 1)
        / n_shards
    )
    scaled_weights = np.array(weights) / target_load**2
    banded_groups = groups.withColumn("band", _load_band(target_load))

    assignments = groups.limit(0).select("group", lit(0).alias("shard"))
    loads = np.zeros((n_shards, len(DIMENSIONS)))
    for tier, n_lanes, demand in _iter_tiers(banded_groups, n_shards):
        shares = _water_filling_shares(loads, demand)
        tier_assignments = materialize(
            _assign_groups_by_lane(tier, n_lanes, shares, scaled_weights)
        )
        for shard, *load in (
            tier_assignments.groupBy("shard").agg(*_sum_dimensions()).collect()
        ):
            loads[shard] += load
        assignments = assignments.unionByName(tier_assignments.select("group", "shard"))
    return assignments


def _load_band(target_load: np.ndarray) -> Column:
    """Bucket groups into bands by the log2 of their largest fraction of the target shard load.

    A hash splits each log2 bucket into bands holding 1/2, 1/4, ... of its groups, so that a tier
    boundary can fall between groups of equal size. There are at most 64 buckets of 33 bands each.
    """
    shares = (
        col(name) / float(target) for name, target in zip(DIMENSIONS, target_load)
    )
    return 33 * floor(log2(greatest(*shares))) + floor(log2(crc32("group") + 1))


def _iter_tiers(
    banded_groups: DataFrame, n_shards: int
) -> Iterator[tuple[DataFrame, int, np.ndarray]]:
    """Yield the groups, lane count and total demand of each tier of bands, highest bands first.

    A lane can overshoot a shard by about its largest group, and all lanes can hit the same shard.
    A tier must therefore fit in one lane, or reserve enough demand to add that much to every shard.
    """
    maxima = (F.max(name) for name in DIMENSIONS)
    band_stats = banded_groups.groupBy("band").agg(
        count("*"), *_sum_dimensions(), *maxima
    )
    pending = np.array(sorted(band_stats.collect(), reverse=True))
    while len(pending):
        bands, counts = pending[:, :2].T
        demands, max_demands = np.hsplit(pending[:, 2:].astype(float), 2)
        cum_demands = demands.cumsum(axis=0)
        n_lanes = counts.cumsum() // max(LANE_GROUPS, 50 * n_shards) + 1
        overshoot = n_lanes[:, None] * np.maximum.accumulate(max_demands)
        is_valid_split = (n_lanes == 1) | (
            n_shards * overshoot <= cum_demands[-1] - cum_demands
        ).all(axis=1)
        last_index = max(np.flatnonzero(is_valid_split), default=0)
        tier = banded_groups.filter(
            col("band").between(int(bands[last_index]), int(bands[0]))
        )
        yield tier, int(n_lanes[last_index]), cum_demands[last_index]
        pending = pending[last_index + 1 :]


def _water_filling_shares(loads: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Return each shard's fraction of ``demand``, chosen to equalize the least-loaded shards."""
    n_filled = np.arange(1, len(loads) + 1)[:, None]
    water_level = ((demand + np.sort(loads, axis=0).cumsum(axis=0)) / n_filled).min(
        axis=0
    )
    return np.maximum(water_level - loads, 0) / np.maximum(demand, 1)


def _assign_groups_by_lane(
    groups: DataFrame, n_lanes: int, shares: np.ndarray, weights: np.ndarray
) -> DataFrame:
    def assign_lane_groups(key: tuple[pa.Scalar, ...], lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("group").select(["group", *DIMENSIONS])
        demands = np.column_stack(
            [lane[name].to_numpy() for name in DIMENSIONS]
        ).astype(float)
        # Permute the shard order per lane so that remainders do not accumulate on the same shards.
        shard_order = (
            np.random.default_rng(key[0].as_py())
            .permutation(len(shares))
            .astype(np.int32)
        )
        assignments = place_by_dot_product(
            demands, shares[shard_order] * demands.sum(axis=0), weights
        )
        return lane.append_column("shard", pa.array(shard_order[assignments]))

    lanes = groups.withColumn("lane", pmod(xxhash64("group"), lit(n_lanes))).groupBy(
        "lane"
    )
    return lanes.applyInArrow(
        assign_lane_groups,
        "group binary, size bigint, tokens bigint, rows bigint, shard int",
    )
