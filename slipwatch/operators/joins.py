"""Joins that broadcast based on measured size and fall back to skew-safe shuffles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from slipwatch.functions.columns import all_of
from slipwatch.session import checkpoint

BROADCAST_LIMIT_SETTING = "spark.slipwatch.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Target rows per salt bucket, and the maximum number of buckets per hot key.
ROWS_PER_SALT_BUCKET = 1_000
MAX_SALT_BUCKETS = 16_384

# At most this many keys are salted. Any other fits one bucket or has under 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000

# Bloom filter size in 64-bit words, which caps its table at 24 MiB.
BLOOM_WORDS = 1 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the broadcast limit.

    This scans ``df`` once, so checkpoint it first if it is expensive to compute.
    """
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    row_bytes = lit(8 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        dtype = field.dataType
        if isinstance(dtype, StringType | BinaryType) or not isinstance(
            dtype, AtomicType
        ):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= int(limit)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the broadcast limit; otherwise return it unchanged."""
    return broadcast(df) if fits_broadcast(df) else df


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match."""
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def bloom_anti_join(df: DataFrame, exclude_df: DataFrame, join_key: str) -> DataFrame:
    """Anti-join a DataFrame that is too expensive to shuffle in full.

    The excluded keys are broadcast if they fit. Otherwise a Bloom filter of them is broadcast, and
    only its possible matches go through an exact join.
    """
    exclude_df = checkpoint(exclude_df.select(join_key))
    if fits_broadcast(exclude_df):
        return df.join(broadcast(exclude_df), join_key, "left_anti")
    word_index = pmod(shiftright(xxhash64(join_key), 6), lit(BLOOM_WORDS))
    bit_mask = expr(f"shiftleft(1L, int(xxhash64(`{join_key}`) & 63))")
    bloom = exclude_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )
    unmatched, candidates = (
        df.join(broadcast(bloom), might_contain, how) for how in ("anti", "semi")
    )
    return unmatched.unionByName(candidates.join(exclude_df, join_key, "left_anti"))


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per key.

    A small lookup is broadcast. Otherwise both sides are shuffled: hot keys are salted with a hash
    of ``spread_by`` and their lookup rows are replicated to every salt bucket. Null keys match.
    """
    lookup_df = checkpoint(lookup_df)
    if fits_broadcast(lookup_df):
        return null_safe_join(df, broadcast(lookup_df), join_keys, how)
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in join_keys)
    )
    hot_keys = _find_hot_keys(df, key_hash)
    n_buckets = coalesce("_parts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(broadcast(hot_keys), key_hash == col("_key_hash"), "left")
        return joined.select(*side.columns, salt.alias("_salt"))

    salted_df = add_salt(df, pmod(xxhash64(*spread_by), n_buckets))
    replicated_lookup = add_salt(lookup_df, explode(sequence(lit(0), n_buckets - 1)))
    return null_safe_join(
        salted_df, replicated_lookup, [*join_keys, "_salt"], how
    ).drop("_salt")


def _find_hot_keys(df: DataFrame, key_hash: Column) -> DataFrame:
    """Return the hash and salt bucket count of each hot key.

    The result has at most ``MAX_HOT_KEYS`` rows, so it is safe to broadcast. A key whose hash
    collides with a hot key's is salted too, which is harmless.
    """
    key_counts = df.groupBy(key_hash.alias("_key_hash")).count()
    candidates = checkpoint(key_counts.filter(col("count") > ROWS_PER_SALT_BUCKET))
    total = candidates.agg(F.sum("count")).first()[0] or 0
    n_buckets = least(
        ceil(col("count") / ROWS_PER_SALT_BUCKET), lit(MAX_SALT_BUCKETS)
    ).alias("_parts")
    return candidates.filter(col("count") > total / MAX_HOT_KEYS).select(
        "_key_hash", n_buckets
    )
