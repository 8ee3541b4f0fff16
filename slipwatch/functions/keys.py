"""Keys, row hashes and text normalization for identifying and comparing order lines."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, translate, trim, xxhash64

from slipwatch.functions.columns import ColumnOrName, all_of
from slipwatch.schema import KEY_FIELDS

# The printable ASCII characters, and their full-width forms U+FF01 to U+FF5E.
_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))


def line_key(columns: Iterable[str] = KEY_FIELDS) -> Column:
    """Build an order line's composite key as a string, such as ``SO1_3``.

    A null line number is rendered as ``nan``. A null order number makes the whole key null, so all
    such rows share one key.
    """
    prefix, *other_parts = (col(name).cast("string") for name in columns)
    suffixes = [concat(lit("_"), coalesce(part, lit("nan"))) for part in other_parts]
    return concat(prefix, *suffixes)


def has_full_key() -> Column:
    """Return true when both the order number and the line number are non-null."""
    return all_of(col(name).isNotNull() for name in KEY_FIELDS)


def row_hash(columns: Iterable[str]) -> Column:
    """Compute a 64-bit hash of the columns and their null flags, since ``xxhash64`` skips nulls."""
    return xxhash64(
        *(part for name in columns for part in (col(name), col(name).isNull()))
    )


def normalize_text(text: ColumnOrName) -> Column:
    """Convert full-width characters to ASCII, trim spaces and uppercase ASCII letters only."""
    half_width = trim(translate(text, _FULL_WIDTH, _ASCII))
    return translate(half_width, string.ascii_lowercase, string.ascii_uppercase)
