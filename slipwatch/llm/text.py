"""Column expressions for text and word spans."""

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from slipwatch.functions.columns import ColumnOrName, as_column

WHITE_SPACE = " \t\n\v\f\r"


def null_to_empty(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string."""
    return coalesce(as_column(text).cast("string"), lit(""))


def to_regex_class(characters: Iterable[str]) -> str:
    """Escape ASCII characters for use in a regex character class.

    Characters are listed individually so that Java can match them with a single table lookup.
    """
    return "".join(f"\\x{ord(character):02X}" for character in characters)


def extract_words(text: ColumnOrName, separators: str = WHITE_SPACE) -> Column:
    """Split text on ``separators`` into non-empty words. Null yields an empty array."""
    return array_remove(
        split(null_to_empty(text), f"[{to_regex_class(separators)}]+"), ""
    )


def count_characters(text: Column, characters: str) -> Column:
    """Count occurrences of the given ASCII ``characters`` in the text."""
    remaining = regexp_replace(text, f"[{to_regex_class(characters)}]", "")
    return octet_length(text) - octet_length(remaining)


def lower_ascii(word: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII strings use Spark's much faster ``lower``."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == length(word), lower(word)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even when used inside array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def merge_spans(starts: Column, width: int) -> Column:
    """Merge fixed-``width`` spans into ``(start, stop)`` structs. ``starts`` must be ascending."""

    def merge(sorted_starts: Column) -> Column:
        def has_gap(offset: int) -> Callable[[Column, Column], Column]:
            return lambda start, index: coalesce(
                F.abs(get(sorted_starts, index + offset) - start) > width, lit(True)
            )

        return zip_with(
            F.filter(sorted_starts, has_gap(-1)),
            F.filter(sorted_starts, has_gap(1)),
            lambda first, last: struct(
                first.alias("start"), (last + width).alias("stop")
            ),
        )

    return let(starts, merge)


def count_covered_words(spans: Column) -> Column:
    """Count the words covered by ``spans``, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["stop"] - span["start"],
    )
