"""General-purpose helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat, greatest, least, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty iterable evaluates to true."""
    return reduce(and_, conditions, lit(True))


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~as_column(left).eqNullSafe(as_column(right))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value.isNotNull(), greatest(lit(low), least(value, lit(high))))


def conditional_array(cases: Iterable[tuple[Column, Column]]) -> Column:
    """Build an array of the values whose condition is true.

    Unlike ``array_compact``, this supports codegen.
    """
    return concat(
        *(
            when(condition, array(value)).otherwise(array())
            for condition, value in cases
        )
    )
