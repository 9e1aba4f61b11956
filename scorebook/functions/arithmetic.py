"""Arithmetic on columns: null handling, exactly rounded ratios and log-odds."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum of each column aliased to its original name, for combining partial sums."""
    return [F.sum(name).alias(name) for name in names]


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def all_not_null(*names: str) -> Column:
    """Check that all the given columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, [col(name).isNotNull() for name in names])


def null_to_zero(column: ColumnOrName) -> Column:
    return coalesce(column, lit(0))


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(column))


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, per: int = 1, places: int = 2
) -> Column:
    """Return ``per * numerator / denominator`` rounded half away from zero to ``places`` decimals.

    The numerator is any integer and the denominator a count; the result is null if the denominator is 0.
    Integer arithmetic avoids floating-point errors on ties: 23 wins in 160 matches is 14.38%, but
    ``23 / 160 * 100`` rounds to 14.37.
    """
    scale = 10**places
    dividend = as_column(numerator).cast("long")
    divisor = as_column(denominator).cast("long")
    offset = when(dividend < 0, -divisor).otherwise(divisor)
    return when(
        divisor != 0,
        call_function("div", dividend * (2 * per * scale) + offset, divisor * 2)
        / scale,
    )


def percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    return ratio(part, whole, per=100)


def sigmoid(score: Column) -> Column:
    return 1.0 / (1.0 + exp(-score))


def logit(probability: Column) -> Column:
    return log(probability / (1.0 - probability))
