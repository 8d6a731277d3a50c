"""Column expressions.

All are built-in Spark expressions, so they stay inside whole-stage code generation and can be
pushed down to the Parquet scan where Spark supports it (date comparisons, ``IN`` lists).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermograph.schemas import EXACT_DECIMAL


def as_date(value: _dt.date | str) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def after_date(column: str, cutoff: _dt.date | str) -> Column:
    """``column > cutoff``, strictly: the cutoff date itself is dropped."""
    return F.col(column) > F.lit(as_date(cutoff))


def parse_iso_date(column: str | Column) -> Column:
    """ISO ``YYYY-MM-DD`` text to a date; under ANSI mode bad text fails the query."""
    col = F.col(column) if isinstance(column, str) else column
    return col.cast("date")


def exact_decimal(column: str) -> Column:
    """A double as ``decimal(38,9)``, rounded to 9 places (8.242 becomes 8.242000000)."""
    return F.col(column).cast(EXACT_DECIMAL).alias(column)


def year_label_to_date(column: str | Column) -> Column:
    """A year column label such as ``yr_1972`` to the date 1972-01-01."""
    col = F.col(column) if isinstance(column, str) else column
    return F.make_date(F.substring(col, 4, 4).cast("int"), F.lit(1), F.lit(1))


def ordered_struct(order: Sequence[str], nullable: Iterable[str] = (), rest: Sequence[str] = ()) -> Column:
    """A struct whose natural ordering is ``order`` ascending with NULLs last, then ``rest``.

    Spark orders NULL struct fields first, so every nullable field is preceded by its own
    ``isnull`` flag (``false`` sorts before ``true``). ``min`` of this struct over a group picks the
    row that comes first in that order, as a map-side combinable aggregate.
    """
    nullable = set(nullable)
    fields: list[Column] = []
    for name in list(order) + [c for c in rest if c not in order]:
        if name in nullable:
            fields.append(F.col(name).isNull().alias(f"__null_{name}"))
        fields.append(F.col(name).alias(name))
    return F.struct(*fields)


def correlation(left: str, right: str) -> Column:
    """Pearson correlation as an aggregate; NULL where either side is constant, for which ``corr`` fails in ANSI mode."""
    return F.try_divide(F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right))
