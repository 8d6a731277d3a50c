"""Cleaning operators: date cutoff, one row per key, and the wide-to-long year unpivot."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions.columns import after_date, ordered_struct, year_label_to_date
from thermograph.schemas import DEFAULT_CUTOFF, INDICATOR_ID_COLUMNS, YEAR_COLUMNS


def after_cutoff(df: DataFrame, cutoff: _dt.date | str = DEFAULT_CUTOFF, column: str = "dt") -> DataFrame:
    """Keep rows whose ``column`` is strictly after ``cutoff``; the filter reaches the Parquet scan."""
    return df.where(after_date(column, cutoff))


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    nullable: Sequence[str] | None = None,
) -> DataFrame:
    """One whole row per ``keys``: the row that comes first by ``order`` ascending, NULLs last.

    Columns outside ``keys`` and ``order`` act as final tie-breakers, so the choice never depends on
    input order or partitioning. Implemented as ``min`` of an ordered struct, taken after the rows have moved by key:
    nearly all keys differ, so combining rows before they move would only sort them once more, in tasks as large as the
    input's files make them. A key's rows are read one after the other, so many copies of a row fill no memory.
    Every output row is an input row unchanged, and running it twice gives the same rows.
    """
    keys = list(keys)
    columns = df.columns
    rest = [c for c in columns if c not in keys and c not in order]
    if nullable is None:
        nullable = [f.name for f in df.schema.fields if f.nullable]
    best = ordered_struct(order, nullable=nullable, rest=rest)
    return df.repartition(*keys).groupBy(*keys).agg(F.min(best).alias("__first")).select(
        *[F.col(c) if c in keys else F.col(f"__first.{c}").alias(c) for c in columns]
    )


def merge_first_per_key(
    existing: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    nullable: Sequence[str] | None = None,
) -> DataFrame:
    """Merge ``batch`` into ``existing`` (already one row per key) by the same first-row rule.

    A new key is inserted; a kept row is replaced when the batch holds a row that comes first.
    Because the rule is a minimum, merging is order-independent and merging a batch twice changes
    nothing.
    """
    batch = batch.select(*existing.columns)
    return first_per_key(existing.unionByName(batch), keys, order, nullable)


def unpivot_years(
    df: DataFrame,
    id_columns: Sequence[str] = INDICATOR_ID_COLUMNS,
    year_columns: Sequence[str] = YEAR_COLUMNS,
    value_name: str = "statistic",
) -> DataFrame:
    """Wide yearly rows to one row per id and non-NULL year: ``dt`` (1 January), ids, value.

    Zero values stay; NULL cells give no row, so a row with every year NULL vanishes. Columns not
    listed (such as a spare trailing column) are never read.
    """
    long = df.unpivot(list(id_columns), list(year_columns), "__year", value_name)
    return long.where(F.col(value_name).isNotNull()).select(
        year_label_to_date("__year").alias("dt"), *id_columns, value_name
    )
