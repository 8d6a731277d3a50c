"""Previews of joins: a few rows without the work of the whole join."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of the first table whose key values a preview tries.
ROWS_TRIED = 100


def preview_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], join: Callable[[DataFrame, DataFrame], DataFrame], n: int
) -> DataFrame:
    """Any ``n`` rows of ``join(left, right)``, or all if it has fewer.

    The join is tried on the key values of a few rows of ``left`` alone, which Spark looks up in the files of both
    tables. Only if that gives too few rows is the whole join needed. ``join`` must pair rows that agree in
    ``keys``, and may drop repeats or rows of its own accord as long as it treats each key value by itself.
    """
    tried = left.select(*keys).limit(ROWS_TRIED).collect()
    held = reduce(Column.__and__, [F.col(key).isin(list({row[key] for row in tried} - {None})) for key in keys])
    few = lambda df: df.where(held)
    rows = join(few(left), few(right)).limit(n)
    found = rows.collect()
    return left.sparkSession.createDataFrame(found, rows.schema) if len(found) == n else join(left, right).limit(n)
