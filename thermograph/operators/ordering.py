"""Totally ordered output that stays balanced when many rows are exact copies of each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_with_copies(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``df`` sorted by ``order``, then by every column, repeats kept, without hot sort keys.

    A global sort cuts the rows into ranges by their sort keys, and rows with equal keys always fall into the
    same range, so one task would sort all copies of a row. The place where a row was read is therefore the last key.
    Rows must come from files by selections and filters alone: a task that runs again then reads them at the same places.
    """
    read_at = F.monotonically_increasing_id()
    columns = df.columns
    return df.withColumn("__read_at", read_at).orderBy(*order, *[F.col(c).asc_nulls_first() for c in columns], "__read_at").select(*columns)
