"""Trial-run inputs: a few distinct rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from thermograph.session import work_root

# Rows read for each row of a sample.
ROWS_PER_SAMPLE = 20


def first_distinct_rows(df: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` distinct rows of ``df`` (all of them if it has fewer).

    Repeats are looked for among a few rows first, and in the whole table only if these are too much alike. The
    result is checkpointed (reliable storage), so later actions see the same rows.
    """
    work_root(df.sparkSession)
    few = df.limit(n * ROWS_PER_SAMPLE).distinct().limit(n).checkpoint(eager=True)
    return few if few.count() == n else df.distinct().limit(n).checkpoint(eager=True)
