"""Mixing sources to target weights, as a curriculum whose weights change during training.

Each source has a weight that moves from one value to another over the training run. Its integral
up to a time is how much of the source the run has used by then. A document's place in its source's
stream is a share of that demand; inverting the integral gives the time at which it is read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.llm.tables import running_totals, stored, whole_rows

# Weights at the begin and end of training, given in turn to the sources in order of their names.
# Their means are 5, 2 and 1: the first kind of source fades while the others grow.
SCHEDULE = ((6.0, 4.0), (1.5, 2.5), (0.5, 1.5))
BUDGET = 1.5
MOST_REPEATS = 2


def word_count(column: str) -> Column:
    @F.pandas_udf("bigint")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([len(t.encode().split()) if t else 0 for t in texts], dtype="int64")

    return counted(F.col(column))


def row_key(df: DataFrame) -> dict[str, Column]:
    """Two hashes over all columns, which together name a row; only equal rows share them."""
    return {"row_hash": F.xxhash64(*df.columns), "row_check": F.hash(*df.columns)}


def source_targets(sized: DataFrame, schedule: Sequence[tuple[float, float]] = SCHEDULE, budget: float = BUDGET) -> DataFrame:
    """Per ``source``: ``source_size``, ``target`` words, and its weights ``begin`` and ``end``.

    All sources share ``budget`` times the words of the corpus by mean weight. No target exceeds
    ``MOST_REPEATS`` times the source; what is cut off goes to the others by weight, until none is above.
    """
    spark = sized.sparkSession
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sizes.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex()
    begins, ends = zip(*schedule)
    rows = ranked.map(lambda x: (x[0][0], x[0][1], float(begins[x[1] % len(begins)]), float(ends[x[1] % len(ends)])))
    sources = stored(spark.createDataFrame(rows, "source string, source_size bigint, begin double, end double"), "sources")
    weight, most = (F.col("begin") + F.col("end")) / 2, F.col("source_size") * MOST_REPEATS
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * budget
    level = 0.0
    while True:
        full = most <= weight * F.lit(level)
        row = sources.agg(F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(weight))).first()
        following = (total - row[0]) / row[1] if row[1] else level
        if following <= level:
            return sources.withColumn("target", F.least(most.cast("double"), weight * F.lit(level)))
        level = following


def time_of(share: Column) -> Column:
    """The time, from 0 to 1, at which a source has met ``share`` of its demand.

    The weight is ``begin + (end - begin) t``, so the demand up to t is ``begin t + (end - begin) t² / 2``.
    """
    begin, slope = F.col("begin"), F.col("end") - F.col("begin")
    wanted = share * (F.col("begin") + F.col("end")) / 2
    return 2 * wanted / (begin + F.sqrt(F.greatest(begin * begin + 2 * slope * wanted, F.lit(0.0))))


def curriculum(
    df: DataFrame, schedule: Sequence[tuple[float, float]] = SCHEDULE, budget: float = BUDGET, id: str = "doc_id", source: str = "source", column: str = "text"
) -> DataFrame:
    """One row per row of ``df``: ``id``, ``row_hash``, ``row_check``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    A source is read in a fixed pseudo-random order, again from its start where its target exceeds
    it, and left exactly at its target: the last document may be taken in part. ``taken`` counts a
    document's words over all readings, ``positions`` their times from 0 to 1. Texts without words
    (null ones too) are read with their neighbours but count 0.
    """
    sized = df.select(
        F.col(id).alias("id"), *[c.alias(n) for n, c in row_key(df).items()], F.col(source).cast("string").alias("source"), word_count(column).alias("size")
    )
    sized = stored(sized, "sizes")
    placed = running_totals(sized, "source", [F.col("id"), F.col("row_hash"), F.col("row_check")], {"before": F.col("size")}, sized.count())
    targets = source_targets(sized, schedule, budget).withColumnRenamed("source", "_source")
    joined = placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    limit = F.round("target").cast("bigint")
    begins = [F.col("before") + k * F.col("source_size") for k in range(MOST_REPEATS)]
    parts = [F.greatest(F.lit(0), F.least(F.col("size"), limit - b)) for b in begins]
    times = F.array(*[F.when(b < limit, time_of(b / F.col("target"))) for b in begins])
    return joined.select(
        F.col("id").alias(id), "row_hash", "row_check", "source", "size", "source_size", "target", sum(parts, F.lit(0)).cast("bigint").alias("taken"), F.array_compact(times).alias("positions")
    )


def mixed(
    df: DataFrame, schedule: Sequence[tuple[float, float]] = SCHEDULE, budget: float = BUDGET, id: str = "doc_id", source: str = "source", column: str = "text"
) -> DataFrame:
    """The rows of ``df`` in training order, each as often as the curriculum reads it, with its own columns."""
    reads = curriculum(df, schedule, budget, id, source, column).select("row_hash", "row_check", F.explode("positions").alias("position"))
    keyed = whole_rows(df, **row_key(df)).dropDuplicates(["row_hash", "row_check"])
    return keyed.join(reads, ["row_hash", "row_check"]).orderBy("position", "row_hash").select("row.*")
