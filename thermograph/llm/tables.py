"""Small steps shared by the operators of this package: stored intermediate tables and ordered totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.session import fresh_folder

# Rows that one task orders when totals are kept within large groups.
ROWS_PER_BUCKET = 50_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back, so later steps don't recompute it.

    The files outlive lost executors. They stay in the folder that ``spark.checkpoint.dir`` names,
    under ``thermograph/<label>``, until the cluster's own clean-up of that folder.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def whole_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """``columns`` beside ``row``, a struct of all columns of ``df``, so that no names can clash."""
    return df.select(F.struct("*").alias("row"), *[c.alias(n) for n, c in columns.items()])


def with_results(df: DataFrame, found: Column, names: Sequence[str]) -> DataFrame:
    """``df`` with the fields ``names`` of the struct ``found`` as columns, in place of its own with such names."""
    own = [F.col("row")[c].alias(c) for c in df.columns if c not in names]
    return whole_rows(df, found=found).select(*own, *[F.col("found")[n].alias(n) for n in names])


def running_totals(df: DataFrame, group: str, order: Sequence[Column], totals: dict[str, Column], rows: int) -> DataFrame:
    """Adds, for each name in ``totals``, the sum of that column over all earlier rows of the group.

    "Earlier" follows a fixed pseudo-random order by a hash of ``order``. A group may hold any share
    of the rows: it is cut into buckets by hash, only the buckets' sums are added up in order, and
    each bucket is ordered by a task of its own. ``rows`` is the number of rows of ``df``, which
    sets the number of buckets. Rows that agree in all of ``order`` must be interchangeable.
    """
    buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    keyed = df.withColumn("_hash", F.xxhash64(*order)).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    sums = keyed.groupBy(group, "_bucket").agg(*[F.sum(c).alias(f"_sum_{n}") for n, c in totals.items()])
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col(group).alias("_group"),
        F.col("_bucket").alias("_start_bucket"),
        *[F.coalesce(F.sum(f"_sum_{n}").over(before), F.lit(0)).alias(f"_start_{n}") for n in totals],
    )
    within = Window.partitionBy(group, "_bucket").orderBy("_hash", *order).rowsBetween(Window.unboundedPreceding, -1)
    inner = keyed.select("*", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"_inner_{n}") for n, c in totals.items()])
    joined = inner.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_start_bucket")))
    return joined.select(*[F.col(c) for c in df.columns], *[(F.col(f"_inner_{n}") + F.col(f"_start_{n}")).alias(n) for n in totals])


def numbered(df: DataFrame, order: Sequence[Column], label: str) -> DataFrame:
    """``df`` with ``position``, each row's place from 0 when all rows are sorted by ``order``.

    Every task sorts one range of the rows. Only the ranges' row counts, as many as there are shuffle
    partitions, are added up in one place.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Spark's generated ids hold the task's number above 33 bits and the row's place in the task below.
    placed = stored(sorted_rows.withColumn("_at", F.monotonically_increasing_id()), label)
    ranges = placed.groupBy(F.shiftright("_at", 33).alias("_range")).agg(F.count(F.lit(1)).alias("_rows"))
    starts = ranges.select("_range", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_start"))
    joined = placed.join(F.broadcast(starts), F.shiftright("_at", 33) == F.col("_range"))
    return joined.select(*df.columns, (F.col("_start") + F.col("_at").bitwiseAND(F.lit(2**33 - 1))).alias("position"))
