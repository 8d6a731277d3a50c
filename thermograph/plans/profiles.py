"""A column profile that is kept current while a table grows by a year at a time.

Stored are, per delivered year and column, two counts and a sketch of the values. Counts add up and
sketches merge, so the profile of everything so far never needs the rows of an earlier year again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermograph.session import fresh_folder, join_path
from thermograph.sources.tables import RawTables

# Two to this power are a sketch's registers: estimates are about 0.8% off, and 5% is six times that.
SKETCH_BITS = 14
STORED = "column_name string, position int, row_count bigint, filled bigint, sketch binary, year int"


def deliver(rows: DataFrame, folder: str, date: str = "dt") -> None:
    """Bring the profile in ``folder`` up to date with the rows of one or more whole years.

    A year that is delivered again replaces what was stored for it.
    """
    counts = [F.struct(F.count(f"`{c}`").alias("filled"), F.hll_sketch_agg(F.col(f"`{c}`").cast("string"), SKETCH_BITS).alias("sketch")).alias(f"_{i}") for i, c in enumerate(rows.columns)]
    by_year = rows.groupBy(F.year(date).alias("year")).agg(F.count(F.lit(1)).alias("row_count"), *counts)
    each = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.col(f"_{i}").alias("found")) for i, c in enumerate(rows.columns)]
    profile = by_year.select("year", "row_count", F.inline(F.array(*each))).select("column_name", "position", "row_count", "found.filled", "found.sketch", "year")
    profile.repartition("year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(folder)


def profile_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """The profile after each year: ``year``, ``column_name``, ``row_count``, ``filled`` and ``approx_distinct``, all of the rows so far."""
    so_far = Window.partitionBy("position", "column_name").orderBy("year")
    stored = spark.read.schema(STORED).parquet(folder)
    return stored.select(
        "year",
        "column_name",
        F.sum("row_count").over(so_far).alias("row_count"),
        F.sum("filled").over(so_far).alias("filled"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("approx_distinct"),
    )


def incremental_profile(spark: SparkSession, folder: str, single_years: int = 3) -> DataFrame:
    """Profile the city readings as they arrive: the years up to now together, then the last ones year by year."""
    readings = RawTables(spark, folder).city_temps
    stored = join_path(fresh_folder(spark, "incremental_profile"), "city_temps")
    last = readings.agg(F.max(F.year("dt"))).first()[0]
    if last is None:
        return spark.createDataFrame([], "year int, column_name string, row_count bigint, filled bigint, approx_distinct bigint")
    first_single = last - single_years + 1
    deliver(readings.where(F.col("dt") < F.make_date(F.lit(first_single), F.lit(1), F.lit(1))), stored)
    for year in range(first_single, last + 1):
        begin, end = (F.make_date(F.lit(y), F.lit(1), F.lit(1)) for y in (year, year + 1))
        deliver(readings.where((F.col("dt") >= begin) & (F.col("dt") < end)), stored)
    return profile_by_delivery(spark, stored)
