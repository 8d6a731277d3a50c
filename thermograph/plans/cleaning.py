"""Clean tables: the cutoff, one row per (dt, City), and the four long indicator tables.

``*_df`` functions are pure; the jobs write the table (replacing earlier contents) and, for the
temperature tables, dump the job's stages as JSON lines under a folder named by the run time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermograph.functions.columns import ordered_struct
from thermograph.operators.cleaning import after_cutoff, first_per_key, merge_first_per_key, unpivot_years
from thermograph.plans.modeling import (
    CITY_COLUMNS,
    flag_major,
    major_city_keys,
    model_city_df,
    model_country_df,
    model_state_df,
    subject_wide_df,
)
from thermograph.schemas import (
    CLEAN_CITY_SCHEMA,
    COUNTRY_SCHEMA,
    DEFAULT_CUTOFF,
    LONG_SCHEMA,
    STATE_SCHEMA,
    TEMP,
    UNCERTAINTY,
)
from thermograph.session import fresh_folder, join_path, run_id
from thermograph.sources.tables import RawTables
from thermograph.sources.warehouse import Warehouse, snapshot_stages, working_warehouse

# Order that decides which reading survives for a (dt, City) shared by several rows (namesakes in
# other countries, or late corrections): the first by these columns, ascending, NULLs last.
CITY_FIRST_ROW_ORDER = ["Country", "Latitude", "Longitude", TEMP, UNCERTAINTY, "major_city"]
# The city comes first, so that Spark sorts and sends a city's months one after the other. Its repeated names then take
# little room on the way; in order of the month, every row names another city.
CITY_KEY = ["City", "dt"]


def best_city_rows(city_rows: DataFrame, cutoff: _dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Readings with a temperature after ``cutoff``, one per (dt, City), before the major flag.

    The flag is a function of (dt, City) alone, so it cannot change which row of a key comes first
    and is attached after the reduction (see :func:`clean_city_df`).
    """
    rows = after_cutoff(city_rows.where(F.col(TEMP).isNotNull()), cutoff)
    return first_per_key(rows.select(*CITY_COLUMNS), CITY_KEY, CITY_FIRST_ROW_ORDER[:-1])


def clean_city_df(
    city_temps: DataFrame, major_city_temps: DataFrame, cutoff: _dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """The clean city table: modeled city rows after ``cutoff``, one whole row per (dt, City).

    Plan: filtered scan (cutoff and NULL test pushed into Parquet), one exchange on (City, dt), ``min``,
    then the major flag joined on the same keys (only the small major-city key set moves).
    """
    return flag_major(best_city_rows(city_temps, cutoff), major_city_temps)


def clean_country_df(country_temps: DataFrame, cutoff: _dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Modeled country rows strictly after ``cutoff``; one row per (dt, Country)."""
    return after_cutoff(model_country_df(country_temps), cutoff)


def clean_state_df(state_temps: DataFrame, cutoff: _dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Modeled state rows strictly after ``cutoff``; one row per (dt, State)."""
    return after_cutoff(model_state_df(state_temps), cutoff)


def subject_long_df(country_indicators: DataFrame, subject: str) -> DataFrame:
    """One row per (country, metric, reported year) of ``subject``'s wide rows."""
    return unpivot_years(subject_wide_df(country_indicators, subject))


# --- jobs ---------------------------------------------------------------------------------------

CLEAN_NAMESPACE = "clean"


def _workspace(spark: SparkSession, warehouse: Warehouse | None, label: str) -> Warehouse:
    return warehouse if warehouse is not None else working_warehouse(spark, label)


def keyed_records(df: DataFrame, keys: list[str]) -> DataFrame:
    """The keyed stage of the city job, ``(key, record)`` per row, sorted by key within each file.

    Rows are not collected per key: a key holding a large share of the rows would otherwise become
    one huge record built by one task.
    """
    return df.select(F.struct(*keys).alias("key"), F.struct(*df.columns).alias("record")).sortWithinPartitions("key")


# The clean city table is partitioned by calendar year, so that a merge of new readings rewrites
# only the years it touches (dynamic partition overwrite) instead of the whole table.
CITY_CLEAN_PARTITION = "year"
# A record of two hundred years then has about a million readings in a year's slice.
ROWS_PER_SLICE = 200_000_000


def write_city_clean(warehouse: Warehouse, rows: DataFrame, table: str = "city_clean") -> str:
    """Replace the clean city table with ``rows`` (one per (dt, City)), partitioned by year."""
    typed = rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_CITY_SCHEMA.fields])
    return _store_city_clean(warehouse, rebalance_by_year(typed.withColumn(CITY_CLEAN_PARTITION, F.year("dt"))), table)


def _store_city_clean(warehouse: Warehouse, laid_out: DataFrame, table: str) -> str:
    for merge in _waiting_merges(warehouse, table):  # the new contents supersede them
        _mark_applied(warehouse, table, merge)
    return warehouse.replace_table_as(laid_out, CLEAN_NAMESPACE, table, [CITY_CLEAN_PARTITION])


def clean_city_by_year(
    city_temps: DataFrame, major_city_temps: DataFrame, cutoff: _dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """The rows of :func:`clean_city_df` with their year, laid out for the year-partitioned write.

    Readings and major-city months move once, by year, and meet in the same groups. The years of a large table are
    cut into slices by city, so that none is too large for a task.
    """
    slices = city_temps.count() // ROWS_PER_SLICE + 1
    readings = after_cutoff(city_temps.where(F.col(TEMP).isNotNull()), cutoff).select(*CITY_COLUMNS, F.lit(None).cast("bigint").alias("major_city"))
    majors = after_cutoff(major_city_temps.where(F.col("City").isNotNull()), cutoff).select(*CITY_KEY, F.lit(1).cast("bigint").alias("major_city"))
    both = readings.unionByName(majors, allowMissingColumns=True).withColumns(
        {CITY_CLEAN_PARTITION: F.year("dt"), "__slice": F.pmod(F.hash("City"), F.lit(slices))}
    )
    place = [CITY_CLEAN_PARTITION, "__slice"]
    order = CITY_FIRST_ROW_ORDER[:-1]
    first = F.min(F.when(F.col("major_city").isNull(), ordered_struct(order, nullable=order)))
    chosen = both.repartition(*place).groupBy(*place, *CITY_KEY).agg(first.alias("__first"), F.max("major_city").alias("major_city"))
    columns = [F.col(c) if c in CITY_KEY else F.col(f"__first.{c}").alias(c) for c in CITY_COLUMNS]
    return chosen.where("__first IS NOT NULL").select(*columns, "major_city", CITY_CLEAN_PARTITION)


def write_cleaned_city(
    warehouse: Warehouse, city_temps: DataFrame, major_city_temps: DataFrame, cutoff: _dt.date | str = DEFAULT_CUTOFF, table: str = "city_clean"
) -> str:
    """Clean raw city readings and replace the clean city table with them."""
    return _store_city_clean(warehouse, clean_city_by_year(city_temps, major_city_temps, cutoff), table)


def rebalance_by_year(rows: DataFrame) -> DataFrame:
    """Lay rows out by year before a year-partitioned write (the ``rebalance`` hint).

    Rows are hash-partitioned by year, then adaptive execution splits a year holding far more rows
    than the advisory partition size into several tasks and coalesces small years together. The
    table gets about one file per year instead of one per task for every year, no task holds an
    oversized year, and no sampling pass over the input is needed.

    The write sorts by year in any case. Within a year a city's months lie together, which makes the files smaller.
    """
    return rows.hint("rebalance", CITY_CLEAN_PARTITION).sortWithinPartitions(CITY_CLEAN_PARTITION, *CITY_KEY)


def read_city_clean(warehouse: Warehouse, table: str = "city_clean") -> DataFrame:
    """The clean city table with its declared columns (the partition column dropped)."""
    return _read_city_clean_partitioned(warehouse, table).select(*[f.name for f in CLEAN_CITY_SCHEMA.fields])


def _read_city_clean_partitioned(warehouse: Warehouse, table: str) -> DataFrame:
    """The stored clean city rows with their year; no rows when the table does not exist yet."""
    stored = _stored_city_clean(warehouse, table)
    if stored is None:
        schema = T.StructType(CLEAN_CITY_SCHEMA.fields + [T.StructField(CITY_CLEAN_PARTITION, T.IntegerType())])
        return warehouse.spark.createDataFrame([], schema)
    return stored


def _stored_city_clean(warehouse: Warehouse, table: str) -> DataFrame | None:
    """The stored clean city rows with their year, or None when the table does not exist yet."""
    if not warehouse.exists(CLEAN_NAMESPACE, table):
        return None
    schema = T.StructType(CLEAN_CITY_SCHEMA.fields + [T.StructField(CITY_CLEAN_PARTITION, T.IntegerType())])
    return warehouse.spark.read.schema(schema).parquet(warehouse.path(CLEAN_NAMESPACE, table))


def _merges(warehouse: Warehouse, table: str):
    """The file system and the folder in which merges of the table wait until they are in place."""
    path = warehouse.spark._jvm.org.apache.hadoop.fs.Path(join_path(warehouse.root, CLEAN_NAMESPACE, f"_{table}_merges"))
    return path.getFileSystem(warehouse.spark._jsc.hadoopConfiguration()), path


def _waiting_merges(warehouse: Warehouse, table: str) -> list:
    """Merges that were written in full but may not have reached the table, because their run stopped."""
    files, folder = _merges(warehouse, table)
    found = [status.getPath() for status in files.listStatus(folder)] if files.exists(folder) else []
    has = lambda path, name: files.exists(warehouse.spark._jvm.org.apache.hadoop.fs.Path(path, name))
    return sorted((p for p in found if has(p, "_SUCCESS") and not has(p, "_APPLIED")), key=lambda p: p.getName())


def _mark_applied(warehouse: Warehouse, table: str, merge) -> None:
    files, _ = _merges(warehouse, table)
    files.create(warehouse.spark._jvm.org.apache.hadoop.fs.Path(merge, "_APPLIED"), True).close()


def _apply_merge(warehouse: Warehouse, table: str, merge: str) -> None:
    """Put the merged years in the place of the table's."""
    rows = warehouse.spark.read.parquet(merge)
    target = warehouse.path(CLEAN_NAMESPACE, table)
    laid_out = rebalance_by_year(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    laid_out.partitionBy(CITY_CLEAN_PARTITION).parquet(target)


def finish_merges(warehouse: Warehouse, table: str = "city_clean") -> None:
    """Complete merges whose run stopped while it replaced the table's years."""
    for merge in _waiting_merges(warehouse, table):
        _apply_merge(warehouse, table, merge.toString())
        _mark_applied(warehouse, table, merge)


def ensure_city_clean(warehouse: Warehouse, table: str = "city_clean") -> str:
    """Create an empty clean city table if none exists yet (an existing one is left as it is)."""
    spark = warehouse.spark
    empty = spark.createDataFrame([], CLEAN_CITY_SCHEMA).withColumn(CITY_CLEAN_PARTITION, F.year("dt"))
    warehouse.create_namespace(CLEAN_NAMESPACE)
    target = warehouse.path(CLEAN_NAMESPACE, table)
    empty.write.mode("ignore").partitionBy(CITY_CLEAN_PARTITION).parquet(target)
    return target


def with_new_readings(
    clean: DataFrame, city_rows: DataFrame, major_city_temps: DataFrame, cutoff: _dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """The clean city rows after raw ``city_rows`` have arrived: one row per (dt, City) by the first-row rule.

    Both meet in one exchange, before the new readings are cleaned or flagged. A row that stays keeps its major flag;
    one that arrived, also as a copy of a row in place, is flagged by ``major_city_temps``.
    """
    arrived = after_cutoff(city_rows.where(F.col(TEMP).isNotNull()), cutoff).select(
        *CITY_COLUMNS, F.lit(None).cast("bigint").alias("major_city"), F.lit(False).alias("__stayed")
    )
    order = [*CITY_FIRST_ROW_ORDER, "__stayed"]
    first = merge_first_per_key(clean.withColumn("__stayed", F.lit(True)), arrived, CITY_KEY, order)
    flags = major_city_keys(major_city_temps).withColumnRenamed("major_city", "__flag")
    flag = F.coalesce("major_city", F.when(~F.col("__stayed"), F.col("__flag")))
    return first.join(flags, CITY_KEY, "left").select(*CITY_COLUMNS, flag.alias("major_city"))


def merge_city_clean(
    spark: SparkSession,
    warehouse: Warehouse,
    city_rows: DataFrame,
    major_city_temps: DataFrame,
    cutoff: _dt.date | str = DEFAULT_CUTOFF,
    table: str = "city_clean",
) -> None:
    """Merge new city readings into the clean city table so that it equals a full rebuild.

    The batch (after cutoff and NULL test) is combined with the stored rows of the years it touches by
    the same first-row rule: new keys are inserted and a kept row is replaced when a better one
    arrives. Merging the same batch again changes nothing.

    The merged years are first written in full beside the table and only then replace its own. A
    run that stops in between loses nothing: the next merge puts them in place before it begins.
    """
    finish_merges(warehouse, table)
    # The years the batch touches: a bounded set (at most one value per calendar year of the
    # record), read from the dt column alone.
    touched = after_cutoff(city_rows.where(F.col(TEMP).isNotNull()).select("dt"), cutoff)
    years = [r[0] for r in touched.select(F.year("dt")).distinct().collect()]
    if not years:
        return
    stored = _stored_city_clean(warehouse, table)
    if stored is None:
        write_cleaned_city(warehouse, city_rows, major_city_temps, cutoff, table)
        return
    touched_years = stored.where(F.col(CITY_CLEAN_PARTITION).isin(years)).drop(CITY_CLEAN_PARTITION)
    merged = with_new_readings(touched_years, city_rows, major_city_temps, cutoff)
    files, folder = _merges(warehouse, table)
    merge = spark._jvm.org.apache.hadoop.fs.Path(folder, run_id())
    merged.withColumn(CITY_CLEAN_PARTITION, F.year("dt")).write.parquet(merge.toString())
    _apply_merge(warehouse, table, merge.toString())
    files.delete(merge, True)  # made above, and now part of the table
    warehouse.register(CLEAN_NAMESPACE, table)


def clean_city_job(
    spark: SparkSession,
    city_temps: DataFrame,
    major_city_temps: DataFrame,
    warehouse: Warehouse,
    cutoff: _dt.date | str = DEFAULT_CUTOFF,
    table: str = "city_clean",
    snapshots: bool = True,
) -> DataFrame:
    """Clean the city readings, write ``table`` (replacing it) and dump the stages; return the table.

    Without snapshots the table is computed straight from the raw readings (one exchange, by year). With snapshots the modeled rows feed several outputs, so they are written once to
    the shared working folder, and the output stage is dumped from the written table.
    """
    if not snapshots:
        write_cleaned_city(warehouse, city_temps, major_city_temps, cutoff, table)
        return read_city_clean(warehouse, table)
    modeled = written_once(model_city_df(city_temps, major_city_temps), table)
    filtered = after_cutoff(modeled, cutoff)
    write_city_clean(warehouse, first_per_key(filtered, CITY_KEY, CITY_FIRST_ROW_ORDER), table)
    output = read_city_clean(warehouse, table)
    stages = {"input": modeled, "filtered": filtered, "grouped": keyed_records(filtered, ["dt", "City"]), "output": output}
    snapshot_stages(stages, join_path(warehouse.root, "snapshots", table))
    return output


def written_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared working folder and read back, so several outputs don't recompute it."""
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _simple_clean_job(modeled: DataFrame, warehouse: Warehouse, cutoff: _dt.date | str, table: str, schema) -> DataFrame:
    modeled = written_once(modeled, table)
    warehouse.write_typed_table(after_cutoff(modeled, cutoff), CLEAN_NAMESPACE, table, schema)
    output = warehouse.table(CLEAN_NAMESPACE, table)
    snapshot_stages({"input": modeled, "output": output}, join_path(warehouse.root, "snapshots", table))
    return output


def clean_country_job(country_temps: DataFrame, warehouse: Warehouse, cutoff: _dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Clean the country readings, write ``country_clean`` (replacing it) and dump the stages; return the table."""
    return _simple_clean_job(model_country_df(country_temps), warehouse, cutoff, "country_clean", COUNTRY_SCHEMA)


def clean_state_job(state_temps: DataFrame, warehouse: Warehouse, cutoff: _dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Clean the state readings, write ``state_clean`` (replacing it) and dump the stages; return the table."""
    return _simple_clean_job(model_state_df(state_temps), warehouse, cutoff, "state_clean", STATE_SCHEMA)


def clean_city(spark: SparkSession, folder: str, cutoff: _dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Drop city readings on or before ``cutoff``, keep one reading per (dt, City); write city_clean."""
    raw = RawTables(spark, folder)
    wh = _workspace(spark, None, "clean_city")
    return clean_city_job(spark, raw.city_temps, raw.major_city_temps, wh, cutoff)


def clean_country(spark: SparkSession, folder: str, cutoff: _dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Drop country readings on or before ``cutoff``; write country_clean."""
    return clean_country_job(RawTables(spark, folder).country_temps, _workspace(spark, None, "clean_country"), cutoff)


def clean_state(spark: SparkSession, folder: str, cutoff: _dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Drop state readings on or before ``cutoff``; write state_clean."""
    return clean_state_job(RawTables(spark, folder).state_temps, _workspace(spark, None, "clean_state"), cutoff)


def subject_long_job(country_indicators: DataFrame, subject: str, warehouse: Warehouse) -> DataFrame:
    """Write ``<subject>_wide`` and ``<subject>_long`` (replacing both); return the long table.

    The long table is unpivoted from the written wide table, so the subset filter runs once.
    """
    warehouse.replace_table_as(subject_wide_df(country_indicators, subject), "modeled", f"{subject}_wide")
    wide = warehouse.table("modeled", f"{subject}_wide")
    warehouse.write_typed_table(unpivot_years(wide), CLEAN_NAMESPACE, f"{subject}_long", LONG_SCHEMA)
    return warehouse.table(CLEAN_NAMESPACE, f"{subject}_long")


def _long(spark: SparkSession, folder: str, subject: str) -> DataFrame:
    wh = _workspace(spark, None, f"{subject}_long")
    return subject_long_job(RawTables(spark, folder).country_indicators, subject, wh)


def health_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the health subject to one row per country, metric and reported year; write it."""
    return _long(spark, folder, "health")


def life_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the life subject to one row per country, metric and reported year; write it."""
    return _long(spark, folder, "life")


def population_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the population subject to one row per country, metric and reported year; write it."""
    return _long(spark, folder, "population")


def urban_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the urban subject to one row per country, metric and reported year; write it."""
    return _long(spark, folder, "urban")
