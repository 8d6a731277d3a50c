"""Modeled tables: readings with a value, each distinct row once, and the indicator subsets.

Pure DataFrame functions (the building blocks of every query) plus the jobs that write the modeled
tables. A modeled table keeps the source columns unchanged; only rows are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.functions.columns import exact_decimal
from thermograph.schemas import (
    CITY_SCHEMA,
    GLOBAL_DECIMAL_COLUMNS,
    SUBJECT_CODES,
    TEMP,
)
from thermograph.sources.tables import RawTables
from thermograph.sources.warehouse import Warehouse, working_warehouse

CITY_COLUMNS = [f.name for f in CITY_SCHEMA.fields]


def model_country_df(country_temps: DataFrame) -> DataFrame:
    """Country readings with a temperature, exact repeats once; (dt, Country) then identifies a row."""
    return country_temps.where(F.col(TEMP).isNotNull()).distinct()


def model_state_df(state_temps: DataFrame) -> DataFrame:
    """State readings with a temperature, exact repeats once; (dt, State) then identifies a row."""
    return state_temps.where(F.col(TEMP).isNotNull()).distinct()


def model_global_month_df(global_temps: DataFrame) -> DataFrame:
    """Months with a land average; the max, min and land-and-ocean pairs as decimal(38,9)."""
    return (
        global_temps.where(F.col("LandAverageTemperature").isNotNull())
        .select(
            "dt",
            "LandAverageTemperature",
            "LandAverageTemperatureUncertainty",
            *[exact_decimal(c) for c in GLOBAL_DECIMAL_COLUMNS],
        )
        .distinct()
    )


def major_city_keys(major_city_temps: DataFrame) -> DataFrame:
    """Distinct (City, dt) of the major-city file with the flag value 1."""
    return (
        major_city_temps.select("City", "dt")
        .distinct()
        .withColumn("major_city", F.lit(1).cast("bigint"))
    )


def flag_major(city_rows: DataFrame, major_city_temps: DataFrame) -> DataFrame:
    """Add ``major_city``: 1 when the major-city file has the same City and dt, else NULL (never 0).

    Country is not compared, so namesakes of a major city are flagged too. The flag depends only on
    (City, dt), so applying it after a (City, dt) aggregation reuses that aggregation's partitioning.
    """
    keys = major_city_keys(major_city_temps)
    return city_rows.join(keys, ["City", "dt"], "left").select(*CITY_COLUMNS, "major_city")


def city_readings_df(city_temps: DataFrame) -> DataFrame:
    """City readings with a temperature, exact repeats once: the modeled city table without its flag."""
    return city_temps.where(F.col(TEMP).isNotNull()).select(*CITY_COLUMNS).distinct()


def model_city_df(city_temps: DataFrame, major_city_temps: DataFrame) -> DataFrame:
    """City readings with a temperature, flagged as major, exact repeats once.

    The readings move once, by city and month, for the removal of repeats and for the flag. Copies of a row meet in one
    task, which keeps one of them as they arrive; on their way they take next to no room.
    """
    return flag_major(city_readings_df(city_temps.repartition("City", "dt")), major_city_temps)


def subject_wide_df(country_indicators: DataFrame, subject: str) -> DataFrame:
    """Indicator rows whose metricCode belongs to ``subject`` (exact match; subjects may overlap)."""
    return country_indicators.where(F.col("metricCode").isin(list(SUBJECT_CODES[subject])))


# --- jobs writing the modeled tables -----------------------------------------------------------

MODELED_NAMESPACE = "modeled"


def _written(spark: SparkSession, warehouse: Warehouse, df: DataFrame, table: str) -> DataFrame:
    warehouse.create_table_as(df, MODELED_NAMESPACE, table)
    return warehouse.table(MODELED_NAMESPACE, table)


def _warehouse(spark: SparkSession, warehouse: Warehouse | None, label: str) -> Warehouse:
    return warehouse if warehouse is not None else working_warehouse(spark, label)


def model_country(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and write the modeled country table (fails if it exists); return it."""
    wh = _warehouse(spark, warehouse, "model_country")
    return _written(spark, wh, model_country_df(RawTables(spark, folder).country_temps), "country")


def model_state(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and write the modeled state table (fails if it exists); return it."""
    wh = _warehouse(spark, warehouse, "model_state")
    return _written(spark, wh, model_state_df(RawTables(spark, folder).state_temps), "state")


def model_global_month(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and write the global month table (fails if it exists); return it."""
    wh = _warehouse(spark, warehouse, "model_global_month")
    return _written(spark, wh, model_global_month_df(RawTables(spark, folder).global_temps), "global_month")


def model_city(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and write the modeled city table (fails if it exists); return it."""
    wh = _warehouse(spark, warehouse, "model_city")
    raw = RawTables(spark, folder)
    return _written(spark, wh, model_city_df(raw.city_temps, raw.major_city_temps), "city")
