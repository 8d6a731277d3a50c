"""Exploration of the raw (staging) tables: filters, group means, distinct values and rankings.

These read the raw tables as loaded, repeats and NULLs included. String comparisons are exact.
Results carry a total order (the stated order, then the remaining output columns) so that a run is
reproducible; listings that keep repeated rows are sorted with :func:`order_with_copies`, so that a
large group of identical rows does not land in one sort task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.functions.columns import as_date
from thermograph.operators.ordering import order_with_copies
from thermograph.schemas import FERTILITY_CODE, TEMP, UNCERTAINTY
from thermograph.sources.tables import RawTables


def city_mean_temp(spark: SparkSession, folder: str, countries: Sequence[str] = ("Meridonia",)) -> DataFrame:
    """Mean temperature of each (City, Country) in ``countries``, ascending by the mean, NULLs first."""
    city = RawTables(spark, folder).city_temps
    return (
        city.where(F.col("Country").isin(list(countries)))
        .groupBy("City", "Country")
        .agg(F.avg(TEMP).alias("TotalAvg"))
        .orderBy(F.col("TotalAvg").asc_nulls_first(), "City", "Country")
    )


def country_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct non-NULL Country values in the raw country readings."""
    country = RawTables(spark, folder).country_temps
    return country.agg(F.count_distinct("Country").alias("num_countries"))


def warm_country_months(spark: SparkSession, folder: str, threshold: float = 15.0) -> DataFrame:
    """Country readings with temperature above ``threshold``, warmest first, repeats kept."""
    country = RawTables(spark, folder).country_temps
    warm = country.where(F.col(TEMP) > F.lit(threshold)).select("dt", "Country", TEMP)
    return order_with_copies(warm, [F.col(TEMP).desc()])


def uncertain_major_readings(spark: SparkSession, folder: str, threshold: float = 1.0) -> DataFrame:
    """Major-city readings with uncertainty above ``threshold``, most uncertain first."""
    major = RawTables(spark, folder).major_city_temps
    uncertain = major.where(F.col(UNCERTAINTY) > F.lit(threshold)).select("dt", UNCERTAINTY, "City")
    return order_with_copies(uncertain, [F.col(UNCERTAINTY).desc()])


def state_mean_uncertainty(spark: SparkSession, folder: str, country: str = "Meridonia") -> DataFrame:
    """Mean uncertainty of each state of ``country``, ascending by the mean, NULLs first."""
    state = RawTables(spark, folder).state_temps
    return (
        state.where(F.col("Country") == F.lit(country))
        .groupBy("State", "Country")
        .agg(F.avg(UNCERTAINTY).alias("TemperatureUncertainty"))
        .select("TemperatureUncertainty", "State", "Country")
        .orderBy(F.col("TemperatureUncertainty").asc_nulls_first(), "State")
    )


def states_of_country(spark: SparkSession, folder: str, country: str = "Meridonia") -> DataFrame:
    """Distinct states recorded for ``country``."""
    state = RawTables(spark, folder).state_temps
    return state.where(F.col("Country") == F.lit(country)).select("State").distinct()


def global_temps_since(
    spark: SparkSession, folder: str, start: _dt.date | str = _dt.date(1830, 1, 1)
) -> DataFrame:
    """Global land and land-and-ocean averages from ``start`` on, by land average, NULLs first."""
    glob = RawTables(spark, folder).global_temps
    return (
        glob.where(F.col("dt") >= F.lit(as_date(start)))
        .select("dt", "LandAverageTemperature", "LandAndOceanAverageTemperature")
        .orderBy(F.col("LandAverageTemperature").asc_nulls_first(), "dt")
    )


def indicator_ranking(
    spark: SparkSession, folder: str, metric_code: str = FERTILITY_CODE, year_column: str = "yr_1972"
) -> DataFrame:
    """Countries by one indicator's value in one year, highest first, rows without a value last."""
    ind = RawTables(spark, folder).country_indicators
    return (
        ind.where(F.col("metricCode") == F.lit(metric_code))
        .select("countryName", "metric", year_column)
        .orderBy(F.col(year_column).desc_nulls_last(), "countryName", "metric")
    )


def preview_table(spark: SparkSession, folder: str, table: str = "city_temps", n: int = 10) -> DataFrame:
    """A few arbitrary, unchanged rows of a raw table, to inspect it by eye."""
    return RawTables(spark, folder).table(table).limit(n)
