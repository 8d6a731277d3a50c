"""Grouped questions over the modeled and clean tables, and the views that publish them.

Each ``*_all`` function returns every group in the published order (the body of the view); the
named query returns its first rows. Views are session views over the same plan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.functions.columns import as_date
from thermograph.plans.cleaning import best_city_rows, clean_city_df, clean_country_df, clean_state_df
from thermograph.plans.modeling import model_country_df, model_global_month_df, model_state_df
from thermograph.schemas import DEFAULT_CUTOFF, TEMP, UNCERTAINTY
from thermograph.sources.tables import RawTables

TOP_ROWS = 12


def state_global_max(spark: SparkSession, folder: str, k: int = TOP_ROWS) -> DataFrame:
    """Per (month, state): max state temperature beside the global land average; first ``k`` by date, state."""
    raw = RawTables(spark, folder)
    s = model_state_df(raw.state_temps).alias("s")
    g = model_global_month_df(raw.global_temps).select("dt", "LandAverageTemperature").alias("g")
    return (
        s.join(g, F.col("s.dt") == F.col("g.dt"))
        .groupBy(F.col("s.dt").alias("Date"), F.col("s.State").alias("State"))
        .agg(F.max(f"s.{TEMP}").alias("StateTemp"), F.max("g.LandAverageTemperature").alias("GlobalTemp"))
        .orderBy("Date", "State")
        .limit(k)
    )


def state_country_avg(spark: SparkSession, folder: str, k: int = TOP_ROWS) -> DataFrame:
    """Per (month, state): mean state and own-country temperatures; first ``k`` by date."""
    raw = RawTables(spark, folder)
    s = model_state_df(raw.state_temps).alias("s")
    c = model_country_df(raw.country_temps).alias("c")
    return (
        s.join(c, (F.col("s.dt") == F.col("c.dt")) & (F.col("s.Country") == F.col("c.Country")))
        .groupBy(F.col("s.dt").alias("Date"), F.col("s.State").alias("State"))
        .agg(F.avg(f"s.{TEMP}").alias("AvgStateTemp"), F.avg(f"c.{TEMP}").alias("AvgCountryTemp"))
        .orderBy("Date", "State")
        .limit(k)
    )


def coldest_city_country_avg(
    spark: SparkSession, folder: str, k: int = TOP_ROWS, cutoff: _dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Per (city, country, month): mean clean city and country temperatures; the ``k`` coldest.

    Both sides are averaged before they meet. The clean city rows lie by city and month already, so only the join moves
    them. The major flag plays no part.
    """
    raw = RawTables(spark, folder)
    city = best_city_rows(raw.city_temps, cutoff).groupBy("City", "dt", "Country").agg(F.avg(TEMP).alias("CityTemp"))
    country = clean_country_df(raw.country_temps, cutoff).groupBy("Country", "dt").agg(F.avg(TEMP).alias("CountryTemp"))
    return (
        city.join(country, ["Country", "dt"])
        .select("City", "CityTemp", "CountryTemp", "Country", F.col("dt").alias("RecordingDate"))
        .orderBy("CityTemp", "RecordingDate", "City", "Country")
        .limit(k)
    )


def major_city_avg_all(city_clean: DataFrame) -> DataFrame:
    """Per (City, dt) of clean rows with a temperature, groups with any major flag; ordered by date."""
    return (
        city_clean.where(F.col(TEMP).isNotNull())
        .groupBy("City", F.col("dt").alias("Date"))
        .agg(
            F.avg(TEMP).alias("AvgTemp"),
            F.avg(UNCERTAINTY).alias("AvgTempUncertainty"),
            F.min("major_city").alias("__flag"),
        )
        .where(F.col("__flag") == 1)
        .drop("__flag")
        .orderBy("Date", "City")
    )


def major_city_avg(
    spark: SparkSession, folder: str, k: int = TOP_ROWS, cutoff: _dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Major-city readings per (city, month), earliest first; publishes view v_Major_City_Temperature.

    Only readings under the name of a major city can be flagged, so the others are left out before the cleaning.
    """
    raw = RawTables(spark, folder)
    names = raw.major_city_temps.select("City").distinct()
    readings = raw.city_temps.join(F.broadcast(names), "City", "left_semi")
    everything = major_city_avg_all(clean_city_df(readings, raw.major_city_temps, cutoff))
    everything.createOrReplaceTempView("v_Major_City_Temperature")
    return everything.limit(k)


def global_land_range_all(global_month: DataFrame) -> DataFrame:
    """Months with land average, max and min all known, by land average; the view body."""
    return (
        global_month.where(
            F.col("LandAverageTemperature").isNotNull()
            & F.col("LandMaxTemperature").isNotNull()
            & F.col("LandMinTemperature").isNotNull()
        )
        .groupBy(F.col("dt").alias("Date"), F.col("LandAverageTemperature").alias("AvgLandTemp"))
        .agg(
            F.max("LandMaxTemperature").alias("AvgLandMaxTemp"),
            F.min("LandMinTemperature").alias("AvgLandMinTemp"),
        )
        .orderBy("AvgLandTemp", "Date")
    )


def global_land_range(spark: SparkSession, folder: str, k: int = TOP_ROWS) -> DataFrame:
    """The ``k`` months with the lowest land average among fully measured months.

    Publishes view v_Global_Land_Temperature_Variations with all such months.
    """
    everything = global_land_range_all(model_global_month_df(RawTables(spark, folder).global_temps))
    everything.createOrReplaceTempView("v_Global_Land_Temperature_Variations")
    return everything.limit(k)


def recent_state_max(
    spark: SparkSession,
    folder: str,
    since: _dt.date | str = _dt.date(1999, 12, 31),
    cutoff: _dt.date | str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Clean state readings after ``since`` per (month, state, country): max temperature and uncertainty.

    The group filter on ``max(dt)`` equals a filter on ``dt`` (a grouping column), so it is applied
    before grouping and reaches the Parquet scan.
    """
    state = clean_state_df(RawTables(spark, folder).state_temps, cutoff)
    return (
        state.where(F.col("dt") > F.lit(as_date(since)))
        .groupBy(F.col("dt").alias("Date"), "State", "Country")
        .agg(F.max(TEMP).alias("AvgTemp"), F.max(UNCERTAINTY).alias("AvgTempUncertainty"))
        .orderBy("Date", "State", "Country")
    )
