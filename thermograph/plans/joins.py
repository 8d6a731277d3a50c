"""Join questions over the raw and modeled tables.

Previews ("any 12") join a few key values first and need the whole join only where these give too few
rows. Top-12 questions are planned as a per-partition top-k (``TakeOrderedAndProject``)
and carry a total order so ties are resolved the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.operators.joins import preview_join
from thermograph.plans.modeling import (
    city_readings_df,
    model_country_df,
    model_global_month_df,
    model_state_df,
)
from thermograph.schemas import TEMP, UNCERTAINTY
from thermograph.sources.tables import RawTables

PREVIEW_ROWS = 12
TOP_ROWS = 12
# City readings among which the hottest pairs are looked for first.
HOTTEST_TRIED = 1000


def raw_state_country_by_date(spark: SparkSession, folder: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Any ``n`` pairs of a state reading and a country reading of the same month (any country)."""
    raw = RawTables(spark, folder)

    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        l, r = left.alias("l"), right.where(F.col(TEMP).isNotNull()).alias("r")
        return l.join(r, F.col("l.dt") == F.col("r.dt")).select(
            F.col("l.dt").alias("Date"),
            F.col("l.State").alias("State"),
            F.col(f"l.{TEMP}").alias("StateTemp"),
            F.col(f"r.{TEMP}").alias("CountryTemp"),
        )

    return preview_join(raw.state_temps, raw.country_temps, ["dt"], pairs, n)


def raw_city_country_uncertainty(spark: SparkSession, folder: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Any ``n`` low-uncertainty city readings beside any reading of their country (left join)."""
    raw = RawTables(spark, folder)
    # Every city row gives a pair at least, so n of them are enough.
    l = raw.city_temps.where(F.col(UNCERTAINTY) < 1).select("City", "Country", UNCERTAINTY).limit(n).alias("l")
    r = raw.country_temps.select("Country", UNCERTAINTY).alias("r")
    return (
        l.join(r, F.col("l.Country") == F.col("r.Country"), "left")
        .select(
            F.col("l.City").alias("City"),
            F.col("r.Country").alias("Country"),
            F.col(f"l.{UNCERTAINTY}").alias("CityTempUncertainty"),
            F.col(f"r.{UNCERTAINTY}").alias("CountryTempUncertainty"),
        )
        .limit(n)
    )


def raw_hottest_major_cities(spark: SparkSession, folder: str, k: int = TOP_ROWS) -> DataFrame:
    """The ``k`` hottest major-city readings paired with a country reading of that month and country."""
    raw = RawTables(spark, folder)
    l = raw.major_city_temps.alias("l")
    r = raw.country_temps.where(F.col(TEMP).isNotNull()).alias("r")
    return (
        l.join(r, (F.col("l.dt") == F.col("r.dt")) & (F.col("l.Country") == F.col("r.Country")))
        .select(
            F.col("l.City").alias("City"),
            F.col(f"l.{TEMP}").alias("CityTemp"),
            F.col(f"r.{TEMP}").alias("CountryTemp"),
            F.col("r.Country").alias("Country"),
            F.col("l.dt").alias("RecordingDate"),
        )
        .orderBy(F.col("CityTemp").desc_nulls_last(), "City", "Country", "RecordingDate", "CountryTemp")
        .limit(k)
    )


def raw_coldest_major_cities(spark: SparkSession, folder: str, k: int = TOP_ROWS) -> DataFrame:
    """The ``k`` coldest major-city readings that also appear (same City and dt) in the city file."""
    raw = RawTables(spark, folder)
    l = raw.major_city_temps.where(F.col(TEMP).isNotNull()).select("City", "dt", TEMP).alias("l")
    r = raw.city_temps.select("City", "dt", TEMP).alias("r")
    return (
        l.join(r, (F.col("l.City") == F.col("r.City")) & (F.col("l.dt") == F.col("r.dt")))
        .select(
            F.col("l.City").alias("MajorCity_foundin_AllCities"),
            F.col(f"l.{TEMP}").alias("MajorCity_Data"),
            F.col(f"r.{TEMP}").alias("City_Data"),
            F.col("l.dt").alias("RecordingDate"),
        )
        .orderBy(
            F.col("MajorCity_Data").asc(),
            "MajorCity_foundin_AllCities",
            "RecordingDate",
            F.col("City_Data").asc_nulls_first(),
        )
        .limit(k)
    )


def raw_country_vs_global_max(spark: SparkSession, folder: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Any ``n`` country readings beside that month's global land maximum (double)."""
    raw = RawTables(spark, folder)
    l = raw.country_temps.where(F.col(TEMP).isNotNull()).alias("l")
    r = raw.global_temps.select("dt", "LandMaxTemperature").alias("r")
    return (
        l.join(r, F.col("l.dt") == F.col("r.dt"))
        .select(
            F.col("l.dt").alias("Date"),
            F.col("l.Country").alias("Country"),
            F.col(f"l.{TEMP}").alias("CountryTemp"),
            F.col("r.LandMaxTemperature").alias("LandMaxTemperature"),
        )
        .limit(n)
    )


def raw_state_vs_global(spark: SparkSession, folder: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Any ``n`` state readings beside that month's global land average."""
    raw = RawTables(spark, folder)
    l = raw.state_temps.where(F.col(TEMP).isNotNull()).alias("l")
    r = raw.global_temps.select("dt", "LandAverageTemperature").alias("r")
    return (
        l.join(r, F.col("l.dt") == F.col("r.dt"))
        .select(
            F.col("l.dt").alias("Date"),
            F.col("l.State").alias("State"),
            F.col(f"l.{TEMP}").alias("StateTemp"),
            F.col("r.LandAverageTemperature").alias("GlobalTemp"),
        )
        .limit(n)
    )


def state_vs_country(spark: SparkSession, folder: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Any ``n`` modeled state readings beside their own country's reading of the same month."""
    raw = RawTables(spark, folder)

    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        l, r = model_state_df(left).alias("l"), model_country_df(right).alias("r")
        return l.join(r, (F.col("l.dt") == F.col("r.dt")) & (F.col("l.Country") == F.col("r.Country"))).select(
            F.col("l.dt").alias("Date"),
            F.col("l.State").alias("State"),
            F.col(f"l.{TEMP}").alias("StateTemp"),
            F.col(f"r.{TEMP}").alias("CountryTemp"),
        )

    return preview_join(raw.state_temps, raw.country_temps, ["dt", "Country"], pairs, n)


def city_country_low_uncertainty(spark: SparkSession, folder: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Any ``n`` modeled city readings with uncertainty below 1 beside their country's same-month reading."""
    raw = RawTables(spark, folder)

    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        l, r = city_readings_df(left).alias("l"), model_country_df(right).alias("r")
        return l.join(r, (F.col("l.dt") == F.col("r.dt")) & (F.col("l.Country") == F.col("r.Country")), "left").select(
            F.col("l.City").alias("City"),
            F.col("r.Country").alias("Country"),
            F.col(f"l.{UNCERTAINTY}").alias("CityTempUncertainty"),
            F.col(f"r.{UNCERTAINTY}").alias("CountryTempUncertainty"),
        )

    return preview_join(raw.city_temps.where(F.col(UNCERTAINTY) < 1), raw.country_temps, ["dt", "Country"], pairs, n)


def hottest_cities(spark: SparkSession, folder: str, k: int = TOP_ROWS) -> DataFrame:
    """The ``k`` hottest modeled city readings that have their country's reading for that month.

    The hottest readings are tried first. Only if they give fewer than ``k`` pairs do all readings meet their countries'.
    """
    raw = RawTables(spark, folder)

    def hottest(city_temps: DataFrame) -> DataFrame:
        l = city_readings_df(city_temps).alias("l")
        r = model_country_df(raw.country_temps).alias("r")
        return (
            l.join(r, (F.col("l.dt") == F.col("r.dt")) & (F.col("l.Country") == F.col("r.Country")))
            .select(
                F.col("l.City").alias("City"),
                F.col(f"l.{TEMP}").alias("CityTemp"),
                F.col(f"r.{TEMP}").alias("CountryTemp"),
                F.col("r.Country").alias("Country"),
                F.col("l.dt").alias("RecordingDate"),
            )
            .orderBy(F.col("CityTemp").desc(), "City", "Country", "RecordingDate", "CountryTemp")
            .limit(k)
        )

    least = raw.city_temps.select(TEMP).orderBy(F.col(TEMP).desc_nulls_last()).limit(HOTTEST_TRIED).agg(F.min(TEMP)).first()[0]
    tried = hottest(raw.city_temps.where(F.col(TEMP) >= F.lit(least)))  # all that are as hot, so none is missed
    return tried if tried.count() == k else hottest(raw.city_temps)


def city_country_uncertainty(spark: SparkSession, folder: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Any ``n`` pairs of a modeled country reading and a city reading of that country and month."""
    raw = RawTables(spark, folder)

    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        l, r = model_country_df(left).alias("l"), city_readings_df(right).alias("r")
        return l.join(r, (F.col("l.dt") == F.col("r.dt")) & (F.col("l.Country") == F.col("r.Country"))).select(
            F.col("l.dt").alias("Date"),
            F.col("r.City").alias("City"),
            F.col("l.Country").alias("Country"),
            F.col(f"r.{UNCERTAINTY}").alias("AvgCityTempUncertainty"),
            F.col(f"l.{UNCERTAINTY}").alias("AvgCountryTempUncertainty"),
        )

    return preview_join(raw.country_temps, raw.city_temps, ["dt", "Country"], pairs, n)


def country_vs_global_max(spark: SparkSession, folder: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Any ``n`` modeled country readings beside that month's global land maximum as a decimal."""
    raw = RawTables(spark, folder)

    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        l, r = model_country_df(left).alias("l"), model_global_month_df(right).alias("r")
        return l.join(r, F.col("l.dt") == F.col("r.dt")).select(
            F.col("l.dt").alias("Date"),
            F.col("l.Country").alias("Country"),
            F.col(f"l.{TEMP}").alias("CountryTemp"),
            F.col("r.LandMaxTemperature").alias("LandMaxTemperature"),
        )

    return preview_join(raw.country_temps, raw.global_temps, ["dt"], pairs, n)


def state_vs_global(spark: SparkSession, folder: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Any ``n`` modeled state readings beside that month's global land average."""
    raw = RawTables(spark, folder)

    def pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        l, r = model_state_df(left).alias("l"), model_global_month_df(right).alias("r")
        return l.join(r, F.col("l.dt") == F.col("r.dt")).select(
            F.col("l.dt").alias("Date"),
            F.col("l.State").alias("State"),
            F.col(f"l.{TEMP}").alias("StateTemp"),
            F.col("r.LandAverageTemperature").alias("GlobalTemp"),
        )

    return preview_join(raw.state_temps, raw.global_temps, ["dt"], pairs, n)
