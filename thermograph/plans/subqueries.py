"""Questions that compare rows with one value computed over a subset (uncorrelated subqueries).

The compared value is a scalar subquery (``DataFrame.scalar()``): Spark computes it once, as its own
small aggregation job, and inlines it into the filter of the main scan. An empty subset yields
NULL, and a comparison with NULL keeps no rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.plans.cleaning import best_city_rows, clean_city_df, clean_country_df, clean_state_df, written_once
from thermograph.plans.modeling import model_global_month_df, model_state_df
from thermograph.schemas import DEFAULT_CUTOFF, TEMP, UNCERTAINTY
from thermograph.sources.tables import RawTables


def states_above_country_mean(
    spark: SparkSession, folder: str, country: str = "Meridonia", cutoff: _dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Clean state readings (any country) warmer than the mean of ``country``'s clean state readings."""
    state = clean_state_df(RawTables(spark, folder).state_temps, cutoff)
    mean = state.where(F.col("Country") == F.lit(country)).agg(F.avg(TEMP)).scalar()
    return state.where(F.col(TEMP) > mean).select("dt", TEMP)


def least_uncertain_cities(
    spark: SparkSession, folder: str, cutoff: _dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Clean city readings with the lowest uncertainty of all, beside every clean reading of their country.

    The join is on Country only, so each chosen city row meets every month of its country; only the
    few rows at the minimum take part.
    """
    raw = RawTables(spark, folder)
    # Cleaned and written once, for the minimum and for the rows at it. The major flag plays no part.
    city = written_once(best_city_rows(raw.city_temps, cutoff).select("dt", "City", "Country", UNCERTAINTY), "clean_uncertainties")
    l = city.where(F.col(UNCERTAINTY) == city.agg(F.min(UNCERTAINTY)).scalar()).alias("l")
    r = clean_country_df(raw.country_temps, cutoff).select("dt", "Country", UNCERTAINTY).alias("r")
    pairs = l.join(r, F.col("l.Country") == F.col("r.Country"), "left")
    # The months tell equal rows apart, so that no task has to sort all of them.
    return pairs.orderBy("l.City", "r.Country", f"r.{UNCERTAINTY}", "l.dt", "r.dt").select(
        F.col("l.City").alias("City"),
        F.col("r.Country").alias("Country"),
        F.col(f"l.{UNCERTAINTY}").alias("CityTempUncertainty"),
        F.col(f"r.{UNCERTAINTY}").alias("CountryTempUncertainty"),
    )


def more_uncertain_than_state_all(state: DataFrame, global_month: DataFrame, named_state: str) -> DataFrame:
    """Per (month, state), readings more uncertain than ``named_state``'s most uncertain one."""
    highest = state.where(F.col("State") == F.lit(named_state)).agg(F.max(UNCERTAINTY)).scalar()
    s = state.where(F.col(UNCERTAINTY) > highest).alias("s")
    g = global_month.select("dt", "LandAverageTemperature").alias("g")
    return (
        s.join(g, F.col("s.dt") == F.col("g.dt"))
        .groupBy(F.col("s.dt").alias("Date"), F.col("s.State").alias("State"))
        .agg(F.max(f"s.{TEMP}").alias("StateTemp"), F.max("g.LandAverageTemperature").alias("GlobalTemp"))
        .orderBy("Date", "State")
    )


def more_uncertain_than_state(spark: SparkSession, folder: str, state: str = "Sunarulto") -> DataFrame:
    """Readings more uncertain than one named state's most uncertain reading, beside the global average.

    Publishes view v_Higher_Uncertainty_than_Texas with the same rows.
    """
    raw = RawTables(spark, folder)
    result = more_uncertain_than_state_all(model_state_df(raw.state_temps), model_global_month_df(raw.global_temps), state)
    result.createOrReplaceTempView("v_Higher_Uncertainty_than_Texas")
    return result


def cities_above_country_max(
    spark: SparkSession, folder: str, country: str = "Meridonia", cutoff: _dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Clean city readings anywhere hotter than the hottest clean reading of ``country``."""
    raw = RawTables(spark, folder)
    hottest = clean_country_df(raw.country_temps, cutoff).where(F.col("Country") == F.lit(country)).agg(F.max(TEMP)).scalar()
    city = clean_city_df(raw.city_temps, raw.major_city_temps, cutoff)
    return city.where(F.col(TEMP) > hottest).select("City", TEMP, "Longitude", "Latitude")
