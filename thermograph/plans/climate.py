"""Climate summaries over the clean tables: yearly means, warming trends, quantiles, key collisions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermograph.plans.cleaning import clean_city_df, clean_country_df, clean_state_df
from thermograph.plans.modeling import city_readings_df, model_global_month_df
from thermograph.schemas import DEFAULT_CUTOFF, TEMP, UNCERTAINTY
from thermograph.sources.tables import RawTables

# Relative rank error of the quantile sketch is 1 / accuracy; 1,000 keeps each returned value's
# rank within 0.001 * n of the exact rank.
QUANTILE_ACCURACY = 1_000


def country_yearly_mean_temp(
    spark: SparkSession, folder: str, cutoff: _dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Yearly mean temperature per country with the number of months behind it (1 to 12)."""
    country = clean_country_df(RawTables(spark, folder).country_temps, cutoff)
    return country.groupBy("Country", F.year("dt").alias("year")).agg(
        F.avg(TEMP).alias("avg_temp"), F.count(F.lit(1)).alias("months")
    )


def city_warming_trend(
    spark: SparkSession, folder: str, cutoff: _dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Per (City, Country): least-squares trend (degrees per century) of complete yearly means.

    Only calendar years with all 12 months count. Both steps are algebraic aggregates (count, mean,
    and the regression sums), so each combines map-side and no group is ever gathered in one place.
    """
    raw = RawTables(spark, folder)
    city = clean_city_df(raw.city_temps, raw.major_city_temps, cutoff)
    yearly = (
        city.groupBy("City", "Country", F.year("dt").alias("year"))
        .agg(F.avg(TEMP).alias("yearly_mean"), F.count(F.lit(1)).alias("months"))
        .where(F.col("months") == 12)
    )
    return _yearly_trend(yearly, ["City", "Country"])


def approx_country_temp_quantiles(
    spark: SparkSession, folder: str, cutoff: _dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of monthly temperature per country.

    ``percentile_approx`` keeps a mergeable sketch per country, so a country with a large share of
    the rows is summarised map-side and only sketches are shuffled. Returned values are actual
    readings of the country.
    """
    country = clean_country_df(RawTables(spark, folder).country_temps, cutoff)
    q = F.percentile_approx(TEMP, [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return country.groupBy("Country").agg(F.count(F.lit(1)).alias("months"), q.alias("__q")).select(
        "Country",
        "months",
        F.col("__q")[0].alias("p10"),
        F.col("__q")[1].alias("p50"),
        F.col("__q")[2].alias("p90"),
    )


def city_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Modeled city keys (dt, City) held by two or more distinct rows, with their number of countries.

    ``countries`` of 1 means corrections of one place; more means namesakes in other countries. The readings move once, by key.
    """
    raw = RawTables(spark, folder)
    city = city_readings_df(raw.city_temps.repartition("City", "dt"))
    per_country = city.groupBy("dt", "City", "Country").agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_country.groupBy("dt", "City")
        .agg(F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("countries"))
        .where(F.col("rows") >= 2)
    )


def _yearly_trend(yearly: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: number of full years, first and last, and 100 x the OLS slope (NULL below 2 years)."""
    trend = yearly.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("full_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.regr_slope("yearly_mean", F.col("year").cast("double")).alias("__slope"),
    )
    return trend.select(
        *keys,
        "full_years",
        "first_year",
        "last_year",
        F.when(F.col("full_years") >= 2, F.col("__slope") * 100).alias("slope_per_century"),
    )


def country_warming_trend(
    spark: SparkSession, folder: str, cutoff: _dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Per country: least-squares trend (degrees per century) of complete yearly means of the clean table."""
    country = clean_country_df(RawTables(spark, folder).country_temps, cutoff)
    yearly = (
        country.groupBy("Country", F.year("dt").alias("year"))
        .agg(F.avg(TEMP).alias("yearly_mean"), F.count(F.lit(1)).alias("months"))
        .where(F.col("months") == 12)
    )
    return _yearly_trend(yearly, ["Country"])


def state_yearly_mean_temp(
    spark: SparkSession, folder: str, cutoff: _dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Yearly mean temperature per (State, Country) of the clean state table, with its number of months."""
    state = clean_state_df(RawTables(spark, folder).state_temps, cutoff)
    return state.groupBy("State", "Country", F.year("dt").alias("year")).agg(
        F.avg(TEMP).alias("avg_temp"), F.count(F.lit(1)).alias("months")
    )


# Base period of the global anomaly, inclusive.
ANOMALY_BASE_YEARS = (1951, 1980)


def global_yearly_anomaly(
    spark: SparkSession, folder: str, base_years: tuple[int, int] = ANOMALY_BASE_YEARS
) -> DataFrame:
    """Per complete year of the global month table: mean land temperature and its anomaly.

    The anomaly is the year's mean minus the mean of the yearly means of the base years (complete
    years only); NULL when the base period has no complete year.
    """
    yearly = (
        model_global_month_df(RawTables(spark, folder).global_temps)
        .groupBy(F.year("dt").alias("year"))
        .agg(F.avg("LandAverageTemperature").alias("land_mean"), F.count(F.lit(1)).alias("months"))
        .where(F.col("months") == 12)
    )
    first, last = base_years
    base = yearly.where(F.col("year").between(first, last)).agg(F.avg("land_mean")).scalar()
    return yearly.select("year", "land_mean", (F.col("land_mean") - base).alias("anomaly"), "months")


def major_city_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Major-city readings that disagree with the city file, to reconcile the two sources.

    Each distinct major-city reading (City, Country, dt) is compared with the city file's readings
    of the same City, Country and dt: ``city_readings`` counts them, and the reading is listed
    when there is none, or when no city reading has exactly the same temperature and uncertainty
    (NULL equal to NULL). ``closest_difference`` is the smallest absolute temperature difference
    to a city reading (NULL when either temperature is missing).
    """
    raw = RawTables(spark, folder)
    keys = ["City", "Country", "dt"]
    major = raw.major_city_temps.select(*keys, TEMP, UNCERTAINTY).distinct().alias("m")
    city = raw.city_temps.select(*keys, TEMP, UNCERTAINTY).alias("c")
    same_place = [F.col(f"m.{k}") == F.col(f"c.{k}") for k in keys]
    condition = same_place[0] & same_place[1] & same_place[2]
    paired = major.join(city, condition, "left")
    same_values = F.col(f"m.{TEMP}").eqNullSafe(F.col(f"c.{TEMP}")) & F.col(f"m.{UNCERTAINTY}").eqNullSafe(
        F.col(f"c.{UNCERTAINTY}")
    )
    summary = paired.groupBy(
        *[F.col(f"m.{k}").alias(k) for k in keys],
        F.col(f"m.{TEMP}").alias("major_temp"),
        F.col(f"m.{UNCERTAINTY}").alias("major_uncertainty"),
    ).agg(
        F.count(F.col("c.City")).alias("city_readings"),
        F.max(F.when(same_values & F.col("c.City").isNotNull(), 1).otherwise(0)).alias("__exact"),
        F.min(F.abs(F.col(f"m.{TEMP}") - F.col(f"c.{TEMP}"))).alias("closest_difference"),
    )
    return summary.where(F.col("__exact") == 0).drop("__exact")


def decade_country_ranking(
    spark: SparkSession, folder: str, cutoff: _dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Per decade, countries ranked by their mean clean monthly temperature (1 = warmest).

    Readings are first reduced to one row per (decade, country); the ranking window then sees one
    row per country of a decade, a set bounded by the number of countries, not by data volume.
    """
    country = clean_country_df(RawTables(spark, folder).country_temps, cutoff)
    per_decade = country.groupBy((F.floor(F.year("dt") / 10) * 10).cast("int").alias("decade"), "Country").agg(
        F.avg(TEMP).alias("avg_temp"), F.count(F.lit(1)).alias("months")
    )
    by_warmth = Window.partitionBy("decade").orderBy(F.col("avg_temp").desc())
    return per_decade.withColumn("rank", F.rank().over(by_warmth))
