"""Questions across the two subjects: yearly country indicators beside country temperatures.

The subjects meet only where an indicator's ``countryName`` equals a temperature ``Country``
exactly. Both sides are reduced before they meet: temperatures to one row per country (or per
country and year), indicators to one row per country and year. The join then moves a few rows per
country instead of every month times every year, and a country holding a large share of the
readings is reduced map-side like any other.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.functions.columns import correlation
from thermograph.operators.cleaning import unpivot_years
from thermograph.plans.cleaning import clean_country_df, subject_long_df
from thermograph.plans.modeling import model_global_month_df
from thermograph.schemas import (
    DEATH_RATE_CODE,
    DEATH_RATE_LABEL,
    DEFAULT_CUTOFF,
    LIFE_EXPECTANCY_CODE,
    MALE_SURVIVAL_LABEL,
    POPULATION_GROWTH_CODE,
    POPULATION_LABEL,
    SUBJECTS,
    TEMP,
    UNDERNOURISHED_CODE,
    URBAN_GROWTH_CODE,
)
from thermograph.sources.tables import RawTables

TOP_ROWS = 12


def country_mean_temps(country_clean: DataFrame) -> DataFrame:
    """All-time mean temperature per country (partial means combine map-side)."""
    return country_clean.groupBy("Country").agg(F.avg(TEMP).alias("AvgTemp"))


def indicator_vs_country_mean(long_rows: DataFrame, country_clean: DataFrame, label: str, alias: str) -> DataFrame:
    """Per (Country, indicator year): mean of ``label``'s values beside the country's all-time mean.

    Pairing each indicator row with every month of its country (no time match) and averaging over
    the pairs gives the mean of the indicator values and the country's all-time mean temperature,
    because every indicator row of a country meets the same months. That result is computed here
    from the two reduced sides.
    """
    ind = (
        long_rows.where((F.col("metric") == F.lit(label)) & F.col("countryName").isNotNull())
        .groupBy("countryName", "dt")
        .agg(F.avg("statistic").alias(alias))
    )
    temps = country_mean_temps(country_clean)
    return ind.join(temps, ind["countryName"] == temps["Country"]).select(
        "Country", F.col("dt").alias("Date"), alias, "AvgTemp"
    )


def _cross(
    spark: SparkSession, folder: str, subject: str, label: str, alias: str, cutoff, country: str | None = None
) -> DataFrame:
    raw = RawTables(spark, folder)
    long_rows = subject_long_df(raw.country_indicators, subject)
    country_clean = clean_country_df(raw.country_temps, cutoff)
    if country is not None:
        long_rows = long_rows.where(F.col("countryName") == F.lit(country))
        country_clean = country_clean.where(F.col("Country") == F.lit(country))
    return indicator_vs_country_mean(long_rows, country_clean, label, alias)


def male_survival_vs_temp(
    spark: SparkSession, folder: str, k: int = TOP_ROWS, cutoff: _dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Male survival to 65 per country and year beside the country's mean temperature; earliest ``k``.

    Publishes view v_Male_Survival_To_65_Percentage with all groups in the same order.
    """
    everything = _cross(spark, folder, "health", MALE_SURVIVAL_LABEL, "MaleSurvivalTo65Percent", cutoff).orderBy(
        "Date", "Country"
    )
    everything.createOrReplaceTempView("v_Male_Survival_To_65_Percentage")
    return everything.limit(k)


def death_rate_vs_temp(
    spark: SparkSession, folder: str, k: int = TOP_ROWS, cutoff: _dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Crude death rate per country and year beside the country's mean temperature; earliest ``k``.

    Publishes view v_Crude_Death_Rate with all groups in the same order.
    """
    everything = _cross(spark, folder, "life", DEATH_RATE_LABEL, "CrudeDeathRate", cutoff).orderBy("Date", "Country")
    everything.createOrReplaceTempView("v_Crude_Death_Rate")
    return everything.limit(k)


def population_vs_temp(
    spark: SparkSession,
    folder: str,
    country: str = "Meridonia",
    k: int = TOP_ROWS,
    cutoff: _dt.date | str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Total population of ``country`` per year beside its mean temperature; earliest ``k``.

    Publishes view v_Population_and_Temp_India with all groups in the same order.
    """
    everything = _cross(spark, folder, "population", POPULATION_LABEL, "TotalPopulation", cutoff, country).orderBy(
        "Date", "TotalPopulation", "Country"
    )
    everything.createOrReplaceTempView("v_Population_and_Temp_India")
    return everything.limit(k)


def _year_cells(indicators: DataFrame, condition) -> DataFrame:
    """Non-NULL yearly cells of the indicator rows matching ``condition``, as long rows."""
    return unpivot_years(indicators.where(condition))


def indicator_vs_yearly_temp(
    spark: SparkSession,
    folder: str,
    label: str = MALE_SURVIVAL_LABEL,
    cutoff: _dt.date | str = DEFAULT_CUTOFF,
) -> DataFrame:
    """A metric per country and year beside that country's mean temperature in the same year."""
    raw = RawTables(spark, folder)
    cells = _year_cells(
        raw.country_indicators, (F.col("metric") == F.lit(label)) & F.col("countryName").isNotNull()
    )
    ind = cells.groupBy("countryName", "dt").agg(F.avg("statistic").alias("statistic"))
    temps = (
        clean_country_df(raw.country_temps, cutoff)
        .groupBy("Country", F.make_date(F.year("dt"), F.lit(1), F.lit(1)).alias("year_start"))
        .agg(F.avg(TEMP).alias("AvgTemp"), F.count(F.lit(1)).alias("months"))
    )
    return ind.join(
        temps, (ind["countryName"] == temps["Country"]) & (ind["dt"] == temps["year_start"])
    ).select("Country", F.col("dt").alias("Date"), "statistic", "AvgTemp", "months")


def _countries_with_readings(country_clean: DataFrame) -> DataFrame:
    return country_clean.select(F.col("Country").alias("countryName")).distinct()


def life_malnutrition_by_year(
    spark: SparkSession, folder: str, cutoff: _dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Life expectancy and undernourished share side by side per country and year.

    Only countries with clean temperature readings; a year appears when either value is reported.
    """
    raw = RawTables(spark, folder)
    cells = _year_cells(raw.country_indicators, F.col("metricCode").isin(LIFE_EXPECTANCY_CODE, UNDERNOURISHED_CODE))
    known = _countries_with_readings(clean_country_df(raw.country_temps, cutoff))
    cells = cells.join(known, "countryName", "left_semi")
    return cells.groupBy("countryName", "dt").agg(
        F.avg(F.when(F.col("metricCode") == LIFE_EXPECTANCY_CODE, F.col("statistic"))).alias("life_expectancy"),
        F.avg(F.when(F.col("metricCode") == UNDERNOURISHED_CODE, F.col("statistic"))).alias("undernourished_pct"),
    )


def urban_growth_vs_mortality(
    spark: SparkSession, folder: str, cutoff: _dt.date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Per country, the Pearson correlation of urban growth and crude death rate over common years.

    NULL when fewer than two common years or when either series is constant (a correlation is
    undefined there rather than NaN).
    """
    raw = RawTables(spark, folder)
    cells = _year_cells(raw.country_indicators, F.col("metricCode").isin(URBAN_GROWTH_CODE, DEATH_RATE_CODE))
    known = _countries_with_readings(clean_country_df(raw.country_temps, cutoff))
    yearly = (
        cells.join(known, "countryName", "left_semi")
        .groupBy("countryName", "dt")
        .agg(
            F.avg(F.when(F.col("metricCode") == URBAN_GROWTH_CODE, F.col("statistic"))).alias("u"),
            F.avg(F.when(F.col("metricCode") == DEATH_RATE_CODE, F.col("statistic"))).alias("d"),
        )
        .where(F.col("u").isNotNull() & F.col("d").isNotNull())
    )
    stats = yearly.groupBy("countryName").agg(
        F.count(F.lit(1)).alias("years"),
        correlation("u", "d").alias("__r"),
        F.var_pop("u").alias("__vu"),
        F.var_pop("d").alias("__vd"),
    )
    defined = (F.col("years") >= 2) & (F.col("__vu") > 0) & (F.col("__vd") > 0)
    return stats.select("countryName", "years", F.when(defined, F.col("__r")).alias("correlation"))


def population_growth_vs_global_temp(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, mean population growth over all reporting entities beside the mean global land temperature."""
    raw = RawTables(spark, folder)
    growth = (
        _year_cells(raw.country_indicators, F.col("metricCode") == F.lit(POPULATION_GROWTH_CODE))
        .groupBy("dt")
        .agg(F.avg("statistic").alias("avg_growth"))
    )
    land = (
        model_global_month_df(raw.global_temps)
        .groupBy(F.make_date(F.year("dt"), F.lit(1), F.lit(1)).alias("dt"))
        .agg(F.avg("LandAverageTemperature").alias("avg_land_temp"), F.count(F.lit(1)).alias("months"))
    )
    return growth.join(land, "dt").select("dt", "avg_growth", "avg_land_temp", "months")


def indicator_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject, metric code and year: how many distinct countries report a value.

    Shows where the yearly series are too sparse to compare across countries. A code in two
    subjects is counted in both.
    """
    ind = RawTables(spark, folder).country_indicators
    parts = [
        subject_long_df(ind, subject).select(F.lit(subject).alias("subject"), "metricCode", "dt", "countryName")
        for subject in SUBJECTS
    ]
    cells = parts[0]
    for part in parts[1:]:
        cells = cells.unionByName(part)
    return cells.groupBy("subject", "metricCode", "dt").agg(F.count_distinct("countryName").alias("countries"))
