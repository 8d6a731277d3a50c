"""Countries in both subjects: matching their names, and how indicators move with temperature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermograph.functions.columns import correlation
from thermograph.operators.cleaning import unpivot_years
from thermograph.plans.cleaning import clean_country_df
from thermograph.plans.modeling import MODELED_NAMESPACE
from thermograph.schemas import TEMP
from thermograph.sources.tables import RawTables
from thermograph.sources.warehouse import Warehouse, working_warehouse

SMALL_WORDS = ["of", "the", "and"]
LEAST_YEARS = 10
# Changes that differ by less than this share of the values themselves are equal but for rounding.
ROUNDING = 1e-9


def name_words(name: str) -> Column:
    """The words of a country name in lower case and alphabetical order, without of, the and and."""
    words = F.split(F.lower(name), r"[^\p{L}\p{M}\p{Nd}]+")
    return F.array_join(F.sort_array(F.filter(words, lambda w: (w != "") & ~w.isin(SMALL_WORDS))), " ")


def matched_names(country_indicators: DataFrame, country_temps: DataFrame) -> DataFrame:
    """Names of the indicator file beside those of the temperature files, with the values behind each.

    ``match`` is ``exact`` for equal names, ``loose`` for names made of the same words where no
    equal name exists, and ``none`` for names on either side without a match.
    """
    years = [c for c in country_indicators.columns if c.startswith("yr_")]
    filled = sum((F.col(c).isNotNull().cast("bigint") for c in years), F.lit(0).cast("bigint"))
    left = country_indicators.groupBy("countryName").agg(F.sum(filled).alias("indicator_values"))
    right = country_temps.groupBy("Country").agg(F.count_distinct(F.when(F.col(TEMP).isNotNull(), F.col("dt"))).alias("months"))

    exact = left.join(right, left["countryName"] == right["Country"]).withColumn("match", F.lit("exact"))
    others = left.join(exact.select("countryName"), "countryName", "left_anti").withColumn("words", name_words("countryName"))
    same_words = others.where("words != ''").join(right.withColumn("words", name_words("Country")), "words")
    found = exact.unionByName(same_words.drop("words").withColumn("match", F.lit("loose")))
    alone = [left.join(found, "countryName", "left_anti"), right.join(found, "Country", "left_anti")]
    for names in alone:
        found = found.unionByName(names.withColumn("match", F.lit("none")), allowMissingColumns=True)
    return found.select("countryName", "Country", "match", "indicator_values", "months")


def match_country_names(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the matches of country names as ``country_names``, for joins of the two subjects; return them."""
    raw = RawTables(spark, folder)
    warehouse = warehouse or working_warehouse(spark, "match_country_names")
    warehouse.replace_table_as(matched_names(raw.country_indicators, raw.country_temps), MODELED_NAMESPACE, "country_names")
    return warehouse.table(MODELED_NAMESPACE, "country_names")


def yearly_changes(yearly: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys``, ``year``, ``value`` and its ``<value>_change`` since the year before, where that year has one."""
    before = Window.partitionBy(*keys).orderBy("year")
    change = F.when(F.lag("year").over(before) == F.col("year") - 1, F.col(value) - F.lag(value).over(before))
    return yearly.select(*keys, "year", value, change.alias(f"{value}_change")).where(F.col(f"{value}_change").isNotNull())


def upticks_with_temperature(spark: SparkSession, folder: str, least_years: int = LEAST_YEARS) -> DataFrame:
    """Per indicator, how its yearly changes correlate with those of the country's temperature.

    A country counts with ``least_years`` common years and two series whose changes vary.
    """
    raw = RawTables(spark, folder)
    temperature = (
        clean_country_df(raw.country_temps)
        .groupBy("Country", F.year("dt").alias("year"))
        .agg(F.avg(TEMP).alias("temperature"), F.count(F.lit(1)).alias("months"))
        .where("months = 12")
    )
    cells = unpivot_years(raw.country_indicators).select("metricCode", F.col("countryName").alias("Country"), F.year("dt").alias("year"), "statistic")
    paired = yearly_changes(cells, ["metricCode", "Country"], "statistic").join(yearly_changes(temperature, ["Country"], "temperature"), ["Country", "year"])

    def varies(value: str) -> Column:
        change = f"{value}_change"
        return F.max(change) - F.min(change) > ROUNDING * F.max(F.abs(value))

    countries = (
        paired.groupBy("metricCode", "Country")
        .agg(F.count(F.lit(1)).alias("years"), (varies("statistic") & varies("temperature")).alias("vary"), correlation("statistic_change", "temperature_change").alias("r"))
        .where((F.col("years") >= least_years) & F.col("vary"))
    )
    return countries.groupBy("metricCode").agg(
        F.count(F.lit(1)).alias("countries"), F.avg("r").alias("mean_correlation"), F.sum((F.col("r") > 0).cast("bigint")).alias("rising_together")
    )
