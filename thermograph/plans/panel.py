"""Analysis tables over whole countries and the globe: indicators beside temperature, and a globe rebuilt from its cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermograph.operators.cleaning import unpivot_years
from thermograph.plans.anomalies import CELL_DEGREES, NORMAL_YEARS, degrees, monthly_anomalies
from thermograph.plans.cleaning import clean_country_df
from thermograph.plans.countries import matched_names
from thermograph.schemas import FIRST_YEAR, LAST_YEAR, SUBJECT_CODES, TEMP
from thermograph.sources.tables import RawTables
from thermograph.sources.warehouse import Warehouse, working_warehouse

PANEL_CODES = list(dict.fromkeys(code for codes in SUBJECT_CODES.values() for code in codes))


def country_years(country_indicators: DataFrame, country_temps: DataFrame) -> DataFrame:
    """Per ``Country`` and ``year``: its mean ``temperature``, and one column per indicator of the four subjects.

    Indicator names meet countries by :func:`matched_names`. Where several names belong to a country, each value
    comes from the first that has one: the equal name, then the others by code point.
    """
    pairs = matched_names(country_indicators, country_temps).where("match != 'none'")
    values = unpivot_years(country_indicators.where(F.col("metricCode").isin(PANEL_CODES))).select("countryName", "metricCode", "statistic", F.year("dt").alias("year"))
    order = F.struct(F.col("match") != "exact", "countryName")

    def first(code: str):
        own = F.col("metricCode") == code
        return F.min_by(F.when(own, F.col("statistic")), F.when(own, order)).alias(code.replace(".", "_"))

    indicators = values.join(pairs.select("countryName", "Country", "match"), "countryName").groupBy("Country", "year").agg(*map(first, PANEL_CODES))
    months = clean_country_df(country_temps).groupBy("Country", F.year("dt").alias("year")).agg(F.avg(TEMP).alias("temperature"), F.count(F.lit(1)).alias("months"))
    temperature = months.where((F.col("months") == 12) & F.col("year").between(FIRST_YEAR, LAST_YEAR)).drop("months")
    joined = temperature.join(indicators, ["Country", "year"], "full")
    return joined.select("Country", "year", "temperature", *[code.replace(".", "_") for code in PANEL_CODES])


def country_panel(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the yearly panel of all countries as ``country_panel``, replacing it; return it."""
    raw = RawTables(spark, folder)
    warehouse = warehouse or working_warehouse(spark, "country_panel")
    warehouse.replace_table_as(country_years(raw.country_indicators, raw.country_temps), "analysis", "country_panel")
    return warehouse.table("analysis", "country_panel")


def global_from_cities(spark: SparkSession, folder: str, normal_years: tuple[int, int] = NORMAL_YEARS) -> DataFrame:
    """The monthly global anomaly rebuilt from city anomalies, beside that of the global file.

    Places are averaged within map cells first, and cells weigh as much as their area on the sphere, so regions with many
    cities count no more than others.
    """
    raw = RawTables(spark, folder)
    known = monthly_anomalies(raw.city_temps, normal_years=normal_years).where(F.col("anomaly").isNotNull())
    corner = lambda value: F.floor(value / CELL_DEGREES) * CELL_DEGREES
    placed = known.select("dt", "anomaly", degrees("Latitude", "NS", 90).alias("lat"), degrees("Longitude", "EW", 180).alias("lon")).where("lat IS NOT NULL AND lon IS NOT NULL")
    south = F.least(corner(F.col("lat")), F.lit(90 - CELL_DEGREES))  # the pole belongs to the cells below it
    placed = placed.select("dt", "anomaly", south.alias("south"), corner(F.col("lon")).alias("west"))
    cells = placed.groupBy("dt", "south", "west").agg(F.avg("anomaly").alias("anomaly"), F.count(F.lit(1)).alias("places"))
    area = F.sin(F.radians(F.col("south") + CELL_DEGREES)) - F.sin(F.radians("south"))
    months = cells.groupBy("dt").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("places").alias("places"), (F.sum(F.col("anomaly") * area) / F.sum(area)).alias("city_anomaly")
    )
    land = F.col("LandAverageTemperature")
    normal = F.avg(F.when(F.year("dt").between(*normal_years), land)).over(Window.partitionBy(F.month("dt")))
    globe = raw.global_temps.select("dt", (land - normal).alias("global_anomaly"))
    return months.join(globe, "dt", "left").withColumn("difference", F.col("city_anomaly") - F.col("global_anomaly"))
