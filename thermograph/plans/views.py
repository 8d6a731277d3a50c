"""The six dashboard views, kept in the session catalog over the written tables.

A stored view is a named query without rows of its own: every session on the same catalog reads it
by name and sees what its tables hold at that time. To outlive the application, views and tables
need a catalog that does, such as a Hive metastore.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.plans.cleaning import CLEAN_NAMESPACE, clean_country_df, subject_long_job, write_cleaned_city
from thermograph.plans.modeling import MODELED_NAMESPACE, model_global_month_df, model_state_df
from thermograph.schemas import COUNTRY_SCHEMA, DEATH_RATE_LABEL, DEFAULT_CUTOFF, MALE_SURVIVAL_LABEL, POPULATION_LABEL
from thermograph.session import fresh_folder
from thermograph.sources.tables import RawTables
from thermograph.sources.warehouse import Warehouse


def text_literal(value: str) -> str:
    """``value`` as a SQL string; a view's text cannot hold parameters."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def indicator_view(clean: str, subject: str, label: str, alias: str, country: str | None = None) -> str:
    """Yearly values of one indicator beside the all-time mean temperature of the same country."""
    only = f"AND countryName = {text_literal(country)}" if country is not None else ""
    return f"""
        SELECT t.Country, i.Date, i.{alias}, t.AvgTemp
        FROM (
            SELECT countryName, dt AS Date, avg(statistic) AS {alias}
            FROM {clean}.{subject}_long
            WHERE metric = {text_literal(label)} {only}
            GROUP BY countryName, dt
        ) i
        JOIN (SELECT Country, avg(AverageTemperature) AS AvgTemp FROM {clean}.country_clean GROUP BY Country) t
        ON i.countryName = t.Country
    """


def view_queries(modeled: str, clean: str, state: str, country: str) -> dict[str, str]:
    """The SQL of each view over the databases ``modeled`` and ``clean``.

    ``state`` sets the bar for uncertainty, ``country`` is the one whose population is shown.
    """
    return {
        "v_Global_Land_Temperature_Variations": f"""
            SELECT dt AS Date, LandAverageTemperature AS AvgLandTemp,
                   max(LandMaxTemperature) AS AvgLandMaxTemp, min(LandMinTemperature) AS AvgLandMinTemp
            FROM {modeled}.global_month
            WHERE LandAverageTemperature IS NOT NULL AND LandMaxTemperature IS NOT NULL AND LandMinTemperature IS NOT NULL
            GROUP BY dt, LandAverageTemperature
        """,
        "v_Major_City_Temperature": f"""
            SELECT City, dt AS Date, avg(AverageTemperature) AS AvgTemp,
                   avg(AverageTemperatureUncertainty) AS AvgTempUncertainty
            FROM {clean}.city_clean
            WHERE major_city = 1
            GROUP BY City, dt
        """,
        "v_Higher_Uncertainty_than_Texas": f"""
            SELECT s.dt AS Date, s.State, max(s.AverageTemperature) AS StateTemp, max(g.LandAverageTemperature) AS GlobalTemp
            FROM {modeled}.state s JOIN {modeled}.global_month g ON s.dt = g.dt
            WHERE s.AverageTemperatureUncertainty >
                  (SELECT max(AverageTemperatureUncertainty) FROM {modeled}.state WHERE State = {text_literal(state)})
            GROUP BY s.dt, s.State
        """,
        "v_Male_Survival_To_65_Percentage": indicator_view(clean, "health", MALE_SURVIVAL_LABEL, "MaleSurvivalTo65Percent"),
        "v_Crude_Death_Rate": indicator_view(clean, "life", DEATH_RATE_LABEL, "CrudeDeathRate"),
        "v_Population_and_Temp_India": indicator_view(clean, "population", POPULATION_LABEL, "TotalPopulation", country),
    }


def publish_views_job(warehouse: Warehouse, state: str, country: str) -> DataFrame:
    """Create or replace the six views over the warehouse's tables; report what a new session reads in each.

    One row per view: ``view_name``, ``row_count``, ``first_date`` and ``last_date`` (NULL without rows).
    The report is kept as table ``checks.published_views``.
    """
    databases = [f"`{warehouse.database(n)}`" for n in (MODELED_NAMESPACE, CLEAN_NAMESPACE)]
    queries = view_queries(*databases, state, country)
    for name, query in queries.items():
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW default.{name} AS {query}")
    later = warehouse.spark.newSession()
    reports = [
        later.table(f"default.{name}").agg(
            F.lit(name).alias("view_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.min("Date").alias("first_date"),
            F.max("Date").alias("last_date"),
        )
        for name in queries
    ]
    Warehouse(later, warehouse.root).replace_table_as(reduce(DataFrame.unionByName, reports), "checks", "published_views")
    return warehouse.table("checks", "published_views")


def publish_views(
    spark: SparkSession,
    folder: str,
    state: str = "Sunarulto",
    country: str = "Meridonia",
    cutoff: _dt.date | str = DEFAULT_CUTOFF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the tables beneath the dashboard views, publish the views and report what each holds."""
    raw = RawTables(spark, folder)
    warehouse = warehouse or Warehouse(spark, fresh_folder(spark, "publish_views"))
    warehouse.replace_table_as(model_global_month_df(raw.global_temps), MODELED_NAMESPACE, "global_month")
    warehouse.replace_table_as(model_state_df(raw.state_temps), MODELED_NAMESPACE, "state")
    write_cleaned_city(warehouse, raw.city_temps, raw.major_city_temps, cutoff)
    country_clean = clean_country_df(raw.country_temps, cutoff)
    warehouse.write_typed_table(country_clean, CLEAN_NAMESPACE, "country_clean", COUNTRY_SCHEMA)
    for subject in ("health", "life", "population"):
        subject_long_job(raw.country_indicators, subject, warehouse)
    return publish_views_job(warehouse, state, country)
