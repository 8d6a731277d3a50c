"""Country names, correlations and cleaning jobs on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from thermograph.functions.columns import correlation
from thermograph.plans.cleaning import clean_country_job
from thermograph.plans.countries import matched_names
from thermograph.plans.neighbours import areas, far_from_neighbours, nearest_places
from thermograph.schemas import COUNTRY_SCHEMA
from thermograph.sources.warehouse import Warehouse


def readings(spark, *rows):
    return spark.createDataFrame([(dt.date(year, 1, 1), value, 0.1, name) for year, value, name in rows], "dt date, AverageTemperature double, AverageTemperatureUncertainty double, Country string")


def test_names_match_exactly_or_by_their_words(spark):
    indicators = spark.createDataFrame(
        [("Arland", 1.0, None), ("Arland", 2.0, 3.0), ("BORA, Republic of", None, None), ("Élan", 1.0, 1.0), ("of the", 1.0, None)], "countryName string, yr_1960 double, yr_1961 double"
    )
    temps = readings(spark, (1900, 1.0, "Arland"), (1900, 1.0, "Arland"), (1901, None, "Arland"), (1900, 2.0, "arland"), (1900, 3.0, "Republic Bora"), (1900, 1.0, "Elan"))
    assert {tuple(r) for r in matched_names(indicators, temps).collect()} == {
        ("Arland", "Arland", "exact", 3, 1),
        ("BORA, Republic of", "Republic Bora", "loose", 0, 1),
        ("Élan", None, "none", 2, None),
        ("of the", None, "none", 1, None),
        (None, "arland", "none", None, 1),
        (None, "Elan", "none", None, 1),
    }


def test_constant_series_have_no_correlation(spark):
    rows = spark.createDataFrame([("a", 1.0, 2.0), ("a", 2.0, 4.0), ("b", 1.0, 5.0), ("b", 1.0, 6.0)], "k string, x double, y double")
    found = {r.k: r.r for r in rows.groupBy("k").agg(correlation("x", "y").alias("r")).collect()}
    assert abs(found["a"] - 1) < 1e-12 and found["b"] is None


def test_cleaning_countries_again_replaces_the_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    temps = readings(spark, (1700, 1.0, "A"), (1800, 1.0, "A"), (1900, 2.0, "A"), (1900, 2.0, "A"), (1900, None, "B"))
    assert clean_country_job(temps, warehouse).count() == 2
    again = clean_country_job(temps, warehouse, "1850-01-01")
    assert again.columns == COUNTRY_SCHEMA.names and [r.dt.year for r in again.collect()] == [1900]


def test_readings_go_once_to_places_that_share_them(spark):
    names = "City string, Country string, Latitude string, Longitude string"
    rows = [(f"C{i}", "A", f"{1 + i // 10}.50N", f"{1 + i % 10}.50E", 1.5 + i // 10, 1.5 + i % 10) for i in range(100)]
    places = spark.createDataFrame(rows, f"{names}, lat double, lon double").withColumn("id", F.monotonically_increasing_id()).localCheckpoint()
    found = areas(places, nearest_places(places.drop("id"), 10, 1000)).collect()
    assert len(found) == 100 and {len(r.around) for r in found} == {10}
    # A hundred places lie together and have a thousand neighbours in all, which are the same hundred places.
    assert len({(r.area, place) for r in found for place in [r.id, *r.around]}) == 100


def test_months_far_from_the_neighbours_median(spark):
    names = "City string, Country string, Latitude string, Longitude string"
    month, other = dt.date(2000, 1, 1), dt.date(2000, 2, 1)
    places = [(c, "A", f"{i}.00N", "1.00E") for i, c in enumerate("abcde", 1)]
    rows = [(month, *p, value) for p, value in zip(places, (9.0, 1.0, 2.0, 4.0, None))] + [(other, *p, value) for p, value in zip(places, (9.0, 1.0, 2.0))]
    rows.append((dt.date(2000, 3, 1), *places[4], 1.0))
    found = far_from_neighbours(spark.createDataFrame(rows, f"dt date, {names}, anomaly double"), spark.createDataFrame(places, names))
    assert {(r.dt, r.City, r.anomaly, r.neighbours, r.nearby_anomaly) for r in found.collect()} == {(month, "a", 9.0, 3, 2.0)}
