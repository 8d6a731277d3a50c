"""Named queries on a tiny folder of hand-made tables (names invented for the test)."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from thermograph.plans import joins, subqueries
from thermograph.schemas import RAW_SCHEMAS, YEAR_COLUMNS

D = dt.date


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tiny"))
    city = [
        # A city whose country has no reading at all.
        (D(1900, 1, 1), 10.0, 0.5, "Lonely", "Nowhereland", "1.00N", "1.00E"),
        # A city hotter than every reading of its own and of the named country.
        (D(1900, 1, 1), 40.0, 0.4, "Hotspot", "Elsewhere", "2.00N", "2.00E"),
        (D(1900, 1, 1), 12.0, 0.3, "Coolton", "Meridonia", "3.00N", "3.00E"),
        (D(1900, 2, 1), None, None, "Coolton", "Meridonia", "3.00N", "3.00E"),
    ]
    country = [
        (D(1900, 1, 1), 20.0, 0.2, "Meridonia"),
        (D(1900, 1, 1), 20.0, 0.2, "Meridonia"),
        (D(1900, 1, 1), 25.0, 0.1, "Elsewhere"),
    ]
    state = [(D(1900, 1, 1), 5.0, 2.0, "Somewhere", "Meridonia")]
    glob = [(D(1900, 1, 1), 8.0, 0.1, 9.0, 0.1, 7.0, 0.1, 15.0, 0.1)]
    indicator = [("Meridonia", "MRD", "m", "SP.URB.GROW") + (None,) * (len(YEAR_COLUMNS) + 1)]
    tables = {
        "city_temps": city,
        "major_city_temps": city[:1],
        "country_temps": country,
        "state_temps": state,
        "global_temps": glob,
        "country_indicators": indicator,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_city_without_country_reading_is_kept_with_null_country(spark, tiny):
    rows = {(r.City, r.Country) for r in joins.city_country_low_uncertainty(spark, tiny).collect()}
    assert ("Lonely", None) in rows
    assert ("Coolton", "Meridonia") in rows


def test_hotter_cities_of_any_country_are_listed(spark, tiny):
    rows = [(r.City, r.AverageTemperature) for r in subqueries.cities_above_country_max(spark, tiny).collect()]
    assert rows == [("Hotspot", 40.0)]
    assert subqueries.cities_above_country_max(spark, tiny, country="Atlantis").count() == 0


def test_absent_state_or_country_gives_no_rows(spark, tiny):
    assert subqueries.more_uncertain_than_state(spark, tiny, state="Atlantis").count() == 0
    assert subqueries.states_above_country_mean(spark, tiny, country="Atlantis").count() == 0


def test_least_uncertain_city_meets_every_month_of_its_country(spark, tiny):
    rows = [tuple(r) for r in subqueries.least_uncertain_cities(spark, tiny).collect()]
    # Coolton has the lowest uncertainty (0.3); Meridonia's two copies are one clean reading.
    assert rows == [("Coolton", "Meridonia", 0.3, 0.2)]
