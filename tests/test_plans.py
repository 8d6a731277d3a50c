"""Physical plan properties: native expressions only, no Cartesian products, filters at the scan."""

from __future__ import annotations

import datetime as dt
import inspect

import pytest

from thermograph.plans import aggregates, climate, joins
from thermograph.plans.cleaning import clean_city_by_year, clean_city_df, with_new_readings
from thermograph.plans.modeling import model_city_df
from thermograph.plans.reconciliation import best_temperatures
from thermograph.schemas import CITY_SCHEMA, CLEAN_CITY_SCHEMA, COUNTRY_SCHEMA
from thermograph.sources.tables import RawTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_and_null_test_reach_the_scan(spark, sf0001):
    raw = RawTables(spark, sf0001)
    plan = _plan(clean_city_df(raw.city_temps, raw.major_city_temps))
    assert "GreaterThan(dt,1755-09-01)" in plan
    assert "IsNotNull(AverageTemperature)" in plan


def test_city_rows_cross_the_network_once(spark, sf0001):
    raw = RawTables(spark, sf0001)
    plan = clean_city_df(raw.city_temps, raw.major_city_temps)._jdf.queryExecution().executedPlan().toString()
    city_exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(City" in line and "dt" in line]
    # One exchange of the city rows on (City, dt); the major-city keys either share it or are broadcast.
    assert 1 <= len(city_exchanges) <= 2


def test_city_cleaning_combines_map_side_before_the_exchange(spark, sf0001):
    raw = RawTables(spark, sf0001)
    plan = _plan(clean_city_df(raw.city_temps, raw.major_city_temps))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(City" in line)
    # Both halves of the aggregate sit above (before, in the printed tree) the exchange on (City, dt): a scan task would have
    # to sort all of its readings to combine them, and spills when the input's files are large.
    assert any("partial_min" in line for line in lines[:exchange])
    assert not any("partial_min" in line or "Sort" in line for line in lines[exchange:])


@pytest.mark.parametrize("step,by", [(best_temperatures, "City")])
def test_readings_move_once(spark, step, by):
    values = {"dt": dt.date(2000, 1, 1), "AverageTemperature": 1.0, "AverageTemperatureUncertainty": 0.5, "City": "A", "Country": "B", "Latitude": "1N", "Longitude": "1E"}
    plan = _plan(step(spark.createDataFrame([values], CITY_SCHEMA)))
    exchanges = [line for line in plan.splitlines() if "Exchange " in line]
    assert len(exchanges) == 1 and f"hashpartitioning({by}#" in exchanges[0]


@pytest.fixture()
def large_joins(spark):
    """Joins are planned as for tables that are too large to send to every task."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _moves(df) -> int:
    return sum("Exchange hashpartitioning" in line for line in _plan(df).splitlines())


def test_modeled_city_readings_and_major_keys_move_once_each(spark, sf0001, large_joins):
    raw = RawTables(spark, sf0001)
    assert _moves(model_city_df(raw.city_temps, raw.major_city_temps)) == 2


def test_new_readings_meet_the_clean_table_in_one_move(spark, sf0001, large_joins):
    raw = RawTables(spark, sf0001)
    assert _moves(with_new_readings(spark.createDataFrame([], CLEAN_CITY_SCHEMA), raw.city_temps, raw.major_city_temps)) == 2


def test_key_collisions_move_readings_once(spark, sf0001):
    assert _moves(climate.city_key_collisions(spark, sf0001)) == 1


def test_city_and_country_means_are_taken_before_they_meet(spark, sf0001, large_joins):
    # City readings move by key and for the join, country readings for their repeats, their means and, if need be, the join.
    plan = _plan(aggregates.coldest_city_country_avg(spark, sf0001))
    assert [line for line in plan.splitlines() if "Exchange hashpartitioning(City" in line and "Country" in line] == []


def test_hottest_readings_are_picked_before_they_move(spark, sf0001):
    assert "GreaterThanOrEqual(AverageTemperature" in _plan(joins.hottest_cities(spark, sf0001))


def test_hottest_pairs_are_found_among_cooler_readings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "HOTTEST_TRIED", 2)
    month = dt.date(2000, 1, 1)
    city = [(month, value, 0.1, f"C{value}", country, "1N", "1E") for value, country in ((9.0, "none"), (8.0, "none"), (7.0, "A"), (6.0, "A"), (5.0, "A"))]
    spark.createDataFrame(city, CITY_SCHEMA).write.parquet(f"{tmp_path}/city_temps.parquet")
    spark.createDataFrame([(month, 1.0, 0.1, "A")], COUNTRY_SCHEMA).write.parquet(f"{tmp_path}/country_temps.parquet")
    assert [r.CityTemp for r in joins.hottest_cities(spark, str(tmp_path), 2).collect()] == [7.0, 6.0]


def test_only_readings_of_major_cities_are_cleaned_for_their_means(spark, sf0001):
    plan = _plan(aggregates.major_city_avg(spark, sf0001))
    assert "LeftSemi" in plan[plan.index("partial_min") :]


def test_cities_cleaned_for_their_table_move_once(spark, sf0001, large_joins):
    raw = RawTables(spark, sf0001)
    by_year = clean_city_by_year(raw.city_temps, raw.major_city_temps)
    assert _moves(by_year) == 1
    assert sorted(map(str, by_year.drop("year").collect())) == sorted(map(str, clean_city_df(raw.city_temps, raw.major_city_temps).collect()))
