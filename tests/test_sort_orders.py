"""Queries that promise an order return their rows in it."""

from __future__ import annotations

import pytest

from thermograph.plans import aggregates, exploration, joins, subqueries

# Per query, the columns that its rows are sorted by; "-" marks descending ones.
ORDERS = {
    exploration.city_mean_temp: ["TotalAvg"],
    exploration.warm_country_months: ["-AverageTemperature"],
    exploration.uncertain_major_readings: ["-AverageTemperatureUncertainty"],
    exploration.state_mean_uncertainty: ["TemperatureUncertainty"],
    exploration.global_temps_since: ["LandAverageTemperature"],
    exploration.indicator_ranking: ["-yr_1972"],
    joins.raw_hottest_major_cities: ["-CityTemp"],
    joins.raw_coldest_major_cities: ["MajorCity_Data"],
    joins.hottest_cities: ["-CityTemp"],
    aggregates.state_global_max: ["Date", "State"],
    aggregates.state_country_avg: ["Date"],
    aggregates.global_land_range: ["AvgLandTemp"],
    aggregates.major_city_avg: ["Date"],
    subqueries.least_uncertain_cities: ["City"],
    subqueries.more_uncertain_than_state: ["Date", "State"],
}


@pytest.mark.parametrize("query", ORDERS, ids=lambda q: q.__name__)
@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_rows_come_in_the_stated_order(spark, request, query, tables):
    rows = query(spark, request.getfixturevalue(tables)).collect()
    assert rows
    expected = list(rows)
    for column in reversed(ORDERS[query]):  # sorts are stable, so the first column goes last; NULL is the least value
        name = column.lstrip("-")
        expected.sort(key=lambda r: (r[name] is not None, r[name] if r[name] is not None else 0), reverse=column[0] == "-")
    assert [[r[c.lstrip("-")] for c in ORDERS[query]] for r in rows] == [[r[c.lstrip("-")] for c in ORDERS[query]] for r in expected]
