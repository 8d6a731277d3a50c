"""Breakpoints, incremental profiles and best temperatures on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from thermograph.plans.profiles import deliver, incremental_profile, profile_by_delivery
from thermograph.sources.tables import RawTables

CITY = "dt date, AverageTemperature double, AverageTemperatureUncertainty double, City string, Country string, Latitude string, Longitude string"


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_profiles_by_delivery_are_close_to_exact_ones(spark, request, tables):
    folder = request.getfixturevalue(tables)
    readings = RawTables(spark, folder).city_temps
    rows = sorted((tuple(r) for r in readings.collect()), key=lambda r: r[0])
    found = {(r.year, r.column_name): tuple(r)[2:] for r in incremental_profile(spark, folder).collect()}
    assert len(found) == len(readings.columns) * len({r[0].year for r in rows})
    seen, filled = [set() for _ in readings.columns], [0] * len(readings.columns)
    for i, row in enumerate(rows):
        for j, value in enumerate(row):
            if value is not None:
                seen[j].add(value)
                filled[j] += 1
        if i + 1 == len(rows) or rows[i + 1][0].year != row[0].year:
            for j, name in enumerate(readings.columns):
                count, non_null, distinct = found[row[0].year, name]
                assert (count, non_null) == (i + 1, filled[j]) and abs(distinct - len(seen[j])) <= 0.05 * len(seen[j])


def test_a_year_delivered_again_replaces_its_rows(spark, scratch):
    year = lambda y, *values: spark.createDataFrame([(dt.date(y, 1, 1), v) for v in values], "dt date, v string")
    profile = lambda: {r.year: tuple(r)[2:] for r in profile_by_delivery(spark, f"{scratch}/p").where("column_name = 'v'").collect()}
    deliver(year(2001, "a", "b").union(year(2002, "b", None)), f"{scratch}/p")
    once = profile()
    assert once == {2001: (2, 2, 2), 2002: (4, 3, 2)}
    deliver(year(2002, "b", None), f"{scratch}/p")
    assert profile() == once
    deliver(year(2001, "c"), f"{scratch}/p")
    assert profile() == {2001: (1, 1, 1), 2002: (3, 2, 2)}
