"""Forecasts on series with a known trend, and tables that join where they lie."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from thermograph.plans.forecasts import forecast_city_temps
from thermograph.schemas import CITY_SCHEMA
from thermograph.sources.warehouse import Warehouse


def series(name: str, years: range, skip: int | None = None) -> list[tuple]:
    """Made-up readings: a yearly cycle, 0.03 degrees more every year, and noise."""
    rng = random.Random(name)
    months = [(y, m) for y in years for m in range(1, 13) if m != skip]
    return [(dt.date(y, m, 1), 10 + abs(m - 7) + 0.03 * (y - 1970) + rng.gauss(0, 0.2), 0.1, name, "Aland", "1.00N", "2.00E") for y, m in months]


def test_forecasts_follow_the_trend_and_ignore_later_readings(spark, scratch):
    rows = series("Long", range(1960, 2014)) + series("Gap", range(1970, 2004), skip=5) + series("Short", range(1996, 2014))

    def forecast(kept, name):
        folder, warehouse = f"{scratch}/{name}", Warehouse(spark, f"{scratch}/{name}-tables")
        spark.createDataFrame(kept, CITY_SCHEMA).write.parquet(f"{folder}/city_temps.parquet")
        found = {(r.City, r.dt): (r.forecast, r.low, r.high) for r in forecast_city_temps(spark, folder, warehouse=warehouse).collect()}
        return found, warehouse.table("checks", "forecast_errors").collect()

    found, errors = forecast(rows, "all")
    before, none = forecast([r for r in rows if r[0].year < 2004], "before")
    assert not none and found.keys() == before.keys()
    assert all(value == pytest.approx(before[key], abs=1e-9) for key, value in found.items())
    assert len(found) == 240 and {city for city, _ in found} == {"Long", "Gap"}
    assert all(low <= middle <= high for middle, low, high in found.values())
    actual = {(r[3], r[0]): r[1] for r in rows if r[0].year >= 2004 and r[3] == "Long"}
    assert sum(abs(found[key][0] - value) for key, value in actual.items()) / len(actual) < 0.25
    assert 0.8 < sum(found[key][1] <= value <= found[key][2] for key, value in actual.items()) / len(actual) < 0.98
    assert errors[0].forecast_error < 0.25 < errors[0].plain_error
