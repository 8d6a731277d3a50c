"""Previews return rows of their full join; estimates stay within their stated error.

A preview may return any 12 rows, so each returned row is checked against the whole join computed
by DuckDB. Sketch-based estimates are checked against exact values computed by brute force.
"""

from __future__ import annotations

import collections

import pytest

from tests.compare import _norm, duckdb_rows
from thermograph.plans import climate, exploration

MODEL_CITY = """
majors AS (SELECT DISTINCT dt, City FROM major_city_temps),
city AS (
  SELECT DISTINCT c.*, CAST(CASE WHEN m.City IS NOT NULL THEN 1 END AS BIGINT) AS major_city
  FROM city_temps c LEFT JOIN majors m ON c.dt = m.dt AND c.City = m.City
  WHERE c.AverageTemperature IS NOT NULL
),
country AS (SELECT DISTINCT * FROM country_temps WHERE AverageTemperature IS NOT NULL),
state AS (SELECT DISTINCT * FROM state_temps WHERE AverageTemperature IS NOT NULL),
global_month AS (
  SELECT DISTINCT dt, LandAverageTemperature, CAST(LandMaxTemperature AS DECIMAL(38, 9)) AS LandMaxTemperature
  FROM global_temps WHERE LandAverageTemperature IS NOT NULL
)
"""


def _literal(value) -> str:
    if hasattr(value, "isoformat"):
        return f"DATE '{value.isoformat()}'"
    return "'" + str(value).replace("'", "''") + "'"


def test_preview_table_returns_unchanged_rows(spark, sf001):
    got = [tuple(_norm(v) for v in r) for r in exploration.preview_table(spark, sf001).collect()]
    _, full = duckdb_rows(sf001, "SELECT * FROM city_temps")
    available = collections.Counter(tuple(_norm(v) for v in r) for r in full)
    assert len(got) == 10 and all(available[r] > 0 for r in got)


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    got = {r.Country: r for r in climate.approx_country_temp_quantiles(spark, sf001).collect()}
    _, rows = duckdb_rows(
        sf001,
        "SELECT DISTINCT * FROM country_temps WHERE AverageTemperature IS NOT NULL AND dt > DATE '1755-09-01'",
    )
    values = collections.defaultdict(list)
    for r in rows:
        values[r[3]].append(r[1])
    assert got.keys() == values.keys()
    for country, temps in values.items():
        temps.sort()
        n = len(temps)
        assert got[country].months == n
        for q, v in ((0.1, got[country].p10), (0.5, got[country].p50), (0.9, got[country].p90)):
            assert v in temps
            lo = sum(1 for t in temps if t < v)
            hi = sum(1 for t in temps if t <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (country, q, v)
