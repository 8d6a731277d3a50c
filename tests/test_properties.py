"""Property test: the first row per key equals a brute-force choice on generated rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from thermograph.operators.cleaning import first_per_key, merge_first_per_key
from thermograph.schemas import CITY_SCHEMA

ORDER = ["Country", "Latitude", "Longitude", "AverageTemperature", "AverageTemperatureUncertainty"]

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from([dt.date(1900, 1, 1), dt.date(1900, 2, 1)]),
        st.one_of(st.none(), st.sampled_from([-1.5, 0.0, 2.25])),
        st.one_of(st.none(), st.sampled_from([0.5, 1.0])),
        st.sampled_from(["Ärhus", "Aarhus", "St. John's"]),
        st.sampled_from(["Zeta", "alpha", "Beta"]),
        st.sampled_from(["1.00N", "1.00S"]),
        st.sampled_from(["2.00E", "2.00W"]),
    ),
    min_size=1,
    max_size=25,
)


def _sort_key(row):
    # Ascending, NULLs last, strings by code point.
    out = []
    for i in (4, 5, 6, 1, 2):
        out.append((row[i] is None, row[i] if row[i] is not None else 0))
    return tuple(out) + (row,)


def _brute_force(rows):
    best = {}
    for row in rows:
        key = (row[0], row[3])
        if key not in best or _sort_key(row)[:-1] < _sort_key(best[key])[:-1]:
            best[key] = row
    return sorted(best.values(), key=lambda r: (r[0], r[3]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_first_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, CITY_SCHEMA)
    got = sorted((tuple(r) for r in first_per_key(df, ["dt", "City"], ORDER).collect()), key=lambda r: (r[0], r[3]))
    assert got == _brute_force(rows)
    half = len(rows) // 2
    merged = merge_first_per_key(
        first_per_key(spark.createDataFrame(rows[:half] or rows, CITY_SCHEMA), ["dt", "City"], ORDER),
        spark.createDataFrame(rows[half:], CITY_SCHEMA),
        ["dt", "City"],
        ORDER,
    )
    assert sorted((tuple(r) for r in merged.collect()), key=lambda r: (r[0], r[3])) == got
