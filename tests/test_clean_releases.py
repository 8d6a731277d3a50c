"""Releases of the clean tables: readers see one whole release, also after a stop or a step back."""

from __future__ import annotations

import datetime as dt

import pytest

from thermograph.plans import clean_releases
from thermograph.plans.clean_releases import SCHEMAS, Releases, clean_tables, release_clean_tables
from thermograph.sources.tables import RawTables
from thermograph.sources.warehouse import Warehouse


def tables(spark, years):
    """One reading per year in each table."""
    city = spark.createDataFrame([(dt.date(y, 1, 1), 1.0, 0.1, "A", "B", "1.00N", "2.00E", None) for y in years], SCHEMAS["city_clean"])
    return {"city_clean": city, "country_clean": city, "state_clean": city.withColumn("State", city.City)}


def test_names_follow_the_last_switch_for_all_tables(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    releases = Releases(warehouse)
    assert releases.current() is None and releases.report().count() == 0
    read = lambda: [spark.newSession().table(warehouse.name("releases", name)).count() for name in SCHEMAS]
    releases.publish(1, releases.build(tables(spark, [1990])))
    assert read() == [1, 1, 1]
    second = releases.build(tables(spark, [1990, 1991]))
    assert read() == [1, 1, 1]
    releases.publish(2, second)
    assert read() == [2, 2, 2]

    broken = tables(spark, [1990, 1991, 1992]) | {"state_clean": tables(spark, [1990])["state_clean"].selectExpr("raise_error('stopped') AS dt", "* EXCEPT (dt)")}
    with pytest.raises(Exception, match="stopped"):
        releases.publish(3, releases.build(broken))
    assert read() == [2, 2, 2]
    Releases(warehouse).publish(3, releases.build(tables(spark, [])))
    assert read() == [0, 0, 0]
    with pytest.raises(ValueError):
        releases.publish(1, second)
    with pytest.raises(ValueError):
        releases.go_back(4)
    releases.go_back(1)
    assert read() == [1, 1, 1] and releases.current() == 1
    rows = {(r.release, r.table_name): r for r in releases.report().collect()}
    assert len(rows) == 9 and {n for (n, _), r in rows.items() if r.is_current} == {1}
    assert tuple(rows[3, "city_clean"])[2:] == (0, None, None, False)


def test_an_unfinished_release_is_not_reported(spark, sf0001):
    rows = {(r.release, r.table_name): tuple(r)[2:] for r in release_clean_tables(spark, sf0001).collect()}
    assert {release for release, _ in rows} == {1, 2}
    for release, cutoff in ((1, "1755-09-01"), (2, "1849-12-31")):
        for name, df in clean_tables(RawTables(spark, sf0001), cutoff).items():
            dates = [r.dt for r in df.select("dt").collect()]
            assert rows[release, name] == (len(dates), min(dates, default=None), max(dates, default=None), release == 1)


def test_releases_share_one_cleaning(spark, sf0001, monkeypatch):
    build, cleaned = clean_releases.clean_tables, []
    monkeypatch.setattr(clean_releases, "clean_tables", lambda raw, cutoff: cleaned.append(str(cutoff)) or build(raw, cutoff))
    clean_releases.release_clean_tables(spark, sf0001, ("1849-12-31", "1755-09-01"))
    assert cleaned == ["1755-09-01"]
