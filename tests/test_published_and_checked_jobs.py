"""Stored views, the checked cleaning run, CSV files with unknown columns and newer indicator releases."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.compare import assert_same_bag
from thermograph.plans import aggregates, cross_subject, csv_tables, releases, subqueries, views
from thermograph.plans.cleaning import clean_city, clean_country_job, subject_long_df, subject_long_job
from thermograph.schemas import INDICATOR_SCHEMA, SUBJECTS
from thermograph.sources.tables import RawTables
from thermograph.sources.warehouse import Warehouse


def test_stored_views_hold_all_rows_of_their_queries_and_follow_their_tables(spark, sf0001, scratch):
    warehouse = Warehouse(spark, scratch)
    report = {r["view_name"]: r for r in views.publish_views(spark, sf0001, warehouse=warehouse).collect()}
    # Each query publishes all its rows as a session view of the same name.
    aggregates.global_land_range(spark, sf0001)
    aggregates.major_city_avg(spark, sf0001)
    subqueries.more_uncertain_than_state(spark, sf0001)
    cross_subject.male_survival_vs_temp(spark, sf0001)
    cross_subject.death_rate_vs_temp(spark, sf0001)
    cross_subject.population_vs_temp(spark, sf0001)
    assert len(report) == 6
    later = spark.newSession()
    for name in report:
        query = spark.table(name)
        stored = later.table(f"default.{name}")
        assert stored.columns == query.columns
        assert_same_bag(stored.collect(), query.collect(), name)
        dates = [r["Date"] for r in query.select("Date").collect()]
        assert tuple(report[name])[1:] == (len(dates), min(dates, default=None), max(dates, default=None))

    # Jobs with tables of their own leave the views alone, whatever their warehouse is.
    rows = {name: later.table(f"default.{name}").count() for name in report}
    clean_city(spark, sf0001, "1990-01-01").count()
    other = Warehouse(spark, f"{scratch}-other")
    clean_country_job(RawTables(spark, sf0001).country_temps, other, "1990-01-01")
    assert {name: spark.newSession().table(f"default.{name}").count() for name in report} == rows

    month = warehouse.table("modeled", "global_month").where("LandMaxTemperature is not null").limit(1)
    warehouse.replace_table_as(month, "modeled", "global_month")  # a table rebuilt from its own rows
    assert spark.newSession().table("default.v_Global_Land_Temperature_Variations").count() == 1


def test_csv_files_with_unknown_columns(spark, scratch):
    # Made-up file: quotes, commas, edge spaces and line breaks in text, and columns that only look like numbers.
    path = os.path.join(scratch, "stock.csv")
    with open(path, "w", newline="") as f:
        f.write('id,note,price.eur,seen,mixed,none,flag,long\n')
        f.write('007," a ""b"", c\nd ",1.5,2020-01-02 03:04:05.25,1,,true,12345678901234567890123\n')
        f.write('8,,2,2020-02-30,x,"",false,1\n')
        f.write('9,1d,1e3,,2,,True,\n')
    empty = os.path.join(scratch, "empty.csv")
    with open(empty, "w") as f:
        f.write("a,b\n")
    warehouse = Warehouse(spark, os.path.join(scratch, "warehouse"))
    report = csv_tables.load_csv_tables(warehouse, {"stock": path, "empty": empty}, show=False)
    assert [tuple(r) for r in report.orderBy("table_name", "position").collect()] == [
        ("empty", "a", 1, "text", 0, 0),
        ("empty", "b", 2, "text", 0, 0),
        ("stock", "id", 1, "number", 3, 3),
        ("stock", "note", 2, "text", 3, 2),
        ("stock", "price.eur", 3, "number", 3, 3),
        ("stock", "seen", 4, "text", 3, 2),  # 30 February is no date
        ("stock", "mixed", 5, "text", 3, 3),
        ("stock", "none", 6, "text", 3, 0),
        ("stock", "flag", 7, "text", 3, 3),
        ("stock", "long", 8, "number", 3, 2),
    ]
    rows = sorted(tuple(r) for r in warehouse.table("staging", "stock").select("id", "note", "`price.eur`", "flag").collect())
    assert rows == [(7, ' a "b", c\nd ', 1.5, "true"), (8, None, 2.0, "false"), (9, "1d", 1000.0, "True")]


def indicator(spark, values: dict[str, dict[str, float]]):
    """Wide indicator rows: population totals by country and year."""
    ids = {"countryCode": "AAA", "metric": "Population, total", "metricCode": "SP.POP.TOTL"}
    rows = [ids | {"countryName": country} | years for country, years in values.items()]
    return spark.createDataFrame([[r.get(f.name) for f in INDICATOR_SCHEMA.fields] for r in rows], INDICATOR_SCHEMA)


def test_a_newer_release_lists_its_changes_once(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    old = indicator(spark, {"Aland": {"yr_1990": 1.0, "yr_1991": 2.0, "yr_1992": 3.0}})
    new = indicator(spark, {"Aland": {"yr_1991": 2.0, "yr_1992": 4.0}, "Bland": {"yr_1990": 0.0}})
    for subject in SUBJECTS:
        subject_long_job(old, subject, warehouse)
    changes = releases.refresh_indicators(warehouse, new).select("subject", "countryName", "dt", "change", "old_value", "new_value")
    assert sorted(map(tuple, changes.collect())) == [
        ("population", "Aland", dt.date(1990, 1, 1), "withdrawn", 1.0, None),
        ("population", "Aland", dt.date(1992, 1, 1), "revised", 3.0, 4.0),
        ("population", "Bland", dt.date(1990, 1, 1), "added", None, 0.0),
    ]
    stored = warehouse.table("clean", "population_long")
    assert_same_bag(stored.collect(), subject_long_df(new, "population").collect())
    assert releases.refresh_indicators(warehouse, new).count() == 0
