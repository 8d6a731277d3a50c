"""Jobs, loads and writes: CSV forms, table write modes, trial runs, the city merge and the streams."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import _norm
from thermograph.plans import cleaning
from thermograph.plans.cleaning import (
    clean_city_df,
    clean_city_job,
    merge_city_clean,
    read_city_clean,
)
from thermograph.schemas import  YEAR_COLUMNS
from thermograph.sources.tables import RawTables
from thermograph.sources.warehouse import Warehouse, snapshot_stages, write_records_text
from thermograph.streaming.indicators import start_indicator_long_stream

D = dt.date


def _bag(df):
    return collections.Counter(tuple(_norm(v) for v in r) for r in df.collect())


def test_create_fails_if_exists_and_replace_keeps_one_copy(spark, scratch):
    wh = Warehouse(spark, scratch)
    df = spark.createDataFrame([(1,), (2,)], "x int")
    wh.create_table_as(df, "modeled", "t")
    with pytest.raises(Exception):
        wh.create_table_as(df, "modeled", "t")
    wh.replace_table_as(df, "modeled", "u")
    wh.replace_table_as(df, "modeled", "u")
    assert wh.table("modeled", "u").count() == 2
    assert spark.table(wh.name("modeled", "u")).count() == 2


def test_records_text_is_json_lines_with_nulls(spark, scratch):
    df = spark.createDataFrame([(1, None)], "a int, b string")
    path = write_records_text(df, os.path.join(scratch, "dump"))
    lines = [line for name in os.listdir(path) if name.endswith(".json") for line in open(os.path.join(path, name))]
    assert lines == ['{"a":1,"b":null}\n']


def test_clean_city_job_writes_table_and_snapshots(spark, sf0001, scratch):
    raw = RawTables(spark, sf0001)
    wh = Warehouse(spark, scratch)
    table = clean_city_job(spark, raw.city_temps, raw.major_city_temps, wh)
    assert _bag(table) == _bag(clean_city_df(raw.city_temps, raw.major_city_temps))
    runs = os.listdir(os.path.join(scratch, "snapshots", "city_clean"))
    assert len(runs) == 1
    assert sorted(os.listdir(os.path.join(scratch, "snapshots", "city_clean", runs[0]))) == [
        "filtered", "grouped", "input", "output"]
    rows = table.count()
    again = clean_city_job(spark, raw.city_temps, raw.major_city_temps, wh, snapshots=False)
    assert again.count() == rows


def _split_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in ``folder`` (one per arrival batch)."""
    paths = []
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        target = os.path.join(folder, f"batch_{i}")
        piece.coalesce(1).write.mode("overwrite").parquet(target)
        paths.append(target)
    return paths


def test_city_merge_equals_full_rebuild_in_any_order(spark, odd, scratch):
    raw = RawTables(spark, odd)
    city = raw.city_temps
    expected = _bag(clean_city_df(city, raw.major_city_temps))
    first, second = city.where(F.month("dt") % 2 == 0), city.where(F.month("dt") % 2 == 1)
    for i, order in enumerate(((first, second), (second, first))):
        wh = Warehouse(spark, os.path.join(scratch, f"order{i}"))
        for batch in order:
            merge_city_clean(spark, wh, batch, raw.major_city_temps)
        assert _bag(read_city_clean(wh)) == expected
    merge_city_clean(spark, wh, second, raw.major_city_temps)
    assert _bag(read_city_clean(wh)) == expected


def _indicator_csv(path, rows):
    header = ["Country Name", "Country Code", "Indicator Name", "Indicator Code"] + [c[3:] for c in YEAR_COLUMNS]
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(header) + ",\n")
        for row in rows:
            f.write(",".join(row) + ",\n")


def city_readings(spark, rows):
    return spark.createDataFrame(
        [(D(y, 1, 1), t, 0.5, c, "Aland", "1.00N", "2.00E") for y, c, t in rows],
        "dt date, AverageTemperature double, AverageTemperatureUncertainty double, City string, Country string, Latitude string, Longitude string",
    )


def test_a_merge_stopped_while_replacing_years_is_completed_by_the_next(spark, scratch, monkeypatch):
    warehouse = Warehouse(spark, scratch)
    majors = city_readings(spark, []).limit(0)
    cleaning.merge_city_clean(spark, warehouse, city_readings(spark, [(1990, "A", 1.0), (1991, "A", 2.0)]), majors)

    def stop(wh, table, merge):
        # The old year is emptied, and the run ends before the new one is there.
        for path in glob.glob(f"{scratch}/*/{table}/*/year=1990/*.parquet"):
            os.remove(path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(cleaning, "_apply_merge", stop)
        with pytest.raises(RuntimeError):
            cleaning.merge_city_clean(spark, warehouse, city_readings(spark, [(1990, "B", 3.0)]), majors)
    cleaning.merge_city_clean(spark, warehouse, city_readings(spark, [(1990, "B", 3.0)]), majors)
    rows = cleaning.read_city_clean(warehouse).select("City", "AverageTemperature").collect()
    assert sorted(map(tuple, rows)) == [("A", 1.0), ("A", 2.0), ("B", 3.0)]
    assert spark.table(warehouse.name(cleaning.CLEAN_NAMESPACE, "city_clean")).count() == 3


def test_replacing_a_table_leaves_no_earlier_years_and_each_warehouse_has_its_own_names(spark, scratch):
    majors = city_readings(spark, []).limit(0)
    runs = ((f"{scratch}/a", [(1990, "A", 1.0), (1991, "A", 2.0)]), (f"{scratch}/b", [(1992, c, 2.0) for c in "ABC"]), (f"{scratch}/a", [(1991, "A", 2.0)]))
    for root, rows in runs:
        warehouse = Warehouse(spark, root)
        cleaning.clean_city_job(spark, city_readings(spark, rows), majors, warehouse, snapshots=False)
        assert cleaning.read_city_clean(warehouse).count() == len(rows)
    names = [Warehouse(spark, f"{scratch}/{root}").name(cleaning.CLEAN_NAMESPACE, "city_clean") for root in "ab"]
    assert [spark.table(name).count() for name in names] == [1, 3]


def test_a_stopped_replacement_leaves_the_table_whole(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    warehouse.replace_table_as(spark.range(3), "clean", "t")
    before = warehouse.table("clean", "t")
    fails = spark.range(0, 8, 1, 4).selectExpr("if(id < 6, id, raise_error('stopped')) AS id")
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace_table_as(fails, "clean", "t")
    assert warehouse.table("clean", "t").count() == spark.table(warehouse.name("clean", "t")).count() == 3
    warehouse.replace_table_as(before.union(before), "clean", "t")
    assert warehouse.table("clean", "t").count() == spark.table(warehouse.name("clean", "t")).count() == 6
    assert before.count() == 3  # whoever reads the earlier version reads on


def test_stages_are_dumped_compressed(spark, scratch):
    folder = snapshot_stages({"input": spark.range(3)}, scratch)
    files = [name for name in os.listdir(os.path.join(folder, "input")) if name.startswith("part-")]
    assert files and all(name.endswith(".json.gz") for name in files)
    assert sorted(r.id for r in spark.read.json(os.path.join(folder, "input")).collect()) == [0, 1, 2]
