"""Edge cases of the cleaning, modeling and key-check operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from thermograph.operators.cleaning import after_cutoff, first_per_key, merge_first_per_key, unpivot_years
from thermograph.plans.cleaning import CITY_FIRST_ROW_ORDER, CITY_KEY, clean_city_df, with_new_readings
from thermograph.plans.cross_subject import indicator_vs_country_mean
from thermograph.plans.modeling import (
    model_city_df,
    model_country_df,
    model_global_month_df,
    subject_wide_df,
)
from thermograph.plans.subqueries import more_uncertain_than_state_all
from thermograph.schemas import (
    CITY_SCHEMA,
    CLEAN_CITY_SCHEMA,
    COUNTRY_SCHEMA,
    GLOBAL_SCHEMA,
    INDICATOR_SCHEMA,
    LONG_SCHEMA,
    STATE_SCHEMA,
    YEAR_COLUMNS,
)

D = dt.date


def city(spark, rows):
    return spark.createDataFrame(rows, CITY_SCHEMA)


def test_cutoff_is_strict(spark):
    rows = [(D(1743, 11, 1), 1.0, 0.1, "A", "X", "1N", "1E"), (D(1755, 9, 1), 1.0, 0.1, "A", "X", "1N", "1E"),
            (D(1755, 10, 1), 1.0, 0.1, "A", "X", "1N", "1E")]
    out = after_cutoff(city(spark, rows)).collect()
    assert [r.dt for r in out] == [D(1755, 10, 1)]


def test_first_per_key_keeps_one_whole_row_by_order(spark):
    rows = [
        (D(1900, 1, 1), 5.0, 0.5, "Springfield", "Zland", "1N", "1E"),
        (D(1900, 1, 1), 7.0, None, "Springfield", "Aland", "2N", "2E"),
        (D(1900, 1, 1), 6.0, 0.2, "Springfield", "Aland", "2N", "2E"),
        (D(1900, 1, 1), 6.0, None, "Shelbyville", "Aland", "3N", "3E"),
    ]
    df = city(spark, rows)
    out = sorted((tuple(r) for r in first_per_key(df, CITY_KEY, CITY_FIRST_ROW_ORDER[:-1]).collect()), key=lambda r: r[3])
    assert out == [
        (D(1900, 1, 1), 6.0, None, "Shelbyville", "Aland", "3N", "3E"),
        (D(1900, 1, 1), 6.0, 0.2, "Springfield", "Aland", "2N", "2E"),
    ]


def test_first_per_key_puts_nulls_last_and_ignores_partitioning(spark):
    rows = [
        (D(1900, 1, 1), 6.0, None, "C", "X", "1N", "1E"),
        (D(1900, 1, 1), 6.0, 0.9, "C", "X", "1N", "1E"),
        (D(1900, 1, 1), 6.0, 0.9, "C", "X", "1N", "1E"),
    ]
    df = city(spark, rows)
    expected = [(D(1900, 1, 1), 6.0, 0.9, "C", "X", "1N", "1E")]
    for parts in (1, 3):
        got = [tuple(r) for r in first_per_key(df.repartition(parts), CITY_KEY, CITY_FIRST_ROW_ORDER[:-1]).collect()]
        assert got == expected
    once = first_per_key(df, CITY_KEY, CITY_FIRST_ROW_ORDER[:-1])
    twice = first_per_key(once, CITY_KEY, CITY_FIRST_ROW_ORDER[:-1])
    assert once.collect() == twice.collect()


def test_merge_is_order_independent_and_idempotent(spark):
    a = city(spark, [(D(1900, 1, 1), 6.0, 0.5, "C", "Y", "1N", "1E"), (D(1900, 2, 1), 1.0, 0.5, "C", "Y", "1N", "1E")])
    b = city(spark, [(D(1900, 1, 1), 9.0, 0.1, "C", "X", "1N", "1E")])
    order = CITY_FIRST_ROW_ORDER[:-1]
    ab = merge_first_per_key(first_per_key(a, CITY_KEY, order), b, CITY_KEY, order)
    ba = merge_first_per_key(first_per_key(b, CITY_KEY, order), a, CITY_KEY, order)
    abb = merge_first_per_key(ab, b, CITY_KEY, order)
    key = lambda r: (r.dt, r.City)
    assert sorted(ab.collect(), key=key) == sorted(ba.collect(), key=key) == sorted(abb.collect(), key=key)
    assert sorted(r.Country for r in ab.collect()) == ["X", "Y"]


def test_new_readings_are_flagged_and_rows_that_stay_keep_their_flag(spark):
    def months(*temperatures):
        return [(D(1900, n, 1), t, 0.5, "C", "Y", "1N", "1E") for n, t in enumerate(temperatures, 1) if t is not None]

    flags = {1: None, 2: 1, 3: None, 4: 1}
    clean = spark.createDataFrame([(*row, flags[row[0].month]) for row in months(5.0, 5.0, 5.0, 5.0)], CLEAN_CITY_SCHEMA)
    arrived = city(spark, months(6.0, 6.0, 5.0, 4.0, 3.0, 3.0))  # worse, worse, a copy, better, new, new
    majors = city(spark, months(1.0, None, 1.0, None, 1.0))
    out = {r.dt.month: (r.AverageTemperature, r.major_city) for r in with_new_readings(clean, arrived, majors).collect()}
    assert out == {1: (5.0, None), 2: (5.0, 1), 3: (5.0, 1), 4: (4.0, None), 5: (3.0, 1), 6: (3.0, None)}


def _indicator_row(spark, code, values):
    row = {c: None for c in INDICATOR_SCHEMA.fieldNames()}
    row.update({"countryName": "Aland", "countryCode": "ALD", "metric": "m", "metricCode": code})
    row.update(values)
    return spark.createDataFrame([tuple(row[c] for c in INDICATOR_SCHEMA.fieldNames())], INDICATOR_SCHEMA)


def test_unpivot_keeps_zero_drops_null_and_ignores_spare_column(spark):
    df = _indicator_row(spark, "X", {"yr_1960": 1.5, "yr_1961": None, "yr_2015": 0.0, "empty": 9.0})
    out = sorted((r.dt, r.statistic) for r in unpivot_years(df).collect())
    assert out == [(D(1960, 1, 1), 1.5), (D(2015, 1, 1), 0.0)]
    assert unpivot_years(_indicator_row(spark, "X", {})).count() == 0
    assert unpivot_years(df).schema == LONG_SCHEMA or [f.name for f in unpivot_years(df).schema] == LONG_SCHEMA.fieldNames()


def test_survival_code_belongs_to_life_and_health(spark):
    df = _indicator_row(spark, "SP.DYN.TO65.MA.ZS", {"yr_1970": 50.0})
    assert subject_wide_df(df, "life").count() == 1
    assert subject_wide_df(df, "health").count() == 1
    assert subject_wide_df(df, "urban").count() == 0


def test_model_country_drops_null_temperature_and_copies(spark):
    rows = [(D(1900, 1, 1), 1.0, 0.1, "X"), (D(1900, 1, 1), 1.0, 0.1, "X"), (D(1900, 2, 1), None, 0.1, "X"),
            (D(1900, 3, 1), 2.0, None, "X")]
    out = sorted((tuple(r) for r in model_country_df(spark.createDataFrame(rows, COUNTRY_SCHEMA)).collect()), key=lambda r: r[0])
    assert out == [(D(1900, 1, 1), 1.0, 0.1, "X"), (D(1900, 3, 1), 2.0, None, "X")]


def test_global_month_decimals(spark):
    values = [D(1900, 1, 1), 8.0, 0.1, 8.242, 0.5, None, None, 9.0, 0.2]
    other = [D(1900, 2, 1), None, None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0]
    out = model_global_month_df(spark.createDataFrame([tuple(values), tuple(other)], GLOBAL_SCHEMA)).collect()
    assert len(out) == 1
    assert out[0].LandMaxTemperature == Decimal("8.242000000")
    assert out[0].LandMinTemperature is None


def test_major_flag_matches_name_and_month_only(spark):
    c = city(spark, [
        (D(1900, 1, 1), 1.0, 0.1, "Metro", "Aland", "1N", "1E"),
        (D(1900, 1, 1), 2.0, 0.1, "Metro", "Bland", "2N", "2E"),
        (D(1900, 1, 1), 3.0, 0.1, "Village", "Aland", "3N", "3E"),
    ])
    m = city(spark, [(D(1900, 1, 1), 1.0, 0.1, "Metro", "Aland", "1N", "1E"),
                     (D(1900, 5, 1), 1.0, 0.1, "Metro", "Aland", "1N", "1E")])
    out = {(r.City, r.Country): r.major_city for r in model_city_df(c, m).collect()}
    assert out == {("Metro", "Aland"): 1, ("Metro", "Bland"): 1, ("Village", "Aland"): None}
    clean = clean_city_df(c, m).collect()
    assert {(r.City, r.Country, r.major_city) for r in clean} == {("Metro", "Aland", 1), ("Village", "Aland", None)}
    assert [f.name for f in clean_city_df(c, m).schema] == CLEAN_CITY_SCHEMA.fieldNames()


def test_more_uncertain_than_absent_state_is_empty(spark):
    state = spark.createDataFrame([(D(1900, 1, 1), 1.0, 9.0, "Somewhere", "X")], STATE_SCHEMA)
    glob = model_global_month_df(spark.createDataFrame([(D(1900, 1, 1), 8.0) + (1.0,) * 7], GLOBAL_SCHEMA))
    assert more_uncertain_than_state_all(state, glob, "Nowhere").count() == 0
    assert more_uncertain_than_state_all(state, glob, "Somewhere").count() == 0


def test_cross_subject_temperature_is_the_all_time_mean(spark):
    long_rows = spark.createDataFrame(
        [(D(1960, 1, 1), "Aland", "ALD", "m", "C", 1.0), (D(1961, 1, 1), "Aland", "ALD", "m", "C", 3.0)], LONG_SCHEMA
    )
    country = spark.createDataFrame([(D(1960, 1, 1), 10.0, 0.1, "Aland"), (D(1961, 1, 1), 20.0, 0.1, "Aland")], COUNTRY_SCHEMA)
    out = sorted(tuple(r) for r in indicator_vs_country_mean(long_rows, country, "m", "v").collect())
    assert out == [("Aland", D(1960, 1, 1), 1.0, 15.0), ("Aland", D(1961, 1, 1), 3.0, 15.0)]


def test_year_columns_cover_1960_to_2015():
    assert YEAR_COLUMNS[0] == "yr_1960" and YEAR_COLUMNS[-1] == "yr_2015" and len(YEAR_COLUMNS) == 56
    assert len(INDICATOR_SCHEMA) == 61 and INDICATOR_SCHEMA.fieldNames()[-1] == "empty"


def test_order_with_copies_keeps_every_repeat_in_order(spark):
    from thermograph.operators.ordering import order_with_copies

    rows = [(3.0, "a")] * 7 + [(5.0, "b")] * 2 + [(None, "c"), (4.0, "d")]
    df = spark.createDataFrame(rows, "t double, s string")
    got = [tuple(r) for r in order_with_copies(df, [F.col("t").desc_nulls_last()]).collect()]
    assert got == [(5.0, "b")] * 2 + [(4.0, "d")] + [(3.0, "a")] * 7 + [(None, "c")]


def test_first_distinct_rows_reads_past_copies(spark):
    from thermograph.operators.sampling import first_distinct_rows

    rows = [(1, "copy")] * 50 + [(2, "b"), (3, "c"), (4, "d")]
    df = spark.createDataFrame(rows, "k int, v string").coalesce(1)
    got = sorted(tuple(r) for r in first_distinct_rows(df, 3).collect())
    assert len(got) == 3 and len(set(got)) == 3 and set(got) <= set(rows)
    everything = sorted(tuple(r) for r in first_distinct_rows(df, 10).collect())
    assert everything == [(1, "copy"), (2, "b"), (3, "c"), (4, "d")]


def test_order_with_copies_spreads_a_hot_copy_group_over_tasks(spark):
    from thermograph.operators.ordering import order_with_copies

    hot = spark.range(20_000).select(F.lit(1.0).alias("t"), F.lit("same").alias("s"))
    rare = spark.createDataFrame([(2.0, "x"), (0.5, "y")], "t double, s string")
    ordered = order_with_copies(hot.unionByName(rare), [F.col("t").desc()])
    # Adaptive execution would merge these few kilobytes into one partition, as it should for
    # tiny data; switch that off to see how the sort itself splits the rows.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = ordered.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(r["count"] for r in per_task) == 20_002
    # The places where identical rows were read let the range partitioner split them.
    assert len(per_task) > 1 and max(r["count"] for r in per_task) < 20_000
    first = ordered.limit(3).collect()
    assert [tuple(r) for r in first] == [(2.0, "x"), (1.0, "same"), (1.0, "same")]
