"""Monthly temperatures of each city for the ten years to come, with a range, learned from the thirty years before.

A place's calendar month keeps its mean and moves on with a share of the trend. How much of the place's own trend and of all places'
common one to follow is decided by a trial: the ten years before the start are forecast from what came before them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.functions.columns import as_date
from thermograph.plans.anomalies import PLACE, place_months
from thermograph.plans.cleaning import written_once
from thermograph.sources.tables import RawTables
from thermograph.sources.warehouse import Warehouse, working_warehouse

YEARS_LEARNED = 30
YEARS_AHEAD = 10
LEAST_MONTHS = 120
# Shares of the place's own trend and of the common one that a trial chooses from. The first is the plain guess.
TREND_SHARES = ((0.0, 0.0), (0.0, 0.5), (0.0, 1.0), (0.5, 0.5), (1.0, 0.0))
# Standard deviations on either side that hold 90% of normally spread values.
RANGE = 1.645


def years_since(start: _dt.date, date: str = "dt") -> Column:
    return F.months_between(F.col(date), F.lit(start)) / 12


def learned(months: DataFrame, start: _dt.date) -> DataFrame:
    """Per place and calendar month: its ``mean`` temperature, the mean time ``at`` of its readings, both trends and the place's ``noise`` around its own.

    Trends are the least-squares slopes of temperatures against time within calendar months.
    """
    window = months.where((F.col("dt") < F.lit(start)) & (F.col("dt") >= F.add_months(F.lit(start), -12 * YEARS_LEARNED)))
    timed = window.select(*PLACE, "month", "temperature", years_since(start).alias("t"))
    # Sums per calendar month are all that the slopes need.
    t, value = F.col("t"), F.col("temperature")
    by_month = timed.groupBy(*PLACE, "month").agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.avg(t).alias("at"),
        F.covar_pop(t, value).alias("tv"), F.var_pop(t).alias("tt"), F.var_pop(value).alias("vv"),
    )
    total = lambda name: F.sum(F.col("n") * F.col(name))
    by_place = by_month.groupBy(*PLACE).agg(
        F.sum("n").alias("months"), total("tv").alias("tv"), total("tt").alias("tt"), total("vv").alias("vv"),
        (total("mean") / F.sum("n")).alias("place_mean"), (total("at") / F.sum("n")).alias("place_at"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("mean", "at")))).alias("known"),
    ).where(F.col("months") >= LEAST_MONTHS)
    places = written_once(by_place, "learned_places")
    slope = lambda tv, tt: F.coalesce(F.try_divide(tv, tt), F.lit(0.0))
    common = places.agg(slope(F.sum("tv"), F.sum("tt"))).scalar()
    month = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    # A calendar month without any reading takes the place's mean over the year.
    own = F.try_element_at("known", "month")
    return places.select("*", month).select(
        *PLACE, "month",
        F.coalesce(own["mean"], "place_mean").alias("mean"), F.coalesce(own["at"], "place_at").alias("at"),
        slope(F.col("tv"), F.col("tt")).alias("own_trend"), common.alias("common_trend"),
        F.sqrt(F.greatest(F.col("vv") - slope(F.col("tv"), F.col("tt")) * F.col("tv"), F.lit(0.0)) / F.col("months")).alias("noise"),
    )


def moved_on(shares: tuple[float, float], t: Column) -> Column:
    """The temperature expected at time ``t``."""
    own, common = shares
    return F.col("mean") + (own * F.col("own_trend") + common * F.col("common_trend")) * (t - F.col("at"))


def errors(months: DataFrame, start: _dt.date) -> list[float]:
    """The mean absolute error of each choice of trends over the years after ``start``; none where nothing can be judged."""
    until = F.add_months(F.lit(start), 12 * YEARS_AHEAD)
    judged = months.where((F.col("dt") >= F.lit(start)) & (F.col("dt") < until)).join(learned(months, start), [*PLACE, "month"])
    found = judged.agg(*[F.avg(F.abs(F.col("temperature") - moved_on(s, years_since(start)))).alias(f"_{i}") for i, s in enumerate(TREND_SHARES)]).first()
    return [error for error in found if error is not None]


def forecast_city_temps(
    spark: SparkSession, folder: str, start: _dt.date | str = _dt.date(2004, 1, 1), warehouse: Warehouse | None = None
) -> DataFrame:
    """``forecast``, ``low`` and ``high`` for each place and month of the ten years from ``start`` on.

    Readings from ``start`` on change nothing in it. Where there are any, they serve to report the mean error of the forecast and of
    the plain guess (the mean of the calendar month over thirty years) in table ``checks.forecast_errors``.
    """
    start = as_date(start)
    warehouse = warehouse or working_warehouse(spark, "forecast_city_temps")
    months = written_once(place_months(RawTables(spark, folder).city_temps), "place_months")
    tried = errors(months.where(F.col("dt") < F.lit(start)), start.replace(year=start.year - YEARS_AHEAD))
    shares = TREND_SHARES[tried.index(min(tried))] if tried else TREND_SHARES[0]
    unseen = errors(months, start)
    rows = [(unseen[TREND_SHARES.index(shares)], unseen[0])] if unseen else []
    warehouse.replace_table_as(spark.createDataFrame(rows, "forecast_error double, plain_error double"), "checks", "forecast_errors")

    ahead = F.sequence(F.lit(start), F.add_months(F.lit(start), 12 * YEARS_AHEAD - 1), F.expr("interval 1 month"))
    calendar = spark.range(1).select(F.explode(ahead).alias("dt")).withColumn("month", F.month("dt"))
    expected = moved_on(shares, years_since(start))
    return learned(months, start).join(calendar, "month").select(
        "dt", *PLACE, expected.alias("forecast"), (expected - RANGE * F.col("noise")).alias("low"), (expected + RANGE * F.col("noise")).alias("high")
    )
