"""One temperature per place and month from readings that may contradict each other."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.operators.cleaning import after_cutoff
from thermograph.plans.anomalies import PLACE
from thermograph.schemas import DEFAULT_CUTOFF, TEMP, UNCERTAINTY
from thermograph.sources.tables import RawTables


def best_temperatures(readings: DataFrame) -> DataFrame:
    """Per month and place: the ``temperature`` that fits its ``readings`` best, their ``spread``, and whether they ``conflict``.

    A reading's weight is the inverse square of its uncertainty. Readings without a usable uncertainty count
    only where there are no others. Two readings conflict if their ranges don't meet: it is enough to compare the range
    that begins highest with the one that ends lowest.
    """
    usable = F.col(UNCERTAINTY) > 0
    weight = F.when(usable, 1 / (F.col(UNCERTAINTY) * F.col(UNCERTAINTY)))
    reach = F.when(usable, F.col(UNCERTAINTY)).otherwise(0.0)
    pair = F.struct(F.col(TEMP).alias("t"), reach.alias("u"))
    # One move by place serves both the removal of copies and the months.
    grouped = readings.repartition(*PLACE).distinct().groupBy(*PLACE, "dt").agg(
        F.coalesce(F.sum(F.col(TEMP) * weight) / F.sum(weight), F.avg(TEMP)).alias("temperature"),
        F.count(F.lit(1)).alias("readings"),
        (F.max(TEMP) - F.min(TEMP)).alias("spread"),
        F.max_by(pair, F.col(TEMP) - reach).alias("high"),
        F.min_by(pair, F.col(TEMP) + reach).alias("low"),
    )
    apart = F.round(F.col("high.t") - F.col("low.t"), 6) > F.round(F.col("high.u") + F.col("low.u"), 6)
    return grouped.select("dt", *PLACE, "temperature", "readings", "spread", apart.alias("conflict"))


def reconcile_city_readings(spark: SparkSession, folder: str, cutoff: _dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """The best temperature of each place and month after ``cutoff`` from both city files."""
    raw = RawTables(spark, folder)
    both = raw.city_temps.unionByName(raw.major_city_temps)
    return best_temperatures(after_cutoff(both.where(F.col(TEMP).isNotNull()), cutoff))
