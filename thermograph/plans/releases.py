"""Newer releases of the indicator file: what they change, and the long tables brought up to date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.plans.cleaning import CLEAN_NAMESPACE, subject_long_df, subject_long_job
from thermograph.schemas import SUBJECTS
from thermograph.sources.warehouse import Warehouse

VALUE_KEY = ["dt", "countryName", "metricCode"]


def value_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Values that two long tables do not share: one row per key with ``change``, ``old_value`` and ``new_value``.

    Both tables are reduced together by key, which needs one shuffle and treats missing names as
    equal. Where a table repeats a key, its smallest value counts.
    """
    none = F.lit(None).cast("double")
    both = old.select(*VALUE_KEY, F.col("statistic").alias("old"), none.alias("new")).union(
        new.select(*VALUE_KEY, none, "statistic")
    )
    values = both.groupBy(*VALUE_KEY).agg(F.min("old").alias("old_value"), F.min("new").alias("new_value"))
    change = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "withdrawn").otherwise("revised")
    changed = values.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return changed.select(*VALUE_KEY, change.alias("change"), "old_value", "new_value")


def refresh_indicators(warehouse: Warehouse, release: DataFrame) -> DataFrame:
    """Bring the four long subject tables to ``release`` (wide indicator rows) and list what that changes.

    The changes are written to ``checks.indicator_changes`` before any subject table is replaced. A
    rerun after a stop ends with the same subject tables; its list then holds what was still open.
    """
    changes = []
    for subject in SUBJECTS:
        stored = warehouse.table(CLEAN_NAMESPACE, f"{subject}_long")
        found = value_changes(stored, subject_long_df(release, subject))
        changes.append(found.select(F.lit(subject).alias("subject"), *found.columns))
    warehouse.replace_table_as(reduce(DataFrame.unionByName, changes), "checks", "indicator_changes")
    for subject in SUBJECTS:
        subject_long_job(release, subject, warehouse)
    return warehouse.table("checks", "indicator_changes")
