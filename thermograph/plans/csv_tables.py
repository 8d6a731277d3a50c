"""Loading CSV files with unknown columns into staging tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.plans.jobs import STAGING_NAMESPACE
from thermograph.sources.csv import load_csv_text
from thermograph.sources.warehouse import Warehouse

# Forms of a whole field that are read as a number or a time.
WHOLE_NUMBER = r"^[+-]?[0-9]{1,38}$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"
LONG_DIGITS = 18
PREVIEW_ROWS = 5
REPORT = "table_name string, column_name string, position int, kind string, row_count bigint, filled bigint"


def column_counts(column: Column) -> Column:
    """How many fields are filled, and how many of these have each form."""
    return F.struct(
        F.count(column).alias("filled"),
        F.count_if(column.rlike(WHOLE_NUMBER)).alias("whole"),
        F.count_if(column.rlike(NUMBER)).alias("numbers"),
        F.count_if(column.rlike(TIME) & column.try_cast("timestamp").isNotNull()).alias("times"),
        F.max(F.length(column)).alias("longest"),
    )


def kind_and_type(counts) -> tuple[str, str]:
    """The kind of a column and the Spark type that keeps all its values."""
    filled = counts["filled"]
    if filled and counts["whole"] == filled:
        return "number", "bigint" if counts["longest"] <= LONG_DIGITS else "decimal(38,0)"
    if filled and counts["numbers"] == filled:
        return "number", "double"
    if filled and counts["times"] == filled:
        return "time", "timestamp"
    return "text", "string"


def load_csv_tables(warehouse: Warehouse, files: Mapping[str, str], show: bool = True) -> DataFrame:
    """Load each headed CSV file of ``files`` (table name to path) into a staging table of that name.

    A column becomes a number or a time if every filled field has that form, else it stays text,
    unchanged. Empty fields are NULL. One pass over a file finds the types, a second one loads it.
    ``show`` prints the first rows of each table.

    Returns one row per table and column: ``table_name``, ``column_name``, ``position`` from 1,
    ``kind`` (number, time or text), ``row_count`` and ``filled``.
    """
    report = []
    for table, path in files.items():
        fields = load_csv_text(warehouse.spark, path)
        named = [fields[f"`{name.replace('`', '``')}`"] for name in fields.columns]
        total, *counts = fields.agg(F.count(F.lit(1)), *[column_counts(c).alias(f"_{i}") for i, c in enumerate(named)]).first()
        kinds = [kind_and_type(c) for c in counts]
        typed = [c.cast(type_).alias(name) for c, name, (_, type_) in zip(named, fields.columns, kinds)]
        warehouse.replace_table_as(fields.select(*typed), STAGING_NAMESPACE, table)
        if show:
            warehouse.table(STAGING_NAMESPACE, table).show(PREVIEW_ROWS)
        for position, (name, (kind, _), count) in enumerate(zip(fields.columns, kinds, counts), 1):
            report.append((table, name, position, kind, total, count["filled"]))
    return warehouse.spark.createDataFrame(report, REPORT)
