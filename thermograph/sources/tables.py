"""The raw source tables, read from a folder holding one Parquet dataset per table.

Each table is read with its declared schema, so Spark reads no footers to infer one, and only the
columns and row groups a query needs reach the executors (column pruning and predicate pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermograph.schemas import RAW_SCHEMAS
from thermograph.session import join_path


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


class RawTables:
    """Lazy access to the six raw tables of one folder: ``RawTables(spark, folder).city_temps``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


def exact_glob(path: str) -> str:
    """A pattern that only ``path`` matches: file streams take a folder or a pattern, not a single file."""
    return f"{path[:-1]}[{path[-1]}]"
