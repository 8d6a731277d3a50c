"""Writing tables, views and stage snapshots.

A :class:`Warehouse` is a root folder holding one sub-folder per namespace (layer) and one folder per
table. A table's folder holds its versions, each a Parquet dataset. Writes are plain DataFrame writes:

* ``create_table_as``   refuses to replace an existing table;
* ``replace_table_as``  rebuilds a table, so reruns replace instead of appending;
* ``write_typed_table`` casts by field name to a declared schema, then replaces the table.

A replacement is written beside the version before it and counts from the moment Spark marks it as
complete. A run that stops earlier leaves the table as it was. Earlier versions stay, so whoever reads one reads on,
and a table may be rebuilt from its own contents.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermograph.session import fresh_folder, join_path, run_id

# Tables that are written in place, such as those of streams, live in the version with number 0.
_VERSION = re.compile(r"v(\d+)")


class Warehouse:
    """Tables under ``root``: ``<root>/<namespace>/<table>/<version>``.

    With ``named``, Spark SQL reads each table by name, such as ``clean.city_clean``. The names belong to the
    first warehouse of a catalog that uses them; another one gets names of its own (:meth:`name`).
    """

    def __init__(self, spark: SparkSession, root: str, named: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.named = named

    # namespaces -----------------------------------------------------------------------------
    def database(self, namespace: str) -> str:
        """The catalog database of ``namespace``: of the same name unless another warehouse holds that."""
        if self.spark.catalog.databaseExists(namespace):
            location = self.spark.catalog.getDatabase(namespace).locationUri
            if urlsplit(location).path.rstrip("/") != urlsplit(join_path(self.root, namespace)).path:
                return f"{namespace}_{zlib.crc32(self.root.encode()):08x}"
        return namespace

    def name(self, namespace: str, table: str) -> str:
        """The name under which Spark SQL reads the table."""
        return f"`{self.database(namespace)}`.`{table}`"

    def create_namespace(self, name: str) -> str:
        """Create namespace ``name`` if missing, with its catalog database in a named warehouse."""
        location = join_path(self.root, name)
        if self.named:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(name)}` LOCATION '{location}'")
        return location

    # tables ---------------------------------------------------------------------------------
    def versions(self, namespace: str, table: str) -> dict[int, bool]:
        """The numbers of the table's versions, each with whether it was written in full (one written in place always counts)."""
        home = self.spark._jvm.org.apache.hadoop.fs.Path(join_path(self.root, namespace, table))
        files = home.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = {}
        for status in files.listStatus(home) if files.exists(home) else []:
            number = _VERSION.fullmatch(status.getPath().getName())
            if number:
                done = self.spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                found[int(number[1])] = number[1] == "0" or files.exists(done)
        return found

    def exists(self, namespace: str, table: str) -> bool:
        return any(self.versions(namespace, table).values())

    def path(self, namespace: str, table: str) -> str:
        """The folder of the table's current version: the last complete one."""
        current = max((n for n, complete in self.versions(namespace, table).items() if complete), default=0)
        return join_path(self.root, namespace, table, f"v{current}")

    def replace_table_as(self, df: DataFrame, namespace: str, table: str, partition_by=None) -> str:
        """Write ``df`` as the table's whole new contents (a repeatable rebuild)."""
        self.create_namespace(namespace)
        target = join_path(self.root, namespace, table, f"v{max(self.versions(namespace, table), default=0) + 1}")
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(target)
        self.register(namespace, table)
        return target

    def create_table_as(self, df: DataFrame, namespace: str, table: str, partition_by=None) -> str:
        """Write ``df`` as a new table; fail if the table already exists."""
        if self.exists(namespace, table):
            raise FileExistsError(f"table {namespace}.{table} exists in {self.root}")
        return self.replace_table_as(df, namespace, table, partition_by)

    def register(self, namespace: str, table: str) -> None:
        """Let the table's catalog name read its current version. The name changes over in one step."""
        if self.named:
            self.create_namespace(namespace)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(namespace, table)} AS SELECT * FROM parquet.`{self.path(namespace, table)}`")

    def write_typed_table(
        self, df: DataFrame, namespace: str, table: str, schema: T.StructType, partition_by=None
    ) -> str:
        """Cast ``df``'s columns by field name to ``schema``, then replace the table."""
        typed = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        return self.replace_table_as(typed, namespace, table, partition_by)

    def table(self, namespace: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(namespace, table))

    # views ----------------------------------------------------------------------------------
    def create_view(self, df: DataFrame, name: str) -> str:
        """Publish ``df`` as a session view (created or replaced); its plan, order included, is kept."""
        df.createOrReplaceTempView(name)
        return name


def working_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A warehouse for one run in the shared working folder; its tables take no catalog names."""
    return Warehouse(spark, fresh_folder(spark, label), named=False)


def write_records_text(df: DataFrame, path: str, compression: str = "none") -> str:
    """Dump rows as JSON lines, one record per line, NULL fields kept; replaces ``path``."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path, compression=compression)
    return path


def snapshot_stages(stages: Mapping[str, DataFrame], base: str, stamp: str | None = None) -> str:
    """Dump each stage of a job as gzipped JSON lines under ``<base>/<run time>/<stage>``.

    Stages are written independently from their own plans (Parquet scans are cheap to repeat), so
    nothing is cached and a lost executor only recomputes its own partitions. Their jobs run at the same time, so that
    one stage's last tasks leave no cores idle.
    """
    folder = join_path(base, stamp or run_id())
    with ThreadPoolExecutor(len(stages)) as jobs:
        list(jobs.map(lambda name: write_records_text(stages[name], join_path(folder, name), "gzip"), stages))
    return folder
