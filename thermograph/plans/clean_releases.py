"""Releases of the three clean tables: built beside the current one, and switched all at once.

Each build of the tables stores its rows in folders of its own. Which build is current is told by the last row of
a small table of switches, to which publishing and going back each append one row. Spark commits an
appended file as a whole, so readers see either release, and all three tables change over together.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.functions.columns import as_date
from thermograph.operators.cleaning import after_cutoff
from thermograph.plans.cleaning import clean_city_df, clean_country_df, clean_state_df, written_once
from thermograph.schemas import CLEAN_CITY_SCHEMA, COUNTRY_SCHEMA, STATE_SCHEMA
from thermograph.session import fresh_folder, join_path, run_id
from thermograph.sources.tables import RawTables
from thermograph.sources.warehouse import Warehouse

NAMESPACE = "releases"
SCHEMAS = {"city_clean": CLEAN_CITY_SCHEMA, "country_clean": COUNTRY_SCHEMA, "state_clean": STATE_SCHEMA}
REPORT = "release int, table_name string, row_count bigint, first_date date, last_date date, is_current boolean"
SWITCHES = "number bigint, release int, build string"


class Releases:
    """The releases kept in a warehouse. One job at a time may publish or switch."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.folder = warehouse.create_namespace(NAMESPACE)
        self.switches_folder = join_path(self.folder, "switches")
        self.spark.createDataFrame([], SWITCHES).write.mode("ignore").parquet(self.switches_folder)

    def switches(self) -> DataFrame:
        """Every switch so far: its ``number``, and the ``release`` and ``build`` that it made current."""
        return self.spark.read.schema(SWITCHES).parquet(self.switches_folder)

    def build(self, tables: Mapping[str, DataFrame]) -> str:
        """Store the rows of all tables, still hidden from readers; returns the build's name."""
        name = run_id()
        for table, schema in SCHEMAS.items():
            typed = tables[table].select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
            typed.write.parquet(join_path(self.folder, table, f"build={name}"))
        return name

    def publish(self, release: int, build: str) -> None:
        """Give a finished build a release number of its own and let all readers use it."""
        if not self.switches().where(F.col("release") == release).isEmpty():
            raise ValueError(f"release {release} is published already")
        self._switch(release, build)

    def go_back(self, release: int) -> None:
        """Let all readers use an earlier release again."""
        known = self.switches().where(F.col("release") == release).first()
        if known is None:
            raise ValueError(f"release {release} was never published")
        self._switch(release, known["build"])

    def _switch(self, release: int, build: str) -> None:
        last = self.switches().agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
        self.spark.createDataFrame([(last + 1, release, build)], SWITCHES).coalesce(1).write.mode("append").parquet(self.switches_folder)
        if last == 0:
            self.name_tables()

    def current(self) -> int | None:
        """The current release; None before the first switch."""
        return self.switches().agg(F.max_by("release", "number")).first()[0]

    def stored(self, name: str) -> DataFrame:
        """The rows of table ``name`` in all builds, with their ``build``."""
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
        return self.spark.read.schema(f"{fields}, build string").parquet(join_path(self.folder, name))

    def name_tables(self) -> None:
        """Make the tables readable by name; a name looks up the current release whenever it is read."""
        database = self.warehouse.database(NAMESPACE)
        for name, schema in SCHEMAS.items():
            self.spark.sql(f"""
                CREATE OR REPLACE VIEW `{database}`.{name} AS
                SELECT {", ".join(schema.names)} FROM parquet.`{join_path(self.folder, name)}`
                WHERE build = (SELECT max_by(build, number) FROM parquet.`{self.switches_folder}`)
            """)

    def report(self) -> DataFrame:
        """One row per published release and table: ``release``, ``table_name``, ``row_count``, ``first_date``, ``last_date``, ``is_current``."""
        if self.current() is None:
            return self.spark.createDataFrame([], REPORT)
        published = self.switches().select("release", "build").distinct()
        now = self.switches().agg(F.max_by("release", "number")).scalar()

        def of_table(name: str) -> DataFrame:
            rows = self.stored(name).groupBy("build").agg(F.count(F.lit(1)).alias("row_count"), F.min("dt").alias("first_date"), F.max("dt").alias("last_date"))
            return published.join(rows, "build", "left").select(
                "release", F.lit(name).alias("table_name"), F.coalesce("row_count", F.lit(0)).alias("row_count"), "first_date", "last_date", (F.col("release") == now).alias("is_current")
            )

        return reduce(DataFrame.unionByName, map(of_table, SCHEMAS))


def clean_tables(raw: RawTables, cutoff: _dt.date | str) -> dict[str, DataFrame]:
    """The three clean tables built from the raw readings after ``cutoff``."""
    return {
        "city_clean": clean_city_df(raw.city_temps, raw.major_city_temps, cutoff),
        "country_clean": clean_country_df(raw.country_temps, cutoff),
        "state_clean": clean_state_df(raw.state_temps, cutoff),
    }


def release_clean_tables(
    spark: SparkSession, folder: str, cutoffs: Sequence[str] = ("1755-09-01", "1849-12-31"), unfinished: str = "1899-12-31", warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a release per cutoff, write another one without publishing it, and go back to the first; report all.

    ``unfinished`` is the cutoff of a release whose run ends before the switch, so readers never meet it.

    The readings are cleaned once, from the earliest cutoff on. A later cutoff drops whole months and changes no other.
    """
    raw = RawTables(spark, folder)
    releases = Releases(warehouse or Warehouse(spark, fresh_folder(spark, "release_clean_tables")))
    earliest = min(map(as_date, [*cutoffs, unfinished]))
    clean = {name: written_once(df, name) for name, df in clean_tables(raw, earliest).items()}
    after = lambda cutoff: {name: after_cutoff(df, cutoff) for name, df in clean.items()}
    for number, cutoff in enumerate(cutoffs, 1):
        releases.publish(number, releases.build(after(cutoff)))
    releases.build(after(unfinished))
    releases.go_back(1)
    return releases.report()
