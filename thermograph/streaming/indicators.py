"""Unpivot wide indicator rows into the four long subject tables as they arrive.

Each micro-batch's long rows are written to every subject table under a ``batch_id`` partition
with dynamic partition overwrite: a replayed batch replaces its own partition, so a restart never
doubles rows, and the checkpoint makes sure no batch is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from thermograph.operators.cleaning import unpivot_years
from thermograph.plans.modeling import subject_wide_df
from thermograph.schemas import INDICATOR_SCHEMA, LONG_SCHEMA, SUBJECTS
from thermograph.session import join_path
from thermograph.sources.tables import exact_glob, table_path
from thermograph.sources.warehouse import Warehouse, working_warehouse

STREAM_NAMESPACE = "clean"
BATCH_COLUMN = "batch_id"


def _table(subject: str) -> str:
    return f"{subject}_long"


def start_indicator_long_stream(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    checkpoint: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream: Parquet files of wide indicator rows -> four long subject tables."""
    reader = spark.readStream.schema(INDICATOR_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    wide = reader.parquet(source)
    warehouse.create_namespace(STREAM_NAMESPACE)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        for subject in SUBJECTS:
            long = unpivot_years(subject_wide_df(batch, subject)).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            (
                long.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH_COLUMN)
                .parquet(warehouse.path(STREAM_NAMESPACE, _table(subject)))
            )

    writer = wide.writeStream.foreachBatch(append_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_indicator_long_tables(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The four streamed long tables together, with a ``subject`` column (batch partitions dropped)."""
    schema = T.StructType(LONG_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    parts = []
    for subject in SUBJECTS:
        df = spark.read.schema(schema).parquet(warehouse.path(STREAM_NAMESPACE, _table(subject)))
        parts.append(df.select(F.lit(subject).alias("subject"), *[f.name for f in LONG_SCHEMA.fields]))
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out


def stream_indicator_long(spark: SparkSession, folder: str) -> DataFrame:
    """Run the unpivot stream over the indicator rows of ``folder`` until caught up; return all long rows."""
    warehouse = working_warehouse(spark, "stream_indicator_long")
    query = start_indicator_long_stream(
        spark, exact_glob(table_path(folder, "country_indicators")), warehouse, join_path(warehouse.root, "_stream_checkpoint")
    )
    query.awaitTermination()
    return read_indicator_long_tables(spark, warehouse)
