"""Spark session settings and the shared working folder.

Jobs that must cut lineage or write intermediate tables do so under ``spark.checkpoint.dir``, the
shared folder the cluster names for reliable checkpoints. On a cluster that setting must point at
storage every executor can reach; :func:`work_root` refuses to guess one there.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and partition counts from
# runtime sizes (including the broadcast decision for small join sides and skew splitting), and
# ANSI mode makes bad casts fail instead of silently producing NULL.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Additional settings for very large inputs (hundreds of terabytes on a thousand executors):
# enough initial shuffle partitions for the largest exchange (adaptive execution coalesces small
# ones), larger scan splits, and target post-shuffle partitions of a few hundred megabytes so that
# every task fits in executor memory without excessive spilling.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(app_name: str = "thermograph", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update({k.replace("__", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a private one only in local mode.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``). When it is
    unset and Spark runs in local mode, a fresh folder is made for this process; on a cluster an
    unset folder is an error, because a machine-local path would not survive executor loss.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage shared by all executors"
            )
        folder = tempfile.mkdtemp(prefix="thermograph-checkpoints-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir()
    return folder


def run_id() -> str:
    """A sortable, unique name for one run: UTC time to the second plus a short random suffix."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y_%m_%d_%H_%M_%S")
    return f"{stamp}_{uuid.uuid4().hex[:8]}"


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared working root for one run of ``label``."""
    return join_path(work_root(spark), "thermograph", label, run_id())


def join_path(*parts: str) -> str:
    """Join path parts, keeping a URI scheme such as ``file:`` or ``hdfs://`` intact."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file functions can open a local path."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path


__all__ = [
    "LARGE_CLUSTER_CONF",
    "RECOMMENDED_CONF",
    "build_session",
    "work_root",
    "run_id",
    "fresh_folder",
    "join_path",
    "local_path",
]
