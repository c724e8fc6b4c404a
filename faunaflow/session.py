"""Spark session settings and the shared output folder of written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "faunaflow.output.dir"

# Settings the loader is tuned for; all are standard Spark options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # broadcast only sides whose size was measured at run time (adaptive execution), never on estimates
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    # keep the planned parallelism after a join turns into a broadcast at run time
    "spark.sql.adaptive.localShuffleReader.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    # streaming de-duplication and windows without a cutoff keep state that grows with the
    # landed pages: keep it in RocksDB on local disk rather than in the executors' heap
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "faunaflow", **conf: str) -> SparkSession:
    """A session with the recommended settings (extra options override them)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables.

    ``faunaflow.output.dir`` when set, else the cluster's checkpoint folder
    (``spark.checkpoint.dir`` or the context's checkpoint directory), else the
    session's table warehouse (``spark.sql.warehouse.dir``).  It must be
    visible to every executor; a machine-local folder is wrong on a cluster.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError(
            "no output folder: set faunaflow.output.dir or spark.checkpoint.dir to a shared location"
        )
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the output root for one run of one job."""
    return f"{output_root(spark)}/faunaflow/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Only the remote API reader runs Python on executors.  On a cluster, install
    the package on the workers or pass it with ``--py-files``.  Otherwise the
    package is zipped into a fresh folder of the shared output root and added
    with ``addPyFile``; when that root is a URI that Python cannot write to
    (``hdfs://``, ``s3a://``, ...) nothing is shipped.
    """
    if spark.conf.get("faunaflow.shipped", "false") == "true":
        return
    import os
    import zipfile

    target = new_output_dir(spark, "package")
    if target.startswith("file:"):
        target = "/" + target[len("file:"):].lstrip("/")
    if "://" in target or not target.startswith("/"):
        return
    os.makedirs(target, exist_ok=True)
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(target, "faunaflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("faunaflow.shipped", "true")
