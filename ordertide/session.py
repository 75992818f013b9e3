"""Session helpers: the shared working folder and a session builder for jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs keep their tables, stream checkpoints and lineage cuts under it, so it
    must be visible to every executor (HDFS, S3, a shared mount). It comes from
    ``SparkContext.setCheckpointDir`` or the ``spark.checkpoint.dir`` setting.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        # Fall back to the warehouse folder, which clusters also place on shared storage.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/ordertide/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared root and read it back.

    This cuts the lineage the way a checkpoint does, but computes ``df`` a
    single time; the written table survives the loss of any executor.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def build_session(app_name: str = "ordertide", master: str | None = None, **conf: str) -> SparkSession:
    """Session with the settings the jobs expect (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
