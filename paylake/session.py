"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job expects: UTC wall clock, adaptive execution with
#: partition coalescing and skew-join splitting, and a 10 MiB size limit for
#: broadcasting one side of a join.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str = "local[*]", app_name: str = "paylake",
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder jobs write their intermediate and output tables under.

    This is the folder the cluster names in ``spark.checkpoint.dir``, which every
    executor reaches. Only a local session may leave it unset; it then uses its
    warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share, or pass output paths")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_paylake_work"
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/paylake/{job}/{uuid.uuid4().hex}"


def stored(table: DataFrame) -> DataFrame:
    """``table``, written to a fresh folder under the checkpoint root and read back from there.

    Unlike a checkpoint, which keeps every partition, a small table comes back in few
    parts, and with its true size, by which Spark decides to broadcast it.
    """
    path = new_run_folder(table.sparkSession, "tables")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
