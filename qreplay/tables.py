"""Access to the stored tables and to shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "query_log", "log_files", "exclusion_patterns",
    "replay_runs", "replay_results", "result_spool",
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table from ``tables_dir``."""
    use_configured_checkpoint_dir(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def use_configured_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at ``spark.checkpoint.dir`` when that setting is
    present but the context has no checkpoint folder yet (for example when it
    was set on the session after start-up)."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep staged tables, streaming checkpoints and exports below it, so
    every executor sees them and they survive executor loss.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/qreplay-work/{name}-{uuid.uuid4().hex[:12]}"
