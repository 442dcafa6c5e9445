"""Spark session settings and the shared work folder for checkpoints and outputs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every loadwright session wants, whatever the cluster:
# adaptive execution (coalescing, skew joins, runtime broadcast), timestamps
# without zone (the inputs are local time), and a cap on plan strings so the
# event log never renders a multi-megabyte plan.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.maxPlanStringLength": "8192",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, memory: str = "16g", app_name: str = "loadwright") -> SparkSession:
    """A local session for development and tests (no web UI, warehouse in a temporary folder)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="loadwright-warehouse-"))
        .appName(app_name)
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings of ``RECOMMENDED_CONF`` to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:  # static settings of a running session stay as they are
            pass
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses the cluster's ``spark.checkpoint.dir``.  Only when none is set (a local
    session) is a fresh temporary folder created and registered.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="loadwright-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the work root for one run's outputs."""
    return f"{work_root(spark)}/{kind}-{uuid.uuid4().hex[:12]}"
