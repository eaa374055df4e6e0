"""Session helpers: recommended settings, checkpoint folder and job workspaces."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins from the
# real sizes of shuffled data (broadcasting only what proved small) and splits
# skewed partitions of sort-merge joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Lets a frame drop its shuffle files when its job ends; Spark reads it as the frame is made.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings = threading.Lock()


def build_session(master: str | None = None, app_name: str = "crewbrief",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    ``spark.checkpoint.dir`` names it. When the session leaves it unset, the
    folder ``_checkpoints`` below the session's warehouse directory (the
    configured table storage) is used and registered as the checkpoint folder.
    Jobs cut long lineages with reliable checkpoints and write their table
    versions below this folder, so it must be visible to every executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/crewbrief/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint folder and return the reloaded frame.

    The shuffle files behind it go at once, so jobs of many steps hold those of one step on disk.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    with _settings:
        before = spark.conf.get(_DROP_SHUFFLES)
        spark.conf.set(_DROP_SHUFFLES, "true")
        try:
            own = df.select("*")
        finally:
            spark.conf.set(_DROP_SHUFFLES, before)
    return own.checkpoint(eager=True)
