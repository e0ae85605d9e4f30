"""Spark session settings and the shared folder the jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins and coalesces small
# shuffle partitions at run time; skew-join splitting guards the hot issuer.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "insiderlake", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_ROOTS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a private folder of its own (as in tests), created once per
    context; a cluster session must name a shared folder, since
    executor-local paths do not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
        root = _LOCAL_ROOTS.setdefault(id(sc), tempfile.mkdtemp(prefix="insiderlake-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_store_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one job run's tables."""
    return os.path.join(shared_root(spark), "insiderlake", f"{name}-{uuid.uuid4().hex[:12]}")


def utc(ts: datetime) -> datetime:
    """Treat a naive datetime as UTC; aware ones are kept."""
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint goes to the shared folder, so a lost executor never forces
    the plan to be recomputed.  Persisting first lets the checkpoint write
    reuse the computed blocks instead of running the plan a second time.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def keep(df: DataFrame) -> DataFrame:
    """Persist a cheap-to-rebuild intermediate used by several actions.

    Unlike ``materialize`` the lineage stays: a lost block is recomputed from
    its short plan.  Callers ``unpersist`` it when done.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)
