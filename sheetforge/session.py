"""Spark session settings suited to the delivery jobs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings applied by build_session; every one is a standard Spark option.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "sheetforge", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and skew-join handling on."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep intermediate tables write there. A session
    that runs inside one process has nothing to share, so it gets a fresh
    temporary folder when the setting is missing. On a cluster a missing
    setting is an error: a machine-local folder would not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        d = tempfile.mkdtemp(prefix="checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return sc.getCheckpointDir().rstrip("/")


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, survives lost executors, and keeps
    columns compressed and prunable for several later reads.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later uses.

    With a checkpoint folder named in the session the rows are written there
    as by :func:`stored`, which also cuts the lineage; without one they
    are persisted to executor memory and disk, and lost blocks are recomputed
    from the lineage.
    """
    if has_checkpoint_dir(df.sparkSession):
        return stored(df)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out
