"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps and runtime re-planning.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, app: str = "genehood") -> SparkSession:
    """A local session for scripts and tests, with shuffle width sized to the cores."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(cores))
               .config("spark.driver.memory", "8g"))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and is used as it is. Only when
    it is unset in a local session, as in tests, is a fresh folder made and registered.
    """
    sc = spark.sparkContext
    registered = sc.getCheckpointDir()
    if registered:
        return registered
    current = sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="genehood-ckpt-")
    sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder and return it with a short plan.

    Used where a result is reused many times, must not be recomputed differently
    (generated ids), or ends a round of an iterative job; a lost executor then only
    repeats work since the last cut. The rows are persisted while the checkpoint is
    written, so the plan runs once rather than once for the count and once more for
    the files, and the result keeps the partitioning of ``df``.
    """
    checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out
