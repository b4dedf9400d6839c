"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution (runtime broadcast of
# small sides by measured size, skew-join splitting, partition coalescing) and
# a UTC session so wall-clock timestamps never shift. Checkpoints go once nothing
# refers to them any more.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Folders that the running job has made for its intermediate tables.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def build_session(master: str | None = None, app_name: str = "slopewatch", extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    Where that is not set, a folder in the warehouse; on a cluster that must be
    shared storage as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/_intermediate").rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for one run of one job.

    Within a function marked ``removes_intermediates`` the folder goes when that ends.
    """
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    if _made.get() is not None:
        _made.get().append(path)
    return path


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and return a reader of it.

    Used where a costly intermediate (parsed file bodies, a run's batch) is read
    by several later plans: each later plan scans the written table instead of
    recomputing it, and the lineage is cut, so a lost executor costs a re-read,
    not a re-parse.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself; one that does not exist is no error."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def detached(df: DataFrame) -> DataFrame:
    """``df`` computed once into Spark's own checkpoint files, so that what it was made from can go."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def removes_intermediates(job: Callable) -> Callable:
    """Mark a job whose intermediate tables are removed when it ends, whether it succeeds or not.

    A DataFrame that it returns is computed first.
    """

    @wraps(job)
    def run(*args, **named):
        made: list[str] = []
        token = _made.set(made)
        try:
            out = job(*args, **named)
            return detached(out) if made and isinstance(out, DataFrame) else out
        finally:
            _made.reset(token)
            for path in made:
                remove_folder(SparkSession.active(), path)

    return run
