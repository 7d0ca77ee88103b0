"""Session-level helpers: the shared checkpoint folder and lineage cuts.

Jobs that iterate over the same data (model fits, searches) or write side
outputs need a folder every executor can reach. It is the cluster's
`spark.checkpoint.dir` or, where that is unset, the session's warehouse.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder that the session shares with every executor."""
    return (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CLEANUP_LOCK = Lock()


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries made in here leave no shuffle files once they have ended.

    Otherwise the files stay until the driver collects garbage, so the steps
    of a long job add up on disk.
    """
    with _CLEANUP_LOCK:
        before = spark.conf.get(CLEANUP, "false")
        spark.conf.set(CLEANUP, "true")
        try:
            yield
        finally:
            spark.conf.set(CLEANUP, before)


def stable(df: DataFrame) -> DataFrame:
    """Cut the lineage of `df` before it is read many times.

    The rows are written to the shared folder, so losing an executor costs
    nothing.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    with _shuffles_removed(df.sparkSession):
        once = df.select("*")
    return once.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like `stable`, for large tables: compressed by column, so they take a fraction of the space.

    Later reads load only the columns that they need. The rows are no longer
    partitioned as `df` was.
    """
    path = work_dir(df.sparkSession, "stored")
    with _shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reuse(df: DataFrame) -> DataFrame:
    """Keep `df` for a few reads within one job (memory, spilling to disk).

    Cheaper than `stable` when the lineage is short and the reads are few; a
    lost block is recomputed from lineage. It is filled once up front, so
    branches of the next plan that read it do not race to compute it.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def table_dir(spark: SparkSession, name: str) -> str:
    """The lasting folder of a table that jobs append to."""
    return f"{shared_dir(spark)}/panelcast/{name}"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the side outputs of one job run."""
    return f"{table_dir(spark, name)}/{uuid.uuid4().hex}"
