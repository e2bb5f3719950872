"""Cutting a plan's history through the shared folder of checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.store import new_run_dir, work_root

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the folder of ``spark.checkpoint.dir``.

    Later steps read the stored rows, also when an executor is lost, and see
    them in the same order and partitions.
    """
    work_root(df.sparkSession)
    return df.checkpoint()


def apart(df: DataFrame) -> DataFrame:
    """``df`` for a join that leaves both sides on the executors.

    Spark sends small tables to all of them by way of the driver. A plan with many joins of tables
    that grow with the corpus would fill the driver's memory with them.
    """
    return df.hint("merge")


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Its shuffle files go then, instead of filling disks until the end."""
    conf = df.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the same folder and read back; smaller there, but in any order."""
    return _write(df, new_run_dir(df.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that stores tables like :func:`stored`, in a new folder that goes at the end."""
    folder, numbers = new_run_dir(spark, label), count()
    try:
        yield lambda df: _write(df, f"{folder}/{next(numbers)}")
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
