"""Storage and sizing helpers of the corpus operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, for what later sessions need too; without that setting, this session's own folder."""
    return (spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark)).rstrip("/")


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that all executors see.

    It is the one in ``spark.checkpoint.dir``. Only a local session without
    that setting gets a folder of its own.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries made in this block remove their shuffle files when they end, instead of at some later garbage collection."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Write rows to the shared folder and read them from there, so that lost executors cost nothing that came before."""
    shared_folder(rows.sparkSession)
    with _shuffles_removed(rows.sparkSession):
        return rows.select("*").checkpoint()


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows as Parquet under a new path in the shared folder and read them from there."""
    path = f"{shared_folder(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    with _shuffles_removed(rows.sparkSession):
        rows.select("*").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


class Scratch:
    """Tables that a job keeps in the shared folder for as long as it needs them.

    They are compressed, unlike checkpoints, and small ones are read in few
    tasks. A table's older version goes as soon as a newer one is complete, so
    a job of many rounds takes the disk of one.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, {}

    def keep(self, rows: DataFrame, name: str) -> DataFrame:
        """Write rows, read them from there from now on, and remove what had this name before."""
        path = f"{shared_folder(self.spark)}/{name}-{uuid.uuid4().hex}"
        with _shuffles_removed(self.spark):
            rows.select("*").write.parquet(path)
        self.drop(name)
        self.paths[name] = path
        return self.spark.read.schema(rows.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that nothing reads any more."""
        for path in [self.paths.pop(n) for n in names if n in self.paths]:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


def with_fields(rows: DataFrame, columns: Iterable[str], added: str) -> StructType:
    """The schema of some columns of a table, followed by fields written as DDL."""
    return StructType([*(rows.schema[c] for c in columns), *StructType.fromDDL(added)])


def partitions(spark: SparkSession) -> int:
    """How many parts a shuffle of this session has."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
