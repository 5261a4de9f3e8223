"""Reading declared sources and storing warehouse tables.

Sources are read with their declared column list: an extra column in the data
is dropped and a missing one raises, so a bronze load never silently fills a
column with NULLs. Tables are stored under one warehouse root, one folder per
layer and table, and every write is a full overwrite.
"""

from __future__ import annotations

import os
import time
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.sources.schemas import SOURCES

WAREHOUSE_CONF = "stratum.warehouse.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PARTITIONS_CONF = "spark.sql.shuffle.partitions"
PARTITION_BYTES = 8 << 20


class MissingColumnError(ValueError):
    """A source lacks a declared column."""


def conform(df: DataFrame, schema: StructType, table: str = "source") -> DataFrame:
    """Keep exactly the declared columns, in declared order and types.

    A column whose stored type already matches is passed through untouched, so
    filters on it still reach the Parquet scan.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks declared column(s): {', '.join(missing)}")
    cols: list[Column] = []
    for f in schema.fields:
        c = F.col(f.name)
        cols.append(c if present[f.name] == f.dataType else c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def source_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, location: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw source from ``location`` under its declared schema.

    ``location`` selects the data set (and so the scale); ``fmt`` is any format
    name Spark can load. A missing or unreadable source raises.
    """
    schema = SOURCES[table]
    path = source_path(location, table) if fmt == "parquet" else f"{location.rstrip('/')}/{table}"
    raw = spark.read.format(fmt).load(path)
    return conform(raw, schema, table)


class SourceSet(Mapping):
    """The raw sources of one data set, read lazily on first use.

    ``overrides`` replaces a source with a DataFrame already in hand, for
    example one produced by another job.
    """

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet",
                 overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            if table not in SOURCES:
                raise KeyError(table)
            self._frames[table] = read_source(self.spark, self.location, table, self.fmt)
        return self._frames[table]

    def __iter__(self):
        return iter(SOURCES)

    def __len__(self) -> int:
        return len(SOURCES)

    def with_table(self, table: str, df: DataFrame) -> "SourceSet":
        frames = dict(self._frames)
        frames[table] = conform(df, SOURCES[table], table)
        return SourceSet(self.spark, self.location, self.fmt, frames)

    @property
    def scale_label(self) -> str:
        return os.path.basename(self.location.rstrip("/")) or "data"

    def dataset_named(self, label: str) -> str:
        """Names the stored tables of this data set under a label; two folders with the same last name differ."""
        return f"{label}-{zlib.crc32(self.location.rstrip('/').encode()):08x}"

    @property
    def dataset(self) -> str:
        return self.dataset_named(self.scale_label)


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of stored tables: ``stratum.warehouse.dir`` if set, else a
    folder inside the session's SQL warehouse, which a cluster points at
    shared storage."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/stratum"
    return root.rstrip("/")


def state_root(spark: SparkSession) -> str:
    """Folder for checkpoints and progress records: the cluster's
    ``spark.checkpoint.dir`` when set, else a folder beside the tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = warehouse_root(spark) + "/_state"
    return root.rstrip("/")


def new_version() -> str:
    """A folder name that no other write has; later ones sort behind earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query inside as soon as it ends.

    Otherwise they stay until the driver happens to collect its garbage, and a job
    that stores many tables fills the disks with the shuffles of all of them. Writes
    at the same time may leave the setting on; no result depends on it.
    """
    with _setting(spark, SHUFFLE_CLEANUP_CONF, "true"):
        yield


@contextmanager
def enough_partitions(spark: SparkSession, inputs: Iterable[DataFrame]) -> Iterator[None]:
    """Plan and run what is inside with at least one shuffle partition for each 8 MB of the inputs' files.

    With a fixed number, each task's share of the rows, and the memory to sort or group
    them, grows with the data. Adaptive execution merges partitions that turn out small.
    """
    paths = [spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(f)) for f in {f for df in inputs for f in df.inputFiles()}]
    size = sum(path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).getLen() for path in paths)
    with _setting(spark, PARTITIONS_CONF, str(max(int(spark.conf.get(PARTITIONS_CONF)), size // PARTITION_BYTES))):
        yield


def _found(spark: SparkSession, pattern: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


def complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of the subfolders to which a write has ended."""
    return [path.split("/")[-2] for path in _found(spark, f"{folder}/*/_SUCCESS")]


class Records:
    """Small named values that are replaced all at once, such as the folders that make up a table.

    Each write is one file in a folder of its own. Readers get the values of the
    last complete write, or nothing before the first. One job at a time may write.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def version(self) -> str | None:
        return max(complete_versions(self.spark, self.folder), default=None)

    def read(self) -> dict[str, str]:
        version = self.version()
        if version is None:
            return {}
        return {r.name: r.value for r in self.spark.read.schema("name string, value string").parquet(f"{self.folder}/{version}").collect()}

    def write(self, values: Mapping[str, str]) -> None:
        self.spark.createDataFrame(sorted(values.items()), "name string, value string").coalesce(1).write.parquet(f"{self.folder}/{new_version()}")


def changed_rows(rows: DataFrame, changed: DataFrame, key: list[str], added: DataFrame) -> DataFrame:
    """``rows`` after those with a changed key went and ``added`` came."""
    kept = rows.join(changed.select(*key), key, "left_anti").select(*rows.columns)
    return kept.unionByName(added.select(*rows.columns))


class Buckets:
    """Rows dealt by a key over many folders, so that a change rewrites only those with changed keys.

    The caller keeps the folders of the table in force, by bucket number, and can
    so put several tables in force together. ``count`` must stay the same for a table.
    """

    def __init__(self, spark: SparkSession, folder: str, count: int):
        self.spark, self.folder, self.count = spark, folder.rstrip("/"), count

    def number(self, key: Column, spread: Column) -> Column:
        """The bucket of a key. Rows without one never change, and lie in all buckets by ``spread``."""
        return F.pmod(F.xxhash64(F.coalesce(key, spread)), F.lit(self.count)).cast("int")

    def write(self, rows: DataFrame, key: str, spread: str) -> dict[int, str]:
        """Store rows in new folders, one for each bucket that has rows."""
        folder = f"{self.folder}/{new_version()}"
        dealt = rows.withColumn("__bucket", self.number(F.col(key), F.col(spread))).repartition("__bucket")
        with shuffles_removed(self.spark):
            dealt.write.partitionBy("__bucket").parquet(folder, compression="zstd")
        return {int(path.rsplit("=", 1)[1]): path for path in _found(self.spark, f"{folder}/__bucket=*")}

    def read(self, parts: Mapping[int, str], schema: StructType) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*parts.values())

    def replace(self, parts: Mapping[int, str], schema: StructType, changed: DataFrame, key: list[str], spread: str, added: DataFrame) -> dict[int, str]:
        """The folders after rows with a changed key went and ``added`` came; ``key`` names the columns of both, bucket key first."""
        numbers = {r.n for r in changed.select(self.number(F.col(key[0]), F.lit(None).cast("long")).alias("n")).distinct().collect()}
        touched = {n: path for n, path in parts.items() if n in numbers}
        now = changed_rows(self.read(touched, schema), changed, key, added)
        return {n: path for n, path in parts.items() if n not in numbers} | self.write(now, key[0], spread)


class Warehouse:
    """Stored tables of one data set: ``<root>/<dataset>/<layer>/<table>``.

    Every write goes to a new version folder, which Spark marks once it is complete,
    so any number of jobs may write a table at once. Readers of an older version
    keep their files, and a failed write leaves the table as it was. Old versions
    stay until their owner removes them.
    """

    def __init__(self, spark: SparkSession, dataset: str, root: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.dataset = dataset
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.fmt = fmt
        self.written: dict[str, str] = {}

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{self.dataset}/{layer}/{table}"

    def write(self, df: DataFrame, layer: str, table: str, partition_by: Iterable[str] = (),
              sort_within: Iterable[str] = (), min_files: int | None = None) -> DataFrame:
        """Replace a stored table with ``df`` and return the stored rows."""
        path = f"{self.path(layer, table)}/{new_version()}"
        rows = write_table(df, path, self.fmt, partition_by, sort_within, self.spark, min_files)
        self.written[table] = path
        return rows

    def version(self, layer: str, table: str) -> str | None:
        """The last complete version of a table, if there is one."""
        return max(complete_versions(self.spark, self.path(layer, table)), default=None)

    def read(self, layer: str, table: str) -> DataFrame:
        version = self.version(layer, table)
        if version is None:
            raise FileNotFoundError(f"{self.path(layer, table)} holds no complete version")
        return self.spark.read.format(self.fmt).load(f"{self.path(layer, table)}/{version}")

    def exists(self, layer: str, table: str) -> bool:
        """True when a complete version of the table is stored."""
        return self.version(layer, table) is not None


def spread(df: DataFrame, min_partitions: int) -> DataFrame:
    """``df`` spread round-robin over ``min_partitions`` when it is read in fewer
    splits, else unchanged (no shuffle). Meant for scans of stored or raw
    tables, whose split count is known without running anything."""
    if df.rdd.getNumPartitions() < min_partitions:
        return df.repartition(min_partitions)
    return df


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Iterable[str] = (),
                sort_within: Iterable[str] = (), spark: SparkSession | None = None,
                min_files: int | None = None) -> DataFrame:
    """Fully replace the table at ``path`` with ``df``; return it read back.

    With ``partition_by`` each task writes its rows of every partition to a file
    of its own, so a large partition is shared by all tasks and no row is shuffled
    for it; ``sort_within`` orders rows inside each written file. With ``min_files``, rows that arrive in fewer
    partitions (a source kept in a handful of large files) are first spread
    round-robin over that many, so every later reader of the table scans it in
    parallel; input already split that finely is written as it comes, with no
    shuffle.
    """
    partition_by, sort_within = list(partition_by), list(sort_within)
    out = spread(df, min_files) if min_files and not partition_by else df
    if sort_within:
        out = out.sortWithinPartitions(*(partition_by + sort_within))
    writer = out.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    session = spark or df.sparkSession
    with shuffles_removed(session):
        writer.save(path)
    return session.read.format(fmt).load(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder and return it.

    A folder the cluster already set is used as is; otherwise the shared
    ``spark.checkpoint.dir`` setting, else a folder under :func:`state_root`.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = state_root(spark) + "/checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder
