"""Layer tables: partitioned by load date, replaced one date at a time."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMN = "load_date"
#: Dates whose files one task keeps open. Spark sorts the rows of a task by date only where it holds more dates than that.
OPEN_DATES = 8


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    On a cluster ``spark.checkpoint.dir`` names storage every executor sees.
    Where it is unset (a local session), a fresh local folder is created and
    registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if not root:
        root = context_dir
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="reelstats-")
    if not context_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/reelstats/{job}/{uuid.uuid4().hex}"


def write_layer(df: DataFrame, path: str, mode: str = "replace", fmt: str = "parquet",
                partition_by: str | None = PARTITION_COLUMN, dates: Collection[date] = (),
                build: Callable[[DataFrame], DataFrame] | None = None, gather: bool = True) -> None:
    """Write a layer table partitioned by load date.

    ``replace`` overwrites the load dates present in ``df`` (dynamic partition
    overwrite), so rerunning a date gives the same table. ``dates`` names the
    dates being loaded: one for which ``df`` has no rows is left empty instead
    of keeping the rows of an earlier load. ``append`` adds rows and keeps
    earlier ones, as a log does.

    Rows are gathered by date before a partitioned write, so a backfill gives
    a few files per date; adaptive execution splits dates that are large.
    ``build`` turns the gathered rows into those to store, each by itself: a
    document that gives hundreds of rows is moved once, as a document. Rows
    that are stored by date already need no gathering (``gather=False``).
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"unknown write mode {mode!r}")
    written = Observation() if partition_by and dates and mode == "replace" else None
    rows = df
    if partition_by and gather:
        rows = rows.hint("rebalance", F.col(partition_by))
    if build:
        rows = build(rows)
    if written:
        rows = rows.observe(written, F.collect_set(F.col(partition_by).cast("string")).alias("dates"))
    writer = rows.write.format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")  # halves the hex text of keys
    if partition_by:
        _keep_dates_open(df.sparkSession)
        writer = writer.partitionBy(partition_by)
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.save(path)
    if written:
        _empty_dates(rows.drop(partition_by), path, fmt, {str(d) for d in dates} - set(written.get["dates"]))


def _keep_dates_open(spark: SparkSession) -> None:
    """Let this session's writes keep some files open for each task, unless it has a limit of its own."""
    if spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0") == "0":
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_DATES))


def _empty_dates(columns: DataFrame, path: str, fmt: str, days: Collection[str]) -> None:
    """Overwrite the stored partitions of ``days`` with no rows."""
    spark = columns.sparkSession
    for day in sorted(days):
        partition = f"{path}/{PARTITION_COLUMN}={day}"
        if exists(spark, partition):
            spark.createDataFrame([], columns.schema).write.format(fmt).mode("overwrite").save(partition)


def read_layer(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet", merge_schema: bool = False) -> DataFrame:
    """Read a layer table with its declared schema, in declared column order.

    A table that was never written reads as empty.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt).schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", True)
    return reader.load(path).select(*[F.col(f.name) for f in schema.fields])


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it does not exist."""
    if not exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()]
