"""Dated snapshots and atomically replaced stores.

Snapshots are Parquet partitioned by snapshot date and ecosystem. Writing
a date replaces that date's folder only, and rows are rebalanced before
the write so each partition gets a few large files. Stores that must be replaced as a whole are written to a new
version folder; a small pointer file naming the complete version is
swapped last, so readers never see a half-written store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINTER = "_CURRENT"


def write_snapshot(df: DataFrame, root: str, snapshot_date: str,
                   partition_by: tuple[str, ...] = ("ecosystem",)) -> None:
    """Write ``df`` as the snapshot of ``snapshot_date`` under ``root``.

    The date's folder is replaced as a whole, so a partition that the new
    rows lack (an ecosystem with no rows left) does not survive from an
    earlier write of the same date; other dates are untouched.
    """
    (df.hint("rebalance", *partition_by).write
     .mode("overwrite").partitionBy(*partition_by)
     .parquet(f"{root.rstrip('/')}/snapshot_date={snapshot_date}"))


def read_snapshot(spark: SparkSession, root: str, snapshot_date: str, schema: T.StructType,
                  partition_by: tuple[str, ...] = ("ecosystem",)) -> DataFrame:
    """Read one date of a snapshot with an explicit schema; the date filter
    prunes partitions, so other dates are never listed."""
    fields = list(schema.fields)
    names = [f.name for f in fields]
    for p in partition_by:
        if p not in names:
            fields.append(T.StructField(p, T.StringType()))
    full = T.StructType(fields + [T.StructField("snapshot_date", T.StringType())])
    df = (spark.read.schema(full).option("basePath", root)
          .parquet(f"{root.rstrip('/')}/snapshot_date={snapshot_date}"))
    return df.select(*[f.name for f in schema.fields])


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def current_version(spark: SparkSession, store: str) -> str | None:
    """Folder of the complete current version of a store, or None."""
    fs, p = _hadoop_fs(spark, f"{store.rstrip('/')}/{POINTER}")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream))
        line = reader.readLine()
    finally:
        stream.close()
    return f"{store.rstrip('/')}/{line.strip()}" if line else None


def replace_store(df: DataFrame, store: str) -> str:
    """Write ``df`` as a new version of ``store`` and make it current.

    The new version is complete before the pointer moves; the pointer is
    written to a temporary name and renamed over the old one.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    target = f"{store.rstrip('/')}/{version}"
    df.write.mode("error").parquet(target)
    fs, pointer = _hadoop_fs(spark, f"{store.rstrip('/')}/{POINTER}")
    _, tmp = _hadoop_fs(spark, f"{store.rstrip('/')}/.{POINTER}.{version}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()
    # One rename replaces the old pointer, so there is a current version at any time.
    options = spark._jvm.org.apache.hadoop.fs.Options.Rename
    overwrite = spark.sparkContext._gateway.new_array(options, 1)
    overwrite[0] = options.OVERWRITE
    context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(tmp), fs.makeQualified(pointer), overwrite)
    return target


def read_store(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame | None:
    """The current version of a store, or None when nothing was written."""
    path = current_version(spark, store)
    if path is None:
        return None
    return spark.read.schema(schema).parquet(path)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for this run under the shared checkpoint folder."""
    from ..session import checkpoint_dir
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"

