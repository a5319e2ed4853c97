"""Explicit schemas of the landed input tables, and their reader.

Inputs are read with these schemas, never inferred, so a drifting file
fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FETCH_SCHEMA = T.StructType([
    T.StructField("ecosystem", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    # One row per registry fetch: the raw response body as text.
    "registry_raw": FETCH_SCHEMA,
    # One row per advisory fetch, same layout.
    "advisories_raw": FETCH_SCHEMA,
    # One row per clone attempt of a canonical repository link.
    "clone_log": T.StructType([
        T.StructField("source_url", T.StringType()),
        T.StructField("exit_status", T.IntegerType()),
        T.StructField("stderr", T.StringType()),
        T.StructField("unsafe_protocol", T.BooleanType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]),
    # One row per exported commit.
    "commits": T.StructType([
        T.StructField("source_url", T.StringType()),
        T.StructField("sha", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("authored_at", T.TimestampType()),
    ]),
    # One row per selected repository file; paths have no leading slash.
    "repo_files": T.StructType([
        T.StructField("source_url", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType()),
    ]),
    # Reference license texts with their identification.
    "license_templates": T.StructType([
        T.StructField("template_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("spdx_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_osi_approved", T.BooleanType()),
        T.StructField("restrictions", T.ArrayType(T.StringType())),
    ]),
    # Package lookup log.
    "lookups": T.StructType([
        T.StructField("ts", T.TimestampType()),
        T.StructField("ecosystem", T.StringType()),
        T.StructField("package_name", T.StringType()),
        T.StructField("package_status", T.StringType()),
    ]),
    # Score requests; a stream in production.
    "requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("ecosystem", T.StringType()),
        T.StructField("package_name", T.StringType()),
        T.StructField("source_url", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table under ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def table_pattern(root: str, name: str) -> str:
    """The table's own path as a pattern that only it fits; file streams then
    read it both as a single file and as a folder of part files."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


class Inputs:
    """Lazy accessors for the landed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
