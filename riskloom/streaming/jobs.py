"""Streaming jobs over landed files.

Sources are file streams over a folder, filtered by file name, so new
files landing in the folder are picked up in later micro-batches. Every
query keeps its progress (and, where it aggregates, its state) in a
checkpoint location; sinks are written so a replayed micro-batch
produces the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import freshness as FR
from ..plans.common import DEFAULT_AS_OF
from ..policy import DEFAULT_POLICY, Policy
from ..sources import snapshots as S
from ..sources.tables import SCHEMAS, Inputs, table_pattern

RECENT_SCHEMA = T.StructType([
    T.StructField("ecosystem", T.StringType()),
    T.StructField("package_name", T.StringType()),
    T.StructField("last_ts", T.TimestampType()),
    T.StructField("n_ok", T.LongType()),
])


def file_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of a landed table's files in ``folder`` (explicit schema)."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "pathGlobFilter", file_glob or f"{table}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def append_changes(changes: DataFrame, log: str, batch_id: int) -> None:
    """Write one micro-batch of changed keys as the log folder of its batch.

    A replayed batch overwrites its own folder, so the log never holds a
    batch twice.
    """
    changes.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")


def latest_changes(spark: SparkSession, log: str, schema: T.StructType,
                   keys: list[str]) -> DataFrame:
    """Current row per key: the one from the newest batch that changed it.

    The streaming state emits a key's full current value whenever it
    changes, so the newest batch holding a key holds its current row. One
    partial-then-final aggregation; a key changed in many batches costs one
    row per map task.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(full).option("basePath", log).parquet(log)
    payload = [f.name for f in schema.fields if f.name not in keys]
    return (rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*payload), F.col("batch_id")).alias("_row"))
            .select(*keys, "_row.*"))


def _has_batches(spark: SparkSession, log: str) -> bool:
    fs, path = S._hadoop_fs(spark, log)
    return fs.exists(path)


# ---------------------------------------------------------------- lookups

def recent_packages_state(lookups: DataFrame) -> DataFrame:
    """Streaming aggregate: latest successful lookup time and count per
    package. No watermark: late rows still update their package, and the
    state is one small row per package."""
    return (lookups.where(F.col("package_status") == "ok")
            .groupBy("ecosystem", "package_name")
            .agg(F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_ok")))


def run_recent_packages_stream(spark: SparkSession, folder: str, work: str,
                               file_glob: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available lookup file into the live view and return it.

    The aggregate state lives in the checkpoint, so a restart resumes
    exactly. Each micro-batch emits only the packages it changed (update
    mode) and appends them to the view's log; the view is the newest row
    per package.
    """
    stream = recent_packages_state(file_stream(spark, folder, "lookups", file_glob, max_files_per_trigger))
    log = f"{work}/view"

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, log, batch_id)

    _run(stream.writeStream.outputMode("update").foreachBatch(publish), f"{work}/checkpoint")
    if not _has_batches(spark, log):
        return spark.createDataFrame([], RECENT_SCHEMA)
    return latest_changes(spark, log, RECENT_SCHEMA, ["ecosystem", "package_name"])


def recent_packages_stream(spark: SparkSession, root: str) -> DataFrame:
    """The live recent-packages view after streaming the landed lookup log."""
    return run_recent_packages_stream(spark, table_pattern(root, "lookups"),
                                      S.scratch_folder(spark, "recent-packages"), "*.parquet")


# ---------------------------------------------------------------- registry

STORE_SCHEMA = T.StructType([
    T.StructField("ecosystem", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def run_registry_upsert_stream(spark: SparkSession, folder: str, work: str,
                               file_glob: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert streamed registry fetches into the package store.

    The latest storable fetch per key (status 200 or 404, latest
    fetched_at, ties by the greatest body) is a streaming aggregate whose
    state lives in the checkpoint, so a restart resumes exactly and an
    older fetch arriving late never replaces a newer one. Each micro-batch
    appends only the keys it changed, so its cost follows the batch, not
    the store; a replayed batch overwrites its own log folder.
    """
    log = f"{work}/store"
    stream = file_stream(spark, folder, "registry_raw", file_glob, max_files_per_trigger)
    storable = stream.where(F.col("http_status").isin(FR.STORABLE_STATUS))
    latest = (storable.groupBy("ecosystem", "name")
              .agg(F.max(F.struct("fetched_at", "body", "http_status")).alias("_row"))
              .select("ecosystem", "name", "_row.http_status", "_row.fetched_at", "_row.body"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, log, batch_id)

    _run(latest.writeStream.outputMode("update").foreachBatch(upsert), f"{work}/checkpoint")
    if not _has_batches(spark, log):
        return spark.createDataFrame([], STORE_SCHEMA)
    return latest_changes(spark, log, STORE_SCHEMA, ["ecosystem", "name"])


def registry_upsert_stream(spark: SparkSession, root: str) -> DataFrame:
    """The package store after streaming every landed registry fetch."""
    return run_registry_upsert_stream(spark, table_pattern(root, "registry_raw"),
                                      S.scratch_folder(spark, "registry-upsert"), "*.parquet")


# ---------------------------------------------------------------- requests

def run_score_request_stream(spark: SparkSession, folder: str, tables_root: str, work: str,
                             as_of=DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY,
                             file_glob: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Score streamed requests against the stored tables under ``tables_root``.

    Each micro-batch is scored and written to its own batch folder, which a
    replay overwrites; the result is the union of all batch folders, equal
    to batch scoring of every request. The package table, security notes
    and the repository tables of every registry link are built once, before
    the stream starts; a micro-batch analyses only repositories that its
    requests name and those tables lack.
    """
    from ..operators import packages as P
    from ..plans.scoring import advisory_tables, repository_tables, score_requests
    from ..session import materialize
    from ..sources.registry import package_documents
    inp = Inputs(spark, tables_root)
    packages = materialize(P.package_table(package_documents(inp.registry_raw)), "packages")
    security = advisory_tables(inp.advisories_raw, as_of, policy).security
    repos = repository_tables(P.source_worklist(packages), inp, as_of, policy)
    out = f"{work}/scores"
    stream = file_stream(spark, folder, "requests", file_glob, max_files_per_trigger)

    def score(batch: DataFrame, batch_id: int) -> None:
        scored = score_requests(batch, inp, as_of, policy, packages, security, repos)
        scored.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    _run(stream.writeStream.foreachBatch(score), f"{work}/checkpoint")
    if _has_batches(spark, out):
        return spark.read.parquet(out).drop("batch_id")
    return score_requests(spark.createDataFrame([], SCHEMAS["requests"]), inp, as_of, policy,
                          packages, security, repos)


def score_request_stream(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Scores of every landed request, produced by the streaming job."""
    return run_score_request_stream(spark, table_pattern(root, "requests"), root,
                                    S.scratch_folder(spark, "score-requests"), as_of, policy, "*.parquet")
