"""The operators applied to a folder of landed tables.

Every function takes the session and the folder that holds ``documents``,
``pages``, ``labels``, ``embeddings`` and ``benchmark``, one Parquet dataset each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.snapshots import scratch_folder
from . import benchmark_leaks, exact_copies, languages, mixing, near_copies, page_text, repeated_passages, token_lengths
from . import toxicity, url_rules, vector_codes, web_archives, whitening


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` parts, dealt by the checksum of its doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of them is held out from training."""
    docs = read(spark, folder, "documents")
    held_out = in_fold(3, 1)
    weights = toxicity.fit_toxicity(docs.where(~held_out), read(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, weights).withColumn("held_out", held_out)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page."""
    return page_text.extract_texts(read(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from training."""
    docs = read(spark, folder, "documents")
    held_out = in_fold(4, 2)
    model = languages.fit_languages(docs.where(~held_out))
    return languages.label_languages(docs, model).withColumn("held_out", held_out)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of another, and which copy stays."""
    return exact_copies.group_copies(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a training mix with weighted sources."""
    return mixing.mix_sources(read(spark, folder, "documents"))


def context_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and documents of each source at every context limit."""
    return token_lengths.token_counts(read(spark, folder, "documents"), token_lengths.read_vocabulary())


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    return url_rules.judge_urls(read(spark, folder, "pages"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_leaks.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.group_near_copies(read(spark, folder, "documents"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without passages found elsewhere."""
    return repeated_passages.remove_repeats(read(spark, folder, "documents")).drop("kept")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four directions of largest variance, scaled to variance 1."""
    return whitening.whiten_vectors(read(spark, folder, "embeddings"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four bytes, with the error that this makes."""
    return vector_codes.compress_vectors(read(spark, folder, "embeddings")).drop("label")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The record that an archive of all crawled pages holds for each of them."""
    archives = scratch_folder(spark, "web-archives")
    web_archives.write_archives(read(spark, folder, "pages"), archives)
    return web_archives.read_archives(spark, archives, payloads=False).drop("payload")
