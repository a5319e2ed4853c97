"""Exact duplicates by content-defined chunk recipes.

Texts are equal when they are identical after white space is deleted. Each
text is cut into chunks at sentence ends, so the cuts depend on content
alone. Chunks are named by short identifiers, and a pass over all chunks
verifies by their digests that no identifier stands for two contents. Documents
are then compared by their recipes, the ordered lists of chunk identifiers, so
long texts never move between machines.

Defined cases: a null text counts as empty, and all empty texts are copies of
each other. Rows repeated under one doc_id are kept or dropped together. Rows
with a null doc_id come last among equally long copies; as the null names no
document, each of them is dropped by its own text alone.
Columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small
from ..session import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
# A chunk ends at the first sentence end past 512 characters, at 4,096
# characters at the latest, or with the text.
CHUNK = r"(?s).{512,4095}?(?:(?<=[.!?。])|\z)|.{4096}|.{1,511}\z"


def chunk_identifier(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def body(text: Column) -> Column:
    """What is compared of a text."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def group_copies(docs: DataFrame, identifier: Callable[[Column], Column] = chunk_identifier) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256: one row per row of ``docs``.

    Of equal texts the one with the most code points in its original text
    stays, then the smallest doc_id. ``identifier`` names a chunk by its
    content; contents that share an identifier are told apart.
    """
    chunked = (docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                           body(F.col("text")).alias("body"))
               .select("doc_id", "n_chars", F.sha2("body", 256).alias("text_sha256"),
                       F.regexp_extract_all("body", F.lit(CHUNK), F.lit(0)).alias("chunks")))
    shared = (chunked.select(F.explode("chunks").alias("chunk"))
              .select(identifier(F.col("chunk")).alias("id"), F.sha2("chunk", 256).alias("digest"))
              .groupBy("id").agg(F.min("digest").alias("first"), F.max("digest").alias("last"))
              .where(F.col("first") != F.col("last")).select("id"))
    shared = materialize(shared, "shared-chunk-ids")
    if shared.isEmpty():
        recipe = F.transform("chunks", identifier)
    else:
        # Some identifier stands for several contents: name all by digest.
        recipe = F.transform("chunks", lambda chunk: F.sha2(chunk, 256))
    recipes = materialize(chunked.select("doc_id", "n_chars", "text_sha256", recipe.alias("recipe")),
                          "chunk-recipes")
    groups = recipes.groupBy("recipe").agg(
        F.min(F.struct((-F.col("n_chars")).alias("shortness"), F.col("doc_id").isNull().alias("nameless"),
                       "doc_id")).alias("best"),
        F.count(F.lit(1)).alias("group_size"))
    groups = groups.select("recipe", F.col("best.doc_id").alias("keep_id"), "group_size")
    return (recipes.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    groups = group_copies(docs)
    copies = groups.where("not kept").select("doc_id").distinct()
    stay = docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(*docs.columns)
    nameless = docs.where("doc_id is null")
    if nameless.isEmpty():
        return stay
    # Of the texts whose longest copy has no doc_id one such row stays.
    wanted = groups.where("doc_id is null and keep_id is null").select(F.col("text_sha256").alias("digest")).distinct()
    rows = nameless.select(F.sha2(body(F.col("text")), 256).alias("digest"), F.struct(*docs.columns).alias("row"))
    longest = (rows.join(wanted, "digest", "left_semi").groupBy("digest")
               .agg(F.max_by("row", F.struct(F.length("row.text"), "row.text")).alias("row")))
    return stay.where("doc_id is not null").unionByName(longest.select("row.*"))
