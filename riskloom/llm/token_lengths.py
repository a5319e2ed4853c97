"""Exact histogram of encoded document lengths.

Documents are encoded once and aggregated by their number of tokens. Suffix
sums over the histogram then answer, for every context limit, how many tokens
the corpus holds, how many remain when documents are cut at the limit, and
which share of documents fits.

Defined cases: a null or empty text has 0 tokens. Repeated rows count each
time. Only the ``text`` column and the grouping column are read.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize

VOCABULARY = "byte_bpe_50k.tiktoken"
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
          r"|\s+(?!\S)|\s+")
# The piece pattern backtracks through runs of white space, which overflows
# its stack on very long ones; those are encoded apart, with equal results.
LONG_SPACE = re.compile("[\t-\r \x85\xa0  -     　]{5000,}")
# Lengths are summed in ranges of this many tokens, then across ranges.
RANGE = 1024


@lru_cache(maxsize=2)
def encodings(ranks_file: bytes):
    """The encoding, and one that takes its whole input as a single piece."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return (tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}),
            tiktoken.Encoding("piece", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}))


def count_tokens(text: str, ranks_file: bytes) -> int:
    encoding, piece = encodings(ranks_file)
    total = start = 0
    for run in LONG_SPACE.finditer(text):
        # Before a word the run's last character belongs to what follows.
        end = run.end() if run.end() == len(text) else run.end() - 1
        total += len(encoding.encode_ordinary(text[start:run.start()]))
        total += len(piece.encode_ordinary(text[run.start():end]))
        start = end
    return total + len(encoding.encode_ordinary(text[start:]))


def read_vocabulary(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def length_histogram(docs: DataFrame, vocabulary: bytes, group: str = "source") -> DataFrame:
    """group, n_tokens, n_docs: how many documents of each group have each length."""
    # The vocabulary is a file of fixed size, under 1 MB.
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("long")
    def encoded_length(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([count_tokens(t, ranks.value) if t else 0 for t in texts], dtype="int64")

    return (docs.select(F.col(group).alias("group"), encoded_length("text").alias("n_tokens"))
            .groupBy("group", "n_tokens").agg(F.count(F.lit(1)).alias("n_docs")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For each group and each length found in it, taken as a context limit:

    - ``n_docs``: documents of exactly this length
    - ``docs_over``: longer documents, which the limit cuts
    - ``tokens_kept``: tokens left when every document is cut at the limit
    - ``tokens_total``: all tokens of the group
    - ``share_fitting``: share of documents no longer than the limit, so the
      q-quantile of lengths is the first limit whose share reaches q
    """
    rows = histogram.withColumns({"range": F.floor(F.col("n_tokens") / RANGE),
                                  "tokens": F.col("n_tokens") * F.col("n_docs")})
    later = Window.partitionBy("group").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("group")
    ranges = (rows.groupBy("group", "range").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("sum"))
              .select(F.col("group").alias("g"), F.col("range").alias("r"),
                      F.coalesce(F.sum("docs").over(later), F.lit(0)).alias("docs_later"),
                      F.coalesce(F.sum("sum").over(later), F.lit(0)).alias("tokens_later"),
                      F.sum("docs").over(whole).alias("all_docs"),
                      F.sum("sum").over(whole).alias("tokens_total")))
    longer = (Window.partitionBy("group", "range").orderBy(F.desc("n_tokens"))
              .rowsBetween(Window.unboundedPreceding, -1))
    joined = rows.join(ranges, F.col("group").eqNullSafe(F.col("g")) & (F.col("range") == F.col("r")))
    sums = joined.withColumns({
        "docs_over": F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_later"),
        "tokens_over": F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_later")})
    return sums.select(
        "group", "n_tokens", "n_docs", "docs_over",
        (F.col("tokens_total") - F.col("tokens_over") + F.col("docs_over") * F.col("n_tokens")).alias("tokens_kept"),
        "tokens_total",
        ((F.col("all_docs") - F.col("docs_over")) / F.col("all_docs")).alias("share_fitting"))


def token_counts(docs: DataFrame, vocabulary: bytes, group: str = "source") -> DataFrame:
    return context_limits(materialize(length_histogram(docs, vocabulary, group), "token-lengths"))
