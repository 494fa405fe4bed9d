"""Exact histogram of encoded document lengths and what follows from it for every context limit."""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclinks.llm.running import running_totals
from topiclinks.llm.storage import stored

# How the byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def load_encoding(path: str):
    """The byte-pair encoding in a rank file (one base64 token and its rank on each line)."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def length_histogram(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """``length`` and ``n_docs``: how many documents encode to that many tokens.

    Whole texts are encoded. A null text has length 0, as an empty one. ``rank_file`` must exist on every executor.
    """
    @F.pandas_udf("long")
    def encoded_length(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(rank_file)
        for texts in batches:
            yield pd.Series([len(encoding.encode_ordinary(text)) if text else 0 for text in texts], dtype="int64")

    return docs.select(encoded_length(F.col(text_col)).alias("length")).groupBy("length").agg(F.count("*").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Answer, for each length that occurs, what a context limit of that length would do.

    Columns: ``context_limit``, ``n_docs`` of exactly that length, ``docs_within`` and ``docs_over`` the limit,
    ``share_within`` (the limit is this quantile of the lengths), ``tokens_within`` (in documents
    that fit), ``tokens_truncated`` (all documents, each cut at the limit) and ``tokens_total``. An
    empty histogram gives no rows.
    """
    tokens = F.col("length") * F.col("n_docs")
    histogram = stored(histogram.withColumn("tokens", tokens), "lengths")
    docs, total = histogram.agg(F.sum("n_docs"), F.sum("tokens")).first()
    placed = running_totals(histogram, [F.col("length")], ["n_docs", "tokens"])
    within, from_here = F.col("n_docs_before") + F.col("n_docs"), F.lit(docs) - F.col("n_docs_before")
    return placed.select(
        F.col("length").alias("context_limit"), "n_docs", within.alias("docs_within"), (F.lit(docs) - within).alias("docs_over"),
        (within / F.lit(docs)).alias("share_within"), (F.col("tokens_before") + F.col("tokens")).alias("tokens_within"),
        (F.col("tokens_before") + F.col("length") * from_here).alias("tokens_truncated"), F.lit(total).cast("long").alias("tokens_total"))


def at_limit(limits: DataFrame, limit: int) -> DataFrame:
    """One row with ``docs_within`` and ``tokens_truncated`` for any limit, also one that no document has as its length.

    Between two lengths that occur, each longer document gains one token for each step of the limit.
    """
    below = F.when(F.col("context_limit") <= limit, F.struct("context_limit", "docs_within", "docs_over", "tokens_truncated"))
    found = limits.agg(F.max(below).alias("at"), F.coalesce(F.sum("n_docs"), F.lit(0)).alias("docs"))
    return found.select(
        F.lit(limit).cast("long").alias("context_limit"), F.coalesce("at.docs_within", F.lit(0)).alias("docs_within"),
        F.coalesce(F.col("at.tokens_truncated") + (limit - F.col("at.context_limit")) * F.col("at.docs_over"),
                   limit * F.col("docs")).alias("tokens_truncated"))
