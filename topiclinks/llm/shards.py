"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclinks.llm.running import running_totals
from topiclinks.llm.storage import stored


def byte_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the documents, in order of their id, into ``shards`` contiguous shards of nearly equal bytes.

    Returns ``id_col``, ``size`` (UTF-8 bytes and one separator), ``text_crc32``, ``shard`` (from 0) and
    ``slot`` (position in the shard, from 0). A document belongs to the shard that holds the middle of
    its bytes, so a shard misses its share by at most half a document on each side. Only ids, sizes
    and checksums are shuffled.

    A null text counts as empty; null ids come first; repeated rows are separate documents. A
    document larger than a shard's share may leave neighbouring shards empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sizes = stored(docs.select(F.col(id_col).alias("id"), (F.octet_length(text).cast("long") + 1).alias("size"),
                               F.crc32(text).alias("text_crc32"), F.lit(1).cast("long").alias("row")), "sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 1
    placed = running_totals(sizes, [F.col("id"), F.col("text_crc32"), F.col("size")], ["size", "row"])
    middle = (2 * F.col("size_before") + F.col("size")).cast("decimal(38,0)")
    # Integral division; a rounded quotient could reach the number of shards.
    placed = placed.withColumn("shard", F.call_function("div", middle * shards, F.lit(2 * total).cast("decimal(38,0)")).cast("int"))
    starts = placed.groupBy("shard").agg(F.min("row_before").alias("first_row"))  # at most one row for each shard
    return placed.join(F.broadcast(starts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("row_before") - F.col("first_row")).alias("slot"))
