"""Whether linked articles are closer in text than others."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclinks.operators.topics import vector_entries
from topiclinks.session import store_table

log = logging.getLogger(__name__)

TERM_PARTS = 8
LINKS_AT_ONCE = 50_000


def _entries(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ids of some texts, the number of entries of each, and the terms and weights of all."""
    terms = texts["terms"].combine_chunks()
    return texts["page_id"].to_numpy(), terms.value_lengths().to_numpy(), terms.flatten().to_numpy(), texts["weights"].combine_chunks().flatten().to_numpy()


def add_similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each linking article of a block, the similarities to the articles that it links to, added up over the terms of the block.

    A block holds linking articles (``target`` is false), linked ones (true), and a row without terms for each link from the first to the second.
    """
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    links, texts = table.filter(table["linked"].is_valid()), table.filter(table["linked"].is_null()).sort_by("page_id")
    if not len(links):
        return
    pages, lengths, terms, weights = _entries(texts.filter(pc.invert(texts["target"])))
    targets, target_lengths, target_terms, target_weights = _entries(texts.filter(texts["target"]))
    # Ends with a key above all others, so that every search finds a place.
    keys = np.append(np.repeat(np.arange(len(targets)), target_lengths) << 32 | target_terms, np.iinfo(np.int64).max)
    target_weights, first = np.append(target_weights, 0.0), np.cumsum(lengths) - lengths
    source, target = np.searchsorted(pages, links["page_id"].to_numpy()), np.searchsorted(targets, links["linked"].to_numpy())
    order, total = np.argsort(target, kind="stable"), np.zeros(len(pages))
    for start in range(0, len(order), LINKS_AT_ONCE):
        a, b = source[order[start:start + LINKS_AT_ONCE]], target[order[start:start + LINKS_AT_ONCE]]
        n = lengths[a]
        at = np.repeat(first[a] - np.cumsum(n) + n, n) + np.arange(n.sum())
        wanted = np.repeat(b, n) << 32 | terms[at]
        found = np.searchsorted(keys, wanted)
        total += np.bincount(np.repeat(a, n), np.where(keys[found] == wanted, weights[at] * target_weights[found], 0.0), len(pages))
    linking = np.unique(source)
    yield pa.RecordBatch.from_arrays([pa.array(pages[linking]), pa.array(total[linking])], names=["page_id", "similarity"])


def linked_similarities(texts: DataFrame, links: DataFrame, group_size: int = 500_000) -> DataFrame:
    """``page_id, similarity``: the sum of each article's similarities to the articles it links to (``page_id, linked``, each pair once).

    ``texts`` holds ``page_id, terms, weights`` of both ends of every link. Articles are dealt into groups and terms into parts. A task compares the articles of
    one group with those of another in one part of the terms, so a text is sent to each group once and not along every link.
    """
    groups = max(math.ceil(texts.count() / group_size), 2)

    def block(source: Column, target: Column, part: Column) -> Column:
        return ((source * groups + target) * TERM_PARTS + part).cast("int").alias("block")

    def group(page: str) -> Column:
        return F.pmod(F.xxhash64(page), F.lit(groups))

    parts, every = F.sequence(F.lit(0), F.lit(TERM_PARTS - 1)), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("other")
    entries = F.arrays_zip("terms", "weights")
    split = texts.select("page_id", F.posexplode(F.transform(parts, lambda part: F.filter(entries, lambda e: e["terms"] % TERM_PARTS == part))).alias("part", "e"))
    sent = split.select("page_id", "part", F.col("e.terms").alias("terms"), F.col("e.weights").alias("weights"), every)
    sides = sent.withColumn("target", F.explode(F.array(F.lit(False), F.lit(True))))
    place = F.when(F.col("target"), block(F.col("other"), group("page_id"), F.col("part"))).otherwise(block(group("page_id"), F.col("other"), F.col("part")))
    # Empty arrays pass to Python much faster than long runs of nulls.
    no_entries = [F.array().cast(texts.schema[c].dataType).alias(c) for c in ("terms", "weights")]
    pairs = links.withColumn("part", F.explode(parts)).select(block(group("page_id"), group("linked"), F.col("part")), "page_id", "linked", *no_entries)
    blocks = sides.select(place.alias("block"), "target", "page_id", "terms", "weights").unionByName(pairs, allowMissingColumns=True)
    found = blocks.repartitionById(groups * groups * TERM_PARTS, F.col("block")).drop("block").mapInArrow(add_similarities, "page_id long, similarity double")
    return found.groupBy("page_id").agg(F.sum("similarity").alias("similarity"))


def link_text_similarity(vectors: DataFrame, edges: DataFrame) -> DataFrame:
    """``page_id, neighbours, linked_similarity, mean_similarity`` for every article of ``vectors`` (``page_id, features``).

    Similarity is the inner product. The first mean is over the distinct other articles that an article has an edge (``src, dst``) to, the second over
    all others; a mean over none is null. Edges must join articles of ``vectors``. The second mean needs no pairs: the
    similarities of an article to all articles add up to its inner product with the sum of all vectors. Both overall means are logged.
    """
    vectors = store_table(vectors.select("page_id", "features"), "text-vectors")
    entries, n_docs = vector_entries(vectors), vectors.count()
    # As many rows as the vocabulary has terms.
    sums = F.broadcast(entries.groupBy("term_id").agg(F.sum("weight").alias("_sum")))
    others = F.sum(F.col("weight") * (F.col("_sum") - F.col("weight")))
    everyone = entries.join(sums, "term_id").groupBy("page_id").agg(others.alias("_others"))

    sparse = F.unwrap_udt("features")
    texts = vectors.select("page_id", sparse["indices"].alias("terms"), sparse["values"].alias("weights"))
    linked = store_table(edges.where("src != dst").select(F.col("src").cast("long").alias("page_id"), F.col("dst").cast("long").alias("linked")).distinct(), "linked-pairs")
    near = linked.groupBy("page_id").agg(F.count("*").alias("neighbours")).join(
        linked_similarities(texts, linked).withColumnRenamed("similarity", "_linked"), "page_id")

    found = store_table(vectors.select("page_id").join(near, "page_id", "left").join(everyone, "page_id", "left").select(
        "page_id", F.coalesce("neighbours", F.lit(0)).cast("long").alias("neighbours"), F.try_divide("_linked", "neighbours").alias("linked_similarity"),
        F.try_divide(F.coalesce("_others", F.lit(0.0)), F.lit(n_docs - 1)).alias("mean_similarity")), "link-text-similarity")
    total = found.agg(F.try_divide(F.sum(F.col("linked_similarity") * F.col("neighbours")), F.sum("neighbours")).alias("linked"), F.avg("mean_similarity").alias("all")).first()
    log.info("mean similarity: %s over linked pairs, %s over all pairs", total["linked"], total["all"])
    return found
