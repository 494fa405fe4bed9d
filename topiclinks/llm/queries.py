"""Each operator over a whole table: functions of a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiclinks.llm import license_scan, mixing, near_duplicates, pieces, quality_rules, repeats, shared_lines, shards, source_terms, token_lengths, token_links, top_k, url_filter
from topiclinks.session import read_table

# verdict, host, start of the path
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"),
             ("block", "net", "/fr/")]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document: ``doc_id``, ``class_id``."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def piece_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with the next best segmentations, and whether the ids decode to its text."""
    return pieces.encode(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), check=True)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    return quality_rules.judge_quality(read_table(spark, tables_dir, "documents")).drop("text_key", "frequent_keys")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by rule or by its host's place in the link graph."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest inner products for every 50th vector, against all others, in steps of 1/256."""
    rows = read_table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return top_k.top_matches(rows, rows.where("vec_id % 50 = 0"), 5)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal bytes."""
    placed = shards.byte_shards(read_table(spark, tables_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document an earlier one already has, in passages of 50 words, and a digest of the rest."""
    every, changed = repeats.repeated_passages(read_table(spark, tables_dir, "documents"))
    words = F.array_join(F.regexp_extract_all("text", F.lit(mixing.WORD), F.lit(0)), " ")
    changed = changed.select(F.col("id").alias("_id"), "n_removed", F.sha2(words, 256).alias("kept"))
    return every.join(changed, F.col("id") == F.col("_id"), "left").select(
        F.col("id").alias("doc_id"), "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("kept", F.lower(F.hex("digest"))).alias("kept_sha256"))


def context_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each context limit keeps of the documents, from their encoded lengths."""
    lengths = token_lengths.length_histogram(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return token_lengths.context_limits(lengths)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document, with weights 1, 2, 3 for the sources in turn and 3 epochs at most."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"), mixing.cyclic_weights)
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document are dropped because at least two others have them too, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents")
    every, changed = shared_lines.shared_lines(docs)
    changed = changed.select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "n_dropped", F.sha2("text", 256).alias("kept"))
    return every.join(changed, (F.col("id") == F.col("_id")) & (F.col("digest") == F.col("_digest")), "left").select(
        F.col("id").alias("doc_id"), "n_lines", F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce("kept", F.lower(F.hex("digest"))).alias("kept_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source against the other sources of its language, and the 50 terms that set it apart from the language."""
    pairs, terms = source_terms.source_divergence(read_table(spark, tables_dir, "documents"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(order))
    return pairs.unionByName(terms.withColumn("part", F.lit("term"))).select("lang", "source", "part", "item", "value", "rank")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a SentencePiece model line up in every document."""
    aligned, _ = token_links.align_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
