"""Remove long passages that an earlier document already has, found by recompression."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclinks.llm.storage import stored
from topiclinks.llm.words import GOLDEN, Words, chunks, lists, mix, span_hashes, split_words

WINDOW = 50
PAIR_ROUNDS = 2
# After a round that names runs of two and two rounds that name pairs, a symbol holds at most 8 words,
# and depends on at most 8 words to either side of it.
LONGEST = 2 << PAIR_ROUNDS
# Starts, counted from a window's, of the symbols that the window's own words determine.
INNER = WINDOW - 2 * LONGEST - LONGEST + 1
OTHER_BYTE_VALUE = mix(np.arange(1001, 1257, dtype=np.uint64) * GOLDEN)


def named_symbols(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start (a word's number) and name of the symbols that recompression leaves.

    Runs of exactly two equal words get one name. Then, in each round, the names are split in two halves at random, and each
    pair of a first-half symbol and a following second-half one gets one name. A name is a hash of what it stands for, so equal
    passages get equal symbols in all documents and tasks, but for those at the passage's edges.
    """
    name, text = words.hash, words.text
    start = np.arange(len(name))

    def rename(joins: np.ndarray, round_: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Give one name to each symbol in ``joins`` and the next one."""
        left = np.flatnonzero(joins)
        named = name.copy()
        named[left] = mix(name[left] * GOLDEN + name[left + 1] + np.uint64(round_ + 1))
        stays = np.ones(len(name), bool)
        stays[left + 1] = False
        return named[stays], start[stays], text[stays]

    same = np.zeros(len(name) + 2, bool)  # same[i]: words i - 1 and i are equal
    same[1:-2] = (name[1:] == name[:-1]) & (text[1:] == text[:-1])
    name, start, text = rename(same[1:-1] & ~same[:-2] & ~same[2:], 0)
    for round_ in range(1, PAIR_ROUNDS + 1):
        half = (mix(name ^ mix(np.full(1, round_, np.uint64))) >> np.uint64(63)).astype(bool)
        joins = np.zeros(len(name), bool)
        joins[:-1] = ~half[:-1] & half[1:] & (text[1:] == text[:-1])
        name, start, text = rename(joins, round_)
    return start, name


def windows_and_anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window of 50, and the word where its anchor starts.

    A window's anchor is the inner symbol with the smallest name, the first of equal ones. Windows with the same words have
    the same anchor at the same place, wherever they stand.
    """
    count = np.diff(words.first)
    n = np.maximum(count - WINDOW + 1, 0)
    window = np.repeat(words.first[:-1] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    start, name = named_symbols(words)
    none = np.uint64(np.iinfo(np.uint64).max)
    rank = np.full(len(words.hash) + WINDOW, none)
    # 36 bits of the name and then the position: the smallest number is the first of the smallest names.
    rank[start] = ((name >> np.uint64(28)) << np.uint64(28)) | start.astype(np.uint64)
    least, width = rank, 1
    while width * 2 <= INNER:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    at = window + LONGEST
    return window, (np.minimum(least[at], least[at + INNER - width]) & np.uint64((1 << 28) - 1)).astype(np.int64)


def anchor_hashes(words: Words, anchor: np.ndarray) -> np.ndarray:
    """Hash of the words around an anchor that lie in every window it can belong to."""
    return span_hashes(words.hash, anchor - LONGEST, anchor + WINDOW - LONGEST - INNER + 1)


def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document: number of words, digest of the word sequence and its first 8 bytes, and its anchors (hash and position)."""
    for batch in chunks(batches, "text"):
        words = split_words(batch.column("text"))
        _, anchor = windows_and_anchors(words)
        anchor = np.unique(anchor)
        where = np.searchsorted(anchor, words.first)
        digests = [hashlib.sha256(b" ".join((text.as_buffer().to_pybytes() if text.is_valid else b"").split())).digest() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(words.first)), pa.array(digests, pa.binary()),
             pa.array(np.array([int.from_bytes(d[:8], "big", signed=True) for d in digests], np.int64)),
             lists(anchor_hashes(words, anchor).view(np.int64), where),
             lists((anchor - words.first[np.searchsorted(words.first, anchor, "right") - 1]).astype(np.int32), where)],
            names=["id", "n_words", "digest", "content", "anchors", "places"])


def suspect_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Position and hash of each window whose anchor is among the document's shared ones.

    The hash has 128 bits, half of them from other hashes of the words, so that different windows don't meet at any size.
    """
    for batch in chunks(batches, "text"):
        words = split_words(batch.column("text"))
        others = span_hashes(OTHER_BYTE_VALUE[words.data], words.start, words.stop)
        window, anchor = windows_and_anchors(words)
        shared = batch.column("shared")
        owner = np.repeat(np.arange(batch.num_rows), shared.value_lengths().to_numpy())
        flag = np.zeros(len(words.hash), bool)
        flag[words.first[owner] + shared.flatten().to_numpy()] = True
        window = window[flag[anchor]]
        text = np.searchsorted(words.first, window, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(text)), pa.array((window - words.first[text]).astype(np.int32)),
             *[pa.array(span_hashes(hashes, window, window + WINDOW).view(np.int64)) for hashes in (words.hash, others)]], names=["id", "start", "window", "check"])


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the words that the windows in ``starts`` cover out of each text; null ``starts`` mean all words."""
    for batch in chunks(batches, "text"):
        words = split_words(batch.column("text"))
        data = words.data.tobytes()
        texts, removed = [], []
        for i, starts in enumerate(batch.column("starts").to_pylist()):
            first, last = words.first[i], words.first[i + 1]
            gone = np.ones(last - first, bool)
            if starts is not None:
                edge = np.zeros(last - first + 1, np.int64)
                np.add.at(edge, starts, 1)
                np.add.at(edge, np.array(starts) + WINDOW, -1)
                gone = np.cumsum(edge[:-1]) > 0
            turn = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))) + first
            at, parts = words.text_start[i], []
            for begin, end in zip(turn[::2], turn[1::2]):
                parts.append(data[at:words.start[begin]])
                at = words.stop[end - 1]
            parts.append(data[at:words.text_start[i + 1]])
            texts.append(b"".join(parts).decode())
            removed.append(int(gone.sum()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                                         names=["id", "n_removed", "text"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find the words of each document that a document with a smaller id already has, in windows of 50.

    Returns two tables: ``id``, ``n_words`` and ``digest`` (SHA-256 of the words, joined by one space) of every document;
    and ``id``, ``n_removed`` and ``text`` (without those words, white space around them kept) of those that lose any.

    Anchors that two different texts share reveal where long repeats can be; only windows around them are hashed and
    compared. A document with the same words as an earlier one loses all of them at once, if it has a window at all. Null texts have no words. Rows without an id
    neither lose words nor make others lose any. Rows that share an id are one document, with one of their texts.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = rows.select("id", F.lit(0).cast("long").alias("n_words"), F.lit(b"").alias("digest"), F.lit(0).cast("long").alias("content"), F.array(F.lit(0).cast("long")).alias("anchors"),
                      F.array(F.lit(0)).alias("places")).schema
    outlines = stored(rows.mapInArrow(outline, out), "outlines")
    known = outlines.where("id is not null")
    # Stored, so that both sides of the join are plain shuffles, whose large partitions Spark can split.
    originals = stored(known.where(F.col("n_words") >= WINDOW).groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1"), "originals")
    copies = stored(known.join(originals.withColumnRenamed("digest", "_digest"), F.col("digest") == F.col("_digest")).where("id > first_id").select("id").distinct(), "copies")

    # ``content`` stands for the text: copies of one text don't make an anchor shared.
    anchors = known.select("id", "content", F.explode(F.arrays_zip("anchors", "places")).alias("at"))
    shared = stored(anchors.groupBy(F.col("at.anchors").alias("anchor")).agg(F.min("content").alias("low"), F.max("content").alias("high"))
                    .where("low < high").select("anchor"), "shared-anchors")
    places = anchors.join(shared, F.col("at.anchors") == F.col("anchor")).groupBy("id").agg(F.collect_set("at.places").alias("shared")).withColumnRenamed("id", "_id")
    suspects = stored(rows.join(places, F.col("id") == F.col("_id")).join(copies.withColumnRenamed("id", "_copy"), F.col("id") == F.col("_copy"), "left_anti")
                      .select("id", "text", "shared").dropDuplicates(["id"]), "suspects")

    windows = suspects.mapInArrow(suspect_windows, suspects.select("id", F.lit(0).alias("start"), *[F.lit(0).cast("long").alias(c) for c in ("window", "check")]).schema)
    earliest = stored(windows.groupBy("window", "check").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id"), "repeated-windows").withColumnsRenamed({"window": "_window", "check": "_check"})
    later = windows.join(earliest, (F.col("window") == F.col("_window")) & (F.col("check") == F.col("_check"))).where("id > first_id")
    starts = later.groupBy("id").agg(F.collect_list("start").alias("starts")).withColumnRenamed("id", "_id")
    out = suspects.select("id", F.lit(0).cast("long").alias("n_removed"), "text").schema
    partly = suspects.join(starts, F.col("id") == F.col("_id")).select("id", "text", "starts")
    wholly = known.join(copies.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left_semi").select("id", F.col("n_words").alias("n_removed"), F.lit("").alias("text"))
    return outlines.select("id", "n_words", "digest"), stored(partly.mapInArrow(cut, out).unionAll(wholly.dropDuplicates(["id"])), "cut-texts")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated passages taken out of the texts; a document of nothing else stays, with an empty text."""
    _, changed = repeated_passages(docs, id_col, text_col)
    changed = changed.select(F.col("id").alias("_id"), F.col("text").alias("_text"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("_doc_id"))
    text = F.when(F.col("_id").isNotNull(), F.col("_text")).otherwise(F.col("doc").getField(text_col))
    return rows.join(changed, F.col("_doc_id") == F.col("_id"), "left").select(F.col("doc").withField(text_col, text).alias("doc")).select("doc.*")
