"""Remove lines that many documents share, but for their last occurrence."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclinks.llm.storage import stored
from topiclinks.llm.words import mix

LEAST_CHARS = 20
KEY = 16  # bytes of a line's digest
PROBES = 3
BITS_A_LINE = 12
# The filter is dealt into so many parts, which separate tasks fill.
PARTS = 256
# 128 MB at most, whatever the number of lines. Beyond some 90 million lines, more of them become suspects, which costs time but no line.
SMALLEST, LARGEST = 12, 22  # bits of one part, as powers of two


def line_key(line: bytes) -> bytes:
    """A line as it is compared: no white space at its ends, A to Z in lower case."""
    return line.strip(b" \t\n\v\f\r").lower()


def digests(text: bytes, least_chars: int = LEAST_CHARS) -> list[bytes | None]:
    """The digest of each line's key; none for keys of fewer than ``least_chars`` code points."""
    keys = map(line_key, text.split(b"\n"))
    return [blake2b(key, digest_size=KEY).digest() if len(key) >= least_chars and len(key.decode()) >= least_chars else None for key in keys]


def read_lines(batches: Iterator[pa.RecordBatch], least_chars: int) -> Iterator[pa.RecordBatch]:
    """For each document, its number of lines, a digest of all, and the distinct digests of its long ones, joined to one string of bytes."""
    for batch in batches:
        counts, whole, keys = [], [], []
        for text in batch.column("text"):
            lines = text.as_buffer().to_pybytes() if text.is_valid else b""
            found = digests(lines, least_chars)
            counts.append(len(found))
            whole.append(sha256(lines).digest())
            keys.append(b"".join(set(found) - {None}))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64()), pa.array(whole, pa.binary()), pa.array(keys, pa.binary())],
                                         names=["id", "n_lines", "digest", "keys"])


def hashes_of(keys: pa.Array) -> np.ndarray:
    """The first 8 bytes of every digest in a column of joined digests."""
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64).reshape(-1, KEY // 8)[:, 0]


def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines' hashes by part of the filter. One that several documents of a batch have is sent twice, which is all that the filter needs."""
    for batch in batches:
        hashes, counts = np.unique(hashes_of(batch.column("keys")), return_counts=True)
        hashes = np.repeat(hashes, np.minimum(counts, 2))  # sorted, so by part as well
        first = np.searchsorted(hashes >> np.uint64(56), np.arange(PARTS + 1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(PARTS, dtype=np.int32)), pa.array([hashes[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())],
                                         names=["part", "hashes"])


def bit_positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The bits that stand for each hash in its part of a filter, ``PROBES`` for each."""
    return (mix(hashes[:, None] + np.arange(PROBES, dtype=np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)


def fill(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Two Bloom filters for each part: hashes seen once, and those met again after that. Returns the second."""
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, packed in zip(batch.column("part").to_pylist(), batch.column("hashes").to_pylist()):
            seen = once.setdefault(part, np.zeros(1 << bits, bool))
            hashes, counts = np.unique(np.frombuffer(packed, np.uint64), return_counts=True)
            at = bit_positions(hashes, bits)
            again = seen[at].all(axis=1) | (counts > 1)
            twice.setdefault(part, np.zeros(1 << bits, bool))[at[again]] = True
            seen[at] = True
    for part, seen in twice.items():
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(seen, bitorder="little").tobytes()], pa.binary())], names=["part", "seen"])


def suspects(batches: Iterator[pa.RecordBatch], twice: Broadcast, bits: int) -> Iterator[pa.RecordBatch]:
    """A row for each line of a document whose hash is in the filter."""
    seen = np.frombuffer(twice.value, np.uint8)
    for batch in batches:
        hashes, lengths = hashes_of(batch.column("keys")), np.array([len(keys) // KEY for keys in batch.column("keys").to_pylist()], np.int64)
        at = ((hashes >> np.uint64(56)).astype(np.int64)[:, None] << bits) + bit_positions(hashes, bits)
        found = np.flatnonzero((seen[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=1))
        keys = np.frombuffer(b"".join(batch.column("keys").to_pylist()), f"V{KEY}")[found]
        owner = np.repeat(np.arange(batch.num_rows), lengths)[found]
        packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(KEY), len(keys), [None, pa.py_buffer(keys.tobytes())]).cast(pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owner)), packed], names=["id", "key"])


def cut(batches: Iterator[pa.RecordBatch], least_chars: int) -> Iterator[pa.RecordBatch]:
    """Take the lines whose digests are in ``gone`` out of each text."""
    for batch in batches:
        texts, dropped, whole = [], [], []
        for text, gone in zip(batch.column("text"), batch.column("gone").to_pylist()):
            lines, gone = text.as_buffer().to_pybytes(), set(gone)
            whole.append(sha256(lines).digest())
            kept = [line for line, key in zip(lines.split(b"\n"), digests(lines, least_chars)) if key not in gone]
            dropped.append(lines.count(b"\n") + 1 - len(kept))
            texts.append(b"\n".join(kept).decode())
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(whole, pa.binary()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())],
                                         names=["id", "digest", "n_dropped", "text"])


def shared_lines(docs: DataFrame, least_docs: int = 3, least_chars: int = LEAST_CHARS, id_col: str = "doc_id",
                 text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find the lines that at least ``least_docs`` documents have, and cut them from all but the one with the largest id.

    Returns two tables: ``id``, ``digest`` (SHA-256 of the text) and ``n_lines`` of every row of ``docs``; and ``id``, ``digest``,
    ``n_dropped`` and ``text`` (the other lines) of those that lose any, equal rows once. Lines are equal if they differ only in white space at their ends and in the case of A to Z. Lines of
    fewer than ``least_chars`` code points all stay.

    Two Bloom filters over the lines' hashes tell which lines may occur twice. Only those, as digests of 16 bytes, are counted exactly.

    A null or empty text is one empty line. Every row counts as a document, also a repeated one; if rows share the largest id, all of
    them keep the line. Rows without an id keep their lines and don't count. A very long text, or line, is handled whole.
    """
    if least_docs < 2:
        raise ValueError("a line of one document is not shared")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    read = rows.mapInArrow(functools.partial(read_lines, least_chars=least_chars),
                           rows.select("id", F.lit(0).cast("long").alias("n_lines"), F.lit(b"").alias("digest"), F.lit(b"").alias("keys")).schema)
    lines = stored(read, "lines")
    keyed = lines.where("id is not null and length(keys) > 0").select("id", "keys")

    total = keyed.agg(F.sum(F.length("keys"))).first()[0] or 0
    bits = int(np.clip(int(total * BITS_A_LINE // KEY // PARTS).bit_length(), SMALLEST, LARGEST))
    dealt = keyed.select("keys").mapInArrow(deal, "part int, hashes binary").where("length(hashes) > 0")
    filled = dealt.repartition(PARTS // 8, "part").mapInArrow(functools.partial(fill, bits=bits), "part int, seen binary")
    parts = {row.part: row.seen for row in filled.collect()}  # bounded by LARGEST
    twice = docs.sparkSession.sparkContext.broadcast(b"".join(bytes(parts.get(part) or bytes(1 << bits - 3)) for part in range(PARTS)))

    suspected = stored(keyed.mapInArrow(functools.partial(suspects, twice=twice, bits=bits), keyed.select("id", F.col("keys").alias("key")).schema), "suspects")
    shared = stored(suspected.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last_id")).where(F.col("n") >= least_docs), "shared-lines")
    gone = suspected.join(shared.withColumnRenamed("key", "_key"), F.col("key") == F.col("_key")).where("id < last_id")
    gone = stored(gone.groupBy("id").agg(F.collect_set("key").alias("gone")), "dropped-lines").withColumnRenamed("id", "_id")
    changed = rows.join(gone, F.col("id") == F.col("_id")).where("text is not null").select("id", "text", "gone")
    out = changed.select("id", F.lit(b"").alias("digest"), F.lit(0).cast("long").alias("n_dropped"), "text").schema
    changed = changed.mapInArrow(functools.partial(cut, least_chars=least_chars), out)
    return lines.select("id", "digest", "n_lines"), stored(changed.dropDuplicates(["id", "digest"]), "cut-texts")


def without_shared_lines(docs: DataFrame, least_docs: int = 3, least_chars: int = LEAST_CHARS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the lines that :func:`shared_lines` drops taken out of the texts; a document of nothing else stays, with an empty text."""
    _, changed = shared_lines(docs, least_docs, least_chars, id_col, text_col)
    changed = changed.select(F.col("id").alias("_id"), F.lower(F.hex("digest")).alias("_digest"), F.col("text").alias("_text"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("_doc_id"), F.sha2(F.col(text_col), 256).alias("_doc_digest"))
    text = F.coalesce("_text", F.col("doc").getField(text_col))
    return rows.join(changed, (F.col("_doc_id") == F.col("_id")) & (F.col("_doc_digest") == F.col("_digest")), "left").select(
        F.col("doc").withField(text_col, text).alias("doc")).select("doc.*")
