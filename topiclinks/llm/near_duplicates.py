"""Near-duplicate classes from probability-weighted MinHash signatures."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclinks.llm.components import components
from topiclinks.llm.storage import stored
from topiclinks.llm.words import GOLDEN, Words, chunks, lists, mix, split_words

SHINGLE = 5
BANDS, ROWS = 32, 8
REGISTERS = BANDS * ROWS
# Two signatures of similarity 0.8 differ in 25.6 of the 256 compared bits on average, with a
# standard deviation of 4.8. This bound is 5 deviations higher.
MOST_BITS = 50
# Larger buckets are split into blocks of about so many members and so many bytes of text, and each block is compared with each.
BLOCK_TEXTS, BLOCK_BYTES = 2048, 4 << 20
# Size of the bitmap that tells most texts without a candidate apart: 8 MB, whatever the number of documents.
BITMAP_BITS = 1 << 26


def weighted_shingles(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: number of the text, hash (48 bits), and how often it occurs.

    A text with fewer than ``size`` words has one shingle of all of them.
    """
    counts = np.diff(words.first)
    shingles = np.where(counts >= size, counts - size + 1, counts > 0)
    text = np.repeat(np.arange(len(counts)), shingles)
    start = words.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    last = words.first[text + 1]
    value = np.zeros(len(text), np.uint64)
    for i in range(size):
        at = start + i
        value = mix(value * GOLDEN + np.where(at < last, words.hash[np.minimum(at, len(words.hash) - 1)], np.uint64(0)))
    # Chunks hold fewer than 65,536 texts, so text and hash fit one number.
    keyed, weight = np.unique((text.astype(np.uint64) << np.uint64(48)) | (value >> np.uint64(16)), return_counts=True)
    return (keyed >> np.uint64(48)).astype(np.int64), keyed & np.uint64((1 << 48) - 1), weight


def signatures(text: np.ndarray, item: np.ndarray, weight: np.ndarray, n_texts: int, registers: int = REGISTERS) -> np.ndarray:
    """The item that reaches each register first, per text (0 in texts without items).

    Each item sends a stream of exponential arrivals, the faster the higher its weight, to registers chosen at
    random; both depend on the item alone. An item stops once its next arrival would come later than the
    latest of the text's registers, so heavy items do most of the work. Two texts agree in a register with the probability that is
    their probability Jaccard similarity.
    """
    first = np.full(n_texts * registers, np.inf)
    winner = np.zeros(n_texts * registers, np.uint64)
    latest = np.full(n_texts, np.inf)
    clock, active, sent, burst = np.zeros(len(item)), np.arange(len(item)), 0, 1
    while len(active):
        draw = mix(item[active][:, None] * GOLDEN + mix(np.arange(sent + 1, sent + burst + 1, dtype=np.uint64)))
        gap = -np.log(((draw >> np.uint64(11)) + 0.5) * 2.0**-53) / weight[active][:, None]
        arrival = clock[active][:, None] + np.cumsum(gap, axis=1)
        early = arrival < latest[text[active]][:, None]
        register = (text[active][:, None] * registers + (draw % np.uint64(registers)).astype(np.int64))[early]
        source, arrived = np.broadcast_to(active[:, None], early.shape)[early], arrival[early]
        np.minimum.at(first, register, arrived)
        won = first[register] == arrived
        winner[register[won]] = item[source[won]]
        latest = first.reshape(n_texts, registers).max(axis=1)
        clock[active] = arrival[:, -1]
        active, sent = active[clock[active] < latest[text[active]]], sent + burst
        burst = int(np.clip((1 << 16) // max(len(active), 1), 1, 64))
    return winner.reshape(n_texts, registers)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of registers, different for equal content in different bands."""
    parts = signature.reshape(len(signature), BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(ROWS):
        key = mix(key * GOLDEN + parts[:, :, i])
    return key


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        words = split_words(batch.column("text"))
        text, item, weight = weighted_shingles(words)
        signature = signatures(text, item, weight, batch.num_rows)
        full = np.diff(words.first) > 0
        keys = band_keys(signature[full]).view(np.int64).ravel()
        bits = np.packbits((mix(signature) >> np.uint64(63)).astype(bool), axis=1).view(np.int64).ravel()
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("copy"), lists(keys, np.concatenate([[0], np.cumsum(full * BANDS)])),
             lists(bits, np.arange(batch.num_rows + 1) * (REGISTERS // 64))], names=["id", "copy", "keys", "bits"])


def probability_jaccard(item_a: np.ndarray, weight_a: np.ndarray, item_b: np.ndarray, weight_b: np.ndarray) -> float:
    """Exact probability Jaccard similarity of two weighted sets with sorted items.

    For each shared item it adds one over the sum, over all items, of the larger of the two weights relative to the
    shared item's. Sorted by the ratio of weights, that sum splits into one part from either set.
    """
    shared, at_a, at_b = np.intersect1d(item_a, item_b, assume_unique=True, return_indices=True)
    if not len(shared):
        return 0.0
    a, b = weight_a[at_a].astype(float), weight_b[at_b].astype(float)
    order = np.argsort(a / b)
    a, b = a[order], b[order]
    only_a, only_b = weight_a.sum() - a.sum(), weight_b.sum() - b.sum()
    from_a = only_a + np.cumsum(a[::-1])[::-1]  # items with this ratio or a higher one
    from_b = only_b + np.cumsum(b) - b
    return float(np.sum(1.0 / (from_a / a + from_b / b)))


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in chunks([whole], "text_a"):
            sides = []
            for name in ("text_a", "text_b"):
                text, item, weight = weighted_shingles(split_words(batch.column(name)))
                sides.append((np.searchsorted(text, np.arange(batch.num_rows + 1)), item, weight))
            (fa, ia, wa), (fb, ib, wb) = sides
            found = [probability_jaccard(ia[fa[i]:fa[i + 1]], wa[fa[i]:fa[i + 1]], ib[fb[i]:fb[i + 1]], wb[fb[i]:fb[i + 1]])
                     for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())], names=["a", "b", "similarity"])


def near_pairs(bits: np.ndarray, left: np.ndarray, right: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a left and a right member with different labels whose signatures allow the threshold, the most similar first.

    Left and right are two blocks, or the same one, whose pairs are then returned once.
    """
    found = []
    for at in range(0, len(left), 256):
        part = left[at:at + 256]
        apart = sum(np.bitwise_count(bits[part, None, i] ^ bits[None, right, i]).astype(np.int16) for i in range(bits.shape[1]))
        own, other = np.nonzero((apart <= MOST_BITS) & (label[part, None] != label[None, right]) & ((left[0] != right[0]) | (part[:, None] < right)))
        found.append(np.stack([apart[own, other], part[own], right[other]]))
    apart, own, other = np.concatenate(found, axis=1)
    order = np.argsort(apart, kind="stable")
    return own[order], other[order]


def link_groups(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Links that join the components which meet in a group, fewer than the group has members.

    A group holds one block of a bucket, or two that are compared with each other. Two members are compared only in the first band that they
    share, and only while they are in different components.
    """
    for batch in batches:
        for row in range(batch.num_rows):
            nodes, component, texts = (batch.column(name)[row].values for name in ("nodes", "components", "texts"))
            label = pc.rank(component, tiebreaker="dense").to_numpy().astype(np.int64)
            bits, keys = (batch.column(name)[row].values.to_numpy().view(np.uint64).reshape(len(nodes), -1) for name in ("bits", "keys"))
            block, key = batch.column("blocks")[row].values.to_numpy(), np.int64(batch.column("key")[row].as_py()).view(np.uint64)
            band = int(np.flatnonzero(keys[0] == key)[0])
            own, other = near_pairs(bits, np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max()), label)
            if not len(own):
                continue
            text, item, weight = weighted_shingles(split_words(texts))
            first, links = np.searchsorted(text, np.arange(len(nodes) + 1)), []
            for at in range(0, len(own), 1 << 14):
                a, b = own[at:at + (1 << 14)], other[at:at + (1 << 14)]
                due = (label[a] != label[b]) & ~(keys[a, :band] == keys[b, :band]).any(axis=1)
                for i, j in zip(a[due].tolist(), b[due].tolist()):
                    if label[i] != label[j] and probability_jaccard(*(x[first[k]:first[k + 1]] for k in (i, j) for x in (item, weight))) >= threshold:
                        links.append((i, j))
                        label[label == label[j]] = label[i]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(a)), nodes.take(pa.array(b))], names=["a", "b"])


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is in ``ids`` (column ``_node``), and few others.

    The ids' hashes are marked in a bitmap of fixed size, which is broadcast. So the texts of most other rows never enter a shuffle.
    """
    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(BITMAP_BITS)) + 1

    marks = ids.groupBy(F.bitmap_bucket_number(place("_node")).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place("_node"))).alias("_marks"))
    at = F.bitmap_bit_position(place("id"))
    byte = F.conv(F.hex(F.substring("_marks", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("long")) > 0
    return rows.join(F.broadcast(marks), (F.bitmap_bucket_number(place("id")) == F.col("_bucket")) & marked, "left_semi")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``class_id`` (the smallest id of its class) for each row of ``docs``.

    Two documents are linked if their texts are equal, or share a band of their signatures and have a probability Jaccard
    similarity of at least ``threshold`` over weighted shingles of five words. Classes are the
    connected components. A pair of similarity 0.8 shares one of the 32 bands with probability 0.997, one of 0.9 nearly always.

    Large groups never become rows of all pairs. Equal texts count as one. In each band's bucket, all members are
    first compared with one of them, the one that shares most buckets with others. Buckets whose members are then still in different classes
    are searched for links between these classes within tasks, which return only links that join two of them. Pairs
    whose classes have joined by then, or whose signatures rule out the threshold, are not compared.

    A null text, or one without words, links only to equal texts, a null one to none. A row with a null id gets a null class.
    """
    id_type = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(F.col(text_col))).alias("copy"), F.col(text_col).alias("text"))
    rows = rows.where("id is not null and text is not null")
    schema = rows.select("id", "copy", F.array(F.lit(0).cast("long")).alias("keys"), F.array(F.lit(0).cast("long")).alias("bits")).schema
    signed = stored(rows.mapInArrow(sign, schema), "signatures")
    texts = stored(signed.groupBy("copy").agg(F.min("id").alias("node"), F.first("keys").alias("keys"), F.first("bits").alias("bits")), "texts")

    members = texts.select("node", F.explode("keys").alias("key"))
    # What groups by a key is stored before it is joined: large partitions of plain shuffles can be split.
    sizes = stored(members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes").withColumnRenamed("key", "_key")
    members = stored(members.join(sizes, F.col("key") == F.col("_key")).select("node", "key", "n"), "buckets")
    central = members.groupBy("node").agg(F.sum("n").alias("links")).withColumnRenamed("node", "_node")
    pivots = stored(members.join(central, F.col("node") == F.col("_node")).groupBy("key").agg(
        F.max(F.struct("links", "node")).alias("best")).select(F.col("key").alias("_key"), F.col("best.node").alias("pivot")), "pivots")
    first_pairs = members.join(pivots, F.col("key") == F.col("_key")).where("node <> pivot").select(
        F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()

    wanted = members.select(F.col("node").alias("_node")).distinct()
    bodies = stored(likely_among(rows, wanted).join(wanted, F.col("id") == F.col("_node")).select("id", "text").dropDuplicates(["id"]), "candidate-texts")

    def verified(pairs: DataFrame) -> DataFrame:
        left, right = bodies.toDF("_a", "text_a"), bodies.toDF("_b", "text_b")
        both = pairs.join(left, F.col("a") == F.col("_a")).join(right, F.col("b") == F.col("_b")).select("a", "b", "text_a", "text_b")
        out = pairs.select("a", "b", F.lit(0.0).alias("similarity")).schema
        return stored(both.mapInArrow(compare, out).where(F.col("similarity") >= threshold).select("a", "b"), "verified")

    links = verified(stored(first_pairs, "pairs"))
    classes = stored(components(links), "classes").withColumnRenamed("node", "_node")
    placed = members.join(classes, F.col("node") == F.col("_node"), "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    mixed = stored(placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
                   .where("least < most").select(F.col("key").alias("_key")), "mixed-buckets")
    placed = stored(placed.join(mixed, F.col("key") == F.col("_key")).drop("_key"), "mixed-members")
    # Stored before they meet the members, so that the buckets of a text that has many are split over tasks.
    meant = stored(bodies.join(placed.select(F.col("node").alias("_node")).distinct(), F.col("id") == F.col("_node")).drop("_node"), "mixed-texts")
    sizes = placed.join(meant.select("id", F.octet_length("text").cast("long").alias("bytes")), F.col("node") == F.col("id")).groupBy(F.col("key").alias("_key")).agg(
        F.greatest(F.ceil(F.sum("bytes") / BLOCK_BYTES), F.ceil(F.count("*") / BLOCK_TEXTS)).alias("n_blocks"))
    signs = texts.select(F.col("node").alias("_node"), "bits", "keys")
    open_ = placed.join(stored(sizes, "bucket-blocks"), F.col("key") == F.col("_key")).join(signs, F.col("node") == F.col("_node")).join(meant, F.col("node") == F.col("id"))
    open_ = open_.withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks"))).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
    groups = open_.groupBy("key", F.least("block", "with").alias("left"), F.greatest("block", "with").alias("right")).agg(
        F.collect_list("node").alias("nodes"), F.collect_list("component").alias("components"), F.collect_list("text").alias("texts"),
        F.collect_list("block").alias("blocks"), F.flatten(F.collect_list("bits")).alias("bits"), F.flatten(F.collect_list("keys")).alias("keys"))
    found = stored(groups.mapInArrow(functools.partial(link_groups, threshold=threshold), links.schema), "found-links")
    links = found.unionAll(classes.select(F.col("_node").alias("a"), F.col("component").alias("b")))
    classes = stored(components(links), "classes").withColumnRenamed("node", "_node")

    by_copy = texts.join(classes, F.col("node") == F.col("_node"), "left").select(F.col("copy").alias("_copy"), F.coalesce("component", "node").alias("class_id"))
    known = signed.select("id", "copy").join(by_copy, F.col("copy") == F.col("_copy")).select("id", "class_id")
    rest = docs.where(F.col(id_col).isNull() | F.col(text_col).isNull()).select(F.col(id_col).alias("id"), F.col(id_col).cast(id_type).alias("class_id"))
    return known.unionAll(rest).withColumnRenamed("id", id_col)


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each class, in the columns of ``docs``; rows without an id all stay."""
    classes = near_duplicates(docs, threshold, id_col, text_col)
    chosen = classes.where(F.col(id_col) == F.col("class_id")).select(F.col("class_id").alias("_class")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("_id"))
    kept = rows.join(chosen, F.col("_id") == F.col("_class"), "left_semi").dropDuplicates(["_id"])
    return kept.unionAll(rows.where("_id is null")).select("doc.*")
