"""Align the tokens of two vocabularies over a corpus, and count which tokens stand for each other."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclinks.llm.storage import stored
from topiclinks.llm.token_lengths import load_encoding
from topiclinks.llm.words import chunks

# Documents are handled in blocks of so many bytes of text, or one longer document.
BLOCK_BYTES = 1 << 20
SPACE = "▁"


@functools.lru_cache(maxsize=2)
def load_pieces(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


@functools.lru_cache(maxsize=2)
def rank_bytes(path: str) -> pa.Array:
    """The bytes of every token of a rank file, by id."""
    encoding = load_encoding(path)
    return pa.array([encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)], pa.large_binary())


@functools.lru_cache(maxsize=2)
def piece_bytes(path: str) -> pa.Array:
    """The bytes of every piece of a SentencePiece model, by id."""
    pieces = load_pieces(path)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return pa.array([bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)], pa.large_binary())


@functools.lru_cache(maxsize=1)
def decimals(size: int) -> pa.Array:
    """Each number below ``size`` followed by each of the three separators of a group's text."""
    return pa.array([f"{i}{mark}" for i in range(size) for mark in ",|;"], pa.large_string())


def byte_offsets(ids: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, memoryview]:
    """Where each token starts in the joined bytes of all, with the end of the last, and these bytes."""
    joined = vocabulary.take(ids)
    return np.frombuffer(joined.buffers()[1], np.int64, len(ids) + 1), memoryview(joined.buffers()[2] or b"").cast("B")


def faithful(tokens: pa.ListArray, vocabulary: pa.Array, texts: list[bytes]) -> np.ndarray:
    """Whether each document's joined tokens are exactly its text."""
    at, data = byte_offsets(tokens.flatten(), vocabulary)
    edge = at[np.concatenate([[0], np.cumsum(tokens.value_lengths().to_numpy())])]
    return np.array([data[a:b] == text for a, b, text in zip(edge, edge[1:], texts)], bool)


def token_table(tokens: pa.ListArray, vocabulary: pa.Array) -> pa.Table:
    """``doc``, ``end`` (byte offset in the document), ``id`` and ``row`` of every token."""
    ids, doc = tokens.flatten(), pc.list_parent_indices(tokens)
    end = np.cumsum(pc.binary_length(vocabulary).take(ids).to_numpy())
    last = np.cumsum(tokens.value_lengths().to_numpy())
    before = np.concatenate([[0], end])[last - tokens.value_lengths().to_numpy()]  # of the document
    return pa.table({"doc": doc, "end": end - before[doc.to_numpy()], "id": ids, "row": np.arange(len(ids))})


def group_numbers(tokens: pa.Table, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's group, and whether it is the last of it. Groups end at the tokens in ``common``."""
    last = np.zeros(len(tokens), bool)
    last[common] = True
    return np.cumsum(last) - last, last


def group_texts(a: pa.Table, b: pa.Table, group_a: np.ndarray, last_a: np.ndarray, group_b: np.ndarray, last_b: np.ndarray,
                n_docs: int, size: int) -> list[memoryview]:
    """Every document's groups as text: ``a1,a2|b1;a3|b2,b3``."""
    groups = int(last_a.sum())
    first_a, first_b = np.searchsorted(group_a, np.arange(groups + 1)), np.searchsorted(group_b, np.arange(groups + 1))
    order = np.zeros(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + first_b[group_a]] = a["id"].to_numpy() * 3 + last_a
    order[np.arange(len(b)) + first_a[group_b + 1]] = b["id"].to_numpy() * 3 + 2 * last_b
    at, data = byte_offsets(pa.array(order), decimals(size))
    edge = sum(np.searchsorted(side["doc"].to_numpy(), np.arange(n_docs + 1)) for side in (a, b))
    return [data[x:max(x, y - 1)] for x, y in zip(at[edge], at[edge[1:]])]


def linked_pairs(a: pa.Table, b: pa.Table, group_a: np.ndarray, group_b: np.ndarray) -> pa.Table:
    """``doc``, ``pair`` (both ids in one number) and ``uses`` for every two ids that share a group of a document."""
    sides = [pa.table({"group": group, name: side["id"], "doc": side["doc"]}).group_by(["group", name], use_threads=False).aggregate([([], "count_all"), ("doc", "min")])
             for side, group, name in ((a, group_a, "a"), (b, group_b, "b"))]
    both = sides[0].join(sides[1].drop_columns("doc_min"), "group", join_type="inner", right_suffix="_b", use_threads=False)
    pair = pc.bit_wise_or(pc.shift_left(both["a"].cast(pa.int64()), 32), both["b"].cast(pa.int64()))
    links = pa.table({"doc": both["doc_min"], "pair": pair, "uses": pc.multiply(both["count_all"], both["count_all_b"])})
    return links.group_by(["doc", "pair"], use_threads=False).aggregate([("uses", "sum")]).sort_by("doc")


def align(batches: Iterator[pa.RecordBatch], rank_file: str, piece_file: str, with_groups: bool, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Encode both ways, cut at common token ends, and count the linked ids of each block of documents.

    A document refers to its links by their ``places`` in the block's ``pairs``, which the first row of the block holds, with the number of documents of each.
    """
    encoding, pieces = load_encoding(rank_file), load_pieces(piece_file)
    known_a, known_b = rank_bytes(rank_file), piece_bytes(piece_file)
    for number, batch in enumerate(chunks(batches, "text", block_bytes)):
        n, texts = batch.num_rows, [text or "" for text in batch.column("text").to_pylist()]
        whole = [f" {text}".encode() if text else b"" for text in texts]
        a = pa.array([encoding.encode_ordinary(f" {text}") if text else [] for text in texts], pa.list_(pa.int32()))
        b = pa.array(pieces.encode(texts, num_threads=1), pa.list_(pa.int32()))
        good = pa.array(faithful(a, known_a, whole) & faithful(b, known_b, whole))
        none = pa.scalar([], a.type)
        a, b = token_table(pc.if_else(good, a, none), known_a), token_table(pc.if_else(good, b, none), known_b)

        common = a.select(["doc", "end", "row"]).join(b.select(["doc", "end", "row"]), ["doc", "end"], join_type="inner", right_suffix="_b", use_threads=False)
        (group_a, last_a), (group_b, last_b) = group_numbers(a, common["row"].to_numpy()), group_numbers(b, common["row_b"].to_numpy())
        groups = group_texts(a, b, group_a, last_a, group_b, last_b, n, max(len(known_a), len(known_b)))
        links = linked_pairs(a, b, group_a, group_b)
        counts = links.group_by("pair", use_threads=False).aggregate([([], "count_all")])
        places = pc.index_in(links["pair"], counts["pair"].combine_chunks()).combine_chunks()

        doc, uses = links["doc"].to_numpy(), links["uses_sum"].to_numpy()
        first = np.searchsorted(doc, np.arange(n + 1)).astype(np.int32)
        only_first = pa.array([0, counts.num_rows] + [counts.num_rows] * (n - 1), pa.int32())

        def per_doc(column: np.ndarray, weights: np.ndarray | None = None) -> pa.Array:
            return pa.array(np.bincount(column, weights, n).astype(np.int64))

        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId() << 32 | number] * n), batch.column("id"), per_doc(a["doc"].to_numpy()), per_doc(b["doc"].to_numpy()),
             per_doc(a["doc"].to_numpy()[last_a]), per_doc(doc, uses), pa.array([sha256(text).hexdigest() if text else "" for text in groups]),
             pa.array([str(text, "ascii") if with_groups else None for text in groups], pa.string()),
             pa.ListArray.from_arrays(pa.array(first), places.cast(pa.int32())), pa.ListArray.from_arrays(pa.array(first), pa.array(uses)),
             pa.ListArray.from_arrays(only_first, counts["pair"].combine_chunks()), pa.ListArray.from_arrays(only_first, counts["count_all"].combine_chunks())],
            names=["block", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups", "places", "uses", "pairs", "n_docs"])


def add_counts(docs: pa.Table, totals: pa.Table) -> pa.Table:
    """Look up the links of a block's documents in the counts of the whole corpus."""
    count, best = np.zeros(len(totals), np.int64), np.zeros(len(totals), np.int64)
    count[totals["place"].to_numpy()], best[totals["place"].to_numpy()] = totals["total"].to_numpy(), totals["best"].to_numpy()
    places, uses = docs["places"].combine_chunks(), docs["uses"].combine_chunks()
    at, weight = places.flatten().to_numpy(), uses.flatten().to_numpy()
    edge = np.concatenate([[0], np.cumsum(places.value_lengths().to_numpy())])
    for name, values in (("n_best", weight * best[at]), ("count_sum", weight * count[at])):
        total = np.concatenate([[0], np.cumsum(values)])
        docs = docs.append_column(name, pa.array(total[edge[1:]] - total[edge[:-1]]))
    return docs.drop_columns(["block", "places", "uses"])


def align_tokens(docs: DataFrame, rank_file: str, piece_file: str, with_groups: bool = False, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align a byte-level vocabulary A (a rank file) with a SentencePiece model B, both read by every executor.

    A text is cut wherever a token of A and one of B end at the same byte. All tokens of A in such a group are linked with all of B. Returns two tables:

    * one row for each row of ``docs``: ``id_col``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links to the id
      of B that is linked with the id of A in most documents, ties included), ``count_sum`` (the number of documents that have the link, added up over all links),
      ``groups_sha256``, and ``groups`` as ``a1,a2|b1;a3|b2,b3``, null unless ``with_groups``;
    * ``a``, ``b`` and ``total``: in how many documents the two ids are linked.

    Both encode the text after one space. A null or empty text, or one whose tokens don't spell it exactly, has no tokens and an empty ``groups_sha256``.
    Every row counts as a document, also repeated ones and those without an id. Texts of any length are handled whole.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    number, numbers = F.lit(0).cast("long"), F.array(F.lit(0).cast("long"))
    out = rows.select(number.alias("block"), "id", *[number.alias(c) for c in ("n_a", "n_b", "n_groups", "n_links")], F.lit("").alias("groups_sha256"), F.col("text").alias("groups"),
                      F.array(F.lit(0)).alias("places"), *[numbers.alias(c) for c in ("uses", "pairs", "n_docs")])
    aligned = stored(rows.mapInArrow(functools.partial(align, rank_file=rank_file, piece_file=piece_file, with_groups=with_groups, block_bytes=BLOCK_BYTES), out.schema), "aligned")

    pairs = aligned.where("size(pairs) > 0").select("block", F.posexplode(F.arrays_zip("pairs", "n_docs")).alias("place", "at")).select("block", "place", "at.*")
    totals = stored(pairs.groupBy(F.col("pairs").alias("pair")).agg(F.sum("n_docs").alias("total")), "pair-totals")
    first = F.shiftright("pair", 32)
    best = totals.groupBy(first.alias("a")).agg(F.max("total").alias("most"))  # no more rows than A has tokens
    totals = stored(totals.join(F.broadcast(best), first == F.col("a")).withColumn("best", (F.col("total") == F.col("most")).cast("long")).drop("most"), "pair-totals")
    known = pairs.join(totals, F.col("pairs") == F.col("pair")).select(F.col("block").alias("of"), "place", "total", "best")
    left = aligned.drop("pairs", "n_docs")
    result = left.drop("block", "places", "uses").withColumns({"n_best": number, "count_sum": number})
    counted = left.groupBy("block").cogroup(known.groupBy("of")).applyInArrow(add_counts, result.schema)
    return counted.withColumnRenamed("id", id_col), totals.select("a", F.col("pair").bitwiseAND((1 << 32) - 1).alias("b"), "total")
