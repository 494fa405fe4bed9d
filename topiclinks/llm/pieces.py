"""SentencePiece ids of whole texts, with the next best segmentations, and back."""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclinks.llm.words import GOLDEN, chunks, lists, mix, span_hashes

SLOTS = 20
MOST_SEEN = 1 << 18
SPACE = ord(" ")


class PieceModel:
    """The pieces of a SentencePiece model, looked up by hash for many places of a text at once.

    A segmentation's score is the sum of its pieces' scores. A unigram model has log-probabilities. A merge-based model has merge ranks
    instead, which are turned into the log-probabilities of a Zipf distribution. A character without a piece of its own is spelt in
    bytes, ten below the worst piece. Pieces are kept with plain spaces, and each text gets one space in front.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.byte_id = np.zeros(256, np.int32)
        self.bytes_of: list[bytes] = [b""] * len(ids)
        pieces, scores = {}, {}
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_id[int(piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = piece.replace("▁", " ")
                pieces[piece], scores[piece] = i, model.get_score(i)
                self.bytes_of[i] = piece.encode()
        if all(s == int(s) for s in scores.values()):
            scores = {p: -float(np.log(2 - s)) for p, s in scores.items()}
        self.pieces, self.scores = pieces, scores
        self.spelt = min(scores.values()) - 10
        self.known = np.zeros(0x110000, bool)
        self.known[[ord(c) for p in pieces for c in p]] = True
        # Texts are cut before each space that follows something else, unless a piece reaches over such a place.
        self.by_word = not any(a != " " and b == " " for p in pieces for a, b in zip(p, p[1:]))
        starts = sorted({p[:n] for p in pieces for n in range(1, len(p) + 1)})
        self.hash = np.array([self.hash_of(p) for p in starts], np.uint64)
        self.id = np.array([pieces.get(p, -1) for p in starts], np.int32)
        self.score = np.array([scores.get(p, -np.inf) for p in starts])
        self.longest = max(map(len, starts))
        self.tables = self._tables()
        self.seen = segment(self, np.empty(0, np.uint64), np.empty(0, np.uint32), np.zeros(1, np.int64))

    @staticmethod
    def longer(value: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Hashes of character sequences, one character longer."""
        value = (value + codes.astype(np.uint64) + np.uint64(1)) * GOLDEN
        return value ^ (value >> np.uint64(29))

    def hash_of(self, text: str) -> int:
        value = np.zeros(1, np.uint64)
        for c in text:
            value = self.longer(value, np.array([ord(c)]))
        return int(value[0])

    def _tables(self) -> list[np.ndarray]:
        """Hash tables without chains: what finds its slot taken goes to the next table, with other bits of the hash."""
        tables, left = [], np.arange(len(self.hash))
        while len(left):
            table = np.full(1 << SLOTS, -1, np.int32)
            slot = self._slot(self.hash[left], len(tables))
            table[slot] = left
            tables.append(table)
            left = left[table[slot] != left]
        return tables

    @staticmethod
    def _slot(value: np.ndarray, table: int) -> np.ndarray:
        return (value * np.uint64(2 * table + 1) >> np.uint64(64 - SLOTS)).astype(np.int64)

    def find(self, value: np.ndarray) -> np.ndarray:
        """The entry of each hash, or -1."""
        found = np.full(len(value), -1, np.int32)
        for k, table in enumerate(self.tables):
            entry = table[self._slot(value, k)]
            found = np.where((entry >= 0) & (self.hash[entry] == value), entry, found)
        return found

    def n_best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a word by score, as ids.

        The best score of each beginning of the word comes from a pass forwards. It is exactly what a path that is built from the
        end can still gain, so the search backwards completes the paths in order of their scores.
        """
        arcs: list[list[tuple[int, float, list[int]]]] = [[] for _ in range(len(word) + 1)]
        best = [0.0] + [-np.inf] * len(word)
        for at in range(len(word)):
            for stop in range(at + 1, min(at + self.longest, len(word)) + 1):
                piece = word[at:stop]
                if piece in self.pieces:
                    arcs[stop].append((at, self.scores[piece], [self.pieces[piece]]))
            if word[at] not in self.pieces:
                arcs[at + 1].append((at, self.spelt, [int(self.byte_id[b]) for b in word[at].encode()]))
            best[at + 1] = max(best[start] + score for start, score, _ in arcs[at + 1])
        # Among equal scores the path that has come furthest goes first, so ties don't make the queue grow.
        queue, found, tie = [(round(-best[-1], 6), len(word), 0, 0.0, None)], [], 0
        while queue and len(found) < n:
            _, at, _, gained, path = heapq.heappop(queue)
            if at == 0:
                ids: list[int] = []
                while path:
                    ids.extend(path[0])
                    path = path[1]
                found.append((gained, ids))
                continue
            for start, score, ids in arcs[at]:
                tie += 1
                heapq.heappush(queue, (round(-(best[start] + score + gained), 6), start, tie, score + gained, (ids, path)))
        return found

    @functools.lru_cache(maxsize=1 << 16)
    def options(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        return self.n_best(word, n)


@functools.lru_cache(maxsize=2)
def load_pieces(path: str) -> PieceModel:
    return PieceModel(path)


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that begin at ``start`` and have that ``length``, one after the other."""
    return np.arange(length.sum()) + np.repeat(start - (np.cumsum(length) - length), length)


@dataclass
class Segmented:
    """Distinct words by hash and their best segmentations: ``count`` ids from ``first``, score, and by how much the second best is worse."""

    hash: np.ndarray
    ids: np.ndarray
    first: np.ndarray
    count: np.ndarray
    score: np.ndarray
    gap: np.ndarray

    def and_(self, other: Segmented) -> Segmented:
        """The words of both, in this order."""
        mine, new = vars(self), vars(other) | {"first": other.first + len(self.ids)}
        return Segmented(**{k: np.concatenate([mine[k], new[k]]) for k in mine})

    def take(self, rows: np.ndarray) -> Segmented:
        count = self.count[rows]
        return Segmented(self.hash[rows], self.ids[ragged(self.first[rows], count)], np.cumsum(count) - count, count, self.score[rows], self.gap[rows])


def segment(model: PieceModel, hashes: np.ndarray, codes: np.ndarray, first: np.ndarray) -> Segmented:
    """Best segmentations of many words at once; word ``i`` is ``codes[first[i]:first[i + 1]]``."""
    if not len(hashes):
        none = np.empty(0, np.int64)
        return Segmented(hashes, none.astype(np.int32), none, none, none.astype(float), none.astype(float))
    length = np.diff(first)
    word = np.repeat(np.arange(len(length)), length)
    offset = np.arange(len(codes)) - first[word]
    # Arcs of all words' lattices: each place of a word, and one behind its end, is a node.
    arcs, value, at = [], np.zeros(len(codes), np.uint64), np.arange(len(codes))
    for size in range(1, model.longest + 1):
        value = model.longer(value, codes[at + size - 1])
        entry = model.find(value)
        whole = (entry >= 0) & (model.id[entry] >= 0)
        arcs.append((at[whole], np.full(whole.sum(), size), model.id[entry[whole]].astype(np.int64), model.score[entry[whole]]))
        if size == 1:
            spelt = at[~whole]
            arcs.append((spelt, np.ones(len(spelt), np.int64), -1 - codes[spelt].astype(np.int64), np.full(len(spelt), model.spelt)))
        on = (entry >= 0) & (offset[at] + size < length[word[at]])
        at, value = at[on], value[on]
    begin, size, piece, score = (np.concatenate(column) for column in zip(*arcs))
    order = np.argsort(offset[begin], kind="stable")
    begin, size, piece, score = begin[order], size[order], piece[order], score[order]
    source = begin + word[begin]
    target = source + size
    groups = np.flatnonzero(np.diff(offset[begin], prepend=-1, append=-1))

    nodes = len(codes) + len(length)
    start, end = first[:-1] + np.arange(len(length)), first[1:] + np.arange(len(length))
    ahead, behind, came = np.full(nodes, -np.inf), np.full(nodes, -np.inf), np.full(nodes, -1)
    ahead[start], behind[end] = 0.0, 0.0
    for a, b in zip(groups[:-1], groups[1:]):  # all arcs that begin at the same place of their words
        reached = ahead[source[a:b]] + score[a:b]
        better = np.flatnonzero(reached > ahead[target[a:b]]) + a
        ahead[target[better]], came[target[better]] = reached[better - a], better
    for a, b in zip(groups[-2::-1], groups[:0:-1]):
        np.maximum.at(behind, source[a:b], score[a:b] + behind[target[a:b]])

    steps, on_path, now, live = [], np.zeros(len(source), bool), end.copy(), np.arange(len(length))
    while len(live):
        arc = came[now[live]]
        on_path[arc] = True
        steps.append((live, piece[arc]))
        now[live] = source[arc]
        live = live[now[live] > start[live]]
    second = np.full(len(length), -np.inf)
    np.maximum.at(second, word[begin[~on_path]], (ahead[source] + score + behind[target])[~on_path])

    owner, ids = np.concatenate([s[0] for s in steps][::-1]), np.concatenate([s[1] for s in steps][::-1])
    order = np.argsort(owner, kind="stable")
    owner, ids = owner[order], ids[order]
    letters = {int(i): model.byte_id[np.frombuffer(chr(-1 - i).encode(), np.uint8)] for i in np.unique(ids[ids < 0])}
    width = np.ones(len(ids), np.int64)
    for i, spelling in letters.items():
        width[ids == i] = len(spelling)
    wide = np.repeat(ids, width)
    for i, spelling in letters.items():
        wide[wide == i] = np.tile(spelling, (ids == i).sum())
    counts = np.bincount(owner, width, len(length)).astype(np.int64)
    return Segmented(hashes, wide.astype(np.int32), np.cumsum(counts) - counts, counts, ahead[end], ahead[end] - second)


def segment_distinct(model: PieceModel, codes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[Segmented, np.ndarray]:
    """The distinct words among ``codes[start:stop]``, and which of them each is.

    The model remembers words that occur more than once, up to a limit; only the others are segmented.
    """
    hashes, sample, same, times = np.unique(span_hashes(mix(codes.astype(np.uint64) + GOLDEN), start, stop), True, True, True)
    known = model.seen
    at = np.searchsorted(known.hash, hashes)
    met = at < len(known.hash)
    met[met] = known.hash[at[met]] == hashes[met]
    new = np.flatnonzero(~met)
    length = (stop - start)[sample[new]]
    found = segment(model, hashes[new], codes[ragged(start[sample[new]], length)], np.concatenate([[0], np.cumsum(length)]))
    both = known.and_(found)
    at[new] = len(known.hash) + np.arange(len(new))
    if len(known.hash) < MOST_SEEN:
        often = known.and_(found.take(np.flatnonzero(times[new] > 1)))
        model.seen = often.take(np.argsort(often.hash))
    return both, at[same]


def alternatives(model: PieceModel, words: list[tuple[str, int, list[int]]], n: int) -> list[tuple[float, list[dict]]]:
    """The ``n`` best ways to segment some words of a text other than the given one: the loss of score, and the changes.

    ``words`` has each word, where its ids start in the text's, and those ids.
    """
    ways: list[tuple[float, list[dict]]] = [(0.0, [])]
    for word, at, ids in words:
        found = model.options(word, n + 1)
        other = [(found[0][0] - score, {"start": at, "stop": at + len(ids), "ids": way}) for score, way in found if way != ids]
        more = [(loss + extra, [*changes, change]) for loss, changes in ways for extra, change in other]
        ways = sorted(ways + more, key=lambda way: way[0])[:n + 1]
    return [way for way in ways if way[1]][:n]


CHANGES = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct([
    ("start", pa.int32()), ("stop", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))
CHANGES_SQL = "array<struct<score: double, changes: array<struct<start: int, stop: int, ids: array<int>>>>>"


def encode_batch(model: PieceModel, texts: list[str], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
    """Ids of all texts in one array, where each text's begin, the scores, and the next best segmentations."""
    texts = [" " + text if text else "" for text in texts]
    joined = "".join(texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    text_first = np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(np.int64)
    if not len(codes):
        return np.empty(0, np.int32), np.zeros(len(texts) + 1, np.int64), np.zeros(len(texts)), [[] for _ in texts]
    strange = ~model.known[codes]
    cuts = strange.copy()
    cuts[1:] |= strange[:-1]
    if model.by_word:
        cuts[1:] |= (codes[1:] == SPACE) & (codes[:-1] != SPACE)
    cuts[text_first[:-1][text_first[:-1] < len(codes)]] = True
    start = np.flatnonzero(cuts)
    stop = np.append(start[1:], len(codes))
    best, same = segment_distinct(model, codes, start, stop)
    count = best.count[same]
    ids = best.ids[ragged(best.first[same], count)]
    id_first = np.concatenate([[0], np.cumsum(count)])
    word_first = np.searchsorted(start, text_first)
    scores = np.concatenate([[0.0], np.cumsum(best.score[same])])
    scores = scores[word_first[1:]] - scores[word_first[:-1]]
    others = []
    for i in range(len(texts)):
        a, b = word_first[i], word_first[i + 1]
        gap = best.gap[same[a:b]]
        # The n next best segmentations differ from the best in the n words that lose least, and in no others.
        least = np.flatnonzero(gap <= np.partition(gap, n - 1)[n - 1]) if len(gap) > n else np.arange(len(gap))
        least = least[np.argsort(gap[least], kind="stable")][:n] + a
        words = [(joined[start[w]:stop[w]], int(id_first[w] - id_first[a]), ids[id_first[w]:id_first[w + 1]].tolist()) for w in least if np.isfinite(best.gap[same[w]])]
        others.append([{"score": scores[i] - loss, "changes": changes} for loss, changes in alternatives(model, words, n)] if n else [])
    return ids, id_first[word_first], scores, others


def encode(docs: DataFrame, model_file: str, others: int = 3, check: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The best segmentation of each whole text into pieces, and the ``others`` next best.

    Columns: ``id_col``, ``ids``, ``score`` and ``alternatives``, each with its score and its ``changes``: put ``ids`` in place of
    the best segmentation's ids from ``start`` to ``stop``. With ``check``, ``restored`` says whether the ids decode to the text. Null and empty
    texts have no ids. ``model_file`` must exist on every executor.

    Pieces do not reach over the start of a word, so each distinct word of a batch is segmented once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_pieces(model_file)
        for batch in chunks(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            ids, first, scores, more = encode_batch(model, texts, others)
            columns = [batch.column("id"), lists(ids, first), pa.array(scores), pa.array(more, CHANGES)]
            if check:
                columns.append(pa.array([decode_ids(model, ids[a:b].tolist()) == text for a, b, text in zip(first, first[1:], texts)]))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["id", "ids", "score", "alternatives"] + ["restored"] * check
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = [docs.schema[id_col].dataType.simpleString(), "array<int>", "double", CHANGES_SQL, "boolean"]
    return rows.mapInArrow(run, ", ".join(f"{n} {k}" for n, k in zip(names, kinds))).withColumnRenamed("id", id_col)


def decode_ids(model: PieceModel, ids: list[int]) -> str:
    return b"".join([model.bytes_of[i] for i in ids])[1:].decode(errors="replace")


def decode(encoded: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """Add ``text``, what the ids stand for; null ids give a null text."""
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_pieces(model_file)
        for batch in batches:
            yield pd.Series([None if ids is None else decode_ids(model, list(ids)) for ids in batch], dtype=object)

    return encoded.withColumn("text", texts(F.col(ids_col)))
