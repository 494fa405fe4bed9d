"""Shards, context limits and source mixes: all rest on running totals."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from made_up import words
from topiclinks.llm.mixing import cyclic_weights, mix_sources, repeated, source_targets
from topiclinks.llm.running import running_totals
from topiclinks.llm.shards import byte_shards
from topiclinks.llm.token_lengths import at_limit, context_limits, length_histogram, load_encoding


def test_running_totals(spark):
    table = spark.range(1000).select((F.col("id") * 37 % 1000).alias("k"), F.col("id").alias("v")).repartition(7)
    got = running_totals(table, [F.col("k")], ["v"]).collect()
    value, total = {r.k: r.v for r in got}, 0
    for r in sorted(got):
        assert r.v_before == total
        total += value[r.k]


def test_large_shards_end_with_the_last_one(spark):
    """A last document that is tiny beside all others must not fall into a shard of its own."""
    big = spark.range(40).select(F.when(F.col("id") < 39, F.repeat(F.lit("x"), 1_000_000)).alias("text"), F.col("id").alias("doc_id"))
    assert {r.shard for r in byte_shards(big, 16).collect()} == set(range(16))


def test_shards(documents, no_documents):
    got = sorted(byte_shards(documents, 4).collect())
    texts = {r.doc_id: (r.text or "").encode() for r in documents.collect()}
    assert [r.doc_id for r in got] == sorted(texts)
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in got)
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    slots, sizes = defaultdict(list), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(abs(s - sum(sizes.values()) / 4) for s in sizes.values()) <= max(r.size for r in got)
    assert byte_shards(no_documents, 4).count() == 0


def test_context_limits(documents, no_documents, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    encoding = load_encoding(path)
    lengths = [len(encoding.encode_ordinary(r.text or "")) for r in documents.collect()]
    limits = context_limits(length_histogram(documents, path)).cache()
    rows = {r.context_limit: r for r in limits.collect()}
    assert set(rows) == set(lengths)
    for limit, r in rows.items():
        fit = [n for n in lengths if n <= limit]
        assert (r.docs_within, r.docs_over, r.tokens_within) == (len(fit), len(lengths) - len(fit), sum(fit))
        assert (r.tokens_truncated, r.tokens_total) == (sum(min(n, limit) for n in lengths), sum(lengths))
        assert r.share_within == pytest.approx(len(fit) / len(lengths))
    for limit in (0, 77, 10**6):
        r = at_limit(limits, limit).first()
        assert (r.docs_within, r.tokens_truncated) == (sum(n <= limit for n in lengths), sum(min(n, limit) for n in lengths))
    assert context_limits(length_histogram(no_documents, path)).count() == 0


def filled(sizes: dict, weights: dict, most: float = 3.0) -> dict:
    total, target = sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in target]
        rest = total - sum(target.values())
        level = rest / sum(weights[s] for s in free)
        over = [s for s in free if level * weights[s] > most * sizes[s]]
        if not over:
            return target | {s: level * weights[s] for s in free}
        target |= {s: most * sizes[s] for s in over}


def test_water_filling(spark):
    sizes = {"a": 5, "b": 1000, "c": 40, "d": 0, "e": 300, None: 77}
    weights = {"a": 1, "b": 2, "c": 3, "d": 1, "e": 2, None: 3}
    table = cyclic_weights(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r.source: r.weight for r in table.collect()} == weights
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(filled(sizes, weights))


def test_mix(documents, no_documents):
    rows = mix_sources(documents, cyclic_weights).cache()
    taken, target, largest = Counter(), {}, Counter()
    for r in rows.collect():
        assert r.size == len(words(r.doc.text)) and 0 <= r.copies <= 3
        taken[r.doc.source] += r.size * r.copies
        target[r.doc.source] = r.target
        largest[r.doc.source] = max(largest[r.doc.source], r.size)
    sizes = Counter()
    for r in documents.collect():
        sizes[r.source] += len(words(r.text))
    assert target == pytest.approx(filled(sizes, {"s0": 1, "s1": 2, "s2": 3, None: 1}))
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6 for s in target)
    again = {r.doc.doc_id: r.copies for r in mix_sources(documents.repartition(5), cyclic_weights).collect()}
    assert again == {r.doc.doc_id: r.copies for r in rows.collect()}
    mixed = repeated(rows)
    assert mixed.columns == documents.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: c for i, c in again.items() if c})
    assert mix_sources(no_documents, cyclic_weights).count() == 0
