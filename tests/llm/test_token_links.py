from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from made_up import SCHEMA, made_up_documents
from topiclinks.llm import token_links
from topiclinks.llm.token_links import align_tokens


def reference_tokens(folder: str, text: str) -> tuple[list, list]:
    """Both encodings as pairs of id and bytes, straight from the tokenizer files."""
    import sentencepiece
    import tokenizers

    if not hasattr(reference_tokens, "loaded"):
        a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        a.encode_special_tokens = True
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        reference_tokens.loaded = a, byte_of, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a, byte_of, b = reference_tokens.loaded
    if not text:
        return [], []
    encoded = a.encode(" " + text, add_special_tokens=False)
    left = [(i, bytes(byte_of[c] for c in token)) for i, token in zip(encoded.ids, encoded.tokens)]
    right = [(i, bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    whole = (" " + text).encode()
    return (left, right) if b"".join(t for _, t in left) == whole == b"".join(t for _, t in right) else ([], [])


def ends(tokens: list) -> list[int]:
    at, out = 0, []
    for _, data in tokens:
        at += len(data)
        out.append(at)
    return out


def brute_force(folder: str, docs: list[tuple]) -> Counter:
    """All links of all documents, one by one."""
    holders, known = Counter(), []
    for i, text, *_ in docs:
        a, b = reference_tokens(folder, text or "")
        ends_a, ends_b = ends(a), ends(b)
        cuts = sorted(set(ends_a) & set(ends_b))
        groups, start = [], 0
        for cut in cuts:
            groups.append(([t for (t, _), e in zip(a, ends_a) if start < e <= cut], [t for (t, _), e in zip(b, ends_b) if start < e <= cut]))
            start = cut
        links = [(x, y) for left, right in groups for x in left for y in right]
        holders.update(set(links))
        known.append((i, len(a), len(b), groups, links))
    best = defaultdict(int)
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    rows = Counter()
    for i, n_a, n_b, groups, links in known:
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        rows[i, n_a, n_b, len(groups), len(links), sum(holders[link] == best[link[0]] for link in links), sum(holders[link] for link in links),
             text, hashlib.sha256(text.encode()).hexdigest() if text else ""] += 1
    return rows


# Texts made up to be hard to align: special tokens and byte names as plain text, the piece marker itself, letters of several bytes, odd white space.
ODD = ["<|endoftext|> <s></s>", "<0x41> <unk>", "a▁b", "▁", " ", "  lead and trail  ", "\n\n\t x", "日本語のテキスト 🙂🙂 naïve", "  x​", "===== ----- ((((", "I'll we've 12345 67", "é ﬁ ǅ", "\x00\x01"]


@pytest.mark.parametrize("block", [1 << 10, 4 << 20])
def test_matches_brute_force(spark, tokenizers, monkeypatch, block):
    monkeypatch.setattr(token_links, "BLOCK_BYTES", block)
    docs = [d for d in made_up_documents() if len(d[1] or "") < 5000] + [(1000 + i, text, *[None] * 7) for i, text in enumerate(ODD)] + [(None, "no id", *[None] * 7)] * 2
    got, totals = align_tokens(spark.createDataFrame(docs, SCHEMA).repartition(3), os.path.join(tokenizers, "byte_bpe_50k.tiktoken"),
                               os.path.join(tokenizers, "piece_bpe_32k.model"), with_groups=True)
    rows = Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups, r.groups_sha256) for r in got.collect())
    assert rows == brute_force(tokenizers, docs)
    assert totals.columns == ["a", "b", "total"] and totals.count() == totals.select("a", "b").distinct().count()


def test_no_documents(spark, tokenizers, no_documents):
    got, _ = align_tokens(no_documents, os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    assert got.count() == 0
