from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from topiclinks.llm import shared_lines
from topiclinks.llm.shared_lines import without_shared_lines

SCHEMA = "doc_id long, text string, id long, key string, gone int"
SPACE = " \t\n\v\f\r"


def lines_of(text: str | None) -> list[str]:
    return (text or "").split("\n")


def compared(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def kept_lines(docs: list[tuple], least: int = 3) -> list[list[str]]:
    """The lines that each row keeps, from a count of every line over all rows."""
    holders = defaultdict(list)
    for i, text, *_ in docs:
        for key in {compared(line) for line in lines_of(text)}:
            if i is not None and len(key) >= 20:
                holders[key].append(i)
    gone = {key: max(ids) for key, ids in holders.items() if len(ids) >= least}
    return [[line for line in lines_of(text) if i is None or i >= gone.get(compared(line), i)] for i, text, *_ in docs]


def made_up_lines(seed: int) -> list[tuple]:
    """Documents (made up) that share long and short lines, with other case, white space at the ends, and odd letters."""
    rng = random.Random(seed)
    pool = ["".join(rng.choice("abÄé λ Z") for _ in range(rng.choice([5, 19, 20, 21, 60]))) for _ in range(60)]
    docs = []
    for i in range(150):
        lines = [rng.choice(pool) if rng.random() < 0.5 else f"a line of document number {i}, {rng.random()}" for _ in range(rng.randint(0, 12))]
        lines = [rng.choice(["", " ", "\t\r"]) + (line.upper() if rng.random() < 0.1 else line) + rng.choice(["", "  ", "\f"]) for line in lines]
        docs.append((i, "\n".join(lines)))
    docs += [(200, None), (201, ""), (202, "\n" * 30), (203, "x" * 100_000), (204, "X" * 100_000), (205, " " + "x" * 100_000), docs[3], docs[3],
             (None, docs[5][1]), (None, pool[-1]), (206, docs[7][1] + "\n" + docs[7][1])]
    rng.shuffle(docs)
    return [(*doc, 1, "k", 2) for doc in docs]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force(spark, seed):
    docs = made_up_lines(seed)
    got = without_shared_lines(spark.createDataFrame(docs, SCHEMA).repartition(5))
    assert got.columns == ["doc_id", "text", "id", "key", "gone"]
    want = [(doc[0], doc[1] if kept == lines_of(doc[1]) else "\n".join(kept)) for doc, kept in zip(docs, kept_lines(docs))]
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=repr) == sorted(want, key=repr)


def test_full_filter_loses_nothing(spark, monkeypatch):
    """A filter far too small for the lines lets more of them through, but the result is the same."""
    monkeypatch.setattr(shared_lines, "SMALLEST", 3)
    monkeypatch.setattr(shared_lines, "LARGEST", 3)
    docs = made_up_lines(4)
    every, changed = shared_lines.shared_lines(spark.createDataFrame(docs, SCHEMA).repartition(5))
    want = {(doc[0], hashlib.sha256((doc[1] or "").encode()).digest(), "\n".join(kept)) for doc, kept in zip(docs, kept_lines(docs)) if kept != lines_of(doc[1])}
    assert {(r.id, r.digest, r.text) for r in changed.collect()} == want
    assert every.count() == len(docs)


def test_no_documents(spark):
    assert without_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0
