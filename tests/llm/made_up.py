"""Documents that the tests make up: ordinary ones, copies, and the odd rows that real tables have."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, id string, _id long, row int, key string, size double, doc string"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def made_up_documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Random words, with passages that several documents share, copies, near copies, nulls, empty, very long and repetitive texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéßλ") for _ in range(rng.randint(1, 7))) for _ in range(400)]

    def some(k: int) -> list[str]:
        return [rng.choice(vocabulary) for _ in range(k)]

    shared = [some(rng.randint(50, 90)) for _ in range(4)] + [["la"] * 70, ["la", "li"] * 40, ["a", "b", "c"] * 30]
    texts: list[str | None] = []
    for i in range(n):
        body = some(rng.randint(0, 150))
        for _ in range(rng.choice([0, 0, 1, 2])):
            at = rng.randint(0, len(body))
            passage = rng.choice(shared)
            cut = rng.randint(0, 8)
            body[at:at] = passage[cut:] if rng.random() < 0.5 else passage
        texts.append("".join(w + rng.choice([" ", " ", " ", "\n", "\t", "  "]) for w in body))
    long = some(200)
    near = [" ".join(long[:k] + ["changed"] + long[k + 1:]) for k in range(0, 200, 20)]
    texts += [texts[3], texts[3], " ".join(long), *near, None, None, "", " \n\t ", "one", "one", " ".join(some(5000)), "x" * 20000, "la " * 3000]
    docs = [(i, text, f"s{i % 3}" if i % 7 else None, "clash", 5, 1, "k", 0.5, "d") for i, text in enumerate(texts)]
    rng.shuffle(docs)
    return docs
