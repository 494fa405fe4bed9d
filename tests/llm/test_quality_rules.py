from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from made_up import words
from topiclinks.llm.quality_rules import judge_quality, keep_good


def counts(text: str | None) -> tuple:
    w = words(text)
    triples = Counter(zip(w, w[1:], w[2:]))
    covered = {i + k for i, t in enumerate(zip(w, w[1:], w[2:])) if triples[t] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_counts_and_base_rules(documents):
    got = judge_quality(documents).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert len(got) == len(texts)
    for r in got:
        want = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (not r.base_failed)  # no line is frequent here


def test_frequent_lines_go_and_depleted_documents_too(spark):
    own = [" ".join("w" * (i + 1) + "x" * (k + 1) for k in range(60)) for i in range(40)]
    footer = "Visit  us on day {} " + " ".join(f"f{k}" for k in range(20))
    rows = [(i, own[i] + "\n" + footer.format(i), "host") for i in range(40)]
    rows += [(100 + i, "\n".join([footer.format(7)] * 1 + [f"short {i}"] + [" ".join(f"g{k}" for k in range(60))]), "host") for i in range(30)]
    rows += [(200 + i, own[0] + " copied", "host") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in keep_good(docs, share=0.2, least=20).collect()}
    assert set(kept) == set(range(40)) | set(range(200, 230))  # exact copies don't make their lines frequent
    assert kept[3] == own[3]


def test_footers_of_small_hosts_go_too(spark):
    footer = "contact us " * 8
    letters = str.maketrans("0123456789", "abcdefghij")  # digits count as alike
    docs = [(i, " ".join(f"w{i}x{k}" for k in range(80)).translate(letters) + ("\n" + footer if i % 50 < 11 else ""), f"host{i // 50}") for i in range(100)]
    kept = {r.doc_id: r.text for r in keep_good(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()}
    assert len(kept) == 100 and not any("contact" in text for text in kept.values())


def test_empty_table(no_documents):
    assert judge_quality(no_documents).count() == 0
    assert keep_good(no_documents).columns == no_documents.columns


def test_stage_keeps_columns_and_good_documents(documents):
    kept = keep_good(documents, least=20)  # no line is that frequent
    assert kept.columns == documents.columns
    want = {r.doc_id for r in judge_quality(documents, least=20).where("kept").collect()}
    assert {r.doc_id for r in kept.collect()} == want
    assert kept.join(documents.select("doc_id", F.col("text").alias("before")), "doc_id").where("text <> before").count() == 0
