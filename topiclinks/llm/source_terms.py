"""How far the words of each source differ from those of its language."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclinks.llm.storage import stored

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCALE, SMOOTHING = 1_000_000_000, 5
# Counts of so many terms are kept in a task before they are passed on, and so many terms are compared at once.
HELD_TERMS, BLOCK = 1 << 19, 1 << 18


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source. An empty term stands for the documents themselves."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> pa.RecordBatch:
        rows = [(lang, source, term.decode(), uses[term], n) for (lang, source), (uses, docs) in groups.items() for term, n in docs.items()]
        lang, source, term, uses, docs = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(lang), pa.array(source), pa.array(term), pa.array(uses, pa.int64()), pa.array(docs, pa.int64())],
                                          names=["lang", "source", "term", "n", "n_docs"])

    for batch in batches:
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
            # bytes.lower changes A to Z only.
            found = Counter(TERM.findall(text.as_buffer().to_pybytes().lower()))
            uses, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            uses.update(found)
            docs.update(found.keys())
            docs[b""] += 1
        if sum(len(docs) for _, docs in groups.values()) > HELD_TERMS:
            yield counted()
            groups.clear()
    if groups:
        yield counted()


def compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the differences between each two sources of a language, over the terms that the task sees.

    A row has a term's ``cells`` (source number and share, of sources that use it) and the ``shares`` that each source gives a term it does not use.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            rows = batch.filter(pa.compute.equal(batch.column("lang"), lang))
            absent = rows.column("absent")[0].values.to_numpy()
            total = sums.setdefault(lang, np.zeros((len(absent), len(absent)), np.int64))
            step = max(1, BLOCK // len(absent))
            for at in range(0, rows.num_rows, step):
                cells = rows.column("cells").slice(at, step)
                shares = np.repeat(absent[:, None], len(cells), axis=1)
                flat = cells.flatten()
                term = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
                shares[flat.field("place").to_numpy(), term] = flat.field("share").to_numpy()
                for i in range(len(absent)):
                    total[i] += np.abs(shares - shares[i]).sum(axis=1)
    for lang, total in sums.items():
        n = len(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * n), pa.array(np.arange(n, dtype=np.int32)), pa.array(list(total))], names=["lang", "place", "values"])


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences, in billionths and from 1, in exact arithmetic at any size."""
    above = F.lit(SCALE).cast("decimal(10,0)") * (n + SMOOTHING).cast("decimal(20,0)")
    return F.call_function("div", above, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50, text_col: str = "text", lang_col: str = "lang",
                      source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Compare the word use of every source with the other sources of its language, and with the language as a whole.

    Returns two tables. ``lang``, ``source``, ``item``, ``value``: the difference between ``source`` and ``item``, another source, summed over
    the language's terms. And ``lang``, ``source``, ``item``, ``value``, ``rank``: the ``top`` terms that a source uses more than its
    language does, by how much. Equal values go by term.

    Terms are runs of letters and of anything beyond ASCII, A to Z in lower case; a language keeps those of at least ``least_docs``
    documents. A term's share is smoothed by 5 occurrences and counted in billionths. To rank terms, those with equal counts in the source and in
    the language are evaluated as one cell.

    A null text, language or source counts as an empty one. Every row counts as a document, also a repeated one. A language without any such term
    has differences of 0. No documents give empty tables.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    counts = rows.mapInArrow(count_terms, "lang string, source string, term string, n long, n_docs long")
    counts = stored(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")), "source-terms")
    kept = counts.where("term <> ''").groupBy(F.col("lang").alias("_lang"), F.col("term").alias("_term")).agg(
        F.sum("n").alias("lang_n"), F.sum("n_docs").alias("lang_docs")).where(F.col("lang_docs") >= least_docs).drop("lang_docs")
    kept = stored(kept, "language-terms")
    used = stored(counts.join(kept, (F.col("lang") == F.col("_lang")) & (F.col("term") == F.col("_term"))).select("lang", "source", "term", "n", "lang_n"), "used-terms")

    # One row for each language, and one for each source of it.
    languages = kept.groupBy("_lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms"))
    totals = used.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(F.sum("n").alias("total"))
    sources = counts.where("term = ''").select("lang", "source")
    sources = sources.join(totals, (F.col("lang") == F.col("_lang")) & (F.col("source") == F.col("_source")), "left").drop("_lang", "_source")
    sources = sources.join(languages, F.col("lang") == F.col("_lang"), "left").select(
        "lang", "source", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total", "lang_total", "terms")])
    sources = stored(sources.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1), "sources")
    return _differences(used, sources), _top_terms(used, sources, top)


def _differences(used: DataFrame, sources: DataFrame) -> DataFrame:
    totals = sources.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "total", "terms", "place")
    shares = used.join(totals, (F.col("lang") == F.col("_lang")) & (F.col("source") == F.col("_source"))).select(
        "lang", "term", F.struct("place", share(F.col("n"), F.col("total"), F.col("terms")).alias("share")).alias("cell"))
    ordered = sources.withColumn("share", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)).groupBy(F.col("lang").alias("_lang")).agg(
        F.sort_array(F.collect_list(F.struct("place", "source", "share"))).alias("all"))
    ordered = stored(ordered, "languages")
    terms = shares.groupBy("lang", "term").agg(F.collect_list("cell").alias("cells")).join(ordered, F.col("lang") == F.col("_lang")).select("lang", "cells", F.col("all.share").alias("absent"))
    sums = terms.mapInArrow(compare_sources, "lang string, place int, values array<long>").select("lang", "place", F.posexplode("values").alias("other", "value"))
    sums = sums.groupBy(F.col("lang").alias("sum_lang"), F.col("place").alias("sum_place"), "other").agg(F.sum("value").alias("value"))
    pairs = ordered.select(F.col("_lang").alias("lang"), F.explode("all").alias("one"), F.col("all.source").alias("others"))
    pairs = pairs.select("lang", F.col("one.source").alias("source"), F.col("one.place").alias("place"), F.posexplode("others").alias("other_place", "item")).where("place <> other_place")
    found = (F.col("lang") == F.col("sum_lang")) & (F.col("place") == F.col("sum_place")) & (F.col("other_place") == F.col("other"))
    return pairs.join(sums, found, "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))


def _top_terms(used: DataFrame, sources: DataFrame, top: int) -> DataFrame:
    cells = used.groupBy("lang", "source", "n", "lang_n").agg(F.count("*").alias("size"))
    totals = sources.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    above = share(F.col("n"), F.col("total"), F.col("terms")) - share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    cells = cells.join(totals, (F.col("lang") == F.col("_lang")) & (F.col("source") == F.col("_source"))).select("lang", "source", "n", "lang_n", "size", above.alias("value"))
    cells = stored(cells.where("value > 0"), "count-cells")
    # Each value has a term at least, so the first ``top`` values are enough. Those that others fill up the ranks before are left out.
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = cells.groupBy("lang", "source", "value").agg(F.sum("size").alias("size")).withColumn("place", F.row_number().over(best)).where(F.col("place") <= top)
    values = values.withColumn("before", F.sum("size").over(best) - F.col("size")).where(F.col("before") < top)
    chosen = cells.join(values.select("lang", "source", "value"), ["lang", "source", "value"]).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("n").alias("_n"), F.col("lang_n").alias("_lang_n"), "value")
    same = (F.col("lang") == F.col("_lang")) & (F.col("source") == F.col("_source")) & (F.col("n") == F.col("_n")) & (F.col("lang_n") == F.col("_lang_n"))
    terms = used.join(chosen, same).select("lang", "source", F.col("term").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return terms.withColumn("rank", rank).where(F.col("rank") <= top)
