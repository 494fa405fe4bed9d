"""Find licence notices by ordered signature rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclinks.llm.license_rules import signature_rules
from topiclinks.llm.storage import stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same words before A-Z are lower-cased.
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Every rule's text holds one of these, with anything but words between the words; other documents need no closer look.
NOTICE = "(?i)" + ("licen[sc]e|spdx|gpl|wtfpl|cc0|cc by|creative commons|public domain|terms as perl|rights reserved|"
                   "mit no attribution|apache|bsd|permission (?:is|notice|to use)|is free software|good not evil|redistribution and use|prior written permission|"
                   "provided with the distribution|the software is furnished|advertising|must not be misrepresented|openssl|making python|artistic control|"
                   "retain this notice|neighboring rights|this deed").replace(" ", BETWEEN)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def detections(texts: DataFrame) -> DataFrame:
    """All matches in ``texts`` (``row``, ``words``: the words with a space before, between and after).

    Returns ``row``, ``label``, ``priority``, ``confidence``, ``phrase``, ``start`` and ``stop`` (words from 0). Only
    rules whose keyword is among a text's words are tried on it.
    """
    rules = texts.sparkSession.createDataFrame(signature_rules(), "label string, keyword string, priority int, confidence double, phrase boolean, pattern string")
    keywords = sorted({rule[1] for rule in signature_rules()})
    present = F.array_intersect(F.split("words", " "), F.array(*[F.lit(k) for k in keywords]))
    # The rules are a fixed list that comes with this module.
    tried = texts.select("row", "words", F.explode(present).alias("keyword")).join(F.broadcast(rules), "keyword")
    matches, gaps = F.regexp_extract_all("words", F.col("pattern"), F.lit(0)), F.split("words", F.col("pattern"), -1)
    found = tried.withColumn("matches", matches).where(F.size("matches") > 0).withColumn("gaps", gaps)
    found = found.select("row", "label", "priority", "confidence", "phrase", "pattern", F.posexplode(F.transform(
        "matches", lambda m, i: F.struct(spaces(F.get("gaps", i)).alias("gap"), spaces(m).alias("length")))))
    so_far = Window.partitionBy("row", "pattern", "label").orderBy("pos")
    stop = F.sum(F.col("col.gap") + F.col("col.length")).over(so_far)
    return found.withColumn("stop", stop).select(
        "row", "label", "priority", "confidence", "phrase", (F.col("stop") - F.col("col.length") - 1).alias("start"), "stop")


def surviving(found: DataFrame) -> DataFrame:
    """The detections that no other one suppresses.

    One is suppressed if it lies inside another of the same or a higher priority; of two with the same words, the higher
    priority and then the first label stays.
    """
    levels = sorted({rule[2] for rule in signature_rules()})
    before = Window.partitionBy("row").orderBy("start", F.desc("stop"), F.desc("priority"), "label").rowsBetween(Window.unboundedPreceding, -1)
    reach = {p: F.max(F.when(F.col("priority") >= p, F.col("stop"))).over(before) for p in levels}
    mine = F.coalesce(*[F.when(F.col("priority") == p, F.col(f"_reach{p}")) for p in levels])
    return found.withColumns({f"_reach{p}": c for p, c in reach.items()}).where(mine.isNull() | (mine < F.col("stop"))).select(*found.columns)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs`` with the licences that its text names.

    Columns: ``id_col``, ``n_words``, ``n_base`` (places of the plain phrases), ``first_word`` and ``last_word`` (their smallest and
    largest start, null without any), ``base_labels``, ``labels`` (those of surviving detections too) and ``score`` (the best confidence of a
    detection, 0 without any). A null text counts as empty; a phrase that a longer notice covers still counts as a place.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lowered = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.regexp_count(text, F.lit(ANY_CASE_WORD)).cast("long").alias("n_words"),
        F.when(text.rlike(NOTICE), F.concat(F.lit(" "), F.array_join(lowered, " "), F.lit(" "))).alias("words")), "license-texts")
    found = stored(detections(rows.where("words is not null").select("row", "words")), "license-places")
    phrases = found.where("phrase").groupBy("row").agg(
        F.count("*").alias("n_base"), F.min("start").cast("long").alias("first_word"), F.max("start").cast("long").alias("last_word"),
        F.collect_set("label").alias("base"))
    named = surviving(found).groupBy("row").agg(F.collect_set("label").alias("named"), F.max("confidence").alias("score"))
    none = F.array().cast("array<string>")
    base, every = F.coalesce("base", none), F.array_union(F.coalesce("base", none), F.coalesce("named", none))
    return rows.drop("words").join(phrases, "row", "left").join(named, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.array_join(F.array_sort(base), ",").alias("base_labels"), F.array_join(F.array_sort(every), ",").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
