"""Quality rules: text statistics, and lines that too many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclinks.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"


def line_key(line: Column) -> Column:
    """Hash of a line as it is compared across documents: lower case, digits alike, white space collapsed."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\d", "0"), SPACE, " ")))


def document_key(*columns: str) -> Column:
    """One number for a document's id, host and text, to find the same row again."""
    return F.xxhash64(*columns)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Per document: ``id``, ``host``, ``text_key``, its ``lines`` (key and words of each) and the counts that the rules use.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that repeat an
    earlier line) and ``n_repeat_words`` (words inside windows of three words that occur more than once in the text).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), text.alias("text"))
    rows = rows.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    rows = rows.withColumn("full_lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)))
    rows = rows.select(
        "id", "host", document_key("id", "host", "text").alias("text_key"), F.xxhash64("text").alias("content"),
        F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("full_lines", lambda x: F.struct(line_key(x).alias("key"), F.regexp_count(x, F.lit(WORD)).alias("words"))).alias("lines"),
        # Sorted by hash, equal windows stand together and keep their positions.
        F.expr("""
            if(size(words) < 3, array(), sort_array(transform(sequence(0, size(words) - 3),
                i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) as hash, i as at))))""").alias("windows"))
    rows = rows.withColumn("repeats", F.expr("""
        sort_array(transform(filter(windows, (x, i) ->
            (i > 0 and x.hash = get(windows, i - 1).hash) or
            (i < size(windows) - 1 and x.hash = get(windows, i + 1).hash)), x -> cast(x.at as long)))"""))
    covered = F.expr("""aggregate(transform(repeats, (p, i) -> if(i = 0, 3L, least(3L, p - get(repeats, i - 1)))), 0L, (s, x) -> s + x)""")
    return rows.withColumn("n_repeat_words", covered).drop("windows", "repeats")


def frequent_lines(stats: DataFrame, share: float = 0.1, least: int = 2) -> DataFrame:
    """``host``, ``key`` of the lines that stand in more than ``share`` of a host's documents, and in more than ``least``.

    Exact copies of a document count as one: copying is no sign of boilerplate.
    """
    texts = stats.select("host", "content", F.array_distinct(F.col("lines.key")).alias("keys")).dropDuplicates(["host", "content"])
    total = texts.groupBy("host").agg(F.count("*").alias("host_docs")).withColumnRenamed("host", "_host")
    counted = texts.select("host", F.explode("keys").alias("key")).groupBy("host", "key").agg(F.count("*").alias("n")).where(F.col("n") > least)
    return counted.join(total, F.col("host").eqNullSafe(F.col("_host"))).where(F.col("n") > share * F.col("host_docs")).select("host", "key")


def judge_quality(docs: DataFrame, share: float = 0.1, least: int = 2, left: float = 0.3, id_col: str = "doc_id",
                  text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Decide which documents to keep; one row for each row of ``docs``.

    Columns: ``id_col``, ``text_key``, the counts of :func:`text_statistics`, ``n_frequent_words`` (in lines that
    :func:`frequent_lines` names), ``frequent_keys`` (those lines), ``base_failed`` (under 50 words, or more than half of them repeated
    windows) and ``kept``: not failed, and at least the fraction ``left`` of the words outside frequent lines.

    A null text has no words and fails. A null host is a host of its own. Repeated rows get the same answer.
    """
    stats = stored(text_statistics(docs, id_col, text_col, host_col).withColumn("row", F.monotonically_increasing_id()), "text-statistics")
    frequent = frequent_lines(stats, share, least).select(F.col("host").alias("_host"), F.col("key").alias("_key"))
    lines = stats.select("row", "host", F.explode("lines").alias("line"))
    hits = lines.join(frequent, (F.col("line.key") == F.col("_key")) & F.col("host").eqNullSafe(F.col("_host")))
    hits = hits.groupBy("row").agg(F.sum("line.words").alias("found"), F.collect_set("_key").alias("frequent_keys"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    frequent_words = F.coalesce("found", F.lit(0)).cast("long")
    return stats.join(hits, "row", "left").select(
        F.col("id").alias(id_col), "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        frequent_words.alias("n_frequent_words"), "frequent_keys", failed.alias("base_failed"),
        (~failed & (F.col("n_words") - frequent_words >= left * F.col("n_words"))).alias("kept"))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", **limits: float) -> DataFrame:
    """The documents that :func:`judge_quality` keeps, without their frequent lines, in the columns of ``docs``."""
    verdicts = judge_quality(docs, id_col=id_col, text_col=text_col, host_col=host_col, **limits).where("kept").select(
        F.col("text_key").alias("_key"), F.col("frequent_keys").alias("_frequent")).dropDuplicates(["_key"])
    keyed = docs.select(F.struct("*").alias("doc"), document_key(id_col, host_col, text_col).alias("_text_key"))
    kept = keyed.join(verdicts, F.col("_text_key") == F.col("_key"))
    text = F.col("doc").getField(text_col)
    lines = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("_frequent", line_key(x)))
    text = F.when(F.col("_frequent").isNull(), text).otherwise(F.array_join(lines, "\n"))
    return kept.select(F.col("doc").withField(text_col, text).alias("doc")).select("doc.*")
