"""Mix sources to target weights, with a limit on how often a source is repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclinks.llm.running import running_totals
from topiclinks.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text_col: str = "text"):
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, total: float | None = None, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` to a table of ``source_size`` and ``weight``: capped water-filling of ``total``.

    Sources share ``total`` (all of the sizes, if None) by weight. Those above ``max_epochs`` times their size
    are clamped there, and what they leave is shared among the others by weight, until none is above.
    Only sums reach the driver. If all sources are clamped, the targets stay below ``total``. Weights
    must not be negative; a source of weight 0 gets nothing.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        # A source once clamped stays so, since the level only rises.
        full = F.lit(level) * F.col("weight") >= cap if clamped >= 0 else F.lit(False)
        taken, weight, count = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight"))), F.count(F.when(full, 1))).first()
        if count == clamped or not weight:
            break
        level, clamped = (total - (taken or 0.0)) / weight, count
    whole = cap if not weight else F.least(cap, F.lit(level) * F.col("weight"))
    return sources.withColumn("target", F.when(F.col("weight") > 0, whole).otherwise(F.lit(0.0)))


def repetition_rule(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """For each source, how often its documents are repeated: ``copies`` for all of them, one more up to a cut.

    ``docs`` has ``id``, ``source`` and ``size``; ``targets`` has ``source``, ``source_size`` and ``target``. The documents of a source are put in a seeded order. Those in the
    first part of it, which holds the fraction of the source that whole repetitions leave over, get one
    more. ``cut`` (hash and id) is the last of them, so the words taken miss the target by half
    a document at most (repeated ids count as one document).
    """
    targets = stored(targets.withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
                     .withColumn("copies", F.floor(F.col("ratio") + 1e-12)).withColumnRenamed("source", "_source"), "targets")
    order = [F.col("source").asc_nulls_last(), F.col("hash"), F.col("id")]
    placed = running_totals(docs.select("source", "size", "id", F.xxhash64(F.lit(seed), "id").alias("hash")), order, ["size"])
    starts = placed.groupBy("source").agg(F.min("size_before").alias("start")).withColumnRenamed("source", "_source")
    part = targets.alias("t").join(starts.alias("s"), F.col("t._source").eqNullSafe(F.col("s._source"))).select("t.*", "s.start")
    end = F.col("start") + (F.col("ratio") - F.col("copies")) * F.col("source_size")
    inside = placed.join(part, F.col("source").eqNullSafe(F.col("_source"))).where(F.col("size_before") + F.col("size") / 2 < end)
    cuts = inside.groupBy("source").agg(F.max(F.struct("hash", "id")).alias("cut"))
    return stored(targets.join(cuts, F.col("_source").eqNullSafe(F.col("source")), "left").select(
        "_source", "source_size", "target", "copies", "cut"), "repetitions")


def mix_sources(docs: DataFrame, weights, max_epochs: float = 3.0, seed: int = 0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: ``doc`` (the row of ``docs``), ``size``, ``source_size``, ``target`` and ``copies``.

    ``weights`` is a function from a table of ``source`` and ``source_size`` to the same table with ``weight``. A size is
    the number of words of the text, 0 for a null one; ``source_size`` and ``target`` are those of the document's source. A null source is
    a source of its own. The sample depends on ids and ``seed`` alone, so reruns agree; rows that share an id
    are taken equally often. Documents are never shuffled: each looks up the rule of its source, in a table of one row for each source.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size")), "sizes")
    sources = stored(weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))), "sources")
    rule = repetition_rule(sizes, source_targets(sources, max_epochs=max_epochs).drop("weight"), seed)
    rows = docs.select(F.struct("*").alias("doc"), word_count(text_col).alias("size"), F.col(source_col).alias("source"), F.struct(
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("hash"), F.col(id_col).alias("id")).alias("place"))
    extra = F.when(F.col("cut").isNotNull() & (F.col("place") <= F.col("cut")), 1).otherwise(0)
    return rows.join(rule, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "doc", "size", "source_size", "target", (F.col("copies") + extra).cast("int").alias("copies"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as many times as the mix takes it."""
    return mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3 and again, by code-point order of the source, null last."""
    ranked = running_totals(sources.withColumn("one", F.lit(1)), [F.col("source").asc_nulls_last()], ["one"])
    return ranked.select("source", "source_size", (F.col("one_before") % 3 + 1).alias("weight"))
