"""Importance of articles in the resolved link graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclinks.operators.vertex_values import StoredEdges
from topiclinks.session import cut_lineage


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, error: float = 1e-4) -> DataFrame:
    """``page_id, score`` for every distinct ``page_id`` of ``vertices``; the scores add up to 1.

    A reader starts at a random article, follows a random link of ``edges`` (``src, dst``; repeated links count each time) with the probability
    ``damping``, and starts anew otherwise, or where there are no links. Edges from or to pages outside ``vertices`` must not occur.

    Iterates until no score is off by more than the fraction ``error``. If no score changed by more than the fraction ``e`` in a step, all later
    steps together change none by more than ``e`` times the number of steps within which the damping wears off, see ``reach``. This holds for any
    scores to start from. So once all changes shrink by a steady factor from step to step, the scores jump to where these changes lead, see ``jump``.
    """
    pages = cut_lineage(vertices.select(F.col("page_id").cast("long").alias("id")).distinct())
    n = pages.count()
    if not n:
        return pages.select(F.col("id").alias("page_id"), F.lit(1.0).alias("score"))
    links = cut_lineage(edges.groupBy(F.col("src").alias("source"), F.col("dst").alias("target")).agg(F.count("*").alias("n")))
    out = links.groupBy(F.col("source").alias("_source")).agg(F.sum("n").alias("n_out"))
    shares = links.join(out, F.col("source") == F.col("_source")).select("source", "target", (F.col("n") / F.col("n_out")).alias("weight"))

    # What is on its way shrinks by ``damping`` with each step. It is at most a vertex's score, and below it once it has worn off to the least score.
    reach = math.log(n / (1 - damping)) / -math.log(damping) + 1 / (1 - damping)
    scores = pages.join(out, F.col("id") == F.col("_source"), "left").select("id", F.lit(1 / n).alias("x"), F.col("n_out").isNull().alias("stuck"))
    scores = cut_lineage(scores)
    stuck, change, half, factor = scores.where("stuck").count() / n, math.inf, 0.0, math.inf
    moved = F.col("x") - F.col("before")
    with StoredEdges(shares) as stored:
        while True:
            new = (1 - damping) / n + damping * (F.col("received") + stuck / n)
            step = cut_lineage(stored.pass_on(scores).select("id", new.alias("x"), "stuck", F.col("x").alias("before")))
            held = F.coalesce(F.sum(F.when(F.col("stuck"), F.col("x"))), F.lit(0.0))
            # The changes of all pages add up to 0, those of half of them show the factor.
            now, change, half_now = step.agg(held, F.max(F.abs(moved) / F.col("x")), F.coalesce(F.sum(F.when(F.xxhash64("id") > 0, moved)), F.lit(0.0))).first()
            if change * reach <= error:
                return step.select(F.col("id").alias("page_id"), F.col("x").alias("score"))
            latest = half_now / half if half else math.inf
            ahead, factor = jump(latest, factor, change), latest
            scores = step.select("id", (F.col("x") + moved * ahead).alias("x"), "stuck")
            stuck, half = now + (now - stuck) * ahead, half_now
            if ahead:
                half, factor = 0.0, math.inf


def jump(factor: float, before: float, change: float) -> float:
    """How many times the last change the scores may go on at once: all that is to come if changes keep shrinking by ``factor``, else 0.

    The factor must be steady, and no score may lose more than half, where the greatest ``change`` is a fraction of a score.
    """
    if not 0 < factor < 1 or abs(factor - before) > 0.02 * factor:
        return 0.0
    ahead = factor / (1 - factor)
    return ahead if ahead * change <= 0.5 else 0.0
