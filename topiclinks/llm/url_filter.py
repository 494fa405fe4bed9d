"""URL rules, and trust spread over the host graph for the urls that no rule fits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclinks.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case (A-Z only); else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host, path) that fits: a struct of ``length``, ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains, if the path starts with the rule's. ``rules`` is a short
    list written by hand and is evaluated in each row, without a join.
    """
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for v, h, p in rules]
    return F.array_max(F.array(*fits))


def host_links(pages: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """Directed edges ``src``, ``dst`` between different hosts, once each.

    A page's absolute links lead from its host to theirs. A subdomain also links to the domain
    above it and back, down to domains of two labels, since one owner runs both.
    """
    hosts = F.transform(F.regexp_extract_all(F.col(html), F.lit(r"""(?i)href\s*=\s*["']?([a-z][a-z0-9+.-]*://[^"'\s>]+)"""), F.lit(1)), url_host)
    links = pages.select(F.col(host).alias("src"), F.explode(F.array_distinct(hosts)).alias("dst"))
    everyone = pages.select(F.col(host).alias("host")).unionAll(links.select("dst")).distinct()
    labels = F.split("host", r"\.")
    levels = F.filter(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda k: k <= F.size(labels) - 1)
    tails = F.transform(levels, lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    family = everyone.select(F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.size(tails) - 1, F.lit(1))), lambda k: F.struct(
        F.get(tails, k - 1).alias("low"), F.get(tails, k).alias("high")))).alias("pair")).select("pair.low", "pair.high")
    both = family.select(F.col("low").alias("src"), F.col("high").alias("dst")).unionAll(family.select(F.col("high"), F.col("low")))
    return links.unionAll(both).where("src <> dst and src <> '' and dst <> ''").distinct()


def spread_trust(edges: DataFrame, seeds: DataFrame, damping: float = 0.7, tolerance: float = 0.01, limit: float = 1.0) -> DataFrame:
    """Two personalised PageRanks over the hosts: ``host``, ``trust``, ``distrust``, each summing to 1 (0 without seeds).

    ``seeds`` has ``host``, ``trusted`` and ``blocked``, weights of any scale. Trust starts at trusted hosts and follows the links.
    Distrust starts at blocked hosts and goes against them: who links to a bad host is suspect. In each
    round, what arrived in the last one is damped and passed on, with one join and one aggregation over the edges. A host's
    rank is all that ever reached it. Rounds end when no new host is reached, and what is still on its way is under ``tolerance`` and too little to change for any host
    whether its distrust is above ``limit`` times its trust, or too little for double precision.
    """
    ways = edges.select(F.lit("trust").alias("kind"), F.col("src").alias("from"), F.col("dst").alias("to")).unionAll(
        edges.select(F.lit("distrust"), F.col("dst"), F.col("src")))
    out = ways.groupBy("kind", "from").agg(F.count("*").alias("ways"))
    ways = stored(ways.join(stored(out, "link-counts"), ["kind", "from"]), "host-links")
    starts = seeds.select(F.lit("trust").alias("kind"), "host", F.col("trusted").cast("double").alias("w")).unionAll(
        seeds.select(F.lit("distrust"), "host", F.col("blocked").cast("double"))).where("w > 0")
    sums = starts.groupBy("kind").agg(F.sum("w").alias("total"))  # two rows at most
    start = (F.col("w") / F.col("total")).alias("rank")
    ranks, reached = stored(starts.join(F.broadcast(sums), "kind").select("kind", "host", start, start.alias("wave")), "ranks"), 0
    while True:
        before, (reached, left) = reached, ranks.agg(F.count("*"), F.coalesce(F.sum("wave"), F.lit(0.0))).first()
        if reached == before and left < tolerance and (left < 1e-15 or not _undecided(ranks, left * damping / (1 - damping), limit)):
            break
        got = damping * F.col("wave") / F.col("ways")
        passed = ranks.where("wave > 0").join(ways, (ranks["kind"] == ways["kind"]) & (ranks["host"] == ways["from"])).select(
            ways["kind"], F.col("to").alias("host"), got.alias("rank"), got.alias("wave"))
        ranks = stored(passed.unionAll(ranks.select("kind", "host", "rank", F.lit(0.0))).groupBy("kind", "host").agg(
            F.sum("rank").alias("rank"), F.sum("wave").alias("wave")), "ranks")
    return _by_host(ranks)


def _undecided(ranks: DataFrame, coming: float, limit: float) -> bool:
    """Whether a host's trust and distrust are so close that ``coming``, which may reach it yet, could turn the comparison."""
    return not _by_host(ranks).where(F.abs(F.col("distrust") - limit * F.col("trust")) <= 2 * (1 + limit) * coming).isEmpty()


def _by_host(ranks: DataFrame) -> DataFrame:
    sums = ranks.groupBy("kind").agg(F.sum("rank").alias("total"))
    ranks = ranks.join(F.broadcast(sums), "kind").withColumn("rank", F.col("rank") / F.col("total"))
    part = {kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust")}
    return ranks.groupBy("host").agg(part["trust"], part["distrust"])


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], limit: float = 1.0, id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html") -> DataFrame:
    """A verdict for every page: the longest fitting rule's, else the host graph's.

    Returns ``id_col``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` (allow or block), ``trust`` and ``distrust``. The pages that rules allow or block
    are the seeds of :func:`spread_trust`. Without a rule, a page is blocked if its host's distrust is above ``limit`` times
    its trust. A null url, or one without ``://``, has an empty host and path, fits no rule and is
    allowed. Repeated rows are judged each; other columns are not read.
    """
    split = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    judged = split.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    seeds = judged.groupBy("host").agg(F.count(F.when(F.col("match.verdict") == "allow", 1)).alias("trusted"),
                                       F.count(F.when(F.col("match.verdict") == "block", 1)).alias("blocked")).where("host <> ''")
    edges = host_links(pages.select(url_host(F.col(url_col)).alias("host"), F.col(html_col).alias("html")))
    ranks = stored(spread_trust(edges, seeds, limit=limit), "host-trust").withColumnRenamed("host", "_host")
    known = judged.join(ranks, F.col("host") == F.col("_host"), "left")
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    return known.select(F.col("id").alias(id_col), "host", "path", F.col("match.rule").alias("rule"),
                        F.coalesce("match.verdict", F.when(distrust > limit * trust, "block").otherwise("allow")).alias("verdict"),
                        trust.alias("trust"), distrust.alias("distrust"))
