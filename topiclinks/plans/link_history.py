"""A link graph with validity periods, kept up to date one link snapshot at a time.

Each snapshot adds a folder ``<folder>/<date>`` with two tables: ``current``, the links of that day with the date since when each has
been there without a break, and ``ended``, the links that the day before still had. An update reads the new snapshot and the latest ``current`` table,
but no older snapshot and no period that has ended; it rewrites neither. A stopped update goes on where it was.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclinks.operators import links
from topiclinks.session import list_paths
from topiclinks.sources.stages import is_complete, materialize, complete_attempt

PERIODS = "src bigint, dst bigint, first_date date, last_date date"


def snapshot_dates(spark: SparkSession, folder: str) -> list[datetime.date]:
    """The dates of the snapshots that the history in ``folder`` holds."""
    names = [path.rstrip("/").rsplit("/", 1)[1] for path in list_paths(spark, f"{folder}/*-*-*")]
    return sorted(datetime.date.fromisoformat(name) for name in names if is_complete(spark, f"{folder}/{name}/current"))


def add_snapshot(edges: DataFrame, day: datetime.date, folder: str) -> None:
    """Bring the history in ``folder`` up to date with the resolved links ``src, dst`` of a newer ``day``."""
    spark = edges.sparkSession
    known = snapshot_dates(spark, folder)
    if known and day <= known[-1]:
        raise ValueError(f"the history already reaches {known[-1]}; {day} is not newer")
    before = spark.createDataFrame([], "_src bigint, _dst bigint, first_date date")
    if known:
        before = spark.read.parquet(complete_attempt(spark, f"{folder}/{known[-1]}/current")).toDF("_src", "_dst", "first_date")
    edges, same = edges.select("src", "dst").distinct(), (F.col("src") == F.col("_src")) & (F.col("dst") == F.col("_dst"))
    if known:
        materialize(spark, f"{folder}/{day}/ended", lambda: before.join(edges, same, "left_anti").select(
            F.col("_src").alias("src"), F.col("_dst").alias("dst"), "first_date", F.lit(known[-1]).alias("last_date")))
    # Written last: with it, the day counts as added.
    materialize(spark, f"{folder}/{day}/current", lambda: edges.join(before, same, "left").select("src", "dst", F.coalesce("first_date", F.lit(day)).alias("first_date")))


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """``src, dst, first_date, last_date`` for every unbroken period of a link; ``last_date`` is null if the latest snapshot has it."""
    known = snapshot_dates(spark, folder)
    if not known:
        return spark.createDataFrame([], PERIODS)
    periods = spark.read.parquet(complete_attempt(spark, f"{folder}/{known[-1]}/current")).withColumn("last_date", F.lit(None).cast("date"))
    if len(known) > 1:
        periods = periods.unionByName(spark.read.parquet(*[complete_attempt(spark, f"{folder}/{day}/ended") for day in known[1:]]))
    return periods


def links_on(history: DataFrame, day: datetime.date) -> DataFrame:
    """``src, dst`` of the links that the snapshot of ``day`` has."""
    return history.where((F.col("first_date") <= F.lit(day)) & (F.col("last_date").isNull() | (F.col("last_date") >= F.lit(day)))).select("src", "dst")


def extend(page: DataFrame, snapshots: DataFrame, folder: str) -> DataFrame:
    """Add every date of ``snapshots`` that is newer than the history in ``folder``, and return the history.

    Redirects lead where they did on each date. Rows without a date are left out.
    """
    spark = page.sparkSession
    known = snapshot_dates(spark, folder)
    newer = snapshots.where(F.col("snapshot_date") > F.lit(known[-1])) if known else snapshots.where("snapshot_date is not null")
    for (day,) in newer.select("snapshot_date").distinct().orderBy("snapshot_date").collect():  # one row for each dump
        add_snapshot(links.link_graph(page, snapshots.where(F.col("snapshot_date") == F.lit(day))), day, folder)
    return read_history(spark, folder)
