"""Gap-free row numbers in key order without a single-partition window.

Rows are cut into key ranges at approximate quantiles (a few hundred numbers on
the driver), numbered within each range by a window partitioned by range, and
shifted by the row count of all earlier ranges.  The range boundaries are fixed
literals, so a retried or recomputed task assigns the same numbers.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def number_rows(df: DataFrame, key: str, name: str = "doc_no", start: int = 0, ranges: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... in ascending order of the unique numeric column ``key``."""
    spark = df.sparkSession
    if ranges is None:
        ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / ranges for i in range(1, ranges)]
    bounds = df.approxQuantile(key, probs, 1.0 / (10 * ranges)) if probs else []
    # An empty table has no quantiles, but ``Bucketizer`` needs a bound.
    splits = [float("-inf")] + sorted({float(b) for b in bounds} or {0.0}) + [float("inf")]
    keyed = df.withColumn("_k", F.col(key).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_k", outputCol="_range").transform(keyed).drop("_k")
    sizes = bucketed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per key range (bounded by ``ranges``): a single ordered window is cheap here.
    offsets = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_off"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(key))
    return (bucketed.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_off") + within - 1 + start).cast("long"))
            .drop("_range", "_off"))
