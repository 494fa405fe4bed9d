"""Running totals over a globally ordered table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topiclinks.llm.storage import stored


def running_totals(df: DataFrame, order: list[Column], values: list[str]) -> DataFrame:
    """Add ``<value>_before`` for each of ``values``: its sum over all rows that come earlier in ``order``.

    The rows are dealt into ranges of the order. Each range sums its own rows; then only the
    ranges' totals, one row each, are added up and handed back as offsets. Rows that
    ``order`` cannot tell apart may come in any sequence, so it should name every column that matters.
    """
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    earlier = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(ranges.withColumns({f"_{v}": F.coalesce(F.sum(v).over(earlier), F.lit(0)) for v in values}), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").agg(*[F.sum(v).alias(f"_{v}_total") for v in values]).select(
        "_range", *[F.coalesce(F.sum(f"_{v}_total").over(before), F.lit(0)).alias(f"_{v}_offset") for v in values])
    # One row for each range, so no more rows than shuffle partitions.
    joined = placed.join(F.broadcast(offsets), "_range")
    return joined.select(*df.columns, *[(F.col(f"_{v}") + F.col(f"_{v}_offset")).alias(f"{v}_before") for v in values])
