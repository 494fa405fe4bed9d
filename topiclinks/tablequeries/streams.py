"""Named queries that resolve the link table as a stream against the page snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topiclinks.session import list_paths, new_work_dir, read_table
from topiclinks.streaming import link_stream


def _run(spark: SparkSession, tables_dir: str) -> link_stream.LinkStreamState:
    work = new_work_dir(spark, "link-stream")
    state = link_stream.LinkStreamState(spark, read_table(spark, tables_dir, "page"), f"{work}/state")
    table = f"{tables_dir.rstrip('/')}/pagelinks.parquet"
    if list_paths(spark, f"{table}/*"):  # a table of many files is a folder
        rows = link_stream.link_rows_stream(spark, table, max_files_per_trigger=1000)
    else:
        rows = link_stream.link_rows_stream(spark, tables_dir, "pagelinks.parquet")
    link_stream.start(spark, rows, state, f"{work}/checkpoint").awaitTermination()
    return state


def stream_resolved_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved edges after the whole link table has streamed in."""
    return _run(spark, tables_dir).edges()


def stream_inlink_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming resolved links per article after the whole link table has streamed in."""
    return _run(spark, tables_dir).inlink_counts()
