"""Resolve links incrementally while link rows stream in, against a static page snapshot.

Each micro-batch (``foreachBatch``) splits its link rows by what the snapshot
alone can decide:

* links whose title is an article title, or resolves only through the quoted
  form, become final edges at once (``edges/``) and are pre-counted per target
  (``counts/``);
* links to a redirect title wait in ``pending/`` -- whether the redirect works
  depends on the redirect's own link rows, which may arrive later or make it
  ambiguous later;
* link rows *from* redirect pages are kept in ``redirect_links/``.

Reading the result joins the pending links to the redirect resolution computed
from all redirect link rows seen so far (one row per redirect title, small), so
the result always equals the batch resolution of the rows that have arrived.

Every batch writes into a fresh attempt folder ``<table>/batch=<id>/attempt-<x>``
and, once all its tables are written, a commit mark ``_commits/batch=<id>.attempt-<x>``.
Readers take only committed attempts.  A batch replayed after a restart whose
earlier attempt committed is skipped; one whose earlier attempt was cut off writes
a new attempt, and the cut-off one is never read.  Nothing is lost or counted
twice, and nothing is overwritten or deleted.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclinks.operators import links
from topiclinks.session import list_paths, store_table, write_text_file

log = logging.getLogger(__name__)

LINK_SCHEMA = "pl_from bigint, pl_namespace int, pl_title string, pl_from_namespace int"


class LinkStreamState:
    """State folders and the static snapshot for one incremental link resolution."""

    def __init__(self, spark: SparkSession, page: DataFrame, state_dir: str, namespace: int = 0):
        self.spark = spark
        self.state_dir = state_dir
        self.namespace = namespace
        self.pages = links.filter_pages(page, namespace).persist()
        self.article_pages, self.redirect_pages = links.split_redirects(self.pages)
        # Everything the snapshot alone says about a title (no redirect links yet).
        empty_map = spark.createDataFrame([], "page_id bigint, page_title string, target_title string")
        self.static_catalog = store_table(links.title_catalog_from_map(self.pages, empty_map).select(
            F.col("title").alias("pl_title"), "article_id", "quoted_id", "is_redirect"), "static-catalog")

    def _path(self, table: str) -> str:
        return f"{self.state_dir}/{table}"

    def _commits(self) -> dict[int, str]:
        """Committed batches: batch id -> attempt folder name."""
        out = {}
        for path in list_paths(self.spark, f"{self.state_dir}/_commits/batch=*"):
            name = path.rsplit("/", 1)[-1][len("batch="):]
            batch_id, attempt = name.split(".", 1)
            out[int(batch_id)] = attempt
        return out

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        if list_paths(self.spark, f"{self.state_dir}/_commits/batch={batch_id}.*"):
            log.info("batch %d was already committed; skipping its replay", batch_id)
            return
        attempt = f"attempt-{uuid.uuid4().hex[:12]}"

        def write(df: DataFrame, table: str) -> None:
            df.write.parquet(f"{self._path(table)}/batch={batch_id}/{attempt}")

        rows = links.filter_links(batch, self.namespace).persist()
        art_links = links.links_from_articles(rows, self.article_pages)
        red_links = links.redirect_map(rows, self.redirect_pages)
        looked_up = art_links.join(self.static_catalog, "pl_title", "left")
        direct = F.coalesce("article_id", F.when(~F.coalesce("is_redirect", F.lit(False)), F.col("quoted_id")))
        edges = (looked_up.where(direct.isNotNull())
                 .select(F.col("pl_from").alias("src"), direct.cast("long").alias("dst")))
        pending = (looked_up.where(F.col("article_id").isNull() & F.coalesce("is_redirect", F.lit(False)))
                   .select("pl_from", "pl_title", "quoted_id"))
        write(edges, "edges")
        write(edges.groupBy("dst").agg(F.count(F.lit(1)).alias("n")), "counts")
        write(pending, "pending")
        write(red_links, "redirect_links")
        write_text_file(self.spark, f"{self.state_dir}/_commits/batch={batch_id}.{attempt}", "")
        rows.unpersist()

    def _read(self, table: str, schema: str) -> DataFrame:
        paths = [f"{self._path(table)}/batch={b}/{a}" for b, a in sorted(self._commits().items())]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _redirect_edges(self) -> DataFrame:
        red_map = self._read("redirect_links", "page_id bigint, page_title string, target_title string")
        catalog = links.title_catalog_from_map(self.pages, red_map)
        resolution = store_table(catalog.select(F.col("title").alias("pl_title"), "target_article_id"), "redirect-targets")
        pending = self._read("pending", "pl_from bigint, pl_title string, quoted_id bigint")
        dst = F.coalesce("target_article_id", "quoted_id")
        return (pending.join(resolution, "pl_title", "left").where(dst.isNotNull())
                .select(F.col("pl_from").alias("src"), dst.cast("long").alias("dst")))

    def edges(self) -> DataFrame:
        """The resolved edge multiset ``src, dst`` of all link rows processed so far."""
        return self._read("edges", "src bigint, dst bigint").unionByName(self._redirect_edges())

    def inlink_counts(self) -> DataFrame:
        """``dst, inlinks`` over all link rows processed so far."""
        static = self._read("counts", "dst bigint, n bigint")
        dynamic = self._redirect_edges().groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
        return static.unionByName(dynamic).groupBy("dst").agg(F.sum("n").cast("long").alias("inlinks"))


def start(spark: SparkSession, link_stream: DataFrame, state: LinkStreamState, checkpoint: str,
          available_now: bool = True, processing_time: str | None = None):
    """Start the streaming query feeding ``state``; returns the ``StreamingQuery``."""
    writer = (link_stream.writeStream.foreachBatch(state.process_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def link_rows_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int = 1) -> DataFrame:
    """Link rows of the Parquet files in ``folder`` (optionally only names matching ``file_glob``) as a stream.

    New files dropped into the folder are picked up as they arrive, at most ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream.schema(LINK_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)
