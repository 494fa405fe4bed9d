"""Headed CSV stage tables, edge lists and per-run result parts.

One CSV dialect throughout: UTF-8, header line, fields with commas, quotes or
line breaks quoted with doubled quotes, backslash not special, nulls as empty
fields, so a title ``NULL`` stays a string.  An empty string reads back as null
(Spark's reader does not tell the two apart); titles are never empty.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

EDGE_SCHEMA = "from_page_id bigint, to_page_id bigint"
WEIGHTED_EDGE_SCHEMA = "from_page_id bigint, to_page_id bigint, sims double"


def write_csv_table(df: DataFrame, path: str, parts: int | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as headed CSV in ``parts`` files (default: as partitioned); an existing ``path`` is an error.

    Array columns are written as comma-joined strings.  ``repartition`` (not
    ``coalesce``) sets the part count, so the upstream stage keeps its parallelism.
    """
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "array":
            cols.append(F.array_join(F.col(f.name).cast("array<string>"), ",").alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = df.select(*cols)
    if parts is not None:
        out = out.repartition(parts)
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path, schema: StructType | str | None = None) -> DataFrame:
    """Read headed CSV written by :func:`write_csv_table`; with ``schema`` no inference happens.

    Large files are read by many tasks, also where quoted text holds line breaks (with ``schema``, see :func:`_split_records`).
    """
    return _read(spark, path, schema).drop("_file")


def _read(spark: SparkSession, path, schema: StructType | str | None) -> DataFrame:
    """The table, with each row's ``_file``."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    has_text = schema is None or any(f.dataType.typeName() == "string" for f in schema.fields)
    if has_text and schema is not None and _largest_file(spark, path) > _split_bytes(spark):
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parsed = _split_records(spark, path).select("_file", F.from_csv("record", ddl, CSV_OPTIONS | {"multiLine": "true"}).alias("row"))
        return parsed.select("row.*", "_file")
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", has_text)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path).withColumn("_file", F.col("_metadata.file_path"))


def _largest_file(spark: SparkSession, path) -> int:
    return spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0


def _split_bytes(spark: SparkSession) -> int:
    """The size up to which one task reads a whole file anyway."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))


def _split_records(spark: SparkSession, path) -> DataFrame:
    """``_file, record``: the records of headed CSV files, found by many tasks for each file, without the headers.

    A line starts a record if an even number of quotes stands before it in the file. Each block of a file counts its quotes and
    its possible starts; the blocks' totals, one row each, are added up; then every line knows its record. Only records of several lines are put together in a shuffle.
    """
    block = ["_file", "_block"]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("line"),
        (F.regexp_count("value", F.lit('"')) % 2).alias("odd"))
    so_far = Window.partitionBy(*block).orderBy("line")
    lines = lines.withColumn("open", (F.sum("odd").over(so_far) - F.col("odd")) % 2)
    # How many records start up to a line, if its block begins outside quotes, and if inside.
    lines = lines.withColumns({"if_outside": F.sum(1 - F.col("open")).over(so_far), "if_inside": F.sum("open").over(so_far)})
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*block).agg(F.sum("odd").alias("quotes"), F.max("if_outside").alias("outside"), F.max("if_inside").alias("inside"))
    blocks = blocks.withColumn("begins_inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
    starts = F.when(F.col("begins_inside"), F.col("inside")).otherwise(F.col("outside"))
    blocks = blocks.withColumn("before", F.coalesce(F.sum(starts).over(earlier), F.lit(0))).select(*block, "begins_inside", "before")

    lines = lines.join(blocks, block)
    number = F.col("before") + F.when(F.col("begins_inside"), F.col("if_inside")).otherwise(F.col("if_outside"))
    inside = F.col("begins_inside") != (F.col("open") == 1)
    lines = lines.select("_file", "_block", "line", "value", number.alias("number"), (~inside & (F.col("odd") == 0)).alias("whole")).where("number > 1")
    parts = lines.where("not whole").groupBy("_file", "number").agg(F.sort_array(F.collect_list(F.struct("_block", "line", "value"))).alias("parts"))
    records = lines.where("whole").select("_file", F.col("value").alias("record")).unionAll(parts.select("_file", F.array_join("parts.value", "\n")))
    return records.where("record <> ''")


def read_edge_list(spark: SparkSession, path, weighted: bool = True) -> tuple[DataFrame, DataFrame]:
    """Read edge CSV whose header line may recur inside the data (files concatenated).

    Returns ``(edges, skipped)``: every line equal to the header is dropped, other
    lines are typed, and lines that do not parse are returned in ``skipped``
    (``value``) so they can be counted.
    """
    names = ["from_page_id", "to_page_id"] + (["sims"] if weighted else [])
    header = ",".join(names)
    lines = spark.read.text(path).where(F.col("value") != header).where(F.trim("value") != "")
    fields = F.split(F.col("value"), ",")
    typed = lines.select(
        "value",
        F.size(fields).alias("_n"),
        F.try_element_at(fields, F.lit(1)).try_cast("long").alias("from_page_id"),
        F.try_element_at(fields, F.lit(2)).try_cast("long").alias("to_page_id"),
        *([F.try_element_at(fields, F.lit(3)).try_cast("double").alias("sims")] if weighted else []))
    ok = (F.col("_n") == len(names))
    for n in names:
        ok = ok & F.col(n).isNotNull()
    edges = typed.where(ok).select(*names)
    skipped = typed.where(~ok).select("value")
    return edges, skipped


def read_labels(spark: SparkSession, path, id_col: str = "page_id", cluster_col: str = "cluster") -> DataFrame:
    """``page_id, cluster`` from headed CSV with these two columns; header lines may recur inside the data."""
    rows = spark.read.options(**CSV_OPTIONS).csv(path)
    labels = rows.select(F.col(id_col).try_cast("long").alias("page_id"), F.col(cluster_col).try_cast("int").alias("cluster"))
    return labels.where(F.col("page_id").isNotNull() & F.col("cluster").isNotNull())


def union_parts(spark: SparkSession, paths, schema: StructType | str) -> DataFrame:
    """Union headed CSV parts from several run folders, adding ``run`` = the parent folder name."""
    df = _read(spark, paths, schema)
    # The path is URL-encoded, except that a plus sign stands for itself.
    run = F.url_decode(F.replace(F.regexp_extract("_file", r"([^/]+)/[^/]+$", 1), F.lit("+"), F.lit("%2B")))
    return df.select(run.alias("run"), *[c for c in df.columns if c != "_file"])
