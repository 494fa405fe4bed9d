"""Session settings and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution (runtime partition coalescing and
# skew-join splitting for hub titles), UTC timestamps and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def scale_settings(input_bytes: int, target_partition_bytes: int = 128 << 20,
                   min_partitions: int = 200) -> dict[str, str]:
    """Partition sizing for a run over ``input_bytes`` of input.

    Shuffles start with about one partition per ``target_partition_bytes`` of
    input (adaptive execution then merges small ones and splits skewed ones), and
    file splits are capped at the same size, so every task's share fits in executor
    memory whatever the scale.
    """
    partitions = max(min_partitions, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "topiclinks",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, object store).  When the
    setting is absent and the session runs in local mode, a fresh folder under the
    system temp directory is taken and registered as the checkpoint folder, since a
    single machine is the whole cluster then.  On a cluster without the setting
    this raises.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return _local_path(root)
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; the jobs write stage outputs there")
    root = tempfile.mkdtemp(prefix="topiclinks-")
    spark.sparkContext.setCheckpointDir(root)
    try:
        spark.conf.set("spark.checkpoint.dir", root)
    except Exception:
        # Some deployments refuse runtime changes of core settings; the context already knows the folder.
        pass
    return root


def _local_path(path: str) -> str:
    """``file:`` URIs as plain paths; other schemes (hdfs://, s3a://) unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    path = f"{root}{sep}{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's file system (local, HDFS, object store)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_text_file(spark: SparkSession, path: str, content: str) -> None:
    """Write a small UTF-8 file (a completion mark) on the path's file system; an existing file is an error."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file written by :func:`write_text_file`."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern on its file system (metadata only)."""
    fs, hpath = _fs_path(spark, pattern)
    found = fs.globStatus(hpath)
    return sorted(str(st.getPath().toString()) for st in (found or []))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    sep = "" if tables_dir.endswith("/") else "/"
    return spark.read.parquet(f"{tables_dir}{sep}{name}.parquet")


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the checkpoint folder and return it read back.

    Joined to a large table, a stored lookup table is a plain scan.  Spark can then broadcast it if it is small
    enough, and split the partitions of very frequent keys if it is not.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder so later stages and retries start from it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
