"""Session helpers: shared working folders and a local session for tests and tools.

Jobs that write tables, models or checkpoints need a folder every executor can
reach. It comes from the session: ``spark.spreadline.workspace`` if set, else a
``spreadline`` folder under ``spark.sql.warehouse.dir``. Lineage cuts go to the
folder named by ``spark.checkpoint.dir``; when that is unset the workspace gets
a ``_checkpoints`` folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKSPACE_CONF = "spark.spreadline.workspace"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(app_name: str = "spreadline", cores: int | str = "*", **conf: str) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def workspace(spark: SparkSession) -> str:
    """Root folder for tables, models and run records written by jobs."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "spreadline")
    return root


def workspace_path(spark: SparkSession, *parts: str) -> str:
    return _join(workspace(spark), *parts)


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext has a checkpoint folder and return it.

    The cluster's ``spark.checkpoint.dir`` wins; only when it is unset does the
    workspace provide one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    target = configured or workspace_path(spark, "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def saved(df: DataFrame) -> DataFrame:
    """Checkpoint a table, and delete the shuffle files that it was made with.

    Spark would keep them until the driver happens to collect garbage.
    """
    spark = df.sparkSession
    before = spark.conf.get(CLEANUP_CONF, None)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        return df.select("*").checkpoint()  # the setting counts for tables defined from here on
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_CONF)
        else:
            spark.conf.set(CLEANUP_CONF, before)


def dataset_tag(path: str) -> str:
    """Short stable tag of an input location, used to keep outputs of different inputs apart."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def table_version(spark: SparkSession, uri: str) -> str:
    """Short tag of a table's present files: it changes when a file is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(uri)
    found = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]
    return f"{(found or 0) % 2 ** 64:016x}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table in a data folder."""
    return _join(data_dir, f"{name}.parquet")


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern by which a stream reads a named table, stored as one file or as a folder of files."""
    uri = table_path(data_dir, name)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (uri, "*.parquet") if fs.getFileStatus(hadoop_path).isDirectory() else (data_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, uri: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of its URI."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_dir(spark: SparkSession, uri: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def write_marker(spark: SparkSession, uri: str, text: str = "") -> None:
    """Create a small marker file (overwriting one of the same name)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_marker(spark: SparkSession, uri: str) -> str | None:
    if not path_exists(spark, uri):
        return None
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hadoop_path)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def env_value(name: str) -> str | None:
    value = os.environ.get(name)
    return value or None
