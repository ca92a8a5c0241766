"""Where jobs keep what they write.

Jobs that persist tables, models or stream checkpoints put them below the
folder named by ``spark.checkpoint.dir``, which on a cluster is shared storage
that every executor can reach.  Only when the session names no such folder
(a local session, as in tests) is a private temporary folder created and
registered as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one if unset."""
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="bugsight-")
        spark.conf.set(_CONF_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable path below the checkpoint folder (same parts, same path)."""
    return "/".join([checkpoint_root(spark), "bugsight", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the checkpoint folder, for one run's output."""
    return work_path(spark, *parts, uuid.uuid4().hex[:12])


def written(frame: DataFrame, *parts: str) -> DataFrame:
    """The frame, written to a fresh path below the checkpoint folder and read back, so that nothing before it runs again."""
    path = fresh_path(frame.sparkSession, *parts)
    frame.write.mode("errorifexists").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through Hadoop so any filesystem works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, as Spark names the files below it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString()


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def source_tag(spark: SparkSession, *paths: str) -> str:
    """A tag of the files at and below these paths: it changes when one of them is replaced, added or removed."""
    jvm, found = spark.sparkContext._jvm, []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode("utf-8")).hexdigest()[:16]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file at once: readers see the old text or the new one, never a part."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fresh = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:12]}")
    out = hpath.getFileSystem(conf).create(fresh, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(hpath.getFileSystem(conf).getUri(), conf)
    files.rename(fresh, hpath, options)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Read a marker written by :func:`write_marker`, or None when absent."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)
