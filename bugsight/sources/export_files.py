"""Raw export files, read directly: every physical line with its file and line number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bugsight.session import qualified
from bugsight.streaming.jobs import arrived, start_append

_FILE = "path string, modificationTime timestamp, length long, content binary"
LINES = "file_name string, line_no long, line string"


def _lines(files: DataFrame, folder: str) -> DataFrame:
    """The lines of whole UTF-8 files.  Only a line feed ends a line; all other characters stay."""
    text = F.col("content").cast("string")
    closed = F.when(text.endswith("\n"), F.left(text, F.length(text) - 1)).otherwise(text)
    name = F.substring("path", len(folder) + 2, 2**31 - 1)
    return files.where("length > 0").select(name.alias("file_name"), F.posexplode(F.split(closed, "\n")).alias("line_no", "line")).select(
        "file_name", F.col("line_no").cast("long").alias("line_no"), "line")


def export_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """file_name (relative to the folder), line_no (from 0) and line of every file in and below the folder.

    A file is one row until it is cut into lines, so it must fit a task's memory;
    many files spread over the tasks.
    """
    folder = qualified(spark, folder)
    return _lines(spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder), folder)


def start_export_files(spark: SparkSession, folder: str, out: str, available_now: bool = True, max_files: int = 1_000) -> StreamingQuery:
    """Appends the lines of arriving files to ``out/lines``; a job that is started again goes on with the files it has not read."""
    folder = qualified(spark, folder)
    files = (spark.readStream.format("binaryFile").schema(_FILE).option("recursiveFileLookup", True)
             .option("maxFilesPerTrigger", max_files).load(folder))
    return start_append(_lines(files, folder), f"{out}/lines", available_now)


def arrived_lines(spark: SparkSession, out: str) -> DataFrame:
    return arrived(spark, f"{out}/lines", LINES)
