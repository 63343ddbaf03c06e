"""Delivered files on storage, as the two tables of a landing zone.

Spark's CSV reader takes a file that may hold quoted line breaks in one task.
Here files are read as plain text, which splits anywhere, and the lines are
numbered from the place of their split in the file.  The parser in
``tidyspark.sources.landing`` then finds the records in blocks of lines, so one
large file is read and parsed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyspark.session import run_dir
from tidyspark.sources.datasets import relative_path

#: Up to so many splits (some 30 bytes each) their offsets are sent to every task; beyond it they are joined by a shuffle.
SENT_SPLITS = 1_000_000


def _file_id(uri: str) -> Column:
    """A hash of the path in column ``uri``, with one slash behind the scheme however it was listed."""
    return F.xxhash64(F.regexp_replace(uri, "^([^/:]+:)/+", "$1/")).alias("file_id")


def delivered_files(spark: SparkSession, root: str) -> DataFrame:
    """``(file_id, delivery, file_name, size_bytes, modified_at)`` of every file under ``root``.

    Each subfolder is a delivery, and ``file_name`` is the path inside it; files
    directly in ``root`` have the delivery ``''``.  ``file_id`` is a hash of the
    path.  The listing is made once, on the driver, since Spark's own sources
    leave out files of zero bytes.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    listing = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
    rows = []
    while listing.hasNext():
        file = listing.next()
        rows.append((file.getPath().toUri().toString(), file.getPath().toString(), file.getLen(), file.getModificationTime()))
    place = relative_path(spark, F.col("path"), root)
    return spark.createDataFrame(rows, "uri string, path string, size_bytes long, modified long").select(
        _file_id("uri"),
        F.when(F.contains(place, F.lit("/")), F.substring_index(place, "/", 1)).otherwise("").alias("delivery"),
        F.regexp_replace(place, "^[^/]*/", "").alias("file_name"),
        "size_bytes",
        F.timestamp_millis("modified").alias("modified_at"),
    )


def delivered_lines(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """``(file_id, line_no, line)`` of the files under ``root`` whose names match ``pattern`` (case-sensitive).

    ``line_no`` counts from 1.  The carriage return of a CRLF line end stays in
    ``line``; a byte order mark goes.  The text is copied once to the session's
    shared folder, so that line numbers are the same however often it is read.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).option("lineSep", "\n").text(root)
    path = run_dir(spark, "delivered-lines")
    text.select(
        _file_id("_metadata.file_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_place"),
        F.col("value").alias("line"),
    ).write.parquet(path)
    stored = spark.read.parquet(path)
    # Lines of a split are read one after another by one task, so their places have no gaps.
    splits = stored.groupBy("file_id", "_split").agg(F.min("_place").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy("file_id").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_id", "_split", (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    if splits.count() <= SENT_SPLITS:
        offsets = F.broadcast(offsets)
    numbered = stored.join(offsets, ["file_id", "_split"]).withColumn("line_no", F.col("_place") + F.col("_offset"))
    line = F.when(F.col("line_no") == 1, F.regexp_replace("line", "^\ufeff", "")).otherwise(F.col("line"))
    return numbered.select("file_id", "line_no", line.alias("line"))
