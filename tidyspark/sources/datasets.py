"""Stored cleaned datasets: write, load, list and export.

A dataset named ``N`` lives in folder ``<root>/cleaned-N``.  Parquet is the
default format: it keeps types, lets queries prune columns and push filters
into the scan, and is written by every task in parallel.  CSV in the
delivered dialect is available for export.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyspark.session import run_dir
from tidyspark.sources.landing import OPENS

PREFIX = "cleaned-"

# RFC 4180: '"' quotes, a doubled quote escapes, values are never trimmed,
# an empty unquoted field is null.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

# Reading: the parser reports an empty unquoted field as ``nullValue`` and a
# quoted ``""`` as ``emptyValue``.  A control character as the null marker
# keeps the two apart, so nulls and empty text both survive a round trip.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001", "emptyValue": ""}

_UNSAFE = re.compile(r"[/\\*?\[]")
_SCHEME = re.compile(r"^[a-zA-Z][a-zA-Z0-9+.-]*:")


def _path_stem(path: str) -> str:
    """A path without scheme, leading or trailing slashes, for matching listings."""
    return _SCHEME.sub("", path).strip("/")


def relative_path(spark: SparkSession, path: Column, root: str) -> Column:
    """The part of a listed ``path`` below ``root``."""
    # Listed paths are qualified by their file system, so the root must be too.
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    qualified = folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toString()
    stem = F.regexp_replace(F.regexp_replace(path, _SCHEME.pattern, ""), "^/+", "")
    return F.substr(stem, F.lit(len(_path_stem(qualified)) + 2))


def dataset_path(root: str, name: str) -> str:
    """Folder of dataset ``name``; names holding path or glob characters are rejected."""
    if not name or _UNSAFE.search(name) or name in (".", ".."):
        raise ValueError(f"invalid dataset name: {name!r}")
    return f"{root.rstrip('/')}/{PREFIX}{name}"


def write_dataset(
    df: DataFrame,
    root: str,
    name: str,
    format: str = "parquet",
    single_file: bool = False,
    partition_by: list[str] | None = None,
) -> str:
    """Store ``df`` as dataset ``name``, replacing what the folder held.

    Every task writes its own part file.  ``single_file=True`` (the delivered
    CSV layout) takes one writer task.  The rows are first stored as Parquet by
    many tasks, since it reads these compressed columns much faster than
    shuffled rows.  Returns the dataset folder.
    """
    path = dataset_path(root, name)
    if single_file:
        staged = run_dir(df.sparkSession, "single-file")
        df.write.parquet(staged)
        df = df.sparkSession.read.schema(df.schema).parquet(staged).coalesce(1)
    writer = df.write.mode("overwrite").format(format)
    if format == "csv":
        writer = writer.options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder beside ``path``, then put that in its place.

    Until the new folder is complete readers find the old one, also if writing
    fails. The old folder is kept under a hidden name, ``.replaced-...``, since
    queries may still be reading it; remove it when they are done.
    """
    fs_path = spark._jvm.org.apache.hadoop.fs.Path
    target = fs_path(path)
    mark = f"{target.getName()}-{uuid.uuid4().hex[:12]}"
    fresh = fs_path(target.getParent(), f".new-{mark}")
    write(fresh.toString())
    file_system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    moves = [(fresh, target)]
    if file_system.exists(target):
        moves.insert(0, (target, fs_path(target.getParent(), f".replaced-{mark}")))
    for source, goal in moves:
        if not file_system.rename(source, goal):
            raise OSError(f"cannot move {source.toString()} to {goal.toString()}")


def move_folder(spark: SparkSession, source: str, goal: str) -> None:
    """Give a folder a new place in the same file system."""
    source, goal = (spark._jvm.org.apache.hadoop.fs.Path(path) for path in (source, goal))
    file_system = goal.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(goal.getParent())
    if not file_system.rename(source, goal):
        raise OSError(f"cannot move {source.toString()} to {goal.toString()}")


def _one_record_a_line(spark: SparkSession, path: str) -> bool:
    """Whether every line of the CSV files in ``path`` is a record of its own, so that they may be split at any line."""
    line = F.col("value")
    joined = (F.contains(line, F.lit('"')) & F.regexp_like(line, F.lit(OPENS))) | F.contains(line, F.lit("\r")) | (F.trim(line) == "")
    return spark.read.option("lineSep", "\n").text(path).where(joined).isEmpty()


def load_dataset(
    spark: SparkSession,
    root: str,
    name: str,
    format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read every data file of dataset ``name``.

    A missing dataset is an error (``FileNotFoundError``), not an empty table.
    A CSV file is read by many tasks, or by one if values hold line breaks.
    """
    path = dataset_path(root, name)
    reader = spark.read.format(format)
    if format == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    elif schema is not None:
        reader = reader.schema(schema)
    try:
        if format == "csv" and _one_record_a_line(spark, path):
            reader = reader.options(multiLine="false", lineSep="\n")
        return reader.load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            raise FileNotFoundError(f"no stored dataset {name!r} under {root}") from e
        raise


def export_dataset_csv(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as one CSV file with a header, in the delivered dialect."""
    return write_dataset(df, root, name, format="csv", single_file=True)


def list_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Datasets under ``root`` that hold data: ``(dataset, files, bytes)``.

    Lists file metadata only (the ``content`` column is never read).  Hidden
    and ``_``-prefixed files such as ``_SUCCESS`` do not count.  An existing
    root without datasets gives no rows; an unreadable root is an error.
    """
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(root)
            .select("path", "length")
        )
    except AnalysisException as e:
        raise FileNotFoundError(f"cannot list datasets under {root}") from e
    name = F.regexp_extract(relative_path(spark, F.col("path"), root), f"^{PREFIX}([^/]+)/", 1)
    with_name = files.select(name.alias("dataset"), "length")
    return (
        with_name.where(F.col("dataset") != "")
        .groupBy("dataset")
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    )
