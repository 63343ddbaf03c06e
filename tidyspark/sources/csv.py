"""Delivered CSV files read straight from storage.

``read_delivered_csv`` reads one file (or a folder or glob of files sharing a
header) with a header row.  Types are inferred unless a schema is given;
short rows are padded with nulls and long rows cut, as Spark's permissive
mode does.  Two dialects:

* ``"spark"``: Spark's defaults (backslash escapes, no quoted newlines).
  Files split across tasks, so large files read in parallel.
* ``"rfc4180"``: ``""`` escapes a quote and a quoted value may hold line
  breaks.  Spark then reads each file in one task; ``ingest_landing`` and
  ``tidyspark.sources.storage`` split large files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyspark.functions.text import lenient_number
from tidyspark.session import run_dir
from tidyspark.sources.landing import headers_and_data, parse_fields
from tidyspark.sources.storage import delivered_files, delivered_lines

DIALECTS = {
    "spark": {"header": "true"},
    "rfc4180": {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def read_delivered_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, dialect: str = "spark"
) -> DataFrame:
    """Read delivered CSV text with its header, inferring types unless ``schema`` is given."""
    reader = spark.read.options(**DIALECTS[dialect])
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def ingest_landing(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """All delivered files of ``folder`` matching ``pattern`` as one raw table.

    Subfolders are left out (``pattern`` is case-sensitive), and zero-byte files
    hold nothing.  Columns are matched by header, with nulls where a file lacks
    one; a blank header is named ``_c<index>``, and of equal headers in one file
    the first counts.  ``source_file`` names each row's file.  Text stays as
    delivered, so the code ``007`` keeps its zeros in every file; only columns
    named by digits, the years, are numbers.  A large file is read by many tasks.
    """
    files = delivered_files(spark, folder).where("delivery = ''").select("file_id", F.col("file_name").alias("source_file"))
    path = run_dir(spark, "delivered-records")
    parse_fields(delivered_lines(spark, folder, pattern).join(files, "file_id", "left_semi")).write.parquet(path)
    headers, data = headers_and_data(spark.read.parquet(path))
    named = headers.select("file_id", F.transform("header", lambda h, i: F.when(h == "", F.concat(F.lit("_c"), i)).otherwise(h)).alias("_names"))
    # Column names over all layouts: a handful, in order of their first place.
    places = named.select(F.posexplode("_names").alias("_place", "_name")).groupBy("_name").agg(F.min("_place").alias("_place"))
    columns = [r["_name"] for r in places.orderBy("_place", "_name").collect()]
    if not columns:
        raise FileNotFoundError(f"no non-empty files matching {pattern!r} in {folder}")

    def cell(column: str) -> Column:
        text = F.get("fields", F.array_position("_names", F.lit(column)).cast("int") - 1)
        return (lenient_number(text) if column.isdigit() else text).alias(column)

    return data.join(named, "file_id").join(files, "file_id").select(*map(cell, columns), "source_file")
