"""Datasets stored in page order, so that a page reads only the rows it returns.

A page far into a sorted table costs a top-k of all rows before it.  Here the
table is sorted once: every row is stored with its position, in folders of
consecutive positions, beside a table with the number of rows per year.  A year
range is a range of positions, so a page is one lookup in that small table and a
scan of the folder or two that hold its rows, wherever the page lies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.functions.names import q
from tidyspark.functions.nulls import SENTINEL, sentinels_to_null
from tidyspark.operators.browse import as_page, check_page, sort_with_position

#: Rows per folder; Parquet's statistics narrow a page down further inside it.
RANGE_ROWS = 1 << 23


def write_paged(df: DataFrame, path: str, tie_break: Sequence[str], sentinel: str | None = SENTINEL, range_rows: int = RANGE_ROWS) -> None:
    """Store ``df`` under ``path`` by year (missing years last), then ``tie_break``, replacing what is there."""
    if sentinel is not None:
        df = sentinels_to_null(df, (sentinel,))
    placed = sort_with_position(df, tie_break, start=0).withColumn("_range", F.floor(F.col("position") / range_rows).cast("long"))
    rows = placed.withColumnRenamed("position", "_position")
    rows.write.mode("overwrite").partitionBy("_range").parquet(f"{path}/rows")
    # No rows, only their columns, so that a table without rows can be read as well.
    rows.limit(0).write.mode("overwrite").parquet(f"{path}/columns")
    stored = _stored_rows(df.sparkSession, path)
    # Written last: its presence says that the rows are complete.
    counts = stored.groupBy("year").agg(F.count("*").alias("rows"), F.lit(range_rows).alias("range_rows"))
    counts.coalesce(1).write.mode("overwrite").parquet(f"{path}/years")


def _stored_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(spark.read.parquet(f"{path}/columns").schema).parquet(f"{path}/rows")


def is_paged(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a complete dataset in page order."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/years/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def page_window(spark: SparkSession, path: str, start: int | None, end: int | None, cursor: int, limit: int) -> DataFrame:
    """The ``limit`` rows from ``cursor`` on of those in the year range, and the one behind them, with ``_position``."""
    years = spark.read.parquet(f"{path}/years").collect()  # one row per year
    before = sum(r.rows for r in years if start and r.year is not None and r.year < start)
    after = sum(r.rows for r in years if (r.year is None and (start or end)) or (r.year is not None and end and r.year > end))
    first = before + cursor
    last = min(first + limit, sum(r.rows for r in years) - after - 1)
    stored = _stored_rows(spark, path)
    if last < first:
        return stored.where(F.lit(False)).drop("_range")
    size = years[0].range_rows
    return stored.where(F.col("_range").between(first // size, last // size) & F.col("_position").between(first, last)).drop("_range")


def read_page(
    spark: SparkSession, path: str, dataset: str, start: int | None = None, end: int | None = None, cursor: int = 0, limit: int = 10
) -> DataFrame:
    """The row that ``browse.query_page`` gives for the stored dataset."""
    check_page(cursor, limit)
    window = page_window(spark, path, start, end, cursor, limit)
    columns = [c for c in window.columns if c != "_position"]
    return as_page(window.select(F.col("_position").alias("_pos"), *map(q, columns)), dataset, cursor, limit)
