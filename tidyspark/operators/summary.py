"""Dataset summaries: row count, columns, years and sample countries.

Each summary is one row built from whole-table aggregates.  Only the columns
it needs are read; the year list and the country sample are bounded by the
number of distinct years and names, and partial aggregation runs before any
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from tidyspark.functions.names import q
from tidyspark.functions.nulls import SENTINEL, sentinels_to_null
from tidyspark.operators.ordering import sort_key_struct


def count_rows(df: DataFrame) -> DataFrame:
    """One row: ``rows``, every row counted (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows"))


def distinct_years(df: DataFrame, column: str = "year") -> DataFrame:
    """One row: ``years``, the distinct non-null years ascending."""
    if column not in df.columns:
        return df.sparkSession.createDataFrame([([],)], "years array<int>")
    years = F.sort_array(F.collect_set(q(column).cast("int")))
    return df.agg(years.alias("years"))


def _first_places(df: DataFrame, order_by: Sequence[str], column: str) -> DataFrame:
    """Each distinct non-null ``column`` value with ``_first``, its least ``order_by`` key.

    The last key is reduced first with a hash aggregate (``min`` ignores
    nulls, which matches nulls-last order), so the struct minimum, a sort
    aggregate, only sees one row per distinct value and leading keys.
    """
    keys = [c for c in order_by if c in df.columns]
    rows = df.where(q(column).isNotNull())
    if keys:
        *lead, last = keys
        rows = rows.groupBy(q(column).alias(column), *[q(c).alias(c) for c in lead]).agg(
            F.min(q(last)).alias(last)
        )
    return rows.groupBy(q(column).alias(column)).agg(F.min(sort_key_struct(keys)).alias("_first"))


def first_distinct(
    df: DataFrame, order_by: Sequence[str], column: str = "country_name", n: int = 5
) -> DataFrame:
    """The first ``n`` distinct non-null values of ``column`` in order of appearance.

    A value's place is the least ``order_by`` key among its rows (nulls
    last); ties go by the value.  ``(position, value)`` with position from 1.
    """
    top = _first_places(df, order_by, column).orderBy("_first", column).limit(n)
    # Numbering the n rows left needs no partitioning.
    w = Window.orderBy("_first", column)
    return top.select(F.row_number().over(w).cast("int").alias("position"), q(column))


def sample_values(df: DataFrame, order_by: Sequence[str], column: str, n: int = 5) -> DataFrame:
    """``first_distinct`` folded into one row: ``sample`` ARRAY<STRING>."""
    if column not in df.columns:
        return df.sparkSession.createDataFrame([([],)], "sample array<string>")
    top = _first_places(df, order_by, column).orderBy("_first", column).limit(n)
    ranked = F.sort_array(F.collect_list(F.struct("_first", q(column).cast("string").alias("_v"))))
    return top.agg(F.transform(ranked, lambda r: r["_v"]).alias("sample"))


def list_columns(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``(position, column)`` for each column in table order; reads no data."""
    return spark.createDataFrame(
        [(i + 1, c) for i, c in enumerate(df.columns)], "position int, column string"
    )


def dataset_summary(
    df: DataFrame,
    order_by: Sequence[str],
    country_column: str = "country_name",
    year_column: str = "year",
    sentinel: str | None = SENTINEL,
) -> DataFrame:
    """One row: ``rows, columns, year_range, sample_countries``.

    Sentinel text is read as null first.  ``year_range`` lists every
    distinct year (not a minimum and maximum); ``sample_countries`` lists up
    to five names in order of first appearance.  A table lacking either
    column gives an empty list for it; an empty table still gives one row.
    """
    spark = df.sparkSession
    columns = list(df.columns)
    if sentinel is not None:
        df = sentinels_to_null(df, (sentinel,))
    years = (
        F.sort_array(F.collect_set(q(year_column).cast("int")))
        if year_column in columns
        else F.array().cast(ArrayType(IntegerType()))
    )
    stats = df.agg(F.count(F.lit(1)).cast("long").alias("rows"), years.alias("year_range"))
    sample = sample_values(df, order_by, country_column)
    # Two one-row results combined without a join: union, then take the
    # non-null side of each column.
    both = stats.select(
        "rows", "year_range", F.lit(None).cast(ArrayType(StringType())).alias("sample_countries")
    ).unionByName(
        sample.select(
            F.lit(None).cast("long").alias("rows"),
            F.lit(None).cast(ArrayType(IntegerType())).alias("year_range"),
            F.col("sample").alias("sample_countries"),
        )
    )
    one = both.agg(
        F.max("rows").alias("rows"),
        F.first("year_range", ignorenulls=True).alias("year_range"),
        F.first("sample_countries", ignorenulls=True).alias("sample_countries"),
    )
    return one.select(
        "rows",
        F.array(*[F.lit(c) for c in columns]).cast(ArrayType(StringType())).alias("columns"),
        "year_range",
        "sample_countries",
    )
