"""Codes that a dataset uses but the country and series lists lack."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.functions.nulls import SENTINEL


def used_codes(df: DataFrame, dataset: str, columns: dict[str, str]) -> DataFrame:
    """dataset, column, list (that the column refers to), code and rows, in one pass over ``df``.

    ``columns`` maps each code column to the name of its list. Missing codes are left out.
    """
    pairs = F.array(*(F.struct(F.lit(c).alias("column"), F.lit(to).alias("list"), F.col(c).alias("code")) for c, to in columns.items()))
    return (
        df.select(F.inline(pairs))
        .where(F.col("code") != SENTINEL)
        .groupBy("column", "list", "code")
        .agg(F.count("*").alias("rows"))
        .select(F.lit(dataset).alias("dataset"), "*")
    )


def unlisted_codes(used: list[DataFrame], lists: dict[str, DataFrame]) -> DataFrame:
    """Codes of ``used`` that their list lacks: dataset, column, code, rows, near_match.

    ``lists`` maps each list's name to a table whose only column holds its
    codes. The lookup takes exact text; near_match tells whether the code would
    be found if surrounding spaces and case were ignored on both sides. Rows are
    counted before the lookup, so the joins see one row per distinct code.
    """
    listed = reduce(DataFrame.union, (t.select(F.lit(name).alias("list"), F.col(t.columns[0]).alias("code")) for name, t in lists.items()))
    plain = F.upper(F.trim("code")).alias("plain")
    near = listed.select("list", plain).distinct().withColumn("near", F.lit(True))
    return (
        reduce(DataFrame.union, used)
        .join(listed, ["list", "code"], "left_anti")
        .withColumn("plain", plain)
        .join(near, ["list", "plain"], "left")
        .select("dataset", "column", "code", "rows", F.coalesce("near", F.lit(False)).alias("near_match"))
    )
