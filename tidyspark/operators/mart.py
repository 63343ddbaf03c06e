"""One wide table for analysts: every indicator value with what the other datasets say about it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.functions.nulls import SENTINEL


def code_key(column: str) -> Column:
    """A code as datasets are joined by: without surrounding spaces, in upper case; null where it is missing."""
    return F.nullif(F.upper(F.trim(column)), F.lit(SENTINEL))


def sole_value(column: str) -> Column:
    """The one distinct value of a group other than the sentinel; null if there is none or more than one."""
    value = F.nullif(F.col(column), F.lit(SENTINEL))
    return F.when(F.min(value) == F.max(value), F.min(value)).alias(column)


def texts(column: str, name: str, by: str) -> Column:
    """The distinct texts of a group behind their value of ``by``, in this order, without the sentinel in any case."""
    return F.array_sort(F.collect_set(F.when(F.upper(column) != SENTINEL, F.struct(by, column)))).alias(name)


def build_indicator_mart(
    values: DataFrame, countries: DataFrame, series: DataFrame, notes: DataFrame, footnotes: DataFrame
) -> DataFrame:
    """Add region, income_group, topic, notes and footnotes to each cleaned indicator value.

    All other datasets are first reduced to one row per normalized code, so
    the joins keep every row of ``values`` exactly once. Lists are empty, not
    null, where nothing matches. Notes and footnotes come from one join by
    country and series, so that ``values`` is shuffled once for both.
    """
    # Notes get no year here; a footnote without one belongs to no value.
    remarks = footnotes.dropna(subset=["year"]).unionByName(notes.select("countrycode", "seriescode", "description"), allowMissingColumns=True)
    sides = [
        (countries.groupBy(code_key("country_code").alias("_country")).agg(sole_value("region"), sole_value("income_group")), ["_country"]),
        (series.groupBy(code_key("series_code").alias("_series")).agg(sole_value("topic")), ["_series"]),
        (remarks.groupBy(code_key("countrycode").alias("_country"), code_key("seriescode").alias("_series")).agg(texts("description", "_remarks", by="year")), ["_country", "_series"]),
    ]
    joined = values.withColumns({"_country": code_key("country_code"), "_series": code_key("indicator_code")})
    for side, keys in sides:
        joined = joined.join(side.dropna(subset=keys), keys, "left")
    of_any_year = F.filter("_remarks", lambda r: r["year"].isNull())["description"]
    of_year = F.filter("_remarks", lambda r: r["year"] == F.col("year"))["description"]
    empty = F.array().cast("array<string>")
    return joined.select(
        *values.columns, "region", "income_group", "topic",
        F.coalesce(of_any_year, empty).alias("notes"), F.coalesce(of_year, empty).alias("footnotes"),
    )
