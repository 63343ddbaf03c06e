"""Indicator and footnote analytics over cleaned datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def footnote_years_by_series(footnotes: DataFrame) -> DataFrame:
    """Per series code: footnote count, distinct years ascending, undated footnotes."""
    return footnotes.groupBy("seriescode").agg(
        F.count(F.lit(1)).alias("footnotes"),
        F.sort_array(F.collect_set("year")).alias("years"),
        F.count(F.when(F.col("year").isNull(), F.lit(1))).alias("undated"),
    )


def indicator_change(data: DataFrame, first: int = 2011, last: int = 2017) -> DataFrame:
    """Per economy and indicator: mean value in ``first`` and ``last`` year and the change."""
    agg = data.groupBy("country_code", "indicator_code").agg(
        F.avg(F.when(F.col("year") == first, F.col("value"))).alias(f"v{first}"),
        F.avg(F.when(F.col("year") == last, F.col("value"))).alias(f"v{last}"),
    )
    return agg.withColumn("change", F.col(f"v{last}") - F.col(f"v{first}"))


def indicator_mean_by_region(data: DataFrame, countries: DataFrame) -> DataFrame:
    """Mean indicator value per region, indicator and year, with the economies behind it.

    Data rows match countries by exact code; a code listed under several
    regions counts once in each.  Values are first summed per economy, so
    the final grouping sees one row per economy and group.
    """
    regions = countries.select("country_code", "region").distinct()
    matched = data.join(regions, "country_code")
    per_economy = matched.groupBy("region", "indicator_code", "year", "country_code").agg(
        F.sum("value").alias("_sum"), F.count("value").alias("_n")
    )
    per_group = per_economy.groupBy("region", "indicator_code", "year").agg(
        (F.sum("_sum") / F.sum("_n")).alias("mean_value"),
        F.count(F.lit(1)).alias("economies"),
    )
    return per_group


def indicator_coverage(data: DataFrame) -> DataFrame:
    """Per economy and survey year: indicators with a value, indicators without, rows.

    Meant for the lenient long table, where a missing value is kept as a
    null row; thin deliveries show as economies with few indicators.
    """
    per_indicator = data.groupBy("country_code", "year", "indicator_code").agg(
        F.count("value").alias("_values"), F.count(F.lit(1)).alias("_rows")
    )
    return per_indicator.groupBy("country_code", "year").agg(
        F.count(F.when(F.col("_values") > 0, F.lit(1))).alias("indicators"),
        F.count(F.when(F.col("_values") == 0, F.lit(1))).alias("missing"),
        F.sum("_rows").alias("rows"),
    )
