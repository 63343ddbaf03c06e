"""Analytics jobs over the cleaned indicator, footnote and country datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyspark.operators import analytics, mart, references
from tidyspark.plans.cleaning import (
    CLEAN_COUNTRIES_SQL,
    CLEAN_COUNTRY_SERIES_SQL,
    CLEAN_FOOTNOTES_SQL,
    CLEAN_INDICATOR_DATA_LENIENT_SQL,
    CLEAN_INDICATOR_DATA_SQL,
    CLEAN_SERIES_SQL,
    cleaned,
)
from tidyspark.session import run_dir
from tidyspark.sources.datasets import load_dataset, write_dataset


def footnote_years_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years covered and footnotes counted per series."""
    return analytics.footnote_years_by_series(cleaned(spark, data_dir, "FINDEXFootNote"))


def indicator_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each indicator per economy from the first to the last survey year."""
    return analytics.indicator_change(cleaned(spark, data_dir, "FINDEXData"))


def indicator_mean_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each indicator per region and year."""
    return analytics.indicator_mean_by_region(
        cleaned(spark, data_dir, "FINDEXData"), cleaned(spark, data_dir, "FINDEXCountry")
    )


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators with and without a value per economy and survey year."""
    return analytics.indicator_coverage(cleaned(spark, data_dir, "FINDEXData", indicator_how="all"))


def build_indicator_mart(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every indicator value with its region, income group, topic, notes and footnotes, stored as dataset ``FINDEXMart``."""
    names = ("FINDEXData", "FINDEXCountry", "FINDEXSeries", "FINDEXCountry-Series", "FINDEXFootNote")
    root = root or run_dir(spark, "mart")
    write_dataset(mart.build_indicator_mart(*(cleaned(spark, data_dir, name) for name in names)), root, "FINDEXMart")
    return load_dataset(spark, root, "FINDEXMart")


def audit_code_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and series codes in the data, notes and footnotes that a join with the cleaned lists would lose."""
    columns = {
        "FINDEXData": {"country_code": "countries", "indicator_code": "series"},
        "FINDEXCountry-Series": {"countrycode": "countries", "seriescode": "series"},
        "FINDEXFootNote": {"countrycode": "countries", "seriescode": "series"},
    }
    lists = {
        "countries": cleaned(spark, data_dir, "FINDEXCountry").select("country_code"),
        "series": cleaned(spark, data_dir, "FINDEXSeries").select("series_code"),
    }
    return references.unlisted_codes([references.used_codes(cleaned(spark, data_dir, name), name, c) for name, c in columns.items()], lists)


# ------------------------------------------------------------------------
# The same queries in SQL (DuckDB dialect) over the raw tables, used to test the jobs.


FOOTNOTE_YEARS_BY_SERIES_SQL = f"""
SELECT seriescode, count(*) AS footnotes,
       coalesce(list_sort(list_distinct(list(year))), []::INTEGER[]) AS years,
       count(*) FILTER (WHERE year IS NULL) AS undated
FROM ({CLEAN_FOOTNOTES_SQL})
GROUP BY seriescode
"""

INDICATOR_CHANGE_SQL = f"""
SELECT country_code, indicator_code,
       avg(value) FILTER (WHERE year = 2011) AS v2011,
       avg(value) FILTER (WHERE year = 2017) AS v2017,
       avg(value) FILTER (WHERE year = 2017) - avg(value) FILTER (WHERE year = 2011) AS change
FROM ({CLEAN_INDICATOR_DATA_SQL})
GROUP BY country_code, indicator_code
"""

INDICATOR_MEAN_BY_REGION_SQL = f"""
WITH d AS ({CLEAN_INDICATOR_DATA_SQL}),
     c AS (SELECT DISTINCT country_code, region FROM ({CLEAN_COUNTRIES_SQL}))
SELECT region, indicator_code, year, avg(value) AS mean_value,
       count(DISTINCT d.country_code) AS economies
FROM d JOIN c ON d.country_code = c.country_code
GROUP BY region, indicator_code, year
"""

INDICATOR_COVERAGE_SQL = f"""
SELECT country_code, year,
       count(*) FILTER (WHERE n_values > 0) AS indicators,
       count(*) FILTER (WHERE n_values = 0) AS missing,
       sum(n_rows) AS rows
FROM (SELECT country_code, year, indicator_code, count(value) AS n_values, count(*) AS n_rows
      FROM ({CLEAN_INDICATOR_DATA_LENIENT_SQL})
      GROUP BY country_code, year, indicator_code)
GROUP BY country_code, year
"""

_SOLE = "CASE WHEN count(DISTINCT nullif({c}, 'N/A')) = 1 THEN min(nullif({c}, 'N/A')) END AS {c}"
_TEXTS = "coalesce(list_sort(list(DISTINCT description) FILTER (WHERE upper(description) <> 'N/A')), []::VARCHAR[])"

BUILD_INDICATOR_MART_SQL = f"""
WITH d AS (SELECT *, upper(trim(country_code)) AS ck, upper(trim(indicator_code)) AS sk FROM ({CLEAN_INDICATOR_DATA_SQL})),
c AS (SELECT upper(trim(country_code)) AS ck, {_SOLE.format(c="region")}, {_SOLE.format(c="income_group")}
      FROM ({CLEAN_COUNTRIES_SQL}) GROUP BY ck HAVING ck <> 'N/A'),
s AS (SELECT upper(trim(series_code)) AS sk, {_SOLE.format(c="topic")} FROM ({CLEAN_SERIES_SQL}) GROUP BY sk HAVING sk <> 'N/A'),
n AS (SELECT upper(trim(countrycode)) AS ck, upper(trim(seriescode)) AS sk, {_TEXTS} AS notes
      FROM ({CLEAN_COUNTRY_SERIES_SQL}) GROUP BY ck, sk HAVING ck <> 'N/A' AND sk <> 'N/A'),
f AS (SELECT upper(trim(countrycode)) AS ck, upper(trim(seriescode)) AS sk, year, {_TEXTS} AS footnotes
      FROM ({CLEAN_FOOTNOTES_SQL}) GROUP BY ck, sk, year HAVING ck <> 'N/A' AND sk <> 'N/A')
SELECT country_name, country_code, indicator_name, indicator_code, d.year, value, region, income_group, topic,
       coalesce(notes, []::VARCHAR[]) AS notes, coalesce(footnotes, []::VARCHAR[]) AS footnotes
FROM d LEFT JOIN c ON d.ck = c.ck LEFT JOIN s ON d.sk = s.sk LEFT JOIN n ON d.ck = n.ck AND d.sk = n.sk
LEFT JOIN f ON d.ck = f.ck AND d.sk = f.sk AND d.year = f.year
"""

AUDIT_CODE_REFERENCES_SQL = f"""
WITH d AS ({CLEAN_INDICATOR_DATA_SQL}), n AS ({CLEAN_COUNTRY_SERIES_SQL}), f AS ({CLEAN_FOOTNOTES_SQL}),
countries AS (SELECT country_code AS code FROM ({CLEAN_COUNTRIES_SQL})),
series AS (SELECT series_code AS code FROM ({CLEAN_SERIES_SQL})),
by_country AS (
    SELECT 'FINDEXData' AS dataset, 'country_code' AS "column", country_code AS code FROM d
    UNION ALL SELECT 'FINDEXCountry-Series', 'countrycode', countrycode FROM n
    UNION ALL SELECT 'FINDEXFootNote', 'countrycode', countrycode FROM f),
by_series AS (
    SELECT 'FINDEXData' AS dataset, 'indicator_code' AS "column", indicator_code AS code FROM d
    UNION ALL SELECT 'FINDEXCountry-Series', 'seriescode', seriescode FROM n
    UNION ALL SELECT 'FINDEXFootNote', 'seriescode', seriescode FROM f)
SELECT dataset, "column", code, count(*) AS rows, upper(trim(code)) IN (SELECT upper(trim(code)) FROM countries) AS near_match
FROM by_country WHERE code <> 'N/A' AND code NOT IN (SELECT code FROM countries) GROUP BY ALL
UNION ALL
SELECT dataset, "column", code, count(*), upper(trim(code)) IN (SELECT upper(trim(code)) FROM series)
FROM by_series WHERE code <> 'N/A' AND code NOT IN (SELECT code FROM series) GROUP BY ALL
"""
