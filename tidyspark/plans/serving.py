"""Serving jobs: what the API answers, computed over cleaned datasets.

Pages and summaries read the cleaned datasets; the dataset list and the
load/write/export jobs work on stored dataset folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.functions.nulls import sentinels_to_null
from tidyspark.functions.records import to_json_records as render_records
from tidyspark.operators import browse, paged, summary
from tidyspark.plans.cleaning import (
    CLEAN_COUNTRIES_SQL,
    CLEAN_COUNTRY_SERIES_SQL,
    CLEAN_FOOTNOTES_SQL,
    CLEAN_INDICATOR_DATA_SQL,
    CLEAN_SERIES_SQL,
    RAW_TABLES,
    clean_all,
    cleaned,
    table_specs,
)
from tidyspark.session import run_dir
from tidyspark.sources import datasets
from tidyspark.sources.tables import read_table

# Tie-break after year for each dataset's page order.
INDICATOR_TIE_BREAK = ("country_code", "indicator_code", "country_name", "indicator_name", "value")
FOOTNOTE_TIE_BREAK = ("countrycode", "seriescode", "description")


def _indicator(spark, data_dir):
    return cleaned(spark, data_dir, "FINDEXData")


def _footnotes(spark, data_dir):
    return cleaned(spark, data_dir, "FINDEXFootNote")


def _order_key(dataset: str) -> tuple[str, ...]:
    return table_specs()[dataset].order_key


# ------------------------------------------------------------ year queries


def filter_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows from 2014 on (end open)."""
    return browse.filter_year_range(_indicator(spark, data_dir), 2014, None)


def sort_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """All footnotes in year order (missing years last), with a 1-based position."""
    return browse.sort_with_position(_footnotes(spark, data_dir), FOOTNOTE_TIE_BREAK, start=1)


def page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footnotes 20 to 29 of the year order."""
    return browse.page_rows(_footnotes(spark, data_dir), FOOTNOTE_TIE_BREAK, cursor=20, limit=10)


def query_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five indicator rows from 2014 on, as an API page."""
    return browse.query_page(
        _indicator(spark, data_dir), "FINDEXData", INDICATOR_TIE_BREAK, start=2014, cursor=0, limit=5
    )


def query_page_stored(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The page of ``query_page``, served from the dataset stored in page order.

    A store that ``root`` already holds is served as it is; without one, the
    cleaned indicator data is sorted and stored first.
    """
    path = f"{root or run_dir(spark, 'served')}/paged-FINDEXData"
    if not paged.is_paged(spark, path):
        paged.write_paged(_indicator(spark, data_dir), path, INDICATOR_TIE_BREAK)
    return paged.read_page(spark, path, "FINDEXData", start=2014, cursor=0, limit=5)


def query_page_footnotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hundred footnotes without year bounds, as an API page."""
    return browse.query_page(
        _footnotes(spark, data_dir), "FINDEXFootNote", FOOTNOTE_TIE_BREAK, cursor=0, limit=100
    )


def page_through_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every indicator row from 2014 on, with the page (of 100) that serves it."""
    return browse.page_through(_indicator(spark, data_dir), INDICATOR_TIE_BREAK, start=2014, limit=100)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable five-row preview of the raw country table."""
    return browse.preview_rows(read_table(spark, data_dir, "economies_raw"), "Short_Name", 5)


# --------------------------------------------------------------- summaries


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of cleaned indicator rows."""
    return summary.count_rows(_indicator(spark, data_dir))


def distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years present in the cleaned footnotes."""
    return summary.distinct_years(_footnotes(spark, data_dir))


def first_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five country names of the cleaned indicator data."""
    df = sentinels_to_null(_indicator(spark, data_dir))
    return summary.first_distinct(df, _order_key("FINDEXData"), "country_name", 5)


def list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the cleaned country dataset, in order."""
    return summary.list_columns(spark, cleaned(spark, data_dir, "FINDEXCountry"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the cleaned indicator dataset."""
    return summary.dataset_summary(_indicator(spark, data_dir), _order_key("FINDEXData"))


def summarize_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary of each of the five cleaned datasets, one row each."""
    out = None
    for name in RAW_TABLES:
        one = summary.dataset_summary(cleaned(spark, data_dir, name), _order_key("FINDEXData"))
        one = one.select(F.lit(name).alias("dataset"), "*")
        out = one if out is None else out.unionByName(one)
    return out


def to_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned series row as a JSON record, N/A shown as null."""
    return render_records(cleaned(spark, data_dir, "FINDEXSeries"))


# ---------------------------------------------------------- stored datasets


def write_dataset(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the cleaned indicator data as dataset FINDEXData and read it back."""
    root = root or run_dir(spark, "datasets")
    datasets.write_dataset(_indicator(spark, data_dir), root, "FINDEXData")
    return datasets.load_dataset(spark, root, "FINDEXData")


def load_dataset(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the cleaned footnotes in several files, then load them by name."""
    root = root or run_dir(spark, "datasets")
    datasets.write_dataset(_footnotes(spark, data_dir).repartition(4), root, "FINDEXFootNote")
    return datasets.load_dataset(spark, root, "FINDEXFootNote")


def export_dataset_csv(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export the cleaned indicator data as one CSV file and read it back typed."""
    root = root or run_dir(spark, "export")
    df = _indicator(spark, data_dir)
    datasets.export_dataset_csv(df, root, "FINDEXData")
    return datasets.load_dataset(spark, root, "FINDEXData", format="csv", schema=df.schema)


def list_datasets(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean all five datasets into an empty folder, then list what it holds."""
    root = root or run_dir(spark, "datasets")
    clean_all(spark, data_dir, root)
    return datasets.list_datasets(spark, root)


# ------------------------------------------------------------------------
# The same queries in SQL (DuckDB dialect) over the raw tables, used to test the jobs
# above where the result is exact.


FILTER_YEAR_RANGE_SQL = f"SELECT * FROM ({CLEAN_INDICATOR_DATA_SQL}) WHERE year >= 2014"

SORT_BY_YEAR_SQL = f"""
SELECT row_number() OVER (ORDER BY year ASC NULLS LAST, countrycode, seriescode, description) AS position, *
FROM ({CLEAN_FOOTNOTES_SQL})
"""

PAGE_ROWS_SQL = f"""
SELECT position - 1 AS position, countrycode, seriescode, year, description
FROM ({SORT_BY_YEAR_SQL}) WHERE position BETWEEN 21 AND 30
"""

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Short_Name NULLS LAST, Country_Code NULLS LAST,
         Table_Name NULLS LAST, Long_Name NULLS LAST, Alpha_2_code NULLS LAST,
         Currency_Unit NULLS LAST, Special_Notes NULLS LAST, Region NULLS LAST,
         Income_Group NULLS LAST, Census_Year NULLS LAST,
         National_accounts_base_year NULLS LAST) AS INTEGER) AS position, *
FROM economies_raw
QUALIFY position <= 5
"""

COUNT_ROWS_SQL = f"SELECT count(*) AS rows FROM ({CLEAN_INDICATOR_DATA_SQL})"

DISTINCT_YEARS_SQL = f"""
SELECT coalesce(list_sort(list_distinct(list(year))), []::INTEGER[]) AS years
FROM ({CLEAN_FOOTNOTES_SQL})
"""

_FIRST_PLACES = f"""
SELECT country_name, country_code, indicator_code, year
FROM (SELECT nullif(country_name, 'N/A') AS country_name, nullif(country_code, 'N/A') AS country_code,
             nullif(indicator_code, 'N/A') AS indicator_code, year
      FROM ({CLEAN_INDICATOR_DATA_SQL}))
WHERE country_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country_name
    ORDER BY country_code NULLS LAST, indicator_code NULLS LAST, year NULLS LAST) = 1
"""

FIRST_DISTINCT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY country_code NULLS LAST, indicator_code NULLS LAST,
         year NULLS LAST, country_name) AS INTEGER) AS position, country_name
FROM ({_FIRST_PLACES})
QUALIFY position <= 5
"""

LIST_COLUMNS_SQL = """
SELECT CAST(position AS INTEGER) AS position, name AS "column"
FROM (VALUES (1, 'country_code'), (2, 'short_name'), (3, 'table_name'), (4, 'long_name'),
             (5, 'alpha_2_code'), (6, 'currency_unit'), (7, 'special_notes'), (8, 'region'),
             (9, 'income_group'), (10, 'census_year'), (11, 'national_accounts_base_year'))
     AS t(position, name)
"""

DATASET_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM ({CLEAN_INDICATOR_DATA_SQL})) AS rows,
       ['country_name', 'country_code', 'indicator_name', 'indicator_code', 'year', 'value'] AS columns,
       (SELECT coalesce(list_sort(list_distinct(list(year))), []::INTEGER[])
          FROM ({CLEAN_INDICATOR_DATA_SQL})) AS year_range,
       (SELECT coalesce(list(country_name ORDER BY position), []::VARCHAR[])
          FROM ({FIRST_DISTINCT_SQL})) AS sample_countries
"""

WRITE_DATASET_SQL = CLEAN_INDICATOR_DATA_SQL
LOAD_DATASET_SQL = CLEAN_FOOTNOTES_SQL
EXPORT_DATASET_CSV_SQL = CLEAN_INDICATOR_DATA_SQL


_INDICATOR_NULLED = f"""
SELECT nullif(country_name, 'N/A') AS country_name, nullif(country_code, 'N/A') AS country_code,
       nullif(indicator_name, 'N/A') AS indicator_name, nullif(indicator_code, 'N/A') AS indicator_code,
       year, value
FROM ({CLEAN_INDICATOR_DATA_SQL})
"""

_INDICATOR_ORDER = (
    "year NULLS LAST, country_code NULLS LAST, indicator_code NULLS LAST, "
    "country_name NULLS LAST, indicator_name NULLS LAST, value NULLS LAST"
)


def _page_sql(rows: str, order: str, fields: list[str], dataset: str, limit: int) -> str:
    record = ", ".join(f"{f} := {f}" for f in fields)
    return f"""
WITH f AS ({rows}),
     o AS (SELECT *, row_number() OVER (ORDER BY {order}) AS pos FROM f)
SELECT '{dataset}' AS dataset, CAST(0 AS INTEGER) AS cursor,
       CASE WHEN (SELECT count(*) FROM f) > {limit} THEN CAST({limit} AS INTEGER) END AS next_cursor,
       coalesce((SELECT list(struct_pack({record}) ORDER BY pos) FROM o WHERE pos <= {limit}), []) AS records
"""


_INDICATOR_FIELDS = ["country_name", "country_code", "indicator_name", "indicator_code", "year", "value"]

QUERY_PAGE_SQL = _page_sql(
    f"SELECT * FROM ({_INDICATOR_NULLED}) WHERE year >= 2014", _INDICATOR_ORDER, _INDICATOR_FIELDS,
    "FINDEXData", 5,
)

QUERY_PAGE_STORED_SQL = QUERY_PAGE_SQL

QUERY_PAGE_FOOTNOTES_SQL = _page_sql(
    f"""SELECT nullif(countrycode, 'N/A') AS countrycode, nullif(seriescode, 'N/A') AS seriescode,
               year, nullif(description, 'N/A') AS description
        FROM ({CLEAN_FOOTNOTES_SQL})""",
    "year NULLS LAST, countrycode NULLS LAST, seriescode NULLS LAST, description NULLS LAST",
    ["countrycode", "seriescode", "year", "description"],
    "FINDEXFootNote", 100,
)

PAGE_THROUGH_DATASET_SQL = f"""
SELECT CAST((pos - 1) // 100 AS INTEGER) AS page, pos - 1 AS position, country_name, country_code,
       indicator_name, indicator_code, year, value
FROM (SELECT *, row_number() OVER (ORDER BY {_INDICATOR_ORDER}) AS pos
      FROM ({_INDICATOR_NULLED}) WHERE year >= 2014)
"""


def _summary_row_sql(dataset: str, rows_sql: str, columns: list[str], years: bool) -> str:
    names = ", ".join(f"'{c}'" for c in columns)
    year_range = (
        f"(SELECT coalesce(list_sort(list_distinct(list(year))), []::INTEGER[]) FROM ({rows_sql}))"
        if years else "[]::INTEGER[]"
    )
    return (
        f"SELECT '{dataset}' AS dataset, (SELECT count(*) FROM ({rows_sql})) AS rows, "
        f"[{names}]::VARCHAR[] AS columns, {year_range} AS year_range, []::VARCHAR[] AS sample_countries"
    )


SUMMARIZE_ALL_DATASETS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT 'FINDEXData' AS dataset, * FROM ({DATASET_SUMMARY_SQL})",
        _summary_row_sql("FINDEXCountry-Series", CLEAN_COUNTRY_SERIES_SQL,
                         ["countrycode", "seriescode", "description"], False),
        _summary_row_sql("FINDEXSeries", CLEAN_SERIES_SQL,
                         ["series_code", "topic", "indicator_name", "short_definition", "long_definition",
                          "unit_of_measure", "periodicity", "aggregation_method", "base_period"], False),
        _summary_row_sql("FINDEXFootNote", CLEAN_FOOTNOTES_SQL,
                         ["countrycode", "seriescode", "year", "description"], True),
        _summary_row_sql("FINDEXCountry", CLEAN_COUNTRIES_SQL,
                         ["country_code", "short_name", "table_name", "long_name", "alpha_2_code",
                          "currency_unit", "special_notes", "region", "income_group", "census_year",
                          "national_accounts_base_year"], False),
    ]
)


_SERIES_FIELDS = [
    "series_code", "topic", "indicator_name", "short_definition", "long_definition",
    "unit_of_measure", "periodicity", "aggregation_method", "base_period",
]

TO_JSON_RECORDS_SQL = (
    "SELECT CAST(to_json(struct_pack("
    + ", ".join(f"{c} := nullif({c}, 'N/A')" for c in _SERIES_FIELDS)
    + f")) AS VARCHAR) AS record FROM ({CLEAN_SERIES_SQL})"
)
