"""Single cleaning steps run on their own over the raw tables.

Useful to inspect what one step does to delivered data before it is combined
into a recipe.  Each job takes ``(spark, data_dir)`` and returns a lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyspark.functions import names, nulls
from tidyspark.functions.names import q
from tidyspark.functions.text import lenient_int, title_case
from tidyspark.operators import cleaning
from tidyspark.sources.tables import read_table

RAW_YEAR_PREFIX = "YR"
RAW_INDICATOR_IDS = ("Country_Name", "Country_Code", "Indicator_Name", "Indicator_Code")


def drop_unnamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator table without spreadsheet placeholder columns."""
    return names.drop_unnamed_columns(read_table(spark, data_dir, "indicator_wide"))


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country table with lower-case, underscore column names."""
    return names.normalize_column_names(read_table(spark, data_dir, "economies_raw"))


def select_year_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator table's id columns and year columns, names normalized."""
    df = names.normalize_column_names(read_table(spark, data_dir, "indicator_wide"))
    ids = [names.normalize_name(c) for c in RAW_INDICATOR_IDS]
    return cleaning.select_year_columns(df, ids, prefix=RAW_YEAR_PREFIX.lower())


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-series notes that carry both a country and a series code."""
    df = read_table(spark, data_dir, "country_series_raw")
    return cleaning.drop_null_keys(df, ["CountryCode", "SeriesCode"])


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows with a value for every survey year (a balanced panel)."""
    df = read_table(spark, data_dir, "indicator_wide")
    return cleaning.drop_incomplete_rows(df, cleaning.year_columns(df.columns, RAW_YEAR_PREFIX))


def fill_null_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country table with missing text replaced by N/A."""
    return nulls.fill_null_strings(read_table(spark, data_dir, "economies_raw"))


def sentinels_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series table with the N/A sentinel read as missing."""
    return nulls.sentinels_to_null(read_table(spark, data_dir, "series_raw"))


def unpivot_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator table in long form, one row per row and year, nulls kept."""
    df = read_table(spark, data_dir, "indicator_wide")
    years = cleaning.year_columns(df.columns, RAW_YEAR_PREFIX)
    return cleaning.unpivot_years(
        df, RAW_INDICATOR_IDS, years, prefix=RAW_YEAR_PREFIX,
        id_names=[names.normalize_name(c) for c in RAW_INDICATOR_IDS],
    )


def upper_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-series notes with upper-case codes."""
    df = read_table(spark, data_dir, "country_series_raw")
    return cleaning.upper_codes(df, ["CountryCode", "SeriesCode"])


def title_case_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footnotes with title-cased descriptions."""
    df = read_table(spark, data_dir, "footnotes_raw")
    return df.withColumn("DESCRIPTION", title_case(q("DESCRIPTION")))


def cast_year_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footnotes with years read leniently as integers."""
    df = read_table(spark, data_dir, "footnotes_raw")
    return df.withColumn("Year", lenient_int(q("Year")))


# ------------------------------------------------------------------------
# The same steps in SQL (DuckDB dialect) over the raw tables, used to test
# the jobs above.


def title_case_sql(column: str) -> str:
    """Title case in DuckDB: first letter of each space-separated word upper, rest lower."""
    return (
        f"array_to_string([upper(w[1:1]) || lower(w[2:]) FOR w IN string_split({column}, ' ')], ' ')"
    )


LENIENT_INT_SQL = "TRY_CAST(regexp_extract({column}, '^\\s*([+-]?\\d+)(\\.\\d*)?\\s*$', 1) AS INTEGER)"

DROP_UNNAMED_COLUMNS_SQL = """
SELECT Country_Name, Country_Code, Indicator_Name, Indicator_Code, YR2011, YR2014, YR2017
FROM indicator_wide
"""

NORMALIZE_COLUMN_NAMES_SQL = """
SELECT Country_Code AS country_code, Short_Name AS short_name, Table_Name AS table_name,
       Long_Name AS long_name, Alpha_2_code AS alpha_2_code, Currency_Unit AS currency_unit,
       Special_Notes AS special_notes, Region AS region, Income_Group AS income_group,
       Census_Year AS census_year, National_accounts_base_year AS national_accounts_base_year
FROM economies_raw
"""

SELECT_YEAR_COLUMNS_SQL = """
SELECT Country_Name AS country_name, Country_Code AS country_code,
       Indicator_Name AS indicator_name, Indicator_Code AS indicator_code,
       YR2011 AS yr2011, YR2014 AS yr2014, YR2017 AS yr2017
FROM indicator_wide
"""

DROP_NULL_KEYS_SQL = """
SELECT * FROM country_series_raw WHERE CountryCode IS NOT NULL AND SeriesCode IS NOT NULL
"""

DROP_INCOMPLETE_ROWS_SQL = """
SELECT * FROM indicator_wide
WHERE YR2011 IS NOT NULL AND NOT isnan(YR2011)
  AND YR2014 IS NOT NULL AND NOT isnan(YR2014)
  AND YR2017 IS NOT NULL AND NOT isnan(YR2017)
"""

FILL_NULL_STRINGS_SQL = """
SELECT coalesce(Country_Code, 'N/A') AS Country_Code, coalesce(Short_Name, 'N/A') AS Short_Name,
       coalesce(Table_Name, 'N/A') AS Table_Name, coalesce(Long_Name, 'N/A') AS Long_Name,
       coalesce(Alpha_2_code, 'N/A') AS Alpha_2_code, coalesce(Currency_Unit, 'N/A') AS Currency_Unit,
       coalesce(Special_Notes, 'N/A') AS Special_Notes, coalesce(Region, 'N/A') AS Region,
       coalesce(Income_Group, 'N/A') AS Income_Group, Census_Year,
       coalesce(National_accounts_base_year, 'N/A') AS National_accounts_base_year
FROM economies_raw
"""

SENTINELS_TO_NULL_SQL = """
SELECT nullif(Series_Code, 'N/A') AS Series_Code, nullif(Topic, 'N/A') AS Topic,
       nullif(Indicator_Name, 'N/A') AS Indicator_Name, nullif(Short_definition, 'N/A') AS Short_definition,
       nullif(Long_definition, 'N/A') AS Long_definition, nullif(Unit_of_measure, 'N/A') AS Unit_of_measure,
       nullif(Periodicity, 'N/A') AS Periodicity, nullif(Aggregation_method, 'N/A') AS Aggregation_method,
       nullif(Base_Period, 'N/A') AS Base_Period
FROM series_raw
"""

UNPIVOT_YEARS_SQL = "\nUNION ALL\n".join(
    f"""SELECT Country_Name AS country_name, Country_Code AS country_code,
       Indicator_Name AS indicator_name, Indicator_Code AS indicator_code,
       CAST({y} AS INTEGER) AS year, YR{y} AS value
FROM indicator_wide"""
    for y in (2011, 2014, 2017)
)

UPPER_CODES_SQL = """
SELECT upper(CountryCode) AS CountryCode, upper(SeriesCode) AS SeriesCode, DESCRIPTION, Unnamed_3
FROM country_series_raw
"""

TITLE_CASE_TEXT_SQL = f"""
SELECT CountryCode, SeriesCode, Year, {title_case_sql("DESCRIPTION")} AS DESCRIPTION
FROM footnotes_raw
"""

CAST_YEAR_INT_SQL = f"""
SELECT CountryCode, SeriesCode, {LENIENT_INT_SQL.format(column="Year")} AS Year, DESCRIPTION
FROM footnotes_raw
"""
