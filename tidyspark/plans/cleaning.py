"""Cleaning jobs over the delivered raw tables.

Each job reads one raw table from ``data_dir`` (the five delivered files,
stored as Parquet with their headers as column names), cleans it with its
dataset recipe and stores the result under a fresh output folder inside the
session's shared folder.  The returned DataFrame reads the stored dataset
back, so callers see exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.operators import recipes
from tidyspark.session import run_dir
from tidyspark.sources.datasets import load_dataset, write_dataset
from tidyspark.sources.tables import read_table

# Raw table holding each delivered dataset.
RAW_TABLES = {
    "FINDEXData": "indicator_wide",
    "FINDEXCountry-Series": "country_series_raw",
    "FINDEXSeries": "series_raw",
    "FINDEXFootNote": "footnotes_raw",
    "FINDEXCountry": "economies_raw",
}

# In the raw tables a year column is named like YR2011.
TABLE_YEAR_PREFIX = "yr"


def table_specs(**options) -> dict[str, recipes.DatasetSpec]:
    return recipes.dataset_specs(year_prefix=TABLE_YEAR_PREFIX, **options)


def raw(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_TABLES[dataset])


def cleaned(spark: SparkSession, data_dir: str, dataset: str, **options) -> DataFrame:
    """The cleaned dataset as a lazy plan (nothing written)."""
    return recipes.clean_table(raw(spark, data_dir, dataset), table_specs(**options)[dataset])


def clean_and_store(
    spark: SparkSession, data_dir: str, dataset: str, root: str | None = None, **options
) -> DataFrame:
    """Clean ``dataset``, store it under ``root`` (default: a new run folder), read it back."""
    root = root or run_dir(spark, "datasets")
    write_dataset(cleaned(spark, data_dir, dataset, **options), root, dataset)
    return load_dataset(spark, root, dataset)


def clean_all(spark: SparkSession, data_dir: str, root: str) -> dict[str, str]:
    """Clean and store all five datasets under ``root``; returns their folders."""
    return {
        name: write_dataset(cleaned(spark, data_dir, name), root, name) for name in RAW_TABLES
    }


def clean_indicator_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator values as a long annual series, one row per economy, indicator and year."""
    return clean_and_store(spark, data_dir, "FINDEXData")


def clean_indicator_data_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator series keeping partial rows: a row drops only when every year is missing."""
    return cleaned(spark, data_dir, "FINDEXData", indicator_how="all")


def clean_country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-series notes with upper-case codes and title-cased descriptions."""
    return clean_and_store(spark, data_dir, "FINDEXCountry-Series")


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series list, missing text filled before the key check."""
    return clean_and_store(spark, data_dir, "FINDEXSeries")


def clean_series_strict_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series list without rows that lack a series code or an indicator name."""
    return cleaned(spark, data_dir, "FINDEXSeries", strict_series_keys=True)


def clean_footnotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footnotes with lenient integer years and title-cased descriptions."""
    return clean_and_store(spark, data_dir, "FINDEXFootNote")


def clean_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country list without rows lacking a code or a region."""
    return clean_and_store(spark, data_dir, "FINDEXCountry")


def rejected_rows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rows the five recipes drop, per dataset and reason.

    The dropped raw rows are written to ``<root>/quarantine/<dataset>`` (one
    pass over each raw table) and the counts are read back from there.
    """
    root = root or run_dir(spark, "quarantine")
    counts = []
    for name, spec in table_specs().items():
        dropped = recipes.rejected_rows(raw(spark, data_dir, name), spec)
        path = f"{root}/quarantine/{name}"
        dropped.write.mode("overwrite").parquet(path)
        counts.append(
            spark.read.parquet(path)
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("dataset"), "reason", "rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ------------------------------------------------------------------------
# The cleaned datasets in SQL (DuckDB dialect) over the raw tables, used to
# test the jobs above.

_YEARS = (2011, 2014, 2017)
_MISSING = " OR ".join(f"YR{y} IS NULL OR isnan(YR{y})" for y in _YEARS)


def _indicator_sql(where: str, value: str) -> str:
    wide = f"""SELECT coalesce(Country_Name, 'N/A') AS country_name,
       coalesce(Country_Code, 'N/A') AS country_code,
       coalesce(Indicator_Name, 'N/A') AS indicator_name,
       coalesce(Indicator_Code, 'N/A') AS indicator_code, YR2011, YR2014, YR2017
FROM indicator_wide WHERE {where}"""
    longs = "\nUNION ALL\n".join(
        f"SELECT country_name, country_code, indicator_name, indicator_code, "
        f"CAST({y} AS INTEGER) AS year, {value.format(c=f'YR{y}')} AS value FROM wide"
        for y in _YEARS
    )
    return f"WITH wide AS ({wide})\n{longs}"


CLEAN_INDICATOR_DATA_SQL = _indicator_sql(f"NOT ({_MISSING})", "{c}")

CLEAN_INDICATOR_DATA_LENIENT_SQL = _indicator_sql(
    " OR ".join(f"(YR{y} IS NOT NULL AND NOT isnan(YR{y}))" for y in _YEARS),
    "CASE WHEN isnan({c}) THEN NULL ELSE {c} END",
)


def _title(column: str) -> str:
    return f"array_to_string([upper(w[1:1]) || lower(w[2:]) FOR w IN string_split({column}, ' ')], ' ')"


CLEAN_COUNTRY_SERIES_SQL = f"""
SELECT upper(CountryCode) AS countrycode, upper(SeriesCode) AS seriescode,
       coalesce({_title("DESCRIPTION")}, 'N/A') AS description
FROM country_series_raw
WHERE CountryCode IS NOT NULL AND SeriesCode IS NOT NULL
"""

_SERIES_COLUMNS = (
    "Series_Code", "Topic", "Indicator_Name", "Short_definition", "Long_definition",
    "Unit_of_measure", "Periodicity", "Aggregation_method", "Base_Period",
)
_SERIES_FILLED = ", ".join(f"coalesce({c}, 'N/A') AS {c.lower()}" for c in _SERIES_COLUMNS)

CLEAN_SERIES_SQL = f"SELECT {_SERIES_FILLED} FROM series_raw"

CLEAN_SERIES_STRICT_KEYS_SQL = (
    f"SELECT {_SERIES_FILLED} FROM series_raw "
    "WHERE Series_Code IS NOT NULL AND Indicator_Name IS NOT NULL"
)

CLEAN_FOOTNOTES_SQL = f"""
SELECT coalesce(CountryCode, 'N/A') AS countrycode, SeriesCode AS seriescode,
       TRY_CAST(regexp_extract(Year, '^\\s*([+-]?\\d+)(\\.\\d*)?\\s*$', 1) AS INTEGER) AS year,
       coalesce({_title("DESCRIPTION")}, 'N/A') AS description
FROM footnotes_raw
WHERE SeriesCode IS NOT NULL
"""

_COUNTRY_COLUMNS = (
    "Country_Code", "Short_Name", "Table_Name", "Long_Name", "Alpha_2_code", "Currency_Unit",
    "Special_Notes", "Region", "Income_Group", "Census_Year", "National_accounts_base_year",
)

CLEAN_COUNTRIES_SQL = (
    "SELECT "
    + ", ".join(
        f"{c} AS census_year" if c == "Census_Year" else f"coalesce({c}, 'N/A') AS {c.lower()}"
        for c in _COUNTRY_COLUMNS
    )
    + " FROM economies_raw WHERE Country_Code IS NOT NULL AND Region IS NOT NULL"
)

REJECTED_ROWS_SQL = f"""
SELECT 'FINDEXData' AS dataset, 'incomplete_years' AS reason, count(*) AS rows
FROM indicator_wide WHERE {_MISSING} HAVING count(*) > 0
UNION ALL
SELECT 'FINDEXCountry-Series', 'null_key', count(*)
FROM country_series_raw WHERE CountryCode IS NULL OR SeriesCode IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'FINDEXFootNote', 'null_key', count(*)
FROM footnotes_raw WHERE SeriesCode IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'FINDEXCountry', 'null_key', count(*)
FROM economies_raw WHERE Country_Code IS NULL OR Region IS NULL HAVING count(*) > 0
"""
