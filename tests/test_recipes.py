"""Golden cases for the five cleaning recipes, from small delivered CSV files.

The files below are made up for the tests; each is read with Spark's CSV
reader (header, inferred types) and cleaned by its dataset's recipe.
"""

from __future__ import annotations

import os

import pytest

from tidyspark.functions.names import HeaderCollisionError, normalize_column_names, normalize_name
from tidyspark.operators.cleaning import MissingColumnsError
from tidyspark.operators.recipes import clean_table, dataset_specs, rejected_rows
from tidyspark.sources.csv import read_delivered_csv

SPECS = dataset_specs()

COUNTRY_SERIES = """CountryCode,SeriesCode,DESCRIPTION,
ken,acc.t,GDP per-capita (USD),
uga,sav.t,,
,acc.t,no country,
tza,,no series,
"""

DATA = """Country Name,Country Code,Indicator Name,Indicator Code,2011,2014,2017,Note,Unnamed: 8
Uganda,UGA,Account,acc.t,20.5,44.0,59.25,x,
Kenya,KEN,Account,acc.t,42.5,74.5,81.5,,
Tanzania,TZA,Account,acc.t,17.0,,46.5,,
,xkx,Savings,sav.t,1.5,2.5,3.5,,
"""

SERIES = """Series Code,Topic,Indicator Name
acc.t,,Account
,Saving,Savings
bor.t,Credit,
"""

FOOTNOTES = """CountryCode,SeriesCode,Year,DESCRIPTION
ken,acc.t,2014,SAMPLE excludes the north
uga,acc.t,YR2017,phone survey
,sav.t,2011.7,
tza,,2014,dropped
"""

COUNTRIES = """Country Code,Short Name,Region,Income Group,2-alpha code,Census Year
KEN,Kenya,Sub-Saharan Africa,Lower middle income,KE,2009
NAM,Namibia,Sub-Saharan Africa,,NA,
WLD,World,,,1W,
,Nowhere,Europe,High income,XX,2001
"""


def read(spark, scratch, name, text):
    folder = scratch.removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return read_delivered_csv(spark, path)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_country_series(spark, scratch):
    out = clean_table(read(spark, scratch, "cs.csv", COUNTRY_SERIES), SPECS["FINDEXCountry-Series"])
    assert out.columns == ["countrycode", "seriescode", "description", "_c3"]
    assert rows(out) == [
        ("KEN", "ACC.T", "Gdp Per-capita (usd)", "N/A"),
        ("UGA", "SAV.T", "N/A", "N/A"),
    ]


def test_indicator_data_balanced_panel(spark, scratch):
    out = clean_table(read(spark, scratch, "d.csv", DATA), SPECS["FINDEXData"])
    assert out.columns == ["country_name", "country_code", "indicator_name", "indicator_code", "year", "value"]
    assert dict(out.dtypes)["year"] == "int" and dict(out.dtypes)["value"] == "double"
    assert rows(out) == sorted(
        [
            ("Uganda", "UGA", "Account", "acc.t", 2011, 20.5),
            ("Uganda", "UGA", "Account", "acc.t", 2014, 44.0),
            ("Uganda", "UGA", "Account", "acc.t", 2017, 59.25),
            ("Kenya", "KEN", "Account", "acc.t", 2011, 42.5),
            ("Kenya", "KEN", "Account", "acc.t", 2014, 74.5),
            ("Kenya", "KEN", "Account", "acc.t", 2017, 81.5),
            ("N/A", "xkx", "Savings", "sav.t", 2011, 1.5),
            ("N/A", "xkx", "Savings", "sav.t", 2014, 2.5),
            ("N/A", "xkx", "Savings", "sav.t", 2017, 3.5),
        ]
    )


def test_indicator_data_lenient_keeps_partial_rows(spark, scratch):
    spec = dataset_specs(indicator_how="all")["FINDEXData"]
    out = clean_table(read(spark, scratch, "d.csv", DATA), spec)
    tza = sorted((r.year, r.value) for r in out.where("country_code = 'TZA'").collect())
    assert tza == [(2011, 17.0), (2014, None), (2017, 46.5)]
    assert out.count() == 12


def test_series_fill_before_key_check(spark, scratch):
    out = clean_table(read(spark, scratch, "s.csv", SERIES), SPECS["FINDEXSeries"])
    assert out.columns == ["series_code", "topic", "indicator_name"]
    assert rows(out) == sorted(
        [("acc.t", "N/A", "Account"), ("N/A", "Saving", "Savings"), ("bor.t", "Credit", "N/A")]
    )
    strict = clean_table(read(spark, scratch, "s.csv", SERIES), dataset_specs(strict_series_keys=True)["FINDEXSeries"])
    assert rows(strict) == [("acc.t", "N/A", "Account")]


def test_footnotes(spark, scratch):
    out = clean_table(read(spark, scratch, "f.csv", FOOTNOTES), SPECS["FINDEXFootNote"])
    assert out.columns == ["countrycode", "seriescode", "year", "description"]
    assert sorted(out.collect(), key=str) == sorted(
        [
            ("ken", "acc.t", 2014, "Sample Excludes The North"),
            ("uga", "acc.t", None, "Phone Survey"),
            ("N/A", "sav.t", 2011, "N/A"),
        ],
        key=str,
    )


def test_countries_keep_numeric_nulls(spark, scratch):
    out = clean_table(read(spark, scratch, "c.csv", COUNTRIES), SPECS["FINDEXCountry"])
    assert out.columns == ["country_code", "short_name", "region", "income_group", "2_alpha_code", "census_year"]
    assert rows(out) == [
        ("KEN", "Kenya", "Sub-Saharan Africa", "Lower middle income", "KE", 2009),
        ("NAM", "Namibia", "Sub-Saharan Africa", "N/A", "NA", None),
    ]


def test_rejected_rows_per_reason(spark, scratch):
    dropped = rejected_rows(read(spark, scratch, "c.csv", COUNTRIES), SPECS["FINDEXCountry"])
    assert dropped.columns[-1] == "reason"
    assert sorted(r["Short Name"] for r in dropped.collect()) == ["Nowhere", "World"]
    data = rejected_rows(read(spark, scratch, "d.csv", DATA), SPECS["FINDEXData"])
    assert [(r["Country Code"], r.reason) for r in data.collect()] == [("TZA", "incomplete_years")]


def test_missing_required_year_is_reported(spark, scratch):
    text = DATA.replace(",2017", "").replace(",59.25", "").replace(",81.5", "").replace(",46.5", "").replace(",3.5", "")
    with pytest.raises(MissingColumnsError) as err:
        clean_table(read(spark, scratch, "d.csv", text), SPECS["FINDEXData"])
    assert err.value.missing == ["2017"]


def test_header_normalization_rules(spark):
    assert normalize_name(" A - B ") == "a___b"
    assert normalize_name("a.b") == "a.b"
    assert normalize_name(normalize_name("Income Group")) == "income_group"
    df = spark.createDataFrame([(1, 2)], ["A B", "A-B"])
    with pytest.raises(HeaderCollisionError) as err:
        normalize_column_names(df)
    assert err.value.collisions == {"a_b": ["A B", "A-B"]}


def test_dotted_header_is_kept(spark):
    df = spark.createDataFrame([("x", 1)], ["a.b", "Value"])
    out = clean_table(df, None)
    assert out.columns == ["a.b", "value"]
    assert out.collect()[0][0] == "x"


def test_mixed_integer_and_decimal_years_widen(spark, scratch):
    text = "Country Name,Country Code,Indicator Name,Indicator Code,2011,2014,2017\nA,AAA,I,i,1,2.5,3\n"
    out = clean_table(read(spark, scratch, "d.csv", text), SPECS["FINDEXData"])
    assert sorted((r.year, r.value) for r in out.collect()) == [(2011, 1.0), (2014, 2.5), (2017, 3.0)]


def test_title_case_only_spaces_start_words(spark):
    from pyspark.sql import functions as F

    from tidyspark.functions.text import title_case

    df = spark.createDataFrame([("GDP per-capita (USD)",), ("tab\tsep",), ("ÆRØ naïve",), (None,)], ["t"])
    out = [r[0] for r in df.select(title_case(F.col("t"))).collect()]
    assert out == ["Gdp Per-capita (usd)", "Tab\tsep", "Ærø Naïve", None]


def test_lenient_int(spark):
    from pyspark.sql import functions as F

    from tidyspark.functions.text import lenient_int

    values = ["2014", "2014.7", " 2017 ", "YR2014", "", "n/a", "99999999999", "-3", "+5", "2014.", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = [r[0] for r in df.select(lenient_int(F.col("v"))).collect()]
    assert out == [2014, 2014, 2017, None, None, None, None, -3, 5, 2014, None]


def test_ingest_landing_groups_files_by_header(spark, scratch):
    from tidyspark.sources.csv import ingest_landing

    folder = scratch.removeprefix("file:")
    os.makedirs(os.path.join(folder, "old"), exist_ok=True)
    files = {
        "a.csv": "Country Code,Short Name,Region\nKEN,Kenya,Africa\n",
        "b.csv": "Short Name,Country Code,Region,Census Year\nUganda,UGA,Africa,2014\n",
        "c.csv": "",
        "d.CSV": "Country Code\nXXX\n",
        "notes.txt": "not data\n",
        "old/e.csv": "Country Code\nYYY\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    raw = ingest_landing(spark, scratch)
    got = sorted((r["Country Code"], r["Short Name"], r["Census Year"], r.source_file) for r in raw.collect())
    assert got == [("KEN", "Kenya", None, "a.csv"), ("UGA", "Uganda", "2014", "b.csv")]
    cleaned = clean_table(raw.drop("source_file"), None)
    assert set(cleaned.columns) == {"country_code", "short_name", "region", "census_year"}


def test_ingest_landing_keeps_text_as_delivered(spark, scratch):
    from tidyspark.sources.csv import ingest_landing

    folder = scratch.removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    files = {
        "a.csv": "Code,Census Year,2014\n007,2009,12.5\n",
        "b.csv": "Census Year,Code,2014\nn/a,UGA,..\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    raw = ingest_landing(spark, scratch)
    assert dict(raw.dtypes)["Census Year"] == "string"
    got = sorted((r["Code"], r["Census Year"], r["2014"], r.source_file) for r in raw.collect())
    assert got == [("007", "2009", 12.5, "a.csv"), ("UGA", "n/a", None, "b.csv")]
