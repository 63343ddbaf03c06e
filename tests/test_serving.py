"""Pages, summaries and positions over small cleaned tables built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidyspark.operators import browse, paged, summary
from tidyspark.operators.ordering import asc_last, with_global_position
from tidyspark.plans.serving import FOOTNOTE_TIE_BREAK, INDICATOR_TIE_BREAK
from tidyspark.session import run_dir

LONG = "country_name string, country_code string, indicator_name string, indicator_code string, year int, value double"
ROWS = [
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


@pytest.fixture()
def data(spark):
    return spark.createDataFrame(ROWS, LONG)


PAGES = pytest.mark.parametrize(
    "start,end,cursor,limit,records,next_cursor",
    [
        (2014, None, 0, 5, ["KEN/2014", "UGA/2014", "xkx/2014", "KEN/2017", "UGA/2017"], 5),
        (2014, None, 5, 5, ["xkx/2017"], None),
        (2014, 2014, 0, 3, ["KEN/2014", "UGA/2014", "xkx/2014"], None),
        (0, 0, 0, 2, ["KEN/2011", "UGA/2011"], 2),
        (2017, 2011, 0, 10, [], None),
        (None, None, 50, 10, [], None),
    ],
)


@PAGES
def test_query_page_cases(data, start, end, cursor, limit, records, next_cursor):
    page = browse.query_page(data, "FINDEXData", INDICATOR_TIE_BREAK, start, end, cursor, limit).collect()
    assert len(page) == 1
    row = page[0]
    assert (row.dataset, row.cursor, row.next_cursor) == ("FINDEXData", cursor, next_cursor)
    assert [f"{r.country_code}/{r.year}" for r in row.records] == records


def test_query_page_reads_sentinel_as_null(data):
    row = browse.query_page(data, "FINDEXData", INDICATOR_TIE_BREAK, 2017, 2017, 0, 10).collect()[0]
    assert [r.country_name for r in row.records] == ["Kenya", "Uganda", None]


@pytest.mark.parametrize("cursor,limit", [(-1, 10), (0, 0), (0, 101)])
def test_query_page_rejects_bad_parameters(data, cursor, limit):
    with pytest.raises(ValueError):
        browse.query_page(data, "FINDEXData", INDICATOR_TIE_BREAK, None, None, cursor, limit)


@pytest.mark.parametrize("name", ["../secrets", "a/b", "x*", "what?", "[x]", "a\\b"])
def test_query_page_rejects_unsafe_names(data, name):
    with pytest.raises(ValueError):
        browse.query_page(data, name, INDICATOR_TIE_BREAK)


def test_query_page_needs_a_year(spark):
    countries = spark.createDataFrame([("KEN", "Kenya")], "country_code string, short_name string")
    with pytest.raises(ValueError):
        browse.query_page(countries, "FINDEXCountry", ["country_code"])


def test_null_years_sort_last_and_drop_with_a_bound(spark):
    notes = spark.createDataFrame(
        [("ken", "acc.t", 2014, "A"), ("uga", "acc.t", None, "B"), ("N/A", "sav.t", 2011, "N/A")],
        "countrycode string, seriescode string, year int, description string",
    )
    page = browse.query_page(notes, "FINDEXFootNote", FOOTNOTE_TIE_BREAK, None, None, 0, 100).collect()[0]
    assert [r.year for r in page.records] == [2011, 2014, None]
    bounded = browse.query_page(notes, "FINDEXFootNote", FOOTNOTE_TIE_BREAK, None, 2014, 0, 100).collect()[0]
    assert [r.year for r in bounded.records] == [2011, 2014]


def test_page_through_equals_following_next_cursor(spark, data):
    many = data.unionByName(data).unionByName(data.withColumn("value", F.col("value") + 1))
    walk = browse.page_through(many, INDICATOR_TIE_BREAK, start=2014, limit=4).collect()
    served, cursor, page = [], 0, 0
    while cursor is not None:
        row = browse.query_page(many, "FINDEXData", INDICATOR_TIE_BREAK, 2014, None, cursor, 4).collect()[0]
        served += [(page, tuple(r)) for r in row.records]
        cursor, page = row.next_cursor, page + 1
    got = sorted(((r.page, tuple(r)[2:]) for r in walk), key=repr)
    assert got == sorted(served, key=repr)
    assert sorted(r.position for r in walk) == list(range(len(walk)))
    assert all(r.position // 4 == r.page for r in walk)


def test_global_position_matches_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).alias("k"), (F.col("id") * 7919 % 5000).alias("v")
    ).repartition(13)
    order = asc_last(["k", "v"])
    got = sorted((r.position, r.k, r.v) for r in with_global_position(df, order).collect())
    expected = sorted(df.collect(), key=lambda r: (r.k, r.v))
    assert got == [(i + 1, r.k, r.v) for i, r in enumerate(expected)]


def test_page_rows_positions(spark):
    df = spark.createDataFrame([(i % 3 if i % 5 else None, f"c{i:03d}") for i in range(50)], "year int, countrycode string")
    page = browse.page_rows(df, ["countrycode"], cursor=20, limit=10).collect()
    full = sorted(df.collect(), key=lambda r: (r.year is None, r.year or 0, r.countrycode))
    assert [(r.position, r.countrycode) for r in page] == [(20 + i, full[20 + i].countrycode) for i in range(10)]
    assert browse.page_rows(df, ["countrycode"], cursor=45, limit=10).count() == 5


def test_dataset_summary(data, spark):
    row = summary.dataset_summary(data, ["country_code", "indicator_code", "year"]).collect()[0]
    assert row.rows == 9
    assert row.columns == ["country_name", "country_code", "indicator_name", "indicator_code", "year", "value"]
    assert row.year_range == [2011, 2014, 2017]
    assert row.sample_countries == ["Kenya", "Uganda"]


def test_summary_of_empty_and_yearless_tables(spark):
    empty = spark.createDataFrame([], LONG)
    row = summary.dataset_summary(empty, ["country_code"]).collect()[0]
    assert (row.rows, row.year_range, row.sample_countries) == (0, [], [])
    countries = spark.createDataFrame([("KEN", "Kenya")], "country_code string, short_name string")
    row = summary.dataset_summary(countries, ["country_code"]).collect()[0]
    assert (row.rows, row.year_range, row.sample_countries) == (1, [], [])


def test_first_distinct_order_and_ties(spark):
    df = spark.createDataFrame(
        [("b", "A1", 2011), ("a", "A1", 2011), ("c", "B1", 2011), ("b", "A0", 2017), (None, "A0", 2011),
         ("B", "C1", 2011), ("d", "D1", 2011), ("e", "E1", 2011)],
        "country_name string, country_code string, year int",
    )
    got = [(r.position, r.country_name) for r in summary.first_distinct(df, ["country_code", "year"]).collect()]
    assert got == [(1, "b"), (2, "a"), (3, "c"), (4, "B"), (5, "d")]


def test_preview_is_repeatable(spark):
    df = spark.createDataFrame([(None, "x"), ("b", "y"), ("a", "z"), ("a", "w")], "Short_Name string, Code string")
    got = [(r.position, r.Short_Name, r.Code) for r in browse.preview_rows(df, "Short_Name", 3).collect()]
    assert got == [(1, "a", "w"), (2, "a", "z"), (3, "b", "y")]


@pytest.fixture(scope="module")
def store(spark):
    """The rows and one without a year, two to a folder."""
    path = run_dir(spark, "paged")
    rows = spark.createDataFrame([*ROWS, ("Togo", "TGO", "Account", "acc.t", None, 1.0)], LONG)
    assert not paged.is_paged(spark, path)
    paged.write_paged(rows, path, INDICATOR_TIE_BREAK, range_rows=2)
    assert paged.is_paged(spark, path)
    return rows, path


@PAGES
def test_page_from_store_equals_page(spark, store, start, end, cursor, limit, records, next_cursor):
    rows, path = store
    want = browse.query_page(rows, "FINDEXData", INDICATOR_TIE_BREAK, start, end, cursor, limit).collect()
    assert paged.read_page(spark, path, "FINDEXData", start, end, cursor, limit).collect() == want


def test_deep_page_reads_only_its_folders(spark, store):
    window = paged.page_window(spark, store[1], None, None, cursor=8, limit=2)
    assert [r.year for r in window.orderBy("_position").collect()] == [2017, None]
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_range" in plan and "Sort" not in plan and "Exchange" not in plan


def test_store_without_rows_has_empty_pages(spark, data):
    path = run_dir(spark, "paged")
    paged.write_paged(data.limit(0), path, INDICATOR_TIE_BREAK)
    page = paged.read_page(spark, path, "FINDEXData").first()
    assert (page.records, page.next_cursor) == ([], None)


def test_query_page_stored_equals_page(spark, sf001):
    from tidyspark.plans import serving

    stored = serving.query_page_stored(spark, sf001).collect()[0]
    direct = serving.query_page(spark, sf001).collect()[0]
    assert stored == direct


def test_json_records_round_trip(spark, sf001):
    import json

    from tidyspark.plans import cleaning, serving

    records = [json.loads(r.record) for r in serving.to_json_records(spark, sf001).collect()]
    series = cleaning.cleaned(spark, sf001, "FINDEXSeries")
    expected = [{c: (None if v == "N/A" else v) for c, v in r.asDict().items()} for r in series.collect()]
    assert sorted(map(json.dumps, records)) == sorted(map(json.dumps, expected))
    assert all(list(r) == series.columns for r in records)


def test_summaries_of_all_datasets(spark, sf001):
    from tests.conftest import duck
    from tidyspark.plans import cleaning, serving

    got = {r.dataset: r for r in serving.summarize_all_datasets(spark, sf001).collect()}
    assert set(got) == set(cleaning.RAW_TABLES)
    indicator = serving.dataset_summary(spark, sf001).collect()[0]
    assert tuple(got["FINDEXData"])[1:] == tuple(indicator)
    for name, sql in [
        ("FINDEXCountry-Series", cleaning.CLEAN_COUNTRY_SERIES_SQL),
        ("FINDEXSeries", cleaning.CLEAN_SERIES_SQL),
        ("FINDEXFootNote", cleaning.CLEAN_FOOTNOTES_SQL),
        ("FINDEXCountry", cleaning.CLEAN_COUNTRIES_SQL),
    ]:
        names, rows = duck(sql, sf001)
        years = sorted({r[names.index("year")] for r in rows if r[names.index("year")] is not None}) if "year" in names else []
        row = got[name]
        assert (row.rows, row.columns, row.year_range, row.sample_countries) == (len(rows), names, years, [])
