"""Properties that must hold for any input, checked on generated small tables.

Values are generated text and numbers (made up for the tests), including
nulls, NaN, spaces, hyphens, quotes and non-ASCII letters.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidyspark.functions.names import normalize_column_names, normalize_name
from tidyspark.functions.nulls import fill_null_strings
from tidyspark.functions.text import title_case, upper_code
from tidyspark.operators import browse
from tidyspark.operators.cleaning import unpivot_years

SETTINGS = settings(
    max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)
TEXT = st.one_of(st.none(), st.text(alphabet="aBc -'\"xÆøé\t", max_size=12))
VALUE = st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6, allow_nan=False))


@SETTINGS
@given(st.lists(st.text(alphabet="aB -._", min_size=1, max_size=8), min_size=1, max_size=6, unique=True))
def test_normalizing_names_twice_equals_once(spark, names):
    normalized = {normalize_name(n) for n in names}
    if len(normalized) < len(names):
        return
    df = spark.createDataFrame([tuple(range(len(names)))], names)
    once = normalize_column_names(df)
    assert normalize_column_names(once).columns == once.columns


@SETTINGS
@given(st.lists(st.tuples(TEXT, st.one_of(st.none(), st.integers(-5, 5))), max_size=20))
def test_text_functions_are_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "t string, n int")
    filled = fill_null_strings(df)
    assert fill_null_strings(filled).collect() == filled.collect()
    assert filled.where("t IS NULL").count() == 0
    assert filled.where("n IS NULL").count() == df.where("n IS NULL").count()
    once = df.select(title_case(F.col("t")).alias("t"), upper_code(F.col("t")).alias("u"))
    twice = once.select(title_case(F.col("t")).alias("t"), upper_code(F.col("u")).alias("u"))
    assert once.collect() == twice.collect()


@SETTINGS
@given(st.lists(st.tuples(TEXT, VALUE, VALUE, VALUE), max_size=25))
def test_unpivot_gives_three_rows_per_row(spark, rows):
    df = spark.createDataFrame(rows, "id string, yr2011 double, yr2014 double, yr2017 double")
    long = unpivot_years(df, ["id"], ["yr2011", "yr2014", "yr2017"], prefix="yr").collect()
    assert len(long) == 3 * len(rows)
    got = sorted(
        (repr((r.id, r.year, "nan" if r.value is not None and math.isnan(r.value) else r.value))
         for r in long)
    )
    want = sorted(
        repr((i, y, "nan" if v is not None and math.isnan(v) else v))
        for i, a, b, c in rows for y, v in ((2011, a), (2014, b), (2017, c))
    )
    assert got == want


@SETTINGS
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.sampled_from([2011, 2014, 2017])),
                       st.sampled_from(["KEN", "UGA", "xkx", "N/A"]), st.integers(0, 3)), max_size=30),
    st.integers(1, 7),
)
def test_pages_tile_the_sorted_result(spark, rows, limit):
    df = spark.createDataFrame(rows, "year int, country_code string, k int")
    tie = ["country_code", "k"]
    pages, cursor = [], 0
    while cursor is not None:
        row = browse.query_page(df, "D", tie, None, None, cursor, limit, sentinel=None).collect()[0]
        pages += [tuple(r) for r in row.records]
        assert len(row.records) <= limit
        cursor = row.next_cursor
    full = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1], r[2]))
    assert pages == [tuple(r) for r in full]
