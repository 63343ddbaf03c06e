"""The table for analysts: how its joins treat odd codes and years, and what they shuffle."""

from __future__ import annotations

import re

import pytest

from tidyspark.operators.mart import build_indicator_mart


@pytest.fixture()
def tables(spark):
    """Made-up rows with missing, repeated and differently written codes, years and texts."""
    values = [
        ("A", "AAA", "x", "S.1", 2011, 1.0), ("A", "AAA", "x", "S.1", 2011, 1.0), ("A", "AAA", "x", "S.1", 2014, 2.0),
        ("A", " aaa", "x", "s.1 ", 2017, None), ("A", "AAA", "x", "S.1", None, 3.0), ("A", "N/A", "x", "S.1", 2011, 4.0),
        ("A", None, "x", "S.1", 2011, 5.0),
    ]
    footnotes = [
        ("AAA", "S.1", 2011, "b"), ("aaa ", "S.1", 2011, "a"), ("AAA", "S.1", 2011, "a"), ("AAA", "S.1", 2014, "a"),
        ("AAA", "S.1", None, "undated"), ("AAA", "S.1", 2011, "n/a"), ("AAA", "S.1", 2011, None), ("AAA", "S.1", 1999, "old"),
        ("N/A", "S.1", 2011, "no country"), (None, "S.1", 2011, "no country"),
    ]
    return (
        spark.createDataFrame(values, "country_name string, country_code string, indicator_name string, indicator_code string, year int, value double"),
        spark.createDataFrame([("AAA", "East", "High")], "country_code string, region string, income_group string"),
        spark.createDataFrame([("S.1", "Money")], "series_code string, topic string"),
        spark.createDataFrame([("AAA", "S.1", "z"), ("AAA", "s.1", "Note"), ("AAA", "S.1", "N/A"), ("BBB", "S.1", "c")], "countrycode string, seriescode string, description string"),
        spark.createDataFrame(footnotes, "countrycode string, seriescode string, year int, description string"),
    )


def test_footnotes_belong_to_the_year_of_a_value(tables):
    rows = build_indicator_mart(*tables).select("country_code", "year", "value", "region", "topic", "notes", "footnotes").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [
            ("AAA", 2011, 1.0, "East", "Money", ["Note", "z"], ["a", "b"]), ("AAA", 2011, 1.0, "East", "Money", ["Note", "z"], ["a", "b"]),
            ("AAA", 2014, 2.0, "East", "Money", ["Note", "z"], ["a"]), (" aaa", 2017, None, "East", "Money", ["Note", "z"], []),
            ("AAA", None, 3.0, "East", "Money", ["Note", "z"], []), ("N/A", 2011, 4.0, None, "Money", [], []),
            (None, 2011, 5.0, None, "Money", [], []),
        ],
        key=repr,
    )


def test_notes_and_footnotes_share_one_shuffle_of_the_values(spark, tables):
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = build_indicator_mart(*tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    assert len(re.findall(r"Exchange hashpartitioning\(_country#\d+, _series#\d+", plan)) == 1
