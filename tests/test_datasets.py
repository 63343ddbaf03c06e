"""Stored datasets: replace on write, read all parts, export CSV, list folders."""

from __future__ import annotations

import os

import pytest

from tidyspark.sources import datasets

SCHEMA = "country_name string, country_code string, year int, value double"
# Values made up to stress CSV quoting and exact doubles.
TRICKY = [
    ('Côte "d\'Ivoire", the', "CIV", 2011, 0.1),
    ("  padded  ", "PAD", 2014, 1e-300),
    ("line\nbreak", "LNB", 2017, 123456789.123456789),
    ("", "EMP", None, float("nan")),
    (None, "NUL", 2014, None),
    ("back\\slash", "BSL", 2011, -0.0),
]


def multiset(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_write_replaces_older_copy(spark, scratch):
    old = spark.createDataFrame([("x", 1)], "a string, b int")
    datasets.write_dataset(old, scratch, "FINDEXData")
    new = spark.createDataFrame(TRICKY, SCHEMA).repartition(3)
    path = datasets.write_dataset(new, scratch, "FINDEXData")
    back = datasets.load_dataset(spark, scratch, "FINDEXData")
    assert back.schema == new.schema
    assert multiset(back) == multiset(new)
    parts = [f for f in os.listdir(path.removeprefix("file:")) if f.startswith("part-")]
    assert len(parts) == 3


def test_empty_dataset_keeps_schema(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    datasets.write_dataset(empty, scratch, "Empty")
    back = datasets.load_dataset(spark, scratch, "Empty")
    assert back.schema == empty.schema and back.count() == 0


def test_load_errors(spark, scratch):
    with pytest.raises(FileNotFoundError):
        datasets.load_dataset(spark, scratch, "Missing")
    for bad in ["../secrets", "a/b", "*", "x?", "[a]", "a\\b", ""]:
        with pytest.raises(ValueError):
            datasets.load_dataset(spark, scratch, bad)


def test_export_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(TRICKY, SCHEMA).repartition(4)
    path = datasets.export_dataset_csv(df, scratch, "FINDEXData")
    files = [f for f in os.listdir(path.removeprefix("file:")) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(path.removeprefix("file:"), files[0])) as f:
        assert f.readline().strip() == "country_name,country_code,year,value"
    back = datasets.load_dataset(spark, scratch, "FINDEXData", format="csv", schema=df.schema)
    assert multiset(back) == multiset(df)


def test_list_datasets(spark, scratch):
    root = scratch.removeprefix("file:")
    os.makedirs(root, exist_ok=True)
    assert datasets.list_datasets(spark, scratch).count() == 0
    df = spark.createDataFrame(TRICKY, SCHEMA)
    datasets.write_dataset(df.repartition(2), scratch, "A")
    datasets.write_dataset(df.coalesce(1), scratch, "cleaned-B")
    os.makedirs(os.path.join(root, "other"))
    got = {r.dataset: (r.files, r.bytes > 0) for r in datasets.list_datasets(spark, scratch).collect()}
    assert got == {"A": (2, True), "cleaned-B": (1, True)}
    with pytest.raises(FileNotFoundError):
        datasets.list_datasets(spark, os.path.join(root, "nowhere"))


def test_large_csv_file_is_read_by_many_tasks(spark, scratch):
    """Also with quotes and commas in values; line breaks in values still come back whole."""
    df = spark.range(20_000).selectExpr("concat('a \"b\", ', id) AS name", "CAST(id AS int) AS year", "id / 7 AS value")
    datasets.export_dataset_csv(df, scratch, "Large")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        back = datasets.load_dataset(spark, scratch, "Large", format="csv", schema=df.schema)
        assert back.rdd.getNumPartitions() > 4
        assert multiset(back) == multiset(df)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_single_file_is_written_from_compressed_columns(spark, scratch, monkeypatch):
    """The one writer task reads stored columns, not every row from a shuffle."""
    kind = type(spark.range(1))
    plans, coalesce = [], kind.coalesce

    def noted(df, tasks):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return coalesce(df, tasks)

    monkeypatch.setattr(kind, "coalesce", noted)
    df = spark.createDataFrame(TRICKY, SCHEMA).repartition(4)
    datasets.export_dataset_csv(df, scratch, "Single")
    assert len(plans) == 1 and "parquet" in plans[0] and "Exchange" not in plans[0]
