"""Landing zone: file selection, CSV record parsing, contracts and the per-file clean.

The delivered files here are made up for the tests, with the quirks real
deliveries carry: quoted commas and line breaks, doubled quotes, CRLF line
ends, blank and placeholder headers, zero-byte and header-only files.
"""

from __future__ import annotations

import csv
import io
import os
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tidyspark.sources import landing, storage
from tidyspark.sources.datasets import load_dataset

FILES = {
    # file_id: (delivery, name, text)
    1: ("d1", "FINDEXData.csv",
        "Country Name,Country Code,Indicator Name,Indicator Code,2011,2014,2017,Note,Unnamed: 8\r\n"
        'Uganda,UGA,"Account, any",acc.t,20.5,44.0,59.25,"revised, see ""notes""",\r\n'
        "Kenya,KEN,Account,acc.t,42.5,..,81.5,,\r\n"
        "Tanzania,TZA,Account,acc.t,17,30,46.5,,\r\n"),
    2: ("d1", "FINDEXCountry-Series.csv",
        "CountryCode,SeriesCode,DESCRIPTION,\n"
        'ken,acc.t,"Multi-line note,\n second line with ""quotes""",\n'
        "uga,sav.t,plain,\n"
        ",sav.t,no country,\n"),
    3: ("d1", "FINDEXSeries.csv", ""),
    4: ("d1", "other.csv", "A B,A-B,c\n1,2,3\n"),
    5: ("d1", "notes.txt", "delivery notes\n"),
    6: ("d1", "FINDEXData.CSV", "x\n1\n"),
    7: ("d1", "old/FINDEXData.csv", "x\n1\n"),
    8: ("d2", "FINDEXData.csv",
        "Country Code,Country Name,Indicator Code,Indicator Name,2011,2014\n"
        "UGA,Uganda,acc.t,Account,1,2\n"),
    9: ("d2", "FINDEXCountry.csv",
        "Country Code,Short Name,Region,Income Group\n"),
    10: ("d2", "short.csv", "a,b,c\n1\n1,2,3,4\n"),
}


@pytest.fixture()
def zone(spark):
    files = spark.createDataFrame(
        [
            (fid, d, n, len(t.encode()), datetime(2026, 2, fid, 12, 0))
            for fid, (d, n, t) in FILES.items()
        ],
        "file_id long, delivery string, file_name string, size_bytes long, modified_at timestamp",
    )
    lines = spark.createDataFrame(
        [
            (fid, i + 1, line)
            for fid, (_, _, t) in FILES.items()
            for i, line in enumerate(t.split("\n")[:-1] if t else [])
        ],
        "file_id long, line_no int, line string",
    )
    return files, lines


@pytest.fixture()
def folder(scratch):
    """The same files on storage, one folder per delivery."""
    for delivery, name, text in FILES.values():
        path = os.path.join(scratch.removeprefix("file:"), delivery, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write(text)
    return scratch


def python_records(text):
    return list(csv.reader(io.StringIO(text, newline="")))


def test_discover_files(spark, zone):
    files, _ = zone
    got = sorted(r.file_id for r in landing.discover_files(files).collect())
    assert got == [1, 2, 3, 4, 8, 9, 10]


def test_fetch_latest_deliveries(spark, zone):
    files, _ = zone
    got = {r.file_name: r.file_id for r in landing.fetch_latest_deliveries(files).collect()}
    assert got["FINDEXData.csv"] == 8
    assert got["FINDEXData.CSV"] == 6
    assert "old/FINDEXData.csv" not in got


@pytest.mark.parametrize("block_lines", [1, 2, 3, 1 << 16])
def test_records_match_python_csv(spark, zone, block_lines):
    _, lines = zone
    records = landing.parse_records(lines, block_lines=block_lines)
    fields = records.select("file_id", "record", landing.split_fields(F.col("text"), empty_as_null=False).alias("f"))
    got = {(r.file_id, r.record): r.f for r in fields.collect()}
    expected = {
        (fid, i): rec
        for fid, (_, _, text) in FILES.items()
        for i, rec in enumerate(python_records(text), 1)
    }
    assert got == expected


def test_scan_csv_pads_and_cuts(spark, zone):
    files, lines = zone
    headers, data = landing.parse_landing(lines)
    out = {(r.file_id, r.record_no): r.fields for r in landing.scan_csv(files, headers, data).collect()}
    assert out[(10, 1)] == ["1", None, None]
    assert out[(10, 2)] == ["1", "2", "3"]
    assert out[(2, 1)] == ["ken", "acc.t", 'Multi-line note,\n second line with "quotes"', None]
    assert out[(1, 1)][7] == 'revised, see "notes"'
    assert not [k for k in out if k[0] == 9]
    assert not [k for k in out if k[0] in (5, 6, 7)]


def test_header_census(spark, zone):
    files, lines = zone
    headers, _ = landing.parse_landing(lines)
    census = landing.header_census(files, headers)
    cols = [r.column for r in census.where("file_id = 2").orderBy("position").collect()]
    assert cols == ["CountryCode", "SeriesCode", "DESCRIPTION", ""]
    last = census.where("file_id = 1").orderBy("position").collect()[-1]
    assert (last.position, last.column) == (9, "Unnamed: 8")


def test_contracts_and_collisions(spark, zone):
    files, lines = zone
    from tidyspark.operators import contracts
    from tidyspark.operators.recipes import dataset_specs

    headers, _ = landing.parse_landing(lines)
    census = landing.header_census(files, headers)
    table = contracts.contract_table(spark, dataset_specs().values())
    verdicts = {r.file_id: (r.has_contract, r.missing, r.verdict)
                for r in contracts.validate_landing_contracts(files, census, table).collect()}
    assert verdicts[1] == (True, [], "ok")
    assert verdicts[3] == (True, ["indicator_name", "series_code", "topic"], "empty")
    assert verdicts[4] == (False, [], "ok")
    assert verdicts[8] == (True, ["2017"], "missing_columns")
    collisions = [tuple(r) for r in contracts.header_collisions(census).collect()]
    assert collisions == [(4, "a_b", ["A B", "A-B"])]
    checks = contracts.check_required_columns(files, census, table)
    assert checks.where("file_id = 3 AND present").count() == 0
    assert checks.where("file_id = 8 AND NOT present").select("required").collect()[0][0] == "2017"


def test_infer_column_types(spark, zone):
    files, lines = zone
    headers, data = landing.parse_landing(lines)
    types = {(r.file_id, r.column): r.data_type for r in landing.infer_column_types(files, headers, data).collect()}
    assert types[(1, "2011")] == "double"
    assert types[(1, "2014")] == "string"
    assert types[(1, "Unnamed: 8")] == "string"
    assert types[(4, "c")] == "int"


def test_header_variants(spark, zone):
    from tidyspark.operators import contracts

    files, lines = zone
    headers, _ = landing.parse_landing(lines)
    got = {(r.file_name, tuple(r.layout)): (r.deliveries, r.first_seen.day, r.last_seen.day)
           for r in contracts.header_variants(files, headers).collect()}
    assert got[("FINDEXData.csv", tuple(FILES[8][2].split("\n")[0].split(",")))] == (1, 8, 8)
    assert len([k for k in got if k[0] == "FINDEXData.csv"]) == 2
    assert not [k for k in got if k[0] == "FINDEXSeries.csv"]


@pytest.mark.parametrize("probe", [1, 2, 64])
def test_headers_from_first_lines_match_full_parse(spark, zone, probe):
    _, lines = zone
    # A header with a quoted line break, made up for the test: with a small
    # probe it is still open and the file is parsed in full.
    extra = spark.createDataFrame(
        [(11, 1, 'a,"b'), (11, 2, 'c",d'), (11, 3, "1,2,3"), (12, 1, "only,header")],
        "file_id long, line_no int, line string",
    )
    all_lines = lines.unionByName(extra)
    got = {r.file_id: r.header for r in landing.parse_headers(all_lines, probe=probe).collect()}
    full = landing.parse_records(all_lines).where("record = 1").select(
        "file_id", landing.split_fields(F.col("text"), empty_as_null=False).alias("h")
    )
    assert got == {r.file_id: r.h for r in full.collect()}
    assert got[11] == ["a", "b\nc", "d"]


def test_delivery_changes(spark):
    from tidyspark.operators.deliveries import delivery_changes

    # Three made-up deliveries of one file: columns reordered, one row
    # revised, one repeated, one removed.
    texts = {
        1: ("d1", "a,b\n1,x\n2,y\n3,z\n"),
        2: ("d2", "b,a\nx,1\ny,2\ny,2\nw,4\n"),
        3: ("d3", "a,b,Unnamed: 2\n1,x,\n2,y,\n"),
    }
    files = spark.createDataFrame(
        [(fid, d, "F.csv", len(t), datetime(2026, 1, fid)) for fid, (d, t) in texts.items()],
        "file_id long, delivery string, file_name string, size_bytes long, modified_at timestamp",
    )
    lines = spark.createDataFrame(
        [(fid, i + 1, line) for fid, (_, t) in texts.items() for i, line in enumerate(t.split("\n")[:-1])],
        "file_id long, line_no int, line string",
    )
    headers, data = landing.parse_landing(lines)
    got = {(r.previous_delivery, r.delivery): (r.previous_rows, r.rows, r.added, r.removed, r.unchanged)
           for r in delivery_changes(files, headers, data).collect()}
    assert got == {("d1", "d2"): (3, 4, 2, 1, 2), ("d2", "d3"): (4, 2, 0, 2, 2)}


def _zone(spark, texts):
    files = [(i, "d1", name, len(text), datetime(2026, 1, 1)) for i, (name, text) in enumerate(texts.items())]
    lines = [(i, n, x) for i, text in enumerate(texts.values()) if text for n, x in enumerate(text.split("\n"), 1)]
    return (
        spark.createDataFrame(files, "file_id long, delivery string, file_name string, size_bytes long, modified_at timestamp"),
        spark.createDataFrame(lines, "file_id long, line_no int, line string"),
    )


@pytest.mark.parametrize("block", [1, 2, 3, 1 << 16])
def test_stray_quotes_are_text_as_in_the_csv_module(spark, block):
    r = random.Random(8)
    texts = ['a,b\n5" pipe,1\n"x, ""y""\nz",2\n,"q" tail\nlast,"']
    texts += ["h\n" + "".join(r.choice('ab"",,\n"') for _ in range(r.randint(1, 60))) + "z" for _ in range(150)]
    rows = [(i, n, x) for i, text in enumerate(texts) for n, x in enumerate(text.split("\n"), 1)]
    records = landing.parse_records(spark.createDataFrame(rows, "file_id long, line_no int, line string"), block)
    fields = records.select("file_id", "record", landing.split_fields(F.col("text"), empty_as_null=False).alias("f")).collect()
    for i, text in enumerate(texts):
        found = [x["f"] for x in sorted((x for x in fields if x["file_id"] == i), key=lambda x: x["record"])]
        want = [x or [""] for x in csv.reader(io.StringIO(text, newline=""))]
        assert found == want, text


def test_raw_table_matches_columns_by_name(spark):
    files, lines = _zone(spark, {
        "FINDEXData.csv": "Country Code,2011,Unnamed: 2\n007,1,x\nK07,..,",
        "FINDEXData-00001.csv": '2011, country-code ,Note\n2.5,UGA,5" pipe\n',
        "FINDEXData-x.csv": "Country Code\nno",
    })
    rows = landing.raw_records(files, *landing.parse_landing(lines), "FINDEXData")
    assert rows.columns == ["delivery", "source_file", "2011", "country_code", "note"]
    found = {r["country_code"]: (r["source_file"], r["2011"], r["note"]) for r in rows.where("country_code is not null").collect()}
    assert found == {
        "007": ("FINDEXData.csv", 1.0, None),
        "K07": ("FINDEXData.csv", None, None),
        "UGA": ("FINDEXData-00001.csv", 2.5, '5" pipe'),
    }


def _served(spark, report, root):
    rows = {r.dataset: tuple(r) for r in report.collect()}
    stored = {name: sorted(map(str, load_dataset(spark, root, name).collect())) for name in rows}
    assert all(len(stored[name]) == row[3] for name, row in rows.items())
    return rows, stored


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_files_on_storage_equal_the_tables(spark, zone, folder):
    by_name = lambda files: sorted((r.delivery, r.file_name, r.size_bytes) for r in files.collect())
    assert by_name(storage.delivered_files(spark, folder)) == by_name(zone[0])
