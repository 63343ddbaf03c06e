"""The landing zone: delivered files and their text, as tables.

A landing zone is described by two tables: ``files`` (``file_id, delivery,
file_name, size_bytes, modified_at``), one row per file of each delivery
folder, and ``lines`` (``file_id, line_no, line``), one row per physical line
of text.  This module selects the dataset files, resolves repeated
deliveries, and parses the CSV text into records and header fields.

Parsing follows RFC 4180: commas separate fields, a quote that opens a field
encloses it, a doubled quote inside quotes is one quote, and a line break
inside quotes belongs to the value, so one record may span several lines. A
quote anywhere else is plain text, like the inch mark in ``5" pipe``.

A line leaves a field open or not, depending on whether it began inside one.
Every line is therefore read both ways, and the answers are chained down the
file.  One file may hold a large share of all lines, so this is done in blocks:

1. one window pass chains the lines of each block, for both ways it may begin,
   and counts record starts;
2. a small table of one row per block chains the blocks the same way;
3. one join brings the way each block began back to the lines.

Single-line records (all but a few) are finished there; only lines of
multi-line records are grouped to be joined.  Fields are then split by a
regular expression inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.functions.names import is_unnamed_col, normalize_name_col
from tidyspark.functions.text import lenient_number

CSV_SUFFIX = ".csv"
BLOCK_LINES = 1 << 16

# One field: a quoted field (doubled quotes inside, any text behind it, open at a file's end) or a run of
# non-commas, starting at the beginning of the record or right after a comma.
FIELD_PATTERN = r'(?:^|(?<=,))("(?:[^"]++|"")*+(?:"[^,]*|$)|[^,]*)'


def discover_files(files: DataFrame, suffix: str = CSV_SUFFIX) -> DataFrame:
    """Input files of each delivery: names ending in ``suffix`` (case-sensitive), no subfolder.

    Zero-byte files are kept so that reports can name them.
    """
    selected = files.where(
        F.endswith("file_name", F.lit(suffix)) & ~F.contains("file_name", F.lit("/"))
    )
    return selected.select("file_id", "delivery", "file_name", "size_bytes")


def fetch_latest_deliveries(files: DataFrame) -> DataFrame:
    """The landing folder after repeated full downloads: the latest copy of each name.

    Files in subfolders are not copied.  Latest is the greatest
    ``modified_at``, then the greatest ``file_id``; computed as one grouped
    ``max`` of a struct, which aggregates partially before the shuffle.
    """
    top = (
        files.where(~F.contains("file_name", F.lit("/")))
        .groupBy("file_name")
        .agg(F.max(F.struct("modified_at", "file_id", "delivery", "size_bytes")).alias("_m"))
    )
    return top.select(
        "file_name",
        F.col("_m.file_id").alias("file_id"),
        F.col("_m.delivery").alias("delivery"),
        F.col("_m.size_bytes").alias("size_bytes"),
        F.col("_m.modified_at").alias("modified_at"),
    )


# Text inside quotes; the rest of a line from a field's start if it leaves a quoted field open.
_QUOTED = r'(?:[^"]++|"")*+'
_LEFT_OPEN = rf'(?:(?:"{_QUOTED}"[^,]*+|[^",][^,]*+)?+,)*+"{_QUOTED}$'
OPENS = f"^{_LEFT_OPEN}"
STAYS_OPEN = rf'^{_QUOTED}(?:$|"[^,]*+,{_LEFT_OPEN})'


def _open_before(df: DataFrame, keys: list[str], order: str, after_closed: str, after_open: str) -> DataFrame:
    """Whether a quoted field is open before each row: ``_open0`` and ``_open1``.

    ``after_closed`` and ``after_open`` tell whether one is open after the row,
    given that none or one was open before it; the two results are for groups
    that begin with none or one open.  A row for which both agree settles the
    matter; behind it only rows that always switch count.
    """
    window = Window.partitionBy(*keys).orderBy(order)
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    switch = (~F.col(after_open) & F.col(after_closed)).cast("int")
    df = df.withColumn("_switches", F.sum(switch).over(window.rowsBetween(Window.unboundedPreceding, 0)))
    settled = F.when(F.col(after_closed) == F.col(after_open), F.col(after_closed).cast("int") + F.col("_switches"))
    df = df.withColumn("_settled", settled)
    last = F.last("_settled", ignorenulls=True).over(before)
    switches = F.col("_switches") - switch
    opened = lambda begin: (F.coalesce(last, F.lit(begin)) + switches) % 2 == 1
    return df.withColumns({"_open0": opened(0), "_open1": opened(1)}).drop("_switches", "_settled")


def parse_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Group physical lines into CSV records: ``(file_id, record, text)``.

    ``record`` counts records of a file from 1 (the header is record 1);
    ``text`` is the record's lines joined with ``\\n``, without the final
    carriage return of a CRLF line end.
    """
    l = lines.select(
        "file_id", "line_no", "line",
        F.regexp_like("line", F.lit(OPENS)).alias("_after0"),
        F.regexp_like("line", F.lit(STAYS_OPEN)).alias("_after1"),
        F.floor((F.col("line_no") - 1) / F.lit(block_lines)).cast("long").alias("_block"),
    )
    l = _open_before(l, ["file_id", "_block"], "line_no", "_after0", "_after1")
    upto = Window.partitionBy("file_id", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    starts = {f"_s{i}": F.sum((~F.col(f"_open{i}")).cast("int")).over(upto) for i in (0, 1)}
    l = l.withColumns(starts)
    # One row per block: how its last line ends, for both ways it may begin.
    after = lambda i: F.when(F.col(f"_open{i}"), F.col("_after1")).otherwise(F.col("_after0"))
    blocks = l.groupBy("file_id", "_block").agg(
        F.max_by(after(0), "line_no").alias("_end0"), F.max_by(after(1), "line_no").alias("_end1"),
        F.max("_s0").alias("_b0"), F.max("_s1").alias("_b1"),
    )
    blocks = _open_before(blocks, ["file_id"], "_block", "_end0", "_end1")
    earlier = Window.partitionBy("file_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    begun = F.when(F.col("_open0"), F.col("_b1")).otherwise(F.col("_b0"))
    blocks = blocks.withColumn("_starts", begun).select(
        "file_id", "_block", F.col("_open0").alias("_entry"),
        F.coalesce(F.sum("_starts").over(earlier), F.lit(0)).alias("_starts_before"),
    )
    l = l.join(blocks, ["file_id", "_block"])
    pick = lambda name: F.when(F.col("_entry"), F.col(f"{name}1")).otherwise(F.col(f"{name}0"))
    l = l.select(
        "file_id", "line", "line_no",
        (~pick("_open") & ~F.col("_after0")).alias("_single"),
        (F.col("_starts_before") + pick("_s")).cast("long").alias("record"),
    )
    single = l.where("_single").select("file_id", "record", F.col("line").alias("text"))
    multi = (
        l.where("not _single")
        .groupBy("file_id", "record")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
        .select(
            "file_id", "record",
            F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("text"),
        )
    )
    records = single.unionByName(multi)
    return records.withColumn("text", F.regexp_replace("text", r"\r$", ""))


def split_fields(text: Column, empty_as_null: bool = True) -> Column:
    """RFC 4180 fields of one record as ARRAY<STRING>, quotes removed.

    An empty field is null unless ``empty_as_null=False``.
    """
    raw = F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = rf'(?s)^"({_QUOTED})(?:"(.*))?$'
        inner = F.concat(F.regexp_replace(F.regexp_extract(f, quoted, 1), '""', '"'), F.regexp_extract(f, quoted, 2))
        value = F.when(F.regexp_like(f, F.lit(quoted)), inner).otherwise(f)
        return F.nullif(value, F.lit("")) if empty_as_null else value

    return F.transform(raw, unquote)


HEADER_PROBE_LINES = 64


def parse_headers(lines: DataFrame, probe: int = HEADER_PROBE_LINES) -> DataFrame:
    """Header fields per file, ``(file_id, header ARRAY<STRING>)``, from the first lines only.

    Only lines ``1 .. probe + 1`` of each file are parsed, so finding headers
    does not shuffle a landing zone's whole text.  The header is complete
    when a second record starts within those lines or the file ends there;
    a file whose header is still open after ``probe`` lines (many quoted
    line breaks) is parsed in full instead.
    """
    head = lines.where(F.col("line_no") <= F.lit(probe + 1))
    records = parse_records(head)
    counts = records.groupBy("file_id").agg(F.max("record").alias("_records"))
    first = records.where(F.col("record") == 1).select("file_id", F.col("text").alias("_text"))
    last_line = head.groupBy("file_id").agg(F.max("line_no").alias("_last"))
    probed = first.join(counts, "file_id").join(last_line, "file_id")
    complete = (F.col("_records") >= 2) | (F.col("_last") <= F.lit(probe))
    quick = probed.where(complete).select(
        "file_id", split_fields(F.col("_text"), empty_as_null=False).alias("header")
    )
    open_files = probed.where(~complete).select("file_id")
    slow = (
        parse_records(lines.join(F.broadcast(open_files), "file_id"))
        .where(F.col("record") == 1)
        .select("file_id", split_fields(F.col("text"), empty_as_null=False).alias("header"))
    )
    return quick.unionByName(slow)


def parse_landing(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headers ``(file_id, header ARRAY<STRING>)`` and data records ``(file_id, record_no, fields)``.

    Header fields keep empty text as ``''``; data fields read empty as null.
    ``record_no`` counts data records from 1.  Data records are not padded
    to the header width (see ``scan_csv``).
    """
    return headers_and_data(parse_fields(lines))


def parse_fields(lines: DataFrame) -> DataFrame:
    """All records with their fields, ``(file_id, record, fields)``, to be stored and then split into headers and data."""
    return parse_records(lines).select("file_id", "record", split_fields(F.col("text"), empty_as_null=False).alias("fields"))


def headers_and_data(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    headers = records.where(F.col("record") == 1).select("file_id", F.col("fields").alias("header"))
    data = records.where(F.col("record") > 1).select(
        "file_id",
        (F.col("record") - 1).cast("int").alias("record_no"),
        F.transform("fields", lambda v: F.nullif(v, F.lit(""))).alias("fields"),
    )
    return headers, data


def fit_width(fields: Column, width: Column) -> Column:
    """Exactly ``width`` values: short records padded with nulls, long ones cut."""
    padding = F.array_repeat(F.lit(None).cast("string"), width)
    return F.slice(F.concat(fields, padding), 1, width)


def header_census(files: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per discovered file and header field: ``(file_id, delivery, file_name, position, column)``."""
    selected = discover_files(files)
    exploded = headers.select("file_id", F.posexplode("header").alias("_pos", "column"))
    return selected.join(exploded, "file_id").select(
        "file_id", "delivery", "file_name", (F.col("_pos") + 1).cast("int").alias("position"), "column"
    )


def scan_csv(files: DataFrame, headers: DataFrame, data: DataFrame) -> DataFrame:
    """Records of discovered files under their header width: ``(file_id, record_no, fields)``."""
    widths = discover_files(files).join(headers, "file_id").select(
        "file_id", F.size("header").alias("_width")
    )
    return data.join(widths, "file_id").select(
        "file_id", "record_no", fit_width(F.col("fields"), F.col("_width")).alias("fields")
    )


def raw_records(
    files: DataFrame, headers: DataFrame, data: DataFrame, dataset: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """All data records of a dataset's files as one table, columns matched by normalized header.

    A dataset comes as ``<dataset>.csv`` or in parts, ``<dataset>-<number>.csv``.
    Text stays as delivered and empty cells are null.  Columns named by digits
    are years: their cells are numbers, or null if they are none.  A file
    without a column has null there.  ``delivery`` and ``source_file`` say where
    a row came from.  With ``columns`` only these are returned, and with them
    ``modified_at`` of the file and ``record_no``, which together give the order of delivery.
    """
    name = rf"^\Q{dataset}\E(-[0-9]+)?\.csv$"
    place = [] if columns is None else ["modified_at"]
    selected = files.where(F.regexp_like("file_name", F.lit(name))).select(
        "file_id", "delivery", F.col("file_name").alias("source_file"), *place
    )
    named = headers.join(selected.select("file_id"), "file_id").select("file_id", F.transform("header", lambda h: normalize_name_col(h)).alias("_names"))
    # Column names over all layouts: a handful, in order of their first place.
    places = named.select(F.posexplode("_names").alias("_place", "_name")).where(~is_unnamed_col(F.col("_name")) & (F.col("_name") != ""))
    if columns is None:
        columns = [r["_name"] for r in places.groupBy("_name").agg(F.min("_place").alias("_place")).orderBy("_place", "_name").collect()]

    def cell(column: str) -> Column:
        text = F.get("fields", F.array_position("_names", column).cast("int") - 1)
        if column.isdigit():
            text = lenient_number(text)
        return text.alias(column)

    place += ["record_no"] if place else []
    return data.join(named, "file_id").join(selected, "file_id").select("delivery", "source_file", *place, *map(cell, columns))


INT_PATTERN = r"^[+-]?[0-9]+$"


def column_types(records: DataFrame) -> DataFrame:
    """Type each column of each file would get: integer, then long, then double, else string.

    ``records`` holds ``(file_id, fields)``.  A column is ``int`` when every
    non-empty value is an integer in the INT range, ``bigint`` when all are
    in the BIGINT range, else ``double`` when every one reads as a number,
    else ``string``.  A column with an integer beyond BIGINT stays text, since
    a double would change it, and so does an empty one.  One aggregation over all cells, partial per task:
    ``(file_id, position, data_type)`` for positions holding a value.
    """
    cells = records.select("file_id", F.posexplode("fields").alias("_pos", "v")).where(
        F.col("v").isNotNull()
    )
    whole = F.col("v").rlike(INT_PATTERN)
    is_int = whole & F.col("v").try_cast("int").isNotNull()
    is_long = whole & F.col("v").try_cast("bigint").isNotNull()
    is_double = F.col("v").try_cast("double").isNotNull() & (~whole | is_long)
    stats = cells.groupBy("file_id", (F.col("_pos") + 1).cast("int").alias("position")).agg(
        F.bool_and(is_int).alias("_int"), F.bool_and(is_long).alias("_long"), F.bool_and(is_double).alias("_double")
    )
    return stats.select(
        "file_id", "position",
        F.when(F.col("_int"), "int").when(F.col("_long"), "bigint").when(F.col("_double"), "double").otherwise("string").alias("data_type"),
    )


def infer_column_types(files: DataFrame, headers: DataFrame, data: DataFrame) -> DataFrame:
    """Inferred type of every header column of every discovered file.

    ``(file_id, delivery, file_name, position, column, data_type)``.
    """
    census = header_census(files, headers)
    types = column_types(scan_csv(files, headers, data))
    typed = census.join(types, ["file_id", "position"], "left")
    return typed.select(
        "file_id", "delivery", "file_name", "position", "column",
        F.coalesce("data_type", F.lit("string")).alias("data_type"),
    )
