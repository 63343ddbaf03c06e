"""Year-range queries over a cleaned dataset: filter, sort, page.

These serve the page endpoint.  Filters compare integers and reach the
Parquet scan; a page is a top-k (``TakeOrderedAndProject`` with an offset),
so each partition keeps at most ``cursor + limit + 1`` rows and only those
are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.functions.names import q
from tidyspark.functions.nulls import SENTINEL, sentinels_to_null
from tidyspark.operators.ordering import asc_last, with_global_position
from tidyspark.sources.datasets import dataset_path

MAX_LIMIT = 100


def filter_year_range(
    df: DataFrame, start: int | None = None, end: int | None = None, column: str = "year"
) -> DataFrame:
    """Keep rows with ``start <= year <= end``; a None or 0 bound is absent.

    With any bound present, rows with a null year drop; reversed bounds give
    no rows.
    """
    if start:
        df = df.where(q(column) >= F.lit(int(start)))
    if end:
        df = df.where(q(column) <= F.lit(int(end)))
    return df


def year_order(tie_break: Sequence[str], column: str = "year"):
    """Year ascending with missing years last, then the tie-break columns."""
    return asc_last([column, *[c for c in tie_break if c != column]])


def sort_by_year(df: DataFrame, tie_break: Sequence[str], column: str = "year") -> DataFrame:
    """Order by year (nulls last), then ``tie_break``, all ascending."""
    return df.orderBy(*year_order(tie_break, column))


def check_page(cursor: int, limit: int) -> None:
    if cursor is None or cursor < 0:
        raise ValueError("cursor must be >= 0")
    if limit is None or not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}")


def number_rows(df: DataFrame, order, start: int, name: str = "position") -> DataFrame:
    """Number an already bounded result (a page) in ``order`` from ``start``."""
    w = Window.orderBy(*order)
    return df.select(
        (F.row_number().over(w) + F.lit(start - 1)).cast("long").alias(name),
        *[q(c) for c in df.columns],
    )


def page_rows(
    df: DataFrame, tie_break: Sequence[str], cursor: int = 0, limit: int = 10,
    column: str = "year",
) -> DataFrame:
    """Rows ``[cursor, cursor + limit)`` of the year order, with 0-based ``position``."""
    check_page(cursor, limit)
    order = year_order(tie_break, column)
    page = df.orderBy(*order).offset(cursor).limit(limit)
    return number_rows(page, order, cursor)


def sort_with_position(df: DataFrame, tie_break: Sequence[str], start: int = 1,
                       column: str = "year") -> DataFrame:
    """Every row with its place in the year order (``position`` from ``start``)."""
    return with_global_position(df, year_order(tie_break, column), "position", start)


def query_page(
    df: DataFrame,
    dataset: str,
    tie_break: Sequence[str],
    start: int | None = None,
    end: int | None = None,
    cursor: int = 0,
    limit: int = 10,
    sentinel: str | None = SENTINEL,
) -> DataFrame:
    """One page of a stored dataset as a single row.

    ``(dataset, cursor, next_cursor, records)``: sentinel text is read as
    null, the year range is applied, rows are sorted by year (nulls last)
    then ``tie_break``, and ``records`` holds rows ``[cursor, cursor+limit)``.
    ``next_cursor`` is ``cursor + limit`` when more rows follow, found by
    taking one row beyond the page instead of counting the whole result.
    """
    dataset_path("/", dataset)
    check_page(cursor, limit)
    if "year" not in df.columns:
        raise ValueError(f"dataset {dataset!r} has no year column")
    if sentinel is not None:
        df = sentinels_to_null(df, (sentinel,))
    df = filter_year_range(df, start, end)
    order = year_order(tie_break)
    window = df.orderBy(*order).offset(cursor).limit(limit + 1)
    return as_page(number_rows(window, order, 1, "_pos"), dataset, cursor, limit)


def as_page(window: DataFrame, dataset: str, cursor: int, limit: int) -> DataFrame:
    """The page row of up to ``limit + 1`` rows ordered by ``_pos``; the last only tells that more follow."""
    columns = [c for c in window.columns if c != "_pos"]
    rows = window.agg(
        F.sort_array(F.collect_list(F.struct("_pos", *[q(c) for c in columns]))).alias("_rows"),
        F.count("*").alias("_n"),
    )
    records = F.transform(
        F.slice("_rows", 1, limit), lambda r: F.struct(*[r[c].alias(c) for c in columns])
    )
    return rows.select(
        F.lit(dataset).alias("dataset"),
        F.lit(cursor).cast("int").alias("cursor"),
        F.when(F.col("_n") > limit, F.lit(cursor + limit)).cast("int").alias("next_cursor"),
        records.alias("records"),
    )


def page_through(
    df: DataFrame,
    tie_break: Sequence[str],
    start: int | None = None,
    end: int | None = None,
    limit: int = MAX_LIMIT,
    sentinel: str | None = SENTINEL,
) -> DataFrame:
    """Every record a client gets by following ``next_cursor`` from cursor 0.

    Page ``k`` holds positions ``[k*limit, (k+1)*limit)`` of the same order
    ``query_page`` uses, so the whole walk is computed at once from global
    positions instead of one top-k per page: ``(page, position, columns...)``.
    """
    check_page(0, limit)
    if sentinel is not None:
        df = sentinels_to_null(df, (sentinel,))
    df = filter_year_range(df, start, end)
    positioned = with_global_position(df, year_order(tie_break), "position", 0)
    return positioned.select(
        F.floor(F.col("position") / limit).cast("int").alias("page"),
        "position",
        *[q(c) for c in df.columns],
    )


def preview_rows(df: DataFrame, first: str, n: int = 5) -> DataFrame:
    """First ``n`` rows ordered by ``first`` then every other column, nulls last.

    Ordering by every column makes the preview repeatable.  ``position``
    counts from 1.
    """
    order = asc_last([first, *[c for c in df.columns if c != first]])
    top = df.orderBy(*order).limit(n)
    numbered = number_rows(top, order, 1)
    return numbered.select(F.col("position").cast("int").alias("position"), *[q(c) for c in df.columns])
