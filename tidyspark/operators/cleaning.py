"""Row and column steps shared by the cleaning recipes.

Every step is a narrow transformation (projection, filter or ``Expand``), so
a recipe runs in one stage with no shuffle and keeps its filters next to the
scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tidyspark.functions.names import normalize_name, q
from tidyspark.functions.text import upper_code


def missing_columns(columns: Iterable[str], required: Iterable[str]) -> list[str]:
    """Required names absent from ``columns``, both compared after normalization.

    A subset test: extra columns and order do not matter.  Sorted ascending.
    """
    have = {normalize_name(c) for c in columns}
    return sorted({normalize_name(r) for r in required} - have)


class MissingColumnsError(ValueError):
    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__(f"missing required columns: {', '.join(self.missing)}")


def check_required_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` naming the gaps."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise MissingColumnsError(missing)
    return df


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions) if conditions else F.lit(True)


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions) if conditions else F.lit(False)


def null_key_condition(keys: Sequence[str]) -> Column:
    """True when any of ``keys`` is null."""
    return _any([q(k).isNull() for k in keys])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any listed key is null; empty or blank keys stay.

    Written as ``isNotNull`` conjunctions so Parquet receives the filter.
    """
    return df.where(_all([q(k).isNotNull() for k in keys]))


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def missing_value(df: DataFrame, name: str) -> Column:
    """True for a null cell, or NaN in a floating-point column."""
    c = q(name)
    return (c.isNull() | F.isnan(c)) if _is_floating(df, name) else c.isNull()


def incomplete_condition(df: DataFrame, columns: Sequence[str], how: str = "any") -> Column:
    """True for rows to drop: any (``how='any'``) or all (``'all'``) cells missing."""
    tests = [missing_value(df, c) for c in columns]
    if how == "any":
        return _any(tests)
    if how == "all":
        return _all(tests)
    raise ValueError("how must be 'any' or 'all'")


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str], how: str = "any") -> DataFrame:
    """Drop a wide row if any (or all) of ``columns`` is null or NaN."""
    return df.where(~incomplete_condition(df, columns, how))


def year_columns(columns: Iterable[str], prefix: str = "") -> list[str]:
    """Columns named ``prefix`` followed by ASCII digits only, in input order."""
    pattern = re.compile("^" + re.escape(prefix) + "[0-9]+$")
    return [c for c in columns if pattern.match(c)]


def year_of(name: str, prefix: str = "") -> int:
    return int(name[len(prefix):])


def select_year_columns(df: DataFrame, ids: Sequence[str], prefix: str = "") -> DataFrame:
    """Keep the id columns, then every year column, in input order."""
    return df.select(*[q(c) for c in ids], *[q(c) for c in year_columns(df.columns, prefix)])


def unpivot_years(
    df: DataFrame,
    ids: Sequence[str],
    years: Sequence[str],
    prefix: str = "",
    id_names: Sequence[str] | None = None,
) -> DataFrame:
    """Wide to long: one ``(ids..., year INT, value DOUBLE)`` row per year column.

    Nulls and NaN are kept.  Year columns are read as DOUBLE first
    (``try_cast``), so integer and decimal years combine and non-numeric
    text counts as missing.  Plans as a single ``Expand``.
    """
    id_names = list(id_names or ids)
    wide = df.select(
        *[q(c).alias(n) for c, n in zip(ids, id_names)],
        *[q(y).try_cast("double").alias(str(year_of(y, prefix))) for y in years],
    )
    long = wide.unpivot(
        [q(n) for n in id_names], [q(str(year_of(y, prefix))) for y in years], "year", "value"
    )
    return long.select(*[q(n) for n in id_names], F.col("year").cast("int").alias("year"), "value")


def upper_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Upper-case code columns in one projection, without trimming."""
    return df.withColumns({c: upper_code(q(c)) for c in columns})
