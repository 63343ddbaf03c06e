"""Column names: quoting, normalization, placeholder columns and collisions."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNNAMED_PREFIX = "unnamed"


def q(name: str) -> Column:
    """A column by exact name, safe for dots, spaces and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def normalize_name(name: str) -> str:
    """Delivered header -> stored name: strip, lower-case, space and hyphen to '_'.

    Runs are not collapsed and other punctuation stays: ``' A - B '`` gives
    ``'a___b'`` and ``'a.b'`` stays ``'a.b'``.
    """
    return name.strip().lower().replace(" ", "_").replace("-", "_")


def normalize_name_col(c: Column) -> Column:
    """``normalize_name`` as a column expression, for header tables."""
    stripped = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.translate(F.lower(stripped), " -", "__")


def is_unnamed(name: str) -> bool:
    """True for the placeholder columns spreadsheet exports add (``Unnamed: 7``)."""
    return name.lower().startswith(UNNAMED_PREFIX)


def is_unnamed_col(c: Column) -> Column:
    return F.startswith(F.lower(c), F.lit(UNNAMED_PREFIX))


_BLANK_HEADER = re.compile(r"^_c\d+$")


def drop_unnamed_columns(df: DataFrame, blank_headers: bool = False) -> DataFrame:
    """Drop columns whose lower-cased name starts with 'unnamed'.

    With ``blank_headers=True`` also drop the ``_cN`` names Spark's CSV
    reader gives to empty headers.  Whether a column holds data plays no part.
    """
    keep = [
        c
        for c in df.columns
        if not is_unnamed(c) and not (blank_headers and _BLANK_HEADER.match(c))
    ]
    if len(keep) == len(df.columns):
        return df
    return df.select(*[q(c) for c in keep])


def name_collisions(names: Iterable[str]) -> dict[str, list[str]]:
    """Normalized names produced by two or more of ``names``, with their sources."""
    groups: dict[str, list[str]] = {}
    for name in names:
        groups.setdefault(normalize_name(name), []).append(name)
    return {k: v for k, v in groups.items() if len(v) > 1}


class HeaderCollisionError(ValueError):
    """Two or more headers normalize to the same column name."""

    def __init__(self, collisions: dict[str, list[str]]):
        self.collisions = collisions
        detail = "; ".join(f"{k!r} <- {v!r}" for k, v in sorted(collisions.items()))
        super().__init__(f"headers normalize to the same name: {detail}")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column with ``normalize_name`` in one projection.

    Names that would collide are reported up front instead of surfacing later
    as an ambiguous-reference error.  Renaming twice gives the same names.
    """
    collisions = name_collisions(df.columns)
    if collisions:
        raise HeaderCollisionError(collisions)
    new = [normalize_name(c) for c in df.columns]
    if new == df.columns:
        return df
    return df.toDF(*new)
