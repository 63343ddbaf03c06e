"""Missing values: the N/A sentinel of stored datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidyspark.functions.names import q

SENTINEL = "N/A"


def _string_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}


def fill_null_strings(df: DataFrame, value: str = SENTINEL) -> DataFrame:
    """Replace nulls in string columns with ``value``; numeric nulls stay.

    Non-null text, empty or not, is unchanged; filling twice equals once.
    """
    strings = _string_columns(df)
    if not strings:
        return df
    return df.select(
        *[
            F.coalesce(q(c), F.lit(value)).alias(c) if c in strings else q(c)
            for c in df.columns
        ]
    )


def sentinels_to_null(df: DataFrame, tokens: Sequence[str] = (SENTINEL,)) -> DataFrame:
    """Read sentinel text back as missing: exact, case-sensitive matches only."""
    strings = _string_columns(df)
    if not strings:
        return df
    tokens = list(tokens)

    def restore(c: str):
        if len(tokens) == 1:
            return F.nullif(q(c), F.lit(tokens[0])).alias(c)
        return F.when(q(c).isin(tokens), F.lit(None).cast("string")).otherwise(q(c)).alias(c)

    return df.select(*[restore(c) if c in strings else q(c) for c in df.columns])
