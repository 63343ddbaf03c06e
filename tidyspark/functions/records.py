"""Rendering rows as JSON records for API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.functions.names import q
from tidyspark.functions.nulls import SENTINEL, sentinels_to_null


def to_json_records(df: DataFrame, sentinel: str | None = SENTINEL) -> DataFrame:
    """One ``record`` column per row: a JSON object of column name -> value.

    Members follow the column order; nulls (and the sentinel, when given) are
    written as JSON null rather than dropped.
    """
    if sentinel is not None:
        df = sentinels_to_null(df, (sentinel,))
    record = F.to_json(F.struct(*[q(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(record.alias("record"))
