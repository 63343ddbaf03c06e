"""A filter of fixed size for ids, so that rows without a match are not shuffled for a join."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.stored import stored

#: One bit for each hash value: 16 MB at most, whatever the number of ids.
BITS, BLOCK = 1 << 27, 1 << 15


def slot_bits(slots: DataFrame) -> np.ndarray:
    """``BITS`` bits as bytes, lowest first, set for the values of the column ``slot``."""
    found = slots.groupBy(F.floor(F.col("slot") / BLOCK).alias("block"))
    bits = np.zeros(BITS // 8, np.uint8)
    # Fetched partition by partition, a job each, so a few MB at a time.
    for block, part in found.agg(F.bitmap_construct_agg(F.col("slot") % BLOCK).alias("bits")).coalesce(4).toLocalIterator():
        bits[block * BLOCK // 8 : (block + 1) * BLOCK // 8] = np.frombuffer(part, np.uint8)
    return bits


def may_be_in(key: Column, ids: DataFrame) -> Column:
    """Whether ``key`` may be among the values of the only column of ``ids``.

    True for every id that is there and for a few others; the join behind it
    decides. Null is in no table.
    """
    slot = lambda column: F.pmod(F.xxhash64(column), F.lit(BITS))
    bits = slot_bits(ids.select(slot(F.col(ids.columns[0])).alias("slot")))
    shared = ids.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def look_up(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((shared.value[at // 8] >> (at % 8) & 1).astype(bool))

    return key.isNotNull() & look_up(slot(key))


def rows_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``ids`` (doc_id).

    The filter finds them where they stand. Only ids are joined, to tell which
    rows it lets through by mistake; while these are few, no text is shuffled.
    """
    maybe = may_be_in(F.col("doc_id"), ids)
    mistaken = stored(docs.select("doc_id").where(maybe).join(ids, "doc_id", "left_anti").distinct(), "mistaken-ids")
    return docs.where(maybe).join(mistaken, "doc_id", "left_anti")
