"""Sort keys and global row positions.

A global position (the place of each row in a total order) is computed
without funnelling rows through one task: the table is range-partitioned and
sorted once, each partition counts its rows, and a row's position is the
count of rows in earlier partitions plus its place inside its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyspark.functions.names import q
from tidyspark.session import shared_dir


def asc_last(names: Sequence[str]) -> list[Column]:
    """Ascending sort keys with nulls last (Spark's default puts them first)."""
    return [q(c).asc_nulls_last() for c in names]


def sort_key_struct(names: Sequence[str]) -> Column:
    """A struct whose natural order equals ``asc_last(names)``.

    Each key is preceded by its null flag, so ``min`` of the struct finds the
    first row in that order.
    """
    parts = []
    for c in names:
        parts += [q(c).isNull().alias(f"{c}__null"), q(c).alias(c)]
    return F.struct(*parts)


_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_global_position(
    df: DataFrame, order: Sequence[Column], name: str = "position", start: int = 1
) -> DataFrame:
    """Add ``name``: each row's place in ``order``, counting from ``start``.

    The sorted table is checkpointed to the shared folder so that both the
    per-partition counts and the numbering see the same row placement, even
    if an executor is lost and work is recomputed.  Identical rows take
    consecutive positions in any order.
    """
    spark: SparkSession = df.sparkSession
    shared_dir(spark)
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.checkpoint(eager=True)
    part = F.shiftright("_mid", _LOCAL_BITS)
    counts = sorted_df.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    # One offset row per partition of the sorted table: bounded, so broadcast.
    numbered = sorted_df.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.col("_offset") + local + F.lit(start)).cast("long").alias(name),
        *[q(c) for c in df.columns],
    )
