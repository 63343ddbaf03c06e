"""Changes between consecutive deliveries of the same file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.functions.names import is_unnamed_col, normalize_name_col
from tidyspark.sources.landing import discover_files, fit_width

# Stand-in for a missing value inside a record key, so records with nulls
# compare equal to themselves.
_NULL = "\u0000"


def record_keys(headers: DataFrame, data: DataFrame) -> DataFrame:
    """Each data record as a column-order-free key: ``(file_id, key)``.

    The key is the record's ``(normalized header, value)`` pairs sorted by
    name, leaving out placeholder columns, so the same row delivered with
    its columns in another order has the same key.  Short records are padded
    first, so missing and empty values at the end are the same.
    """
    names = headers.select("file_id", "header")
    keyed = data.join(names, "file_id").select(
        "file_id",
        F.arrays_zip(
            F.transform("header", lambda h: normalize_name_col(h)).alias("name"),
            F.transform("header", lambda h: is_unnamed_col(h)).alias("unnamed"),
            F.transform(fit_width(F.col("fields"), F.size("header")), lambda v: F.coalesce(v, F.lit(_NULL))).alias("value"),
        ).alias("_z"),
    )
    pairs = F.filter("_z", lambda z: ~z["unnamed"] & z["name"].isNotNull())
    return keyed.select(
        "file_id",
        F.array_sort(F.transform(pairs, lambda z: F.struct(z["name"].alias("name"), z["value"].alias("value")))).alias("key"),
    )


def delivery_changes(files: DataFrame, headers: DataFrame, data: DataFrame) -> DataFrame:
    """Rows added, removed and unchanged between each file and its previous copy.

    Copies of a file name are ordered by ``modified_at``, then ``file_id``;
    each copy after the first is compared with the one before it.  Records
    compare as multisets of column-order-free keys, so repeated rows count
    as often as they occur.  ``(file_name, previous_delivery, delivery,
    previous_rows, rows, added, removed, unchanged)``.

    Record counts are aggregated per file and key before the comparison
    (partial aggregation absorbs repeated rows), and the comparison is a
    shuffle join on the key, which spreads evenly.
    """
    copies = discover_files(files).where(F.col("size_bytes") > 0).join(
        files.select("file_id", "modified_at"), "file_id"
    )
    order = Window.partitionBy("file_name").orderBy("modified_at", "file_id")
    # One row per file: small.
    pairs = copies.select(
        "file_id", "file_name", "delivery",
        F.lag("file_id").over(order).alias("previous_id"),
        F.lag("delivery").over(order).alias("previous_delivery"),
    ).where(F.col("previous_id").isNotNull())
    counts = record_keys(headers, data).groupBy("file_id", "key").agg(F.count(F.lit(1)).alias("n"))
    current = counts.join(pairs.select("file_id", F.col("file_id").alias("pair")), "file_id").select(
        "pair", "key", F.col("n").alias("cur")
    )
    previous = counts.join(
        pairs.select(F.col("previous_id").alias("file_id"), F.col("file_id").alias("pair")), "file_id"
    ).select("pair", "key", F.col("n").alias("prev"))
    both = current.join(previous, ["pair", "key"], "full_outer").select(
        "pair", F.coalesce("cur", F.lit(0)).alias("cur"), F.coalesce("prev", F.lit(0)).alias("prev")
    )
    per_pair = both.groupBy("pair").agg(
        F.sum("prev").alias("previous_rows"),
        F.sum("cur").alias("rows"),
        F.sum(F.greatest(F.col("cur") - F.col("prev"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("prev") - F.col("cur"), F.lit(0))).alias("removed"),
        F.sum(F.least("cur", "prev")).alias("unchanged"),
    )
    result = pairs.join(per_pair, pairs["file_id"] == per_pair["pair"], "left")
    return result.select(
        "file_name", "previous_delivery", "delivery",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("previous_rows", "rows", "added", "removed", "unchanged")],
    )
