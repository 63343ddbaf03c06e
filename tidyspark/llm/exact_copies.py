"""Exact copies, found with a Bloom filter in two passes.

Texts are equal when they agree after deleting all white space. The first pass
over the texts' hashes fills a Bloom filter that knows which of its slots were
hit by more than one row. The second pass looks every row up: a row with a slot
of its own has no copy and passes straight through; only the others are
shuffled and grouped. A full filter lets more rows into the shuffle and never
loses a copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.stored import stored
from tidyspark.llm.text import WHITE_SPACE

#: Slots of the filter; at one bit each it is 16 MB, whatever the corpus size. It is sparse up to some 20 million rows.
SLOTS = 1 << 27
LOOKUPS = 4
BLOCK = 1 << 19


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), f"{WHITE_SPACE}+", "").cast("binary"), 256)


def slots_of(digests: pd.Series, slots: int) -> np.ndarray:
    """The slots of each digest, one row per digest, from its leading hex digits."""
    heads = np.frombuffer("".join(digests.str.slice(0, 8 * LOOKUPS)).encode(), np.uint8).reshape(-1, 8)
    digits = (heads - np.where(heads >= ord("a"), ord("a") - 10, ord("0"))).astype(np.int64)
    return (digits @ (16 ** np.arange(8))).reshape(-1, LOOKUPS) % slots


def repeated_slots(digests: DataFrame, size: int) -> np.ndarray:
    """One bit per slot: set if rows hit it more than once. Tasks send each block of slots the ones they hit."""

    def hit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slots, times = np.unique(slots_of(batch["digest"], size), return_counts=True)
            cuts = np.flatnonzero(np.r_[True, np.diff(slots // BLOCK) != 0])
            once, more = np.split(slots % BLOCK, cuts[1:]), np.split(times > 1, cuts[1:])
            yield pd.DataFrame(
                {
                    "block": slots[cuts] // BLOCK,
                    "slots": [x.astype(np.uint32).tobytes() for x in once],
                    "repeated": [x.tobytes() for x in more],
                }
            )

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        hits = np.bincount(np.frombuffer(b"".join(parts["slots"]), np.uint32), minlength=BLOCK)
        again = np.bincount(
            np.frombuffer(b"".join(parts["slots"]), np.uint32)[np.frombuffer(b"".join(parts["repeated"]), bool)], minlength=BLOCK
        )
        bits = np.flatnonzero(hits + again > 1)
        return pd.DataFrame({"block": parts["block"].iloc[:1], "bits": [bits.astype(np.uint32).tobytes()]})

    parts = digests.mapInPandas(hit, "block long, slots binary, repeated binary")
    merged = parts.groupBy("block").applyInPandas(merge, "block long, bits binary")
    filter_ = np.zeros(size, bool)
    for block, bits in merged.toLocalIterator():
        filter_[block * BLOCK + np.frombuffer(bits, np.uint32)] = True
    return np.packbits(filter_)


def maybe_repeated(digest: Column, digests: DataFrame) -> Column:
    """Whether a row's digest may occur more than once in ``digests`` (a column ``digest``)."""
    size = SLOTS
    shared = digests.sparkSession.sparkContext.broadcast(repeated_slots(digests, size))

    @F.pandas_udf("boolean")
    def look_up(found: pd.Series) -> pd.Series:
        slots = slots_of(found, size)
        return pd.Series(((shared.value[slots // 8] >> (7 - slots % 8)) & 1).all(axis=1).astype(bool))

    return look_up(digest)


def find_copies(docs: DataFrame) -> DataFrame:
    """For each row: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the one with most characters stays, then the smallest
    doc_id; null and empty texts are equal. A null doc_id loses every tie.
    """
    rows = stored(
        docs.select("doc_id", F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)).alias("length"), text_digest(F.col("text")).alias("digest")),
        "copy-digests",
    )
    marked = stored(rows.withColumn("maybe", maybe_repeated(F.col("digest"), rows.select("digest"))), "copy-marks")
    single = marked.where("not maybe").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    repeated = marked.where("maybe")
    groups = stored(
        repeated.groupBy("digest").agg(
            F.max(F.struct("length", (-F.col("doc_id")).alias("least"))).alias("best"), F.count("*").alias("group_size")
        ),
        "copy-groups",
    )
    grouped = repeated.join(groups, "digest").select("doc_id", (-F.col("best.least")).alias("keep_id"), "group_size", "digest")
    return single.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in ``find_copies``.

    Rows that also share the doc_id leave one row. Rows without a copy keep
    their place and are not shuffled.
    """
    row = F.struct(*(f"`{c}`" for c in docs.columns)).alias("row")
    rows = docs.select(row, text_digest(F.col("text")).alias("digest"))
    digests = stored(rows.select("digest"), "copy-digests")
    marked = rows.withColumn("maybe", maybe_repeated(F.col("digest"), digests))
    best = F.struct(F.coalesce(F.length(F.col("row.text").cast("string")), F.lit(0)), -F.col("row.doc_id"))
    repeated = marked.where("maybe").groupBy("digest").agg(F.max_by("row", best).alias("row"))
    return marked.where("not maybe").select("row.*").unionByName(repeated.select("row.*"))
