"""Pack all documents of a corpus into as few sequences of token ids as possible.

Every text is encoded once and stored as pieces. The table of piece lengths,
which has at most one row per length, is all that the packing plan needs. Each
piece then finds its place by its length and its number among the pieces of
that length. The numbers come from counts per task, so that lengths shared by
very many pieces are numbered by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.llm.configurations import plan, slots
from tidyspark.llm.piece_bpe import share_model
from tidyspark.llm.stored import stored
from tidyspark.llm.text import slices
from tidyspark.llm.word_ids import word_encoder

#: Counts per task and length that are sent to all tasks; a larger table is joined.
BROADCAST_ROWS = 1_000_000


def encode_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """The ids of every whole text and ``end_id``, cut into pieces of at most ``capacity`` ids.

    Beside doc_id, piece, start, length and ids it tells the task (``part``) and
    the number of the piece among those of its task and length (``nth``). Both
    hold only for rows that are stored.
    """
    name = share_model(docs, tokenizer_file)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(name, spaced=False)
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in slices(batches):
            ids, sizes = encoder.encode([x or "" for x in batch.column("text").to_pylist()])
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
            sizes = sizes + 1
            cuts = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), cuts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            lengths = np.minimum(sizes[doc] - piece * capacity, capacity)
            order = np.argsort(lengths, kind="stable")
            counts = np.bincount(lengths, minlength=capacity + 1)
            nth = np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(seen, counts)
            seen += counts
            packed = pa.Array.from_buffers(
                pa.binary(), len(lengths), [None, pa.py_buffer((np.r_[0, np.cumsum(lengths)] * 4).astype(np.int32)), pa.py_buffer(ids)]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * capacity),
                    pa.array(lengths), packed, pa.array(np.full(len(doc), part), pa.int32()), pa.array(nth),
                ],
                ["doc_id", "piece", "start", "length", "ids", "part", "nth"],
            )

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary, part int, nth long"
    )


def pack_corpus(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` ids.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the
    document before it), length, ids (BINARY, unsigned 32-bit little-endian),
    sequence_id and offset (its place there, without gaps from 0). Only
    documents longer than a sequence are cut. A null text counts as empty and
    takes one place, for its end id. Repeated rows are packed as often as they
    occur; other columns of ``docs`` are ignored.
    """
    pieces = stored(encode_pieces(docs, tokenizer_file, capacity, end_id), "pieces")
    tally = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in tally.groupBy("length").agg(F.sum("n")).collect():  # at most one row per length
        counts[length] = n
    places = slots(plan(counts, capacity), capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        sequence, offset = places.place(lengths.to_numpy(), numbers.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = tally.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    if tally.count() <= BROADCAST_ROWS:
        first = F.broadcast(first)
    numbered = pieces.join(first, ["part", "length"]).withColumn("place", place("length", F.col("first") + F.col("nth")))
    return numbered.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")


def piece_digests(packed: DataFrame) -> DataFrame:
    """The packing without its ids, which a checksum stands for."""
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
