"""Pack token ids of whole documents into rows of equal length for training.

Documents are cut into pieces of at most a row's length, and pieces go, longest
first, into the row that they fill best. A tree over the free lengths finds
that row in a few steps. Every task packs its own documents, so nothing is
shuffled, and no id is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.piece_bpe import encoder, share_model
from tidyspark.llm.text import slices

ROW_LENGTH = 2048
#: Ids that a task gathers before it packs them; rows left open at that point stay partly empty.
GATHERED = 4_000_000


class FreeRows:
    """Rows by free length, with a segment tree that says which lengths occur."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        self._add(free, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the row with the least free length of at least ``size``, and that length."""
        at = size + self.leaves
        if not self.counts[at]:
            while at > 1 and (at & 1 or not self.counts[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.counts[2 * at] else 2 * at + 1
        free = at - self.leaves
        self._add(free, -1)
        return self.rows[free].pop(), free

    def _add(self, free: int, n: int) -> None:
        at = free + self.leaves
        while at:
            self.counts[at] += n
            at >>= 1


def pack(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Best-fit decreasing: the pieces of each row, for pieces of 1 to ``length`` ids."""
    free, rows = FreeRows(length), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        found = free.take(size)
        row, left = found or (len(rows), length)
        if found is None:
            rows.append([])
        rows[row].append(piece)
        if left > size:
            free.put(row, left - size)
    return rows


def packed_rows(ids: np.ndarray, sizes: np.ndarray, doc_ids: list, length: int) -> dict[str, list]:
    """The columns of ``pack_documents`` for documents whose ids stand in a row."""
    cuts = -(-sizes // length)
    doc = np.repeat(np.arange(len(sizes)), cuts)
    part = np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    starts = (np.cumsum(sizes) - sizes)[doc] + part * length
    lengths = np.minimum(sizes[doc] - part * length, length)
    out: dict[str, list] = {"doc_ids": [], "parts": [], "ends": [], "ids": [], "positions": []}
    count = np.arange(length, dtype="<u2")
    for pieces in pack(lengths, length):
        row, places, at = np.zeros(length, "<u2"), np.zeros(length, "<u2"), 0
        ends = []
        for p in pieces:
            n = int(lengths[p])
            row[at : at + n] = ids[starts[p] : starts[p] + n]
            places[at : at + n] = count[:n]
            at += n
            ends.append(at)
        out["doc_ids"].append([doc_ids[doc[p]] for p in pieces])
        out["parts"].append(part[pieces].tolist())
        out["ends"].append(ends)
        out["ids"].append(row.tobytes())
        out["positions"].append(places.tobytes())
    return out


def pack_documents(docs: DataFrame, model_file: str, length: int = ROW_LENGTH) -> DataFrame:
    """Encode every whole text and pack all ids into rows of ``length``.

    Per row: doc_ids and parts (which piece of the document, from 0) of its
    segments, ends (their cumulative lengths), ids and positions (``length``
    unsigned 16-bit little-endian numbers each). Positions start anew with each
    segment; behind the last one both are 0. A null text counts as empty and
    is packed as its begin and end ids. The vocabulary must fit 16 bits.
    """
    name = share_model(docs, model_file)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_ids array<{kind}>, parts array<int>, ends array<int>, ids binary, positions binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(name)
        ids, sizes, doc_ids, held = [], [], [], 0

        def rows() -> pa.RecordBatch:
            columns = packed_rows(np.concatenate(ids), np.concatenate(sizes), doc_ids, length)
            types = {"doc_ids": pa.list_(id_type), "parts": pa.list_(pa.int32()), "ends": pa.list_(pa.int32()), "ids": pa.binary(), "positions": pa.binary()}
            return pa.RecordBatch.from_arrays([pa.array(columns[k], t) for k, t in types.items()], list(types))

        for batch in slices(batches):
            id_type = batch.schema.field("doc_id").type
            found, lengths = coder.encode([x or "" for x in batch.column("text").to_pylist()])
            ids.append(found.astype("<u2"))
            sizes.append(lengths)
            doc_ids += batch.column("doc_id").to_pylist()
            held += len(found)
            if held >= GATHERED:
                yield rows()
                ids, sizes, doc_ids, held = [], [], [], 0
        if doc_ids:
            yield rows()

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)
