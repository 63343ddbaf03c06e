"""Repeated passages: documents parsed into long factors of earlier documents.

The idea is relative Lempel-Ziv parsing: a document is read from left to right
as factors that occur in a reference, here all documents with a smaller
doc_id, whose windows of ``WINDOW`` words are indexed by hash in blocks across
the cluster. A factor counts from ``WINDOW`` words on. Since a long match may
also lie across the end of one factor, every window start near one is looked
up, so exactly the words in windows seen in an earlier document are removed.

Looking up every window of a corpus would move it several times over. Each
window therefore has an anchor, the run of ``ANCHOR`` words in it with the
smallest hash: equal windows have equal anchors, and only windows whose anchor
occurs in several documents are looked up. Texts that are the same word for
word are settled before, by one digest each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.id_filter import may_be_in
from tidyspark.llm.stored import stored
from tidyspark.llm.text import flat_bytes, hash_runs, hash_words, slices, word_spans

WINDOW, ANCHOR = 50, 10


def anchors(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window, the index of its first word and the hash of its anchor."""
    runs, at = hash_runs(words, firsts, ANCHOR)
    width = WINDOW - ANCHOR + 1
    if len(runs) < width:
        return at[:0], runs[:0]
    whole = np.flatnonzero(at[width - 1 :] - at[: len(at) - width + 1] == width - 1)
    least = runs.copy()  # minimum of ever longer stretches, up to the width
    done = 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return at[whole], least[whole]


def profile(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, digest of the words, and the distinct anchors of each document."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, rows = flat_bytes(batch.column("text"))
            starts, ends, firsts = word_spans(data, rows)
            at, least = anchors(hash_words(data, starts, ends), firsts)
            cuts = np.searchsorted(at, firsts).tolist()
            raw, rows = data.tobytes(), rows.tolist()
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(np.diff(firsts)),
                "digest": pa.array([hashlib.sha256(b" ".join(raw[a:b].split())).hexdigest() for a, b in zip(rows, rows[1:])]),
                "anchors": pa.array([np.unique(least[a:b]).view(np.int64) for a, b in zip(cuts, cuts[1:])], pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, digest string, anchors array<long>")


def windows(marked: DataFrame) -> DataFrame:
    """(window, doc_id, at) for every window with one of the document's shared ``anchors``; at is its first word."""
    kind = marked.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 20):
            data, rows = flat_bytes(batch.column("text"))
            starts, ends, firsts = word_spans(data, rows)
            words = hash_words(data, starts, ends)
            at, least = anchors(words, firsts)
            shared = batch.column("anchors").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            chosen = np.isin(least, shared)  # shared by some documents of the batch; more windows do no harm
            hashes, _ = hash_runs(words, firsts, WINDOW)
            at, hashes = at[chosen], hashes[chosen]
            row = np.searchsorted(firsts, at, "right") - 1
            columns = [pa.array(hashes.view(np.int64)), batch.column("doc_id").take(pa.array(row)), pa.array((at - firsts[row]).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["window", "doc_id", "at"])

    return marked.select("doc_id", "text", "anchors").mapInArrow(run, f"window long, doc_id {kind}, at int")


def without_factors(matched: DataFrame) -> DataFrame:
    """doc_id, n_removed and the text left after removing the words of all factors.

    ``matched`` has the whole text and ``starts``, the windows found in earlier
    documents. Factors are read off from the left: one goes on while the next
    match starts before its end.
    """
    kind = matched.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            removed, left = [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts")):
                words = text.encode().split()
                starts = np.sort(starts.values.to_numpy())
                ends = np.r_[np.flatnonzero(np.diff(starts) > WINDOW), len(starts) - 1]
                kept, done = [], 0
                for first, last in zip(np.r_[0, ends[:-1] + 1].tolist(), ends.tolist()):
                    kept += words[done : starts[first]]
                    done = int(starts[last]) + WINDOW
                kept += words[done:]
                removed.append(len(words) - len(kept))
                left.append(b" ".join(kept).decode())
            columns = [batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(left, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_removed", "kept_text"])

    return matched.select("doc_id", "text", "starts").mapInArrow(run, f"doc_id {kind}, n_removed long, kept_text string")


def find_repeats(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All documents' figures, and the texts that lost passages.

    The first table has doc_id, n_words, digest (of all words joined by a
    space) and first (whether no earlier document has the same words); the
    second doc_id, n_removed and kept_text, for first documents only. A
    document of at least ``WINDOW`` words that is not the first is removed
    whole. Null and empty texts have no words. A null doc_id comes before all
    others; rows that share a doc_id are one document's parts and never repeat
    each other.
    """
    figures = stored(profile(docs), "passage-figures")
    firsts = stored(figures.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "passage-firsts")
    figures = figures.join(firsts, "digest").withColumn("first", F.col("doc_id").eqNullSafe(F.col("first_id"))).drop("first_id")
    occurring = figures.where("first").select("doc_id", F.explode("anchors").alias("anchor"))
    shared = occurring.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    marks = occurring.join(stored(shared, "passage-anchors"), "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    marks = stored(marks, "passage-marks")
    marked = docs.select("doc_id", "text").where(may_be_in(F.col("doc_id"), marks.select("doc_id"))).join(marks, "doc_id")
    marked = stored(marked, "passage-texts")
    index = windows(marked).groupBy("window").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("window", "a")
    found = windows(marked).join(stored(index, "passage-index"), "window").where("doc_id > a")
    starts = found.groupBy("doc_id").agg(F.collect_list("at").alias("starts"))
    return figures.drop("anchors"), without_factors(marked.join(starts, "doc_id"))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the digest of the words kept, for each document."""
    figures, cleaned = find_repeats(docs)
    cut = cleaned.select("doc_id", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept"))
    gone = ~F.col("first") & (F.col("n_words") >= WINDOW)
    nothing = hashlib.sha256(b"").hexdigest()
    return figures.join(cut, "doc_id", "left").select(
        "doc_id", "n_words",
        F.when(gone, F.col("n_words")).when(F.col("first"), F.coalesce("n_removed", F.lit(0))).otherwise(0).cast("long").alias("n_removed"),
        F.when(gone, nothing).when(F.col("first"), F.coalesce("kept", "digest")).otherwise(F.col("digest")).alias("kept_sha256"),
    )
