"""Align the tokens that two tokenizers make of the same texts.

Both token rows of a text are walked like two sorted lists. One array holds
the place of all texts of a batch in both rows, and each step moves all of
them: the token that ends first gives way to the next one, or both do where
they end together. Each step yields a link between overlapping tokens for
every text, and finished texts leave the array. Long texts enter it in several
stretches, which begin where tokens of both kinds end together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.piece_bpe import encoder, piece_words, share_model
from tidyspark.llm.stored import stored
from tidyspark.llm.text import slices
from tidyspark.llm.word_ids import WordIds, cut, single_spaced_words, word_encoder

#: Bytes of a stretch of text that is walked as one.
STRETCH = 2048
#: Bytes of text, or of ids, that a task works on at a time.
SLICE = 1 << 20
#: Distinct words that a task holds before it drops those that did not recur.
KEPT_WORDS = 500_000
#: Pairs of ids whose counts are sent to all tasks, the most frequent ones; the others are joined.
SENT_PAIRS = 1 << 20
#: Different pairs that a task counts before it hands them on.
HELD_PAIRS = 4_000_000


@dataclass
class Tokens:
    """Token ids of several texts in a row, where each token ends in bytes, and the first token of each text (and the end)."""

    ids: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def walk(a: Tokens, b: Tokens, stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray]:
    """All links, as places in ``a`` and in ``b``, in order. Each text must have the same bytes in both."""
    i, j = a.rows[:-1], b.rows[:-1]
    if len(a.ids):
        goals = np.arange(stretch, a.ends[-1] + 1, stretch)
        x, y = np.searchsorted(a.ends, goals), np.searchsorted(b.ends, goals)
        while True:
            apart = a.ends[x] - b.ends[y]
            if not apart.any():
                break
            x, y = x + (apart < 0), y + (apart > 0)
        i, at = np.unique(np.r_[i, x + 1], return_index=True)
        j = np.r_[j, y + 1][at]
    stop = np.r_[i[1:], len(a.ids)]
    i, j, stop = (v[i < stop] for v in (i, j, stop))
    links_a, links_b = np.full((2, len(a.ids) + len(b.ids)), -1)
    while len(i):
        links_a[i + j], links_b[i + j] = i, j  # the sum rises with every link
        apart = a.ends[i] - b.ends[j]
        i, j = i + (apart <= 0), j + (apart >= 0)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    found = links_a >= 0
    return links_a[found], links_b[found]


class Pair:
    """Two tokenizers over batches of texts. They share a table of words, so each text is cut and looked up once."""

    def __init__(self, name_a: str, name_b: str):
        self.a, self.b = word_encoder(name_a, spaced=True), encoder(name_b)
        self.widths = token_widths(SparkFiles.get(name_a)), np.diff(self.b.t.text_ends)
        self.table = WordIds(self.a.encode_words, self.encode_pieces, kept=KEPT_WORDS)

    def encode_pieces(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A part of a text that holds several spaces in a row may be several words here."""
        return WordIds(self.b.encode_words).look_up(*cut(words, piece_words))[0]

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """The ids of each text with a space in front, by tokenizer; none for empty texts and those that a tokenizer changes."""
        found = self.table.look_up(*cut([x or "" for x in texts.to_pylist()], single_spaced_words))
        size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        whole = size > 0
        for (ids, n), widths in zip(found, self.widths):
            ends = np.r_[0, np.cumsum(widths[ids])][np.r_[0, np.cumsum(n)]]
            whole &= np.diff(ends) == size + 1
        out = []
        for (ids, n), widths in zip(found, self.widths):
            packed = ids[np.repeat(whole, n)].astype(id_type(widths))
            ends = np.r_[0, np.cumsum(np.where(whole, n, 0))] * packed.itemsize
            out.append(pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(packed)]))
        return out

    def tokens(self, batch: pa.RecordBatch) -> list[Tokens]:
        """The tokens in columns ``a`` and ``b``, as ``encode`` made them."""
        out = []
        for column, widths in zip(("a", "b"), self.widths):
            packed = batch.column(column).cast(pa.large_binary())
            _, offsets, data = packed.buffers()
            ends = np.frombuffer(offsets, np.int64)[packed.offset : packed.offset + len(packed) + 1]
            kind = id_type(widths)
            ids = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]].view(kind).astype(np.int32)
            out.append(Tokens(ids, np.cumsum(widths[ids]), (ends - ends[0]) // kind.itemsize))
        return out


def id_type(widths: np.ndarray) -> np.dtype:
    """The smallest type that holds every id of a vocabulary."""
    return np.min_scalar_type(len(widths))


def token_widths(tokenizer_file: str) -> np.ndarray:
    """Bytes of each token of a byte-level vocabulary, which writes each byte as one character."""
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab()
    widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, i in vocabulary.items():
        widths[i] = len(token)
    return widths


_pairs: dict[tuple[str, str], Pair] = {}


def tokenizer_pair(names: tuple[str, str]) -> Pair:
    if names not in _pairs:
        _pairs[names] = Pair(*names)
    return _pairs[names]


def encode_texts(docs: DataFrame, names: tuple[str, str]) -> DataFrame:
    """doc_id and the ids of both tokenizers, a and b, for each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(names)
        for batch in slices(batches, size=SLICE):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *pair.encode(batch.column("text"))], ["doc_id", "a", "b"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, a binary, b binary")


def count_links(encoded: DataFrame, names: tuple[str, str]) -> DataFrame:
    """How many links of the whole corpus join each pair of ids, as (pair, n); a pair is the first id * 2**32 + the second."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(names)
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in slices(batches, "a", SLICE):
            a, b = pair.tokens(batch)
            i, j = walk(a, b)
            new, n = np.unique(a.ids[i].astype(np.int64) << 32 | b.ids[j], return_counts=True)
            both, at = np.unique(np.r_[keys, new], return_inverse=True)
            keys, counts = both, np.bincount(at, np.r_[counts, n], len(both)).astype(np.int64)
            if len(keys) > HELD_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["pair", "n"])
                keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["pair", "n"])

    return encoded.select("a", "b").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def frequent_pairs(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The most frequent pairs in order, their counts, and the count from which on they are complete.

    They are at most ``most``: whole classes of counts between powers of two are taken from the top.
    """
    classes = counts.groupBy(F.floor(F.log2("n")).alias("k")).agg(F.count("*").alias("pairs")).orderBy(F.desc("k")).collect()
    least, taken = 2**62, 0
    for k, pairs in classes:
        taken += pairs
        if taken > most:
            break
        least = 2**k
    found = counts.where(F.col("n") >= least).select("pair", "n").toArrow().sort_by("pair")
    return found["pair"].to_numpy(), found["n"].to_numpy(), least


def group_texts(a: Tokens, b: Tokens, i: np.ndarray, j: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``, and how many it has. A group ends where tokens of both end together."""
    cut = a.ends[i] == b.ends[j]
    last_a, last_b = i[cut], j[cut]
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    at_a = np.arange(len(a.ids)) + np.repeat(np.cumsum(size_b) - size_b, size_a)
    at_b = np.arange(len(b.ids)) + np.repeat(np.cumsum(size_a), size_b)
    ids = np.empty(len(a.ids) + len(b.ids), np.int64)
    mark = np.full(len(ids), ord(","), np.uint8)
    ids[at_a], ids[at_b] = a.ids, b.ids
    mark[at_a[last_a]], mark[at_b[last_b]] = ord("|"), ord(";")
    _, offsets, data = decimal_texts(int(ids.max(initial=0)) + 1).take(pa.array(ids)).buffers()
    ends = np.frombuffer(offsets, np.int64)[: len(ids) + 1]
    flat = np.frombuffer(data or b"", np.uint8)[: ends[-1]].copy()
    flat[ends[1:] - 1] = mark
    # The mark behind a text's last group goes.
    rows = ends[a.rows + b.rows]
    keep = np.ones(len(flat), bool)
    keep[rows[1:][np.diff(rows) > 0] - 1] = False
    offsets = np.r_[0, np.cumsum(np.diff(rows) - (np.diff(rows) > 0))]
    groups = np.searchsorted(last_a, a.rows)
    texts = pa.Array.from_buffers(
        pa.large_string(), len(a.rows) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(flat[keep])]
    )
    return texts, np.diff(groups)


_decimals: dict[int, pa.Array] = {}


def decimal_texts(count: int) -> pa.Array:
    """The numbers from 0 to at least ``count`` - 1 as text with one more character each."""
    size = 1 << count.bit_length()
    if size not in _decimals:
        _decimals[size] = pa.array([b"%d," % i for i in range(size)], pa.large_binary())
    return _decimals[size]


def align_tokens(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """Align the tokens of a byte-level ``tokenizers`` file (a) and a SentencePiece model (b) in every whole text.

    Texts are encoded with a space in front. Returns one row per row of
    ``docs``: doc_id; n_a and n_b, the tokens; groups, the shortest runs of
    tokens of both kinds with the same bytes, as ``a1,a2|b1;a3|b2,b3``, and
    their number n_groups; n_links, the pairs of tokens that overlap. A pair
    of ids counts as often as links of the whole corpus join it: count_sum adds
    these counts over the text's links, and n_best is the number of its links
    whose count is the highest that their b id has. A null or empty text, and
    one that a tokenizer changes, has no tokens: zeros and an empty string.
    Repeated rows give repeated results; other columns are ignored.
    """
    names = share_model(docs, file_a), share_model(docs, file_b)
    encoded = stored(encode_texts(docs, names), "token-ids")
    counts = stored(count_links(encoded, names), "pair-counts")
    second = F.col("pair").bitwiseAND(2**32 - 1)
    best = counts.groupBy(second.alias("b")).agg(F.max("n").alias("best"))
    best_rows = best.collect()  # at most one row per id of the vocabulary
    best_of = np.zeros(max((b for b, _ in best_rows), default=0) + 1, np.int64)
    for b, n in best_rows:
        best_of[b] = n
    pairs, pair_counts, least = frequent_pairs(counts, SENT_PAIRS)
    sent = docs.sparkSession.sparkContext.broadcast((pairs, pair_counts, best_of))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizer_pair(names)
        pairs, pair_counts, best_of = sent.value
        for batch in slices(batches, "a", SLICE):
            a, b = both.tokens(batch)
            i, j = walk(a, b)
            groups, n_groups = group_texts(a, b, i, j)
            keys = a.ids[i].astype(np.int64) << 32 | b.ids[j]
            at = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1) if len(pairs) else np.zeros(len(keys), np.int64)
            known = pairs[at] == keys if len(pairs) else np.zeros(len(keys), bool)
            count = np.zeros(len(keys), np.int64)
            count[known] = pair_counts[at[known]]
            links = np.searchsorted(i, a.rows)
            total = np.r_[0, np.cumsum(count)][links]
            top = np.r_[0, np.cumsum(known & (count == best_of[b.ids[j]]))][links]
            rare = np.r_[0, np.cumsum(~known)][links]
            columns = {
                "doc_id": batch.column("doc_id"), "row": batch.column("row"), "n_a": np.diff(a.rows), "n_b": np.diff(b.rows),
                "n_groups": n_groups, "n_links": np.diff(links), "n_best": np.diff(top), "count_sum": np.diff(total),
                "groups": groups.cast(pa.string()), "rare": pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(keys[~known])),
            }
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], list(columns))

    numbers = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    aligned = encoded.withColumn("row", F.monotonically_increasing_id()).mapInArrow(run, f"doc_id {kind}, row long, {numbers}, groups string, rare array<long>")
    if counts.where(F.col("n") < least).isEmpty():
        return aligned.drop("row", "rare")
    return add_rare_links(aligned, counts.where(F.col("n") < least), best)


def add_rare_links(aligned: DataFrame, counts: DataFrame, best: DataFrame) -> DataFrame:
    """Add the counts of pairs that were not sent to the tasks."""
    aligned = stored(aligned, "aligned")
    rare = aligned.select("row", F.explode("rare").alias("pair")).join(counts, "pair")
    rare = rare.withColumn("b", F.col("pair").bitwiseAND(2**32 - 1)).join(F.broadcast(best), "b")  # one row per id of the vocabulary
    rare = rare.groupBy("row").agg(F.sum("n").alias("more"), F.count_if(F.col("n") == F.col("best")).alias("more_best"))
    more, more_best = (F.coalesce(F.col(c), F.lit(0)) for c in ("more", "more_best"))
    joined = aligned.drop("rare").join(rare, "row", "left")
    return joined.withColumns({"n_best": F.col("n_best") + more_best, "count_sum": F.col("count_sum") + more}).select(
        [c for c in aligned.columns if c not in ("row", "rare")]
    )


def alignment_digests(aligned: DataFrame) -> DataFrame:
    """The alignment with a digest in place of its groups; it is empty where a text has no tokens."""
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return aligned.select(*[c for c in aligned.columns if c != "groups"], digest.alias("groups_sha256"))
