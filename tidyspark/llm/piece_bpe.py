"""Byte-pair encoding with a SentencePiece model, as vectorised merge rounds.

A text becomes ``▁`` plus the text with spaces as ``▁``. No piece holds a
``▁`` behind another character, so words merge independently; each distinct
word is encoded once and kept. New words are encoded together: their symbols
stand in one flat array, each round finds the best pair of every word, merges
its occurrences from the left, and closes the gaps, until no pair is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.text import slices
from tidyspark.llm.word_ids import WordIds, cut

SPACE = "▁"
NO_PAIR = np.int32(2**31 - 1)
#: Distinct words that a task holds before it drops those that did not recur.
KEPT_WORDS = 250_000
#: New words encoded at a time; their arrays then fit a processor's cache.
STEP = 8_000


@dataclass
class PieceTables:
    """A model's vocabulary as arrays."""

    symbol: np.ndarray  # code point -> its symbol, or -1 (then its UTF-8 bytes are the symbols)
    pairs: np.ndarray  # left symbol * 2**20 + right symbol, ascending
    merged: np.ndarray  # the symbol of each pair joined
    rank: np.ndarray  # merge order by symbol; pieces of equal score have equal ranks
    tied: np.ndarray  # by rank: whether several pieces have it
    first_byte: int  # id of byte 0
    bos: int
    eos: int
    text: np.ndarray  # bytes of all pieces in a row, by id
    text_ends: np.ndarray


def load_tables(model_file: str) -> PieceTables:
    """Read a model of type BPE with byte fallback, dummy prefix and no other normalisation."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    count = len(model)
    names = [model.id_to_piece(i) for i in range(count)]
    first_byte = names.index("<0x00>")
    plain = {
        name: i
        for i, name in enumerate(names)
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    }
    if any(re.search(f"[^{SPACE}]{SPACE}", name) for name in plain):
        raise ValueError("a piece goes beyond one word")
    for name in list(plain):  # characters that occur in pieces only
        for char in name:
            plain.setdefault(char, max(count, len(names) + len(plain)))
    symbol = np.full(0x110000, -1, np.int32)
    for name, i in plain.items():
        if len(name) == 1:
            symbol[ord(name)] = i
    scores = {i: -model.get_score(i) if i < count else 0.0 for i in plain.values()}
    order = {score: r for r, score in enumerate(sorted(set(scores.values())))}
    rank = np.full(max(plain.values()) + 1, NO_PAIR, np.int32)
    joined = {}
    tally = np.zeros(len(order), np.int64)
    for name, i in plain.items():
        rank[i] = order[scores[i]]
        tally[rank[i]] += len(name) > 1
        for cut in range(1, len(name)):
            left, right = plain.get(name[:cut]), plain.get(name[cut:])
            if left is not None and right is not None:
                joined[left << 20 | right] = i
    pairs = np.array(sorted(joined), np.int64)
    out = [
        bytes([i - first_byte]) if model.is_byte(i)
        else b"" if model.is_control(i)
        else names[i].replace(SPACE, " ").encode()
        for i in range(count)
    ]
    return PieceTables(
        symbol, pairs, np.array([joined[k] for k in pairs.tolist()], np.int32), rank, tally > 1,
        first_byte, model.bos_id(), model.eos_id(),
        np.frombuffer(b"".join(out), np.uint8), np.cumsum([0, *map(len, out)]),
    )


def take_spans(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[start : start + length]`` of all spans in a row."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]


def first_symbols(t: PieceTables, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all words as symbols, and each symbol's word; unknown characters as bytes."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    word = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) for w in words])
    symbols = t.symbol[codes]
    unknown = np.flatnonzero(symbols < 0)
    if not len(unknown):
        return symbols, word
    raw = [chr(c).encode() for c in codes[unknown].tolist()]
    width = np.ones(len(codes), np.int64)
    width[unknown] = [len(b) for b in raw]
    symbols, word = np.repeat(symbols, width), np.repeat(word, width)
    symbols[symbols < 0] = np.frombuffer(b"".join(raw), np.uint8).astype(np.int32) + t.first_byte
    return symbols, word


def pair_ranks(t: PieceTables, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    key = left.astype(np.int64) << 20 | right
    at = np.minimum(np.searchsorted(t.pairs, key), len(t.pairs) - 1)
    joined = np.where(t.pairs[at] == key, t.merged[at], -1)
    return np.where(joined >= 0, t.rank[joined], NO_PAIR), joined


def merge_words(t: PieceTables, words: list[str], one_by_one: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and how many each has. Words are given with their ``▁``.

    A round merges all occurrences of a word's best pair at once. That equals
    merging one at a time unless a merge makes a better pair; such words are
    done again ``one_by_one``.
    """
    symbols, word = first_symbols(t, words)
    rank = np.full(len(symbols), NO_PAIR)
    joined = np.full(len(symbols), -1, np.int32)
    stale = np.arange(len(symbols))
    last = np.full(len(words), -1, np.int64)
    again: set[int] = set()
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        stale = stale[stale < len(symbols) - 1]
        stale = stale[word[stale] == word[stale + 1]]
        rank[stale], joined[stale] = pair_ranks(t, symbols[stale], symbols[stale + 1])
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        best = np.minimum.reduceat(rank, starts)
        owner = word[starts]
        sizes = np.diff(np.r_[starts, len(word)])
        if not one_by_one:
            again.update(owner[best < last[owner]].tolist())
        last[owner] = best
        best = np.repeat(best, sizes)
        open_ = best < NO_PAIR
        if not open_.all():  # words without a pair are done
            done.append((word[~open_], symbols[~open_]))
            word, symbols, rank, joined, best = (x[open_] for x in (word, symbols, rank, joined, best))
            if not len(word):
                break
        at = np.flatnonzero(rank == best)
        fresh = np.r_[True, word[at[1:]] != word[at[:-1]]]
        if one_by_one:
            at = at[fresh]
        else:
            at = at[fresh | ~t.tied[best[at]]]
            run = np.r_[True, np.diff(at) != 1]  # of aaa only the left aa merges
            since = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[since % 2 == 0]
        symbols[at] = joined[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        rank[at] = NO_PAIR
        place = np.cumsum(keep) - 1
        now = place[at]
        word, symbols, rank, joined = (x[keep] for x in (word, symbols, rank, joined))
        changed = np.zeros(len(symbols), bool)
        changed[now] = changed[np.maximum(now - 1, 0)] = True
        stale = np.flatnonzero(changed)
        rank[stale] = NO_PAIR
    owners = np.concatenate([w for w, _ in done]) if done else np.empty(0, np.int64)
    ids = np.concatenate([s for _, s in done]) if done else np.empty(0, np.int32)
    if again:
        redo = np.array(sorted(again))
        kept = ~np.isin(owners, redo)
        more, sizes = merge_words(t, [words[i] for i in redo.tolist()], one_by_one=True)
        owners, ids = np.r_[owners[kept], np.repeat(redo, sizes)], np.r_[ids[kept], more]
    return ids[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(words))


def piece_words(text: str) -> list[str]:
    """The text cut at spaces; of several in a row, all but the first belong to the word behind them."""
    text = text.replace(SPACE, " ")
    if not text:
        return []
    return re.findall(" ( *[^ ]*)", f" {text}") if "  " in text or text[:1] == " " else text.split(" ")


class Encoder:
    """Encodes and decodes texts in batches and keeps words that recur."""

    def __init__(self, tables: PieceTables):
        self.t = tables
        self.table = WordIds(self.encode_words, kept=KEPT_WORDS)
        run, _ = merge_words(tables, [SPACE * 64])
        #: Long runs of spaces start with this piece over and over.
        self.space_piece = int(run[0])
        self.space_width = int(np.diff(tables.text_ends)[self.space_piece])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has; each word lacks the space before it."""
        lead = np.zeros(len(words), np.int64)
        whole = list(words)
        for i, w in enumerate(words):
            if w[:1] == " ":
                spaces = len(w) - len(w.lstrip(" "))
                lead[i] = max(0, spaces - 2 * self.space_width) // self.space_width
                whole[i] = w[lead[i] * self.space_width :].replace(" ", SPACE)
        parts = [merge_words(self.t, [SPACE + w for w in whole[i : i + STEP]]) for i in range(0, len(whole), STEP)]
        flat, sizes = (np.concatenate(x) for x in zip(*parts))
        if lead.any():
            flat = np.insert(flat, np.repeat(np.cumsum(sizes) - sizes, lead), self.space_piece)
            sizes = sizes + lead
        return flat, sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, with begin and end ids, and how many each text has."""
        body, sizes = self.table.look_up(*cut(texts, piece_words))[0]
        sizes = sizes + 2
        out = np.empty(len(body) + 2 * len(texts), np.uint32)
        inner = np.ones(len(out), bool)
        stops = np.cumsum(sizes)
        out[stops - sizes], out[stops - 1] = self.t.bos, self.t.eos
        inner[stops - sizes] = inner[stops - 1] = False
        out[inner] = body
        return out, sizes

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The text of each run of ids, without the space that encoding puts in front."""
        widths = np.diff(self.t.text_ends)[ids]
        data = take_spans(self.t.text, self.t.text_ends[ids], widths).tobytes()
        ends = np.r_[0, np.cumsum(widths)][np.r_[0, np.cumsum(sizes)]].tolist()
        return [data[a:b].removeprefix(b" ").decode(errors="replace") for a, b in zip(ends, ends[1:])]


_encoders: dict[str, Encoder] = {}


def encoder(model_name: str) -> Encoder:
    """This worker's encoder for a model that ``share_model`` has sent out."""
    if model_name not in _encoders:
        _encoders[model_name] = Encoder(load_tables(SparkFiles.get(model_name)))
    return _encoders[model_name]


def share_model(docs: DataFrame, model_file: str) -> str:
    """Send the model file (under a megabyte) to all executors; returns the name to open it by."""
    docs.sparkSession.sparkContext.addFile(model_file)
    return model_file.rstrip("/").rsplit("/", 1)[-1]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per row of ``docs``: doc_id, ids (BINARY, unsigned 32-bit
    little-endian, begin and end ids included) and decoded (STRING). A null
    text counts as empty: two ids and an empty decoded text. Other columns of
    ``docs`` are ignored; repeated rows give repeated results.
    """
    name = share_model(docs, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(name)
        for batch in slices(batches):
            ids, sizes = coder.encode([x or "" for x in batch.column("text").to_pylist()])
            ends = np.r_[0, np.cumsum(sizes)]
            packed = pa.Array.from_buffers(
                pa.binary(), len(sizes), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
            )
            decoded = pa.array(coder.decode(ids, sizes), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed, decoded], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, ids binary, decoded string"
    )


def token_digests(encoded: DataFrame) -> DataFrame:
    """Number of ids, and digests of ids and decoded text, to compare encodings without storing them."""
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
