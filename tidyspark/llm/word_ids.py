"""Token ids of texts from a ``tokenizers`` file, encoding each distinct word once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles

#: Distinct words that a task holds before it drops those that did not recur, and ids for each of them.
KEPT_WORDS, WORD_IDS = 1_000_000, 16
#: Characters that some regular expression engine takes for white space, and control characters.
_BLANK = r"\s\x00-\x20\x7f-\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u206f\u3000\ufeff"
_ODD_SPACE = re.compile(f" (?:[{_BLANK}]|$)")
_WORD_START = re.compile(f"(?= [^{_BLANK}])")
_SINGLE_SPACE = re.compile(f"(?<! )(?= [^{_BLANK}])")


def plain_words(text: str) -> list[str]:
    """The text cut at spaces and line breaks, for a vocabulary that drops white space."""
    return text.replace("\n", " ").split(" ")


def spaced_words(text: str) -> list[str]:
    """The text cut so that each part, with a space before it, is encoded by itself.

    For byte-level vocabularies: there a token holds a space only at its start,
    or white space alone. A space before other white space therefore stays
    within its part.
    """
    text = f" {text}"
    if _ODD_SPACE.search(text) is None:
        return text.split(" ")[1:]
    return [part[1:] for part in _WORD_START.split(text) if part]


def single_spaced_words(text: str) -> list[str]:
    """The text cut only at spaces that stand alone, where a word starts in every vocabulary that sets off words by spaces."""
    text = f" {text}"
    if _ODD_SPACE.search(text) is None:
        return text.split(" ")[1:]
    return [part[1:] for part in _SINGLE_SPACE.split(text) if part]


class Numbers(dict):
    """Numbers words from 0 in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordIds:
    """Words and their ids under one or several vocabularies; each word is encoded once while it is kept."""

    def __init__(self, *encoders: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], kept: int = KEPT_WORDS):
        """An encoder returns the ids of all words in a row, and how many each word has."""
        self.encoders, self.kept = encoders, kept
        self.clear()

    def clear(self) -> None:
        self.known = Numbers()
        self.recurs = np.zeros(0, bool)
        self.starts = [np.zeros(1, np.int64) for _ in self.encoders]
        self.ids = [np.empty(0, np.int32) for _ in self.encoders]

    def forget(self) -> None:
        """Keep only words that were met again since the last time; most words of a large corpus are not."""
        kept = np.flatnonzero(self.recurs)
        words = list(self.known)
        tables = [take_lists(starts, ids, kept) for starts, ids in zip(self.starts, self.ids)]
        self.clear()
        if len(kept) > self.kept // 2 or max(len(ids) for _, ids in tables) > self.kept * WORD_IDS // 2:
            return
        self.known.update(zip(map(words.__getitem__, kept.tolist()), range(len(kept))))
        self.recurs = np.zeros(len(kept), bool)
        self.starts, self.ids = map(list, zip(*tables))

    def look_up(self, words: list[str], counts: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vocabulary, the ids of all words in a row, and how many each text has; texts have ``counts`` words."""
        if len(self.known) > self.kept or max(map(len, self.ids)) > self.kept * WORD_IDS:
            self.forget()
        before = len(self.known)
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        self.recurs[at[at < before]] = True
        new = list(islice(self.known, before, None))
        self.recurs = np.r_[self.recurs, np.zeros(len(new), bool)]
        texts = np.r_[0, np.cumsum(counts, dtype=np.int64)]
        out = []
        for i, encode in enumerate(self.encoders):
            if new:
                ids, sizes = encode(new)
                self.ids[i] = np.r_[self.ids[i], ids]
                self.starts[i] = np.r_[self.starts[i], self.starts[i][-1] + np.cumsum(sizes)]
            ends, ids = take_lists(self.starts[i], self.ids[i], at)
            out.append((ids, np.diff(ends[texts])))
        return out


def take_lists(starts: np.ndarray, values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists at places ``at``: where each starts (and the end), and their values in a row."""
    if not len(at):
        return np.zeros(1, np.int64), values[:0]
    found = pa.LargeListArray.from_arrays(starts, values).take(pa.array(at))
    return found.offsets.to_numpy(), found.values.to_numpy()


class TextIds:
    """Encodes texts word by word."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], words: Callable[[str], list[str]]):
        self.encode_words, self.words = encode, words
        self.table = WordIds(encode)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        return self.table.look_up(*cut(texts, self.words))[0]


def cut(texts: list[str], words: Callable[[str], list[str]]) -> tuple[list[str], list[int]]:
    """The words of all texts in a row, and how many each text has."""
    found: list[str] = []
    counts = []
    for text in texts:
        own = words(text)
        counts.append(len(own))
        found += own
    return found, counts


_encoders: dict[tuple[str, bool], TextIds] = {}


def word_encoder(name: str, spaced: bool) -> TextIds:
    """This worker's encoder for a ``tokenizers`` file sent out by ``share_model``.

    ``spaced`` is for byte-level vocabularies: texts are encoded with a space in
    front, and strings of special tokens count as plain text.
    """
    if (name, spaced) not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(SparkFiles.get(name))
        tokenizer.encode_special_tokens = spaced
        lead = " " if spaced else ""

        def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            found = [e.ids for e in tokenizer.encode_batch_fast([lead + w for w in words], add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum())), sizes

        _encoders[name, spaced] = TextIds(encode, spaced_words if spaced else plain_words)
    return _encoders[name, spaced]
