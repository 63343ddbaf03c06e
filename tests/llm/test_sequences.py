"""Packing a corpus into sequences, against the tokenizer library and the rules of packing."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidyspark.llm import configurations, sequences
from tidyspark.llm.word_ids import WordIds, plain_words, single_spaced_words, spaced_words

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None, "", " ", "a", "one two  three\n\nfour", "one two  three\n\nfour", "ΑΣ ΣΑΣ É é \x85x\x1cy", "<|endoftext|> end",
    "世界 " * 40, "word " * 500, "x" * 3000, "12 345, don't!", *[f"row {i} " * (i % 23) for i in range(150)],
]


def check_packing(rows, capacity):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_ids_places_and_pieces(make, monkeypatch):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    docs = make(TEXTS).repartition(5).withColumnRenamed("lang", "piece")
    for limit in (10**6, 0):  # the counts are sent to all tasks, or joined
        monkeypatch.setattr(sequences, "BROADCAST_ROWS", limit)
        rows = sequences.pack_corpus(docs, TOKENIZER, capacity=64).collect()
        used = check_packing(rows, 64)
        total = sum(r.length for r in rows)
        assert used <= -(-total // 64) + 2
        found = defaultdict(list)
        for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
            assert r.start == sum(map(len, found[r.doc_id])) and r.piece == len(found[r.doc_id])
            found[r.doc_id].append(np.frombuffer(r.ids, "<u4").tolist())
            assert len(found[r.doc_id][-1]) == r.length
        for i, text in enumerate(TEXTS, 1):
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
            assert [x for piece in found[i] for x in piece] == ids
            assert [len(piece) for piece in found[i][:-1]] == [64] * (len(found[i]) - 1)


def test_repeated_rows_and_empty_table(make):
    docs = make([(1, "same text"), (1, "same text"), (None, "no id")])
    rows = sequences.piece_digests(sequences.pack_corpus(docs, TOKENIZER)).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "1", "None"]
    assert check_packing(rows, 4096) == 1
    assert sequences.pack_corpus(docs.limit(0), TOKENIZER).count() == 0


@pytest.mark.parametrize("capacity", [1, 7, 100, 1000])
def test_plan_places_every_piece_once(capacity):
    rng = np.random.default_rng(capacity)
    counts = rng.integers(0, 40, capacity + 1) * (rng.random(capacity + 1) < 0.5)
    counts[0] = 0
    places = configurations.slots(configurations.plan(counts, capacity), capacity)
    lengths = np.repeat(np.arange(capacity + 1), counts)
    numbers = np.concatenate([np.arange(n) for n in counts])
    if not len(lengths):
        return
    sequence, offset = places.place(lengths, numbers)
    used = np.zeros((sequence.max() + 1, capacity), int)
    for s, o, n in zip(sequence, offset, lengths):
        used[s, o : o + n] += 1
    assert used.max() == 1 and used.sum() == lengths.sum()
    assert (np.diff(used, axis=1) <= 0).all()  # no gaps


def test_plan_beats_best_fit_on_long_pieces():
    """Pieces of 51, 27, 26 and 23 of 100 places: best fit alone wastes room, configurations do not."""
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = 6000, 6000, 6000, 12000
    used = sum(n for n, _ in configurations.plan(counts, 100))
    alone = defaultdict(list)
    configurations.fill_gaps(counts.copy(), 100, alone)
    assert used < sum(n for groups in alone.values() for n, _ in groups)


def test_words_join_to_the_text():
    for text in ("a  b", " lead", "tail ", "a \n b\n c", "\t", "", "a b"):
        assert " " + " ".join(spaced_words(text)) == f" {text}"
        assert " ".join(plain_words(text)) == text.replace("\n", " ")
        assert " " + " ".join(single_spaced_words(text)) == f" {text}"


def test_word_table_drops_words_that_do_not_recur():
    def encode(words):
        seen.extend(words)
        return np.concatenate([np.frombuffer(w.encode(), np.uint8) for w in words]).astype(np.int32), np.array([len(w) for w in words])

    seen, table = [], WordIds(encode, kept=100)
    for i in range(0, 2000, 20):
        words = ["often", *(f"once{k}" for k in range(i, i + 20)), "often"]
        [(ids, sizes)] = table.look_up(words, [1, 21])
        assert bytes(ids.astype(np.uint8)).decode() == "".join(words) and sizes.tolist() == [5, len("".join(words)) - 5]
        assert len(table.known) <= 100 + 21
    assert seen.count("often") == 1 and len(seen) == 2001
