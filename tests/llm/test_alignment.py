"""Token alignment against a brute-force version over the tokenizer libraries."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidyspark.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILE_A, FILE_B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def spans(widths):
    at = 0
    for w in widths:
        yield at, at + w
        at += w


def brute_force(texts):
    a_model, b_model = Tokenizer.from_file(FILE_A), sentencepiece.SentencePieceProcessor(model_file=FILE_B)
    a_model.encode_special_tokens = True
    links, out = {}, {}
    for key, text in enumerate(texts):
        a = a_model.encode(f" {text or ''}", add_special_tokens=False)
        b = b_model.encode(text or "")
        widths = [1 if b_model.is_byte(i) else len(b_model.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        if not text or "▁" in text:
            out[key], links[key] = (0, 0, 0, 0, ""), []
            continue
        sa, sb = list(spans(map(len, a.tokens))), list(spans(widths))
        links[key] = [(x, y) for x, (s, e) in zip(a.ids, sa) for y, (t, f) in zip(b, sb) if s < f and t < e]
        cuts = sorted({e for _, e in sa} & {f for _, f in sb})
        groups, start = [], 0
        for cut in cuts:
            own = [[str(i) for i, (s, e) in zip(ids, where) if start <= s and e <= cut] for ids, where in ((a.ids, sa), (b, sb))]
            groups.append("|".join(map(",".join, own)))
            start = cut
        out[key] = len(a.ids), len(b), len(groups), len(links[key]), ";".join(groups)
    counts = Counter(x for own in links.values() for x in own)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return {
        key: (*out[key][:4], sum(counts[x] == best[x[1]] for x in own), sum(counts[x] for x in own), out[key][4])
        for key, own in links.items()
    }


@pytest.fixture(scope="module")
def texts():
    random.seed(5)
    parts = ["the", " cat", "  ", "\n", "é", "世界", "🙂", "naïve", "don't", "12345", "#*$", "aaaaaaa", "<s>", "<|endoftext|>", " ", "\t"]
    made = ["".join(random.choices(parts, k=random.randint(1, 40))) for _ in range(120)]
    return [None, "", " ", "a▁b", "one two", "one two", "word " * 700, "x" * 2500, "世" * 900, *made]


@pytest.mark.parametrize("sent", [alignment.SENT_PAIRS, 40, 0])
def test_equals_brute_force(make, texts, sent, monkeypatch):
    monkeypatch.setattr(alignment, "SENT_PAIRS", sent)
    docs = make(list(enumerate(texts))).repartition(3).withColumnRenamed("lang", "pair")
    aligned = alignment.align_tokens(docs, FILE_A, FILE_B)
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in aligned.collect()}
    assert found == brute_force(texts)


def test_repeated_rows_and_empty_table(make):
    docs = make([(1, "two rows"), (1, "two rows"), (None, None)])
    rows = alignment.alignment_digests(alignment.align_tokens(docs, FILE_A, FILE_B)).collect()
    one, two, three = sorted(rows, key=lambda r: -r.n_a)
    assert one == two and one.count_sum == 2 * one.n_links and len(one.groups_sha256) == 64
    assert (three.doc_id, three.n_a, three.count_sum, three.groups_sha256) == (None, 0, 0, "")
    assert alignment.align_tokens(docs.limit(0), FILE_A, FILE_B).count() == 0


def test_reads_each_text_once(spark, make):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    docs = make(["one two", "three  four", "five"]).withColumn("text", counted("text"))
    assert alignment.align_tokens(docs, FILE_A, FILE_B).count() == 3
    assert read.value == 3
