"""Encoding, packing, languages, quality, mixing and secrets, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidyspark.llm import language, packing, piece_bpe, quality_rules, secrets, source_mix, trusted_model

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD = [None, "", " ", "a\tb\nc\r\n", "  two  spaces  ", "▁x", "Ⅷ½é🎉 漢字仮名", "x" * 3000, " " * 75 + "the end", "<s> </s>"]


def test_pieces_match_the_library(make):
    sentencepiece = pytest.importorskip("sentencepiece")
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    r = random.Random(1)
    texts = ODD + ["".join(r.choice("ingthe  oatrsé▁\n.AZ0") for _ in range(r.randint(1, 90))) for _ in range(300)]
    for row in piece_bpe.encode_documents(make(texts), MODEL).collect():
        ids = library.encode(texts[row["doc_id"] - 1] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids)


def test_packing_keeps_every_id_once(make):
    texts = ODD + [f"document {i} " * (i * 7) for i in range(40)]
    docs = make(texts)
    whole = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in piece_bpe.encode_documents(docs, MODEL).collect()}
    pieces = {}
    for row in packing.pack_documents(docs, MODEL, length=128).collect():
        ids, positions = np.frombuffer(row["ids"], "<u2"), np.frombuffer(row["positions"], "<u2")
        assert len(ids) == len(positions) == 128
        for doc, part, start, end in zip(row["doc_ids"], row["parts"], [0, *row["ends"]], row["ends"]):
            assert positions[start:end].tolist() == list(range(end - start))
            pieces[doc, part] = ids[start:end].tolist()
    joined = {doc: [] for doc in whole}
    for (doc, _), ids in sorted(pieces.items()):
        joined[doc] += ids
    assert joined == whole


def test_packing_fills_the_tightest_row():
    sizes = np.random.default_rng(2).integers(1, 65, 500)
    free, want = [], []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        fitting = [(left, i) for i, left in enumerate(free) if left >= sizes[piece]]
        row = min(fitting)[1] if fitting else len(free)
        if not fitting:
            free.append(64)
            want.append(0)
        free[row] -= sizes[piece]
        want[row] += sizes[piece]
    assert sorted(sizes[r].sum() for r in packing.pack(sizes, 64)) == sorted(want)


def test_languages_are_told_apart(make):
    r = random.Random(3)
    syllables = {"aa": ["the", "ing", "wh", "tion", "er"], "bb": ["sch", "ung", "keit", "ä", "pf"]}
    texts = {k: [" ".join("".join(r.choices(v, k=3)) for _ in range(40)) for _ in range(60)] for k, v in syllables.items()}
    docs = make(texts["aa"], lang="aa").union(make([(100 + i, t) for i, t in enumerate(texts["bb"])], lang="bb"))
    docs = docs.union(make([(900, None), (901, ""), (902, "123 !"), (903, "x")], lang=None))
    found = {x["doc_id"]: x for x in language.identify_languages(docs).collect()}
    assert all(found[x["doc_id"]]["lang_pred"] == x["lang"] for x in docs.where("lang is not null").collect())
    assert [found[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    assert found[903]["lang_pred"] in syllables and all(0 <= x["score"] <= 1 for x in found.values())
    assert {x["lang_pred"] for x in language.identify_languages(make(["some text"], lang=None)).collect()} == {"und"}


def test_quality_figures_match_plain_counting(make):
    r = random.Random(4)
    texts = ODD + ["\n".join(" ".join(r.choice("ab c# Dd !! e|".split()) for _ in range(r.randint(0, 9))) for _ in range(9)) for _ in range(60)]
    for row in quality_rules.judge_quality(make(texts)).collect():
        text = texts[row["doc_id"] - 1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == want
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_votes_single_out_junk_without_labels(make):
    r = random.Random(5)
    clean = [" ".join(f"{r.choice('abcdefg')}{r.choice(['nder', 'thing', 'ing'])}{r.choice('klmnop')}" for _ in range(60)) for _ in range(40)]
    junk = [" ".join(f"{w}###" for w in t.split()) for t in clean[:5]]
    kept = {x["doc_id"] for x in quality_rules.keep_good(make(clean + junk)).collect()}
    assert kept == set(range(1, 41))


def test_trusted_model_prefers_text_like_the_trusted(make):
    r = random.Random(6)
    clean = [" ".join(r.choice(["the", "water", "under", "bridge", "runs", "slowly"]) for _ in range(80)) + "." for _ in range(60)]
    docs = make([*clean, "QX%% ZZ## " * 50, None, ""])
    trusted = docs.where("doc_id <= 30")
    found = {x["doc_id"]: x["kept"] for x in trusted_model.score_documents(docs, trusted, MODEL).collect()}
    assert not found.pop(61) and all(found.values())
    assert all(x["kept"] for x in trusted_model.score_documents(docs, trusted.where("false"), MODEL).collect())


@pytest.mark.parametrize("frequent", [0, 20, 1 << 21])
def test_weights_add_up_to_smoothed_bigram_probabilities(make, monkeypatch, frequent):
    sentencepiece = pytest.importorskip("sentencepiece")
    monkeypatch.setattr(trusted_model, "FREQUENT", frequent)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    encode = lambda text: library.encode(" ".join((text or "").lower().split()), add_bos=True, add_eos=True)
    r = random.Random(8)
    invent = lambda letters: [" ".join(r.choices(letters, range(1, len(letters) + 1), k=r.randint(1, 12))) for _ in range(60)]
    trusted, others = invent("abcdefghij"), [*invent("efghijklM"), "x\n\ty", "", None]

    def discounts(counts):
        n = [0, *(max(1, sum(c == k for c in counts)) for k in range(1, 5))]
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *(min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), 0.9 * k) for k in (1, 2, 3))]

    pairs, holders = Counter(), {}
    for i, text in enumerate(trusted):
        ids = encode(text)
        pairs.update(zip(ids, ids[1:]))
        for pair in zip(ids, ids[1:]):
            holders.setdefault(pair, set()).add(i)
    preceding = Counter(second for _, second in pairs)
    high, low, total = discounts(pairs.values()), discounts(preceding.values()), len(pairs)
    unseen = sum(low[min(c, 3)] for c in preceding.values()) / total / len(library)

    def probability(second, first, forget=False):
        own = unseen + (preceding[second] - low[min(preceding[second], 3)]) / total
        after = {b: n for (a, b), n in pairs.items() if a == first}
        if not after:
            return own
        n = 0 if forget and len(holders.get((first, second), ())) == 1 else after.get(second, 0)
        return (n - high[min(n, 3)] + sum(high[min(k, 3)] for k in after.values()) * own) / sum(after.values())

    assert sum(probability(i, encode("a")[1]) for i in range(len(library))) == pytest.approx(1)
    counts = trusted_model.count_pairs(make(trusted), MODEL)
    for row in trusted_model.add_weights(make(others), counts, MODEL).collect():
        ids = encode(others[row["doc_id"] - 1])
        steps = list(zip(ids, ids[1:])) if len(ids) > 2 else []
        assert row["pieces"] == len(steps)
        assert row["all"] == pytest.approx(sum(np.log(probability(b, a)) for a, b in steps), abs=1e-4)
        assert row["others"] == pytest.approx(sum(np.log(probability(b, a, forget=True)) for a, b in steps), abs=1e-4)


def test_trusted_model_reads_whole_words(make):
    """Garbled words with a usual ending, and text without spaces that is garbled but for its last character, are dropped."""
    # All texts are made up for the test, the garbled ones deliberately.
    r = random.Random(9)
    word = lambda: "".join(r.choices(["ba", "de", "lo", "mi", "ru", "san"], k=3)) + "ting"
    run = lambda: "".join(r.choices(["山川", "田中", "東京", "大学", "学生"], k=20)) + "。"
    spaced = [" ".join(word() for _ in range(60)) for _ in range(60)]
    unspaced = ["\n".join(run() for _ in range(10)) for _ in range(60)]
    garbled = " ".join("".join(r.choices("xqzkvwjp", k=7)) + "ting" for _ in range(60))
    mixed = "\n".join("".join(chr(r.randrange(0x5000, 0x9000)) for _ in range(40)) + "。" for _ in range(10))
    docs = make([*spaced, garbled], lang="en").union(make([(100 + i, t) for i, t in enumerate([*unspaced, mixed])], lang="ja"))
    trusted = docs.where("doc_id <= 40 or doc_id between 100 and 139")
    found = {x["doc_id"]: x["kept"] for x in trusted_model.score_documents(docs, trusted, MODEL).collect()}
    assert {i for i, kept in found.items() if not kept} == {61, 160}


def test_mix_meets_targets(spark):
    sizes = {"a": [50] * 40, "b": [3, 900, 20] * 30, "c": [10] * 5, None: [7] * 300, "e": [0, 0]}
    rows = [(1000 * i + j, s, n) for i, (s, own) in enumerate(sizes.items()) for j, n in enumerate(own)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    again = {r["doc_id"]: r["taken"] for r in mixed.collect()}
    total = {s: sum(v) for s, v in sizes.items()}
    left, weights, want = float(sum(total.values())), dict(zip(["a", "b", "c", "e", None], [5, 2, 1, 5, 2])), {}
    while weights:  # hand out by weight; who is full leaves, and the rest share again
        level = left / sum(weights.values())
        full = [s for s, w in weights.items() if level * w >= 3 * total[s]] or list(weights)
        for s in full:
            want[s] = min(3.0 * total[s], level * weights.pop(s))
        left = sum(total.values()) - sum(want.values())
    for s in sizes:
        own = [r for r in mixed.collect() if r["source"] == s]
        assert own[0]["target"] == pytest.approx(want[s])
        assert sum(r["taken"] for r in own) == pytest.approx(want[s], abs=0.51)
        assert all(0 <= r["taken"] <= 3 * r["size"] and r["taken"] == again[r["doc_id"]] for r in own)


def test_blocks_go_to_shards_by_highest_quotient(spark):
    sizes = {0: [6400, 6100, 5900, 7003, 6555], 1: [3, 2], 2: [900] * 7}
    targets = {0: 20_000.4, 1: 10.0, 2: 2_048.0}
    rows = [(s, i, n, sum(own), targets[s]) for s, own in sizes.items() for i, n in enumerate(own)]
    shards = spark.createDataFrame(rows, "source_no int, shard long, words long, source_size long, target double")
    found = {(r["source_no"], r["shard"]): r["quota"] for r in source_mix.shard_quotas(shards).collect()}
    for s, own in sizes.items():
        blocks = [0] * len(own)
        first = lambda: max(range(len(own)), key=lambda i: (own[i] / (2 * blocks[i] + 1), -i))
        for _ in range(int(targets[s]) // 32):
            blocks[first()] += 1
        want = [32 * b for b in blocks]
        want[first()] += round(targets[s]) % 32
        assert [found[s, i] for i in range(len(own))] == want


def test_mixed_rows_are_whole_documents(make):
    """Also where a quota ends inside one: it is taken if that is nearer to the quota."""
    docs = make([f" one two\tthree {i}\n" * (4 + i) for i in range(30)] + [None, ""]).union(make([(99, "a b c")], source=None))
    mixed = source_mix.mixed_documents(docs)
    sizes = source_mix.mix_sources(source_mix.document_sizes(docs)).collect()
    assert any(r["taken"] % r["size"] for r in sizes if r["size"])
    want = Counter({r["doc_id"]: int(r["taken"] / r["size"] + 0.5) for r in sizes if r["size"]})
    rows = {r["doc_id"]: r for r in docs.collect()}
    assert mixed.columns == docs.columns
    assert Counter(mixed.collect()) == Counter({rows[i]: n for i, n in want.items() if n})
    assert source_mix.mixed_documents(docs.limit(0)).count() == 0


def test_secrets_of_known_formats(make):
    # All credentials here are made up for the test.
    texts = [
        'x API_KEY: "abcdefgh1" y', "token=short", "AKIAABCDEFGH12345 AKIASHORT", "é " + "0123456789abcdef" * 2, None, "",
        "passwd = paſſword9", "ſecret=abcdefgh1",
    ]
    found = {r["doc_id"]: [tuple(s) for s in r["spans"] if s["kind"] != "format"] for r in secrets.find_secrets(make(texts)).collect()}
    assert found == {1: [("assign", 2, 21)], 2: [], 3: [("access", 0, 17)], 4: [("hex", 2, 34)], 5: [], 6: [], 7: [], 8: []}


def test_secret_report_counts_and_lists_spans(make):
    # The credential is made up for the test.
    row = secrets.secret_report(secrets.find_secrets(make(["x secret=abcdefgh1 " + "0123456789abcdef" * 2]))).first()
    spans = "assign:2:18,hex:19:51"
    assert row.asDict() == {
        "doc_id": 1, "n_assign": 1, "n_access": 0, "n_hex": 1, "base_sha256": hashlib.sha256(spans.encode()).hexdigest(), "spans": spans, "n_format": 0,
    }
    assert list(row.asDict())[-1] == "n_format"


def test_learned_format_finds_unlabelled_credentials(make):
    r = random.Random(7)
    code = lambda: "".join(r.choice("0123456789abcdefGHXYZklm") for _ in range(28))  # made up for the test
    texts = [f"words and more words here token = {code()} and words" for _ in range(80)]
    texts += [" ".join("-".join("".join(r.choices("aeinorstu", k=r.randint(2, 9))) for _ in range(5)) for _ in range(9)) for _ in range(80)]
    bare = [f"see {code()} there", "an ordinary-hyphenated-expression-of-the-year-2000 stands here"]
    found = {x["doc_id"]: x["spans"] for x in secrets.find_secrets(make(texts + bare)).collect()}
    assert [s["kind"] for s in found[161]] == ["format"] and not found[162]


def test_short_credentials_without_label_are_found(make):
    r = random.Random(3)
    code = lambda: "".join(r.choice("0123456789abcdefGHXYZklm") for _ in range(16))  # made up for the test
    words = lambda: " ".join("".join(r.choices("aeinorstu", k=r.randint(2, 12))) for _ in range(40))
    texts = [f"{words()} token = {code()} {words()}" for _ in range(80)]
    bare = [f"see {code()} there" for _ in range(20)]
    clean = [f"{words()} covid19 internationalisation 4987015707987599 2024-01-31 {words()}" for _ in range(20)]
    found = {x["doc_id"]: [s["kind"] for s in x["spans"]] for x in secrets.find_secrets(make(texts + bare + clean)).collect()}
    assert sum(found[i] == ["format"] for i in range(81, 101)) >= 18
    assert not any(found[i] for i in range(101, 121))


def test_empty_tables(make):
    docs = make([])
    assert piece_bpe.encode_documents(docs, MODEL).count() == packing.pack_documents(docs, MODEL).count() == 0
    assert language.identify_languages(docs).count() == quality_rules.judge_quality(docs).count() == 0
    assert secrets.find_secrets(docs).count() == trusted_model.score_documents(docs, docs, MODEL).count() == 0
    assert source_mix.mix_sources(source_mix.document_sizes(docs)).count() == 0
