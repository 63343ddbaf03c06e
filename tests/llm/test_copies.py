"""Exact copies, near copies and repeated passages against brute force, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from tidyspark.llm import exact_copies, near_copies, repeated_passages
from tidyspark.llm.links import connected_components

ODD = [None, "", " \n\t", "word", "word", " wo rd ", "É x", "a " * 300, "a " * 300]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def invented(seed=1, count=60):
    """Random texts of few distinct words, some of them edited copies of earlier ones."""
    r = random.Random(seed)
    texts = []
    for i in range(count):
        if i % 3 and texts:
            words = words_of(r.choice(texts))
            for _ in range(r.randint(0, 3)):
                words[r.randrange(len(words))] = f"edit{r.randint(0, 9)}"
            if r.random() < 0.3:
                words = words[r.randrange(20) :]
        else:
            words = [f"w{r.randint(0, 400)}" for _ in range(r.randint(70, 260))]
        texts.append(" ".join(words))
    return texts


def test_exact_copies_match_grouping_by_normalised_text(make):
    texts = [*ODD, *invented(), *invented()]
    groups = defaultdict(list)
    for i, t in enumerate(texts, 1):
        groups["".join(words_of(t))].append((-len(t or ""), i))
    got = {r["doc_id"]: r for r in exact_copies.find_copies(make(texts)).collect()}
    assert len(got) == len(texts)
    for key, group in groups.items():
        for _, i in group:
            assert (got[i]["keep_id"], got[i]["group_size"]) == (min(group)[1], len(group))
            assert got[i]["kept"] == (i == min(group)[1])
            assert got[i]["text_sha256"] == hashlib.sha256(key.encode()).hexdigest()
    kept = exact_copies.drop_copies(make(texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(g)[1] for g in groups.values())


def test_full_filter_loses_no_copy(make, monkeypatch):
    monkeypatch.setattr(exact_copies, "SLOTS", exact_copies.BLOCK)
    texts = invented() * 2
    assert exact_copies.drop_copies(make(texts)).count() == len({"".join(words_of(t)) for t in texts})


def near_by_brute_force(texts, length, percent):
    sets = {}
    for i, t in enumerate(texts, 1):
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words_of(t)]
        sets[i] = {tuple(w[j : j + length]) for j in range(max(1, len(w) - length + 1))} if w else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in range(1, a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize("block", [2_000, 4])
def test_near_copies_match_brute_force(make, monkeypatch, block):
    """Also when families are split into tiny blocks with a single shared text."""
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", block)
    monkeypatch.setattr(near_copies, "SHARED_ROWS", 20 if block > 4 else 1)
    texts = [*ODD, *invented(2, 80)]
    found = near_copies.find_near_copies(make(texts), shingle_words=3, similarity=0.85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == near_by_brute_force(texts, 3, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_shared_boilerplate_makes_no_large_group(make, monkeypatch):
    """Texts with much in common that are no near copies are compared in groups of bounded size."""
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", 20)
    monkeypatch.setattr(near_copies, "SHARED_ROWS", 1)
    sizes, run = [], GroupedData.applyInPandas

    def counted(groups, *args):
        sizes.append(groups.count().agg(F.max("count")).first()[0] or 0)
        return run(groups, *args)

    monkeypatch.setattr(GroupedData, "applyInPandas", counted)
    boilerplate = " ".join(f"b{i}" for i in range(60))
    texts = [f"{boilerplate} " + " ".join(f"t{i}x{j}" for j in range(60)) for i in range(300)]
    found = near_copies.find_near_copies(make([*texts, texts[7] + " more"])).collect()
    assert {r["doc_id"] for r in found if not r["kept"]} == {301}
    assert max(sizes) < 100


def test_many_near_texts_are_compared_together():
    """Much faster than set by set, with the same links."""
    r = np.random.default_rng(6)
    sets = [np.unique(np.concatenate([np.arange(130), r.integers(200, 10**6, r.integers(1, 30))])).astype(np.uint64) for _ in range(2_000)]
    alike = np.zeros(near_copies.VALUES, np.uint16).tobytes()
    rows = pd.DataFrame({"id": range(len(sets)), "shingles": [x.tobytes() for x in sets], "signature": alike})
    members, others = near_copies.Members(rows, 0.85, 20), np.arange(1, len(sets))
    start = time.process_time()
    found = [members.linked(0, others).tolist() for _ in range(5)]
    together = (time.process_time() - start) / 5
    start = time.process_time()
    common = [len(np.intersect1d(sets[0], x, assume_unique=True)) for x in sets[1:]]
    one_by_one = time.process_time() - start
    want = [i for i, n in enumerate(common, 1) if 100 * n >= 85 * (len(sets[0]) + len(sets[i]) - n)]
    assert 0 < len(want) < len(others) and found == [want] * 5
    assert together < one_by_one / 3


def test_signatures_within_the_distance_share_a_key():
    r = random.Random(4)
    distance = near_copies.distance_for(0.8)
    choices = near_copies.chunk_choices(distance)
    for _ in range(300):
        wrong = set(r.sample(range(near_copies.VALUES), distance))
        assert any(wrong.isdisjoint(c.tolist()) for c in choices)


def test_dropping_near_copies_keeps_columns_and_first_documents(make):
    texts = [*ODD, *invented(3)]
    docs = make(texts)
    kept = near_copies.drop_near_copies(docs)
    first = {i for i, (_, c) in near_by_brute_force(texts, 5, 80).items() if i == c}
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == first


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 91), (91, 90), (7, 7)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 90: 90, 91: 90}


def test_repeated_passages_match_brute_force(make):
    passage = " ".join(f"p{i}" for i in range(55))
    texts = [*ODD, *invented(5), passage, f"before {passage} after", f"{passage} {passage}", " ".join(passage.split()[:49])]
    seen, want = {}, {}
    for i, t in enumerate(texts, 1):
        words, gone = words_of(t), set()
        for at in range(len(words) - 49):
            if seen.setdefault(tuple(words[at : at + 50]), i) < i:
                gone.update(range(at, at + 50))
        left = " ".join(w for at, w in enumerate(words) if at not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(left.encode()).hexdigest())
    found = repeated_passages.repeat_digests(make(texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in found} == want


def test_empty_tables(make):
    docs = make([])
    assert exact_copies.find_copies(docs).count() == exact_copies.drop_copies(docs).count() == 0
    assert near_copies.find_near_copies(docs).count() == near_copies.drop_near_copies(docs).count() == 0
    assert repeated_passages.repeat_digests(docs).count() == 0


def test_null_ids_are_kept(make):
    docs = make([(None, "a b c d e f"), (1, "a b c d e f"), (None, "other words")])
    assert near_copies.drop_near_copies(docs).count() == 3
    assert exact_copies.drop_copies(docs).count() == 2
    assert repeated_passages.repeat_digests(docs).count() == 3
