"""Credentials in texts: known formats, and formats learned from them.

Three patterns find credentials outright. Their values, gathered from all
documents, are the examples from which a probabilistic automaton is learned per
kind: the values form a prefix tree, and states whose continuations agree
within the Hoeffding bound are merged (the ALERGIA method). A second automaton
is learned from ordinary tokens of the same texts. Every other token is then
scored by how much better a credential automaton explains it than the ordinary
one; high scorers are further findings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.stored import stored

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: What the automata judge: unbroken tokens of the characters that credentials use, other than plain numbers.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{8,}(?![A-Za-z0-9+/_=-])")
ORDINARY = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{4,}")
#: Tokens that go from letters to digits twice may be unlabelled credentials, so they do not show what is ordinary.
UNCLEAR = re.compile(r"[A-Za-z][0-9]+[A-Za-z]+[0-9]")

#: Examples per kind that an automaton is learned from: those with the smallest hashes of all that occur.
EXAMPLES = 2_000
#: Score per character, in nats, from which a token is a finding.
LEAST_SCORE = 0.7
#: Score of the whole token, in nats, that it needs as well: a short one may fit a format by chance.
LEAST_TOTAL = 10.0
#: Tokens of this length are scored under every format, shorter ones where an example was as short.
LONG = 20
#: Automata are learned from so many characters of an example; scoring reads whole tokens.
SYMBOLS = 64


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all credentials of known formats, by start, then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def symbol(char: str) -> str:
    """The class of a character: formats differ in the kinds of characters, not in the characters."""
    if char in "0123456789":
        return "0"
    if char in "abcdef":
        return "a"
    if char in "ABCDEF":
        return "A"
    return "g" if "g" <= char <= "z" else "G" if "G" <= char <= "Z" else char


class Automaton:
    """A probabilistic automaton over character classes; ``learn`` builds it from examples."""

    def __init__(self, states: list[dict[str, tuple[float, int]]]):
        self.states = states

    @classmethod
    def learn(cls, examples: dict[str, int], alpha: float = 0.05) -> Automaton:
        """Merge the states of the examples' prefix tree that continue alike.

        A state is kept if it differs from every kept state met before it;
        otherwise it is folded into the first one that agrees.
        """
        arrivals, steps = [0], [{}]
        for text, times in sorted(examples.items()):
            at = 0
            arrivals[0] += times
            for s in map(symbol, text[:SYMBOLS]):
                if s not in steps[at]:
                    steps[at][s] = [len(steps), 0]
                    steps.append({})
                    arrivals.append(0)
                edge = steps[at][s]
                edge[1] += times
                at = edge[0]
                arrivals[at] += times
        margin = math.sqrt(0.5 * math.log(2 / alpha))

        def alike(a: int, b: int) -> bool:
            pairs = [(a, b)]
            while pairs:
                a, b = pairs.pop()
                n, m = arrivals[a], arrivals[b]
                bound = margin * (1 / math.sqrt(n) + 1 / math.sqrt(m))
                stop = [(k - sum(c for _, c in steps[x].values())) / k for x, k in ((a, n), (b, m))]
                if abs(stop[0] - stop[1]) > bound:
                    return False
                for s in steps[a].keys() | steps[b].keys():
                    to, n1 = steps[a].get(s, (None, 0))
                    other, n2 = steps[b].get(s, (None, 0))
                    if abs(n1 / n - n2 / m) > bound:
                        return False
                    if to is not None and other is not None:
                        pairs.append((to, other))
            return True

        def fold(a: int, b: int) -> None:
            pairs = [(a, b)]
            while pairs:
                a, b = pairs.pop()
                arrivals[a] += arrivals[b]
                for s, (to, n) in steps[b].items():
                    if s in steps[a]:
                        steps[a][s][1] += n
                        pairs.append((steps[a][s][0], to))
                    else:
                        steps[a][s] = [to, n]

        kept, border = [0], [(0, s) for s in sorted(steps[0])]
        while border:
            source, s = border.pop(0)
            state = steps[source][s][0]
            if state in kept:
                continue
            same = next((k for k in kept if alike(k, state)), None)
            if same is None:
                kept.append(state)
                border += [(state, x) for x in sorted(steps[state])]
            else:
                steps[source][s][0] = same
                fold(same, state)
                border += [(k, x) for k in kept for x in sorted(steps[k]) if steps[k][x][0] not in kept and (k, x) not in border]
        number = {k: i for i, k in enumerate(kept)}
        return cls([{s: (math.log((n + 0.1) / (arrivals[k] + 1)), number[to]) for s, (to, n) in steps[k].items()} for k in kept])

    def log_likelihood(self, text: str) -> float:
        """Per character; a step that no example took counts as one in a thousand and begins anew."""
        total, at = 0.0, 0
        for s in map(symbol, text):
            step, at = self.states[at].get(s, (math.log(1e-3), 0))
            total += step
        return total / max(1, len(text))


def apart(found: Iterator[re.Match], known: list[tuple[str, int, int]]) -> Iterator[re.Match]:
    """Matches, in order of place, that overlap none of the ``known`` spans, which are sorted by start."""
    i, covered = 0, 0
    for m in found:
        while i < len(known) and known[i][1] < m.end():
            covered = max(covered, known[i][2])
            i += 1
        if covered <= m.start():
            yield m


def value_of(kind: str, found: str) -> str:
    return ASSIGN.match(found)[2] if kind == "assign" else found


def examples(docs: DataFrame) -> dict[str, dict[str, int]]:
    """Up to ``EXAMPLES`` distinct values per kind with their counts, and as many ordinary tokens, from all texts."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[tuple[str, str]] = Counter()
            for text in batch["text"]:
                spans = known_spans(text)
                found.update((kind, value_of(kind, text[a:b])[:SYMBOLS]) for kind, a, b in spans)
                token = ORDINARY.search(text, len(text) // 2)
                if token and not UNCLEAR.search(token[0]) and not any(a < token.end() and token.start() < b for _, a, b in spans):
                    found["ordinary", token[0][:SYMBOLS]] += 1
            yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["kind", "value", "n"])

    counted = docs.select("text").mapInPandas(gather, "kind string, value string, n long").groupBy("kind", "value").agg(F.sum("n").alias("n"))
    counted = stored(counted.withColumn("order", F.xxhash64("value")), "secret-examples")
    out = {}
    for kind in (*KINDS[:3], "ordinary"):
        chosen = counted.where(F.col("kind") == kind).orderBy("order", "value").limit(EXAMPLES)
        out[kind] = {r["value"]: r["n"] for r in chosen.collect()}
    return out


def learn_formats(found: dict[str, dict[str, int]]) -> tuple[list[tuple[int, Automaton]], Automaton]:
    """For each kind with examples the least length that it explains and its automaton, and the automaton of ordinary tokens."""
    once = lambda values: dict.fromkeys(values, 1)
    formats = [(min(LONG, *map(len, v)), Automaton.learn(once(v))) for k, v in found.items() if k != "ordinary" and v]
    return formats, Automaton.learn(once(found["ordinary"]) or {"a": 1})


def fits_format(token: str, formats: list[tuple[int, Automaton]], ordinary: Automaton) -> bool:
    """Whether some format explains ``token`` clearly better than ordinary text does."""
    likelihoods = [f.log_likelihood(token) for least, f in formats if len(token) >= least]
    if not likelihoods:
        return False
    score = max(likelihoods) - ordinary.log_likelihood(token)
    return score >= LEAST_SCORE and score * len(token) >= LEAST_TOTAL


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end in characters) of each row's whole text, by start, then kind.

    Kinds are those of ``KINDS``; ``format`` marks tokens found by likelihood
    alone, and never overlaps the others. A null or empty text has no spans.
    Without any known credential in ``docs`` no format is learned.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    formats, ordinary = learn_formats(examples(texts))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = []
            for text in batch["text"]:
                known = known_spans(text)
                more = [("format", *m.span()) for m in apart(CANDIDATE.finditer(text), known) if fits_format(m[0], formats, ordinary)]
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in sorted(known + more, key=lambda s: (s[1], KINDS.index(s[0])))])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    return texts.mapInPandas(scan, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int>>")


def secret_report(found: DataFrame) -> DataFrame:
    """Counts by kind and the spans as text, kind:start:end joined by commas; base_sha256 covers the known formats."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(of(k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "format")).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"), of("format").alias("n_format"),
    )
