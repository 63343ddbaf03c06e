"""Language identification with a string kernel.

Two texts are compared by the byte n-grams (up to ``LONGEST`` bytes) that occur
in both, as a share of those that occur in either one. Ridge regression on this
kernel, one language against the rest, is fitted over a few landmark texts
(Nyström), which turns scoring into two matrix products per batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.text import flat_bytes, lower_ascii, slices

LONGEST = 3
#: N-grams are hashed to this many features.
FEATURES = 1 << 13
#: About so many labelled texts of each language are learned from, and so many of them are landmarks.
SAMPLE, LANDMARKS = 200, 30
RIDGE = 1e-2
#: The prediction for texts without a letter.
UNKNOWN = "und"


def presence(texts: pa.Array) -> np.ndarray:
    """One row per text with 1 for each n-gram that occurs in it, scaled to length 1."""
    data, rows = flat_bytes(texts)
    data = lower_ascii(data).astype(np.uint32)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(rows))
    out = np.zeros((len(texts), FEATURES), np.float32)
    gram = np.zeros(len(data), np.uint32)
    for n in range(1, LONGEST + 1):
        if len(data) < n:
            break
        gram = gram[: len(data) - n + 1] * np.uint32(257) + data[n - 1 :] + np.uint32(1)
        inside = row[: len(gram)] == row[n - 1 :]
        out[row[: len(gram)][inside], ((gram * np.uint32(0x9E3779B1)) >> np.uint32(19))[inside]] = 1
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # features x landmarks
    weights: np.ndarray  # landmarks x languages

    def score(self, texts: pa.Array) -> np.ndarray:
        return presence(texts) @ self.landmarks @ self.weights


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Kernel ridge regression of each language (1) against the rest (0) over landmarks of all languages."""
    names = sorted(set(languages))
    features, labels = presence(pa.array(texts, pa.string())), np.array(languages)
    chosen = np.concatenate([np.flatnonzero(labels == n)[:LANDMARKS] for n in names])
    marks = features[chosen].T
    values, vectors = np.linalg.eigh((marks.T @ marks).astype(np.float64))
    good = values > 1e-6 * values[-1]
    root = vectors[:, good] / np.sqrt(values[good])
    mapped = (features @ marks) @ root
    target = (labels[:, None] == np.array(names)).astype(float)
    balance = 1 / target.sum(axis=0)[np.searchsorted(names, labels)][:, None]  # every language weighs the same
    solved = np.linalg.solve(mapped.T @ (mapped * balance) + RIDGE * np.eye(mapped.shape[1]), mapped.T @ (target * balance))
    return LanguageModel(names, marks, (root @ solved).astype(np.float32))


def learn_languages(labelled: DataFrame) -> LanguageModel | None:
    """Fit on a sample of ``labelled`` (doc_id, text, lang): about ``SAMPLE`` texts a language, chosen by hash. None without labels."""
    rows = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, SAMPLE / n)))
    draw = F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1_000_000)) / 1e6
    sample = rows.where(draw < share[F.col("lang")]).orderBy("doc_id").select("text", "lang").collect()
    return fit([r["text"] for r in sample], [r["lang"] for r in sample]) if sample else None


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, kept from learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def identify_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score (0 to 1) for each row, judged by its whole text.

    Learns from text and lang of documents that are not held out; a null doc_id
    counts as held out. Texts that are null or have no letter are ``und`` with
    score 0, and so are all if there is nothing to learn from.
    """
    out = F.coalesce(held_out(F.col("doc_id")), F.lit(True))
    model = learn_languages(docs.select("doc_id", "text", "lang").where(~out))
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                letters = part.column("letters").to_numpy(zero_copy_only=False).astype(bool)
                names, best = np.full(len(letters), UNKNOWN, object), np.zeros(len(letters))
                if shared.value and letters.any():
                    scores = shared.value.score(part.column("text"))
                    names = np.where(letters, np.array(shared.value.languages, object)[scores.argmax(axis=1)], UNKNOWN)
                    best = np.where(letters, np.clip(scores.max(axis=1), 0, 1), 0)
                columns = [part.column("doc_id"), part.column("held_out"), pa.array(names, pa.string()), pa.array(best, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "lang_pred", "score"])

    letters = F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False))
    return docs.select("doc_id", "text", letters.alias("letters"), out.alias("held_out")).mapInArrow(
        run, f"doc_id {kind}, held_out boolean, lang_pred string, score double"
    )
