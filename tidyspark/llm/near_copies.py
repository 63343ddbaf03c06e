"""Near copies: a multi-index Hamming join on MinHash signatures, then exact checks.

A text is the set of its word shingles. Its signature has ``VALUES`` MinHash
values of 16 bits; the distance of two signatures is the number of values that
differ. Signatures are cut into chunks, and by the pigeonhole principle two
within the distance sought differ by at most one value on some chunk. Each
chunk is a key once for every value left out, so such texts always share a key.

Texts that share keys form families. Within a family signatures are compared
first and whole shingle sets decide. Equal sets count once throughout. A large
family is split into blocks that all hold a few of its texts; texts outside its
main component then meet those of other blocks whose signatures are near, which
share a key with them, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.id_filter import may_be_in
from tidyspark.llm.links import connected_components
from tidyspark.llm.stored import stored
from tidyspark.llm.text import flat_bytes, hash_runs, hash_spans, hash_words, lower_ascii, slices, word_spans

VALUES = 64
#: Share of pairs right at the similarity sought whose signatures may lie further apart than the distance allowed.
MISSED = 1e-4
#: Texts of a family that one task compares, and those of them present in every block.
BLOCK_ROWS, SHARED_ROWS = 2_000, 20

_FACTORS = np.random.default_rng(11).integers(1, 2**32, VALUES, dtype=np.uint32) | np.uint32(1)


def shingle_sets(batch: pa.RecordBatch, length: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, ascending. A text of fewer words is one shingle; one without words has none."""
    data, rows = flat_bytes(batch.column("text"))
    data = lower_ascii(data)
    starts, ends, firsts = word_spans(data, rows)
    words = hash_words(data, starts, ends)
    runs, at = hash_runs(words, firsts, length)
    cuts = np.searchsorted(at, firsts)
    counts = np.diff(firsts)
    whole = hash_spans(words, firsts[:-1], firsts[1:])
    return [
        np.unique(runs[a:b]) if n >= length else whole[i : i + 1] if n else runs[:0]
        for i, (a, b, n) in enumerate(zip(cuts.tolist(), cuts[1:].tolist(), counts.tolist()))
    ]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The upper halves of the smallest values of ``VALUES`` permutations of 32-bit numbers."""
    low = shingles.astype(np.uint32)
    least = np.full(VALUES, 2**32 - 1, np.uint32)
    for start in range(0, len(low), 4096):
        np.minimum(least, (low[start : start + 4096, None] * _FACTORS).min(axis=0), out=least)
    return (least * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16)


def distance_for(similarity: float) -> int:
    """The distance that all but ``MISSED`` of the pairs at this Jaccard similarity keep."""
    beyond, distance = 1.0, -1
    while beyond > MISSED:
        distance += 1
        beyond -= comb(VALUES, distance) * (1 - similarity) ** distance * similarity ** (VALUES - distance)
    return distance


def chunk_choices(distance: int) -> list[np.ndarray]:
    """The positions behind each key.

    ``distance`` errors over as many chunks as half of it leave a chunk with at
    most one; after the first ``rest`` + 1 chunks one fewer suffices.
    """
    chunks = distance // 2 + 1
    errors, rest = divmod(distance, chunks)
    out = []
    for i, chunk in enumerate(np.array_split(np.arange(VALUES), chunks)):
        out += [np.setdiff1d(chunk, gone) for gone in combinations(chunk.tolist(), errors if i <= rest else errors - 1)]
    return out


def sign_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets) and signature of each document with words or without."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch, shingle_words)
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                "set_id": pa.array([blake2b(x.tobytes(), digest_size=16).digest() for x in sets], pa.binary()),
                "signature": pa.array([signature(x).tobytes() for x in sets], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, set_id binary, signature binary")


def chunk_keys(signed: DataFrame, distance: int, *carried: str) -> DataFrame:
    """key, id and the columns ``carried`` for every key of every signature."""
    carried = ("id", *carried)
    kinds = ", ".join(f"{c} {signed.schema[c].dataType.simpleString()}" for c in carried)
    choices = chunk_choices(distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                s = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint16).reshape(-1, VALUES).astype(np.uint64)
                factors = np.random.default_rng(5).integers(1, 2**63, VALUES, dtype=np.uint64) | np.uint64(1)
                for i, choice in enumerate(choices):
                    keys = ((s[:, choice] + np.uint64(i + 1)) * factors[choice]).sum(axis=1, dtype=np.uint64) ^ np.uint64(i * 0x9E3779B97F4A7C15 % 2**64)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *map(part.column, carried)], ["key", *carried])

    return signed.select(*dict.fromkeys((*carried, "signature"))).mapInArrow(run, f"key long, {kinds}")


def families(signed: DataFrame, distance: int) -> DataFrame:
    """(id, family) of all texts that share a key with another, directly or through others."""
    keys = chunk_keys(signed, distance)
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    links = keys.join(stored(shared, "near-keys"), "key").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    return connected_components(links).withColumnRenamed("component", "family")


def by_value(signatures: pd.Series) -> np.ndarray:
    """Signatures as an array with a row for each of their values, in which one is quickly compared with many."""
    return np.ascontiguousarray(np.frombuffer(b"".join(signatures), np.uint16).reshape(-1, VALUES).T)


def distances(values: np.ndarray, i: int, start: int = 0, end: int | None = None) -> np.ndarray:
    """In how many values signature ``i`` differs from each of those from ``start`` to ``end``."""
    return (values[:, start:end] != values[:, i : i + 1]).sum(axis=0, dtype=np.uint8)


class Members:
    """The texts of one task's part of a family, ready to be compared.

    Shingles are numbered, so that a text's are marked once and then counted in
    all texts near it together.
    """

    def __init__(self, rows: pd.DataFrame, similarity: float, distance: int):
        self.ids = rows["id"].tolist()
        self.sizes = np.array([len(x) // 8 for x in rows["shingles"]])
        distinct, numbers = np.unique(np.frombuffer(b"".join(rows["shingles"]), np.uint64), return_inverse=True)
        self.sets = np.split(numbers.astype(np.int32), np.cumsum(self.sizes)[:-1])
        self.marked = np.zeros(len(distinct), bool)
        self.signatures = by_value(rows["signature"])
        self.percent, self.distance = round(100 * similarity), distance

    def common(self, i: int, others: np.ndarray) -> np.ndarray:
        """How many shingles of text ``i`` each of ``others`` has."""
        self.marked[self.sets[i]] = True
        found = np.cumsum(self.marked[np.concatenate([self.sets[j] for j in others.tolist()])])
        self.marked[self.sets[i]] = False
        return np.diff(np.concatenate([[0], found])[np.cumsum(self.sizes[others])], prepend=0)

    def linked(self, i: int, others: np.ndarray) -> np.ndarray:
        """Those of ``others`` as similar to text ``i`` as sought: near by signature, then by whole sets."""
        a, b = self.sizes[i], self.sizes[others]
        fits = 100 * np.minimum(a, b) >= self.percent * np.maximum(a, b)
        near = others[fits & (distances(self.signatures, i)[others] <= self.distance)]
        if not len(near):
            return near
        common = self.common(i, near)
        return near[100 * common >= self.percent * (a + self.sizes[near] - common)]


def meetings(split: DataFrame, distance: int) -> DataFrame:
    """(id, low, high): the pairs of blocks in which texts have to be compared whole.

    ``split`` has id, signature, block, part and asks. Texts meet if one asks,
    their parts differ and their signatures are near. Only texts with a common
    key are looked at, those of a frequent key in pairs of pieces.
    """
    kind = split.schema["id"].dataType.simpleString()
    busy = chunk_keys(split, distance, "part", "asks").groupBy("key").agg(
        F.count("*").alias("n"), F.max("asks").alias("asked"), (F.min("part") != F.max("part")).alias("mixed")
    )
    busy = stored(busy.where("asked and mixed").select("key", F.ceil(F.col("n") / BLOCK_ROWS).alias("pieces"), "n"), "near-busy-keys")
    # Rare keys are handed to tasks together, about as many texts at a time as a block has.
    bundles = (busy.where("pieces = 1").agg(F.sum("n")).first()[0] or 0) // BLOCK_ROWS + 1
    keyed = chunk_keys(split, distance, "signature", "block", "part", "asks")
    keyed = keyed.where(may_be_in(F.col("key"), busy.select("key"))).join(busy.drop("n"), "key")
    keyed = keyed.withColumn("piece", F.pmod(F.xxhash64("id", F.lit(2)), "pieces"))
    keyed = keyed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
    bundle = F.when(F.col("pieces") == 1, F.pmod("key", F.lit(bundles))).otherwise(F.col("key")).alias("bundle")

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key", ignore_index=True)
        key, ids, block, part, piece = (rows[c].to_numpy() for c in ("key", "id", "block", "part", "piece"))
        signatures, asks, across = by_value(rows["signature"]), rows["asks"].to_numpy(bool), len(np.unique(piece)) > 1
        starts, ends = np.searchsorted(key, key, "left"), np.searchsorted(key, key, "right")
        blocks, at = np.unique(block, return_inverse=True)
        met = np.zeros((len(rows), len(blocks)), bool)
        for i in np.flatnonzero(asks).tolist():
            own = slice(starts[i], ends[i])
            fits = (part[own] != part[i]) & (distances(signatures, i, starts[i], ends[i]) <= distance)
            if across:
                fits &= piece[own] != piece[i]
            others = starts[i] + np.flatnonzero(fits)
            met[others, at[i]] = met[i, at[others]] = True
        row, other = np.nonzero(met)
        pairs = {"id": ids[row], "low": np.minimum(block[row], blocks[other]), "high": np.maximum(block[row], blocks[other])}
        return pd.DataFrame(pairs).drop_duplicates()

    pieces = [F.least("piece", "other").alias("first"), F.greatest("piece", "other").alias("last")]
    groups = keyed.select("key", "id", "signature", "block", "part", "asks", "piece", bundle, *pieces).groupBy("bundle", "first", "last")
    return groups.applyInPandas(meet, f"id {kind}, low long, high long").distinct()


def family_links(members: DataFrame, similarity: float, distance: int) -> DataFrame:
    """Links (a, b) that connect exactly the texts connected by similarity.

    ``members`` has id, family, signature and shingles. Each block of a family
    is searched from text to text, so a text found once is not compared again.
    """
    kind = members.schema["id"].dataType.simpleString()
    schema = f"a {kind}, b {kind}"
    sizes = members.groupBy("family").agg(F.count("*").alias("size")).withColumn("blocks", F.ceil(F.col("size") / BLOCK_ROWS))
    dealt = members.join(stored(sizes, "near-families"), "family").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    shared = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), F.col("size")) < SHARED_ROWS)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        m = Members(rows, similarity, distance)
        unseen, found = np.arange(len(rows)), []
        while len(unseen):
            reached, unseen = [int(unseen[0])], unseen[1:]
            while reached and len(unseen):
                i = reached.pop()
                more = m.linked(i, unseen)
                found += [(m.ids[i], m.ids[j]) for j in more.tolist()]
                reached += more.tolist()
                unseen = np.setdiff1d(unseen, more, assume_unique=True)
        return pd.DataFrame(found, columns=["a", "b"])

    spread = dealt.withColumn("block", F.explode(F.when(shared, everywhere).otherwise(F.array("block"))))
    within = stored(spread.groupBy("family", "block").applyInPandas(search, schema), "near-links")

    def search_between(rows: pd.DataFrame) -> pd.DataFrame:
        m, part = Members(rows, similarity, distance), rows["part"].to_numpy()
        found = []
        for i in np.flatnonzero(rows["asks"]).tolist():
            more = m.linked(i, np.flatnonzero(part != part[i]))
            _, one_each = np.unique(part[more], return_index=True)
            found += [(m.ids[i], m.ids[j]) for j in more[one_each].tolist()]
        return pd.DataFrame(found, columns=["a", "b"])

    split = dealt.where("blocks > 1").join(connected_components(within), "id", "left").withColumn("part", F.coalesce("component", "id"))
    parts = split.groupBy("family", "part").agg(F.count("*").alias("n"))
    main = stored(parts.groupBy("family").agg(F.max_by("part", F.struct("n", "part")).alias("main")), "near-main")
    split = split.join(main, "family").withColumn("asks", F.col("part") != F.col("main"))
    split = stored(split.select("id", "family", "block", "signature", "part", "asks"), "near-split")
    met = stored(meetings(split, distance), "near-meetings").join(split.select("id", "part", "asks"), "id")
    between = met.join(members, "id").select("family", "low", "high", "id", "signature", "shingles", "part", "asks").groupBy("family", "low", "high")
    return within.union(between.applyInPandas(search_between, schema))


def find_near_copies(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """For each row: doc_id, n_shingles, component_id (smallest doc_id reachable by links) and kept.

    Two documents are linked if their shingle sets have at least this Jaccard
    similarity. Documents without words, and rows without a doc_id, are linked
    with nothing. Only the first document of a component is kept.
    """
    distance = distance_for(similarity)
    signed = stored(sign_documents(docs, shingle_words), "near-signatures")
    filled = signed.where("doc_id is not null and n_shingles > 0")
    classes = filled.groupBy("set_id").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    classes = stored(classes, "near-classes")
    family = stored(families(classes, distance), "near-families")
    texts = docs.select(F.col("doc_id").alias("id"), "text").where(may_be_in(F.col("doc_id"), family.select("id")))
    members = texts.join(family, "id").dropDuplicates(["id"])
    kind = docs.schema["doc_id"].dataType.simpleString()

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch, shingle_words)
            packed = [pa.array([x.tobytes() for x in sets], pa.binary()), pa.array([signature(x).tobytes() for x in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("family"), *packed], ["id", "family", "shingles", "signature"])

    members = stored(members.mapInArrow(with_sets, f"id {kind}, family {kind}, shingles binary, signature binary"), "near-members")
    components = stored(connected_components(family_links(members, similarity, distance)), "near-components")
    firsts = classes.select("set_id", "id").join(components, "id", "left").select("set_id", F.coalesce("component", "id").alias("component_id"))
    return signed.join(stored(firsts, "near-firsts"), "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest doc_id."""
    gone = find_near_copies(docs, shingle_words, similarity).where("not kept").select("doc_id").distinct()
    gone = stored(gone, "near-dropped")
    marked = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("row"), "doc_id").withColumn("maybe", may_be_in(F.col("doc_id"), gone))
    checked = marked.where("maybe").join(gone, "doc_id", "left_anti")
    return marked.where("not maybe").select("row.*").unionByName(checked.select("row.*"))
