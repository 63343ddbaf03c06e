"""Quality by perplexity under a language model of trusted text.

The model is an interpolated bigram model with modified Kneser-Ney smoothing
over SentencePiece ids, counted over all trusted documents. Pieces cover every
character, so garbled words, and garbled text of languages without spaces, fall
into many unlikely pieces, while new words of a language are made of usual ones.
Texts are therefore compared by length, not by pieces.

What the model knows of single pieces is as large as the vocabulary. Its pairs
are a table that grows with the trusted text and never has to fit one machine:
the most frequent ones, up to ``FREQUENT``, are sent to the tasks that read the
texts; the others are joined. A document is kept if its perplexity is within
what nearly all trusted documents of its language show.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.id_filter import BITS, rows_in, slot_bits
from tidyspark.llm.piece_bpe import Encoder, encoder, share_model
from tidyspark.llm.stored import stored
from tidyspark.llm.text import slices

#: The most pairs that every task holds, 13 bytes each.
FREQUENT = 1 << 21
#: The quantile of trusted documents' perplexity, by language, up to which documents are kept, and the slack on it:
#: nearly all good texts stay within it, garbled ones reach many times as much.
QUANTILE, SLACK = 0.99, 1.5
#: Short texts are drawn towards the average of trusted text by so many pieces of it.
AVERAGE_PIECES = 25
#: Bytes of text that a task works on at a time.
SLICE = 1 << 20
#: A pair is its first id shifted by so many bits, plus its second.
SHIFT = 20

#: Letters A-Z in lower case, and all digits alike.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789", b"abcdefghijklmnopqrstuvwxyz000000000")


def piece_pairs(coder: Encoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of neighbouring pieces, begin and end included, the row of each, and the length of each row in characters.

    White space counts as one space. A text without words has no pairs and length 0.
    """
    plain = [b" ".join((text or "").encode().translate(PLAIN).split()).decode() for text in texts.to_pylist()]
    ids, sizes = coder.encode(plain)
    row = np.repeat(np.arange(len(plain)), sizes)
    length = np.array([len(text) for text in plain], np.int64)
    at = np.flatnonzero((row[1:] == row[:-1]) & (length[row[1:]] > 0))
    ids = ids.astype(np.int64)
    return ids[at] << SHIFT | ids[at + 1], row[at], length


def count_pairs(texts: DataFrame, model_file: str) -> DataFrame:
    """first, second, n (occurrences) and texts (that hold the pair) of all pairs of pieces in ``texts``."""
    name = share_model(texts, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(name)
        for batch in slices(batches, size=SLICE):
            pairs, row, _ = piece_pairs(coder, batch.column("text"))
            if not len(pairs):
                continue
            order = np.argsort(pairs, kind="stable")  # rows stay in order within a pair
            pairs, row = pairs[order], row[order]
            new = np.r_[True, pairs[1:] != pairs[:-1]]
            start = np.flatnonzero(new)
            held = np.add.reduceat((new | np.r_[True, row[1:] != row[:-1]]).astype(np.int64), start)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[start]), pa.array(np.diff(np.r_[start, len(pairs)])), pa.array(held)], ["pair", "n", "texts"])

    counted = texts.select("text").mapInArrow(run, "pair long, n long, texts long")
    summed = counted.groupBy("pair").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    return summed.select(F.shiftright("pair", SHIFT).alias("first"), (F.col("pair") % (1 << SHIFT)).alias("second"), "n", "texts")


def discounts(counts: DataFrame, n: str) -> list[float]:
    """What is taken off counts of one, two, and three or more, from how many counts there are of one to four."""
    n1, n2, n3, n4 = (max(k, 1) for k in counts.agg(*(F.count_if(F.col(n) == k) for k in range(1, 5))).first())
    y = n1 / (n1 + 2 * n2)
    found = np.array([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, 0.1, [0.9, 1.8, 2.7]).tolist()


def discount(n: Column, off: list[float]) -> Column:
    return F.when(n == 1, off[0]).when(n == 2, off[1]).otherwise(off[2])


def kneser_ney(counts: DataFrame, vocabulary: int) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """The smoothed model of ``counts``, in three parts that add up to log-probabilities.

    By piece: the log-probability of the piece itself, which rests on how many
    different pieces precede it, and the logarithm of what discounting frees
    after it, which goes to all pieces by that probability. By pair: what having
    been seen adds, as pair, weight, n, and alone (whether one text holds all
    occurrences).
    """
    off = discounts(counts, "n")
    after = stored(counts.groupBy("first").agg(F.sum("n").alias("followed"), F.sum(discount(F.col("n"), off)).alias("freed")), "pieces-followed")
    before = stored(counts.groupBy("second").agg(F.count("*").alias("preceding")), "pieces-preceded")
    low = discounts(before, "preceding")
    total, rest = before.agg(F.sum("preceding"), F.sum(discount(F.col("preceding"), low))).first()
    unseen = (rest or 1.0) / (total or 1) / vocabulary
    before = before.select("second", ((F.col("preceding") - discount(F.col("preceding"), low)) / F.lit(total or 1) + F.lit(unseen)).alias("own"))

    own, freed = np.full(vocabulary, np.log(unseen)), np.zeros(vocabulary)
    for out, table in ((own, before.select("second", F.log("own"))), (freed, after.select("first", F.log(F.col("freed") / F.col("followed"))))):
        ids, values = table.toArrow().columns
        out[ids.to_numpy()] = values.to_numpy()
    gain = (F.col("n") - discount(F.col("n"), off)) / (F.col("freed") * F.col("own"))
    # Both tables have at most one row for each piece of the vocabulary.
    pairs = counts.join(F.broadcast(after), "first").join(F.broadcast(before), "second")
    pair = F.shiftleft("first", SHIFT) + F.col("second")
    return own, freed, pairs.select(pair.alias("pair"), F.log1p(gain).cast("float").alias("weight"), "n", (F.col("texts") == 1).alias("alone"))


def frequent(pairs: DataFrame, most: int) -> Column:
    """Whether a pair is among the most frequent ones, of which there are at most ``most``."""
    level = F.floor(F.log2("n") * 8)
    room, least = most, None
    for row in sorted(pairs.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    return F.lit(False) if least is None else level >= least


def sorted_table(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs in order, their weights, and whether one text alone holds them; these two end with an entry for unknown ones."""
    table = pairs.select("pair", "weight", "alone").toArrow()
    keys = table.column("pair").to_numpy()
    order = np.argsort(keys)
    return keys[order], np.r_[table.column("weight").to_numpy()[order], np.float32(0)], np.r_[table.column("alone").to_numpy()[order].astype(bool), False]


def add_weights(docs: DataFrame, counts: DataFrame, model_file: str) -> DataFrame:
    """doc_id, lang, pieces (end included), length (in characters), and log-probabilities under the model of ``counts``.

    These are ``all``, and ``others`` as if pairs that are in one trusted text alone had not been seen.
    """
    import sentencepiece

    name = share_model(docs, model_file)
    own, freed, weights = kneser_ney(counts, len(sentencepiece.SentencePieceProcessor(model_file=model_file)))
    weights = stored(weights, "pair-weights")
    often = frequent(weights, FREQUENT)
    rare = weights.where(~often).select("pair", "weight", "alone")
    maybe = slot_bits(rare.select(F.pmod("pair", F.lit(BITS)).alias("slot")))
    shared = docs.sparkSession.sparkContext.broadcast((own, freed, *sorted_table(weights.where(often)), maybe))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(name)
        own, freed, known, weights, alone, maybe = shared.value
        for batch in slices(batches, size=SLICE):
            size = batch.num_rows
            pairs, row, length = piece_pairs(coder, batch.column("text"))
            place = np.searchsorted(known, pairs)
            missing = np.r_[known, -1][place] != pairs
            place[missing] = len(known)
            single = own[pairs & (1 << SHIFT) - 1] + freed[pairs >> SHIFT]
            sums = [np.bincount(row, single + gain, size) for gain in (weights[place], np.where(alone[place], 0, weights[place]))]

            slot = pairs % BITS
            rest = np.flatnonzero(missing & (maybe[slot // 8] >> (slot % 8).astype(np.uint8) & 1 > 0))
            offsets = pa.array(np.r_[0, np.cumsum(np.bincount(row[rest], minlength=size))].astype(np.int32))
            asked = pa.ListArray.from_arrays(offsets, pa.array(pairs[rest]))
            columns = [batch.column("doc_id"), batch.column("lang"), *map(pa.array, (np.bincount(row, minlength=size), length, *sums)), asked]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "pieces", "length", "all", "others", "rest"])

    read = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).mapInArrow(
        run, f"doc_id {kind}, lang string, pieces long, length long, all double, others double, rest array<long>"
    )
    read = stored(read.withColumn("row", F.monotonically_increasing_id()), "frequent-weights")
    asked = read.select("row", F.explode("rest").alias("pair"))
    gain = F.col("weight").cast("double")
    more = asked.join(rare, "pair").groupBy("row").agg(F.sum(gain).alias("more"), F.sum(F.when(~F.col("alone"), gain)).alias("more_others"))
    plus = lambda a, b: (F.col(a) + F.coalesce(F.col(b), F.lit(0.0))).alias(a)
    return read.join(more, "row", "left").select("doc_id", "lang", "pieces", "length", plus("all", "more"), plus("others", "more_others"))


def score_documents(docs: DataFrame, trusted_ids: DataFrame, model_file: str) -> DataFrame:
    """doc_id, lang, perplexity, most (the largest accepted for the language) and kept, for each row of ``docs``.

    ``trusted_ids`` (doc_id) names the trusted documents; the model counts all
    of them. They are themselves judged without the pairs that they alone hold,
    as a new document would be. ``model_file`` is a SentencePiece model.
    Perplexity is that of a stretch as long as the average trusted piece. A text
    without words, null included, has the perplexity of average trusted text and
    is kept: there is nothing in it to object to. A language without trusted
    documents, null included, is measured by all of them together. Without any
    trusted text everything is kept.
    """
    ids = trusted_ids.select("doc_id").where("doc_id is not null").distinct()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    counts = stored(count_pairs(rows_in(texts, ids), model_file), "pair-counts")
    summed = add_weights(docs, counts, model_file).join(ids.withColumn("trusted", F.lit(True)), "doc_id", "left")
    log_p = F.when(F.col("trusted"), F.col("others")).otherwise(F.col("all"))
    summed = stored(summed.select("doc_id", "lang", "pieces", "length", "trusted", log_p.alias("log_p")), "log-probabilities")

    per_piece = lambda column: F.sum(column) / F.nullif(F.sum("pieces"), F.lit(0))
    average, length = summed.where("trusted").agg(per_piece("log_p"), per_piece("length")).first()
    size = F.col("length") / F.lit(length or 1.0)
    mean = (F.col("log_p") + AVERAGE_PIECES * F.lit(average or 0.0)) / (size + AVERAGE_PIECES)
    scored = summed.select("doc_id", "lang", "trusted", F.exp(-mean).alias("perplexity"))
    limit = (F.percentile_approx("perplexity", QUANTILE, 10_000) * SLACK).alias("most")
    trusted = scored.where("trusted")
    overall = trusted.agg(limit).first()["most"] if average is not None else None
    limits = stored(trusted.where("lang is not null").groupBy("lang").agg(limit), "perplexity-limits")
    return (
        scored.join(limits, "lang", "left")
        .select("doc_id", "lang", "perplexity", F.coalesce("most", F.lit(overall).cast("double")).alias("most"))
        .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("most"), F.lit(True)))
    )
