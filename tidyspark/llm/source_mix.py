"""Mix sources to target weights, in equal blocks of words.

Each source gets a share of the corpus by its weight, but at most three times
its own size. Its documents are dealt into shards of bounded size, and the
blocks of the source go to its shards by highest quotient (Sainte-Laguë). Every
shard then fills its quota alone, from its documents in seeded order, passing
over them again where the quota exceeds its size.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidyspark.llm.stored import stored
from tidyspark.llm.text import WHITE_SPACE

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCK_WORDS = 32
#: About so many documents of a source are one shard.
SHARD_ROWS = 2_000


def word_count(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text.cast("string"), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, f"{WHITE_SPACE}+"))).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source: its number, source_size, source_rows and its target in words.

    ``weights`` repeat over the sources in code-point order, null last. What a
    source cannot use beyond ``MOST_PASSES`` times its size goes to the others
    by weight: sources fill up in order of size over weight, and the level at
    which the rest share what is left is the highest level along that order.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), place % len(weights)).cast("double")
    filling = W.orderBy(F.col("most") / F.col("weight"), F.col("source"))
    rest = filling.rowsBetween(0, W.unboundedFollowing)
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    return (
        totals.withColumn("weight", weight)
        .withColumn("most", (MOST_PASSES * F.col("source_size")).cast("double"))
        .withColumn("left", F.sum("source_size").over(everything) - F.sum("most").over(filling) + F.col("most"))
        .withColumn("level", F.max(F.col("left") / F.sum("weight").over(rest)).over(everything))
        .withColumn("source_no", place)
        .select("source", "source_no", "source_size", "source_rows", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def shard_quotas(shards: DataFrame) -> DataFrame:
    """source_no, shard, words (its size) and quota, in words, of each shard.

    ``shards`` has source_no, shard, words, and its source's source_size and
    target. A shard has its share in whole blocks for sure, but for the last;
    it competes for up to four more by its share over k + 1/2, where k is the
    number of blocks it has. What is left of a target below a block goes to the
    next in line. So a source's quotas add up to its target, rounded to words.
    One row per shard, some 2,000 documents, is all that a source gathers.
    """
    goal = F.round("target").cast("long")
    share = F.col("words") * F.col("target") / F.greatest("source_size", F.lit(1)) / BLOCK_WORDS
    sure = F.greatest(F.floor(share) - 1, F.lit(0))
    source = W.partitionBy("source_no")
    open_blocks = F.floor(F.col("goal") / BLOCK_WORDS) - F.col("given")
    won = F.when(F.col("rank") <= open_blocks, BLOCK_WORDS).when(F.col("rank") == open_blocks + 1, F.col("goal") % BLOCK_WORDS).otherwise(0)
    return (
        shards.select("source_no", "shard", "words", goal.alias("goal"), share.alias("share"), sure.alias("sure"))
        .withColumn("given", F.sum("sure").over(source))
        .withColumn("k", F.explode(F.sequence(F.col("sure"), F.col("sure") + 3)))
        .withColumn("rank", F.row_number().over(source.orderBy(F.desc(F.col("share") / (F.col("k") + 0.5)), "shard", "k")))
        .groupBy("source_no", "shard")
        .agg(F.first("words").alias("words"), (F.first("sure") * BLOCK_WORDS + F.sum(won)).alias("quota"))
    )


def mix_sources(sized: DataFrame, seed: int = 1) -> DataFrame:
    """``sized`` (doc_id, source, size and other columns) with source_size, target and taken.

    ``taken`` counts the words that the mix takes of a document, repeats
    included: at most ``MOST_PASSES`` times its size. A null source is a source
    of its own, empty documents are never taken, and equal input gives equal
    output. Other columns named like these three are replaced.
    """
    sized = sized.drop("source_size", "target", "taken")
    targets = stored(source_targets(sized), "mix-targets")
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    dealt = (
        sized.alias("l").join(targets.alias("r"), F.col("l.source").eqNullSafe(F.col("r.source")))
        .select(
            "l.*", "source_size", "target", order.alias("_order"), F.col("source_no").alias("_source"),
            F.pmod(order, F.ceil(F.col("source_rows") / SHARD_ROWS)).alias("_shard"),
        )
    )
    shards = dealt.groupBy(F.col("_source").alias("source_no"), F.col("_shard").alias("shard"), "source_size", "target").agg(F.sum("size").alias("words"))
    quotas = stored(shard_quotas(shards), "mix-quotas").toDF("_source", "_shard", "_all", "_quota")
    in_order = W.partitionBy("_source", "_shard").orderBy("_order", "doc_id", "size")
    words = F.least("_quota", MOST_PASSES * F.col("_all"))
    passes = F.floor(F.col("_words") / F.greatest("_all", F.lit(1)))
    rest = F.col("_words") - passes * F.col("_all")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("_end") + F.col("size")))
    return (
        dealt.join(quotas, ["_source", "_shard"])
        .withColumn("_end", F.sum("size").over(in_order.rowsBetween(W.unboundedPreceding, 0)))
        .withColumn("_words", words)
        .withColumn("taken", taken.cast("long"))
        .drop("_source", "_shard", "_all", "_quota", "_end", "_words", "_order")
    )


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (words, 0 for null) of each document, stored so that texts are read once."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")


def mixed_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mix as rows: each document once per full pass, and once more where a quota ends in its second half.

    Texts are always whole, and rows those of ``docs``, unchanged.
    """
    row = F.struct(*(f"`{c}`" for c in docs.columns)).alias("_row")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row), "mix-rows")
    copies = F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + 0.5).cast("int")
    return (
        mix_sources(sized, seed)
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select("_row.*")
    )
