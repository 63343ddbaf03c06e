"""Hard negatives for contrastive training: rows of other labels that look almost like a positive.

Vectors are dealt into blocks, and so are the anchors. A task builds a search
tree over one block of vectors and puts one block of anchors to it, so neither
side has to fit a task or be sent to all of them. What the tasks find is merged
per anchor, at most a few rows from each block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.llm.split_tree import Search
from tidyspark.llm.stored import stored

#: Most vectors and most anchors of a block, on average.
BLOCK, ANCHORS = 32_768, 4_096


def whole_numbers(vector: Column, steps: int = 256) -> Column:
    """Each component as the number of whole steps of 1 / ``steps``, rounded down, so that scores are exact."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def usable(label: Column, vector: Column) -> Column:
    """Whether a row has a label and a vector without missing or infinite components."""
    return label.isNotNull() & vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    )


def search_blocks(points: DataFrame, anchors: DataFrame, number: int, same: bool) -> DataFrame:
    """The best ``number`` vectors of every block for each anchor and window.

    ``anchors`` has anchor_id, label, vector, and windows, an array of (id, low,
    high). Returns anchor_id, window_id, id and score.
    """
    spark = points.sparkSession
    vectors = points.count()
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-vectors // BLOCK))
    parts = max(1, -(-anchors.count() // ANCHORS))
    each_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    each_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    points = points.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), each_part.alias("part"))
    anchors = anchors.select("*", each_block.alias("block"), F.pmod(F.xxhash64("anchor_id"), F.lit(parts)).cast("int").alias("part"))

    def run(points: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.empty(0, np.int64)] * 4]
        if points.num_rows and anchors.num_rows:
            points = points.sort_by("id")
            sizes, vectors = matrix_rows(points)
            query_sizes, queries = matrix_rows(anchors)
            for size in np.intersect1d(sizes, query_sizes):  # vectors of unequal length have no score
                own, asked = np.flatnonzero(sizes == size), np.flatnonzero(query_sizes == size)
                found.append(search(points.take(own), vectors(own), anchors.take(asked), queries(asked), number, same))
        columns = [np.concatenate(x) for x in zip(*found)]
        return pa.table(columns, ["anchor_id", "window_id", "id", "score"])

    return points.groupBy("block", "part").cogroup(anchors.groupBy("block", "part")).applyInArrow(
        run, "anchor_id long, window_id long, id long, score long"
    )


def matrix_rows(table: pa.Table):
    """The length of each vector, and a function that gives chosen ones of equal length as a matrix."""
    column = table["vector"].combine_chunks()
    flat, sizes = column.flatten().to_numpy(), column.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    return sizes, lambda rows: flat[starts[rows][:, None] + np.arange(sizes[rows[0]])]


def search(points: pa.Table, vectors: np.ndarray, anchors: pa.Table, queries: np.ndarray, number: int, same: bool) -> list[np.ndarray]:
    ids, anchor_ids = points["id"].to_numpy(), anchors["anchor_id"].to_numpy()
    windows = anchors["windows"].combine_chunks()
    counts = windows.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(counts)), counts)
    column = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    flat = windows.flatten()
    shape = len(counts), int(counts.max())
    low, high, names = np.full(shape, np.inf), np.full(shape, -np.inf), np.zeros(shape, np.int64)
    for target, field in ((low, "low"), (high, "high"), (names, "id")):
        target[row, column] = flat.field(field).to_numpy(zero_copy_only=False)
    query, window, place, score = Search(
        vectors, ids, points["label"].to_numpy(), queries, anchor_ids, anchors["label"].to_numpy(), low, high, number, same
    ).run()
    return [anchor_ids[query], names[query, window], ids[place], score]


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within a window of scores.

    ``rows`` has id (BIGINT), label and vector (array of whole numbers);
    ``is_anchor`` picks the anchors among them. A score is the inner product
    with the anchor; higher scores come first, ties by smaller id. An anchor's
    positives are its first ``positives`` other rows of the same label. A
    negative scores ``least`` to ``most`` percent of the positive, so one that
    is as near as a positive, and may be one with a wrong label, is left out.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Of rows with equal ids one counts, the first by label
    and vector. Rows without id, label or vector, and vectors of unequal
    length, find no partner. An anchor without positives or negatives is absent.
    """
    points = rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    points = points.select(F.col("id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), "vector").alias("v"), is_anchor.alias("anchor"))
    points = stored(points.groupBy("id").agg(F.min("v").alias("v"), F.max("anchor").alias("anchor")).select("id", "v.*", "anchor"), "vectors")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    anchors = stored(points.where("anchor").select(F.col("id").alias("anchor_id"), "label", "vector", everything.alias("windows")), "anchors")
    near = best_rows(search_blocks(points, anchors, positives, True), ["anchor_id"], positives)
    near = stored(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Scores are whole numbers, so the window's ends are rounded inwards.
    window = F.struct(
        F.col("positive_id").alias("id"),
        F.ceil(F.col("positive_score") * least / 100).cast("double").alias("low"),
        F.floor(F.col("positive_score") * most / 100).cast("double").alias("high"),
    )
    windows = near.groupBy("anchor_id").agg(F.collect_list(window).alias("windows"))  # at most ``positives`` each
    asked = stored(anchors.drop("windows").join(windows, "anchor_id"), "anchors-with-windows")
    far = best_rows(search_blocks(points, asked, negatives, False), ["anchor_id", "window_id"], negatives)
    far = far.withColumnsRenamed({"window_id": "positive_id", "id": "negative_id", "score": "negative_score"})
    return far.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def best_rows(found: DataFrame, keys: list[str], number: int) -> DataFrame:
    """Merge what the blocks have found."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= number)


def mine_embeddings(embeddings: DataFrame, anchor_step: int = 100) -> DataFrame:
    """Hard negatives for every ``anchor_step``-th row of a table with vec_id, label and embedding, scored in steps of 1/256."""
    rows = embeddings.where(usable(F.col("label"), F.col("embedding"))).select(
        F.col("vec_id").alias("id"), "label", whole_numbers(F.col("embedding")).alias("vector")
    )
    return mine_hard_negatives(rows, F.col("id") % anchor_step == 0)
