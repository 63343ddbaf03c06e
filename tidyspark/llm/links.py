"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyspark.llm.stored import stored

#: Up to so many links are handled by one task, without a shuffle; more links get more tasks.
TASK_LINKS = 100_000


def _pairs(links: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """For each row, a row (a, b) of every pair of columns named."""
    return links.select(F.inline(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs))))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, as (id, component).

    ``links`` has columns a and b. Alternates two steps until links no longer
    change: every id hands its larger neighbours to its smallest one, then its
    smaller neighbours likewise. Both only regroup links by id, so their number
    never grows, and chains shorten by half or more each time.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "links")
    tasks = edges.count() // TASK_LINKS + 1
    edges = edges.coalesce(tasks)
    before = None
    while True:
        least = _pairs(edges, ("a", "b"), ("b", "a")).groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # Larger neighbours of a go to the smallest of a and its neighbours.
        large = edges.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large, "links-large").coalesce(tasks)
        # Smaller neighbours of a, and a itself, go to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = _pairs(large.join(least, "a"), ("b", "m"), ("a", "m"))
        edges = stored(small.where("a <> b").distinct(), "links-small").coalesce(tasks)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
