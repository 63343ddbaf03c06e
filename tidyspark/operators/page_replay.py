"""The answers that the page endpoint owes to logged requests.

A page request asks how many rows of a dataset lie within a range of years.
Running counts per year answer that with two lookups, whatever the size of the
dataset, so requests are never joined to data rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.operators.browse import MAX_LIMIT
from tidyspark.operators.requests import DEFAULT_DATASET, dedupe_requests

PAGE_ROUTES = ("/data/", "/data")
DEFAULT_PAGE = 10
#: Largest number of asked years that is sent to all tasks; more are joined.
BROADCAST_YEARS = 1_000_000


def running_counts(datasets: dict[str, DataFrame], asked: DataFrame) -> DataFrame:
    """Rows of each dataset up to each asked year: (dataset, year, upto), for ``asked`` (dataset, year)."""
    years = [df.groupBy("year").agg(F.count("*").alias("n")).select(F.lit(name).alias("dataset"), "year", "n") for name, df in datasets.items()]
    both = reduce(DataFrame.unionByName, [*years, asked.distinct().withColumn("n", F.lit(0))])
    both = both.where("year IS NOT NULL").groupBy("dataset", "year").agg(F.sum("n").alias("n"))
    # A window holds the distinct years of a dataset and of the requests for it, not their rows.
    upto = F.sum("n").over(Window.partitionBy("dataset").orderBy("year"))
    return both.select("dataset", "year", upto.alias("upto"))


def dataset_totals(datasets: dict[str, DataFrame]) -> DataFrame:
    """One row per dataset: all rows, and those with a year."""
    parts = [df.agg(F.count("*").alias("all_rows"), F.count("year").alias("dated_rows")).withColumn("dataset", F.lit(name)) for name, df in datasets.items()]
    return reduce(DataFrame.unionByName, parts)


def replay_page_requests(log: DataFrame, datasets: dict[str, DataFrame]) -> DataFrame:
    """What each logged page request should have got, from ``datasets`` with a ``year`` column.

    ``(request_id, owed_status, matching, records, next_cursor)``: 422 for a
    cursor or page size out of range, 500 for an unknown dataset, else 200 with
    the rows in the year range, those on the page, and the cursor of the next
    page if there is one. Missing parameters take the server's defaults; a
    bound of 0 is none, and any bound leaves out rows without a year.
    """
    pages = dedupe_requests(log.where(F.col("route").isin(*PAGE_ROUTES)), ["dataset", "start_date", "end_date", "cursor", "page_limit"])
    bound = lambda name: F.nullif(F.col(name).cast("long"), F.lit(0))
    cursor, limit = F.col("cursor"), F.col("page_limit")
    pages = pages.select(
        "request_id", F.coalesce("dataset", F.lit(DEFAULT_DATASET)).alias("dataset"),
        (bound("start_date") - 1).alias("below"), bound("end_date").alias("last"),
        F.coalesce(cursor, F.lit(0)).cast("long").alias("cursor"), F.coalesce(limit, F.lit(DEFAULT_PAGE)).cast("long").alias("page_limit"),
    )
    status = F.when((F.col("cursor") < 0) | ~F.col("page_limit").between(1, MAX_LIMIT), 422).when(~F.col("dataset").isin(*datasets), 500).otherwise(200)
    pages = pages.withColumn("owed_status", status)
    served = pages.where("owed_status = 200")
    asked = served.select("dataset", F.col("below").alias("year")).union(served.select("dataset", "last"))
    counts = running_counts(datasets, asked).join(asked.distinct(), ["dataset", "year"], "left_semi")
    if asked.distinct().count() <= BROADCAST_YEARS:
        counts = F.broadcast(counts)
    for name in ("below", "last"):
        found = counts.select("dataset", F.col("year").alias(name), F.col("upto").alias(f"upto_{name}"))
        pages = pages.join(found, ["dataset", name], "left")
    pages = pages.join(F.broadcast(dataset_totals(datasets)), "dataset", "left")
    return pages.select("request_id", "owed_status", *page_answer())


def page_answer() -> list[Column]:
    upto_last = F.when(F.col("last").isNull(), F.col("dated_rows")).otherwise(F.col("upto_last"))
    in_range = F.greatest(F.lit(0), upto_last - F.when(F.col("below").isNull(), 0).otherwise(F.col("upto_below")))
    matching = F.when(F.col("below").isNull() & F.col("last").isNull(), F.col("all_rows")).otherwise(in_range)
    records = F.greatest(F.lit(0), F.least(F.col("page_limit"), matching - F.col("cursor")))
    following = F.col("cursor") + F.col("page_limit")
    answers = {"matching": matching, "records": records, "next_cursor": F.when(following < matching, following)}
    return [F.when(F.col("owed_status") == 200, c).cast("long").alias(name) for name, c in answers.items()]
