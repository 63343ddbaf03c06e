"""Quota audits of the request log: who went beyond N requests per window.

The live API allows each client address 100 requests a minute per route.
These batch audits replay that rule over the log: ``quota_audit`` with
clock-aligned minutes, ``limiter_windows`` with windows that open at a
client's first request, as the live limiter counts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyspark.operators.requests import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_micros,
)

DEFAULT_QUOTA = 100


# Groups with more rows than this are ranked by many tasks.
HOT_GROUP_ROWS = 1_000_000


def _rank_split(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], split: str, name: str
) -> DataFrame:
    """Rank by numbering sub-groups in parallel and adding the counts of earlier sub-groups."""
    local_w = Window.partitionBy(*group_cols, split).orderBy(*order_cols)
    local = df.withColumn("_local", F.row_number().over(local_w))
    counts = df.groupBy(*group_cols, split).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy(split).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group_cols, split, F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset")
    )
    ranked = local.join(offsets, [*group_cols, split])
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_local", "_offset"
    )


def hot_groups(df: DataFrame, group_cols: Sequence[str], hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Keys of groups that hold more than about ``hot_rows`` rows.

    Sizes are estimated from a sample of about 10,000 rows per ``hot_rows``
    (all rows when ``hot_rows`` is small), counted with partial aggregation.
    A group of ``hot_rows`` rows then shows thousands of sampled rows, so
    it is not missed; a group counted wrongly only changes which ranking
    path it takes, never its ranks.
    """
    fraction = min(1.0, 10_000 / hot_rows)
    rows = df if fraction >= 1.0 else df.sample(fraction=fraction, seed=17)
    bound = hot_rows * fraction / (1.0 if fraction >= 1.0 else 2.0)
    sizes = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_size"))
    return sizes.where(F.col("_size") > F.lit(bound)).select(*group_cols)


def rank_in_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    split: str,
    name: str = "rank",
    hot: DataFrame | None = None,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Rank rows within groups by ``order_cols`` (1, 2, ...); equals ``row_number``.

    ``hot`` lists groups too large for one task (default: groups of ``df``
    above ``hot_rows`` rows).  Checking it is one small job; when it is
    empty, as it usually is, the ranking is one window partitioned by group.
    Otherwise hot groups are split into sub-groups by column ``split`` (a
    value that never decreases along the order, such as the second of a
    timestamp): rows are numbered within sub-groups in parallel and each
    sub-group adds the row count of the sub-groups before it; the rest keep
    the plain window.  The hot list holds at most ``rows / hot_rows`` keys,
    so it is broadcast.
    """
    if hot is None:
        hot = hot_groups(df, group_cols, hot_rows)
    whole = Window.partitionBy(*group_cols).orderBy(*order_cols)
    if hot.limit(1).count() == 0:
        return df.withColumn(name, F.row_number().over(whole).cast("int"))
    tagged = df.join(F.broadcast(hot.select(*group_cols, F.lit(True).alias("_hot"))), list(group_cols), "left")
    normal = tagged.where(F.col("_hot").isNull()).drop("_hot")
    heavy = tagged.where(F.col("_hot").isNotNull()).drop("_hot")
    ranked_normal = normal.withColumn(name, F.row_number().over(whole).cast("int"))
    return ranked_normal.unionByName(_rank_split(heavy, group_cols, order_cols, split, name))


def quota_audit(
    log: DataFrame,
    quota: int = DEFAULT_QUOTA,
    period_micros: int = MICROS_PER_MINUTE,
    carry: Sequence[str] = (),
    hot_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Flag each distinct request beyond ``quota`` in its client, route and clock window.

    Requests rank by ``ts`` then ``request_id`` within the window, whatever
    their status.  ``(request_id, client, route, window_start, rank,
    over_quota, *carry)``.  De-duplication shuffles by the whole row, which
    spreads evenly; a window holding more than ``hot_group_rows`` requests
    is ranked second by second in parallel (see ``rank_in_groups``), the
    others by one plain window.
    """
    rows = log.select("request_id", "client", "route", "ts", *carry).withColumns(
        {
            "window_start": F.timestamp_micros(floor_micros(F.col("ts"), period_micros)),
            "_second": floor_micros(F.col("ts"), MICROS_PER_SECOND),
        }
    )
    keys = ["client", "route", "window_start"]
    # Sizes from the raw rows (copies included): a cheap upper bound that
    # needs no de-duplication first.
    hot = hot_groups(rows, keys, hot_group_rows)
    ranked = rank_in_groups(
        rows.distinct(), keys, [F.col("ts").asc(), F.col("request_id").asc()], "_second", hot=hot
    )
    return ranked.select(
        "request_id", "client", "route", "window_start", "rank",
        (F.col("rank") > F.lit(quota)).alias("over_quota"), *carry,
    )


def quota_enforcement_gaps(log: DataFrame, quota: int = DEFAULT_QUOTA) -> DataFrame:
    """Per client and route, where the audit and the live limiter disagree.

    ``flagged_served``: flagged requests not answered 429;
    ``refused_unflagged``: 429 answers to requests the audit does not flag.
    Only pairs with a disagreement are listed.
    """
    flags = quota_audit(log, quota, carry=["status"])
    refused = F.col("status") == 429
    gaps = flags.groupBy("client", "route").agg(
        F.count(F.when(F.col("over_quota") & ~refused, F.lit(1))).alias("flagged_served"),
        F.count(F.when(~F.col("over_quota") & refused, F.lit(1))).alias("refused_unflagged"),
    )
    return gaps.where((F.col("flagged_served") > 0) | (F.col("refused_unflagged") > 0))


_WALK_SCHEMA = (
    "request_id long, client string, route string, us long, window_us long, rank int, over_quota boolean"
)


def _changes(values: pa.Array) -> np.ndarray:
    """Whether each value but the first differs from the one before it; nulls are alike."""
    value, before = values.slice(1), values.slice(0, len(values) - 1)
    differs = pc.coalesce(pc.not_equal(value, before), pc.xor(pc.is_null(value), pc.is_null(before)))
    return differs.to_numpy(zero_copy_only=False)


def _walk_windows(period_micros: int, quota: int):
    """Per partition, drop copies and open a window at each request past the last one's end.

    Rows arrive sorted by (client, route, time, id) in Arrow batches.  They are
    cut into sessions at pauses of a whole period, which no window spans.
    Sessions shorter than one period are a single window and are numbered with
    array operations; longer ones are walked window by window with binary
    search.  The last request of a batch is put before the next one, which
    continues its window.
    """

    def walk(batches):
        last, last_open, last_rank = None, 0, 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            carried = last is not None
            if carried:
                batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            us = batch.column("_us").to_numpy()
            new_key = _changes(batch.column("client")) | _changes(batch.column("route"))
            keep = np.r_[True, new_key | (np.diff(us) > 0) | _changes(batch.column("request_id"))]
            batch, us, new_key = batch.filter(pa.array(keep)), us[keep], new_key[keep[1:]]
            n = len(us)
            new = np.r_[True, new_key | (np.diff(us) >= period_micros)]
            starts = np.flatnonzero(new)
            ends = np.append(starts[1:], n)
            first = np.repeat(starts, ends - starts)
            opens, ranks = us[first], (np.arange(n) - first + 1).astype(np.int32)
            several = us[ends - 1] - us[starts] >= period_micros
            several[0] |= carried
            for a, b in zip(starts[several].tolist(), ends[several].tolist()):
                opened, count = (last_open, last_rank - 1) if carried and a == 0 else (us[a], 0)
                while a < b:
                    end = a + int(np.searchsorted(us[a:b], opened + period_micros))
                    opens[a:end], ranks[a:end] = opened, count + np.arange(1, end - a + 1)
                    if end < b:
                        opened, count = us[end], 0
                    a = end
            last, last_open, last_rank = batch.slice(n - 1), int(opens[-1]), int(ranks[-1])
            columns = [*(batch.column(c) for c in ("request_id", "client", "route", "_us")), *map(pa.array, (opens, ranks, ranks > quota))]
            names = ["request_id", "client", "route", "us", "window_us", "rank", "over_quota"]
            yield pa.RecordBatch.from_arrays(columns, names).slice(int(carried))

    return walk


#: Periods that one task walks for a client and route with very many requests.
CHUNK_PERIODS = 10
_CHUNK = ["client", "route", "_chunk"]


def _window_map(period_micros: int):
    """For a chunk of requests: which window is open at its end, given when the one open at its start ends.

    A window that ends by ``upto[i]`` at the latest, and after ``upto[i - 1]``,
    leads to one that opens at ``opens[i]`` and holds ``counts[i]`` requests of
    the chunk.  Windows that begin apart soon meet, so few entries are left.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        us = np.sort(pdf["_us"].to_numpy(np.int64))
        n = len(us)
        after = np.searchsorted(us, us + period_micros)  # where the next window opens
        last = np.where(after < n, after, np.arange(n))
        while (last[last] != last).any():
            last = last[last]
        start = pdf["_chunk"].iloc[0] * CHUNK_PERIODS * period_micros
        firsts = np.arange(min(n, np.searchsorted(us, start + period_micros) + 1))
        firsts = firsts[np.append(np.diff(last[firsts]) != 0, True)]
        row = {c: [pdf[c].iloc[0]] for c in _CHUNK}
        return pd.DataFrame(row | {"upto": [us[firsts]], "opens": [us[last[firsts]]], "counts": [n - last[firsts]]})

    return run


def _chain_chunks(period_micros: int):
    """The window open at the start of each chunk of a client and route, from the maps of the chunks before it."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk")
        found, before, opened, count = [], None, 0, 0
        for chunk, upto, opens, counts in zip(pdf["_chunk"], pdf["upto"], pdf["opens"], pdf["counts"]):
            if before != chunk - 1 or opened + period_micros <= chunk * CHUNK_PERIODS * period_micros:
                opened, count = np.iinfo(np.int64).min // 2, 0
            found.append((opened, count))
            i = int(np.searchsorted(upto, opened + period_micros))
            opened, count = (int(opens[i]), int(counts[i])) if i < len(upto) else (opened, count)
            before = chunk
        return pdf[_CHUNK].assign(opened=[o for o, _ in found], count=[c for _, c in found])

    return run


def _walk_chunk(period_micros: int, quota: int):
    def run(pdf: pd.DataFrame, entry: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_us", "request_id"])
        us = pdf["_us"].to_numpy(np.int64)
        opens, ranks = np.empty(len(us), np.int64), np.empty(len(us), np.int32)
        opened, count, at = int(entry["opened"].iloc[0]), int(entry["count"].iloc[0]), 0
        while at < len(us):
            end = int(np.searchsorted(us, opened + period_micros))
            opens[at:end], ranks[at:end] = opened, count + np.arange(1, end - at + 1)
            if end < len(us):
                opened, count = us[end], 0
            at = end
        return pd.DataFrame(
            {"request_id": pdf["request_id"], "client": pdf["client"], "route": pdf["route"], "us": us, "window_us": opens, "rank": ranks, "over_quota": ranks > quota}
        )

    return run


def _hot_windows(log: DataFrame, quota: int, period_micros: int) -> DataFrame:
    """Replay the limiter for clients with very many requests, a chunk of time per task.

    Which window is open at the start of a chunk depends on all chunks before
    it.  So each chunk first tells, for every way it may begin, how it ends;
    these small maps are followed from chunk to chunk; then all chunks are
    walked in parallel.
    """
    chunk = F.floor(F.unix_micros("ts") / F.lit(CHUNK_PERIODS * period_micros)).alias("_chunk")
    rows = log.select("request_id", "client", "route", F.unix_micros("ts").alias("_us"), chunk).distinct()
    keys = "client string, route string, _chunk long"
    maps = rows.drop("request_id").groupBy(*_CHUNK).applyInPandas(
        _window_map(period_micros), f"{keys}, upto array<long>, opens array<long>, counts array<long>"
    )
    entries = maps.groupBy("client", "route").applyInPandas(_chain_chunks(period_micros), f"{keys}, opened long, count long")
    return rows.groupBy(*_CHUNK).cogroup(entries.groupBy(*_CHUNK)).applyInPandas(_walk_chunk(period_micros, quota), _WALK_SCHEMA)


def limiter_windows(
    log: DataFrame, quota: int = DEFAULT_QUOTA, period_micros: int = MICROS_PER_MINUTE, with_ts: bool = False,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Replay the live limiter: a window opens at a request and lasts ``period``.

    Per client and route, in order of ``ts`` then ``request_id``, the first
    request opens a window ``[open, open + period)``; the first request at
    or after its end opens the next.  The log is hash-partitioned by client and
    route once, sorted within partitions, and walked in order over Arrow
    batches, so many small clients share one Python call.  With ``with_ts`` the
    result also tells each request's own time.

    Clients and routes with more than about ``hot_rows`` requests are cut into
    chunks of time instead (see ``_hot_windows``).
    """
    d = log.select("request_id", "client", "route", "ts")
    hot = hot_groups(d, ["client", "route"], hot_rows)
    heavy = None
    if not hot.isEmpty():
        hot = F.broadcast(hot)  # at most one key per ``hot_rows`` rows
        heavy = _hot_windows(d.join(hot, ["client", "route"], "left_semi"), quota, period_micros)
        d = d.join(hot, ["client", "route"], "left_anti")
    keys = ["client", "route"]
    ordered = (
        d.dropna(subset=[*keys, "ts"])
        .select("request_id", *keys, F.unix_micros("ts").alias("_us"))
        .repartition(*keys)
        .sortWithinPartitions(*keys, "_us", "request_id")
    )
    walked = ordered.mapInArrow(_walk_windows(period_micros, quota), _WALK_SCHEMA)
    if heavy is not None:
        walked = walked.unionByName(heavy)
    return walked.select(
        "request_id", "client", "route",
        F.timestamp_micros("window_us").alias("window_start"), "rank", "over_quota",
        *([F.timestamp_micros("us").alias("ts")] if with_ts else []),
    )
