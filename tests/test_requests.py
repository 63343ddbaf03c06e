"""Request-log audits and reports checked against brute-force Python.

The log below is made up for the tests: one hot client sends long bursts
(more than a quota per minute, and pauses shorter than a minute, so its
sessions span many windows), others send a few requests, and some rows are
repeated as log shipping does.
"""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidyspark.operators import quota

BASE = datetime(2026, 1, 5, 0, 0, 0, tzinfo=timezone.utc)
SCHEMA = (
    "request_id long, ts timestamp, logged_at timestamp, client string, route string, "
    "dataset string, status int, latency_ms int"
)


def make_log(n=4000, seed=7):
    rnd = random.Random(seed)
    rows, t = [], 0.0
    for rid in range(1, n + 1):
        hot = rnd.random() < 0.6
        client = "203.0.113.7" if hot else f"10.0.0.{rnd.randrange(12)}"
        t += rnd.expovariate(40.0 if hot else 2.0)
        ts = BASE + timedelta(seconds=t)
        late = rnd.random() < 0.05
        logged = ts + timedelta(seconds=rnd.uniform(200, 3000) if late else rnd.uniform(0.01, 2))
        route = rnd.choice(["/data/", "/data/", "/data", "/data/analytics"])
        status = rnd.choice([200, 200, 200, 429, 500])
        dataset = rnd.choice([None, "FINDEXData", "findexdata", "FINDEXSeries"])
        latency = None if rnd.random() < 0.1 else rnd.randrange(5, 900)
        row = (rid, ts, logged, client, route, dataset, status, latency)
        rows.append(row)
        if rnd.random() < 0.03:
            rows.append(row)
    return rows


@pytest.fixture(scope="module")
def log_rows():
    return make_log()


@pytest.fixture()
def log(spark, log_rows):
    return spark.createDataFrame(log_rows, SCHEMA).repartition(5)


def unique(rows):
    return list({r[0]: r for r in rows}.values())


def us(ts):
    return int(ts.timestamp() * 1_000_000 + 0.5)


@pytest.mark.parametrize("hot_rows", [5, 1_000_000])
def test_quota_audit_matches_row_number(log, log_rows, hot_rows):
    groups = defaultdict(list)
    for r in unique(log_rows):
        groups[(r[3], r[4], us(r[1]) // 60_000_000)].append((us(r[1]), r[0]))
    expected = {}
    for key, items in groups.items():
        for rank, (_, rid) in enumerate(sorted(items), 1):
            expected[rid] = rank
    audit = quota.quota_audit(log, quota=20, hot_group_rows=hot_rows)
    got = {r.request_id: (r.rank, r.over_quota) for r in audit.collect()}
    assert {k: v[0] for k, v in got.items()} == expected
    assert all(v[1] == (v[0] > 20) for v in got.values())
    assert any(v[1] for v in got.values())


def brute_limiter(rows, quota_n, period_us=60_000_000):
    by_key = defaultdict(list)
    for r in unique(rows):
        by_key[(r[3], r[4])].append((us(r[1]), r[0]))
    out = {}
    for items in by_key.values():
        opened, count = None, 0
        for t, rid in sorted(items):
            if opened is None or t >= opened + period_us:
                opened, count = t, 0
            count += 1
            out[rid] = (opened, count, count > quota_n)
    return out


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_limiter_windows_match_brute_force(spark, log, log_rows, batch_rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        got = {
            r.request_id: (r.w, r.rank, r.over_quota)
            for r in quota.limiter_windows(log, quota=20)
            .select("request_id", F.unix_micros("window_start").alias("w"), "rank", "over_quota")
            .collect()
        }
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == brute_limiter(log_rows, 20)


def test_limiter_windows_shuffle_the_log_once(log):
    plan = quota.limiter_windows(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan, plan


def test_limiter_windows_with_a_longer_period(spark, log, log_rows):
    period = 5 * 60_000_000
    got = {
        r.request_id: (r.w, r.rank, r.over_quota)
        for r in quota.limiter_windows(log, quota=50, period_micros=period)
        .select("request_id", F.unix_micros("window_start").alias("w"), "rank", "over_quota")
        .collect()
    }
    assert got == brute_limiter(log_rows, 50, period)


@pytest.mark.parametrize("period", [60_000_000, 7_000_000, 1_000_000])
def test_limiter_windows_of_clients_that_never_pause(spark, period):
    """Busy clients are walked in chunks of time by many tasks; made-up requests, mostly without a pause of a period."""
    random.seed(period)
    start, rows = datetime(2026, 1, 5, tzinfo=timezone.utc), []
    for client in ("a", "b", "c"):
        at = 0
        for _ in range(1500 if client != "c" else 30):
            at += random.choice([0, 1, 300_000, 900_000, 5_000_000, 20_000_000 if client == "a" else 70_000_000])
            rows.append((len(rows), start + timedelta(microseconds=at), start, client, "/data/", 200))
    log = spark.createDataFrame(rows + rows[:50], "request_id long, ts timestamp, logged_at timestamp, client string, route string, status int")
    found = quota.limiter_windows(log, quota=5, period_micros=period, hot_rows=500)
    got = {r.request_id: (r.w, r.rank, r.over_quota) for r in found.withColumn("w", F.unix_micros("window_start")).collect()}
    assert got == brute_limiter(rows, 5, period) and found.count() == len(rows)


@pytest.mark.parametrize("hot_rows", [10, 1_000_000])
def test_rank_in_groups_equals_row_number(spark, hot_rows):
    df = spark.range(0, 3000).select(
        (F.col("id") % 3).alias("g"), ((F.col("id") * 37) % 1000).alias("t"), F.col("id").alias("i")
    )
    df = df.union(spark.createDataFrame([(7, 5, 99999)], df.schema))
    ranked = quota.rank_in_groups(
        df.withColumn("s", F.floor(F.col("t") / 50)), ["g"], [F.col("t"), F.col("i")], "s", hot_rows=hot_rows
    )
    got = {(r.g, r.i): r["rank"] for r in ranked.collect()}
    rows = sorted(df.collect(), key=lambda r: (r.g, r.t, r.i))
    expected, last, n = {}, None, 0
    for r in rows:
        n = n + 1 if r.g == last else 1
        last = r.g
        expected[(r.g, r.i)] = n
    assert got == expected
