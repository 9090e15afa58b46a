"""Custom operators checked against brute-force versions on small built rows."""

import datetime as dt
import math
import random
import statistics

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowtide.operators import anomaly, geo, graph, grouped, sketches

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 4, 8, 22, 0, tzinfo=UTC)


def _minute_rollup(spark, values):
    rows = [(T0 + dt.timedelta(minutes=m), b, 1, i % 3) for i, (m, b) in enumerate(values)]
    return spark.createDataFrame(rows, "minute timestamp, total_bytes bigint, total_packets bigint, batch_id bigint")


def _series(rng, n=400):
    minutes = sorted(rng.sample(range(0, 3000), n))
    return [(m, rng.choice([rng.randint(0, 1000), rng.randint(0, 100000)])) for m in minutes]


def test_ewma_matches_a_sequential_loop(spark):
    rng = random.Random(7)
    values = _series(rng)
    # Split each minute's bytes over two partial rows to exercise the merge.
    rows = [(m, b // 2) for m, b in values] + [(m, b - b // 2) for m, b in values]
    got = anomaly.ewma_bandwidth_baseline(_minute_rollup(spark, rows), 0.1).collect()
    e = None
    want = []
    for m, b in values:
        e = float(b) if e is None else 0.1 * b + 0.9 * e
        want.append((T0 + dt.timedelta(minutes=m), b, e))
    assert [(r["minute"].astimezone(UTC), r["total_bytes"]) for r in got] == [(m, b) for m, b, _ in want]
    for r, (_, _, w) in zip(got, want):
        assert r["ewma_bytes"] == pytest.approx(w, rel=1e-9, abs=1e-6)


def test_spikes_match_a_brute_force_scan(spark):
    rng = random.Random(3)
    values = _series(rng, 500)
    got = {r["minute"].astimezone(UTC): r["zscore"] for r in anomaly.detect_spikes(_minute_rollup(spark, values), 60, 2.0).collect()}
    want = {}
    for m, b in values:
        base = [x for mm, x in values if m - 60 <= mm < m]
        if len(base) >= 2:
            s = pd.Series(base, dtype=float)
            if s.std() > 0 and (b - s.mean()) / s.std() >= 2.0:
                want[T0 + dt.timedelta(minutes=m)] = (b - s.mean()) / s.std()
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_components_match_union_find(spark):
    rng = random.Random(11)
    ips = [f"10.0.{rng.randint(0, 3)}.{rng.randint(0, 255)}" for _ in range(120)]
    edges = [(rng.choice(ips), rng.choice(ips)) for _ in range(90)] + [("10.9.0.1", "10.9.0.1")]
    flows = spark.createDataFrame(edges, "src_ip string, dst_ip string")
    got = {r["ip"]: (r["component"], r["component_size"]) for r in graph.peer_components(flows).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    def num(s):
        return tuple(int(p) for p in s.split("."))

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=num)] = min(ra, rb, key=num)
    groups = {}
    for n in {x for e in edges for x in e}:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g, key=num), len(g)) for g in groups.values() for n in g}
    assert got == want


def test_geo_matching_matches_brute_force(spark):
    ranges = [(1, 167772160, 167772160 + 4095, "a", "x"), (2, 167772160 + 70000, 167772160 + 200000, "b", None)]
    rdf = spark.createDataFrame([(i, lo, hi, "c", reg, cty) for i, lo, hi, reg, cty in ranges],
                                "range_id bigint, ip_from bigint, ip_to bigint, cidr string, region string, country string")
    rng = random.Random(5)
    nums = [167772160 + rng.randint(0, 250000) for _ in range(300)]
    ips = [f"{n >> 24}.{(n >> 16) & 255}.{(n >> 8) & 255}.{n & 255}" for n in nums]
    flows = spark.createDataFrame([(ip, 10) for ip in ips], "src_ip string, bytes bigint")
    got = {r["region"]: (r["flows"], r["sources"]) for r in geo.geo_heatmap(flows, rdf).collect()}
    want = {}
    for n, ip in zip(nums, ips):
        reg = next((r for _, lo, hi, r, _ in ranges if lo <= n <= hi), None)
        want.setdefault(reg, []).append(ip)
    assert got == {k: (len(v), len(set(v))) for k, v in want.items()}


def test_salted_top_k_matches_full_sort(spark):
    rng = random.Random(2)
    rows = [("hot" if rng.random() < 0.5 else f"g{rng.randint(0, 5)}", f"s{i}", rng.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, s string, v bigint")
    got = sorted((r["g"], r["rank"], r["s"]) for r in grouped.top_k_per_group(df, ["g"], [F.desc("v"), F.asc("s")], 3, "s", 16).collect())
    want = []
    for g in {r[0] for r in rows}:
        top = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        want += [(g, i + 1, r[1]) for i, r in enumerate(top)]
    assert got == sorted(want)


def test_heavy_hitters_and_sketches(spark):
    rng = random.Random(9)
    rows = [("hot", rng.randint(1000, 2000), f"d{rng.randint(0, 80)}") for _ in range(500)]
    rows += [(f"s{rng.randint(0, 400)}", rng.randint(1, 100), f"d{rng.randint(0, 5000)}") for _ in range(3000)]
    df = spark.createDataFrame(rows, "src_ip string, bytes bigint, dst_ip string")
    total = sum(b for _, b, _ in rows)
    per = {}
    for s, b, _ in rows:
        per[s] = per.get(s, 0) + b
    got = {r["src_ip"]: r["est_share"] for r in sketches.approx_heavy_hitters(df, 0.01).collect()}
    assert got.keys() == {s for s, b in per.items() if b >= 0.01 * total}
    assert all(abs(got[s] - per[s] / total) <= 0.001 for s in got)
    peers = {r["src_ip"]: r["peers_estimate"] for r in sketches.approx_distinct_peers_per_source(df).collect()}
    exact = {}
    for s, _, d in rows:
        exact.setdefault(s, set()).add(d)
    for s, d in exact.items():
        n = len(d)
        assert peers[s] == n if n <= 100 else abs(peers[s] - n) <= 0.05 * n


def test_forecast_uses_the_daily_profile(spark):
    values = [(d * 1440 + 60, 1000 * (d + 1)) for d in range(7)]
    rollup = _minute_rollup(spark, values)
    as_of = T0 + dt.timedelta(days=7)
    rows = anomaly.bandwidth_forecast(rollup, as_of, hours=2, history_days=7).collect()
    assert len(rows) == 120
    at = {r["minute"].astimezone(UTC): r for r in rows}
    hit = at[T0 + dt.timedelta(days=7, minutes=60)]
    assert hit["forecast_bytes"] == pytest.approx(sum(b for _, b in values) / 7) and hit["samples"] == 7
    assert at[T0 + dt.timedelta(days=7, minutes=61)]["forecast_bytes"] == 0


def test_source_scores_compare_recent_hours_with_all_history(spark):
    as_of = T0 + dt.timedelta(days=40)
    history, recent = [100, 300, 200], [5000, 7000]
    rows = [(T0 + dt.timedelta(hours=h), "a", b) for h, b in enumerate(history)]
    rows += [(as_of - dt.timedelta(hours=h + 1), "a", b) for h, b in enumerate(recent)] + [(as_of - dt.timedelta(hours=1), "new", 5), (T0, "gone", 5)]
    flows = spark.createDataFrame(rows, "ts timestamp, src_ip string, bytes bigint")
    got = {r["src_ip"]: (r["recent_bytes"], r["history_hours"], r["score"]) for r in anomaly.source_anomaly_scores(flows, as_of, 24).collect()}
    past, now = ([math.log1p(b) for b in x] for x in (history, recent))
    want = (statistics.mean(now) - statistics.mean(past)) / statistics.stdev(past)
    assert got == {"a": (12000, 3, pytest.approx(want)), "new": (5, 0, None)}


def test_few_sources_per_minute_are_counted_exactly(spark):
    rows = [(T0 + dt.timedelta(seconds=s), f"s{s % 7}") for s in range(90)]
    got = sketches.approx_distinct_sources_per_minute(spark.createDataFrame(rows, "ts timestamp, src_ip string")).collect()
    assert {r["minute"].astimezone(UTC): r["sources_estimate"] for r in got} == {T0: 7, T0 + dt.timedelta(minutes=1): 7}


def test_quantiles_stay_within_the_rank_bound(spark):
    rng = random.Random(4)
    rows = [("TCP" if i % 3 else "udp", rng.randint(0, 10**6)) for i in range(5000)]
    df = spark.createDataFrame(rows, "protocol string, bytes bigint")
    for r in sketches.approx_flow_size_quantiles(df).collect():
        values = sorted(b for p, b in rows if p == r["protocol"])
        n = len(values)
        for q, col in ((0.5, "p50_bytes"), (0.95, "p95_bytes"), (0.99, "p99_bytes")):
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)
