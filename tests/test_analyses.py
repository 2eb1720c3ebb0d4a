"""Queries without reference SQL: checked against brute force, exact counts or held-out error."""

from __future__ import annotations

import math
from collections import defaultdict

from cohortcraft.operators import graph, models, sketches
from cohortcraft.plans import jobs
from cohortcraft.sources import load_listings, load_predictions, load_reservations, load_users


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    return {v: (min(members), len(members)) for members in groups.values() for v in members}


def test_components_of_a_small_graph(spark):
    # A chain, a star around a busy host, a loop and a lone pair.
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("h", "r1"), ("h", "r2"), ("h", "r3"),
             ("r3", "s"), ("x", "x"), ("p", "q"), ("q", "p")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in graph.connected_components(df).collect()}
    expected = _union_find(edges)
    assert got == {v: c for v, (c, _) in expected.items()}


def test_renter_host_components_match_union_find(spark, sf001):
    reservations = load_reservations(spark, sf001)
    first = models.first_listing(load_listings(spark, sf001))
    edges = [(r.src, r.dst) for r in graph.reservation_edges(reservations, first).collect()]
    expected = _union_find(edges)
    got = {r.user_id: (r.component_id, r.component_size)
           for r in graph.renter_host_components(reservations, first).collect()}
    assert got == expected


def test_renters_and_hosts_are_grouped_by_number(spark, monkeypatch):
    reservations = spark.createDataFrame([("é", "l1"), ("b", "l1"), ("B", "l2"), ("c", "l2"), ("d", "l3"), ("x", "none")], "user_id string, listing_id string")
    hosts = spark.createDataFrame([("l1", "a10"), ("l2", "a9"), ("l3", "d")], "listing_id string, host_user_id string")
    kinds, steps = [], graph.star_rounds
    monkeypatch.setattr(graph, "star_rounds", lambda edges: kinds.append({t for _, t in edges.dtypes}) or steps(edges))
    got = {tuple(r) for r in graph.renter_host_components(reservations, hosts).collect()}
    assert got == {("é", "a10", 3), ("b", "a10", 3), ("a10", "a10", 3), ("B", "B", 3), ("c", "B", 3), ("a9", "B", 3), ("d", "d", 1)}
    assert kinds == [{"bigint"}]


def test_hosts_of_listings_are_those_of_the_first_snapshot(spark):
    rows = [("l1", "2024-01-02", "h1"), ("l1", "2024-01-01", "h3"), ("l1", "2024-01-01", "h2"), ("l1", None, "h0"),
            ("l2", None, "h2"), ("l2", None, "h1"), ("l3", "2024-01-01", None), ("l3", "2024-01-01", "h1"), (None, "2024-01-01", "h1")]
    listings = spark.createDataFrame(rows, "listing_id string, snapshot_date string, host_user_id string").selectExpr(
        "listing_id", "to_date(snapshot_date) AS snapshot_date", "host_user_id", "snapshot_date AS listed_date", "'c' AS city", "'s' AS state")
    want = models.first_listing(listings).select("listing_id", "host_user_id").collect()
    assert set(models.listing_hosts(listings).collect()) == set(want) and len(want) == 4


def test_value_model_beats_the_median_by_ten_percent(spark, sf001):
    scored = {r.listing_id: r.predicted_ltv for r in jobs.host_ltv_model(spark, sf001).collect()}
    first = models.first_listing(load_listings(spark, sf001))
    assert len(scored) == first.count()
    assert all(v is not None and v >= 0 for v in scored.values())
    preds = load_predictions(spark, sf001).groupBy("listing_id").agg({"*": "count", "host_ltv": "first"})
    labels = {r[0]: float(r[2]) for r in preds.collect() if r[1] == 1 and r[2] is not None}
    labels = {k: v for k, v in labels.items() if k in scored}
    median = sorted(labels.values())[len(labels) // 2]
    model_error = sum(abs(scored[k] - v) for k, v in labels.items()) / len(labels)
    baseline = sum(abs(median - v) for v in labels.values()) / len(labels)
    assert model_error <= 0.9 * baseline


def test_approximate_distinct_users_stay_within_bounds(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/users_daily_snapshot.parquet")
    got = {r.month_start: r for r in sketches.approx_users_by_month(raw).collect()}
    exact = {
        r[0]: (r[1], r[2])
        for r in raw.selectExpr("trunc(join_date, 'month') AS m", "user_id")
        .groupBy("m").agg({"user_id": "count", "*": "count"}).collect()
    }
    distinct = {r[0]: r[1] for r in raw.selectExpr("trunc(join_date, 'month') AS m", "user_id")
                .distinct().groupBy("m").count().collect()}
    assert got.keys() == exact.keys()
    for month, row in got.items():
        n = distinct[month]
        bound = 0.05 if n >= 1000 else 0.10
        assert abs(row.approx_users - n) <= bound * n
        assert row.exact_rows == exact[month][1]


def test_approximate_quantiles_have_ranks_within_one_percent(spark, sf001):
    got = jobs.approx_ltv_quantiles_monthly(spark, sf001).collect()
    dim = models.dim_users(load_users(spark, sf001))
    per_listing = models.listing_value(models.first_listing(load_listings(spark, sf001)),
                                       load_predictions(spark, sf001)).where("ltv IS NOT NULL")
    rows = per_listing.join(dim, per_listing["host_user_id"] == dim["user_id"]).selectExpr(
        "trunc(join_date, 'month') AS m", "ltv").collect()
    by_month = defaultdict(list)
    for r in rows:
        by_month[r.m].append(r.ltv)
    assert {r.cohort_period for r in got} == set(by_month)
    for r in got:
        ordered = sorted(by_month[r.cohort_period])
        n = len(ordered)
        assert r.listing_count == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks and min(abs(rank - target) for rank in ranks) <= slack


def test_frequent_cities_respect_the_share_bounds(spark, sf001):
    first = models.first_listing(load_listings(spark, sf001))
    got = {r.city: r.approx_listings for r in sketches.frequent_cities(first).collect()}
    cities = [r.city.strip().lower() for r in first.select("city").collect() if r.city is not None]
    counts = defaultdict(int)
    for c in cities:
        counts[c] += 1
    total = len(cities)
    for city, n in counts.items():
        if n >= 0.011 * total:
            assert city in got
        if n < 0.009 * total:
            assert city not in got
    for city, n in got.items():
        assert abs(n - counts[city]) <= 0.001 * total
