"""The chunked order timeline and connected components against brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from soukflow.operators import components, timeline


def test_timeline_matches_brute_force_with_hot_orders(spark):
    rnd = random.Random(7)
    rows = []
    base = dt.datetime(2025, 1, 1)
    for i in range(400):
        order = "HOT" if i % 3 else f"O{i % 7}"
        ts = None if i % 17 == 0 else base + dt.timedelta(minutes=rnd.randint(0, 50))
        rows.append((f"e{i:04d}", order, f"t{i % 5}", "v", ts))
    rows.append(("x1", None, "t", "v", base))
    df = spark.createDataFrame(rows, "event_id string, order_id string, event_type string, vendor string, event_ts timestamp")
    got = {r.event_id: r for r in timeline.order_event_timeline(df, hot_threshold=40, chunk_events=25).collect()}

    expected = {}
    by_order = {}
    for r in rows:
        if r[1] is not None:
            by_order.setdefault(r[1], []).append(r)
    for order, evs in by_order.items():
        evs.sort(key=lambda r: (r[4] is None, r[4] or base, r[0]))
        for i, r in enumerate(evs):
            prev = evs[i - 1] if i else None
            gap = None
            if prev is not None and prev[4] is not None and r[4] is not None:
                gap = int((r[4] - prev[4]).total_seconds())
            expected[r[0]] = (i + 1, prev[2] if prev else None, gap)
    assert set(got) == set(expected)
    for eid, (seq, prev_type, gap) in expected.items():
        g = got[eid]
        assert (g.seq, g.prev_event_type, g.gap_seconds) == (seq, prev_type, gap), eid


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(100, 119)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(members[find(n)]) for n in nodes}

    got = components.connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    assert {r.node: r.label for r in got.collect()} == want


def test_identity_graph_ignores_placeholder_orders(spark):
    rows = [
        ("O1", "a@x"), ("O1", "b@x"), ("O2", "b@x"), ("O2", "c@x"),
        ("ORD-UNKNOWN-0001", "c@x"), ("ORD-UNKNOWN-0001", "d@x"), (None, "d@x"), ("O3", "e@x"),
    ]
    df = spark.createDataFrame(rows, "order_id string, email_key string")
    got = {r.email_key: (r.customer_key, r.group_size) for r in components.customer_identity_graph(df).collect()}
    assert got == {
        "a@x": ("a@x", 3), "b@x": ("a@x", 3), "c@x": ("a@x", 3), "d@x": ("d@x", 1), "e@x": ("e@x", 1),
    }


def test_timeline_resolves_each_event_once(spark):
    resolved = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def order_id(number):
        resolved.add(1)
        return "HOT" if number % 3 else "O1"

    numbers = spark.range(60).withColumn("order_id", order_id("id"))
    events = numbers.selectExpr(
        "cast(id as string) AS event_id", "order_id", "'t' AS event_type", "'v' AS vendor", "timestamp_seconds(id) AS event_ts"
    )
    history = timeline.order_event_timeline(events, hot_threshold=30, chunk_events=15).collect()
    assert sorted(row.seq for row in history if row.order_id == "HOT") == list(range(1, 41))
    assert resolved.value == 60
