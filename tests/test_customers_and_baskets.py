"""Customers per range of days and association rules, against plain counts of made-up orders."""

import datetime as dt
import os
import random
from itertools import combinations

import pytest

from soukflow.operators import association, customer_ranges

ORDERS = "event_type string, email string, event_ts timestamp"


def _files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_ranges_count_each_customer_once(spark, tmp_path):
    rng = random.Random(3)
    start = dt.datetime(2025, 3, 1, 12)
    rows = [
        ("order_created", f"{rng.choice(['a', 'A'])}{rng.randint(0, 400)}@x.io", start + dt.timedelta(days=rng.choice([0, 1, 2, 5, 9])))
        for _ in range(900)
    ]
    store = customer_ranges.daily_sketches(str(tmp_path / "days"))
    odd = [("order_created", None, start), ("order_created", "b@x.io", None), ("refund_issued", "c@x.io", start)]
    customer_ranges.add_customers(spark.createDataFrame(rows[:800] + odd, ORDERS), store)
    before = _files(tmp_path)
    late = [row for row in rows[800:] if row[2] == start]
    assert customer_ranges.add_customers(spark.createDataFrame(late, ORDERS), store) == [start.date()]
    assert before < _files(tmp_path) and all("day=2025-03-01" in path for path in _files(tmp_path) - before)

    landed = [(email.lower(), at.date()) for _, email, at in rows[:800] + late]
    days = sorted({day for _, day in landed})
    found = {(r.from_day, r.to_day): r.customers for r in customer_ranges.customers_by_date_range(spark, store).collect()}
    assert set(found) == {(a, b) for a in days for b in days if a <= b}
    for (first, last), customers in found.items():
        exact = len({email for email, day in landed if first <= day <= last})
        assert abs(customers - exact) <= max(1, 0.03 * exact)


def test_ranges_of_nothing(spark, tmp_path):
    store = customer_ranges.daily_sketches(str(tmp_path / "none"))
    assert customer_ranges.add_customers(spark.createDataFrame([], ORDERS), store) == []
    assert customer_ranges.customers_by_date_range(spark, store).count() == 0


def test_rules_equal_a_plain_count_of_all_sets(spark):
    rng = random.Random(8)
    baskets = [sorted(rng.sample("ABCDEFG", rng.choice([0, 1, 2, 3, 5]))) for _ in range(400)]
    filled = [set(b) for b in baskets if b]
    found = association.sku_association_rules(spark.createDataFrame([(b,) for b in baskets], "skus array<string>"), "0.05", "0.5")
    got = {(tuple(r.antecedent), r.consequent): r[2:] for r in found.collect()}

    def holding(skus):
        return sum(set(skus) <= basket for basket in filled)

    expected = {}
    for size in range(2, 6):
        for skus in combinations("ABCDEFG", size):
            both = holding(skus)
            for sku in skus if 20 * both >= len(filled) else ():
                rest = tuple(s for s in skus if s != sku)
                if 2 * both >= holding(rest):
                    confidence = both / holding(rest)
                    lift = confidence / (holding(sku) / len(filled))
                    expected[rest, sku] = pytest.approx((both, both / len(filled), confidence, lift))
    assert len(expected) > 10 and got == expected


def test_a_rule_right_at_both_limits_counts(spark):
    baskets = [["A", "B"]] + [["A"]] * 9 + [["C"]] * 990
    found = association.sku_association_rules(spark.createDataFrame([(b,) for b in baskets], "skus array<string>"))
    assert {(*r.antecedent, r.consequent, r.baskets) for r in found.collect()} == {("A", "B", 1), ("B", "A", 1)}


def test_rules_of_no_baskets(spark):
    assert association.sku_association_rules(spark.createDataFrame([([],)], "skus array<string>")).count() == 0
