"""Products bought together. All customers and products are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ordertide.operators.baskets import also_bought


def _brute_force(orders, top):
    baskets = {}
    for user, product in orders:
        if user is not None and product is not None:
            baskets.setdefault(user, set()).add(product)
    shared = Counter((a, b) for basket in baskets.values() for a in basket for b in basket if a != b)
    ranked = {}
    for (a, b), n in sorted(shared.items(), key=lambda x: (-x[1], x[0][1].encode())):
        ranked.setdefault(a, []).append((b, n))
    return {(a, i, b, n) for a, found in ranked.items() for i, (b, n) in enumerate(found[:top], 1)}


@pytest.mark.parametrize("large_basket", [0, 3, 12, 1000])
def test_best_pairs_match_brute_force(spark, large_basket):
    rng = random.Random(large_basket)
    products = [f"p{i}" for i in range(40)] + ["", "é", "P 1"]
    orders = [("reseller", p) for p in products] + [("second", p) for p in products[5:30]]
    orders += [(f"u{int(rng.paretovariate(0.7)) % 60}", rng.choice(products)) for _ in range(300)]
    orders += orders[:20] + [(None, "p1"), ("u1", None), (None, None), ("only", "alone"), ("", "p2"), ("", "p3")]
    found = also_bought(spark.createDataFrame(orders, "user_id string, product_id string"), 4, large_basket)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _brute_force(orders, 4)


def test_no_orders(spark):
    assert also_bought(spark.createDataFrame([], "user_id string, product_id string")).collect() == []
