"""Stock transfers against lining up single units, and the laws of the plan."""

import random
from collections import Counter
from itertools import repeat
from shelfwise.operators.transfers import stock_balance, stock_transfers


def plain(rows):
    """`rows` are (date, store, product, inventory, sold)."""
    demand, latest = Counter(), {}
    for date, store, product, inventory, sold in rows:
        demand[product, store] += sold
        latest.setdefault((product, store), []).append((date, inventory))
    stock = {k: max(0, min(i for d, i in v if d == max(v)[0])) for k, v in latest.items()}
    plan = Counter()
    for product in {p for p, _ in stock}:
        stores = [s for p, s in stock if p == product]
        wanted = {s: max(0, demand[product, s]) for s in stores}
        if not sum(wanted.values()):
            continue
        total = sum(stock[product, s] for s in stores)
        gap = {s: stock[product, s] - total * wanted[s] // sum(wanted.values()) for s in stores}
        line = lambda sign: [x for s in sorted(stores, key=lambda s: (-sign * gap[s], s)) for x in repeat(s, max(0, sign * gap[s]))]
        plan.update((product, a, b) for a, b in zip(line(1), line(-1)))
    return dict(plan)


def found(table):
    return {tuple(r)[:3]: r["units"] for r in table.collect()}


def test_equals_lining_up_units(spark):
    rng = random.Random(2)
    rows = [
        (f"2024-01-{rng.randrange(1, 9):02}", f"s{rng.randrange(30)}", f"p{rng.randrange(12)}", rng.choice([0, 0, 5, 40, -3, rng.randrange(300)]), rng.choice([0, 1, 2, 9, -1]))
        for _ in range(900)
    ]
    rows += [("2024-01-01", "s1", "unsold", 50, 0), ("2024-01-01", "s1", "alone", 50, 3)]
    rows += [("2024-01-01", f"s{i}", "level", 10, 1) for i in range(4)]
    clean = spark.createDataFrame(rows, "sale_date string, store_id string, product_id string, inventory_level int, units_sold int")
    clean = clean.withColumn("sale_date", clean["sale_date"].cast("date"))
    want = plain(rows)
    assert found(stock_transfers(clean)) == want and len(want) > 100
    assert stock_transfers(clean.limit(0)).count() == 0


def test_shares_are_exact(spark):
    rows = [("a", 2_000_000_000, 2_000_000_000), ("b", 2_147_483_647, 3), ("c", 0, 2_147_483_647)]
    clean = spark.createDataFrame(rows, "store_id string, inventory_level int, units_sold int").selectExpr(
        "*", "'p' AS product_id", "DATE '2024-01-01' AS sale_date"
    )
    total, sold = (sum(r[n] for r in rows) for n in (1, 2))
    assert {r["store_id"]: r["target"] for r in stock_balance(clean).collect()} == {r[0]: total * r[2] // sold for r in rows}
