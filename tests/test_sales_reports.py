import datetime as dt
import itertools
import os
import random

from tillfold.functions.text import tidy_label
from tillfold.operators import returns

SCHEMA = "InvoiceNo long, CustomerID long, InvoiceDate string, ProductName string, Quantity long, UnitPrice double, store string, received_at timestamp_ntz"
START = dt.datetime(2024, 1, 30, 9)


def _lines(spark, rng, n):
    rows = []
    for _ in range(n):
        t = START + dt.timedelta(minutes=rng.randrange(60 * 24 * 70))
        date = rng.choice([t.strftime("%Y-%m-%d %H:%M:%S")] * 5 + ["unknown", None])
        product = rng.choice(["milk", " MILK", "rye  bread", "Rye Bread", None, " "])
        price = rng.choice([1.0, 1.5, None, float("nan")])
        rows.append((rng.randrange(12), rng.choice([None, 1, 2, 3, 4]), date, product, rng.choice([-2, -1, 0, 1, 2, 3, None]), price, rng.choice(["hue", "HUE ", None]), t))
    rows += rows[:20]
    return rows, spark.createDataFrame(rows, SCHEMA)


def _label(text):
    return " ".join((text or "").split()).title() or None


def _distinct(rows):
    return list({repr(r): r for r in rows}.values())


def test_returned_units_meet_sold_units_one_by_one(spark):
    rows, lines = _lines(spark, random.Random(2), 700)
    price = lambda r: None if r[5] is None or r[5] != r[5] else r[5]
    order = lambda r: (r[7], price(r) is not None, price(r) or 0, r[4])
    want = {}
    groups = {}
    for r in sorted((r for r in _distinct(rows) if r[4]), key=order):
        groups.setdefault((r[0], _label(r[3])), []).append(r)
    for (invoice, product), members in groups.items():
        units = lambda sign: [(i, r) for i, r in enumerate(members) if r[4] * sign > 0 for _ in range(abs(r[4]))]
        sold = iter(units(1) if product else ())
        for i, r in units(-1):
            j, s = next(sold, (None, None))
            key = (invoice, product, i, j, r[7], price(r), s and s[7], s and price(s))
            want[key] = want.get(key, 0) + 1
    got = [tuple(r) for r in returns.match_returns(lines).collect()]
    assert sorted(got, key=repr) == sorted(((k[0], k[1], *k[4:], n) for k, n in want.items()), key=repr)
    assert any(r[4] is None for r in got) and any(r[4] is not None for r in got)


def test_price_changes_carry_prices_over_days(spark):
    rows, lines = _lines(spark, random.Random(3), 300)
    priced = sorted((_label(r[3]), r[7], r[5], r[0]) for r in _distinct(rows) if _label(r[3]) and r[5] and r[5] == r[5])
    want = [
        (b[3], b[0], b[1], b[2], a[2], a[1]) for a, b in zip(priced, priced[1:]) if a[0] == b[0] and a[2] != b[2]
    ]
    assert sorted(map(tuple, returns.price_changes(lines).collect())) == sorted(want)


def test_tidy_labels(spark):
    df = spark.createDataFrame([(" rye\t  BREAD ",), ("  ",), (None,), ("a/b 2nd",)], "s string")
    assert [r[0] for r in df.select(tidy_label(df["s"])).collect()] == ["Rye Bread", None, None, "A/B 2Nd"]
