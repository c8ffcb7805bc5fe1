import datetime as dt
import itertools
import os
import random
from tillfold.plans.churn_risk import churn_risk
from tillfold.session import read_report

LINES = "InvoiceNo long, ProductName string, Quantity long, UnitPrice double, received_at timestamp_ntz"


def _baskets(rows):
    """Sessions of distinct lines per invoice, and whether a later line closed them."""
    last = max(r[4] for r in rows)
    pause, out = dt.timedelta(minutes=30), []
    for invoice, group in itertools.groupby(sorted(set(rows), key=lambda r: (r[0], r[4])), key=lambda r: r[0]):
        session = []
        for r in [*group, None]:
            if session and (r is None or r[4] - session[-1][4] > pause):
                if last - session[-1][4] > pause:
                    units = {}
                    for _, product, quantity, _, _ in session:
                        units[product] = units.get(product, 0) + (quantity or 0)
                    items = sorted(p for p, n in units.items() if p is not None and n >= 1)
                    amount = sum((q or 0) * (p or 0) for _, _, q, p, _ in session)
                    out.append((invoice, session[0][4], session[-1][4], len(session), items, round(amount, 6)))
                session = []
            session.append(r)
    return sorted(out)


def _follows(visits, pattern):
    at = 0
    for items in pattern:
        while at < len(visits) and not set(items) <= visits[at]:
            at += 1
        if at == len(visits):
            return False
        at += 1
    return True


def test_churn_risk_ranks_customers_who_stopped(spark, scratch):
    rng = random.Random(11)
    end, rows = dt.datetime(2024, 12, 31, 12), [(0, "2024-12-31 12:00:00", 1, 1.0, 0)]
    for customer in range(1, 700):
        pause, stopped = rng.choice([5, 20, 60]), rng.random() < 0.4
        day = rng.randrange(300, 500)
        until = rng.randrange(60, 300) if stopped else 0
        while day > until:
            rows.append((customer, (end - dt.timedelta(days=day)).strftime("%Y-%m-%d %H:%M:%S"), rng.choice([1, 2, -1, None]), 2.5, day))
            day -= rng.randrange(1, 2 * pause)
    lines = spark.createDataFrame(rows + rows[:9] + [(None, "2025-06-01 00:00:00", 1, 1.0, 0)], "CustomerID long, InvoiceDate string, Quantity long, UnitPrice double, n int")
    got = churn_risk(lines, os.path.join(scratch, "model"), "churn_test").collect()
    asked = end - dt.timedelta(days=90)
    for r in got:
        known = [(d, q) for c, date, q, _, _ in rows if c == r.CustomerID and (d := dt.datetime.fromisoformat(date)) <= r.as_of]
        assert (r.Recency, r.Frequency) == ((r.as_of - max(d for d, _ in known)).days, len(known))
        assert abs(r.Monetary - sum(2.5 * (q or 0) for _, q in known)) < 1e-6 or r.CustomerID == 0
        assert (r.as_of == asked) == (r.part != "now") == (r.lost is not None) and 0 <= r.risk <= 1
    test = [r for r in got if r.part == "test"]
    lost, stayed = [r.risk for r in test if r.lost], [r.risk for r in test if not r.lost]
    assert len(test) > 100
    assert sum((a > b) + (a == b) / 2 for a in lost for b in stayed) >= 0.65 * len(lost) * len(stayed)
    report = read_report(spark, "churn_test", "held_out").first()
    assert report.customers == len(test) and report.accuracy > 0.6
    nobody = churn_risk(lines.where("CustomerID < 0"), os.path.join(scratch, "none"))
    assert nobody.collect() == []
