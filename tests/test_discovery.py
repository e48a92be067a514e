"""Discovered keys and rules, persons, histories, waits and drift on small made-up tables."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from tessera.plans import behaviour, matching
from tessera.schemas import BRONZE_DDL, SILVER_DDL


def test_persons_with_several_ids(spark):
    rng = random.Random(3)
    name = lambda: "".join(rng.choices("abcdefghijklmnop", k=7))
    people = [(i, name(), name(), date(1950, 1, 1) + timedelta(rng.randrange(15_000))) for i in range(1000)]
    people += [(1000 + i, f" {f.upper()}", last[1:], born) for i, f, last, born in people[:50]]
    people += [(2000 + i, f[:-1], last, born) for i, f, last, born in people[1000:1050]]  # a chain over the second id
    people += [(5000 + i, "Ann", "Smith", date(1900, 1, 1)) for i in range(400)]  # a placeholder birthdate and a common name
    people += [(4000, None, "x", None), (4001, "", " ", date(1980, 1, 1)), (4002, "", " ", date(1980, 1, 1))]
    found = matching.customer_matches(spark.createDataFrame(people, "customer_id long, firstname string, lastname string, birthdate date")).collect()
    assert len(found) == len(people)
    assert {r.customer_id: r.person_id for r in found} == {i: i - 3000 if 3000 <= i < 3050 and f != "Ann" else i % 1000 if 1000 <= i < 1050 else i for i, f, *_ in people}


def test_customer_history(spark):
    day = lambda n: date(2024, 1, n)
    rows = [
        (1, "K", "Ann ", "Lee", "S", "F", day(5)), (1, "K", "Ann", "Lee", "s", "F", day(9)), (1, "K", "Ann", "Ray", "M", "F", day(20)),
        (1, "K", "Ann", "Zoe", "M", "F", day(20)), (1, "K", "An", "Lee", "S", None, None), (None, "K", "Ann", "Lee", "S", "F", day(1)),
        (2, None, None, None, None, None, day(3)),
    ]
    found = behaviour.customer_history(spark.createDataFrame(rows * 2, BRONZE_DDL["crm_cust_info"])).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, "K", "An", "Lee", "Single", "n/a", None, day(4)), (1, "K", "Ann", "Lee", "Single", "Female", day(5), day(19)),
        (1, "K", "Ann", "Ray", "Married", "Female", day(20), None), (2, None, None, None, "n/a", "n/a", day(3), None),
    ], key=str)


@pytest.fixture(scope="module")
def lines(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(4000):
        day = rng.choice([None, date(2025, rng.randint(1, 5), rng.randint(1, 28)), date(2026, 2, 1)])
        rows.append(("o", "p", rng.choice([None, *range(90)]), day, None, None, rng.choice([None, rng.randint(1, 500)]), rng.choice([1, 1, 1, 7]), None, None))
    return rows, spark.createDataFrame(rows, SILVER_DDL["crm_sales_details"])


def test_reorder_survival(lines):
    rows, table = lines
    days = defaultdict(set)
    for r in rows:
        if r[2] is not None and r[3] and r[3] < date(2026, 1, 1):
            days[r[2]].add(r[3])
    waits = []
    for own in days.values():
        own = sorted(own)
        waits += [((b - a).days, True) for a, b in zip(own, own[1:], strict=False)] + [((date(2026, 1, 1) - own[-1]).days, False)]
    expected, lasting = [], 1.0
    for length in sorted({n for n, done in waits if done}):
        waiting, reordered = sum(n >= length for n, _ in waits), sum(w == (length, True) for w in waits)
        lasting *= 1 - reordered / waiting
        expected.append((length, waiting, reordered, pytest.approx(lasting)))
    assert sorted(map(tuple, behaviour.reorder_survival(table, "2026-01-01").collect())) == expected


def test_measure_drift(lines):
    rows, table = lines
    values = defaultdict(list)
    for r in rows:
        for at, measure in ((6, "sls_sales"), (7, "sls_quantity"), (8, "sls_price")):
            if r[3] and r[at] is not None:
                values[measure, r[3].replace(day=1)].append(r[at])
    found = {(r.measure, r.order_month): r for r in behaviour.measure_drift(table).collect()}
    assert set(found) == set(values)
    months = sorted(values)
    for before, key in zip([None, *months], months, strict=False):
        own, r = values[key], found[key]
        assert r.lines == len(own)
        for share, estimate in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert sum(v < estimate for v in own) <= (share + 0.01) * len(own) and sum(v <= estimate for v in own) >= (share - 0.01) * len(own)
        if before is None or before[0] != key[0]:
            assert r.distance is None
        else:
            up_to = lambda of, v: sum(x <= v for x in of) / len(of)
            assert r.distance == pytest.approx(max(abs(up_to(own, v) - up_to(values[before], v)) for v in {*own, *values[before]}), abs=0.02)
