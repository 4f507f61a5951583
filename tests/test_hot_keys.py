"""Loading rules on skewed made-up input: one key holding most rows, NULL keys and NULL
arrival times, against a brute-force pick in Python."""

import datetime as dt
from decimal import Decimal

from marketdeck.operators.loading import latest_purchase_versions
from marketdeck.operators.validation import DUPLICATE_KEY, NULL_KEY, enforce_primary_key
from marketdeck.schemas import PURCHASES, SELLERS


def purchase(tid, at, qty=1, user="U1"):
    return (tid, "S1", "SEL1", "L1", user, dt.date(2024, 1, 1), "DE", "iOS", qty,
            Decimal("2.50"), Decimal(qty) * Decimal("2.50"), 0, "Beauty", at)


def test_latest_copy_per_key_with_a_hot_key(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [purchase("HOT", t0 + dt.timedelta(minutes=i % 700), qty=1 + i % 700)
            for i in range(3000)]
    rows += [purchase("HOT", None, qty=99)]
    rows += [purchase("NULLTIME", None, qty=5)]
    rows += [purchase("ONE", t0, qty=2), purchase("ONE", t0, qty=2)]
    rows += [purchase(None, t0, qty=7), purchase(None, t0, qty=8)]
    df = spark.createDataFrame(rows, PURCHASES.schema).repartition(7)
    got = {r.transaction_id: r for r in latest_purchase_versions(df).collect()}

    want = {}
    for r in rows:
        if r[0] is None:
            continue
        want.setdefault(r[0], []).append(r)
    assert set(got) == set(want)
    for tid, copies in want.items():
        timed = [c for c in copies if c[-1] is not None]
        best = max(timed, key=lambda c: c[-1]) if timed else copies[0]
        assert tuple(got[tid])[:-1] == best
        assert got[tid].versions == len(copies)


def test_primary_key_flags_every_copy_of_a_hot_key(spark):
    def seller(sid, name):
        return (sid, name, "DE", "Beauty", dt.date(2023, 1, 1), 0, Decimal("4.5"), 10)
    rows = [seller("HOT", f"n{i}") for i in range(2000)]
    rows += [seller("ONE", "a"), seller(None, "b"), seller(None, "c")]
    df = spark.createDataFrame(rows, SELLERS.schema).repartition(5)
    got = enforce_primary_key(df, SELLERS)
    assert got.columns == SELLERS.columns + ["reject_reason"]
    reasons = {}
    for r in got.collect():
        reasons.setdefault(r.seller_id, set()).add(r.reject_reason)
    assert reasons == {"HOT": {DUPLICATE_KEY}, "ONE": {None}, None: {NULL_KEY}}
    assert got.count() == len(rows)
