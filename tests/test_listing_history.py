"""Listing validity intervals on a small made-up change feed against a brute-force walk."""

import datetime as dt
from decimal import Decimal

from marketdeck.operators.listing_feed import listing_price_history


def brute(listings, updates):
    out = []
    for lid, price, stock, active in listings:
        changes = sorted({u for u in updates if u[0] == lid}, key=lambda u: (u[2], u[1]))
        state = [price, stock, active]
        rows = [(lid, 0, *state, None)]
        for v, (_, uid, at, p, s, a) in enumerate(changes, start=1):
            state = [x if x is not None else old for x, old in zip((p, s, a), state)]
            rows.append((lid, v, *state, at))
        for i, r in enumerate(rows):
            nxt = rows[i + 1][5] if i + 1 < len(rows) else None
            out.append((*r, nxt, i + 1 == len(rows)))
    return sorted(out, key=lambda r: (r[0], r[1]))


def test_history_across_days_matches_brute_force(spark):
    t = dt.datetime
    listings = [("L1", Decimal("10.00"), 5, 1), ("L2", Decimal("3.50"), 0, 0),
                ("L3", Decimal("7.25"), 2, 1)]
    updates = [
        ("L1", 1, t(2024, 1, 1, 9), Decimal("11.00"), None, None),
        ("L1", 3, t(2024, 1, 1, 9), None, 4, None),          # same time, later id
        ("L1", 2, t(2024, 1, 1, 12), None, None, 0),
        ("L1", 4, t(2024, 1, 3, 8), None, 9, None),           # price carried across days
        ("L1", 4, t(2024, 1, 3, 8), None, 9, None),           # repeated change row
        ("L1", 5, t(2024, 1, 7, 23, 59), Decimal("12.00"), None, 1),
        ("L2", 6, t(2024, 2, 1, 0, 0), None, None, None),     # a change with no fields
        ("L9", 7, t(2024, 2, 1, 0, 0), Decimal("1.00"), 1, 1),  # unknown listing
    ]
    ldf = spark.createDataFrame(listings, "listing_id string, price_eur decimal(10,2), "
                                          "stock_qty int, is_active tinyint")
    udf = spark.createDataFrame(updates, "listing_id string, update_id long, updated_at timestamp, "
                                         "price_eur decimal(10,2), stock_qty int, is_active tinyint")
    got = sorted((tuple(r) for r in listing_price_history(ldf, udf).collect()),
                 key=lambda r: (r[0], r[1]))
    assert got == brute(listings, [u for u in updates if u[0] != "L9"])
