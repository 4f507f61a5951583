"""Approximate measures against exact counts and ranks computed in DuckDB."""

import pandas as pd
import pytest

from marketdeck.operators.loading import over_loaded_tables
from marketdeck.operators.sketches import heavy_hitters
from marketdeck.plans import reports

from conftest import data_dir, duck

FOLDERS = ["sf0.01", "odd"]


def exact(root, sql):
    return duck(root).execute(over_loaded_tables(sql)).df()


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_unique_buyers_within_two_percent(spark, folder):
    root = data_dir(folder)
    got = reports.approx_monthly_unique_buyers(spark, root).toPandas().set_index("month")
    want = exact(root, """
        m AS (SELECT strftime(txn_date, '%Y-%m') AS month, count(DISTINCT user_id) AS b
              FROM l_purchases GROUP BY 1),
        s AS (SELECT strftime(session_date, '%Y-%m') AS month, count(DISTINCT user_id) AS u
              FROM l_sessions GROUP BY 1)
        SELECT coalesce(m.month, s.month) AS month, coalesce(b, 0) AS b, coalesce(u, 0) AS u
        FROM m FULL JOIN s ON m.month = s.month""").set_index("month")
    assert sorted(got.index) == sorted(want.index)
    for month, row in want.iterrows():
        for est, n in ((got.at[month, "est_buyers"], row.b), (got.at[month, "est_app_users"], row.u)):
            assert abs(est - n) <= 0.02 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_seller_unique_buyers_bounds(spark, folder):
    root = data_dir(folder)
    got = reports.approx_seller_unique_buyers(spark, root).toPandas().set_index("seller_id")
    want = exact(root, """
        b AS (SELECT seller_id, count(DISTINCT user_id) AS b FROM l_purchases
              WHERE seller_id IS NOT NULL GROUP BY 1),
        v AS (SELECT seller_id, count(DISTINCT user_id) AS v FROM l_sessions
              WHERE seller_id IS NOT NULL GROUP BY 1)
        SELECT coalesce(b.seller_id, v.seller_id) AS seller_id, coalesce(b, 0) AS b, coalesce(v, 0) AS v
        FROM b FULL JOIN v ON b.seller_id = v.seller_id""").set_index("seller_id")
    assert sorted(got.index) == sorted(want.index)
    for seller, row in want.iterrows():
        for est, n in ((got.at[seller, "est_buyers"], row.b), (got.at[seller, "est_visitors"], row.v)):
            if n < 100:
                assert est == n
            else:
                assert abs(est - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_category_price_quantiles_rank_bound(spark, folder):
    root = data_dir(folder)
    got = reports.approx_category_price_quantiles(spark, root).toPandas().set_index("category")
    prices = exact(root, "SELECT category, price_eur FROM l_listings")
    assert sorted(got.index) == sorted(prices.category.unique())
    for category, grp in prices.groupby("category"):
        # Compare prices in cents: DuckDB returns floats, Spark returns decimals.
        ordered = sorted(round(float(p) * 100) for p in grp.price_eur)
        n = len(ordered)
        assert got.at[category, "listings"] == n
        for q, c in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = round(float(got.at[category, c]) * 100)
            positions = [i + 1 for i, p in enumerate(ordered) if p == v]
            assert positions, f"{c} of {category} is not a listed price"
            assert min(abs(pos - q * n) for pos in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_browsed_listings_heavy_hitter_bounds(spark, folder):
    root = data_dir(folder)
    got = reports.approx_top_browsed_listings(spark, root).toPandas().set_index("listing_id")
    counts = exact(root, """SELECT listing_id, count(*) AS c FROM l_sessions
                            WHERE listing_id IS NOT NULL GROUP BY 1""").set_index("listing_id").c
    n = counts.sum()
    must = set(counts[counts >= 0.01 * n].index)
    assert must <= set(got.index)
    assert all(counts.get(k, 0) >= 0.005 * n for k in got.index)
    for k, est in got.est_sessions.items():
        assert abs(est - counts[k]) <= 0.001 * n


def test_heavy_hitters_keep_error_bound_with_more_values_than_tracked(spark):
    values = ["hot"] * 3000 + ["warm"] * 800 + [f"v{i}" for i in range(6000)] + [None] * 50
    df = spark.createDataFrame(pd.DataFrame({"k": values}).sample(frac=1, random_state=7)).repartition(6)
    got = heavy_hitters(df, "k", share=0.05, tracked=500).toPandas().set_index("k").est
    n = 3000 + 800 + 6000
    assert set(got.index) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= n * 3.5 / 500
    assert abs(got["warm"] - 800) <= n * 3.5 / 500
