"""Learned scores, segments, forecasts and recommendations against held-out labels,
brute-force recomputation and small inputs built here."""

import datetime
import re

import numpy as np
import pandas as pd
import pytest

from marketdeck.operators import models
from marketdeck.operators.loading import over_loaded_tables
from marketdeck.plans import reports

from conftest import data_dir, duck


def exact(root, sql):
    return duck(root).execute(over_loaded_tables(sql)).df()


def auc(score, label):
    r = pd.Series(np.asarray(score, dtype=float)).rank().to_numpy()
    y = np.asarray(label, dtype=int)
    n1 = y.sum()
    n0 = len(y) - n1
    return (r[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_return_risk_model_held_out_quality(spark):
    root = data_dir("sf0.01")
    got = reports.return_risk_model(spark, root).toPandas()
    want = exact(root, """SELECT transaction_id, is_returned FROM l_purchases
                          WHERE txn_date >= DATE '2024-07-01'""")
    assert got.transaction_id.is_unique
    assert sorted(got.transaction_id) == sorted(want.transaction_id)
    m = got.merge(want, on="transaction_id")
    assert m.return_probability.between(0, 1).all()
    assert auc(m.return_probability, m.is_returned) >= 0.60
    assert abs(m.return_probability.mean() - m.is_returned.mean()) <= 0.03


def test_session_conversion_model_held_out_quality(spark):
    root = data_dir("sf0.01")
    got = reports.session_conversion_model(spark, root).toPandas()
    want = exact(root, """SELECT s.session_id,
                                 CAST(s.session_id IN (SELECT session_id FROM l_purchases
                                                       WHERE session_id IS NOT NULL) AS INT) AS y
                          FROM l_sessions s WHERE s.session_date >= DATE '2024-07-01'""")
    assert got.session_id.is_unique
    assert sorted(got.session_id) == sorted(want.session_id)
    m = got.merge(want, on="session_id")
    assert m.conversion_probability.between(0, 1).all()
    assert auc(m.conversion_probability, m.y) >= 0.65


@pytest.mark.parametrize("folder", ["odd"])
def test_models_run_on_odd_rows(spark, folder):
    root = data_dir(folder)
    r = reports.return_risk_model(spark, root).toPandas()
    assert r.return_probability.between(0, 1).all() and r.transaction_id.is_unique
    c = reports.session_conversion_model(spark, root).toPandas()
    assert c.conversion_probability.between(0, 1).all() and c.session_id.is_unique


def _check_segments(got: pd.DataFrame, k: int = 5):
    x = got[models.FEATURES].to_numpy(dtype=float)
    s = got.segment.to_numpy()
    centers = np.stack([x[s == i].mean(axis=0) for i in range(k)])
    d = ((x[:, None, :] - centers[None]) ** 2).sum(axis=2)
    assert (d[np.arange(len(s)), s] <= d.min(axis=1) + 1e-9).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_buyer_segments_are_a_lloyd_fixed_point(spark, folder):
    root = data_dir(folder)
    got = reports.buyer_segments(spark, root).toPandas()
    want = exact(root, """
        b AS (SELECT user_id, max(txn_date) AS last, count(*) AS n, sum(gmv_eur) AS spend
              FROM l_purchases GROUP BY 1)
        SELECT user_id, date_diff('day', last, (SELECT max(txn_date) FROM l_purchases)) AS r,
               ln(1 + n) AS f, ln(1 + spend) AS m FROM b""").set_index("user_id")
    assert got.user_id.is_unique and sorted(got.user_id) == sorted(want.index)
    for col, raw in (("f_recency", "r"), ("f_frequency", "f"), ("f_monetary", "m")):
        v = want[raw].astype(float)
        z = (v - v.mean()) / v.std(ddof=0)
        assert np.allclose(got.set_index("user_id")[col].loc[z.index], z, atol=1e-9)
    assert set(got.segment) == set(range(5))
    _check_segments(got)


def test_buyer_segments_small_input(spark):
    # Made-up buyers: five tight groups of spend and frequency, plus one buyer
    # whose spend is NULL.
    rows = []
    day = datetime.date(2024, 1, 1)
    for g in range(5):
        for b in range(6):
            for _ in range(g + 1):
                rows.append((f"u{g}_{b}", day - datetime.timedelta(days=40 * g + b),
                             float(10 ** g + b)))
    rows.append(("u_null", day, None))
    df = spark.createDataFrame(rows, "user_id string, txn_date date, gmv_eur double")
    got = models.buyer_segments(df).toPandas()
    assert len(got) == 31 and set(got.segment) == set(range(5))
    _check_segments(got)
    groups = got[got.user_id != "u_null"].assign(g=lambda d: d.user_id.str[1])
    assert groups.groupby("g").segment.nunique().eq(1).all()


def test_category_gmv_forecast_beats_the_last_month_on_held_out_months(spark):
    root = data_dir("sf0.01")
    purchases = reports.loaded(spark, root).purchases.select("txn_date", "category", "gmv_eur").cache()
    actual = exact(root, """SELECT category, strftime(txn_date, '%Y-%m') AS month, sum(gmv_eur)::DOUBLE AS gmv
                            FROM l_purchases WHERE category IS NOT NULL GROUP BY 1, 2""")
    missed = by_last_month = 0.0
    for start, last in (("2024-02-01", "2024-01"), ("2024-05-01", "2024-04"), ("2024-08-01", "2024-07"), ("2024-10-01", "2024-09")):
        got = models.category_gmv_forecast(purchases.where(f"txn_date < DATE '{start}'")).toPandas()
        assert (got.groupby("category").size() == 3).all()
        assert ((got.lower <= got.forecast_gmv) & (got.forecast_gmv <= got.upper)).all()
        held_out = got.merge(actual, on=["category", "month"])
        before = held_out.category.map(actual[actual.month == last].set_index("category").gmv)
        missed += (held_out.forecast_gmv - held_out.gmv).abs().sum()
        by_last_month += (before - held_out.gmv).abs().sum()
    assert missed < by_last_month


def test_listing_recommendations_shape_and_held_out_hits(spark):
    root = data_dir("sf0.01")
    t = reports.loaded(spark, root)
    cutoff = datetime.date(2024, 7, 1)
    history = t.purchases.where(f"txn_date < DATE '{cutoff}'")
    got = models.listing_recommendations(history, t.sessions.where(f"session_date < DATE '{cutoff}'"),
                                         t.listings).toPandas()
    active = set(exact(root, "SELECT listing_id FROM l_listings WHERE is_active = 1").listing_id)
    assert set(got.listing_id) <= active
    per_user = got.groupby("user_id")
    assert per_user.size().max() <= 10
    assert (per_user["rank"].apply(lambda r: sorted(r) == list(range(1, len(r) + 1)))).all()
    assert (per_user.score.apply(lambda s: s.is_monotonic_decreasing)).all()
    assert got[["user_id", "listing_id"]].drop_duplicates().shape[0] == len(got)
    # Held out: later purchases of active listings should hit the lists more often than as many
    # random listings would, and not noticeably less often than one list of bestsellers for
    # everybody (some 260 hits here, give or take 16 by chance).
    later = exact(root, f"""SELECT DISTINCT user_id, listing_id FROM l_purchases
                            WHERE txn_date >= DATE '{cutoff}'""")
    later = later[later.listing_id.isin(active) & later.user_id.isin(set(got.user_id))]
    hits = later.merge(got, on=["user_id", "listing_id"]).shape[0]
    expected_random = len(later) * 10 / len(active)
    assert hits > 3 * expected_random
    sold = history.groupBy("listing_id").count().toPandas()
    sold = sold[sold.listing_id.isin(active)].sort_values(["count", "listing_id"], ascending=[False, True])
    assert hits >= 0.95 * later.listing_id.isin(sold.listing_id[:10]).sum()


def test_recommendations_do_not_gather_buyers_by_category(spark, capsys):
    # There are few categories, so a shuffle by category would put all buyers into a few tasks.
    bought = spark.createDataFrame([("U1", "A1"), ("U1", "A2"), ("U2", "A1"), ("U3", "B1")], "user_id string, listing_id string")
    seen = spark.createDataFrame([("U3", "B2"), ("U3", None)], bought.schema)
    listings = spark.createDataFrame([("A1", "A", 1), ("A2", "A", 1), ("B1", "B", 1), ("B2", "B", 1), ("B3", "B", 0)],
                                     "listing_id string, category string, is_active int")
    got = models.listing_recommendations(bought, seen, listings, n=3)
    lists = {u: [(r.listing_id, r.bought_before) for r in sorted(got.where(f"user_id = '{u}'").collect(), key=lambda r: r["rank"])]
             for u in ("U1", "U3")}
    assert lists == {"U1": [("A1", True), ("A2", True), ("B1", False)], "U3": [("A1", False), ("B1", True), ("A2", False)]}
    got.explain("formatted")
    shuffles = re.findall(r"Exchange\s*\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((\w+)#\d+L?, \d+\)", capsys.readouterr().out)
    assert "user_id" in {key for _, key in shuffles}
    assert not [columns for columns, key in shuffles if key == "kind" and "user_id" in columns]


def test_forecast_and_recommendations_run_on_odd_rows(spark):
    root = data_dir("odd")
    f = reports.category_gmv_forecast(spark, root).toPandas()
    cats = exact(root, "SELECT DISTINCT category FROM l_purchases WHERE category IS NOT NULL")
    assert sorted(f.category.unique()) == sorted(cats.category)
    assert (f.groupby("category").size() == 3).all()
    assert ((f.lower <= f.forecast_gmv) & (f.forecast_gmv <= f.upper)).all()
    r = reports.listing_recommendations(spark, root).toPandas()
    active = set(exact(root, "SELECT listing_id FROM l_listings WHERE is_active = 1").listing_id)
    assert set(r.listing_id) <= active
    assert r.groupby("user_id").size().max() <= 10
    assert r[["user_id", "listing_id"]].drop_duplicates().shape[0] == len(r)


def test_seller_churn_model_on_held_out_quarter(spark):
    root = data_dir("sf0.1")
    t = reports.loaded(spark, root)
    got = models.seller_churn_model(t.purchases, t.sellers).toPandas()
    truth = exact(root, """
        SELECT seller_id, max(txn_date) < DATE '2024-10-01' AS churned FROM l_purchases JOIN l_sellers USING (seller_id)
        GROUP BY 1 HAVING count(*) FILTER (WHERE txn_date BETWEEN DATE '2024-07-01' AND DATE '2024-09-30') > 0""")
    both = truth.merge(got, on="seller_id", how="outer")
    assert len(both) == len(truth) == len(got) and both.churn_probability.between(0, 1).all()
    rank = both.churn_probability.rank()
    n, m = both.churned.sum(), (~both.churned).sum()
    auc = (rank[both.churned].sum() - n * (n + 1) / 2) / (n * m)
    assert auc >= 0.75
    assert abs(both.churn_probability.mean() - both.churned.mean()) <= 0.05
    # What happens later must not influence the scores.
    early = models.seller_churn_model(t.purchases.where("txn_date < DATE '2024-10-01'"), t.sellers).toPandas()
    assert early.set_index("seller_id").churn_probability.sub(got.set_index("seller_id").churn_probability).abs().max() < 1e-6
