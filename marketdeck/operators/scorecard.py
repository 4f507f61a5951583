"""The per-seller dashboard row: profile, active catalog, sales, sessions, conversion, rank.

Listings, purchases and sessions are each aggregated per seller on their own
(three partial + final aggregates) and then left-joined one-to-one onto the
sellers. The literal variant multiplies those true totals by the other sides'
row counts, which is what joining the three one-to-many tables on seller_id
would produce, without ever building those joined rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketdeck.functions import sqltext as q
from marketdeck.functions.measures import flag_sum, money_sum, pct, r2_mean
from marketdeck.functions.ranking import tie_ranks
from marketdeck.operators.engagement import session_measures
from marketdeck.session import computed_once

COLUMNS = [
    "seller_id", "seller_name", "country", "seller_category", "is_premium", "avg_rating",
    "catalog_size", "active_listings", "avg_listing_price_eur", "total_stock_units",
    "total_orders", "units_sold", "total_gmv_eur", "avg_order_value_eur", "return_rate_pct",
    "total_sessions", "avg_page_views", "avg_session_dur_sec", "session_bounce_rate_pct",
    "session_conversion_rate_pct", "global_gmv_rank",
]


def seller_sides(sellers: DataFrame, listings: DataFrame, sessions: DataFrame,
                 purchases: DataFrame) -> DataFrame:
    """Each seller with the sums of its active listings, purchases and sessions: where both scorecards start."""
    lst = listings.where(F.col("is_active") == 1).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("_l"),
        money_sum("price_eur").alias("_price_sum"),
        F.sum(F.col("stock_qty").cast("long")).alias("_stock"),
    )
    sal = purchases.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("_t"),
        F.sum(F.col("quantity").cast("long")).alias("_units"),
        money_sum("gmv_eur").alias("_gmv"),
        flag_sum("is_returned").alias("_ret"),
        F.count_distinct("session_id").alias("_conv"),
    )
    ses = session_measures(sessions.where(F.col("seller_id").isNotNull()), "seller_id") \
        .withColumnsRenamed({"total_sessions": "_x", "bounced_sessions": "_bounced"})
    prof = sellers.select("seller_id", "seller_name", "country",
                          F.col("category").alias("seller_category"), "is_premium", "avg_rating",
                          F.col("total_products").alias("catalog_size"))
    j = prof.join(lst, "seller_id", "left").join(sal, "seller_id", "left").join(ses, "seller_id", "left")
    return j.withColumns({
        "_l": F.coalesce("_l", F.lit(0)).cast("long"),
        "_t": F.coalesce("_t", F.lit(0)).cast("long"),
        "_x": F.coalesce("_x", F.lit(0)).cast("long"),
    })


def _finish(j: DataFrame, stock: Column, units: Column, gmv: Column) -> DataFrame:
    base = j.select(
        "seller_id", "seller_name", "country", "seller_category", "is_premium", "avg_rating",
        "catalog_size",
        F.col("_l").alias("active_listings"),
        r2_mean("_price_sum", "_l").alias("avg_listing_price_eur"),
        stock.cast("long").alias("total_stock_units"),
        F.col("_t").alias("total_orders"),
        units.cast("long").alias("units_sold"),
        gmv.cast("decimal(22,2)").alias("total_gmv_eur"),
        r2_mean("_gmv", "_t").alias("avg_order_value_eur"),
        pct("_ret", "_t").alias("return_rate_pct"),
        F.col("_x").alias("total_sessions"),
        r2_mean("_pv", "_x").alias("avg_page_views"),
        r2_mean("_dur", "_x").alias("avg_session_dur_sec"),
        pct("_bounced", "_x").alias("session_bounce_rate_pct"),
        pct(F.coalesce("_conv", F.lit(0)), "_x").alias("session_conversion_rate_pct"),
    )
    ranked = tie_ranks(computed_once(base), "total_gmv_eur", descending=True, nulls_last=True)
    return (ranked.withColumn("global_gmv_rank", F.col("_dense_rank"))
                  .select(*COLUMNS)
                  .orderBy(F.col("total_gmv_eur").desc_nulls_last(), "seller_id"))


def seller_scorecard(sellers: DataFrame, listings: DataFrame, sessions: DataFrame,
                     purchases: DataFrame) -> DataFrame:
    """One row per loaded seller with true totals; a side without rows gives counts 0
    and NULL sums, means and rates. Sellers without purchases share the last rank."""
    j = seller_sides(sellers, listings, sessions, purchases)
    return _finish(j, F.col("_stock"), F.col("_units"), F.col("_gmv"))


def seller_scorecard_fanout(sellers: DataFrame, listings: DataFrame, sessions: DataFrame,
                            purchases: DataFrame) -> DataFrame:
    """The scorecard with literal join fan-out: stock x t x x, units and GMV x l x x,
    rank by the inflated GMV, where l, t, x are the seller's active listings,
    purchases and sessions, each at least 1."""
    j = seller_sides(sellers, listings, sessions, purchases)
    l1 = F.greatest("_l", F.lit(1))
    t1 = F.greatest("_t", F.lit(1))
    x1 = F.greatest("_x", F.lit(1))
    return _finish(j, F.col("_stock") * t1 * x1, F.col("_units") * l1 * x1,
                   (F.col("_gmv") * (l1 * x1).cast("decimal(20,0)")))


_SIDES_SQL = """
lst AS (
  SELECT seller_id, count(*) AS l, sum(price_eur) AS price_sum, sum(stock_qty) AS stock
  FROM l_listings WHERE is_active = 1 GROUP BY seller_id
),
sal AS (
  SELECT seller_id, count(*) AS t, sum(quantity) AS units, sum(gmv_eur) AS gmv,
         sum(is_returned) AS ret, count(DISTINCT session_id) AS conv
  FROM l_purchases GROUP BY seller_id
),
ses AS (
  SELECT seller_id, count(*) AS x, sum(page_views) AS pv, sum(session_dur_sec) AS dur,
         sum(bounced) AS bounced
  FROM l_sessions WHERE seller_id IS NOT NULL GROUP BY seller_id
),
sides AS (
  SELECT s.seller_id, s.seller_name, s.country, s.category AS seller_category, s.is_premium,
         s.avg_rating, s.total_products AS catalog_size,
         coalesce(lst.l, 0) AS l, lst.price_sum, lst.stock,
         coalesce(sal.t, 0) AS t, sal.units, sal.gmv, sal.ret, coalesce(sal.conv, 0) AS conv,
         coalesce(ses.x, 0) AS x, ses.pv, ses.dur, ses.bounced
  FROM l_sellers s LEFT JOIN lst USING (seller_id) LEFT JOIN sal USING (seller_id)
  LEFT JOIN ses USING (seller_id)
)"""


def _card_sql(stock: str, units: str, gmv: str) -> str:
    return f"""{_SIDES_SQL},
card AS (
  SELECT seller_id, seller_name, country, seller_category, is_premium, avg_rating, catalog_size,
         {q.big('l')} AS active_listings,
         {q.r2_money('price_sum', 'l')} AS avg_listing_price_eur,
         {q.big(stock)} AS total_stock_units,
         {q.big('t')} AS total_orders, {q.big(units)} AS units_sold,
         CAST({gmv} AS DECIMAL(22,2)) AS total_gmv_eur,
         {q.r2_money('gmv', 't')} AS avg_order_value_eur,
         {q.pct('ret', 't')} AS return_rate_pct,
         {q.big('x')} AS total_sessions,
         {q.r('pv', 'x')} AS avg_page_views,
         {q.r('dur', 'x')} AS avg_session_dur_sec,
         {q.pct('bounced', 'x')} AS session_bounce_rate_pct,
         {q.pct('conv', 'x')} AS session_conversion_rate_pct
  FROM sides
)
SELECT *, CAST(dense_rank() OVER (ORDER BY total_gmv_eur DESC NULLS LAST) AS INTEGER) AS global_gmv_rank
FROM card
"""


SELLER_SCORECARD_SQL = _card_sql("stock", "units", "gmv")

SELLER_SCORECARD_FANOUT_SQL = _card_sql(
    "stock * greatest(t, 1) * greatest(x, 1)",
    "units * greatest(l, 1) * greatest(x, 1)",
    "gmv * greatest(l, 1) * greatest(x, 1)",
)
