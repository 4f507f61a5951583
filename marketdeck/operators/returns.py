"""Return reports: by category, by purchase month, the sellers they cost most, and each
seller's monthly return trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketdeck.functions import sqltext as q
from marketdeck.functions.measures import month, pct
from marketdeck.operators.sellers import purchase_totals


def category_returns(purchases: DataFrame) -> DataFrame:
    """Per purchase category: orders, returns, GMV, returned GMV (0.00 when none), rate."""
    t = purchase_totals(purchases, "category")
    return (t.select("category", "total_orders", F.col("total_returns").alias("returned_orders"),
                     "total_gmv_eur", "returned_gmv_eur",
                     pct("total_returns", "total_orders").alias("return_rate_pct"))
             .orderBy(F.col("return_rate_pct").desc(), "category"))


def monthly_returns(purchases: DataFrame) -> DataFrame:
    """Per purchase month (there is no return date): orders, returns, return rate."""
    g = purchase_totals(purchases, month("txn_date").alias("month")).withColumnRenamed("total_returns", "returns")
    return g.select("month", "total_orders", "returns",
                    pct("returns", "total_orders").alias("return_rate_pct")).orderBy("month")


def seller_return_impact(sellers: DataFrame, purchases: DataFrame, min_orders: int = 10,
                         n: int = 10) -> DataFrame:
    """The n sellers with at least ``min_orders`` orders whose returns cost the most GMV."""
    t = purchase_totals(purchases, "seller_id").where(F.col("total_orders") >= min_orders) \
        .join(sellers.select("seller_id", "seller_name"), "seller_id")
    return (t.orderBy(F.col("returned_gmv_eur").desc(), "seller_id").limit(n)
             .select("seller_id", "seller_name", "total_orders", "total_gmv_eur", "returned_gmv_eur",
                     pct("total_returns", "total_orders").alias("return_rate_pct")))


def seller_return_trend(purchases: DataFrame) -> DataFrame:
    """Per seller and purchase month: orders, returns and return rate, with the rate of
    the seller's previous month with orders and the change in percentage points.

    Purchases are reduced to one row per seller and month before the window, so a
    seller's window holds one row per month however many purchases it has.
    """
    g = (purchases.where(F.col("seller_id").isNotNull() & F.col("txn_date").isNotNull())
         .groupBy("seller_id", month("txn_date").alias("month"))
         .agg(F.count(F.lit(1)).alias("orders"),
              F.sum(F.col("is_returned").cast("long")).alias("returned_orders")))
    t = g.select("seller_id", "month", "orders", "returned_orders",
                 pct("returned_orders", "orders").alias("return_rate_pct"))
    prev = F.lag("return_rate_pct").over(Window.partitionBy("seller_id").orderBy("month"))
    return (t.select("*", prev.alias("prev_return_rate_pct"),
                     F.round(F.col("return_rate_pct") - prev, 2).alias("rate_change_pts"))
             .orderBy("seller_id", "month"))


CATEGORY_RETURNS_SQL = f"""
SELECT category, {q.big('count(*)')} AS total_orders, {q.big('sum(is_returned)')} AS returned_orders,
       {q.gmv()} AS total_gmv_eur,
       CAST(sum(CASE WHEN is_returned = 1 THEN gmv_eur ELSE 0 END) AS DECIMAL(22,2)) AS returned_gmv_eur,
       {q.pct('sum(is_returned)', 'count(*)')} AS return_rate_pct
FROM l_purchases GROUP BY category
"""

MONTHLY_RETURNS_SQL = f"""
SELECT strftime(txn_date, '%Y-%m') AS month, {q.big('count(*)')} AS total_orders,
       {q.big('sum(is_returned)')} AS returns, {q.pct('sum(is_returned)', 'count(*)')} AS return_rate_pct
FROM l_purchases GROUP BY 1
"""

def _exact_share(part: str, whole: str, scale: int) -> Column:
    """``scale`` x part / whole, rounded half up to two places in whole-number arithmetic."""
    return F.expr(f"CAST((({200 * scale} * {part} + {whole}) DIV (2 * {whole})) / 100BD AS DECIMAL(5,2))")


def seller_rating_trend(sellers: DataFrame, purchases: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per seller and month: ratings, average stars and return rate, each with its change since
    the seller's previous month that had any, to spot sellers whose service is slipping.

    Repeated ratings count once; ratings without a seller or stars are left out. Ratings and
    purchases are reduced to a row per seller and month before they meet.
    """
    rated = (ratings.dropDuplicates(["rating_id"]).where("seller_id IS NOT NULL AND stars IS NOT NULL")
             .groupBy("seller_id", month("rated_at").alias("month"))
             .agg(F.count(F.lit(1)).alias("ratings"), F.sum(F.col("stars").cast("long")).alias("stars")))
    bought = (purchases.groupBy("seller_id", month("txn_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("is_returned") == 1, 1)).alias("returned")))
    both = rated.join(bought, ["seller_id", "month"], "full").join(sellers.select("seller_id"), "seller_id", "left_semi") \
        .withColumns({"avg_stars": _exact_share("stars", "ratings", 1),
                      "return_rate_pct": _exact_share("returned", "orders", 100)})
    earlier = Window.partitionBy("seller_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    change = lambda c: (F.col(c) - F.last(c, ignorenulls=True).over(earlier)).cast("decimal(6,2)")
    return both.select(
        "seller_id", "month", F.coalesce("ratings", F.lit(0)).cast("long").alias("ratings"), "avg_stars",
        change("avg_stars").alias("rating_change"), F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        "return_rate_pct", change("return_rate_pct").alias("return_rate_change"))


SELLER_RETURN_IMPACT_SQL = f"""
SELECT s.seller_id, s.seller_name, {q.big('count(*)')} AS total_orders, {q.gmv('p.gmv_eur')} AS total_gmv_eur,
       CAST(sum(CASE WHEN p.is_returned = 1 THEN p.gmv_eur ELSE 0 END) AS DECIMAL(22,2)) AS returned_gmv_eur,
       {q.pct('sum(p.is_returned)', 'count(*)')} AS return_rate_pct
FROM l_sellers s JOIN l_purchases p ON s.seller_id = p.seller_id
GROUP BY s.seller_id, s.seller_name
HAVING count(*) >= 10
ORDER BY returned_gmv_eur DESC, s.seller_id
LIMIT 10
"""

SELLER_RETURN_TREND_SQL = f"""
m AS (
  SELECT seller_id, strftime(txn_date, '%Y-%m') AS month, {q.big('count(*)')} AS orders,
         {q.big('sum(is_returned)')} AS returned_orders,
         {q.pct('sum(is_returned)', 'count(*)')} AS return_rate_pct
  FROM l_purchases WHERE seller_id IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2
)
SELECT seller_id, month, orders, returned_orders, return_rate_pct,
       lag(return_rate_pct) OVER (PARTITION BY seller_id ORDER BY month) AS prev_return_rate_pct,
       round(return_rate_pct - lag(return_rate_pct) OVER (PARTITION BY seller_id ORDER BY month), 2)
         AS rate_change_pts
FROM m
"""
