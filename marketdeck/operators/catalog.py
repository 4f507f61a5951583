"""Product and listing reports: catalog health, best sellers, dead stock, prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketdeck.functions import sqltext as q
from marketdeck.functions.measures import money_sum, pct, r2_mean
from marketdeck.functions.ranking import group_order_statistic
from marketdeck.operators.sellers import purchase_totals


def listing_health(listings: DataFrame) -> DataFrame:
    """Per listing category: total, active and inactive counts, active share (one place)
    and the price range; prices include inactive listings."""
    g = listings.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.count(F.when(F.col("is_active") == 1, 1)).alias("active_listings"),
        money_sum("price_eur").alias("_price_sum"),
        F.min("price_eur").alias("min_price_eur"),
        F.max("price_eur").alias("max_price_eur"),
    )
    return (g.select("category", "total_listings", "active_listings",
                     (F.col("total_listings") - F.col("active_listings")).alias("inactive_listings"),
                     pct("active_listings", "total_listings", 1).alias("active_rate_pct"),
                     r2_mean("_price_sum", "total_listings").alias("avg_price_eur"),
                     "min_price_eur", "max_price_eur")
             .orderBy(F.col("total_listings").desc(), "category"))


def top_products(listings: DataFrame, purchases: DataFrame, n: int = 10) -> DataFrame:
    """The n listings with the largest GMV (ties by listing_id); inactive listings qualify."""
    t = purchase_totals(purchases, "listing_id").join(
        listings.select("listing_id", "product_name", "category", "price_eur"), "listing_id")
    return (t.orderBy(F.col("total_gmv_eur").desc(), "listing_id").limit(n)
             .select("listing_id", "product_name", "category",
                     F.col("price_eur").alias("listed_price_eur"),
                     "total_orders", "units_sold", "total_gmv_eur",
                     pct("total_returns", "total_orders").alias("return_rate_pct")))


def dead_inventory(listings: DataFrame, purchases: DataFrame) -> DataFrame:
    """Active listings with no purchase at all (a returned purchase still counts as a sale)."""
    sold = purchases.select("listing_id").distinct()
    return (listings.where(F.col("is_active") == 1).join(sold, "listing_id", "left_anti")
            .select("listing_id", "seller_id", "product_name", "category", "price_eur",
                    "stock_qty", "listed_date")
            .orderBy(F.col("stock_qty").desc(), "listing_id"))


def category_price_distribution(listings: DataFrame) -> DataFrame:
    """Per category: min, mean, max and the upper median price (position floor(n/2))."""
    stats = listings.groupBy("category").agg(
        F.min("price_eur").alias("min_price"),
        money_sum("price_eur").alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
        F.max("price_eur").alias("max_price"),
    )
    median = group_order_statistic(listings, "category", "price_eur",
                                   lambda n: F.floor(n / 2), "approx_median_price")
    return (stats.join(median.drop("n"), "category", "left")
            .select("category", "min_price", r2_mean("_sum", "_n").alias("avg_price"),
                    "max_price", F.col("approx_median_price").cast("decimal(10,2)"))
            .orderBy(F.col("avg_price").desc(), "category"))


LISTING_HEALTH_SQL = f"""
SELECT category, {q.big('count(*)')} AS total_listings,
       {q.big('count(*) FILTER (WHERE is_active = 1)')} AS active_listings,
       {q.big('count(*) FILTER (WHERE is_active <> 1)')} AS inactive_listings,
       {q.pct('count(*) FILTER (WHERE is_active = 1)', 'count(*)', 1)} AS active_rate_pct,
       {q.r2_money('sum(price_eur)', 'count(*)')} AS avg_price_eur,
       min(price_eur) AS min_price_eur, max(price_eur) AS max_price_eur
FROM l_listings GROUP BY category
"""

TOP_PRODUCTS_SQL = f"""
SELECT l.listing_id, l.product_name, l.category, l.price_eur AS listed_price_eur,
       {q.big('count(*)')} AS total_orders, {q.big('sum(p.quantity)')} AS units_sold,
       {q.gmv('p.gmv_eur')} AS total_gmv_eur,
       {q.pct('sum(p.is_returned)', 'count(*)')} AS return_rate_pct
FROM l_listings l JOIN l_purchases p ON l.listing_id = p.listing_id
GROUP BY l.listing_id, l.product_name, l.category, l.price_eur
ORDER BY total_gmv_eur DESC, l.listing_id
LIMIT 10
"""

DEAD_INVENTORY_SQL = """
SELECT l.listing_id, l.seller_id, l.product_name, l.category, l.price_eur, l.stock_qty, l.listed_date
FROM l_listings l LEFT JOIN (SELECT DISTINCT listing_id FROM l_purchases) p ON l.listing_id = p.listing_id
WHERE l.is_active = 1 AND p.listing_id IS NULL
"""

CATEGORY_PRICE_DISTRIBUTION_SQL = f"""
ordered AS (
  SELECT category, price_eur,
         row_number() OVER (PARTITION BY category ORDER BY price_eur) - 1 AS pos,
         count(*) OVER (PARTITION BY category) AS n
  FROM l_listings
)
SELECT category, min(price_eur) AS min_price,
       {q.r2_money('sum(price_eur)', 'count(*)')} AS avg_price,
       max(price_eur) AS max_price,
       max(price_eur) FILTER (WHERE pos = n // 2) AS approx_median_price
FROM ordered GROUP BY category
"""
