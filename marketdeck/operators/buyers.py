"""Buyer behaviour reports: repeat buyers, devices, categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketdeck.functions import sqltext as q
from marketdeck.functions.measures import money_sum, r2_mean


def repeat_buyers(purchases: DataFrame, min_purchases: int = 2, n: int = 20) -> DataFrame:
    """The n highest-spending buyers with at least ``min_purchases`` purchases, with their span.

    Loaded purchases have one row per transaction_id, so the purchase count is a
    plain count; the one distinct count (dates) is aggregated per (user, date) first.
    """
    g = purchases.groupBy("user_id").agg(
        F.count("transaction_id").alias("total_purchases"),
        F.count_distinct("txn_date").alias("purchase_days"),
        F.min("txn_date").alias("first_purchase_date"),
        F.max("txn_date").alias("last_purchase_date"),
        money_sum("gmv_eur").alias("lifetime_gmv_eur"),
    )
    return (g.where(F.col("total_purchases") >= min_purchases)
             .orderBy(F.col("lifetime_gmv_eur").desc(), "user_id").limit(n)
             .select("user_id", "total_purchases", "purchase_days", "first_purchase_date",
                     "last_purchase_date",
                     F.datediff("last_purchase_date", "first_purchase_date").alias("days_active_span"),
                     "lifetime_gmv_eur",
                     r2_mean("lifetime_gmv_eur", "total_purchases").alias("avg_order_value_eur")))


def buyer_device_preference(purchases: DataFrame) -> DataFrame:
    """Per purchase device as stored: distinct buyers, orders, GMV and order value."""
    g = purchases.groupBy("device").agg(
        F.count_distinct("user_id").alias("unique_buyers"),
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("gmv_eur").alias("total_gmv_eur"),
    )
    return (g.select("device", "unique_buyers", "total_orders", "total_gmv_eur",
                     r2_mean("total_gmv_eur", "total_orders").alias("avg_order_value_eur"))
             .orderBy(F.col("total_gmv_eur").desc(), "device"))


def cross_category_buyers(purchases: DataFrame, min_categories: int = 2, n: int = 20) -> DataFrame:
    """The n buyers with most distinct purchase categories (then GMV), with the sorted list.

    Purchases are first reduced to (user, category) pairs, so each user's list holds
    at most one entry per category.
    """
    pairs = purchases.groupBy("user_id", "category").agg(money_sum("gmv_eur").alias("_gmv"))
    g = pairs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("categories_purchased"),
        F.array_join(F.array_sort(F.collect_list("category")), ", ").alias("categories_list"),
        money_sum("_gmv").alias("total_gmv_eur"),
    )
    return (g.where(F.col("categories_purchased") >= min_categories)
             .orderBy(F.col("categories_purchased").desc(), F.col("total_gmv_eur").desc(), "user_id")
             .limit(n))


REPEAT_BUYERS_SQL = f"""
SELECT user_id, {q.big('count(DISTINCT transaction_id)')} AS total_purchases,
       {q.big('count(DISTINCT txn_date)')} AS purchase_days,
       min(txn_date) AS first_purchase_date, max(txn_date) AS last_purchase_date,
       CAST(datediff('day', min(txn_date), max(txn_date)) AS INTEGER) AS days_active_span,
       {q.gmv()} AS lifetime_gmv_eur,
       {q.r2_money('sum(gmv_eur)', 'count(DISTINCT transaction_id)')} AS avg_order_value_eur
FROM l_purchases GROUP BY user_id
HAVING count(DISTINCT transaction_id) >= 2
ORDER BY lifetime_gmv_eur DESC, user_id
LIMIT 20
"""

BUYER_DEVICE_PREFERENCE_SQL = f"""
SELECT device, {q.big('count(DISTINCT user_id)')} AS unique_buyers, {q.big('count(*)')} AS total_orders,
       {q.gmv()} AS total_gmv_eur, {q.r2_money('sum(gmv_eur)', 'count(*)')} AS avg_order_value_eur
FROM l_purchases GROUP BY device
"""

CROSS_CATEGORY_BUYERS_SQL = f"""
SELECT user_id, {q.big('count(DISTINCT category)')} AS categories_purchased,
       string_agg(DISTINCT category, ', ' ORDER BY category) AS categories_list,
       {q.gmv()} AS total_gmv_eur
FROM l_purchases GROUP BY user_id
HAVING count(DISTINCT category) >= 2
ORDER BY categories_purchased DESC, total_gmv_eur DESC, user_id
LIMIT 20
"""
