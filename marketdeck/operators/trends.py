"""Revenue trend reports over purchases: category shares, months, weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketdeck.functions import sqltext as q
from marketdeck.functions.measures import (MONEY_SUM, iso_year_week, money_pct, month, pct, r2_mean,
                                           rounded_div)
from marketdeck.operators.sellers import purchase_totals


def category_gmv_share(purchases: DataFrame) -> DataFrame:
    """Per purchase category: GMV and its percent share of all GMV."""
    g = purchase_totals(purchases, "category").withColumnRenamed("total_gmv_eur", "category_gmv_eur")
    # One row per category: the grand total over this small aggregate is cheap.
    total = F.sum("category_gmv_eur").over(Window.partitionBy()).cast("decimal(22,2)")
    return (g.select("category", "category_gmv_eur",
                     money_pct(F.col("category_gmv_eur"), total).alias("gmv_share_pct"))
             .orderBy(F.col("category_gmv_eur").desc(), "category"))


def _monthly(purchases: DataFrame) -> DataFrame:
    return purchase_totals(purchases, month("txn_date").alias("month")).withColumnRenamed("total_gmv_eur", "gmv_eur")


def monthly_revenue(purchases: DataFrame) -> DataFrame:
    """Per purchase month: orders, units, GMV, order value and returns."""
    return (_monthly(purchases)
            .select("month", "total_orders", "units_sold", "gmv_eur",
                    r2_mean("gmv_eur", "total_orders").alias("avg_order_value_eur"),
                    "total_returns", pct("total_returns", "total_orders").alias("return_rate_pct"))
            .orderBy("month"))


def monthly_growth(purchases: DataFrame) -> DataFrame:
    """Month-over-month GMV change against the previous month that has purchases."""
    m = _monthly(purchases).select("month", "gmv_eur")
    # One row per calendar month: bounded by the calendar, not the data volume.
    prev = F.lag("gmv_eur").over(Window.orderBy("month"))
    m = m.withColumn("prev_month_gmv", prev)
    growth = rounded_div((F.col("gmv_eur") - F.col("prev_month_gmv")) * 100, "prev_month_gmv",
                         num_type=T.DecimalType(24, 2), den_type=MONEY_SUM)
    return m.select("month", "gmv_eur", "prev_month_gmv", growth.alias("mom_growth_pct")).orderBy("month")


def weekly_revenue(purchases: DataFrame) -> DataFrame:
    """Per ISO week: the earliest purchase date in it, orders and GMV."""
    return (purchase_totals(purchases, iso_year_week("txn_date").alias("year_week"), others=[F.min("txn_date").alias("week_start")])
            .select("year_week", "week_start", "total_orders", F.col("total_gmv_eur").alias("weekly_gmv_eur"))
            .orderBy("year_week"))


def category_monthly_revenue(purchases: DataFrame) -> DataFrame:
    """GMV and orders per purchase month and category."""
    return (purchase_totals(purchases, month("txn_date").alias("month"), "category")
            .select("month", "category", F.col("total_gmv_eur").alias("gmv_eur"), F.col("total_orders").alias("orders"))
            .orderBy("month", "category"))


CATEGORY_GMV_SHARE_SQL = f"""
per_cat AS (
  SELECT category, CAST(sum(gmv_eur) AS DECIMAL(22,2)) AS category_gmv_eur FROM l_purchases GROUP BY category
)
SELECT category, category_gmv_eur,
       {q.money_pct('category_gmv_eur', '(SELECT sum(gmv_eur) FROM l_purchases)')} AS gmv_share_pct
FROM per_cat
"""

MONTHLY_REVENUE_SQL = f"""
SELECT strftime(txn_date, '%Y-%m') AS month, {q.big('count(*)')} AS total_orders,
       {q.big('sum(quantity)')} AS units_sold, {q.gmv()} AS gmv_eur,
       {q.r2_money('sum(gmv_eur)', 'count(*)')} AS avg_order_value_eur,
       {q.big('sum(is_returned)')} AS total_returns,
       {q.pct('sum(is_returned)', 'count(*)')} AS return_rate_pct
FROM l_purchases GROUP BY 1
"""

MONTHLY_GROWTH_SQL = f"""
m AS (
  SELECT strftime(txn_date, '%Y-%m') AS month, CAST(sum(gmv_eur) AS DECIMAL(22,2)) AS gmv_eur
  FROM l_purchases GROUP BY 1
),
g AS (SELECT month, gmv_eur, lag(gmv_eur) OVER (ORDER BY month) AS prev_month_gmv FROM m)
SELECT month, gmv_eur, prev_month_gmv,
       CASE WHEN prev_month_gmv IS NULL THEN NULL
            ELSE {q.r('100 * (gmv_eur - prev_month_gmv)', 'prev_month_gmv', 2, num_scale=2, den_scale=2)} END
         AS mom_growth_pct
FROM g
"""

WEEKLY_REVENUE_SQL = f"""
SELECT CAST(yearweek(txn_date) AS INTEGER) AS year_week, min(txn_date) AS week_start,
       {q.big('count(*)')} AS total_orders, {q.gmv()} AS weekly_gmv_eur
FROM l_purchases GROUP BY 1
"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""
SELECT strftime(txn_date, '%Y-%m') AS month, category, {q.gmv()} AS gmv_eur, {q.big('count(*)')} AS orders
FROM l_purchases GROUP BY 1, 2
"""
