"""Listings day by day: what happened to a listing against its price or stock on that day.

The change feed is reduced to one closing value per listing and day, and sales or visits to one row
per listing and day. Both are put in one table, and the latest value is carried along the days. So a
listing has at most one row per calendar day and source, however many changes, sales or visits it
has, and no range join is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketdeck.functions.measures import pct


def closing_values(updates: DataFrame, listings: DataFrame, field: str) -> DataFrame:
    """listing_id, day and the last value that ``field`` was set to on that day, for loaded listings."""
    return updates.where(F.col(field).isNotNull()).groupBy("listing_id", F.to_date("updated_at").alias("day")) \
        .agg(F.max_by(field, F.struct("updated_at", "update_id")).alias(field)) \
        .join(listings.select("listing_id"), "listing_id", "left_semi")


def listing_price_response(listings: DataFrame, updates: DataFrame, purchases: DataFrame,
                           last_day: dt.date | None = None) -> DataFrame:
    """How fast each listing sold under each price it has had.

    A period is a longest run of days with one price, from the listing's first price change to
    ``last_day`` (the latest purchase, unless given). Earlier purchases are left out.
    """
    if last_day is None:
        last_day = purchases.agg(F.max("txn_date")).first()[0]
    by_day = Window.partitionBy("listing_id").orderBy("day")
    prices = closing_values(updates, listings, "price_eur").where(F.col("day") <= F.lit(last_day).cast("date")) \
        .withColumn("before", F.lag("price_eur").over(by_day)) \
        .where(F.col("before").isNull() | (F.col("before") != F.col("price_eur")))
    sales = purchases.groupBy("listing_id", F.col("txn_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("quantity").cast("long")).alias("units"))
    days = prices.select("listing_id", "day", "price_eur", F.col("day").alias("period_start")) \
        .unionByName(sales, allowMissingColumns=True)
    # Rows of the same day see each other, so a day's sales count under that day's closing price.
    periods = days.withColumn("period_start", F.last("period_start", ignorenulls=True).over(by_day)) \
        .where("period_start IS NOT NULL").groupBy("listing_id", "period_start").agg(
            F.max("price_eur").alias("price_eur"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
            F.coalesce(F.sum("units"), F.lit(0)).alias("units_sold"))
    in_order = Window.partitionBy("listing_id").orderBy("period_start")
    end = F.coalesce(F.date_sub(F.lead("period_start").over(in_order), 1), F.lit(last_day).cast("date"))
    timed = periods.withColumn("period_end", end) \
        .withColumn("days", F.datediff("period_end", "period_start") + 1) \
        .withColumn("units_per_day", F.col("units_sold") / F.col("days"))
    return timed.select(
        "listing_id", "period_start", "period_end", "days", "price_eur", "orders", "units_sold", "units_per_day",
        F.lag("price_eur").over(in_order).alias("previous_price_eur"),
        F.lag("units_per_day").over(in_order).alias("previous_units_per_day"))


def out_of_stock_visits(listings: DataFrame, updates: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per visited listing, the app sessions on days that it ended without stock.

    A listing has its own stock until the change feed first sets it.
    """
    visits = sessions.where(F.col("listing_id").isNotNull()) \
        .groupBy("listing_id", F.col("session_date").alias("day")).agg(F.count(F.lit(1)).alias("sessions"))
    days = closing_values(updates, listings, "stock_qty").unionByName(visits, allowMissingColumns=True)
    by_day = Window.partitionBy("listing_id").orderBy("day")
    stocked = days.withColumn("stock_qty", F.last("stock_qty", ignorenulls=True).over(by_day)).where("sessions IS NOT NULL") \
        .join(listings.select("listing_id", "seller_id", F.col("stock_qty").alias("own_stock")), "listing_id")
    missed = F.coalesce("stock_qty", "own_stock") <= 0
    return stocked.groupBy("listing_id", "seller_id").agg(
        F.sum("sessions").alias("sessions"), F.sum(F.when(missed, F.col("sessions")).otherwise(0)).alias("out_of_stock_sessions"),
        F.max(F.when(missed, F.col("day"))).alias("last_missed_date")).select(
        "listing_id", "seller_id", "sessions", "out_of_stock_sessions",
        pct("out_of_stock_sessions", "sessions").cast("decimal(5,2)").alias("out_of_stock_pct"), "last_missed_date")


LISTING_PRICE_RESPONSE_SQL = """
closing AS (
  SELECT listing_id, CAST(updated_at AS DATE) AS day, arg_max(price_eur, (updated_at, update_id)) AS price_eur
  FROM listing_updates WHERE price_eur IS NOT NULL AND listing_id IN (SELECT listing_id FROM l_listings) GROUP BY 1, 2
),
starts AS (
  SELECT * FROM (SELECT *, lag(price_eur) OVER (PARTITION BY listing_id ORDER BY day) AS before FROM closing
                 WHERE day <= (SELECT max(txn_date) FROM l_purchases))
  WHERE before IS DISTINCT FROM price_eur
),
periods AS (
  SELECT listing_id, day AS period_start, price_eur,
         coalesce(CAST(lead(day) OVER (PARTITION BY listing_id ORDER BY day) - 1 AS DATE), (SELECT max(txn_date) FROM l_purchases)) AS period_end
  FROM starts
),
sold AS (
  SELECT e.listing_id, e.period_start, e.period_end, e.price_eur, datediff('day', e.period_start, e.period_end) + 1 AS days,
         count(p.transaction_id) AS orders, coalesce(sum(p.quantity), 0) AS units_sold
  FROM periods e LEFT JOIN l_purchases p ON p.listing_id = e.listing_id AND p.txn_date BETWEEN e.period_start AND e.period_end
  GROUP BY ALL
)
SELECT listing_id, period_start, period_end, CAST(days AS INTEGER) AS days, price_eur, orders, CAST(units_sold AS BIGINT) AS units_sold,
       CAST(units_sold AS DOUBLE) / days AS units_per_day,
       lag(price_eur) OVER w AS previous_price_eur, lag(CAST(units_sold AS DOUBLE) / days) OVER w AS previous_units_per_day
FROM sold WINDOW w AS (PARTITION BY listing_id ORDER BY period_start)
"""

OUT_OF_STOCK_VISITS_SQL = """
closing AS (
  SELECT listing_id, CAST(updated_at AS DATE) AS day, arg_max(stock_qty, (updated_at, update_id)) AS stock_qty
  FROM listing_updates WHERE stock_qty IS NOT NULL GROUP BY 1, 2
),
seen AS (
  SELECT l.listing_id, l.seller_id, s.session_date, coalesce(c.stock_qty, l.stock_qty) <= 0 AS missed
  FROM l_sessions s JOIN l_listings l USING (listing_id)
  ASOF LEFT JOIN closing c ON c.listing_id = s.listing_id AND c.day <= s.session_date
)
SELECT listing_id, seller_id, count(*) AS sessions, count(*) FILTER (WHERE missed) AS out_of_stock_sessions,
       CAST(round(100.0 * count(*) FILTER (WHERE missed) / count(*), 2) AS DECIMAL(5,2)) AS out_of_stock_pct,
       max(session_date) FILTER (WHERE missed) AS last_missed_date
FROM seen GROUP BY 1, 2
"""
