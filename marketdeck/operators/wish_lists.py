"""What becomes of the listings that users save."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def saved_listing_purchase_curve(saves: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per day after saving a listing, the share of users and listings not yet followed by a purchase.

    Waiting starts on the day of a user's first save of a listing and ends with their first purchase
    of it from then on. Those still waiting on the last day of the purchases count up to that day and
    no further, so recent saves don't pass for lost ones (the Kaplan-Meier estimate).
    """
    last_day = purchases.agg(F.max("txn_date")).first()[0]
    waiting = saves.groupBy("user_id", "listing_id").agg(F.to_date(F.min("saved_at")).alias("start")) \
        .where(F.col("start") <= F.lit(last_day).cast("date"))
    bought = purchases.select("user_id", "listing_id", "txn_date").distinct()
    ended = waiting.join(bought, ["user_id", "listing_id"], "left").groupBy("user_id", "listing_id", "start") \
        .agg(F.min(F.when(F.col("txn_date") >= F.col("start"), F.col("txn_date"))).alias("end"))
    waited = ended.groupBy(F.datediff(F.coalesce("end", F.lit(last_day).cast("date")), "start").alias("day")) \
        .agg(F.count(F.lit(1)).alias("n"), F.count("end").alias("bought"))
    # From here on there is one row per calendar day at most.
    days = waited.agg(F.max("day").alias("most")).where("most IS NOT NULL").select(F.explode(F.sequence(F.lit(0), "most")).alias("day"))
    later = Window.orderBy(F.desc("day"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(waited, "day", "left").select("day", F.sum(F.coalesce("n", F.lit(0))).over(later).alias("waiting"),
                                                   F.coalesce("bought", F.lit(0)).alias("bought")) \
        .withColumn("unbought_share", F.product(1 - F.col("bought") / F.col("waiting")).over(upto))


SAVED_LISTING_PURCHASE_CURVE_SQL = """
saved AS (
  SELECT user_id, listing_id, CAST(min(saved_at) AS DATE) AS start FROM saved_listings GROUP BY 1, 2
  HAVING CAST(min(saved_at) AS DATE) <= (SELECT max(txn_date) FROM l_purchases)
),
ended AS (
  SELECT s.user_id, s.listing_id, s.start, min(p.txn_date) AS bought_on
  FROM saved s LEFT JOIN l_purchases p ON p.user_id = s.user_id AND p.listing_id = s.listing_id AND p.txn_date >= s.start
  GROUP BY ALL
),
waited AS (SELECT datediff('day', start, coalesce(bought_on, (SELECT max(txn_date) FROM l_purchases))) AS n, bought_on FROM ended),
days AS (
  SELECT d.day, count(*) AS waiting, count(*) FILTER (WHERE w.n = d.day AND w.bought_on IS NOT NULL) AS bought
  FROM (SELECT unnest(range(0, (SELECT max(n) + 1 FROM waited))) AS day) d JOIN waited w ON w.n >= d.day GROUP BY 1
)
SELECT CAST(day AS INTEGER) AS day, waiting, bought,
       product(1 - CAST(bought AS DOUBLE) / waiting) OVER (ORDER BY day) AS unbought_share
FROM days
"""


def saved_listing_price_drops(saves: DataFrame, listings: DataFrame, current: DataFrame, updates: DataFrame,
                              purchases: DataFrame) -> DataFrame:
    """Users to tell that a listing they saved is on sale for less than on the day they saved it.

    A user's latest save of a listing counts. Left out are listings that are inactive or out of stock,
    and those the user has bought since. ``current`` has the listings as they are now, ``listings`` as they
    were loaded: their price holds until the first update of it. Saves and price updates meet within
    one day of a listing, and the closing price of each day is carried to the next, so a listing
    with many saves and updates is no single task.
    """
    latest = saves.groupBy("user_id", "listing_id").agg(F.max(F.struct("saved_at", "save_id")).alias("save"))
    on_sale = current.where("is_active = 1 AND stock_qty > 0").select("listing_id", F.col("price_eur").alias("current_price_eur"))
    wished = latest.select("user_id", "listing_id", "save.saved_at").join(on_sale, "listing_id")
    rows = wished.withColumns({"at": F.col("saved_at"), "day": F.to_date("saved_at")}).unionByName(
        updates.where("price_eur IS NOT NULL").select("listing_id", "update_id", "price_eur", F.col("updated_at").alias("at"),
                                                      F.to_date("updated_at").alias("day")), allowMissingColumns=True)
    closing = F.max_by("price_eur", F.when(F.col("price_eur").isNotNull(), F.struct("at", "update_id"))).alias("closing")
    earlier = Window.partitionBy("listing_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = rows.groupBy("listing_id", "day").agg(closing) \
        .select("listing_id", "day", F.last("closing", ignorenulls=True).over(earlier).alias("opening"))
    # An update at the very time of a save comes before it.
    so_far = Window.partitionBy("listing_id", "day").orderBy("at", F.col("update_id").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    priced = rows.withColumn("last_price", F.last("price_eur", ignorenulls=True).over(so_far)).where("user_id IS NOT NULL") \
        .join(opening, ["listing_id", "day"]).join(listings.select("listing_id", F.col("price_eur").alias("own_price")), "listing_id")
    drops = priced.withColumn("saved_price_eur", F.coalesce("last_price", "opening", "own_price")).where("current_price_eur < saved_price_eur")
    bought = purchases.groupBy("user_id", "listing_id").agg(F.max("txn_date").alias("bought_on"))
    return drops.join(bought, ["user_id", "listing_id"], "left").where("bought_on IS NULL OR bought_on < day").select(
        "user_id", "listing_id", "saved_at", "saved_price_eur", "current_price_eur",
        (F.col("saved_price_eur") - F.col("current_price_eur")).cast("decimal(11,2)").alias("drop_eur"))


SAVED_LISTING_PRICE_DROPS_SQL = """
saves AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, listing_id ORDER BY saved_at DESC, save_id DESC) AS place
                 FROM saved_listings) WHERE place = 1
),
setters AS (
  SELECT l.listing_id, arg_max(u.price_eur, (u.updated_at, u.update_id)) FILTER (WHERE u.price_eur IS NOT NULL) AS price,
         arg_max(u.stock_qty, (u.updated_at, u.update_id)) FILTER (WHERE u.stock_qty IS NOT NULL) AS stock,
         arg_max(u.is_active, (u.updated_at, u.update_id)) FILTER (WHERE u.is_active IS NOT NULL) AS active
  FROM l_listings l LEFT JOIN listing_updates u USING (listing_id) GROUP BY 1
),
priced AS (
  SELECT s.user_id, s.listing_id, s.saved_at, coalesce(c.price, l.price_eur) AS now_eur,
         coalesce((SELECT arg_max(u.price_eur, (u.updated_at, u.update_id)) FROM listing_updates u
                   WHERE u.listing_id = s.listing_id AND u.price_eur IS NOT NULL AND u.updated_at <= s.saved_at), l.price_eur) AS then_eur
  FROM saves s JOIN l_listings l USING (listing_id) JOIN setters c USING (listing_id)
  WHERE coalesce(c.active, l.is_active) = 1 AND coalesce(c.stock, l.stock_qty) > 0
)
SELECT user_id, listing_id, saved_at, then_eur AS saved_price_eur, now_eur AS current_price_eur,
       CAST(then_eur - now_eur AS DECIMAL(11,2)) AS drop_eur
FROM priced q
WHERE now_eur < then_eur AND NOT EXISTS (
  SELECT 1 FROM l_purchases p WHERE p.user_id = q.user_id AND p.listing_id = q.listing_id AND p.txn_date >= CAST(q.saved_at AS DATE))
"""
