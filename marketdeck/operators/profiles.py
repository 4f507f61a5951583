"""One profile per app user, from everything the tables know of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketdeck.functions.measures import MONEY_SUM, money_sum


def user_profiles(purchases: DataFrame, sessions: DataFrame, saves: DataFrame) -> DataFrame:
    """Per user: main country and category, first and last day seen, visits, orders, value, returns and saved listings.

    Each table is first reduced to a few rows per user, so very active users are no larger groups than
    others. Ties go to the first country or category in byte order; of categories, the one with more
    value comes first.
    """
    days = lambda c: (F.min(c).alias("first_seen"), F.max(c).alias("last_seen"))
    bought = purchases.groupBy("user_id", "country", "category").agg(
        *days("txn_date"), F.count(F.lit(1)).alias("orders"), money_sum("gmv_eur").alias("gmv_eur"),
        F.count(F.when(F.col("is_returned") == 1, 1)).alias("returned_orders"))
    visited = sessions.groupBy("user_id", "country").agg(*days("session_date"), F.count(F.lit(1)).alias("sessions"))
    saved = saves.groupBy("user_id", "listing_id").agg(*days(F.to_date("saved_at"))).groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.count(F.lit(1)).alias("saved_listings"))
    rows = bought.unionByName(visited, allowMissingColumns=True).unionByName(saved, allowMissingColumns=True).repartition("user_id")

    # All rows of a user are in one partition now, so neither these sums nor the groups below move them again.
    in_country, in_category = Window.partitionBy("user_id", "country"), Window.partitionBy("user_id", "category")
    seen = F.sum(F.coalesce("orders", F.lit(0)) + F.coalesce("sessions", F.lit(0))).over(in_country)
    country = F.struct(-seen, "country")
    category = F.struct(-F.sum("orders").over(in_category), -F.sum("gmv_eur").over(in_category), "category")
    places = rows.select("*", F.when(F.expr("user_id IS NOT NULL AND country IS NOT NULL"), country).alias("main_country"),
                         F.when(F.expr("user_id IS NOT NULL AND orders IS NOT NULL"), category).alias("main_category"))
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return places.groupBy("user_id").agg(
        F.min("main_country")["country"].alias("country"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        count("sessions"), count("orders"), F.coalesce(money_sum("gmv_eur"), F.lit(0).cast(MONEY_SUM)).alias("gmv_eur"),
        count("returned_orders"), F.min("main_category")["category"].alias("top_category"), count("saved_listings"))


USER_PROFILES_SQL = """
seen AS (
  SELECT user_id, country, txn_date AS day FROM l_purchases UNION ALL SELECT user_id, country, session_date FROM l_sessions
  UNION ALL SELECT user_id, NULL, CAST(saved_at AS DATE) FROM saved_listings
),
countries AS (
  SELECT user_id, country, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, country) AS place
  FROM seen WHERE country IS NOT NULL GROUP BY user_id, country
),
categories AS (
  SELECT user_id, category, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, sum(gmv_eur) DESC, category) AS place
  FROM l_purchases GROUP BY user_id, category
)
SELECT u.user_id, c.country, u.first_seen, u.last_seen, (SELECT count(*) FROM l_sessions s WHERE s.user_id = u.user_id) AS sessions,
       coalesce(p.orders, 0) AS orders, CAST(coalesce(p.gmv, 0) AS DECIMAL(22,2)) AS gmv_eur, coalesce(p.returned, 0) AS returned_orders,
       t.category AS top_category, (SELECT count(DISTINCT listing_id) FROM saved_listings s WHERE s.user_id = u.user_id) AS saved_listings
FROM (SELECT user_id, min(day) AS first_seen, max(day) AS last_seen FROM seen GROUP BY 1) u
LEFT JOIN countries c ON c.user_id = u.user_id AND c.place = 1
LEFT JOIN categories t ON t.user_id = u.user_id AND t.place = 1
LEFT JOIN (SELECT user_id, count(*) AS orders, sum(gmv_eur) AS gmv, count(*) FILTER (WHERE is_returned = 1) AS returned
           FROM l_purchases GROUP BY 1) p ON p.user_id = u.user_id
"""
