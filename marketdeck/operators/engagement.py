"""App-session reports: engagement per device and country, conversion per device and
listing category, browsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketdeck.functions import sqltext as q
from marketdeck.functions.measures import added_up, flag_sum, money_sum, pct, r2_mean, rounded_div


def session_measures(sessions: DataFrame, *keys) -> DataFrame:
    """Session count, page-view, duration and bounce sums per group.

    Instead of sessions it also takes its own sums per finer group, and adds them up.
    """
    if "total_sessions" in sessions.columns:
        return sessions.groupBy(*keys).agg(*added_up(sessions, ("total_sessions", "_pv", "_dur", "bounced_sessions")))
    return sessions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum("page_views").cast("long").alias("_pv"),
        F.sum("session_dur_sec").cast("long").alias("_dur"),
        flag_sum("bounced").alias("bounced_sessions"),
    )


def device_engagement(sessions: DataFrame) -> DataFrame:
    """Per device as stored: sessions, mean page views and duration, bounces."""
    g = session_measures(sessions, "device")
    return (g.select("device", "total_sessions",
                     r2_mean("_pv", "total_sessions").alias("avg_page_views"),
                     r2_mean("_dur", "total_sessions").alias("avg_session_dur_sec"),
                     rounded_div("_dur", F.col("total_sessions") * 60).alias("avg_session_dur_min"),
                     "bounced_sessions",
                     pct("bounced_sessions", "total_sessions").alias("bounce_rate_pct"))
             .orderBy(F.col("total_sessions").desc(), "device"))


def _purchases_per_session(purchases: DataFrame) -> DataFrame:
    """One row per session named by a purchase: its GMV and a hit marker."""
    return (purchases.where(F.col("session_id").isNotNull())
            .groupBy("session_id").agg(money_sum("gmv_eur").alias("_gmv"))
            .withColumn("_hit", F.lit(1)))


def device_conversion(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per session device: sessions, sessions with a purchase, conversion and matched GMV.

    Purchases are first reduced to one row per session, so the join is one-to-one
    and a session with several purchases converts once but adds all its GMV.
    """
    j = sessions.select("session_id", "device").join(_purchases_per_session(purchases),
                                                     "session_id", "left")
    g = j.groupBy("device").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count("_hit").alias("converting_sessions"),
        money_sum("_gmv").alias("total_gmv_eur"),
    )
    return g.select("device", "total_sessions", "converting_sessions",
                    pct("converting_sessions", "total_sessions").alias("conversion_rate_pct"),
                    "total_gmv_eur")


def category_conversion(sessions: DataFrame, listings: DataFrame,
                        purchases: DataFrame) -> DataFrame:
    """Per category of the viewed listing: sessions, sessions with a purchase, conversion
    rate and the GMV of purchases made in those sessions (highest conversion first).

    Sessions without a loaded listing are left out. Both joins meet one row per
    key on the right: listings by listing_id and purchases reduced per session.
    """
    j = (sessions.select("session_id", "listing_id")
         .join(listings.select("listing_id", "category"), "listing_id")
         .join(_purchases_per_session(purchases), "session_id", "left"))
    g = j.groupBy("category").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("_hit").alias("converting_sessions"),
        money_sum("_gmv").alias("session_gmv_eur"),
    )
    return (g.select("category", "sessions", "converting_sessions",
                     pct("converting_sessions", "sessions").alias("conversion_rate_pct"),
                     "session_gmv_eur")
             .orderBy(F.col("conversion_rate_pct").desc(), "category"))


def country_bounce(sessions: DataFrame) -> DataFrame:
    """Per visitor country: sessions, mean page views and duration, bounce rate (lowest first)."""
    g = session_measures(sessions, "country")
    return (g.select("country", "total_sessions",
                     r2_mean("_pv", "total_sessions").alias("avg_page_views"),
                     r2_mean("_dur", "total_sessions").alias("avg_dur_sec"),
                     pct("bounced_sessions", "total_sessions").alias("bounce_rate_pct"))
             .orderBy("bounce_rate_pct", "country"))


def top_browsed_listings(sessions: DataFrame, listings: DataFrame, n: int = 10) -> DataFrame:
    """The n loaded listings viewed in most sessions (ties by listing_id), with engagement."""
    g = session_measures(sessions.where(F.col("listing_id").isNotNull()), "listing_id")
    j = g.join(listings.select("listing_id", "product_name", "category"), "listing_id")
    return (j.orderBy(F.col("total_sessions").desc(), "listing_id").limit(n)
             .select("listing_id", "product_name", "category", "total_sessions",
                     r2_mean("_pv", "total_sessions").alias("avg_page_views"),
                     r2_mean("_dur", "total_sessions").alias("avg_session_dur_sec"),
                     pct("bounced_sessions", "total_sessions").alias("bounce_rate_pct")))


def daily_sessions(sessions: DataFrame) -> DataFrame:
    """Per session date: sessions, exact distinct users and mean duration in minutes."""
    g = sessions.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_distinct("user_id").alias("unique_users"),
        F.sum("session_dur_sec").cast("long").alias("_dur"),
    )
    return (g.select("session_date", "total_sessions", "unique_users",
                     rounded_div("_dur", F.col("total_sessions") * 60).alias("avg_dur_min"))
             .orderBy("session_date"))


DEVICE_ENGAGEMENT_SQL = f"""
SELECT device, {q.big('count(*)')} AS total_sessions,
       {q.r('sum(page_views)', 'count(*)')} AS avg_page_views,
       {q.r('sum(session_dur_sec)', 'count(*)')} AS avg_session_dur_sec,
       {q.r('sum(session_dur_sec)', '60 * count(*)')} AS avg_session_dur_min,
       {q.big('sum(bounced)')} AS bounced_sessions,
       {q.pct('sum(bounced)', 'count(*)')} AS bounce_rate_pct
FROM l_sessions GROUP BY device
"""

DEVICE_CONVERSION_SQL = f"""
SELECT x.device, {q.big('count(DISTINCT x.session_id)')} AS total_sessions,
       {q.big('count(DISTINCT p.session_id)')} AS converting_sessions,
       {q.pct('count(DISTINCT p.session_id)', 'count(DISTINCT x.session_id)')} AS conversion_rate_pct,
       {q.gmv('p.gmv_eur')} AS total_gmv_eur
FROM l_sessions x LEFT JOIN l_purchases p ON x.session_id = p.session_id
GROUP BY x.device
"""

COUNTRY_BOUNCE_SQL = f"""
SELECT country, {q.big('count(*)')} AS total_sessions,
       {q.r('sum(page_views)', 'count(*)')} AS avg_page_views,
       {q.r('sum(session_dur_sec)', 'count(*)')} AS avg_dur_sec,
       {q.pct('sum(bounced)', 'count(*)')} AS bounce_rate_pct
FROM l_sessions GROUP BY country
"""

TOP_BROWSED_LISTINGS_SQL = f"""
SELECT l.listing_id, l.product_name, l.category, {q.big('count(*)')} AS total_sessions,
       {q.r('sum(x.page_views)', 'count(*)')} AS avg_page_views,
       {q.r('sum(x.session_dur_sec)', 'count(*)')} AS avg_session_dur_sec,
       {q.pct('sum(x.bounced)', 'count(*)')} AS bounce_rate_pct
FROM l_sessions x JOIN l_listings l ON x.listing_id = l.listing_id
GROUP BY l.listing_id, l.product_name, l.category
ORDER BY total_sessions DESC, l.listing_id
LIMIT 10
"""

DAILY_SESSIONS_SQL = f"""
SELECT session_date, {q.big('count(*)')} AS total_sessions,
       {q.big('count(DISTINCT user_id)')} AS unique_users,
       {q.r('sum(session_dur_sec)', '60 * count(*)')} AS avg_dur_min
FROM l_sessions GROUP BY session_date
"""

CATEGORY_CONVERSION_SQL = f"""
ps AS (SELECT session_id, sum(gmv_eur) AS g FROM l_purchases WHERE session_id IS NOT NULL GROUP BY 1)
SELECT l.category, {q.big('count(*)')} AS sessions, {q.big('count(ps.session_id)')} AS converting_sessions,
       {q.pct('count(ps.session_id)', 'count(*)')} AS conversion_rate_pct,
       CAST(sum(ps.g) AS DECIMAL(22,2)) AS session_gmv_eur
FROM l_sessions s JOIN l_listings l ON s.listing_id = l.listing_id
LEFT JOIN ps ON ps.session_id = s.session_id
GROUP BY l.category
"""
