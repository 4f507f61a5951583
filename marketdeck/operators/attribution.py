"""Credit for purchases that name no app session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unlinked_purchase_attribution(purchases: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each purchase without a session, with the buyer's latest visit on or before its date.

    Of several visits on that day, one to the purchased listing comes first, then the one with the
    greatest id. Visits and purchases are first reduced to one row per user and day, and the last
    day with a visit is carried along these days: at most one row per calendar day, so a user with
    very many visits is no more work than another, and no range join is needed.
    """
    unlinked = purchases.where(F.col("session_id").isNull()).select("transaction_id", "user_id", "txn_date", "listing_id")
    latest = F.max(F.struct("session_id", "device")).alias("visit")
    listed = sessions.groupBy("user_id", F.col("session_date").alias("visit_day"), "listing_id").agg(latest)
    visits = listed.groupBy("user_id", "visit_day").agg(F.max("visit").alias("visit"))
    days = visits.select("user_id", F.col("visit_day").alias("day"), "visit_day", "visit").unionByName(
        unlinked.select("user_id", F.col("txn_date").alias("day")).distinct(), allowMissingColumns=True)
    upto = Window.partitionBy("user_id").orderBy("day")
    last = days.withColumn("last", F.last(F.when(F.col("visit_day").isNotNull(), F.struct("visit_day", "visit")), ignorenulls=True).over(upto)) \
        .where("visit_day IS NULL").select("user_id", F.col("day").alias("txn_date"), "last.*")
    of_listing = listed.where("listing_id IS NOT NULL").withColumnRenamed("visit", "same_listing")
    visit = F.coalesce("same_listing", "visit")
    return unlinked.join(last, ["user_id", "txn_date"], "left").join(of_listing, ["user_id", "visit_day", "listing_id"], "left").select(
        "transaction_id", "user_id", "txn_date", visit["session_id"].alias("credited_session_id"), visit["device"].alias("session_device"),
        F.datediff("txn_date", "visit_day").alias("days_since_visit"),
        F.when(F.col("visit_day").isNotNull(), F.col("same_listing").isNotNull()).alias("viewed_listing"))


UNLINKED_PURCHASE_ATTRIBUTION_SQL = """
ranked AS (
  SELECT p.transaction_id, p.user_id, p.txn_date, s.session_id, s.device, s.session_date, s.listing_id = p.listing_id AS same,
         row_number() OVER (PARTITION BY p.transaction_id ORDER BY s.session_date DESC NULLS LAST,
                            coalesce(s.listing_id = p.listing_id, false) DESC, s.session_id DESC) AS place
  FROM l_purchases p LEFT JOIN l_sessions s ON s.user_id = p.user_id AND s.session_date <= p.txn_date
  WHERE p.session_id IS NULL
)
SELECT transaction_id, user_id, txn_date, session_id AS credited_session_id, device AS session_device,
       CAST(datediff('day', session_date, txn_date) AS INTEGER) AS days_since_visit,
       CASE WHEN session_id IS NOT NULL THEN coalesce(same, false) END AS viewed_listing
FROM ranked WHERE place = 1
"""
