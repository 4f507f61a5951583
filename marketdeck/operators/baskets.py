"""Listings that the same buyers bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketdeck.functions.measures import pct
from marketdeck.session import computed_once


def count_pairs(baskets: DataFrame, listings: DataFrame) -> DataFrame:
    """Buyers of each pair of the given listings (listing_id and buyers of each)."""
    known = baskets.join(listings, "listing_id")
    side = lambda s: known.select("user_id", F.col("listing_id").alias(f"listing_{s}"), F.col("buyers").alias(f"buyers_{s}"))
    return side("a").join(side("b"), "user_id").where("listing_a < listing_b") \
        .groupBy("listing_a", "listing_b", "buyers_a", "buyers_b").agg(F.count(F.lit(1)).alias("pair_buyers"))


def co_purchased_listing_pairs(purchases: DataFrame, pairs: int = 100, least: int = 3, probe: int = 200) -> DataFrame:
    """The pairs of listings that most buyers bought both of, with support and confidence.

    No pair has more buyers than the less bought of its two listings. So the ``probe`` listings with
    the most buyers are paired first, and the number of buyers of the last pair that would make the
    list then rules out every listing with fewer. Only what is left is paired in full. A buyer's
    basket thus yields pairs of much-bought listings only, whatever else it holds, and no pair that
    belongs on the list is missed.
    """
    baskets = computed_once(purchases.select("user_id", "listing_id").distinct())
    buyers = computed_once(baskets.groupBy("listing_id").agg(F.count(F.lit(1)).alias("buyers")))
    probed = buyers.orderBy(F.desc("buyers"), "listing_id").limit(probe)
    best = count_pairs(baskets, probed).orderBy(F.desc("pair_buyers")).limit(pairs).select("pair_buyers").collect()
    bound = max(least, best[-1].pair_buyers) if len(best) == pairs else least
    found = count_pairs(baskets, buyers.where(F.col("buyers") >= bound)).where(F.col("pair_buyers") >= bound)
    return found.orderBy(F.desc("pair_buyers"), "listing_a", "listing_b").limit(pairs).select(
        "listing_a", "listing_b", "pair_buyers", "buyers_a", "buyers_b",
        pct("pair_buyers", "buyers_a").alias("confidence_a_to_b"), pct("pair_buyers", "buyers_b").alias("confidence_b_to_a"))


CO_PURCHASED_LISTING_PAIRS_SQL = """
baskets AS (SELECT DISTINCT user_id, listing_id FROM l_purchases),
bought AS (SELECT listing_id, count(*) AS buyers FROM baskets GROUP BY 1),
found AS (
  SELECT a.listing_id AS listing_a, b.listing_id AS listing_b, count(*) AS pair_buyers
  FROM baskets a JOIN baskets b ON a.user_id = b.user_id AND a.listing_id < b.listing_id GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT listing_a, listing_b, pair_buyers, x.buyers AS buyers_a, y.buyers AS buyers_b,
       CAST(round(CAST(100 * pair_buyers AS DECIMAL(20,6)) / x.buyers, 2) AS DOUBLE) AS confidence_a_to_b,
       CAST(round(CAST(100 * pair_buyers AS DECIMAL(20,6)) / y.buyers, 2) AS DOUBLE) AS confidence_b_to_a
FROM found JOIN bought x ON x.listing_id = listing_a JOIN bought y ON y.listing_id = listing_b
ORDER BY pair_buyers DESC, listing_a, listing_b LIMIT 100
"""
