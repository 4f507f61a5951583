"""Approximate measures for dashboards at large scale.

Every estimate here comes from a mergeable summary that Spark builds per task and
combines after the shuffle, so what crosses the network is bounded by the
summary size, not by the number of distinct values in the data:

* distinct counts use HyperLogLog sketches (``hll_sketch_agg``, Apache
  DataSketches), which stay sparse and small for groups with few values, so
  partial sketches from many tasks are cheap to ship and merge; per seller, theta
  sketches, which are exact for small groups;
* quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``);
* heavy hitters use frequent-item sketches (``approx_top_k``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketdeck.functions.measures import month

# Log2 of the HyperLogLog register count: 16 gives about 0.4% relative
# standard error; 14 nominal bits of a theta sketch about 0.8%.
MONTHLY_LG_K = 16
SELLER_LG_K = 14

# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Items that a heavy hitter sketch keeps track of.
TRACKED_ITEMS = 10_000


def distinct_estimate(c: str, lg_k: int) -> Column:
    """Estimated number of distinct non-NULL values of ``c`` in the group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_monthly_unique_buyers(purchases: DataFrame, sessions: DataFrame,
                                 lg_k: int = MONTHLY_LG_K) -> DataFrame:
    """Per month: estimated distinct buyers (purchases) and app users (sessions)."""
    buyers = purchases.groupBy(month("txn_date").alias("month")).agg(
        distinct_estimate("user_id", lg_k).alias("_b"))
    users = sessions.groupBy(month("session_date").alias("month")).agg(
        distinct_estimate("user_id", lg_k).alias("_u"))
    # Both sides hold one row per calendar month.
    return (buyers.join(users, "month", "full")
            .select("month",
                    F.coalesce("_b", F.lit(0)).cast(T.DoubleType()).alias("est_buyers"),
                    F.coalesce("_u", F.lit(0)).cast(T.DoubleType()).alias("est_app_users"))
            .orderBy("month"))


def distinct_users_per_key(df: DataFrame, key: str, name: str, lg_k: int = SELLER_LG_K) -> DataFrame:
    """Estimated distinct ``user_id`` per ``key``, in one pass.

    A theta sketch keeps every value until it has about 2 ** ``lg_k`` of them, so small groups
    are counted exactly and only large ones estimated.
    """
    users = F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_k))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(users.cast(T.DoubleType()).alias(name))


def approx_seller_unique_buyers(purchases: DataFrame, sessions: DataFrame,
                                lg_k: int = SELLER_LG_K) -> DataFrame:
    """Per seller: estimated distinct buyers and distinct app visitors."""
    b = distinct_users_per_key(purchases, "seller_id", "est_buyers", lg_k)
    v = distinct_users_per_key(sessions, "seller_id", "est_visitors", lg_k)
    return (b.join(v, "seller_id", "full")
             .select("seller_id",
                     F.coalesce("est_buyers", F.lit(0.0)).alias("est_buyers"),
                     F.coalesce("est_visitors", F.lit(0.0)).alias("est_visitors"))
             .orderBy("seller_id"))


def approx_category_price_quantiles(listings: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: listings and approximate 25th, 50th, 75th and 90th price percentiles."""
    qs = F.percentile_approx("price_eur", [0.25, 0.5, 0.75, 0.9], accuracy)
    g = listings.groupBy("category").agg(F.count(F.lit(1)).alias("listings"), qs.alias("_q"))
    return (g.select("category", "listings",
                     *[F.col("_q")[i].alias(c) for i, c in enumerate(["p25", "p50", "p75", "p90"])])
             .orderBy("category"))


def heavy_hitters(df: DataFrame, column: str, share: float, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Values of ``column`` (NULLs left out) holding at least ``share`` of the non-NULL rows.

    Returns ``column`` and ``est``, within 3.5 / ``tracked`` of all rows of the exact count. Values
    are returned down to that much below ``share``, so none that reaches it is missed.
    """
    most = int(2 / share) + 1
    found = df.where(F.col(column).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k({column}, {most}, {tracked})").alias("top"))
    return found.select("n", F.explode("top").alias("top")) \
        .where(F.col("top.count") >= F.col("n") * F.lit(share - 3.5 / tracked)) \
        .select(F.col("top.item").alias(column), F.col("top.count").alias("est"))


def approx_top_browsed_listings(sessions: DataFrame, share: float = 0.01) -> DataFrame:
    """Listings viewed in at least ``share`` of the sessions that view a listing."""
    h = heavy_hitters(sessions, "listing_id", share)
    return (h.select("listing_id", F.col("est").cast(T.DoubleType()).alias("est_sessions"))
             .orderBy(F.col("est_sessions").desc(), "listing_id"))
