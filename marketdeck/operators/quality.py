"""Raw-data checks. They run on raw rows, before any cleaning, and gate nothing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketdeck.functions import sqltext as q
from marketdeck.functions.measures import pct

RAW_NAMES = ("sellers", "product_listings", "app_sessions", "purchases")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_row_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per raw table, empty ones included: all rows, repeats counted each time."""
    return _union([raw[n].agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(n).alias("table_name"), "row_count") for n in RAW_NAMES])


def dq_duplicate_keys(purchases: DataFrame) -> DataFrame:
    """transaction_id values on more than one raw row (NULL ids form one group)."""
    return (purchases.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("cnt"))
            .where(F.col("cnt") > 1))


def dq_orphan_listings(listings: DataFrame, sellers: DataFrame) -> DataFrame:
    """Raw listing rows whose seller_id matches no raw seller (NULL counts as missing)."""
    known = sellers.select("seller_id").where(F.col("seller_id").isNotNull()).distinct()
    return listings.join(known, "seller_id", "left_anti").select("listing_id", "seller_id")


def dq_null_counts(purchases: DataFrame) -> DataFrame:
    """NULLs in five required purchase columns; all NULL on an empty table."""
    def n(c: str):
        return F.sum(F.col(c).isNull().cast("long"))
    return purchases.agg(
        n("transaction_id").alias("null_txn_id"), n("seller_id").alias("null_seller_id"),
        n("listing_id").alias("null_listing_id"), n("gmv_eur").alias("null_gmv"),
        n("txn_date").alias("null_date"))


def gmv_mismatch_condition(tolerance: str = "0.01"):
    diff = F.abs(F.col("gmv_eur") - F.col("quantity") * F.col("unit_price_eur"))
    return diff > F.lit(Decimal(tolerance))


def dq_gmv_mismatch(purchases: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Rows whose GMV differs from quantity x unit price by strictly more than the
    tolerance, in exact decimals; rows with a NULL operand are not counted."""
    return purchases.agg(F.count(F.when(gmv_mismatch_condition(tolerance), 1))
                         .alias("mismatched_gmv_rows"))


def data_quality_report(raw: dict[str, DataFrame]) -> DataFrame:
    """The checks above as (check_name, table_name, value) rows; 0 when nothing is found."""
    p = raw["purchases"]
    counts = [raw[n].agg(F.count(F.lit(1)).alias("value"))
              .select(F.lit("row_count").alias("check_name"), F.lit(n).alias("table_name"), "value")
              for n in RAW_NAMES if n != "purchases"]
    dups = dq_duplicate_keys(p).agg(F.count(F.lit(1)).alias("value")) \
        .select(F.lit("duplicate_keys").alias("check_name"), F.lit("purchases").alias("table_name"),
                "value")
    orphans = dq_orphan_listings(raw["product_listings"], raw["sellers"]) \
        .agg(F.count(F.lit(1)).alias("value")) \
        .select(F.lit("orphan_listings").alias("check_name"),
                F.lit("product_listings").alias("table_name"), "value")
    checks = {"null_transaction_id": "transaction_id", "null_seller_id": "seller_id",
              "null_listing_id": "listing_id", "null_gmv": "gmv_eur", "null_date": "txn_date"}
    per_row = p.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(k) for k, c in checks.items()],
        F.count(F.when(gmv_mismatch_condition(), 1)).alias("gmv_mismatch"))
    names = ["row_count", *checks, "gmv_mismatch"]
    stacked = per_row.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("check_name"), F.col(k).alias("value")) for k in names])).alias("s"))
    purchase_checks = stacked.select(F.col("s.check_name").alias("check_name"),
                                     F.lit("purchases").alias("table_name"),
                                     F.col("s.value").alias("value"))
    out = _union(counts + [dups, orphans, purchase_checks])
    return out.select("check_name", "table_name", F.col("value").cast("long"))


def dq_session_seller_mismatch(sessions: DataFrame, listings: DataFrame) -> DataFrame:
    """Sessions whose visited seller owns none of the raw rows of the viewed listing."""
    s = (sessions.select("session_id", "listing_id", "seller_id")
         .where(F.col("listing_id").isNotNull() & F.col("seller_id").isNotNull()).distinct())
    owners = listings.where(F.col("listing_id").isNotNull()).groupBy("listing_id") \
        .agg(F.min("seller_id").alias("listing_seller_id"))
    pairs = listings.select("listing_id", "seller_id").where(F.col("seller_id").isNotNull()).distinct()
    return (s.join(owners, "listing_id")
             .join(pairs, ["listing_id", "seller_id"], "left_anti")
             .select("session_id", "listing_id", F.col("seller_id").alias("session_seller_id"),
                     "listing_seller_id"))


def late_arrival_profile(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Share of raw rows per lateness bucket (arrival day minus event day, UTC)."""
    def buckets(df: DataFrame, date_col: str, name: str) -> DataFrame:
        days = F.datediff(F.to_date("ingested_at"), F.col(date_col))
        b = (F.when(days < 0, "early").when(days == 0, "0").when(days == 1, "1")
              .when(days <= 7, "2-7").when(days <= 30, "8-30").otherwise("31+"))
        return (df.where(F.col(date_col).isNotNull())
                  .groupBy(b.alias("lateness_bucket")).agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(name).alias("table_name"), "lateness_bucket", "rows"))
    g = buckets(sessions, "session_date", "app_sessions").unionByName(
        buckets(purchases, "txn_date", "purchases"))
    # At most six buckets per table: the per-table total over this aggregate is tiny.
    total = F.sum("rows").over(Window.partitionBy("table_name"))
    return g.select("table_name", "lateness_bucket", "rows",
                    pct(F.col("rows"), total).alias("share_pct"))


DQ_ROW_COUNTS_SQL = """
SELECT 'sellers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sellers
UNION ALL SELECT 'product_listings', count(*) FROM product_listings
UNION ALL SELECT 'app_sessions', count(*) FROM app_sessions
UNION ALL SELECT 'purchases', count(*) FROM purchases
"""

DQ_DUPLICATE_KEYS_SQL = """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS cnt FROM purchases GROUP BY transaction_id HAVING count(*) > 1
"""

DQ_ORPHAN_LISTINGS_SQL = """
SELECT l.listing_id, l.seller_id FROM product_listings l
WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = l.seller_id)
"""

DQ_NULL_COUNTS_SQL = """
SELECT CAST(sum(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_txn_id,
       CAST(sum(CASE WHEN seller_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_seller_id,
       CAST(sum(CASE WHEN listing_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_listing_id,
       CAST(sum(CASE WHEN gmv_eur IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_gmv,
       CAST(sum(CASE WHEN txn_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_date
FROM purchases
"""

DQ_GMV_MISMATCH_SQL = """
SELECT CAST(count(*) AS BIGINT) AS mismatched_gmv_rows FROM purchases
WHERE abs(CAST(gmv_eur AS DECIMAL(38,2)) - CAST(quantity AS DECIMAL(38,0)) * unit_price_eur) > 0.01
"""

DATA_QUALITY_REPORT_SQL = """
SELECT 'row_count' AS check_name, 'sellers' AS table_name, CAST(count(*) AS BIGINT) AS value FROM sellers
UNION ALL SELECT 'row_count', 'product_listings', count(*) FROM product_listings
UNION ALL SELECT 'row_count', 'app_sessions', count(*) FROM app_sessions
UNION ALL SELECT 'row_count', 'purchases', count(*) FROM purchases
UNION ALL SELECT 'duplicate_keys', 'purchases', count(*) FROM
  (SELECT transaction_id FROM purchases GROUP BY transaction_id HAVING count(*) > 1)
UNION ALL SELECT 'orphan_listings', 'product_listings', count(*) FROM product_listings l
  WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = l.seller_id)
UNION ALL SELECT 'null_transaction_id', 'purchases', count(*) FILTER (WHERE transaction_id IS NULL) FROM purchases
UNION ALL SELECT 'null_seller_id', 'purchases', count(*) FILTER (WHERE seller_id IS NULL) FROM purchases
UNION ALL SELECT 'null_listing_id', 'purchases', count(*) FILTER (WHERE listing_id IS NULL) FROM purchases
UNION ALL SELECT 'null_gmv', 'purchases', count(*) FILTER (WHERE gmv_eur IS NULL) FROM purchases
UNION ALL SELECT 'null_date', 'purchases', count(*) FILTER (WHERE txn_date IS NULL) FROM purchases
UNION ALL SELECT 'gmv_mismatch', 'purchases', count(*) FROM purchases
  WHERE abs(CAST(gmv_eur AS DECIMAL(38,2)) - CAST(quantity AS DECIMAL(38,0)) * unit_price_eur) > 0.01
"""

DQ_SESSION_SELLER_MISMATCH_SQL = """
s AS (SELECT DISTINCT session_id, listing_id, seller_id FROM app_sessions
      WHERE listing_id IS NOT NULL AND seller_id IS NOT NULL)
SELECT s.session_id, s.listing_id, s.seller_id AS session_seller_id,
       (SELECT min(l.seller_id) FROM product_listings l WHERE l.listing_id = s.listing_id) AS listing_seller_id
FROM s
WHERE EXISTS (SELECT 1 FROM product_listings l WHERE l.listing_id = s.listing_id)
  AND NOT EXISTS (SELECT 1 FROM product_listings l WHERE l.listing_id = s.listing_id AND l.seller_id = s.seller_id)
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
d AS (
  SELECT 'app_sessions' AS table_name,
         datediff('day', session_date, CAST(timezone('UTC', ingested_at) AS DATE)) AS days
  FROM app_sessions WHERE session_date IS NOT NULL
  UNION ALL
  SELECT 'purchases', datediff('day', txn_date, CAST(timezone('UTC', ingested_at) AS DATE))
  FROM purchases WHERE txn_date IS NOT NULL
),
b AS (
  SELECT table_name, CASE WHEN days < 0 THEN 'early' WHEN days = 0 THEN '0' WHEN days = 1 THEN '1'
         WHEN days <= 7 THEN '2-7' WHEN days <= 30 THEN '8-30' ELSE '31+' END AS lateness_bucket,
         CAST(count(*) AS BIGINT) AS rows
  FROM d GROUP BY 1, 2
)
SELECT table_name, lateness_bucket, rows,
       {q.pct('rows', 'sum(rows) OVER (PARTITION BY table_name)')} AS share_pct
FROM b
"""
