"""Turn raw marketplace rows into loaded rows.

Rules, per table:

* sessions: identical repeated rows collapse to one; the extra copies are superseded;
* purchases: among rows with a transaction_id only the copy with the latest
  ingested_at remains (ties are identical copies), earlier copies are superseded;
* sellers and listings: every copy of a repeated key is rejected;
* a remaining row is rejected when a required column is NULL or a string is
  longer than declared; a listing whose seller is not a loaded seller is rejected.

Every function here is lazy and distributed: one shuffle on the key per table
(plus a join of listings to the loaded seller ids). Rows with a NULL key never
enter a keyed shuffle, so they cannot form a hot partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketdeck.operators.validation import ORPHAN_SELLER, load_reason, with_key_copies
from marketdeck.schemas import LISTINGS, PURCHASES, SELLERS, SESSIONS

SUPERSEDED = "_superseded"


def tag_sellers(raw: DataFrame) -> DataFrame:
    """Raw sellers with reject_reason and the (always 0) superseded count."""
    return with_key_copies(raw, SELLERS).select(
        *SELLERS.columns, load_reason(SELLERS, True).alias("reject_reason"),
        F.lit(0).cast("long").alias(SUPERSEDED))


def tag_listings(raw: DataFrame, loaded_sellers: DataFrame) -> DataFrame:
    """Raw listings with reject_reason, including 'orphan_seller' against loaded sellers."""
    base = with_key_copies(raw, LISTINGS).select(*LISTINGS.columns,
                                                 load_reason(LISTINGS, True).alias("_base"))
    parents = loaded_sellers.select("seller_id").withColumn("_parent", F.lit(True))
    joined = base.join(parents, "seller_id", "left")
    reason = F.coalesce(F.col("_base"),
                        F.when(F.col("_parent").isNull(), F.lit(ORPHAN_SELLER)))
    return joined.select(*LISTINGS.columns, reason.alias("reject_reason"),
                         F.lit(0).cast("long").alias(SUPERSEDED))


def tag_sessions(raw: DataFrame) -> DataFrame:
    """Distinct raw sessions, each with reject_reason and its number of extra copies.

    Grouping on every column is a hash aggregate with map-side combine, so the
    repeated copies are collapsed before the shuffle.
    """
    grouped = raw.groupBy(*SESSIONS.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return grouped.select(*SESSIONS.columns, load_reason(SESSIONS, False).alias("reject_reason"),
                          (F.col("_copies") - 1).alias(SUPERSEDED))


def latest_purchase_versions(raw: DataFrame) -> DataFrame:
    """One row per non-NULL transaction_id: the copy with the latest ingested_at,
    plus ``versions``, the number of raw rows with that id."""
    # The greatest struct led by ingested_at is the latest copy (NULL times
    # sort first; equal times are identical copies). As a grouped aggregate
    # it combines map-side, so a key's copies collapse before the shuffle.
    # Columns beyond the purchase columns (a reject reason) ride along.
    others = [c for c in raw.columns if c not in ("transaction_id", "ingested_at")]
    keyed = raw.where(F.col("transaction_id").isNotNull())
    latest = keyed.groupBy("transaction_id").agg(
        F.max(F.struct("ingested_at", *others)).alias("_latest"),
        F.count(F.lit(1)).alias("versions"))
    return latest.select(*[F.col("transaction_id") if c == "transaction_id"
                           else F.col(f"_latest.{c}").alias(c) for c in raw.columns],
                         "versions")


def tag_purchases(raw: DataFrame) -> DataFrame:
    """Remaining purchase rows (latest copy per key, plus every NULL-key row),
    with reject_reason and the number of earlier copies each supersedes."""
    latest = latest_purchase_versions(raw.select(*PURCHASES.columns)).withColumn(SUPERSEDED, F.col("versions") - 1).drop("versions")
    null_keyed = raw.where(F.col("transaction_id").isNull()) \
        .select(*PURCHASES.columns, F.lit(0).cast("long").alias(SUPERSEDED))
    remaining = latest.unionByName(null_keyed)
    return remaining.select(*PURCHASES.columns, load_reason(PURCHASES, False).alias("reject_reason"),
                            SUPERSEDED)


def valid_purchases(raw: DataFrame) -> DataFrame:
    """The loaded purchases. Rows without a key are never loaded, so they are not looked at.

    Each row is checked before copies meet, and each column is taken from the latest copy by an
    aggregate of its own. So Spark leaves out the columns that a report doesn't use, and shuffles
    only the others and the result of the check.
    """
    checked = raw.where(F.col("transaction_id").isNotNull()) \
        .withColumn("_valid", load_reason(PURCHASES, False).isNull())
    others = [c for c in PURCHASES.columns if c != "transaction_id"]
    latest = checked.groupBy("transaction_id").agg(*[F.max_by(c, "ingested_at").alias(c) for c in (*others, "_valid")])
    return latest.where("_valid").select(*PURCHASES.columns)


@dataclass
class Tagged:
    sellers: DataFrame
    product_listings: DataFrame
    app_sessions: DataFrame
    purchases: DataFrame

    def items(self):
        return [("sellers", self.sellers), ("product_listings", self.product_listings),
                ("app_sessions", self.app_sessions), ("purchases", self.purchases)]


def tag_all(raw: dict[str, DataFrame]) -> Tagged:
    sellers = tag_sellers(raw["sellers"])
    return Tagged(
        sellers=sellers,
        product_listings=tag_listings(raw["product_listings"], only_loaded(sellers)),
        app_sessions=tag_sessions(raw["app_sessions"]),
        purchases=tag_purchases(raw["purchases"]),
    )


def only_loaded(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reject_reason").isNull()).drop("reject_reason", SUPERSEDED)


def only_rejected(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reject_reason").isNotNull()).drop(SUPERSEDED)


@dataclass
class Loaded:
    """Loaded (valid, one row per key) marketplace tables."""

    sellers: DataFrame
    listings: DataFrame
    sessions: DataFrame
    purchases: DataFrame


def loaded_from_raw(raw: dict[str, DataFrame]) -> Loaded:
    """Loaded tables computed lazily from raw frames (the rules of the loading job)."""
    t = tag_all(raw)
    return Loaded(
        sellers=only_loaded(t.sellers),
        listings=only_loaded(t.product_listings),
        sessions=only_loaded(t.app_sessions),
        purchases=valid_purchases(raw["purchases"]),
    )


def load_counts(name: str, tagged: DataFrame) -> DataFrame:
    """rows_read, rows_loaded, rows_rejected, rows_superseded for one tagged table."""
    ok = F.col("reject_reason").isNull()
    return tagged.agg(
        (F.count(F.lit(1)) + F.coalesce(F.sum(SUPERSEDED), F.lit(0))).cast("long").alias("rows_read"),
        F.count(F.when(ok, 1)).cast("long").alias("rows_loaded"),
        F.count(F.when(~ok, 1)).cast("long").alias("rows_rejected"),
        F.coalesce(F.sum(SUPERSEDED), F.lit(0)).cast("long").alias("rows_superseded"),
    ).select(F.lit(name).alias("table_name"), "*")


def reject_reason_summary(tagged: Tagged) -> DataFrame:
    """Rejected rows per table and reason (superseded copies are not rejections)."""
    parts = [t.where(F.col("reject_reason").isNotNull())
              .groupBy("reject_reason").agg(F.count(F.lit(1)).cast("long").alias("rejected_rows"))
              .select(F.lit(n).alias("table_name"), F.col("reject_reason").alias("reason"), "rejected_rows")
             for n, t in tagged.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def deduplicate_purchases(raw: DataFrame) -> DataFrame:
    """One row per non-NULL transaction_id from its latest copy, with ``versions``.

    No other validation: NULLs and odd values in other columns are kept.
    """
    return latest_purchase_versions(raw)


# DuckDB cross-check of the loading rules over the raw tables (registered as
# views under their table names). Reports' cross-check queries read the
# l_sellers, l_listings, l_sessions and l_purchases relations defined here.
LOADED_TABLES_SQL = """
seller_copies AS (
  SELECT *, count(*) OVER (PARTITION BY seller_id) AS copies FROM sellers
),
l_sellers AS (
  SELECT seller_id, seller_name, country, category, joined_date, is_premium, avg_rating, total_products
  FROM seller_copies
  WHERE seller_id IS NOT NULL AND copies = 1
    AND seller_name IS NOT NULL AND country IS NOT NULL AND category IS NOT NULL
    AND joined_date IS NOT NULL AND is_premium IS NOT NULL AND avg_rating IS NOT NULL
    AND total_products IS NOT NULL
    AND length(seller_id) <= 10 AND length(seller_name) <= 50 AND length(country) <= 2
    AND length(category) <= 30
),
listing_copies AS (
  SELECT *, count(*) OVER (PARTITION BY listing_id) AS copies FROM product_listings
),
l_listings AS (
  SELECT listing_id, seller_id, category, product_name, price_eur, stock_qty, is_active, listed_date
  FROM listing_copies
  WHERE listing_id IS NOT NULL AND copies = 1
    AND seller_id IS NOT NULL AND category IS NOT NULL AND product_name IS NOT NULL
    AND price_eur IS NOT NULL AND stock_qty IS NOT NULL AND is_active IS NOT NULL
    AND listed_date IS NOT NULL
    AND length(listing_id) <= 10 AND length(seller_id) <= 10 AND length(category) <= 30
    AND length(product_name) <= 50
    AND seller_id IN (SELECT seller_id FROM l_sellers)
),
l_sessions AS (
  SELECT DISTINCT session_id, user_id, listing_id, seller_id, session_date, device, country,
         page_views, session_dur_sec, bounced, ingested_at
  FROM app_sessions
  WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND session_date IS NOT NULL
    AND device IS NOT NULL AND country IS NOT NULL AND page_views IS NOT NULL
    AND session_dur_sec IS NOT NULL AND bounced IS NOT NULL AND ingested_at IS NOT NULL
    AND length(session_id) <= 10 AND length(user_id) <= 10
    AND (listing_id IS NULL OR length(listing_id) <= 10)
    AND (seller_id IS NULL OR length(seller_id) <= 10)
    AND length(device) <= 10 AND length(country) <= 2
),
purchase_latest AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
  FROM purchases WHERE transaction_id IS NOT NULL
),
l_purchases AS (
  SELECT transaction_id, session_id, seller_id, listing_id, user_id, txn_date, country, device,
         quantity, unit_price_eur, gmv_eur, is_returned, category, ingested_at
  FROM purchase_latest
  WHERE rn = 1
    AND seller_id IS NOT NULL AND listing_id IS NOT NULL AND user_id IS NOT NULL
    AND txn_date IS NOT NULL AND country IS NOT NULL AND device IS NOT NULL
    AND quantity IS NOT NULL AND unit_price_eur IS NOT NULL AND gmv_eur IS NOT NULL
    AND is_returned IS NOT NULL AND category IS NOT NULL AND ingested_at IS NOT NULL
    AND length(transaction_id) <= 10 AND (session_id IS NULL OR length(session_id) <= 10)
    AND length(seller_id) <= 10 AND length(listing_id) <= 10 AND length(user_id) <= 10
    AND length(country) <= 2 AND length(device) <= 10 AND length(category) <= 30
)
"""


def over_loaded_tables(sql: str) -> str:
    """Prefix a cross-check query with the loading rules; ``sql`` may start with
    further CTEs ("name AS (...), ... SELECT") or be a plain SELECT."""
    body = sql.strip()
    if body.upper().startswith("SELECT"):
        return f"WITH {LOADED_TABLES_SQL} {body}"
    return f"WITH {LOADED_TABLES_SQL}, {body}"


DEDUPLICATE_PURCHASES_SQL = """
SELECT transaction_id, session_id, seller_id, listing_id, user_id, txn_date, country, device, quantity,
       unit_price_eur, gmv_eur, is_returned, category, ingested_at, CAST(versions AS BIGINT) AS versions
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS r,
             count(*) OVER (PARTITION BY transaction_id) AS versions
      FROM purchases WHERE transaction_id IS NOT NULL)
WHERE r = 1
"""

# Reasons per remaining row of each table, in the documented precedence.
_REASONS_SQL = """
seller_reason AS (
  SELECT CASE WHEN seller_id IS NULL THEN 'null_key' WHEN copies > 1 THEN 'duplicate_key'
    WHEN seller_name IS NULL THEN 'null:seller_name' WHEN country IS NULL THEN 'null:country'
    WHEN category IS NULL THEN 'null:category' WHEN joined_date IS NULL THEN 'null:joined_date'
    WHEN is_premium IS NULL THEN 'null:is_premium' WHEN avg_rating IS NULL THEN 'null:avg_rating'
    WHEN total_products IS NULL THEN 'null:total_products'
    WHEN length(seller_id) > 10 THEN 'length:seller_id' WHEN length(seller_name) > 50 THEN 'length:seller_name'
    WHEN length(country) > 2 THEN 'length:country' WHEN length(category) > 30 THEN 'length:category'
  END AS reason FROM seller_copies
),
listing_reason AS (
  SELECT CASE WHEN listing_id IS NULL THEN 'null_key' WHEN copies > 1 THEN 'duplicate_key'
    WHEN seller_id IS NULL THEN 'null:seller_id' WHEN category IS NULL THEN 'null:category'
    WHEN product_name IS NULL THEN 'null:product_name' WHEN price_eur IS NULL THEN 'null:price_eur'
    WHEN stock_qty IS NULL THEN 'null:stock_qty' WHEN is_active IS NULL THEN 'null:is_active'
    WHEN listed_date IS NULL THEN 'null:listed_date'
    WHEN length(listing_id) > 10 THEN 'length:listing_id' WHEN length(seller_id) > 10 THEN 'length:seller_id'
    WHEN length(category) > 30 THEN 'length:category' WHEN length(product_name) > 50 THEN 'length:product_name'
    WHEN seller_id NOT IN (SELECT seller_id FROM l_sellers) THEN 'orphan_seller'
  END AS reason FROM listing_copies
),
session_reason AS (
  SELECT CASE WHEN session_id IS NULL THEN 'null_key'
    WHEN user_id IS NULL THEN 'null:user_id' WHEN session_date IS NULL THEN 'null:session_date'
    WHEN device IS NULL THEN 'null:device' WHEN country IS NULL THEN 'null:country'
    WHEN page_views IS NULL THEN 'null:page_views' WHEN session_dur_sec IS NULL THEN 'null:session_dur_sec'
    WHEN bounced IS NULL THEN 'null:bounced' WHEN ingested_at IS NULL THEN 'null:ingested_at'
    WHEN length(session_id) > 10 THEN 'length:session_id' WHEN length(user_id) > 10 THEN 'length:user_id'
    WHEN length(listing_id) > 10 THEN 'length:listing_id' WHEN length(seller_id) > 10 THEN 'length:seller_id'
    WHEN length(device) > 10 THEN 'length:device' WHEN length(country) > 2 THEN 'length:country'
  END AS reason FROM (SELECT DISTINCT * FROM app_sessions)
),
purchase_reason AS (
  SELECT CASE WHEN transaction_id IS NULL THEN 'null_key'
    WHEN seller_id IS NULL THEN 'null:seller_id' WHEN listing_id IS NULL THEN 'null:listing_id'
    WHEN user_id IS NULL THEN 'null:user_id' WHEN txn_date IS NULL THEN 'null:txn_date'
    WHEN country IS NULL THEN 'null:country' WHEN device IS NULL THEN 'null:device'
    WHEN quantity IS NULL THEN 'null:quantity' WHEN unit_price_eur IS NULL THEN 'null:unit_price_eur'
    WHEN gmv_eur IS NULL THEN 'null:gmv_eur' WHEN is_returned IS NULL THEN 'null:is_returned'
    WHEN category IS NULL THEN 'null:category' WHEN ingested_at IS NULL THEN 'null:ingested_at'
    WHEN length(transaction_id) > 10 THEN 'length:transaction_id' WHEN length(session_id) > 10 THEN 'length:session_id'
    WHEN length(seller_id) > 10 THEN 'length:seller_id' WHEN length(listing_id) > 10 THEN 'length:listing_id'
    WHEN length(user_id) > 10 THEN 'length:user_id' WHEN length(country) > 2 THEN 'length:country'
    WHEN length(device) > 10 THEN 'length:device' WHEN length(category) > 30 THEN 'length:category'
  END AS reason
  FROM (SELECT * EXCLUDE (rn) FROM purchase_latest WHERE rn = 1
        UNION ALL SELECT * FROM purchases WHERE transaction_id IS NULL)
)"""

REJECT_REASON_SUMMARY_SQL = _REASONS_SQL + """
SELECT 'sellers' AS table_name, reason, CAST(count(*) AS BIGINT) AS rejected_rows FROM seller_reason WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'product_listings', reason, count(*) FROM listing_reason WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'app_sessions', reason, count(*) FROM session_reason WHERE reason IS NOT NULL GROUP BY reason
UNION ALL SELECT 'purchases', reason, count(*) FROM purchase_reason WHERE reason IS NOT NULL GROUP BY reason
"""

LOAD_RAW_TABLES_SQL = _REASONS_SQL + """,
c AS (
  SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS rr, (SELECT count(*) FROM seller_reason) AS rem,
         (SELECT count(*) FROM l_sellers) AS ld
  UNION ALL SELECT 'product_listings', (SELECT count(*) FROM product_listings), (SELECT count(*) FROM listing_reason),
         (SELECT count(*) FROM l_listings)
  UNION ALL SELECT 'app_sessions', (SELECT count(*) FROM app_sessions), (SELECT count(*) FROM session_reason),
         (SELECT count(*) FROM l_sessions)
  UNION ALL SELECT 'purchases', (SELECT count(*) FROM purchases), (SELECT count(*) FROM purchase_reason),
         (SELECT count(*) FROM l_purchases)
)
SELECT table_name, CAST(rr AS BIGINT) AS rows_read, CAST(ld AS BIGINT) AS rows_loaded,
       CAST(rem - ld AS BIGINT) AS rows_rejected, CAST(rr - rem AS BIGINT) AS rows_superseded
FROM c
"""
