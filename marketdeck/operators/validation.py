"""Row-level validation of raw marketplace rows.

The declared constraints (required columns, string lengths, unique keys, the
listing -> seller reference) are checked as distributed jobs that tag each row
with a ``reject_reason`` (NULL when the row is valid), so the caller can
quarantine or fail on them. Strings are compared byte for byte and lengths
count code points; nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketdeck.schemas import LISTINGS, SELLERS, TableSpec

NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"
ORPHAN_SELLER = "orphan_seller"


def _chain(conds: list[tuple[Column, str]]) -> Column:
    if not conds:
        return F.lit(None).cast("string")
    out = F.when(conds[0][0], F.lit(conds[0][1]))
    for cond, label in conds[1:]:
        out = out.when(cond, F.lit(label))
    return out


def null_checks(spec: TableSpec, skip_key: bool = True) -> list[tuple[Column, str]]:
    return [(F.col(c).isNull(), f"null:{c}") for c in spec.required
            if not (skip_key and c == spec.key)]


def length_checks(spec: TableSpec) -> list[tuple[Column, str]]:
    return [(F.length(F.col(c)) > n, f"length:{c}") for c in spec.columns
            if (n := spec.lengths.get(c)) is not None]


def column_reason(spec: TableSpec) -> Column:
    """First failing column in table order: 'null:<col>' or 'length:<col>'."""
    conds: list[tuple[Column, str]] = []
    for c in spec.columns:
        if c in spec.required:
            conds.append((F.col(c).isNull(), f"null:{c}"))
        if (n := spec.lengths.get(c)) is not None:
            conds.append((F.length(F.col(c)) > n, f"length:{c}"))
    return _chain(conds)


def enforce_columns(df: DataFrame, spec: TableSpec = LISTINGS) -> DataFrame:
    """Every input row plus reject_reason naming its first NULL or over-long column."""
    return df.withColumn("reject_reason", column_reason(spec))


KEY_COPIES = "_key_copies"


def with_key_copies(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` plus the number of rows sharing each row's key (read with ``key_copies``).

    The counts are a grouped aggregate with map-side combine, one row per key,
    joined back on the key: a key held by a large share of the rows collapses
    to one count row before the shuffle.
    """
    counts = (df.where(F.col(spec.key).isNotNull()).groupBy(spec.key)
                .agg(F.count(F.lit(1)).alias(KEY_COPIES)))
    return df.join(counts, spec.key, "left")


def key_copies(spec: TableSpec) -> Column:
    """Number of rows sharing this row's key, on a frame from ``with_key_copies``."""
    return F.coalesce(F.col(KEY_COPIES), F.lit(0))


def enforce_primary_key(df: DataFrame, spec: TableSpec = SELLERS) -> DataFrame:
    """Every input row plus 'null_key', 'duplicate_key' (every copy) or NULL."""
    k = F.col(spec.key)
    reason = (F.when(k.isNull(), F.lit(NULL_KEY))
              .when(key_copies(spec) > 1, F.lit(DUPLICATE_KEY)))
    return with_key_copies(df, spec).select(*df.columns, reason.alias("reject_reason"))


def enforce_foreign_key(listings: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every listing row plus 'orphan_seller' when its seller_id names no seller row."""
    parents = sellers.select("seller_id").where(F.col("seller_id").isNotNull()).distinct() \
        .withColumn("_parent", F.lit(True))
    joined = listings.join(parents, "seller_id", "left")
    return joined.select(
        *LISTINGS.columns,
        F.when(F.col("_parent").isNull(), F.lit(ORPHAN_SELLER)).alias("reject_reason"),
    )


def load_reason(spec: TableSpec, with_duplicates: bool) -> Column:
    """Load rejection reason before any parent check, in the documented precedence:
    null_key, duplicate_key, first NULL required column, first over-long column.

    With ``with_duplicates`` the frame must come from ``with_key_copies``."""
    conds = [(F.col(spec.key).isNull(), NULL_KEY)]
    if with_duplicates:
        conds.append((key_copies(spec) > 1, DUPLICATE_KEY))
    conds += null_checks(spec) + length_checks(spec)
    return _chain(conds)


def enforce_purchase_references(purchases: DataFrame, listings: DataFrame,
                                sellers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Mark purchases naming a listing, seller or session unknown to the raw tables.

    Each reference is checked with a left join against the distinct parent keys;
    a NULL reference is never unknown. Rows are only marked, never removed. Rows without
    a reference get join keys that match nothing, spread so that they don't meet in one task.
    """
    def known(df: DataFrame, key: str, flag: str) -> DataFrame:
        return df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))

    p = purchases.select("transaction_id", "ingested_at", "listing_id", "seller_id", "session_id")
    spread = F.concat(F.lit("~"), F.pmod(F.xxhash64("transaction_id", "ingested_at"), F.lit(4096)))
    for parents, ref, flag in ((listings, "listing_id", "_kl"), (sellers, "seller_id", "_ks"),
                               (sessions, "session_id", "_kx")):
        keys = known(parents, ref, flag).withColumnRenamed(ref, "_key")
        p = p.join(keys, F.coalesce(F.col(ref), spread) == F.col("_key"), "left").drop("_key")

    def unknown(ref: str, flag: str) -> Column:
        return F.col(ref).isNotNull() & F.col(flag).isNull()

    return p.select(
        "transaction_id", "ingested_at",
        unknown("listing_id", "_kl").alias("unknown_listing"),
        unknown("seller_id", "_ks").alias("unknown_seller"),
        unknown("session_id", "_kx").alias("unknown_session"),
    )


ENFORCE_COLUMNS_SQL = """
SELECT *, CASE
  WHEN listing_id IS NULL THEN 'null:listing_id' WHEN length(listing_id) > 10 THEN 'length:listing_id'
  WHEN seller_id IS NULL THEN 'null:seller_id' WHEN length(seller_id) > 10 THEN 'length:seller_id'
  WHEN category IS NULL THEN 'null:category' WHEN length(category) > 30 THEN 'length:category'
  WHEN product_name IS NULL THEN 'null:product_name' WHEN length(product_name) > 50 THEN 'length:product_name'
  WHEN price_eur IS NULL THEN 'null:price_eur' WHEN stock_qty IS NULL THEN 'null:stock_qty'
  WHEN is_active IS NULL THEN 'null:is_active' WHEN listed_date IS NULL THEN 'null:listed_date'
END AS reject_reason
FROM product_listings
"""

ENFORCE_PRIMARY_KEY_SQL = """
SELECT *, CASE WHEN seller_id IS NULL THEN 'null_key'
               WHEN count(*) OVER (PARTITION BY seller_id) > 1 THEN 'duplicate_key' END AS reject_reason
FROM sellers
"""

ENFORCE_FOREIGN_KEY_SQL = """
SELECT l.*, CASE WHEN NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = l.seller_id)
                 THEN 'orphan_seller' END AS reject_reason
FROM product_listings l
"""

ENFORCE_PURCHASE_REFERENCES_SQL = """
SELECT p.transaction_id, p.ingested_at,
       p.listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_listings l WHERE l.listing_id = p.listing_id) AS unknown_listing,
       p.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = p.seller_id) AS unknown_seller,
       p.session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_sessions x WHERE x.session_id = p.session_id) AS unknown_session
FROM purchases p
"""
