"""The listing change feed: current listing state, its history, and price look-ups.

Each change row names a listing and sets one or more of price, stock and
status. For every field the winner is the change with the greatest
(updated_at, update_id) among those that set the field. That rule is a max,
so merging is idempotent and order-free: applying the feed in any split of
batches, in any arrival order, or one batch twice, gives the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketdeck.schemas import LISTINGS

FIELDS = ("price_eur", "stock_qty", "is_active")
STATE_COLUMNS = ["listing_id"] + [c for f in FIELDS for c in (f, f"{f}_at")] + ["last_updated_at"]


def _order(ts: str = "updated_at", uid: str = "update_id") -> Column:
    return F.struct(F.col(ts).alias("t"), F.col(uid).alias("u"))


def updates_as_state(updates: DataFrame) -> DataFrame:
    """Change rows in the shape of the state table (one row per change)."""
    cols = [F.col("listing_id")]
    for f in FIELDS:
        cols += [F.col(f), F.when(F.col(f).isNotNull(), _order()).alias(f"{f}_at")]
    cols.append(F.col("updated_at").alias("last_updated_at"))
    return updates.select(*cols)


def reduce_state(rows: DataFrame) -> DataFrame:
    """Collapse state-shaped rows to one per listing, keeping each field's latest setter.

    A partial aggregate per listing runs before the shuffle, so a listing with
    very many changes is reduced map-side.
    """
    aggs = []
    for f in FIELDS:
        aggs += [F.max_by(F.col(f), F.col(f"{f}_at")).alias(f), F.max(f"{f}_at").alias(f"{f}_at")]
    aggs.append(F.max("last_updated_at").alias("last_updated_at"))
    return rows.groupBy("listing_id").agg(*aggs).select(*STATE_COLUMNS)


def merge_updates(state: DataFrame | None, batch: DataFrame, known_listings: DataFrame) -> DataFrame:
    """Merge one batch of raw changes into the state table; unknown listing ids are ignored."""
    b = batch.join(known_listings.select("listing_id"), "listing_id", "left_semi")
    rows = updates_as_state(b)
    if state is not None:
        rows = state.select(*STATE_COLUMNS).unionByName(rows)
    return reduce_state(rows)


def apply_state(listings: DataFrame, state: DataFrame) -> DataFrame:
    """Current listings: each field from its latest setter, else the listing's own value."""
    j = listings.join(state, "listing_id", "left")
    cols = []
    for c in LISTINGS.columns:
        if c in FIELDS:
            cols.append(F.coalesce(state[c], listings[c]).alias(c))
        else:
            cols.append(listings[c])
    return j.select(*cols, state["last_updated_at"])


def listing_upsert(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Loaded listings with the whole change feed merged in, plus last_updated_at."""
    return apply_state(listings, merge_updates(None, updates, listings))


def listing_price_history(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Validity intervals of each listing's (price, stock, status), version 0 being
    the loaded row and each distinct change, in (updated_at, update_id) order,
    making the next version; fields a change leaves NULL carry forward.

    The scan is segmented by day so a listing with a very long change history
    is not one task: windows run per (listing, day), and what crosses a day
    boundary (the running version count, each field's last value, the next
    change time) comes from a table with one row per listing and day.
    """
    ch = updates.join(listings.select("listing_id"), "listing_id", "left_semi") \
        .select("listing_id", "update_id", "updated_at", *FIELDS).distinct()
    base = listings.select("listing_id", F.lit(None).cast("long").alias("update_id"),
                           F.lit(None).cast("timestamp").alias("updated_at"), *FIELDS)
    # Day -1 holds the loaded row, which comes before every change.
    day = F.coalesce(F.unix_date(F.to_date("updated_at")), F.lit(-1))
    allv = base.unionByName(ch).withColumn("_day", day)

    per_day = allv.groupBy("listing_id", "_day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("updated_at").alias("_first_at"),
        *[F.max(F.when(F.col(f).isNotNull(), F.struct("updated_at", "update_id", f)))[f]
          .alias(f"_last_{f}") for f in FIELDS])
    days = Window.partitionBy("listing_id").orderBy("_day")
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(
        "listing_id", "_day",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *[F.last(f"_last_{f}", ignorenulls=True).over(before).alias(f"_in_{f}") for f in FIELDS],
        F.lead("_first_at").over(days).alias("_next_at"),
        F.lead("_day").over(days).isNull().alias("_final_day"))

    w = Window.partitionBy("listing_id", "_day").orderBy(
        F.col("updated_at").asc(), F.col("update_id").asc())
    carry = w.rowsBetween(Window.unboundedPreceding, 0)
    hist = allv.join(per_day, ["listing_id", "_day"]).select(
        "listing_id",
        (F.col("_offset") + F.row_number().over(w) - 1).cast("int").alias("version"),
        *[F.coalesce(F.last(f, ignorenulls=True).over(carry), F.col(f"_in_{f}")).alias(f)
          for f in FIELDS],
        F.col("updated_at").alias("valid_from"),
        F.coalesce(F.lead("updated_at").over(w), F.col("_next_at")).alias("valid_to"),
        (F.lead("listing_id").over(w).isNull() & F.col("_final_day")).alias("is_current"),
    )
    return hist.select("listing_id", "version", F.col("price_eur").cast("decimal(10,2)"),
                       F.col("stock_qty").cast("int"), F.col("is_active").cast("tinyint"),
                       "valid_from", "valid_to", "is_current")


def purchase_listing_price_asof(purchases: DataFrame, listings: DataFrame, updates: DataFrame,
                                last_day: dt.date | None = None) -> DataFrame:
    """Each purchase's unit price against the listing price in effect on its date.

    The price in effect on day D is the latest price change with updated_at before
    the end of D. Changes are reduced to one closing price per listing and day,
    turned into [from_day, to_day) intervals, and the intervals are cut at month
    boundaries, so the look-up is an equi-join on (listing, month) plus a range
    test against at most one month of intervals: no per-listing sort of purchases.
    """
    p = purchases.join(listings.select("listing_id", F.col("price_eur").alias("_own")), "listing_id")
    daily = (updates.where(F.col("price_eur").isNotNull())
             .join(listings.select("listing_id"), "listing_id", "left_semi")
             .groupBy("listing_id", F.to_date("updated_at").alias("from_day"))
             .agg(F.max_by("price_eur", _order()).alias("_price")))
    if last_day is None:
        last_day = purchases.agg(F.max("txn_date")).first()[0] or dt.date(1970, 1, 1)
    # One row per listing and day with a change: bounded by the calendar per listing.
    nxt = F.lead("from_day").over(Window.partitionBy("listing_id").orderBy("from_day"))
    iv = daily.withColumn("to_day", nxt)
    end = F.coalesce(F.date_sub("to_day", 1), F.greatest(F.lit(last_day), F.col("from_day")))
    iv = iv.withColumn("month", F.explode(F.sequence(F.trunc("from_day", "MM"), F.trunc(end, "MM"),
                                                     F.expr("INTERVAL 1 MONTH"))))
    p = p.withColumn("month", F.trunc("txn_date", "MM"))
    cond = ((p["listing_id"] == iv["listing_id"]) & (p["month"] == iv["month"])
            & (iv["from_day"] <= p["txn_date"])
            & (iv["to_day"].isNull() | (p["txn_date"] < iv["to_day"])))
    j = p.join(iv, cond, "left")
    listed = F.coalesce(iv["_price"], p["_own"])
    return j.select(
        p["transaction_id"], p["listing_id"], p["txn_date"], p["unit_price_eur"],
        listed.cast("decimal(10,2)").alias("listed_price_eur"),
        (p["unit_price_eur"] - listed).cast("decimal(11,2)").alias("price_diff_eur"),
        F.when(iv["_price"].isNotNull(), "update").otherwise("listing").alias("price_source"),
    )


def listing_stock_cover(current: DataFrame, purchases: DataFrame, window_days: int = 28,
                        risk_days: int = 14, reference_day: dt.date | None = None) -> DataFrame:
    """Days of stock left for each current active listing at its recent daily sales rate."""
    if reference_day is None:
        reference_day = purchases.agg(F.max("txn_date")).first()[0]
    ref = F.lit(reference_day)
    recent = (purchases.where((F.col("txn_date") <= ref)
                              & (F.col("txn_date") > F.date_sub(ref, window_days)))
              .groupBy("listing_id").agg(F.sum(F.col("quantity").cast("long")).alias("units_28d")))
    a = current.where(F.col("is_active") == 1).join(recent, "listing_id", "left") \
        .withColumn("units_28d", F.coalesce("units_28d", F.lit(0)).cast("long"))
    rate = F.col("units_28d").cast("double") / F.lit(float(window_days))
    cover = F.when(F.col("daily_rate") > 0, F.col("stock_qty") / F.col("daily_rate"))
    return (a.withColumn("daily_rate", rate)
             .select("listing_id", "seller_id", "stock_qty", "units_28d", "daily_rate",
                     cover.alias("days_of_cover"),
                     (cover.isNotNull() & (cover < F.lit(float(risk_days)))).alias("at_risk")))


# Current listings after the whole change feed, as a chain of CTEs ending in "cur".
_CURRENT_LISTINGS_SQL = """
u AS (
  SELECT DISTINCT u.* FROM listing_updates u WHERE u.listing_id IN (SELECT listing_id FROM l_listings)
),
p AS (SELECT listing_id, price_eur, row_number() OVER (PARTITION BY listing_id ORDER BY updated_at DESC, update_id DESC) rn
      FROM u WHERE price_eur IS NOT NULL),
s AS (SELECT listing_id, stock_qty, row_number() OVER (PARTITION BY listing_id ORDER BY updated_at DESC, update_id DESC) rn
      FROM u WHERE stock_qty IS NOT NULL),
a AS (SELECT listing_id, is_active, row_number() OVER (PARTITION BY listing_id ORDER BY updated_at DESC, update_id DESC) rn
      FROM u WHERE is_active IS NOT NULL),
m AS (SELECT listing_id, max(updated_at) AS last_updated_at FROM u GROUP BY listing_id),
cur AS (
  SELECT l.listing_id, l.seller_id, l.category, l.product_name,
         coalesce(p.price_eur, l.price_eur) AS price_eur, coalesce(s.stock_qty, l.stock_qty) AS stock_qty,
         coalesce(a.is_active, l.is_active) AS is_active, l.listed_date, m.last_updated_at
  FROM l_listings l
  LEFT JOIN p ON p.listing_id = l.listing_id AND p.rn = 1
  LEFT JOIN s ON s.listing_id = l.listing_id AND s.rn = 1
  LEFT JOIN a ON a.listing_id = l.listing_id AND a.rn = 1
  LEFT JOIN m ON m.listing_id = l.listing_id
)"""

LISTING_UPSERT_SQL = _CURRENT_LISTINGS_SQL + """
SELECT * FROM cur
"""

LISTING_PRICE_HISTORY_SQL = """
u AS (
  SELECT DISTINCT listing_id, update_id, updated_at, price_eur, stock_qty, is_active
  FROM listing_updates WHERE listing_id IN (SELECT listing_id FROM l_listings)
),
v AS (
  SELECT listing_id, 0 AS b, NULL::BIGINT AS update_id, NULL::TIMESTAMPTZ AS updated_at,
         price_eur, stock_qty, is_active FROM l_listings
  UNION ALL
  SELECT listing_id, 1, update_id, updated_at, price_eur, stock_qty, is_active FROM u
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY b, updated_at, update_id) - 1 AS version,
         count(*) OVER (PARTITION BY listing_id) AS n
  FROM v
)
SELECT listing_id, CAST(version AS INTEGER) AS version,
       last_value(price_eur IGNORE NULLS) OVER w AS price_eur,
       last_value(stock_qty IGNORE NULLS) OVER w AS stock_qty,
       last_value(is_active IGNORE NULLS) OVER w AS is_active,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY listing_id ORDER BY version) AS valid_to,
       version = n - 1 AS is_current
FROM o
WINDOW w AS (PARTITION BY listing_id ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PURCHASE_LISTING_PRICE_ASOF_SQL = """
u AS (
  SELECT DISTINCT listing_id, update_id, updated_at, price_eur FROM listing_updates WHERE price_eur IS NOT NULL
),
m AS (
  SELECT p.transaction_id, p.listing_id, p.txn_date, p.unit_price_eur, l.price_eur AS own,
         (SELECT u.price_eur FROM u WHERE u.listing_id = p.listing_id
            AND u.updated_at < CAST(p.txn_date + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
          ORDER BY u.updated_at DESC, u.update_id DESC LIMIT 1) AS upd
  FROM l_purchases p JOIN l_listings l ON p.listing_id = l.listing_id
)
SELECT transaction_id, listing_id, txn_date, unit_price_eur,
       CAST(coalesce(upd, own) AS DECIMAL(10,2)) AS listed_price_eur,
       CAST(unit_price_eur - coalesce(upd, own) AS DECIMAL(11,2)) AS price_diff_eur,
       CASE WHEN upd IS NOT NULL THEN 'update' ELSE 'listing' END AS price_source
FROM m
"""

LISTING_STOCK_COVER_SQL = _CURRENT_LISTINGS_SQL + """,
ref AS (SELECT max(txn_date) AS d FROM l_purchases),
recent AS (
  SELECT listing_id, sum(quantity) AS units FROM l_purchases
  WHERE txn_date <= (SELECT d FROM ref) AND txn_date > (SELECT d FROM ref) - 28 GROUP BY listing_id
)
SELECT c.listing_id, c.seller_id, c.stock_qty, CAST(coalesce(r.units, 0) AS BIGINT) AS units_28d,
       coalesce(r.units, 0) / 28.0 AS daily_rate,
       CASE WHEN coalesce(r.units, 0) > 0 THEN c.stock_qty / (coalesce(r.units, 0) / 28.0) END AS days_of_cover,
       coalesce(CASE WHEN coalesce(r.units, 0) > 0 THEN c.stock_qty / (coalesce(r.units, 0) / 28.0) < 14 END, false) AS at_risk
FROM cur c LEFT JOIN recent r ON r.listing_id = c.listing_id
WHERE c.is_active = 1
"""
