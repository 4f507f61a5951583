"""Further marketplace analytics over loaded tables: buyer cohorts and scores,
listing funnels, seller churn and concentration, anomalies and rollups.

Per-entity series (a buyer's months, a seller's months, a category's days) are
first reduced to one row per entity and period, so any window over them is
bounded by the calendar. Whole-population orders (scores, concentration) use
the range-partitioned position helpers.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketdeck.functions import sqltext as q
from marketdeck.functions.measures import (flag_sum, money_sum, month, months_between_buckets, pct,
                                           r2_mean)
from marketdeck.functions.ranking import group_order_statistic, row_positions
from marketdeck.session import computed_once

def _zero():
    return F.lit(Decimal("0.00"))


def _first_purchase(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("user_id").agg(F.min("txn_date").alias("_first"))


def buyer_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Per first-purchase month and months since: active buyers and retention share."""
    first = _first_purchase(purchases)
    active = purchases.select("user_id", F.trunc("txn_date", "MM").alias("_m")).distinct()
    j = active.join(first, "user_id").withColumn("_cm", F.trunc("_first", "MM"))
    g = j.groupBy("_cm", months_between_buckets("_m", "_cm").alias("months_since")) \
        .agg(F.count(F.lit(1)).alias("active_buyers"))
    size = first.groupBy(F.trunc("_first", "MM").alias("_cm")).agg(F.count(F.lit(1)).alias("cohort_size"))
    return (g.join(size, "_cm")
             .select(month("_cm").alias("cohort_month"), "months_since", "cohort_size", "active_buyers",
                     pct("active_buyers", "cohort_size").alias("retention_pct"))
             .orderBy("cohort_month", "months_since"))


def buyer_rfm_scores(purchases: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1-5) for every buyer."""
    ref = purchases.agg(F.max("txn_date")).first()[0]
    b = purchases.groupBy("user_id").agg(
        F.max("txn_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        money_sum("gmv_eur").alias("monetary_eur"))
    b = computed_once(b.select("user_id", F.datediff(F.lit(ref), "_last").alias("recency_days"),
                               "frequency", "monetary_eur"))

    def score(df: DataFrame, measure: str, descending: bool, name: str) -> DataFrame:
        m = F.col(measure).desc() if descending else F.col(measure).asc()
        p = row_positions(df.select("user_id", measure), [m, F.col("user_id").asc()])
        return p.select("user_id", (1 + F.floor(F.col("_pos") * 5 / F.col("_n"))).cast("int").alias(name))

    out = (b.join(score(b, "recency_days", True, "r_score"), "user_id")
             .join(score(b, "frequency", False, "f_score"), "user_id")
             .join(score(b, "monetary_eur", False, "m_score"), "user_id"))
    return out.select("user_id", "recency_days", "frequency", "monetary_eur", "r_score", "f_score",
                      "m_score", F.concat_ws("", "r_score", "f_score", "m_score").alias("rfm_code"))


def monthly_new_returning_buyers(purchases: DataFrame) -> DataFrame:
    """Per purchase month: first-time versus returning buyers and their GMV."""
    first = _first_purchase(purchases).select("user_id", month("_first").alias("_fm"))
    um = purchases.groupBy("user_id", month("txn_date").alias("month")) \
        .agg(money_sum("gmv_eur").alias("_gmv"))
    j = um.join(first, "user_id")
    is_new = F.col("month") == F.col("_fm")
    return (j.groupBy("month").agg(
                F.count(F.when(is_new, 1)).alias("new_buyers"),
                F.count(F.when(~is_new, 1)).alias("returning_buyers"),
                F.sum(F.when(is_new, F.col("_gmv")).otherwise(_zero())).cast("decimal(22,2)")
                .alias("new_buyer_gmv_eur"),
                F.sum(F.when(~is_new, F.col("_gmv")).otherwise(_zero())).cast("decimal(22,2)")
                .alias("returning_buyer_gmv_eur"))
             .orderBy("month"))


def listing_funnel(listings: DataFrame, sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per loaded listing: sessions, sessions converting on that listing, orders, units, GMV."""
    bought = (purchases.where(F.col("session_id").isNotNull())
              .select("session_id", "listing_id").distinct().withColumn("_hit", F.lit(1)))
    s = (sessions.where(F.col("listing_id").isNotNull()).select("session_id", "listing_id")
         .join(bought, ["session_id", "listing_id"], "left")
         .groupBy("listing_id").agg(F.count(F.lit(1)).alias("_s"), F.count("_hit").alias("_c")))
    p = purchases.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("_o"), F.sum(F.col("quantity").cast("long")).alias("_u"),
        money_sum("gmv_eur").alias("gmv_eur"))
    j = listings.select("listing_id", "seller_id", "category").join(s, "listing_id", "left") \
        .join(p, "listing_id", "left")
    z = F.lit(0).cast("long")
    return j.select("listing_id", "seller_id", "category",
                    F.coalesce("_s", z).alias("sessions"),
                    F.coalesce("_c", z).alias("converting_sessions"),
                    pct("_c", "_s").alias("session_conversion_pct"),
                    F.coalesce("_o", z).alias("orders"), F.coalesce("_u", z).alias("units_sold"),
                    "gmv_eur")


def listing_time_to_first_sale(listings: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per listing category: sold and unsold listings and days from listing to first sale."""
    first = purchases.groupBy("listing_id").agg(F.min("txn_date").alias("_first"))
    j = listings.select("listing_id", "category", "listed_date").join(first, "listing_id", "left") \
        .withColumn("days", F.datediff("_first", "listed_date"))
    g = j.groupBy("category").agg(
        F.count("days").alias("sold_listings"),
        F.count(F.when(F.col("days").isNull(), 1)).alias("unsold_listings"),
        F.sum(F.col("days").cast("long")).alias("_sum"),
        F.max("days").alias("max_days"),
        F.count(F.when((F.col("days") >= 0) & (F.col("days") <= 6), 1)).alias("_week"))
    med = group_order_statistic(j, "category", "days", lambda n: F.floor(n / 2), "median_days")
    return (g.join(med.drop("n"), "category", "left")
             .select("category", "sold_listings", "unsold_listings",
                     r2_mean("_sum", "sold_listings").alias("avg_days"),
                     F.col("median_days").cast("int"), F.col("max_days").cast("int"),
                     pct("_week", "sold_listings").alias("same_week_pct")))


def seller_gmv_concentration(purchases: DataFrame) -> DataFrame:
    """Per year: sellers, GMV, shares of the top 1% / 10% / single largest seller, and Gini."""
    g = purchases.groupBy(F.year("txn_date").alias("year"), "seller_id") \
        .agg(money_sum("gmv_eur").alias("_g"))
    p = row_positions(g, [F.col("year").asc(), F.col("_g").asc(), F.col("seller_id").asc()]) \
        .drop("_n")
    yr = p.groupBy("year").agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    r = p.join(yr, "year").withColumn("_i", F.col("_pos") - F.col("_start") + 1)
    n = F.col("_n")

    def top(k):
        return F.sum(F.when(F.col("_i") > n - k, F.col("_g")).otherwise(_zero()))

    a = r.groupBy("year", "_n").agg(
        money_sum("_g").alias("total_gmv_eur"),
        top(F.ceil(n / 100)).alias("_top1"), top(F.ceil(n / 10)).alias("_top10"),
        F.max("_g").alias("_hot"),
        F.sum(F.col("_i").cast("decimal(20,0)") * F.col("_g")).alias("_ig"))
    tot = F.col("total_gmv_eur").cast("double")

    def share(c):
        return F.when(tot != 0, 100.0 * F.col(c).cast("double") / tot)

    gini = F.when(tot != 0, (2.0 * F.col("_ig").cast("double") - (n + 1) * tot) / (n * tot))
    return (a.select(F.col("year").cast("int"), n.cast("long").alias("sellers"), "total_gmv_eur",
                     share("_top1").alias("top1_share_pct"), share("_top10").alias("top10_share_pct"),
                     share("_hot").alias("hot_seller_share_pct"), gini.alias("gini"))
             .orderBy("year"))


def seller_monthly_churn(purchases: DataFrame) -> DataFrame:
    """Per month from the first to the last with purchases: active, new, retained,
    reactivated and churned sellers."""
    act = computed_once(purchases.select("seller_id", F.trunc("txn_date", "MM").alias("_m")).distinct())
    first = act.groupBy("seller_id").agg(F.min("_m").alias("_f"))
    prev = act.select("seller_id", F.add_months("_m", 1).alias("_m"), F.lit(True).alias("_was"))
    cur = act.join(first, "seller_id").join(prev, ["seller_id", "_m"], "left")
    per = cur.groupBy("_m").agg(
        F.count(F.lit(1)).alias("active_sellers"),
        F.count(F.when(F.col("_m") == F.col("_f"), 1)).alias("new_sellers"),
        F.count(F.when(F.col("_was"), 1)).alias("retained_sellers"),
        F.count(F.when(F.col("_was").isNull() & (F.col("_m") > F.col("_f")), 1))
        .alias("reactivated_sellers"))
    churn = prev.join(act.select("seller_id", "_m"), ["seller_id", "_m"], "left_anti") \
        .groupBy("_m").agg(F.count(F.lit(1)).alias("churned_sellers"))
    spine = act.agg(F.min("_m").alias("a"), F.max("_m").alias("b")).select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    z = F.lit(0).cast("long")
    out = spine.join(per, "_m", "left").join(churn, "_m", "left")
    return (out.select(month("_m").alias("month"),
                       *[F.coalesce(c, z).alias(c) for c in
                         ("active_sellers", "new_sellers", "retained_sellers", "reactivated_sellers",
                          "churned_sellers")])
               .orderBy("month"))


def daily_gmv_anomalies(purchases: DataFrame, baseline_days: int = 28, min_days: int = 7,
                        z_limit: float = 3.0) -> DataFrame:
    """Category-days whose GMV is more than ``z_limit`` standard deviations from the
    previous ``baseline_days`` days (zero-GMV days included)."""
    daily = purchases.groupBy("category", F.col("txn_date").alias("day")) \
        .agg(money_sum("gmv_eur").alias("gmv_eur"))
    every = Window.partitionBy()
    # One row per category here, so the window for the global date bounds is small.
    bounds = daily.groupBy("category").agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
    grid = bounds.select(
        "category", F.min("_a").over(every).alias("_a"), F.max("_b").over(every).alias("_b"))
    grid = grid.select("category", F.explode(F.sequence("_a", "_b")).alias("day"))
    s = grid.join(daily, ["category", "day"], "left") \
        .withColumn("gmv_eur", F.coalesce("gmv_eur", _zero().cast("decimal(22,2)")))
    w = Window.partitionBy("category").orderBy("day").rowsBetween(-baseline_days, -1)
    x = F.col("gmv_eur").cast("double")
    s = s.select("category", "day", "gmv_eur",
                 F.avg(x).over(w).alias("baseline_mean"),
                 F.stddev_pop(x).over(w).alias("baseline_sd"),
                 F.count(x).over(w).alias("_k"))
    z = (x - F.col("baseline_mean")) / F.col("baseline_sd")
    return (s.where((F.col("_k") >= min_days) & (F.col("baseline_sd") > 0))
             .withColumn("z_score", z).where(F.abs("z_score") > z_limit)
             .select("category", "day", "gmv_eur", "baseline_mean", "baseline_sd", "z_score"))


def gmv_rollup_country_category(purchases: DataFrame) -> DataFrame:
    """GMV and orders per (buyer country, category), per country, per category and overall."""
    g = purchases.cube("country", "category").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("quantity").cast("long")).alias("units_sold"),
        money_sum("gmv_eur").alias("gmv_eur"),
        F.sum(F.when(F.col("is_returned") == 1, F.col("gmv_eur")).otherwise(_zero()))
        .cast("decimal(22,2)").alias("returned_gmv_eur"))
    level = (F.when(F.col("_gid") == 0, "country_category").when(F.col("_gid") == 1, "country")
              .when(F.col("_gid") == 2, "category").otherwise("total"))
    return g.select(level.alias("level"), "country", "category", "orders", "units_sold", "gmv_eur",
                    "returned_gmv_eur")


def seller_daily_kpis(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per seller and day with a session or a purchase: sessions, bounces, orders, units, GMV, returns."""
    s = sessions.where(F.col("seller_id").isNotNull()) \
        .groupBy("seller_id", F.col("session_date").alias("day")) \
        .agg(F.count(F.lit(1)).alias("sessions"), flag_sum("bounced").alias("bounced_sessions"))
    p = purchases.groupBy("seller_id", F.col("txn_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("quantity").cast("long")).alias("units_sold"),
        money_sum("gmv_eur").alias("gmv_eur"), flag_sum("is_returned").alias("returned_orders"))
    j = s.join(p, ["seller_id", "day"], "full")
    z = F.lit(0).cast("long")
    return j.select("seller_id", "day", F.coalesce("sessions", z).alias("sessions"),
                    F.coalesce("bounced_sessions", z).alias("bounced_sessions"),
                    F.coalesce("orders", z).alias("orders"), F.coalesce("units_sold", z).alias("units_sold"),
                    "gmv_eur", F.coalesce("returned_orders", z).alias("returned_orders"))


def write_seller_daily_kpis(kpis: DataFrame, path: str) -> None:
    """Write the daily seller table partitioned by day; a recomputed day replaces only
    its own partition.

    Rows are first hashed by day so each day is written by one task as one file
    instead of one small file per task and day. A day holds at most one row per
    seller, so no day's task outgrows the seller count.
    """
    (kpis.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(path))


def seller_catalog_gap(sellers: DataFrame, listings: DataFrame) -> DataFrame:
    """Each loaded seller's stated catalog size against the listings loaded for it."""
    c = listings.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("is_active") == 1, 1)).alias("_a"))
    j = sellers.select("seller_id", "total_products").join(c, "seller_id", "left")
    z = F.lit(0).cast("long")
    return j.select("seller_id", "total_products", F.coalesce("_n", z).alias("loaded_listings"),
                    F.coalesce("_a", z).alias("active_listings"),
                    (F.col("total_products").cast("long") - F.coalesce("_n", z)).alias("gap"))


BUYER_COHORT_RETENTION_SQL = f"""
f AS (SELECT user_id, date_trunc('month', min(txn_date)) AS cm FROM l_purchases GROUP BY user_id),
a AS (SELECT DISTINCT user_id, date_trunc('month', txn_date) AS m FROM l_purchases),
g AS (
  SELECT f.cm, CAST(datediff('month', f.cm, a.m) AS INTEGER) AS months_since, count(*) AS active_buyers
  FROM a JOIN f USING (user_id) GROUP BY 1, 2
),
s AS (SELECT cm, count(*) AS cohort_size FROM f GROUP BY cm)
SELECT strftime(g.cm, '%Y-%m') AS cohort_month, months_since, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(active_buyers AS BIGINT) AS active_buyers, {q.pct('active_buyers', 'cohort_size')} AS retention_pct
FROM g JOIN s USING (cm)
"""

BUYER_RFM_SCORES_SQL = """
b AS (
  SELECT user_id, CAST(datediff('day', max(txn_date), (SELECT max(txn_date) FROM l_purchases)) AS INTEGER) AS recency_days,
         CAST(count(*) AS BIGINT) AS frequency, CAST(sum(gmv_eur) AS DECIMAL(22,2)) AS monetary_eur
  FROM l_purchases GROUP BY user_id
),
s AS (
  SELECT *, count(*) OVER () AS n,
         row_number() OVER (ORDER BY recency_days DESC, user_id) - 1 AS rp,
         row_number() OVER (ORDER BY frequency, user_id) - 1 AS fp,
         row_number() OVER (ORDER BY monetary_eur, user_id) - 1 AS mp
  FROM b
)
SELECT user_id, recency_days, frequency, monetary_eur,
       CAST(1 + (5 * rp) // n AS INTEGER) AS r_score, CAST(1 + (5 * fp) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * mp) // n AS INTEGER) AS m_score,
       CAST(1 + (5 * rp) // n AS VARCHAR) || CAST(1 + (5 * fp) // n AS VARCHAR) || CAST(1 + (5 * mp) // n AS VARCHAR) AS rfm_code
FROM s
"""

MONTHLY_NEW_RETURNING_BUYERS_SQL = """
f AS (SELECT user_id, strftime(min(txn_date), '%Y-%m') AS fm FROM l_purchases GROUP BY user_id),
um AS (SELECT user_id, strftime(txn_date, '%Y-%m') AS month, sum(gmv_eur) AS gmv FROM l_purchases GROUP BY 1, 2)
SELECT month, CAST(count(*) FILTER (WHERE month = fm) AS BIGINT) AS new_buyers,
       CAST(count(*) FILTER (WHERE month <> fm) AS BIGINT) AS returning_buyers,
       CAST(coalesce(sum(gmv) FILTER (WHERE month = fm), 0) AS DECIMAL(22,2)) AS new_buyer_gmv_eur,
       CAST(coalesce(sum(gmv) FILTER (WHERE month <> fm), 0) AS DECIMAL(22,2)) AS returning_buyer_gmv_eur
FROM um JOIN f USING (user_id) GROUP BY month
"""

LISTING_FUNNEL_SQL = f"""
s AS (
  SELECT x.listing_id, count(*) AS sessions,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM l_purchases p
                                        WHERE p.session_id = x.session_id AND p.listing_id = x.listing_id)) AS conv
  FROM l_sessions x WHERE x.listing_id IS NOT NULL GROUP BY x.listing_id
),
p AS (SELECT listing_id, count(*) AS o, sum(quantity) AS u, sum(gmv_eur) AS g FROM l_purchases GROUP BY listing_id)
SELECT l.listing_id, l.seller_id, l.category, CAST(coalesce(s.sessions, 0) AS BIGINT) AS sessions,
       CAST(coalesce(s.conv, 0) AS BIGINT) AS converting_sessions,
       {q.pct('s.conv', 's.sessions')} AS session_conversion_pct,
       CAST(coalesce(p.o, 0) AS BIGINT) AS orders, CAST(coalesce(p.u, 0) AS BIGINT) AS units_sold,
       CAST(p.g AS DECIMAL(22,2)) AS gmv_eur
FROM l_listings l LEFT JOIN s USING (listing_id) LEFT JOIN p USING (listing_id)
"""

LISTING_TIME_TO_FIRST_SALE_SQL = f"""
d AS (
  SELECT l.listing_id, l.category, datediff('day', l.listed_date, (SELECT min(p.txn_date) FROM l_purchases p
                                                  WHERE p.listing_id = l.listing_id)) AS days
  FROM l_listings l
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY days) - 1 AS pos,
         count(days) OVER (PARTITION BY category) AS n
  FROM d WHERE days IS NOT NULL
),
med AS (SELECT category, max(days) FILTER (WHERE pos = n // 2) AS median_days FROM o GROUP BY category)
SELECT d.category, CAST(count(days) AS BIGINT) AS sold_listings,
       CAST(count(*) FILTER (WHERE days IS NULL) AS BIGINT) AS unsold_listings,
       {q.r('sum(days)', 'count(days)')} AS avg_days,
       CAST(any_value(med.median_days) AS INTEGER) AS median_days, CAST(max(days) AS INTEGER) AS max_days,
       {q.pct('count(*) FILTER (WHERE days BETWEEN 0 AND 6)', 'count(days)')} AS same_week_pct
FROM d LEFT JOIN med USING (category) GROUP BY d.category
"""

SELLER_GMV_CONCENTRATION_SQL = """
g AS (SELECT year(txn_date) AS year, seller_id, sum(gmv_eur) AS g FROM l_purchases GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY g, seller_id) AS i,
             count(*) OVER (PARTITION BY year) AS n FROM g)
SELECT CAST(year AS INTEGER) AS year, CAST(any_value(n) AS BIGINT) AS sellers,
       CAST(sum(g) AS DECIMAL(22,2)) AS total_gmv_eur,
       CASE WHEN sum(g) <> 0 THEN 100.0 * CAST(sum(g) FILTER (WHERE i > n - ceil(n / 100.0)) AS DOUBLE) / CAST(sum(g) AS DOUBLE) END AS top1_share_pct,
       CASE WHEN sum(g) <> 0 THEN 100.0 * CAST(sum(g) FILTER (WHERE i > n - ceil(n / 10.0)) AS DOUBLE) / CAST(sum(g) AS DOUBLE) END AS top10_share_pct,
       CASE WHEN sum(g) <> 0 THEN 100.0 * CAST(max(g) AS DOUBLE) / CAST(sum(g) AS DOUBLE) END AS hot_seller_share_pct,
       CASE WHEN sum(g) <> 0 THEN CAST(sum((2 * i - n - 1) * g) AS DOUBLE) / (any_value(n) * CAST(sum(g) AS DOUBLE)) END AS gini
FROM r GROUP BY year
"""

SELLER_MONTHLY_CHURN_SQL = """
a AS (SELECT DISTINCT seller_id, date_trunc('month', txn_date) AS m FROM l_purchases),
f AS (SELECT seller_id, min(m) AS fm FROM a GROUP BY seller_id),
spine AS (SELECT unnest(generate_series((SELECT min(m) FROM a), (SELECT max(m) FROM a), INTERVAL 1 MONTH)) AS m),
per AS (
  SELECT a.m, count(*) AS active,
         count(*) FILTER (WHERE a.m = f.fm) AS new,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM a b WHERE b.seller_id = a.seller_id AND b.m = a.m - INTERVAL 1 MONTH)) AS retained,
         count(*) FILTER (WHERE a.m > f.fm AND NOT EXISTS (SELECT 1 FROM a b WHERE b.seller_id = a.seller_id AND b.m = a.m - INTERVAL 1 MONTH)) AS reactivated
  FROM a JOIN f USING (seller_id) GROUP BY a.m
),
ch AS (
  SELECT a.m + INTERVAL 1 MONTH AS m, count(*) AS churned FROM a
  WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.seller_id = a.seller_id AND b.m = a.m + INTERVAL 1 MONTH)
  GROUP BY 1
)
SELECT strftime(spine.m, '%Y-%m') AS month, CAST(coalesce(active, 0) AS BIGINT) AS active_sellers,
       CAST(coalesce(new, 0) AS BIGINT) AS new_sellers, CAST(coalesce(retained, 0) AS BIGINT) AS retained_sellers,
       CAST(coalesce(reactivated, 0) AS BIGINT) AS reactivated_sellers, CAST(coalesce(churned, 0) AS BIGINT) AS churned_sellers
FROM spine LEFT JOIN per ON per.m = spine.m LEFT JOIN ch ON ch.m = spine.m
"""

DAILY_GMV_ANOMALIES_SQL = """
d AS (SELECT category, txn_date AS day, sum(gmv_eur) AS g FROM l_purchases GROUP BY 1, 2),
days AS (SELECT unnest(generate_series((SELECT min(txn_date) FROM l_purchases), (SELECT max(txn_date) FROM l_purchases), INTERVAL 1 DAY))::DATE AS day),
grid AS (SELECT c.category, days.day FROM (SELECT DISTINCT category FROM d) c, days),
s AS (SELECT grid.category, grid.day, CAST(coalesce(d.g, 0) AS DECIMAL(22,2)) AS gmv_eur
      FROM grid LEFT JOIN d ON d.category = grid.category AND d.day = grid.day),
w AS (
  SELECT *, avg(CAST(gmv_eur AS DOUBLE)) OVER b AS baseline_mean, stddev_pop(CAST(gmv_eur AS DOUBLE)) OVER b AS baseline_sd,
         count(*) OVER b AS k
  FROM s WINDOW b AS (PARTITION BY category ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT category, day, gmv_eur, baseline_mean, baseline_sd, (CAST(gmv_eur AS DOUBLE) - baseline_mean) / baseline_sd AS z_score
FROM w WHERE k >= 7 AND baseline_sd > 0 AND abs((CAST(gmv_eur AS DOUBLE) - baseline_mean) / baseline_sd) > 3
"""

GMV_ROLLUP_COUNTRY_CATEGORY_SQL = """
SELECT CASE grouping(country, category) WHEN 0 THEN 'country_category' WHEN 1 THEN 'country'
            WHEN 2 THEN 'category' ELSE 'total' END AS level,
       country, category, CAST(count(*) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(gmv_eur) AS DECIMAL(22,2)) AS gmv_eur,
       CAST(sum(CASE WHEN is_returned = 1 THEN gmv_eur ELSE 0 END) AS DECIMAL(22,2)) AS returned_gmv_eur
FROM l_purchases GROUP BY CUBE (country, category)
"""

SELLER_DAILY_KPIS_SQL = """
s AS (SELECT seller_id, session_date AS day, count(*) AS sessions, sum(bounced) AS bounced
      FROM l_sessions WHERE seller_id IS NOT NULL GROUP BY 1, 2),
p AS (SELECT seller_id, txn_date AS day, count(*) AS orders, sum(quantity) AS units, sum(gmv_eur) AS gmv,
             sum(is_returned) AS ret FROM l_purchases GROUP BY 1, 2)
SELECT coalesce(s.seller_id, p.seller_id) AS seller_id, coalesce(s.day, p.day) AS day,
       CAST(coalesce(sessions, 0) AS BIGINT) AS sessions, CAST(coalesce(bounced, 0) AS BIGINT) AS bounced_sessions,
       CAST(coalesce(orders, 0) AS BIGINT) AS orders, CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       CAST(gmv AS DECIMAL(22,2)) AS gmv_eur, CAST(coalesce(ret, 0) AS BIGINT) AS returned_orders
FROM s FULL JOIN p ON s.seller_id = p.seller_id AND s.day = p.day
"""

SELLER_CATALOG_GAP_SQL = """
c AS (SELECT seller_id, count(*) AS n, count(*) FILTER (WHERE is_active = 1) AS a FROM l_listings GROUP BY seller_id)
SELECT s.seller_id, s.total_products, CAST(coalesce(c.n, 0) AS BIGINT) AS loaded_listings,
       CAST(coalesce(c.a, 0) AS BIGINT) AS active_listings, CAST(s.total_products - coalesce(c.n, 0) AS BIGINT) AS gap
FROM l_sellers s LEFT JOIN c USING (seller_id)
"""
