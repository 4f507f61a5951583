"""Learned scores, segments and forecasts over loaded marketplace tables.

Every model here trains and scores with Spark ML or with plain grouped
aggregates, so the work is spread over the cluster:

* logistic regression (``pyspark.ml``) fits by distributed gradient passes;
  one-hot and numeric features are assembled JVM-side;
* per-key return and conversion rates learned from the training rows enter as
  smoothed target encodings, computed by a keyed aggregate and a join (the
  training row's own label is left out, so the encoding does not leak it);
* buyer segments run Lloyd iterations as one small aggregate per pass (five
  centroids travel to the driver, never the buyers);
* the forecast is each category's recent monthly level, from one row per
  category and month;
* recommendations score listings by the buyer's taste in categories and the
  listing's popularity in its category.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketdeck.session import computed_once

# Rows dated before this day train the models; rows on or after it are scored.
SCORE_FROM = "2024-07-01"

# Prior weight (in rows) of the smoothed per-key rates.
SMOOTHING = 20.0


def _label_text(c: str) -> Column:
    """Lower-cased, trimmed category text; 'unknown' for NULL or blank."""
    t = F.lower(F.trim(F.col(c)))
    return F.when(t.isNull() | (t == ""), F.lit("unknown")).otherwise(t)


def _smoothed_rate(rows: DataFrame, key: str, label: str, name: str, train: Column,
                   prior: float, weight: float = SMOOTHING) -> DataFrame:
    """Add ``name``: the smoothed ``label`` rate of ``key`` over training rows.

    A training row's own label is taken out of its key's counts, so the
    feature carries only what other rows say. NULL keys get the prior. The
    counts are stored before the join: adaptive execution splits a hot key only
    where neither side is being grouped by it.
    """
    stats = computed_once(rows.where(train & F.col(key).isNotNull())
                          .groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                                            F.sum(F.col(label).cast("double")).alias("_pos")))
    own_n = F.when(train, F.lit(1.0)).otherwise(F.lit(0.0))
    own_pos = F.when(train, F.col(label).cast("double")).otherwise(F.lit(0.0))
    n = F.coalesce(F.col("_n"), F.lit(0)) - own_n
    pos = F.coalesce(F.col("_pos"), F.lit(0.0)) - own_pos
    rate = (pos + F.lit(prior * weight)) / (n + F.lit(weight))
    return rows.join(stats, key, "left").withColumn(name, rate).drop("_n", "_pos")


def _classifier(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    idx = StringIndexer(inputCols=categorical, outputCols=[f"{c}__i" for c in categorical],
                        handleInvalid="keep", stringOrderType="alphabetAsc")
    ohe = OneHotEncoder(inputCols=[f"{c}__i" for c in categorical],
                        outputCols=[f"{c}__v" for c in categorical], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}__v" for c in categorical] + numeric,
                          outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(labelCol=label, featuresCol="features", maxIter=40, tol=1e-5,
                            regParam=1e-4, elasticNetParam=0.0)
    return Pipeline(stages=[idx, ohe, vec, lr])


def _fit_and_score(rows: DataFrame, train: Column, categorical: list[str], numeric: list[str],
                   label: str, key: str, out: str) -> DataFrame:
    """Fit on training rows, return ``key`` and the probability ``out`` of scored rows."""
    rows = computed_once(rows)
    model = _classifier(categorical, numeric, label).fit(rows.where(train))
    scored = model.transform(rows.where(~train))
    return scored.select(key, vector_to_array("probability")[1].alias(out))


def return_risk_model(purchases: DataFrame, sellers: DataFrame, listings: DataFrame,
                      score_from: str = SCORE_FROM) -> DataFrame:
    """Probability that each purchase dated on or after ``score_from`` is returned.

    Trained on earlier purchases. Features: the purchase's category, device,
    country, quantity and prices; its seller's tier, country and category; its
    listing's price when listed; and the smoothed return rates of its seller and
    listing learned from training purchases. Ratings and stock are left out, as the
    tables hold their current values only.
    """
    day = F.lit(score_from).cast("date")
    s = sellers.select("seller_id", _label_text("country").alias("seller_country"),
                       _label_text("category").alias("seller_category"),
                       F.coalesce(F.col("is_premium").cast("double"), F.lit(0.0)).alias("premium"))
    lst = listings.select("listing_id", F.col("price_eur").cast("double").alias("_list_price"))
    p = computed_once(
        purchases.where(F.col("txn_date").isNotNull())
         .select("transaction_id", "seller_id", "listing_id", "txn_date",
                 _label_text("category").alias("category_key"),
                 _label_text("device").alias("device_key"),
                 _label_text("country").alias("country_key"),
                 F.col("quantity").cast("double").alias("_qty"),
                 F.col("unit_price_eur").cast("double").alias("_unit"),
                 F.col("is_returned").cast("double").alias("label"))
         .join(s, "seller_id", "left").join(lst, "listing_id", "left"))
    train = F.col("txn_date") < day
    prior = (p.where(train).agg(F.avg("label")).first()[0]) or 0.0
    p = _smoothed_rate(p, "seller_id", "label", "seller_rate", train, prior)
    p = _smoothed_rate(p, "listing_id", "label", "listing_rate", train, prior)
    rows = p.select(
        "transaction_id", "txn_date", "label", "category_key", "device_key", "country_key",
        F.coalesce("seller_country", F.lit("unknown")).alias("seller_country"),
        F.coalesce("seller_category", F.lit("unknown")).alias("seller_category"),
        F.coalesce("premium", F.lit(0.0)).alias("premium"),
        F.log1p("_qty").alias("log_qty"),
        F.log1p("_unit").alias("log_unit_price"),
        F.log1p(F.coalesce("_list_price", "_unit")).alias("log_list_price"),
        "seller_rate", "listing_rate")
    return _fit_and_score(
        rows, train,
        ["category_key", "device_key", "country_key", "seller_country", "seller_category"],
        ["premium", "log_qty", "log_unit_price", "log_list_price", "seller_rate", "listing_rate"],
        "label", "transaction_id", "return_probability")


def session_conversion_model(sessions: DataFrame, purchases: DataFrame,
                             score_from: str = SCORE_FROM) -> DataFrame:
    """Probability that each app session dated on or after ``score_from`` leads to a purchase.

    A session converts when a purchase names it. Features come from the
    session alone: device, country, page views, duration, bounce, weekday,
    and the smoothed conversion rates of its listing and seller learned from
    training sessions.
    """
    day = F.lit(score_from).cast("date")
    bought = (purchases.where(F.col("session_id").isNotNull())
              .select("session_id").distinct().withColumn("_bought", F.lit(1.0)))
    x = computed_once(
        sessions.where(F.col("session_date").isNotNull())
         .join(bought, "session_id", "left")
         .select("session_id", "session_date", "listing_id", "seller_id",
                 F.coalesce("_bought", F.lit(0.0)).alias("label"),
                 _label_text("device").alias("device_key"),
                 _label_text("country").alias("country_key"),
                 F.dayofweek("session_date").cast("string").alias("weekday"),
                 F.log1p(F.col("page_views").cast("double")).alias("log_views"),
                 F.log1p(F.greatest(F.col("session_dur_sec"), F.lit(0)).cast("double"))
                  .alias("log_duration"),
                 F.coalesce(F.col("bounced").cast("double"), F.lit(-1.0)).alias("bounce_flag")))
    train = F.col("session_date") < day
    prior = (x.where(train).agg(F.avg("label")).first()[0]) or 0.0
    x = _smoothed_rate(x, "listing_id", "label", "listing_rate", train, prior)
    x = _smoothed_rate(x, "seller_id", "label", "seller_rate", train, prior)
    rows = x.select("session_id", "session_date", "label", "device_key", "country_key",
                    "weekday", "log_views", "log_duration",
                    (F.col("bounce_flag") == 1.0).cast("double").alias("bounced"),
                    (F.col("bounce_flag") < 0).cast("double").alias("bounce_missing"),
                    "listing_rate", "seller_rate")
    return _fit_and_score(
        rows, train, ["device_key", "country_key", "weekday"],
        ["log_views", "log_duration", "bounced", "bounce_missing", "listing_rate", "seller_rate"],
        "label", "session_id", "conversion_probability")


# Seller churn.

CHURN_FROM = "2024-10-01"      # sellers are scored by what was known before this day
CHURN_MONTHS = 3               # without a sale for so long after it, a seller has churned
EARLIER_CUTOFFS = 5            # each this many months before the next; they train the model


def seller_churn_model(purchases: DataFrame, sellers: DataFrame, score_from: str = CHURN_FROM) -> DataFrame:
    """Probability that each seller who sold in the last quarter before ``score_from`` stops selling.

    The model learns from the same question asked at earlier days: who had sold in the quarter
    before, and who sold in the quarter after. Every feature is computed as of its own day: recent
    sales, the days since the last one, and the seller's age. Ratings, catalog sizes and returns are
    left out, as the tables hold later knowledge of them. Purchases are reduced to one row per
    seller and day before they are compared with the days in question.
    """
    last = F.lit(score_from).cast("date")
    cutoffs = F.array(*[F.add_months(last, -CHURN_MONTHS * i) for i in range(EARLIER_CUTOFFS + 1)])
    daily = purchases.where(F.col("txn_date") < last).groupBy("seller_id", "txn_date") \
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("gmv_eur").cast("double").alias("gmv"))
    age = F.datediff("cutoff", "txn_date")           # above 0 before the cutoff
    within = lambda days, c: F.sum(F.when((age > 0) & (age <= days), F.col(c)).otherwise(0.0))
    asked = daily.withColumn("cutoff", F.explode(cutoffs)).where((age <= 180) & (F.col("txn_date") < F.add_months("cutoff", CHURN_MONTHS))) \
        .groupBy("seller_id", "cutoff").agg(
            F.max(F.when(age > 0, F.col("txn_date"))).alias("last_sale"), F.max((age <= 0).cast("double")).alias("sold_after"),
            *[within(days, "orders").alias(f"orders_{days}") for days in (30, 90, 180)], within(90, "gmv").alias("gmv_90"),
            F.count(F.when((age > 0) & (age <= 90), 1)).alias("sale_days")) \
        .where(F.col("last_sale") >= F.add_months("cutoff", -CHURN_MONTHS))
    known = sellers.select("seller_id", "joined_date", _label_text("country").alias("country_key"),
                           _label_text("category").alias("category_key"), F.col("is_premium").cast("double").alias("premium"))
    rows = asked.join(known, "seller_id").select(
        "seller_id", "cutoff", (1 - F.col("sold_after")).alias("label"), "country_key", "category_key", "premium",
        *[F.log1p(f"orders_{days}").alias(f"log_orders_{days}") for days in (30, 90, 180)],
        F.log1p(F.greatest("gmv_90", F.lit(0.0))).alias("log_gmv"), F.log1p(F.col("sale_days").cast("double")).alias("log_sale_days"),
        F.log1p(F.datediff("cutoff", "last_sale").cast("double")).alias("log_idle"),
        F.log1p(F.greatest(F.datediff("cutoff", "joined_date"), F.lit(0)).cast("double")).alias("log_age"))
    return _fit_and_score(
        rows, F.col("cutoff") < last, ["country_key", "category_key"],
        ["premium", "log_orders_30", "log_orders_90", "log_orders_180", "log_gmv", "log_sale_days", "log_idle", "log_age"],
        "label", "seller_id", "churn_probability")


# Buyer segments.

SEGMENTS = 5
FEATURES = ["f_recency", "f_frequency", "f_monetary"]


def buyer_features(purchases: DataFrame) -> DataFrame:
    """Per buyer: standardized recency, log frequency and log spend."""
    last_day = purchases.agg(F.max("txn_date")).first()[0]
    per_buyer = purchases.groupBy("user_id").agg(
        F.max("txn_date").alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.sum("gmv_eur").alias("_spend"))
    raw = per_buyer.select(
        "user_id",
        F.datediff(F.lit(last_day), "_last").cast("double").alias("f_recency"),
        F.log1p(F.col("_n").cast("double")).alias("f_frequency"),
        F.log1p(F.coalesce(F.col("_spend"), F.lit(0)).cast("double")).alias("f_monetary"))
    stats = raw.agg(*[F.avg(c).alias(f"{c}_m") for c in FEATURES],
                    *[F.stddev_pop(c).alias(f"{c}_s") for c in FEATURES]).first()
    cols = []
    for c in FEATURES:
        m, sd = stats[f"{c}_m"] or 0.0, stats[f"{c}_s"] or 0.0
        cols.append(((F.col(c) - F.lit(m)) / F.lit(sd)).alias(c) if sd > 0
                    else F.lit(0.0).alias(c))
    return raw.select("user_id", *cols)


def _distance(center: list[float]) -> Column:
    return sum(((F.col(c) - F.lit(v)) ** 2 for c, v in zip(FEATURES, center)), F.lit(0.0))


def _nearest(centers: list[list[float]]) -> Column:
    """Index of the nearest center (the lowest index among equally near ones)."""
    best_d, best = _distance(centers[0]), F.lit(0)
    for i, c in enumerate(centers[1:], start=1):
        d = _distance(c)
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(d, best_d)
    return best


def _farthest_point(assigned: DataFrame, centers: list[list[float]]) -> list[float]:
    """The point farthest from its own center (reseeds an empty segment)."""
    d = sum(F.when(F.col("segment") == i, _distance(c)).otherwise(F.lit(0.0))
            for i, c in enumerate(centers))
    row = (assigned.select(*FEATURES, d.alias("_d"))
           .agg(F.max_by(F.struct(*FEATURES), "_d").alias("p")).first()["p"])
    return [row[c] for c in FEATURES]


def buyer_segments(purchases: DataFrame, k: int = SEGMENTS, max_passes: int = 1000,
                   seed: int = 7) -> DataFrame:
    """Cluster buyers into ``k`` segments by recency, frequency and spend.

    Starting centers come from Spark ML's k-means; Lloyd passes then follow
    until the centers stand still, so every buyer ends nearest to the mean of
    its own segment. An empty segment is reseeded with the buyer farthest
    from its center. Each pass is one map-side-combined aggregate of ``k``
    rows; the feature table is checkpointed once so passes do not replay the
    purchase scan.
    """
    from pyspark.ml.clustering import KMeans

    feats = computed_once(buyer_features(purchases))
    distinct = feats.select(*FEATURES).distinct().limit(k).count()
    k_eff = min(k, distinct)
    if k_eff == 0:
        return feats.withColumn("segment", F.lit(0))
    vec = VectorAssembler(inputCols=FEATURES, outputCol="_v").transform(feats)
    km = KMeans(k=k_eff, seed=seed, featuresCol="_v", maxIter=50).fit(vec)
    centers = [list(map(float, c)) for c in km.clusterCenters()]
    while len(centers) < k_eff:
        centers.append(centers[-1])
    for _ in range(max_passes):
        assigned = feats.withColumn("segment", _nearest(centers))
        means = {r["segment"]: [r[c] for c in FEATURES] for r in
                 assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in FEATURES]).collect()}
        if len(means) < k_eff:
            missing = [i for i in range(k_eff) if i not in means]
            for i in missing:
                means[i] = _farthest_point(assigned, [means.get(j, centers[j])
                                                      for j in range(k_eff)])
                centers = [means.get(j, centers[j]) for j in range(k_eff)]
            continue
        new_centers = [means[i] for i in range(k_eff)]
        moved = max(abs(a - b) for old, new in zip(centers, new_centers) for a, b in zip(old, new))
        centers = new_centers
        if moved < 1e-10:
            break
    else:
        raise RuntimeError(f"segments did not settle in {max_passes} passes")
    return feats.select("user_id", *FEATURES, _nearest(centers).cast("int").alias("segment"))


# Forecast.

HORIZON_MONTHS = 3
LEVEL_MONTHS = 3
INTERVAL_Z = 1.2816  # two-sided 80% normal interval


def category_gmv_forecast(purchases: DataFrame, horizon: int = HORIZON_MONTHS,
                          level_months: int = LEVEL_MONTHS) -> DataFrame:
    """Monthly merchandise value per category for the ``horizon`` months after the last
    purchase month: the mean of the category's last ``level_months`` months.

    The 80% interval comes from how far past months lay from the same mean before them. On
    held-out months this level beats both the last month alone and a linear trend. The history
    has one row per category and month, so everything after its aggregation is small.
    """
    monthly = (purchases.where(F.col("txn_date").isNotNull() & F.col("category").isNotNull())
               .groupBy("category", F.trunc("txn_date", "month").alias("m"))
               .agg(F.sum(F.col("gmv_eur").cast("double")).alias("gmv")))
    ends = monthly.agg(F.min("m").alias("first"), F.max("m").alias("last")).first()
    if ends["first"] is None:
        return monthly.sparkSession.createDataFrame(
            [], "category string, month string, forecast_gmv double, lower double, "
                "upper double, months_of_history bigint")
    last = F.lit(ends["last"])
    months = F.least(F.lit(level_months), F.months_between(last, F.lit(ends["first"])) + 1)
    before = Window.partitionBy("category").orderBy("m").rowsBetween(-level_months, -1)
    history = monthly.withColumn("miss", F.col("gmv") - F.avg("gmv").over(before)).groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        (F.coalesce(F.sum(F.when(F.col("m") > F.add_months(last, -level_months), F.col("gmv"))), F.lit(0.0)) / months).alias("level"),
        F.coalesce(F.sqrt(F.avg(F.col("miss") ** 2)), F.lit(0.0)).alias("sigma"))
    out = history.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return out.select(
        "category", F.date_format(F.add_months(last, F.col("h")), "yyyy-MM").alias("month"),
        F.round("level", 2).alias("forecast_gmv"),
        F.round(F.greatest(F.col("level") - F.lit(INTERVAL_Z) * F.col("sigma"), F.lit(0.0)), 2).alias("lower"),
        F.round(F.col("level") + F.lit(INTERVAL_Z) * F.col("sigma"), 2).alias("upper"),
        F.col("n").alias("months_of_history")).orderBy("category", "month")


# Recommendations.

RECOMMENDATIONS = 10
PURCHASE_WEIGHT = 1.0
VIEW_WEIGHT = 0.01
TYPICAL_WEIGHT = 100.0  # how much history it takes to count as much as what buyers like in general


def listing_recommendations(purchases: DataFrame, sessions: DataFrame, listings: DataFrame,
                            n: int = RECOMMENDATIONS) -> DataFrame:
    """Top ``n`` active listings per buyer, by the buyer's taste in categories.

    A listing's score is the buyer's interest in its category times the listing's share of all
    interest in that category. Interest is PURCHASE_WEIGHT per order plus VIEW_WEIGHT per
    app session that viewed a listing; a buyer's own mix of categories is blended with that of
    all buyers. As the score is a product, a buyer's best ``n`` listings are among the best ``n``
    of each category, so only those are scored. ``bought_before`` marks listings that the buyer
    already purchased.
    """
    active = listings.where(F.col("is_active") == 1).select("listing_id", F.col("category").alias("kind"))
    interest = (purchases.select("user_id", "listing_id", F.lit(PURCHASE_WEIGHT).alias("w"))
                .unionByName(sessions.select("user_id", "listing_id", F.lit(VIEW_WEIGHT).alias("w")))
                .where(F.col("user_id").isNotNull() & F.col("listing_id").isNotNull())
                .groupBy("user_id", "listing_id").agg(F.sum("w").alias("w")).join(active, "listing_id"))
    interest = computed_once(interest)
    # One row per category.
    kinds = interest.groupBy("kind").agg(F.sum("w").alias("kind_w"))
    total = interest.agg(F.sum("w")).first()[0] or 1.0
    place = Window.partitionBy("kind").orderBy(F.col("popular").desc(), "listing_id")
    best = (interest.groupBy("kind", "listing_id").agg(F.sum("w").alias("popular"))
            .withColumn("place", F.row_number().over(place)).where(F.col("place") <= n).join(kinds, "kind")
            .select("kind", "listing_id", (F.col("popular") / F.col("kind_w")).alias("share"),
                    (F.col("kind_w") / F.lit(total)).alias("usual")))
    # A few listings per category, so they travel to the buyers: a join by category would gather all buyers in a few tasks.
    shortlist = best.agg(F.collect_list(F.struct("kind", "listing_id", "share", "usual")).alias("best"))
    taste_of = F.when(F.col("kind").isNotNull(), F.struct("kind", "w"))
    buyers = interest.groupBy("user_id", "kind").agg(F.sum("w").alias("w")).groupBy("user_id").agg(
        F.sum("w").alias("user_w"), F.map_from_entries(F.collect_list(taste_of)).alias("tastes"))

    def scored(listing: Column) -> Column:
        # Categories that a buyer hasn't touched count by what is usual.
        own = F.coalesce(F.try_element_at("tastes", listing["kind"]), F.lit(0.0))
        taste = (own + F.lit(TYPICAL_WEIGHT) * listing["usual"]) / (F.col("user_w") + F.lit(TYPICAL_WEIGHT))
        return F.struct((-taste * listing["share"]).alias("order"), listing["listing_id"].alias("listing_id"))

    ranked = F.slice(F.array_sort(F.transform("best", scored)), 1, n)
    top = buyers.join(F.broadcast(shortlist)).select("user_id", F.posexplode(ranked).alias("place", "listing")).select(
        "user_id", (F.col("place") + 1).alias("rank"), "listing.listing_id", (-F.col("listing.order")).alias("score"))
    bought = purchases.select("user_id", "listing_id").distinct().withColumn("bought_before", F.lit(True))
    return top.join(bought, ["user_id", "listing_id"], "left").select(
        "user_id", "rank", "listing_id", F.col("score"), F.coalesce("bought_before", F.lit(False)).alias("bought_before"))
