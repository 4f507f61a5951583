"""Report jobs: each reads the raw tables in ``root``, applies the loading rules
and returns the report as a DataFrame. Reports with ranks over all rows run small
jobs while they are built and checkpoint the rows to be ranked.

Each job takes ``(spark, root)`` where ``root`` is the folder holding one
``<table>.parquet`` per raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketdeck.operators import (attribution, baskets, buyers, catalog, engagement, insights,
                                  listing_days, listing_feed, loading, models, profiles, quality,
                                  returns, scorecard, sellers, sketches, trends, validation, wish_lists)
from marketdeck.operators.loading import Loaded, loaded_from_raw
from marketdeck.plans.month_close import close_months
from marketdeck.plans.payouts import pay_sellers
from marketdeck.session import configure, run_folder
from marketdeck.sources.raw import read_all_raw, read_raw
from marketdeck.streaming.loads import merge_listing_batch


def loaded(spark: SparkSession, root: str) -> Loaded:
    configure(spark)
    return loaded_from_raw(read_all_raw(spark, root))


def top_sellers(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return sellers.top_sellers(t.sellers, t.purchases)


def seller_tier_comparison(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return sellers.seller_tier_comparison(t.sellers, t.purchases)


def seller_country_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return sellers.seller_country_kpis(t.sellers, t.purchases)


def low_performing_sellers(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return sellers.low_performing_sellers(t.sellers, t.purchases)


def listing_health(spark: SparkSession, root: str) -> DataFrame:
    return catalog.listing_health(loaded(spark, root).listings)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return catalog.top_products(t.listings, t.purchases)


def dead_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return catalog.dead_inventory(t.listings, t.purchases)


def category_price_distribution(spark: SparkSession, root: str) -> DataFrame:
    return catalog.category_price_distribution(loaded(spark, root).listings)


def category_gmv_share(spark: SparkSession, root: str) -> DataFrame:
    return trends.category_gmv_share(loaded(spark, root).purchases)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_revenue(loaded(spark, root).purchases)


def monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_growth(loaded(spark, root).purchases)


def weekly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return trends.weekly_revenue(loaded(spark, root).purchases)


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return trends.category_monthly_revenue(loaded(spark, root).purchases)


def device_engagement(spark: SparkSession, root: str) -> DataFrame:
    return engagement.device_engagement(loaded(spark, root).sessions)


def device_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return engagement.device_conversion(t.sessions, t.purchases)


def category_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return engagement.category_conversion(t.sessions, t.listings, t.purchases)


def country_bounce(spark: SparkSession, root: str) -> DataFrame:
    return engagement.country_bounce(loaded(spark, root).sessions)


def top_browsed_listings(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return engagement.top_browsed_listings(t.sessions, t.listings)


def daily_sessions(spark: SparkSession, root: str) -> DataFrame:
    return engagement.daily_sessions(loaded(spark, root).sessions)


def category_returns(spark: SparkSession, root: str) -> DataFrame:
    return returns.category_returns(loaded(spark, root).purchases)


def monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    return returns.monthly_returns(loaded(spark, root).purchases)


def seller_return_impact(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return returns.seller_return_impact(t.sellers, t.purchases)


def seller_return_trend(spark: SparkSession, root: str) -> DataFrame:
    return returns.seller_return_trend(loaded(spark, root).purchases)


def seller_country_rank(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return sellers.seller_country_rank(t.sellers, t.purchases)


def seller_cumulative_gmv(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return sellers.seller_cumulative_gmv(t.sellers, t.purchases)


def seller_percentile_tiers(spark: SparkSession, root: str) -> DataFrame:
    return sellers.seller_percentile_tiers(loaded(spark, root).purchases)


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return scorecard.seller_scorecard(t.sellers, t.listings, t.sessions, t.purchases)


def seller_scorecard_fanout(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return scorecard.seller_scorecard_fanout(t.sellers, t.listings, t.sessions, t.purchases)


def repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    return buyers.repeat_buyers(loaded(spark, root).purchases)


def buyer_device_preference(spark: SparkSession, root: str) -> DataFrame:
    return buyers.buyer_device_preference(loaded(spark, root).purchases)


def cross_category_buyers(spark: SparkSession, root: str) -> DataFrame:
    return buyers.cross_category_buyers(loaded(spark, root).purchases)


# The report set written by the nightly run, with the function computing each
# from loaded tables.
REPORTS = {
    "top_sellers": lambda t: sellers.top_sellers(t.sellers, t.purchases),
    "seller_tier_comparison": lambda t: sellers.seller_tier_comparison(t.sellers, t.purchases),
    "seller_country_kpis": lambda t: sellers.seller_country_kpis(t.sellers, t.purchases),
    "low_performing_sellers": lambda t: sellers.low_performing_sellers(t.sellers, t.purchases),
    "listing_health": lambda t: catalog.listing_health(t.listings),
    "top_products": lambda t: catalog.top_products(t.listings, t.purchases),
    "dead_inventory": lambda t: catalog.dead_inventory(t.listings, t.purchases),
    "category_price_distribution": lambda t: catalog.category_price_distribution(t.listings),
    "category_gmv_share": lambda t: trends.category_gmv_share(t.purchases),
    "monthly_revenue": lambda t: trends.monthly_revenue(t.purchases),
    "monthly_growth": lambda t: trends.monthly_growth(t.purchases),
    "weekly_revenue": lambda t: trends.weekly_revenue(t.purchases),
    "category_monthly_revenue": lambda t: trends.category_monthly_revenue(t.purchases),
    "device_engagement": lambda t: engagement.device_engagement(t.sessions),
    "device_conversion": lambda t: engagement.device_conversion(t.sessions, t.purchases),
    "country_bounce": lambda t: engagement.country_bounce(t.sessions),
    "top_browsed_listings": lambda t: engagement.top_browsed_listings(t.sessions, t.listings),
    "daily_sessions": lambda t: engagement.daily_sessions(t.sessions),
    "category_returns": lambda t: returns.category_returns(t.purchases),
    "monthly_returns": lambda t: returns.monthly_returns(t.purchases),
    "seller_return_impact": lambda t: returns.seller_return_impact(t.sellers, t.purchases),
    "seller_country_rank": lambda t: sellers.seller_country_rank(t.sellers, t.purchases),
    "seller_cumulative_gmv": lambda t: sellers.seller_cumulative_gmv(t.sellers, t.purchases),
    "seller_percentile_tiers": lambda t: sellers.seller_percentile_tiers(t.purchases),
    "seller_scorecard": lambda t: scorecard.seller_scorecard(t.sellers, t.listings, t.sessions,
                                                             t.purchases),
    "seller_scorecard_fanout": lambda t: scorecard.seller_scorecard_fanout(
        t.sellers, t.listings, t.sessions, t.purchases),
    "repeat_buyers": lambda t: buyers.repeat_buyers(t.purchases),
    "buyer_device_preference": lambda t: buyers.buyer_device_preference(t.purchases),
    "cross_category_buyers": lambda t: buyers.cross_category_buyers(t.purchases),
}


# Raw-data checks and row validation: these read raw rows, before any cleaning.

def _raw(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    configure(spark)
    return read_all_raw(spark, root, names)


def dq_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_row_counts(_raw(spark, root))


def dq_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_duplicate_keys(_raw(spark, root, ["purchases"])["purchases"])


def dq_orphan_listings(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root, ["product_listings", "sellers"])
    return quality.dq_orphan_listings(r["product_listings"], r["sellers"])


def dq_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_null_counts(_raw(spark, root, ["purchases"])["purchases"])


def dq_gmv_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_gmv_mismatch(_raw(spark, root, ["purchases"])["purchases"])


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.data_quality_report(_raw(spark, root))


def dq_session_seller_mismatch(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root, ["app_sessions", "product_listings"])
    return quality.dq_session_seller_mismatch(r["app_sessions"], r["product_listings"])


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root, ["app_sessions", "purchases"])
    return quality.late_arrival_profile(r["app_sessions"], r["purchases"])


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    return loading.reject_reason_summary(loading.tag_all(_raw(spark, root)))


def enforce_columns(spark: SparkSession, root: str) -> DataFrame:
    return validation.enforce_columns(_raw(spark, root, ["product_listings"])["product_listings"])


def enforce_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return validation.enforce_primary_key(_raw(spark, root, ["sellers"])["sellers"])


def enforce_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root, ["product_listings", "sellers"])
    return validation.enforce_foreign_key(r["product_listings"], r["sellers"])


def enforce_purchase_references(spark: SparkSession, root: str) -> DataFrame:
    r = _raw(spark, root)
    return validation.enforce_purchase_references(r["purchases"], r["product_listings"],
                                                  r["sellers"], r["app_sessions"])


def deduplicate_purchases(spark: SparkSession, root: str) -> DataFrame:
    return loading.deduplicate_purchases(_raw(spark, root, ["purchases"])["purchases"])


# The listing change feed.

def _updates(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "listing_updates")


def listing_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merges the whole change feed into a stored listings table and reads it back."""
    return merge_listing_batch(loaded(spark, root).listings, _updates(spark, root),
                               run_folder(spark, "listing_upsert"), 0)


def listing_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Writes the history table to a fresh folder under the shared root and reads it back."""
    path = run_folder(spark, "listing_price_history")
    history = listing_feed.listing_price_history(loaded(spark, root).listings, _updates(spark, root))
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def purchase_listing_price_asof(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return listing_feed.purchase_listing_price_asof(t.purchases, t.listings, _updates(spark, root))


def listing_stock_cover(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    current = listing_feed.listing_upsert(t.listings, _updates(spark, root))
    return listing_feed.listing_stock_cover(current, t.purchases)


# Further analytics over loaded tables.

def seller_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return returns.seller_rating_trend(t.sellers, t.purchases, read_raw(spark, root, "seller_ratings"))


def buyer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return insights.buyer_cohort_retention(loaded(spark, root).purchases)


def buyer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return insights.buyer_rfm_scores(loaded(spark, root).purchases)


def monthly_new_returning_buyers(spark: SparkSession, root: str) -> DataFrame:
    return insights.monthly_new_returning_buyers(loaded(spark, root).purchases)


def listing_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return insights.listing_funnel(t.listings, t.sessions, t.purchases)


def listing_time_to_first_sale(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return insights.listing_time_to_first_sale(t.listings, t.purchases)


def seller_gmv_concentration(spark: SparkSession, root: str) -> DataFrame:
    return insights.seller_gmv_concentration(loaded(spark, root).purchases)


def seller_monthly_churn(spark: SparkSession, root: str) -> DataFrame:
    return insights.seller_monthly_churn(loaded(spark, root).purchases)


def daily_gmv_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return insights.daily_gmv_anomalies(loaded(spark, root).purchases)


def gmv_rollup_country_category(spark: SparkSession, root: str) -> DataFrame:
    return insights.gmv_rollup_country_category(loaded(spark, root).purchases)


def seller_catalog_gap(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return insights.seller_catalog_gap(t.sellers, t.listings)


def seller_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Computes the daily seller table, writes it partitioned by day to a fresh
    folder under the shared root, and returns the table read back."""
    t = loaded(spark, root)
    path = run_folder(spark, "seller_daily_kpis")
    insights.write_seller_daily_kpis(insights.seller_daily_kpis(t.sessions, t.purchases), path)
    return spark.read.parquet(path).select(
        "seller_id", "day", "sessions", "bounced_sessions", "orders", "units_sold", "gmv_eur",
        "returned_orders")


# Approximate measures: bounded-size summaries instead of exact distinct sets.

def approx_monthly_unique_buyers(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return sketches.approx_monthly_unique_buyers(t.purchases, t.sessions)


def approx_seller_unique_buyers(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return sketches.approx_seller_unique_buyers(t.purchases, t.sessions)


def approx_category_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_category_price_quantiles(loaded(spark, root).listings)


def approx_top_browsed_listings(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_browsed_listings(loaded(spark, root).sessions)


# Learned scores, segments and forecasts.

def return_risk_model(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return models.return_risk_model(t.purchases, t.sellers, t.listings)


def session_conversion_model(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return models.session_conversion_model(t.sessions, t.purchases)


def buyer_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.buyer_segments(loaded(spark, root).purchases)


def category_gmv_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.category_gmv_forecast(loaded(spark, root).purchases)


def listing_recommendations(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return models.listing_recommendations(t.purchases, t.sessions, t.listings)


# Jobs that write: each run gets a fresh folder under the shared root.

def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    from marketdeck.plans.load import load_raw_tables as run
    return run(spark, root, run_folder(spark, "load_raw_tables"))


def store_tables(spark: SparkSession, root: str) -> DataFrame:
    from marketdeck.plans.load import store_tables as run
    folder = run_folder(spark, "store_tables")
    database = "marketdeck_" + folder.rsplit("/", 1)[-1][:12]
    return run(spark, loaded(spark, root), database, folder)


def nightly_report_run(spark: SparkSession, root: str) -> DataFrame:
    from marketdeck.plans.load import nightly_report_run as run
    return run(spark, root, run_folder(spark, "nightly_report_run"))


def unlinked_purchase_attribution(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return attribution.unlinked_purchase_attribution(t.purchases, t.sessions)


def listing_price_response(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return listing_days.listing_price_response(t.listings, read_raw(spark, root, "listing_updates"), t.purchases)


def out_of_stock_visits(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return listing_days.out_of_stock_visits(t.listings, read_raw(spark, root, "listing_updates"), t.sessions)


def co_purchased_listing_pairs(spark: SparkSession, root: str) -> DataFrame:
    return baskets.co_purchased_listing_pairs(loaded(spark, root).purchases)


def saved_listing_purchase_curve(spark: SparkSession, root: str) -> DataFrame:
    return wish_lists.saved_listing_purchase_curve(read_raw(spark, root, "saved_listings"), loaded(spark, root).purchases)


def saved_listing_price_drops(spark: SparkSession, root: str) -> DataFrame:
    t, updates = loaded(spark, root), read_raw(spark, root, "listing_updates")
    return wish_lists.saved_listing_price_drops(read_raw(spark, root, "saved_listings"), t.listings,
                                                listing_feed.listing_upsert(t.listings, updates), updates, t.purchases)


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return profiles.user_profiles(t.purchases, t.sessions, read_raw(spark, root, "saved_listings"))


def monthly_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Closed and current monthly figures; each call closes all months in a folder of its own."""
    raw = _raw(spark, root, ["purchases"])["purchases"]
    return close_months(raw, run_folder(spark, "monthly_close"))


def seller_payouts(spark: SparkSession, root: str) -> DataFrame:
    """The payout ledger of all sellers; each call pays all months into a folder of its own."""
    raw = _raw(spark, root, ["purchases"])["purchases"]
    return pay_sellers(raw, run_folder(spark, "seller_payouts"))


def seller_churn_model(spark: SparkSession, root: str) -> DataFrame:
    t = loaded(spark, root)
    return models.seller_churn_model(t.purchases, t.sellers)
