"""Checks, validation, change-feed and further analytics against their DuckDB cross-checks."""

import pytest

from marketdeck.operators import (attribution, baskets, insights, listing_days, listing_feed, loading, profiles, quality,
                                  validation, wish_lists)
from marketdeck.operators.loading import over_loaded_tables
from marketdeck.plans import month_close, payouts, reports

from conftest import canon, data_dir, duck

CASES = {
    "dq_row_counts": quality.DQ_ROW_COUNTS_SQL,
    "dq_duplicate_keys": quality.DQ_DUPLICATE_KEYS_SQL,
    "dq_orphan_listings": quality.DQ_ORPHAN_LISTINGS_SQL,
    "dq_null_counts": quality.DQ_NULL_COUNTS_SQL,
    "dq_gmv_mismatch": quality.DQ_GMV_MISMATCH_SQL,
    "data_quality_report": quality.DATA_QUALITY_REPORT_SQL,
    "dq_session_seller_mismatch": quality.DQ_SESSION_SELLER_MISMATCH_SQL,
    "late_arrival_profile": quality.LATE_ARRIVAL_PROFILE_SQL,
    "reject_reason_summary": loading.REJECT_REASON_SUMMARY_SQL,
    "deduplicate_purchases": loading.DEDUPLICATE_PURCHASES_SQL,
    "enforce_columns": validation.ENFORCE_COLUMNS_SQL,
    "enforce_primary_key": validation.ENFORCE_PRIMARY_KEY_SQL,
    "enforce_foreign_key": validation.ENFORCE_FOREIGN_KEY_SQL,
    "enforce_purchase_references": validation.ENFORCE_PURCHASE_REFERENCES_SQL,
    "listing_upsert": listing_feed.LISTING_UPSERT_SQL,
    "listing_price_history": listing_feed.LISTING_PRICE_HISTORY_SQL,
    "purchase_listing_price_asof": listing_feed.PURCHASE_LISTING_PRICE_ASOF_SQL,
    "listing_stock_cover": listing_feed.LISTING_STOCK_COVER_SQL,
    "buyer_cohort_retention": insights.BUYER_COHORT_RETENTION_SQL,
    "buyer_rfm_scores": insights.BUYER_RFM_SCORES_SQL,
    "monthly_new_returning_buyers": insights.MONTHLY_NEW_RETURNING_BUYERS_SQL,
    "listing_funnel": insights.LISTING_FUNNEL_SQL,
    "listing_time_to_first_sale": insights.LISTING_TIME_TO_FIRST_SALE_SQL,
    "seller_gmv_concentration": insights.SELLER_GMV_CONCENTRATION_SQL,
    "seller_monthly_churn": insights.SELLER_MONTHLY_CHURN_SQL,
    "daily_gmv_anomalies": insights.DAILY_GMV_ANOMALIES_SQL,
    "gmv_rollup_country_category": insights.GMV_ROLLUP_COUNTRY_CATEGORY_SQL,
    "seller_daily_kpis": insights.SELLER_DAILY_KPIS_SQL,
    "seller_catalog_gap": insights.SELLER_CATALOG_GAP_SQL,
    "load_raw_tables": loading.LOAD_RAW_TABLES_SQL,
    "unlinked_purchase_attribution": attribution.UNLINKED_PURCHASE_ATTRIBUTION_SQL,
    "listing_price_response": listing_days.LISTING_PRICE_RESPONSE_SQL,
    "out_of_stock_visits": listing_days.OUT_OF_STOCK_VISITS_SQL,
    "co_purchased_listing_pairs": baskets.CO_PURCHASED_LISTING_PAIRS_SQL,
    "monthly_close_restatement": month_close.MONTHLY_CLOSE_RESTATEMENT_SQL,
    "saved_listing_price_drops": wish_lists.SAVED_LISTING_PRICE_DROPS_SQL,
    "seller_payouts": payouts.SELLER_PAYOUTS_SQL,
    "user_profiles": profiles.USER_PROFILES_SQL,
    "saved_listing_purchase_curve": wish_lists.SAVED_LISTING_PURCHASE_CURVE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    root = data_dir(folder)
    got = getattr(reports, name)(spark, root).collect()
    want = duck(root).execute(over_loaded_tables(CASES[name])).fetchall()
    assert len(got) == len(want)
    assert canon(got) == canon(want)
