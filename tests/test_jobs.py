"""Jobs that write, stream or rank, on small made-up rows with results worked out by hand."""

import datetime as dt
import threading
import uuid
from decimal import Decimal

import pytest

from marketdeck.operators import profiles, returns, scorecard
from marketdeck.plans import load, reports
from marketdeck.plans.load import nightly_report_run, store_tables
from marketdeck.plans.reports import REPORTS
from marketdeck.schemas import LISTING_UPDATES, PURCHASES, RAW_TABLES, SESSIONS
from marketdeck.session import run_folder
from marketdeck.sources.csv import read_csv, write_csv
from marketdeck.streaming import loads
from marketdeck.streaming.conversion import stream_session_conversion
from marketdeck.streaming.purchases import stream_late_purchases, stream_purchase_dedup

from conftest import data_dir

NIGHTLY = """top_sellers seller_tier_comparison seller_country_kpis low_performing_sellers listing_health
top_products dead_inventory category_price_distribution category_gmv_share monthly_revenue monthly_growth
weekly_revenue category_monthly_revenue device_engagement device_conversion country_bounce
top_browsed_listings daily_sessions category_returns monthly_returns seller_return_impact
seller_country_rank seller_cumulative_gmv seller_percentile_tiers seller_scorecard seller_scorecard_fanout
repeat_buyers buyer_device_preference cross_category_buyers""".split()
T0 = dt.datetime(2024, 3, 1, 12)


def purchase(tid, at, day=dt.date(2024, 3, 1), gmv="5.00", seller="S1", category="Beauty", device="iOS"):
    return (tid, None, seller, "L1", "U1", day, "DE", device, 1, Decimal(gmv), Decimal(gmv), 0, category, at)


def test_rating_trend_carries_over_empty_months(spark):
    day = lambda m: dt.datetime(2024, m, 15)
    rated = spark.createDataFrame(
        [(1, "a", "S1", 5, day(1)), (1, "a", "S1", 5, day(1)), (2, "b", "S1", 4, day(1)), (3, "c", "S1", 4, day(1)),
         (4, "d", "S1", 2, day(3)), (5, "e", None, 1, day(3)), (6, "f", "S9", 1, day(3))],
        "rating_id long, transaction_id string, seller_id string, stars tinyint, rated_at timestamp")
    bought = spark.createDataFrame([purchase("1", T0, dt.date(2024, 2, 1))], PURCHASES.schema)
    got = returns.seller_rating_trend(spark.createDataFrame([("S1",)], "seller_id string"), bought, rated)
    assert [tuple(r) for r in got.orderBy("month").collect()] == [
        ("S1", "2024-01", 3, Decimal("4.33"), None, 0, None, None),
        ("S1", "2024-02", 0, None, None, 1, Decimal("0.00"), None),
        ("S1", "2024-03", 1, Decimal("2.00"), Decimal("-2.33"), 0, None, None)]


def test_csv_keeps_blanks_empty_strings_and_nulls(spark):
    rows = [purchase("1", T0, device="iOS "), purchase("2", T0, device=""), purchase("3", T0, device=None),
            purchase("4", T0, device=' a,"b"')]
    path = run_folder(spark, "csv_test")
    write_csv(spark.createDataFrame(rows, PURCHASES.schema), path)
    got = {r.transaction_id: r.device for r in read_csv(spark, path, PURCHASES).collect()}
    assert got == {"1": "iOS ", "2": "", "3": None, "4": ' a,"b"'}


def land(spark, rows, folder, schema=PURCHASES.schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("stops", [(), (1,), (1, 2, 3)])
def test_late_rows_do_not_depend_on_batches(spark, stops):
    second = dt.timedelta(seconds=1)
    rows = [purchase("1", T0, dt.date(2024, 3, 1)),
            purchase("2", T0 + second, dt.date(2024, 3, 20)),
            purchase("3", T0 + second, dt.date(2024, 3, 5)),      # same time as row 2: not late
            purchase("4", T0 + 2 * second, dt.date(2024, 3, 5))]  # after row 2: late
    folder = run_folder(spark, "late_test")
    edges = [0, *stops, len(rows)]
    for a, b in zip(edges, edges[1:]):
        land(spark, rows[a:b], f"{folder}/in")
        got = stream_late_purchases(spark, f"{folder}/in", f"{folder}/out").collect()
    assert [(r.transaction_id, r.watermark_date, r.days_late) for r in got] == [("4", dt.date(2024, 3, 13), 8)]


def test_invalid_current_copies_are_quarantined(spark):
    folder = run_folder(spark, "quarantine_test")
    land(spark, [purchase("1", T0), purchase("2", T0, category=None), purchase(None, T0)], f"{folder}/in")
    first = loads.incremental_purchase_load(spark, f"{folder}/in", f"{folder}/out").collect()
    assert [r.transaction_id for r in first] == ["1"]
    later = T0 + dt.timedelta(hours=1)
    land(spark, [purchase("1", later, category=None), purchase("2", later)], f"{folder}/in")
    second = loads.incremental_purchase_load(spark, f"{folder}/in", f"{folder}/out").collect()
    assert [r.transaction_id for r in second] == ["2"]
    assert spark.read.parquet(f"{folder}/out/purchases").where("category IS NULL").count() == 0
    assert spark.read.parquet(f"{folder}/out/quarantine").count() == 3


def test_changes_wait_for_their_listing(spark):
    folder = run_folder(spark, "listing_test")
    listing = lambda i: (i, "S1", "Beauty", "x", Decimal("1.00"), 1, 1, dt.date(2024, 1, 1))
    schema = ("listing_id string, seller_id string, category string, product_name string, "
              "price_eur decimal(10,2), stock_qty int, is_active tinyint, listed_date date")
    land(spark, [(1, "L2", T0, T0, Decimal("9.00"), None, None)], f"{folder}/in", LISTING_UPDATES.schema)
    run = lambda ids: {r.listing_id: r.price_eur for r in loads.stream_listing_updates_merge(
        spark, spark.createDataFrame([listing(i) for i in ids], schema), f"{folder}/in", f"{folder}/out").collect()}
    assert run(["L1"]) == {"L1": Decimal("1.00")}
    land(spark, [(2, "L1", T0, T0, Decimal("3.00"), None, None)], f"{folder}/in", LISTING_UPDATES.schema)
    assert run(["L1", "L2"]) == {"L1": Decimal("3.00"), "L2": Decimal("9.00")}
    assert spark.read.parquet(f"{folder}/out/listings/batch_id=1").count() == 2


def test_nightly_run_writes_its_reports_and_replaces_them(spark):
    assert sorted(REPORTS) == sorted(NIGHTLY)
    out = run_folder(spark, "nightly_test")
    total = lambda: spark.read.parquet(f"{out}/reports/monthly_revenue").agg({"total_orders": "sum"}).first()[0]
    got = nightly_report_run(spark, data_dir("sf0.001"), out).collect()
    assert sorted(r.report_name for r in got) == sorted(NIGHTLY)
    before = total()
    nightly_report_run(spark, data_dir("sf0.01"), out)
    assert total() > before


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_from_totals_equal_those_from_rows(spark, folder):
    out = run_folder(spark, "totals_test")
    load.load_raw_tables(spark, data_dir(folder), out)
    rows = load.read_loaded(spark, out)
    for name, totals in load.with_totals(rows).items():
        got, want = REPORTS[name](totals), REPORTS[name](rows)
        assert "loaded/purchases" not in got._jdf.queryExecution().toString(), name
        assert "loaded/app_sessions" not in got._jdf.queryExecution().toString(), name
        assert got.dtypes == want.dtypes and got.collect() == want.collect(), name


def test_both_scorecards_start_from_the_same_stored_rows(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(scorecard, "computed_once", lambda df: (plans.append(df._jdf.queryExecution().executedPlan().toString()), df)[1])
    tables = reports.loaded(spark, data_dir("sf0.001"))
    sides = scorecard.seller_sides(tables.sellers, tables.listings, tables.sessions, tables.purchases).persist()
    for name in ("seller_scorecard", "seller_scorecard_fanout"):
        REPORTS[name](tables)
    sides.unpersist()
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)


def test_tables_load_side_by_side(spark, monkeypatch):
    """Each of the three loads waits until all have begun."""
    begun = threading.Barrier(3, timeout=60)
    for tag in ("tag_sellers", "tag_sessions", "tag_purchases"):
        monkeypatch.setattr(load, tag, lambda raw, tag=getattr(load, tag): (begun.wait(), tag(raw))[1])
    assert load.load_raw_tables(spark, data_dir("sf0.001"), run_folder(spark, "load_test")).count() == 4


def test_loaded_sessions_are_counted(spark):
    """Made-up sessions that come twice or lack a device."""
    root = run_folder(spark, "load_test")
    visit = lambda key, device: (key, "U1", None, None, dt.date(2024, 1, 1), device, "DE", 1, 5, 0, T0)
    land(spark, [visit("1", "iOS"), visit("1", "iOS"), visit("2", None), visit("2", None), visit("3", "iOS"), visit(None, "iOS")],
         f"{root}/app_sessions.parquet", SESSIONS.schema)
    for name in ("sellers", "product_listings", "purchases"):
        land(spark, [], f"{root}/{name}.parquet", RAW_TABLES[name].schema)
    counts = {r[0]: tuple(r[1:]) for r in load.load_raw_tables(spark, root, f"{root}/out").collect()}
    assert counts == {"app_sessions": (6, 2, 2, 2), "sellers": (0,) * 4, "product_listings": (0,) * 4, "purchases": (0,) * 4}
    assert spark.read.parquet(f"{root}/out/quarantine/app_sessions").count() == 2


def test_purchases_are_forwarded_once_over_restarts(spark):
    folder = run_folder(spark, "forward_test")
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    deliveries = [[purchase("1", at(2), gmv="2"), purchase("1", at(1), gmv="1"), purchase(None, at(1))],
                  [purchase("1", at(1), gmv="1"), purchase("2", at(3), gmv="3")],
                  [purchase("2", at(4), gmv="4"), purchase("3", at(5), gmv="5"), purchase("3", at(5), gmv="5")]]
    for i, rows in enumerate(deliveries):
        land(spark, rows, f"{folder}/in")
        got = stream_purchase_dedup(spark, f"{folder}/in", f"{folder}/out").collect()
        assert sorted((r.transaction_id, int(r.gmv_eur)) for r in got) == [("1", 1), ("2", 3), ("3", 5)][:i + 1]


def test_sessions_of_late_and_repeated_deliveries(spark):
    folder = run_folder(spark, "session_test")
    visit = lambda key, day, device="iOS": (key, "U1", None, None, dt.date(2024, 1, day), device, "DE", 1, 5, 0, T0)
    deliveries = [[visit("1", 1, None)], [visit("2", 1), visit("2", 1), visit("3", 2)], [visit("2", 1), visit("4", 1), visit(None, 3)]]
    for rows, want in zip(deliveries, (0, 2, 3)):
        land(spark, rows, f"{folder}/in", SESSIONS.schema)
        assert loads.incremental_session_load(spark, f"{folder}/in", f"{folder}/out").count() == want


def test_conversion_follows_corrected_purchases(spark):
    """Made-up purchases that change their session, break a rule, and arrive before their session or twice."""
    folder = run_folder(spark, "conversion_test")

    def visit(key, device):
        return (key, "U1", None, None, dt.date(2024, 3, 1), device, "DE", 1, 5, 0, T0)

    def bought(key, session, hours, gmv="5.00", device="iOS"):
        row = purchase(key, T0 + dt.timedelta(hours=hours), gmv=gmv, device=device)
        return (row[0], session, *row[2:])

    steps = [([bought("1", "A", 1), bought("2", "A", 1), bought("3", None, 1)], [], {}),
             ([], [visit("A", "iOS"), visit("A", "iOS"), visit("B", "Web"), visit("C", None)],
              {"iOS": (1, 1, 100.0, "10.00"), "Web": (1, 0, 0.0, "None")}),
             ([bought("1", "B", 3, "7.00"), bought("1", "A", 1), bought("4", "C", 3)], [visit("A", "iOS"), visit("D", "Web")],
              {"iOS": (1, 1, 100.0, "5.00"), "Web": (2, 1, 50.0, "7.00")}),
             ([bought("2", "A", 4, device=None), bought("1", "B", 0, "9.00")], [],
              {"iOS": (1, 0, 0.0, "None"), "Web": (2, 1, 50.0, "7.00")})]
    for purchases, sessions, want in steps:
        land(spark, purchases, f"{folder}/p")
        land(spark, sessions, f"{folder}/s", SESSIONS.schema)
        got = stream_session_conversion(spark, f"{folder}/s", f"{folder}/p", f"{folder}/out").collect()
        assert {r[0]: (*r[1:4], str(r[4])) for r in got} == want


def test_profiles_keep_odd_rows_and_move_each_table_once(spark):
    """Made-up purchases, visits and saves that lack a user, country or category."""
    def bought(user, country, category, gmv):
        return (*purchase("1", T0, gmv=gmv)[:4], user, T0.date(), country, "iOS", 1, Decimal(gmv), Decimal(gmv), 1, category, T0)

    purchases = [bought("A", "PL", "Toys", "2.00"), bought("A", "PL", None, "3.00"), bought("A", "DE", None, "1.00"),
                 bought("B", None, "Toys", "1.00"), bought("B", None, "Beauty", "1.00"), bought(None, "DE", "Toys", "4.00")]
    visits = [("v", user, None, None, dt.date(2024, 1, day), "iOS", country, 1, 5, 0, T0)
              for user, day, country in (("A", 1, "DE"), ("A", 2, "DE"), ("C", 3, ""), ("C", 4, "DE"))]
    saves = [(1, "A", "L1", T0), (1, "A", "L1", T0), (2, None, "L1", T0), (3, "D", "L1", T0), (4, "D", "L2", T0)]
    frames = [spark.createDataFrame(rows, spec.schema).repartition(2, spec.key) for rows, spec in
              ((purchases, PURCHASES), (visits, SESSIONS), (saves, RAW_TABLES["saved_listings"]))]
    got = profiles.user_profiles(*frames)
    fields = ("country", "sessions", "orders", "gmv_eur", "returned_orders", "top_category", "saved_listings")
    assert {r.user_id: tuple(str(r[f]) for f in fields) for r in got.collect()} == {
        "A": ("DE", "2", "3", "6.00", "3", "None", "1"), "B": ("None", "0", "2", "2.00", "2", "Beauty", "0"),
        "C": ("", "2", "0", "0.00", "0", "None", "0"), "D": ("None", "0", "0", "0.00", "0", "None", "2"),
        None: ("None", "0", "1", "4.00", "1", "None", "1")}
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Scan ExistingRDD") == len(frames)


def test_no_sessions_have_arrived(spark):
    folder = run_folder(spark, "session_test")
    land(spark, [], f"{folder}/in", SESSIONS.schema)
    assert loads.incremental_session_load(spark, f"{folder}/in", f"{folder}/out").count() == 0


def test_stored_tables_hold_the_loaded_rows(spark):
    tables, database = reports.loaded(spark, data_dir("sf0.001")), f"stored_{uuid.uuid4().hex}"
    frames = {"sellers": tables.sellers, "product_listings": tables.listings, "app_sessions": tables.sessions, "purchases": tables.purchases}
    location = run_folder(spark, "stored_test")
    counts = {r.table_name: r.row_count for r in store_tables(spark, tables, database, location).collect()}
    assert counts == {name: rows.count() for name, rows in frames.items()}
    for name, rows in frames.items():
        stored = spark.table(f"{database}.{name}")
        assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in rows.schema]
        assert stored.exceptAll(rows).count() == 0 == rows.exceptAll(stored).count()
    again = {r.table_name: r.row_count for r in store_tables(spark, tables, database, location).collect()}
    assert again == {name: 2 * n for name, n in counts.items()}
