"""Batch loading jobs: validate raw tables into loaded tables with a quarantine,
store them in the catalog, and the nightly run that writes every report."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketdeck.operators.engagement import session_measures
from marketdeck.operators.loading import (Loaded, load_counts, only_loaded, only_rejected,
                                          tag_listings, tag_purchases, tag_sellers, tag_sessions)
from marketdeck.operators.quality import data_quality_report
from marketdeck.operators.scorecard import seller_sides
from marketdeck.operators.sellers import purchase_totals
from marketdeck.schemas import LOADED_TABLE_NAMES, RAW_TABLES, SESSIONS
from marketdeck.session import computed_once, configure
from marketdeck.sources.raw import read_all_raw

STEPS_AT_ONCE = 4


def _side_by_side(spark: SparkSession, steps: list[Callable]) -> list:
    """Run steps that don't depend on each other: while one waits for its last tasks, others use the free cores."""
    with ThreadPoolExecutor(STEPS_AT_ONCE) as pool:
        return list(pool.map(lambda step: step(), [inheritable_thread_target(spark)(step) for step in steps]))


def loaded_path(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/loaded/{name}"


def quarantine_path(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/quarantine/{name}"


def read_loaded(spark: SparkSession, out: str) -> Loaded:
    def r(n: str) -> DataFrame:
        return spark.read.schema(RAW_TABLES[n].schema).parquet(loaded_path(out, n))
    return Loaded(sellers=r("sellers"), listings=r("product_listings"),
                  sessions=r("app_sessions"), purchases=r("purchases"))


def _write_tagged(spark: SparkSession, name: str, tagged: DataFrame, out: str) -> None:
    tagged = tagged.persist()
    try:
        only_loaded(tagged).write.mode("overwrite").parquet(loaded_path(out, name))
        only_rejected(tagged).write.mode("overwrite").parquet(quarantine_path(out, name))
        load_counts(name, tagged).write.mode("overwrite").parquet(f"{out}/load_counts/{name}")
    finally:
        tagged.unpersist()


def _write_sessions(spark: SparkSession, raw: DataFrame, out: str) -> None:
    """Loaded and rejected sessions, each from a pass of its own over the raw rows.

    Copies of a session are equal, so rows are checked before copies meet: the pass for the quarantine
    groups rejected rows only, and the tagged table needs no storage in between.
    """
    name = SESSIONS.name
    tagged = tag_sessions(raw)
    only_loaded(tagged).write.mode("overwrite").parquet(loaded_path(out, name))
    only_rejected(tagged).write.mode("overwrite").parquet(quarantine_path(out, name))
    read = raw.count()
    loaded, rejected = (spark.read.schema(SESSIONS.schema).parquet(path(out, name)).count()
                        for path in (loaded_path, quarantine_path))
    counts = {"rows_read": read, "rows_loaded": loaded, "rows_rejected": rejected, "rows_superseded": read - loaded - rejected}
    spark.range(1).select(F.lit(name).alias("table_name"), *[F.lit(n).cast("long").alias(c) for c, n in counts.items()]) \
        .coalesce(1).write.mode("overwrite").parquet(f"{out}/load_counts/{name}")


def load_raw_tables(spark: SparkSession, raw_root: str, out: str) -> DataFrame:
    """Validate the four raw tables into ``out``: loaded tables, a quarantine with each
    rejected row's reason, and per-table counts (returned). A rerun overwrites,
    so loaded tables are replaced, never doubled."""
    configure(spark)
    raw = read_all_raw(spark, raw_root)

    def sellers_and_listings() -> None:
        _write_tagged(spark, "sellers", tag_sellers(raw["sellers"]), out)
        # Listings are checked against the sellers just loaded, read back from storage.
        sellers = spark.read.parquet(loaded_path(out, "sellers"))
        _write_tagged(spark, "product_listings", tag_listings(raw["product_listings"], sellers), out)

    _side_by_side(spark, [lambda: _write_sessions(spark, raw["app_sessions"], out),
                          lambda: _write_tagged(spark, "purchases", tag_purchases(raw["purchases"]), out),
                          sellers_and_listings])
    return spark.read.parquet(*[f"{out}/load_counts/{n}" for n in LOADED_TABLE_NAMES]) \
        .select("table_name", "rows_read", "rows_loaded", "rows_rejected", "rows_superseded")


def store_tables(spark: SparkSession, loaded: Loaded, database: str,
                 location: str | None = None) -> DataFrame:
    """Create ``database`` and the four tables with the declared schemas if absent,
    append the loaded rows, and return the row counts read back from the catalog."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")
    frames = {"sellers": loaded.sellers, "product_listings": loaded.listings,
              "app_sessions": loaded.sessions, "purchases": loaded.purchases}
    for name, df in frames.items():
        spec = RAW_TABLES[name]
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({spec.ddl()}) USING parquet")
        df.select(*spec.columns).write.insertInto(f"{database}.{name}")
    parts = [spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in LOADED_TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reports that add up purchases or sessions by no other columns than these.
BY_DAY_AND_CATEGORY = ("category_gmv_share", "monthly_revenue", "monthly_growth", "weekly_revenue",
                       "category_monthly_revenue", "category_returns", "monthly_returns")
BY_SELLER_AND_MONTH = ("top_sellers", "seller_tier_comparison", "seller_country_kpis", "low_performing_sellers",
                       "seller_return_impact", "seller_country_rank", "seller_cumulative_gmv", "seller_percentile_tiers")
BY_DEVICE_AND_COUNTRY = ("device_engagement", "country_bounce")


def with_totals(tables: Loaded) -> dict[str, Loaded]:
    """The tables for each report above: totals, added up once for all of them, in the place of purchases or sessions."""
    monthly = tables.purchases.withColumn("txn_date", F.trunc("txn_date", "month"))
    totals = [lambda: {"purchases": computed_once(purchase_totals(tables.purchases, "txn_date", "category"))},
              lambda: {"purchases": computed_once(purchase_totals(monthly, "seller_id", "txn_date"))},
              lambda: {"sessions": computed_once(session_measures(tables.sessions, "device", "country"))}]
    made = _side_by_side(tables.purchases.sparkSession, totals)
    reports = (BY_DAY_AND_CATEGORY, BY_SELLER_AND_MONTH, BY_DEVICE_AND_COUNTRY)
    return {name: replace(tables, **summed) for names, summed in zip(reports, made, strict=True) for name in names}


def nightly_report_run(spark: SparkSession, raw_root: str, out: str) -> DataFrame:
    """Load, check, and write every report to ``out/reports/<name>``.

    Each run marks its finished steps in a folder of its own, so a run that was stopped
    midway goes on where it stopped. Once a run has finished, the next one starts afresh and
    replaces all output.
    """
    from marketdeck.plans.reports import REPORTS

    configure(spark)
    fs = _FileSystem(spark)
    run = 0
    while fs.exists(f"{out}/_runs/{run}/finished"):
        run += 1

    def once(step: str, work) -> None:
        if not fs.exists(f"{out}/_runs/{run}/{step}"):
            work()
            fs.touch(f"{out}/_runs/{run}/{step}")

    once("loaded", lambda: load_raw_tables(spark, raw_root, out))
    tables = read_loaded(spark, out)
    summed = with_totals(tables)
    # Both scorecards ask for this plan, a row per seller. Spark keeps the rows for the second.
    sides = seller_sides(tables.sellers, tables.listings, tables.sessions, tables.purchases).persist()

    def check_quality() -> None:
        once("quality", lambda: data_quality_report(read_all_raw(spark, raw_root)).write.mode("overwrite")
             .parquet(f"{out}/data_quality_report"))

    def write_report(name: str) -> None:
        once(name, lambda: REPORTS[name](summed.get(name, tables)).write.mode("overwrite").parquet(f"{out}/reports/{name}"))

    try:
        _side_by_side(spark, [check_quality, *[partial(write_report, name) for name in REPORTS]])
    finally:
        sides.unpersist()
    fs.touch(f"{out}/_runs/{run}/finished")
    parts = [spark.read.parquet(f"{out}/reports/{n}").agg(F.count(F.lit(1)).alias("rows_written"))
             .select(F.lit(n).alias("report_name"), "rows_written") for n in REPORTS]
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


class _FileSystem:
    """Marker files on the job's storage, through Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def touch(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.create(p, True).close()
