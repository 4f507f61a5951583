"""The monthly close: figures as they were known when a month ended, beside what is known now.

A month closes at 00:00 UTC on the first day of the next one. Its closed figures count what had
arrived by then, are stored once, and stay as they are in later runs, whatever arrives afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketdeck.functions.measures import MONEY_SUM, flag_sum, money_sum, month
from marketdeck.operators.validation import load_reason
from marketdeck.schemas import PURCHASES
from marketdeck.session import computed_once
from marketdeck.streaming.microbatch import path_exists

CLOSED = T.StructType([
    T.StructField("month", T.StringType()), T.StructField("closed_orders", T.LongType()),
    T.StructField("closed_returns", T.LongType()), T.StructField("closed_gmv_eur", MONEY_SUM)])


def monthly_versions(raw: DataFrame) -> DataFrame:
    """The last copy of each purchase to arrive in each month, with ``arrived``, the first day of that month.

    The state of a purchase can only matter at the ends of months. That leaves few rows per purchase,
    however often it was sent.
    """
    others = [c for c in PURCHASES.columns if c not in ("transaction_id", "ingested_at")]
    return raw.where("transaction_id IS NOT NULL").groupBy("transaction_id", F.trunc("ingested_at", "MM").alias("arrived")) \
        .agg(F.max(F.struct("ingested_at", *others)).alias("last")).select("transaction_id", "arrived", "last.*")


def month_figures(raw: DataFrame) -> DataFrame:
    """Per month of purchase, the figures at its close and now, from all raw rows."""
    versions = monthly_versions(raw) \
        .withColumn("replaced", F.lead("arrived").over(Window.partitionBy("transaction_id").orderBy("arrived")))
    sold = F.trunc("txn_date", "MM")
    valid = versions.where(load_reason(PURCHASES, False).isNull()) \
        .withColumn("at_close", (F.col("arrived") <= sold) & (F.col("replaced").isNull() | (F.col("replaced") > sold))) \
        .withColumn("now", F.col("replaced").isNull()).where("at_close OR now")

    def figures(name: str, when: str) -> list:
        of = lambda c: F.when(F.col(when), F.col(c))
        return [F.count(of("transaction_id")).alias(f"{name}_orders"),
                F.coalesce(flag_sum(of("is_returned")), F.lit(0)).alias(f"{name}_returns"),
                F.coalesce(money_sum(of("gmv_eur")), F.lit(0).cast(MONEY_SUM)).alias(f"{name}_gmv_eur")]

    return valid.groupBy(month("txn_date").alias("month")).agg(*figures("closed", "at_close"), *figures("current", "now"))


def close_months(raw: DataFrame, folder: str, today: dt.date | None = None) -> DataFrame:
    """Store the closed figures of months that have ended, and return them beside the current ones.

    ``raw`` has all purchase rows that have arrived, ``folder`` is where closed figures are kept from run
    to run. They are written by one task as one file, so a run that stops midway leaves all new months
    or none. A month that hasn't ended by ``today`` is not stored; its closed figures are 0.
    """
    spark = raw.sparkSession
    figures = computed_once(month_figures(raw))
    stored = spark.read.schema(CLOSED).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], CLOSED)
    ended = F.col("month") < month(F.lit(today) if today else F.current_date())
    new = figures.where(ended).join(stored, "month", "left_anti").select(CLOSED.names)
    if new.limit(1).count():
        new.coalesce(1).write.mode("append").parquet(folder)
    closed = spark.read.schema(CLOSED).parquet(folder) if path_exists(spark, folder) else stored
    both = figures.drop(*CLOSED.names[1:]).join(closed, "month", "full")
    return both.select("month", *[F.coalesce(c, F.lit(0).cast(both.schema[c].dataType)).alias(c) for c in (
        *CLOSED.names[1:], "current_orders", "current_returns", "current_gmv_eur")]) \
        .withColumn("gmv_restated_eur", (F.col("current_gmv_eur") - F.col("closed_gmv_eur")).cast("decimal(23,2)"))


MONTHLY_CLOSE_RESTATEMENT_SQL = """
months AS (SELECT DISTINCT CAST(date_trunc('month', txn_date) AS DATE) AS first_day FROM purchases WHERE txn_date IS NOT NULL),
known AS (
  SELECT m.first_day, p.*, row_number() OVER (PARTITION BY m.first_day, transaction_id ORDER BY ingested_at DESC) AS place
  FROM months m JOIN purchases p ON p.ingested_at < m.first_day + INTERVAL 1 MONTH AND p.transaction_id IS NOT NULL
),
closed AS (
  SELECT first_day, count(*) AS orders, sum(is_returned) AS returned, sum(gmv_eur) AS gmv FROM known
  WHERE place = 1 AND date_trunc('month', txn_date) = first_day
    AND (seller_id || listing_id || user_id || country || device || category || CAST(txn_date AS VARCHAR) || CAST(quantity AS VARCHAR)
         || CAST(unit_price_eur AS VARCHAR) || CAST(gmv_eur AS VARCHAR) || CAST(is_returned AS VARCHAR)) IS NOT NULL
    AND greatest(length(transaction_id), length(seller_id), length(listing_id), length(user_id), length(device), coalesce(length(session_id), 0)) <= 10
    AND length(country) <= 2 AND length(category) <= 30
  GROUP BY 1
),
now AS (
  SELECT CAST(date_trunc('month', txn_date) AS DATE) AS first_day, count(*) AS orders, sum(is_returned) AS returned, sum(gmv_eur) AS gmv
  FROM l_purchases GROUP BY 1
)
SELECT strftime(first_day, '%Y-%m') AS month, coalesce(c.orders, 0) AS closed_orders, CAST(coalesce(c.returned, 0) AS BIGINT) AS closed_returns,
       CAST(coalesce(c.gmv, 0) AS DECIMAL(22,2)) AS closed_gmv_eur, coalesce(n.orders, 0) AS current_orders,
       CAST(coalesce(n.returned, 0) AS BIGINT) AS current_returns, CAST(coalesce(n.gmv, 0) AS DECIMAL(22,2)) AS current_gmv_eur,
       CAST(coalesce(n.gmv, 0) - coalesce(c.gmv, 0) AS DECIMAL(23,2)) AS gmv_restated_eur
FROM closed c FULL JOIN now n USING (first_day)
"""
