"""The payout ledger: what each seller is credited and debited per month, paid once and never changed.

A purchase is worth its value to its seller while it is loaded and not returned. A month pays the
change of that worth between its first and its last instant, so a return that is reported later is
taken back in the month of the report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketdeck.functions.measures import MONEY_SUM, money_sum, month
from marketdeck.operators.validation import load_reason
from marketdeck.plans.month_close import monthly_versions
from marketdeck.schemas import PURCHASES
from marketdeck.streaming.microbatch import finished_batches, read_batches, write_batch

LEDGER = T.StructType([
    PURCHASES.schema["seller_id"], T.StructField("month", T.StringType()),
    T.StructField("credited_purchases", T.LongType()), T.StructField("credited_eur", MONEY_SUM),
    T.StructField("debited_purchases", T.LongType()), T.StructField("debited_eur", MONEY_SUM),
    T.StructField("payout_eur", MONEY_SUM), T.StructField("balance_eur", MONEY_SUM)])


def month_changes(raw: DataFrame) -> DataFrame:
    """Per seller and month of arrival, the purchases that gained and lost worth, and how much."""
    counts = load_reason(PURCHASES, False).isNull() & (F.col("is_returned") != 1)
    in_time = Window.partitionBy("transaction_id").orderBy("arrived")
    now = F.when(counts, F.struct("seller_id", "gmv_eur"))
    worth = monthly_versions(raw).select("transaction_id", "arrived", now.alias("now")).withColumn("before", F.lag("now").over(in_time))
    side = lambda copy, sign: F.struct(F.col(f"{copy}.seller_id").alias("seller_id"), (F.col(f"{copy}.gmv_eur") * sign).cast(MONEY_SUM).alias("change"))
    same = F.struct(F.col("now.seller_id").alias("seller_id"), (F.col("now.gmv_eur") - F.col("before.gmv_eur")).cast(MONEY_SUM).alias("change"))
    sides = F.when(F.col("now.seller_id") == F.col("before.seller_id"), F.array(same)).otherwise(F.array(side("before", -1), side("now", 1)))
    changes = worth.select("arrived", F.explode(sides).alias("side")).select("arrived", "side.*").where("change <> 0")
    total = lambda when: F.coalesce(money_sum(F.when(when, F.col("change"))), F.lit(0).cast(MONEY_SUM))
    gain, loss = F.col("change") > 0, F.col("change") < 0
    return changes.groupBy("seller_id", month("arrived").alias("month")).agg(
        F.count(F.when(gain, 1)).alias("credited_purchases"), total(gain).alias("credited_eur"),
        F.count(F.when(loss, 1)).alias("debited_purchases"), total(loss).alias("debited_eur"), money_sum("change").alias("payout_eur"))


def pay_sellers(raw: DataFrame, folder: str, today: dt.date | None = None) -> DataFrame:
    """Add the months that have ended since the last run to the ledger in ``folder``, and return all of it.

    ``raw`` has all purchase rows that have arrived. Each run stores its months in a folder of their
    own, named by the last of them. A run that stopped midway left that folder unfinished, and the next
    one writes it again; finished folders are never touched.
    """
    spark = raw.sparkSession
    last_day = (today or dt.datetime.now(dt.timezone.utc).date()).replace(day=1) - dt.timedelta(days=1)
    upto, paid = last_day.year * 100 + last_day.month, max(finished_batches(spark, folder), default=0)
    if upto > paid:
        number = F.replace("month", F.lit("-"), F.lit("")).cast("int")
        new = month_changes(raw).where((number > paid) & (number <= upto))
        opening = read_batches(spark, folder, LEDGER, before=paid + 1).groupBy("seller_id").agg(F.max_by("balance_eur", "month").alias("opening"))
        months = Window.partitionBy("seller_id").orderBy("month")
        balance = F.coalesce("opening", F.lit(0)) + F.sum("payout_eur").over(months)
        write_batch(new.join(opening, "seller_id", "left").withColumn("balance_eur", balance.cast(MONEY_SUM)).select(LEDGER.names), folder, upto)
    return read_batches(spark, folder, LEDGER)


SELLER_PAYOUTS_SQL = """
months AS (SELECT DISTINCT CAST(date_trunc('month', ingested_at) AS DATE) AS first_day FROM purchases),
known AS (
  SELECT m.first_day, p.*, row_number() OVER (PARTITION BY m.first_day, transaction_id ORDER BY ingested_at DESC) AS place
  FROM months m JOIN purchases p ON p.ingested_at < m.first_day + INTERVAL 1 MONTH AND p.transaction_id IS NOT NULL
),
worth AS (
  SELECT first_day, transaction_id, seller_id, gmv_eur FROM known
  WHERE place = 1 AND is_returned <> 1
    AND (seller_id || listing_id || user_id || country || device || category || CAST(txn_date AS VARCHAR) || CAST(quantity AS VARCHAR)
         || CAST(unit_price_eur AS VARCHAR) || CAST(gmv_eur AS VARCHAR)) IS NOT NULL
    AND greatest(length(transaction_id), length(seller_id), length(listing_id), length(user_id), length(device), coalesce(length(session_id), 0)) <= 10
    AND length(country) <= 2 AND length(category) <= 30
),
sides AS (
  SELECT first_day, transaction_id, seller_id, gmv_eur AS change FROM worth
  UNION ALL SELECT (SELECT min(m.first_day) FROM months m WHERE m.first_day > w.first_day), transaction_id, seller_id, -gmv_eur FROM worth w
),
changes AS (SELECT first_day, transaction_id, seller_id, sum(change) AS change FROM sides WHERE first_day IS NOT NULL GROUP BY ALL HAVING sum(change) <> 0),
ledger AS (
  SELECT seller_id, first_day, count(*) FILTER (WHERE change > 0) AS credits, coalesce(sum(change) FILTER (WHERE change > 0), 0) AS credited,
         count(*) FILTER (WHERE change < 0) AS debits, coalesce(sum(change) FILTER (WHERE change < 0), 0) AS debited, sum(change) AS payout
  FROM changes GROUP BY 1, 2
)
SELECT seller_id, strftime(first_day, '%Y-%m') AS month, credits AS credited_purchases, CAST(credited AS DECIMAL(22,2)) AS credited_eur,
       debits AS debited_purchases, CAST(debited AS DECIMAL(22,2)) AS debited_eur, CAST(payout AS DECIMAL(22,2)) AS payout_eur,
       CAST(sum(payout) OVER (PARTITION BY seller_id ORDER BY first_day) AS DECIMAL(22,2)) AS balance_eur
FROM ledger
"""
