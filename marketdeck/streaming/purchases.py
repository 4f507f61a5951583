"""Streaming jobs over the purchase feed: first-arrival forwarding, late-row side
output and daily category figures.

Lateness follows arrival order exactly: a row is late when its txn_date is more
than ``grace_days`` before the greatest txn_date among rows that arrived
strictly earlier. Within a batch that running maximum is computed per segment of
arrival time, plus a prefix maximum over the segments (one small row each); across
batches it is carried in a one-row-per-batch control log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketdeck.functions.measures import money_sum
from marketdeck.schemas import PURCHASES
from marketdeck.streaming.microbatch import (add_to_result, file_stream, read_batches, read_result, run_stream,
                                             write_batch)

FORWARD_COLUMNS = ["transaction_id", "seller_id", "listing_id", "user_id", "txn_date", "gmv_eur",
                   "is_returned", "ingested_at"]
LATE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("txn_date", T.DateType()),
    T.StructField("ingested_at", T.TimestampType()), T.StructField("watermark_date", T.DateType()),
    T.StructField("days_late", T.IntegerType())])
# Of each batch: its last arrival time, and the greatest txn_date before and at that time.
CONTROL_SCHEMA = T.StructType([
    T.StructField("last_at", T.LongType()), T.StructField("before_last", T.DateType()),
    T.StructField("at_last", T.DateType())])
KEY_SCHEMA = T.StructType([T.StructField("transaction_id", T.StringType())])


SEGMENTS = 512  # stretches of arrival time into which a batch is cut, however short it is


def mark_late(df: DataFrame, carried=None, grace_days: int = 7) -> DataFrame:
    """Add ``_earlier_max`` (greatest txn_date among strictly earlier arrivals, including those
    of earlier batches in ``carried``) and ``_late``. NULL dates never count."""
    df = df.withColumn("_t", F.unix_micros("ingested_at"))
    first, last = df.agg(F.min("_t"), F.max("_t")).first()
    width = ((last or 0) - (first or 0)) // SEGMENTS + 1
    df = df.withColumn("_part", F.floor((F.col("_t") - (first or 0)) / width))
    # One row per segment: the prefix maximum runs over a small table.
    before_parts = df.groupBy("_part").agg(F.max("txn_date").alias("_pmax")).select(
        "_part", F.max("_pmax").over(Window.orderBy("_part")
                                     .rowsBetween(Window.unboundedPreceding, -1)).alias("_pmax"))
    in_part = Window.partitionBy("_part").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_imax", F.max("txn_date").over(in_part)) \
        .join(before_parts, "_part")
    parts = [F.col("_pmax"), F.col("_imax")]
    if carried is not None and carried["last_at"] is not None:
        parts.append(F.when(F.col("_t") > carried["last_at"], F.lit(carried["upto"]).cast("date"))
                     .otherwise(F.lit(carried["before"]).cast("date")))
    earlier = F.greatest(*parts)
    late = F.col("txn_date").isNotNull() & (F.datediff(earlier, F.col("txn_date")) > grace_days)
    return (df.withColumn("_earlier_max", earlier).withColumn("_late", F.coalesce(late, F.lit(False)))
              .drop("_part", "_t", "_imax", "_pmax"))


def late_rows(marked: DataFrame, grace_days: int = 7) -> DataFrame:
    wm = F.date_sub("_earlier_max", grace_days)
    return marked.where("_late").select(
        "transaction_id", "txn_date", "ingested_at", wm.alias("watermark_date"),
        F.datediff(wm, F.col("txn_date")).alias("days_late"))


def first_arrivals(batch: DataFrame) -> DataFrame:
    """The earliest-arriving row of each non-NULL transaction_id in a batch.

    The least struct led by ingested_at is the first arrival (rows equal in
    key and arrival time are copies). As a grouped aggregate it combines
    map-side, so repeated deliveries of one key collapse before the shuffle.
    """
    others = [c for c in batch.columns if c not in ("transaction_id", "ingested_at")]
    first = (batch.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
             .agg(F.min(F.struct("ingested_at", *others)).alias("_first")))
    return first.select(*[F.col(c) if c == "transaction_id" else F.col(f"_first.{c}").alias(c)
                          for c in batch.columns])


def _carried(spark: SparkSession, control: str, batch_id: int):
    """The last arrival time of earlier batches, with the greatest txn_date before and up to it.

    A row that arrives at that very time, in a later batch, is compared with the rows before it."""
    log = read_batches(spark, control, CONTROL_SCHEMA, before=batch_id)
    last = log.agg(F.max("last_at").alias("last_at"))
    before = F.when(F.col("last_at") == F.col("_last"), F.col("before_last")) \
        .otherwise(F.greatest("before_last", "at_last"))
    return log.crossJoin(F.broadcast(last.withColumnRenamed("last_at", "_last"))).agg(
        F.max("_last").alias("last_at"), F.max(before).alias("before"),
        F.max(F.greatest("before_last", "at_last")).alias("upto")).first()


def _control_row(batch: DataFrame) -> DataFrame:
    times = batch.groupBy(F.unix_micros("ingested_at").alias("t")).agg(F.max("txn_date").alias("d"))
    last = times.agg(F.max("t").alias("last_at"))
    return times.join(F.broadcast(last)).agg(
        F.max("last_at").alias("last_at"), F.max(F.when(F.col("t") < F.col("last_at"), F.col("d"))).alias("before_last"),
        F.max(F.when(F.col("t") == F.col("last_at"), F.col("d"))).alias("at_last"))


def _new_keys(spark: SparkSession, first: DataFrame, seen: str, batch_id: int) -> DataFrame:
    earlier = read_batches(spark, seen, KEY_SCHEMA, before=batch_id)
    return first.join(earlier, "transaction_id", "left_anti")


def stream_purchase_dedup(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Forward each transaction once, with the values of its first arrival.

    The stream's state holds the first arrival of every key and the times of the first and the last
    batch that had it. A key is new where both are the present batch, so a batch looks up its own
    keys only, and nothing that was forwarded is read again.
    """
    others = [c for c in FORWARD_COLUMNS if c not in ("transaction_id", "ingested_at")]
    # The time of a batch is kept in the checkpoint, so a repeated batch has the same one.
    first = file_stream(spark, landing, PURCHASES.schema).where("transaction_id IS NOT NULL") \
        .withColumn("batch", F.current_timestamp()).groupBy("transaction_id") \
        .agg(F.min(F.struct("ingested_at", *others)).alias("first"), F.min("batch").alias("since"), F.max("batch").alias("upto"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.where("since = upto").select("transaction_id", "first.*").select(*FORWARD_COLUMNS)
        write_batch(new, f"{out}/forwarded", batch_id)

    run_stream(spark, first, handle, f"{out}/_checkpoint", mode="update")
    return read_batches(spark, f"{out}/forwarded",
                        T.StructType([PURCHASES.schema[c] for c in FORWARD_COLUMNS]))


def stream_late_purchases(spark: SparkSession, landing: str, out: str, grace_days: int = 7) -> DataFrame:
    """Side output of purchase rows too late for the daily figures."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        carried = _carried(spark, f"{out}/control", batch_id)
        marked = mark_late(batch, carried, grace_days).persist()
        write_batch(late_rows(marked, grace_days), f"{out}/late", batch_id)
        write_batch(_control_row(batch), f"{out}/control", batch_id)
        marked.unpersist()

    run_stream(spark, file_stream(spark, landing, PURCHASES.schema), handle, f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/late", LATE_SCHEMA)


DAILY_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()), T.StructField("txn_date", T.DateType()),
    T.StructField("orders", T.LongType()), T.StructField("gmv_eur", T.DecimalType(22, 2))])


def stream_category_daily_gmv(spark: SparkSession, landing: str, out: str,
                              grace_days: int = 7) -> DataFrame:
    """Daily orders and GMV per category as purchases arrive; each transaction counts
    once at its first arrival, and late rows go to a side output. Each batch updates the result table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        carried = _carried(spark, f"{out}/control", batch_id)
        marked = mark_late(batch, carried, grace_days).persist()
        write_batch(late_rows(marked, grace_days), f"{out}/late", batch_id)
        first = _new_keys(spark, first_arrivals(marked), f"{out}/seen", batch_id).persist()
        write_batch(first.select("transaction_id"), f"{out}/seen", batch_id)
        counted = first.where(~F.col("_late") & F.col("txn_date").isNotNull()
                              & F.col("category").isNotNull() & F.col("gmv_eur").isNotNull())
        inc = counted.groupBy("category", "txn_date").agg(
            F.count(F.lit(1)).alias("orders"), money_sum("gmv_eur").alias("gmv_eur"))
        add_to_result(inc, f"{out}/daily", batch_id, ["category", "txn_date"], DAILY_SCHEMA)
        write_batch(_control_row(batch), f"{out}/control", batch_id)
        first.unpersist()
        marked.unpersist()

    run_stream(spark, file_stream(spark, landing, PURCHASES.schema), handle, f"{out}/_checkpoint")
    return read_result(spark, f"{out}/daily", DAILY_SCHEMA)


def late_purchases(purchases: DataFrame, grace_days: int = 7) -> DataFrame:
    """The late rows of a whole table at once (the same rule as the stream)."""
    return late_rows(mark_late(purchases, None, grace_days), grace_days)


def category_daily_gmv(purchases: DataFrame, grace_days: int = 7) -> DataFrame:
    """The daily category figures of a whole table at once (the same rule as the stream)."""
    first = first_arrivals(mark_late(purchases, None, grace_days))
    counted = first.where(~F.col("_late") & F.col("txn_date").isNotNull()
                          & F.col("category").isNotNull() & F.col("gmv_eur").isNotNull())
    return counted.groupBy("category", "txn_date").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("gmv_eur").alias("gmv_eur"))
