"""Conversion of app sessions, kept up to date while sessions and purchases arrive.

The first stream keeps the copies of every transaction as its state. It passes on what a new copy adds
to a session, and takes back what the copy before it added, also when the purchase now names another
session or none. The second stream joins these changes with the sessions: its state holds a session
and the changes of its purchases, so either side may come first. Their sums per device update the
result table.

The state is checkpointed, with a small row for every copy that arrives. It isn't dropped after a time,
because corrections may come at any time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketdeck.functions.measures import MONEY_SUM, money_sum, pct
from marketdeck.operators.validation import load_reason
from marketdeck.schemas import PURCHASES, SESSIONS
from marketdeck.streaming.microbatch import add_to_result, file_stream, read_result, run_stream, write_batch

CHANGES = T.StructType([PURCHASES.schema["session_id"], PURCHASES.schema["transaction_id"],
                        T.StructField("orders", T.LongType()), T.StructField("gmv_eur", MONEY_SUM)])
DEVICE_TOTALS = T.StructType([
    T.StructField("device", T.StringType()), T.StructField("sessions", T.LongType()), T.StructField("converting", T.LongType()),
    T.StructField("orders", T.LongType()), T.StructField("gmv_eur", MONEY_SUM)])


def rows_so_far(stream: DataFrame, key: str) -> DataFrame:
    """Per key, its different rows with the time of their batch, as streaming state: ``rows`` and ``upto``, the latest time.

    The time of a batch is kept in the checkpoint, so a repeated batch has the same one.
    """
    timed = stream.withColumn("batch", F.current_timestamp())
    return timed.groupBy(key).agg(F.collect_set(F.struct(*[c for c in timed.columns if c != key])).alias("rows"), F.max("batch").alias("upto"))


def rows_before() -> Column:
    return F.filter("rows", lambda r: r["batch"] < F.col("upto"))


def purchase_changes(transactions: DataFrame) -> DataFrame:
    """What the latest batch added to sessions and took from them."""
    latest = lambda rows: F.array_max(F.transform(rows, lambda r: F.struct(r["ingested_at"], r["session_id"], r["gmv_eur"])))
    both = transactions.select("transaction_id", latest(rows_before()).alias("old"), latest(F.col("rows")).alias("new"))
    effect = lambda copy, sign: F.struct(F.col(f"{copy}.session_id").alias("session_id"), F.lit(sign).cast("long").alias("orders"),
                                         (F.col(f"{copy}.gmv_eur") * sign).cast(MONEY_SUM).alias("gmv_eur"))
    changed = ~(F.col("old.session_id").eqNullSafe(F.col("new.session_id")) & F.col("old.gmv_eur").eqNullSafe(F.col("new.gmv_eur")))
    return both.where(changed).select("transaction_id", F.explode(F.array(effect("old", -1), effect("new", 1))).alias("effect")) \
        .select("transaction_id", "effect.*").where("session_id IS NOT NULL").select(CHANGES.names)


def device_changes(sessions: DataFrame) -> DataFrame:
    """How the latest batch changed the totals of each device. Purchases wait until their session is there."""
    def totals(rows: Column) -> Column:
        add = lambda field, zero: F.aggregate(rows, zero, lambda total, r: (total + F.coalesce(r[field], zero)).cast(CHANGES[field].dataType))
        return F.struct(F.array_max(F.transform(rows, lambda r: r["device"])).alias("device"),
                        add("orders", F.lit(0).cast("long")).alias("orders"), add("gmv_eur", F.lit(0).cast(MONEY_SUM)).alias("gmv_eur"))

    both = sessions.select(F.explode(F.array(F.struct(F.lit(-1).alias("sign"), totals(rows_before()).alias("of")),
                                             F.struct(F.lit(1).alias("sign"), totals(F.col("rows")).alias("of")))).alias("side"))
    return both.select("side.sign", "side.of.*").where("device IS NOT NULL").groupBy("device").agg(
        F.sum("sign").alias("sessions"), F.sum(F.when(F.col("orders") > 0, F.col("sign")).otherwise(0)).alias("converting"),
        F.sum(F.col("orders") * F.col("sign")).alias("orders"), money_sum(F.col("gmv_eur") * F.col("sign")).alias("gmv_eur"))


def stream_session_conversion(spark: SparkSession, session_landing: str, purchase_landing: str, out: str) -> DataFrame:
    """Sessions, sessions with a purchase, conversion rate and GMV per device, from both feeds.

    Rows count under the loading rules: a transaction by its latest copy, a session once, and only
    with all required columns. Call it again when more files have landed.
    """
    valid = load_reason(PURCHASES, False).isNull()
    copies = file_stream(spark, purchase_landing, PURCHASES.schema).where("transaction_id IS NOT NULL").select(
        "transaction_id", "ingested_at", *[F.when(valid, F.col(c)).alias(c) for c in ("session_id", "gmv_eur")])
    # The second stream starts when the first has ended without an error, so it never sees a batch that will be repeated.
    run_stream(spark, rows_so_far(copies, "transaction_id"),
               lambda batch, batch_id: write_batch(purchase_changes(batch), f"{out}/changes", batch_id),
               f"{out}/_purchases_checkpoint", mode="update")

    spark.createDataFrame([], CHANGES).write.mode("ignore").parquet(f"{out}/changes")
    bought = spark.readStream.schema(CHANGES).option("recursiveFileLookup", True).parquet(f"{out}/changes")
    visits = file_stream(spark, session_landing, SESSIONS.schema).where(load_reason(SESSIONS, False).isNull())
    both = visits.select("session_id", "device").unionByName(bought, allowMissingColumns=True)
    run_stream(spark, rows_so_far(both, "session_id"),
               lambda batch, batch_id: add_to_result(device_changes(batch), f"{out}/devices", batch_id, ["device"], DEVICE_TOTALS),
               f"{out}/_checkpoint", mode="update")
    return read_result(spark, f"{out}/devices", DEVICE_TOTALS).select(
        "device", F.col("sessions").alias("total_sessions"), F.col("converting").alias("converting_sessions"),
        pct("converting", "sessions").alias("conversion_rate_pct"), F.when(F.col("orders") > 0, F.col("gmv_eur")).alias("total_gmv_eur"))
