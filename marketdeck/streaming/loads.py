"""Incremental, restart-safe loading of arriving rows into the loaded tables, and the
streaming jobs built on them.

* Purchases: each batch appends the newest copy of each of its keys, with its
  reject reason, in its own folder; the current table is the copy with the
  latest ingested_at per transaction_id, chosen by a grouped aggregate when
  read. Keeping the latest copy is idempotent, so replaying a batch (or part
  of one) gives the same table.
* Sessions: partitioned by the batch that stored them, then by session_date;
  each batch adds only sessions no earlier batch stored, so late rows land in
  their own date, repeated deliveries collapse, and stored rows are never
  rewritten.
* Listing changes: per-listing winners for each field, merged by the
  idempotent max rule of the change feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketdeck.operators.listing_feed import (STATE_COLUMNS, apply_state, reduce_state,
                                               updates_as_state)
from marketdeck.operators.loading import latest_purchase_versions
from marketdeck.operators.validation import load_reason
from marketdeck.schemas import LISTING_UPDATES, PURCHASES, SESSIONS
from marketdeck.streaming.microbatch import (BATCH, file_stream, path_exists, read_batches,
                                             run_stream, write_batch)


def _touched(df: DataFrame, col: str) -> list:
    # At most one value per stored date partition.
    return [r[0] for r in df.select(col).distinct().collect()]


_TAGGED_PURCHASES = T.StructType(PURCHASES.schema.fields
                                 + [T.StructField("reject_reason", T.StringType())])


def merge_purchase_batch(spark: SparkSession, batch: DataFrame, table: str, quarantine: str,
                         batch_id: int) -> None:
    """Add one batch's newest copy of each transaction to the purchase version table.

    The table keeps valid versions, one folder per batch. Copies that break a
    rule and rows without a key go to the quarantine with their reason.
    ``current_purchases`` picks the latest version of every key from both
    when the table is read, so a later invalid copy removes an earlier one. A batch writes only its own rows and a
    replayed batch overwrites exactly its own folder, so restarts neither
    lose nor double rows and stored versions are never rewritten.
    """
    keyless = batch.where(F.col("transaction_id").isNull()).select(*PURCHASES.columns)
    latest = latest_purchase_versions(batch.select(*PURCHASES.columns)).drop("versions")
    tagged = latest.unionByName(keyless).withColumn("reject_reason", load_reason(PURCHASES, False))
    write_batch(tagged.where("reject_reason IS NOT NULL"), quarantine, batch_id)
    write_batch(tagged.where("reject_reason IS NULL"), table, batch_id)


def current_purchases(spark: SparkSession, table: str, quarantine: str) -> DataFrame:
    """The latest version of every transaction, with its reject reason."""
    versions = read_batches(spark, table, _TAGGED_PURCHASES) \
        .unionByName(read_batches(spark, quarantine, _TAGGED_PURCHASES))
    return latest_purchase_versions(versions).drop("versions")


def loaded_purchases(spark: SparkSession, table: str, quarantine: str) -> DataFrame:
    return (current_purchases(spark, table, quarantine).where(F.col("reject_reason").isNull())
            .select(*PURCHASES.columns))


def incremental_purchase_load(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Load arriving purchase batches into ``out/purchases``; rejected rows go to the quarantine."""
    table, quarantine = f"{out}/purchases", f"{out}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_purchase_batch(spark, batch, table, quarantine, batch_id)

    run_stream(spark, file_stream(spark, landing, PURCHASES.schema), handle, f"{out}/_checkpoint")
    return loaded_purchases(spark, table, quarantine)


_STORED_SESSIONS = T.StructType(SESSIONS.schema.fields + [T.StructField(BATCH, T.LongType())])


def merge_session_batch(spark: SparkSession, batch: DataFrame, table: str, quarantine: str,
                        batch_id: int) -> None:
    """Add one batch of raw session rows to the sessions table.

    Valid rows whose session_id no earlier batch stored are written under
    ``batch_id=<id>/session_date=<day>``. Only the session_id column of the touched dates is read and
    nothing stored is rewritten; a replayed batch overwrites exactly its own folder, so restarts
    neither lose nor double rows. Rows are gathered by date first, so a date gets one file, or a few
    where it is large.
    """
    tagged = batch.distinct().withColumn("reject_reason", load_reason(SESSIONS, False))
    tagged = tagged.checkpoint(eager=True)
    write_batch(tagged.where(F.col("reject_reason").isNotNull()), quarantine, batch_id)
    new = tagged.where(F.col("reject_reason").isNull()).select(*SESSIONS.columns)
    if batch_id and path_exists(spark, table):
        stored = spark.read.schema(_STORED_SESSIONS).parquet(table) \
            .where((F.col(BATCH) < batch_id) & F.col("session_date").isin(_touched(new, "session_date"))).select("session_id")
        new = new.join(stored, "session_id", "left_anti")
    new.hint("rebalance", "session_date").write.mode("overwrite").partitionBy("session_date").parquet(f"{table}/{BATCH}={batch_id}")


def loaded_sessions(spark: SparkSession, table: str) -> DataFrame:
    """All stored sessions; none before the first batch."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], SESSIONS.schema)
    return spark.read.schema(_STORED_SESSIONS).parquet(table).select(*SESSIONS.columns)


def incremental_session_load(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Load arriving session batches into ``out/app_sessions``, partitioned by session_date."""
    table, quarantine = f"{out}/app_sessions", f"{out}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_session_batch(spark, batch, table, quarantine, batch_id)

    run_stream(spark, file_stream(spark, landing, SESSIONS.schema), handle, f"{out}/_checkpoint")
    return loaded_sessions(spark, table)


_ORDER = T.StructType([T.StructField("t", T.TimestampType()), T.StructField("u", T.LongType())])
_STATE_SCHEMA = T.StructType([
    T.StructField("listing_id", T.StringType()),
    T.StructField("price_eur", T.DecimalType(10, 2)), T.StructField("price_eur_at", _ORDER),
    T.StructField("stock_qty", T.IntegerType()), T.StructField("stock_qty_at", _ORDER),
    T.StructField("is_active", T.ByteType()), T.StructField("is_active_at", _ORDER),
    T.StructField("last_updated_at", T.TimestampType())])


def merge_listing_batch(listings: DataFrame, changes: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Merge one batch of changes into the listings table under ``out``; returns the table.

    Each batch writes a new version of the change state (per listing and field, the latest
    setter) from the version before it, and of the listings table. Changes of listings that
    are not loaded yet stay in the state until they are. A replayed batch writes the same
    versions again.
    """
    spark = listings.sparkSession
    state = updates_as_state(changes)
    if batch_id:
        earlier = spark.read.schema(_STATE_SCHEMA).parquet(f"{out}/state/{BATCH}={batch_id - 1}")
        state = earlier.select(*STATE_COLUMNS).unionByName(state)
    write_batch(reduce_state(state), f"{out}/state", batch_id)
    merged = apply_state(listings, spark.read.schema(_STATE_SCHEMA).parquet(f"{out}/state/{BATCH}={batch_id}"))
    write_batch(merged, f"{out}/listings", batch_id)
    return spark.read.schema(merged.schema).parquet(f"{out}/listings/{BATCH}={batch_id}")


def stream_listing_updates_merge(spark: SparkSession, listings: DataFrame, landing: str,
                                 out: str) -> DataFrame:
    """Merge the listing change feed, batch by batch, into the stored listings table.

    The merge keeps maxima, so the order of batches, replays and restarts don't change it.
    Returns the loaded listings with every change that has arrived.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_listing_batch(listings, batch, out, batch_id)

    run_stream(spark, file_stream(spark, landing, LISTING_UPDATES.schema), handle, f"{out}/_checkpoint")
    last = 0
    while path_exists(spark, f"{out}/state/{BATCH}={last + 1}"):
        last += 1
    if not path_exists(spark, f"{out}/state/{BATCH}={last}"):
        return apply_state(listings, spark.createDataFrame([], _STATE_SCHEMA))
    return apply_state(listings, spark.read.schema(_STATE_SCHEMA).parquet(f"{out}/state/{BATCH}={last}"))
