"""Streaming daily session figures per device from the app session feed.

Repeated sessions are identical copies, so Structured Streaming's own keyed
deduplication (state store) is exact here whichever copy it keeps; the daily
aggregate runs in update mode, and every batch puts the groups it changed into the
result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketdeck.schemas import SESSIONS
from marketdeck.streaming.microbatch import file_stream, read_result, replace_in_result, run_stream

DEVICE_DAY_SCHEMA = T.StructType([
    T.StructField("device", T.StringType()), T.StructField("session_date", T.DateType()),
    T.StructField("sessions", T.LongType()), T.StructField("bounced_sessions", T.LongType()),
    T.StructField("page_views", T.LongType())])


def device_day_figures(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("device", "session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("bounced") == 1, 1)).alias("bounced_sessions"),
        F.sum(F.col("page_views").cast("long")).alias("page_views"))


def stream_device_sessions(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Upsert daily per-device session, bounce and page-view counts as sessions arrive."""
    src = file_stream(spark, landing, SESSIONS.schema).dropDuplicates(["session_id"])
    agg = device_day_figures(src)

    def handle(batch: DataFrame, batch_id: int) -> None:
        replace_in_result(batch, f"{out}/days", batch_id, ["device", "session_date"], DEVICE_DAY_SCHEMA)

    run_stream(spark, agg, handle, f"{out}/_checkpoint", mode="update")
    return read_result(spark, f"{out}/days", DEVICE_DAY_SCHEMA)
