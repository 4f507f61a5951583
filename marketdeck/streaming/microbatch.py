"""Micro-batch plumbing shared by the streaming and incremental jobs.

Every job consumes a Structured Streaming file source with ``foreachBatch``
and a checkpoint. Each batch writes only outputs keyed by its batch id or
merges with an idempotent rule, so when a batch is replayed after a failure
it rewrites exactly what it wrote before: restarts neither lose nor double rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketdeck.session import shared_root

BATCH = "batch_id"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows under ``root/batch_id=<id>``, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{root}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """All rows written by earlier batches (``batch_id < before``), or none yet."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])) \
        .option("basePath", root).parquet(root)
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    return df.drop(BATCH)


def finished_batches(spark: SparkSession, root: str) -> list[int]:
    """The batches under ``root`` that were written to their end."""
    if not path_exists(spark, root):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName() for f in files]
    return [int(n.split("=")[1]) for n in names if n.startswith(f"{BATCH}=") and path_exists(spark, f"{root}/{n}/_SUCCESS")]


def read_result(spark: SparkSession, root: str, schema: T.StructType, batch_id: int | None = None) -> DataFrame:
    """The result table under ``root`` as it was after ``batch_id``, or after the last batch; empty before the first."""
    if batch_id is None:
        batch_id = max(finished_batches(spark, root), default=None)
    if batch_id is None or batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{BATCH}={batch_id}")


def add_to_result(changes: DataFrame, root: str, batch_id: int, keys: list[str], schema: T.StructType) -> None:
    """Add the sums of one batch to the result table under ``root``.

    Every batch writes the table anew from the one before it, so readers find finished totals, and a
    repeated batch adds its rows once only. The table should be small beside the feed.
    """
    both = read_result(changes.sparkSession, root, schema, batch_id - 1).unionByName(changes)
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in schema if f.name not in keys]
    write_batch(both.groupBy(*keys).agg(*sums), root, batch_id)


def replace_in_result(rows: DataFrame, root: str, batch_id: int, keys: list[str], schema: T.StructType) -> None:
    """Put the rows of one batch in the place of those with equal keys, NULLs included, in the result table."""
    before = read_result(rows.sparkSession, root, schema, batch_id - 1)
    values = [f.name for f in schema if f.name not in keys]
    both = before.withColumn("_at", F.lit(0)).unionByName(rows.withColumn("_at", F.lit(1)))
    latest = both.groupBy(*keys).agg(F.max(F.struct("_at", *values)).alias("_latest"))
    write_batch(latest.select(*keys, *[f"_latest.{v}" for v in values]).select(schema.names), root, batch_id)


def run_stream(spark: SparkSession, source: DataFrame, handler: Callable[[DataFrame, int], None],
               checkpoint: str, mode: str = "append") -> None:
    """Run ``handler`` on every available micro-batch of ``source`` until it is drained.

    Handlers cut lineage with ``checkpoint``, so the shared checkpoint folder
    is resolved first. A source that aggregates needs the mode "update": each batch then
    has the keys that it changed.
    """
    shared_root(spark)
    q = (source.writeStream.foreachBatch(handler).outputMode(mode)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def file_stream(spark: SparkSession, landing: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A Parquet landing folder as a stream, oldest files first.

    A batch takes all files that wait, unless ``files_per_batch`` sets a limit.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)
