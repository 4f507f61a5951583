"""Exact global ranks without a single-partition window.

A window with no PARTITION BY runs in one task. Here the rows are instead
range-partitioned on the sort key, each range counts its own rows, and a
prefix sum over the (at most ``partitions``) range totals gives every range
its offset. The offsets table has one row per range, so broadcasting it is
bounded by the partition count, not by the data.

Ties are handled on the table of distinct sort-key values with their
multiplicities, so a key value shared by a third of the rows collapses to one
row before any range partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketdeck.session import computed_once


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def weighted_positions(df: DataFrame, order: list[Column], weight: str | None = None,
                       partitions: int | None = None) -> DataFrame:
    """Add, for each row of ``df`` in the total order ``order``:

    * ``_before``: sum of ``weight`` (or row count) over rows strictly before it;
    * ``_dbefore``: number of rows strictly before it;
    * ``_total``, ``_dtotal``: the grand total weight and row count.

    ``order`` must be a strict order on ``df`` (unique sort keys).
    """
    p = _partitions(df, partitions)
    w_col = F.col(weight) if weight else F.lit(1).cast("long")
    ranged = (df.withColumn("_w", w_col.cast("long"))
                .repartitionByRange(p, *order)
                .withColumn("_pid", F.spark_partition_id()))
    # Freeze the range assignment: sampled range bounds must not change between
    # the two uses below, even if a stage is recomputed after an executor loss.
    ranged = computed_once(ranged)

    in_part = Window.partitionBy("_pid").orderBy(*order)
    local = ranged.select(
        "*",
        F.coalesce(F.sum("_w").over(in_part.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_lw"),
        (F.row_number().over(in_part) - 1).alias("_ld"),
    )
    totals = ranged.groupBy("_pid").agg(F.sum("_w").alias("_pw"), F.count(F.lit(1)).alias("_pc"))
    upto = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_pw").over(upto), F.lit(0)).alias("_ow"),
        F.coalesce(F.sum("_pc").over(upto), F.lit(0)).alias("_od"),
        F.sum("_pw").over(every).alias("_total"),
        F.sum("_pc").over(every).alias("_dtotal"),
    )
    out = local.join(F.broadcast(offsets), "_pid")
    return out.select(
        *[c for c in df.columns],
        (F.col("_lw") + F.col("_ow")).cast("long").alias("_before"),
        (F.col("_ld") + F.col("_od")).cast("long").alias("_dbefore"),
        F.col("_total").cast("long").alias("_total"),
        F.col("_dtotal").cast("long").alias("_dtotal"),
    )


def tie_ranks(df: DataFrame, value: str, descending: bool = True, nulls_last: bool = True,
              partitions: int | None = None) -> DataFrame:
    """Add competition and dense ranks of ``value`` to every row of ``df``.

    * ``_rank``: 1 + rows with a strictly better value (ties share, gaps follow);
    * ``_dense_rank``: 1 + distinct strictly better values;
    * ``_n_better``: rows with a strictly better value; ``_n``: all rows.

    NULL values form one group, ordered last (or first). ``df`` is used twice, so pass a
    stored table where computing it is costly.
    """
    v = F.col(value)
    if descending:
        o = v.desc_nulls_last() if nulls_last else v.desc_nulls_first()
    else:
        o = v.asc_nulls_last() if nulls_last else v.asc_nulls_first()
    values = df.groupBy(value).agg(F.count(F.lit(1)).alias("_m"))
    pos = weighted_positions(values, [o], weight="_m", partitions=partitions) \
        .select(F.col(value).alias("_v"), "_before", "_dbefore", "_total")
    joined = df.join(pos, v.eqNullSafe(F.col("_v")))
    return joined.select(
        *df.columns,
        (F.col("_before") + 1).cast("int").alias("_rank"),
        (F.col("_dbefore") + 1).cast("int").alias("_dense_rank"),
        F.col("_before").alias("_n_better"),
        F.col("_total").alias("_n"),
    )


def row_positions(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Add ``_pos`` (0-based position in a strict total order) and ``_n`` (row count)."""
    pos = weighted_positions(df, order, partitions=partitions)
    return pos.select(*df.columns, F.col("_dbefore").alias("_pos"), F.col("_dtotal").alias("_n"))


def group_order_statistic(df: DataFrame, group: str, value: str, position, name: str,
                          partitions: int | None = None) -> DataFrame:
    """Per ``group``: the ``value`` at a zero-based position of its ascending sorted values.

    ``position`` maps the group's row count (a Column) to the wanted position, e.g.
    ``lambda n: F.floor(n / 2)`` for the upper median. Works on the distinct
    (group, value) pairs with multiplicities, range-partitioned across tasks, so no
    group is ever buffered whole in one task. Returns (group, n, name).
    """
    pairs = df.where(F.col(value).isNotNull()).groupBy(group, value) \
        .agg(F.count(F.lit(1)).alias("_m"))
    pos = weighted_positions(pairs, [F.col(group).asc(), F.col(value).asc()], weight="_m",
                             partitions=partitions)
    groups = pos.groupBy(group).agg(F.min("_before").alias("_start"), F.sum("_m").alias("_gn"))
    located = pos.join(groups, group).select(
        group, value, "_m", "_gn", (F.col("_before") - F.col("_start")).alias("_lo"))
    want = position(F.col("_gn"))
    hit = located.where((F.col("_lo") <= want) & (want < F.col("_lo") + F.col("_m")))
    return hit.select(group, F.col("_gn").alias("n"), F.col(value).alias(name))
