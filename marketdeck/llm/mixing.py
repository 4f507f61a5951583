"""Mixing sources to target weights by entropy balancing.

Each document gets the rate closest to 1, in relative entropy, at which every source yields its
target number of words and no document is repeated more than a fixed number of times. The
solution tilts rates exponentially: a document of ``size`` words in source ``s`` has the rate
``min(limit, exp(lambda_s * size))``. The multipliers solve a convex dual. Newton steps find
them, each step one aggregation over the corpus's size histogram. Rates are then rounded into
whole copies.

The histogram has one row per source and distinct size. With W words in a source there are at
most sqrt(2 W) distinct sizes, so a source's rows fit in one task even when it holds a third of
a very large corpus.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketdeck.functions.ranking import row_positions
from marketdeck.llm.storage import keep, unused_name

WORDS = r"[^\x20\x09-\x0D]+"
REPEAT_LIMIT = 3
RATE_UNIT = 10 ** 9  # rates are summed as whole billionths, so every run adds up alike
BUCKETS = 256        # parts into which documents of one source and size are ranked


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def cycling_weights(position: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... by position."""
    return (position % 3 + 1).cast("double")


def source_targets(sources: DataFrame, limit: int = REPEAT_LIMIT) -> DataFrame:
    """Share all words by weight, no source above ``limit`` times its size.

    ``sources`` has source_size and weight. What a full source can't take is shared among the
    others by weight. That is one water level for all, raised until the shares add up; only two
    sums per pass reach the driver, and each pass fills at least one more source.
    """
    cap, share = F.col("source_size") * float(limit), F.col("weight")
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level = float(total or 0) / (weight or 1.0)
    while True:
        full = cap <= F.lit(level) * share
        capped, open_weight = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, share))).first()
        raised = (float(total or 0) - (capped or 0.0)) / open_weight if open_weight else level
        if raised <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.lit(level) * share))
        level = raised


def _rate(tilt: Column, size: Column, limit: int) -> Column:
    """The tilted rate in units of RATE_UNIT."""
    return F.round(F.exp(F.least(tilt * size, F.lit(math.log(limit)))) * RATE_UNIT).cast("long")


def balance(histogram: DataFrame, targets: DataFrame, limit: int = REPEAT_LIMIT,
            tolerance: float = 1e-5, passes: int = 60) -> DataFrame:
    """Solve the dual: one multiplier (``tilt``) per source.

    Newton steps are taken on the logarithm of the yield and fall back to bisection when they
    leave the bracket, which starts at bounds that follow from every size being a word or more.
    Raises an error if ``passes`` steps don't reach the tolerance.
    """
    size_up = F.col("target") > F.col("source_size")
    ratio = F.log(F.col("target") / F.col("source_size"))
    state = targets.where((F.col("source_size") > 0) & (F.col("target") > 0)).select(
        "source_key", "target",
        F.when(F.col("target") >= F.col("source_size") * float(limit), math.log(limit)).otherwise(0.0).alias("tilt"),
        F.when(size_up, 0.0).otherwise(ratio).alias("low"),
        F.when(size_up, math.log(limit)).otherwise(0.0).alias("high")).checkpoint()
    words = (F.col("n") * F.col("size")).cast("decimal(20,0)")
    for _ in range(passes):
        rate = _rate(F.col("tilt"), F.col("size"), limit)
        free = F.col("tilt") * F.col("size") < math.log(limit)
        yields = histogram.join(state, "source_key").groupBy("source_key").agg(
            *[F.first(c).alias(c) for c in ("target", "tilt", "low", "high")],
            (F.sum(words * rate.cast("decimal(12,0)")).cast("double") / RATE_UNIT).alias("got"),
            (F.sum(F.when(free, words * rate.cast("decimal(12,0)")).cast("double") / RATE_UNIT
                   * F.col("size"))).alias("slope"))
        off = F.log(F.col("target") / F.col("got"))
        low = F.when(off >= 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(off <= 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") + off * F.col("got") / F.nullif(F.col("slope"), F.lit(0.0))
        state = yields.select("source_key", "target", "tilt", off.alias("off"), low.alias("low"),
                              high.alias("high"), newton.alias("newton")).checkpoint()
        settled = (F.abs("off") <= tolerance) | (F.col("high") - F.col("low") <= 1e-15)
        if not state.where(~settled).limit(1).count():
            return state.select("source_key", "tilt")
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        state = state.select(
            "source_key", "target",
            F.when(settled, F.col("tilt")).when(inside, F.round("newton", 15))
             .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"), "low", "high")
    raise RuntimeError(f"source rates did not settle in {passes} passes")


def _whole_copies(limit: int):
    """Round one source's rates into copies, carrying what is left over to smaller sizes."""
    def round_source(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size", ascending=False)
        size, n = rows["size"].to_numpy(), rows["n"].to_numpy()
        due = np.cumsum(size * n * (rows["rate"].to_numpy() / RATE_UNIT))
        copies, taken = np.zeros(len(rows), dtype="int64"), 0
        for i in range(len(rows)):
            if size[i]:
                copies[i] = min(max(round((due[i] - taken) / int(size[i])), 0), limit * int(n[i]))
                taken += int(copies[i]) * int(size[i])
            else:
                copies[i] = n[i]
        return rows[["source_key", "size", "n"]].assign(copies=copies)
    return round_source


def mix_documents(docs: DataFrame, limit: int = REPEAT_LIMIT, source: str = "source",
                  text: str = "text", doc_id: str = "doc_id",
                  weights=cycling_weights) -> tuple[DataFrame, dict[str, str]]:
    """How many copies of each document the mix takes.

    Returns ``docs`` with added columns, and their names by role: size, source_size, target and
    copies (0 to ``limit``). Names that the input has already get an underscore. Sources are
    ordered by code point with NULL last, and ``weights`` maps that position to a weight. NULL
    and empty texts have size 0 and are taken once. Documents of the same source and size are
    interchangeable; the order of a hash of doc_id and text decides which get a copy more, so
    reruns agree. An empty table gives an empty result.
    """
    names = {n: unused_name(docs, n) for n in ("size", "source_size", "target", "copies")}
    key, bucket, order, place = (unused_name(docs, n) for n in ("source_key", "mix_bucket", "mix_order", "mix_place"))
    sized = docs.withColumns({
        key: F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")),
        names["size"]: word_count(F.col(text)), order: F.xxhash64(doc_id, text)}) \
        .withColumn(bucket, F.pmod(order, F.lit(BUCKETS)).cast("int"))
    parts = keep(sized.groupBy(F.col(key).alias("source_key"), F.col(names["size"]).alias("size"),
                               F.col(bucket).alias("bucket")).agg(F.count(F.lit(1)).alias("n")), "mix_sizes")
    histogram = keep(parts.groupBy("source_key", "size").agg(F.sum("n").alias("n")), "mix_histogram")
    sources = histogram.groupBy("source_key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    ranked = row_positions(sources, [(F.col("source_key") == "").asc(), F.col("source_key").asc()])
    targets = source_targets(keep(ranked.select("source_key", "source_size", weights(F.col("_pos")).alias("weight")),
                                  "mix_sources"), limit)
    tilts = balance(histogram, targets, limit)
    rated = histogram.join(tilts, "source_key", "left").select(
        "source_key", "size", "n", _rate(F.coalesce("tilt", F.lit(0.0)), F.col("size"), limit).alias("rate"))
    copies = rated.groupBy("source_key").applyInPandas(
        _whole_copies(limit), "source_key string, size long, n long, copies long")
    earlier = Window.partitionBy("source_key", "size").orderBy("bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    plan = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n") \
        .join(copies, ["source_key", "size"]).join(targets.drop("weight"), "source_key")
    plan = keep(plan, "mix_plan").select(*[F.col(c).alias(f"plan.{c}") for c in (
        "source_key", "size", "bucket", "before", "n", "copies", "source_size", "target")])
    of = lambda c: F.col(f"`plan.{c}`")
    ranks = sized.withColumn(place, F.row_number().over(
        Window.partitionBy(key, names["size"], bucket).orderBy(order, doc_id)))
    joined = ranks.join(plan, (F.col(key) == of("source_key")) & (F.col(names["size"]) == of("size"))
                        & (F.col(bucket) == of("bucket")))
    rank = of("before") + F.col(place) - 1
    each = F.floor(of("copies") / of("n"))
    return joined.select(
        *docs.columns, F.col(names["size"]), of("source_size").alias(names["source_size"]),
        of("target").alias(names["target"]),
        (each + (rank < of("copies") - each * of("n")).cast("long")).cast("long").alias(names["copies"])), names


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``."""
    mixed, names = mix_documents(docs)
    again = unused_name(mixed, "copy")
    return mixed.withColumn(again, F.explode(F.array_repeat(F.lit(1), F.col(names["copies"]).cast("int")))) \
        .select(*docs.columns)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each document of the documents table."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    mixed, _ = mix_documents(docs)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
