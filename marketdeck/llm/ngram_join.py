"""Exact Jaccard join of word n-gram sets, with different ways for small and large sets.

Two documents are linked when their sets of 5-word shingles overlap by at least 80 percent. The
join finds all groups of linked documents without comparing all pairs:

1. A bit table of all shingles that occur in two documents or more rules out most documents. One
   with too many shingles of its own can't be linked with anything.
2. Equal sets are merged. The others meet in inverted lists. A large set is listed under its
   rarest shingles, just enough of them that linked sets share one. For a small set it is
   cheaper to enumerate its subsets of the sizes at which links are possible. The boundary is
   chosen by the cost of both on the given sizes.
3. Each list is compared with its most central member only. Members that don't link with it are
   then compared, in blocks of bounded size, with the others that met the same central member.
   So no link between groups is lost, yet a list of n copies takes about n comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from marketdeck.llm.components import components
from marketdeck.llm.shingles import mix, shingle_set
from marketdeck.llm.storage import keep, unused_name

FILTER_BITS = 27          # 16 MB, sent to every executor
MOST_RANGE_BITS = 16      # more ranges would leave a task few shingles for each
CHUNK = 1_000_000         # shingles that a task gathers before it passes them on
LARGEST_SMALL_SET = 12    # above, a set has too many subsets
BLOCK, OTHERS = 500, 2000  # sets compared with each other in one task

SET = "struct<n:int,key:bigint,own:int,shingles:array<bigint>>"


def needed_overlap(a, b):
    """Shared shingles at which sets of ``a`` and ``b`` shingles are linked."""
    return -((-4 * (a + b)) // 9)


def prefix_length(n):
    """So many shingles of a set, in any order common to all sets, include one of every linked set."""
    return n - -((-4 * n) // 5) + 1


def repeated_shingles(docs: DataFrame, text: str) -> np.ndarray:
    """A bit per range of shingle hashes, set if a shingle in it occurs in two texts or more.

    Tasks pass on sorted shingles cut into ranges, and each range is merged by one task. The
    number of ranges grows with the number of input partitions, up to 65,536; the result is of a fixed size.
    Within a range 32 bits tell shingles apart. That takes one in some hundred for repeated when
    it isn't, which costs a little work later and loses nothing.
    """
    range_bits = min(MOST_RANGE_BITS, max(8, (8 * docs.select(text).rdd.getNumPartitions()).bit_length()))
    ranges, width = 1 << range_bits, 1 << (FILTER_BITS - range_bits)
    shift = np.uint64(64 - range_bits)

    def cut(found: np.ndarray) -> list[bytes]:
        ends = np.searchsorted(found, np.arange(1, ranges, dtype=np.uint64) << shift)
        short = (found >> (shift - np.uint64(32))).astype(np.uint32)
        return [part.tobytes() for part in np.split(short, ends)]

    def passed_on(parts: list[np.ndarray]) -> pd.DataFrame:
        found = np.concatenate(parts)
        found.sort()
        same = found[1:] == found[:-1]
        return pd.DataFrame({"range": range(ranges), "once": cut(found[np.append(True, ~same)]),
                             "again": cut(found[1:][same])})

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, held = [], 0
        for rows in batches:
            for value in rows[text]:
                parts.append(shingle_set(value))
                held += len(parts[-1])
                if held >= CHUNK:
                    yield passed_on(parts)
                    parts, held = [], 0
        if held:
            yield passed_on(parts)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.frombuffer(b"".join(rows["once"]), dtype=np.uint32).copy()
        found.sort()
        again = np.concatenate([found[1:][found[1:] == found[:-1]],
                                np.frombuffer(b"".join(rows["again"]), dtype=np.uint32)])
        bits = np.zeros(width, dtype=bool)
        bits[again >> np.uint32(32 - FILTER_BITS + range_bits)] = True
        return pd.DataFrame({"range": rows["range"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    out = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    merged = docs.select(text).mapInPandas(gather, "range int, once binary, again binary") \
        .groupBy("range").applyInPandas(merge, "range int, bits binary")
    for row in merged.collect():
        out[row["range"] * width // 8:][:width // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out


def described_sets(text: Column, repeated) -> Column:
    """Size, key and own shingles of each set; its shingles only if it may be linked with another.

    ``repeated`` is the broadcast bit table. Own shingles occur in no other text.
    """
    @F.pandas_udf(SET)
    def describe(texts: pd.Series) -> pd.DataFrame:
        out, bits = [], repeated.value
        for text in texts:
            found = shingle_set(text)
            at = (found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            own = len(found) - int(((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).sum())
            sums = np.array([found.sum(), mix(found).sum() + np.uint64(len(found))], dtype=np.uint64)
            key = mix(sums[:1] + mix(sums[1:]))
            close = len(found) and own < prefix_length(len(found))
            out.append((len(found), key.view(np.int64)[0], own, found.view(np.int64) if close else None))
        return pd.DataFrame(out, columns=["n", "key", "own", "shingles"])
    return describe(text)


def subset_sizes(n: int) -> range:
    """Sizes of the subsets that a set of ``n`` shares with the sets it is linked with."""
    return range(needed_overlap(n, -(-4 * n // 5)), n + 1)


def small_set_boundary(sets: DataFrame, list_length: float) -> int:
    """The size up to which enumerating subsets costs less than inverted lists.

    Both costs are in rows: subsets made, against entries made and scanned. Sets within a link of
    the boundary need both.
    """
    sizes = dict(sets.where(F.col("n") <= 2 * LARGEST_SMALL_SET).groupBy("n").count().collect())

    def cost(boundary: int) -> float:
        subsets = sum(count * sum(math.comb(n, c) for c in subset_sizes(n)) for n, count in sizes.items() if n <= boundary)
        return subsets + sum(count * prefix_length(n) * list_length for n, count in sizes.items() if 5 * n > 4 * boundary)
    return min(range(LARGEST_SMALL_SET + 1), key=cost)


@F.pandas_udf(ArrayType(LongType()))
def subset_keys(shingles: pd.Series) -> pd.Series:
    def keys(found: np.ndarray) -> np.ndarray:
        found = mix(np.asarray(found, dtype=np.int64).view(np.uint64))
        sums = [sum(subset, np.uint64(size)) for size in subset_sizes(len(found))
                for subset in map(list, combinations(found, size))]
        return mix(np.array(sums, dtype=np.uint64)).view(np.int64)
    with np.errstate(over="ignore"):
        return pd.Series([keys(s) for s in shingles])


def inverted_lists(sets: DataFrame) -> DataFrame:
    """entry, key and standing of each set under everything that linked sets have in common.

    ``standing`` orders the members of a list by how central they are: fewest own shingles first.
    """
    each = sets.select("key", "n", F.explode("shingles").alias("entry"))
    frequency = keep(each.groupBy("entry").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"), "shingle_counts")
    shared = each.join(frequency, "entry")
    rank = Window.partitionBy("key").orderBy("sets", "entry")
    ranked = shared.select("*", F.row_number().over(rank).alias("rank"),
                           F.count(F.lit(1)).over(Window.partitionBy("key")).alias("shared"))
    # The rarest shingles of a set are those that no other has; they come before the shared ones.
    own = F.col("n") - F.col("shared")
    prefix = F.col("n") - F.ceil(F.col("n") * 4 / 5) + 1
    listed = keep(ranked.where(F.col("rank") + own <= prefix)
                  .select("entry", "key", "n", (own / F.col("n")).alias("standing"), "sets"), "inverted_lists")
    boundary = small_set_boundary(sets, listed.agg(F.avg("sets")).first()[0] or 1.0)
    small = sets.where(F.col("n") <= boundary)
    return listed.where(F.col("n") * 5 > 4 * boundary).select("entry", "key", "standing") \
        .union(small.select(F.explode(subset_keys("shingles")).alias("entry"), "key", F.lit(0.0).alias("standing")))


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the open sets of a block and the others, as a forest."""
    rows = rows.drop_duplicates(["key", "open"])
    first, second = rows[rows["open"]], rows[~rows["open"]]
    columns, codes = np.unique(np.concatenate([*first["shingles"], *second["shingles"]]), return_inverse=True)
    sizes = np.array([len(s) for s in (*first["shingles"], *second["shingles"])])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    overlap = np.zeros((len(first), len(second)), dtype=np.float32)
    for low in range(0, len(columns), 4096):
        part = slice(*np.searchsorted(codes, [low, low + 4096]))
        held = np.zeros((len(sizes), 4096), dtype=np.float32)
        held[owner[part], codes[part] - low] = 1
        overlap += held[:len(first)] @ held[len(first):].T
    n, m = sizes[:len(first), None], sizes[None, len(first):]
    linked = overlap >= needed_overlap(n, m)
    keys, others, root = first["key"].to_numpy(), second["key"].to_numpy(), {}

    def find(x):
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for i, j in zip(*np.nonzero(linked)):
        a, b = find(int(keys[i])), find(int(others[j]))
        root[max(a, b)] = min(a, b)
    pairs = [(x, find(x)) for x in list(root)]
    return pd.DataFrame([p for p in pairs if p[0] != p[1]], columns=["a", "b"], dtype="int64")


def find_links(sets: DataFrame) -> DataFrame:
    """Enough links (a, b) between set keys to connect all sets that are linked."""
    lists = keep(inverted_lists(sets), "set_lists")
    centers = keep(lists.groupBy("entry").agg(F.min(F.struct("standing", "key")).alias("center"), F.count(F.lit(1)).alias("m"))
                   .where("m > 1").select("entry", F.col("center.key").alias("center")), "list_centers")
    met = lists.join(centers, "entry").where("key <> center").select("center", "key").distinct()
    arrays = sets.select("key", "n", "shingles")
    middle = arrays.withColumnsRenamed({"key": "center", "n": "center_n", "shingles": "center_shingles"})
    overlap = F.size(F.array_intersect("shingles", "center_shingles"))
    compared = keep(met.join(arrays, "key").join(middle, "center").select(
        "center", "key", (9 * overlap >= 4 * (F.col("n") + F.col("center_n"))).alias("linked")), "center_links")
    links = compared.where("linked").select(F.col("center").alias("a"), F.col("key").alias("b"))
    # The sets that a center left open still have to meet the others around it.
    parts = compared.groupBy("center").agg(
        F.ceil(F.count(F.when(~F.col("linked"), 1)) / BLOCK).cast("int").alias("blocks"),
        F.ceil(F.count(F.lit(1)) / OTHERS).cast("int").alias("other_blocks"), F.count(F.lit(1)).alias("m")) \
        .where("blocks > 0 AND m > 1")
    around = compared.join(keep(parts, "open_centers"), "center")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int")
    opened = around.where(~F.col("linked")).select(
        "center", "key", F.lit(True).alias("open"), own("blocks").alias("block"), spread("other_blocks").alias("other"))
    tasks = opened.union(around.select("center", "key", F.lit(False), spread("blocks"), own("other_blocks")))
    more = tasks.join(arrays.select("key", "shingles"), "key") \
        .groupBy("center", "block", "other").applyInPandas(_compare, "a bigint, b bigint")
    return links.union(more)


def group_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of every document: doc_id, text_hash, n_shingles and group.

    Documents of a group are linked with each other, directly or through others. Documents with
    equal sets share a group; NULL texts and texts without words are in none (NULL). Repeated rows
    are documents of their own. Set keys are 64-bit hashes of whole sets.
    """
    spark = docs.sparkSession
    repeated = spark.sparkContext.broadcast(repeated_shingles(docs, text))
    described = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                            described_sets(F.col(text), repeated).alias("set"))
    rows = keep(described.select("doc_id", "text_hash", "set.*").withColumn("row", F.monotonically_increasing_id()), "shingle_sets")
    close = rows.where(F.col("shingles").isNotNull())
    chosen = close.groupBy("key").agg(F.min("row").alias("row"))
    sets = keep(close.join(chosen.select("row"), "row").select("key", "n", "shingles"), "distinct_sets")
    roots = keep(components(find_links(sets)), "set_groups")
    return rows.join(roots, F.col("key") == F.col("node"), "left").select(
        "doc_id", "text_hash", F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("root", "key")).alias("group"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the least doc_id, with the columns of ``docs``.

    Documents without words all stay.
    """
    groups = keep(group_documents(docs), "document_groups")
    text_hash, turn, stays, least, least_hash = (unused_name(docs, c) for c in ("text_hash", "turn", "stays", "least", "least_hash"))
    stay = groups.where(F.col("group").isNotNull()).groupBy("group") \
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")) \
        .select(F.col("first.doc_id").alias(least), F.col("first.text_hash").alias(least_hash), F.lit(True).alias(stays))
    empty = groups.where(F.col("group").isNull()).select(
        F.col("doc_id").alias(least), F.col("text_hash").alias(least_hash), F.lit(False).alias(stays)).distinct()
    hashed = docs.withColumn(text_hash, F.xxhash64("text"))
    chosen = hashed.join(stay.union(empty), F.col("doc_id").eqNullSafe(F.col(least)) & (F.col(text_hash) == F.col(least_hash)))
    ranked = chosen.withColumn(turn, F.row_number().over(Window.partitionBy(least, least_hash).orderBy(F.lit(1))))
    return ranked.where((F.col(turn) == 1) | ~F.col(stays)).select(*docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicates in the documents table, named by their least doc_id."""
    groups = keep(group_documents(spark.read.parquet(f"{root}/documents.parquet")), "document_groups")
    names = keep(groups.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("doc_id").alias("least")), "group_names")
    return groups.join(names, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
