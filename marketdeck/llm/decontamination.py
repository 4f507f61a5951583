"""Benchmark decontamination by q-gram filtering and banded alignment.

A passage that repeats a benchmark item with few edits keeps most of its character q-grams, and
keeps them near one diagonal of the alignment of text and item. Documents are searched in three
steps, each of which can only drop what can't be a match:

1. Seeds. An item is cut into one piece more than the edit budget allows edits, so one piece at
   least survives unchanged. Only texts with such a piece go on.
2. Q-grams. Around each seed, the q-grams shared with the item are counted in a band of
   diagonals. With k edits, at least ``m - q + 1 - k q`` of an item's grams remain.
3. Alignment. An edit distance computed within the band decides and gives the exact passage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketdeck.llm.storage import unused_name

EDIT_SHARE = 0.1     # edits allowed per character of an item
SHORT_ITEM = 32      # letters and digits; items with fewer must fill whole words, or they would be found inside others
BLOCK_BYTES = 32 << 20  # text of benchmark items searched for in one pass over the documents
SEED, GRAM = 8, 5
SLOTS = 20           # bits of the table that rules out most positions
KEPT = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
FOUND = "array<struct<item:int,start:int,end:int,edits:int>>"


def lower(text: str) -> bytes:
    """A text in small letters, each still one code point."""
    return text.replace("\u0130", "i").lower().encode()


def letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case letters and digits of a text as bytes, and their byte positions."""
    raw = np.frombuffer(lower(text), dtype=np.uint8)
    at = np.flatnonzero(KEPT[raw])
    return raw[at], at


def grams(code: np.ndarray, width: int) -> np.ndarray:
    """The number that each run of ``width`` bytes spells."""
    out = np.zeros(max(0, len(code) - width + 1), dtype=np.uint64)
    for i in range(width):
        out = (out << np.uint64(8)) | code[i:i + len(out)]
    return out


def _slot(gram: np.ndarray) -> np.ndarray:
    return (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOTS)


def align(item: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``region``, and where that part ends.

    ``region`` is as long as the item and the band together; each diagonal of the band is one
    position of the row of distances.
    """
    band = len(region) - len(item) + 1
    differs = sliding_window_view(region, band) != item[:, None]
    steps, row = np.arange(band), np.zeros(band, dtype=np.int64)
    for line in differs:
        row = row + line
        row[:-1] = np.minimum(row[:-1], row[1:] - line[1:] + 1)
        row = np.minimum.accumulate(row - steps) + steps
    end = int(row.argmin())
    return int(row[end]), len(item) + end


@dataclass
class ItemIndex:
    """Benchmark items prepared for searching; built from at most BLOCK_BYTES of text."""
    items: list[np.ndarray]
    budgets: list[int]
    item_grams: list[np.ndarray]
    seeds: np.ndarray                            # first grams of all pieces, sorted
    pieces: list[tuple[int, int, int, int]]      # item, position in it, last gram and its offset
    table: np.ndarray
    tiny: dict[int, dict[int, list[int]]]        # items too short for a seed, by length and spelling

    @classmethod
    def build(cls, texts: list[str], edit_share: float = EDIT_SHARE) -> ItemIndex:
        items, budgets, pieces, tiny = [], [], [], {}
        for i, text in enumerate(texts):
            code = letters(text)[0]
            items.append(code)
            budget = max(0, min(int(edit_share * len(code)), len(code) // SEED - 1))
            budgets.append(budget)
            if 0 < len(code) < SEED:
                tiny.setdefault(len(code), {}).setdefault(int(grams(code, len(code))[0]), []).append(i)
            if len(code) >= SEED:
                length, every = len(code) // (budget + 1), grams(code, SEED)
                pieces += [(int(every[at]), i, at, int(every[at + length - SEED]), length - SEED)
                           for at in range(0, length * (budget + 1), length)]
        pieces.sort()
        seeds = np.array([piece[0] for piece in pieces], dtype=np.uint64)
        table = np.zeros(1 << SLOTS, dtype=bool)
        table[_slot(seeds)] = True
        return cls(items, budgets, [grams(code, GRAM) for code in items], seeds,
                   [piece[1:] for piece in pieces], table, tiny)

    def bands(self, code: np.ndarray) -> set[tuple[int, int]]:
        """Items and bands of diagonals in which a piece of the item occurs."""
        found = grams(code, SEED)
        at = np.flatnonzero(self.table[_slot(found)])
        low, high = (np.searchsorted(self.seeds, found[at], side) for side in ("left", "right"))
        out = set()
        for position, first, last in zip(at[high > low].tolist(), low[high > low], high[high > low]):
            for item, start, end_gram, shift in self.pieces[first:last]:
                if position + shift < len(found) and found[position + shift] == end_gram:
                    out.add((item, (position - start) // (self.budgets[item] + 1)))
        return out

    def tiny_hits(self, code: np.ndarray, opens: np.ndarray, closes: np.ndarray) -> list[tuple[int, int, int]]:
        """Items that are too short for a seed, where they fill whole words: item, first and last letter."""
        out = []
        for length, known in self.tiny.items():
            found = grams(code, length)
            whole = np.flatnonzero(opens[:len(found)] & closes[length - 1:])
            for at in whole[np.isin(found[whole], np.array(list(known), dtype=np.uint64))].tolist():
                out += [(item, at, at + length - 1) for item in known[int(found[at])]]
        return out

    def search(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Every passage within an item's edit budget: item, start, end and edits, in code points."""
        code, places = letters(text or "")
        bands = sorted(self.bands(code))
        if not bands and not self.tiny:
            return []
        apart = np.diff(places, prepend=-2, append=-2) != 1
        opens, closes = apart[:-1], apart[1:]
        hits = [(item, int(places[first]), int(places[last]) + 1, 0) for item, first, last in self.tiny_hits(code, opens, closes)]
        margin = max((len(self.items[item]) + 3 * self.budgets[item] for item, _ in bands), default=0) + 1
        padded = np.concatenate([np.zeros(margin, np.uint8), code, np.zeros(margin, np.uint8)])
        text_grams = grams(padded, GRAM)
        for item, band in bands:
            pattern, wanted, k = self.items[item], self.item_grams[item], self.budgets[item]
            start = band * (k + 1) - k
            diagonals = sliding_window_view(text_grams[margin + start:][:len(wanted) + 3 * k + 1], len(wanted))
            if (diagonals == wanted).any(axis=0).sum() < max(1, len(wanted) - k * GRAM):
                continue
            region = padded[margin + start:][:len(pattern) + 3 * k + 1]
            edits, end = align(pattern, region)
            if edits <= k:
                length = align(pattern[::-1], region[max(0, end - len(pattern) - k):end][::-1])[1] \
                    if end >= len(pattern) + 1 else end
                first, last = max(0, start + end - length), min(len(code), start + end) - 1
                if len(pattern) < SHORT_ITEM and not (opens[first] and closes[last]):
                    continue
                hits.append((item, int(places[first]), int(places[last]) + 1, edits))
        best: list[tuple[int, int, int, int]] = []
        for hit in sorted(hits, key=lambda h: (h[0], h[1], h[3])):
            if best and best[-1][0] == hit[0] and hit[1] < best[-1][2]:
                if hit[3] < best[-1][3]:
                    best[-1] = hit
            else:
                best.append(hit)
        if not best:
            return []
        raw = lower(text)
        points = lambda at: len(raw[:at].decode(errors="ignore"))
        return [(item, points(a), points(b), edits) for item, a, b, edits in best]


def leaks(text: Column, index) -> Column:
    """The benchmark passages in a text; ``index`` is a broadcast ItemIndex."""
    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("item", "start", "end", "edits"), hit)) for hit in index.value.search(t)]
                          for t in texts])
    return search(text)


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES):
    """The items in blocks of bounded size, so that any benchmark can be sent to the executors."""
    known = benchmark.where(F.col("text").isNotNull())
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // (block_bytes // 2) + 1
    for block in range(blocks):
        yield known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) \
            .select("item_id", "text").toPandas()


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """One row per benchmark passage in a document: doc_id, item_id, start, end, edits.

    Positions are code points of the text. Case, spaces and punctuation don't count; an edit of a
    character beyond ASCII counts once for each of its bytes. Items
    of under SHORT_ITEM letters are found where they fill whole words, and under SEED letters only
    without edits. NULL and empty texts hold no passage, items without a letter are in no text, and
    repeated rows are reported once each. Without items or documents the result is empty.
    """
    spark, out = docs.sparkSession, []
    for items in item_blocks(benchmark):
        index = spark.sparkContext.broadcast(ItemIndex.build(items["text"].to_list(), edit_share))
        names = spark.createDataFrame([(i, v) for i, v in enumerate(items["item_id"].to_list())],
                                      f"item int, item_id {benchmark.schema['item_id'].dataType.simpleString()}")
        out.append(docs.select("doc_id", F.explode(leaks(F.col("text"), index)).alias("hit"))
                   .join(F.broadcast(names), F.col("hit.item") == names["item"])
                   .select("doc_id", "item_id", "hit.start", "hit.end", "hit.edits"))
    found = out[0]
    for more in out[1:]:
        found = found.unionAll(more)
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The documents without any benchmark passage, with the columns of ``docs``."""
    found = unused_name(docs, "leaks")
    for items in item_blocks(benchmark):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex.build(items["text"].to_list(), edit_share))
        docs = docs.withColumn(found, leaks(F.col("text"), index)).where(F.size(found) == 0).drop(found)
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the documents table."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
