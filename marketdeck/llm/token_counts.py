"""Token counts that follow edits.

A document's count is kept as a segment tree. The leaves are stretches of the text, cut where a
space or line break follows a word character; no token crosses such a place, so counts add up.
Inner nodes sum the characters and tokens below them. An edit finds its leaf by descending the
character sums, only the leaves that it touches are encoded again, and the sums above them are
corrected. Where an edit disturbs a cut, the neighbouring leaf is encoded with it.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketdeck.llm.storage import keep

# The pre-token pattern that belongs to the byte-level BPE rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
LEAF = 256  # characters that a leaf has at least, where the text allows a cut
CUT = re.compile(r"(?<=\w)[ \n]")

TREE = "struct<chars:array<int>,tokens:array<int>>"


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file; loaded once per Python process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def cut_text(text: str) -> list[str]:
    """The leaves of a text."""
    cuts, at = [0], CUT.search(text, LEAF)
    while at:
        cuts.append(at.start())
        at = CUT.search(text, at.start() + LEAF)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class CountTree:
    """Sums of characters and tokens over a text's leaves.

    Node 1 is the root and node i has the children 2 i and 2 i + 1, so the leaves fill the
    second half of both lists.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.first = len(chars) // 2

    @classmethod
    def of_leaves(cls, chars: list[int], tokens: list[int]) -> CountTree:
        width = 1 << (len(chars) - 1).bit_length()
        sums = []
        for leaves in (chars, tokens):
            nodes = [0] * width + leaves + [0] * (width - len(leaves))
            for i in range(width - 1, 0, -1):
                nodes[i] = nodes[2 * i] + nodes[2 * i + 1]
            sums.append(nodes)
        return cls(*sums)

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and the position at which the leaf starts."""
        node, start = 1, 0
        while node < self.first:
            node *= 2
            if position - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.first, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.first
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2


def build_tree(text: str, encoder: tiktoken.Encoding) -> CountTree:
    leaves = cut_text(text)
    return CountTree.of_leaves([len(leaf) for leaf in leaves],
                               [len(encoder.encode_ordinary(leaf)) for leaf in leaves])


def edit_text(text: str, tree: CountTree, edits: list[tuple[int, int, str]],
              encoder: tiktoken.Encoding) -> tuple[str, CountTree, int]:
    """Apply edits (start, characters removed, text inserted) and bring the tree up to date.

    Positions are those of ``text`` before any edit. Edits past the end append, and an edit that
    reaches into the next one stops there. Returns the new text, its tree and the number of
    characters that were encoded again.
    """
    leaves, at, encoded = [], 0, 0
    for chars in tree.chars[tree.first:]:
        leaves.append(text[at:at + chars])
        at += chars
    limit = len(text)
    for start, removed, inserted in sorted(edits, key=lambda e: e[0], reverse=True):
        start = max(0, min(start, limit))
        end = min(limit, start + max(0, removed))
        limit = start
        low, before = tree.leaf_at(max(0, min(start, tree.chars[1] - 1)))
        high = max(low, tree.leaf_at(max(0, min(end, tree.chars[1] - 1)))[0])
        region = "".join(leaves[low:high + 1])
        region = region[:start - before] + inserted + region[end - before:]
        while low and not (region and CUT.match(leaves[low - 1][-1:] + region[0], 1)):
            low -= 1
            region = leaves[low] + region
        while high + 1 < len(leaves) and not (region and leaves[high + 1] and CUT.match(region[-1] + leaves[high + 1][0], 1)):
            high += 1
            region += leaves[high]
        for leaf in range(low + 1, high + 1):
            leaves[leaf] = ""
            tree.put(leaf, 0, 0)
        leaves[low] = region
        tree.put(low, len(region), len(encoder.encode_ordinary(region)))
        encoded += len(region)
    if max(map(len, leaves)) > 8 * LEAF:
        tree, encoded = split_leaves(leaves, tree, encoder, encoded)
    return "".join(leaves), tree, encoded


def split_leaves(leaves: list[str], tree: CountTree, encoder: tiktoken.Encoding,
                 encoded: int) -> tuple[CountTree, int]:
    """A new tree in which leaves that have grown long are cut again."""
    chars, tokens = [], []
    for leaf, count in zip(leaves, tree.tokens[tree.first:]):
        parts = cut_text(leaf) if len(leaf) > 8 * LEAF else [leaf]
        if len(parts) > 1:
            counts = [len(encoder.encode_ordinary(part)) for part in parts]
            encoded += len(leaf)
        else:
            counts = [count]
        chars += map(len, parts)
        tokens += counts
    return CountTree.of_leaves(chars, tokens), encoded


def text_key() -> Column:
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def id_key() -> Column:
    """doc_id as text that is never NULL, so that rows without one can be joined too."""
    return F.coalesce(F.concat(F.lit("="), F.col("doc_id").cast("string")), F.lit(""))


def count_trees(docs: DataFrame, ranks: str) -> DataFrame:
    """The trees of all documents: doc_id, text_key and tree. A NULL text counts as empty."""
    @F.pandas_udf(TREE)
    def build(texts: pd.Series) -> pd.DataFrame:
        trees = [build_tree(text or "", encoding(ranks)) for text in texts]
        return pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    return docs.select("doc_id", text_key().alias("text_key"), build("text").alias("tree"))


def apply_edits(docs: DataFrame, trees: DataFrame, edits: DataFrame, ranks: str) -> DataFrame:
    """Edited documents with updated trees, encoding only what the edits touch.

    ``edits`` has doc_id, start, removed and inserted, with positions in the text before any edit;
    NULLs there mean 0 and nothing. Returns, for every row of ``docs``, doc_id, the new text and
    tree, tokens before and after, and the characters encoded again. Documents without edits keep
    their tree. Repeated rows are edited alike.
    """
    @F.pandas_udf(f"struct<text:string,tree:{TREE},before:long,after:long,encoded:long>")
    def update(texts: pd.Series, trees: pd.DataFrame, edits: pd.Series) -> pd.DataFrame:
        out = []
        for text, chars, tokens, changes in zip(texts, trees["chars"], trees["tokens"], edits):
            tree, before, encoded = CountTree([int(c) for c in chars], [int(t) for t in tokens]), int(tokens[1]), 0
            text = text or ""
            if changes is not None and len(changes):
                text, tree, encoded = edit_text(
                    text, tree, [(c["start"], c["removed"], c["inserted"]) for c in changes], encoding(ranks))
            out.append((text, {"chars": tree.chars, "tokens": tree.tokens}, before, tree.tokens[1], encoded))
        return pd.DataFrame(out, columns=["text", "tree", "before", "after", "encoded"])

    changes = edits.where(F.col("doc_id").isNotNull()).groupBy(id_key().alias("id_key")).agg(F.collect_list(F.struct(
        F.coalesce("start", F.lit(0)).cast("int").alias("start"), F.coalesce("removed", F.lit(0)).cast("int").alias("removed"),
        F.coalesce("inserted", F.lit("")).alias("inserted"))).alias("edits"))
    # A text meets its own tree only, however many rows share its id; texts are shuffled once.
    known = trees.select(id_key().alias("id_key"), "text_key", "tree").join(changes, "id_key", "left") \
        .dropDuplicates(["id_key", "text_key"])
    joined = docs.select("doc_id", "text", id_key().alias("id_key"), text_key().alias("text_key")).join(known, ["id_key", "text_key"])
    return joined.select("doc_id", update("text", "tree", "edits").alias("new")).select("doc_id", "new.*")


def recount(docs: DataFrame, edits: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Token counts of every document before and after its edits."""
    ranks = rank_file(tokenizer_folder)
    trees = keep(count_trees(docs, ranks), "count_trees")
    return apply_edits(docs, trees, edits, ranks).select(
        "doc_id", F.col("before").alias("tokens_before"), F.col("after").alias("tokens_after"),
        F.col("encoded").alias("chars_encoded"))
