"""Which tokens of two tokenizers stand for each other, weighed by how many documents agree.

Both tokenizers encode a text to the same bytes. Places where tokens of both end cut these bytes
into groups, and every token of one side in a group is linked with every one of the other side. A
pair of ids counts the documents that hold it linked; documents then add up what their own links
count, and how many are the best known for their left id.

Counting is an external merge. Texts are gathered into packs of bounded size. Each pack writes its
pairs, sorted by left id and then right id, as compressed runs that are split by the low digits of
the left id. Runs of the same digits are merged with a heap, a bounded number at a time, until one
is left. All pairs of a left id lie side by side in it, which gives their maximum in passing. The
merged run then answers the packs, also a bounded number at a time.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketdeck.llm.shingles import mix
from marketdeck.llm.storage import keep
from marketdeck.llm.token_counts import encoding, rank_file

PIECES = "piece_bpe_32k.model"
PACK_BYTES = 6 << 20   # text that is aligned at a time
DIGITS = 64            # parts by the low digits of the left id
FAN = 128              # runs that are merged, or packs that are answered, at a time

RUN = "part long, size long, pairs binary, n binary"
KEPT = pa.schema([
    ("pack", pa.int64()), ("kinds", pa.binary()), ("links", pa.binary()), ("links_of_kind", pa.binary()), ("sizes", pa.list_(pa.int64())),
    ("runs", pa.list_(pa.struct([("part", pa.int64()), ("size", pa.int64()), ("pairs", pa.binary()), ("n", pa.binary())])))])


@lru_cache(maxsize=2)
def left_sizes(ranks: str) -> np.ndarray:
    """Bytes of each token of a rank file."""
    known = encoding(ranks)
    sizes = np.zeros(known.n_vocab, dtype=np.int64)
    for token in known.token_byte_values():
        sizes[known.encode_single_token(token)] = len(token)
    return sizes


@lru_cache(maxsize=2)
def right_pieces(model: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes], np.ndarray]:
    """A piece model, and the bytes of each piece. Control pieces have none."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    spelled = []
    for i in range(pieces.get_piece_size()):
        name = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            spelled.append(bytes([int(name[3:5], 16)]))
        else:
            spelled.append(b"" if pieces.is_control(i) or pieces.is_unknown(i) else name.replace("▁", " ").encode())
    return pieces, spelled, np.array([len(s) for s in spelled])


def encode_both(text: str | None, ranks: str, model: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of both tokenizers for a space and the text, or none where their bytes differ from it."""
    if text:
        pieces, spelled, _ = right_pieces(model)
        raw, right = b" " + text.encode(), pieces.encode(text)
        if b"".join(map(spelled.__getitem__, right)) == raw:
            left = np.array(encoding(ranks).encode_ordinary(" " + text), dtype=np.int32)
            if left_sizes(ranks)[left].sum() == len(raw):
                return left, np.array(right, dtype=np.int32)
    return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int32)


def squeeze(values: np.ndarray) -> bytes:
    """Whole numbers as compressed steps from one to the next."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return pa.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def unsqueeze(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=8 * size, codec="zstd"), dtype=np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, -1).T).reshape(-1).view(np.int64))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each of some ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Groups:
    """The groups of some texts that are encoded one after the other."""

    def __init__(self, left: np.ndarray, right: np.ndarray, left_bytes: np.ndarray, right_bytes: np.ndarray):
        """The ids of both sides, and the bytes of each token."""
        self.left, self.right = left, right
        ends = np.cumsum(left_bytes), np.cumsum(right_bytes)
        at = np.zeros((2, (ends[0][-1] if len(left) else 0) + 1), dtype=bool)
        at[0, ends[0]], at[1, ends[1]] = True, True
        # Groups by the places of their first token on either side, and the numbers of their tokens.
        last = [np.flatnonzero(at[1 - side, ends[side]]) for side in (0, 1)]
        self.ends = ends[0][last[0]]
        self.sizes = [np.diff(places, prepend=-1) for places in last]
        self.starts = [places + 1 - sizes for places, sizes in zip(last, self.sizes)]

    def kinds(self) -> tuple[np.ndarray, np.ndarray]:
        """One group of each kind (the same ids on both sides), and each group's kind. Kinds are
        told apart by 64-bit hashes."""
        total = np.zeros(len(self.ends), dtype=np.uint64)
        for side, ids in enumerate((self.left, self.right)):
            if len(ids):
                place = np.arange(len(ids)) - np.repeat(self.starts[side], self.sizes[side])
                total += np.add.reduceat(mix((ids + 1).astype(np.uint64) << np.uint64(32) | (2 * place + side).astype(np.uint64)), self.starts[side])
        _, first, which = np.unique(total, return_index=True, return_inverse=True)
        return first, which

    def links(self, groups: np.ndarray) -> np.ndarray:
        """The linked pairs of ids of some groups, left id first, one group after the other."""
        (a, b), (m, n) = (s[groups] for s in self.starts), (s[groups] for s in self.sizes)
        lefts, width = ranges(a, m), np.repeat(n, m)
        return np.repeat(self.left[lefts].astype(np.int64), width) << 32 | self.right[ranges(np.repeat(b, m), width)]

    def spelled(self, group: int) -> str:
        return "|".join(",".join(map(str, ids[s[group]:s[group] + n[group]].tolist()))
                        for ids, s, n in zip((self.left, self.right), self.starts, self.sizes))


def runs_of(pairs: np.ndarray, n: np.ndarray) -> list[dict]:
    """Sorted pairs and their counts, as a run for each part."""
    part = (pairs >> 32) % DIGITS
    return [{"part": i, "size": len(at), "pairs": squeeze(pairs[at]), "n": squeeze(n[at])}
            for i in range(DIGITS) if len(at := np.flatnonzero(part == i))]


def align_texts(texts: list[str | None], ranks: str, model: str) -> tuple[dict[str, np.ndarray | list], dict]:
    """The columns of each text that need no other text, and what the pack keeps to add up its links."""
    both = [encode_both(text, ranks, model) for text in texts]
    n_a, n_b = (np.array([len(ids[side]) for ids in both]) for side in (0, 1))
    left, right = (np.concatenate([ids[side] for ids in both]) for side in (0, 1))
    sizes = left_sizes(ranks)[left]
    groups = Groups(left, right, sizes, right_pieces(model)[2][right])
    text_ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(n_a)]
    upto = np.searchsorted(groups.ends, text_ends, side="right")
    n_groups = np.diff(upto, prepend=0)
    first, kind = groups.kinds()
    spelled = np.array([groups.spelled(g) for g in first.tolist()], dtype=object)
    digests = [hashlib.sha256(";".join(spelled[kind[end - n:end]]).encode()).hexdigest() if n else ""
               for end, n in zip(upto.tolist(), n_groups.tolist())]
    n_links = groups.sizes[0] * groups.sizes[1]
    owner = np.repeat(np.arange(len(texts)), n_groups)
    # Pairs are counted once for each text, from one group of each kind that the text has.
    held = np.unique(owner * max(1, len(first)) + kind)
    of_kind = n_links[first]
    pairs, which = np.unique(groups.links(first), return_inverse=True)
    starts = np.cumsum(of_kind) - of_kind
    text_of, kind_of = held // max(1, len(first)), held % max(1, len(first))
    seen = np.unique(np.repeat(text_of, of_kind[kind_of]) * max(1, len(pairs)) + which[ranges(starts[kind_of], of_kind[kind_of])])
    n = np.bincount(seen % max(1, len(pairs)), minlength=len(pairs))
    columns = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "groups_sha256": digests,
               "n_links": np.bincount(owner, weights=n_links, minlength=len(texts)).astype(np.int64)}
    # In any order within its text, a group is as good as its kind.
    kind = (np.sort(owner * max(1, len(first)) + kind) % max(1, len(first)))
    return columns, {"kinds": squeeze(kind), "links": squeeze(which), "links_of_kind": squeeze(of_kind),
                     "sizes": [len(kind), len(which), len(of_kind), len(pairs)], "runs": runs_of(pairs, n)}


def align_packs(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """Documents in packs, aligned, with the runs of their pairs."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, made = [], [], 0, 0

        def pack() -> pa.RecordBatch:
            columns, kept = align_texts(texts, ranks, model)
            fields = {"doc_id": pa.concat_arrays(ids)} | {name: pa.array(values) for name, values in columns.items()}
            rows = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
            rest = pa.RecordBatch.from_pylist([{"pack": TaskContext.get().partitionId() << 32 | made, **kept}], schema=KEPT)
            return pa.RecordBatch.from_arrays(
                [*rest.columns, pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)], names=[*rest.schema.names, "docs"])

        for batch in batches:
            first = 0
            for i, text in enumerate(batch.column("text")):
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= PACK_BYTES or i == len(batch) - 1:
                    ids.append(batch.column("doc_id").slice(first, i + 1 - first))
                    first = i + 1
                if size >= PACK_BYTES:
                    yield pack()
                    ids, texts, size, made = [], [], 0, made + 1
        if texts:
            yield pack()

    return docs.select("doc_id", "text").mapInArrow(
        gather, f"pack long, kinds binary, links binary, links_of_kind binary, sizes array<long>, runs array<struct<{RUN}>>, "
                f"docs array<struct<doc_id:{kind},n_a:long,n_b:long,n_groups:long,groups_sha256:string,n_links:long>>")


def records(run: dict, block: int = 4096) -> Iterator[tuple[int, int]]:
    """The pairs of a run and their counts, one by one."""
    pairs, n = unsqueeze(run["pairs"], run["size"]), unsqueeze(run["n"], run["size"])
    for at in range(0, len(pairs), block):
        yield from zip(pairs[at:at + block].tolist(), n[at:at + block].tolist())


def merge_runs(rows: pa.Table) -> pa.Table:
    """One run from some of the same part."""
    found = rows.to_pylist()
    merged = np.fromiter(((pair, sum(map(itemgetter(1), same))) for pair, same in
                          groupby(heapq.merge(*map(records, found)), key=itemgetter(0))), dtype="i8,i8")
    return pa.Table.from_pylist([{"part": found[0]["part"], "run": found[0]["run"] // FAN, "size": len(merged),
                                  "pairs": squeeze(merged["f0"]), "n": squeeze(merged["f1"])}])


def merge_all(runs: DataFrame, n_runs: int) -> DataFrame:
    """A single run for each part, from runs numbered 0 to ``n_runs`` - 1 in each."""
    while True:
        runs = runs.groupBy("part", F.expr(f"run DIV {FAN}").alias("next")) \
            .applyInArrow(merge_runs, f"part long, run long, {RUN.split(', ', 1)[1]}")
        n_runs = -(-n_runs // FAN)
        if n_runs <= 1:
            return runs
        runs = keep(runs, "merged_runs")


def answer_runs(asked: pa.Table, merged: pa.Table) -> pa.Table:
    """For the pairs of each pack's run, how many documents hold them, negative unless it is the most for the left id."""
    total, out = merged.to_pylist()[0], []
    pairs, n = unsqueeze(total["pairs"], total["size"]), unsqueeze(total["n"], total["size"])
    starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    best = np.repeat(np.maximum.reduceat(n, starts), np.diff(starts, append=len(n)))
    signed = np.where(n == best, n, -n)
    for run in asked.to_pylist():
        found = signed[np.searchsorted(pairs, unsqueeze(run["pairs"], run["size"]))]
        out.append({"pack": run["pack"], "part": run["part"], "size": run["size"], "pairs": run["pairs"], "found": squeeze(found)})
    return pa.Table.from_pylist(out)


def add_up(pack: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of a pack, with the sums over their links."""
    row = pack.drop_columns(["docs"]).to_pylist()[0]
    docs = pa.Table.from_struct_array(pack.column("docs").combine_chunks().flatten())
    n_groups, (n_kinds, n_links, n_of_kind, n_pairs) = docs.column("n_groups").to_numpy(), row["sizes"]
    pairs, found = np.zeros(n_pairs, dtype=np.int64), np.zeros(n_pairs, dtype=np.int64)
    at = 0
    for run in answers.to_pylist():
        pairs[at:at + run["size"]] = unsqueeze(run["pairs"], run["size"])
        found[at:at + run["size"]] = unsqueeze(run["found"], run["size"])
        at += run["size"]
    found = found[np.argsort(pairs)][unsqueeze(row["links"], n_links)]
    kind, of_kind = unsqueeze(row["kinds"], n_kinds), unsqueeze(row["links_of_kind"], n_of_kind)
    ends = np.cumsum(n_groups)
    for name, values in (("n_best", found > 0), ("count_sum", np.abs(found))):
        upto = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        of_one = upto[np.cumsum(of_kind)] - upto[np.cumsum(of_kind) - of_kind]
        upto = np.concatenate([[0], np.cumsum(of_one[kind], dtype=np.int64)])
        docs = docs.append_column(name, pa.array(upto[ends] - upto[ends - n_groups]))
    return docs


def align_tokens(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE (a) and a piece model (b) correspond in every document.

    ``docs`` has doc_id and text; other columns are ignored. Returns, for every row, doc_id, tokens
    of both sides, n_groups, n_links, n_best (links whose pair is held by as many documents as any
    other pair of its left id), count_sum (documents that hold the pair, summed over links) and
    groups_sha256, the digest of all groups. A text that is NULL or empty, or that a tokenizer can't
    give back byte for byte, has no tokens: zeros and an empty digest. Repeated rows count as
    documents of their own. A text is encoded whole, so the longest one must fit a task's memory.
    An empty table gives an empty result.
    """
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    packs = keep(align_packs(docs, rank_file(folder), os.path.join(folder, PIECES)), "aligned_packs")
    runs = packs.select("pack", F.explode("runs").alias("run")).select("pack", "run.*")
    # Packs are numbered by task and place; numbers without gaps keep the merge as flat as it can be.
    numbers = packs.groupBy(F.expr("pack >> 32").alias("task")).count()
    tasks, most = numbers.agg(F.max("task"), F.max("count")).first()
    if tasks is None:
        tasks, most = 0, 1
    numbered = runs.withColumn("run", F.expr(f"(pack & 4294967295) * {tasks + 1} + (pack >> 32)"))
    merged = keep(merge_all(numbered.drop("pack"), (tasks + 1) * most), "counted_pairs")
    groups = (tasks + 1) * most // FAN + 1
    asked = numbered.withColumn("share", F.col("run") % groups).drop("run", "n")
    spread = merged.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    answers = asked.groupBy("part", "share").cogroup(spread.groupBy("part", "share")) \
        .applyInArrow(answer_runs, "pack long, part long, size long, pairs binary, found binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return packs.drop("runs").groupBy("pack").cogroup(answers.groupBy("pack")).applyInArrow(
        add_up, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Token correspondence of every document of the documents table."""
    return align_tokens(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
