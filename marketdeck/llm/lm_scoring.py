"""Language model scores by prediction by partial matching over bytes.

The model predicts each byte of a text from the seven bytes before it, across spaces. Where a context
has not been followed by a byte, it pays for an escape and turns to the next shorter context, leaving
out the bytes that the longer one has ruled out. A shorter context counts a byte once for each longer
context that it followed, as it is only asked when those fail. A text's score is the log10
probability of its words, with one space between them, and its end.

Texts are gathered into packs of bounded size. A pack passes on each of its predictions once, with
how often it occurs, as compressed arrays that are split by the last three bytes of the context. So
each part holds whole subtrees of the trie of contexts: it adds up the counts of all packs and
answers each pack with the code lengths of its predictions. Words are counted in the same way. Every
part grows with the corpus and none is collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketdeck.llm.shingles import mix, word_hashes
from marketdeck.llm.storage import keep

ORDER = 7                  # bytes of context
DISCOUNT = 0.5             # taken off each count and given to the escape
START = b" " * ORDER       # stands before each text and is not predicted
END = b"\n"                # the end of a text, as a word of its own
SMOOTHING = 0.1            # of the plain word model that scores are compared with
PACK_BYTES = 32 << 20      # text that a task gathers before it passes it on
SLICE_BYTES = 1 << 20      # text that is looked up at a time
PART_BYTES = 8 << 20       # text for each part of the contexts
CLASSES = 32               # shares of the parts that a pack works through one after the other


def plain(text: str | None) -> tuple[bytes, int]:
    """A text as the model reads it, from its start to its end, and the number of its words."""
    words = (text or "").encode().lower().split()
    return START + b" ".join(words) + END, len(words)


def predictions(raw: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each byte of some plain texts with the seven before it, packed into a number, byte last."""
    windows = np.ndarray(len(raw) - ORDER, dtype=">u8", buffer=raw, strides=(1,))
    inside = np.ones(len(windows), dtype=bool)
    inside[(np.cumsum(lengths)[:-1, None] - ORDER + np.arange(ORDER)).ravel()] = False
    return windows.astype(np.uint64)[inside]


def slices(lengths: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Neighbouring texts of about SLICE_BYTES together, and their bytes."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    first = 0
    while first < len(lengths):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLICE_BYTES)))
        last = min(last, len(lengths))
        yield slice(first, last), slice(int(ends[first]), int(ends[last]))
        first = last


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs. Sorts ``values`` in place."""
    values.sort()
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:len(values)])
    return values[starts], np.diff(starts, append=len(values))


def merged(known: np.ndarray, n: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of both, in order; n stays with the known ones and is 0 for others."""
    keys, n = np.concatenate([known, other]), np.concatenate([n, np.zeros(len(other), dtype=np.int64)])
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
    return keys[first], n[first]


def squeeze(values: np.ndarray) -> bytes:
    """Eight-byte values, compressed byte by byte of all of them."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def unsqueeze(data: bytes, size: int, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=8 * size, codec="zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).reshape(-1).view(kind)


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return (mix(keys) % np.uint64(parts)).astype(np.int64)


def last_three(events: np.ndarray) -> np.ndarray:
    """The last three bytes of the context of packed predictions."""
    return events >> np.uint64(8) & np.uint64(0xFFFFFF)


def shortened(codes: np.ndarray) -> np.ndarray:
    """Code lengths to within one part in 4096, as small numbers that compress well."""
    return (codes.astype(np.float32).view(np.uint32) + np.uint32(1 << 11)) >> np.uint32(12)


def restored(short: np.ndarray) -> np.ndarray:
    return (short.astype(np.uint32) << np.uint32(12)).view(np.float32).astype(float)


class Pack:
    """Some plain texts, those for training first."""

    def __init__(self, row: dict):
        self.raw = np.frombuffer(pa.decompress(row["raw"], decompressed_size=row["bytes"], codec="zstd"), dtype=np.uint8)
        self.lengths, self.words = np.array(row["lengths"]), np.array(row["words"])
        self.trained = row["n_trained"]

    def events(self, is_word: bool, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All words as hashes, or all predictions, class by class: their places in order and their values.

        A class has the events of some neighbouring parts. A word's place is its number in the
        pack, a prediction's is the byte at which its context starts.
        """
        if is_word:
            values = np.empty(int(self.words.sum()), dtype=np.uint64)
            kind = np.empty(len(values), dtype=np.uint8)
        else:
            values = np.ndarray(len(self.raw) - ORDER, dtype=">u8", buffer=self.raw, strides=(1,))
            kind = np.full(len(self.raw), CLASSES, dtype=np.uint8)
        at = 0
        for _, span in slices(self.lengths):
            if is_word:
                found = word_hashes(self.raw[span].tobytes())
                values[at:at + len(found)] = by = found
            else:
                found = values[span].astype(np.uint64)
                by = last_three(found)
            kind[at:at + len(found)] = part_of(by, parts) * CLASSES // parts
            at += len(found)
        if not is_word:
            # Contexts don't reach into the next text.
            kind[(np.cumsum(self.lengths)[:, None] - ORDER + np.arange(ORDER)).ravel()] = CLASSES
        for i in range(CLASSES):
            places = np.flatnonzero(kind == i)
            if len(places):
                yield places, values[places].astype(np.uint64)

    def limit(self, is_word: bool) -> int:
        """The first place that is not in a text for training."""
        return int((self.words if is_word else self.lengths)[:self.trained].sum())


def pack_texts(docs: DataFrame) -> DataFrame:
    """Documents in packs. ``ends`` are the distinct last four bytes of predictions in training."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list] = ([], [], [])
        task, made, size = TaskContext.get().partitionId(), 0, 0

        def pack() -> pa.RecordBatch:
            ids, trained = pa.concat_arrays(held[0]), np.concatenate(held[1])
            order = np.argsort(~trained, kind="stable")
            texts = [held[2][i] for i in order]
            lengths, n_trained = np.array([len(text) for text, _ in texts]), int(trained.sum())
            raw = b"".join(text for text, _ in texts)
            ends = [np.zeros(0, dtype=np.uint32)]
            for part, span in slices(lengths[:n_trained]):
                found = predictions(np.frombuffer(raw, dtype=np.uint8)[span], lengths[part])
                ends.append(runs(found.astype(np.uint32))[0])
            listed = lambda values: pa.array([values])
            ids = ids.take(pa.array(order))
            columns = {
                "pack": pa.array([task << 32 | made]), "raw": pa.array([pa.Codec("zstd", compression_level=3).compress(raw, asbytes=True)]),
                "bytes": pa.array([len(raw)]), "n_trained": pa.array([n_trained]),
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), "lengths": listed(lengths),
                "words": listed(np.array([n for _, n in texts])), "ends": listed(np.unique(np.concatenate(ends)).astype(np.int64))}
            for part in held:
                part.clear()
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            marks = batch.column("trained").fill_null(False).to_numpy(zero_copy_only=False).astype(bool)
            first = 0
            for i, text in enumerate(batch.column("text")):
                held[2].append(plain(text.as_py()))
                size += len(held[2][-1][0])
                if size >= PACK_BYTES or i == len(marks) - 1:
                    held[0].append(batch.column("doc_id").slice(first, i + 1 - first))
                    held[1].append(marks[first:i + 1])
                    first = i + 1
                if size >= PACK_BYTES:
                    yield pack()
                    made, size = made + 1, 0
        if held[2]:
            yield pack()

    return docs.select("doc_id", "text", "trained").mapInArrow(
        gather, f"pack long, raw binary, bytes long, n_trained long, doc_ids array<{kind}>, "
                "lengths array<long>, words array<long>, ends array<long>")


def by_part(keys: np.ndarray, is_word: bool, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The positions of the keys of each part, in order. Words are split by their hash, predictions by
    the last three bytes of their context."""
    part = part_of(keys if is_word else last_three(keys), parts)
    order = np.argsort(part, kind="stable")
    found, n = runs(part)
    ends = np.cumsum(n)
    for i, end, size in zip(found.tolist(), ends.tolist(), n.tolist()):
        yield i, order[end - size:end]


def _grouped(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids' index per row, and the sum of values per distinct id."""
    found, which = np.unique(ids, return_inverse=True)
    return which, np.bincount(which, weights=values, minlength=len(found))


class ShortContexts:
    """Counts of bytes after contexts of up to two bytes, once for each byte before the context."""

    def __init__(self, ends: np.ndarray, n: np.ndarray):
        """``ends`` are distinct contexts of two bytes with the byte after them, packed."""
        two = np.zeros(1 << 24, dtype=np.float32)
        two[ends] = n
        two = two.reshape(65536, 256)
        seen = two > 0
        one = seen.reshape(256, 256, 256).sum(axis=0)
        none = (one > 0).sum(axis=0)
        # For each order: counts, their sum, distinct bytes, and the count of what the next longer order has seen.
        self.two = two, two.sum(axis=1), seen.sum(axis=1)
        self.one = one, one.sum(axis=1), (one > 0).sum(axis=1), \
            np.einsum("abc,bc->ab", seen.reshape(256, 256, 256), one).reshape(-1)
        self.none = none, none.sum(), (none > 0).sum(), (one > 0) @ none


def code_lengths(events: np.ndarray, n: np.ndarray, short: ShortContexts) -> np.ndarray:
    """log10 probability of each distinct event, given whole subtrees of contexts by their last three bytes."""
    byte, context = (events & np.uint64(255)).astype(np.int64), events >> np.uint64(8)
    pair = (context & np.uint64(65535)).astype(np.int64)
    last = pair & 255
    out, open_ = np.zeros(len(events)), np.ones(len(events), dtype=bool)
    longer_kinds = np.zeros(len(events))       # distinct bytes seen in the longer context
    longer: tuple | None = None                # its context index, and one row of each pair that it has seen
    for k in range(ORDER, -1, -1):
        if k >= 3:
            times = n
            if longer is not None:
                times = np.zeros(len(events))
                times[longer[1]] = 1
            suffix = context & np.uint64((1 << 8 * k) - 1)
            which, count = _grouped(suffix << np.uint64(8) | byte.astype(np.uint64), times)
            here, total = _grouped(suffix, times)
            seen = count[which]
            first = np.zeros(len(count), dtype=np.int64)
            first[which] = np.arange(len(events))
            first = first[count > 0]
            total, kinds = total[here], np.bincount(here[first], minlength=len(total))[here]
        elif k == 2:
            seen, total, kinds = short.two[0][pair, byte], short.two[1][pair], short.two[2][pair]
        elif k == 1:
            seen, total, kinds = short.one[0][last, byte], short.one[1][last], short.one[2][last]
        else:
            seen, total, kinds = short.none[0][byte], short.none[1], short.none[2]
        if k >= 2:
            excluded = 0.0
            if longer is not None:
                excluded = np.bincount(longer[0][longer[1]], weights=seen[longer[1]], minlength=len(events))[longer[0]]
        else:
            excluded = short.one[3][pair] if k == 1 else short.none[3][last]
        # Pay for the byte or for an escape.
        left, new = total - excluded, kinds - longer_kinds
        hit, miss = open_ & (seen > 0), open_ & (seen == 0) & (left > 0)
        out[hit] += np.log10((seen - DISCOUNT)[hit] / left[hit])
        out[miss] += np.log10(DISCOUNT * new[miss] / left[miss])
        open_ &= ~hit
        longer_kinds = kinds
        if k >= 3:
            longer = here, first
    return out - np.where(open_, np.log10(max(1, 256 - short.none[2])), 0)


ANSWER = "pack long, is_word boolean, part long, size long, answer binary, kinds long"


def answer_packs(packs: DataFrame, parts: int) -> DataFrame:
    """For each pack and part, how often its words occur in training, and the code lengths of its predictions."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pack = Pack(row)
                for is_word in (False, True):
                    for places, values in pack.events(is_word, parts):
                        trained = int(np.searchsorted(places, pack.limit(is_word)))
                        keys, n = merged(*runs(values[:trained]), runs(values[trained:])[0])
                        for part, at in by_part(keys, is_word, parts):
                            yield pa.RecordBatch.from_pylist([{
                                "pack": row["pack"], "is_word": is_word, "part": part, "size": len(at),
                                "keys": squeeze(keys[at]), "n": squeeze(n[at])}])

    ends = packs.select(F.explode("ends").alias("end")).distinct() \
        .groupBy(F.col("end").bitwiseAND(0xFFFFFF).alias("end")).count().toPandas()
    short = packs.sparkSession.sparkContext.broadcast((ends["end"].to_numpy(dtype=np.int64), ends["count"].to_numpy()))

    def answer(rows: pa.Table) -> pa.Table:
        asked = rows.to_pylist()
        keys, which = np.unique(np.concatenate([unsqueeze(r["keys"], r["size"], np.uint64) for r in asked]), return_inverse=True)
        n = np.bincount(which, weights=np.concatenate([unsqueeze(r["n"], r["size"], np.int64) for r in asked]), minlength=len(keys))
        is_word = asked[0]["is_word"]
        found = n if is_word else shortened(code_lengths(keys, n, ShortContexts(*short.value)))
        found, at, out = found[which].astype(np.int64), 0, []
        for r in asked:
            out.append({"pack": r["pack"], "is_word": is_word, "part": r["part"], "size": r["size"],
                        "answer": squeeze(found[at:at + r["size"]]), "kinds": 0 if at else int((n > 0).sum())})
            at += r["size"]
        return pa.Table.from_pylist(out)

    return packs.select("pack", "raw", "bytes", "n_trained", "lengths", "words") \
        .mapInArrow(ask, "pack long, is_word boolean, part long, size long, keys binary, n binary") \
        .groupBy("is_word", "part").applyInArrow(answer, ANSWER)


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of every document by a model learned from those marked ``trained``.

    ``docs`` has doc_id, text and trained. Returns doc_id, trained, n_tokens (words and the end),
    n_known, train_tokens, base_score (the smoothed word model) and score. A NULL or empty text is
    its end alone. Repeated rows are scored each; words are told apart by 64-bit hashes.
    """
    packs = keep(pack_texts(docs), "text_packs")
    size, texts, words = packs.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in (
        F.col("bytes"), F.col("n_trained"),
        F.aggregate(F.slice("words", F.lit(1), F.col("n_trained").cast("int")), F.lit(0).cast("long"), lambda a, b: a + b)))).first()
    parts = size // PART_BYTES + CLASSES
    answers = keep(answer_packs(packs, parts), "text_answers")
    kinds = answers.where("is_word").agg(F.coalesce(F.sum("kinds"), F.lit(0))).first()[0] + (texts > 0)
    tokens = words + texts
    floor = tokens + SMOOTHING * (kinds + 1)

    def add_up(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.drop_columns(["doc_ids"]).to_pylist()[0]
        pack, answers = Pack(row), {(r["is_word"], r["part"]): r for r in right.to_pylist()}

        def add(is_word: bool, *values_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
            """For each text, the sums over its events of some values of what is known of them."""
            total = np.zeros((len(values_of), len(pack.lengths)))
            starts = np.cumsum(pack.words if is_word else pack.lengths)[:-1]
            for places, events in pack.events(is_word, parts):
                order = np.argsort(events)
                keys, n = runs(events)
                known = np.empty(len(keys), dtype=np.int64)
                for part, at in by_part(keys, is_word, parts):
                    known[at] = unsqueeze(answers[is_word, part]["answer"], len(at), np.int64)
                values = np.empty(len(places))
                owner = np.repeat(np.arange(total.shape[1]), np.diff(np.searchsorted(places, starts), prepend=0, append=len(places)))
                for sums, value in zip(total, values_of):
                    values[order] = np.repeat(value(known), n)
                    sums += np.bincount(owner, weights=values, minlength=len(sums))
            return total

        score, = add(False, restored)
        known, base = add(True, lambda counts: counts > 0, lambda counts: np.log10((counts + SMOOTHING) / floor))
        known, base = known + (texts > 0), base + np.log10((texts + SMOOTHING) / floor)
        return pa.table({
            "doc_id": left.column("doc_ids").combine_chunks().flatten(), "trained": np.arange(len(score)) < pack.trained,
            "n_tokens": pack.words + 1, "n_known": known.astype(np.int64), "train_tokens": np.full(len(score), tokens),
            "base_score": base, "score": score})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return packs.drop("ends").groupBy("pack").cogroup(answers.groupBy("pack")).applyInArrow(
        add_up, f"doc_id {kind}, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def for_training(doc_id: Column) -> Column:
    """Nine documents in ten, by a checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 10 != 0


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language model scores of the documents table."""
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("trained", for_training(F.col("doc_id")))
    return score_documents(docs).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
