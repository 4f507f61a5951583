"""Chat transcripts as training texts that fit a budget of tokens.

A conversation is cut into spans of whole turns by running sums of their tokens: each stretch of the
sum, as long as the budget leaves room for after the system turn and some history, makes one span of
the turns that start in it. A last turn that reaches far over the end gets a span of its own. So
every span follows from the sums alone, wherever its turns lie, and a conversation of any length is
worked on by many tasks. Each span becomes a window: the system turn, the turns just before the span
as far as the budget allows, and the span. Only the assistant's texts in the span are under the loss
mask; those repeated as history are not.

Turns are marked as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``. Where a text holds
``<|`` itself, a backslash is put in between, and one more where there are some already. No text can
then end a turn or forge one, and ``read_turns`` gives back what was put in.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketdeck.functions.ranking import weighted_positions
from marketdeck.llm.storage import keep
from marketdeck.llm.token_counts import encoding, rank_file

BUDGET = 2048    # tokens of a window
HISTORY = 512    # tokens of a window that may repeat earlier turns
START, END = "<|im_start|>", "<|im_end|>"
MARKS = 4        # tokens of a turn's marks and line breaks
BLOCK = 4096     # turns that are joined with what is known of their conversation in one group

WINDOW = "struct<place:long,text:string,new_from:int,loss:array<struct<start:int,end:int>>,tokens:long>"

TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted text."""
    return [(unescape_role(role), unescape(said)) for role, said in TURN.findall(text)]


def count_turns(turns: DataFrame, ranks: str) -> DataFrame:
    """Roles and texts as they are written, and their tokens."""
    @F.pandas_udf("struct<role:string,text:string,tokens:long>")
    def write(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        known = encoding(ranks)
        rows = [(escape_role(role or ""), escape(text or "")) for role, text in zip(roles, texts)]
        tokens = [len(known.encode_ordinary(role)) + len(known.encode_ordinary(text)) + MARKS for role, text in rows]
        return pd.DataFrame({"role": [r for r, _ in rows], "text": [t for _, t in rows], "tokens": tokens})

    return turns.withColumn("written", write("role", "text")).select("conv_id", "turn", "written.*")


def place_turns(turns: DataFrame) -> DataFrame:
    """Each turn with ``place``, its place in its conversation, ``before``, the tokens before it
    without the system turn's, and ``system``, the conversation's system turn.

    All turns are put in one order that is split over tasks, so a conversation may be of any length.
    """
    keyed = turns.withColumn("tie", F.xxhash64("role", "text"))
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "tie")]
    placed = keep(weighted_positions(keyed, order, weight="tokens"), "placed_turns") \
        .withColumn("block", F.expr(f"_dbefore DIV {BLOCK}"))
    opening = F.min_by(F.struct("role", "text", "tokens"), "_dbefore")
    first = placed.groupBy(F.col("conv_id").alias("of")).agg(
        F.min("_dbefore").alias("first"), F.min("_before").alias("start"), opening.alias("system"),
        F.explode(F.sequence(F.min("block"), F.max("block"))).alias("of_block"))
    system = F.when(F.col("system.role") == "system", F.col("system"))
    place = F.col("_dbefore") - F.col("first")
    of_system = F.when(place > 0, F.coalesce(system["tokens"], F.lit(0))).otherwise(0)
    return placed.join(first, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block"))).select(
        "conv_id", "role", "text", "tokens", system.alias("system"), place.alias("place"),
        (F.col("_before") - F.col("start") - of_system).alias("before"))


def write_windows(turns: list[dict], system: dict | None, stretch: int, room: int, budget: int, history: int) -> list[dict]:
    """The windows of the turns that start in one stretch. ``turns`` also has those shortly before."""
    turns = sorted(turns, key=lambda t: t["place"])
    own = [t for t in turns if t["before"] // room == stretch]
    spans = [own]
    if len(own) > 1 and own[-1]["before"] + own[-1]["tokens"] > (stretch + 1) * room + history:
        spans = [own[:-1], own[-1:]]
    out = []
    for span in spans:
        place, since = span[0]["place"], span[0]["before"] - history
        always = [system] if system and place else []
        left = budget - sum(t["tokens"] for t in always + span)
        repeated: list[dict] = []
        for turn in reversed(turns):
            if len(always) <= turn["place"] < place:
                left -= turn["tokens"]
                if left < 0 or turn["before"] < since:
                    break
                repeated.insert(0, turn)
        text, loss, at, new_from = [], [], 0, 0
        for i, turn in enumerate(always + repeated + span):
            if i == len(always + repeated):
                new_from = at
            head = f"{START}{turn['role']}\n"
            if i >= len(always + repeated) and turn["role"] == "assistant":
                loss.append({"start": at + len(head), "end": at + len(head) + len(turn["text"])})
            text.append(f"{head}{turn['text']}{END}\n")
            at += len(text[-1])
        out.append({"place": place, "text": "".join(text), "new_from": new_from, "loss": loss,
                    "tokens": sum(t["tokens"] for t in always + repeated + span)})
    return out


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY,
                         tokenizer_folder: str | None = None) -> DataFrame:
    """Windows of every conversation that together hold each turn once as new.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by
    turn, NULL first; those with the same number by a hash, so that runs agree. NULL roles and texts
    count as empty, rows without conv_id as one conversation, and repeated rows as turns of their
    own. A first turn of the role ``system`` opens every window. Returns conv_id, place (of the
    window's first new turn), text, new_from (where the new turns start; repeated ones stand before),
    loss (spans of characters under the loss mask) and tokens.

    ``history`` is at most a quarter of the budget. Turns are never cut: a window goes over the
    budget only where a turn doesn't fit beside the system turn, or where the system turn leaves less
    than twice the history. An empty table gives an empty result.
    """
    if not 0 < 4 * history <= budget:
        raise ValueError("history must be at most a quarter of the budget")
    placed = place_turns(count_turns(turns, rank_file(tokenizer_folder)))
    # Tokens of new turns in a window. A turn that starts less than the history before the next stretch is history there.
    room = F.greatest(F.lit(budget - history) - F.coalesce("system.tokens", F.lit(0)), F.lit(history)).cast("long")
    stretch = F.floor(F.col("before") / F.col("room"))
    after = F.col("before") + history >= (stretch + 1) * F.col("room")
    turn = F.struct("place", "before", "tokens", "role", "text")
    groups = placed.withColumn("room", room).withColumn("own", stretch) \
        .withColumn("stretch", F.explode(F.when(after, F.array(stretch, stretch + 1)).otherwise(F.array(stretch)))) \
        .groupBy("conv_id", "stretch").agg(
            F.collect_list(turn).alias("turns"), F.any_value("system").alias("system"), F.any_value("room").alias("room"),
            F.max(F.col("own") == F.col("stretch")).alias("has_own")).where("has_own")

    @F.pandas_udf(f"array<{WINDOW}>")
    def write(turns: pd.Series, system: pd.DataFrame, stretch: pd.Series, room: pd.Series) -> pd.Series:
        opening = [s if s["role"] == "system" else None for s in system.to_dict("records")]
        return pd.Series([write_windows(list(t), s, int(k), int(r), budget, history)
                          for t, s, k, r in zip(turns, opening, stretch, room)])

    return groups.select("conv_id", F.explode(write("turns", "system", "stretch", "room")).alias("window")) \
        .select("conv_id", "window.*")


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, to compare it with the source.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break for each new turn),
    loss_chars and loss_sha256 (of all text under the loss mask) and formatted_chars. A digest is
    taken in order, so a conversation's windows pass through one task, a batch at a time.
    """
    kind = windows.schema["conv_id"].dataType.simpleString()

    columns = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row: dict = {}
        turns, loss = hashlib.sha256(), hashlib.sha256()

        def done() -> pa.RecordBatch:
            found = row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}
            return pa.RecordBatch.from_pydict({"conv_id": pa.array([found["conv_id"]], id_type)} | {name: [found[name]] for name in columns})

        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for window in batch.to_pylist():
                if not row or row["conv_id"] != window["conv_id"]:
                    if row:
                        yield done()
                    row = {"conv_id": window["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                for role, said in read_turns(window["text"][window["new_from"]:]):
                    turns.update(f"{role}\n{said}\n".encode())
                    row["n_turns"] += 1
                for span in window["loss"]:
                    said = unescape(window["text"][span["start"]:span["end"]])
                    loss.update(said.encode())
                    row["loss_chars"] += len(said)
                row["formatted_chars"] += len(window["text"])
        if row:
            yield done()

    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
