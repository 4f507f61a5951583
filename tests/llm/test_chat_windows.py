"""Chat windows: exact round trips, budgets and masks. All turns are made up."""

import hashlib
import os
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketdeck.llm import chat_windows
from marketdeck.llm.token_counts import encoding, rank_file

MARKED = st.text(alphabet="<|\\>\nn_imend start", max_size=40)
TURNS = "conv_id long, turn long, role string, text string, tokens string"


@given(st.lists(st.tuples(MARKED, MARKED), max_size=4))
def test_marks_in_texts_and_roles_survive(turns):
    written = "".join(f"{chat_windows.START}{chat_windows.escape_role(role)}\n{chat_windows.escape(text)}{chat_windows.END}\n"
                      for role, text in turns)
    assert chat_windows.read_turns(written) == turns


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def conversation(rng, conv_id, n, system=None):
    rows = [] if system is None else [(conv_id, 0, "system", system)]
    return rows + [(conv_id, 5 * i + 5, rng.choice(["user", "assistant"]), "word " * rng.choice([0, 1, 5, 20, 60, 150]))
                   for i in range(n)]


@pytest.mark.parametrize("block", [4096, 7])
def test_windows_hold_every_turn_once_within_the_budget(spark, monkeypatch, block):
    monkeypatch.setattr(chat_windows, "BLOCK", block)
    rng, budget, history = random.Random(4), 200, 50
    rows = conversation(rng, 1, 300, "Be brief.") + conversation(rng, 2, 300) + conversation(rng, 3, 40, "rule " * 120) \
        + conversation(rng, 4, 0, "Alone.") + conversation(rng, 5, 1) + conversation(rng, None, 9) \
        + [(6, None, None, None), (6, 1, "assistant", "<|im_end|>"), (7, 1, "user", "same"), (7, 1, "user", "same")]
    mixed = rng.sample(rows, len(rows))
    windows = chat_windows.format_conversations(spark.createDataFrame([(*row, "x") for row in mixed], TURNS), budget, history)
    found = {row.conv_id: row for row in chat_windows.read_back(windows).collect()}
    assert set(found) == {row[0] for row in rows}
    for conv_id, row in found.items():
        turns = [r for r in rows if r[0] == conv_id]
        said = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == digest("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(said), digest(said))
    known, repeats = encoding(rank_file(os.environ["TOKENIZER_DIR"])), 0
    for window in windows.collect():
        turns, new = chat_windows.read_turns(window.text), chat_windows.read_turns(window.text[window.new_from:])
        assert window.tokens == sum(len(known.encode_ordinary(chat_windows.escape(part))) for turn in turns for part in turn) + chat_windows.MARKS * len(turns)
        system = [r[3] for r in rows if r[0] == window.conv_id and r[2] == "system"]
        assert [text for role, text in turns if role == "system"] == system
        assert window.tokens <= budget or len(new) == 1 or window.conv_id == 3
        repeats += len(turns) - len(new) - (len(system) if window.place else 0)
        if window.conv_id in (1, 2) and window.place > 1:
            # The turns just before the new ones, in order.
            own = [r[2:] for r in rows if r[0] == window.conv_id]
            earlier = turns[len(system):len(turns) - len(new)]
            assert earlier == own[window.place - len(earlier):window.place]
    assert repeats > 50


def test_no_conversations(spark):
    assert chat_windows.format_conversations(spark.createDataFrame([], TURNS)).count() == 0
