"""Token counts that follow edits, against counting the whole text again."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from marketdeck.llm import token_counts

ENCODER = token_counts.encoding(token_counts.rank_file(os.environ["TOKENIZER_DIR"]))
TEXT = st.text(alphabet="ab c.\n'sé1", max_size=900)
EDITS = st.lists(st.tuples(st.integers(0, 950), st.integers(0, 300), TEXT), max_size=4)


@settings(max_examples=150, deadline=None)
@given(TEXT, EDITS)
def test_edited_tree_counts_like_the_whole_text(text, edits):
    text, tree, _ = token_counts.edit_text(text, token_counts.build_tree(text, ENCODER), edits, ENCODER)
    assert tree.tokens[1] == len(ENCODER.encode_ordinary(text))
    assert tree.chars[1] == len(text)


def test_counts_of_a_table(spark):
    docs = spark.createDataFrame([(1, "one two three"), (1, "one two three"), (2, None), (None, "four")], "doc_id long, text string")
    edits = spark.createDataFrame([(1, 3, 4, " and a half"), (9, 0, 1, "x")], "doc_id long, start int, removed int, inserted string")
    got = sorted((r.doc_id or 0, r.tokens_before, r.tokens_after) for r in token_counts.recount(docs, edits).collect())
    count = lambda text: len(ENCODER.encode_ordinary(text))
    edited = (1, count("one two three"), count("one and a half three"))
    assert got == [(0, count("four"), count("four")), edited, edited, (2, 0, 0)]
