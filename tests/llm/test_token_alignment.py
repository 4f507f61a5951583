"""Token alignment against a plain version that lists every link."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketdeck.llm import token_alignment
from marketdeck.llm.token_counts import encoding, rank_file

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
BYTE_LEVEL.encode_special_tokens = True
PIECES, SPELLED, _ = token_alignment.right_pieces(os.path.join(FOLDER, token_alignment.PIECES))

ROWS = [(1, "The cat sat on the mat, uncharacteristically."), (1, "The cat sat on the mat, uncharacteristically."),
        (2, None), (3, ""), (None, "naïve café 漢字 😀😀   three  spaces\n\n\ttab"), (4, "a▁b stands for itself"),
        (5, "<|endoftext|> <s> </s> <0x0A> <unk>"), (6, "zq" * 3000 + " end"), (7, " "), (8, "\n"), (9, "x\u0000y"),
        (10, "the the The THE tHe"), (11, "don't we'll they're 12345 67-89")]


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.characters(exclude_categories=["Cs"]), max_size=60))
def test_rank_file_encodes_like_the_tokenizer_file(text):
    assert encoding(rank_file(FOLDER)).encode_ordinary(text) == BYTE_LEVEL.encode(text, add_special_tokens=False).ids


def plain(rows):
    """Groups as lists of ids on both sides, found by walking along both token sequences."""
    all_groups, held = [], defaultdict(int)
    for _, text in rows:
        groups = []
        left = BYTE_LEVEL.encode(" " + text, add_special_tokens=False).ids if text else []
        right = PIECES.encode(text) if text else []
        known = encoding(rank_file(FOLDER))
        if text and b"".join(SPELLED[i] for i in right) == (" " + text).encode():
            a, b, x, y, i, j = [], [], 0, 0, 0, 0
            while i < len(left) or j < len(right):
                if x <= y:
                    a.append(left[i])
                    x += len(known.decode_single_token_bytes(left[i]))
                    i += 1
                else:
                    b.append(right[j])
                    y += len(SPELLED[right[j]])
                    j += 1
                if x == y and a and b:
                    groups.append((a, b))
                    a, b = [], []
        all_groups.append(groups)
        for pair in {(p, q) for a, b in groups for p in a for q in b}:
            held[pair] += 1
    most = Counter()
    for (p, _), n in held.items():
        most[p] = max(most[p], n)
    out = []
    for (doc_id, _), groups in zip(rows, all_groups):
        links = [(p, q) for a, b in groups for p in a for q in b]
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                    sum(held[pair] == most[pair[0]] for pair in links), sum(held[pair] for pair in links),
                    hashlib.sha256(spelled.encode()).hexdigest() if groups else ""))
    return out


@pytest.mark.parametrize("pack_bytes, fan", [(6 << 20, 128), (40, 2)])
def test_alignment_matches_plain_version(spark, monkeypatch, pack_bytes, fan):
    monkeypatch.setattr(token_alignment, "PACK_BYTES", pack_bytes)
    monkeypatch.setattr(token_alignment, "FAN", fan)
    docs = spark.createDataFrame([(*row, 7) for row in ROWS], "doc_id long, text string, n_links int")
    found = token_alignment.align_tokens(docs).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    order = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found), key=order) == sorted(plain(ROWS), key=order)


def test_no_documents(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
