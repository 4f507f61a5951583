"""Language model scores against a plain model that walks through each text byte by byte."""

import math
import random
from collections import Counter, defaultdict

import pytest

from marketdeck.llm import lm_scoring

ORDER = 7


def plain(text):
    return b" " * ORDER + b" ".join((text or "").encode().lower().split()) + b"\n"


def learn(texts):
    """Per order, the counts of bytes after each context. Those of shorter contexts count the
    distinct bytes before them."""
    orders = [defaultdict(Counter) for _ in range(ORDER + 1)]
    for text in map(plain, texts):
        for i in range(ORDER, len(text)):
            orders[ORDER][text[i - ORDER:i]][text[i]] += 1
    for k in range(ORDER, 0, -1):
        for context, following in orders[k].items():
            orders[k - 1][context[1:]].update(following.keys())
    return orders


def score(text, orders):
    total, text = 0.0, plain(text)
    for i in range(ORDER, len(text)):
        excluded = set()
        for k in range(ORDER, -1, -1):
            known = {b: n for b, n in orders[k][text[i - k:i]].items() if b not in excluded}
            if text[i] in known:
                total += math.log10((known[text[i]] - 0.5) / sum(known.values()))
                break
            if known:
                total += math.log10(0.5 * len(known) / sum(known.values()))
                excluded |= set(known)
        else:
            total -= math.log10(256 - len(excluded))
    return total


@pytest.mark.parametrize("pack_bytes, part_bytes", [(32 << 20, 8 << 20), (300, 50)])
def test_scores_match_plain_model(spark, monkeypatch, pack_bytes, part_bytes):
    monkeypatch.setattr(lm_scoring, "PACK_BYTES", pack_bytes)
    monkeypatch.setattr(lm_scoring, "PART_BYTES", part_bytes)
    rng = random.Random(8)
    words = ["".join(rng.choice("abé ") for _ in range(rng.randrange(1, 9))) for _ in range(30)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(12))) for _ in range(60)] + [None, "", "漢字 zzz", "a" * 500]
    rows = [(i, text, i % 4 > 0) for i, text in enumerate(texts)]
    orders = learn([text for _, text, trained in rows if trained])
    found = lm_scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string, trained boolean")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.score == pytest.approx(score(texts[row.doc_id], orders), rel=1 / 4096)
