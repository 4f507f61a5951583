"""License scan and shards against plain loops over made-up texts."""

import math
import random
import re
import zlib
from collections import defaultdict

from marketdeck.llm import licenses, sharding

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def split(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", lowered)


def names_of(text):
    """Places of phrases, and the labels of phrases and notices, by looking at every place and window."""
    found = split(text)
    places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(found))
              if found[at:at + len(phrase.split())] == phrase.split()]
    labels = {label for _, label in places}
    for label, notice in licenses.NOTICES:
        wanted, size = set(split(notice)), 2 * len(split(notice))
        if any(len(wanted & set(found[at:at + size])) >= math.ceil(licenses.CONTAINMENT * len(wanted) - 1e-9) for at in range(len(found))):
            labels.add(label)
    starts = [at for at, _ in places]
    return len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))


def test_licenses_match_a_look_at_every_window(spark):
    rng = random.Random(5)
    pieces = [*PHRASES, *(notice for _, notice in licenses.NOTICES), "a plain line", "é漢字 İ", "version 2", "cc by"]

    def text():
        found = " ".join(rng.choices(pieces, k=rng.randint(0, 5))).split(" ")
        kept = [w.upper() if rng.random() < 0.2 else w for w in found if rng.random() > 0.06]
        return "".join(w + rng.choice([" ", "\n", "\n\n# ", "-"]) for w in kept)

    texts = [None, "", *(text() for _ in range(400))]
    got = licenses.scan_licenses(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.labels) for r in got} == dict(enumerate(map(names_of, texts)))


def test_shards_hold_every_document_once_at_near_equal_bytes(spark):
    rng = random.Random(6)
    texts = [None, "", *("é" * rng.randint(0, 300) for _ in range(4000))]
    rows = sharding.shard_positions(table(spark, texts), shards=6).collect()
    sizes, places = defaultdict(int), defaultdict(list)
    for r in rows:
        held = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(held) + 8, zlib.crc32(held))
        sizes[r.shard] += r.size
        places[r.shard].append(r.position)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert sorted(places) == list(range(6)) and all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values()) / 6
