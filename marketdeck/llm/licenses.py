"""License scanning as an exact set-similarity join of text blocks with license notices.

A notice is found where a block of text holds at least a given share of its distinct words. Blocks
are all windows of twice as many words as the notice has, wherever lines break, so that a notice may
be wrapped and have comment marks or a few other words in between.

The words of each notice are ordered by how rare they are in the corpus. A text that holds enough of
them must hold one of the first few, so the rare words at the front of each notice form a small
inverted index; most texts miss it and are done. Length and position bounds and the words of the
whole text settle most others before windows are compared.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CONTAINMENT = 0.9

# Phrases that name a license wherever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Notices by which works are put under a license.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-3", "GNU General Public License as published by the Free Software Foundation, either version 3"),
    ("gpl-2", "GNU General Public License as published by the Free Software Foundation, either version 2"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by", "Licensed under a Creative Commons Attribution 4.0 International License"),
]


def words(text: str | None) -> list[bytes]:
    """Words of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return WORDS.findall((text or "").encode().lower())


class NoticeIndex:
    """Notices with their words in global frequency order, and an index of their prefixes."""

    def __init__(self, notices: list[tuple[str, str]], frequency: dict[bytes, int],
                 containment: float = CONTAINMENT):
        self.notices, self.prefixes = [], {}
        for label, notice in notices:
            order = sorted(set(words(notice)), key=lambda w: (frequency.get(w, 0), w))
            needed = math.ceil(containment * len(order) - 1e-9)
            for position, word in enumerate(order[:len(order) - needed + 1]):
                self.prefixes.setdefault(word, []).append((len(self.notices), position))
            self.notices.append((label, order, needed, 2 * len(words(notice))))
        self.rare = frozenset(self.prefixes)

    def matches(self, found: list[bytes]) -> dict[str, float]:
        """Labels of the notices that a text's words contain, with the largest share in one window."""
        out: dict[str, float] = {}
        first: dict[int, int] = {}
        held = set(found)
        for word in held & self.rare:
            for notice, position in self.prefixes[word]:
                first[notice] = min(position, first.get(notice, position))
        for notice, position in first.items():
            label, order, needed, window = self.notices[notice]
            # Words before the first hit are missing, and a short text can't hold enough.
            if len(held) >= needed and len(order) - position >= needed \
                    and sum(word in held for word in order[position:]) >= needed:
                most = most_in_window(found, frozenset(order), window)
                if most >= needed:
                    out[label] = max(out.get(label, 0.0), most / len(order))
        return out


def most_in_window(found: list[bytes], wanted: frozenset[bytes], window: int) -> int:
    """The largest number of distinct wanted words among so many neighbouring words."""
    inside: Counter[bytes] = Counter()
    places: deque[int] = deque()
    most = 0
    for place, word in enumerate(found):
        if word in wanted:
            places.append(place)
            inside[word] += 1
            while places[0] <= place - window:
                gone = found[places.popleft()]
                inside[gone] -= 1
                if not inside[gone]:
                    del inside[gone]
            most = max(most, len(inside))
    return most


def notice_frequencies(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> dict[bytes, int]:
    """In how many texts each word of the notices occurs. Only these few words are collected."""
    wanted = frozenset(w for _, notice in notices for w in words(notice))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for rows in batches:
            for text in rows["text"]:
                seen.update(wanted.intersection(words(text)))
        yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})

    counts = docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in counts.collect()}


def phrase_places(found: list[bytes]) -> list[tuple[int, str]]:
    """Word positions at which a phrase starts, with its label."""
    joined, out = b" " + b" ".join(found) + b" ", []
    for phrase, label in PHRASES.items():
        needle = b" " + phrase.encode() + b" "
        at = joined.find(needle)
        while at >= 0:
            out.append((joined.count(b" ", 0, at), label))
            at = joined.find(needle, at + 1)
    return out


def scan_text(text: str | None, index: NoticeIndex) -> tuple:
    found = words(text)
    labels = index.matches(found)
    places = phrase_places(found) if any(w in (text or "").lower() for w in ("license", "cc")) else []
    base = {label for _, label in places}
    starts = [start for start, _ in places]
    return (len(found), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | set(labels))),
            1.0 if base else max(labels.values(), default=0.0))


FIELDS = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
          "base_labels": "string", "labels": "string", "score": "double"}


def license_marks(text: Column, index: NoticeIndex) -> Column:
    @F.pandas_udf(f"struct<{','.join(f'{name}:{kind}' for name, kind in FIELDS.items())}>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan_text(t, index) for t in texts], columns=list(FIELDS))
        return found.astype({"first_word": "Int64", "last_word": "Int64"})
    return scan(text)


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """The licenses that each document names, one row per row of ``docs``.

    ``labels`` joins the labels of phrases and of notices; ``score`` is 1 for a phrase, else the
    largest share of a notice's words found in one window. NULL and empty texts have no labels.
    """
    index = NoticeIndex(notices, notice_frequencies(docs, notices), containment)
    return docs.select("doc_id", license_marks(F.col("text"), index).alias("found")).select("doc_id", "found.*")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in the documents table."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
