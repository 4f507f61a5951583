"""Corpus operators against brute force, on small made-up rows that include odd ones."""

import random
from collections import Counter

import numpy as np
import pytest

from marketdeck.llm import (components, decontamination, licenses, lm_scoring, mixing, ngram_join,
                            quality_classifier, quality_rules, secrets, sharding)
from marketdeck.session import run_folder

ODD = [(None, None, None), (1, "", "a"), (1, "", "a"), (2, " \n\t ", None), (3, "one", "b"),
       (4, "x" * 40_000, "b"), (5, "é ß 漢字 😀 " * 30, "c"), (5, "other text under the same id", "c")]


def table(spark, rows):
    # A column with a name that the operators use themselves.
    return spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, size int")


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("rows", [ODD, []])
def test_operators_take_odd_rows_and_empty_tables(spark, rows):
    docs, n = table(spark, rows), len(rows)
    benchmark = spark.createDataFrame([(1, None), (2, "short")], "item_id long, text string")
    assert sharding.shard_positions(docs, 3).count() == n
    assert sharding.shard_documents(docs, 3).columns == [*docs.columns, "shard"]
    assert mixing.mix_documents(docs)[0].count() == n
    assert mixing.repeat_documents(docs).columns == docs.columns
    assert secrets.scan_secrets(docs).count() == n
    assert licenses.scan_licenses(docs).count() == n
    assert quality_rules.judge_documents(docs, labels(spark)).count() == n
    assert quality_classifier.reject_low_quality(docs, labels(spark)).columns == docs.columns
    assert decontamination.find_leaks(docs, benchmark).count() == 0
    assert decontamination.drop_leaking(docs, benchmark).count() == n
    assert ngram_join.group_documents(docs).count() == n
    assert ngram_join.keep_one_of_each(docs).count() == n
    assert lm_scoring.score_documents(docs.selectExpr("doc_id", "text", "true AS trained")).count() == n


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_ngram_groups_match_all_pairs(spark):
    rng = random.Random(3)
    base = [str(i) for i in range(120)]
    rows = [(i, " ".join(rng.choice("abc") for _ in range(rng.randrange(14))), "s") for i in range(120)]
    for i in range(120, 260):
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(120)] = f"x{rng.randrange(10 ** 6)}"
        rows.append((i, " ".join(words), "s"))
    sets, least = [shingles(r[1]) for r in rows], list(range(len(rows)))

    def find(i):
        while least[i] != i:
            i = least[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = find(i), find(j)
                least[max(x, y)] = min(x, y)
    groups = {}
    for r in ngram_join.group_documents(table(spark, rows)).collect():
        groups.setdefault(r.group if r.group is not None else f"own {r.doc_id}", []).append(r.doc_id)
    got = {i: min(members) for members in groups.values() for i in members}
    assert got == {i: find(i) for i in range(len(rows))}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r.node: r.root for r in components.components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_edited_passages_are_found(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix strange potions"
    edited = item.replace("lazy", "lzy").replace("seven", "sevxen")
    docs = table(spark, [(1, "before " + edited + " after", "a"), (2, "nothing of the sort here " * 9, "a"), (3, item, "a")])
    found = {r.doc_id: r for r in decontamination.find_leaks(
        docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()}
    assert sorted(found) == [1, 3]
    assert (found[1].start, found[1].end, found[1].edits) == (7, 7 + len(edited), 2)
    assert found[3].edits == 0


def test_mix_meets_targets_within_limits(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 60), "abcd"[min(3, rng.randrange(9))]) for i in range(800)]
    mixed = [r.asDict() for r in mixing.mix_documents(table(spark, rows).drop("size"))[0].collect()]
    taken, target = Counter(), {}
    for r in mixed:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        assert r["target"] <= 3 * r["source_size"] + 1e-6
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in mixed))
    assert all(taken[s] == pytest.approx(target[s], rel=0.01) for s in target)


def test_rebalancing_moves_slots_into_the_new_shard_only():
    totals = {slot: 100 + slot % 7 for slot in range(240)}
    first = sharding.pack_slots(totals, 4, 240)
    grown = sharding.rebalance(first, totals, 5)
    assert {grown[s] for s in first if first[s] != grown[s]} == {4}
    filled = Counter()
    for slot, shard in grown.items():
        filled[shard] += totals[slot]
    assert max(filled.values()) - min(filled.values()) < 2 * max(totals.values())  # two slots


def test_copied_examples_are_told_from_owned_secrets(spark):
    # The credentials are made up for the test.
    rows = [(i, f"set password=example123 and key AKIA{'ABCD' * 4}", f"s{i}") for i in range(4)]
    rows.append((9, "😀 token = 'f00dfeed42'", "s9"))
    spans = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.spans] for r in secrets.scan_secrets(table(spark, rows)).collect()}
    assert sorted(spans[0]) == [("access", 32, 52, False), ("assign", 4, 23, False)]
    assert spans[9] == [("assign", 2, 21, True)]


def test_classifier_and_rules_on_held_out_documents(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    rows, marks = [], []
    for i in range(600):
        bad = i % 4 == 0
        rows.append((i, " ".join(word() + ("|" if bad else "") for _ in range(80)), "s"))
        marks.append((i, int(not bad), 0))
    docs, marked = table(spark, rows), labels(spark, marks[:400])
    kept = {r.doc_id for r in quality_classifier.reject_low_quality(docs, marked).collect()}
    assert kept == {i for i in range(600) if i % 4}
    judged = {r.doc_id for r in quality_rules.judge_documents(docs, marked).where("kept").collect()}
    assert judged == kept


def test_notices_are_found_where_their_words_are(spark):
    rows = [(1, "text\nThis work is licensed under the\nGNU General Public License, version 3.", "a"),
            (2, "Under the MIT-License", "a"), (3, "a public work of general interest", "a")]
    got = {r.doc_id: (r.labels, r.n_base) for r in licenses.scan_licenses(table(spark, rows)).collect()}
    assert got == {1: ("gpl-3", 0), 2: ("mit", 1), 3: ("", 0)}


def test_notices_are_found_however_they_are_wrapped(spark):
    rows = [(1, "# Permission is hereby\n# granted, free of charge,\n# to any person obtaining\n# a copy of this software", "a"),
            (2, "/*\n * This work is licensed under the\n *\n\n * GNU General Public License, version 3.\n */", "a"),
            (3, "Permission is hereby granted, free of charge, " + "and so on " * 20 + "to any person obtaining a copy of this software", "a")]
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(table(spark, rows)).collect()} == {1: "mit", 2: "gpl-3", 3: ""}


def model(texts, more_contexts=()):
    """Code lengths of all predictions in some texts, and of every byte after more contexts."""
    seen = Counter()
    for text in texts:
        raw = np.frombuffer(lm_scoring.plain(text)[0], dtype=np.uint8)
        seen.update(lm_scoring.predictions(raw, np.array([len(raw)])).tolist())
    ends = Counter(end & 0xFFFFFF for end in {event & 0xFFFFFFFF for event in seen})
    short = lm_scoring.ShortContexts(np.array(list(ends.keys())), np.array(list(ends.values())))
    for context in more_contexts:
        seen.update({context << 8 | byte: 0 for byte in range(256)})
    events = np.array(sorted(seen), dtype=np.uint64)
    return events, lm_scoring.code_lengths(events, np.array([seen[e] for e in events.tolist()]), short)


def test_next_bytes_have_probabilities_that_add_up_to_one():
    rng = random.Random(2)
    text = " ".join("".join(rng.choice("aabcd") for _ in range(rng.randrange(1, 12))) for _ in range(400))
    contexts = rng.sample(sorted({int(event) >> 8 for event in model([text])[0]}), 60)
    contexts += [int.from_bytes(context) for context in (b"zzzzzzz", b"zzzzzab", b"zzzz ab", b"zzzzzza")]
    events, scores = model([text], contexts)
    for context in contexts:
        assert (10 ** scores[events >> np.uint64(8) == context]).sum() == pytest.approx(1)


def test_text_score_is_the_sum_of_its_predictions(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "PART_BYTES", 20)
    texts = ["ab abc ba b", "Abc  ABC\tabcdefghijk é", "", "b"]
    docs = table(spark, [(i, text, "s") for i, text in enumerate(texts)])
    scored = {r.doc_id: r for r in lm_scoring.score_documents(docs.selectExpr("doc_id", "text", "true AS trained")).collect()}
    events, codes = model(texts)
    codes = dict(zip(events.tolist(), lm_scoring.restored(lm_scoring.shortened(codes)).tolist()))
    for i, text in enumerate(texts):
        line = b" " * 7 + b" ".join(text.encode().lower().split()) + b"\n"
        assert scored[i].score == pytest.approx(sum(codes[int.from_bytes(line[j:j + 8])] for j in range(len(line) - 7)))
        assert scored[i].n_tokens == len(text.split()) + 1
    held_out = lm_scoring.score_documents(docs.selectExpr("doc_id", "text", "doc_id <> 1 AS trained")).collect()
    assert [r.n_known for r in sorted(held_out, key=lambda r: r.doc_id)] == [5, 3, 1, 2]


def test_phrases_are_known_across_words(spark):
    rows = [(i, "one xab" if i % 2 else "two xac", "s") for i in range(40)] + [(40, "one xab", "s"), (41, "one xac", "s")]
    scored = {r.doc_id: r.score for r in lm_scoring.score_documents(
        table(spark, rows).selectExpr("doc_id", "text", "doc_id < 40 AS trained")).collect()}
    assert scored[40] > scored[41] + 1


def test_copies_of_known_text_score_above_unknown_text(spark):
    rows = [(i, "the river runs past the old mill and the new bridge", "s") for i in range(20)]
    rows += [(20, rows[0][1], "s"), (21, "qx zzkw vvbn jjqp wxyz kkrt ghhq pppl zxcv qwty mnbb", "s")]
    scored = {r.doc_id: r.score for r in lm_scoring.score_documents(
        table(spark, rows).selectExpr("doc_id", "text", "doc_id < 20 AS trained")).collect()}
    assert scored[20] > scored[21] + 50


def test_short_benchmark_items_are_found_in_whole_words(spark):
    items = [(1, "Pi?"), (2, "Who wrote it?"), (3, "the capital of France"), (4, "...")]
    rows = [(1, "İİ who WROTE it, then", "a"), (2, "pick a pile; is it pi", "a"), (3, "who wrote items", "a"),
            (4, "name the capitol of France now", "a"), (5, "breathe capital of Frances", "a"), (6, None, "a")]
    found = decontamination.find_leaks(table(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.end, r.edits) for r in found) == [(1, 2, 3, 15, 0), (2, 1, 19, 21, 0), (4, 3, 5, 26, 1)]


def test_a_digit_anywhere_makes_a_mixed_run(spark):
    # The key is made up for the test.
    key = "aB" * 60 + "7"
    spans = secrets.scan_secrets(table(spark, [(1, f"see {key} there", "s")])).first().spans
    assert [(s.kind, s.start, s.end, s.live) for s in spans] == [("mixed", 4, 4 + len(key), True)]


def test_examples_copied_through_one_owners_repositories(spark):
    # The credentials are made up for the test.
    rows = [(i, "token = example123", "one owner", f"r{i}") for i in range(5)] + [(5, "token = f00dfeed42", "one owner", "r1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, repo string")
    live = {r.doc_id: r.spans[0].live for r in secrets.scan_secrets(docs, repository="repo").collect()}
    assert live == {0: False, 1: False, 2: False, 3: False, 4: False, 5: True}


def test_rules_go_on_after_an_imprecise_one(spark):
    # The lowest values are bad, and so is every second row of one value in the middle.
    rows = [(i, int(i % 40 < 2 or (i % 40 == 20 and i % 80 < 40)), i % 40 / 40) for i in range(4000)]
    rest = ", ".join(f"0.0D AS {f}" for f in list(quality_rules.FEATURES)[1:])
    labelled = spark.createDataFrame(rows, "doc_id long, bad int, value double") \
        .selectExpr("doc_id", "bad", f"value AS {list(quality_rules.FEATURES)[0]}", *rest.split(", "))
    rules = quality_rules.learn_rules(labelled, thresholds=40)
    covered = labelled.where(" OR ".join(f"({r.sql})" for r in rules))
    assert covered.where("bad = 1").count() >= 200 and covered.where("bad = 0").count() == 0


def test_second_run_edits_the_slot_map(spark):
    rows = [(i, "w" * (i % 50), "s") for i in range(3000)]
    folder = run_folder(spark, "slot_map_test")
    place = lambda n, shards: {r.doc_id: r.shard for r in sharding.shard_documents(
        table(spark, rows[:n]), shards, slots=256, map_folder=folder).collect()}
    first, second = place(2500, 4), place(3000, 5)
    moved = {second[i] for i in first if first[i] != second[i]}
    stayed = sum(first[i] == second[i] for i in first) / len(first)
    assert 4 in moved and stayed > 0.75 and set(second.values()) == set(range(5))
    assert spark.read.parquet(folder).select("version").distinct().count() == 2


def test_near_duplicates_of_documents_with_clashing_columns(spark):
    docs = table(spark, [(1, "a b c d e f", "s"), (2, "a b c d e f", "s"), (None, "x", "s")]) \
        .selectExpr("*", "1 AS stays", "2 AS least", "3 AS text_hash", "4 AS turn")
    assert sorted(r.text for r in ngram_join.keep_one_of_each(docs).collect()) == ["a b c d e f", "x"]
