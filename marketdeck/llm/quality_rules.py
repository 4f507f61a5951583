"""Quality rules learned as an ordered decision list.

Sequential covering learns rules that recognise bad documents: a rule is a short conjunction of
thresholds on document statistics. It is grown on one part of the labelled rows by information
gain, cut back on the other, and the rows it covers are set aside before the next rule. The list
becomes one ``CASE`` expression, which people can read and Spark can run anywhere.

All counting is Spark aggregation. Only totals per statistic and threshold reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketdeck.llm.storage import bound, keep

SPACE = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

# Statistics that rules may use, as SQL over the counts of text_counts().
FEATURES = {
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
}
MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words in repeated windows


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text.

    ``words`` must be a column or a bound value, as it is used several times.
    """
    windows = F.slice(F.transform(words, lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))),
        F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda w, i: F.coalesce(F.get(ordered, i - 1)["hash"] == w["hash"], F.lit(False))
                         | F.coalesce(F.get(ordered, i + 1)["hash"] == w["hash"], F.lit(False)))
        return bound(twice["at"], lambda at: F.size(F.array_union(
            F.array_union(at, F.transform(at, lambda p: p + 1)), F.transform(at, lambda p: p + 2))))

    return bound(windows, lambda found: F.when(
        F.size(F.array_distinct(found["hash"])) < F.size(found), bound(F.array_sort(found), covered)).otherwise(0))


def text_counts(docs: DataFrame) -> DataFrame:
    """Word, line and character counts of every text, one row per row; a NULL text has none."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    counted = docs.select(
        "doc_id",
        bound(words, lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
            F.size(F.array_distinct(w)).alias("n_distinct_words"),
            repeated_window_words(w).alias("n_repeat_words"))).alias("words"),
        bound(lines, lambda x: F.struct(
            F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).alias("n_capitals"))
    return counted.select("doc_id", *[F.col(c).cast("long").alias(c.split(".")[-1]) for c in (
        "words.n_words", "words.word_chars", "n_symbols", "lines.n_dup_lines", "words.n_repeat_words",
        "words.n_distinct_words", "lines.n_lines", "n_capitals")])


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds, with what it covered in training."""
    terms: tuple[str, ...]
    bad: int
    good: int

    @property
    def sql(self) -> str:
        return " AND ".join(self.terms)


def _best_term(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[str, float] | None:
    """The threshold with the greatest information gain on ``rows``."""
    names = list(cuts)
    totals = {(r[0], r[1]): (r[2], r[3]) for r in rows.select("bad", F.explode("steps").alias("s"))
              .groupBy("s.feature", "s.step").agg(F.sum("bad"), F.sum(1 - F.col("bad"))).collect()}
    best = None
    for f, name in enumerate(names):
        steps = [totals.get((f, step), (0, 0)) for step in range(len(cuts[name]) + 1)]
        bad, good = sum(s[0] for s in steps), sum(s[1] for s in steps)
        if not bad:
            return None
        below = [0, 0]
        for cut, (b, g) in zip(cuts[name], steps):
            below = [below[0] + b, below[1] + g]
            for sign, p, n in (("<=", *below), (">", bad - below[0], good - below[1])):
                if p:
                    gain = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good)))
                    if gain > 1e-9 and (best is None or gain > best[1]):
                        best = (f"{name} {sign} {cut:.6f}", gain)
    return best


def learn_rules(labelled: DataFrame, max_terms: int = 3, min_precision: float = 0.95,
                thresholds: int = 24, min_share: float = 0.01) -> list[Rule]:
    """Learn an ordered list of rules for bad rows.

    ``labelled`` has doc_id, the features and ``bad`` (0 or 1). Thresholds are tried halfway between
    neighbouring quantiles of the bad and of the good rows. A rule that fewer than ``min_precision``
    of the covered rows bear out is not listed; its rows are set aside and learning goes on with the
    others. It ends when nothing tells bad rows from good ones any more, or when a rule would cover
    less than ``min_share`` of the bad rows. Without bad rows the list is empty.
    """
    ranks = [i / thresholds for i in range(thresholds + 1)]
    spread = labelled.groupBy("bad").agg(*[F.percentile_approx(f, ranks, 10000).alias(f) for f in FEATURES]).collect()
    cuts = {}
    for f in FEATURES:
        seen = sorted({float(v) for r in spread for v in r[f]})
        cuts[f] = [round((low + high) / 2, 6) for low, high in zip(seen, seen[1:])]
    passed = lambda f: sum([(F.col(f) > c).cast("int") for c in cuts[f]], F.lit(0))
    steps = F.array(*[F.struct(F.lit(i).alias("feature"), passed(f).alias("step"))
                      for i, f in enumerate(FEATURES)])
    rows = keep(labelled.withColumns({"steps": steps, "grow": F.xxhash64("doc_id") % 3 != 0}), "rule_rows") \
        if spread else labelled
    rules: list[Rule] = []
    tried: list[str] = []
    least = max(1.0, min_share * (rows.agg(F.sum("bad")).first()[0] or 0))
    while spread:
        left = rows.where(" AND ".join(["true", *[f"NOT ({terms})" for terms in tried]]))
        terms: list[str] = []
        while len(terms) < max_terms:
            term = _best_term(left.where(" AND ".join(["grow", *terms])), cuts)
            if term is None:
                break
            terms.append(term[0])
        if not terms:
            break
        tests = [F.expr(" AND ".join(terms[:k + 1])) for k in range(len(terms))]
        cover = left.agg(*[F.count(F.when(test & (F.col("bad") == bad) & part, 1))
                           for test in tests for part in (~F.col("grow"), F.lit(True)) for bad in (1, 0)]).first()
        cover = [cover[4 * k:4 * k + 4] for k in range(len(terms))]
        worth = [(p - n) / (p + n + 1) for p, n, _, _ in cover]
        k = worth.index(max(worth))
        rule = Rule(tuple(terms[:k + 1]), *cover[k][2:])
        if rule.bad < least:
            break
        tried.append(rule.sql)
        if rule.bad >= min_precision * (rule.bad + rule.good):
            rules.append(rule)
    return rules


def decision(rules: list[Rule]) -> Column:
    """The first rule that a row meets, as text; NULL if it meets none."""
    if not rules:
        return F.lit(None).cast("string")
    return F.expr("CASE " + " ".join(f"WHEN {r.sql} THEN '{r.sql}'" for r in rules) + " END")


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, the fixed checks and the learned verdict of every document.

    Too few words or too much repetition fail a document outright. The others are kept unless a
    rule learned from ``labels`` covers them; ``rule`` names it. NULL and empty texts fail. Where a
    document has several labels it counts as good if one of them says so.
    """
    counts = keep(text_counts(docs), "text_counts").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))) \
        .withColumns({name: F.expr(f"CAST({sql} AS DOUBLE)") for name, sql in FEATURES.items()})
    known = labels.where("quality IS NOT NULL").groupBy("doc_id") \
        .agg((1 - F.max("quality")).cast("int").alias("bad"))
    rules = learn_rules(counts.where(~F.col("base_failed")).join(known, "doc_id")
                        .select("doc_id", "bad", *FEATURES))
    return counts.withColumn("rule", decision(rules)) \
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    judged = judge_documents(spark.read.parquet(f"{root}/documents.parquet"),
                             spark.read.parquet(f"{root}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "rule")
