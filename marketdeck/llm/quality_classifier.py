"""A quality classifier on document statistics: random Fourier features, ridge regression and
isotonic calibration.

Random Fourier features turn a Gaussian kernel over the statistics into an inner product, so the
kernel classifier becomes a linear one. Its normal equations are sums over documents: each
partition adds up its own part, and only matrices of a fixed size are shuffled and collected.
They are kept per fold, which gives scores for the labelled documents from models that did not
see them. The calibration curve from raw scores to probabilities is fitted on those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from marketdeck.llm.storage import keep, unused_name

STATISTICS = ("log_words", "word_length", "upper", "digits", "punctuation", "symbols", "marks",
              "line_breaks", "distinct_words", "distinct_pairs", "repeats", "distinct_lines",
              "beyond_ascii", "longest_word")
FEATURES = 256    # random features; the normal equations have this many rows and columns
FOLDS = 4
SCORE_STEPS = 400  # raw scores are calibrated on a grid of this many steps per unit


def _byte_classes() -> np.ndarray:
    """Per byte value, the character classes it belongs to, as columns of 0 and 1."""
    classes = np.zeros((256, 7))
    classes[list(range(65, 91)), 0] = 1                       # capitals
    classes[list(range(48, 58)), 1] = 1                       # digits
    classes[list(b".,;:'\"()-"), 2] = 1                       # ordinary punctuation
    classes[list(b"#*$%&|<>{}[]\\^~=_+@"), 3] = 1             # symbols
    classes[list(b"!?"), 4] = 1                               # marks
    classes[10, 5] = 1                                        # line breaks
    classes[list(range(128, 256)), 6] = 1                     # beyond ASCII
    return classes


CLASSES = _byte_classes()


def text_statistics(text: str | None) -> list[float]:
    """The statistics of one whole text, all near 0 to 5; a NULL text counts as empty."""
    raw = (text or "").encode()
    words = raw.lower().split()
    if not words:
        return [0.0] * len(STATISTICS)
    upper, digits, punctuation, symbols, marks, breaks, beyond = (
        np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) @ CLASSES / len(raw))
    n, lines = len(words), [line for line in raw.split(b"\n") if line.strip()]
    following = words[1:]
    repeats = sum(map(bytes.__eq__, words, following))
    pairs = len(set(zip(words, following)))
    return [np.log10(n), np.log(sum(map(len, words)) / n), 5 * upper, 10 * digits, 10 * punctuation,
            10 * symbols, 10 * marks, 10 * breaks, len(set(words)) / n, pairs / max(1, n - 1),
            repeats / n, len(set(lines)) / len(lines), 5 * beyond, np.log10(max(map(len, words)))]


@F.pandas_udf(ArrayType(DoubleType()))
def statistics_of(texts: pd.Series) -> pd.Series:
    return pd.Series([text_statistics(t) for t in texts])


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each text."""
    return docs.select("doc_id", statistics_of("text").alias("statistics"))


@dataclass
class QualityModel:
    """A fitted classifier; a few hundred kilobytes whatever it was trained on."""
    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray        # one column per fold left out, and a last one for all folds
    knots: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(z), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """The calibrated probability of label 1."""
        return np.interp(self.raw(statistics)[:, -1], self.knots, self.levels)


def _stacked(rows: pd.Series) -> np.ndarray:
    return np.array(rows.to_list(), dtype=float).reshape(len(rows), len(STATISTICS))


def _normal_equations(model: QualityModel):
    """Each partition's sums X'X and X'y per fold, one row of the matrix at a time."""
    def partition_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = len(model.phases) + 1
        sums = np.zeros((FOLDS, width, width + 1))
        for rows in batches:
            x, y, fold = model.features(_stacked(rows["statistics"])), rows["label"].to_numpy(float), rows["fold"].to_numpy()
            for f in np.unique(fold):
                part = x[fold == f]
                sums[f, :, :width] += part.T @ part
                sums[f, :, width] += part.T @ y[fold == f]
        for f in range(FOLDS):
            if sums[f].any():
                yield pd.DataFrame({"fold": f, "line": range(width), "sums": list(sums[f])})
    return partition_sums


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"fold": rows["fold"].iloc[:1], "line": rows["line"].iloc[:1],
                         "sums": [np.sum(rows["sums"].to_list(), axis=0)]})


def isotonic(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to ``value`` in weighted squares (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for v, w in zip(value, weight):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v1, w1, n1 = blocks.pop()
            v0, w0, n0 = blocks.pop()
            blocks.append([(v0 * w0 + v1 * w1) / (w0 + w1), w0 + w1, n0 + n1])
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def fit_quality(labelled: DataFrame, ridge: float = 1e-3, bandwidth: float = 4.0,
                seed: int = 7) -> QualityModel:
    """Fit on rows of doc_id, statistics and label (0 or 1).

    ``ridge`` is the penalty per training row, ``bandwidth`` the width of the kernel in standard
    deviations. Without any labelled row every text scores 0.5.
    """
    rng = np.random.default_rng(seed)
    d = len(STATISTICS)
    rows = keep(labelled.withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")), "labelled")
    moments = rows.agg(F.count(F.lit(1)), F.avg("label"), *[
        f(F.col("statistics")[i]) for i in range(d) for f in (F.avg, F.stddev_pop)]).first()
    n, share = moments[0], moments[1]
    model = QualityModel(
        np.array([moments[2 + 2 * i] or 0.0 for i in range(d)]),
        np.array([max(moments[3 + 2 * i] or 0.0, 1e-3) for i in range(d)]),
        rng.normal(size=(d, FEATURES)) / bandwidth, rng.uniform(0, 2 * np.pi, FEATURES),
        np.zeros((FEATURES + 1, FOLDS + 1)), np.array([0.0]), np.array([0.5]))
    if not n:
        return model
    parts = rows.mapInPandas(_normal_equations(model), "fold int, line int, sums array<double>")
    lines = parts.groupBy("fold", "line").applyInPandas(_add_up, parts.schema).toPandas()
    sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
    for fold, line, values in lines.itertuples(index=False):
        sums[fold, line] = values
    penalty = np.eye(FEATURES + 1) * ridge * n
    penalty[-1, -1] = 1e-9
    for k in range(FOLDS + 1):
        total = sums[[f for f in range(FOLDS) if f != k]].sum(axis=0)
        if total.any():
            model.weights[:, k] = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    def fold_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            raw = model.raw(_stacked(part["statistics"]))[np.arange(len(part)), part["fold"].to_numpy()]
            yield pd.DataFrame({"step": np.rint(np.clip(raw, -1, 2) * SCORE_STEPS).astype("int64"),
                                "label": part["label"].to_numpy("int64")})

    steps = rows.mapInPandas(fold_scores, "step long, label long").groupBy("step") \
        .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("good")).toPandas().sort_values("step")
    # One assumed row of average quality per step keeps the curve off certainty where rows are few.
    weight = steps["n"].to_numpy(float)
    level = (steps["good"].to_numpy(float) + 0.01 * share) / (weight + 0.01)
    model.knots, model.levels = steps["step"].to_numpy() / SCORE_STEPS, isotonic(level, weight)
    return model


def score_quality(statistics: DataFrame, model: QualityModel, column: str = "statistics") -> Column:
    """The score (0 to 1) of a column of document statistics."""
    shared = statistics.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(_stacked(rows)))

    return score(column)


def held_out(doc_id: Column) -> Column:
    """Documents that are kept for measuring and never trained on."""
    return F.coalesce(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1, F.lit(False))


def train_quality(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the labelled documents that are not held out.

    A document with several labels counts as good if any of them is 1; NULL labels are ignored.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    return fit_quality(statistics.join(known, "doc_id"))


def reject_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is at least 0.5, with the columns of ``docs``.

    The texts stay where they are: the fitted model is sent to each partition. NULL and empty
    texts are scored like any other; an empty table gives an empty result.
    """
    labelled = docs.join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    model = train_quality(document_statistics(labelled), labels)
    statistics, score = unused_name(docs, "statistics"), unused_name(docs, "quality_score")
    described = docs.withColumn(statistics, statistics_of("text"))
    return described.withColumn(score, score_quality(described, model, statistics)) \
        .where(F.col(score) >= 0.5).select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    statistics = keep(document_statistics(spark.read.parquet(f"{root}/documents.parquet")), "statistics")
    model = train_quality(statistics, spark.read.parquet(f"{root}/labels.parquet"))
    return statistics.withColumn("score", score_quality(statistics, model)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
