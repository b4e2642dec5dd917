"""Quality scores of documents: a Gaussian-kernel ridge fit over text statistics, calibrated to probabilities.

Every text is reduced to a few statistics: its size, the shares of character
classes, word lengths, and how much it repeats itself. Random Fourier features turn them into a space in which a linear
fit approximates one with a Gaussian kernel. The ridge fit needs only the sums
Z'Z and Z'y, which every task adds up over its own rows, so training data is never gathered. The fit's raw
scores are calibrated on rows that it has not seen: an isotonic step function maps them to the share of good
documents among those with such a score.

Fitting uses at most about ``TRAINING_ROWS`` labelled rows, a random sample of all; every document is scored.
A null or empty text has the statistics of an empty one. Without labels every score is 0.5. Rows with a null label
or id do not train; a document labelled twice counts twice.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.shipping import ship_with_tasks
from skillgrid.llm.tables import utf8
from skillgrid.sources.storage import materialized

ship_with_tasks(__name__)

TRAINING_ROWS = 200_000
FEATURES = 256
RIDGE = 1e-3
KERNEL_WIDTH = 4.0
# The class of each byte: lower case, upper case, digit, space, line break, sentence punctuation, other ASCII, non-ASCII.
BYTE_CLASS = bytes(
    7 if b >= 128 else 0 if chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit()
    else 3 if b in b" \t" else 4 if b in b"\r\n" else 5 if b in b".,;:'\"?!-()" else 6 for b in range(256)
)


def text_statistics(text: bytes) -> list[float]:
    """Size, shares of byte classes, word lengths and repetition of one UTF-8 text."""
    size = max(1, len(text))
    classes = np.bincount(np.frombuffer(text.translate(BYTE_CLASS), np.uint8), minlength=8) / size
    words = text.split()
    n = max(1, len(words))
    counts = Counter(words)
    lines = text.split(b"\n")
    pairs = len(set(zip(words, words[1:]))) / max(1, len(words) - 1) if len(words) > 1 else 1.0
    return [
        np.log1p(len(text)), np.log1p(len(words)), *np.sqrt(classes),
        (len(text) - len(words)) / n / 8, len(counts) / n, len(counts) / n**0.8, pairs, max(counts.values(), default=0) / n,
        text.count(b"!") / n, len(set(lines)) / len(lines), np.log1p(len(text) / len(lines)),
    ]


def statistics_table(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Columns ``id`` and ``stats``, one row per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [text_statistics(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(stats, pa.list_(pa.float64()))], ["id", "stats"])

    rows = documents.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, stats array<double>")


class KernelRidge:
    """Ridge regression on random Fourier features of standardized statistics."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.directions = rng.normal(size=(len(mean), FEATURES)) / KERNEL_WIDTH
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)

    def features(self, stats: np.ndarray) -> np.ndarray:
        # Far outliers say no more than moderate ones.
        scaled = np.clip((stats - self.mean) / self.spread, -8, 8)
        waves = np.sqrt(2 / FEATURES) * np.cos(scaled @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float64).reshape(len(column), -1)


def fit_ridge(training: DataFrame, model: KernelRidge) -> None:
    """Solve the normal equations of ``training`` (columns ``stats`` and ``label``), summed over its partitions."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                z = model.features(_matrix(batch["stats"]))
                total += z.T @ np.hstack([z, batch["label"].to_numpy(zero_copy_only=False)[:, None]])
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for row in training.mapInArrow(sums, "sums binary").toLocalIterator():
        total += np.frombuffer(row.sums).reshape(total.shape)
    gram, target = total[:, :-1], total[:, -1]
    model.weights = np.linalg.solve(gram + RIDGE * max(1.0, gram[-1, -1]) * np.eye(FEATURES + 1), target)


def isotonic_steps(scores: list[float], good: list[float], n: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Rising step function through grouped outcomes, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []  # score range, good, number
    for score, g, k in zip(scores, good, n):
        pools.append([score, score, g, k])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, high, g, k = pools.pop()
            pools[-1][1:] = high, pools[-1][2] + g, pools[-1][3] + k
    ends = np.array([[p[0], p[1]] for p in pools]).ravel()
    levels = np.repeat([(p[2] + 0.5) / (p[3] + 1) for p in pools], 2)  # never quite 0 or 1
    return ends, np.maximum.accumulate(levels)


def score_quality(
    documents: DataFrame, labels: DataFrame, train_rows: Column, calibration_rows: Column, id_column: str = "doc_id",
    text_column: str = "text", label_column: str = "quality",
) -> DataFrame:
    """One row per document: its id and ``score``, the calibrated probability of label 1.

    ``train_rows`` and ``calibration_rows`` are conditions on ``labels`` that choose the rows to fit on and to calibrate on.
    """
    stats = materialized(statistics_table(documents, id_column, text_column), "quality")
    usable = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    chosen = usable.where(train_rows | calibration_rows).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"), calibration_rows.alias("calibrates")
    )
    share = min(1.0, TRAINING_ROWS / max(1, chosen.count()))
    labelled = materialized(stats.join(chosen.sample(share, seed=3), "id").repartition(32), "quality")
    training = labelled.where("not calibrates")
    width = len(text_statistics(b""))
    moments = training.agg(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    steps = (np.array([0.0]), np.array([0.5]))
    model = KernelRidge(np.zeros(width), np.ones(width))
    if moments[0] is not None:
        model = KernelRidge(np.array(moments[:width]), np.array(moments[width:]))
        fit_ridge(training, model)

    def predictor(predict):
        @F.arrow_udf("double")
        def run(column: pa.Array) -> pa.Array:
            return pa.array(predict(_matrix(column)) if len(column) else [], pa.float64())

        return run(F.col("stats"))

    held = labelled.where("calibrates").select(F.round(predictor(model.raw), 3).alias("raw"), "label")
    bins = held.groupBy("raw").agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("raw").collect()
    if bins:  # scores rounded to a thousandth: a few thousand rows at most
        steps = isotonic_steps([b.raw for b in bins], [b.good for b in bins], [b.n for b in bins])
    return stats.select(
        F.col("id").alias(id_column), predictor(lambda s: np.interp(model.raw(s), *steps)).alias("score")
    )
