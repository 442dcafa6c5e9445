"""Quality classifier: ridge regression on random Fourier features, then isotonic calibration.

Each text is reduced to a short vector of statistics that do not depend on its language.
Random cosines of the standardised vector approximate a Gaussian kernel.  Partitions sum
their normal equations, the ridge weights solve the total, and an isotonic curve fitted on
rows kept out of that sum turns raw scores into probabilities.

A NULL or empty text has a vector of zeros and gets a score like any other.  Without any
usable label every score is 0.5.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.groups import stored
from loadwright.session import new_run_folder

#: Labelled rows used for fitting at most (those with the smallest hash of their id).
MAX_LABELLED = 200_000
FOURIER = 256
BANDWIDTH = 3.0
RIDGE = 1e-3
ACCEPT = 0.7

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_MARKS = "#*$%&|<>!?_=~^\\/{}[]"
_KINDS = {c: k for k, chars in enumerate((_MARKS, "0123456789", ".,;:'\"()-")) for c in chars}


def statistics(text: str | None) -> list[float]:
    """Language-independent statistics of one text; all but the first are shares or means."""
    words = _WORD.findall(text or "")
    if not words:
        return [0.0] * 12
    n, chars = len(words), sum(map(len, words))
    kinds = [0, 0, 0]
    for c, k in _KINDS.items():
        kinds[k] += text.count(c)
    lines = [line for line in text.split("\n") if line.strip()]
    upper = sum(w.isupper() and len(w) > 1 for w in words)
    return [
        np.log1p(n),
        chars / n,
        kinds[0] / chars * 5,
        kinds[1] / chars * 5,
        kinds[2] / chars * 5,
        upper / n,
        len(set(words)) / n * np.log1p(n) ** 0.5,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        sum(w[-1] in _MARKS for w in words) / n,
        len(set(lines)) / max(1, len(lines)),
        sum(len(w) == 1 for w in words) / n,
        min(1.0, len(lines) / n * 5),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) of every row of ``docs`` (doc_id, text)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"]
            )

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInArrow(compute, "doc_id long, stats array<double>")


@dataclass
class QualityModel:
    """Weights of the kernel approximation and the knots of the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    knots: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))
    levels: np.ndarray = field(default_factory=lambda: np.array([0.5, 0.5]))

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.waves + self.shift) * np.sqrt(2 / len(self.shift))
        return np.column_stack([waves, np.ones(len(stats))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1; raw scores break ties within a level."""
        raw = self.raw(stats)
        level = np.interp(raw, self.knots, self.levels)
        return np.clip(0.998 * level + 0.002 / (1 + np.exp(-4 * np.clip(raw, -9, 9))), 0, 1)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares non-decreasing fit of y over x: the mean x and level of each block."""
    order = np.argsort(x, kind="stable")
    blocks: list[list[float]] = []
    for a, b in zip(x[order], y[order], strict=True):
        blocks.append([a, b, 1.0])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            a2, b2, n2 = blocks.pop()
            a1, b1, n1 = blocks[-1]
            blocks[-1] = [(a1 * n1 + a2 * n2) / (n1 + n2), (b1 * n1 + b2 * n2) / (n1 + n2), n1 + n2]
    return np.array([b[0] for b in blocks]), np.array([b[1] for b in blocks])


def fit(labelled: DataFrame) -> QualityModel:
    """Fit on (doc_id, stats, label); a fifth of the rows only calibrates."""
    rows = labelled.where("label is not null and stats is not null")
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    folder = new_run_folder(labelled.sparkSession, "quality")
    rows.withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(5)) == 0).write.parquet(folder)
    rows = labelled.sparkSession.read.parquet(folder)
    width = len(statistics(None))
    moments = rows.select([F.col("stats")[i].alias(f"s{i}") for i in range(width)]).agg(
        *[f(f"s{i}") for f in (F.avg, F.stddev_pop) for i in range(width)]
    )
    found = np.array([x or 0.0 for x in moments.first()])
    rng = np.random.default_rng(11)
    model = QualityModel(
        found[:width],
        np.maximum(found[width:], 1e-3),
        rng.normal(size=(width, FOURIER)) / BANDWIDTH,
        rng.uniform(0, 2 * np.pi, FOURIER),
        np.zeros(FOURIER + 1),
    )

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, right, n = np.zeros((FOURIER + 1, FOURIER + 1)), np.zeros(FOURIER + 1), 0
        for batch in batches:
            x = model.features(np.array(batch.column(0).to_pylist()).reshape(len(batch), width))
            gram, right, n = gram + x.T @ x, right + x.T @ batch.column(1).to_numpy(), n + len(x)
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "gram": [gram.tobytes()], "moment": [right.tobytes()]})

    fitting = rows.where("not calibrates").select("stats", F.col("label").cast("double"))
    parts = fitting.coalesce(16).mapInArrow(sums, "n long, gram binary, moment binary").collect()
    n = sum(p.n for p in parts)
    if not n:
        return model
    gram = sum(np.frombuffer(p.gram).reshape(FOURIER + 1, -1) for p in parts)
    moment = sum(np.frombuffer(p.moment) for p in parts)
    model.weights = np.linalg.solve(gram + RIDGE * n * np.eye(len(gram)) / FOURIER, moment)
    table = rows.where("calibrates").select("stats", F.col("label").cast("double")).toArrow()
    if len(table):
        x = model.raw(np.array(table["stats"].to_pylist()).reshape(len(table), width))
        model.knots, model.levels = isotonic(x, table["label"].to_numpy())
    else:
        model.knots, model.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs``.

    ``labels`` has doc_id and quality.  Rows whose crc32 of the id leaves remainder 2 when
    divided by 4 are held out: their labels are never read.
    """
    folder = new_run_folder(docs.sparkSession, "statistics")
    with_statistics(docs).write.parquet(folder)
    stats = docs.sparkSession.read.parquet(folder)
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(4)) == 2
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").alias("label")).where(~held_out)
    model = fit(stats.join(known, "doc_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = np.array(batch.column(1).to_pylist()).reshape(len(batch), -1)
            score = model.score(stats) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    scored = stats.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def quality_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the ``labels`` table."""
    return quality_scores(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    )


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the classifier rejects."""
    bad = stored(quality_scores(docs, labels).where("predicted = 0 and doc_id is not null").select("doc_id").distinct())
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)
