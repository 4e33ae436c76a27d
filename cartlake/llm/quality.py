"""Scoring document quality with random Fourier features of document statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.worker_memory import release
from cartlake.llm.workspace import Workspace

#: Score from which on a document counts as good.
GOOD = 0.3
#: Random features, ridge penalty per row, and kernel width in standard deviations of a statistic times their root number.
FEATURES = 400
RIDGE = 1e-4
WIDTH = 1.0
#: Bins of raw scores that the calibration counts labels in.
BINS = 2000
SEED = 5

#: Bytes whose share of the text is one statistic each.
GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"#$%&*+=@^_~`", b"|<>[]{}/\\", b" ",
          b"\n", b"\t\r\x0b\x0c", bytes(range(128, 256)), bytes([*range(9), *range(14, 32), 127]))
STATISTICS = len(GROUPS) + 10


def statistics(text: bytes) -> list[float]:
    """Numbers that describe a whole text (UTF-8) and don't depend on its language; all 0 if it has no words."""
    words = text.split()
    if not words:
        return [0.0] * STATISTICS
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = [float(counts[np.frombuffer(g, np.uint8)].sum()) / len(text) for g in GROUPS]
    number, often = len(words), Counter(words)
    lines = [line for line in text.split(b"\n") if line]
    lengths = list(map(len, words))
    return [
        *shares, np.log1p(number), np.log1p(sum(lengths) / number), max(lengths) ** 0.25,
        len(often) / number, max(often.values()) / number,
        len(often) / number ** 0.8,  # distinct words fall with the length of any text
        sum(map(bytes.__eq__, words, words[1:])) / number,
        len(set(lines)) / len(lines), np.log1p(number / len(lines)),
        sum(map(bytes.istitle, words)) / number,
    ]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``statistics`` of every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            found = [statistics(t.as_py() or b"") for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["id", "statistics"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema[0].dataType.simpleString()}, statistics array<double>")


@dataclass
class QualityModel:
    """Scaling, random features, ridge weights and the calibration's steps."""

    centre: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    steps: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features: their dot products approximate a Gaussian kernel. The last one is constant."""
        scaled = np.clip((rows - self.centre) / self.scale, -6, 6)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(scaled @ self.waves + self.phases)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated probability that a document is of good quality."""
        return np.interp(self.raw(rows), *self.steps)


def isotonic(at: np.ndarray, good: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising means of ``good`` / ``rows`` by pooling neighbours that fall; ends get half a row of either label."""
    pools: list[list[float]] = []
    for x, g, n in zip(at, good, rows):
        pools.append([x * n, g, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    x, g, n = np.array(pools).T
    return x / n, (g + 0.5) / (n + 1)


def _matrix(batch: pa.RecordBatch, column: str = "statistics") -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(len(batch), -1)


def _summed(rows: DataFrame, sums, shape: tuple[int, ...], groups: int = 32) -> np.ndarray:
    """Add up an array that each partition computes: within partitions, then within groups of partitions."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if len(batch):
                total += sums(batch)
        yield pa.record_batch([pa.array([TaskContext.get().partitionId() % groups]), pa.array([total.tobytes()])],
                              ["part", "total"])

    def merge(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(t.as_py()) for t in parts.column("total"))
        return pa.table({"total": [total.tobytes()]})

    merged = rows.mapInArrow(partial, "part long, total binary").groupBy("part").applyInArrow(merge, "total binary")
    return sum((np.frombuffer(r["total"]) for r in merged.toLocalIterator()), np.zeros(int(np.prod(shape)))).reshape(shape)


def fit_quality(labelled: DataFrame, features: int = FEATURES, ridge: float = RIDGE, width: float = WIDTH) -> QualityModel | None:
    """Fit the classifier to rows with ``id``, ``statistics`` and a ``label`` of 0 or 1; None if there are none.

    Four fifths of the rows, by a hash of the id, give the normal equations of a
    ridge regression on the random features; every partition sums its own, so the
    driver gets matrices of a fixed size however many rows there are. The other
    fifth calibrates the scores.
    """
    rng = np.random.default_rng(SEED)
    moments = _summed(labelled, lambda b: np.stack([
        np.full(STATISTICS, float(len(b))), _matrix(b).sum(0), (_matrix(b) ** 2).sum(0)]), (3, STATISTICS))
    if not moments[0, 0]:
        return None
    centre = moments[1] / moments[0]
    scale = np.sqrt(np.maximum(moments[2] / moments[0] - centre ** 2, 1e-8))
    model = QualityModel(centre, scale, rng.normal(size=(STATISTICS, features)) / (width * np.sqrt(STATISTICS)),
                         rng.uniform(0, 2 * np.pi, features))

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.hstack([model.features(_matrix(batch)), batch.column("label").to_numpy()[:, None]])
        return rows.T @ rows

    calibrates = F.pmod(F.xxhash64(F.lit(SEED), "id"), F.lit(5)) == 0
    size = features + 1
    sums = _summed(labelled.where(~calibrates), equations, (size + 1, size + 1))
    penalty = ridge * max(sums[size - 1, size - 1], 1.0) * np.eye(size)
    penalty[-1, -1] = 1e-9
    model.weights = np.linalg.solve(sums[:size, :size] + penalty, sums[:size, size])

    def binned(batch: pa.RecordBatch) -> np.ndarray:
        raw = np.clip(model.raw(_matrix(batch)), -0.5, 1.5)
        at = np.minimum(((raw + 0.5) / 2 * BINS).astype(int), BINS - 1)
        return np.stack([np.bincount(at, w, BINS) for w in (raw, batch.column("label").to_numpy(), np.ones(len(batch)))])

    raw, good, rows = _summed(labelled.where(calibrates), binned, (3, BINS))
    held = rows > 0
    model.steps = isotonic(raw[held] / rows[held], good[held], rows[held]) if held.any() else (np.array([0., 1.]),) * 2
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, work: Workspace, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """The id and ``score`` (0 to 1, higher for better quality) of every row of ``docs``.

    Learns from the rows of ``labels`` (the id and a label of 0 or 1) whose document
    is there; null labels teach nothing. Without any labels all scores are 1. Only
    the text counts. Null and empty texts are scored like any other, by statistics of
    0. Rows that repeat an id are scored each.
    """
    measured = work.keep(document_statistics(docs, id_col, text_col))
    known = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    model = fit_quality(work.keep(measured.join(known, "id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_matrix(batch)) if model and len(batch) else np.ones(len(batch))
            yield pa.record_batch([batch.column("id"), pa.array(scores, pa.float64())], [id_col, "score"])

    return measured.mapInArrow(run, f"`{id_col}` {measured.schema['id'].dataType.simpleString()}, score double")


def good_documents(docs: DataFrame, labels: DataFrame, work: Workspace, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", least: float = GOOD) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, as ``quality_scores`` scores them.

    Texts are measured once more for it, so that whole rows need no shuffle.
    """
    measured = document_statistics(docs, id_col, text_col)
    known = labels.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    model = fit_quality(work.keep(measured.join(known, "id")))
    if model is None:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                texts = batch.column(text_col).cast(pa.binary())
                scores = model.score(np.array([statistics(t.as_py() or b"") for t in texts]))
                yield batch.filter(pa.array(scores >= least))

    return docs.mapInArrow(run, docs.schema)
