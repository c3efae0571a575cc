"""A quality score for texts, learned from labelled documents.

Words get vectors by random indexing: every word has a fixed sparse random index vector, and a word's own
vector is the sum of the index vectors of its neighbours all over the corpus. A word takes part twice, as itself
and by its form (ending, case, repetition), so words never seen before have a vector too. A document is the mean
of its word vectors. A network with one hidden layer turns it into a probability, calibrated by a temperature
fitted on labels that the network did not learn from.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.common import array_sum, crc_bucket, read_documents, stored
from llm.textscan import mix, scan, slices

FOLDS = 5
CUT = 0.3
#: Rows of the vector table: half for words, half for forms, both by hash.
SLOTS, WIDTH = 1 << 13, 32
REACH = 2
#: Labelled documents that the network is fitted on, at most.
FIT_ROWS = 30_000
HIDDEN = 24

_SIGN = np.where(mix(np.arange(SLOTS, dtype=np.uint64)) & np.uint64(1), 1.0, -1.0)
_PLACE = (mix(np.arange(SLOTS, dtype=np.uint64) + np.uint64(SLOTS)) % np.uint64(WIDTH)).astype(np.int64)


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of each word as itself and by its form, and where the texts begin."""
    words = scan(texts)
    hashes, data, end = words.hashes(), words.data, words.end
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), words.first
    upper = lambda at: ((data[at] >= 65) & (data[at] <= 90)).astype(np.uint64)
    last = data[end - 1].astype(np.uint64)
    before = np.where(end - words.start > 1, data[np.maximum(end - 2, 0)], 0).astype(np.uint64)
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]]).astype(np.uint64)
    caps = upper(words.start) + 2 * upper(np.minimum(words.start + 1, end - 1))
    form = mix(((last * np.uint64(256) + before) * np.uint64(4) + caps) * np.uint64(2) + again)
    half = np.uint64(SLOTS // 2)
    return (hashes % half).astype(np.int64), (form % half + half).astype(np.int64), words.first


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all slots, from every whole text."""

    def neighbours(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(SLOTS * WIDTH)
        for batch in batches:
            for part in slices(batch):
                word, form, first = terms(part.column(0))
                row = np.repeat(np.arange(len(first) - 1), np.diff(first))
                for step in range(1, REACH + 1):
                    near = np.flatnonzero(row[step:] == row[:-step])
                    for a, b in ((near, near + step), (near + step, near)):
                        for own, other in ((word, word), (form, form)):
                            total += np.bincount(own[a] * WIDTH + _PLACE[other[b]], weights=_SIGN[other[b]],
                                                 minlength=SLOTS * WIDTH)
        return total

    total = array_sum(docs.select("text"), neighbours)
    table = np.zeros((SLOTS, WIDTH)) if total is None else total.reshape(SLOTS, WIDTH)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def document_vectors(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """(doc_id, vector): means over the whole text; a text without words has zeros."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                word, form, first = terms(part.column(1))
                out = np.zeros((part.num_rows, 2 * WIDTH), dtype=np.float32)
                full = np.flatnonzero(np.diff(first))
                if len(full):
                    for k, slots in enumerate((word, form)):
                        out[full, k * WIDTH:(k + 1) * WIDTH] = np.add.reduceat(vectors[slots], first[full], axis=0)
                    out /= np.maximum(np.diff(first), 1)[:, None]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1) * 2 * WIDTH, pa.int32()), pa.array(out.ravel()))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["doc_id", "vector"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, vector array<float>")


class Network:
    """Two layers and a temperature; without labels it says 0.5 for everything."""

    def __init__(self, x: np.ndarray, y: np.ndarray, epochs: int = 60, rate: float = 0.01):
        self.temperature, self.mean, self.scale = 1.0, np.zeros(2 * WIDTH), np.ones(2 * WIDTH)
        rng = np.random.default_rng(11)
        self.weights = [rng.normal(0, 0.1, (2 * WIDTH, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
        if not len(x):
            return
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        order = rng.permutation(len(x))
        held, rest = order[:len(x) // 5], order[len(x) // 5:]
        self.weights[2], self.weights[3] = rng.normal(0, 0.1, HIDDEN), np.array([np.log((y.mean() + 0.01) / (1.01 - y.mean()))])
        self._fit(x[rest], y[rest], epochs, rate, rng)
        if len(held):
            logit, choices = self.logit(x[held]), np.geomspace(0.3, 5, 40)
            loss = [np.mean(np.logaddexp(0, logit / t) - y[held] * logit / t) for t in choices]
            self.temperature = float(choices[int(np.argmin(loss))])

    def logit(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.weights
        return np.tanh((x - self.mean) / self.scale @ w + b) @ v + c

    def _fit(self, x: np.ndarray, y: np.ndarray, epochs: int, rate: float, rng: np.random.Generator) -> None:
        mean, power, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for begin in range(0, len(x), 256):
                rows, step = order[begin:begin + 256], step + 1
                w, b, v, c = self.weights
                own = (x[rows] - self.mean) / self.scale
                hidden = np.tanh(own @ w + b)
                d = (1 / (1 + np.exp(-(hidden @ v + c))) - y[rows]) / len(rows)
                back = np.outer(d, v) * (1 - hidden ** 2)
                for k, g in enumerate((own.T @ back + 1e-4 * w, back.sum(axis=0), hidden.T @ d, np.array([d.sum()]))):
                    mean[k] += 0.1 * (g - mean[k])
                    power[k] += 0.01 * (g * g - power[k])
                    self.weights[k] = self.weights[k] - rate * mean[k] / (1 - 0.9 ** step) / (
                        np.sqrt(power[k] / (1 - 0.99 ** step)) + 1e-8)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x) / self.temperature, -40, 40)))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every document; only texts are scored.

    Labels of the held-out fold are not used. Labels without an id or a quality are ignored; of several for one
    document the mean counts. A null text is empty and is scored like any other.
    """
    pooled = stored(document_vectors(docs, word_vectors(docs)))
    known = (labels.where((crc_bucket(F.col("doc_id"), FOLDS) != 0) & F.col("quality").isNotNull())
             .groupBy(F.col("doc_id").alias("labelled")).agg(F.avg("quality").alias("quality")))
    sample = (pooled.join(known, F.col("doc_id") == F.col("labelled")).select("doc_id", "vector", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS).toArrow())
    x = sample.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, 2 * WIDTH)
    network = Network(x.astype(np.float64), sample.column("quality").to_numpy().astype(np.float64))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, 2 * WIDTH)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(network.probability(vectors))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return pooled.mapInArrow(work, f"doc_id {kind}, score double").select(
        "doc_id", (crc_bucket(F.col("doc_id"), FOLDS) == 0).alias("held_out"), "score",
        (F.col("score") >= CUT).cast("int").alias("predicted"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    return score_quality(read_documents(spark, data_dir), labels)
