"""Find benchmark items in documents, word for word or paraphrased.

Items and passages are compared as TF-IDF vectors in a latent space: a randomised singular value decomposition
of the items' passages, computed by Spark's tasks, with word weights from all documents. A passage whose cosine with an item is high is a
candidate. Items longer than the longest passage are looked for in pieces. A candidate counts when the longest common subsequence covers most of the item, and most of the item's
answer, its last part, as well.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.common import BLANK, array_sum, read_documents
from llm.textscan import scan, slices

#: Items, or pieces of long ones, looked for in one pass; a larger benchmark takes several.
BLOCK = 4_000
RANK = 256
POWER_STEPS = 3
COSINE = 0.45
COMMON = 0.7
#: The answer is the last third of an item.
ANSWER, ANSWER_COMMON = 1 / 3, 0.6
#: Words in a passage. An item or piece is compared with passages of the next span up, which start every quarter span.
SPANS = (8, 16, 32, 64, 128, 256)

FOUND = "doc_id long, item_id long, common double, first_word long"


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a row of the table at a time as bits of one integer."""
    places: dict[int, int] = {}
    for k, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for x in b.tolist():
        hit = row & places.get(x, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def latent_words(entries: DataFrame, n_items: int, n_words: int) -> np.ndarray:
    """Coordinates of all words, in their order, on the leading axes: a randomised singular value decomposition.

    ``entries`` (word, item, value) are the TF-IDF matrix of the items. They are dealt by word, so each task holds
    whole columns and adds its share to a table of items by axes. Spark's driver orthogonalises that table only.
    """
    rank = min(RANK, n_items, n_words)
    dealt = entries.repartition("word")

    def columns(batches: Iterator[pa.RecordBatch], basis: np.ndarray) -> tuple | None:
        """Words of the part, their vectors in ``basis``, and for each entry its word's number, item and value."""
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return None
        word, item, value = (np.concatenate([b.column(k).to_numpy() for b in parts]) for k in range(3))
        order = np.argsort(word, kind="stable")
        word, item, value = word[order], item[order], value[order]
        first = np.concatenate([[True], word[1:] != word[:-1]])
        return word[first], np.add.reduceat(value[:, None] * basis[item], np.flatnonzero(first)), np.cumsum(first) - 1, item, value

    def stretched(basis: np.ndarray) -> np.ndarray:
        def share(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
            found = columns(batches, basis)
            if found is None:
                return None
            _, vectors, number, item, value = found
            total = np.zeros((n_items, rank))
            np.add.at(total, item, value[:, None] * vectors[number])
            return total

        return np.linalg.qr(array_sum(dealt, share).reshape(n_items, rank))[0]

    basis = np.random.default_rng(5).normal(size=(n_items, rank))
    for _ in range(POWER_STEPS):
        basis = stretched(basis)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = columns(batches, basis)
        if found is not None:
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found[0]) + 1) * rank, pa.int32()),
                                             pa.array(found[1].astype(np.float32).ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), lists], names=["word", "vector"])

    table = dealt.mapInArrow(vectors, "word long, vector array<float>").toArrow().combine_chunks()
    word = table.column("word").to_numpy().view(np.uint64)
    found = pa.concat_arrays(table.column("vector").chunks).flatten().to_numpy().reshape(-1, rank)[np.argsort(word)]
    # turn the vectors so that the axes have length one and stand at right angles
    power, turn = np.linalg.eigh((found.T @ found).astype(np.float64))
    real = power > 1e-6 * power[-1]
    return found @ (turn[:, real] / np.sqrt(power[real])).astype(np.float32)


class LatentItems:
    """Items of a block in the latent space of their own passages."""

    def __init__(self, spark: SparkSession, ids: np.ndarray, hashes: list[np.ndarray], vocabulary: np.ndarray, weight: np.ndarray):
        self.ids, self.hashes, self.vocabulary = ids, hashes, vocabulary
        cut = [np.array_split(h, -(-len(h) // SPANS[-1])) for h in hashes]
        pieces = [piece for own in cut for piece in own]
        # item of each piece, and where in the item the piece begins
        self.item = np.repeat(np.arange(len(ids)), [len(own) for own in cut])
        self.offset = np.concatenate([np.cumsum([0, *map(len, own[:-1])]) for own in cut])
        # words of no item weigh as an item's word does on average
        self.weight = np.append(weight, weight.mean()).astype(np.float32)
        size = np.array([len(piece) for piece in pieces])
        cell, n = np.unique(np.repeat(np.arange(len(pieces)), size) * len(vocabulary)
                            + np.searchsorted(vocabulary, np.concatenate(pieces)), return_counts=True)
        piece, word = np.divmod(cell, len(vocabulary))
        value = n * weight[word]
        value /= np.sqrt(np.bincount(piece, weights=value ** 2))[piece]
        entries = spark.createDataFrame(pa.table({"word": vocabulary.view(np.int64)[word], "item": piece, "value": value}))
        axes = latent_words(entries, len(pieces), len(vocabulary))
        items = np.add.reduceat(value[:, None].astype(np.float32) * axes[word], np.searchsorted(piece, np.arange(len(pieces))))
        # with more items than axes, part of an item lies outside the space; dividing by the part inside makes up
        # for that, so a copy of the item has a cosine of one however large the benchmark is
        self.items = items / np.maximum((items ** 2).sum(axis=1, keepdims=True), 1e-6)
        self.words = np.vstack([axes * weight[:, None], np.zeros((1, axes.shape[1]))]).astype(np.float32)
        self.span = np.array(SPANS)[np.minimum(np.searchsorted(SPANS, size), len(SPANS) - 1)]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """(start of a passage, piece) where the cosine is high enough; passages may reach over text ends."""
        number = self.numbers(hashes)
        weight = self.weight[number]
        total = np.concatenate([[0.0], np.cumsum(weight.astype(np.float64) ** 2)])
        inside = np.concatenate([[0.0], np.cumsum(np.where(number < len(self.vocabulary), weight.astype(np.float64) ** 2, 0.0))])
        for span in np.unique(self.span):
            own = np.flatnonzero(self.span == span)
            start = np.arange(0, max(1, len(hashes) - span // 2), span // 4)
            end = np.minimum(start + span, len(hashes))
            norm = np.sqrt(np.maximum(total[end] - total[start], 1e-9))
            # words of items have to make up that much of a passage, else its cosine is too low with all of them
            likely = np.flatnonzero(inside[end] - inside[start] >= (COSINE * norm) ** 2)
            quarter = span // 4
            padded = np.append(number, np.full(2 * span, len(self.vocabulary)))
            for begin in range(0, len(likely), 4096):
                some = likely[begin:begin + 4096]
                # neighbouring passages share quarters, so each quarter is placed in the latent space once
                wanted = np.unique((some[:, None] + np.arange(4)).ravel())
                parts = self.words[padded[wanted * quarter]]
                for k in range(1, quarter):
                    parts += self.words[padded[wanted * quarter + k]]
                at = np.searchsorted(wanted, some)
                latent = parts[at] + parts[at + 1] + parts[at + 2] + parts[at + 3]
                cosine = latent @ self.items[own].T / norm[some][:, None]
                for p, piece in zip(*np.nonzero(cosine >= COSINE)):
                    yield int(start[some[p]]), int(own[piece])

    def confirm(self, words: np.ndarray, at: int, item: int) -> float:
        """Share of the item that the text has in order around ``at``; 0 if too little of it or of its answer.

        ``at`` is where the item would begin.
        """
        own = self.hashes[item]
        span = SPANS[min(np.searchsorted(SPANS, len(own)), len(SPANS) - 1)]
        around = words[max(0, at - len(own)):at + max(span, len(own)) + len(own)]
        share = common_length(own, around) / len(own)
        answer = own[-max(1, int(len(own) * ANSWER)):]
        return share if share >= COMMON and common_length(answer, around) >= ANSWER_COMMON * len(answer) else 0.0


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, ``common`` and ``first_word``.

    ``common`` is the share of the item's words found in order. Items or texts that are null or have no words
    match nothing. The benchmark is read in blocks of bounded size.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    wanted = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    pieces = F.ceil(F.size(F.split("text", BLANK + "+")) / SPANS[-1])
    n_blocks = -(-(wanted.agg(F.sum(pieces)).first()[0] or 1) // BLOCK)
    found = None
    for block in range(n_blocks):
        items = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toArrow()
        own = _find_block(texts, items.column("item_id").to_numpy(), items.column("text").combine_chunks())
        found = own if found is None else found.unionByName(own)
    return found.groupBy("doc_id", "item_id").agg(F.max("common").alias("common"), F.min("first_word").alias("first_word"))


def _find_block(texts: DataFrame, ids: np.ndarray, items: pa.Array) -> DataFrame:
    words = scan(items, lower=True)
    hashes = np.split(words.hashes(), words.first[1:-1])
    full = [k for k in range(len(ids)) if len(hashes[k])]
    if not full:
        return texts.sparkSession.createDataFrame([], FOUND)
    vocabulary = np.unique(np.concatenate([hashes[k] for k in full]))

    def documents_with(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(len(vocabulary) + 1)
        for batch in batches:
            for part in slices(batch):
                found = scan(part.column(0), lower=True)
                h = found.hashes()
                at = np.minimum(np.searchsorted(vocabulary, h), len(vocabulary) - 1)
                hit = vocabulary[at] == h
                pairs = np.unique(found.row[hit] * np.int64(len(vocabulary)) + at[hit])
                total[:-1] += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
            total[-1] += batch.num_rows
        return total

    counts = array_sum(texts.select("text"), documents_with)
    if counts is None:
        return texts.sparkSession.createDataFrame([], FOUND)
    latent = LatentItems(texts.sparkSession, ids[full], [hashes[k] for k in full], vocabulary,
                         np.log((counts[-1] + 1) / (counts[:-1] + 0.5)).clip(0.01))
    shared = texts.sparkSession.sparkContext.broadcast(latent)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part in slices(batch):
                found = scan(part.column(1), lower=True)
                h, docs, best = found.hashes(), part.column(0), {}
                for at, piece in shared.value.candidates(h) if len(h) else ():
                    item, offset = int(shared.value.item[piece]), int(shared.value.offset[piece])
                    # a passage may begin in one text and end in the next
                    for row in {int(found.row[at]), int(found.row[min(at + shared.value.span[piece] - 1, len(h) - 1)])}:
                        if best.get((row, item), (0, 0))[0] == 1:   # other pieces can't add to a whole copy
                            continue
                        first, last = found.first[row], found.first[row + 1]
                        begin = max(0, max(0, at - int(first)) - offset)
                        share = shared.value.confirm(h[first:last], begin, item)
                        if share > best.get((row, item), (0, 0))[0]:
                            best[row, item] = share, begin
                rows += [(docs[r].as_py(), int(shared.value.ids[i]), s, p) for (r, i), (s, p) in best.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], schema=pa.schema(
                    [("doc_id", pa.int64()), ("item_id", pa.int64()), ("common", pa.float64()), ("first_word", pa.int64())]))

    return texts.mapInArrow(work, FOUND)


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents of the corpus."""
    return find_items(read_documents(spark, data_dir), _benchmark(spark, data_dir))


def _benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))


def without_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = find_items(docs, _benchmark(spark, data_dir)).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, F.col("doc_id") == F.col("_leak"), "left_anti")
