"""How likely is each document's text under a language model learned from the corpus?

Words are counted over all training documents. The model is a small gated recurrent network over 256 symbols:
the most frequent words each have one, and all others share symbols by how they end. The network gives the
probability of the next symbol, the counts give the word within its symbol. Replicas of the network learn from
the partitions of the corpus and are averaged.

The counts of frequent words travel to every task (a table of fixed size); those of all others are joined by
word, so nothing that grows with the vocabulary is ever in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.common import array_sum, crc_bucket, read_documents, stored
from llm.gated_model import END, SYMBOLS, GatedModel
from llm.textscan import Words, mix, scan, slices

SMOOTHING = 0.1
FOLDS = 10
#: Words with a symbol of their own; the rest of the symbols are for word endings.
OWN = SYMBOLS // 2
#: Frequent words whose counts travel to every task, at most.
HEAD_WORDS = 1 << 18
HEAD_SLOTS = 1 << 21
#: The end of a text counts as a word; its key has the ending 0.
END_WORD = np.uint64(0x5BF03635F0A5B280)


def word_keys(words: Words) -> np.ndarray:
    """A 64-bit key per word whose lowest seven bits tell how the word ends."""
    size, data, end = words.end - words.start, words.data, words.end
    ending = data[end - 1].astype(np.uint64)
    for k in (2, 3):
        ending = ending * np.uint64(257) + np.where(size >= k, data[np.maximum(end - k, 0)], 0).astype(np.uint64)
    return (words.hashes() & ~np.uint64(OWN - 1)) | (mix(ending) & np.uint64(OWN - 1))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words of each text, each text closed by END_WORD, and where the texts begin."""
    words = scan(texts, lower=True)
    keys = np.insert(word_keys(words), words.first[1:], END_WORD)
    return keys, words.first + np.arange(len(words.first))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, c) over all whole texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(tokens(part.column(0))[0], return_counts=True) for part in slices(batch)]
            words, place = np.unique(np.concatenate([w for w, _ in found]), return_inverse=True)
            c = np.bincount(place, weights=np.concatenate([c for _, c in found])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(c)], names=["word", "c"])

    return docs.select("text").mapInArrow(work, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


class Lexicon:
    """Counts of frequent words by hash slot, and each word's symbol. A word whose slot is taken is not held."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, endings: np.ndarray, log_all: float):
        order = np.lexsort((words, counts))
        words, counts = words[order], counts[order]
        self.word = np.zeros(HEAD_SLOTS, dtype=np.uint64)
        self.log_c = np.zeros(HEAD_SLOTS, dtype=np.float64)
        self.symbol = np.full(HEAD_SLOTS, -1, dtype=np.int16)
        slot = self.slot(words)
        # the last write stays, so the most frequent word keeps a slot
        self.word[slot], self.log_c[slot] = words, np.log10(counts + SMOOTHING)
        top = [w for w in words[::-1][:OWN] if w != END_WORD][:OWN - 1]
        for k, w in enumerate([END_WORD, *top]):
            s = self.slot(np.array([w]))[0]
            if self.word[s] == w:
                self.symbol[s] = k
        self.log_ending, self.log_all = endings, log_all

    @staticmethod
    def slot(words: np.ndarray) -> np.ndarray:
        return ((words >> np.uint64(7)) & np.uint64(HEAD_SLOTS - 1)).astype(np.int64)

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbol of each word, whether its count is held, and the log of the smoothed count (else 0)."""
        slot = self.slot(words)
        held = self.word[slot] == words
        own = np.where(held, self.symbol[slot], -1)
        return np.where(own >= 0, own, OWN + (words & np.uint64(OWN - 1)).astype(np.int64)), held, np.where(held, self.log_c[slot], 0.0)


def build_lexicon(counts: DataFrame) -> tuple[Lexicon, np.ndarray, int]:
    """The lexicon, how often each symbol occurs, and the number of training tokens."""
    sizes = counts.groupBy("c").agg(F.count(F.lit(1)).alias("words"))
    # the least count so that all words with it or more fit; there are few different counts
    total = sizes.agg(F.sum(F.col("c") * F.col("words")), F.sum("words")).first()
    n, v = total[0] or 0, total[1] or 0
    least, held = 1 << 62, 0
    for c, words in sizes.orderBy(F.desc("c")).toLocalIterator():
        if held + words > HEAD_WORDS:
            break
        least, held = c, held + words
    head = counts.where(F.col("c") >= least).toArrow()
    words = head.column("word").to_numpy().view(np.uint64)
    c = head.column("c").to_numpy().astype(np.float64)
    lexicon = Lexicon(words, c, np.zeros(OWN), np.log10(n + SMOOTHING * (v + 1)))
    symbols, _, _ = lexicon.look_up(words)
    own = symbols < OWN
    # mass and vocabulary of each ending, without the words that have their own symbol
    by_ending = counts.groupBy(F.col("word").bitwiseAND(OWN - 1).alias("e")).agg(F.sum("c"), F.count(F.lit(1))).collect()
    mass, kinds = np.zeros(OWN), np.zeros(OWN)
    for e, m, k in by_ending:
        mass[e], kinds[e] = m, k
    ending = (words[own] & np.uint64(OWN - 1)).astype(np.int64)
    mass -= np.bincount(ending, weights=c[own], minlength=OWN)
    kinds -= np.bincount(ending, minlength=OWN)
    lexicon.log_ending = np.log10(mass + SMOOTHING * (kinds + 1))
    return lexicon, np.concatenate([np.bincount(symbols[own], weights=c[own], minlength=OWN), mass]), n


def _learn(docs: DataFrame, lexicon, start: np.ndarray) -> np.ndarray:
    """Let a replica learn from each partition and return the average, weighted by tokens."""

    def replica(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        model, seen = GatedModel(start.copy()), 0
        for batch in batches:
            symbols = np.concatenate([lexicon.value.look_up(tokens(p.column(0))[0])[0] for p in slices(batch)])
            model.train(symbols)
            seen += len(symbols)
        return np.append(model.flat * np.float64(seen), seen) if seen else None

    total = array_sum(docs.select("text"), replica)
    return start if total is None else total[:-1] / total[-1]


def score_texts(docs: DataFrame) -> DataFrame:
    """Base and model score of every text; learns from the documents outside the held-out fold.

    ``docs`` has doc_id and text. Scores are log10 probabilities of the whole text and its end; a null text is
    empty. Further columns are dropped.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    fold = crc_bucket(F.col("doc_id"), FOLDS)
    training = docs.where(fold != 0)
    counts = stored(count_words(training))
    lexicon, frequency, n_training = build_lexicon(counts)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    # a tenth of the texts moves the replicas near each other, the others refine what they agreed on
    weights = GatedModel.fresh(frequency).flat
    for part in (fold == 1, fold > 1):
        weights = _learn(docs.where(part), shared, weights.astype(np.float32))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = GatedModel(weights)
        for batch in batches:
            if not batch.num_rows:
                continue
            symbols, rare, sums = [], [], []
            for part in slices(batch):
                keys, at = tokens(part.column(2))
                symbol, held, log_c = shared.value.look_up(keys)
                own = symbol < OWN
                within = np.where(own, 0.0, log_c - shared.value.log_ending[np.where(own, 0, symbol - OWN)])
                symbols.append(symbol.astype(np.int16))
                rare.append(keys[~held])
                sums.append(np.stack([np.add.reduceat(x, at[:-1]) for x in (
                    np.ones(len(keys)), held.astype(float), log_c - shared.value.log_all, within)]))
            n, known, base, inner = np.concatenate(sums, axis=1)
            offsets = lambda sizes: np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
            found = model.score(np.concatenate(symbols), offsets(n)) / np.log(10)
            lists = pa.ListArray.from_arrays(pa.array(offsets(n - known), pa.int32()),
                                             pa.array(np.concatenate(rare).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)),
                 pa.array(base), pa.array(found + inner), lists],
                names=["row", "doc_id", "n_tokens", "known", "base", "score", "rare"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    scored = stored(rows.mapInArrow(work, f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
                                          "known long, base double, score double, rare array<long>"))
    # what the tasks could not look up: smoothed counts of the less frequent words
    missing = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
               .agg(F.count("c").alias("more_known"), F.sum(F.log10(F.coalesce("c", F.lit(0)) + SMOOTHING)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(missing, "row", "left").select(
        "doc_id", (crc_bucket(F.col("doc_id"), FOLDS) == 0).alias("held_out"), "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(n_training).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"), (F.col("score") + more).alias("score"))


def likelihood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under the counts and under the model."""
    return score_texts(read_documents(spark, data_dir))
