"""Near-duplicate documents: MinHash bands for candidates, odd sketches to sift them, full sets to confirm.

A document's set holds its distinct runs of five words. MinHash samples of the set are cut into bands, and
documents that share a band meet in its bucket. The samples are also folded into an odd sketch: a bitmap in
which each sample flips one bit, so the bits in which two sketches differ tell how many samples differ. That
estimate is sharp for similar sets, and comparing two sketches takes a few machine words.

A bucket of n documents is never turned into n * n pairs. First everyone is compared with one member of the
bucket, which joins nearly all of a large group of copies. Then only members whose components still differ
are compared: those outside the bucket's largest component with all others. Most of these share a passage but
are no copies, so they get a second bitmap in which every shingle of the set flips a bit. Its differing bits
never exceed the shingles that differ, which rules such pairs out inside the join. Every link counts only when
the full sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.common import discard, read_documents, stored
from llm.components import components
from llm.textscan import Words, mix, run_hashes, scan, slices

SHINGLE = 5
PERCENT = 75
#: 128 samples in 32 bands of 4: two sets at 75 % similarity share no band in one of 200,000 cases.
SAMPLES, BAND = 128, 4
SKETCH_BITS = 512
#: Differing bits up to which a pair goes on. Pairs at 75 % similarity differ in 57 bits on average and pass 100
#: in less than one of a million cases; pairs at 50 % differ in 100, unrelated ones in 162.
SKETCH_LIMIT = 100
#: Bits of a set's own bitmap, and the shingles that it takes. Of larger sets it takes a half, a quarter and so on.
PARITY_BITS, PARITY_ROOM = 2048, 1024

SIGNATURES = "doc long, n long, set_a long, set_b long, bands array<long>, sketch array<long>"


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ordered, and where each text's begin.

    A text with fewer than five words has its whole sequence as its one shingle; one without words has none.
    """
    hashes, counts = words.hashes(), words.counts
    runs = run_hashes(hashes, SHINGLE)
    inside = words.row[:len(runs)] == words.row[SHINGLE - 1:] if len(runs) else np.zeros(0, bool)
    row, value = words.row[:len(runs)][inside], runs[inside]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(short):
        whole = [mix(np.cumsum(mix(hashes[words.first[r]:words.first[r + 1]] + np.arange(counts[r]).astype(np.uint64))))[-1]
                 for r in short]
        row, value = np.concatenate([row, short]), np.concatenate([value, np.array(whole, dtype=np.uint64)])
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    row, value = row[new], value[new]
    return value, np.searchsorted(row, np.arange(len(counts) + 1))


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def signatures(docs: DataFrame) -> DataFrame:
    """Size, identity, band keys and odd sketch of each document's set. Texts without words are left out."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets, first = shingle_sets(scan(part.column(1), lower=True))
                full = np.flatnonzero(np.diff(first))
                if not len(full):
                    continue
                at, n = first[full], len(full)
                samples = np.empty((n, SAMPLES), dtype=np.uint64)
                for k, seed in enumerate(_SEEDS):
                    samples[:, k] = np.minimum.reduceat((sets ^ (sets >> np.uint64(29))) * seed, at)
                bands = np.zeros((n, SAMPLES // BAND), dtype=np.uint64)
                for k in range(BAND):
                    bands = mix(bands + samples[:, k::BAND])
                bands = mix(bands + np.arange(SAMPLES // BAND, dtype=np.uint64))
                bit = mix(samples + _SEEDS) % np.uint64(SKETCH_BITS)
                sketch = np.zeros((n, SKETCH_BITS // 64), dtype=np.uint64)
                rows = np.arange(n)
                for k in range(SAMPLES):
                    sketch[rows, (bit[:, k] >> np.uint64(6)).astype(np.int64)] ^= np.uint64(1) << (bit[:, k] & np.uint64(63))
                lists = lambda x: pa.ListArray.from_arrays(
                    pa.array(np.arange(n + 1) * x.shape[1], pa.int32()), pa.array(_signed(x).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(full)), pa.array(np.diff(first)[full]),
                     pa.array(_signed(np.add.reduceat(mix(sets), at))),
                     pa.array(_signed(np.bitwise_xor.reduceat(mix(sets + np.uint64(1)), at))), lists(bands), lists(sketch)],
                    names=["doc", "n", "set_a", "set_b", "bands", "sketch"])

    return docs.mapInArrow(work, SIGNATURES)


def full_sets(docs: DataFrame) -> DataFrame:
    """(doc, items): every shingle of the given documents."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets, first = shingle_sets(scan(part.column(1), lower=True))
                items = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(_signed(sets)))
                yield pa.RecordBatch.from_arrays([part.column(0), items], names=["doc", "items"])

    return docs.mapInArrow(work, "doc long, items array<long>")


def parities(sets: DataFrame) -> DataFrame:
    """(doc, level, extra, parity): bitmaps in which each shingle of the set flips a bit.

    On level k only shingles whose hash ends in k zero bits take part. A set large enough to be similar to one of
    the next level has an ``extra`` row there, so any two sets that are similar meet on a level.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                value = mix(part.column(1).flatten().to_numpy(zero_copy_only=False).view(np.uint64))
                n = part.column(1).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                first = np.concatenate([[0], np.cumsum(n)])
                level = np.ceil(np.log2(np.maximum(n / PARITY_ROOM, 1))).astype(np.int64)
                for more in (0, 1):
                    own = np.flatnonzero((more == 0) | (100 * n >= PERCENT * PARITY_ROOM * 2 ** level))
                    flips = np.zeros((len(own), PARITY_BITS), dtype=np.uint8)   # may run over, which keeps its parity
                    for k, r in enumerate(own):
                        v = value[first[r]:first[r + 1]]
                        v = v[v & np.uint64((1 << int(level[r] + more)) - 1) == 0]
                        np.add.at(flips[k], (v >> np.uint64(32)) % np.uint64(PARITY_BITS), 1)
                    bits = pa.array(np.packbits(flips & 1).view(np.int64))
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * (PARITY_BITS // 64), pa.int32()), bits)
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(own)), pa.array(level[own] + more),
                                                      pa.array(np.full(len(own), more == 1)), lists],
                                                     names=["doc", "level", "extra", "parity"])

    return sets.select("doc", "items").mapInArrow(work, "doc long, level long, extra boolean, parity array<long>")


def _plausible(a: str, b: str) -> Column:
    """Could the pair reach the similarity, by set sizes and by odd sketches?"""
    apart = sum((F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])) for k in range(SKETCH_BITS // 64)),
                F.lit(0))
    sizes = 100 * F.least(f"{a}.n", f"{b}.n") >= PERCENT * F.greatest(f"{a}.n", f"{b}.n")
    return sizes & (apart <= SKETCH_LIMIT)


def _spread(name: str, bits: int) -> list[Column]:
    """The words of a bitmap as columns of their own, which a join compares much faster than arrays."""
    return [F.coalesce(F.col(name)[k], F.lit(0)).alias(f"{name}{k}") for k in range(bits // 64)]


def _close(a: str, b: str) -> Column:
    """Could a pair of the same level reach the similarity? Takes bitmaps as ``_spread`` makes them.

    Bitmaps of whole sets never lose a similar pair. Of sampled ones, five deviations more than is due may differ.
    """
    apart = lambda name, bits: sum((F.bit_count(F.col(f"{a}.{name}{k}").bitwiseXOR(F.col(f"{b}.{name}{k}")))
                                    for k in range(bits // 64)), F.lit(0))
    sizes = 100 * F.least(f"{a}.n", f"{b}.n") >= PERCENT * F.greatest(f"{a}.n", f"{b}.n")
    most = (100 - PERCENT) / (100 + PERCENT) * (F.col(f"{a}.n") + F.col(f"{b}.n")) / F.pow(F.lit(2.0), F.col(f"{a}.level"))
    limit = most + F.when(F.col(f"{a}.level") > 0, 5 * F.sqrt(most)).otherwise(1e-6)
    return sizes & (apart("sketch", SKETCH_BITS) <= SKETCH_LIMIT) & (apart("parity", PARITY_BITS) <= limit)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full ``sets`` reach the similarity."""
    left, right = sets.select(F.col("doc").alias("a"), F.col("items").alias("x")), sets.select(F.col("doc").alias("b"), F.col("items").alias("y"))
    both = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= PERCENT * (F.size("x") + F.size("y") - common)).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the least id that links lead to) and kept.

    ``docs`` has doc_id and text. Documents without an id are not compared and keep a null component.
    Rows that repeat an id count as one document, linked by any of their texts; the smallest set is counted.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    signed = stored(signatures(texts))
    # equal sets form a class at once; its least document stands for all
    classes = stored(signed.groupBy("n", "set_a", "set_b").agg(
        F.min("doc").alias("doc"), F.min_by("bands", "doc").alias("bands"), F.min_by("sketch", "doc").alias("sketch")))
    entries = classes.select(F.explode("bands").alias("bucket"), "doc")
    crowded = entries.groupBy("bucket").agg(F.min("doc").alias("pivot"), F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(entries.join(crowded, "bucket").select("bucket", "doc", "pivot"))
    sketches = classes.select("doc", "n", "sketch")

    def sifted(pairs: DataFrame) -> DataFrame:
        full = pairs.join(sketches.select(F.col("doc").alias("a"), F.struct("n", "sketch").alias("s")), "a").join(
            sketches.select(F.col("doc").alias("b"), F.struct("n", "sketch").alias("t")), "b")
        return full.where(_plausible("s", "t")).select("a", "b")

    # the texts are shuffled once, for the full sets of all documents that share a bucket
    sets = stored(full_sets(texts.join(members.select("doc").distinct(), "doc", "left_semi")))
    links = stored(confirmed(stored(sifted(members.where("doc <> pivot").select(
        F.col("doc").alias("a"), F.col("pivot").alias("b")).distinct())), sets))
    joined = stored(components(links))

    # members of a bucket that are still apart: those outside its largest component meet all others
    placed = (members.select("bucket", "doc").join(joined, F.col("doc") == F.col("node"), "left")
              .select("bucket", "doc", F.coalesce("component", "doc").alias("component")))
    parts = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = parts.groupBy("bucket").agg(F.max(F.struct("size", "component"))["component"].alias("largest"),
                                          F.count(F.lit(1)).alias("parts")).where("parts > 1")
    apart = stored(placed.join(largest, "bucket"))
    bitmaps = stored(parities(sets.join(apart.select("doc").distinct(), "doc", "left_semi")).distinct().join(sketches, "doc")
                     .select("doc", "n", "level", "extra", "sketch", "parity"))
    apart = apart.join(bitmaps, "doc").select("bucket", "doc", "component", "largest", "n", "level", "extra",
                                              *_spread("sketch", SKETCH_BITS), *_spread("parity", PARITY_BITS))
    few, many = apart.where("component <> largest").alias("s"), apart.alias("t")
    # two members outside the largest component meet once, in the order of their components
    once = (F.col("t.component") == F.col("t.largest")) | (F.col("s.component") < F.col("t.component"))
    meet = (F.col("s.bucket") == F.col("t.bucket")) & (F.col("s.level") == F.col("t.level")) & ~(F.col("s.extra") & F.col("t.extra"))
    more = few.join(many, meet & (F.col("s.component") != F.col("t.component")) & once & _close("s", "t")).select(F.col("s.doc").alias("a"), F.col("t.doc").alias("b")).distinct()
    more = stored(confirmed(stored(more), sets))
    discard(sets, bitmaps)   # as large as the texts, and every link is written by now
    if not more.isEmpty():
        joined = stored(components(links.unionByName(more)))

    by_class = (classes.join(joined, F.col("doc") == F.col("node"), "left")
                .select("n", "set_a", "set_b", F.coalesce("component", "doc").alias("component_id")))
    found = signed.select("doc", "n", "set_a", "set_b").join(by_class, ["n", "set_a", "set_b"]).groupBy("doc").agg(
        F.min("n").alias("n"), F.min("component_id").alias("component_id"))
    return (docs.select(F.col("doc_id")).join(found, F.col("doc_id") == F.col("doc"), "left")
            .select("doc_id", F.coalesce("n", F.lit(0)).alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(read_documents(spark, data_dir).select("doc_id", "text"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without near copies of an earlier one."""
    copies = near_duplicates(docs.select("doc_id", "text")).where("not kept").select(F.col("doc_id").alias("_copy"))
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")
