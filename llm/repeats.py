"""Find long runs of words or bytes that also stand elsewhere, without comparing or shipping every place.

Every window (say 50 words) owns an anchor: of the shorter pieces inside it, the one with the least hash.
Equal windows have equal anchors at equal offsets, and neighbouring windows mostly share theirs. So a text
becomes a few *stretches* of windows with a common anchor, one short row each:

* a stretch whose anchor occurs nowhere else holds no repeated window;
* a stretch that occurs elsewhere word for word is repeated as a whole;
* only the stretches in between, at the edges of repeated passages, are opened and looked at window by
  window, together with one copy of each other stretch around the same anchor.

Nothing is sampled: each window is decided. Stretches around an anchor that occurs very often are not brought
together. Each of their windows becomes a short row instead, and equal windows are counted by their hash, so no
task has to hold such a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from llm.common import discard, stored
from llm.textscan import mix, run_hashes, scan, slices, sliding_argmin, span_hashes, text_bytes

#: Stretches around one anchor that a bucket holds at most; those of a larger group are dealt window by window.
BUCKET_STRETCHES = 20_000
LAST = (1 << 63) - 1

STRETCHES = "doc long, text_hash long, start long, n long, anchor long, whole long"
OPENED = "bucket long, doc long, text_hash long, start long, n long, content binary"
WINDOWS = "window long, doc long, text_hash long, start long"
FOUND = "doc long, text_hash long, start long, marks binary"


@dataclass(frozen=True)
class Unit:
    """What a window is made of: ``words`` or ``bytes``, and how many."""

    kind: str
    window: int

    @property
    def anchor(self) -> int:
        return self.window // 3

    def values(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The units of all texts as numbers, and where each text's units begin."""
        if self.kind == "bytes":
            data, at = text_bytes(texts)
            return data[:-8], at
        words = scan(texts)
        return words.hashes(), words.first


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


def keyed(docs: DataFrame, text: str = "text", doc: str = "doc_id") -> DataFrame:
    """(doc, text_hash, text): rows that share both keys are the same text under the same id."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.coalesce(F.col(doc).cast("long"), F.lit(LAST)).alias("doc"),
                       F.xxhash64(whole).alias("text_hash"), whole.alias("text"))


def stretches(texts: DataFrame, unit: Unit) -> DataFrame:
    """One row for each run of windows with a common anchor."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, first = unit.values(part.column(2))
                row = np.repeat(np.arange(len(first) - 1), np.diff(first))
                grams = run_hashes(values, unit.anchor)
                anchor = sliding_argmin(grams, unit.window - unit.anchor + 1)
                at = np.flatnonzero(row[:len(anchor)] == row[unit.window - 1:]) if len(anchor) else anchor
                if not len(at):
                    continue
                new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor[at]) != 0) | (np.diff(at) != 1)]))
                begin, last = at[new], at[np.concatenate([new[1:], [len(at)]]) - 1]
                owner = pa.array(row[begin])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(owner), part.column(1).take(owner), pa.array(begin - first[row[begin]]),
                     pa.array(last - begin + 1), pa.array(_signed(grams[anchor[begin]])),
                     pa.array(_signed(span_hashes(values, begin, last + unit.window)))],
                    names=["doc", "text_hash", "start", "n", "anchor", "whole"])

    return texts.mapInArrow(work, STRETCHES)


def opened(texts: DataFrame, wanted: DataFrame, unit: Unit) -> DataFrame:
    """The content of ``wanted`` stretches, dealt to the buckets of their anchors.

    ``wanted`` has one row per text: doc, text_hash and ``parts``, an array of (start, n, anchor).
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, first = unit.values(part.column(2))
                rows = []
                for k, (doc, text_hash, parts) in enumerate(zip(part.column(0).to_pylist(), part.column(1).to_pylist(),
                                                                part.column(3).to_pylist())):
                    for p in parts:
                        begin = first[k] + p["start"]
                        content = values[begin:begin + p["n"] + unit.window - 1].tobytes()
                        rows.append((p["anchor"], doc, text_hash, p["start"], p["n"], content))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                     names=["bucket", "doc", "text_hash", "start", "n", "content"])

    return texts.join(wanted, ["doc", "text_hash"]).select("doc", "text_hash", "text", "parts").mapInArrow(work, OPENED)


def windows(texts: DataFrame, wanted: DataFrame, unit: Unit) -> DataFrame:
    """A row with the hash of each window of ``wanted`` stretches, which are given as for ``opened``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, first = unit.values(part.column(2))
                parts = [(k, p["start"], p["n"]) for k, own in enumerate(part.column(3).to_pylist()) for p in own]
                row, start, n = np.array(parts, dtype=np.int64).T
                within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                row, start = np.repeat(row, n), np.repeat(start, n) + within
                owner = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_signed(run_hashes(values, unit.window)[first[row] + start])), part.column(0).take(owner),
                     part.column(1).take(owner), pa.array(start)], names=["window", "doc", "text_hash", "start"])

    return texts.join(wanted, ["doc", "text_hash"]).select("doc", "text_hash", "text", "parts").mapInArrow(work, WINDOWS)


def repeated_windows(texts: DataFrame, wanted: DataFrame, unit: Unit, earlier: bool) -> DataFrame:
    """Windows of ``wanted`` stretches that are repeated, as spans of one window.

    Equal windows are counted before they are dealt. Both tables are stored so that Spark can split the join
    where a window has very many copies.
    """
    rows = stored(windows(texts, wanted, unit))
    counts = stored(rows.groupBy("window").agg(F.count(F.lit(1)).alias("copies"), F.min("doc").alias("least")).where("copies > 1"))
    found = rows.join(counts, "window")
    found = found.where("least < doc") if earlier else found
    return found.select("doc", "text_hash", "start", F.lit(1).cast("long").alias("n"), F.lit(None).cast("binary").alias("marks"))


@dataclass
class Opened:
    """Opened stretches of one or more whole buckets, their windows laid end to end."""

    doc: np.ndarray       # owner of each window
    bucket: np.ndarray    # bucket of each window
    values: np.ndarray    # units of all stretches
    at: np.ndarray        # where each window starts in ``values``
    unit: Unit

    def hashes(self, length: int) -> np.ndarray:
        """Hash of the first ``length`` units of each window; windows of different buckets never agree."""
        return run_hashes(self.values, length)[self.at] ^ self.bucket


def _decided(batches: Iterator[pa.RecordBatch], unit: Unit, decide: Callable,
             most: int = 32 << 20) -> Iterator[pa.RecordBatch]:
    """Collect whole buckets until ``most`` bytes are there, decide their windows, and return the marked ones."""
    kind = np.uint8 if unit.kind == "bytes" else np.uint64

    def flush(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        values = np.frombuffer(b"".join(r["content"] for r in rows), dtype=kind)
        n = np.array([r["n"] for r in rows])
        begin = np.concatenate([[0], np.cumsum(n + unit.window - 1)])[:-1]
        first = np.concatenate([[0], np.cumsum(n)])
        at = np.repeat(begin - first[:-1], n) + np.arange(first[-1])
        each = lambda name: np.repeat(np.array([r[name] for r in rows]), n)
        marks = decide(Opened(each("doc"), mix(each("bucket").view(np.uint64)), values, at, unit))
        hit = [k for k in range(len(rows)) if marks[first[k]:first[k + 1]].any()]
        if hit:
            yield pa.RecordBatch.from_pydict({
                **{c: [rows[k][c] for k in hit] for c in ("doc", "text_hash", "start")},
                "marks": [marks[first[k]:first[k + 1]].tobytes() for k in hit]})

    held, size, last = [], 0, None
    for batch in batches:
        for row in batch.to_pylist():
            if size > most and row["bucket"] != last:
                yield from flush(held)
                held, size = [], 0
            held.append(row)
            size += len(row["content"]) * (16 if unit.kind == "bytes" else 2)
            last = row["bucket"]
    if held:
        yield from flush(held)


def find_repeats(texts: DataFrame, unit: Unit, earlier: bool, decide: Callable) -> DataFrame:
    """Stretches of repeated windows per text: (doc, text_hash, spans of (start, n, marks)).

    ``marks`` has a byte for each window from ``start``, 1 if repeated; without marks all ``n`` windows are.

    With ``earlier`` a window counts as repeated if it also starts in a document with a smaller id, else if
    it starts anywhere else. ``decide`` gets the opened windows of whole buckets and tells which of them are repeated.
    """
    rows = stored(stretches(texts, unit))
    copies = stored(rows.groupBy("anchor", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "text_hash", "start", "n")).alias("first")))
    groups = copies.groupBy("anchor").agg(F.sum("copies").alias("all"), F.count(F.lit(1)).alias("kinds"),
                                          F.min("first.doc").alias("least"))
    groups = groups.where("all > 1").withColumn("large", F.col("all") > BUCKET_STRETCHES)
    kinds = stored(copies.join(groups, "anchor"))
    # what is known of a stretch from its copies alone
    known = kinds.select("anchor", "whole", F.col("copies"), F.col("first.doc").alias("first_doc"), "least", "kinds", "large")
    marked = rows.join(known, ["anchor", "whole"])
    repeated = (F.col("first_doc") < F.col("doc")) if earlier else (F.col("copies") > 1)
    hopeless = (F.col("least") >= F.col("doc")) if earlier else (F.col("kinds") < 2)
    marked = stored(marked.withColumn("state", F.when(repeated, "repeated").when(hopeless, "single").otherwise("open"))
                          .where("state != 'single'").select("doc", "text_hash", "start", "n", "anchor", "whole", "large", "state"))
    discard(rows, copies)
    open_rows = marked.where("state = 'open'")
    # around an open stretch, one copy of every other kind is enough to compare with
    around = kinds.join(open_rows.select("anchor").distinct(), "anchor", "left_semi").select(
        F.col("first.doc").alias("doc"), F.col("first.text_hash").alias("text_hash"), F.col("first.start").alias("start"),
        F.col("first.n").alias("n"), "anchor", "large")
    wanted = open_rows.select("doc", "text_hash", "start", "n", "anchor", "large").union(around).distinct()
    by_text = lambda some: some.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("start", "n", "anchor")).alias("parts"))
    dealt = opened(texts, by_text(wanted.where("not large")), unit).repartition("bucket").sortWithinPartitions("bucket")
    found = dealt.mapInArrow(lambda batches: _decided(batches, unit, decide), FOUND)
    spans = found.select("doc", "text_hash", "start", F.lit(0).cast("long").alias("n"), "marks").unionByName(
        marked.where("state = 'repeated'").select("doc", "text_hash", "start", "n", F.lit(None).cast("binary").alias("marks")))
    if not open_rows.where("large").isEmpty():
        spans = spans.unionByName(repeated_windows(texts, stored(by_text(wanted.where("large"))), unit, earlier))
    return spans.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("start", "n", "marks")).alias("spans"))


def covered(spans: list[dict], n_units: int, window: int) -> np.ndarray:
    """Which units lie in a repeated window."""
    edge = np.zeros(n_units + 1, dtype=np.int32)
    for span in spans:
        starts = np.flatnonzero(np.frombuffer(span["marks"], np.uint8)) if span["marks"] else np.array([0, span["n"] - 1])
        if span["marks"]:
            np.add.at(edge, span["start"] + starts, 1)
            np.add.at(edge, span["start"] + starts + window, -1)
        else:
            edge[span["start"]] += 1
            edge[span["start"] + span["n"] - 1 + window] -= 1
    return np.cumsum(edge[:-1]) > 0


def without_repeats(docs: DataFrame, unit: Unit, earlier: bool, decide: Callable, text: str = "text",
                    doc: str = "doc_id") -> DataFrame:
    """Cut repeated windows out of every text.

    Returns ``row`` (the document's own columns), ``kept`` (bytes of the text that stay), ``n_units``,
    ``n_removed`` and ``n_spans`` (runs of removed units). A removed word goes with the blanks behind it.
    A null text is empty; a document without an id counts as later than all others.
    """
    spans = find_repeats(keyed(docs, text, doc), unit, earlier, decide)
    keys = [F.coalesce(F.col(doc).cast("long"), F.lit(LAST)).alias("doc"),
            F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_hash")]
    joined = docs.select(F.struct(*docs.columns).alias("row"), *keys).join(spans, ["doc", "text_hash"], "left")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0)
            texts = own.field(own.type.get_field_index(text)) if not own.offset else own.flatten()[own.type.get_field_index(text)]
            flat = pa.RecordBatch.from_arrays([own, texts, batch.column(1)], names=["row", "text", "spans"])
            for part in slices(flat):
                data, at = text_bytes(part.column(1))
                words = None if unit.kind == "bytes" else scan(part.column(1))
                first = at if words is None else words.first
                n_units, removed, runs = np.diff(first), np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
                raw, kept = data[:-8].tobytes(), []
                for k, found in enumerate(part.column(2).to_pylist()):
                    if not found:
                        kept.append(raw[at[k]:at[k + 1]])
                        continue
                    gone = covered(found, int(n_units[k]), unit.window)
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                    removed[k], runs[k] = gone.sum(), len(edges) // 2
                    if words is None:
                        edges = edges + at[k]
                    else:   # from word numbers to bytes: a run ends where the next word begins
                        starts = np.append(words.start[first[k]:first[k + 1]], at[k + 1])
                        edges = starts[edges]
                    cuts = [at[k], *edges.tolist(), at[k + 1]]
                    kept.append(b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(kept, pa.binary()), pa.array(n_units), pa.array(removed), pa.array(runs)],
                    names=["row", "kept", "n_units", "n_removed", "n_spans"])

    shape = StructType([StructField("row", docs.schema), *(StructField(n, t) for n, t in (
        ("kept", BinaryType()), ("n_units", LongType()), ("n_removed", LongType()), ("n_spans", LongType())))])
    return joined.select("row", "spans").mapInArrow(work, shape)
