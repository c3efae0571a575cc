"""Remove strings of 400 bytes or more that stand anywhere else in the corpus.

Places are indexed in sorted arrays of suffixes. Only matches of at least 400 bytes matter, so suffixes are
ordered by a 64-bit fingerprint of their first 400 bytes. An index is a family of such arrays: a new batch
gets an array of its own, is merge-scanned against every array already there, and arrays of about equal size
are merged, so their sizes grow geometrically and there are never more than a few.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.common import read_documents
from llm.repeats import Opened, Unit, without_repeats

MATCH = Unit("bytes", 400)
BATCH = 1 << 18


class IndexFamily:
    """Sorted suffix arrays whose sizes grow geometrically, and which of the suffixes are repeated."""

    def __init__(self, n_suffixes: int):
        self.repeated = np.zeros(n_suffixes, dtype=np.uint8)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []   # fingerprints in order, suffix numbers

    def add(self, prints: np.ndarray, suffixes: np.ndarray) -> None:
        """Index a batch and mark long matches, within it and with what came before."""
        order = np.argsort(prints, kind="stable")
        new = prints[order], suffixes[order]
        self._mark_neighbours(*new)
        for old, numbers in self.levels:
            low, high = np.searchsorted(old, new[0], "left"), np.searchsorted(old, new[0], "right")
            self.repeated[new[1][high > low]] = 1
            # the level's first suffix of a run stands for the run: its other members matched each other
            self.repeated[numbers[low[high > low]]] = 1
        while self.levels and len(self.levels[-1][0]) <= 2 * len(new[0]):
            old, numbers = self.levels.pop()
            both = np.concatenate([old, new[0]])
            order = np.argsort(both, kind="stable")   # merges two sorted runs
            new = both[order], np.concatenate([numbers, new[1]])[order]
        self.levels.append(new)

    def _mark_neighbours(self, prints: np.ndarray, suffixes: np.ndarray) -> None:
        same = np.flatnonzero(prints[1:] == prints[:-1])
        self.repeated[suffixes[same]] = 1
        self.repeated[suffixes[same + 1]] = 1


def long_matches(opened: Opened) -> np.ndarray:
    """True for windows that stand at least twice among the opened ones."""
    prints = opened.hashes(opened.unit.window)
    family = IndexFamily(len(prints))
    for begin in range(0, len(prints), BATCH):
        part = prints[begin:begin + BATCH]
        family.add(part, np.arange(begin, begin + len(part)))
    return family.repeated


def remove_matches(docs: DataFrame) -> DataFrame:
    """Cut every 400-byte string out that also starts anywhere else; see ``without_repeats``."""
    return without_repeats(docs, MATCH, False, long_matches)


def match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and runs removed from every document and a digest of what stays."""
    cut = remove_matches(read_documents(spark, data_dir).select("doc_id", "text"))
    return cut.select(F.col("row.doc_id").alias("doc_id"), F.col("n_units").alias("n_bytes"), "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))
