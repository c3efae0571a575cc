"""Remove passages of 50 words or more that an earlier document already has.

The places where a passage could start are the suffixes of all texts. They are split by a prefix (the anchor
they share, see ``llm.repeats``) into groups that fit in memory; groups that are too large are split further
by a longer prefix. Each group grows its own suffix tree from the root: suffixes that part from all others
drop out, and the nodes that still hold two suffixes at a depth of 50 words are repeated passages.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.common import BLANK, read_documents
from llm.repeats import Opened, Unit, without_repeats

PASSAGE = Unit("words", 50)
#: Depths, as parts of the window, at which a subtree looks for suffixes that stand alone.
DEPTHS = (0.4, 0.7, 1.0)


def deep_nodes(opened: Opened) -> np.ndarray:
    """Grow the subtrees of whole groups; True for suffixes whose deep node also holds an earlier document."""
    suffixes = np.arange(len(opened.at))
    for depth in DEPTHS:
        node = opened.hashes(int(depth * opened.unit.window))[suffixes]
        order = np.argsort(node, kind="stable")
        suffixes, node = suffixes[order], node[order]
        same = node[1:] == node[:-1]
        inner = np.zeros(len(node), dtype=bool)   # none may be left of the depth before
        inner[1:] |= same
        inner[:-1] |= same
        suffixes, node = suffixes[inner], node[inner]
    found = np.zeros(len(opened.at), dtype=np.uint8)
    if len(node):
        first = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
        least = np.minimum.reduceat(opened.doc[suffixes], first)
        found[suffixes] = np.repeat(least, np.diff(np.append(first, len(node)))) < opened.doc[suffixes]
    return found


def remove_passages(docs: DataFrame) -> DataFrame:
    """Cut every passage out that also starts in a document with a smaller id; see ``without_repeats``."""
    return without_repeats(docs, PASSAGE, True, deep_nodes)


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document and a digest of those that stay."""
    cut = remove_passages(read_documents(spark, data_dir).select("doc_id", "text"))
    words = F.array_remove(F.split(F.col("kept").cast("string"), BLANK + "+"), "")
    return cut.select(F.col("row.doc_id").alias("doc_id"), F.col("n_units").alias("n_words"), "n_removed",
                      F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def without_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with repeated passages cut out; one that loses all its words goes."""
    cut = remove_passages(docs).where("n_removed = 0 or n_removed < n_units")
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept").cast("string"))
    return cut.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
