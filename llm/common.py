"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid
import weakref
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.session import ensure_checkpoint_dir

#: Bytes that separate words: space and the controls from tab to carriage return.
BLANK = r"[ \t-\r]"
NOT_BLANK = r"[^ \t-\r]"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet"))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return it as read back from there.

    Later steps then start from files that every executor can reach, and read only the columns they use.
    """
    folder = ensure_checkpoint_dir(df.sparkSession)
    path = f"{folder.rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


#: Folders of the tables that ``stored`` wrote in this process.
_FOLDERS: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned. Nothing that is still to be computed may read them."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def crc_bucket(key: Column, buckets: int) -> Column:
    """Stable fold of a row: crc32 of its key as text, modulo ``buckets``; null keys count as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % buckets


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


#: Partial sums that reach the driver.
PARTIAL_SUMS = 16


def array_sum(df: DataFrame, measure: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None]) -> np.ndarray | None:
    """Sum of the arrays that ``measure`` makes of the partitions of ``df``; None if there are none.

    Arrays have one fixed size. They are summed in parallel first, so the driver gets a handful of them however
    many partitions there are.
    """

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = measure(batches)
        if found is not None:
            yield pa.RecordBatch.from_pydict({"part": [np.asarray(found, dtype=np.float64).tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in batch.column(0):
                part = np.frombuffer(part.as_py())
                total = part.copy() if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

    sums = df.mapInArrow(own, "part binary").repartition(PARTIAL_SUMS).mapInArrow(add, "part binary").collect()
    return sum(np.frombuffer(r["part"]) for r in sums) if sums else None
