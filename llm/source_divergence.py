"""Audit how the sources of a language differ in the words they use.

Every source of a language gives each common term a share of its words, smoothed so that none is zero. The audit lists
how far each source is from each other one, and by which terms it stands out from its language.

Counts form a matrix of sources and terms that is mostly zero. It is cut into tiles of whole terms, and a task builds a
quadtree over its tile and prices all pairs of sources in one walk (``count_tree``). All arithmetic is in whole numbers.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.common import discard, read_documents, stored
from llm.count_tree import divergences

LEAST_DOCUMENTS = 3
MOST_TERMS = 200
#: Terms of a tile, and sources on either side of it; a power of two.
TILE_TERMS = 8192
TILE_SOURCES = 64
#: Different terms that a task counts before it hands them on.
MOST_COUNTED = 500_000

#: Letters A-Z and everything outside ASCII, in UTF-8 with A-Z lower-cased.
TERM = re.compile(rb"[a-z\x80-\xff]+")


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of each term by source, and a null term for each source."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: dict[tuple, Counter] = defaultdict(Counter)
        held: dict[tuple, Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in count.items():
                terms, own = [None, *(t.decode() for t in found)], held[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.string()),
                     pa.array([0, *found.values()], pa.int64()), pa.array([0, *(own[t] for t in found)], pa.int64())],
                    names=["lang", "source", "term", "n", "docs"])
            count.clear()
            held.clear()

        waiting = 0
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                terms = TERM.findall((text.as_py() or "").encode().lower())
                found = count[lang, source]
                waiting -= len(found)
                found.update(terms)
                waiting += len(found)
                held[lang, source].update(set(terms))
                if waiting > MOST_COUNTED:
                    yield from rows()
                    waiting = 0
        yield from rows()

    named = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    return (named.mapInArrow(work, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(count: str, total: str) -> Column:
    """Billionths of a total that a count makes up, with one added to each count, rounded down, plus one."""
    return 1 + F.expr(f"(CAST(1000000000 AS DECIMAL(10, 0)) * ({count} + 1)) div ({total} + terms)")


def _tile(rows: pd.DataFrame, side: int) -> pd.DataFrame:
    """Divergences of one tile. Rows without a term name the sources and give the share of an absent term.
    ``width`` is the number of terms of the tile.

    A tile of two different blocks holds ``side`` sources of the first, then those of the second.
    """
    heads = rows[rows["term"].isna()].sort_values("place")
    cells = rows[rows["term"].notna()]
    column, _ = pd.factorize(cells["term"])
    share = np.zeros((len(heads), heads["width"].iat[0]), dtype=np.int64)   # terms that only other sources have stay 0
    share[cells["place"].to_numpy(), column] = cells["share"].to_numpy()
    share = share[:, np.argsort(-(share > 0).sum(axis=0), kind="stable")]   # common terms first, so zeros lie together
    across = side if rows["low"].iat[0] < rows["high"].iat[0] else 0
    value = divergences(share, heads["share"].to_numpy(), across)
    p, q = np.indices(value.shape)
    wanted = (p < across) != (q < across) if across else p != q
    names = heads["source"].to_numpy()
    return pd.DataFrame({"lang": rows["lang"].iat[0], "source": names[p[wanted]], "item": names[q[wanted]],
                         "value": value[wanted]})


def audit(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` has the divergence from each other source of the language; part ``term`` the up to 200 terms that
    lift the source most above its language. Ranks go by falling value, then by item. Null lang, source and text count
    as empty, and a source without common terms diverges too. Only terms in at least three documents of the language
    count; repeated rows are documents of their own. An empty table gives no rows.
    """
    term = Window.partitionBy("lang", "term")
    cells = stored(term_counts(docs).select(
        "lang", "source", "term", "n", F.sum("docs").over(term).alias("in_docs"), F.sum("n").over(term).alias("lang_n"),
        (F.col("source") == F.min("source").over(term)).alias("first"))
        .where(F.col("term").isNull() | (F.col("in_docs") >= LEAST_DOCUMENTS)).drop("in_docs"))
    langs = cells.groupBy("lang").agg(F.count_if(F.col("first") & F.col("term").isNotNull()).alias("terms"),
                                      F.sum("n").alias("lang_total"), F.count_if(F.col("term").isNull()).alias("sources"))
    by_size = Window.partitionBy("lang").orderBy(F.desc("total"), "source")
    groups = stored(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang")
                    .withColumn("number", F.row_number().over(by_size) - 1))
    known = cells.join(groups, ["lang", "source"])

    heads = groups.select("*", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"))
    tiles = F.greatest(F.ceil(F.col("terms") / TILE_TERMS), F.lit(1)).cast("long")
    tile = F.pmod(F.xxhash64("term"), tiles).alias("tile")
    every = F.sequence(F.lit(0).cast("long"), tiles - 1)
    block, last = F.floor(F.col("number") / TILE_SOURCES), F.floor((F.col("sources") - 1) / TILE_SOURCES)
    # a term without a total has no share; tiles of a language without terms only hold the names of its sources
    share = F.when(F.col("terms") > 0, _share("n", "total")).otherwise(1)
    columns = ["lang", "source", "term", "n", "total", "terms", "number", "sources", "tile"]
    widths = known.where("first and term is not null").groupBy("lang", tile).agg(F.count(F.lit(1)).alias("width"))
    heads = heads.withColumn("tile", F.explode(every)).join(widths, ["lang", "tile"], "left")
    dealt = (heads.select(*columns, F.coalesce("width", F.lit(0)).alias("width"))
             .unionByName(known.where("term is not null").withColumn("tile", tile).select(*columns, F.lit(0).alias("width")))
             .select("*", share.alias("share"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
             .select("lang", "source", "term", "share", "tile", "width", F.least(block, "other").alias("low"),
                     F.greatest(block, "other").alias("high"),
                     (F.col("number") % TILE_SOURCES + F.when(block > F.col("other"), TILE_SOURCES).otherwise(0)).alias("place")))
    side = TILE_SOURCES
    pairs = (dealt.groupBy("lang", "tile", "low", "high")
             .applyInPandas(lambda rows: _tile(rows, side), "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    p, q = F.col("p"), F.col("q")
    lifted = (known.where("n > 0").select("lang", "source", F.col("term").alias("item"), _share("n", "total").alias("p"),
                                          _share("lang_n", "lang_total").alias("q")).where(p > q)
              .select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    result = stored(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank).unionByName(
        lifted.select("lang", "source", F.lit("term").alias("part"), "item", "value", rank).where(F.col("rank") <= MOST_TERMS)))
    discard(cells, groups)
    return result


def divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit(read_documents(spark, data_dir))
