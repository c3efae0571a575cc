"""Mix sources to target weights: how often each document is taken so that every source meets its target.

Targets share the corpus by weight. A source can be repeated at most ``MAX_REPEATS`` times; what it cannot
fill is shared out again among the others. Within a source every document is due the same fractional number
of copies. Dependent rounding turns the fractions into whole copies: two documents meet, chance moves mass
from one to the other until one of them is whole, and the rest of the pair goes on. Documents of a group meet
in the order of size, so mass moves between similar sizes and the words taken stay near the target. The pairs form a reduction tree: each level
settles groups of bounded size in parallel and hands one open document per group to the next.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.common import BLANK, read_documents, stored
from walletscope.operators.ranking import global_cumsum, global_row_number

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Documents settled together in one step of the tree.
FAN_IN = 256
#: Shares closer to 0 or 1 than this are whole; it absorbs rounding of doubles.
EPS = 1e-9


def sized(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``size``: words of the whole text, 0 for null."""
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), BLANK + "+"), "")
    return docs.withColumn("size", F.size(words).cast("long"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """One row per source (null is a source too): ``source_size``, ``n_docs`` and ``target``.

    Sources by code point, null last, weigh 5, 2, 1, repeating. Their targets fill up together in proportion
    to weight until a source reaches its cap, so the capped ones are those with the least cap per weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    order = [F.col("source").isNull(), F.col("source")]
    ranked = global_row_number(sources, order, "place")
    weight = F.element_at(F.array(*[F.lit(w) for w in WEIGHTS]), (F.pmod(F.col("place") - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn("cap", MAX_REPEATS * F.col("source_size"))
    ranked = ranked.withColumn("fill", F.col("cap") / F.col("weight"))
    by_fill = [F.col("fill"), F.col("place")]
    summed = global_cumsum(global_cumsum(ranked, by_fill, "cap", "caps"), by_fill, "weight", "weights")
    total = ranked.agg(F.sum("source_size").alias("all_size"), F.sum("weight").alias("all_weight"))
    # what is left for this source and those after it, per weight, once the ones before are full
    left = summed.crossJoin(F.broadcast(total)).withColumn(     # the totals are one row
        "level", (F.col("all_size") - (F.col("caps") - F.col("cap"))) / (F.col("all_weight") - (F.col("weights") - F.col("weight"))))
    # the first source that is not filled sets the level for all that follow
    level = left.where(F.col("level") < F.col("fill")).agg(F.min_by("level", F.struct("fill", "place")).alias("final"))
    return (left.crossJoin(F.broadcast(level))
                .withColumn("target", F.least(F.col("cap").cast("double"), F.coalesce(F.col("weight") * F.col("final"), F.col("cap").cast("double"))))
                .select("source", "source_size", "n_docs", "target"))


def _chance(*keys: Column) -> Column:
    """A repeatable uniform number in [0, 1) for a step of the rounding."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / float(1 << 52)


def _settle(units: Column) -> Column:
    """Let the units of a group meet one after another; returns the settled ones and the one left open.

    ``units`` are (key, share, size) with shares between 0 and 1 and sizes above 0. When the carried unit a meets b,
    either b gives words to a or a to b, as many as it takes until one of them is whole. Which way is chance, weighted
    so that every unit's expected share stays what it was.
    """
    unit = lambda of, share: F.struct(of["key"].alias("key"), F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)).alias("share"),
                                      of["size"].alias("size"))

    def meet(state: Column, b: Column) -> Column:
        a = state["open"]
        a_has, b_has = a["share"] * a["size"], b["share"] * b["size"]
        a_lacks, b_lacks = (1.0 - a["share"]) * a["size"], (1.0 - b["share"]) * b["size"]
        to_a, to_b = F.least(a_lacks, b_has), F.least(a_has, b_lacks)
        a_gains = _chance(a["key"], b["key"], F.lit("meet")) * (to_a + to_b) < to_b
        a_whole = F.when(a_gains, a_lacks <= b_has).otherwise(a_has <= b_lacks)
        moved = F.when(a_gains, to_a).otherwise(-to_b)
        settled = F.when(a_whole, unit(a, F.when(a_gains, 1.0).otherwise(0.0))).otherwise(unit(b, F.when(a_gains, 0.0).otherwise(1.0)))
        carried = F.when(a_whole, unit(b, b["share"] - moved / b["size"])).otherwise(unit(a, a["share"] + moved / a["size"]))
        return F.struct(carried.alias("open"), F.concat(state["done"], F.array(settled)).alias("done"))

    first = F.element_at(units, 1)
    start = F.struct(first.alias("open"), F.slice(units, 1, 0).alias("done"))
    return F.aggregate(F.slice(units, F.lit(2), F.size(units)), start, meet, lambda s: F.concat(s["done"], F.array(s["open"])))


def _even_out(units: Column) -> Column:
    """Round the open unit at the end to its nearer side and let others make up for the words this gives or takes.

    Units are visited from large to small. One changes sides if fewer words are owed afterwards.
    """
    side = lambda of, share: F.struct(of["key"].alias("key"), share.cast("double").alias("share"), of["size"].alias("size"))
    last = F.element_at(units, -1)
    start = F.struct(((last["share"] - F.round(last["share"])) * last["size"]).alias("owed"), F.slice(units, 1, 0).alias("done"))

    def visit(state: Column, of: Column) -> Column:
        unit, owed = of["unit"], state["owed"]
        taken = unit["share"] >= 0.5
        change = F.when(taken, -unit["size"]).otherwise(unit["size"])
        turns = F.abs(owed - change) < F.abs(owed)
        return F.struct(F.when(turns, owed - change).otherwise(owed).alias("owed"),
                        F.concat(state["done"], F.array(side(unit, taken != turns))).alias("done"))

    by_size = F.sort_array(F.transform(units, lambda u: F.struct(u["size"].alias("order"), u.alias("unit"))), asc=False)
    return F.aggregate(by_size, start, visit, lambda s: s["done"])


def mix(docs: DataFrame) -> DataFrame:
    """Add ``target`` and ``source_size`` of the document's source, and ``copies``, the whole times it is taken.

    ``docs`` has ``key`` (unique, any type), ``source`` and ``size`` and is read several times, so pass it
    stored. A source without words takes nothing. Documents without words don't count towards a target and are rounded
    by chance, each on its own. Results depend only on the rows, not on their order.
    """
    targets = stored(source_targets(docs))
    most = targets.agg(F.max("n_docs")).first()[0] or 0
    same = docs["source"].eqNullSafe(targets["source"])
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (docs.join(targets, same, "left").drop(targets["source"])
               .withColumn("due", due).withColumn("base", F.floor(F.col("due") + EPS))
               .withColumn("share", F.greatest(F.col("due") - F.col("base"), F.lit(0.0))))
    open_units = planned.where((F.col("share") > EPS) & (F.col("share") < 1 - EPS) & (F.col("size") > 0)).select(
        "source", F.struct("key", "share", "size").alias("unit"))
    settled, level = None, 0
    while True:
        # the number of levels follows from the largest source alone
        last = most <= FAN_IN
        n_groups = 1 if last else math.ceil(most * 1.5 / FAN_IN)
        groups = (open_units.groupBy("source", F.pmod(F.xxhash64(F.col("unit.key"), F.lit(level)), F.lit(n_groups)).alias("g"))
                  .agg(F.sort_array(F.collect_list(F.struct(F.col("unit.size").alias("order"), "unit")), asc=False).alias("units")))
        done = groups.select("source", _settle(F.transform("units", lambda u: u["unit"])).alias("units"))
        if last:
            done = done.withColumn("units", _even_out(F.col("units")))
        done = stored(done.select("source", F.size("units").alias("n"), F.posexplode("units").alias("at", "unit")))
        carried = F.col("at") == F.col("n") - 1
        finished = done if last else done.where(~carried)
        settled = finished if settled is None else settled.unionByName(finished)
        if last:
            break
        open_units, most, level = done.where(carried).select("source", "unit"), n_groups, level + 1
    extra = settled.select(F.col("unit.key").alias("_key"), F.col("unit.share").cast("long").alias("extra"))
    whole = F.when(F.col("share") >= 1 - EPS, 1).when((F.col("size") == 0) & (
        _chance(F.col("key"), F.lit("empty")) < F.col("share")), 1).otherwise(0)
    return (planned.join(extra, planned["key"] == extra["_key"], "left")
            .withColumn("copies", F.col("base") + F.coalesce(F.col("extra"), whole).cast("long"))
            .drop("due", "base", "share", "_key", "extra", "n_docs"))


def mixed(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, size, source_size, target and copies of every row of ``docs``.

    Rows that repeat id, source and text are one unit, taken together. A null text has no words.
    """
    key = F.struct("doc_id", "source", "text_hash")
    rows = stored(sized(docs).withColumn("text_hash", F.xxhash64("text")).select("doc_id", "source", "text_hash", "size"))
    units = stored(rows.groupBy(key.alias("key"), "source").agg(F.sum("size").alias("size")))
    found = mix(units).select("key", "source_size", "target", "copies")
    return rows.withColumn("key", key).join(found, "key").drop("key")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document of the corpus."""
    return mixed(read_documents(spark, data_dir)).select("doc_id", "size", "source_size", "target",
                                                         (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, with their ``copies``; a document taken zero times is left out.

    A column ``copies`` of the input, as from an earlier mix, is replaced.
    """
    taken = mixed(docs).where("copies > 0").select(
        F.struct("doc_id", "source", "text_hash").alias("_unit"), F.col("copies").alias("_copies")).distinct()
    unit = F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
    return docs.withColumn("_key", unit).join(taken, F.col("_key") == F.col("_unit")).select(
        *[c for c in docs.columns if c.lower() != "copies"], F.col("_copies").alias("copies"))
