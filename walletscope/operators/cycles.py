"""Directed rings of two and three nodes in a graph that may have very busy nodes.

Every ring is looked for from its least connected node. A node with very many partners is then hardly ever asked for
pairs of them: the pairs looked at grow with the power 1.5 of the links, whatever their spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscope.session import cut_lineage


def rings(links: DataFrame, by: str) -> DataFrame:
    """(by, a, b, c, amount) of every ring among ``links`` (by, origin, target, amount), which hold each link once.

    A ring has one value of ``by`` and runs from ``a``, its least id, to ``b`` and back, or on to ``c`` and back; ``c``
    is null for two. The amount is that of its least link. The two ways round three nodes are two rings.
    """
    # a node in a ring has links both ways; most payers and shops have not
    sends, gets = links.select(by, F.col("origin").alias("node")), links.select(by, F.col("target").alias("node"))
    both_ways = sends.distinct().join(gets.distinct(), [by, "node"], "left_semi")
    links = (links.where("origin <> target").join(both_ways.withColumnRenamed("node", "origin"), [by, "origin"], "left_semi")
             .join(both_ways.withColumnRenamed("node", "target"), [by, "target"], "left_semi"))
    forth = F.when(F.col("origin") < F.col("target"), F.col("amount"))
    back = F.when(F.col("origin") > F.col("target"), F.col("amount"))
    pairs = cut_lineage(links.groupBy(by, F.least("origin", "target").alias("u"), F.greatest("origin", "target").alias("v"))
                        .agg(F.max(forth).alias("forth"), F.max(back).alias("back")))
    twos = pairs.where("forth is not null and back is not null").select(
        by, F.col("u").alias("a"), F.col("v").alias("b"), F.lit(None).cast("string").alias("c"),
        F.least("forth", "back").alias("amount"))

    ends = pairs.select(by, F.explode(F.array("u", "v")).alias("node")).groupBy(by, "node").agg(F.count(F.lit(1)).alias("n"))
    ranked = (pairs.join(ends.select(by, F.col("node").alias("u"), F.struct("n", "node").alias("ru")), [by, "u"])
              .join(ends.select(by, F.col("node").alias("v"), F.struct("n", "node").alias("rv")), [by, "v"]))
    # x is the less connected end; out and home are the links from and to it
    turned = F.col("ru") > F.col("rv")
    spokes = ranked.select(by, F.when(turned, F.col("v")).otherwise(F.col("u")).alias("x"),
                           F.when(turned, F.col("u")).otherwise(F.col("v")).alias("y"),
                           F.when(turned, F.col("back")).otherwise(F.col("forth")).alias("out"),
                           F.when(turned, F.col("forth")).otherwise(F.col("back")).alias("home"))
    first = spokes.where("out is not null").select(by, "x", "y", "out")
    last = spokes.where("home is not null").select(by, "x", F.col("y").alias("z"), "home")
    across = links.select(by, F.col("origin").alias("y"), F.col("target").alias("z"), "amount")
    found = first.join(last, [by, "x"]).where("y <> z").join(across, [by, "y", "z"])
    least = F.least("x", "y", "z")
    order = (F.when(F.col("x") == least, F.array("x", "y", "z")).when(F.col("y") == least, F.array("y", "z", "x"))
             .otherwise(F.array("z", "x", "y")))
    threes = found.select(by, order.alias("o"), F.least("out", "home", "amount").alias("amount")).select(
        by, *[F.col("o")[i].alias(name) for i, name in enumerate("abc")], "amount")
    return twos.unionByName(threes)
