"""Global ranks and exact percentiles without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. The
helpers here keep the work distributed:

* rows are range-partitioned on the full (unique) order key, so even a value
  shared by a third of all rows is split over several partitions by the
  tie-breaking key;
* each partition is sorted locally and numbered (or cumulated) locally;
* the per-partition totals (one row per partition, so their size is bounded
  by the partition count) give each partition its offset, broadcast back.

The partitioned rows are materialised once. Range boundaries are sampled per
exchange, so rows and totals read from two exchanges could disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletscope.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition row number in the low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _offsets(totals: DataFrame, value: str) -> DataFrame:
    """Exclusive running sum and grand total over the (bounded) per-partition totals.

    ``totals`` has one row per partition, so the single-partition window here
    orders at most ``spark.sql.shuffle.partitions`` rows.
    """
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return totals.select("_pid", F.coalesce(F.sum(value).over(w), F.lit(0)).alias("_offset"),
                         F.sum(value).over(everything).alias("_total"))


def global_row_number(df: DataFrame, order: list, name: str = "rn",
                      partitions: int | None = None, total: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so that the
    numbering is deterministic under retries. With ``total`` set, the number
    of rows is added as that column too.
    """
    n = _partitions(df, partitions)
    ranged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id().bitwiseAND((1 << _LOCAL_BITS) - 1)))
    ranged = cut_lineage(ranged)
    totals = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(totals, "_n")
    out = (ranged.join(F.broadcast(offsets), "_pid")
                 .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long")))
    if total:
        out = out.withColumn(total, F.col("_total").cast("long"))
    return out.drop("_pid", "_local", "_offset", "_total")


def global_cumsum(df: DataFrame, order: list, weight: str, name: str = "cum",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: running sum of ``weight`` in ``order`` (inclusive); ``order`` must be unique."""
    n = _partitions(df, partitions)
    ranged = cut_lineage(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(weight).over(w))
    totals = ranged.groupBy("_pid").agg(F.sum(weight).alias("_w"))
    offsets = _offsets(totals, "_w")
    return (local.join(F.broadcast(offsets), "_pid")
                 .withColumn(name, F.col("_offset") + F.col("_local"))
                 .drop("_pid", "_local", "_offset", "_total"))


def rank_within(df: DataFrame, by: list[str], order: list, name: str = "rn",
                partitions: int | None = None, total: str | None = None) -> DataFrame:
    """1-based row number within each group of ``by`` (``order`` ends with a unique key).

    With ``total`` set, the number of rows of the group is added as that column too.
    """
    if not by:
        return global_row_number(df, order, name, partitions, total)
    ranked = global_row_number(df, [*by, *order], "_grn", partitions)
    sizes = [F.count(F.lit(1)).alias(total)] if total else []
    starts = ranked.groupBy(*by).agg(F.min("_grn").alias("_start"), *sizes)
    return (ranked.join(starts, by)
                  .withColumn(name, F.col("_grn") - F.col("_start") + 1)
                  .drop("_grn", "_start"))


def average_rank(df: DataFrame, value: str, key: str, by: list[str] | None = None,
                 name: str = "avg_rank", partitions: int | None = None) -> DataFrame:
    """Rank of ``value`` within ``by`` giving ties their average rank (1-based).

    Rows with a null value get a null rank. ``key`` must be unique within ``by``.
    """
    by = by or []
    present = df.where(F.col(value).isNotNull())
    ranked = rank_within(present, by, [value, key], "_r", partitions)
    ties = ranked.groupBy(*by, value).agg(((F.min("_r") + F.max("_r")) / 2.0).alias(name))
    out = ranked.join(ties, [*by, value]).drop("_r")
    missing = df.where(F.col(value).isNull()).withColumn(name, F.lit(None).cast("double"))
    return out.unionByName(missing)


def percentile_rank(df: DataFrame, value: str, key: str, name: str = "pct",
                    partitions: int | None = None) -> DataFrame:
    """Average-tie rank divided by the number of non-null values (pandas ``rank(pct=True)``)."""
    present = df.where(F.col(value).isNotNull())
    ranked = global_row_number(present, [F.col(value), F.col(key)], "_r", partitions, total="_n")
    ties = ranked.groupBy(value).agg(((F.min("_r") + F.max("_r")) / 2.0).alias("_avg"))
    out = (ranked.join(ties, value)
                 .withColumn(name, F.col("_avg") / F.col("_n"))
                 .drop("_r", "_avg", "_n"))
    missing = df.where(F.col(value).isNull()).withColumn(name, F.lit(None).cast("double"))
    return out.unionByName(missing)


def exact_percentiles(df: DataFrame, value: str, probs: dict[str, float], by: list[str] | None = None,
                      partitions: int | None = None) -> DataFrame:
    """Linearly interpolated percentiles of ``value`` per group of ``by``.

    Equal values are first counted (map-side partial aggregation, so a value
    held by a huge share of rows is one row), then the distinct values are
    cumulated in order and the two values around each target position are
    picked out. One output row per group with one column per name in ``probs``.
    """
    by = by or []
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_w"))
    cum = global_cumsum(counts, [*by, value], "_w", "_cum", partitions)
    sizes = cum.groupBy(*by).agg(F.sum("_w").alias("_n"))   # from the stored counts, so that ``df`` is read once
    if by:
        # the running sum crosses group boundaries; restart it at each group
        base = cum.groupBy(*by).agg(F.min(F.col("_cum") - F.col("_w")).alias("_base"))
        cum = cum.join(base, by).withColumn("_cum", F.col("_cum") - F.col("_base")).drop("_base")
    targets = None
    for label, p in probs.items():
        h = (F.col("_n") - 1) * F.lit(float(p))
        t = sizes.select(*by, F.lit(label).alias("_label"), F.lit(float(p)).alias("_p"),
                         (F.floor(h) + 1).cast("long").alias("_k1"),
                         F.least(F.floor(h) + 2, F.col("_n")).cast("long").alias("_k2"),
                         (h - F.floor(h)).alias("_frac"))
        targets = t if targets is None else targets.unionByName(t)
    lo = targets.withColumn("_k", F.col("_k1")).withColumn("_which", F.lit(1))
    hi = targets.withColumn("_k", F.col("_k2")).withColumn("_which", F.lit(2))
    wanted = lo.unionByName(hi)
    cond = [F.col(f"w.{b}").eqNullSafe(F.col(f"c.{b}")) for b in by]
    cond += [F.col("w._k") > F.col("c._cum") - F.col("c._w"), F.col("w._k") <= F.col("c._cum")]
    picked = (wanted.alias("w").join(cum.alias("c"), cond)
                    .select(*[F.col(f"w.{b}").alias(b) for b in by], "w._label", "w._which", "w._frac",
                            F.col(f"c.{value}").cast("double").alias("_v")))
    per = (picked.groupBy(*by, "_label")
                 .agg(F.max(F.when(F.col("_which") == 1, F.col("_v"))).alias("_lo"),
                      F.max(F.when(F.col("_which") == 2, F.col("_v"))).alias("_hi"),
                      F.first("_frac").alias("_frac"))
                 .withColumn("_q", F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))))
    labels = list(probs)
    wide = per.groupBy(*by).pivot("_label", labels).agg(F.first("_q"))
    if by:
        return sizes.select(*by).join(wide, by, "left")
    if not wide.columns:
        return sizes.select(*[F.lit(None).cast("double").alias(lbl) for lbl in labels])
    return wide
