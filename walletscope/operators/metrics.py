"""Scaling, cluster-quality and classification metrics as DataFrame operations.

Everything here takes labels and scores as ordinary columns, so rule-based
labels and model outputs are measured the same way.

* Scalers use population statistics (one aggregate pass).
* ROC AUC and average precision come from counts per distinct score and a
  distributed running sum, never from a single sorted partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.operators import ranking
from walletscope.operators.common import attach_totals


# ---------------------------------------------------------------------------
# Scaling
# ---------------------------------------------------------------------------

def standardize(df: DataFrame, features: list[str], suffix: str = "") -> DataFrame:
    """(x - mean) / population std per feature, nulls first set to 0; a constant feature becomes 0."""
    filled = df.na.fill(0.0, features)
    stats = filled.agg(*[F.avg(c).alias(f"_mu_{c}") for c in features],
                       *[F.stddev_pop(c).alias(f"_sd_{c}") for c in features])
    j = attach_totals(filled, stats)
    for c in features:
        sd = F.col(f"_sd_{c}")
        j = j.withColumn(c + suffix, F.when(sd > 0, (F.col(c) - F.col(f"_mu_{c}")) / sd).otherwise(0.0))
    return j.drop(*[f"_mu_{c}" for c in features], *[f"_sd_{c}" for c in features])


def robust_scale(df: DataFrame, features: list[str], suffix: str = "") -> DataFrame:
    """(x - median) / (p75 - p25) with exact interpolated percentiles; a zero spread divides by 1."""
    filled = df.na.fill(0.0, features)
    long = filled.select(F.explode(F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).cast("double").alias("x"))
                                             for c in features])).alias("v")).select("v.f", "v.x")
    q = ranking.exact_percentiles(long, "x", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, by=["f"])
    wide = q.agg(*[F.max(F.when(F.col("f") == c, F.col(k))).alias(f"_{k}_{c}") for c in features
                   for k in ("q25", "q50", "q75")])
    j = attach_totals(filled, wide)
    for c in features:
        iqr = F.col(f"_q75_{c}") - F.col(f"_q25_{c}")
        j = j.withColumn(c + suffix, (F.col(c) - F.col(f"_q50_{c}")) / F.when(iqr != 0, iqr).otherwise(1.0))
    return j.drop(*[f"_{k}_{c}" for c in features for k in ("q25", "q50", "q75")])


def seeded_order(key: Column, seed: int) -> Column:
    """A reproducible pseudo-random order of keys: a hash of (seed, key)."""
    return F.xxhash64(F.lit(seed), key)


# ---------------------------------------------------------------------------
# Cluster indices and partition agreement
# ---------------------------------------------------------------------------

def cluster_indices(points: DataFrame, features: list[str], label: str) -> DataFrame:
    """Davies-Bouldin, Calinski-Harabasz and inertia of a labelling (one row)."""
    cent = points.groupBy(label).agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"_c_{c}") for c in features])
    overall = points.agg(F.count(F.lit(1)).alias("_points"), *[F.avg(c).alias(f"_o_{c}") for c in features])
    j = points.join(F.broadcast(cent), label)
    d2 = sum((F.col(c) - F.col(f"_c_{c}")) ** 2 for c in features)
    spread = j.groupBy(label).agg(F.avg(F.sqrt(d2)).alias("_s"), F.sum(d2).alias("_w"))
    c = cent.join(spread, label)
    # the k centroids (k = number of labels, a handful) as one array, so each
    # label finds its worst neighbour ratio without a self-join
    arr = c.agg(F.collect_list(F.struct(F.col(label).alias("l"), F.col("_s").alias("s"),
                                        *[F.col(f"_c_{f}").alias(f"c{i}") for i, f in enumerate(features)]))
                .alias("_all"))
    cj = attach_totals(c, arr)
    ratio = F.transform(F.filter("_all", lambda e: e["l"] != F.col(label)), lambda e: (F.col("_s") + e["s"]) / F.sqrt(
        sum((F.col(f"_c_{f}") - e[f"c{i}"]) ** 2 for i, f in enumerate(features))))
    db = cj.select(F.array_max(ratio).alias("_m")).agg(F.avg("_m").alias("davies_bouldin"))
    between = attach_totals(c, overall).agg(
        F.sum(F.col("_n") * sum((F.col(f"_c_{f}") - F.col(f"_o_{f}")) ** 2 for f in features)).alias("_B"),
        F.sum("_w").alias("inertia"), F.count(F.lit(1)).alias("k"), F.first("_points").alias("n"))
    out = attach_totals(between, db)
    valid = F.col("k") >= 2
    return out.select(F.col("k").cast("int"), F.col("n").cast("long"),
                      F.when(valid, F.col("davies_bouldin")).alias("davies_bouldin"),
                      F.when(valid, (F.col("_B") / (F.col("k") - 1)) / (F.col("inertia") / (F.col("n") - F.col("k"))))
                      .alias("calinski_harabasz"), F.col("inertia"))


def adjusted_rand(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Adjusted Rand index of two labellings given as columns of one row per item."""
    def c2(x):
        return x * (x - 1) / 2.0

    cells = pairs.groupBy(a, b).agg(F.count(F.lit(1)).cast("double").alias("_nij"))
    rows = cells.groupBy(a).agg(F.sum("_nij").alias("_ai")).agg(F.sum(c2(F.col("_ai"))).alias("_sa"))
    cols = cells.groupBy(b).agg(F.sum("_nij").alias("_bj")).agg(F.sum(c2(F.col("_bj"))).alias("_sb"))
    tot = cells.agg(F.sum(c2(F.col("_nij"))).alias("_sij"), F.sum("_nij").alias("_n"))
    j = attach_totals(attach_totals(tot, rows), cols)
    expected = F.col("_sa") * F.col("_sb") / c2(F.col("_n"))
    den = 0.5 * (F.col("_sa") + F.col("_sb")) - expected
    return j.select(F.col("_n").cast("long").alias("persons"),
                    F.when(den == 0, 1.0).otherwise((F.col("_sij") - expected) / den).alias("ari"))


# ---------------------------------------------------------------------------
# Classification
# ---------------------------------------------------------------------------

def score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    return df.groupBy(score).agg(F.sum(F.col(label).cast("long")).alias("_pos"),
                                 F.sum((1 - F.col(label)).cast("long")).alias("_neg"))


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row: positives, negatives and AUC (ties count one half; null with one class)."""
    counts = score_counts(df, label, score)
    cum = ranking.global_cumsum(counts, [F.col(score).asc(), ], "_neg", "_cneg")
    agg = cum.agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"),
                  F.sum(F.col("_pos") * (F.col("_cneg") - F.col("_neg") + 0.5 * F.col("_neg"))).alias("_u"))
    ok = (F.col("_P") > 0) & (F.col("_N") > 0)
    return agg.select(F.col("_P").cast("long").alias("positives"), F.col("_N").cast("long").alias("negatives"),
                      F.when(ok, F.col("_u") / (F.col("_P") * F.col("_N"))).alias("auc"))


def average_precision(df: DataFrame, label: str, score: str) -> DataFrame:
    """Step-wise average precision over distinct thresholds, highest first."""
    counts = score_counts(df, label, score).withColumn("_all", F.col("_pos") + F.col("_neg"))
    order = [F.col(score).desc()]
    tp = ranking.global_cumsum(counts, order, "_pos", "_tp")
    both = ranking.global_cumsum(tp, order, "_all", "_k")
    agg = both.agg(F.sum(F.col("_pos") * (F.col("_tp") / F.col("_k"))).alias("_s"), F.sum("_pos").alias("_P"))
    return agg.select(F.when(F.col("_P") > 0, F.col("_s") / F.col("_P")).alias("average_precision"))


def confusion(df: DataFrame, label: str, predicted: str) -> DataFrame:
    """tp, fp, tn, fn, accuracy, precision, recall and F1 of class 1, and macro F1 (0 on zero denominators)."""
    y, p = F.col(label), F.col(predicted)
    c = df.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
               F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"))

    def ratio(n, d):
        return F.when(d > 0, n / d).otherwise(0.0)

    tp, fp, tn, fn = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn"))
    prec, rec = ratio(tp, tp + fp), ratio(tp, tp + fn)
    f1 = ratio(2 * tp, 2 * tp + fp + fn)
    f0 = ratio(2 * tn, 2 * tn + fn + fp)
    return c.select(*[F.col(x).cast("long") for x in ("tp", "fp", "tn", "fn")],
                    ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"), prec.alias("precision"),
                    rec.alias("recall"), f1.alias("f1"), ((f1 + f0) / 2).alias("macro_f1"))


def lift_bins(df: DataFrame, label: str, score: str, n_bins: int = 10) -> DataFrame:
    """Bins between exact score percentiles (repeated edges merged), right-closed, with rate and lift."""
    probs = {f"e{i}": i / n_bins for i in range(n_bins + 1)}
    edges = ranking.exact_percentiles(df, score, probs)
    distinct = edges.select(F.array_distinct(F.array(*[F.col(f"e{i}") for i in range(n_bins + 1)])).alias("_e"))
    j = attach_totals(df, distinct)
    # bin = number of edges strictly below the score, at least 1 (the first bin includes its lower edge)
    below = F.aggregate("_e", F.lit(0), lambda acc, e: acc + F.when(e < F.col(score), 1).otherwise(0))
    binned = j.withColumn("bin", F.greatest(below, F.lit(1)))
    per = binned.groupBy("bin").agg(F.first(F.element_at("_e", F.col("bin"))).alias("lower"),
                                    F.first(F.coalesce(F.get("_e", F.col("bin")), F.get("_e", F.col("bin") - 1))).alias("upper"),
                                    F.count(F.lit(1)).alias("persons"), F.avg(F.col(label).cast("double")).alias("rate"))
    overall = df.agg(F.avg(F.col(label).cast("double")).alias("_r"))
    return attach_totals(per, overall).select(F.col("bin").cast("int"), "lower", "upper", "persons", "rate",
                                              F.try_divide(F.col("rate"), F.col("_r")).alias("lift"))
