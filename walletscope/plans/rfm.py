"""Recency / frequency / monetary jobs over the payments extract.

``rfm_quintiles`` is the library's flagship report: who are the best and the
lapsing customers, by rank-based quintile scores and a named segment.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletscope.functions import entities, taxonomy
from walletscope.operators import distances, features, metrics, panels, profiles, ranking
from walletscope.operators.common import attach_totals, stack, union_all
from walletscope.plans.panels import PAYMENTS_PANEL_SQL
from walletscope.session import cut_lineage
from walletscope.sources.tables import WINDOW, load_clean
from walletscope.functions.periods import month_index_sql


def payments_rfm(spark: SparkSession, data_dir: str, window: tuple[str, str] = WINDOW) -> DataFrame:
    panel = panels.payments_panel_wide(load_clean(spark, data_dir, "payments", window), categories=[])
    return features.rfm_table(panel, end=window[1])


def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments_rfm(spark, data_dir)


def rfm_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rfm_quintiles(payments_rfm(spark, data_dir))


RFM_TABLE_SQL = f"""
SELECT person_id, SUM(payments)::BIGINT AS frequency, SUM(spend)::DOUBLE AS monetary,
  COUNT(*)::BIGINT AS active_months, SUM(merchants)::BIGINT AS merchant_months, MAX(period) AS last_period,
  greatest({month_index_sql("'" + WINDOW[1] + "'")} - {month_index_sql("MAX(period)")}, 0)::INTEGER AS recency,
  CASE WHEN SUM(payments) = 0 THEN NULL ELSE SUM(spend) / SUM(payments) END AS ticket,
  ln(1 + SUM(payments)) AS log_frequency, ln(1 + SUM(spend)) AS log_monetary
FROM ({PAYMENTS_PANEL_SQL}) GROUP BY person_id
"""

RFM_QUINTILES_SQL = f"""
WITH t AS ({RFM_TABLE_SQL}),
ranked AS (
  SELECT person_id, COUNT(*) OVER () AS n,
    ROW_NUMBER() OVER (ORDER BY recency DESC, person_id) AS rr,
    ROW_NUMBER() OVER (ORDER BY active_months, person_id) AS fr,
    ROW_NUMBER() OVER (ORDER BY monetary, person_id) AS mr
  FROM t),
scored AS (
  SELECT person_id,
    CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(5.0 * (rr - 1) / (n - 1))) END::INTEGER AS r,
    CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(5.0 * (fr - 1) / (n - 1))) END::INTEGER AS f,
    CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(5.0 * (mr - 1) / (n - 1))) END::INTEGER AS m
  FROM ranked)
SELECT person_id, r, f, m, (r + f + m)::INTEGER AS rfm,
  CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
       WHEN r >= 4 AND f >= 3 THEN 'Loyal'
       WHEN r >= 4 THEN 'New'
       WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 'At risk'
       WHEN r <= 2 AND f >= 3 THEN 'Hibernating'
       WHEN r <= 2 THEN 'Lost'
       ELSE 'Regular' END AS segment
FROM scored
"""


# ---------------------------------------------------------------------------
# Analyses of the RFM table and the rule-based segments
# ---------------------------------------------------------------------------

RFM_POINT_FEATURES = ["recency", "log_frequency", "log_monetary"]
SPEARMAN_COLUMNS = ["frequency", "monetary", "active_months", "merchant_months", "recency", "ticket"]
REDUNDANT_RHO = 0.8


def rfm_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with (recency, log frequency, log monetary) standardised by population mean and std."""
    rfm_df = payments_rfm(spark, data_dir).select("person_id", *[F.col(c).cast("double") for c in RFM_POINT_FEATURES])
    return metrics.standardize(rfm_df, RFM_POINT_FEATURES)


def segmented_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_points(spark, data_dir).join(rfm_quintiles(spark, data_dir).select("person_id", "segment"),
                                            "person_id")


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Spearman rho (Pearson correlation of average-tie ranks) between RFM measures.

    Ranks are computed once per column and per set of persons: all persons
    for pairs of always-present measures, persons with a ticket for pairs
    that involve the ticket (it is null at zero frequency).
    """
    rfm_df = cut_lineage(payments_rfm(spark, data_dir).select(
        "person_id", *[F.col(c).cast("double") for c in SPEARMAN_COLUMNS]))
    subsets = {"all": rfm_df.where(F.lit(True)), "ticket": rfm_df.where(F.col("ticket").isNotNull())}
    needed: dict[tuple[str, str], DataFrame] = {}
    for subset, rows in subsets.items():
        cols = SPEARMAN_COLUMNS if subset == "ticket" else [c for c in SPEARMAN_COLUMNS if c != "ticket"]
        for c in cols:
            ranked = ranking.average_rank(rows.where(F.col(c).isNotNull()).select("person_id", c), c, "person_id",
                                          name=f"r_{c}")
            needed[(subset, c)] = ranked.select("person_id", f"r_{c}")
    out = []
    for i, a in enumerate(SPEARMAN_COLUMNS):
        for b in SPEARMAN_COLUMNS[i + 1:]:
            subset = "ticket" if "ticket" in (a, b) else "all"
            j = needed[(subset, a)].join(needed[(subset, b)], "person_id")
            stats = j.agg(F.corr(f"r_{a}", f"r_{b}").alias("_rho"), F.stddev_pop(f"r_{a}").alias("_sa"),
                          F.stddev_pop(f"r_{b}").alias("_sb"))
            rho = F.when((F.col("_sa") > 0) & (F.col("_sb") > 0), F.col("_rho"))
            out.append(stats.select(F.lit(a).alias("a"), F.lit(b).alias("b"), rho.alias("rho"),
                                    F.coalesce(F.abs(rho) >= REDUNDANT_RHO, F.lit(False)).alias("redundant")))
    return union_all(out)


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard and robust scaling of the RFM feature matrix, one row per (person, feature)."""
    base = payments_rfm(spark, data_dir).select("person_id", *[F.col(c).cast("double") for c in RFM_POINT_FEATURES])
    std = metrics.standardize(base, RFM_POINT_FEATURES, suffix="_std")
    both = metrics.robust_scale(std, RFM_POINT_FEATURES, suffix="_rob")
    return stack(both, [(c, F.struct(F.col(c).alias("value"), F.col(f"{c}_std").alias("standard"),
                                      F.col(f"{c}_rob").alias("robust"))) for c in RFM_POINT_FEATURES],
                 "feature", "v", keep=["person_id"]).select("person_id", "feature", "v.value", "v.standard",
                                                           "v.robust")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two principal components of the standardised RFM points.

    The 3 x 3 covariance matrix is one distributed aggregate; only those nine
    numbers reach the driver, where they are decomposed.
    """
    pts = rfm_points(spark, data_dir)
    names = RFM_POINT_FEATURES
    cov = pts.agg(*[F.covar_pop(a, b).alias(f"{i}_{j}") for i, a in enumerate(names)
                    for j, b in enumerate(names)]).first()
    m = np.array([[cov[f"{i}_{j}"] or 0.0 for j in range(len(names))] for i in range(len(names))])
    values, vectors = np.linalg.eigh(m)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    for k in range(vectors.shape[1]):
        if vectors[np.argmax(np.abs(vectors[:, k])), k] < 0:
            vectors[:, k] = -vectors[:, k]
    total = float(values.sum())
    explained = [float(v) / total if total > 0 else 0.0 for v in values]
    cum = np.cumsum(explained)
    n80 = int(np.searchsorted(cum, 0.8 - 1e-12) + 1) if total > 0 else 0
    pc = [sum(F.col(c) * float(vectors[i, k]) for i, c in enumerate(names)) for k in range(2)]
    return pts.select("person_id", pc[0].alias("pc1"), pc[1].alias("pc2"), F.lit(explained[0]).alias("explained1"),
                      F.lit(explained[1]).alias("explained2"), F.lit(n80).cast("int").alias("n80"))


def rule_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean silhouette over all points of the rule-based segments: per segment and overall (segment null)."""
    s = distances.silhouettes(segmented_points(spark, data_dir), RFM_POINT_FEATURES, ["segment"])
    persons = F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("persons")
    mean = F.try_divide(F.sum(F.col("n") * F.col("silhouette_segment")), F.sum("n")).alias("silhouette")
    overall = s.agg(F.lit(None).cast("string").alias("segment"), persons, mean)
    return s.groupBy("segment").agg(persons, mean).unionByName(overall)


def rule_cluster_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.cluster_indices(segmented_points(spark, data_dir), RFM_POINT_FEATURES, "segment")


def adjusted_rand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of rule-based RFM segments with contributors' dominant type."""
    seg = rfm_quintiles(spark, data_dir).select("person_id", "segment")
    dom = profiles.contributor_profile(load_clean(spark, data_dir, "contributions")).select("person_id",
                                                                                          "dominant_type")
    return metrics.adjusted_rand(seg.join(dom, "person_id"), "segment", "dominant_type")


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, share and rounded medians of recency, frequency, spend and ticket per rule-based segment."""
    rfm_df = payments_rfm(spark, data_dir)
    seg = cut_lineage(rfm_quintiles(spark, data_dir).select("person_id", "segment").join(rfm_df, "person_id"))
    sizes = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("persons"))
    total = sizes.agg(F.sum("persons").alias("_all"))
    meds = []
    for c in ("recency", "frequency", "monetary", "ticket"):
        vals = seg.select("segment", F.col(c).cast("double").alias("x")).where(
            F.col("x").isNotNull() & ~F.isnan("x") & (F.abs("x") != float("inf")))
        meds.append(ranking.exact_percentiles(vals, "x", {f"median_{c}": 0.5}, by=["segment"]))
    out = attach_totals(sizes, total)
    for m in meds:
        out = out.join(m, "segment", "left")
    return out.select("segment", F.col("persons").cast("long"), F.bround(F.col("persons") / F.col("_all"), 6).alias("share"),
                      *[F.bround(f"median_{c}", 4).alias(f"median_{c}")
                        for c in ("recency", "frequency", "monetary", "ticket")])


def segment_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean standardised RFM features and mean spend-block shares per rule-based segment."""
    pts = segmented_points(spark, data_dir)
    shares = profiles.spend_shares(load_clean(spark, data_dir, "payments", WINDOW)).select("person_id", "block_shares")
    j = pts.join(shares, "person_id", "left")
    items = [(c, F.col(c)) for c in RFM_POINT_FEATURES]
    items += [(b, F.coalesce(F.col("block_shares")[b], F.lit(0.0))) for b in taxonomy.BLOCKS]
    long = stack(j, items, "feature", "x", keep=["segment"])
    return long.groupBy("segment", "feature").agg(F.avg("x").alias("mean"))


def segment_value(spark: SparkSession, data_dir: str, top: int = 4) -> DataFrame:
    """Person and value shares per segment, and the penetration of the top decoded banks in it."""
    rfm_df = payments_rfm(spark, data_dir)
    seg = rfm_quintiles(spark, data_dir).select("person_id", "segment").join(
        rfm_df.select("person_id", "monetary"), "person_id")
    sizes = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("_persons"), F.sum("monetary").alias("_value"))
    tot = sizes.agg(F.sum("_persons").alias("_P"), F.sum("_value").alias("_V"))
    sizes = attach_totals(sizes, tot)
    d = entities.decode_bank(F.col("bank"))
    pays = (load_clean(spark, data_dir, "payments", WINDOW)
            .select("person_id", d["entity"].alias("bank_entity"), d["confidence"].alias("_conf"))
            .where(F.col("_conf").isin("alta", "media")).select("person_id", "bank_entity").distinct())
    payers = pays.join(seg.select("person_id", "segment"), "person_id").groupBy("segment", "bank_entity").agg(
        F.count(F.lit(1)).alias("payers"))
    w = Window.partitionBy("segment").orderBy(F.col("payers").desc(), F.col("bank_entity").asc())
    ranked = payers.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.join(sizes, "segment").select(
        "segment", F.col("bank_entity").alias("bank"), (F.col("_persons") / F.col("_P")).alias("persons_share"),
        F.try_divide(F.col("_value"), F.col("_V")).alias("value_share"), F.col("payers").cast("long"),
        (F.col("payers") / F.col("_persons")).alias("penetration"), F.col("rank").cast("int"))


def seeded_sample(spark: SparkSession, data_dir: str, cap: int = 2000, seed: int = 42) -> DataFrame:
    """Exactly min(n, cap) persons, the same for the same seed whatever the partitioning."""
    rfm_df = payments_rfm(spark, data_dir).select("person_id", "recency", "log_frequency", "log_monetary")
    return rfm_df.orderBy(metrics.seeded_order(F.col("person_id"), seed), F.col("person_id")).limit(cap)


def neighbour_radius(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Distance to the k-th nearest standardised RFM point (self first) and its p90 as density radius."""
    pts = rfm_points(spark, data_dir)
    d = distances.kth_neighbour_distance(pts, "person_id", RFM_POINT_FEATURES, k).withColumnRenamed("d", "d5")
    eps = ranking.exact_percentiles(d, "d5", {"eps": 0.9})
    return attach_totals(d, eps).select("person_id", "d5", "eps")


_STD = "\n".join(f"""  , CASE WHEN stddev_pop({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER ()
         ELSE 0 END AS {c}_std""" for c in RFM_POINT_FEATURES)

FEATURE_SCALING_SQL = f"""
WITH t AS (SELECT person_id, recency::DOUBLE AS recency, log_frequency, log_monetary FROM ({RFM_TABLE_SQL})),
s AS (SELECT person_id, recency, log_frequency, log_monetary
{_STD}
  FROM t),
q AS (SELECT {", ".join(f"quantile_cont({c}, 0.25) AS {c}_25, quantile_cont({c}, 0.5) AS {c}_50, "
                        f"quantile_cont({c}, 0.75) AS {c}_75" for c in RFM_POINT_FEATURES)} FROM t)
{" UNION ALL ".join(f'''SELECT person_id, '{c}' AS feature, {c} AS value, {c}_std AS standard,
  ({c} - {c}_50) / (CASE WHEN {c}_75 - {c}_25 <> 0 THEN {c}_75 - {c}_25 ELSE 1 END) AS robust FROM s, q'''
                    for c in RFM_POINT_FEATURES)}
"""

SPEARMAN_MATRIX_SQL = f"""
WITH t AS (SELECT person_id, {", ".join(f"{c}::DOUBLE AS {c}" for c in SPEARMAN_COLUMNS)} FROM ({RFM_TABLE_SQL}))
{" UNION ALL ".join(f'''SELECT '{a}' AS a, '{b}' AS b, rho, coalesce(abs(rho) >= {REDUNDANT_RHO}, false) AS redundant
FROM (SELECT CASE WHEN stddev_pop(ra) > 0 AND stddev_pop(rb) > 0 THEN corr(ra, rb) END AS rho FROM (
  SELECT rank() OVER (ORDER BY {a}) + (COUNT(*) OVER (PARTITION BY {a}) - 1) / 2.0 AS ra,
         rank() OVER (ORDER BY {b}) + (COUNT(*) OVER (PARTITION BY {b}) - 1) / 2.0 AS rb
  FROM t WHERE {a} IS NOT NULL AND {b} IS NOT NULL))'''
                    for i, a in enumerate(SPEARMAN_COLUMNS) for b in SPEARMAN_COLUMNS[i + 1:])}
"""

SEGMENT_PROFILE_SQL = f"""
WITH j AS (SELECT * FROM ({RFM_QUINTILES_SQL}) q JOIN ({RFM_TABLE_SQL}) t USING (person_id))
SELECT segment, COUNT(*)::BIGINT AS persons, round_even(COUNT(*) / (SELECT COUNT(*) FROM j), 6) AS share,
  round_even(quantile_cont(recency, 0.5), 4) AS median_recency,
  round_even(quantile_cont(frequency, 0.5), 4) AS median_frequency,
  round_even(quantile_cont(monetary, 0.5), 4) AS median_monetary,
  round_even(quantile_cont(ticket, 0.5) FILTER (WHERE isfinite(ticket)), 4) AS median_ticket
FROM j GROUP BY segment
"""
