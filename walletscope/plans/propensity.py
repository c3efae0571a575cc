"""Category propensity: labels, history features, baselines and score diagnostics.

The payment months split into a history and a label window made of the last
four observed months. Labels come from the label window only and features
from the history only, so nothing about the target leaks into the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.functions import periods, taxonomy
from walletscope.operators import metrics, panels, profiles, ranking
from walletscope.operators.common import attach_totals, entropy_of, union_all
from walletscope.plans.exploration import LABEL_MONTHS, label_cutoff
from walletscope.session import cut_lineage
from walletscope.sources.tables import CLEAN_PAYMENTS_SQL, load_clean

DEFAULT_CATEGORY = taxonomy.HEALTH
MIN_HISTORY_MONTHS = 2


def split_payments(spark: SparkSession, data_dir: str, label_months: int = LABEL_MONTHS):
    """Clean payments, the first label month, and the history/label row sets."""
    p = load_clean(spark, data_dir, "payments")
    cut = label_cutoff(p, label_months)
    return p, cut, p.where(F.col("period") < cut), p.where(F.col("period") >= cut)


def labels_from(history: DataFrame, label_rows: DataFrame, category: str,
                min_months: int = MIN_HISTORY_MONTHS) -> DataFrame:
    if category not in taxonomy.CATEGORIES:
        raise ValueError(f"unknown category: {category!r}")
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    in_cat = taxonomy.merchant_category(F.col("merchant")) == category
    hist = history.groupBy("person_id").agg(
        F.count_distinct("period").alias("history_months"),
        F.sum(F.when(in_cat, amount).otherwise(0.0)).alias("_before"))
    lab = label_rows.groupBy("person_id").agg(F.sum(F.when(in_cat, amount).otherwise(0.0)).alias("_after"))
    return hist.where(F.col("history_months") >= min_months).join(lab, "person_id", "left").select(
        "person_id", F.col("history_months").cast("long"),
        (F.coalesce(F.col("_after"), F.lit(0.0)) > 0).cast("int").alias("label"),
        (F.col("_before") > 0).alias("active_before"))


def propensity_labels(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    _, _, history, label_rows = split_payments(spark, data_dir)
    return labels_from(history, label_rows, category)


def features_from(spark: SparkSession, data_dir: str, history: DataFrame, cut: str,
                  min_months: int = MIN_HISTORY_MONTHS) -> DataFrame:
    """History-only behaviour features per person with at least ``min_months`` history months."""
    return behaviour_features(history, load_clean(spark, data_dir, "transfers").where(F.col("period") < cut),
                              load_clean(spark, data_dir, "contributions"), min_months)


def behaviour_features(history: DataFrame, transfers: DataFrame, contributions: DataFrame,
                       min_months: int = MIN_HISTORY_MONTHS) -> DataFrame:
    """Behaviour features of persons with at least ``min_months`` months in ``history``, from the given rows alone."""
    panel = panels.payments_panel_wide(history)
    cats = taxonomy.CATEGORIES
    cols = [panels.category_column(c) for c in cats]
    per = panel.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("months"), F.sum("spend").alias("spend_sum"), F.avg("spend").alias("spend_mean"),
        F.coalesce(F.stddev_samp("spend"), F.lit(0.0)).alias("spend_std"), F.max("spend").alias("spend_max"),
        F.sum("payments").cast("long").alias("payments"), F.max("period").alias("_last"),
        *[F.avg(c).alias(f"_mean_{c}") for c in cols], *[F.sum(c).alias(f"_sum_{c}") for c in cols],
        *[F.max(F.col(c) > 0).alias(c) for c in cols])
    per = cut_lineage(per)   # the rows are read and classified once for the persons and for the totals
    present = per.agg(F.max("_last").alias("_end"), *[F.max(c).alias(c) for c in cols])
    per = per.where(F.col("months") >= min_months).drop(*cols)
    k = sum(F.coalesce(F.col(c), F.lit(False)).cast("int") for c in cols)
    present = present.select("_end", F.greatest(k, F.lit(2)).alias("_k"))
    per = attach_totals(per, present)
    tp = panels.transfers_panel(transfers).groupBy("person_id").agg(
        F.avg("received").alias("received_mean"), F.avg("sent").alias("sent_mean"),
        F.count(F.lit(1)).alias("transfer_months"))
    income = profiles.contributor_profile(contributions).select("person_id", "income")
    j = per.join(tp, "person_id", "left").join(income, "person_id", "left")
    return j.select(
        "person_id", F.col("months").cast("long"), "spend_sum", "spend_mean", "spend_std", "spend_max", "payments",
        (periods.month_index(F.col("_end")) - periods.month_index(F.col("_last"))).cast("int").alias("recency"),
        F.map_from_arrays(F.array(*[F.lit(c) for c in cats]), F.array(*[F.col(f"_mean_{c}") for c in cols]))
        .alias("category_mean"),
        entropy_of(F.array(*[F.col(f"_sum_{c}") for c in cols]), F.col("_k")).alias("entropy"),
        F.coalesce("received_mean", F.lit(0.0)).alias("received_mean"),
        F.coalesce("sent_mean", F.lit(0.0)).alias("sent_mean"),
        F.coalesce("transfer_months", F.lit(0)).cast("long").alias("transfer_months"),
        F.coalesce("income", F.lit(0.0)).alias("income"))


def propensity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    _, cut, history, _ = split_payments(spark, data_dir)
    return features_from(spark, data_dir, history, cut)


def baseline_classification_metrics(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """The 'same as before' and majority baselines scored against the label."""
    lab = propensity_labels(spark, data_dir, category)
    counts = lab.agg(F.sum("label").alias("_pos"), F.count(F.lit(1)).alias("_n"))
    majority = F.when(F.col("_pos") > F.col("_n") - F.col("_pos"), 1).otherwise(0)
    with_major = attach_totals(lab, counts).withColumn("_major", majority)
    same = metrics.confusion(lab.withColumn("_p", F.col("active_before").cast("int")), "label", "_p")
    major = metrics.confusion(with_major, "label", "_major")
    return union_all([same.select(F.lit("same_as_before").alias("predictor"), "*"),
                      major.select(F.lit("majority").alias("predictor"), "*")])


NEW_ADOPTER_MIN = 30


def scored_population(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Labels with the history spend score (mean monthly history spend)."""
    _, cut, history, label_rows = split_payments(spark, data_dir)
    lab = labels_from(history, label_rows, category)
    feats = features_from(spark, data_dir, history, cut).select("person_id", F.col("spend_mean").alias("score"))
    return lab.join(feats, "person_id")


def history_score_auc(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    pop = scored_population(spark, data_dir, category)
    auc = metrics.roc_auc(pop, "label", "score")
    ap = metrics.average_precision(pop, "label", "score")
    fresh = pop.where(~F.col("active_before"))
    new_auc = metrics.roc_auc(fresh, "label", "score").select(
        F.when((F.col("positives") + F.col("negatives") > NEW_ADOPTER_MIN), F.col("auc")).alias("new_adopter_auc"))
    before = pop.agg(F.try_divide(F.lit(100.0) * F.count_if((F.col("label") == 1) & F.col("active_before")),
                                  F.count_if(F.col("label") == 1)).alias("positives_active_before_pct"))
    out = attach_totals(attach_totals(attach_totals(auc, ap), new_auc), before)
    return out.select((F.col("positives") + F.col("negatives")).alias("persons"), "positives", "auc",
                      "average_precision", "new_adopter_auc", "positives_active_before_pct")


def lift_table(spark: SparkSession, data_dir: str, category: str = DEFAULT_CATEGORY, bins: int = 10) -> DataFrame:
    pop = scored_population(spark, data_dir, category)
    return metrics.lift_bins(pop, "label", "score", bins)


def stratified_split(df: DataFrame, key: str, label: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded split: within each class of two or more rows, round(fraction x size) rows go to test.

    Rows are ordered by a hash of (seed, key), so membership depends only on
    the seed and the keys, never on partitioning.
    """
    h = df.withColumn("_h", metrics.seeded_order(F.col(key), seed))
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))
    small = sizes.agg(F.min("_size").alias("_min"), F.count(F.lit(1)).alias("_classes"))
    stratify = F.col("_min") >= 2
    ranked_by_class = ranking.rank_within(h, [label], [F.col("_h"), F.col(key)], "_rc")
    ranked_all = ranking.global_row_number(ranked_by_class, [F.col("_h"), F.col(key)], "_ra", total="_n")
    j = attach_totals(ranked_all.join(sizes, label), small)
    test = F.when(stratify, F.col("_rc") <= F.round(F.col("_size") * test_fraction)).otherwise(
        F.col("_ra") <= F.round(F.col("_n") * test_fraction))
    return j.withColumn("part", F.when(test, "test").otherwise("train")).drop(
        "_h", "_rc", "_ra", "_n", "_size", "_min", "_classes")


def holdout_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    lab = propensity_labels(spark, data_dir).select("person_id", "label")
    return stratified_split(lab, "person_id", "label", test_fraction, seed).select("person_id", "label", "part")


_CAT = taxonomy.keyword_category_sql("merchant")

PROPENSITY_LABELS_SQL = f"""
WITH p AS (SELECT * FROM {CLEAN_PAYMENTS_SQL}),
cut AS (SELECT MIN(period) AS c FROM (SELECT DISTINCT period FROM p ORDER BY period DESC LIMIT {LABEL_MONTHS})),
x AS (SELECT person_id, period, coalesce(amount, 0) AS a, {_CAT} = '{DEFAULT_CATEGORY}' AS hit,
        period >= (SELECT c FROM cut) AS in_label FROM p),
h AS (SELECT person_id, COUNT(DISTINCT period)::BIGINT AS history_months,
        SUM(CASE WHEN hit THEN a ELSE 0 END) AS before FROM x WHERE NOT in_label GROUP BY 1),
l AS (SELECT person_id, SUM(CASE WHEN hit THEN a ELSE 0 END) AS after FROM x WHERE in_label GROUP BY 1)
SELECT person_id, history_months, CASE WHEN coalesce(after, 0) > 0 THEN 1 ELSE 0 END AS label,
  before > 0 AS active_before
FROM h LEFT JOIN l USING (person_id) WHERE history_months >= {MIN_HISTORY_MONTHS}
"""

BASELINE_CLASSIFICATION_METRICS_SQL = f"""
WITH l AS ({PROPENSITY_LABELS_SQL}),
m AS (SELECT CASE WHEN SUM(label) > COUNT(*) - SUM(label) THEN 1 ELSE 0 END AS maj FROM l),
p AS (SELECT 'same_as_before' AS predictor, label, CASE WHEN active_before THEN 1 ELSE 0 END AS pred FROM l
      UNION ALL SELECT 'majority', label, (SELECT maj FROM m) FROM l),
c AS (SELECT predictor, COUNT(*) FILTER (WHERE label = 1 AND pred = 1)::BIGINT AS tp,
        COUNT(*) FILTER (WHERE label = 0 AND pred = 1)::BIGINT AS fp,
        COUNT(*) FILTER (WHERE label = 0 AND pred = 0)::BIGINT AS tn,
        COUNT(*) FILTER (WHERE label = 1 AND pred = 0)::BIGINT AS fn FROM p GROUP BY predictor)
SELECT predictor, tp, fp, tn, fn,
  CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn) / (tp + tn + fp + fn) ELSE 0 END AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
  ((CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END)
   + (CASE WHEN 2 * tn + fn + fp > 0 THEN 2 * tn / (2 * tn + fn + fp) ELSE 0 END)) / 2 AS macro_f1
FROM c
"""
