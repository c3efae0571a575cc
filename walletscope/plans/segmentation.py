"""Segmentation jobs: RFM, customer value, financial life cycle and pensioners.

Each job builds its person feature table, fits K-means over a k grid with
model selection by silhouette, names the segments by rules applied to the
cluster profiles, writes the assignments by model and run, records the run
(k curve, silhouette, cluster indices, profiles) and saves the fitted
pipeline. The query functions return the person-level assignments.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.functions import taxonomy
from walletscope.operators import clustering, distances, metrics, ranking
from walletscope.operators.common import attach_totals, stack
from walletscope.plans import persons, rfm
from walletscope.sources import outputs
from walletscope.sources.tables import WINDOW, load_clean

K_GRID = range(4, 9)
MIN_PERSONS = 50


def _segments(prof: list[dict], names: dict[int, str], measures: list[str], total: int) -> list[dict]:
    return [{"id": int(r["cluster"]), "label": names[int(r["cluster"])], "n": int(r["persons"]),
             "share": round(r["persons"] / total, 6) if total else 0.0,
             "profile": {m: round(float(r[m]), 4) for m in measures if r.get(m) is not None}} for r in prof]


def run_segmentation(spark: SparkSession, people: DataFrame, key: str, features: list[str], logged: list[str],
                     measures: list[str], flags: list[str], name_of, order_by: str, model_id: str, seed: int,
                     k_values=K_GRID, restarts: int = 10, output: str | None = None, run_id: str | None = None,
                     scalers=("standard",), share_bounds=None, resolve=None, before: list | None = None) -> DataFrame:
    """Fit, select, name, persist and record one segmentation; return the labelled persons.

    ``name_of`` names one cluster from its profile row; when the rule needs
    the whole set of profiles (a "top" cluster), ``resolve(profiles)``
    returns that function instead. ``before`` are the fitted stages that turn a
    raw person table into ``people``; they are saved with the model, so that
    new persons are scored with the limits of the training persons.
    """
    people = clustering.cut_lineage(people)
    table = people
    for c in logged:
        table = table.withColumn(c, F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))))
    if table.count() < MIN_PERSONS:
        raise ValueError(f"at least {MIN_PERSONS} persons are needed to segment")
    fits, prepared = [], {}
    for scaler in scalers:
        stages, data = clustering.prepare(table, features, scaler)
        prepared[scaler] = (stages, data)
        fits += clustering.sweep(data, key, features, k_values, seed, restarts, scaler=scaler)
    best = clustering.best_fit(fits, share_bounds)
    stages, data = prepared[best.scaler]
    labelled = clustering.cut_lineage(best.model.transform(data))
    missing = [m for m in measures + flags if m not in labelled.columns]
    described = labelled.join(people.select(key, *missing), key, "left") if missing else labelled
    prof = clustering.profile(described, measures, flags)
    names = clustering.unique_names(prof, resolve(prof) if resolve else name_of, order_by)
    out = labelled.withColumn("segment", clustering.label_column(names))
    z = [f"z_{c}" for c in features]
    idx = metrics.cluster_indices(out.select(*z, "cluster"), z, "cluster").first()
    root = output or outputs.output_root(spark)
    run = run_id or outputs.new_run_id()
    outputs.write_assignments(out.select(key, "cluster", "segment"), root, model_id, run)
    clustering.pipeline([*(before or []), *stages], best.model).write().overwrite().save(os.path.join(root, "models", model_id, run))
    total = sum(best.sizes.values())
    outputs.record_run(
        spark, root, model_id, run, "clustering",
        {"silhouette": best.silhouette, "davies_bouldin": idx["davies_bouldin"],
         "calinski_harabasz": idx["calinski_harabasz"], "inertia": idx["inertia"], "k": best.k, "n": total},
        segments=_segments(prof, names, measures + flags, total),
        params={"seed": seed, "k_values": list(k_values), "restarts": restarts, "scaler": best.scaler},
        charts={"k_curve": [{"k": f.k, "scaler": f.scaler, "silhouette": f.silhouette, "inertia": f.cost}
                            for f in fits]})
    return out


# ---------------------------------------------------------------------------
# RFM
# ---------------------------------------------------------------------------

def rfm_namer(p75_f: float, p75_m: float, med_f: float):
    def name(r: dict) -> str:
        if (r["recency"] or 0) <= 1:
            if (r["frequency"] or 0) >= p75_f and (r["monetary"] or 0) >= p75_m:
                return "Champions"
            return "Loyal" if (r["frequency"] or 0) >= med_f else "New"
        if (r["monetary"] or 0) >= p75_m:
            return "At risk"
        return "Hibernating" if (r["frequency"] or 0) >= med_f else "Lost"
    return name


def rfm_segmentation(spark: SparkSession, data_dir: str, seed: int = 42, restarts: int = 10,
                     output: str | None = None) -> DataFrame:
    table = rfm.payments_rfm(spark, data_dir).select(
        "person_id", F.col("recency").cast("double").alias("recency_x"), "log_frequency", "log_monetary",
        "recency", "frequency", "monetary")
    q = ranking.exact_percentiles(
        stack(table, [("f", F.col("frequency").cast("double")), ("m", F.col("monetary"))], "v", "x"), "x",
        {"p50": 0.5, "p75": 0.75}, by=["v"]).collect()
    qs = {r["v"]: r for r in q}
    namer = rfm_namer(qs["f"]["p75"], qs["m"]["p75"], qs["f"]["p50"])
    out = run_segmentation(spark, table, "person_id", ["recency_x", "log_frequency", "log_monetary"], [],
                           ["recency", "frequency", "monetary"], [], namer, "monetary", "15", seed,
                           restarts=restarts, output=output)
    return out.select("person_id", F.col("recency").cast("int"), F.col("frequency").cast("long"), "monetary",
                      F.col("cluster").cast("int"), "segment")


# ---------------------------------------------------------------------------
# Customer value
# ---------------------------------------------------------------------------

VALUE_FEATURES = ["received", "sent", "spend", "throughput", "transactions", "active", "recency", "instant_share",
                  "financial_share", "income", "clv"]
VALUE_LOGGED = ["received", "sent", "spend", "throughput", "transactions", "income", "clv"]


def value_namer(top_throughput: float):
    def name(r: dict) -> str:
        spend, received = r["spend"] or 0.0, r["received"] or 0.0
        if spend > 0 and received < 0.15 * spend:
            return "Digital spender"
        if (r["recency"] or 0) >= 2 or (r["active"] or 0) <= 6:
            return "Low value"
        tier = "High value" if (r["throughput"] or 0) >= top_throughput else "Mid value"
        return f"{tier} {'formal' if (r['income'] or 0) > 0 else 'informal'}"
    return name


def value_segmentation(spark: SparkSession, data_dir: str, seed: int = 0, restarts: int = 10,
                       output: str | None = None) -> DataFrame:
    people = persons.value_features(spark, data_dir)
    raw = people.select("person_id", *[F.col(c).alias(f"raw_{c}") for c in VALUE_FEATURES])
    table = people.join(raw, "person_id")
    measures = [f"raw_{c}" for c in VALUE_FEATURES]

    def plain(r: dict) -> dict:
        return {c: r.get(f"raw_{c}") for c in VALUE_FEATURES}

    def resolve(prof: list[dict]):
        # "top throughput": the highest median among clusters that are neither
        # digital spenders nor low value
        probe = value_namer(float("inf"))
        rest = [plain(r)["throughput"] or 0.0 for r in prof if probe(plain(r)).startswith("Mid value")]
        namer = value_namer(max(rest, default=float("inf")))
        return lambda r: namer(plain(r))

    out = run_segmentation(spark, table, "person_id", VALUE_FEATURES, VALUE_LOGGED, measures, [], None,
                           "raw_throughput", "4", seed, restarts=restarts, output=output, resolve=resolve)
    return out.select("person_id", F.col("cluster").cast("int"), "segment")


# ---------------------------------------------------------------------------
# Financial life cycle
# ---------------------------------------------------------------------------

LIFECYCLE_FEATURES = ["income", "volatility", "pension_share", "risk_share", "trend", "months", "is_independent",
                      "is_pensioner"]


def lifecycle_name(r: dict) -> str:
    if (r.get("is_pensioner") or 0) >= 0.5:
        return "Pensioners"
    if (r.get("is_independent") or 0) >= 0.5:
        return "Independents"
    if (r.get("pension_share") or 0) >= 0.5:
        return "Consolidated"
    if (r.get("raw_income") or 0) < 100_000:
        return "No declared income"
    if (r.get("volatility") or 0) >= 0.5 and (r.get("trend") or 0) < 0:
        return "Deteriorating"
    return "Salaried"


def lifecycle_segmentation(spark: SparkSession, data_dir: str, seed: int = 0, restarts: int = 10,
                           output: str | None = None) -> DataFrame:
    people = persons.lifecycle_features(spark, data_dir)
    table = people.select("person_id", *[F.col(c).cast("double").alias(c) for c in LIFECYCLE_FEATURES],
                          F.col("income").alias("raw_income"), "net_flow_month", "financial_share")
    out = run_segmentation(spark, table, "person_id", LIFECYCLE_FEATURES, ["income"],
                           ["raw_income", "volatility", "pension_share", "trend"], ["is_independent", "is_pensioner"],
                           lifecycle_name, "raw_income", "46", seed, restarts=restarts, output=output)
    return out.select("person_id", F.col("cluster").cast("int"), "segment")


# ---------------------------------------------------------------------------
# Pensioners
# ---------------------------------------------------------------------------

PENSIONER_FEATURES = ["mean_month", "ticket", "merchants", "regularity", "entropy", "deuda", "essential", "rate"]
SHARE_BOUNDS = (0.05, 0.5)
NEIGHBOURS = 5
PENSIONER_LOGGED = ["mean_month", "ticket", "merchants"]


def pensioner_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    habits = persons.consumption_habits(spark, data_dir)
    shares = persons.spend_shares(spark, data_dir)
    j = habits.join(shares.select("person_id", F.col("block_shares")["deuda"].alias("deuda"), "essential", "entropy"),
                    "person_id", "left")
    return j.select("person_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                   for c in PENSIONER_FEATURES])


def winsorize(df: DataFrame, features: list[str], lo: float = 0.01, hi: float = 0.99) -> tuple[DataFrame, DataFrame]:
    """Clip each feature to its exact interpolated [lo, hi] percentiles; return clipped rows and the limits."""
    long = stack(df, [(c, F.col(c)) for c in features], "feature", "x")
    limits = ranking.exact_percentiles(long, "x", {"p1": lo, "p99": hi}, by=["feature"])
    wide = limits.agg(*[F.max(F.when(F.col("feature") == c, F.col(k))).alias(f"_{k}_{c}")
                        for c in features for k in ("p1", "p99")])
    j = attach_totals(df, wide)
    for c in features:
        j = j.withColumn(c, F.least(F.greatest(F.col(c), F.col(f"_p1_{c}")), F.col(f"_p99_{c}")))
    return j.drop(*[f"_{k}_{c}" for c in features for k in ("p1", "p99")]), limits


def winsorize_log(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = clustering.cut_lineage(pensioner_matrix(spark, data_dir))
    clipped, limits = winsorize(raw, PENSIONER_FEATURES)
    finals = clipped.select("person_id", *[(F.log1p(c) if c in PENSIONER_LOGGED else F.col(c)).alias(c)
                                           for c in PENSIONER_FEATURES])
    r = stack(raw, [(c, F.col(c)) for c in PENSIONER_FEATURES], "feature", "raw", keep=["person_id"])
    v = stack(finals, [(c, F.col(c)) for c in PENSIONER_FEATURES], "feature", "value", keep=["person_id"])
    return r.join(v, ["person_id", "feature"]).join(limits, "feature").select(
        "person_id", "feature", "raw", "p1", "p99", "value")


def pensioner_name(r: dict) -> str:
    if (r.get("raw_rate") or 0) >= 1.5:
        return "High consumption"
    if (r.get("raw_essential") or 0) >= 0.35:
        return "Essential"
    if (r.get("raw_regularity") or 0) >= 0.75 and (r.get("raw_merchants") or 0) >= 8:
        return "Routine"
    return "Sporadic"


def pensioner_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, SQLTransformer]:
    """Clipped features beside the raw ones, and the clipping and logarithms as a stage for new persons."""
    raw = clustering.cut_lineage(pensioner_matrix(spark, data_dir))
    clipped, limits = winsorize(raw.select("*", *[F.col(c).alias(f"raw_{c}") for c in PENSIONER_FEATURES]),
                                PENSIONER_FEATURES)
    bounds = {r["feature"]: (float(r["p1"]), float(r["p99"])) for r in limits.collect()}   # one row per feature
    exprs = []
    for c in PENSIONER_FEATURES:
        lo, hi = bounds[c]
        x = f"least(greatest({c}, {lo!r}D), {hi!r}D)"
        exprs.append(f"{f'log1p(greatest({x}, 0D))' if c in PENSIONER_LOGGED else x} AS {c}")
    return clipped, SQLTransformer(statement=f"SELECT person_id, {', '.join(exprs)} FROM __THIS__")


def pensioner_segmentation(spark: SparkSession, data_dir: str, seed: int = 42, restarts: int = 10,
                           output: str | None = None, run_id: str | None = None) -> DataFrame:
    table, limits = pensioner_table(spark, data_dir)
    out = run_segmentation(spark, table, "person_id", PENSIONER_FEATURES, PENSIONER_LOGGED,
                           [f"raw_{c}" for c in PENSIONER_FEATURES], [], pensioner_name, "raw_mean_month", "101", seed,
                           k_values=range(3, 8), restarts=restarts, output=output, run_id=run_id,
                           scalers=("standard", "robust"), share_bounds=SHARE_BOUNDS, before=[limits])
    return out.select("person_id", F.col("cluster").cast("int"), "segment")


def score_saved_model(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fit the pensioner segmentation, reload the saved pipeline and label persons from their raw features.

    Returns each person's training cluster beside the cluster that the reloaded
    pipeline gives; ``agrees`` must hold for every row. The pipeline holds the
    limits, the scaling and the centres, so it scores any set of persons alike.
    """
    root, run = outputs.output_root(spark), outputs.new_run_id()
    trained = pensioner_segmentation(spark, data_dir, seed, output=root, run_id=run)
    model = PipelineModel.load(os.path.join(root, "models", "101", run))
    scored = model.transform(pensioner_matrix(spark, data_dir)).select("person_id", F.col("cluster").alias("scored_cluster"))
    return (trained.select("person_id", F.col("cluster").alias("trained_cluster"), "segment").join(scored, "person_id")
            .withColumn("agrees", F.col("trained_cluster") == F.col("scored_cluster")))


def hierarchical_segments(spark: SparkSession, data_dir: str, k: int | None = None, seed: int = 42) -> DataFrame:
    """A divisive hierarchical partition of the pensioner features (second opinion on K-means).

    Without ``k`` it has as many parts as the pensioner segmentation chose.
    """
    if k is None:
        k = pensioner_segmentation(spark, data_dir, seed).select("cluster").distinct().count()
    data, _ = pensioner_points(spark, data_dir)
    return clustering.bisecting(data, k, seed).select("person_id", F.col("cluster").cast("int"))


def pensioner_points(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Pensioners' clipped, logged and standardised features, and the names of these columns."""
    table, _ = pensioner_table(spark, data_dir)
    for c in PENSIONER_LOGGED:
        table = table.withColumn(c, F.log1p(F.greatest(F.col(c), F.lit(0.0))))
    _, data = clustering.prepare(table, PENSIONER_FEATURES, "standard")
    return data, [f"z_{c}" for c in PENSIONER_FEATURES]


def _by_density(data: DataFrame, features: list[str]) -> DataFrame:
    near = distances.kth_neighbour_distance(data, "person_id", features, NEIGHBOURS)
    radius = ranking.exact_percentiles(near, "d", {"radius": 0.9}).first()["radius"]
    return distances.density_clusters(data, "person_id", features, radius or 0.0, NEIGHBOURS)


def density_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pensioners grouped by dense regions of their features; cluster -1 holds those in none.

    A region is dense where five persons lie within the radius that reaches nine in ten persons' fifth neighbour.
    """
    return _by_density(*pensioner_points(spark, data_dir))


def compare_clusterings(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """K-means, divisive and density clusters of the pensioners side by side, each measured without its noise.

    ``balanced`` tells whether every cluster holds between 5 % and half of the persons.
    """
    data, features = pensioner_points(spark, data_dir)
    chosen = pensioner_segmentation(spark, data_dir, seed).select("person_id", F.col("cluster").alias("kmeans"))
    k = chosen.select("kmeans").distinct().count()
    divided = clustering.bisecting(data, k, seed).select("person_id", F.col("cluster").alias("divisive"))
    dense = _by_density(data, features).withColumnRenamed("cluster", "density")
    labelled = clustering.cut_lineage(data.select("person_id", *features).join(chosen, "person_id").join(divided, "person_id")
                                      .join(dense, "person_id"))
    rows = []
    for name in ("kmeans", "divisive", "density"):
        kept = labelled.where(F.col(name) >= 0)
        sizes, total = clustering.cluster_sizes(kept, name), labelled.count()
        n = sum(sizes.values())
        shares = [v / n for v in sizes.values()] or [0.0]
        several = len(sizes) > 1
        rows.append((name, len(sizes), 100.0 * (total - n) / total if total else 0.0, min(shares), max(shares),
                     clustering.mean_silhouettes(kept, features, [name])[0] if several else None,
                     metrics.cluster_indices(kept, features, name).first()["davies_bouldin"] if several else None,
                     several and min(shares) >= SHARE_BOUNDS[0] and max(shares) <= SHARE_BOUNDS[1]))
    return spark.createDataFrame(rows, "algorithm string, clusters int, noise_pct double, least_share double, "
                                       "greatest_share double, silhouette double, davies_bouldin double, balanced boolean")


__all__ = ["rfm_segmentation", "value_segmentation", "lifecycle_segmentation", "pensioner_segmentation",
           "winsorize_log", "score_saved_model", "hierarchical_segments", "density_segments", "compare_clusterings", "taxonomy", "load_clean", "WINDOW"]
