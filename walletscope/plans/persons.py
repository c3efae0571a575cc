"""Person-level feature jobs: profiles, pensioners, value, life cycle, wallet and counterparties.

Each job reads the extracts it needs, keeps their clean rows and builds one
row per person. Person tables are joined on ``person_id`` only after they
have been aggregated, so no join ever sees detail rows of two sources.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.functions import contributors, entities, periods, taxonomy
from walletscope.functions.taxonomy import _sql_quote as q
from walletscope.operators import panels, profiles, ranking
from walletscope.operators.features import person_rollup
from walletscope.operators.common import attach_totals, entropy_of, zero_divide
from walletscope.session import cut_lineage
from walletscope.sources import outputs
from walletscope.sources.tables import (CLEAN_CONTRIBUTIONS_SQL, WINDOW, WINDOW_PAYMENTS_SQL, WINDOW_TRANSFERS_SQL,
                                        load_clean)

MINIMUM_WAGE = 1_423_500  # the 2025 monthly minimum wage, in pesos


def _clean(spark, data_dir, source, window=None):
    return load_clean(spark, data_dir, source, window)


def contributor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.contributor_profile(_clean(spark, data_dir, "contributions"))


def income_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.income_dynamics(_clean(spark, data_dir, "contributions"))


def pensioner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.pensioner_profile(_clean(spark, data_dir, "contributions"))


def pensioner_cohort(spark: SparkSession, data_dir: str, window: tuple[str, str] = WINDOW) -> DataFrame:
    """Every pensioner with the cohort's conditions; a cohort without persons is an error."""
    return _cohort_of(spark, data_dir, pensioner_profile(spark, data_dir), window)


def _cohort_of(spark: SparkSession, data_dir: str, profile: DataFrame, window: tuple[str, str]) -> DataFrame:
    out = cut_lineage(profiles.pensioner_cohort(profile, _clean(spark, data_dir, "payments", window),
                                                _clean(spark, data_dir, "transfers", window)))
    if out.where("in_cohort").isEmpty():
        raise ValueError("the pensioner cohort is empty")
    return out


def cohort_pensions(spark: SparkSession, data_dir: str, window: tuple[str, str] = WINDOW) -> DataFrame:
    """Cohort persons with their pension."""
    profile = cut_lineage(pensioner_profile(spark, data_dir))
    cohort = _cohort_of(spark, data_dir, profile, window).where("in_cohort").select("person_id")
    return cohort.join(profile.select("person_id", "pension"), "person_id")


def consumption_habits(spark: SparkSession, data_dir: str, window: tuple[str, str] = WINDOW) -> DataFrame:
    return profiles.consumption_habits(cohort_pensions(spark, data_dir, window),
                                       _clean(spark, data_dir, "payments", window), window)


def spend_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.spend_shares(_clean(spark, data_dir, "payments", WINDOW))


def consumption_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending profile of every payer with declared income and transfers beside it."""
    return profiles.consumption_profile(*[_clean(spark, data_dir, s) for s in ("payments", "contributions", "transfers")])


def entity_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.entity_affinity(_clean(spark, data_dir, "payments", WINDOW))


def income_training_population(spark: SparkSession, data_dir: str, minimum_wage: float = MINIMUM_WAGE) -> DataFrame:
    """Formal dependent workers whose declared income can train the income model."""
    c = _clean(spark, data_dir, "contributions")
    flags = c.groupBy("person_id").agg(
        F.max(F.upper(F.regexp_replace(F.col("relation"), r"^\s+|\s+$", "")) == "DEPENDIENTE").alias("_dep"),
        F.max(F.upper(F.col("filing_type")) == "E").alias("_e"))
    monthly = c.groupBy("person_id", "period").agg(F.coalesce(F.max("health_base"), F.lit(0)).alias("b"),
                                                   F.coalesce(F.sum("health_days"), F.lit(0)).alias("d"))
    per = monthly.groupBy("person_id").agg(F.count(F.lit(1)).alias("months"),
                                           F.median("b").alias("median_base"), F.median("d").alias("median_days"))
    seen = (_clean(spark, data_dir, "transfers").select("person_id")
            .unionByName(_clean(spark, data_dir, "payments").select("person_id")).distinct())
    keep = (F.coalesce(F.col("_dep"), F.lit(False)) & F.coalesce(F.col("_e"), F.lit(False))
            & (F.col("median_days") >= 28) & (F.col("months") >= 4) & (F.col("median_base") >= 0.9 * minimum_wage))
    return (per.join(flags, "person_id").where(keep).join(seen, "person_id", "left_semi")
            .select("person_id", F.col("months").cast("long"), F.col("median_base").cast("double"),
                    F.col("median_days").cast("double")))


def _window_panels(spark, data_dir, window=WINDOW):
    t = panels.transfers_panel(_clean(spark, data_dir, "transfers", window))
    p = panels.payments_panel_wide(_clean(spark, data_dir, "payments", window))
    return t, p


def value_features(spark: SparkSession, data_dir: str, window: tuple[str, str] = WINDOW) -> DataFrame:
    """Throughput, activity, value index and mix shares of transfer and payment customers."""
    w = float(periods.window_length(*window))
    t, p = _window_panels(spark, data_dir, window)
    tp = t.groupBy("person_id").agg(
        F.sum("received").alias("received"), F.sum("sent").alias("sent"),
        F.sum("received_instant").alias("_instant"),
        F.sum(F.col("received_n") + F.col("sent_n")).alias("_tn"), F.count(F.lit(1)).alias("_tm"),
        F.max("period").alias("_tl"))
    fin = panels.category_column(taxonomy.FINANCIAL)
    pp = p.groupBy("person_id").agg(F.sum("spend").alias("spend"), F.sum("payments").alias("_pn"),
                                    F.sum(fin).alias("_fin"), F.count(F.lit(1)).alias("_pm"),
                                    F.max("period").alias("_pl"))
    income = profiles.contributor_profile(_clean(spark, data_dir, "contributions")).select("person_id", "income")
    j = tp.join(pp, "person_id", "full").join(income, "person_id", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    throughput = z("received") + z("sent") + z("spend")
    active = F.greatest(z("_tm"), z("_pm"))
    last = F.greatest(F.col("_tl"), F.col("_pl"))
    return j.select(
        "person_id", z("received").cast("double").alias("received"), z("sent").cast("double").alias("sent"),
        z("spend").cast("double").alias("spend"), throughput.cast("double").alias("throughput"),
        (z("_tn") + z("_pn")).cast("long").alias("transactions"), active.cast("long").alias("active"),
        F.greatest(periods.months_between(last, window[1]), F.lit(0)).cast("int").alias("recency"),
        ((throughput / w) * (active / w)).alias("clv"), (z("received") - z("sent")).cast("double").alias("net_flow"),
        zero_divide(z("_instant"), z("received")).alias("instant_share"),
        zero_divide(z("_fin"), z("spend")).alias("financial_share"),
        z("income").cast("double").alias("income"))


def lifecycle_features(spark: SparkSession, data_dir: str, window: tuple[str, str] = WINDOW) -> DataFrame:
    """Income level and dynamics, coverage, flow and spend mix for every contributor."""
    w = float(periods.window_length(*window))
    c = _clean(spark, data_dir, "contributions")
    prof = profiles.contributor_profile(c)
    dyn = profiles.income_dynamics(c).select("person_id", "volatility", "trend")
    t, p = _window_panels(spark, data_dir, window)
    flows = t.groupBy("person_id").agg(F.sum(F.col("received") - F.col("sent")).alias("_net"))
    fin = panels.category_column(taxonomy.FINANCIAL)
    spend = p.groupBy("person_id").agg(F.sum("spend").alias("_spend"), F.sum(fin).alias("_fin"))
    active = t.select("person_id").unionByName(p.select("person_id")).distinct().withColumn("_has", F.lit(True))
    j = (prof.join(dyn, "person_id", "left").join(flows, "person_id", "left").join(spend, "person_id", "left")
         .join(active, "person_id", "left"))
    return j.select(
        "person_id", "income", "months", F.coalesce("volatility", F.lit(0.0)).alias("volatility"),
        F.coalesce("trend", F.lit(0.0)).alias("trend"), "pension_share", "risk_share",
        (F.col("dominant_type") == contributors.INDEPENDENT).alias("is_independent"),
        (F.col("dominant_type") == contributors.PENSIONER).alias("is_pensioner"),
        (F.coalesce(F.col("_net"), F.lit(0.0)) / w).alias("net_flow_month"),
        zero_divide(F.coalesce(F.col("_fin"), F.lit(0.0)), F.coalesce(F.col("_spend"), F.lit(0.0)))
        .alias("financial_share"),
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_transactions"))


def income_features(spark: SparkSession, data_dir: str, window: tuple[str, str] = WINDOW) -> DataFrame:
    """Transaction-only predictors of income, with declared-income employment flags beside them."""
    w = float(periods.window_length(*window))
    t, p = _window_panels(spark, data_dir, window)
    r = person_rollup(t, "received")
    s = person_rollup(t, "sent").drop("sent_months")
    sp = person_rollup(p, "spend")
    j = r.join(s, "person_id", "full").join(sp, "person_id", "full").na.fill(0)
    c = _clean(spark, data_dir, "contributions", window).withColumn("_type", contributors.contributor_type())
    flags = c.groupBy("person_id").agg(
        F.max(F.col("_type") == contributors.EMPLOYEE).alias("ever_dependent"),
        F.max(F.col("_type") == contributors.INDEPENDENT).alias("ever_independent"),
        F.max(F.col("_type") == contributors.PENSIONER).alias("ever_pensioner"),
        F.max(F.coalesce(F.upper(F.col("filing_type")) == "E", F.lit(False))).alias("ever_filing_e"))
    j = j.join(flags, "person_id", "left")
    return j.select(
        "person_id", "received_mean", "received_median", "received_std", "sent_mean", "spend_mean", "spend_max",
        (F.col("sent_mean") / (F.col("received_mean") + 1)).alias("sent_ratio"),
        (F.col("spend_mean") / (F.col("received_mean") + 1)).alias("spend_ratio"),
        (F.col("received_std") / (F.col("received_mean") + 1)).alias("cv_received"),
        (F.col("received_months") / w).alias("intensity"),
        (F.col("received_mean") - F.col("sent_mean")).alias("net_flow"),
        *[F.coalesce(F.col(x), F.lit(False)).alias(x)
          for x in ("ever_dependent", "ever_independent", "ever_pensioner", "ever_filing_e")])


def counterparty_features(spark: SparkSession, data_dir: str, window: tuple[str, str] = WINDOW) -> DataFrame:
    """Who pays each person: distinct payers, the most regular payer and inflow concentration."""
    t = _clean(spark, data_dir, "transfers", window)
    received = ~panels.is_sent()
    inflow = t.where(received).select("person_id", "period", F.col("originator_id").alias("payer"),
                                      F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"))
    total = inflow.groupBy("person_id").agg(F.sum("amount").alias("_total"))
    known = inflow.where(F.col("payer").isNotNull())
    per_payer = known.groupBy("person_id", "payer").agg(F.count_distinct("period").alias("_m"),
                                                        F.sum("amount").alias("_a"))
    # the top payer: most months, then most amount, then the smaller id; a
    # min_by aggregate, so even a person with millions of payers is reduced
    # by partial aggregation instead of being sorted in one task
    top = per_payer.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("payers"),
        F.min_by(F.struct("payer", "_m", "_a"), F.struct(-F.col("_m"), -F.col("_a"), F.col("payer"))).alias("_t"))
    monthly = known.groupBy("person_id", "period").agg(F.count_distinct("payer").alias("_mp")).groupBy(
        "person_id").agg(F.max("_mp").alias("max_month_payers"))
    out = total.join(
        top.select("person_id", "payers", F.col("_t.payer").alias("top_payer"), F.col("_t._m").alias("top_payer_months"),
                   F.col("_t._a").alias("top_payer_amount")), "person_id", "left").join(monthly, "person_id", "left")
    return out.select("person_id", F.coalesce("payers", F.lit(0)).cast("long").alias("payers"), "top_payer",
                      F.col("top_payer_months").cast("long"), "top_payer_amount",
                      (F.coalesce(F.col("top_payer_amount"), F.lit(0.0)) / (F.col("_total") + 1)).alias("concentration"),
                      F.coalesce("max_month_payers", F.lit(0)).cast("long").alias("max_month_payers"))


SUBSCRIPTION_EXCLUDED = [taxonomy.FINANCIAL, taxonomy.GOVERNMENT, taxonomy.HEALTH, taxonomy.EDUCATION]


def detect_subscriptions(payments: DataFrame, min_months: int = 3, max_cv: float = 0.15,
                         max_mean: float = 150_000.0) -> DataFrame:
    """Person-merchant pairs paid in several months with a steady, modest row amount."""
    rows = payments.where(F.col("merchant").isNotNull())
    pairs = rows.groupBy("person_id", "merchant").agg(
        F.count_distinct("period").alias("months"), F.avg("amount").alias("mean_amount"),
        F.stddev_samp("amount").alias("_std"), F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("spend"))
    cat = taxonomy.merchant_category(F.col("merchant"))
    out = pairs.select("person_id", "merchant", cat.alias("category"), F.col("months").cast("long"), "mean_amount",
                       F.coalesce(F.try_divide(F.col("_std"), F.when(F.col("mean_amount") != 0, F.col("mean_amount"))),
                                  F.lit(0.0)).alias("cv"), "spend")
    return out.where((F.col("months") >= min_months) & (F.col("cv") < max_cv) & (F.col("mean_amount") <= max_mean)
                     & ~F.col("category").isin(*SUBSCRIPTION_EXCLUDED))


def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription-like pairs; the payments panel with their spend is written to ``subscription_panel``."""
    payments = _clean(spark, data_dir, "payments", WINDOW)
    found = detect_subscriptions(payments)
    panel = panels.payments_panel(payments).join(subscription_panel_column(payments, found), ["person_id", "period"], "left")
    panel.na.fill(0.0, ["subscription_spend"]).write.mode("overwrite").parquet(
        os.path.join(outputs.output_root(spark), "subscription_panel"))
    return found


def subscription_panel_column(payments: DataFrame, subs: DataFrame) -> DataFrame:
    """Monthly panel column: spend at the person's subscription merchants."""
    flagged = payments.join(subs.select("person_id", "merchant"), ["person_id", "merchant"], "left_semi")
    return flagged.groupBy("person_id", "period").agg(
        F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("subscription_spend"))


def share_of_wallet_table(spark: SparkSession, data_dir: str, window: tuple[str, str] = WINDOW) -> DataFrame:
    """Income proxy, mean spend, wallet share, category entropy and per-category mean spend per person."""
    t, p = _window_panels(spark, data_dir, window)
    c = profiles.monthly_declared(_clean(spark, data_dir, "contributions", window))
    cats = [panels.category_column(x) for x in taxonomy.CATEGORIES]
    tr = t.groupBy("person_id").agg(F.avg("received").alias("_rec"))
    de = c.groupBy("person_id").agg(F.avg("declared").alias("_dec"))
    sp = p.groupBy("person_id").agg(F.avg("spend").alias("mean_spend"), *[F.avg(x).alias(x) for x in cats])
    present = p.agg(*[F.max(F.col(x) > 0).alias(x) for x in cats])
    k = sum(F.coalesce(F.col(f"_k_{x}"), F.lit(False)).cast("int") for x in cats)
    present = present.select(*[F.col(x).alias(f"_k_{x}") for x in cats]).select(k.alias("_k"))
    j = tr.join(de, "person_id", "full").join(sp, "person_id", "full").na.fill(0.0)
    j = attach_totals(j, present)
    proxy = F.greatest(F.col("_rec"), F.col("_dec"))
    ent = entropy_of(F.array(*[F.col(x) for x in cats]), F.col("_k"))
    return j.select("person_id", proxy.alias("proxy"), "mean_spend",
                    F.least(F.col("mean_spend") / (proxy + 1), F.lit(5.0)).alias("share"),
                    F.least(F.greatest(ent, F.lit(0.0)), F.lit(1.0)).alias("entropy"),
                    (proxy > 0).alias("evaluable"), *cats)


def share_of_wallet(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_of_wallet_table(spark, data_dir).select("person_id", "proxy", "mean_spend", "share", "entropy",
                                                         "evaluable")


def category_income_share(spark: SparkSession, data_dir: str, min_spenders: int = 30) -> DataFrame:
    wallet = share_of_wallet_table(spark, data_dir).where("evaluable")
    cats = [(x, panels.category_column(x)) for x in taxonomy.CATEGORIES]
    long = wallet.select("proxy", F.explode(F.array(*[
        F.struct(F.lit(name).alias("category"), F.col(col).alias("m")) for name, col in cats])).alias("v")) \
        .select("v.category", (F.lit(100.0) * F.col("v.m") / (F.col("proxy") + 1)).alias("x"), F.col("v.m"))
    spenders = long.where(F.col("m") > 0)
    counts = spenders.groupBy("category").agg(F.count(F.lit(1)).alias("spenders"))
    med = ranking.exact_percentiles(spenders, "x", {"median_pct": 0.5}, by=["category"])
    return counts.where(F.col("spenders") > min_spenders).join(med, "category").select(
        "category", F.col("spenders").cast("long"), "median_pct")


def income_triangulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared income against money received and spent, for persons in all three sources."""
    c = profiles.monthly_declared(_clean(spark, data_dir, "contributions"))
    declared = c.where(F.col("declared") > 0).groupBy("person_id").agg(F.median("declared").alias("declared"))
    t = panels.transfers_panel(_clean(spark, data_dir, "transfers"))
    received = t.groupBy("person_id").agg(F.avg("received").alias("received"))
    p = panels.payments_panel_wide(_clean(spark, data_dir, "payments"), categories=[])
    spend = p.groupBy("person_id").agg(F.avg("spend").alias("spend"))
    # a row a person, read by each ranking below
    j = cut_lineage(declared.join(received, "person_id").join(spend, "person_id").where(
        (F.col("declared") != 0) & (F.col("received") != 0) & (F.col("spend") != 0)))
    rd = ranking.average_rank(j.select("person_id", "declared"), "declared", "person_id", name="rd")
    rr = ranking.average_rank(j.select("person_id", "received"), "received", "person_id", name="rr")
    rs = ranking.average_rank(j.select("person_id", "spend"), "spend", "person_id", name="rs")
    ranks = j.join(rd.select("person_id", "rd"), "person_id").join(rr.select("person_id", "rr"), "person_id") \
        .join(rs.select("person_id", "rs"), "person_id")
    ratio = ranking.exact_percentiles(j.select((F.col("spend") / F.col("declared")).alias("x")), "x", {"m": 0.5})
    stats = ranks.agg(F.count(F.lit(1)).alias("persons"), F.corr("rd", "rr").alias("rho_received"),
                      F.corr("rd", "rs").alias("rho_spend"),
                      F.avg((F.col("received") > 2 * F.col("declared")).cast("double")).alias("share_received_over_2x"))
    return attach_totals(stats, ratio).select("persons", "rho_received", "rho_spend", "share_received_over_2x",
                                              F.col("m").alias("median_spend_ratio"))


def entity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _clean(spark, data_dir, "payments", WINDOW)
    found = p.select("person_id", "merchant", F.coalesce(F.col("amount"), F.lit(0.0)).alias("a"),
                     entities.decode_target_entity(F.col("merchant")).alias("d")).where(F.col("d.entity") != entities.NOT_TARGET[0])
    cohort = pensioner_cohort(spark, data_dir).where("in_cohort").select("person_id", F.lit(True).alias("_c"))
    # few payments go to an entity, and the counts and the confidence both read them
    rows = cut_lineage(found.select("person_id", "merchant", "a", F.col("d.entity").alias("entity"),
                                    F.col("d.confidence").alias("conf")).join(cohort, "person_id", "left"))
    per = rows.groupBy("entity").agg(
        F.count_distinct("merchant").alias("merchants"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("person_id").alias("persons"),
        F.count_distinct(F.when(F.col("_c"), F.col("person_id"))).alias("cohort_persons"), F.sum("a").alias("amount"))
    conf = profiles.dominant(rows, "entity", F.col("conf"), "confidence")
    catalogue = spark.createDataFrame(entities.target_catalogue_rows(), "entity string, entity_group string")
    out = catalogue.join(per, "entity", "left").join(conf, "entity", "left")
    return out.select("entity", "entity_group", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                                  for c in ("merchants", "rows", "persons", "cohort_persons")],
                      F.coalesce("amount", F.lit(0.0)).alias("amount"), "confidence")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_TYPE = contributors.CONTRIBUTOR_TYPE_SQL

CONTRIBUTOR_PROFILE_SQL = f"""
WITH c AS (SELECT *, {_TYPE} AS t FROM {CLEAN_CONTRIBUTIONS_SQL}),
d AS (SELECT person_id, arg_max(t, n * 1000 + (CASE t WHEN 'Pensionado' THEN 6 WHEN 'Otro' THEN 5
        WHEN 'Magisterio' THEN 4 WHEN 'Independiente' THEN 3 WHEN 'Empleado' THEN 2 ELSE 1 END)) AS dominant_type
      FROM (SELECT person_id, t, COUNT(*) AS n FROM c GROUP BY 1, 2) GROUP BY 1),
a AS (SELECT person_id, COUNT(DISTINCT period)::BIGINT AS months,
        AVG(CASE WHEN pension_days > 0 THEN 1.0 ELSE 0.0 END) AS pension_share,
        AVG(CASE WHEN health_days > 0 THEN 1.0 ELSE 0.0 END) AS health_share,
        AVG(CASE WHEN fund_days > 0 THEN 1.0 ELSE 0.0 END) AS fund_share,
        AVG(CASE WHEN risk_days > 0 THEN 1.0 ELSE 0.0 END) AS risk_share,
        coalesce(quantile_cont(health_base, 0.5) FILTER (WHERE health_base > 0), 0)::DOUBLE AS income,
        coalesce(quantile_cont(base_salary, 0.5) FILTER (WHERE base_salary > 0), 0)::DOUBLE AS salary
      FROM c GROUP BY person_id)
SELECT person_id, dominant_type, months, pension_share, health_share, fund_share, risk_share, income, salary,
  pension_share >= 0.5 AND health_share >= 0.5 AND fund_share >= 0.5 AND risk_share >= 0.5 AS fully_covered,
  pension_share >= 0.5 AS pays_pension
FROM a JOIN d USING (person_id)
"""

INCOME_DYNAMICS_SQL = f"""
WITH m AS (SELECT person_id, period, coalesce(MAX(health_base), 0)::DOUBLE AS income,
                  coalesce(SUM(health_days), 0)::DOUBLE AS days FROM {CLEAN_CONTRIBUTIONS_SQL} GROUP BY 1, 2),
p AS (SELECT person_id, income, (ROW_NUMBER() OVER (PARTITION BY person_id ORDER BY period) - 1)::DOUBLE AS i
      FROM m WHERE income > 0),
s AS (SELECT person_id, COUNT(*) AS n, AVG(income) AS mu, STDDEV_SAMP(income) AS sd, regr_slope(income, i) AS b
      FROM p GROUP BY 1),
d AS (SELECT person_id, AVG(days) AS mean_health_days FROM m GROUP BY 1)
SELECT d.person_id, coalesce(n, 0)::BIGINT AS positive_months,
  CASE WHEN n > 1 THEN sd / (mu + 1e-9) ELSE 0 END AS volatility,
  CASE WHEN n >= 3 THEN coalesce(b, 0) / (mu + 1e-9) ELSE 0 END AS trend, mean_health_days
FROM d LEFT JOIN s USING (person_id)
"""

SPEND_SHARES_SQL = f"""
WITH p AS (SELECT person_id, coalesce(amount, 0) AS a,
             {taxonomy.spend_block_sql(taxonomy.keyword_category_sql("merchant"))} AS b FROM {WINDOW_PAYMENTS_SQL}),
g AS (SELECT person_id, SUM(a)::DOUBLE AS spend,
        {", ".join(f"SUM(CASE WHEN b = '{b}' THEN a ELSE 0 END) AS s_{b}" for b in taxonomy.BLOCKS)} FROM p GROUP BY 1),
sh AS (SELECT person_id, spend, {", ".join(f"CASE WHEN spend = 0 THEN 0 ELSE s_{b} / spend END AS {b}"
                                         for b in taxonomy.BLOCKS)} FROM g)
SELECT person_id, spend, map([{", ".join(q(b) for b in taxonomy.BLOCKS)}], [{", ".join(taxonomy.BLOCKS)}])
    AS block_shares,
  servicios + salud + obligaciones AS essential, retail + ocio AS discretionary,
  -({" + ".join(f"CASE WHEN {b} > 0 THEN {b} * ln({b}) ELSE 0 END" for b in taxonomy.BLOCKS)}) / ln(7) AS entropy
FROM sh
"""

SUBSCRIPTIONS_SQL = f"""
WITH g AS (SELECT person_id, merchant, COUNT(DISTINCT period)::BIGINT AS months, AVG(amount) AS mean_amount,
             STDDEV_SAMP(amount) AS sd, SUM(coalesce(amount, 0))::DOUBLE AS spend
           FROM {WINDOW_PAYMENTS_SQL} WHERE merchant IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, {taxonomy.keyword_category_sql("merchant")} AS category,
        coalesce(CASE WHEN mean_amount = 0 THEN NULL ELSE sd / mean_amount END, 0) AS cv FROM g)
SELECT person_id, merchant, category, months, mean_amount, cv, spend FROM c
WHERE months >= 3 AND cv < 0.15 AND mean_amount <= 150000
  AND category NOT IN ({", ".join(q(x) for x in SUBSCRIPTION_EXCLUDED)})
"""

COUNTERPARTY_FEATURES_SQL = f"""
WITH r AS (SELECT person_id, period, originator_id AS payer, coalesce(amount, 0) AS amount FROM {WINDOW_TRANSFERS_SQL}
           WHERE coalesce(direction = 'ENVIADO', false) = false),
tot AS (SELECT person_id, SUM(amount) AS total FROM r GROUP BY 1),
pp AS (SELECT person_id, payer, COUNT(DISTINCT period) AS m, SUM(amount) AS a FROM r WHERE payer IS NOT NULL
       GROUP BY 1, 2),
top AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY person_id ORDER BY m DESC, a DESC, payer ASC) AS k
        FROM pp) WHERE k = 1),
np AS (SELECT person_id, COUNT(*) AS payers FROM pp GROUP BY 1),
mm AS (SELECT person_id, MAX(c) AS max_month_payers FROM (SELECT person_id, period, COUNT(DISTINCT payer) AS c FROM r
       WHERE payer IS NOT NULL GROUP BY 1, 2) GROUP BY 1)
SELECT tot.person_id, coalesce(payers, 0)::BIGINT AS payers, top.payer AS top_payer, top.m::BIGINT AS top_payer_months,
  top.a::DOUBLE AS top_payer_amount, coalesce(top.a, 0) / (total + 1) AS concentration,
  coalesce(max_month_payers, 0)::BIGINT AS max_month_payers
FROM tot LEFT JOIN np USING (person_id) LEFT JOIN top USING (person_id) LEFT JOIN mm USING (person_id)
"""
