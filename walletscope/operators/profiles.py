"""Per-person profiles: contributor history, income dynamics, pensioners and their habits.

Inputs are clean rows (see ``sources.tables.clean``). Every function groups by
``person_id``; per-person medians and windows only ever hold one person's
months, which stay bounded (at most a few dozen per person) however large the
data grows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletscope.functions import contributors, entities, periods, taxonomy
from walletscope.operators import panels
from walletscope.operators.common import attach_totals, entropy_of, zero_divide
from walletscope.session import cut_lineage

SCHEMES = ("pension", "health", "fund", "risk")
EPS = 1e-9


def dominant(df: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Most frequent non-null value per ``key``; ties go to the greatest value."""
    counts = df.where(value.isNotNull()).groupBy(key, value.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(key).agg(F.max_by("_v", F.struct("_n", "_v")).alias(name))


def contributor_profile(contributions: DataFrame) -> DataFrame:
    """Dominant contributor type, months, scheme coverage and median declared income per person."""
    typed = contributions.withColumn("_type", contributors.contributor_type())
    shares = [F.avg(F.coalesce(F.col(f"{s}_days") > 0, F.lit(False)).cast("double")).alias(f"{s}_share")
              for s in SCHEMES]
    agg = typed.groupBy("person_id").agg(
        F.count_distinct("period").alias("months"), *shares,
        F.coalesce(F.median(F.when(F.col("health_base") > 0, F.col("health_base"))), F.lit(0.0)).alias("income"),
        F.coalesce(F.median(F.when(F.col("base_salary") > 0, F.col("base_salary"))), F.lit(0.0)).alias("salary"))
    dom = dominant(typed, "person_id", F.col("_type"), "dominant_type")
    full = F.lit(True)
    for s in SCHEMES:
        full = full & (F.col(f"{s}_share") >= 0.5)
    return agg.join(dom, "person_id").select(
        "person_id", "dominant_type", "months", *[f"{s}_share" for s in SCHEMES], "income", "salary",
        full.alias("fully_covered"), (F.col("pension_share") >= 0.5).alias("pays_pension"))


def income_dynamics(contributions: DataFrame) -> DataFrame:
    """Volatility and least-squares trend of positive monthly declared income, per person."""
    monthly = contributions.groupBy("person_id", "period").agg(
        F.coalesce(F.max("health_base"), F.lit(0)).cast("double").alias("income"),
        F.coalesce(F.sum("health_days"), F.lit(0)).cast("double").alias("days"))
    positive = monthly.where(F.col("income") > 0)
    idx = F.row_number().over(Window.partitionBy("person_id").orderBy("period")) - 1
    ordered = positive.withColumn("_i", idx.cast("double"))
    dyn = ordered.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("positive_months"), F.avg("income").alias("_m"),
        F.stddev_samp("income").alias("_s"), F.regr_slope("income", "_i").alias("_b"))
    days = monthly.groupBy("person_id").agg(F.avg("days").alias("mean_health_days"))
    out = days.join(dyn, "person_id", "left")
    n = F.coalesce(F.col("positive_months"), F.lit(0))
    return out.select(
        "person_id", n.cast("long").alias("positive_months"),
        F.when(n > 1, F.col("_s") / (F.col("_m") + EPS)).otherwise(0.0).alias("volatility"),
        F.when(n >= 3, F.coalesce(F.col("_b"), F.lit(0.0)) / (F.col("_m") + EPS)).otherwise(0.0).alias("trend"),
        "mean_health_days")


def pensioner_profile(contributions: DataFrame) -> DataFrame:
    """Dominant payer and regime on pension rows, months as pensioner and pension with fallback."""
    # what persons are told apart by, stored once for the three groupings below
    on_pension = lambda value: F.when(F.col("_p"), value)
    marked = cut_lineage(contributions.withColumn("_p", contributors.is_pension_row()).select(
        "person_id", "period", "health_base", "_p", on_pension(entities.payer_class(F.col("employer_name"))).alias("_payer"),
        on_pension(entities.pension_regime(F.col("relation"))).alias("_regime")))
    payer = dominant(marked, "person_id", F.col("_payer"), "payer")
    regime = dominant(marked, "person_id", F.col("_regime"), "regime")
    hb = F.col("health_base")
    amounts = marked.groupBy("person_id").agg(
        F.count_distinct(F.when(F.col("_p"), F.col("period"))).alias("pension_months"),
        F.median(F.when(F.col("_p") & (hb > 0), hb)).alias("_first"),
        F.median(hb).alias("_second"), F.max(F.col("_p").cast("int")).alias("_any"))
    second = F.when(F.col("_second") > 0, F.col("_second"))
    return (amounts.where(F.col("_any") == 1).join(payer, "person_id").join(regime, "person_id")
            .select("person_id", "payer", "regime", "pension_months",
                    F.coalesce(F.col("_first"), second, F.lit(0.0)).cast("double").alias("pension"),
                    (F.col("_first").isNull() & second.isNotNull()).alias("recovered")))


MIN_PAYMENT_MONTHS = 2


def pensioner_cohort(profile: DataFrame, payments: DataFrame, transfers: DataFrame,
                     min_months: int = MIN_PAYMENT_MONTHS) -> DataFrame:
    """Every pensioner, whether they enter the segmentation cohort, and why not."""
    pay = payments.groupBy("person_id").agg(F.count_distinct("period").alias("_pm"))
    trf = transfers.select("person_id").distinct().withColumn("_t", F.lit(True))
    out = profile.select("person_id", "pension").join(pay, "person_id", "left").join(trf, "person_id", "left")
    no_pension = ~(F.col("pension") > 0)
    few = F.coalesce(F.col("_pm"), F.lit(0)) < min_months
    return out.select("person_id", (~no_pension & ~few).alias("in_cohort"),
                      F.when(no_pension, "no_pension").when(few, "few_payment_months").alias("reason"),
                      F.col("_pm").isNotNull().alias("in_payments"),
                      F.coalesce(F.col("_t"), F.lit(False)).alias("in_transfers"))


def consumption_habits(cohort: DataFrame, payments: DataFrame, window: tuple[str, str]) -> DataFrame:
    """Spending habits of cohort persons over the window; ``cohort`` has person_id and pension."""
    w_months = periods.window_length(*window)
    rows = payments.join(cohort.select("person_id"), "person_id", "left_semi")
    monthly = rows.groupBy("person_id", "period").agg(F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("m"))
    per_month = monthly.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("active"), F.sum("m").alias("_sum"), F.stddev_samp("m").alias("_std"),
        F.avg("m").alias("_avg"), F.max("period").alias("_last"), F.sum(F.col("m") * F.col("m")).alias("_sq"))
    totals = rows.groupBy("person_id").agg(
        F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("spend"),
        F.coalesce(F.sum("n_payments"), F.lit(0)).cast("long").alias("payments"),
        F.count_distinct("merchant").alias("merchants"))
    j = totals.join(per_month, "person_id").join(cohort.select("person_id", "pension"), "person_id")
    mean_month = F.col("spend") / F.col("active")
    recency = F.greatest(periods.months_between(F.col("_last"), window[1]), F.lit(0)).cast("int")
    return j.select(
        "person_id", "spend", "payments", "merchants", F.col("active").cast("long"),
        mean_month.alias("mean_month"), recency.alias("recency"),
        (F.col("active") / F.lit(float(w_months))).alias("regularity"),
        F.try_divide(F.col("spend"), F.when(F.col("payments") != 0, F.col("payments").cast("double")))
        .alias("ticket"),
        F.when(F.col("active") > 1, zero_divide(F.col("_std"), F.col("_avg"))).otherwise(0.0).alias("volatility"),
        F.least(F.try_divide(mean_month, F.when(F.col("pension") > 0, F.col("pension"))), F.lit(5.0)).alias("rate"),
        (recency >= 3).alias("at_risk"),
        zero_divide(F.col("_sq"), F.col("_sum") * F.col("_sum")).alias("hhi"))


def block_spend(payments: DataFrame) -> DataFrame:
    """Per person: total spend and spend in each of the seven spend blocks."""
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    block = taxonomy.spend_block(taxonomy.merchant_category(F.col("merchant")))
    rows = payments.withColumn("_block", block)
    return rows.groupBy("person_id").agg(
        F.sum(amount).alias("spend"),
        *[F.sum(F.when(F.col("_block") == b, amount).otherwise(0.0)).alias(f"block_{b}") for b in taxonomy.BLOCKS])


def spend_shares(payments: DataFrame) -> DataFrame:
    s = block_spend(payments)
    share = {b: zero_divide(F.col(f"block_{b}"), F.col("spend")) for b in taxonomy.BLOCKS}
    ent = -sum(F.when(share[b] > 0, share[b] * F.log(share[b])).otherwise(0.0) for b in taxonomy.BLOCKS)
    return s.select(
        "person_id", "spend",
        F.create_map(*[x for b in taxonomy.BLOCKS for x in (F.lit(b), share[b])]).alias("block_shares"),
        (share["servicios"] + share["salud"] + share["obligaciones"]).alias("essential"),
        (share["retail"] + share["ocio"]).alias("discretionary"),
        (ent / F.lit(math.log(len(taxonomy.BLOCKS)))).alias("entropy"))


def consumption_profile(payments: DataFrame, contributions: DataFrame, transfers: DataFrame) -> DataFrame:
    """How each payer spends, beside what the person declares and moves by transfer.

    Recency is counted in days from the first of the person's last month to the first of the latest month of all.
    Persons without contributions or transfers have zeros there, and no spend rate without declared income.
    """
    rows = payments.select("person_id", "period", "merchant", F.coalesce("amount", F.lit(0.0)).alias("amount"),
                           taxonomy.merchant_category(F.col("merchant")).alias("_category"))
    own = [F.col("_category") == c for c in taxonomy.CATEGORIES]
    per = rows.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("spend"), F.avg("amount").alias("mean_amount"),
        F.median("amount").alias("median_amount"), F.coalesce(F.stddev_samp("amount"), F.lit(0.0)).alias("std_amount"),
        F.count_distinct("merchant").alias("merchants"), F.size(F.collect_set("period")).cast("long").alias("months"),
        F.max("period").alias("_last"),
        F.array(*[F.sum(F.when(x, F.col("amount")).otherwise(0.0)) for x in own]).alias("_spend"),
        F.array(*[F.count_if(x) for x in own]).alias("_count"))
    declared = monthly_declared(contributions).groupBy("person_id").agg(
        F.avg("declared").alias("_declared"), F.count(F.lit(1)).alias("_declared_months"))
    moved = panels.transfers_panel(transfers).groupBy("person_id").agg(
        F.avg("received").alias("_received"), F.avg("sent").alias("_sent"))
    j = attach_totals(per, rows.agg(F.max("period").alias("_end"))).join(declared, "person_id", "left").join(
        moved, "person_id", "left")
    first_day = lambda period: F.to_date(F.concat(period, F.lit("-01")))
    names = F.array(*[F.lit(c) for c in taxonomy.CATEGORIES])
    zero = lambda name: F.coalesce(F.col(f"_{name}"), F.lit(0)).alias(name)
    return j.select(
        "person_id", F.date_diff(first_day(F.col("_end")), first_day(F.col("_last"))).alias("recency_days"),
        "rows", "spend", "mean_amount", "median_amount", "std_amount", "merchants",
        F.size(F.filter("_count", lambda n: n > 0)).cast("long").alias("categories"), "months",
        (F.col("rows") / F.col("months")).alias("rows_per_month"),
        zero_divide(F.col("std_amount"), F.col("mean_amount")).alias("amount_variation"),
        F.map_from_arrays(names, "_spend").alias("category_spend"), F.map_from_arrays(names, "_count").alias("category_rows"),
        entropy_of(F.col("_spend"), len(taxonomy.CATEGORIES)).alias("entropy"),
        zero("declared"), zero("declared_months"), zero("received"), zero("sent"),
        F.try_divide(F.col("spend") / F.col("months"), F.when(F.col("_declared") > 0, F.col("_declared"))).alias("spend_rate"))


def entity_affinity(payments: DataFrame) -> DataFrame:
    d = entities.decode_target_entity(F.col("merchant"))
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    rows = payments.select("person_id", amount.alias("a"), d.alias("d")).select(
        "person_id", "a", F.col("d.entity").alias("e"), F.col("d.entity_group").alias("g"))
    target = F.col("e") != entities.NOT_TARGET[0]
    agg = rows.groupBy("person_id").agg(
        F.sum("a").alias("_spend"), F.sum(F.when(target, F.col("a")).otherwise(0.0)).alias("target_spend"),
        F.count_distinct(F.when(target, F.col("e"))).alias("entities"),
        *[F.coalesce(F.max((F.col("g") == grp) & (F.col("a") > 0)), F.lit(False)).alias(name)
          for name, grp in (("fund", "Caja de compensación"), ("retail", "Retail"), ("bank", "Banca"))])
    return agg.select("person_id", "target_spend", zero_divide(F.col("target_spend"), F.col("_spend"))
                      .alias("target_share"), "entities", "fund", "retail", "bank")


def monthly_declared(contributions: DataFrame) -> DataFrame:
    """Per person-month the maximum health base (the declared income of that month)."""
    return contributions.groupBy("person_id", "period").agg(
        F.coalesce(F.max("health_base"), F.lit(0)).cast("double").alias("declared"))


__all__ = ["contributor_profile", "income_dynamics", "pensioner_profile", "pensioner_cohort",
           "consumption_habits", "spend_shares", "entity_affinity", "block_spend", "panels"]
