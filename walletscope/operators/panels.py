"""Person-by-month panels of the three sources.

A panel has one row per (person_id, period) with at least one clean row; a
month without activity has no row, so means over a panel are means over the
person's *active* months. Each panel is one ``groupBy`` whose partial
aggregation runs map-side, so the shuffle carries one row per person-month
per input partition rather than the detail rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.functions import taxonomy

KEY = ["person_id", "period"]


def _zero_sum(col: Column) -> Column:
    """Sum with nulls read as 0 (0 for a group of nulls)."""
    return F.coalesce(F.sum(col), F.lit(0))


def is_sent() -> Column:
    """Direction ENVIADO is sent; anything else, null included, is received."""
    return F.coalesce(F.col("direction") == "ENVIADO", F.lit(False))


def is_own_account() -> Column:
    """Own-account flag SI; null or any other value is an external transfer."""
    return F.coalesce(F.col("own_account") == "SI", F.lit(False))


def transfers_panel(transfers: DataFrame) -> DataFrame:
    """Monthly received and sent amounts and counts (external only), own-account total, received by rail."""
    ext = ~is_own_account()
    rec = ext & ~is_sent()
    snt = ext & is_sent()
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    count = F.coalesce(F.col("n_transfers"), F.lit(0))
    return (transfers.groupBy(*KEY).agg(
        _zero_sum(F.when(rec, amount).otherwise(0.0)).cast("double").alias("received"),
        _zero_sum(F.when(rec, count).otherwise(0)).cast("long").alias("received_n"),
        _zero_sum(F.when(snt, amount).otherwise(0.0)).cast("double").alias("sent"),
        _zero_sum(F.when(snt, count).otherwise(0)).cast("long").alias("sent_n"),
        _zero_sum(F.when(is_own_account(), amount).otherwise(0.0)).cast("double").alias("own_account_total"),
        _zero_sum(F.when(rec & (F.col("rail") == "ACH"), amount).otherwise(0.0)).cast("double")
        .alias("received_ach"),
        _zero_sum(F.when(rec & (F.col("rail") == "TRANSFIYA"), amount).otherwise(0.0)).cast("double")
        .alias("received_instant")))


def with_category(payments: DataFrame, name: str = "category") -> DataFrame:
    return payments.withColumn(name, taxonomy.merchant_category(F.col("merchant")))


def category_column(category: str) -> str:
    return "spend_" + taxonomy.slug(category)


def payments_panel_wide(payments: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Monthly spend, payment count, distinct merchants and one spend column per category.

    Categories are a fixed list (not a data-dependent pivot), so the plan and
    the output schema never depend on the data.
    """
    categories = taxonomy.CATEGORIES if categories is None else categories
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    rows = with_category(payments) if categories else payments
    aggs = [_zero_sum(amount).cast("double").alias("spend"),
            _zero_sum(F.col("n_payments")).cast("long").alias("payments"),
            F.count_distinct("merchant").alias("merchants")]
    aggs += [_zero_sum(F.when(F.col("category") == c, amount).otherwise(0.0)).cast("double")
             .alias(category_column(c)) for c in categories]
    return rows.groupBy(*KEY).agg(*aggs)


def category_map(categories: list[str] | None = None) -> Column:
    """The per-category spend columns of a wide panel as one map column."""
    categories = categories or taxonomy.CATEGORIES
    return F.map_from_arrays(F.array(*[F.lit(c) for c in categories]),
                             F.array(*[F.col(category_column(c)) for c in categories]))


def payments_panel(payments: DataFrame) -> DataFrame:
    wide = payments_panel_wide(payments)
    return wide.select(*KEY, "spend", "payments", "merchants", category_map().alias("spend_by_category"))


def contributions_panel(contributions: DataFrame) -> DataFrame:
    """Monthly declared income: maximum bases and salary across employers, summed days."""
    return contributions.groupBy(*KEY).agg(
        F.coalesce(F.max("health_base"), F.lit(0)).cast("long").alias("health_base"),
        F.coalesce(F.max("pension_base"), F.lit(0)).cast("long").alias("pension_base"),
        F.coalesce(F.max("base_salary"), F.lit(0)).cast("long").alias("base_salary"),
        _zero_sum(F.col("pension_days")).cast("long").alias("pension_days"),
        _zero_sum(F.col("health_days")).cast("long").alias("health_days"),
        F.count_distinct("employer_id").alias("employers"))


def multi_employer_panel(contributions: DataFrame) -> DataFrame:
    """The opposite convention: bases summed across employers, days the maximum."""
    return contributions.groupBy(*KEY).agg(
        _zero_sum(F.col("health_base")).cast("long").alias("health_base"),
        _zero_sum(F.col("pension_base")).cast("long").alias("pension_base"),
        _zero_sum(F.col("base_salary")).cast("long").alias("base_salary"),
        F.max("health_days").cast("long").alias("health_days"),
        F.max("pension_days").cast("long").alias("pension_days"),
        F.count_distinct("employer_id").alias("employers"))


def cash_flow_panel(contributions: DataFrame, transfers: DataFrame, payments: DataFrame) -> DataFrame:
    """Person-month cash flow: income less financial and utilities spend and transfers sent.

    The three panels are aggregated first (one row per person-month each), so
    the full outer joins shuffle panel rows, not detail rows; all three are
    hash-partitioned on the same key, so the second join reuses the first's
    partitioning.
    """
    declared = contributions.groupBy(*KEY).agg(
        F.coalesce(F.max("health_base"), F.lit(0)).cast("double").alias("declared"))
    flows = transfers_panel(transfers).select(*KEY, "received", "sent")
    spend = payments_panel_wide(payments, [taxonomy.FINANCIAL, taxonomy.UTILITIES]).select(
        *KEY, F.col(category_column(taxonomy.FINANCIAL)).alias("financial"),
        F.col(category_column(taxonomy.UTILITIES)).alias("utilities"))
    joined = declared.join(flows, KEY, "full").join(spend, KEY, "full").na.fill(
        0.0, ["declared", "received", "sent", "financial", "utilities"])
    income = F.greatest("declared", "received")
    return joined.select(*KEY, "declared", "received", "sent", "financial", "utilities",
                         income.alias("income"),
                         (income - F.col("financial") - F.col("utilities") - F.col("sent")).alias("cash_flow"))
