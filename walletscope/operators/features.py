"""Person-level feature tables built from the monthly panels.

Every function takes already-clean (and, where stated, windowed) rows or
panels and returns one row per person. Persons are the grouping key, so each
table is one shuffle on ``person_id``; joins between person tables are
sort-merge joins on that same key and AQE coalesces their partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.functions import periods
from walletscope.operators import panels, ranking
from walletscope.sources.tables import WINDOW


def rfm_table(payments_panel: DataFrame, end: str = WINDOW[1]) -> DataFrame:
    """Recency, frequency and monetary value per payer from a windowed payments panel."""
    g = payments_panel.groupBy("person_id").agg(
        F.sum("payments").cast("long").alias("frequency"),
        F.sum("spend").cast("double").alias("monetary"),
        F.count(F.lit(1)).alias("active_months"),
        F.sum("merchants").cast("long").alias("merchant_months"),
        F.max("period").alias("last_period"))
    return g.select(
        "person_id", "frequency", "monetary", "active_months", "merchant_months", "last_period",
        F.greatest(periods.months_between(F.col("last_period"), end), F.lit(0)).cast("int").alias("recency"),
        F.try_divide(F.col("monetary"), F.when(F.col("frequency") != 0, F.col("frequency"))).alias("ticket"),
        F.log1p("frequency").alias("log_frequency"),
        F.log1p("monetary").alias("log_monetary"))


def quintile_score(rank_col: str, n_col: str) -> Column:
    """Score 1..5 from a 1-based rank r among n: max(1, ceil(5 (r-1) / (n-1))), 1 when n = 1."""
    r, n = F.col(rank_col), F.col(n_col)
    return F.when(n <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(F.lit(5.0) * (r - 1) / (n - 1)))).cast("int")


RFM_RULES = [
    ("Champions", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("Loyal", lambda r, f, m: (r >= 4) & (f >= 3)),
    ("New", lambda r, f, m: r >= 4),
    ("At risk", lambda r, f, m: (r <= 2) & (f >= 4) & (m >= 4)),
    ("Hibernating", lambda r, f, m: (r <= 2) & (f >= 3)),
    ("Lost", lambda r, f, m: r <= 2),
]
RFM_DEFAULT = "Regular"


def rfm_quintiles(rfm: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Quintile scores of recency (descending), active months and spend, and a rule-named segment.

    Each measure is ranked by first occurrence (value, then person) with the
    distributed global numbering, never a single-partition window. With ``by``,
    persons are ranked among those of the same group, such as a period.
    """
    keys = [*by, "person_id"]
    base = rfm.select(*keys, "recency", "active_months", "monetary")
    scored = base
    for out, value, desc in (("r", "recency", True), ("f", "active_months", False), ("m", "monetary", False)):
        order = [F.col(value).desc_nulls_last() if desc else F.col(value).asc_nulls_first(), F.col("person_id")]
        ranked = ranking.rank_within(base.select(*keys, value), list(by), order, "_rank", total="_n")
        keep = [F.col("_rank").alias(f"_{out}")] + ([F.col("_n")] if out == "r" else [])
        scored = scored.join(ranked.select(*keys, *keep), keys)
    for out in ("r", "f", "m"):
        scored = scored.withColumn(out, quintile_score(f"_{out}", "_n"))
    r, f, m = F.col("r"), F.col("f"), F.col("m")
    seg = None
    for name, rule in RFM_RULES:
        seg = F.when(rule(r, f, m), name) if seg is None else seg.when(rule(r, f, m), name)
    return scored.select(*keys, "r", "f", "m", (r + f + m).cast("int").alias("rfm"),
                         seg.otherwise(RFM_DEFAULT).alias("segment"))


def person_rollup(panel: DataFrame, measure: str, prefix: str | None = None) -> DataFrame:
    """Active months plus mean, median, sample std (null as 0) and max of one panel measure."""
    p = prefix or measure
    x = F.col(measure)
    return panel.groupBy("person_id").agg(
        F.count(F.lit(1)).alias(f"{p}_months"),
        F.avg(x).alias(f"{p}_mean"),
        F.median(x).alias(f"{p}_median"),
        F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias(f"{p}_std"),
        F.max(x).cast("double").alias(f"{p}_max"))


__all__ = ["rfm_table", "rfm_quintiles", "person_rollup", "panels"]
