"""Data-quality and profiling jobs over the raw extracts.

All of them are single-pass aggregates (or an unpivot followed by one
aggregate), so each source is scanned once per job and the shuffles carry
partial aggregates only. Exact percentiles go through
``operators.ranking.exact_percentiles``, which never gathers a group's values
in one task.
"""

from __future__ import annotations

import os

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletscope.functions import text
from walletscope.operators import panels, ranking
from walletscope.session import cut_lineage
from walletscope.sources import outputs
from walletscope.sources import schemas
from walletscope.sources.tables import (PERIOD_PATTERN, clean_sql, load_clean, read_table, strip_ws)

SOURCES = schemas.SOURCE_ORDER
TRUNCATION_ROWS = 1_048_573  # a spreadsheet's row limit less its header: a full sheet was cut off


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _row_hash(df: DataFrame) -> Column:
    """SHA-256 of a null-safe encoding of every column (null and '' differ)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}), 256)


# ---------------------------------------------------------------------------
# Deduplication, validation, manifest, fingerprint
# ---------------------------------------------------------------------------

def dedup_stats(df: DataFrame, source: str) -> DataFrame:
    """Rows read, distinct rows, duplicates dropped and the most copies of one row."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return copies.agg(F.sum("_c").cast("long").alias("rows_read"), F.count(F.lit(1)).alias("rows_kept"),
                      F.max("_c").cast("long").alias("max_copies")).select(
        F.lit(source).alias("source"), "rows_read", "rows_kept",
        (F.col("rows_read") - F.col("rows_kept")).alias("duplicates_dropped"), "max_copies")


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([dedup_stats(read_table(spark, data_dir, s), s) for s in SOURCES])


def violation_flags(source: str) -> list[tuple[str, str, Column]]:
    """(column, rule, violated) for every content rule of ``source``."""
    rules = [("doc_id", "not_null", F.col("doc_id").isNull()),
             ("period_raw", "not_null", F.col("period_raw").isNull()),
             ("period_raw", "pattern", F.coalesce(~F.col("period_raw").rlike(PERIOD_PATTERN), F.lit(False)))]
    rules += [(c, "non_negative", F.coalesce(F.col(c) < 0, F.lit(False))) for c in schemas.nonnegative_columns(source)]
    return rules


def violation_counts(df: DataFrame, source: str) -> DataFrame:
    """One row per (column, rule) with at least one violation; every rule is counted in one pass."""
    rules = violation_flags(source)
    counts = df.agg(*[F.count_if(v).alias(f"_{i}") for i, (_, _, v) in enumerate(rules)])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(r).alias("rule"), F.col(f"_{i}").alias("violations"))
        for i, (c, r, _) in enumerate(rules)])).alias("v")).select("v.*")
    return stacked.where(F.col("violations") > 0).select(F.lit(source).alias("source"), "column", "rule",
                                                          F.col("violations").cast("long").alias("violations"))


def violation_examples(df: DataFrame, source: str, per_rule: int = 10) -> DataFrame:
    """Up to ``per_rule`` example rows per broken rule (the lowest row hashes, so reruns agree)."""
    rules = violation_flags(source)
    tagged = df.withColumn("_h", _row_hash(df)).withColumn("_broken", F.array_compact(F.array(*[
        F.when(v, F.struct(F.lit(c).alias("column"), F.lit(r).alias("rule"))) for c, r, v in rules])))
    exploded = tagged.where(F.size("_broken") > 0).select("*", F.explode("_broken").alias("_v"))
    # First keep the lowest hashes within 256 buckets of the hash prefix, so
    # even a rule broken by a third of all rows is sorted in many tasks; the
    # survivors (at most 256 x per_rule per rule) are then ranked per rule.
    bucket = Window.partitionBy("_v.column", "_v.rule", F.substring("_h", 1, 2)).orderBy("_h")
    survivors = exploded.withColumn("_b", F.row_number().over(bucket)).where(F.col("_b") <= per_rule)
    w = Window.partitionBy("_v.column", "_v.rule").orderBy("_h")
    return (survivors.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= per_rule)
                    .select(F.lit(source).alias("source"), F.col("_v.column").alias("column"),
                            F.col("_v.rule").alias("rule"),
                            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("example")))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per source and rule; example rows are written to ``violations`` under the output folder."""
    examples = _union([violation_examples(read_table(spark, data_dir, s), s) for s in SOURCES])
    examples.write.mode("overwrite").parquet(os.path.join(outputs.output_root(spark), "violations"))
    return _union([violation_counts(read_table(spark, data_dir, s), s) for s in SOURCES])


def manifest(df: DataFrame, source: str) -> DataFrame:
    """Rows per period of the distinct rows, plus a total row with a null period."""
    periods = (df.distinct().where(F.col("period_raw").isNotNull())
                 .select(F.substring("period_raw", 1, 7).alias("period")))
    return (periods.rollup("period").agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(source).alias("source"), "period", "rows"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([manifest(read_table(spark, data_dir, s), s) for s in SOURCES])


_CHUNKS = 4  # four 60-bit slices of each row's SHA-256 are summed


def fingerprint(df: DataFrame, source: str) -> DataFrame:
    """Order- and partition-independent digest of the set of distinct rows.

    Each distinct row is hashed; slices of the hashes are added up as
    decimals (addition commutes, so neither order nor partitioning matters)
    and the sums with the row count are hashed once more. No sort, no
    collect: one partial aggregate per partition.
    """
    hashed = df.distinct().select(_row_hash(df).alias("_h"))
    slices = [F.conv(F.substring("_h", 1 + 15 * i, 15), 16, 10).cast("decimal(20,0)") for i in range(_CHUNKS)]
    sums = hashed.agg(F.count(F.lit(1)).alias("distinct_rows"),
                      *[F.coalesce(F.sum(s), F.lit(0)).cast("decimal(38,0)").alias(f"_s{i}")
                        for i, s in enumerate(slices)])
    return sums.select(F.lit(source).alias("source"), "distinct_rows",
                       F.sha2(F.concat_ws(":", F.col("distinct_rows").cast("string"),
                                          *[F.col(f"_s{i}").cast("string") for i in range(_CHUNKS)]), 256)
                       .alias("digest"))


def content_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    per_source = _union([fingerprint(read_table(spark, data_dir, s), s) for s in SOURCES])
    ordered = F.array_sort(F.collect_list(F.concat_ws("=", "source", "digest")))
    overall = per_source.agg(F.sum("distinct_rows").cast("long").alias("distinct_rows"),
                             F.sha2(F.array_join(ordered, ";"), 256).alias("digest"))
    return per_source.unionByName(overall.select(F.lit("all").alias("source"), "distinct_rows", "digest"))


# ---------------------------------------------------------------------------
# Profiles
# ---------------------------------------------------------------------------

def column_profile_of(df: DataFrame, source: str) -> DataFrame:
    """Type, non-null count, percent null and exact distinct count of every column.

    Each column is read and grouped on its own: distinct counts of many columns in one aggregate would copy every row
    once for each of them.
    """
    n = lambda rows: F.coalesce(F.sum(rows), F.lit(0))
    stats = _union([df.groupBy(F.col(c).alias("v")).agg(F.count(F.lit(1)).alias("n")).agg(
        n("n").alias("_rows"), n(F.when(F.col("v").isNotNull(), F.col("n"))).alias("non_null"),
        F.count("v").alias("distinct")).select("*", F.lit(c).alias("column"), F.lit(kind).alias("type"))
        for c, kind in df.dtypes])
    return stats.select(
        F.lit(source).alias("source"), "column", "type", F.col("non_null").cast("long").alias("non_null"),
        (F.lit(100.0) * (F.col("_rows") - F.col("non_null")) / F.col("_rows")).alias("pct_null"),
        F.col("distinct").cast("long").alias("distinct"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([column_profile_of(read_table(spark, data_dir, s), s) for s in SOURCES])


def table_profile_of(df: DataFrame, source: str) -> DataFrame:
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    period = F.substring("period_raw", 1, 7)
    valid = F.col("period_raw").rlike(PERIOD_PATTERN)
    employers = F.count_distinct("employer_id") if "employer_id" in df.columns else F.lit(None)
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("doc_id").alias("persons"),
                   employers.cast("long").alias("employers"),
                   F.min(F.when(valid, period)).alias("first_period"),
                   F.max(F.when(valid, period)).alias("last_period"))
    return stats.join(distinct_rows, how="inner").select(
        F.lit(source).alias("source"), "rows", F.lit(len(df.columns)).alias("columns"),
        F.try_divide(F.lit(100.0) * (F.col("rows") - F.col("_distinct")), F.col("rows")).alias("duplicate_pct"),
        "persons", "employers", "first_period", "last_period",
        (F.col("rows") >= TRUNCATION_ROWS).alias("truncated"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([table_profile_of(read_table(spark, data_dir, s), s) for s in SOURCES])


PERCENTILES = {"p5": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def numeric_summary_of(df: DataFrame, source: str) -> DataFrame:
    cols = schemas.numeric_columns(source)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in cols])).alias("v")
    ).select("v.column", "v.x")
    moments = long.groupBy("column").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("x") == 0), F.count("x")).alias("pct_zero"))
    pct = ranking.exact_percentiles(long, "x", PERCENTILES, by=["column"])
    names = ["count", "mean", "std", "min", *PERCENTILES, "max", "pct_zero"]
    return moments.join(pct, "column", "left").select(F.lit(source).alias("source"), "column", *names)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([numeric_summary_of(read_table(spark, data_dir, s), s) for s in SOURCES])


BINS = 30


def log_histogram(values: DataFrame, group_cols: list[str], bins: int = BINS) -> DataFrame:
    """Equal-width bins of ``lx`` between each group's min and max; the max falls in the last bin."""
    bounds = values.groupBy(*group_cols).agg(F.min("lx").alias("_lo"), F.max("lx").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    # one row per group: a null-safe equi-join keeps a null group as its own group
    cond = [F.col(f"v.{g}").eqNullSafe(F.col(f"b.{g}")) for g in group_cols]
    binned = values.alias("v").join(bounds.alias("b"), cond).select(
        *[F.col(f"v.{g}").alias(g) for g in group_cols], "v.lx", "b._lo", "b._hi")
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("lx") - F.col("_lo")) / width).cast("int") + 1, F.lit(bins)))
    counted = binned.withColumn("bin", b).groupBy(*group_cols, "bin", "_lo", "_hi").agg(
        F.count(F.lit(1)).alias("count"))
    w = (F.col("_hi") - F.col("_lo")) / bins
    return counted.select(*group_cols, F.col("bin").cast("int"),
                          (F.col("_lo") + (F.col("bin") - 1) * w).alias("lower"),
                          F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * w)
                          .alias("upper"), "count")


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_clean(spark, data_dir, "transfers").where(F.col("amount") > 0).select(
        F.lit("transfers").alias("source"), F.col("direction").alias("grp"), F.log10("amount").alias("lx"))
    p = load_clean(spark, data_dir, "payments").where(F.col("amount") > 0).select(
        F.lit("payments").alias("source"), F.lit("payments").alias("grp"), F.log10("amount").alias("lx"))
    hist = log_histogram(t.unionByName(p), ["source", "grp"])
    return hist.select("source", "grp", "bin", "lower", "upper", F.col("count").cast("long").alias("count"))


def entity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    c = cut_lineage(load_clean(spark, data_dir, "contributions").groupBy("person_id", "period", "employer_id")
                    .agg(F.count(F.lit(1)).alias("rows")))
    per_person = c.groupBy("person_id").agg(F.sum("rows").alias("rows"),
                                            F.count_distinct("period").alias("months"),
                                            F.count_distinct("employer_id").alias("employers"))
    long = per_person.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x")) for m in
        ("rows", "months", "employers")])).alias("v")).select("v.measure", "v.x")
    pct = ranking.exact_percentiles(long, "x", {"median": 0.5, "p90": 0.9}, by=["measure"])
    mx = long.groupBy("measure").agg(F.max("x").cast("long").alias("max"))
    multi = (c.groupBy("person_id", "period").agg(F.count("employer_id").alias("_e"))
              .agg(F.avg((F.col("_e") > 1).cast("double")).alias("multi_share")))
    return pct.join(mx, "measure").join(multi, how="inner").select("measure", "median", "p90", "max",
                                                                   "multi_share")


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_clean(spark, data_dir, "contributions")
    t = load_clean(spark, data_dir, "transfers")
    p = load_clean(spark, data_dir, "payments")
    nulls = {k: F.lit(None).cast("double") for k in
             ("amount", "mean_income", "received", "sent", "net_flow", "spend_per_person")}

    def shape(df, source, **vals):
        cols = {**nulls, **vals}
        return df.select(F.lit(source).alias("source"), "period", F.col("rows").cast("long").alias("rows"),
                         F.col("persons").cast("long").alias("persons"),
                         *[cols[k].alias(k) for k in nulls])

    c_month = c.groupBy("period").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("person_id").alias("persons"),
                                      F.sum("health_base").cast("double").alias("_amount"))
    c_income = (c.groupBy("person_id", "period").agg(F.max("health_base").alias("_hb"))
                 .where(F.col("_hb") > 0).groupBy("period").agg(F.avg("_hb").alias("_mi")))
    cs = shape(c_month.join(c_income, "period", "left"), "contributions",
               amount=F.col("_amount"), mean_income=F.col("_mi"))
    t_panel = panels.transfers_panel(t).groupBy("period").agg(F.sum("received").alias("_r"),
                                                              F.sum("sent").alias("_s"))
    t_month = t.groupBy("period").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("person_id").alias("persons"))
    ts = shape(t_month.join(t_panel, "period"), "transfers", received=F.col("_r"), sent=F.col("_s"),
               net_flow=F.col("_r") - F.col("_s"))
    p_month = p.groupBy("period").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("person_id").alias("persons"),
                                      F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("_a"))
    ps = shape(p_month, "payments", amount=F.col("_a"), spend_per_person=F.col("_a") / F.col("persons"))
    return _union([cs, ts, ps])


def consistency_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_clean(spark, data_dir, "contributions")
    days = ["pension_days", "health_days", "fund_days", "risk_days"]
    bases = [F.col(b) for b in ("pension_base", "health_base", "risk_base")]
    present = F.array_compact(F.array(*bases))
    paid = F.try_to_date(F.col("paid_on"), "yyyy-MM-dd")
    month_start = F.try_to_date(F.concat(F.col("period"), F.lit("-01")), "yyyy-MM-dd")
    checks = {
        "days_out_of_range": reduce(lambda a, b: a | b, [(F.col(d) < 0) | (F.col(d) > 30) for d in days]),
        "zero_salary": F.col("base_salary") == 0,
        "zero_health_base": F.col("health_base") == 0,
        "unequal_bases": F.size(F.array_distinct(present)) > 1,
        "paid_before_month": F.col("paid_on").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (paid < month_start),
        "health_without_pension": (F.col("health_days") > 0) & (F.col("pension_days") == 0),
        "full_month": F.col("health_days") == 30,
    }
    agg = c.agg(F.count(F.lit(1)).alias("_n"),
                *[F.count_if(F.coalesce(v, F.lit(False))).alias(k) for k, v in checks.items()])
    rows_c = agg.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("check"), F.col(k).cast("long").alias("rows"),
                 (F.lit(100.0) * F.col(k) / F.col("_n")).alias("pct")) for k in checks])).alias("v")).select("v.*")
    p = load_clean(spark, data_dir, "payments")
    masked = F.col("bank").isNull() | (F.col("bank") == "") | F.col("bank").rlike(r"^\*+$")
    rows_p = p.agg(F.count_if(masked).cast("long").alias("rows"), F.count(F.lit(1)).alias("_n")).select(
        F.lit("masked_bank").alias("check"), "rows", (F.lit(100.0) * F.col("rows") / F.col("_n")).alias("pct"))
    return rows_c.unionByName(rows_p)


LABOUR_EVENT_KINDS = [
    ("hire", "ingreso"), ("exit", "retiro"), ("permanent_change", "variación permanente"),
    ("temporary_change", "variación transitoria"), ("sick_leave", "incapacidad"),
    ("suspension", "suspensión"), ("holiday", "vacaciones"),
]


def labour_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_clean(spark, data_dir, "contributions")
    low = F.lower(F.col("labour_events"))
    agg = c.agg(F.count(F.lit(1)).alias("_n"),
                *[F.count_if(F.coalesce(low.contains(p), F.lit(False))).alias(k) for k, p in LABOUR_EVENT_KINDS])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(k).cast("long").alias("rows"),
                 (F.lit(100.0) * F.col(k) / F.col("_n")).alias("pct")) for k, _ in LABOUR_EVENT_KINDS])).alias("v")
    ).select("v.*")


def modal_wage(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_clean(spark, data_dir, "contributions").where(F.col("base_salary") > 0)
    counts = c.groupBy(F.substring("period", 1, 4).alias("year"), "base_salary").agg(F.count(F.lit(1)).alias("_n"))
    per_year = counts.groupBy("year").agg(
        F.max_by("base_salary", F.struct(F.col("_n"), -F.col("base_salary"))).alias("modal_salary"),
        F.sum("_n").alias("_total"))
    shares = counts.join(per_year, "year").groupBy("year", "modal_salary", "_total").agg(
        F.sum(F.when(F.col("base_salary") == F.col("modal_salary"), F.col("_n")).otherwise(0)).alias("_at"),
        F.sum(F.when(F.col("base_salary") <= F.col("modal_salary"), F.col("_n")).otherwise(0)).alias("_le"))
    return shares.select("year", F.col("modal_salary").cast("long"), (F.col("_at") / F.col("_total")).alias("share_at"),
                         (F.col("_le") / F.col("_total")).alias("share_at_or_below"))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_clean(spark, data_dir, "transfers")
    received = (~F.coalesce(F.col("own_account") == "SI", F.lit(False))
                & ~F.coalesce(F.col("direction") == "ENVIADO", F.lit(False)))
    g = t.groupBy("person_id", "period").agg(
        F.sum(F.when(received, F.coalesce(F.col("amount"), F.lit(0.0))).otherwise(0.0)).alias("detail"),
        # every row of a person-month should repeat the same total; where rows
        # disagree the greatest is taken, so the result never depends on row order
        F.max("month_received_total").alias("total"))
    return g.select("person_id", "period", "detail", "total",
                    (F.abs(F.col("detail") - F.col("total")) / F.greatest(F.col("total"), F.lit(1.0)) < 0.01)
                    .alias("match"))


def key_collisions_of(df: DataFrame, source: str) -> DataFrame:
    rows = (df.where(F.col("doc_id").isNotNull())
              .select(strip_ws(F.col("doc_id")).alias("_id"), F.col("doc_type"),
                      text.normalize_name(F.col("name")).alias("_name")))
    kinds = {"plain": F.col("_id"), "composite": F.concat(F.col("_id"), F.lit("|"), F.col("doc_type"))}
    out = []
    for kind, key in kinds.items():
        per_key = rows.where(key.isNotNull()).groupBy(key.alias("_k")).agg(F.count_distinct("_name").alias("_names"))
        out.append(per_key.agg(F.count(F.lit(1)).alias("keys"), F.count_if(F.col("_names") > 1).alias("colliding"),
                               F.max("_names").cast("long").alias("max_names")).select(
            F.lit(source).alias("source"), F.lit(kind).alias("key_kind"), "keys", "colliding",
            F.try_divide(F.lit(100.0) * F.col("colliding"), F.col("keys")).alias("pct"), "max_names"))
    return _union(out)


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([key_collisions_of(read_table(spark, data_dir, s), s) for s in SOURCES])


def split_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_clean(spark, data_dir, "transfers")
    avgs = ["avg_batch_received", "avg_instant_received", "avg_batch_sent", "avg_instant_sent"]
    order = F.struct(*[F.struct(F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}"))
                       for i, c in enumerate(("period", "rail", "direction", "amount"))])
    per_person = t.groupBy("person_id").agg(
        *[F.min_by(F.col(c), order).alias(c) for c in avgs], F.count_distinct("period").alias("months"))
    months = (t.groupBy("person_id", "period")
               .agg((F.max("month_received_total") - F.max("month_sent_total")).alias("_net"))
               .groupBy("person_id").agg(F.sum("_net").alias("net_flow"),
                                         F.avg(F.coalesce(F.col("_net") > 0, F.lit(False)).cast("double"))
                                         .alias("positive_share")))
    return per_person.join(months, "person_id").select("person_id", *avgs, "months", "net_flow", "positive_share")


def flow_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_clean(spark, data_dir, "transfers")
    counterparty = F.when(F.coalesce(F.col("direction") == "ENVIADO", F.lit(False)), F.col("receiver_id")) \
        .otherwise(F.col("originator_id"))
    return t.groupBy("rail", "direction").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("amount"),
        F.count_distinct("person_id").alias("persons"),
        F.avg(F.coalesce(F.col("own_account") == "SI", F.lit(False)).cast("double")).alias("own_share"),
        F.avg(counterparty.isNull().cast("double")).alias("counterparty_null"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

def _all_cols(source: str) -> str:
    return ", ".join(schemas.columns(source))


DEDUP_EXACT_SQL = " UNION ALL ".join(f"""
SELECT '{s}' AS source, SUM(c)::BIGINT AS rows_read, COUNT(*)::BIGINT AS rows_kept,
  (SUM(c) - COUNT(*))::BIGINT AS duplicates_dropped, MAX(c)::BIGINT AS max_copies
FROM (SELECT {_all_cols(s)}, COUNT(*) AS c FROM {s} GROUP BY ALL)""" for s in SOURCES)


def _validation_sql(source: str) -> str:
    parts = [f"SELECT 'doc_id' AS col, 'not_null' AS rule, COUNT(*) FILTER (WHERE doc_id IS NULL) AS v FROM {source}",
             f"SELECT 'period_raw', 'not_null', COUNT(*) FILTER (WHERE period_raw IS NULL) FROM {source}",
             f"SELECT 'period_raw', 'pattern', COUNT(*) FILTER (WHERE NOT regexp_matches(period_raw, "
             f"'{PERIOD_PATTERN}')) FROM {source}"]
    parts += [f"SELECT '{c}', 'non_negative', COUNT(*) FILTER (WHERE {c} < 0) FROM {source}"
              for c in schemas.nonnegative_columns(source)]
    return (f"SELECT '{source}' AS source, col AS \"column\", rule, v::BIGINT AS violations FROM ("
            + " UNION ALL ".join(parts) + ") WHERE v > 0")


VALIDATION_REPORT_SQL = " UNION ALL ".join(_validation_sql(s) for s in SOURCES)

DATASET_MANIFEST_SQL = " UNION ALL ".join(f"""
SELECT '{s}' AS source, period, COUNT(*)::BIGINT AS rows
FROM (SELECT substr(period_raw, 1, 7) AS period FROM (SELECT DISTINCT * FROM {s}) WHERE period_raw IS NOT NULL)
GROUP BY ROLLUP (period)""" for s in SOURCES)

TABLE_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{s}' AS source, COUNT(*)::BIGINT AS rows, {len(schemas.columns(s))}::INTEGER AS columns,
  100.0 * (COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {s}))) / COUNT(*) AS duplicate_pct,
  COUNT(DISTINCT doc_id)::BIGINT AS persons,
  {"COUNT(DISTINCT employer_id)::BIGINT" if s == "contributions" else "NULL::BIGINT"} AS employers,
  MIN(CASE WHEN regexp_matches(period_raw, '{PERIOD_PATTERN}') THEN substr(period_raw, 1, 7) END) AS first_period,
  MAX(CASE WHEN regexp_matches(period_raw, '{PERIOD_PATTERN}') THEN substr(period_raw, 1, 7) END) AS last_period,
  COUNT(*) >= {TRUNCATION_ROWS} AS truncated
FROM {s}""" for s in SOURCES)


def _types_sql(source: str) -> dict[str, str]:
    return {c: schemas.type_name(source, c) for c in schemas.columns(source)}


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{s}' AS source, '{c}' AS "column", '{t}' AS type, COUNT({c})::BIGINT AS non_null,
  100.0 * (COUNT(*) - COUNT({c})) / COUNT(*) AS pct_null, COUNT(DISTINCT {c})::BIGINT AS distinct FROM {s}"""
    for s in SOURCES for c, t in _types_sql(s).items())

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{s}' AS source, '{c}' AS "column", COUNT({c})::BIGINT AS count, AVG({c}::DOUBLE) AS mean,
  STDDEV_SAMP({c}::DOUBLE) AS std, MIN({c})::DOUBLE AS min,
  {", ".join(f"quantile_cont({c}::DOUBLE, {p}) AS {k}" for k, p in PERCENTILES.items())},
  MAX({c})::DOUBLE AS max, 100.0 * COUNT(*) FILTER (WHERE {c} = 0) / nullif(COUNT({c}), 0) AS pct_zero FROM {s}"""
    for s in SOURCES for c in schemas.numeric_columns(s))

_CT = clean_sql("contributions")
_CTR = clean_sql("transfers")
_CP = clean_sql("payments")

ENTITY_DENSITY_SQL = f"""
WITH p AS (SELECT person_id, COUNT(*) AS rows, COUNT(DISTINCT period) AS months,
                  COUNT(DISTINCT employer_id) AS employers FROM {_CT} GROUP BY person_id),
m AS (SELECT AVG(CASE WHEN e > 1 THEN 1.0 ELSE 0.0 END) AS multi_share
      FROM (SELECT person_id, period, COUNT(DISTINCT employer_id) AS e FROM {_CT} GROUP BY 1, 2))
SELECT measure, median, p90, max, multi_share FROM (
  SELECT 'rows' AS measure, quantile_cont(rows, 0.5) AS median, quantile_cont(rows, 0.9) AS p90,
         MAX(rows)::BIGINT AS max FROM p
  UNION ALL SELECT 'months', quantile_cont(months, 0.5), quantile_cont(months, 0.9), MAX(months)::BIGINT FROM p
  UNION ALL SELECT 'employers', quantile_cont(employers, 0.5), quantile_cont(employers, 0.9),
                   MAX(employers)::BIGINT FROM p) CROSS JOIN m
"""

LABOUR_EVENT_RATES_SQL = " UNION ALL ".join(
    f"""SELECT '{k}' AS kind, COUNT(*) FILTER (WHERE contains(lower(labour_events), '{p}'))::BIGINT AS rows,
  100.0 * COUNT(*) FILTER (WHERE contains(lower(labour_events), '{p}')) / COUNT(*) AS pct FROM {_CT}"""
    for k, p in LABOUR_EVENT_KINDS)

MODAL_WAGE_SQL = f"""
WITH c AS (SELECT substr(period, 1, 4) AS year, base_salary, COUNT(*) AS n FROM {_CT} WHERE base_salary > 0
           GROUP BY 1, 2),
m AS (SELECT year, arg_max(base_salary, n * 1e12 - base_salary) AS modal, SUM(n) AS total FROM c GROUP BY year)
SELECT m.year, m.modal::BIGINT AS modal_salary,
  SUM(CASE WHEN c.base_salary = m.modal THEN c.n ELSE 0 END) / m.total AS share_at,
  SUM(CASE WHEN c.base_salary <= m.modal THEN c.n ELSE 0 END) / m.total AS share_at_or_below
FROM m JOIN c USING (year) GROUP BY m.year, m.modal, m.total
"""

RECONCILE_TOTALS_SQL = f"""
SELECT person_id, period, detail, total, abs(detail - total) / greatest(total, 1) < 0.01 AS match FROM (
  SELECT person_id, period,
    SUM(CASE WHEN coalesce(own_account = 'SI', false) = false AND coalesce(direction = 'ENVIADO', false) = false
             THEN coalesce(amount, 0) ELSE 0 END)::DOUBLE AS detail,
    MAX(month_received_total) AS total
  FROM {_CTR} GROUP BY 1, 2)
"""

_NAME_SQL = "nullif(trim(regexp_replace(strip_accents(upper(name)), '[^A-Z0-9]+', ' ', 'g')), '')"
KEY_COLLISIONS_SQL = " UNION ALL ".join(f"""
SELECT '{s}' AS source, '{kind}' AS key_kind, COUNT(*)::BIGINT AS keys, COUNT(*) FILTER (WHERE n > 1)::BIGINT
  AS colliding, 100.0 * COUNT(*) FILTER (WHERE n > 1) / COUNT(*) AS pct, MAX(n)::BIGINT AS max_names
FROM (SELECT {key} AS k, COUNT(DISTINCT {_NAME_SQL}) AS n FROM {s} WHERE {key} IS NOT NULL GROUP BY 1)"""
    for s in SOURCES for kind, key in (
        ("plain", "regexp_replace(doc_id, '^\\s+|\\s+$', '', 'g')"),
        ("composite", "regexp_replace(doc_id, '^\\s+|\\s+$', '', 'g') || '|' || doc_type")))

FLOW_COMPOSITION_SQL = f"""
SELECT rail, direction, COUNT(*)::BIGINT AS rows, SUM(coalesce(amount, 0))::DOUBLE AS amount,
  COUNT(DISTINCT person_id)::BIGINT AS persons,
  AVG(CASE WHEN own_account = 'SI' THEN 1.0 ELSE 0.0 END) AS own_share,
  AVG(CASE WHEN (CASE WHEN direction = 'ENVIADO' THEN receiver_id ELSE originator_id END) IS NULL THEN 1.0
           ELSE 0.0 END) AS counterparty_null
FROM {_CTR} GROUP BY rail, direction
"""

CONSISTENCY_RATES_SQL = f"""
WITH c AS (SELECT * FROM {_CT})
SELECT 'days_out_of_range' AS check, COUNT(*) FILTER (WHERE pension_days < 0 OR pension_days > 30 OR health_days < 0
  OR health_days > 30 OR fund_days < 0 OR fund_days > 30 OR risk_days < 0 OR risk_days > 30)::BIGINT AS rows,
  100.0 * COUNT(*) FILTER (WHERE pension_days < 0 OR pension_days > 30 OR health_days < 0 OR health_days > 30
  OR fund_days < 0 OR fund_days > 30 OR risk_days < 0 OR risk_days > 30) / COUNT(*) AS pct FROM c
UNION ALL SELECT 'zero_salary', COUNT(*) FILTER (WHERE base_salary = 0), 100.0 * COUNT(*) FILTER (WHERE base_salary = 0)
  / COUNT(*) FROM c
UNION ALL SELECT 'zero_health_base', COUNT(*) FILTER (WHERE health_base = 0),
  100.0 * COUNT(*) FILTER (WHERE health_base = 0) / COUNT(*) FROM c
UNION ALL SELECT 'unequal_bases',
  COUNT(*) FILTER (WHERE len(list_distinct(list_filter([pension_base, health_base, risk_base], lambda x: x IS NOT NULL))) > 1),
  100.0 * COUNT(*) FILTER (WHERE len(list_distinct(list_filter([pension_base, health_base, risk_base],
  lambda x: x IS NOT NULL))) > 1) / COUNT(*) FROM c
UNION ALL SELECT 'paid_before_month',
  COUNT(*) FILTER (WHERE regexp_matches(paid_on, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
    AND try_strptime(paid_on, '%Y-%m-%d') < try_strptime(period || '-01', '%Y-%m-%d')),
  100.0 * COUNT(*) FILTER (WHERE regexp_matches(paid_on, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
    AND try_strptime(paid_on, '%Y-%m-%d') < try_strptime(period || '-01', '%Y-%m-%d')) / COUNT(*) FROM c
UNION ALL SELECT 'health_without_pension', COUNT(*) FILTER (WHERE health_days > 0 AND pension_days = 0),
  100.0 * COUNT(*) FILTER (WHERE health_days > 0 AND pension_days = 0) / COUNT(*) FROM c
UNION ALL SELECT 'full_month', COUNT(*) FILTER (WHERE health_days = 30),
  100.0 * COUNT(*) FILTER (WHERE health_days = 30) / COUNT(*) FROM c
UNION ALL SELECT 'masked_bank', COUNT(*) FILTER (WHERE bank IS NULL OR bank = '' OR regexp_matches(bank, '^\\*+$')),
  100.0 * COUNT(*) FILTER (WHERE bank IS NULL OR bank = '' OR regexp_matches(bank, '^\\*+$')) / COUNT(*) FROM {_CP}
"""
