"""Exploratory reports: overlaps, crosstabs, category mix, top merchants, labour events.

Every report is a grouped aggregate whose result is small (categories,
regions, event names); the detail rows are only scanned and partially
aggregated. Where a report ranks, it ranks the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletscope.functions import contributors, taxonomy
from walletscope.functions.taxonomy import _sql_quote as q
from walletscope.operators import panels
from walletscope.operators.common import attach_totals, stack, union_all
from walletscope.sources import outputs
from walletscope.sources.tables import (CLEAN_CONTRIBUTIONS_SQL, CLEAN_PAYMENTS_SQL, PERIOD_PATTERN, WINDOW,
                                        WINDOW_CONTRIBUTIONS_SQL, WINDOW_PAYMENTS_SQL, check_month, load_clean,
                                        read_table, strip_ws)

SOURCES = ("contributions", "transfers", "payments")


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons in each exclusive combination of the three sources (a bit per source, OR-ed per person)."""
    keys = union_all([read_table(spark, data_dir, s).where(F.col("doc_id").isNotNull())
                      .select(strip_ws(F.col("doc_id")).alias("person_id"), F.lit(1 << i).alias("bit"))
                      for i, s in enumerate(SOURCES)])
    masks = keys.groupBy("person_id").agg(F.bit_or("bit").alias("mask")).groupBy("mask").agg(
        F.count(F.lit(1)).alias("persons"))
    regions = keys.sparkSession.createDataFrame(
        [(m, "+".join(s for i, s in enumerate(SOURCES) if m & (1 << i))) for m in range(1, 8)], "mask int, region string")
    counted = regions.join(masks, "mask", "left").select("region", F.coalesce("persons", F.lit(0)).alias("persons"))
    totals = masks.agg(F.sum("persons").alias("_union"))
    return attach_totals(counted, totals).select(
        "region", F.col("persons").cast("long"), F.try_divide(F.lit(100.0) * F.col("persons"), F.col("_union"))
        .alias("pct"))


def type_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributor type by employer type with row margins and a grand total (a rollup)."""
    c = load_clean(spark, data_dir, "contributions", WINDOW).select(
        contributors.contributor_type().alias("contributor_type"), "employer_type")
    cube = c.rollup("contributor_type", "employer_type").agg(
        F.count(F.lit(1)).alias("rows"), F.grouping("employer_type").alias("_ge"),
        F.grouping("contributor_type").alias("_gc"))
    by_type = Window.partitionBy("contributor_type", "_gc")
    type_rows = F.sum(F.when(F.col("_ge") == 1, F.col("rows"))).over(by_type)
    return cube.select("contributor_type", "employer_type", (F.col("_ge") == 1).alias("is_margin"),
                       F.col("rows").cast("long"), (F.lit(100.0) * F.col("rows") / type_rows).alias("row_pct"))


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panels.with_category(load_clean(spark, data_dir, "payments", WINDOW))
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    per = p.groupBy("category").agg(F.sum(amount).alias("amount"), F.count(F.lit(1)).alias("rows"),
                                    F.coalesce(F.sum("n_payments"), F.lit(0)).cast("long").alias("payments"),
                                    F.count_distinct("person_id").alias("persons"))
    totals = per.agg(F.sum("amount").alias("_t"),
                     F.sum(F.when(F.col("category") != taxonomy.UNCLASSIFIED, F.col("amount"))).alias("_c"))
    return attach_totals(per, totals).select(
        "category", "amount", "rows", "payments", "persons",
        F.try_divide(F.lit(100.0) * F.col("amount"), F.col("_t")).alias("pct_amount"),
        F.try_divide(F.lit(100.0) * F.coalesce(F.col("_c"), F.lit(0.0)), F.col("_t")).alias("coverage"))


def top_merchants(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` merchants with most rows and with most spend (a distributed top-k per ranking)."""
    p = load_clean(spark, data_dir, "payments", WINDOW)
    per = p.groupBy("merchant").agg(F.count(F.lit(1)).alias("rows"),
                                    F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("amount"))
    totals = per.agg(F.sum("rows").alias("_all"))
    out = []
    for name, measure in (("rows", "rows"), ("amount", "amount")):
        top = per.orderBy(F.col(measure).desc(), F.col("merchant").asc_nulls_last()).limit(n)
        w = Window.orderBy(F.col(measure).desc(), F.col("merchant").asc_nulls_last())
        out.append(top.select(F.lit(name).alias("ranking"), F.row_number().over(w).alias("position"),
                              "merchant", "rows", "amount"))
    return attach_totals(union_all(out), totals).select(
        "ranking", F.col("position").cast("int"), "merchant", F.col("rows").cast("long"), "amount",
        (F.lit(100.0) * F.col("rows") / F.col("_all")).alias("pct_rows"))


EVENT_SPLIT = r",(?=\s*\p{Lu})"  # a comma before a capital starts a new event; before lower case it is part of one


def events_of(col: Column) -> Column:
    """Array of the labour events packed in ``col`` (trimmed, empties dropped, null gives none)."""
    parts = F.transform(F.split(F.coalesce(col, F.lit("")), EVENT_SPLIT),
                        lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.filter(parts, lambda x: x != "")


def labour_events(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_clean(spark, data_dir, "contributions")
    ev = c.select("person_id", F.explode(events_of(F.col("labour_events"))).alias("event"))
    return ev.groupBy("event").agg(F.count(F.lit(1)).alias("occurrences"),
                                   F.count_distinct("person_id").alias("persons"))


def event_flags(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """One 0/1 flag per person for each of the ``top`` most frequent labour events."""
    c = load_clean(spark, data_dir, "contributions")
    ev = c.select("person_id", F.explode(events_of(F.col("labour_events"))).alias("event"))
    # the chosen event names: at most ``top`` strings
    names = [r["event"] for r in ev.groupBy("event").count()
             .orderBy(F.col("count").desc(), F.col("event").asc()).limit(top).collect()]
    per = ev.where(F.col("event").isin(names)).groupBy("person_id").agg(F.collect_set("event").alias("_have"))
    persons = c.select("person_id").distinct().join(per, "person_id", "left")
    flags = F.map_from_arrays(F.array(*[F.lit(x) for x in names]) if names else F.array().cast("array<string>"),
                              F.array(*[F.coalesce(F.array_contains("_have", x), F.lit(False)).cast("int")
                                        for x in names]) if names else F.array().cast("array<int>"))
    return persons.select("person_id", flags.alias("event_flags"))


PENSION_MARKERS = [("relation", contributors.pension_relation), ("filing_type", contributors.pension_filing),
                   ("employer_type", contributors.pension_payer), ("any", contributors.is_pension_row)]


def pension_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    c = load_clean(spark, data_dir, "contributions")
    long = stack(c, [(m, f()) for m, f in PENSION_MARKERS], "marker", "hit", keep=["person_id"])
    return long.groupBy("marker").agg(F.count_if("hit").cast("long").alias("rows"),
                                      F.count_distinct(F.when(F.col("hit"), F.col("person_id"))).alias("persons"))


def usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows fit for modelling: key, period and a non-negative amount present; duplicates kept.

    How many rows were dropped, by reason, goes to the notes of a run record.
    """
    notes = [f"{r['reason']}: {r['count']} rows dropped" for r in usable_rows_notes(spark, data_dir).collect()]
    outputs.record_run(spark, outputs.output_root(spark), "usable_rows", outputs.new_run_id(), "preparation", {}, notes=notes)
    p = read_table(spark, data_dir, "payments")
    pid = strip_ws(F.col("doc_id"))
    keep = (pid.isNotNull() & F.coalesce(F.col("period_raw").rlike(PERIOD_PATTERN), F.lit(False))
            & F.col("amount").isNotNull() & (F.col("amount") >= 0))
    return p.where(keep).select(pid.alias("person_id"), F.substring("period_raw", 1, 7).alias("period"),
                                "merchant", "n_payments", "amount")


def usable_rows_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dropped per reason (the first failing reason counts)."""
    p = read_table(spark, data_dir, "payments")
    reason = (F.when(strip_ws(F.col("doc_id")).isNull(), "no_key")
              .when(~F.coalesce(F.col("period_raw").rlike(PERIOD_PATTERN), F.lit(False)), "no_period")
              .when(F.col("amount").isNull(), "no_amount").when(F.col("amount") < 0, "negative_amount"))
    return p.where(reason.isNotNull()).groupBy(reason.alias("reason")).count()


def scan_curated(spark: SparkSession, data_dir: str, start: str = WINDOW[0], end: str = WINDOW[1]) -> DataFrame:
    """Transfers rows in the inclusive month window with person and period added; duplicates kept."""
    check_month(start)
    check_month(end)
    t = read_table(spark, data_dir, "transfers").where(F.col("period_raw").isNotNull())
    period = F.substring("period_raw", 1, 7)
    return t.where((period >= start) & (period <= end)).select(
        strip_ws(F.col("doc_id")).alias("person_id"), period.alias("period"), "direction", "rail", "own_account",
        "n_transfers", "amount")


LABEL_MONTHS = 4


def label_window_split(spark: SparkSession, data_dir: str, label_months: int = LABEL_MONTHS) -> DataFrame:
    p = load_clean(spark, data_dir, "payments")
    months = p.groupBy("period").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("person_id").alias("persons"))
    cut = label_cutoff(p, label_months)
    return months.select("period", F.when(F.col("period") >= F.lit(cut), "label").otherwise("history").alias("role"),
                         "rows", "persons")


def label_cutoff(clean_payments: DataFrame, label_months: int = LABEL_MONTHS) -> str:
    """First month of the label window: the ``label_months``-th latest observed month.

    The distinct months (a few dozen at most, whatever the data size) are the
    only thing brought to the driver. Fails with too few months.
    """
    months = [r["period"] for r in clean_payments.select("period").distinct()
              .orderBy(F.col("period").desc()).limit(label_months + 1).collect()]
    if len(months) <= label_months:
        raise ValueError(f"need more than {label_months} observed months, found {len(months)}")
    return months[label_months - 1]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_PID = "regexp_replace(doc_id, '^\\s+|\\s+$', '', 'g')"

SOURCE_OVERLAP_SQL = f"""
WITH k AS (SELECT {_PID} AS p, 1 AS b FROM contributions WHERE doc_id IS NOT NULL
           UNION ALL SELECT {_PID}, 2 FROM transfers WHERE doc_id IS NOT NULL
           UNION ALL SELECT {_PID}, 4 FROM payments WHERE doc_id IS NOT NULL),
m AS (SELECT p, bit_or(b) AS mask FROM k GROUP BY p),
r AS (SELECT * FROM (VALUES (1, 'contributions'), (2, 'transfers'), (3, 'contributions+transfers'), (4, 'payments'),
      (5, 'contributions+payments'), (6, 'transfers+payments'), (7, 'contributions+transfers+payments')) v(mask, region))
SELECT region, COUNT(m.p)::BIGINT AS persons, 100.0 * COUNT(m.p) / (SELECT COUNT(*) FROM m) AS pct
FROM r LEFT JOIN m USING (mask) GROUP BY region
"""

TYPE_CROSSTAB_SQL = f"""
WITH c AS (SELECT {contributors.CONTRIBUTOR_TYPE_SQL} AS contributor_type, employer_type
           FROM {WINDOW_CONTRIBUTIONS_SQL}),
cells AS (SELECT contributor_type, employer_type, false AS is_margin, COUNT(*)::BIGINT AS rows FROM c GROUP BY 1, 2
          UNION ALL SELECT contributor_type, NULL, true, COUNT(*) FROM c GROUP BY 1
          UNION ALL SELECT NULL, NULL, true, COUNT(*) FROM c),
tot AS (SELECT contributor_type, COUNT(*) AS n FROM c GROUP BY 1)
SELECT cells.contributor_type, employer_type, is_margin, rows,
  100.0 * rows / coalesce(tot.n, (SELECT COUNT(*) FROM c)) AS row_pct
FROM cells LEFT JOIN tot ON cells.contributor_type = tot.contributor_type
"""

_CATEGORY = taxonomy.keyword_category_sql("merchant")

CATEGORY_MIX_SQL = f"""
WITH p AS (SELECT *, {_CATEGORY} AS category FROM {WINDOW_PAYMENTS_SQL}),
g AS (SELECT category, SUM(coalesce(amount, 0))::DOUBLE AS amount, COUNT(*)::BIGINT AS rows,
        coalesce(SUM(n_payments), 0)::BIGINT AS payments, COUNT(DISTINCT person_id)::BIGINT AS persons
      FROM p GROUP BY category)
SELECT category, amount, rows, payments, persons, 100.0 * amount / (SELECT SUM(amount) FROM g) AS pct_amount,
  100.0 * coalesce((SELECT SUM(amount) FROM g WHERE category <> {q(taxonomy.UNCLASSIFIED)}), 0)
    / (SELECT SUM(amount) FROM g) AS coverage
FROM g
"""

TOP_MERCHANTS_SQL = f"""
WITH g AS (SELECT merchant, COUNT(*)::BIGINT AS rows, SUM(coalesce(amount, 0))::DOUBLE AS amount
           FROM {WINDOW_PAYMENTS_SQL} GROUP BY merchant),
r AS (SELECT 'rows' AS ranking, ROW_NUMBER() OVER (ORDER BY rows DESC, merchant ASC NULLS LAST)::INTEGER AS position,
             merchant, rows, amount FROM g
      UNION ALL SELECT 'amount', ROW_NUMBER() OVER (ORDER BY amount DESC, merchant ASC NULLS LAST)::INTEGER,
             merchant, rows, amount FROM g)
SELECT ranking, position, merchant, rows, amount, 100.0 * rows / (SELECT SUM(rows) FROM g) AS pct_rows
FROM r WHERE position <= 20
"""

_EVENTS = (f"list_filter(list_transform(string_split(regexp_replace(coalesce(labour_events, ''), ',(\\s*\\p{{Lu}})', "
           f"chr(1) || '\\1', 'g'), chr(1)), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '')")

LABOUR_EVENTS_SQL = f"""
SELECT event, COUNT(*)::BIGINT AS occurrences, COUNT(DISTINCT person_id)::BIGINT AS persons
FROM (SELECT person_id, unnest({_EVENTS}) AS event FROM {CLEAN_CONTRIBUTIONS_SQL}) GROUP BY event
"""

PENSION_MARKERS_SQL = f"""
WITH c AS (SELECT person_id, contains(upper(coalesce(relation, '')), 'PENSIONADO') AS r,
                  upper(coalesce(filing_type, '')) = 'P' AS f,
                  contains(upper(coalesce(employer_type, '')), 'PENSIONES') AS t FROM {CLEAN_CONTRIBUTIONS_SQL})
SELECT 'relation' AS marker, COUNT(*) FILTER (WHERE r)::BIGINT AS rows,
  COUNT(DISTINCT person_id) FILTER (WHERE r)::BIGINT AS persons FROM c
UNION ALL SELECT 'filing_type', COUNT(*) FILTER (WHERE f), COUNT(DISTINCT person_id) FILTER (WHERE f) FROM c
UNION ALL SELECT 'employer_type', COUNT(*) FILTER (WHERE t), COUNT(DISTINCT person_id) FILTER (WHERE t) FROM c
UNION ALL SELECT 'any', COUNT(*) FILTER (WHERE r OR f OR t), COUNT(DISTINCT person_id) FILTER (WHERE r OR f OR t)
  FROM c
"""

USABLE_ROWS_SQL = f"""
SELECT {_PID} AS person_id, substr(period_raw, 1, 7) AS period, merchant, n_payments, amount FROM payments
WHERE {_PID} IS NOT NULL AND regexp_matches(period_raw, '{PERIOD_PATTERN}') AND amount IS NOT NULL AND amount >= 0
"""

SCAN_CURATED_SQL = f"""
SELECT {_PID} AS person_id, substr(period_raw, 1, 7) AS period, direction, rail, own_account, n_transfers, amount
FROM transfers WHERE period_raw IS NOT NULL AND substr(period_raw, 1, 7) BETWEEN '{WINDOW[0]}' AND '{WINDOW[1]}'
"""

LABEL_WINDOW_SPLIT_SQL = f"""
WITH m AS (SELECT period, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT person_id)::BIGINT AS persons
           FROM {CLEAN_PAYMENTS_SQL} GROUP BY period),
r AS (SELECT period, ROW_NUMBER() OVER (ORDER BY period DESC) AS k FROM m)
SELECT m.period, CASE WHEN r.k <= {LABEL_MONTHS} THEN 'label' ELSE 'history' END AS role, rows, persons
FROM m JOIN r USING (period)
"""

EVENT_FLAGS_SQL = f"""
WITH c AS (SELECT person_id, {_EVENTS} AS evs FROM {CLEAN_CONTRIBUTIONS_SQL}),
e AS (SELECT person_id, unnest(evs) AS event FROM c),
top AS (SELECT event FROM e GROUP BY event ORDER BY COUNT(*) DESC, event ASC LIMIT 10),
persons AS (SELECT DISTINCT person_id FROM c),
have AS (SELECT DISTINCT person_id, event FROM e WHERE event IN (SELECT event FROM top)),
grid AS (SELECT p.person_id, t.event, CASE WHEN h.person_id IS NULL THEN 0 ELSE 1 END AS flag
         FROM persons p CROSS JOIN top t LEFT JOIN have h ON h.person_id = p.person_id AND h.event = t.event)
SELECT person_id, map(list(event ORDER BY event), list(flag::INTEGER ORDER BY event)) AS event_flags
FROM grid GROUP BY person_id
"""
