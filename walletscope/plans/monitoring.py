"""Monthly monitoring: money that returns to its sender, and persons whose income or work changes.

Alerts compare calendar months: a month without rows counts as 0. Each person-month is sent on to the months that look
back at it, so one aggregation by person and month gives all comparisons, whatever the gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.functions.periods import CALENDAR_MONTH, month_index, month_index_sql, month_text
from walletscope.operators import cycles, panels
from walletscope.operators.common import union_all
from walletscope.plans.exploration import events_of
from walletscope.sources.tables import (CLEAN_CONTRIBUTIONS_SQL, CLEAN_TRANSFERS_SQL, WINDOW, WINDOW_TRANSFERS_SQL,
                                        load_clean, strip_ws)

ALERT_MONTHS = ("2025-04", "2026-06")
LOOK_BACK = 3


# ---------------------------------------------------------------------------
# Money that returns
# ---------------------------------------------------------------------------

def transfer_links(transfers: DataFrame) -> DataFrame:
    """(period, origin, target, amount) of money moved between two accounts in a month.

    Both ends may report a transfer, so a link's amount is the greater of what either side reports.
    """
    rows = transfers.where(~panels.is_own_account()).select(
        "period", strip_ws(F.col("originator_id")).alias("origin"), strip_ws(F.col("receiver_id")).alias("target"),
        panels.is_sent().alias("sent"), F.coalesce("amount", F.lit(0.0)).alias("amount")).where("origin <> target")
    sums = rows.groupBy("period", "origin", "target").agg(
        F.sum(F.when(F.col("sent"), F.col("amount")).otherwise(0.0)).alias("s"),
        F.sum(F.when(F.col("sent"), 0.0).otherwise(F.col("amount"))).alias("r"))
    return sums.select("period", "origin", "target", F.greatest("s", "r").alias("amount")).where("amount > 0")


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of two or three accounts through which money came back within a month, for review."""
    return cycles.rings(transfer_links(load_clean(spark, data_dir, "transfers", WINDOW)), "period")


# ---------------------------------------------------------------------------
# Alerts
# ---------------------------------------------------------------------------

def compared_months(amounts: DataFrame) -> DataFrame:
    """(person_id, period, before, now) where each of the three calendar months before had a positive ``amount``.

    ``amounts`` has one row per person and month. ``before`` is the mean of those three months.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(LOOK_BACK))).alias("ahead")
    sent = amounts.where("amount > 0").select("person_id", month_index(F.col("period")).alias("m"), "amount", ahead)
    earlier = F.col("ahead") > 0
    seen = sent.groupBy("person_id", (F.col("m") + F.col("ahead")).alias("m")).agg(
        F.count_if(earlier).alias("n"), F.sum(F.when(earlier, F.col("amount"))).alias("total"),
        F.coalesce(F.max(F.when(~earlier, F.col("amount"))), F.lit(0.0)).alias("now"))
    return seen.where(F.col("n") == LOOK_BACK).select(
        "person_id", month_text(F.col("m")).alias("period"), (F.col("total") / LOOK_BACK).alias("before"), "now")


def alerts(contributions: DataFrame, transfers: DataFrame, months: tuple[str, str] = ALERT_MONTHS) -> DataFrame:
    """One row per person, month and alert; ``before`` and ``now`` are null for alerts that no amount raises."""
    calendar = lambda df: df.where(F.col("period").rlike(CALENDAR_MONTH))
    declared = compared_months(calendar(contributions).groupBy("person_id", "period").agg(
        F.max("health_base").cast("double").alias("amount")))
    received = compared_months(calendar(transfers).where(~panels.is_own_account() & ~panels.is_sent())
                               .groupBy("person_id", "period").agg(F.sum("amount").alias("amount")))

    def moved(rows: DataFrame, alert: str, colour: str, when: Column) -> DataFrame:
        return rows.where(when).select("person_id", "period", F.lit(alert).alias("alert"), F.lit(colour).alias("colour"),
                                       "before", "now")

    events = calendar(contributions).select("person_id", "period", F.explode(events_of(F.col("labour_events"))).alias("e"))
    at = lambda name: F.when(F.col("e") == name, F.col("period"))
    # at most one entry per month and person
    per = events.where(F.col("e").isin("Retiro", "Ingreso", "Aporte voluntario")).groupBy("person_id").agg(
        F.collect_set(at("Retiro")).alias("left"), F.max(at("Ingreso")).alias("joined"),
        F.collect_set(at("Aporte voluntario")).alias("gave"))
    none = F.lit(None).cast("double")
    for_good = F.filter("left", lambda t: F.coalesce(F.col("joined") < t, F.lit(True)))
    changes = [per.select("person_id", F.explode(when).alias("period"), F.lit(alert).alias("alert"),
                          F.lit(colour).alias("colour"), none.alias("before"), none.alias("now"))
               for alert, colour, when in (("exit", "red", for_good), ("voluntary", "green", F.col("gave")))]
    fell, rose = F.col("now") < F.col("before") / 2, F.col("now") > 1.5 * F.col("before")
    return union_all([moved(declared, "income_drop", "red", fell), moved(received, "inflow_drop", "red", fell),
                      moved(declared, "income_rise", "green", rose), *changes]).where(F.col("period").between(*months))


def monthly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Red alerts for falling income, falling inflows and leaving work; green ones for rises and voluntary payments."""
    return alerts(load_clean(spark, data_dir, "contributions"), load_clean(spark, data_dir, "transfers"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

ROUND_TRIPS_SQL = f"""
WITH l AS (
  SELECT period, o, r, greatest(sum(CASE WHEN direction = 'ENVIADO' THEN coalesce(amount, 0) ELSE 0 END),
                                sum(CASE WHEN direction = 'ENVIADO' THEN 0 ELSE coalesce(amount, 0) END)) AS amount
  FROM (SELECT *, trim(originator_id) AS o, trim(receiver_id) AS r FROM {WINDOW_TRANSFERS_SQL})
  WHERE coalesce(own_account, '') <> 'SI' AND o <> r GROUP BY 1, 2, 3)
SELECT x.period, x.o AS a, x.r AS b, NULL::VARCHAR AS c, least(x.amount, y.amount) AS amount
FROM l x JOIN l y ON x.period = y.period AND x.r = y.o AND y.r = x.o
WHERE x.o < x.r AND x.amount > 0 AND y.amount > 0
UNION ALL
SELECT x.period, x.o, x.r, y.r, least(x.amount, y.amount, z.amount)
FROM l x JOIN l y ON x.period = y.period AND x.r = y.o JOIN l z ON z.period = y.period AND z.o = y.r AND z.r = x.o
WHERE x.o < x.r AND x.o < y.r AND x.amount > 0 AND y.amount > 0 AND z.amount > 0
"""

_MONTH = "regexp_matches(period, '^[0-9]{4}-(0[1-9]|1[0-2])$')"

MONTHLY_ALERTS_SQL = f"""
WITH t AS (SELECT DISTINCT period, {month_index_sql('period')} AS m
           FROM (SELECT strftime(d, '%Y-%m') AS period FROM range(DATE '2025-04-01', DATE '2026-07-01', INTERVAL 1 MONTH) x(d))),
c AS (SELECT * FROM {CLEAN_CONTRIBUTIONS_SQL} WHERE {_MONTH}),
amounts AS (
  SELECT 'income' AS kind, person_id, {month_index_sql('period')} AS m, coalesce(max(health_base), 0)::DOUBLE AS v
  FROM c GROUP BY ALL
  UNION ALL
  SELECT 'inflow', person_id, {month_index_sql('period')}, coalesce(sum(amount), 0) FROM {CLEAN_TRANSFERS_SQL}
  WHERE {_MONTH} AND coalesce(direction, '') <> 'ENVIADO' AND coalesce(own_account, '') <> 'SI' GROUP BY ALL),
compared AS (
  SELECT kind, p.person_id, period, (a.v + b.v + d.v) / 3 AS before, coalesce(n.v, 0) AS now
  FROM (SELECT DISTINCT kind, person_id FROM amounts) p CROSS JOIN t
  JOIN amounts a USING (kind, person_id) JOIN amounts b USING (kind, person_id) JOIN amounts d USING (kind, person_id)
  LEFT JOIN amounts n ON n.kind = p.kind AND n.person_id = p.person_id AND n.m = t.m
  WHERE a.m = t.m - 1 AND b.m = t.m - 2 AND d.m = t.m - 3 AND a.v > 0 AND b.v > 0 AND d.v > 0),
e AS (SELECT DISTINCT person_id, period, trim(unnest(string_split(regexp_replace(labour_events, ',\\s*(\\p{{Lu}})', '|\\1', 'g'),
                                                                 '|'))) AS event FROM c)
SELECT person_id, period, kind || '_drop' AS alert, 'red' AS colour, before, now FROM compared WHERE now < before / 2
UNION ALL SELECT person_id, period, 'income_rise', 'green', before, now FROM compared
WHERE kind = 'income' AND now > 1.5 * before
UNION ALL SELECT person_id, period, 'exit', 'red', NULL, NULL FROM e SEMI JOIN t USING (period) WHERE event = 'Retiro'
  AND NOT EXISTS (SELECT 1 FROM e i WHERE i.event = 'Ingreso' AND i.person_id = e.person_id AND i.period >= e.period)
UNION ALL SELECT person_id, period, 'voluntary', 'green', NULL, NULL FROM e SEMI JOIN t USING (period)
WHERE event = 'Aporte voluntario'
"""
