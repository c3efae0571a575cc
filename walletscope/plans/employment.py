"""Work seen from the employer's side: how long workers stay, and what is paid against what is declared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletscope.functions import contributors
from walletscope.functions.periods import CALENDAR_MONTH, month_index, month_index_sql, month_text
from walletscope.operators import panels
from walletscope.operators.common import attach_totals
from walletscope.sources.tables import (CLEAN_CONTRIBUTIONS_SQL, WINDOW, WINDOW_CONTRIBUTIONS_SQL, WINDOW_TRANSFERS_SQL,
                                        in_window, load_clean, strip_ws)

#: Contributor types of people who work for somebody.
WORKER_TYPES = (contributors.EMPLOYEE, contributors.TEACHER, contributors.APPRENTICE)
#: Pay of more than this many times the declared base counts as excess.
EXCESS = 2


# ---------------------------------------------------------------------------
# Employment spells
# ---------------------------------------------------------------------------

def spells(contributions: DataFrame) -> DataFrame:
    """One row per unbroken run of months that a person works for one employer, and what came after it.

    ``outcome`` is ``open`` when the run reaches the latest month of all; otherwise the person's next month of work
    decides: none is ``left``, one with the same employer ``returned``, any other ``moved``. ``gap`` counts the months
    without work in between. Repeated rows of a month count once; months that no calendar has are ignored.
    """
    months = (contributions.where(F.col("period").rlike(CALENDAR_MONTH) & F.col("employer_id").isNotNull()
                                  & contributors.contributor_type().isin(*WORKER_TYPES))
              .select("person_id", strip_ws(F.col("employer_id")).alias("employer_id"), month_index(F.col("period")).alias("m"))
              .distinct())
    # windows hold at most one row per calendar month
    job = Window.partitionBy("person_id", "employer_id")
    runs = (months.withColumn("run", F.col("m") - F.row_number().over(job.orderBy("m")))
            .groupBy("person_id", "employer_id", "run").agg(F.min("m").alias("first"), F.max("m").alias("last"))
            .withColumn("again", F.lead("first").over(job.orderBy("first"))))
    worked = months.select("person_id", "m").distinct()
    following = worked.select("person_id", F.col("m").alias("last"),
                              F.lead("m").over(Window.partitionBy("person_id").orderBy("m")).alias("next"))
    found = attach_totals(runs.join(following, ["person_id", "last"]), months.agg(F.max("m").alias("latest")))
    outcome = (F.when(F.col("last") == F.col("latest"), "open").when(F.col("next").isNull(), "left")
               .when(F.col("next") == F.col("again"), "returned").otherwise("moved"))
    return found.select("person_id", "employer_id", month_text(F.col("first")).alias("first_period"),
                        month_text(F.col("last")).alias("last_period"), (F.col("last") - F.col("first") + 1).alias("months"),
                        outcome.alias("outcome"), (F.col("next") - F.col("last") - 1).alias("gap"))


def employment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long workers stay with each employer, who returns and who moves on, over all history."""
    return spells(load_clean(spark, data_dir, "contributions"))


# ---------------------------------------------------------------------------
# Pay against declared bases
# ---------------------------------------------------------------------------

def pay_gap(contributions: DataFrame, transfers: DataFrame, window: tuple[str, str] = WINDOW) -> DataFrame:
    """One row per employer that paid somebody in the window: person-months paid, undeclared and paid in excess.

    ``contributions`` covers all history, since whoever declared a worker at any time is an employer. Transfers between
    own accounts and those sent by the person are no pay. Both sides are summed per person, employer and month before
    they meet, so a busy account adds no more rows than it has payees.
    """
    employer = strip_ws(F.col("employer_id")).alias("employer_id")
    employers = contributions.where(F.col("employer_id").isNotNull()).select(employer).distinct()
    key = ["employer_id", "person_id", "period"]
    paid = (in_window(transfers, *window).where(~panels.is_own_account() & ~panels.is_sent())
            .groupBy(strip_ws(F.col("originator_id")).alias("employer_id"), "person_id", "period")
            .agg(F.sum("amount").alias("paid")).where("paid > 0").join(employers, "employer_id", "left_semi"))
    declared = in_window(contributions, *window).where(F.col("employer_id").isNotNull()).groupBy(
        employer, "person_id", "period").agg(F.max("health_base").cast("long").alias("declared"))
    months = paid.join(declared, key, "left").na.fill(0, ["declared"])
    workers = months.groupBy("employer_id", "person_id").agg(
        F.count(F.lit(1)).alias("paid_months"), F.count_if(F.col("declared") == 0).alias("undeclared"),
        F.count_if((F.col("declared") > 0) & (F.col("paid") > EXCESS * F.col("declared"))).alias("excess"),
        F.sum("paid").alias("paid"), F.sum("declared").alias("declared"))
    return workers.groupBy("employer_id").agg(
        F.count(F.lit(1)).alias("workers"), *[F.sum(c).alias(c) for c in ("paid_months", "undeclared", "excess", "paid", "declared")])


def payroll_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employers' payments to workers against the bases they declare, a sign of undeclared work and bases set too low."""
    return pay_gap(load_clean(spark, data_dir, "contributions"), load_clean(spark, data_dir, "transfers"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_TRIMMED = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"
_TEXT = "lpad(({0} // 12)::VARCHAR, 4, '0') || '-' || lpad(({0} % 12 + 1)::VARCHAR, 2, '0')"

EMPLOYMENT_SPELLS_SQL = f"""
WITH w AS (
  SELECT DISTINCT person_id, {_TRIMMED.format('employer_id')} AS employer_id, {month_index_sql('period')} AS m
  FROM {CLEAN_CONTRIBUTIONS_SQL}
  WHERE regexp_matches(period, '{CALENDAR_MONTH}') AND employer_id IS NOT NULL
    AND {contributors.CONTRIBUTOR_TYPE_SQL} IN ('Empleado', 'Magisterio', 'Aprendiz')),
s AS (SELECT a.person_id, a.employer_id, a.m AS first,
        (SELECT min(z.m) FROM w z WHERE z.person_id = a.person_id AND z.employer_id = a.employer_id AND z.m >= a.m
           AND NOT EXISTS (SELECT 1 FROM w y WHERE y.person_id = z.person_id AND y.employer_id = z.employer_id AND y.m = z.m + 1)) AS last
      FROM w a ANTI JOIN w b ON b.person_id = a.person_id AND b.employer_id = a.employer_id AND b.m = a.m - 1),
n AS (SELECT s.person_id, s.employer_id, s.first, s.last, min(w.m) AS next
      FROM s LEFT JOIN w ON w.person_id = s.person_id AND w.m > s.last GROUP BY ALL)
SELECT n.person_id, n.employer_id, {_TEXT.format('first')} AS first_period, {_TEXT.format('last')} AS last_period,
  last - first + 1 AS months,
  CASE WHEN last = (SELECT max(m) FROM w) THEN 'open' WHEN next IS NULL THEN 'left' WHEN w.m IS NOT NULL THEN 'returned'
       ELSE 'moved' END AS outcome, next - last - 1 AS gap
FROM n LEFT JOIN w ON w.person_id = n.person_id AND w.employer_id = n.employer_id AND w.m = n.next
"""

PAYROLL_GAP_SQL = f"""
WITH p AS (
  SELECT {_TRIMMED.format('originator_id')} AS employer_id, person_id, period, sum(coalesce(amount, 0)) AS paid
  FROM {WINDOW_TRANSFERS_SQL} WHERE coalesce(direction, '') <> 'ENVIADO' AND coalesce(own_account, '') <> 'SI'
  GROUP BY ALL HAVING sum(coalesce(amount, 0)) > 0),
d AS (SELECT {_TRIMMED.format('employer_id')} AS employer_id, person_id, period, max(health_base) AS declared
      FROM {WINDOW_CONTRIBUTIONS_SQL} GROUP BY ALL)
SELECT employer_id, count(DISTINCT person_id) AS workers, count(*) AS paid_months,
  count(*) FILTER (coalesce(declared, 0) = 0) AS undeclared, count(*) FILTER (declared > 0 AND paid > 2 * declared) AS excess,
  sum(paid)::DOUBLE AS paid, sum(coalesce(declared, 0))::BIGINT AS declared
FROM p LEFT JOIN d USING (employer_id, person_id, period)
WHERE employer_id IN (SELECT {_TRIMMED.format('employer_id')} FROM {CLEAN_CONTRIBUTIONS_SQL} WHERE employer_id IS NOT NULL)
GROUP BY employer_id
"""
