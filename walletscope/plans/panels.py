"""Monthly panel jobs: one row per person and month, over the default window.

Each job reads the raw extract, keeps its clean rows and aggregates them. The
``*_SQL`` constants state the same result in plain SQL over the raw tables
(DuckDB dialect); tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletscope.functions import taxonomy
from walletscope.operators import panels
from walletscope.sources.tables import (WINDOW, WINDOW_CONTRIBUTIONS_SQL, WINDOW_PAYMENTS_SQL,
                                        WINDOW_TRANSFERS_SQL, CLEAN_CONTRIBUTIONS_SQL, load_clean)


def transfers_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.transfers_panel(load_clean(spark, data_dir, "transfers", WINDOW))


def payments_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.payments_panel(load_clean(spark, data_dir, "payments", WINDOW))


def contributions_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.contributions_panel(load_clean(spark, data_dir, "contributions", WINDOW))


def multi_employer_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.multi_employer_panel(load_clean(spark, data_dir, "contributions"))


def cash_flow_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.cash_flow_panel(load_clean(spark, data_dir, "contributions", WINDOW),
                                  load_clean(spark, data_dir, "transfers", WINDOW),
                                  load_clean(spark, data_dir, "payments", WINDOW))


TRANSFERS_PANEL_SQL = f"""
SELECT person_id, period,
  SUM(CASE WHEN coalesce(own_account = 'SI', false) = false AND coalesce(direction = 'ENVIADO', false) = false
           THEN coalesce(amount, 0) ELSE 0 END)::DOUBLE AS received,
  SUM(CASE WHEN coalesce(own_account = 'SI', false) = false AND coalesce(direction = 'ENVIADO', false) = false
           THEN coalesce(n_transfers, 0) ELSE 0 END)::BIGINT AS received_n,
  SUM(CASE WHEN coalesce(own_account = 'SI', false) = false AND direction = 'ENVIADO'
           THEN coalesce(amount, 0) ELSE 0 END)::DOUBLE AS sent,
  SUM(CASE WHEN coalesce(own_account = 'SI', false) = false AND direction = 'ENVIADO'
           THEN coalesce(n_transfers, 0) ELSE 0 END)::BIGINT AS sent_n,
  SUM(CASE WHEN own_account = 'SI' THEN coalesce(amount, 0) ELSE 0 END)::DOUBLE AS own_account_total,
  SUM(CASE WHEN coalesce(own_account = 'SI', false) = false AND coalesce(direction = 'ENVIADO', false) = false
           AND rail = 'ACH' THEN coalesce(amount, 0) ELSE 0 END)::DOUBLE AS received_ach,
  SUM(CASE WHEN coalesce(own_account = 'SI', false) = false AND coalesce(direction = 'ENVIADO', false) = false
           AND rail = 'TRANSFIYA' THEN coalesce(amount, 0) ELSE 0 END)::DOUBLE AS received_instant
FROM {WINDOW_TRANSFERS_SQL} GROUP BY person_id, period
"""

_CATEGORY = taxonomy.keyword_category_sql("merchant")
_CATEGORY_SPEND = ", ".join(
    f"SUM(CASE WHEN category = {taxonomy._sql_quote(c)} THEN coalesce(amount, 0) ELSE 0 END)::DOUBLE"
    for c in taxonomy.CATEGORIES)
_CATEGORY_NAMES = ", ".join(taxonomy._sql_quote(c) for c in taxonomy.CATEGORIES)

PAYMENTS_PANEL_SQL = f"""
SELECT person_id, period, SUM(coalesce(amount, 0))::DOUBLE AS spend,
  coalesce(SUM(n_payments), 0)::BIGINT AS payments, COUNT(DISTINCT merchant)::BIGINT AS merchants,
  map([{_CATEGORY_NAMES}], [{_CATEGORY_SPEND}]) AS spend_by_category
FROM (SELECT *, {_CATEGORY} AS category FROM {WINDOW_PAYMENTS_SQL}) GROUP BY person_id, period
"""

CONTRIBUTIONS_PANEL_SQL = f"""
SELECT person_id, period, coalesce(MAX(health_base), 0)::BIGINT AS health_base,
  coalesce(MAX(pension_base), 0)::BIGINT AS pension_base, coalesce(MAX(base_salary), 0)::BIGINT AS base_salary,
  coalesce(SUM(pension_days), 0)::BIGINT AS pension_days, coalesce(SUM(health_days), 0)::BIGINT AS health_days,
  COUNT(DISTINCT employer_id)::BIGINT AS employers
FROM {WINDOW_CONTRIBUTIONS_SQL} GROUP BY person_id, period
"""

MULTI_EMPLOYER_PANEL_SQL = f"""
SELECT person_id, period, coalesce(SUM(health_base), 0)::BIGINT AS health_base,
  coalesce(SUM(pension_base), 0)::BIGINT AS pension_base, coalesce(SUM(base_salary), 0)::BIGINT AS base_salary,
  MAX(health_days)::BIGINT AS health_days, MAX(pension_days)::BIGINT AS pension_days,
  COUNT(DISTINCT employer_id)::BIGINT AS employers
FROM {CLEAN_CONTRIBUTIONS_SQL} GROUP BY person_id, period
"""

CASH_FLOW_PANEL_SQL = f"""
WITH d AS (SELECT person_id, period, coalesce(MAX(health_base), 0)::DOUBLE AS declared
           FROM {WINDOW_CONTRIBUTIONS_SQL} GROUP BY 1, 2),
t AS (SELECT person_id, period, received, sent FROM ({TRANSFERS_PANEL_SQL})),
p AS (SELECT person_id, period,
        SUM(CASE WHEN category = '{taxonomy.FINANCIAL}' THEN coalesce(amount, 0) ELSE 0 END)::DOUBLE AS financial,
        SUM(CASE WHEN category = '{taxonomy.UTILITIES}' THEN coalesce(amount, 0) ELSE 0 END)::DOUBLE AS utilities
      FROM (SELECT *, {_CATEGORY} AS category FROM {WINDOW_PAYMENTS_SQL}) GROUP BY 1, 2),
k AS (SELECT person_id, period FROM d UNION SELECT person_id, period FROM t UNION SELECT person_id, period FROM p)
SELECT k.person_id, k.period, coalesce(declared, 0) AS declared, coalesce(received, 0) AS received,
  coalesce(sent, 0) AS sent, coalesce(financial, 0) AS financial, coalesce(utilities, 0) AS utilities,
  greatest(coalesce(declared, 0), coalesce(received, 0)) AS income,
  greatest(coalesce(declared, 0), coalesce(received, 0)) - coalesce(financial, 0) - coalesce(utilities, 0)
    - coalesce(sent, 0) AS cash_flow
FROM k LEFT JOIN d USING (person_id, period) LEFT JOIN t USING (person_id, period)
  LEFT JOIN p USING (person_id, period)
"""
