"""Row-level rules on contribution rows: contributor type and pension markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PENSIONER, TEACHER, APPRENTICE, INDEPENDENT, EMPLOYEE, OTHER = (
    "Pensionado", "Magisterio", "Aprendiz", "Independiente", "Empleado", "Otro")
CONTRIBUTOR_TYPES = [PENSIONER, TEACHER, APPRENTICE, INDEPENDENT, EMPLOYEE, OTHER]


def _up(name: str) -> Column:
    return F.upper(F.coalesce(F.col(name), F.lit("")))


def pension_relation() -> Column:
    return _up("relation").contains("PENSIONADO")


def pension_filing() -> Column:
    return _up("filing_type") == "P"


def pension_payer() -> Column:
    return _up("employer_type").contains("PENSIONES")


def is_pension_row() -> Column:
    """A row paid as a pension: by relation, filing type P or a pension payer (null is false)."""
    return pension_relation() | pension_filing() | pension_payer()


def contributor_type() -> Column:
    """Contributor type of a row, highest-priority rule first.

    Relation, payer type and filing type are upper-cased, not trimmed, with
    null read as empty.
    """
    r, t, f = _up("relation"), _up("employer_type"), _up("filing_type")
    return (F.when(is_pension_row(), PENSIONER)
             .when(r.contains("MAGISTERIO") | t.contains("MAGISTERIO"), TEACHER)
             .when(r.contains("APRENDIC"), APPRENTICE)
             .when(r.startswith("INDEPENDIENTE") | (t == "INDEPENDIENTE") | f.isin("I", "Y"), INDEPENDENT)
             .when((r == "DEPENDIENTE") | (t == "EMPLEADOR") | (f == "E"), EMPLOYEE)
             .otherwise(OTHER))


CONTRIBUTOR_TYPE_SQL = """(CASE
  WHEN contains(upper(coalesce(relation, '')), 'PENSIONADO') OR upper(coalesce(filing_type, '')) = 'P'
       OR contains(upper(coalesce(employer_type, '')), 'PENSIONES') THEN 'Pensionado'
  WHEN contains(upper(coalesce(relation, '')), 'MAGISTERIO')
       OR contains(upper(coalesce(employer_type, '')), 'MAGISTERIO') THEN 'Magisterio'
  WHEN contains(upper(coalesce(relation, '')), 'APRENDIC') THEN 'Aprendiz'
  WHEN starts_with(upper(coalesce(relation, '')), 'INDEPENDIENTE')
       OR upper(coalesce(employer_type, '')) = 'INDEPENDIENTE'
       OR upper(coalesce(filing_type, '')) IN ('I', 'Y') THEN 'Independiente'
  WHEN upper(coalesce(relation, '')) = 'DEPENDIENTE' OR upper(coalesce(employer_type, '')) = 'EMPLEADOR'
       OR upper(coalesce(filing_type, '')) = 'E' THEN 'Empleado'
  ELSE 'Otro' END)"""

PENSION_ROW_SQL = """(contains(upper(coalesce(relation, '')), 'PENSIONADO') OR upper(coalesce(filing_type, '')) = 'P'
       OR contains(upper(coalesce(employer_type, '')), 'PENSIONES'))"""
