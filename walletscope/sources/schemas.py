"""Fixed schemas of the three extracts, with a role per column.

Roles drive validation: ``amount`` and ``count`` columns must not be negative,
``identity`` and ``period`` columns carry the person and the month, and
``aggregate`` columns (per-person or per-month figures repeated on every
detail row) are never summed or checked.
"""

from __future__ import annotations

from pyspark.sql import types as T

IDENTITY, PERIOD, AMOUNT, COUNT, CATEGORY, TEXT, AGGREGATE = (
    "identity", "period", "amount", "count", "category", "text", "aggregate")

S, L, D = "string", "long", "double"

# (column, type, role) in the order the extract delivers them.
CONTRIBUTIONS = [
    ("name", S, IDENTITY), ("doc_type", S, IDENTITY), ("doc_id", S, IDENTITY),
    ("avg_base_salary", L, AGGREGATE), ("avg_pension_base", L, AGGREGATE),
    ("avg_health_base", L, AGGREGATE), ("avg_fund_base", L, AGGREGATE),
    ("avg_risk_base", L, AGGREGATE),
    ("employer_name", S, TEXT), ("employer_doc_type", S, IDENTITY), ("employer_id", S, IDENTITY),
    ("activity_code", L, CATEGORY), ("activity", S, CATEGORY), ("employer_class", S, CATEGORY),
    ("employer_type", S, CATEGORY), ("paid_on", S, TEXT), ("period_raw", S, PERIOD),
    ("employer_label", S, TEXT), ("filing_type", S, CATEGORY), ("relation", S, CATEGORY),
    ("base_salary", L, AMOUNT), ("salary_type", S, CATEGORY), ("labour_events", S, TEXT),
    ("pension_base", L, AMOUNT), ("pension_days", L, COUNT),
    ("health_base", L, AMOUNT), ("health_days", L, COUNT),
    ("fund_base", L, AMOUNT), ("fund_days", L, COUNT),
    ("risk_base", L, AMOUNT), ("risk_days", L, COUNT),
]

TRANSFERS = [
    ("name", S, IDENTITY), ("doc_type", S, IDENTITY), ("doc_id", S, IDENTITY),
    ("avg_batch_received", L, AGGREGATE), ("avg_instant_received", L, AGGREGATE),
    ("avg_batch_sent", L, AGGREGATE), ("avg_instant_sent", L, AGGREGATE),
    ("period_raw", S, PERIOD),
    ("month_received_total", D, AGGREGATE), ("month_received_count", L, AGGREGATE),
    ("month_received_avg", D, AGGREGATE), ("month_sent_total", D, AGGREGATE),
    ("month_sent_count", L, AGGREGATE), ("month_sent_avg", D, AGGREGATE),
    ("rail", S, CATEGORY), ("direction", S, CATEGORY), ("account_type", S, CATEGORY),
    ("origin_bank", S, CATEGORY), ("originator_id", S, IDENTITY), ("originator_name", S, TEXT),
    ("destination_bank", S, CATEGORY), ("receiver_id", S, IDENTITY), ("receiver_name", S, TEXT),
    ("own_account", S, CATEGORY), ("n_transfers", L, COUNT), ("amount", D, AMOUNT),
]

PAYMENTS = [
    ("name", S, IDENTITY), ("doc_type", S, IDENTITY), ("doc_id", S, IDENTITY),
    ("avg_payments", L, AGGREGATE), ("period_raw", S, PERIOD),
    ("month_total", D, AGGREGATE), ("month_count", L, AGGREGATE), ("month_avg", D, AGGREGATE),
    ("bank", S, CATEGORY), ("merchant", S, CATEGORY),
    ("n_payments", L, COUNT), ("amount", D, AMOUNT),
]

SOURCES = {"contributions": CONTRIBUTIONS, "transfers": TRANSFERS, "payments": PAYMENTS}
SOURCE_ORDER = ("contributions", "transfers", "payments")

_TYPES = {S: T.StringType(), L: T.LongType(), D: T.DoubleType()}


def columns(source: str) -> list[str]:
    return [c for c, _, _ in SOURCES[source]]


def struct(source: str) -> T.StructType:
    """The source's StructType; each field's metadata carries its role."""
    return T.StructType([T.StructField(c, _TYPES[t], True, {"role": r})
                         for c, t, r in SOURCES[source]])


def nonnegative_columns(source: str) -> list[str]:
    """Columns whose role says they may not be negative."""
    return [c for c, _, r in SOURCES[source] if r in (AMOUNT, COUNT)]


def numeric_columns(source: str) -> list[str]:
    return [c for c, t, _ in SOURCES[source] if t in (L, D)]


def type_name(source: str, column: str) -> str:
    for c, t, _ in SOURCES[source]:
        if c == column:
            return {S: "string", L: "bigint", D: "double"}[t]
    raise KeyError(column)
