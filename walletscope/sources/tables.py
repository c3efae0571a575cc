"""Reading the extracts and the shared "clean rows" step.

Every analytic job starts from the same clean view of a source: rows that are
exact duplicates of another row are kept once, the person's id must be present,
the contributed month must start with ``YYYY-MM``, and amount and count columns
may not be negative (null passes). The person key is the id with surrounding
white space removed, and the month is the first seven characters of the raw
period.

At scale the curation job (``sources.curate``) performs this once and writes
the result partitioned by month. Jobs given the folder of the curated table
read it as it is.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.session import path_exists
from walletscope.sources import schemas

PERIOD_PATTERN = r"^[0-9]{4}-[0-9]{2}"
WINDOW = ("2025-01", "2026-06")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def curated_path(output: str, source: str) -> str:
    return os.path.join(output, f"source={source}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir``; the three extracts get their fixed schema.

    ``data_dir`` may also be the output of a curation. Its tables have the column ``period``, by which they are
    partitioned, besides those of the extract.
    """
    path = table_path(data_dir, name)
    if name not in schemas.SOURCES:
        return spark.read.parquet(path)
    if path_exists(spark, curated_path(data_dir, name)):
        return spark.read.schema(schemas.struct(name).add("period", "string")).parquet(curated_path(data_dir, name))
    return spark.read.schema(schemas.struct(name)).parquet(path)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def valid_row(source: str) -> Column:
    """Content rules of a source as one boolean column (null counts as pass for signs)."""
    rules = [F.col("doc_id").isNotNull(),
             F.coalesce(F.col("period_raw").rlike(PERIOD_PATTERN), F.lit(False))]
    rules += [F.col(c).isNull() | (F.col(c) >= 0) for c in schemas.nonnegative_columns(source)]
    return reduce(lambda a, b: a & b, rules)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, nulls being equal.

    Rows are told apart by two 64-bit checksums of all columns, so that only these and the columns that are used later
    go through the shuffle. Person and month stay part of the key: filters on them still reach the scan.
    """
    # a checksum skips nulls, so their places are part of it
    nulls = reduce(lambda a, b: a + b, [F.when(F.col(c).isNull(), 1 << i).otherwise(0).cast("long")
                                        for i, c in enumerate(df.columns)])
    marks = {"_mark": F.xxhash64(nulls, *df.columns), "_mark2": F.xxhash64(*reversed(df.columns), nulls)}
    keys = ["doc_id", "period_raw"]
    rest = [F.first(c).alias(c) for c in df.columns if c not in keys]
    return df.withColumns(marks).groupBy(*keys, *marks).agg(*rest).select(*df.columns)


#: A hash of all columns of a row, taken before copies are dropped, so that comparing rows shuffles no other columns.
ROW_DIGEST = "row_digest"


def row_digest(columns: list[str]) -> Column:
    return F.xxhash64(*columns)


def clean(df: DataFrame, source: str, deduplicate: bool = True, digest: bool = False) -> DataFrame:
    """Clean rows of ``source`` with ``person_id`` and ``period`` added, and ``row_digest`` where ``digest`` asks for it.

    The filter is row-level and deterministic, so Catalyst evaluates it below
    the distinct and pushes the null check into the Parquet scan. Rows of a curated
    table are clean already, and a filter on their ``period`` only reads those months.
    """
    if digest:
        df = df.withColumn(ROW_DIGEST, row_digest([c for c in df.columns if c != "period"]))
    if "period" in df.columns:
        return df.withColumn("person_id", strip_ws(F.col("doc_id")))
    out = df.where(valid_row(source))
    if deduplicate:
        out = distinct_rows(out)
    return (out.withColumn("person_id", strip_ws(F.col("doc_id")))
               .withColumn("period", F.substring("period_raw", 1, 7)))


def in_window(df: DataFrame, start: str = WINDOW[0], end: str = WINDOW[1]) -> DataFrame:
    """Keep months in the inclusive text range [start, end]."""
    check_month(start)
    check_month(end)
    return df.where((F.col("period") >= start) & (F.col("period") <= end))


def check_month(value: str) -> None:
    import re
    if not isinstance(value, str) or not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", value):
        raise ValueError(f"not a valid YYYY-MM month: {value!r}")


def load_clean(spark: SparkSession, data_dir: str, source: str, window: tuple[str, str] | None = None,
               deduplicate: bool = True, digest: bool = False) -> DataFrame:
    """Read ``source`` from ``data_dir`` and return its clean rows, optionally windowed."""
    df = clean(read_table(spark, data_dir, source), source, deduplicate, digest)
    if window is not None:
        df = in_window(df, *window)
    return df


# ---------------------------------------------------------------------------
# SQL spelling of the same clean view, used by the DuckDB reference queries
# that tests compare the Spark jobs with.
# ---------------------------------------------------------------------------

def clean_sql(source: str, window: tuple[str, str] | None = None) -> str:
    """A SQL subquery for the clean rows of ``source`` (DuckDB dialect)."""
    signs = " AND ".join(f"({c} IS NULL OR {c} >= 0)" for c in schemas.nonnegative_columns(source))
    where = (f"doc_id IS NOT NULL AND regexp_matches(period_raw, '{PERIOD_PATTERN}') AND {signs}")
    body = (f"SELECT *, regexp_replace(doc_id, '^\\s+|\\s+$', '', 'g') AS person_id, "
            f"substr(period_raw, 1, 7) AS period FROM (SELECT DISTINCT * FROM {source} WHERE {where})")
    if window is not None:
        body = f"SELECT * FROM ({body}) WHERE period BETWEEN '{window[0]}' AND '{window[1]}'"
    return f"({body})"


CLEAN_CONTRIBUTIONS_SQL = clean_sql("contributions")
CLEAN_TRANSFERS_SQL = clean_sql("transfers")
CLEAN_PAYMENTS_SQL = clean_sql("payments")
WINDOW_CONTRIBUTIONS_SQL = clean_sql("contributions", WINDOW)
WINDOW_TRANSFERS_SQL = clean_sql("transfers", WINDOW)
WINDOW_PAYMENTS_SQL = clean_sql("payments", WINDOW)
