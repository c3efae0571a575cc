"""Person tables and clean rows that several later steps read are worked out once, from the columns in use."""

from __future__ import annotations

import re

import pytest

from walletscope.plans import quality, refresh
from walletscope.sources.tables import distinct_rows, load_clean


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_distinct_rows_keep_rows_that_only_differ_in_where_a_null_is(spark):
    rows = [("1", "2025-01", None, "x", 0.0), ("1", "2025-01", "x", None, 0.0), ("1", "2025-01", "x", None, -0.0),
            ("1", "2025-01", None, "x", None), ("1", "2025-01", "", "x", None), (None, None, None, None, None)]
    df = spark.createDataFrame(rows + rows, "doc_id string, period_raw string, a string, b string, amount double")
    assert sorted(map(repr, distinct_rows(df).collect())) == sorted(map(repr, df.distinct().collect()))


def test_clean_rows_are_shuffled_without_unused_columns(spark, sf0001, capsys):
    plan = plan_of(load_clean(spark, sf0001, "payments").groupBy("person_id").agg({"amount": "sum"}), capsys)
    keys = re.findall(r"hashpartitioning\((.*)", plan)
    assert len(keys) == 2 and not any("merchant" in k or "bank" in k for k in keys)


def test_months_are_compared_by_digests_taken_before_the_shuffle(spark, sf0001, capsys):
    known = refresh.month_digests({"payments": load_clean(spark, sf0001, "payments")})
    found = refresh.month_digests({"payments": load_clean(spark, sf0001, "payments", digest=True)})
    assert found.count() > 3 and sorted(found.collect()) == sorted(known.collect())
    # the step that drops copies hands on the digest and none of the columns behind it
    assert "first(merchant" in plan_of(known, capsys) and "first(merchant" not in plan_of(found, capsys)


def test_columns_are_profiled_one_at_a_time(spark, capsys):
    df = spark.createDataFrame([("x", 1), ("x", None), (None, 2), ("y", 2)], "a string, b long")
    profile = quality.column_profile_of(df, "made_up")
    assert "Expand" not in plan_of(profile, capsys)
    assert sorted(map(tuple, profile.collect())) == [("made_up", "a", "string", 3, 25.0, 2), ("made_up", "b", "bigint", 3, 25.0, 2)]
