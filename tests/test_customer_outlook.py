"""Moves between segments, forecasts of cash flow and spending by kind of customer."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from walletscope.plans import forecasting, migration, spending


def test_moves_count_those_who_arrive_and_leave(spark):
    rows = [(0, "a", "New"), (0, "b", "New"), (0, "gone", "Lost"), (1, "a", "Loyal"), (1, "b", "New"), (1, "late", "New"),
            (2, "a", "Loyal"), (2, "gone", "New")]
    got = {tuple(r) for r in migration.moves(spark.createDataFrame(rows, "place int, person_id string, segment string"), ("p", "q", "r")).collect()}
    assert got == {("q", "New", "Loyal", 1, 0.5), ("q", "New", "New", 1, 0.5), ("q", "Lost", "Inactive", 1, 1.0), ("q", "Inactive", "New", 1, 1.0),
                   ("r", "Loyal", "Loyal", 1, 1.0), ("r", "New", "Inactive", 2, 1.0), ("r", "Inactive", "New", 1, 1.0)}


def test_later_months_never_change_a_forecast(spark):
    flow = lambda p, m: float((p * 37 + m * 11) % 50 - 10)
    rows = [(f"p{p}", f"2025-{m:02d}", flow(p, m)) for p in range(20) for m in range(1, 13) if (p + m) % 4]
    kind = "person_id string, period string, cash_flow double"
    changed = [(p, m, v * 100 if m > "2025-09" else v) for p, m, v in rows] + [("new", "2025-11", 5.0)]
    past = [{tuple(r) for r in forecasting.forecasts(spark.createDataFrame(x, kind), "2025-12")
             .where("period <= '2025-12'").drop("actual").collect()} for x in (rows, changed)]
    assert past[0] == past[1] and len(past[0]) == 60
    want = sum(flow(3, m) if (3 + m) % 4 else 0.0 for m in range(4, 10)) / 6
    assert all(abs(b - want) < 1e-9 for p, _, b, _ in past[0] if p == "p3")
    assert forecasting.forecasts(spark.createDataFrame([], kind), "2025-12").count() == 0


def test_forecasts_err_less_than_a_plain_mean(spark, sf001):
    got = forecasting.cash_flow_forecast(spark, sf001)
    error = lambda name: F.avg(F.abs(F.col("actual") - F.col(name)))
    ours, plain = got.agg(error("forecast"), error("baseline")).first()
    assert ours < plain and got.where("forecast IS NULL").count() == 0
    assert got.select("person_id", "period").distinct().count() == got.count()
    assert os.listdir(os.path.join(spark.conf.get("spark.walletscope.output.dir"), "runs"))


def test_small_groups_stay_out_of_spending_profiles(spark):
    contributions = spark.createDataFrame(
        [("a", "2025-01", 1_423_500, "farm"), ("a", "2025-02", 1_423_502, "shop"), ("b", "2025-01", 99_000_000, None)],
        "person_id string, period string, health_base long, activity string")
    payments = spark.createDataFrame([("a", "zz", 3.0), ("b", "zz", 1.0), ("c", None, None)], "person_id string, merchant string, amount double")
    other = "Otros / no clasificado"
    got = {tuple(r)[:5]: r["share"] for r in spending.spending_profiles(contributions, payments, small_group=0).collect()}
    assert got["2", "shop", other, 1, 3.0] == 1.0 and got["0", "unknown", "all", 1, 0.0] is None
    assert got["all", "unknown", other, 2, 1.0] == 1.0 and got["all", "all", "all", 3, 4.0] == 1.0
    assert {k[:4] for k in map(tuple, spending.spending_profiles(contributions, payments, small_group=2)
                               .select("level", "activity", "category", "persons").collect())} == {("all", "all", other, 3), ("all", "all", "all", 3)}
