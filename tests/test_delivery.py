"""Upserting person outputs by model and run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from walletscope.plans import delivery
from walletscope.sources.tables import CLEAN_PAYMENTS_SQL
from oracle import duckdb_frame


def test_rerun_replaces_only_its_run(spark, tmp_path):
    root = str(tmp_path)
    a = spark.createDataFrame([("p1", 1.0), ("p2", 2.0)], "person_id string, value double")
    b = spark.createDataFrame([("p1", 5.0)], "person_id string, value double")
    delivery.upsert_outputs(a, root, "m", "r1")
    delivery.upsert_outputs(b, root, "m", "r2")
    back = delivery.upsert_outputs(a, root, "m", "r1")
    got = sorted((r["run_id"], r["person_id"], r["value"]) for r in back.collect())
    assert got == [("r1", "p1", 1.0), ("r1", "p2", 2.0), ("r2", "p1", 5.0)]
    csv = spark.read.option("header", "true").csv(os.path.join(root, "assignments_csv", "model_id=m", "run_id=r2"))
    assert [(r["person_id"], r["value"]) for r in csv.collect()] == [("p1", "5.0")]


def test_write_assignments_matches_spend(spark, sf0001, tmp_path):
    got = delivery.write_assignments(spark, sf0001, output=str(tmp_path))
    assert got.groupBy("model_id", "run_id", "person_id").count().where(F.col("count") > 1).count() == 0
    want = duckdb_frame(f"SELECT person_id, SUM(coalesce(amount, 0)) AS v FROM {CLEAN_PAYMENTS_SQL} "
                        "WHERE period BETWEEN '2025-01' AND '2026-06' GROUP BY 1", sf0001)
    mine = {r["person_id"]: r["value"] for r in got.collect()}
    assert len(mine) == len(want)
    for pid, v in zip(want["person_id"], want["v"]):
        assert abs(mine[pid] - v) <= 1e-6 * max(1.0, abs(v))
