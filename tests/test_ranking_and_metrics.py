"""Distributed numbering and ranking metrics against plain numpy."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
from pyspark.sql import functions as F

from walletscope.operators import metrics, ranking


def test_each_number_once_with_extra_columns(spark):
    df = spark.range(300_000).select(F.xxhash64("id").alias("v"), "id", F.rand(3).alias("extra"),
                                     F.sha2(F.col("id").cast("string"), 256).alias("wide"))
    got = ranking.global_row_number(df, ["v", "id"], "n").agg(
        F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(got) == (300_000, 1, 300_000)


def test_running_sum_with_extra_columns(spark):
    df = spark.range(100_000).select(F.xxhash64("id").alias("v"), F.lit(2).alias("w"), F.col("id").cast("string").alias("extra"))
    got = ranking.global_cumsum(df, ["v"], "w", "c").agg(F.count_distinct("c"), F.max("c")).first()
    assert tuple(got) == (100_000, 200_000)


def test_auc_and_average_precision_match_numpy(spark):
    df = spark.createDataFrame(_scored(20_000), "score double, label int")
    score, y = (np.array(x) for x in zip(*_scored(20_000)))
    values, place = np.unique(score, return_inverse=True)
    pos, neg = np.bincount(place, weights=y), np.bincount(place, weights=1 - y)
    auc = (pos * (np.cumsum(neg) - neg / 2)).sum() / (pos.sum() * neg.sum())
    tp, k = np.cumsum(pos[::-1]), np.cumsum((pos + neg)[::-1])
    precision = (pos[::-1] * tp / k).sum() / pos.sum()
    assert abs(metrics.roc_auc(df, "label", "score").first()["auc"] - auc) < 1e-9
    assert abs(metrics.average_precision(df, "label", "score").first()[0] - precision) < 1e-9


def _scored(n):
    rng = np.random.default_rng(1)
    score = rng.random(n).round(3)
    return list(zip(score.tolist(), (rng.random(n) < score * 0.6).astype(int).tolist()))


def test_lift_with_equal_scores(spark):
    df = spark.createDataFrame([(0.5, 1), (0.5, 0)], "s double, y int")
    assert [(r["persons"], r["lift"]) for r in metrics.lift_bins(df, "y", "s").collect()] == [(2, 1.0)]


def test_session_starts_without_a_configured_checkpoint_folder():
    code = ("from walletscope.session import get_session, cut_lineage\n"
            "s = get_session('local[1]', 1)\nprint(cut_lineage(s.range(3)).count())")
    got = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120,
                         env={**os.environ, "SPARK_CONF_DIR": "/nonexistent"})
    assert got.stdout.strip().endswith("3"), got.stderr[-2000:]
