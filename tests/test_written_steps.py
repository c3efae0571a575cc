"""Outputs that jobs write beside their result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from walletscope.plans import exploration, persons, quality, segmentation
from walletscope.sources import outputs


def _written(spark, name, kind="parquet"):
    return getattr(spark.read, kind)(os.path.join(outputs.output_root(spark), name))


def test_validation_writes_examples(spark, sf001):
    report = quality.validation_report(spark, sf001)
    examples = _written(spark, "violations").groupBy("source", "column", "rule").count()
    joined = report.join(examples, ["source", "column", "rule"]).collect()
    assert len(joined) == report.count()
    assert all(r["count"] == min(10, r["violations"]) for r in joined)


def test_subscription_spend_is_a_panel_column(spark, sf001):
    found = persons.subscriptions(spark, sf001).agg(F.sum("spend")).first()[0] or 0.0
    assert abs(_written(spark, "subscription_panel").agg(F.sum("subscription_spend")).first()[0] - found) < 1.0


def test_dropped_rows_are_noted(spark, sf001):
    exploration.usable_rows(spark, sf001)
    notes = _written(spark, "runs", "json").where("model_id = 'usable_rows'").first()["notes"]
    assert any("rows dropped" in n for n in notes)


def test_saved_model_gives_training_labels(spark, sf001):
    scored = segmentation.score_saved_model(spark, sf001)
    assert scored.count() > 0 and scored.where("not agrees").isEmpty()
