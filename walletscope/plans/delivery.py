"""Delivering person-level outputs: upsert by model and run, CSV export, read back.

Outputs are partitioned by ``model_id`` and ``run_id`` and written with
dynamic partition overwrite, so a rerun (or a retry after a lost executor)
replaces exactly the partitions of its own run and leaves every other run as
it was.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.sources import outputs
from walletscope.sources.tables import WINDOW, load_clean

SPEND_MODEL_ID = "payments_spend"


def person_spend(spark: SparkSession, data_dir: str, window: tuple[str, str] = WINDOW) -> DataFrame:
    """Per person with clean payment rows in the window: total amount (nulls count 0)."""
    p = load_clean(spark, data_dir, "payments", window)
    return p.groupBy("person_id").agg(F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("value"))


def upsert_outputs(df: DataFrame, root: str, model_id: str, run_id: str, name: str = "assignments") -> DataFrame:
    """Write one run's rows (replacing only that run), export them as CSV, and read the table back."""
    path = outputs.write_assignments(df, root, model_id, run_id, name)
    outputs.export_csv(df.withColumn("model_id", F.lit(model_id)).withColumn("run_id", F.lit(run_id)),
                       os.path.join(root, f"{name}_csv", f"model_id={model_id}", f"run_id={run_id}"))
    return df.sparkSession.read.parquet(path)


def write_assignments(spark: SparkSession, data_dir: str, run_id: str = "manual", output: str | None = None) -> DataFrame:
    """Upsert the per-person spend of one run twice; the table read back holds it once."""
    root = output or os.path.join(outputs.output_root(spark), "deliveries", outputs.new_run_id())
    spend = person_spend(spark, data_dir)
    upsert_outputs(spend, root, SPEND_MODEL_ID, run_id)
    table = upsert_outputs(spend, root, SPEND_MODEL_ID, run_id)
    return table.select("model_id", "run_id", "person_id", "value")
