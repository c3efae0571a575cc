"""Where jobs write: person-level assignments by model and run, run records, saved models.

The output root comes from the session setting ``spark.walletscope.output.dir``
(a shared folder on a cluster); when it is unset, a folder under the
session's checkpoint directory is used.
"""

from __future__ import annotations

import json
import math
import os
import threading
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from walletscope.session import cut_lineage, ensure_checkpoint_dir, path_exists

#: Two appends to one folder at a time would remove each other's unfinished files.
_APPENDING = threading.Lock()
OUTPUT_SETTING = "spark.walletscope.output.dir"


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_SETTING, None)
    if configured:
        return configured
    return os.path.join(ensure_checkpoint_dir(spark), "walletscope-output")


def new_run_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def write_assignments(df: DataFrame, root: str, model_id: str, run_id: str, name: str = "assignments") -> str:
    """Upsert rows of one (model, run): only that partition is replaced, earlier runs stay.

    The partition's own folder is written, so models that finish at the same time don't disturb each other, and a
    result without rows replaces the earlier one too.
    """
    df.write.mode("overwrite").parquet(partition_path(root, name, model_id, run_id))
    return os.path.join(root, name)


def partition_path(root: str, name: str, model_id: str, run_id: str) -> str:
    return os.path.join(root, name, f"model_id={quote(model_id, safe='')}", f"run_id={quote(run_id, safe='')}")


def replace_records(records: DataFrame, path: str) -> None:
    """Add records to a run table as JSON lines without null fields; those of the same model and run are replaced.

    The table is partitioned by ``run_id``. Only the runs that occur in ``records`` are rewritten.
    """
    spark = records.sparkSession
    if path_exists(spark, path):
        old = spark.read.schema(records.schema).json(path)
        same_run = old.join(records.select("run_id").distinct(), "run_id", "left_semi")
        records = cut_lineage(records.unionByName(
            same_run.join(records.select("model_id", "run_id"), ["model_id", "run_id"], "left_anti")))
    (records.repartition("run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .option("ignoreNullFields", "true").partitionBy("run_id").json(path))


def export_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("header", "true").csv(path)


RUN_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("task_type", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("segments", T.ArrayType(T.StructType([
        T.StructField("id", T.IntegerType()), T.StructField("label", T.StringType()),
        T.StructField("n", T.LongType()), T.StructField("share", T.DoubleType()),
        T.StructField("profile", T.MapType(T.StringType(), T.DoubleType()))]))),
    T.StructField("params", T.StringType()), T.StructField("charts", T.StringType()),
    T.StructField("notes", T.ArrayType(T.StringType())),
])


def record_run(spark: SparkSession, root: str, model_id: str, run_id: str, task_type: str, metrics: dict,
               segments: list | None = None, params: dict | None = None, charts: dict | None = None,
               notes: list | None = None, status: str = "ok") -> DataFrame:
    """Append one run record (a single small row) to the run table as JSON without null fields."""
    clean = {k: round(float(v), 6) for k, v in metrics.items()
             if v is not None and math.isfinite(float(v))}
    row = (model_id, run_id, status, task_type, datetime.now(timezone.utc).replace(tzinfo=None), clean,
           segments or [], json.dumps(params or {}, default=str), json.dumps(charts or {}, default=str),
           notes or [])
    df = spark.createDataFrame([row], RUN_SCHEMA)
    with _APPENDING:
        df.write.mode("append").option("ignoreNullFields", "true").json(os.path.join(root, "runs"))
    return df
