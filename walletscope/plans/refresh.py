"""Keep the shared person-month table up to date as deliveries arrive.

The table is partitioned by month. Beside it lies a digest of the rows that each month was built from. A new delivery
is compared with these digests, and only months whose rows differ are built again and replaced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.operators import panels
from walletscope.operators.common import union_all
from walletscope.session import cut_lineage, path_exists
from walletscope.sources.tables import ROW_DIGEST, row_digest

KEY = ["person_id", "period"]
AMOUNTS = ["declared", "received", "sent", "spend"]
DIGEST_SCHEMA = "period string, source string, rows long, digest decimal(38,0)"


def person_months(frames: dict[str, DataFrame]) -> DataFrame:
    """Declared income, money received and sent, and spend of each person and month in any of the clean extracts."""
    flows = panels.cash_flow_panel(*[frames[s] for s in ("contributions", "transfers", "payments")])
    spend = frames["payments"].groupBy(*KEY).agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("spend"))
    return flows.join(spend, KEY, "left").select(*KEY, *[F.coalesce(c, F.lit(0.0)).alias(c) for c in AMOUNTS])


def month_digests(frames: dict[str, DataFrame]) -> DataFrame:
    """For each month and source, the number of rows and a sum of their hashes, which no order of rows changes.

    Rows that were loaded with their digest aren't hashed again.
    """
    mark = lambda df: F.col(ROW_DIGEST) if ROW_DIGEST in df.columns else row_digest([c for c in df.columns if c not in KEY])
    return union_all([df.groupBy("period").agg(
        F.lit(source).alias("source"), F.count(F.lit(1)).alias("rows"),
        F.sum(mark(df).cast("decimal(38,0)")).cast("decimal(38,0)").alias("digest"))
        .select("period", "source", "rows", "digest") for source, df in frames.items()])


def refresh_panel(frames: dict[str, DataFrame], path: str) -> list[str]:
    """Bring the table in ``path`` up to date with the clean rows of a delivery; returns the months that were rewritten.

    ``frames`` has the clean rows of the three extracts. Months that the delivery doesn't mention stay as they are. Digests
    are written last, so that a refresh cut short is done again.
    """
    spark = frames["payments"].sparkSession
    table, digests = os.path.join(path, "panel"), os.path.join(path, "digests")
    now = cut_lineage(month_digests(frames))
    changed = now
    if path_exists(spark, digests):
        old = spark.read.schema(DIGEST_SCHEMA).parquet(digests).join(now.select("period").distinct(), "period", "left_semi")
        changed = now.exceptAll(old).unionByName(old.exceptAll(now))
    months = sorted(r["period"] for r in changed.select("period").distinct().collect())
    if months:
        some = {source: df.where(F.col("period").isin(months)) for source, df in frames.items()}
        for rows, target in ((person_months(some).repartitionByRange("period", "person_id"), table),
                             (now.where(F.col("period").isin(months)), digests)):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(target)
    return months


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("person_id string, declared double, received double, sent double, spend double, period string"
                             ).parquet(os.path.join(path, "panel"))


def month_totals(panel: DataFrame) -> DataFrame:
    """Person-months and the sum of each amount by month."""
    return panel.groupBy("period").agg(F.count(F.lit(1)).alias("person_months"), *[F.sum(c).alias(c) for c in AMOUNTS])
