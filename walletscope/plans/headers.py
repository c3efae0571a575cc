"""Which column of an extract plays which role."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.functions import headers
from walletscope.sources.tables import read_table

PAYMENT_OVERRIDES = {"documento": "doc_id", "fecha": "period_raw", "valor": "amount"}


def resolve_columns(spark: SparkSession, data_dir: str, source: str = "payments", overrides: dict[str, str] | None = None
                    ) -> DataFrame:
    """Each role with its column in the extract, how it was found, and how many rows have a value there."""
    table = read_table(spark, data_dir, source)
    bound = headers.bind_roles(table.columns, overrides=PAYMENT_OVERRIDES if overrides is None else overrides)
    filled = table.agg(*[(F.count(c) if c else F.lit(None).cast("long")).alias(role) for role, (c, _) in bound.items()])
    roles = [F.struct(F.lit(role).alias("role"), F.lit(c).cast("string").alias("column"), F.lit(how).alias("found_by"),
                      F.col(role).alias("filled")) for role, (c, how) in bound.items()]
    return filled.select(F.explode(F.array(*roles)).alias("r")).select("r.*")
