"""Small relational helpers shared by jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (``df.agg(...)``) to every row of ``df``.

    ``totals`` must come from a global aggregate, so it has exactly one row;
    it is broadcast, and the join costs one comparison per row of ``df``.
    """
    return df.join(F.broadcast(totals), how="inner")


def stack(df: DataFrame, items: list[tuple[str, Column]], key: str = "key", value: str = "value",
          keep: list[str] | None = None) -> DataFrame:
    """Unpivot: one output row per input row and item, with the item's name and value."""
    keep = keep or []
    arr = F.explode(F.array(*[F.struct(F.lit(k).alias(key), v.alias(value)) for k, v in items])).alias("_kv")
    return df.select(*keep, arr).select(*keep, f"_kv.{key}", f"_kv.{value}")


#: Rows of a small table that one task takes when many short jobs read it.
PACKED_ROWS = 50_000


def packed(df: DataFrame) -> DataFrame:
    """The same rows in as few partitions as they need, for fits that read them in hundreds of short jobs."""
    return df.coalesce(max(1, -(-df.count() // PACKED_ROWS)))


def zero_divide(num: Column, den: Column) -> Column:
    """num / den, 0 when the ratio is undefined (den 0 or null)."""
    return F.coalesce(F.try_divide(num, F.when(den != 0, den)), F.lit(0.0))


def entropy_of(values: Column, k: Column | int) -> Column:
    """-sum p ln p / ln k over the positive entries of an array of amounts (0 when nothing is spent)."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    kk = F.lit(k) if isinstance(k, int) else k
    h = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.when(
        x > 0, -(x / total) * F.log(x / total)).otherwise(0.0))
    return F.when((total > 0) & (kk > 1), h / F.log(kk.cast("double"))).otherwise(F.lit(0.0))
