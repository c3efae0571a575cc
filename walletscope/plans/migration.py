"""Moves of payment customers between segments from quarter to quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletscope.functions.periods import month_index_sql, shift_month
from walletscope.operators import features, panels
from walletscope.operators.common import union_all
from walletscope.session import cut_lineage
from walletscope.sources.tables import CLEAN_PAYMENTS_SQL, in_window, load_clean

#: Last months of the windows, a quarter apart.
ENDS = ("2025-06", "2025-09", "2025-12", "2026-03", "2026-06")
WINDOW_MONTHS = 6
INACTIVE = "Inactive"


def segments_by_window(payments: DataFrame, ends: tuple[str, ...] = ENDS) -> DataFrame:
    """(place, person_id, segment) of the persons who pay in each window; places follow ``ends``."""
    panel = cut_lineage(panels.payments_panel_wide(
        in_window(payments, shift_month(ends[0], 1 - WINDOW_MONTHS), ends[-1]), categories=[]))
    windows = [features.rfm_table(in_window(panel, shift_month(end, 1 - WINDOW_MONTHS), end), end).withColumn("place", F.lit(place))
               for place, end in enumerate(ends)]
    return features.rfm_quintiles(cut_lineage(union_all(windows)), by=("place",)).select("place", "person_id", "segment")


def moves(segments: DataFrame, ends: tuple[str, ...] = ENDS) -> DataFrame:
    """Persons per pair of segments in consecutive windows, and their share of the segment they come from.

    Whoever is missing in one of two windows is ``Inactive`` there; whoever is missing in both doesn't count.
    """
    # each segment is where a person comes to, and in the next window where the person comes from
    ahead = F.explode(F.array(F.lit(0), F.lit(1))).alias("ahead")
    sides = segments.select("person_id", "place", "segment", ahead).groupBy(
        "person_id", (F.col("place") + F.col("ahead")).alias("place")).agg(
        *[F.coalesce(F.max(F.when(F.col("ahead") == side, F.col("segment"))), F.lit(INACTIVE)).alias(name)
          for side, name in ((1, "from_segment"), (0, "to_segment"))])
    period = F.element_at(F.array(*[F.lit(e) for e in ends]), F.col("place") + 1).alias("period")
    pairs = sides.where(F.col("place").between(1, len(ends) - 1)).groupBy("place", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("persons"))
    whole = F.sum("persons").over(Window.partitionBy("place", "from_segment"))
    return pairs.select(period, "from_segment", "to_segment", "persons", (F.col("persons") / whole).alias("share"))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers move between segments each quarter, with those who leave and arrive."""
    return moves(segments_by_window(load_clean(spark, data_dir, "payments")))


_SCORE = "CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(5.0 * ({} - 1) / (n - 1))) END AS {}"

SEGMENT_MIGRATION_SQL = f"""
WITH e AS (SELECT * FROM (VALUES ('2025-01', '2025-06', 0), ('2025-04', '2025-09', 1), ('2025-07', '2025-12', 2),
                                 ('2025-10', '2026-03', 3), ('2026-01', '2026-06', 4)) t(start, period, place)),
t AS (SELECT place, person_id, greatest({month_index_sql('any_value(e.period)')} - {month_index_sql('max(p.period)')}, 0) AS recency,
        count(DISTINCT p.period) AS months, sum(coalesce(amount, 0)) AS money
      FROM {CLEAN_PAYMENTS_SQL} p JOIN e ON p.period BETWEEN e.start AND e.period GROUP BY ALL),
k AS (SELECT *, count(*) OVER (PARTITION BY place) AS n,
        row_number() OVER (PARTITION BY place ORDER BY recency DESC, person_id) AS rr,
        row_number() OVER (PARTITION BY place ORDER BY months, person_id) AS fr,
        row_number() OVER (PARTITION BY place ORDER BY money, person_id) AS mr FROM t),
q AS (SELECT place, person_id, {_SCORE.format('rr', 'r')}, {_SCORE.format('fr', 'f')}, {_SCORE.format('mr', 'm')} FROM k),
s AS (SELECT place, person_id, CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions' WHEN r >= 4 AND f >= 3 THEN 'Loyal'
        WHEN r >= 4 THEN 'New' WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 'At risk' WHEN r <= 2 AND f >= 3 THEN 'Hibernating'
        WHEN r <= 2 THEN 'Lost' ELSE 'Regular' END AS segment FROM q),
pairs AS (SELECT coalesce(b.place, a.place + 1) AS place, coalesce(a.segment, 'Inactive') AS from_segment,
            coalesce(b.segment, 'Inactive') AS to_segment, count(*) AS persons
          FROM s a FULL JOIN s b ON a.person_id = b.person_id AND b.place = a.place + 1 GROUP BY ALL)
SELECT period, from_segment, to_segment, persons, persons / sum(persons) OVER (PARTITION BY place, from_segment) AS share
FROM pairs JOIN e USING (place) WHERE place BETWEEN 1 AND 4
"""
