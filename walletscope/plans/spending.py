"""Who spends on what: spending by income level, economic activity and merchant category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletscope.functions import taxonomy
from walletscope.operators import panels
from walletscope.sources.tables import WINDOW, WINDOW_CONTRIBUTIONS_SQL, WINDOW_PAYMENTS_SQL, load_clean

#: Monthly income that makes one level, in pesos: the legal minimum wage of 2025.
MINIMUM_WAGE = 1_423_500
TOP_LEVEL = 5
ALL, UNKNOWN = "all", "unknown"
#: Groups of this many persons or fewer are not reported.
SMALL_GROUP = 30


def economic_traits(contributions: DataFrame) -> DataFrame:
    """Income ``level`` (0 without income) and main ``activity`` (null if none is given) per contributor."""
    monthly = contributions.groupBy("person_id", "period").agg(F.max("health_base").alias("base")).where("base > 0")
    level = F.least(F.ceil(F.median("base") / MINIMUM_WAGE), F.lit(TOP_LEVEL))
    levels = monthly.groupBy("person_id").agg(level.cast("int").alias("level"))
    rows = contributions.where("activity IS NOT NULL").groupBy("person_id", "activity").agg(F.count(F.lit(1)).alias("n"))
    main = rows.groupBy("person_id").agg(F.max_by("activity", F.struct("n", "activity")).alias("activity"))
    return levels.join(main, "person_id", "full")


def spending_profiles(contributions: DataFrame, payments: DataFrame, small_group: int = SMALL_GROUP) -> DataFrame:
    """Persons and spend per level, activity and category, with totals over each of them marked ``all``.

    Payments are summed per person and category first. A person has one level and one activity, so persons of several
    levels or activities add up; over categories they don't, and a person's own total stands for them there.
    """
    spend = panels.with_category(payments).groupBy("person_id", "category").agg(
        F.sum(F.coalesce("amount", F.lit(0.0))).alias("spend"))
    known = spend.groupBy("person_id").agg(F.collect_list(F.struct("category", "spend")).alias("parts"),   # one per category
                                           F.sum("spend").alias("total"))
    known = known.join(economic_traits(contributions), "person_id", "left").select(
        F.coalesce(F.col("level"), F.lit(0)).cast("string").alias("level"), F.coalesce("activity", F.lit(UNKNOWN)).alias("activity"),
        F.explode(F.concat("parts", F.array(F.struct(F.lit(ALL).alias("category"), F.col("total").alias("spend"))))).alias("part"))
    cells = known.groupBy("level", "activity", "part.category").agg(F.count(F.lit(1)).alias("persons"), F.sum("part.spend").alias("spend"))
    either = lambda c: F.explode(F.array(F.col(c), F.lit(ALL))).alias(c)
    totals = (cells.select(either("level"), "activity", "category", "persons", "spend")
              .select("level", either("activity"), "category", "persons", "spend")
              .groupBy("level", "activity", "category").agg(F.sum("persons").alias("persons"), F.sum("spend").alias("spend")))
    whole = F.max(F.when(F.col("category") == ALL, F.col("spend"))).over(Window.partitionBy("level", "activity"))
    return (totals.withColumn("share", F.try_divide(F.col("spend"), F.when(whole != 0, whole)))
            .where(F.col("persons") > small_group).select("level", "activity", "category", "persons", "spend", "share"))


def economic_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending by income level, activity and category, without groups too small to report."""
    return spending_profiles(load_clean(spark, data_dir, "contributions", WINDOW), load_clean(spark, data_dir, "payments", WINDOW))


ECONOMIC_PROFILES_SQL = f"""
WITH c AS (SELECT * FROM {WINDOW_CONTRIBUTIONS_SQL}),
income AS (SELECT person_id, median(b) AS income FROM (SELECT person_id, period, max(health_base) AS b FROM c GROUP BY ALL)
           WHERE b > 0 GROUP BY person_id),
activity AS (SELECT person_id, activity FROM (SELECT person_id, activity, count(*) AS n FROM c WHERE activity IS NOT NULL GROUP BY ALL)
             QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY n DESC, activity DESC) = 1),
p AS (SELECT person_id, (CASE WHEN income IS NULL THEN 0 ELSE least(ceil(income / 1423500), 5) END)::INTEGER::VARCHAR AS level,
        coalesce(activity, 'unknown') AS activity, {taxonomy.keyword_category_sql('merchant')} AS category, coalesce(amount, 0) AS amount
      FROM (SELECT person_id, merchant, amount FROM {WINDOW_PAYMENTS_SQL}) LEFT JOIN income USING (person_id) LEFT JOIN activity USING (person_id)),
g AS (SELECT coalesce(level, 'all') AS level, coalesce(activity, 'all') AS activity, coalesce(category, 'all') AS category,
        count(DISTINCT person_id) AS persons, sum(amount)::DOUBLE AS spend FROM p GROUP BY CUBE (level, activity, category))
SELECT g.*, CASE WHEN t.spend <> 0 THEN g.spend / t.spend END AS share
FROM g JOIN g t ON t.level = g.level AND t.activity = g.activity AND t.category = 'all' WHERE g.persons > 30
"""
