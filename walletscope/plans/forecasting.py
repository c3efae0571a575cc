"""Forecasts of each person's monthly cash flow, with the errors that such forecasts made before.

A forecast is the median month of the person's recent past, which a single large transfer doesn't move. How far back to
look is chosen by what would have erred least in the months just before the forecast. Nothing after a forecast's last
known month takes part in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.functions.periods import months_until, shift_month, window_length
from walletscope.operators.common import attach_totals, union_all
from walletscope.plans.panels import cash_flow_panel
from walletscope.session import cut_lineage
from walletscope.sources import outputs
from walletscope.sources.tables import WINDOW

MODEL_ID = "cash_flow_forecast"
AHEAD = 3
BASELINE_MONTHS = 6
#: Months to look back, of which one number is chosen; the first is for a past without any row.
SPANS = (6, 9, 12)


def known_flows(panel: DataFrame, last: str, first: str = WINDOW[0]) -> DataFrame:
    """(person_id, flows): cash flow of every month from ``first`` to ``last``, 0 where the panel has no row."""
    months = F.array(*[F.lit(m) for m in months_until(last, window_length(first, last))])
    # a panel has one row per person and month, so the lists are short
    by_month = F.map_from_entries(F.collect_list(F.struct("period", "cash_flow")))
    return panel.where(F.col("period") <= last).groupBy("person_id").agg(by_month.alias("seen")).select(
        "person_id", F.transform(months, lambda m: F.coalesce(F.try_element_at("seen", m), F.lit(0.0))).alias("flows"))


def _last(flows: Column, count: int) -> Column:
    return F.slice(flows, F.greatest(F.size(flows) - count + 1, F.lit(1)), F.lit(count))


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x) / F.size(values)


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    return (F.element_at(ordered, F.floor((n + 1) / 2).cast("int")) + F.element_at(ordered, F.floor(n / 2 + 1).cast("int"))) / 2


def typical_months(flows: Column) -> Column:
    """The median of the last months, for each of ``SPANS``."""
    return F.array(*[_median(_last(flows, span)) for span in SPANS])


def best_span(flows: DataFrame) -> DataFrame:
    """One row: ``choice``, the place in ``SPANS`` that erred least over the last months of ``flows``."""
    before = F.slice("flows", F.lit(1), F.size("flows") - AHEAD)
    tried = flows.select(_last(F.col("flows"), AHEAD).alias("actual"), F.posexplode(typical_months(before)).alias("choice", "value"))
    error = F.aggregate("actual", F.lit(0.0), lambda a, x: a + F.abs(x - F.col("value")))
    errors = tried.groupBy("choice").agg(F.sum(error).alias("error"))
    return errors.agg(F.coalesce(F.min_by("choice", F.struct("error", "choice")), F.lit(0)).alias("choice"))


def forecast_from(panel: DataFrame, last: str) -> DataFrame:
    """(person_id, period, baseline, forecast) for the months after ``last``, of everybody with a row up to then."""
    flows = cut_lineage(known_flows(panel, last))
    chosen = attach_totals(flows, best_span(flows))
    return chosen.select(
        "person_id", F.explode(F.array(*[F.lit(shift_month(last, i + 1)) for i in range(AHEAD)])).alias("period"),
        _mean(_last(F.col("flows"), BASELINE_MONTHS)).alias("baseline"),
        F.element_at(typical_months(F.col("flows")), F.col("choice") + 1).alias("forecast"))


def forecasts(panel: DataFrame, last: str = WINDOW[1]) -> DataFrame:
    """The next months, and as a test the last known ones as they would have been forecast; ``actual`` is null for the next."""
    past = forecast_from(panel, shift_month(last, -AHEAD)).join(
        panel.select("person_id", "period", F.col("cash_flow").alias("actual")), ["person_id", "period"], "left").na.fill(0.0, ["actual"])
    coming = forecast_from(panel, last).withColumn("actual", F.lit(None).cast("double"))
    return union_all([past, coming]).select("person_id", "period", "actual", "baseline", "forecast")


def cash_flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash flow of the next three months per person; the run record holds the test errors of forecast and baseline."""
    found = cut_lineage(forecasts(cut_lineage(cash_flow_panel(spark, data_dir).select("person_id", "period", "cash_flow"))))
    off = lambda name: F.avg(F.abs(F.col("actual") - F.col(name))).alias(f"{name}_error")
    errors = found.where("actual IS NOT NULL").agg(off("forecast"), off("baseline")).first().asDict()
    outputs.record_run(spark, outputs.output_root(spark), MODEL_ID, outputs.new_run_id(), "regression", errors)
    return found
