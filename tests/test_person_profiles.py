"""Person profiles against plain pandas arithmetic over the same clean rows."""

from __future__ import annotations

import pytest

from walletscope.plans import persons
from walletscope.sources.tables import load_clean


def test_consumption_profile_adds_up(spark, sf0001):
    rows = load_clean(spark, sf0001, "payments").select("person_id", "period", "merchant", "amount").toPandas()
    rows["amount"] = rows["amount"].fillna(0.0)
    got = {r["person_id"]: r for r in persons.consumption_profile(spark, sf0001).collect()}
    people = dict(list(rows.groupby("person_id")))
    assert got.keys() == people.keys() and len(got) > 10
    for person, own in people.items():
        r = got[person]
        assert (r["rows"], r["merchants"], r["months"]) == (len(own), own["merchant"].nunique(), own["period"].nunique())
        assert r["median_amount"] == pytest.approx(own["amount"].median())
        assert sum(r["category_spend"].values()) == pytest.approx(r["spend"]) == pytest.approx(own["amount"].sum())
        assert sum(r["category_rows"].values()) == r["rows"] and 0 <= r["entropy"] <= 1 + 1e-9
        assert (r["recency_days"] == 0) == (own["period"].max() == rows["period"].max())
        assert r["spend_rate"] is None or r["spend_rate"] * r["declared"] * r["months"] == pytest.approx(r["spend"])
