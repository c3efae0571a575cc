"""Rings of transfers and monthly alerts on small made-up rows."""

from __future__ import annotations

import itertools
import random

from walletscope.operators import cycles
from walletscope.plans import monitoring


def brute_rings(links):
    out = set()
    for m in {k[0] for k in links}:
        nodes = sorted({x for k in links if k[0] == m for x in k[1:]})
        for a, b in itertools.combinations(nodes, 2):
            if (m, a, b) in links and (m, b, a) in links:
                out.add((m, a, b, None, min(links[m, a, b], links[m, b, a])))
        for a, b, c in itertools.permutations(nodes, 3):
            ring = [(m, a, b), (m, b, c), (m, c, a)]
            if a < b and a < c and all(x in links for x in ring):
                out.add((m, a, b, c, min(links[x] for x in ring)))
    return out


def test_rings_match_brute_force_with_a_busy_account(spark):
    rng = random.Random(6)
    links = {}
    for m in ("2025-01", "2025-02"):
        for _ in range(160):
            links[m, f"n{rng.randrange(24)}", f"n{rng.randrange(24)}"] = float(rng.randint(1, 99))
        for i in range(24):   # one account deals with everybody
            links[m, "hub", f"n{i}"] = links[m, f"n{i}", "hub"] = float(i + 1)
    links = {k: v for k, v in links.items() if k[1] != k[2]}
    frame = spark.createDataFrame([(*k, v) for k, v in links.items()], "period string, origin string, target string, amount double")
    want = brute_rings(links)
    assert len(want) > 100
    got = [tuple(r) for r in cycles.rings(frame, "period").collect()]
    assert len(got) == len(want) and set(got) == want
    assert cycles.rings(frame.limit(0), "period").count() == 0


def test_a_gap_is_a_month_without_income(spark):
    """Invented persons: ``gap`` misses a month, ``stop`` vanishes, ``up`` doubles, ``short`` has too little history."""
    base = {"gap": [9, 9, 9, 0, 9, 9, 9, 9], "stop": [9, 9, 9, 0, 0, 0, 0, 0], "up": [9, 9, 9, 9, 20, 9, 9, 9],
            "short": [0, 9, 9, 0, 0, 0, 0, 0]}
    events = {("gap", 3): "Retiro, Ingreso", ("stop", 2): "Retiro", ("up", 3): "Aporte voluntario,Retiro", ("up", 5): "Ingreso"}
    rows = [(p, f"2025-{i + 1:02d}", v or None, events.get((p, i))) for p, vs in base.items() for i, v in enumerate(vs)
            if v or (p, i) in events]
    contributions = spark.createDataFrame(rows, "person_id string, period string, health_base long, labour_events string")
    transfers = spark.createDataFrame([], "person_id string, period string, amount double, direction string, own_account string")
    got = {(r["person_id"], r["period"], r["alert"], r["before"], r["now"])
           for r in monitoring.alerts(contributions, transfers, ("2025-01", "2025-12")).collect()}
    assert got == {("gap", "2025-04", "income_drop", 9.0, 0.0), ("gap", "2025-09", "income_drop", 9.0, 0.0),
                   ("stop", "2025-04", "income_drop", 9.0, 0.0), ("stop", "2025-03", "exit", None, None),
                   ("up", "2025-05", "income_rise", 9.0, 20.0), ("up", "2025-09", "income_drop", 9.0, 0.0),
                   ("up", "2025-04", "voluntary", None, None)}
