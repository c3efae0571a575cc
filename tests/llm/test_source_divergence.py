"""Divergence of sources against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from llm import count_tree, source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(rows):
    """``rows`` are (text, lang, source)."""
    rows, out = [tuple(x or "" for x in r) for r in rows], []
    terms = {r: re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r[0].translate(LOWER)) for r in rows}
    for lang in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == lang]
        docs = Counter(t for r in own for t in set(terms[r]))
        kept = sorted((t for t in docs if docs[t] >= 3), key=lambda t: t.encode())
        count = {s: Counter(t for r in own if s in (None, r[2]) for t in terms[r]) for s in {None, *(r[2] for r in own)}}
        total = {s: sum(c[t] for t in kept) + len(kept) for s, c in count.items()}
        p = {s: {t: 1 + 10 ** 9 * (c[t] + 1) // total[s] for t in kept} for s, c in count.items()}
        f = lambda a, b: (a - b) * (a - b) // b
        for s in count.keys() - {None}:
            pairs = [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in count.keys() - {None, s}]
            lifted = [(t, f(p[s][t], p[None][t])) for t in kept if count[s][t] and p[s][t] > p[None][t]]
            for part, items, most in (("pair", pairs, None), ("term", lifted, 200)):
                best = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(best)]
    return sorted(out)


def made_up(n: int, sources: int):
    """Invented documents: one source has a third of them, some have no words or no name."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdEFGé") for _ in range(rng.randint(1, 4))) for _ in range(400)]
    rows = [(" ".join(words[int(rng.random() ** 3 * 400)] for _ in range(rng.randint(0, 40))) + ("ß 1x" if i % 9 else ""),
             rng.choice(["en", "de", None]), "hot" if i % 3 == 0 else f"s{rng.randrange(sources)}") for i in range(n)]
    return rows + [(None, "en", None), ("", "xx", "a"), ("1 2", "xx", "b"), ("once", "yy", "a"), ("the end", "en", "")]


def test_audit_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "TILE_TERMS", 50)
    monkeypatch.setattr(source_divergence, "MOST_COUNTED", 100)
    rows = made_up(500, 9)
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(4)
    assert sorted(map(tuple, source_divergence.audit(docs).collect())) == brute(rows)


def test_more_sources_than_a_tile_holds(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", 8)
    rows = made_up(400, 20)
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert sorted(map(tuple, source_divergence.audit(docs).collect())) == brute(rows)


def test_odd_rows_and_none(spark, docs, rows, no_docs):
    want = brute([(r[1], r[2], r[3]) for r in rows])
    assert {r[:2] for r in want} == {(r["lang"], r["source"]) for r in source_divergence.audit(docs).collect()}
    assert source_divergence.audit(no_docs).count() == 0


def test_joint_walk_prices_every_pair():
    rng = np.random.default_rng(1)
    for n, terms, across in ((1, 5, 0), (7, 0, 0), (13, 90, 0), (11, 40, 8), (40, 33, 32)):
        share = rng.integers(2, 10 ** 6, (n, terms)) * (rng.random((n, terms)) < 0.1)
        absent = rng.integers(1, 50, n)
        full = np.where(share > 0, share, absent[:, None])
        want = np.array([[count_tree.price(full[a], full[b]).sum() for b in range(n)] for a in range(n)])
        got = count_tree.divergences(share, absent, across)
        mine = np.array([[not across or (a < across) != (b < across) for b in range(n)] for a in range(n)])
        assert (got == want)[mine].all()
