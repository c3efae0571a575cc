"""Spelling variants against brute force."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from llm import spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def edits(word: str, letters: str) -> set[str]:
    cuts = range(len(word) + 1)
    out = {word[:i] + word[i + 1:] for i in cuts[:-1]} | {word[:i] + x + word[i:] for i in cuts for x in letters}
    return (out | {word[:i] + x + word[i + 1:] for i in cuts[:-1] for x in letters}) - {word}


def brute_forms(count: dict[str, int]) -> dict[str, tuple]:
    letters, out = "".join(sorted({x for w in count for x in w})), {}
    for word, n in count.items():
        near = sorted(edits(word, letters) & count.keys(), key=lambda w: (-count[w], w))
        form = near[0] if near and count[near[0]] >= 5 * n else None
        out[word] = (form, n, len(near), count[form] if form else None)
    return out


def as_rows(forms: dict[str, tuple]) -> list[tuple]:
    rows = []
    for word, (form, n, n_near, form_n) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        rows.append((word, form, root, n, n_near, form_n))
    return sorted(rows)


def test_forms_match_brute_force(spark):
    rng = random.Random(3)
    count = {}
    for _ in range(60):   # made-up words with few letters, so that many are near each other
        word = "".join(rng.choice("aeßÿstÀ") for _ in range(rng.randint(6, 9)))
        for _ in range(12):
            count[word] = rng.choice([5, 6, 30, 30, 200, 5000])
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "e", "s", "ÿs"]) + word[i + rng.randint(0, 1):]
            word = word if len(word) >= 6 else word + "aaaaaa"
    got = spelling_variants.variant_forms(spark.createDataFrame(list(count.items()), "word string, n long")).collect()
    want = as_rows(brute_forms(count))
    assert sum(r[1] is not None for r in want) > 50
    assert sorted(map(tuple, got)) == want


def test_counts_match_brute_force(spark, docs, rows):
    rng = random.Random(4)
    extra = [(1000 + i, " ".join(rng.choice(["Printing", "PAPERS", "straße", "ÀÈÌÒÙà", "x1seven7", "shorts"]) for _ in range(40)))
             for i in range(300)]
    every = [(r[0], r[1]) for r in rows] + extra
    count = Counter()
    for doc_id, text in every:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{doc_id or 0}:{run}".encode())
            count[run if h % 199 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    want = {w: n for w, n in count.items() if len(w) >= 6 and n >= 5}
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(extra, "doc_id long, text string"))
    got = {r["word"]: r["n"] for r in spelling_variants.word_counts(table).collect()}
    assert "rinting" in got or len(got) > 6
    assert got == want


def test_signatures_are_not_broadcast(spark, tmp_path, capsys):
    path = str(tmp_path / "words")   # a small file, though its words have sixteen signatures each
    spark.range(2000).selectExpr("concat('printing', conv(id, 10, 36)) AS word", "id + 5 AS n").write.parquet(path)
    near = spelling_variants.near_words(spark.read.parquet(path))
    near.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_words(no_docs):
    assert spelling_variants.variant_forms(spelling_variants.word_counts(no_docs)).count() == 0
