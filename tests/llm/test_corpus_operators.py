"""Corpus operators against brute force on small made-up documents."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from llm import (chat_format, components, decontamination, license_scan, near_duplicates, passage_dedup, quality_rules,
                 repeats, source_mix, text_index, text_likelihood, text_quality)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_rules_match_brute_force(docs, rows):
    got = {r["doc_id"]: r for r in quality_rules.measure(docs).collect()}
    for doc_id, text, *_ in rows:
        words, n = WORD.findall(text or ""), 0
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        count, until = Counter(runs), 0
        for i in range(len(words)):
            if i < len(runs) and count[runs[i]] > 1:
                until = i + 8
            n += i < until
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(words), sum(map(len, words)), n, len(lines) - len(set(lines)))


def test_a_failing_host_takes_its_documents_along(spark):
    rows = [(h, h == "bad" and i < 95, i) for h in ("good", "fine", "bad", None) for i in range(100)]
    judged = quality_rules.judge(spark.createDataFrame(rows, "source string, base_failed boolean, id int"))
    kept = {r["source"]: r["n"] for r in judged.groupBy("source").agg(F.count_if("kept").alias("n")).collect()}
    assert kept == {"good": 100, "fine": 100, "bad": 0, None: 100}


def test_passages_match_brute_force(docs, rows):
    first = {}
    order = lambda i: 1 << 62 if i is None else i
    for doc_id, text, *_ in sorted(rows, key=lambda r: order(r[0])):
        words = WORD.findall(text or "")
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i:i + 50]), order(doc_id))
    got = {r["row"]["doc_id"]: r for r in passage_dedup.remove_passages(docs).collect()}
    assert any(r["n_removed"] for r in got.values())
    for doc_id, text, *_ in rows:
        words, kept, until = WORD.findall(text or ""), [], 0
        for i, w in enumerate(words):
            if i + 50 <= len(words) and first[tuple(words[i:i + 50])] < order(doc_id):
                until = i + 50
            kept += [w] if i >= until else []
        assert WORD.findall(got[doc_id]["kept"].decode()) == kept
        assert got[doc_id]["row"]["kept"] in ("clash", None)


def test_long_strings_match_brute_force(docs, rows):
    data = [(i, (t or "").encode()) for i, t, *_ in rows]
    seen = Counter(hashlib.md5(b[i:i + 400]).digest() for _, b in data for i in range(len(b) - 399))
    got = {r["row"]["doc_id"]: r for r in text_index.remove_matches(docs).collect()}
    for doc_id, b in data:
        kept, until = bytearray(), 0
        for i in range(len(b)):
            if i + 400 <= len(b) and seen[hashlib.md5(b[i:i + 400]).digest()] > 1:
                until = i + 400
            if i >= until:
                kept.append(b[i])
        assert bytes(got[doc_id]["kept"]) == bytes(kept)


@pytest.mark.parametrize("remove", [passage_dedup.remove_passages, text_index.remove_matches])
def test_a_passage_in_many_texts_is_dealt_by_window(spark, monkeypatch, remove):
    from conftest import prose
    common = prose(80, 120)
    rows = [(i, " ".join(prose(200 + i, 60) + common[i % 5:] + prose(300 + i, 60))) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    cut = lambda: {r["row"]["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in remove(df).collect()}
    together, tables, opened = cut(), [], repeats.opened
    monkeypatch.setattr(repeats, "BUCKET_STRETCHES", 10)
    monkeypatch.setattr(repeats, "opened", lambda *args: tables.append(opened(*args)) or tables[-1])
    assert cut() == together and sum(n > 0 for _, n, _ in together.values()) >= 39
    assert all(r["count"] <= 10 for r in tables[0].groupBy("bucket").count().collect())


def test_index_family_marks_matches_across_batches():
    rng = np.random.default_rng(0)
    prints = rng.integers(0, 5000, 9000).astype(np.uint64)
    family = text_index.IndexFamily(len(prints))
    for begin in range(0, len(prints), 700):
        part = prints[begin:begin + 700]
        family.add(part, np.arange(begin, begin + len(part)))
    counts = Counter(prints.tolist())
    assert family.repeated.tolist() == [int(counts[p] > 1) for p in prints.tolist()]
    assert len(family.levels) < 6


def test_near_duplicates_match_brute_force(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect() if r["doc_id"] is not None}
    for a, s in sets.items():
        if a is not None:
            like = [b for b, t in sets.items() if b is not None and s and 100 * len(s & t) >= 75 * len(s | t)]
            assert (got[a]["n_shingles"], got[a]["component_id"]) == (len(s), min(like, default=a))


def test_copies_below_the_limit_share_a_passage_and_stay_apart(spark):
    from conftest import prose
    # made up: one passage in many texts; pairs lie on both sides of the limit, and two long texts are sampled
    common, long = prose(70, 120), prose(71, 9000)
    texts = {i: common + prose(100 + i, 8 + 4 * (i % 12)) for i in range(60)}
    texts |= {60: long, 61: long[:8200] + prose(72, 700), 62: long[:6000] + prose(73, 2500)}
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in texts.items()}
    least = {i: i for i in sets}
    for _ in sets:
        for a, s in sets.items():
            least[a] = min(least[b] for b, t in sets.items() if 100 * len(s & t) >= 75 * len(s | t))
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(df).collect()} == least
    assert len(set(least.values())) > 5


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)]
    got = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 if i <= 40 else 100 for i in [*range(41), *range(100, 150)]}


def test_mix_meets_targets_and_repeats(spark):
    rng = np.random.default_rng(4)
    rows = [(i, ["a", "b", "c", None][min(3, int(rng.exponential(1)))], int(rng.integers(0, 400))) for i in range(4000)]
    docs = spark.createDataFrame(rows, "key long, source string, size long")
    first, again = source_mix.mix(docs).collect(), source_mix.mix(docs.repartition(7)).collect()
    assert {(r["key"], r["copies"]) for r in first} == {(r["key"], r["copies"]) for r in again}
    taken, target = Counter(), {}
    for r in first:
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    assert len(first) == 4000 and abs(sum(target.values()) - sum(r[2] for r in rows)) < 1
    assert all(abs(taken[s] - t) < 0.001 * t + 10 for s, t in target.items())


def test_few_documents_come_near_the_target_despite_a_long_one(spark):
    rng = np.random.default_rng(7)
    rows = [(f"{s}-{i}", f"s{s}", 3000 if i == 0 else int(rng.integers(20, 400))) for s in range(12) for i in range(30)]
    got = source_mix.mix(spark.createDataFrame(rows + [("empty", "s0", 0)], "key string, source string, size long")).groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target")).collect()
    assert len(got) == 12 and all(abs(r["taken"] - r["target"]) < 0.02 * r["target"] for r in got)


def test_model_beats_counts_and_adds_up(spark):
    from llm.gated_model import GatedModel
    from conftest import prose
    sides = [prose(s, 60) for s in (5, 6)]
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(sides[i % 2], 80))) for i in range(600)] + [(600, None), (None, "unseen words")]
    got = text_likelihood.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    held = [r for r in got if r["held_out"] and r["n_tokens"] > 5]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert len(got) == 602 and {r["doc_id"]: r["n_tokens"] for r in got}[600] == 1
    model = GatedModel.fresh(np.arange(256.0))
    h = rng.normal(size=(1, 16)).astype(np.float32).repeat(256, axis=0)
    assert abs(np.exp(model.log_probability(h, np.arange(256))).sum() - 1) < 1e-4


def test_quality_is_learned_from_texts_alone(spark):
    from conftest import prose
    rows = [(i, " ".join(w + ("" if i % 3 else " |") for w in prose(i, 40))) for i in range(900)] + [(900, None)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(900)] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = text_quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    held = [r for r in got if r["held_out"] and r["doc_id"] < 900]
    assert len(got) == 901 and np.mean([r["predicted"] == int(r["doc_id"] % 3 > 0) for r in held]) > 0.95


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    from conftest import prose
    item = prose(50, 40)
    reworded = [w if i % 7 else "other" for i, w in enumerate(item)]
    rows = [(1, " ".join(prose(51, 300) + item + prose(52, 300))), (2, " ".join(prose(53, 90) + reworded)),
            (3, " ".join(prose(54, 500))), (4, None), (5, " ".join(item[:12]))]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, None), (None, "x"), (7, " ")], "item_id long, text string")
    got = decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, 9), (2, 9)}


def test_items_are_found_when_the_benchmark_has_more_than_the_latent_space_has_axes(spark):
    from conftest import prose
    items = [prose(1000 + i, 40) for i in range(3 * decontamination.RANK)]
    rows = [(i, " ".join(prose(5000 + i, 100) + items[i] + prose(7000 + i, 100))) for i in range(0, len(items), 12)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(i, i) for i, _ in rows}


def test_items_longer_than_any_passage_are_found(spark):
    from conftest import prose
    items = {1: prose(60, 4000), 2: prose(61, 1500), 3: prose(62, 2000)}
    rows = [(1, " ".join(prose(63, 500) + items[1] + prose(64, 500))), (2, " ".join(items[2])),
            (3, " ".join(prose(65, 300) + items[3][:700] + prose(66, 300)))]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    got = decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["common"]) for r in got} == {(1, 1, 1.0), (2, 2, 1.0)}
    assert all(abs(r["first_word"] - (500 if r["doc_id"] == 1 else 0)) <= 256 for r in got)


def test_common_length_is_the_longest_common_subsequence():
    rng = np.random.default_rng(3)
    for _ in range(30):
        a, b = rng.integers(0, 5, 30), rng.integers(0, 5, 25)
        table = np.zeros((31, 26), int)
        for i in range(30):
            for j in range(25):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert decontamination.common_length(a, b) == table[-1, -1]


def test_license_notices(spark):
    texts = {1: "Licensed under the Apache License, Version 2.0 (the License)", 2: "CC by NC, cc BY-nc; under the MIT license",
             3: "the apache helicopter has a license", 4: None, 5: "Redistribution and use in source and binary forms, with or "
             "without modification, are permitted", 6: "Permission is hereby granted to nobody"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"])
           for r in license_scan.scan_licenses(df).collect()}
    assert got == {1: (1, 3, 3, "apache-2", "apache-2"), 2: (3, 0, 6, "cc-by-nc,mit", "cc-by-nc,mit"), 3: (0, None, None, "", ""),
                   4: (0, None, None, "", ""), 5: (0, None, None, "", ""), 6: (0, None, None, "", "")}


def test_license_texts_count_as_a_whole_and_restricted_variants_apart():
    plain = lambda t: re.sub(r"<\d+>", "Some Holder", t).replace("[", "").replace("]", "")
    mit, bsd = plain(license_scan._MIT), plain(license_scan._BSD_START + license_scan._BSD_END)
    # made up for the test: license texts with changed or added terms
    texts = {mit: "mit", mit.replace("as is", "\u201cAS IS\u201d"): "mit", mit.replace("without restriction", "for good only"): "",
             bsd: "bsd", bsd.replace("this software is provided", "no use in weapons this software is provided"): "",
             plain(license_scan._BSD_START + license_scan._BSD_ADVERTISING + license_scan._BSD_END): "bsd-4",
             "licensed under CC BY 4.0": "cc-by", "licensed under CC BY-NC 4.0": "cc-by-nc", "licensed under a CC BY-SA 4.0 license": "cc-by-sa",
             "Creative Commons Attribution-NoDerivatives 4.0 International License": "cc-by-nd"}
    assert license_scan.Scanner().scan(pa.array(list(texts)))["labels"] == list(texts.values())


def test_chats_read_back_exactly(spark):
    # made up for the test: texts and roles that imitate the template's marks
    hard = ["\\### Assistant: </turn> ok", "### User: x </turn>\n", "\\\\", "", None, "a: b \\# <", "é\n\n"]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(zip(["user", "assistant", "### x: y", None, "system", "assistant", "a\\:"], hard))]
    got = chat_format.conversation_digests(spark.createDataFrame(rows + [(None, 1, "user", "x")], "conv_id long, turn int, role string, text string"))
    one = {r["conv_id"]: r for r in got.collect()}
    want = hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in rows).encode()).hexdigest()
    assert one[1]["turns_sha256"] == want and one[1]["n_turns"] == 7 and not one[1]["valid_order"]
    assert one[1]["loss_sha256"] == hashlib.sha256((hard[1] + hard[5]).encode()).hexdigest() and None in one


@pytest.mark.parametrize("name", ["docs", "no_docs"])
def test_every_stage_keeps_the_columns(spark, request, name, data_root):
    docs = request.getfixturevalue(name)
    for label, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, f"{data_root}/sf0.001")
        assert out.columns[:len(docs.columns)] == docs.columns, label
        assert out.count() <= docs.count()


def test_empty_tables_give_empty_results(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for out in (text_likelihood.score_texts(no_docs), text_quality.score_quality(no_docs, labels),
                near_duplicates.near_duplicates(no_docs), text_index.remove_matches(no_docs), license_scan.scan_licenses(no_docs)):
        assert out.count() == 0


def test_a_mix_can_be_mixed_again(spark, docs, tmp_path):
    once = source_mix.mixed_documents(spark, docs, "")
    path = str(tmp_path / "twice")
    source_mix.mixed_documents(spark, once.withColumnRenamed("copies", "Copies"), "").write.parquet(path)
    assert [c for c in spark.read.parquet(path).columns if c.lower() == "copies"] == ["copies"]
