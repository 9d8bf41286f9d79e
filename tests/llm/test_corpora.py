"""Operators that compare the texts of a whole table. All texts are made up for the tests."""

import collections
import random
import textwrap
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from datasets import tables
from flightdeck.llm import leaks, licences, mixing, neardup
from flightdeck.llm.components import connected_components
from flightdeck.llm.urls import Rule, judge_urls


def docs_of(spark, texts, **more):
    rows = [(i, t, more.get("source", "s"), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, slot string")


def brute_groups(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        runs = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}
        sets.append(runs if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group, [len(s) for s in sets]


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, size, percent):
    monkeypatch.setattr(neardup, "TEXTS_PER_BLOCK", 8)  # so that groups span several blocks
    monkeypatch.setattr(neardup, "MEMBERS_PER_BLOCK", 600)
    monkeypatch.setattr(neardup, "OFTEN", 40)  # so that only texts with copies are common
    rng = random.Random(4)
    texts = [None, "", "one two", "One TWO", "\n", "x"]
    for _ in range(5):
        text = [f"w{rng.randrange(400)}" for _ in range(90)]
        for _ in range(14):
            texts.append(" ".join(text))
            text[rng.randrange(90)] = f"n{rng.randrange(400)}"
    found = sorted(neardup.near_duplicates(docs_of(spark, texts), size, percent).collect())
    groups, sizes = brute_groups(texts, size, percent)
    assert [r.component_id for r in found] == groups
    assert [r.n_shingles for r in found] == sizes
    assert [r.kept for r in found] == [r.doc_id == r.component_id for r in found]


def test_near_duplicates_of_odd_tables(spark):
    empty = docs_of(spark, []).limit(0)
    assert neardup.near_duplicates(empty).count() == 0
    twice = docs_of(spark, ["a b c d e f", "a b c d e f"]).withColumn("doc_id", F.lit(None).cast("long"))
    assert [r.kept for r in neardup.near_duplicates(twice).collect()] == [True, True]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
    assert len(found) == len(want) and {r.node: r.component for r in found} == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_search_equals_full_scores():
    rng = np.random.default_rng(0)
    items = [(i, " ".join(f"w{w}" for w in rng.zipf(1.4, 60) % 300), "the end now") for i in range(90)]
    index = leaks.Index(items)
    for _ in range(60):
        terms = np.unique(rng.integers(0, len(index.vocabulary), 50)).tolist()
        full = np.zeros(len(index.item_of))
        for term in terms:
            parts, weights = index.postings[term]
            full[parts] += weights
        for least in (0.1, 0.25):
            found = index.search(terms, list(range(index.block_count)), least)
            assert sorted(part for part, _ in found) == np.flatnonzero(full >= least).tolist()


def test_leaks(spark):
    rng = random.Random(1)

    def words(n):
        return " ".join(f"{rng.choice('abcdef')}{rng.randrange(900)}" for _ in range(n))

    items = [words(30) + ". " + words(5) + "." for _ in range(20)] + [words(300), "Short one.", "", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [words(500) + " " + items[3] + " " + words(500), items[4].upper(), words(200) + items[20], words(2000)]
    texts += [" ".join(items[5].split()[:20]), None, "", items[6] + "\n" + items[7]]
    found = leaks.find_leaks(docs_of(spark, texts), leaks.as_questions(benchmark)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 3), (1, 4), (2, 20), (7, 6), (7, 7)}
    assert leaks.find_leaks(docs_of(spark, texts), leaks.as_questions(benchmark.limit(0))).count() == 0


def ideal_mix(sources, steps):
    """Blocks of each source (weight, blocks) that have flowed by each slot, as exact fractions."""
    had, shares = {s: Fraction(0) for s in sources}, []
    for _ in range(steps + 1):
        shares.append(dict(had))
        left = Fraction(1)
        while left and (active := [s for s, (_, n) in sources.items() if had[s] < n]):
            total = sum(sources[s][0] for s in active)
            step = min([left, *((sources[s][1] - had[s]) * Fraction(total, sources[s][0]) for s in active)])
            for s in active:
                had[s] += step * Fraction(sources[s][0], total)
            left -= step
    return shares


def earliest_deadline_first(sources):
    """Slots taken one after the other: of all released blocks the one with the earliest deadline."""
    steps = sum(n for _, n in sources.values())
    ideal, placed, slots = ideal_mix(sources, steps), dict.fromkeys(sources, 0), {}
    deadline = {(s, k): next(t for t in range(steps + 1) if ideal[t][s] >= k + 1) for s, (_, n) in sources.items() for k in range(n)}
    for slot in range(steps):
        released = [(deadline[s, k], s, k) for s, k in placed.items() if k < sources[s][1] and ideal[slot + 1][s] > k]
        _, s, k = min(released)
        slots[s, k], placed[s] = slot, k + 1
        assert all(abs(placed[s] - ideal[slot + 1][s]) < 1 for s in sources)
    return slots


@pytest.mark.parametrize("stretch, lead", [(1000, 300), (32, 24), (7, 1)])
def test_schedule_equals_slots_taken_one_by_one(spark, monkeypatch, stretch, lead):
    monkeypatch.setattr(mixing, "STRETCH", stretch)
    monkeypatch.setattr(mixing, "LEAD", lead)
    monkeypatch.setattr(mixing, "WEIGHT_UNITS", 1024)
    rng = random.Random(stretch)
    cuts = sorted(rng.sample(range(1, 1024), 11))
    sources = {f"s{i:02}": (b - a, rng.choice([1, 3, 20, 90])) for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, 1024]))}
    rows = spark.createDataFrame([(s, float(w), n) for s, (w, n) in sources.items()], "pool string, weight double, blocks long")
    found = {(r.pool, r.block): r.slot for r in mixing.schedule(rows).collect()}
    assert sorted(found.values()) == list(range(sum(n for _, n in sources.values())))
    if lead > 1:
        assert found == earliest_deadline_first(sources)
    ideal = ideal_mix(sources, len(found))
    for (s, k), slot in found.items():
        assert ideal[slot + 1][s] > k and ideal[slot][s] < k + 1


def assert_within_one_block(rows, weights, chars, block_chars):
    """Each block comes after its start and before its end in the ideal mix, where all sources flow at once."""
    names = list(chars)
    weight = np.array([weights(name) for name in names])
    blocks = np.array([-(-chars[name] // block_chars) for name in names])
    placed = {(r.source, r.block): r.place for r in rows}
    assert len(placed) == len(set(placed.values())) == len({(r.source, r.block, r.place) for r in rows})
    assert max(placed.values()) < blocks.sum()
    for (source, block), place in placed.items():
        own = weight[names.index(source)]
        start, end = (np.minimum(weight * had / own, blocks).sum() for had in (block, block + 1))
        assert start - 1 < place + 1e-6 and place < end + 1e-6


def test_mix_stays_within_one_block(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('x', 40 + int(id % 30)) AS text",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 = 1 THEN NULL ELSE concat('s', id % 4) END AS source", "1 AS slot")
    weight = F.when(F.col("source") == "hot", 5).when(F.col("source").isNull(), 1).otherwise(2)
    found = mixing.mix(docs, weight, block_chars=500).select("row.*", F.col("slot").alias("place"), "block").drop("slot")
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == list(range(3000))
    chars = collections.Counter()
    for r in rows:
        chars[r.source] += len(r.text)
    assert_within_one_block(rows, lambda source: {"hot": 5, None: 1}.get(source, 2), chars, 500)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_of_many_sources_keeps_each_weight(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "repeat('x', 100) AS text", "if(id < 6000, concat('big', id % 3), concat('s', id % 700)) AS source")
    weight = F.when(F.col("source").startswith("big"), F.lit(271.3)).when(F.col("source") == "s5", 9.7).otherwise(1.1)
    rows = mixing.mix(docs, weight, block_chars=100).select("row.source", F.col("slot").alias("place"), "block").collect()
    assert len(rows) == len({r.place for r in rows}) == 9000
    chars = collections.Counter(r.source for r in rows)
    assert_within_one_block(rows, lambda source: 271.3 if source[0] == "b" else 9.7 if source == "s5" else 1.1, chars, 1)


def test_mix_of_odd_rows(spark):
    rows = [(1, None, None), (2, "", "a"), (2, "", "a"), (3, "x" * 5000, "a"), (None, "y", "b"), (4, "z" * 7, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS slot", "2 AS block", "'c' AS pool")
    found = mixing.mix(docs, block_chars=10).collect()
    assert sorted(((r.row.doc_id or 0, r.row.text, r.row.source) for r in found), key=str) == sorted(((i or 0, t, s) for i, t, s in rows), key=str)
    assert all(0 <= r.slot < 502 for r in found)


def test_licence_notices(spark):
    prose = ["They walked along the river until dusk.", "The driving licence had expired."]
    docs = docs_of(spark, [f"{p}\n{n}\n\n{p}" for notices in licences.TEMPLATES.values() for n in notices[:1] for p in prose] + prose * 30 + [None, ""])
    found = licences.find_notices(docs).collect()
    assert {(r.doc_id, r.line_no, r.family) for r in found} == {
        (2 * i + k, 1, family) for i, family in enumerate(licences.TEMPLATES) for k in (0, 1)}


def test_licences_are_learnt_from_every_paragraph(spark, monkeypatch):
    learnt, train = [], licences.train
    monkeypatch.setattr(licences, "train", lambda plain, *rest: learnt.append(plain.count()) or train(plain, *rest))
    docs = docs_of(spark, ["They walked along the river until dusk.\nThen home."] * 1500 + ["Released under the MIT License.", None])
    assert [(r.doc_id, r.family) for r in licences.find_notices(docs).collect()] == [(1500, "MIT")]
    assert learnt == [3000]


def test_wrapped_licence_notices(spark):
    prose = "They walked along the river until dusk.\nThen they went home by the old road."
    notices = [(family, notice) for family, known in licences.TEMPLATES.items() for notice in known if len(notice) > 140]
    headers = ["\n".join(f" * {line}" for line in textwrap.wrap(notice, 72)) for _, notice in notices]
    short = "Released under the MIT License."
    texts = [f"{prose}\n *\n{header}\n *\n{prose}" for header in headers] + [f"{prose}\n{header}\n{prose}" for header in headers]
    texts += [f"{prose}\n{short}\n{prose}"] + [prose] * 60
    found = licences.find_notices(docs_of(spark, texts)).collect()
    n = len(notices)
    want = [(i, 3, family) for i, (family, _) in enumerate(notices)] + [(n + i, 0, family) for i, (family, _) in enumerate(notices)]
    alone = [(0, 3, "Apache"), (n, 2, "Apache"), (2 * n, 2, "MIT")]  # lines that say enough by themselves
    for i, (family, _) in enumerate(notices):
        alone += [(i, 4, family), (n + i, 3, family)] if family in ("AGPL", "LGPL") else []
    assert sorted((r.doc_id, r.line_no, r.family) for r in found) == sorted([*want, *alone])


def test_the_last_part_of_an_item_is_as_long_as_the_others():
    words = [f"word{i}" for i in range(leaks.PART)]
    index = leaks.Index([(1, " ".join(words), "the"), (2, "a short question", "and answer"), (3, "", "")])
    assert index.item_of == [0, 0, 1]
    assert not list(index.passages(leaks.plain_words("the " + "other " * 300), 0.6))
    assert [leak[0] for leak in index.leaks("x " * 70 + " ".join([*words, "the"]), 0.6, 0.6)] == [1]


def test_licences_of_one_kind_are_told_apart(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
           "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.")
    texts = {"GPL": gnu.format("program", ""), "LGPL": gnu.format("library", "Lesser "), "AGPL": gnu.format("program", "Affero "),
             "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee "
                    "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."}
    docs = docs_of(spark, [*texts.values()] + ["They walked along the river until dusk.\nThen home."] * 60)
    found = licences.find_notices(docs)
    assert [r.family for r in sorted(found.collect())] == [*texts]
    assert dict(found.dtypes)["line_no"] == "int"


def test_url_filter(spark):
    urls = ["HTTPS://WWW.Example.com/en/a?b#c", None, "no", "a://b", "http://x.org#y/z", "http://q.net/es/1", "http://ex.org:80/p/index.html", "https://en.example.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("key", F.lit("clash"))
    listed = spark.createDataFrame([("https://www.ex.org/p/",), (None,), ("https://m.ex.org/p",), ("",)], "url string")
    rules = [Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"), Rule("block", "net/es/")]
    found = [tuple(r)[1:] for r in sorted(judge_urls(pages, listed, rules).collect())]
    assert found == [
        ("www.example.com", "/en/a", "www.example.com/en/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("b", "", None, "allow"), ("x.org", "", None, "allow"), ("q.net", "/es/1", "net/es/", "block"),
        ("ex.org:80", "/p/index.html", None, "block"), ("en.example.com", "/en/", "example.com/en/", "block")]
    many = spark.range(4000).selectExpr("id AS page_id", "concat('http://h', id % 50, '.org/', id) AS url")
    blocked = judge_urls(many, many.where("page_id % 7 = 0").select("url"), []).where("verdict = 'block'")
    assert sorted(r.page_id for r in blocked.collect()) == list(range(0, 4000, 7))


def test_pipeline(spark):
    docs = spark.read.parquet(f"{tables('odd')}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, tables("odd"))
        if name != "source_mix":
            assert kept.columns == docs.columns
            assert stage(spark, docs.limit(0), tables("odd")).count() == 0
    done = corpus_pipeline.run(spark, tables("odd"))
    ids = [r.doc_id for r in done.select("doc_id").collect()]
    assert len(set(ids)) == len(ids) > 600
    assert done.columns == [*docs.columns, "mix_slot"]
