"""Ranked search, against a plain loop over all documents and items."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from larder.llm.search import item_scores, mine_shared_sets, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = ["the", "The", "of", "and", "river", "délta", "x9", "ИЮНЬ", "stone", "İ", "a_b", "sea side", "k\x00m"] + [f"w{i}" for i in range(40)]


def terms_of(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, k):
    counted = {i: Counter(terms_of(t)) for i, t in docs}
    n, total = sum(bool(c) for c in counted.values()), sum(sum(c.values()) for c in counted.values())
    df = Counter(t for c in counted.values() for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, own in counted.items():
            m = 25 + 75 * sum(own.values()) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in terms_of(text) if t in own)
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])}
    return out


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    docs = [" ".join(r.choices(WORDS, k=r.randint(1, 60))) for _ in range(300)]
    docs = list(enumerate(docs + docs[:1] * 30 + [None, "", "...", "the " * 4000]))
    shared = " ".join(WORDS[:9])
    items = [(i, shared * (i % 2) + " " + " ".join(r.choices(WORDS, k=9))) for i in range(25)] + [(30, None), (31, "?"), (32, "nowhere"), (33, docs[0][1])]
    return docs, items


@pytest.mark.parametrize("block_items", [512, 5])
def test_search_equals_a_plain_loop(spark, texts, scratch, block_items):
    docs, items = texts
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int").repartition(4)
    wanted = spark.createDataFrame([*items, (None, "the")], "item_id long, text string")
    found = {tuple(r) for r in search(table, wanted, scratch + "/a", k=4, block_items=block_items).collect()}
    assert found == plain_search(docs, items, 4)


def test_empty_tables(spark, texts, scratch):
    docs = spark.createDataFrame(texts[0], "doc_id long, text string")
    items = spark.createDataFrame(texts[1], "item_id long, text string")
    assert search(docs.where("doc_id < 0"), items, scratch + "/a").count() == 0
    assert search(docs, items.where("item_id < 0"), scratch + "/b").count() == 0


def test_shared_sets_save_work_and_keep_every_score():
    r = np.random.default_rng(0)
    items = [{int(t): int(r.integers(1, 3)) for t in r.choice(12, 8, replace=False)} | {20: 1, 21: 1, 22: 2} for _ in range(30)]
    plan = mine_shared_sets(items)
    by_term = r.integers(0, 99, (23, 7))
    assert (item_scores(plan, by_term) == [sum(by_term[t] * times for t, times in item.items()) for item in items]).all()
    additions = sum(len(new) for new, *_ in plan.rounds) + sum(len(own) - 1 for own in plan.items)
    assert additions < sum(len(item) - 1 for item in items) / 2
