"""Ranked search against scoring every document for every item, on texts made for the tests."""

from __future__ import annotations

import math
import random
import re

import pytest

from epimarket.llm.ranked_search import rank_documents, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def score_all(docs, items, k):
    """The best ``k`` documents of each item by scoring all of them."""
    texts = [(doc, split(text)) for doc, text in docs if doc is not None]
    texts = [(doc, terms) for doc, terms in texts if terms]
    n, total = len(texts), sum(len(t) for _, t in texts)
    held = {}
    for _, terms in texts:
        for t in set(terms):
            held[t] = held.get(t, 0) + 1
    want = {}
    for item, text in items:
        rows = []
        for doc, terms in texts:
            m = 25 + 75 * len(terms) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (10**9 * terms.count(t) // (1000 * terms.count(t) + 8 * m)) for t in split(text) if t in held)
            if score > 0:
                rows.append((-score, doc))
        want |= {(item, i + 1): (doc, -s) for i, (s, doc) in enumerate(sorted(rows)[:k])}
    return want


@pytest.mark.parametrize("sizes", [{}, {"segment_docs": 7}, {"segment_hits": 200}, {"part_bytes": 60}])
def test_ranking_equals_scoring_all_documents(spark, sizes):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcé", k=3)) for _ in range(60)]
    docs = [(i, " ".join(rng.choices(words, weights=range(60, 0, -1), k=rng.randint(1, 80)))) for i in range(900)]
    docs += [(1000 + i, docs[3][1].upper().replace("É", "é")) for i in range(40)]  # copies tie
    docs += [(2000, None), (2001, ""), (2002, "?! ..."), (2003, "word " * 5000), (None, docs[3][1]), (5, docs[5][1])]
    items = [(i, ", ".join(rng.choices(words, k=rng.randint(1, 25)))) for i in range(12)]
    items += [(20, docs[3][1]), (21, None), (22, ""), (23, "nowhere"), (24, "Word-word"), items[0]]
    table = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, doc_id int")
    got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rank_documents(table, asked, 6, **sizes).collect()}
    assert got == score_all(docs, dict(items).items(), 6)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{x}_id long, text string") for x in ("doc", "item"))
    assert rank_documents(docs, items.limit(0)).count() == rank_documents(docs.limit(0), items).count() == 0


def test_terms():
    assert terms_of("It's É-x_9\x85Z") == ["it".encode(), b"s", "É".encode(), b"x", "9\x85z".encode()]
