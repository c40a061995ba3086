"""Periodic runs against a brute-force search, on word sequences made for the tests."""

from __future__ import annotations

import random
import time
from hashlib import sha256

import pytest

from epimarket.llm.periodic_runs import collapse_runs, find_runs, periodic_runs, report_runs


def all_runs(words, min_words):
    """Every run, by comparing each word with the one a lag before it, for all lags."""
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        first = lag
        for i in range(lag, len(words) + 1):
            if i == len(words) or words[i] != words[i - lag]:
                if i - first + lag >= max(min_words, 2 * lag) and i > first:
                    found.setdefault((first - lag, i), lag)
                first = i + 1
    return sorted((a, b - a, lag) for (a, b), lag in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_match_brute_force(letters):
    rng = random.Random(letters)
    for _ in range(250):
        words = [rng.randrange(letters) for _ in range(rng.choice([0, 5, 12, 40, 150]))]
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(words) + 1)
            passage = words[start:start + rng.randint(1, 60)]
            words[start:start + 2 * len(passage)] = passage * rng.randint(2, 5)
        min_words = rng.choice([2, 5, 12])
        assert find_runs(words, min_words) == all_runs(words, min_words)


def test_very_repetitive_texts_stay_quick():
    start = time.perf_counter()
    assert find_runs(["x"] * 200_000) == [(0, 200_000, 1)]
    lines = [w for i in range(400) for w in ["-"] * 40 + [str(i)]]
    assert len(find_runs(lines)) == 400
    assert time.perf_counter() - start < 60


def test_documents_are_collapsed_to_one_period(spark):
    song = "we all fall down again " * 4
    texts = [None, "", " \n", "one", "intro " + song + "end", "a b " * 12, "x " * 11, "Dup dup " * 6, "y\x1cz " * 30000]
    docs = spark.createDataFrame([(i, t, "kept", "kept") for i, t in enumerate(texts)] + [(4, texts[4], "kept", "kept")],
                                 "doc_id long, text string, Runs string, detected string")
    got = periodic_runs(docs).orderBy("doc_id").collect()
    assert len(got) == len(texts) + 1 and all(r.detected == "kept" for r in got)
    by_id = {r.doc_id: r for r in got}
    assert by_id[4].collapsed == "intro we all fall down again end"
    assert [tuple(x) for x in by_id[4].runs] == [(1, 20, 5)]
    assert by_id[5].collapsed == "a b" and by_id[8].collapsed == "y\x1cz"
    assert all(by_id[i].runs == [] for i in (0, 1, 2, 3, 6)) and by_id[0].collapsed == "" and by_id[3].collapsed == "one"
    for r in report_runs(docs).collect():
        words = (texts[r.doc_id] or "").encode().split()
        runs = find_runs(words)
        best = max(runs, key=lambda x: (x[1], -x[0], -x[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == sha256(b" ".join(collapse_runs(words, runs))).hexdigest()
    assert periodic_runs(docs.limit(0)).count() == 0
