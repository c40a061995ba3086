"""Periodic runs of words: stretches in which the same passage follows itself.

An online dynamic program over diagonals reads a text word by word. A diagonal
is a lag; its match length counts how many words in a row equal the word one
lag before. The earlier occurrences of a word open and lengthen diagonals, and
a diagonal that ends long enough gives a run at once. Only diagonals that match
are held.

Two rules keep very repetitive texts from opening a diagonal for every pair of
equal words, without losing a run:

- a run with a long period matches over at least that many words, so long lags
  need looking up only at every so many words, and open only if half of that
  match is behind them;
- inside a run, a longer lag can only belong to another run if that run reaches
  past this one's start or end, so it is looked up there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimarket.llm.texts import per_text, spare_name

_SHORT_LAG = 32


def _last_equal_windows(numbers: list[int], window: int) -> list[int]:
    """For each word, where the latest earlier window of ``window`` words equal to the one ending here ends, or -1.

    Windows are compared by hash; whoever follows the links compares the words.
    """
    row = np.array(numbers, np.uint64)
    n = len(row) - window + 1
    key = np.zeros(n, np.uint64)
    for k in range(window):
        key = key * np.uint64(0x9E3779B97F4A7C15) + row[k:n + k] + np.uint64(1)
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    again = np.flatnonzero(ranked[1:] == ranked[:-1])
    last = np.full(len(row), -1)
    last[order[again + 1] + window - 1] = order[again] + window - 1
    return last.tolist() if len(again) else []


def find_runs(words: list, min_words: int = 12) -> list[tuple[int, int, int]]:
    """Every run in ``words`` as (start, length, smallest period), by start, then period.

    A run is a stretch of at least ``min_words`` words and two periods that no
    neighbouring word extends.
    """
    index: dict = {}
    numbers = [index.setdefault(w, len(index)) for w in words]
    n, window = len(numbers), (min_words + 1) // 2
    if n < min_words:
        return []
    last = _last_equal_windows(numbers, window)
    nearby, packed = max(_SHORT_LAG, 2 * window), np.array(numbers, np.uint32).tobytes()
    # Words at which a lag may open while no diagonal matches.
    openings = [i for i, j in enumerate(last) if j >= 0 and i - j <= max(nearby, 8 * (i & -i))]
    openings.append(n)
    matching: dict[int, int] = {}  # lag -> first word of the match
    found: dict[tuple[int, int], int] = {}

    def end(lag: int, stop: int) -> int:
        """Close a diagonal; returns its lag if it gave a run."""
        first = matching.pop(lag)
        if stop - first < max(lag, min_words - lag):
            return 0
        place = first - lag, stop
        found[place] = min(lag, found.get(place, lag))
        return lag

    turn = i = 0
    while True:
        if not matching:
            while openings[turn] < i:
                turn += 1
            i = openings[turn]
        if i == n:
            break
        word, ended = numbers[i], 0
        if matching:
            for lag in [d for d in matching if numbers[i - d] != word]:
                ended = max(ended, end(lag, i))
        j = last[i]
        furthest = max(0, i - max(nearby, 8 * (i & -i), 2 * ended))
        if j >= furthest:
            period = min((d for d, first in matching.items() if i + 1 - first >= max(d, min_words - d)), default=0)
            start = matching[period] - period if period else 0
            while j >= furthest:
                lag = i - j
                inside = period and lag > period and j >= start
                if inside and j >= start + period and furthest >= start + period:
                    break
                if lag not in matching and not (inside and (lag % period == 0 or j >= start + period)):
                    first = i + 1 - max(1, lag // 2)
                    if first >= lag and packed[4 * first:4 * i + 4] == packed[4 * (first - lag):4 * (i - lag) + 4]:
                        while first > lag and numbers[first - 1] == numbers[first - 1 - lag]:
                            first -= 1
                        matching[lag] = first
                j = last[j]
        i += 1
    for lag in list(matching):
        end(lag, n)
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def collapse_runs(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` without those that any run holds after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [w for w, kept in zip(words, keep.tolist()) if kept]


RUN_FIELDS = {"starts": "array<long>", "lengths": "array<long>", "periods": "array<long>", "collapsed": "string"}


def periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """``docs`` with ``runs`` (structs of start, length and period in words) and ``collapsed``, one row per row.

    Words are separated by ASCII white space and numbered from 0. ``collapsed``
    is the text with one period of each run, its words joined by single spaces.
    Null and empty texts have no runs and collapse to the empty text. Columns
    ``runs`` and ``collapsed`` that are already there are replaced.
    """
    def detect(text: str | None) -> tuple:
        words = (text or "").encode("utf-8", "replace").split()
        runs = find_runs(words, min_words)
        kept = collapse_runs(words, runs) if runs else words
        return *([list(x) for x in zip(*runs)] or [[], [], []]), b" ".join(kept).decode()

    made = spare_name(docs, "detected")
    each = F.arrays_zip(F.col(made)["starts"].alias("start"), F.col(made)["lengths"].alias("length"),
                        F.col(made)["periods"].alias("period"))
    return (docs.withColumn(made, per_text(lambda: detect, RUN_FIELDS))
            .withColumns({"runs": each, "collapsed": F.col(made)["collapsed"]}).drop(made))


def report_runs(docs: DataFrame) -> DataFrame:
    """Per row its ``doc_id``, number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the shorter
    period. A text without runs has nulls for the longest one.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"),
        F.lit("\n"))), "")
    found = periodic_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
