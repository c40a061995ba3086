"""Ranked search of documents by their words, exact to the last place.

Documents are indexed in segments of a bounded size. A segment holds, for every
term that an item asks for, the list of documents with it and their impacts
(what the term adds to a score), and a sparse table that gives the highest
impact in any stretch of the list at once. An item starts with the interval of
all documents. The sum of its terms' highest impacts bounds every score in an
interval. The interval with the highest bound is taken first and split at the
document with the highest impact, until no interval left can reach the k-th
best document. Short intervals are scored whole.

Counts that weigh terms (documents, lengths, documents with a term) cover the
whole table before any scoring.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epimarket.llm.texts import read_table

# Bytes of terms in lower case; ASCII characters that are no letters or digits separate terms.
_FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: stretches of letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_FOLDED).split()


SEGMENT_SCHEMA = ("ids binary, lengths binary, documents binary, times binary, term array<int>, frequency array<int>, "
                  "n_documents long, n_terms long")


class _SegmentWriter:
    """Collects documents and turns them into one row of SEGMENT_SCHEMA."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self.vocabulary = vocabulary
        self.ids, self.lengths, self.hits, self.n_hits = [], [], [], 0

    def add(self, doc_id: int, text: str | None) -> None:
        terms, known = terms_of(text), self.vocabulary
        if terms:
            hits = [known[t] for t in terms if t in known]
            self.ids.append(doc_id)
            self.lengths.append(len(terms))
            self.hits.append(np.array(hits, np.int64))
            self.n_hits += len(hits)

    def row(self) -> pa.RecordBatch:
        order = np.argsort(np.array(self.ids, np.int64), kind="stable")
        hits = [self.hits[i] for i in order]
        n = len(order)
        place = np.repeat(np.arange(n), [len(h) for h in hits])
        postings, times = np.unique(np.concatenate(hits) * n + place, return_counts=True)
        term, frequency = np.unique(postings // n, return_counts=True)
        lengths = np.array(self.lengths, np.int64)[order]
        values = [np.array(self.ids, np.int64)[order].tobytes(), lengths.tobytes(), (postings % n).astype(np.int32).tobytes(),
                  times.astype(np.int32).tobytes(), term.tolist(), frequency.tolist(), n, int(lengths.sum())]
        types = [pa.binary()] * 4 + [pa.list_(pa.int32())] * 2 + [pa.int64()] * 2
        names = [f.strip().split()[0] for f in SEGMENT_SCHEMA.split(",")]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)


class Segment:
    """Posting lists of a segment with impacts and their sparse tables."""

    def __init__(self, row: dict, weights: np.ndarray, n_documents: int, n_terms: int):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.documents = np.frombuffer(row["documents"], np.int32).astype(np.int64)
        times = np.frombuffer(row["times"], np.int32).astype(np.int64)
        term, counts = np.array(row["term"], int), np.array(row["frequency"], int)
        self.size = len(self.ids)
        self.begin, self.end = np.zeros(len(weights), int), np.zeros(len(weights), int)
        self.end[term] = np.cumsum(counts)
        self.begin[term] = self.end[term] - counts
        size = 25 + 75 * np.frombuffer(row["lengths"], np.int64) * n_documents // n_terms
        of = np.repeat(term, counts)
        self.keys = of * self.size + self.documents
        self.impact = weights[of] * (1_000_000_000 * times // (1000 * times + 8 * size[self.documents]))
        # highest[j][i]: where among the 2**j postings from i on the impact is highest, the first such place.
        self.highest = [np.arange(len(of), dtype=np.int32)]
        while 2 << (len(self.highest) - 1) <= counts.max(initial=0):
            last, half = self.highest[-1], 1 << (len(self.highest) - 1)
            left, right = last[:-half], last[half:]
            self.highest.append(np.where(self.impact[left] >= self.impact[right], left, right))

    def _peaks(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each stretch of postings (none empty), where its impact is highest."""
        level = np.frexp((end - begin).astype(float))[1] - 1
        peaks = np.empty(len(begin), int)
        for j in np.unique(level).tolist():
            own = level == j
            left, right = self.highest[j][begin[own]], self.highest[j][end[own] - (1 << j)]
            peaks[own] = np.where(self.impact[left] >= self.impact[right], left, right)
        return peaks

    def _interval(self, item: tuple, first: int, last: int, begin: np.ndarray, end: np.ndarray) -> tuple | None:
        """An interval of documents with its bound, ready for the heap; None if no document in it has a term."""
        some = end > begin
        if not some.any():
            return None
        terms, times = item[0][some], item[1][some]
        begin, end = begin[some], end[some]
        peaks = self._peaks(begin, end)
        gains = times * self.impact[peaks]
        split = int(self.documents[peaks[gains.argmax()]])
        return -int(gains.sum()), first, last, split, (terms, times), begin, end

    def search(self, terms: np.ndarray, times: np.ndarray, best: list[tuple[int, int]], k: int, short: int = 256) -> None:
        """Bring ``best``, a heap of at most ``k`` pairs (score, -id), up to date with this segment's documents."""
        start = self._interval((terms, times), 0, self.size, self.begin[terms], self.end[terms])
        waiting = [start] if start else []
        while waiting:
            bound, first, last, split, item, begin, end = heapq.heappop(waiting)
            if len(best) == k and (-bound, -int(self.ids[first])) <= best[0]:
                return
            if last - first <= short:
                self._score(item, first, last, begin, end, best, k)
                continue
            # The split document alone, what lies on either side, and a long side in halves.
            middle = (first + last) // 2
            cuts = sorted({first, split, split + 1, last} | ({middle} if abs(split - middle) > (last - first) // 3 else set()))
            edges = [begin, *(np.searchsorted(self.keys, item[0] * self.size + c) for c in cuts[1:-1]), end]
            for a, b, left, right in zip(cuts, cuts[1:], edges, edges[1:]):
                if b == a + 1:
                    self._score(item, a, b, left, right, best, k)
                elif (part := self._interval(item, a, b, left, right)):
                    heapq.heappush(waiting, part)

    def _score(self, item, first, last, begin, end, best, k) -> None:
        """Score every document from ``first`` to before ``last``."""
        counts = end - begin
        own = np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        # Sums stay far below 2**53, so doubles hold them exactly.
        scores = np.bincount(self.documents[own] - first, np.repeat(item[1], counts) * self.impact[own], last - first)
        least = best[0][0] if len(best) == k else 1
        for i in np.flatnonzero(scores >= max(1, least)).tolist():
            found = int(scores[i]), -int(self.ids[first + i])
            if len(best) < k:
                heapq.heappush(best, found)
            elif found > best[0]:
                heapq.heapreplace(best, found)


def _search_part(docs: DataFrame, items: pa.Table, id_type: T.DataType, k: int, segment_docs: int,
                 segment_hits: int) -> DataFrame:
    """Each task's best documents for the given items."""
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    asked = []
    for text in items["text"].to_pylist():
        numbers = np.array([vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(text)], int)
        asked.append(np.unique(numbers, return_counts=True))
    known = spark.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _SegmentWriter(known.value)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                writer.add(doc_id, text.as_py())
                if len(writer.ids) >= segment_docs or writer.n_hits >= segment_hits:
                    yield writer.row()
                    writer = _SegmentWriter(known.value)
        if writer.ids:
            yield writer.row()

    segments = docs.mapInArrow(index, SEGMENT_SCHEMA).checkpoint()
    n_documents, n_terms = segments.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    counts = (segments.select(F.inline(F.arrays_zip("term", "frequency"))).groupBy("term")
              .agg(F.sum("frequency").alias("n")).collect())  # one row per term of the items
    for r in counts:
        weights[r["term"]] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * r["n"] + 1)))
    sent = spark.sparkContext.broadcast((asked, weights, items["item_id"].combine_chunks()))
    schema = T.StructType([T.StructField("item_id", id_type), T.StructField("doc_id", T.LongType()),
                           T.StructField("score", T.LongType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights, ids = sent.value
        best = [[] for _ in asked]
        for batch in batches:
            for i in range(batch.num_rows):
                segment = Segment(batch.slice(i, 1).to_pylist()[0], weights, n_documents, n_terms)
                for (terms, times), own in zip(asked, best):
                    segment.search(terms, times, own, k)
        rows = [(i, -doc, score) for i, own in enumerate(best) for score, doc in own]
        if rows:
            item, doc, score = zip(*rows)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(item)), pa.array(doc, pa.int64()), pa.array(score, pa.int64())],
                                             schema.names)

    return segments.select(*(f.name for f in segments.schema)).mapInArrow(search, schema)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, part_bytes: int = 8 << 20, segment_docs: int = 4096,
                   segment_hits: int = 1 << 20) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank``, ``doc_id``, ``score``, equal scores by ascending id.

    ``docs`` has ``doc_id`` (integer) and ``text``, ``items`` has ``item_id``
    and ``text``. Every occurrence of a term in an item counts. Only documents
    with a score above 0 are returned, so an item without terms, or with terms
    that no document has, gets no rows. Null texts have no terms. Documents
    with a null id take no part; those that repeat an id stand for themselves.
    An item that repeats an id counts once, with the least of its texts.

    Items are searched in parts with about ``part_bytes`` of text, each over all documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(F.col("doc_id").isNotNull())
    items = items.groupBy("item_id").agg(F.min("text").alias("text")).filter(F.col("text").isNotNull())
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes))
    found = None
    for part in range(parts):
        chosen = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id").toArrow()
        here = _search_part(docs, chosen, items.schema["item_id"].dataType, k, segment_docs, segment_hits)
        here = here.checkpoint() if parts > 1 else here
        found = here if found is None else found.union(here)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def search_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents of ``documents`` that match each item of ``benchmark`` best."""
    return rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
