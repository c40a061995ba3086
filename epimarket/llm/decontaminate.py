"""Finding and removing benchmark text that leaked into documents.

Every run of ten benchmark words is hashed; the hashes travel to all tasks,
which slide the same window over the documents, look each window up, compare
the words themselves on a hit, and report the covered words and the items they
come from. A benchmark beyond the size one task may hold is handled in parts.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epimarket.llm.texts import per_text, read_table, spare_name

WINDOW = 10
# Letters and digits of ASCII and everything beyond ASCII make words; A-Z count as a-z.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
              for c in range(256))
_FACTORS = np.random.default_rng(3).integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)

SCAN_FIELDS = {"n_words": "long", "starts": "array<long>", "ends": "array<long>", "items": "array<string>"}


def words_of(text: str | None) -> list[bytes]:
    """Normalised words of a text; none for null."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class WindowIndex:
    """Distinct windows of benchmark items, by length, with the items that have them."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.ids: dict[bytes, int] = {}
        windows: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for item, text in items:
            codes = [self.ids.setdefault(w, len(self.ids)) for w in words_of(text)]
            size = min(WINDOW, len(codes))
            for i in range(len(codes) - size + 1 if size else 0):
                windows.setdefault(size, {}).setdefault(tuple(codes[i:i + size]), set()).update([item] if item is not None else [])
        self.by_size = []
        for size, found in sorted(windows.items()):
            rows = np.array(list(found), np.int64).reshape(-1, size)
            hashes = self._hashes(rows)
            order = np.argsort(hashes, kind="stable")
            owners = list(found.values())
            self.by_size.append((size, hashes[order], rows[order], [tuple(owners[i]) for i in order]))

    @staticmethod
    def _hashes(rows: np.ndarray) -> np.ndarray:
        return ((rows + 1).astype(np.uint64) * _FACTORS[:rows.shape[1]]).sum(1, dtype=np.uint64)

    def scan(self, text: str | None) -> tuple[int, list[int], list[int], list[str]]:
        """SCAN_FIELDS: number of words, covered word ranges that do not touch, items found."""
        words = words_of(text)
        codes = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.concatenate([[0], np.cumsum(codes < 0)])
        covered, items = None, set()
        for size, hashes, rows, owners in self.by_size:
            if len(words) < size:
                continue
            starts = np.flatnonzero(unknown[size:] == unknown[:-size])
            if not len(starts):
                continue
            candidates = codes[starts[:, None] + np.arange(size)]
            own = self._hashes(candidates)
            first, last = np.searchsorted(hashes, own), np.searchsorted(hashes, own, "right")
            for hit in np.flatnonzero(last > first):
                for at in range(first[hit], last[hit]):
                    if (rows[at] == candidates[hit]).all():
                        if covered is None:
                            covered = np.zeros(len(words) + 1, np.int8)
                        covered[starts[hit]:starts[hit] + size] = 1
                        items.update(owners[at])
        if covered is None:
            return len(words), [], [], []
        edges = np.diff(covered, prepend=np.int8(0))
        return (len(words), np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist(), sorted(items))


def _covered(spans: Column) -> Column:
    """Words covered by ``spans`` (structs of start and end), which may overlap."""
    return F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(s["start"], acc["end"]))).alias("n"),
            F.greatest(acc["end"], s["end"]).alias("end")), lambda acc: acc["n"])


def scan_leaks(docs: DataFrame, benchmark: DataFrame, column: str, max_index_bytes: int) -> DataFrame:
    """``docs`` with a struct ``column`` of n_words, spans (which may overlap) and items, one row per row.

    At most ``max_index_bytes`` of benchmark text is indexed and broadcast at a
    time. A larger benchmark is cut into parts by a hash of the item, each part
    scans all documents, and only documents with hits are merged by id and text.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").filter(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // max_index_bytes) or 1
    s = F.col(column)

    def scanned(part: int) -> DataFrame:
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part) if parts > 1 else items
        index = WindowIndex([tuple(r) for r in own.distinct().collect()])
        return (docs.withColumn(column, per_text(lambda: index.scan, SCAN_FIELDS))
                .withColumn(column, F.struct(
                    s["n_words"].alias("n_words"),
                    F.arrays_zip(s["starts"].alias("start"), s["ends"].alias("end")).alias("spans"),
                    s["items"].alias("items"))))

    found = scanned(0)
    if parts == 1:
        return found
    of, text_hash, merged = (spare_name(found, name) for name in ("of", "text_hash", "merged"))
    hits = [scanned(p).filter(F.size(s["spans"]) > 0)
            .select(F.col("doc_id").alias(of), F.xxhash64("text").alias(text_hash), s["spans"].alias("spans"),
                    s["items"].alias("items")).distinct().checkpoint() for p in range(parts)]
    every = reduce(DataFrame.union, hits).groupBy(of, text_hash).agg(F.struct(
        F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items")).alias(merged))
    return (found.join(every, F.col(of).eqNullSafe(F.col("doc_id")) & (F.col(text_hash) == F.xxhash64("text")), "left")
            .withColumn(column, F.struct(
                s["n_words"].alias("n_words"), F.coalesce(F.col(merged)["spans"], s["spans"]).alias("spans"),
                F.array_distinct(F.coalesce(F.col(merged)["items"], s["items"])).alias("items")))
            .drop(of, text_hash, merged))


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_index_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with n_words, spans, n_hit and items, one row per row.

    ``spans`` are ranges of covered words (end excluded), ``items`` the sorted
    ids of benchmark items (``item_id``, ``text``) with a window in the text.
    An item shorter than ten words is one window; null texts have no words;
    repeated items count once; an item without an id marks words but is not
    listed. An empty benchmark finds nothing.
    """
    found = scan_leaks(docs.select("doc_id", "text"), benchmark, "s", max_index_bytes).select("doc_id", "text", "s.*")
    return found.withColumns({"n_hit": _covered(F.col("spans")), "items": F.array_sort("items")})


def report_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and items of the ``benchmark`` table found in each document of ``documents``."""
    found = find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def cut_leaks(docs: DataFrame, benchmark: DataFrame, drop_share: float = 0.5,
              max_index_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` without benchmark passages, keeping its columns.

    The words of each hit are cut out of the text with the space after them. A
    document of which ``drop_share`` or more is benchmark text is dropped
    whole. Other texts, null and empty ones too, stay as they are.
    """
    leaks, cut = spare_name(docs, "leaks"), spare_name(docs, "cut")
    spans = F.col(leaks)["spans"]
    hit = F.size(spans) > 0
    return (scan_leaks(docs, benchmark, leaks, max_index_bytes)
            .filter(~hit | (_covered(spans) < drop_share * F.col(leaks)["n_words"]))
            .withColumn(cut, per_text(lambda: without_spans, {"text": "string"},
                                      F.when(hit, F.struct(F.col("text").alias("text"), spans.alias("spans")))))
            .withColumn("text", F.when(hit, F.col(cut)["text"]).otherwise(F.col("text"))).drop(leaks, cut))


def without_spans(found: dict | None) -> tuple[str | None]:
    """The text of ``found`` without the words in its spans; null for null."""
    if found is None:
        return (None,)
    raw = found["text"].encode("utf-8", "replace")
    letters = np.frombuffer(raw.translate(_FOLD), np.uint8) != 32
    edges = np.diff(letters.astype(np.int8), prepend=np.int8(0))
    word_starts = np.append(np.flatnonzero(edges == 1), len(raw))
    kept, at = [], 0
    for start, end in sorted((s["start"], s["end"]) for s in found["spans"]):
        kept.append(raw[at:word_starts[start]])
        at = max(at, word_starts[end])
    return ((b"".join(kept) + raw[at:]).decode("utf-8"),)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without the passages of the ``benchmark`` table."""
    return cut_leaks(docs, read_table(spark, sf_dir, "benchmark"))
