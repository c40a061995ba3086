"""Near-duplicate documents by one-permutation MinHash.

Each document's word shingles are hashed once; the hash range is cut into bins
and the smallest hash of each bin is the signature. Empty bins borrow from
filled ones chosen at random per bin (optimal densification), so short texts
get full signatures whose bins agree as often as the sets do. Documents that
agree on a band of the signature meet in a bucket, and every bucket joins its
members to its smallest one only: a star, so edges never outnumber bucket
rows. The stars' connected groups are then compared on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimarket.llm.components import connected_components
from epimarket.llm.texts import per_text, read_table, spare_name

_MIX = np.random.default_rng(5).integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)
PRINT_FIELDS = {"n_shingles": "long", "set_id": "binary", "bands": "array<long>"}


@dataclass(frozen=True)
class NearDuplicates:
    """Shingle length, link threshold (percent of the union) and signature layout.

    With 32 bands of 6 bins, a pair at the threshold of 85 % misses all
    buckets with a chance below one in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 6
    block_docs: int = 1024
    block_shingles: int = 1 << 21

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted distinct 64-bit hashes of the shingles; a shorter text is one shingle, one without words none.

        Hashing a word again costs less than finding it among those seen before, so none are kept.
        """
        words = (text or "").encode("utf-8", "replace").lower().split()
        codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        size = min(self.shingle_words, len(codes))
        if not size:
            return codes
        n = len(codes) - size + 1
        mixed = np.full(n, size, np.uint64)
        for k in range(size):
            mixed = (mixed ^ codes[k:k + n]) * _MIX[k]
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed * _MIX[-1])

    def printer(self):
        """The function from a text to its PRINT_FIELDS."""
        bins = self.bands * self.rows
        borrow = np.random.default_rng(11).integers(0, bins, (4096, bins))
        factors = np.random.default_rng(12).integers(1, 2**63, (self.bands, self.rows), dtype=np.uint64) | np.uint64(1)

        def fingerprint(text: str | None) -> tuple[int, bytes | None, list[int]]:
            found = self.shingles(text)
            if not len(found):
                return 0, None, []
            # The hashes are sorted and bins follow their order: the first of each bin is its minimum.
            of = ((found >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
            firsts = np.flatnonzero(np.diff(of, prepend=np.uint64(bins)))
            signature, filled = np.zeros(bins, np.uint64), np.zeros(bins, bool)
            signature[of[firsts]], filled[of[firsts]] = found[firsts], True
            empty, tried = np.flatnonzero(~filled), 0
            for upto in (16, 256, 4096):
                if not len(empty):
                    break
                hit = filled[borrow[tried:upto, empty]]
                done = hit.any(0)
                signature[empty[done]] = signature[borrow[tried:upto, empty][hit.argmax(0), np.arange(len(empty))][done]]
                empty, tried = empty[~done], upto
            signature[empty] = found[0]
            keys = (signature.reshape(factors.shape) * factors).sum(1, dtype=np.uint64)
            keys = (keys ^ (keys >> np.uint64(31))) * _MIX[0] + np.arange(self.bands, dtype=np.uint64)
            return len(found), xxhash.xxh3_128_digest(found.tobytes()), keys.view(np.int64).tolist()

        return fingerprint

    def group_links(self, sets: list[np.ndarray]) -> np.ndarray:
        """For each set, the first set of its component, where sets as similar as the threshold are linked."""
        sizes = np.array([len(s) for s in sets], np.float64)
        owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
        _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.cumsum(counts > 1) - 1
        shared = counts[column] > 1
        owner, column = owner[shared], rank[column[shared]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(sets), len(sets)))
        width = 4096
        edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + width + 1, width))
        for k, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
            part = np.zeros((len(sets), width), np.float32)
            part[owner[start:end], column[start:end] - k * width] = 1
            common += part @ part.T
        linked = 100 * common >= self.percent * (sizes[:, None] + sizes - common)
        first = np.full(len(sets), -1)
        for i in range(len(sets)):
            if first[i] < 0:
                reached = np.zeros(len(sets), bool)
                reached[i] = True
                fresh = np.array([i])
                while len(fresh):
                    near = linked[fresh].any(0) & ~reached
                    reached |= near
                    fresh = np.flatnonzero(near)
                first[reached] = i
        return first

    def _compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within each group of consecutive rows with equal ``job``; at most one per row."""
        job, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            first = self.group_links(sets) if len(sets) > 1 else np.arange(len(sets))
            pairs = [(ids[i], ids[f]) for i, f in enumerate(first) if i != f]
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            for own, doc, text in zip(*(batch.column(c) for c in ("job", "doc", "text"))):
                if own.as_py() != job:
                    if len(ids) > 1:
                        yield links()
                    job, ids, sets = own.as_py(), [], []
                ids.append(doc.as_py())
                sets.append(self.shingles(text.as_py()))
        if len(ids) > 1:
            yield links()

    def find(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, one row per row of ``docs``.

        A component's id is its smallest ``doc_id``, whose document is kept.
        Documents without words have no shingles and stay alone; equal texts
        are one component whatever their number; other columns are ignored.
        Rows that repeat a ``doc_id`` with another text are judged by their own
        text and linked through it.

        Equal sets are merged before anything else. A group of stars larger
        than ``block_docs`` is compared block against block in separate tasks,
        so no task holds more than two blocks and no pair is left out.
        """
        prints = (docs.select("doc_id", per_text(self.printer, PRINT_FIELDS).alias("p"))
                  .select("doc_id", "p.*").checkpoint())
        sets = (prints.filter("n_shingles > 0").groupBy("set_id", "n_shingles")
                .agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands")))
        members = sets.select("doc", "n_shingles", F.explode("bands").alias("band"))
        hubs = members.groupBy("band").agg(F.min("doc").alias("hub"), F.max("doc").alias("last")).filter("hub <> last")
        stars = members.join(hubs.select("band", "hub"), "band").select(F.col("doc").alias("a"), F.col("hub").alias("b"))
        groups = connected_components(stars).withColumnsRenamed({"node": "doc", "component": "star"})
        sized = groups.join(sets.select("doc", "n_shingles"), "doc").groupBy("star").agg(
            F.ceil(F.greatest(F.count("*") / self.block_docs,
                              F.count("*") * F.max("n_shingles") / self.block_shingles)).cast("int").alias("blocks"))
        block = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
        others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
            F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != block))
        jobs = groups.join(sized, "star").select("doc", F.explode(others).alias("other"), "star", block.alias("own")).select(
            "doc", F.concat_ws(".", "star", F.least("own", "other"), F.greatest("own", "other")).alias("job"))
        texts = docs.select(F.col("doc_id").alias("doc"), "text").join(jobs, "doc")
        links = (texts.repartition("job").sortWithinPartitions("job", "doc")
                 .mapInArrow(self._compare, "a long, b long"))
        found = connected_components(links).withColumnsRenamed({"node": "doc", "component": "linked"})
        classes = sets.select("set_id", "doc").join(found, "doc", "left").select(
            "set_id", F.coalesce("linked", "doc").alias("component"))
        return (prints.drop("bands").join(classes, "set_id", "left")
                .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
                .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table: three-word shingles, 85 % of the union in common."""
    return NearDuplicates(shingle_words=3, percent=85).find(read_table(spark, sf_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, with the columns of ``docs``."""
    dropped = NearDuplicates().find(docs).filter("not kept").select(F.col("doc_id").alias(spare_name(docs, "dropped_id")))
    return docs.join(dropped, docs["doc_id"] == dropped[dropped.columns[0]], "left_anti")
