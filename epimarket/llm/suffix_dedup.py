"""Removal of byte strings that the corpus has had before, by suffix arrays over aligned pieces.

Two equal strings of ``length`` bytes have the same smallest hashed 16-byte
gram, so anchoring every stretch of text at such grams brings equal strings to
the same group wherever they stand. Groups whose pieces are all equal need no
more than their first place. Pieces that differ go into an enhanced suffix
array: a stack scan over its common-prefix intervals lists the maximal
repeats, those whose occurrences are preceded by different bytes, with all
their places, and all but the first place are cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimarket.llm.texts import per_text, read_table

GRAM = 16
_PIECE_BITS = 20
_MIX = np.random.default_rng(9).integers(1, 2**63, 3, dtype=np.uint64) | np.uint64(1)
ANCHOR_FIELDS = {"starts": "array<long>", "counts": "array<int>", "grams": "array<long>", "pieces": "array<long>"}


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()


def _hashed_grams(words: np.ndarray) -> np.ndarray:
    hashed = (words[:-8] * _MIX[0]) ^ ((words[8:] * _MIX[1]) >> np.uint64(17)) ^ (words[8:] << np.uint64(1))
    return (hashed ^ (hashed >> np.uint64(29))) * _MIX[2]


def text_anchors(text: str | None, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """ANCHOR_FIELDS of a text: its strings of ``length`` bytes, grouped by the smallest gram in them.

    Per group: first string's start, number of strings, the gram's hash, and a hash of all bytes they cover.
    """
    raw = (text or "").encode("utf-8", "replace")
    starts, grams = [], []
    step = (1 << _PIECE_BITS) - length
    for begin in range(0, len(raw) - length + 1, step):
        part = np.frombuffer(raw, np.uint8, min(step + length - 1, len(raw) - begin), begin)
        hashed = _hashed_grams(_words(part))
        # The low bits hold the place, so the leftmost of equal grams is the smallest.
        low = np.uint64((1 << _PIECE_BITS) - 1)
        keys = (hashed & ~low) | np.arange(len(hashed), dtype=np.uint64)
        width, least = length - GRAM + 1, keys
        covered = 1
        while 2 * covered <= width:
            least = np.minimum(least[:-covered], least[covered:])
            covered *= 2
        if covered < width:
            least = np.minimum(least[:len(keys) - width + 1], least[width - covered:])
        first = np.flatnonzero(np.diff(least, prepend=~least[:1]))
        starts.append(first + begin)
        grams.append(hashed[(least[first] & low).astype(np.int64)])
    if not starts:
        return (), (), (), ()
    starts, grams = np.concatenate(starts), np.concatenate(grams).view(np.int64)
    ends = np.append(starts[1:], len(raw) - length + 1)
    digest = xxhash.xxh3_64_intdigest
    pieces = np.array([digest(raw[a:b]) for a, b in zip(starts.tolist(), (ends + length - 1).tolist())], np.uint64)
    return starts, (ends - starts).astype(np.int32), grams, pieces.view(np.int64)


def sort_suffixes(data: np.ndarray, left: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes with ``length`` bytes or more in sorted order, and each one's common prefix with the one before.

    ``left`` is the number of bytes from each place to the end of its piece;
    no prefix runs across. Ranks by 8, 16, 32, ... bytes are kept, which gives
    the common prefixes without walking the text.
    """
    # First ranks: eight bytes, high byte first, zeros beyond the piece; of equal ones the shorter comes first.
    words = np.ndarray(len(data), ">u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)).astype(np.uint64)
    short = np.minimum(left, 8)
    words &= ~np.uint64(0) << ((8 - short) * 8).astype(np.uint64)
    _, rank = np.unique(words, return_inverse=True)
    levels, span = [rank * 9 + short], 8
    places = np.arange(len(data))
    while span < left.max():
        rank = levels[-1]
        beyond = np.where(left > span, rank[np.minimum(places + span, len(data) - 1)], 0)
        _, rank = np.unique(rank * (rank.max() + 1) + beyond, return_inverse=True)
        levels.append(rank + 1)
        span *= 2
    order = np.flatnonzero(left >= length)
    order = order[np.argsort(levels[-1][order], kind="stable")]
    a, b = order[:-1], order[1:]
    common, room = np.zeros(len(a), np.int64), np.minimum(left[a], left[b])
    for values, size in [*((x, 8 << k) for k, x in enumerate(levels))][::-1] + [(data, 1)] * 7:
        x, y = np.minimum(a + common, len(data) - 1), np.minimum(b + common, len(data) - 1)
        common += np.where((common < room) & (values[x] == values[y]), size, 0)
    return order, np.concatenate([[0], np.minimum(common, room)])


def maximal_repeats(pieces: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Maximal repeats of ``length`` bytes or more among ``pieces``: bytes, piece and offset of each occurrence.

    A repeat is maximal when its occurrences neither all continue nor are all
    preceded by the same byte; the ends of a piece differ from everything.
    """
    sizes = np.array([len(p) for p in pieces])
    data = np.frombuffer(b"".join(pieces), np.uint8)
    of, ends = np.repeat(np.arange(len(pieces)), sizes), np.cumsum(sizes)
    order, common = sort_suffixes(data, ends[of] - np.arange(len(data)), length)
    begins = ends - sizes
    previous = np.where(order == begins[of[order]], -1 - of[order], data[order - 1].astype(np.int64))
    # Runs of suffixes that share enough, without those that the same byte precedes throughout.
    run = np.cumsum(common < length) - 1
    differs = np.zeros(run[-1] + 1 if len(run) else 0, bool)
    differs[run[1:][(previous[1:] != previous[:-1]) & (common[1:] >= length)]] = True
    chosen = np.flatnonzero(differs[run]) if len(run) else []
    # Stack of open intervals: common prefix, first entry, whether what precedes differs, and that byte if not.
    stack: list[list[int]] = []

    def close(entry: int) -> tuple[int, np.ndarray, np.ndarray]:
        members = order[chosen[stack[-1][1]:entry]]
        return stack[-1][0], of[members], members - begins[of[members]]

    shared, before = common[chosen].tolist(), previous[chosen].tolist()
    for entry in range(len(shared) + 1):
        depth = shared[entry] if entry < len(shared) else 0
        start, mixed, byte = entry - 1, False, before[entry - 1] if entry else None
        while stack and stack[-1][0] > depth:
            own = stack[-1]
            own[2] = own[2] or mixed or own[3] != byte
            if own[2]:
                yield close(entry)
            stack.pop()
            start, mixed, byte = own[1], own[2], own[3]
        if depth >= length:
            if stack and stack[-1][0] == depth:
                stack[-1][2] = stack[-1][2] or mixed or stack[-1][3] != byte
            else:
                stack.append([depth, start, mixed, byte])


def may_share(pieces: list[bytes], grams: list[int], length: int) -> np.ndarray:
    """Numbers of the pieces that can have a string of ``length`` bytes in common with another.

    Such a string has its gram at the same place in both pieces, and reaches
    half of the other bytes to one side of it at least. So a piece whose
    bytes there, on either side, are no other's is left out.
    """
    sizes = np.array([len(p) for p in pieces])
    ends, data = np.cumsum(sizes), np.frombuffer(b"".join(pieces), np.uint8)
    words, of = _words(data), np.repeat(np.arange(len(pieces)), sizes)
    own = np.array(grams, np.int64).view(np.uint64)
    found = np.flatnonzero(_hashed_grams(words) == own[of[:len(words) - 8]])
    found = found[found + GRAM <= ends[of[found]]]
    found = found[np.diff(of[found], prepend=-1) > 0]  # the first one is the smallest of every string
    half, kept = (length - GRAM) // 2, np.zeros(len(pieces), bool)
    for low, high in ((-half, GRAM), (0, GRAM + half)):
        at = found[(found + low >= (ends - sizes)[of[found]]) & (found + high <= ends[of[found]])]
        key = own[of[at]]
        for offset in [*range(low, high - 8, 8), high - 8]:
            key = (key ^ words[at + offset]) * _MIX[0]
            key ^= key >> np.uint64(31)
        _, group, count = np.unique(key, return_inverse=True, return_counts=True)
        kept[of[at[count[group] > 1]]] = True
    return np.flatnonzero(kept)


def later_repeats(length: int, block_bytes: int):
    """Function over rows sorted by ``gram``: byte ranges of each document that an earlier place has too."""
    def cut(pieces: list[bytes], docs: list[int], starts: list[int], grams: list[int]) -> pa.RecordBatch:
        kept = may_share(pieces, grams, length)
        docs_at, starts_at = np.array(docs, np.int64)[kept], np.array(starts, np.int64)[kept]
        found = [np.zeros((3, 0), np.int64)]
        for size, of, offset in maximal_repeats([pieces[i] for i in kept], length) if len(kept) else ():
            doc, start = docs_at[of], starts_at[of] + offset
            first = np.lexsort((start, doc))[0]
            later = (doc != doc[first]) | (start != start[first])
            found.append(np.stack([doc, start, start + size])[:, later])
        doc, start, end = np.concatenate(found, 1)
        order = np.lexsort((start, doc))
        # Ranges of a document that touch become one: a range begins where all before it have ended.
        doc, start, end = doc[order], start[order], end[order]
        _, nth = np.unique(doc, return_inverse=True)
        reach = np.maximum.accumulate(end + nth * (1 << 40)) - nth * (1 << 40)
        begins = np.flatnonzero((np.diff(nth, prepend=-1) > 0) | (start > np.concatenate([[0], reach[:-1]])))
        ends = reach[np.append(begins[1:], len(doc)) - 1] if len(doc) else end
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (doc[begins], start[begins], ends)], ["doc_id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, size, rows = None, 0, []
        for batch in batches:
            for own, doc, start, piece in zip(*(batch.column(c).to_pylist() for c in ("gram", "doc_id", "start", "piece"))):
                if own != gram and size >= block_bytes:
                    yield cut(*zip(*rows))
                    size, rows = 0, []
                gram, size = own, size + len(piece)
                rows.append((piece, doc, start, own))
        if rows:
            yield cut(*zip(*rows))

    return run


def repeated_ranges(docs: DataFrame, length: int = 100, block_bytes: int = 1 << 20) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of byte ranges made of strings that start earlier in the corpus too.

    Earlier means a smaller ``doc_id``, or an earlier byte of the same text.
    Ranges may overlap. Strings never run across documents, and texts shorter
    than ``length`` have none. Rows that share an id count as one document.
    """
    docs = docs.filter("doc_id is not null").select("doc_id", "text")
    anchors = (docs
               .select("doc_id", per_text(lambda: lambda text: text_anchors(text, length), ANCHOR_FIELDS).alias("a"))
               .select("doc_id", F.inline(F.arrays_zip("a.starts", "a.counts", "a.grams", "a.pieces")))
               .toDF("doc_id", "start", "count", "gram", "piece"))
    place = F.struct("doc_id", "start")
    often = anchors.groupBy("gram").count().filter("count > 1").select("gram")
    repeated = anchors.join(often, "gram").checkpoint()
    pieces = repeated.groupBy("piece").agg(F.min(F.struct("doc_id", "start", "count")).alias("home"),
                                           F.min("gram").alias("gram"))
    copies = (repeated.drop("gram").join(pieces, "piece")
              .filter(place > F.struct("home.doc_id", "home.start"))
              .select("doc_id", "start", (F.col("start") + F.col("count") + length - 1).alias("end")))
    mixed = pieces.groupBy("gram").agg(F.min("piece").alias("a"), F.max("piece").alias("b")).filter("a < b").select("gram")
    varied = pieces.join(mixed, "gram").select("gram", "home.*")
    bytes_of = F.substring(F.col("text").cast("binary"), (F.col("start") + 1).cast("int"), F.col("count") + length - 1)
    differing = (docs.join(varied, "doc_id").select("gram", "doc_id", "start", bytes_of.alias("piece"))
                 .repartition("gram").sortWithinPartitions("gram")
                 .mapInArrow(later_repeats(length, block_bytes), "doc_id long, start long, end long"))
    return copies.union(differing)


def cut_ranges(row: dict) -> tuple[int, int, int, str, bytes]:
    """Bytes, removed bytes, removed runs, digest of the rest, and the rest of a text without its ranges."""
    raw = (row["text"] or "").encode("utf-8", "replace")
    kept, at, removed, runs = [], 0, 0, 0
    end = -1
    for span in sorted((s["start"], s["end"]) for s in row["ranges"] or ()):
        if span[0] > end:
            kept.append(raw[at:span[0]])
            runs += 1
            end = span[0]
        removed += max(0, span[1] - end)
        at = end = max(end, span[1])
    rest = b"".join(kept) + raw[at:]
    return len(raw), removed, runs, sha256(rest).hexdigest(), rest


CUT_FIELDS = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string", "kept": "binary"}


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id`` and CUT_FIELDS, one row per row of ``docs``; null counts as an empty text."""
    ranges = (repeated_ranges(docs, length).groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "end")).alias("ranges")))
    docs = docs.select("doc_id", "text")
    # Written as in repeated_ranges, so that both joins read one shuffle of the texts.
    known = docs.filter("doc_id is not null").join(ranges, "doc_id", "left")
    return (known.unionByName(docs.filter("doc_id is null"), allowMissingColumns=True)
            .select("doc_id", per_text(lambda: cut_ranges, CUT_FIELDS, F.struct("text", "ranges")).alias("c"))
            .select("doc_id", "c.*"))


def dedup_document_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document of ``documents`` without strings of 100 bytes that came before."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).drop("kept")
