"""Token ids of a corpus as ORC files.

Documents are stored in the order of their ids, one row each. ORC keeps the
ids run-length encoded, and its stripes can be read in parallel; row indexes
and Bloom filters on ``doc_id`` let a reader skip all stripes without the
documents it wants.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import compress
from operator import add
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Encoding, Tokenizer

from epimarket.llm.pair_bpe import read_vocabulary
from epimarket.llm.texts import per_batch, per_worker, read_table
from epimarket.session import output_root

_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")
_NOT_SPACE = "\x1c\x1d\x1e\x1f"  # str.split() takes these for white space, the tokenizer doesn't
_TEXT_END = "\n"  # stands behind a text's last chunk; white space is never a chunk

ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
               "orc.row.index.stride": "10000", "orc.stripe.size": str(64 << 20), "compression": "lz4"}


class ChunkTokenizer:
    """A tokenizer that drops white space, run on distinct chunks of text only.

    No token spans white space, so a text's ids are those of its chunks in
    order. A word, with or without ASCII punctuation behind it, is lower-cased
    first and goes through the merges alone: normalising or splitting it
    further would change nothing.
    """

    def __init__(self, spec: str, end_id: int, cached_chunks: int = 500_000):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(spec)
        self.merges = Tokenizer.from_str(json.dumps(parts | {
            "normalizer": None, "added_tokens": [], "truncation": None, "padding": None,
            "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}}))
        vocabulary, suffix = parts["model"]["vocab"], parts["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.fixed = {"": b"", _TEXT_END: end_id.to_bytes(4, "little")}
        self.known = dict(self.fixed)
        self.cached_chunks = cached_chunks

    def _learn(self, chunks: set[str]) -> None:
        """Add chunks to ``known``, and the words and punctuation they are made of."""
        known, chunks = self.known, list(chunks)
        stems = [chunk.rstrip(punctuation) for chunk in chunks]
        # Below U+0300 there are no combining marks, so the word is in normal form.
        plain = [stem.isalpha() and (stem.isascii() or max(stem) < "\u0300") and "\u0130" not in stem for stem in stems]
        split, words = list(compress(chunks, plain)), [stem.lower() for stem in compress(stems, plain)]
        tails = [chunk[len(word):] for chunk, word in zip(split, words)]
        others = set(chunks).difference(split).union(tails).difference(known)
        for group, found in self._batches(list(set(words).difference(known)), self.merges.encode_batch_fast):
            ids = np.array(found.ids, "<u4")
            self._keep(group, ids, np.flatnonzero(self.ends_word[ids]) + 1)
        for group, found in self._batches(list(others), self.tokenizer.encode_batch):
            self._keep(group, np.array(found.ids, "<u4"),
                       np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(group))))
        known.update(zip(split, map(add, map(known.__getitem__, words), map(known.__getitem__, tails))))

    @staticmethod
    def _batches(chunks: list[str], encode: Callable) -> Iterator[tuple[list[str], Encoding]]:
        groups = [chunks[i:i + 256] for i in range(0, len(chunks), 256)]
        for some in range(0, len(groups), 16):  # results are much larger than the words
            yield from zip(groups[some:some + 16], encode(groups[some:some + 16], is_pretokenized=True, add_special_tokens=False))

    def _keep(self, group: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        raw, start = ids.tobytes(), 0
        for chunk, end in zip(group, (ends * 4).tolist(), strict=True):
            self.known[chunk] = raw[start:end]
            start = end

    def encode(self, texts: Iterable[str | None], block_chars: int = 1 << 20) -> Iterator[np.ndarray]:
        """Ids of each text and the end id; null counts as empty."""
        block, size = [], 0
        for text in texts:
            text = text or ""
            block.append(_SPACE.split(text) if any(c in text for c in _NOT_SPACE) else text.split())
            block[-1].append(_TEXT_END)
            size += len(text)
            if size >= block_chars:
                yield from self._encode_block(block)
                block, size = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, block: list[list[str]]) -> list[np.ndarray]:
        if len(self.known) > self.cached_chunks:
            self.known = dict(self.fixed)
        # Looking a chunk up costs most, so what was found is kept and only the gaps are looked up again.
        find = self.known.get
        found = [list(map(find, chunks)) for chunks in block]
        gaps = [[i for i, ids in enumerate(own) if ids is None] if None in own else () for own in found]
        self._learn({chunks[i] for chunks, own in zip(block, gaps) for i in own})
        for chunks, ids, own in zip(block, found, gaps):
            for i in own:
                ids[i] = find(chunks[i])
        return [np.frombuffer(b"".join(ids), "<i4") for ids in found]


def write_tokens(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = 2) -> None:
    """Replace the ORC folder at ``path`` with the token ids of ``docs`` (``doc_id``, ``text``).

    Rows: ``doc_id``, ``ids`` with ``end_id`` last, ``n_tokens``, ``part`` (the
    file's place in the order) and ``first`` (ids before the row in its part).
    Rows are ordered by id and then text; null ids come first. Null texts have
    only the end id. Each text is one row, however long.
    """
    spec = read_vocabulary(vocabulary, "word_bpe_49k.json")
    shared = per_worker(docs.sparkSession, lambda: ChunkTokenizer(spec, end_id))

    def make():
        tokenizer, total = shared(), 0

        def encode(texts):
            nonlocal total
            for ids in tokenizer.encode(texts):
                yield ids, len(ids), total
                total += len(ids)
        return encode

    fields = {"ids": "array<int>", "n_tokens": "long", "first": "long"}
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .select("doc_id", F.spark_partition_id().alias("part"), per_batch(make, fields).alias("t"))
     .select("doc_id", "part", "t.first", "t.n_tokens", "t.ids")
     .write.mode("overwrite").options(**ORC_OPTIONS).orc(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` from ``path``.

    With ``doc_ids``, stripes whose index rules all of them out are not read.
    """
    stored = spark.read.orc(path)
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row per file: small enough for one ordered sum and a broadcast.
    before = totals.select(F.col("part").alias("of"), (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("base"))
    rows = stored.filter(F.col("doc_id").isin(doc_ids)) if doc_ids is not None else stored
    return (rows.join(F.broadcast(before), F.col("part") == F.col("of"))
            .select("doc_id", (F.col("base") + F.col("first")).alias("start"), "n_tokens", "ids"))


@F.arrow_udf(LongType())
def id_checksum(ids: pa.Array) -> pa.Array:
    """Unsigned crc32 of each array of ids as little-endian unsigned 32-bit integers."""
    # Signed and unsigned ids have the same bytes, so they are summed where they lie.
    values, ends = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
    return pa.array([crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def digest_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ``documents`` table as token files and check-sum every document read back."""
    path = output_root(spark, "document_tokens")
    write_tokens(read_table(spark, sf_dir, "documents"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", id_checksum("ids").alias("ids_crc32"))
