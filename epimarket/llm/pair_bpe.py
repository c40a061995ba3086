"""Byte-level BPE over an index of symbol pairs.

All distinct word pieces of a block of texts are laid out in one row of
symbols. An index maps every mergeable pair to all its positions. The active
ranks are taken in ascending order; each merges its pair everywhere at once and
adds the pairs that arise next to it. This gives the same tokens as merging
every piece alone, because a pair that contains a merged symbol always ranks
behind the merge that made it.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimarket.llm.texts import per_batch, per_worker, read_table, spare_name

# The split of byte-level BPE: contractions, words, numbers and symbols with one leading space, white space.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# No piece runs across a single space between two other characters, other than from that space on.
_SEAMS = re.compile(r"(?<=[^\s]) (?=[^\s])")
_END, _GONE = (1 << 20) - 2, (1 << 20) - 1


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary: printable ones for themselves, others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PairBpe:
    """Encoder and decoder for a vocabulary given as the text of its JSON file."""

    def __init__(self, vocabulary_json: str, block_chars: int = 1 << 18, cached_pieces: int = 400_000):
        spec, letters = json.loads(vocabulary_json), byte_letters()
        vocab = spec["model"]["vocab"]
        self.block_chars, self.cached_pieces = block_chars, cached_pieces
        self.bytes_of = {i: bytes(map(letters.__getitem__, token)) for token, i in vocab.items()}
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of |= {i: content.encode() for content, i in self.added.items()}
        self.symbol = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.ranks, self.made = {}, []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[vocab[left] << 20 | vocab[right]] = rank
            self.made.append((vocab[left], vocab[right], vocab[left + right]))
        self._splits = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self._known = {content: i.to_bytes(4, "little") for content, i in self.added.items()}
        self._older: dict[str, bytes] = {}

    def merge_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as little-endian unsigned 32-bit integers."""
        # One row of symbols; every piece ends in a symbol that no pair contains.
        symbols, own = [_END], self.symbol
        for piece in pieces:
            symbols += [own[byte] for byte in piece]
            symbols.append(_END)
        n, find = len(symbols), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        where: dict[int, list[int]] = {}
        for i, pair in enumerate(zip(symbols, symbols[1:])):
            rank = find(pair[0] << 20 | pair[1])
            if rank is not None:
                if rank in where:
                    where[rank].append(i)
                else:
                    where[rank] = [i]
        active = list(where)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.made[rank]
            positions = where.pop(rank)
            if left == right:
                positions.sort()  # overlapping pairs merge from left to right
            above = merged << 20
            for i in positions:
                j = after[i]
                if symbols[i] != left or symbols[j] != right:
                    continue
                h, k = before[i], after[j]
                symbols[i], symbols[j] = merged, _GONE
                after[i], before[k] = k, i
                new = find(symbols[h] << 20 | merged)
                if new is not None:
                    if new in where:
                        where[new].append(h)
                    else:
                        where[new] = [h]
                        heapq.heappush(active, new)
                new = find(above | symbols[k])
                if new is not None:
                    if new in where:
                        where[new].append(i)
                    else:
                        where[new] = [i]
                        heapq.heappush(active, new)
        flat = np.array(symbols, np.int64)
        ends = np.flatnonzero(flat == _END)
        counts = np.cumsum(flat < _END)[ends]
        ids = flat[flat < _END].astype("<u4").tobytes()
        return [ids[4 * a:4 * b] for a, b in zip(counts[:-1].tolist(), counts[1:].tolist())]

    def _chunks(self, text: str) -> list[str]:
        """The text cut at added tokens and at single spaces, where no piece runs across."""
        parts = self._splits.split(text) if any(t in text for t in self.added) else [text]
        return [c if not i or part in self.added else " " + c
                for part in parts if part for i, c in enumerate(_SEAMS.split(part))]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Token ids of each whole text, as little-endian unsigned 32-bit integers; null counts as empty.

        Texts are taken in blocks of about ``block_chars`` characters that share one pair index.
        """
        block, size = [], 0
        for text in texts:
            block.append(self._chunks(text or ""))
            size += len(text or "")
            if size >= self.block_chars:
                yield from self._encode_block(block)
                block, size = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, block: list[list[str]]) -> list[bytes]:
        if len(self._known) > self.cached_pieces // 2:
            # What is still in use moves on from the older half of the cache; the rest goes with the next change.
            self._older, self._known = self._known, {content: i.to_bytes(4, "little") for content, i in self.added.items()}
        known = self._known
        fresh = self._recall({c for chunks in block for c in chunks if c not in known})
        if fresh:
            self._learn(fresh)
        return [b"".join(map(known.__getitem__, chunks)) for chunks in block]

    def _recall(self, texts: set[str]) -> list[str]:
        """Take over what the older half of the cache knows, and return the rest."""
        older = self._older
        self._known.update((t, older[t]) for t in texts if t in older)
        return [t for t in texts if t not in older]

    def _learn(self, chunks: list[str]) -> None:
        pieces = list(map(_PIECES.findall, chunks))
        known = self._known  # a piece is a chunk too, and ends up there for later blocks
        distinct = self._recall({p for own in pieces for p in own if p not in known})
        known.update(zip(distinct, self.merge_pieces([p.encode("utf-8", "replace") for p in distinct])))
        known.update((c, b"".join(map(known.__getitem__, own))) for c, own in zip(chunks, pieces) if len(own) > 1)

    def decode(self, ids: bytes) -> str:
        """Text of token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


TOKEN_FIELDS = {"ids": "binary", "decoded": "string"}


def read_vocabulary(path: str | None, name: str) -> str:
    """Text of a tokenizer file: ``path``, or ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def round_trip(docs: DataFrame, vocabulary: str | None = None, column: str = "tokens") -> DataFrame:
    """``docs`` with a struct ``column``: ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``, their text.

    One row per row. A null text has no tokens, as an empty one. A column of
    that name that is already there is replaced.
    """
    spec = read_vocabulary(vocabulary, "byte_bpe_50k.json")
    encoder = per_worker(docs.sparkSession, lambda: PairBpe(spec))

    def make():
        bpe = encoder()
        return lambda texts: ((ids, bpe.decode(ids)) for ids in bpe.encode(texts))

    return docs.withColumn(column, per_batch(make, TOKEN_FIELDS))


def digest_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document of ``documents``."""
    return (round_trip(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
            .select("doc_id", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("tokens.ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("tokens.decoded").cast("binary"), 256).alias("decoded_sha256")))


def add_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with ``token_ids`` (binary, unsigned 32-bit integers), each text as its tokens decode.

    Null texts stay null. A column ``token_ids`` that is already there is replaced.
    """
    tokens = spare_name(docs, "tokens")
    return (round_trip(docs, column=tokens)
            .withColumns({"token_ids": F.col(tokens)["ids"],
                          "text": F.when(F.col("text").isNotNull(), F.col(tokens)["decoded"])}).drop(tokens))
