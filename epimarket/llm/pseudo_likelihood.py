"""Scoring documents by how well a small network predicts each word from both sides.

A word is masked and predicted from the two tokens before and the two after it.
The sum of these conditional log-probabilities is the text's pseudo-likelihood.
Every word that the corpus has often enough is a token; any other is spelled in
shorter pieces, so no two words look the same and gibberish costs what it takes
to spell. The network predicts a token's class; the commonest tokens have one
of their own, the others share it with those of the same ending, weighed by how
often the corpus has them. So the network keeps its size, and what is counted
grows with the corpus. The network is trained in the tasks over all documents: every
partition improves the common weights on its own texts, and the results are
averaged by their number of tokens.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from copy import copy
from itertools import chain, repeat
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimarket.llm.texts import per_batch, read_table

SIDE = 2
PIECE = 4
BYTES = 512
SCORE_FIELDS = {"n_tokens": "long", "n_unknown": "long", "log_likelihood": "double"}


class Vocabulary(dict[str, int]):
    """Token numbers by falling frequency, and how often the corpus has each token (``counts``)."""

    counts: np.ndarray

    def classes(self, own: int = 512, shared: int = 512) -> np.ndarray:
        """The class of every token: one each for the ``own`` commonest, for the others one by their last two letters."""
        ending = np.array([crc32(t[-2:].encode("utf-8", "replace")) % shared for t in self], int)
        return np.where(np.arange(len(self)) < own, np.arange(len(self)), own + ending)


class WindowNetwork:
    """Class embeddings, a mixing matrix per side position, one hidden layer, and a binary tree with a leaf per class.

    A class's probability is the product of the turns on the way to its leaf. A
    token's is that of its class times its share of the class's counts. The
    tree is a Huffman tree for classes numbered by falling frequency. The
    tokens of single bytes have classes of their own. The class after the last
    stands for the space beyond a text's ends.
    """

    def __init__(self, vocabulary: Vocabulary, width: int = 12):
        self.tokens, self.width = len(vocabulary) + BYTES, width
        counts = np.append(vocabulary.counts, np.ones(BYTES))
        found = vocabulary.classes()
        found = np.unique(np.append(found, found.max(initial=-1) + 1 + np.arange(BYTES)), return_inverse=True)[1]
        total = np.bincount(found, counts)
        number = np.argsort(np.argsort(-total, kind="stable"))
        self.share = np.log(counts / total[found])
        self.size = len(total)
        self.class_of = np.append(number[found], self.size)
        self.parent, self.turn = self._tree(self.size)
        rows = 2 * self.size + 2 * SIDE * (width + 1)
        self.weights = np.random.default_rng(1).normal(0, 0.3, (rows, width + 1)).astype(np.float32)
        self.weights[self.size + 1:2 * self.size] = 0

    @staticmethod
    def _tree(tokens: int) -> tuple[np.ndarray, np.ndarray]:
        """Parent of each node and the turn (+1 or -1) that leads to it; leaves come first and the root last."""
        weight = (1 / np.arange(1.0, tokens + 1)).tolist()
        parent, turn = np.zeros(2 * tokens - 1, np.int32), np.ones(2 * tokens - 1, np.float32)
        leaf, inner = tokens - 1, tokens
        for node in range(tokens, 2 * tokens - 1):
            total = 0.0
            for side in (1, -1):
                if leaf >= 0 and (inner >= node or weight[leaf] <= weight[inner]):
                    child, leaf = leaf, leaf - 1
                else:
                    child, inner = inner, inner + 1
                parent[child], turn[child] = node, side
                total += weight[child]
            weight.append(total)
        return parent, turn

    def _hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embeddings around each token, side by side, and the hidden layer with a constant last column."""
        beside = self.weights[around].reshape(len(around), -1)
        out = np.tanh(beside @ self.weights[2 * self.size:])
        out[:, -1] = 1
        return beside, out

    def _turns(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All turns on the ways to the classes: which of them, the weights' row of the inner node, and the turn."""
        rows, node, root, found = np.arange(len(classes)), classes, 2 * self.size - 2, []
        while len(rows):
            above = self.parent[node]
            found.append((rows, above + 1, self.turn[node]))
            on = above != root
            rows, node = rows[on], above[on]
        return tuple(map(np.concatenate, zip(*found)))

    def log_probabilities(self, tokens: np.ndarray, around: np.ndarray, batch: int = 4096) -> np.ndarray:
        """Log-probability of each token given those around it."""
        out = self.share[tokens]
        for at in range(0, len(tokens), batch):
            own = self.class_of[tokens[at:at + batch]]
            rows, nodes, turns = self._turns(own)
            h = self._hidden(self.class_of[around[at:at + batch]])[1]
            z = turns * np.einsum("ij,ij->i", self.weights.take(nodes, 0), h.take(rows, 0))
            out[at:at + batch] += np.bincount(rows, -np.log(1 + np.exp(np.minimum(-z, 80))), len(own))
        return out

    def gradient(self, tokens: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slope of the mean log-probability: the rows of the weights that it touches, and their slopes."""
        tokens, around = self.class_of[tokens], self.class_of[around]
        rows, nodes, turns = self._turns(tokens)
        beside, h = self._hidden(around)
        at_nodes, at_rows = self.weights.take(nodes, 0), h.take(rows, 0)
        miss = turns / (1 + np.exp(np.minimum(turns * np.einsum("ij,ij->i", at_nodes, at_rows), 80)))
        back = self._sums(rows, at_nodes * miss[:, None], len(tokens)) * (1 - h * h)
        mix = self.weights[2 * self.size:]
        touched = np.concatenate([around.ravel(), nodes])
        slopes = np.concatenate([(back @ mix.T).reshape(-1, self.width + 1), at_rows * miss[:, None]])
        place = np.zeros(2 * self.size, np.int32)
        place[touched] = 1
        found = np.flatnonzero(place)
        place[found] = np.arange(len(found))
        return (np.append(found, np.arange(2 * self.size, len(self.weights))),
                np.concatenate([self._sums(place[touched], slopes, len(found)), beside.T @ back]) / len(tokens))

    @staticmethod
    def _sums(groups: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
        """Sums of the rows of ``values`` by group."""
        return np.stack([np.bincount(groups, column, count) for column in values.T], 1).astype(np.float32)

    def learn(self, blocks: Iterable[tuple[np.ndarray, np.ndarray]], rate: float = 0.15,
              batch: int = 8192) -> tuple[int, np.ndarray]:
        """Adagrad steps over blocks of (tokens, around); returns the number of tokens seen and the rows changed."""
        squares, seen = np.zeros_like(self.weights), 0
        for number, (tokens, around) in enumerate(blocks):
            order = np.random.default_rng(number).permutation(len(tokens))
            for own in np.array_split(order, -(-len(order) // batch)) if len(order) else ():
                rows, slope = self.gradient(tokens[own], around[own])
                total = squares[rows] + slope * slope
                squares[rows] = total
                self.weights[rows] += rate * slope / np.sqrt(total + 1e-7)
            seen += len(tokens)
        return seen, np.flatnonzero(squares.any(1))


class Block(NamedTuple):
    """Tokens of some whole texts: the tokens around each, its text's number, and each text's words and spelled words."""

    tokens: np.ndarray
    around: np.ndarray
    text: np.ndarray
    words: np.ndarray
    spelled: np.ndarray


def spell(word: str, vocabulary: dict[str, int]) -> list[int]:
    """Tokens of a word outside the vocabulary: pieces of four letters, and the bytes of those that are rare too.

    A piece that the word goes on after is marked with a space. The tokens of
    single bytes follow the vocabulary, those that end a word last.
    """
    out, first_byte = [], len(vocabulary)
    for at in range(0, len(word), PIECE):
        piece, last = word[at:at + PIECE], at + PIECE >= len(word)
        token = vocabulary.get(piece if last else piece + " ")
        if token is None:
            out += [first_byte + b for b in piece.encode("utf-8", "replace")]
            out[-1] += 256 * last
        else:
            out.append(token)
    return out


def token_blocks(texts: Iterable[str | None], vocabulary: dict[str, int], block: int = 1 << 17) -> Iterator[Block]:
    """Whole texts in blocks of about ``block`` words.

    A piece of a spelled word sees the pieces before it, but after it only what
    follows the word, so that the pieces' probabilities multiply to the word's.
    """
    beyond = len(vocabulary) + BYTES
    edge, known = [None] * SIDE, {}

    def packed(words: list[str | None], lengths: list[int]) -> Block:
        ids = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
        ids[np.fromiter((w is None for w in words), bool, len(words))] = beyond
        text = np.repeat(np.arange(len(lengths) + 1), np.array([SIDE, *(n + SIDE for n in lengths)])) - 1
        rare, pieces = np.flatnonzero(ids < 0), []
        for word in map(words.__getitem__, rare.tolist()):
            if word not in known:
                if len(known) > 200_000:
                    known.clear()
                known[word] = spell(word, vocabulary)
            pieces.append(known[word])
        sizes = np.ones(len(ids), np.int64)
        sizes[rare] = np.fromiter(map(len, pieces), np.int64, len(pieces))
        row, after = np.repeat(ids, sizes), np.repeat(np.cumsum(sizes), sizes)
        row[row < 0] = np.fromiter(chain.from_iterable(pieces), np.int32)
        at = np.flatnonzero(row != beyond)
        around = np.stack([row[at + k] for k in range(-SIDE, 0)] + [row[after[at] + k] for k in range(SIDE)], 1)
        return Block(row[at], around, np.repeat(text, sizes)[at], np.array(lengths),
                     np.bincount(text[rare], minlength=len(lengths)))

    words, lengths = [*edge], []
    for text in texts:
        own = (text or "").lower().split()
        words += own
        words += edge
        lengths.append(len(own))
        if len(words) >= block:
            yield packed(words, lengths)
            words, lengths = [*edge], []
    if lengths:
        yield packed(words, lengths)


def common_words(docs: DataFrame, least: int = 100) -> Vocabulary:
    """Token numbers, by falling frequency, of all lower-cased words that the texts have ``least`` times or more.

    Rarer words count towards the pieces that ``spell`` cuts them into, which
    become tokens by the same rule. Counts are exact, and the vocabulary grows
    with the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(seen: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                              ["word", "n"])

        seen = Counter()
        for batch in batches:
            for value in batch.column("text"):
                seen.update((value.as_py() or "").lower().split())
                if len(seen) > 500_000:
                    yield packed(seen)
                    seen.clear()
        yield packed(seen)

    pieces = F.expr(f"transform(sequence(0, (length(word) - 1) div {PIECE}), i -> concat(substring(word, i * {PIECE} + 1, "
                    f"{PIECE}), if((i + 1) * {PIECE} < length(word), ' ', '')))")
    tokens = (docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
              .select(F.explode(F.when(F.col("n") >= least, F.array("word")).otherwise(pieces)).alias("token"), "n")
              .groupBy("token").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
              .orderBy(F.desc("n"), "token").toArrow())
    vocabulary = Vocabulary((token, i) for i, token in enumerate(tokens["token"].to_pylist()))
    vocabulary.counts = tokens["n"].to_numpy()
    return vocabulary


def train_network(docs: DataFrame, vocabulary: Vocabulary, rounds: int = 2) -> WindowNetwork:
    """Train on every text once: each round takes its share of the documents and starts from the last average.

    The averages are grouped sums with one group per row of weights, taken over
    the tasks that changed the row, so the Spark driver receives one set of
    weights a round, whatever the number of tasks.
    """
    network = WindowNetwork(vocabulary)
    columns = [f"w{i}" for i in range(network.width + 1)]
    for turn in range(rounds):
        def improve(batches: Iterator[pa.RecordBatch], network=network) -> Iterator[pa.RecordBatch]:
            own = copy(network)
            own.weights = network.weights.copy()
            texts = (value.as_py() for batch in batches for value in batch.column("text"))
            seen, rows = own.learn((b.tokens, b.around) for b in token_blocks(texts, vocabulary))
            for some in np.array_split(rows, len(rows) // 10_000 + 1):
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(np.full(len(some), seen)),
                                                  *map(pa.array, own.weights[some].T.copy())], ["place", "seen", *columns])

        averages = (docs.filter(F.pmod(F.coalesce(F.xxhash64("text"), F.lit(0)), F.lit(rounds)) == turn).select("text")
                    .mapInArrow(improve, "place long, seen long, " + ", ".join(f"{c} float" for c in columns))
                    .groupBy("place").agg(*[(F.sum(F.col(c) * F.col("seen")) / F.sum("seen")).cast("float").alias(c)
                                            for c in columns]).toArrow())
        network = copy(network)
        network.weights = network.weights.copy()
        network.weights[averages["place"].to_numpy()] = np.stack([averages[c].to_numpy() for c in columns], 1)
    return network


def score_likelihood(docs: DataFrame, network: WindowNetwork, vocabulary: dict[str, int]) -> DataFrame:
    """``doc_id``, SCORE_FIELDS and ``mean_log_likelihood`` (null without words), one row per row of ``docs``.

    ``n_tokens`` counts words, ``n_unknown`` those among them that are spelled in
    pieces, and the mean is taken over words.
    """
    def make():
        def score(texts):
            for b in token_blocks(texts, vocabulary, 1 << 15):
                total = np.bincount(b.text, network.log_probabilities(b.tokens, b.around), len(b.words))
                yield from zip(b.words.tolist(), b.spelled.tolist(), total.tolist())
        return score

    return (docs.select("doc_id", per_batch(make, SCORE_FIELDS).alias("s")).select("doc_id", "s.*")
            .withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_tokens")))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of ``documents``."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    vocabulary = common_words(docs)
    return score_likelihood(docs, train_network(docs, vocabulary), vocabulary)
