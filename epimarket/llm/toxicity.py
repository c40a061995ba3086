"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Only whole documents are labelled. Each sentence gets a probability from the
words in it; a document is toxic if any of its sentences is, so its
probability is the noisy-or of theirs. Fitting that to the document labels
teaches the sentence scores, which then point at the offending sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from math import exp

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimarket.llm.texts import hashed_share, held_out, per_text, read_table

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")
SCORE_FIELDS = {"score": "double", "predicted": "int", "toxic_sentences": "long", "worst_sentence": "string",
                "positions": "array<long>", "scores": "array<double>", "sentences": "array<string>"}


def word_marks(word: str) -> tuple[str, ...]:
    """What a word is known by: itself and its first four and five letters, which inflected forms share."""
    return (word, word[:4] + "*", word[:5] + "*") if len(word) > 5 else (word,)


class _WordLogits(dict):
    """Logit of each word met so far, summed over its marks."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = sum(self.weights.get(m, 0.0) for m in word_marks(word))
        return value


class SentenceModel:
    """Weights of marked words and a bias.

    A sentence with a marked word is toxic with the logistic of the bias plus
    its words' logits, a sentence without one never. ``leak`` is the chance of
    a toxic document that shows none.
    """

    leak = 0.01

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], least_z: float = 4.0, least_ratio: float = 3.0,
            steps: int = 300, rate: float = 0.1, penalty: float = 2e-4) -> SentenceModel:
        """Maximise the noisy-or likelihood of the labels with Adam.

        Only marks clearly commoner in toxic texts get a weight: their share of
        toxic texts is ``least_ratio`` times that of clean ones or more, and
        higher by ``least_z`` standard errors.
        """
        sizes, seen = Counter(labels), {0: Counter(), 1: Counter()}
        for text, label in zip(texts, labels):
            seen[label].update({m for w in set(_WORD.findall(text.lower())) for m in word_marks(w)})

        def tells(mark: str) -> bool:
            toxic, clean = seen[1][mark] / sizes[1], seen[0][mark] / max(1, sizes[0])
            share = (seen[1][mark] + seen[0][mark] + 1) / (len(texts) + 2)
            error = (share * (1 - share) * (1 / sizes[1] + 1 / max(1, sizes[0]))) ** 0.5
            return toxic >= least_ratio * clean and toxic - clean >= least_z * error

        marks = {m: i for i, m in enumerate(sorted(filter(tells, seen[1])))}
        found, sentence_of, doc_of = [], [], []
        for d, text in enumerate(texts):
            for sentence in _SENTENCE.findall(text.lower()):
                known = {marks[m] for w in set(_WORD.findall(sentence)) for m in word_marks(w) if m in marks}
                if known:
                    found.extend(sorted(known))
                    sentence_of.extend([len(doc_of)] * len(known))
                    doc_of.append(d)
        found, sentence_of, doc_of = (np.array(x, np.int64) for x in (found, sentence_of, doc_of))
        y = np.array(labels, bool)
        balance = np.where(y, 0.5 / max(1, y.sum()), 0.5 / max(1, (~y).sum()))
        theta = np.zeros(len(marks) + 1)
        theta[-1] = -3.0
        first, second = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, steps + 1):
            z = theta[-1] + np.bincount(sentence_of, theta[found], len(doc_of))
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            clean = (1 - cls.leak) * np.exp(np.bincount(doc_of, np.log1p(-np.minimum(p, 1 - 1e-12)), len(texts)))
            slope = (np.where(y, clean / (1 - clean), -1.0) * balance)[doc_of] * p
            grad = np.append(np.bincount(found, slope[sentence_of], len(marks)), slope.sum())
            grad[:-1] -= penalty * theta[:-1]
            first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
            theta += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        return cls({m: float(theta[i]) for m, i in marks.items() if abs(theta[i]) > 1e-3}, float(theta[-1]))

    def scorer(self):
        """The function from a text to its SCORE_FIELDS.

        A toxic text gets all sentences that are toxic by themselves, in order.
        If only many weak ones together make it toxic, it gets the likeliest of
        them, as many as it takes.
        """
        logits = _WordLogits(self.weights)

        def score(text: str | None) -> tuple:
            clean, found = 1 - self.leak, []
            if text and any(map(logits.__getitem__, set(_WORD.findall(text.lower())))):
                for sentence in _SENTENCE.finditer(text):
                    known = [x for x in map(logits.__getitem__, set(_WORD.findall(sentence[0].lower()))) if x]
                    if known:
                        p = 1 / (1 + exp(-max(-30.0, min(30.0, self.bias + sum(known)))))
                        clean *= 1 - p
                        found.append((p, sentence.start() + len(sentence[0]) - len(sentence[0].lstrip()), sentence[0].strip()))
            score = 1 - clean
            if score < 0.5:
                return score, 0, 0, None, [], [], []
            found.sort(key=lambda x: -x[0])
            toxic = enough = sum(p >= 0.5 for p, *_ in found)
            if not toxic:
                left = 1 - self.leak
                while left > 0.5 and enough < len(found):
                    left *= 1 - found[enough][0]
                    enough += 1
            scores, positions, sentences = zip(*sorted(found[:enough], key=lambda x: x[1]))
            return score, 1, toxic, found[0][2], positions, scores, sentences

        return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = 3000) -> SentenceModel:
    """Fit on about ``sample_docs`` whole labelled texts of either label, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels, texts and ids
    teach nothing; without any toxic example every text scores low. An empty text
    has no sentence and scores low too.
    """
    known = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    shares = {r["toxic"]: min(1.0, sample_docs / r["count"]) for r in known.groupBy("toxic").count().collect()}
    chosen = known.filter(hashed_share() < F.when(F.col("toxic") == 1, shares.get(1, 0.0)).otherwise(shares.get(0, 0.0)))
    # At most about twice sample_docs short rows, so the broadcast has a fixed bound.
    rows = (docs.select("doc_id", "text").filter(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
            .select("text", "toxic").orderBy("toxic", F.xxhash64("text")).collect())
    return SentenceModel.fit([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Scores and offending sentences of every document, one row per row of ``docs``; other columns are ignored.

    ``offending`` has the position (in characters, from 0), score and text of
    each sentence that makes the document toxic, and ``worst_sentence`` the
    likeliest one. ``toxic_sentences`` counts those that are toxic by themselves.
    """
    offending = F.arrays_zip(F.col("s.positions").alias("position"), F.col("s.scores").alias("score"),
                             F.col("s.sentences").alias("sentence"))
    return (docs.select("doc_id", per_text(model.scorer, SCORE_FIELDS).alias("s"))
            .select("doc_id", "s.score", "s.predicted", "s.toxic_sentences", "s.worst_sentence", offending.alias("offending")))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the ``labels`` table."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").filter(~held_out(5, 0))
    return (score_toxicity(docs, fit_toxicity(docs, labels))
            .select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted", "toxic_sentences", "worst_sentence",
                    "offending"))
