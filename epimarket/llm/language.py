"""Language identification with error-correcting output codes.

Each language gets a codeword of +1 and -1 bits. One linear classifier per bit
learns, from hashed character n-grams, which half of the languages a text
belongs to. A text takes the language whose codeword costs least over all
bits, each bit weighted by how reliable its classifier is for that language;
a narrow win marks the text as ambiguous. How much worse a text fits than the
training texts did tells whether it is in any of the languages at all.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimarket.llm.texts import hashed_share, held_out, per_text, read_table, spare_name

UNDETERMINED = "und"
BUCKETS = 1 << 12
_LETTER = regex.compile(r"\p{L}")
_PIECE = 1 << 20
# A text is foreign if its loss exceeds that of training texts by this, and by more the fewer
# n-grams it has. A bit that can't tell costs ln 2 = 0.69.
_FAR = 0.3

PREDICTION_FIELDS = {"lang_pred": "string", "score": "double", "ambiguous": "boolean", "distance": "double"}


def has_letter(text: str | None) -> bool:
    return bool(text) and _LETTER.search(text) is not None


def ngram_profile(text: str) -> np.ndarray:
    """Square roots of the shares of hashed 1- to 3-byte grams of the lower-cased text."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(BUCKETS)
    for start in range(0, len(raw), _PIECE):  # a long text in pieces that overlap by two bytes
        piece = raw[max(0, start - 2):start + _PIECE].astype(np.uint32)
        fresh = start - max(0, start - 2)
        gram = np.zeros(len(piece), np.uint32)
        for n in range(3):
            gram = piece.copy() if n == 0 else (gram[:-1] << np.uint32(8)) | piece[n:]
            own = gram[max(0, fresh - n):]
            counts += np.bincount(((own + np.uint32(n << 24)) * np.uint32(2654435761)) >> np.uint32(20),
                                  minlength=BUCKETS)
    return np.sqrt(counts / max(1.0, counts.sum())).astype(np.float32)


def codebook(n_classes: int, seed: int = 7) -> np.ndarray:
    """Codewords (+1/-1), one row per class, every column splitting the classes.

    Up to five classes use every distinct split. More classes take, of many
    random books with 5 * log2(classes) columns or more, the one whose closest
    codewords lie furthest apart.
    """
    if n_classes < 2:
        return np.ones((n_classes, 0), np.int8)
    if n_classes <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=n_classes - 1) if -1 in rest]
        return np.array(splits, np.int8).T
    rng, bits = np.random.default_rng(seed), max(15, int(np.ceil(5 * np.log2(n_classes))))
    best, apart = None, -1
    for _ in range(300):
        book = rng.choice(np.array([-1, 1], np.int8), (n_classes, bits))
        book[:, np.abs(book.sum(0, dtype=int)) == n_classes] *= np.where(np.arange(n_classes) % 2, 1, -1)[:, None].astype(np.int8)
        same = book.astype(int) @ book.T.astype(int)
        gap = (bits - same[~np.eye(n_classes, dtype=bool)].max()) // 2
        if gap > apart:
            best, apart = book, gap
    return best


@dataclass
class LanguageCodes:
    """Bit classifiers, codewords and bit weights, ready to decode a text."""

    languages: list[str]
    book: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray
    limit: np.ndarray
    margin: float = 0.05

    @classmethod
    def fit(cls, profiles: np.ndarray, labels: list[str], steps: int = 300, penalty: float = 1e-5) -> LanguageCodes:
        """Logistic regression of every bit at once, by accelerated gradient steps."""
        languages = sorted(set(labels))
        book = codebook(len(languages))
        where = {x: i for i, x in enumerate(languages)}
        of = np.array([where[x] for x in labels], int)
        bits = book[of].astype(np.float32)
        share = np.bincount(of, minlength=len(languages)).astype(np.float32)
        row_weight = (1 / (share[of] * max(1, len(languages))))[:, None].astype(np.float32)
        w = np.zeros((profiles.shape[1], book.shape[1]), np.float32)
        b = np.zeros(book.shape[1], np.float32)
        w_run, b_run = w.copy(), b.copy()
        for step in range(steps if book.shape[1] else 0):
            pull = row_weight * bits / (1 + np.exp(np.clip(bits * (profiles @ w_run + b_run), -30, 30)))
            w_new = w_run + 4.0 * (profiles.T @ pull - penalty * w_run)
            b_new = b_run + 4.0 * pull.sum(0) * 0.5
            push = step / (step + 3)
            w_run, b_run, w, b = w_new + push * (w_new - w), b_new + push * (b_new - b), w_new, b_new
        right = (np.sign(profiles @ w + b) == bits).astype(np.float32)
        trust = np.stack([right[of == i].mean(0) for i in range(len(languages))]) if len(of) else np.ones(book.shape)
        trust = np.maximum(trust, 1e-3)
        trust /= np.maximum(trust.sum(1, keepdims=True), 1e-9)
        loss = (trust[of] * np.logaddexp(0, -bits * (profiles @ w + b))).sum(1)
        limit = np.array([np.quantile(loss[of == i], 0.99) for i in range(len(languages))])
        return cls(languages, book, w, b, trust, limit)

    def decode(self, profile: np.ndarray) -> tuple[str, float, bool, float]:
        """Language with the least weighted loss, its share of belief, whether the win was narrow, and the distance.

        The distance is what the loss exceeds that of nearly all training texts
        by, in the language where it does so least. A model of one language has
        nothing to compare with, so all texts are near.
        """
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False, 0.0
        output = profile @ self.weights + self.bias
        loss = (self.trust * np.logaddexp(0, -self.book * output)).sum(1)
        order = np.argsort(loss, kind="stable")
        belief = np.exp(-self.book.shape[1] * (loss - loss[order[0]]))
        return (self.languages[order[0]], float(1 / belief.sum()),
                bool(loss[order[1]] - loss[order[0]] < self.margin), float((loss - self.limit).min()))


def fit_languages(labelled: DataFrame, sample_docs: int = 1000) -> LanguageCodes | None:
    """Fit on about ``sample_docs`` whole texts of each language (``text``, ``lang``), chosen by a hash of the id.

    Null languages and texts without a letter teach nothing. None when nothing is left to learn from.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    shares = {r["lang"]: min(1.0, sample_docs / r["count"]) for r in known.groupBy("lang").count().collect()}
    if not shares:
        return None
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("lang"))

    def profile(text: str | None) -> tuple[bytes | None]:
        return (ngram_profile(text).astype(np.float16).tobytes() if has_letter(text) else None,)

    rows = (known.filter(hashed_share() < share)
            .select("lang", per_text(lambda: profile, {"profile": "binary"}).alias("p"))
            .select("lang", "p.profile").filter(F.col("profile").isNotNull())
            .withColumn("digest", F.xxhash64("lang", "profile")).toArrow())
    if not rows.num_rows:
        return None
    order = np.argsort(rows["digest"].to_numpy(), kind="stable")  # the same on every run, whatever order tasks end in
    profiles = np.empty((rows.num_rows, BUCKETS), np.float32)
    for place, profile in zip(np.argsort(order), rows["profile"]):
        profiles[place] = np.frombuffer(profile.as_buffer(), np.float16)
    return LanguageCodes.fit(profiles, np.array(rows["lang"].to_pylist(), object)[order].tolist())


def predict_languages(docs: DataFrame, model: LanguageCodes | None, column: str = "language") -> DataFrame:
    """``docs`` with a struct column ``column`` of PREDICTION_FIELDS, one row per row.

    Only the text is looked at. Every text with a letter gets one of the model's
    languages, however badly it fits; see ``distance``. A null or empty text, or
    one without a letter, is ``und`` with score 0, and so is every text when
    there is no model. A column of that name that is already there is replaced.
    """
    def make():
        def predict(text: str | None) -> tuple:
            if model is None or not has_letter(text):
                return UNDETERMINED, 0.0, True, None
            return model.decode(ngram_profile(text))
        return predict

    return docs.withColumn(column, per_text(make, PREDICTION_FIELDS))


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned on two thirds of the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_languages(docs.filter(~held_out(3, 1)))
    return (predict_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(3, 1).alias("held_out"), "language.*"))


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in an identifiable language, with the columns of ``docs``.

    Rejected are texts without a letter (null and empty ones too) and those in
    none of the languages that the table has labels for. A table without labels
    says nothing about languages, so all its texts with letters stay. An
    ambiguous text is kept.
    """
    model = fit_languages(docs.filter(~held_out(3, 1)))
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = spare_name(docs, "language")
    near = F.col(found)["distance"] <= _FAR + 1 / F.sqrt(F.octet_length("text"))
    return predict_languages(docs, model, found).filter((F.col(found)["lang_pred"] != UNDETERMINED) & near).drop(found)
