"""Quality rules whose thresholds follow each language and source.

A few base rules are fixed (too short, mostly repeated). Everything else is
judged against the document's own kind: quantile sketches of each signal are
built per language and source, small groups borrow the merged sketch of their
language or of the whole corpus, and a document is dropped only when a signal
lies far outside the range that is usual there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epimarket.llm.texts import per_text, read_table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 8
_FACTORS = np.random.default_rng(8).integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)

SIGNAL_FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_lines": "long",
                 "n_dup_lines": "long", "n_repeat_words": "long"}

# Signal: expression, least distance between the median and a quartile.
# The floor keeps a group of near-identical documents from dropping ordinary ones.
RATES = {
    "word_length": ("word_chars / n_words", 1.0),
    "symbol_rate": ("n_symbols / n_words", 0.03),
    "dup_line_rate": ("n_dup_lines / n_lines", 0.15),
    "repeat_rate": ("n_repeat_words / n_words", 0.07),
}


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in an 8-word window that the text has twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    codes = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.uint64, len(words))
    hashes = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        hashes += codes[k:k + n] * _FACTORS[k]
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(hashes, twice))
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_signals(text: str | None) -> tuple[int, ...]:
    """The SIGNAL_FIELDS of one text; words are runs without ASCII white space."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    words = text.encode("utf-8", "replace").split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated_words(words))


def _usual_range(sketch: Column, floor: float, width: float) -> Column:
    """Lowest and highest usual value: ``width`` times the distance from the median to the quartiles.

    Quartiles stay where they are until a quarter of a group is junk, so junk does not widen its own range.
    """
    q = F.kll_sketch_get_quantile_double(sketch, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    low = q[1] - width * F.greatest(q[1] - q[0], F.lit(floor))
    high = q[1] + width * F.greatest(q[2] - q[1], F.lit(floor))
    return F.struct(low.alias("low"), high.alias("high"))


def adaptive_quality(docs: DataFrame, min_group: int = 200, width: float = 4.0) -> DataFrame:
    """Signals and verdict of every document, one row per row of ``docs``.

    Uses ``doc_id``, ``text``, ``lang`` and ``source``; other columns are
    ignored. A null or empty text has zero signals and fails the base rules. A
    null language or source is a group of its own. Groups with fewer than
    ``min_group`` documents use the sketch of their language, and languages
    with fewer use that of the corpus. Ties and repeated rows get equal
    verdicts; an empty table gives an empty result.

    Sketches are built per task and merged, so a source with a large share of
    the rows costs no more than one sketch per task.
    """
    signals = (docs.select("doc_id", "lang", "source", per_text(lambda: text_signals, SIGNAL_FIELDS).alias("s"))
               .select("doc_id", "lang", "source", "s.*")
               .withColumn("base_failed", (F.col("n_words") < 20)
                           | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
               .withColumns({k: F.when(F.col("n_words") > 0, F.expr(e)).otherwise(0.0) for k, (e, _) in RATES.items()})
               .checkpoint())
    judged = signals.filter(~F.col("base_failed"))
    groups = judged.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(k).alias(k) for k in RATES])

    languages = groups.groupBy(F.col("lang").alias("of_lang")).agg(
        F.sum("n").alias("n_lang"), *[F.kll_merge_agg_double(k).alias(f"{k}_lang") for k in RATES])
    corpus = groups.agg(F.struct(*[F.kll_merge_agg_double(k).alias(k) for k in RATES]).alias("all")).scalar()
    wide = groups.join(languages, F.col("lang").eqNullSafe(F.col("of_lang"))).withColumn("corpus", corpus)
    ranges = wide.select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        *[_usual_range(F.when(F.col("n") >= min_group, F.col(k))
                       .when(F.col("n_lang") >= min_group, F.col(f"{k}_lang")).otherwise(F.col("corpus")[k]),
                       floor, width).alias(f"usual_{k}") for k, (_, floor) in RATES.items()])
    usual = F.lit(True)
    for k in RATES:
        usual &= F.col(k).between(F.col(f"usual_{k}.low"), F.col(f"usual_{k}.high"))
    return (signals.join(ranges, F.col("lang").eqNullSafe(F.col("of_lang"))
                         & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"), *RATES))


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality signals and verdict of every document of the ``documents`` table."""
    return adaptive_quality(read_table(spark, sf_dir, "documents"))
