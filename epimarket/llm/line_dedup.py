"""Repeated runs of lines, found by winnowing and removed from all but their first document.

Lines are hashed. Every stretch of ``min_words`` words marks the line with the
smallest hash in it, so two equal runs of that length share a marked line
wherever they stand. Where a marked line occurs again, it is extended in both
directions to runs of that length, and these are joined over the corpus. Runs
are deleted where they occur later. All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from epimarket.llm.texts import read_table, spare_name

_KEY = ["doc_id", "version"]


def hashed_lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: ``doc_id``, ``version`` (hash of the text), ``place`` in the text,
    ``nth`` among such lines, ``line`` (hash without outer spaces), ``words``, and the words before it (``start``)."""
    in_text = Window.partitionBy(*_KEY).orderBy("place")
    return (docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("place", "raw"))
            .withColumn("raw", F.btrim("raw", F.lit(" \t\r\f\v"))).filter("raw <> ''")
            .select(*_KEY, "place", F.xxhash64("raw").alias("line"),
                    (F.length("raw") - F.length(F.replace("raw", F.lit(" "))) + 1).cast("long").alias("words"))
            .repartition(*_KEY).dropDuplicates([*_KEY, "place"])
            .withColumns({"nth": F.row_number().over(in_text),
                          "start": F.sum("words").over(in_text) - F.col("words")}))


def repeated_runs(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """Runs of lines that an earlier place of the corpus has too: ``doc_id``, ``version`` and ``runs``.

    ``runs`` holds structs of the first and last line's place. Earlier means a
    smaller ``doc_id`` or an earlier line of the same text; lines without words
    neither start nor break a run. Only runs of ``min_words`` words or more
    count. Rows that repeat both id and text are one document here, and null
    ids or texts take no part.

    Every line starts one shortest run of ``min_words`` words and ends another.
    Together they cover every line of any longer run, so nothing else needs to
    be compared.
    """
    lines = hashed_lines(docs.filter(F.col("doc_id").isNotNull())).withColumn("stop", F.col("start") + F.col("words"))
    in_text = Window.partitionBy(*_KEY)

    def shortest(frame: WindowSpec) -> Column:
        return F.struct(F.min("nth").over(frame).alias("nth"), F.min("place").over(frame).alias("first"),
                        F.max("place").over(frame).alias("last"), F.sum("words").over(frame).alias("words"),
                        F.min(F.struct("line", "nth")).over(frame).alias("mark"),
                        F.xxhash64(F.collect_list("line").over(frame)).alias("run"))

    onward = shortest(in_text.orderBy("start").rangeBetween(0, min_words - 1))
    back = shortest(in_text.orderBy("stop").rangeBetween(1 - min_words, 0))
    runs = (lines.select(*_KEY, onward.alias("onward"), back.alias("back"))
            .select(*_KEY, F.explode(F.array_distinct(F.array("onward", "back"))).alias("x")).select(*_KEY, "x.*")
            .filter(F.col("words") >= min_words))
    shared = (runs.select(*_KEY, "mark").distinct().groupBy(F.col("mark.line").alias("line"))
              .agg(F.count("*").alias("n")).filter("n > 1").select("line"))
    runs = runs.join(shared, runs["mark.line"] == shared["line"], "left_semi").drop("mark", "words")
    place = F.struct(*_KEY, "nth")
    homes = runs.groupBy("run").agg(F.min(place).alias("home"), F.max(place).alias("latest")).filter("home < latest")
    return (runs.join(homes.select("run", "home"), "run").filter(place > F.col("home"))
            .groupBy(*_KEY).agg(F.collect_set(F.struct("first", "last")).alias("runs")))


def remove_runs(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """``docs`` without later repeated runs, and with ``removed_lines`` (long), one row per row.

    Texts without such runs, null and empty ones too, stay as they are. A
    column ``removed_lines`` that is already there is replaced.
    """
    found, of_id, of_version = (spare_name(docs, x) for x in ("runs", "run_id", "run_version"))
    runs = repeated_runs(docs, min_words).toDF(of_id, of_version, found)
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda _, i: ~F.exists(found, lambda r: i.between(r["first"], r["last"])))
    cut = F.col(found).isNotNull()
    return (docs.join(runs, (docs["doc_id"] == F.col(of_id)) & (F.xxhash64(docs["text"]) == F.col(of_version)), "left")
            .withColumns({"removed_lines": F.when(cut, F.size(lines) - F.size(left)).otherwise(0).cast("long"),
                          "text": F.when(cut, F.array_join(left, "\n")).otherwise(F.col("text"))})
            .drop(found, of_id, of_version))


def dedup_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of ``documents`` with its text after removal and the number of lines removed."""
    return remove_runs(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def drop_repeated_runs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without later repeated runs; documents of which nothing is left are dropped."""
    cut = remove_runs(docs)
    return cut.filter((F.col("removed_lines") == 0) | (F.btrim("text") != "")).select(*docs.columns)
