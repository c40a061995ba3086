"""A text corpus pipeline: language, repeated lines, near-duplicates, benchmark leaks, tokens.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. ``run`` writes
every stage as Parquet in the shared folder and hands the next one what it
reads back, so a lost executor costs no more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epimarket.llm.decontaminate import keep_uncontaminated
from epimarket.llm.language import keep_identified
from epimarket.llm.line_dedup import drop_repeated_runs
from epimarket.llm.near_duplicates import keep_one_of_each
from epimarket.llm.pair_bpe import add_token_ids
from epimarket.llm.texts import read_table
from epimarket.session import output_root

STAGES = [
    ("identify_language", keep_identified),
    ("drop_repeated_lines", drop_repeated_runs),
    ("drop_near_duplicates", keep_one_of_each),
    ("cut_benchmark_text", keep_uncontaminated),
    ("encode_tokens", add_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply STAGES to the ``documents`` table; the result is the last stage's stored table."""
    docs, root = read_table(spark, sf_dir, "documents"), output_root(spark, "corpus")
    for place, (name, stage) in enumerate(STAGES):
        path = f"{root}/{place}_{name}"
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
