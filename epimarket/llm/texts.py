"""Shared helpers: reading tables and running a function over every text of a column."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ARROW = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()), "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


# Rows handed on at a time; keeps what a task holds small where results are larger than texts.
_SLICE = 1000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` in the folder ``root``."""
    return spark.read.parquet(os.path.join(root.rstrip("/"), f"{name}.parquet"))


def per_batch(make: Callable[[], Callable[[Iterator[str | None]], Iterable[tuple]]], fields: dict[str, str],
              text: str | Column = "text") -> Column:
    """A struct column with ``fields``, computed from the values of ``text``.

    ``make`` runs once per task, so caches and indexes are built once, and
    returns a function from the texts of a batch to one tuple each, in order. The column is marked non-deterministic only to stop Spark from
    computing it again for a filter.
    """
    names, types = list(fields), [_ARROW[t] for t in fields.values()]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for batch in (b.slice(i, _SLICE) for b in batches for i in range(0, max(1, len(b)), _SLICE)):
            columns = list(zip(*work(value.as_py() for value in batch))) or [()] * len(names)
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    schema = "struct<" + ",".join(f"{n}:{t}" for n, t in fields.items()) + ">"
    return F.arrow_udf(run, schema).asNondeterministic()(text)


def per_text(make: Callable[[], Callable[[str | None], tuple]], fields: dict[str, str],
             text: str | Column = "text") -> Column:
    """As ``per_batch``, for a function of one text."""
    return per_batch(lambda: partial(map, make()), fields, text)


def per_worker(spark: SparkSession, build: Callable[[], object]) -> Callable[[], object]:
    """A function for tasks that returns what ``build`` makes, made once in each Python worker.

    A worker keeps the values of the broadcasts it has read, so what one task
    has learned (a tokenizer's cache, say) serves the worker's later tasks.
    """
    kept = spark.sparkContext.broadcast({})

    def get() -> object:
        store = kept.value
        if "made" not in store:
            store["made"] = build()
        return store["made"]

    return get


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def held_out(modulus: int, remainder: int, key: str = "doc_id") -> Column:
    """True for the documents of one fold: crc32 of the id as text, modulo ``modulus``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def hashed_share(key: str = "doc_id") -> Column:
    """A number in [0, 1) that depends on the id alone, for repeatable samples."""
    return F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
