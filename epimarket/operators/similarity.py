"""Finding, for every series of a large set, the others that move most alike.

Every series has to meet every other one, so the set is dealt into blocks and
each pair of blocks is compared in one task. A task holds two blocks at most,
and hands on only the best few peers of each series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def correlations(one: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of ``one`` with each row of ``others``, and the number of places they share.

    NaN marks a missing value; only places where both sides have one count. The
    correlation is NaN where either side's shared values are all equal.
    """
    shared = ~np.isnan(others) & ~np.isnan(one)
    count = shared.sum(1)
    sides = []
    for values in (np.broadcast_to(one, others.shape), others):
        mean = np.where(shared, values, 0).sum(1) / np.maximum(count, 1)
        apart = np.where(shared, values - mean[:, None], 0)
        equal = np.where(shared, values, np.inf).min(1) >= np.where(shared, values, -np.inf).max(1)
        apart[equal] = np.nan
        sides.append(apart / np.sqrt((apart * apart).sum(1))[:, None])
    return (sides[0] * sides[1]).sum(1), count


def closest_series(series: DataFrame, keys: list[str], values: str, blocks: Column, peers: int = 5, least: int = 26) -> DataFrame:
    """The ``peers`` other series with the highest correlation to each one, best first.

    ``series`` has one row per ``keys`` (strings) and an array ``values``, equally long
    everywhere, with nulls for missing places. Pairs sharing fewer than ``least``
    places, or with a constant side, don't count. Ranks compare correlations
    rounded to six decimals, then the peer's keys in code-point order.
    ``blocks`` is the number of blocks to deal the series into.
    """
    peer_keys = [f"peer_{k}" for k in keys]

    def compare(pair: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(keys, ignore_index=True)
        table = np.stack(rows[values].to_numpy()).astype(float)
        own, other = (np.flatnonzero(rows["block"] == side) for side in pair)
        found = []
        for mine, theirs in ((own, other),) if pair[0] == pair[1] else ((own, other), (other, own)):
            for at in mine:
                correlation, places = correlations(table[at], table[theirs])
                correlation[(places < least) | (theirs == at)] = np.nan
                rounded = np.round(correlation, 6) + 0.0
                best = np.argsort(-rounded, kind="stable")[:peers]
                best = best[~np.isnan(rounded[best])]
                found += zip(np.full(len(best), at), theirs[best], rounded[best], correlation[best], places[best])
        one, two, *measures = zip(*found) if found else [()] * 5
        return pd.concat([rows.loc[list(one), keys].reset_index(drop=True),
                          rows.loc[list(two), keys].reset_index(drop=True).set_axis(peer_keys, axis=1),
                          pd.DataFrame(dict(zip(("rounded", "correlation", "places"), measures)))], axis=1)

    dealt = (series.select(*keys, values, blocks.cast("long").alias("blocks"))
             .withColumn("block", F.pmod(F.xxhash64(*keys), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select(*keys, values, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    schema = ", ".join(f"{k} string" for k in keys + peer_keys) + ", rounded double, correlation double, places long"
    best_first = Window.partitionBy(*keys).orderBy(F.desc("rounded"), *peer_keys)
    return (dealt.groupBy("low", "high").applyInPandas(compare, schema)
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= peers)
            .select(*keys, "rank", *peer_keys, "correlation", "places"))
