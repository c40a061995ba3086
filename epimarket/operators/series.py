"""Per-line operations on wide running-total rows.

A wide count row holds one running total per day column. Everything a line
needs -- its days in order, the latest earlier non-null total, the increments
-- lies inside that one row, so it is computed with array expressions on the
row itself. No window and no shuffle is needed to difference a line; the
only shuffles in the count jobs are the de-duplication of repeated lines and
the final sums per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimarket.functions.dates import day_columns

# How the first non-null day of a line is counted.
FIRST_DAY_ZERO = "zero"    # increment 0 (US cases)
FIRST_DAY_WHOLE = "whole"  # increment equal to the whole total (deaths, global files)
# Days that are summed side by side in one row.
STRETCH = 28


def count_day_columns(df: DataFrame) -> list[tuple]:
    """(date, column) pairs of the frame's d_yyyy_mm_dd columns, in date order."""
    days = day_columns(df.columns)
    if not days:
        raise ValueError("no d_yyyy_mm_dd day columns found")
    return days


def day_array(days) -> Column:
    """Array of struct(date, total) over the day columns, in date order.

    Both arrays are written as one SQL expression each: the dates fold into a
    single constant, and the totals become one array constructor, which keeps
    plan building fast for hundreds of day columns.
    """
    dates = F.expr("array(" + ", ".join(f"DATE'{d.isoformat()}'" for d, _ in days) + ")")
    totals = F.expr("array(" + ", ".join(f"CAST(`{c}` AS BIGINT)" for _, c in days) + ")")
    return F.arrays_zip(dates.alias("date"), totals.alias("total"))


def unpivot_days(df: DataFrame, keep: list[str], include_nulls: bool = True) -> DataFrame:
    """One row per line and day column: ``keep`` columns, ``date`` and ``total``."""
    days = count_day_columns(df)
    series = day_array(days)
    if not include_nulls:
        series = F.filter(series, lambda s: s["total"].isNotNull())
    return (df.select(*keep, series.alias("_series"))
              .select(*keep, F.inline_outer("_series"))
              .where(F.col("date").isNotNull()))


def line_steps(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per line and non-null day: ``keep``, ``date``, ``total`` and ``prev``.

    ``prev`` is the line's latest earlier non-null total, null on the line's
    first non-null day. Null totals give no row. The non-null days are
    compacted into an array and zipped with the same array shifted by one,
    so the cost is linear in the number of days and no lambda reads the
    whole array.
    """
    days = count_day_columns(df)
    present = F.filter(day_array(days), lambda s: s["total"].isNotNull())
    p = F.col("_present")
    shifted = F.concat(F.array(F.lit(None).cast("long")),
                       F.slice(p["total"], 1, F.greatest(F.size(p) - 1, F.lit(0))))
    steps = F.zip_with(p, shifted, lambda s, prev: F.struct(
        s["date"].alias("date"), s["total"].alias("total"), prev.alias("prev")))
    # inline_outer avoids an inferred size filter that would evaluate the
    # array twice; the empty-line row it emits is dropped right after.
    return (df.select(*keep, present.alias("_present"))
              .select(*keep, steps.alias("_steps"))
              .select(*keep, F.inline_outer("_steps"))
              .where(F.col("date").isNotNull()))


def daily_place_sums(lines: DataFrame, place: list[str], first_day: str = FIRST_DAY_ZERO, measure: str = "new",
                     others: Sequence[Column] = ()) -> DataFrame:
    """One row per ``place`` and date on which a line has a total: ``place``, ``date``, ``total`` and ``measure``, summed.

    ``measure`` is "new" (``max(total - prev, 0)``, see ``increment``) or
    "change" (signed, 0 on a line's first day). ``others`` are further
    aggregates per place. Lines are summed in stretches of days, a column per
    day, and only the sums are turned into one row per day. So what is
    shuffled stays about as small as the lines, and lines that share a place
    are combined before it.
    """
    days = count_day_columns(lines)
    stretches = [days[i:i + STRETCH] for i in range(0, len(days), STRETCH)]
    totals = [[f"CAST(`{c}` AS BIGINT)" for _, c in stretch] for stretch in stretches]
    lasts = ", ".join(f"coalesce({', '.join(reversed(own))}, NULL)" for own in totals)
    rows = []
    for i, own in enumerate(totals):
        before = ", ".join([f"_lasts[{j}]" for j in reversed(range(i))] + ["CAST(NULL AS BIGINT)", "NULL"])
        values = ", ".join(own + ["CAST(NULL AS BIGINT)"] * (STRETCH - len(own)))
        rows.append(f"struct({i}, coalesce({before}), {values})")
    names = [f"_{i}" for i in range(STRETCH)]
    parts = (lines.withColumn("_lasts", F.expr(f"array({lasts})"))
             .select(*place, *[c for c in lines.columns if c not in place and c not in {c for _, c in days}],
                     F.expr(f"inline(array({', '.join(rows)}))").alias("_stretch", "_before", *names)))
    steps = []
    for i, total in enumerate(names):
        prev = ", ".join([*reversed(names[:i]), "_before"])
        if measure == "change":
            steps.append(f"sum({total} - coalesce({prev}, {total}))")
        else:  # a day without a total has no step; greatest() alone would make it 0
            first = total if first_day == FIRST_DAY_ZERO else "0L"
            steps.append(f"sum(if({total} IS NULL, NULL, greatest({total} - coalesce({prev}, {first}), 0L)))")
    sums = parts.groupBy(*place, "_stretch").agg(F.expr(f"array({', '.join(f'sum({c})' for c in names)})").alias("total"),
                                                 F.expr(f"array({', '.join(steps)})").alias(measure), *others)
    dates = ", ".join("array(" + ", ".join(f"DATE'{d.isoformat()}'" for d, _ in stretch) + ")" for stretch in stretches)
    kept = [c for c in sums.columns if c not in ("_stretch", "total", measure)]
    return (sums.select(*kept, F.inline(F.arrays_zip(F.expr(f"array({dates})[_stretch]").alias("date"), "total", measure)))
            .where(F.col("total").isNotNull()))


def null_day_count(days) -> Column:
    """Number of day columns holding null on this row (one flat array expression)."""
    return F.expr("size(filter(array(" + ", ".join(f"CAST(`{c}` AS BIGINT)" for _, c in days)
                  + "), x -> x IS NULL))")


def fall_count(days) -> Column:
    """Number of days whose total is below the latest earlier non-null total.

    Computed on the row itself: the non-null totals are compacted, zipped
    with themselves shifted by one, and the falls counted.
    """
    totals = F.expr("filter(array(" + ", ".join(f"CAST(`{c}` AS BIGINT)" for _, c in days)
                    + "), x -> x IS NOT NULL)")
    return F.aggregate(
        F.zip_with(totals, F.concat(F.array(F.lit(None).cast("long")),
                                    F.slice(totals, 1, F.greatest(F.size(totals) - 1, F.lit(0)))),
                   lambda cur, prev: F.coalesce(cur < prev, F.lit(False)).cast("int")),
        F.lit(0), lambda acc, x: acc + x)


def increment(first_day: str = FIRST_DAY_ZERO) -> Column:
    """Daily new count ``max(total - prev, 0)`` from ``total`` and ``prev`` columns.

    On a line's first non-null day ``prev`` is null; ``first_day`` decides
    whether that day counts 0 or its whole total. A fall is floored at 0 and
    the lower total becomes the next day's ``prev``.
    """
    if first_day == FIRST_DAY_ZERO:
        base = F.coalesce(F.col("prev"), F.col("total"))
    elif first_day == FIRST_DAY_WHOLE:
        base = F.coalesce(F.col("prev"), F.lit(0).cast("long"))
    else:
        raise ValueError(f"unknown first-day rule {first_day!r}")
    return F.greatest(F.col("total") - base, F.lit(0).cast("long"))


def signed_change() -> Column:
    """Day-to-day change ``total - prev`` without a floor; 0 on the first day."""
    return F.col("total") - F.coalesce(F.col("prev"), F.col("total"))


def fell() -> Column:
    """True when the total is below the latest earlier non-null total."""
    return F.coalesce(F.col("total") < F.col("prev"), F.lit(False))


def distinct_lines(df: DataFrame) -> DataFrame:
    """Drop exact repeated lines, keeping one copy of each.

    Re-delivered lines are byte-for-byte copies, so the whole row is
    compared. The de-duplicating hash aggregate runs a partial pass in every
    input partition before its shuffle, so even a line delivered very many
    times sends at most one copy per input partition to a reducer.
    """
    return df.dropDuplicates()
