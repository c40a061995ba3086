"""Keyed daily count tables built from wide running-total lines.

Every rule works per source line first (difference, clamp) and only then
sums lines that share a key, so a fall in one line is never offset by
another and lines sharing a country all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimarket.operators.series import (
    FIRST_DAY_WHOLE,
    FIRST_DAY_ZERO,
    count_day_columns,
    daily_place_sums,
    distinct_lines,
    fall_count,
    fell,
    increment,
    line_steps,
    null_day_count,
    signed_change,
)


def _identity_columns(lines: DataFrame, keep: list[str]) -> list[str]:
    """Columns that identify a line for de-duplication.

    US lines carry a ``uid`` and copies are equal in it, so the uid, the
    kept place fields and the day columns suffice. Global lines have no id;
    the whole row is compared.
    """
    days = [c for _, c in count_day_columns(lines)]
    if "uid" in lines.columns:
        cols = ["uid"] + [c for c in keep if c != "uid"] + days
        return list(dict.fromkeys(cols))
    return lines.columns


def _distinct(lines: DataFrame, keep: list[str]) -> DataFrame:
    """One copy of each line, with the columns that identify it."""
    return distinct_lines(lines.select(*_identity_columns(lines, keep)))


def line_increments(lines: DataFrame, keep: list[str],
                    first_day: str = FIRST_DAY_ZERO) -> DataFrame:
    """Per distinct line and non-null day: ``keep``, date, total, prev, new, change, fell.

    ``new`` is ``max(total - prev, 0)`` with the first-day rule given;
    ``change`` is the signed difference (0 on the first day); ``fell`` marks
    a total below the latest earlier non-null total.
    """
    return (line_steps(_distinct(lines, keep), keep)
            .withColumn("new", increment(first_day))
            .withColumn("change", signed_change())
            .withColumn("fell", fell()))


def us_counts(lines: DataFrame, measure: str, first_day: str) -> DataFrame:
    """Daily rows per date, city and province: ``total_{m}_us``, ``new_{m}_us`` and the ``country`` of their lines."""
    return us_sums(_distinct(lines, ["city", "province", "country"]), measure, first_day)


def us_sums(distinct: DataFrame, measure: str, first_day: str) -> DataFrame:
    """``us_counts`` of lines without copies."""
    sums = daily_place_sums(distinct, ["city", "province"], first_day, others=[F.min("country").alias("country")])
    return sums.select("date", "city", "province", F.col("total").alias(f"total_{measure}_us"),
                       F.col("new").alias(f"new_{measure}_us"), "country")


def global_counts(lines: DataFrame, measure: str) -> DataFrame:
    """Daily rows per date and country: ``total_{m}_global`` and ``new_{m}_global``.

    Every line's first non-null day counts its whole total.
    """
    sums = daily_place_sums(_distinct(lines, ["country"]), ["country"], FIRST_DAY_WHOLE)
    return sums.select("date", "country", F.col("total").alias(f"total_{measure}_global"),
                       F.col("new").alias(f"new_{measure}_global"))


def city_changes(lines: DataFrame) -> DataFrame:
    """Running total and signed daily change per date, city and province."""
    return (daily_place_sums(_distinct(lines, ["city", "province"]), ["city", "province"], measure="change")
            .select("date", "city", "province", "total", "change"))


def us_cases(lines: DataFrame) -> DataFrame:
    """US case table: the first day of a line counts 0."""
    return us_counts(lines, "cases", FIRST_DAY_ZERO)


def us_deaths(lines: DataFrame) -> DataFrame:
    """US death table: the first day of a line counts its whole total."""
    return us_counts(lines, "deaths", FIRST_DAY_WHOLE)


# Series labels of the stacked count table, with the file each comes from,
# its place level and its first-day rule.
COUNT_SERIES = (
    ("cases_us", "us_case_lines", "us", FIRST_DAY_ZERO),
    ("deaths_us", "us_death_lines", "us", FIRST_DAY_WHOLE),
    ("cases_global", "global_cases_lines", "global", FIRST_DAY_WHOLE),
    ("deaths_global", "global_deaths_lines", "global", FIRST_DAY_WHOLE),
    ("recovered_global", "global_recovered_lines", "global", FIRST_DAY_WHOLE),
)


def stacked_layout(series: str, counts: DataFrame, suffix: str) -> DataFrame:
    """A keyed count table as series, date, city, province, country, total, new; places it lacks are null."""
    places = [F.col(c) if c in counts.columns else F.lit(None).cast("string").alias(c)
              for c in ("city", "province", "country")]
    return counts.select(F.lit(series).alias("series"), "date", *places, F.col(f"total_{suffix}").alias("total"),
                         F.col(f"new_{suffix}").alias("new"))


def line_problems(lines: DataFrame, file_label: str) -> DataFrame:
    """Lines that are late, repeated or revised downward, one row per uid.

    ``null_days`` counts null day columns of one copy, ``copies`` the rows
    carrying the uid, ``falls`` the days whose total is below the latest
    earlier non-null total. Nulls and falls are measured on each distinct
    line by row expressions; copies are counted with a map-side combined
    aggregate, so a hot uid never gathers its rows in one place.
    """
    days = count_day_columns(lines)
    day_names = [c for _, c in days]
    copies = lines.groupBy("uid").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    shape = (distinct_lines(lines.select("uid", *day_names))
             .select("uid", null_day_count(days).cast("int").alias("null_days"),
                     fall_count(days).cast("int").alias("falls")))
    return (copies.join(shape, "uid")
            .select(F.lit(file_label).alias("file"), "uid", "null_days", "copies", "falls")
            .where((F.col("null_days") > 0) | (F.col("copies") > 1) | (F.col("falls") > 0)))


def revisions_by_province(lines: DataFrame) -> DataFrame:
    """Downward revisions per province: revision days, lines revised, total drop."""
    steps = line_increments(lines, ["uid", "province"], FIRST_DAY_ZERO)
    per_line = (steps.where(F.col("fell"))
                .groupBy("province", "uid")
                .agg(F.count(F.lit(1)).alias("revisions"),
                     F.sum(F.col("prev") - F.col("total")).alias("total_drop")))
    return (per_line.groupBy("province")
            .agg(F.sum("revisions").alias("revisions"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("total_drop").alias("total_drop")))
