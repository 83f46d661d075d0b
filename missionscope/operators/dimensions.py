"""Dimension building: dense ids for labels and keyed lookups that must not fan out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missionscope.functions.text import year_column


class DuplicateKeyError(ValueError):
    """A lookup table holds a key more than once, so a lookup would have to choose."""


def dense_ids(labels: DataFrame, label: str, id_name: str) -> DataFrame:
    """Number the distinct values of ``label`` 1..n in byte order, null last.

    The distinct step runs as a partial aggregate on every partition, so only
    the distinct labels reach the numbering window. That window has no
    partition key and runs in one task: use it for dimensions whose label set
    is small (regions, income groups), never for fact-sized columns.
    """
    distinct = labels.select(label).distinct()
    order = Window.orderBy(F.col(label).asc_nulls_last())
    return distinct.select(
        F.row_number().over(order).cast("long").alias(id_name),
        F.col(label),
    )


def require_unique(table: DataFrame, key: str, what: str) -> None:
    """Fail if ``key`` occurs in more than one row of ``table``.

    Runs one small aggregate action; meant for lookup tables such as the
    indicator, whose size does not grow with the extracts.
    """
    repeated = table.groupBy(key).count().where(F.col("count") > 1).select(key).limit(5).collect()
    if repeated:
        keys = ", ".join(repr(r[0]) for r in repeated)
        raise DuplicateKeyError(f"{what}: {key} occurs more than once for {keys}")


def guard_unique(table: DataFrame, key: str, what: str) -> DataFrame:
    """``table`` unchanged, except that the plan fails if ``key`` repeats.

    The check runs inside the query (a count per key and ``raise_error``), so
    it costs no separate job; every row passes through it before any join, so
    a repeated key fails the query even if no other table refers to it.
    """
    n = F.count("*").over(Window.partitionBy(key))
    message = f"{what}: {key} occurs more than once"
    guarded = table.withColumn("_key_rows", n)
    return guarded.where(F.when(F.col("_key_rows") > 1, F.raise_error(F.lit(message))).otherwise(F.lit(True))).drop(
        "_key_rows"
    )


def indicator_year(indicator: DataFrame, year: int) -> DataFrame:
    """(country_code, gdp) for one year of the wide indicator table.

    The indicator is a lookup keyed by country code; a repeated code would make
    every lookup ambiguous, so the plan fails on one instead of choosing.
    """
    return guard_unique(indicator, "country_code", "indicator").select(
        "country_code", F.col(year_column(year)).alias("gdp")
    )

