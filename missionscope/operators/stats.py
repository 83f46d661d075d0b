"""Grouped statistics: box-plot summaries, rank correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def box_stats(values: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Box-plot statistics of ``value`` per group.

    Quartiles interpolate linearly between order statistics (position
    p*(n-1)). Each whisker is the most extreme value within 1.5 IQR of the box
    but never inside it; values beyond the fences are outliers, ascending.

    Exact percentiles buffer a group's values, so this is meant for data at
    country grain, not for fact tables. The fences are computed per group and
    joined back on the group key: two aggregations, no per-row Python.
    """
    group = list(group)
    quartiles = values.groupBy(*group).agg(
        F.count(value).alias("n_values"),
        F.percentile(value, [0.25, 0.5, 0.75]).alias("_q"),
    )
    quartiles = quartiles.where(F.col("n_values") > 0).select(
        *group,
        "n_values",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fenced = quartiles.select(
        "*",
        (F.col("q1") - F.lit(1.5) * iqr).alias("_low_fence"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("_high_fence"),
    )
    renamed = fenced.select(*[F.col(g).alias(f"_key{i}") for i, g in enumerate(group)], *fenced.columns[len(group):])
    present = values.where(F.col(value).isNotNull()).select(*group, value)
    rows = present.join(renamed, on=[present[g].eqNullSafe(renamed[f"_key{i}"]) for i, g in enumerate(group)])
    v = F.col(value)
    inside = (v >= F.col("_low_fence")) & (v <= F.col("_high_fence"))
    outside = ~inside
    per_group = rows.groupBy(*group, "n_values", "q1", "median", "q3").agg(
        F.min(F.when(inside, v)).alias("_lowest_inside"),
        F.max(F.when(inside, v)).alias("_highest_inside"),
        F.sort_array(F.collect_list(F.when(outside, v))).alias("outliers"),
    )
    return per_group.select(
        *group,
        "n_values",
        "q1",
        "median",
        "q3",
        F.least(F.col("_lowest_inside"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("_highest_inside"), F.col("q3")).alias("whisker_high"),
        F.col("outliers").cast("array<double>").alias("outliers"),
    )


def average_ranks(df: DataFrame, value: str, rank_name: str) -> DataFrame:
    """Add the 1-based rank of ``value`` with ties given their mean rank; null stays null.

    ``rank()`` is one more than the number of smaller values (nulls sort last,
    so they are never smaller), so the mean rank of a tie of k rows is ``rank() + (k - 1) / 2``. The ordering window has no
    partition key, so it suits tables at country grain.
    """
    order = Window.orderBy(F.col(value).asc_nulls_last())
    ties = F.count("*").over(Window.partitionBy(value))
    mean_rank = F.rank().over(order) + (ties - F.lit(1)) / F.lit(2.0)
    return df.withColumn(rank_name, F.when(F.col(value).isNotNull(), mean_rank))
