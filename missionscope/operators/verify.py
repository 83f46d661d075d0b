"""Distributed checks that a table read back from files equals what was written.

Both checks are single Spark actions whose heavy steps are partitioned:
the multiset comparison is one aggregation keyed by the whole row, and the
order check windows over each file separately and then looks at one summary
row per file, so no step gathers the table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def blank_as_null(df: DataFrame) -> DataFrame:
    """Empty strings as null: CSV cannot tell an empty field from a null one."""
    return df.select(
        *[
            F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def multiset_difference(actual: DataFrame, expected: DataFrame) -> tuple[int, int]:
    """(rows of ``actual``, distinct rows whose copies differ in number) in one pass.

    Both sides are tagged +1 and -1, grouped by the whole row (nulls equal)
    and summed; a non-zero sum is a row one side has more often.
    """
    cols = expected.columns
    tagged = actual.select(*cols, F.lit(1).alias("_side")).unionByName(
        expected.select(*cols, F.lit(-1).alias("_side"))
    )
    per_row = tagged.groupBy(*cols).agg(
        F.sum("_side").alias("_balance"), F.sum(F.when(F.col("_side") == 1, 1).otherwise(0)).alias("_n")
    )
    row = per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n"), F.count(F.when(F.col("_balance") != 0, 1)).alias("bad")
    ).first()
    return int(row["n"]), int(row["bad"])


def _compare(prev: Column, cur: Column, descending: bool) -> Column:
    """-1, 0 or 1: how ``prev`` orders against ``cur`` (nulls last)."""
    before, after = (F.lit(1), F.lit(-1)) if descending else (F.lit(-1), F.lit(1))
    return (
        F.when(prev.isNull() & cur.isNull(), F.lit(0))
        .when(prev.isNull(), F.lit(1))
        .when(cur.isNull(), F.lit(-1))
        .when(prev < cur, before)
        .when(prev > cur, after)
        .otherwise(F.lit(0))
    )


def out_of_order(prev: Sequence[Column], cur: Sequence[Column], descending: Sequence[bool]) -> Column:
    """True when the row ``prev`` must come after the row ``cur`` (lexicographic keys)."""
    result = F.lit(0)
    for desc, p, c in reversed(list(zip(descending, prev, cur))):
        cmp = _compare(p, c, desc)
        result = F.when(cmp != 0, cmp).otherwise(result)
    return result > 0


def order_violations(rows: DataFrame, keys: Sequence[tuple[str, bool]], never_null: Sequence[str] = ()) -> int:
    """Adjacent rows, in file order, that break the sort order given by ``keys``.

    ``rows`` carries ``_file`` (file names sort in write order), ``_start``
    (the split's byte offset) and ``_id`` (increasing within a split). Text
    keys in ``never_null`` treat a null read back as the empty string it was.
    """
    desc = [d for _, d in keys]
    key_cols = [F.coalesce(F.col(k), F.lit("")) if k in never_null else F.col(k) for k, _ in keys]
    ks = [f"_k{i}" for i in range(len(keys))]
    keyed = rows.select("_file", F.struct("_start", "_id").alias("_pos"), *[c.alias(k) for c, k in zip(key_cols, ks)])
    in_file = Window.partitionBy("_file").orderBy("_pos")
    flagged = keyed.select(
        "_file",
        "_pos",
        *ks,
        (
            F.lag(F.lit(1)).over(in_file).isNotNull()
            & out_of_order([F.lag(k).over(in_file) for k in ks], [F.col(k) for k in ks], desc)
        ).alias("_bad"),
    )
    per_file = flagged.groupBy("_file").agg(
        F.count(F.when(F.col("_bad"), 1)).alias("_inner"),
        F.min_by(F.struct(*ks), "_pos").alias("_first"),
        F.max_by(F.struct(*ks), "_pos").alias("_last"),
    )
    files = Window.orderBy("_file")
    boundary = F.lag(F.lit(1)).over(files).isNotNull() & out_of_order(
        [F.lag(F.col("_last")[k]).over(files) for k in ks], [F.col("_first")[k] for k in ks], desc
    )
    total = per_file.select((F.col("_inner") + F.when(boundary, 1).otherwise(0)).alias("_v")).agg(F.sum("_v")).first()[0]
    return int(total or 0)
