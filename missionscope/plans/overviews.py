"""Overviews of the office extract: subtotals for dashboards, one document per office, dependencies between columns."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from missionscope import schemas
from missionscope.functions import links as L
from missionscope.plans.model import fixed_code, sections, social_links, with_platform
from missionscope.sources.outputs import OutputSet, default_root
from missionscope.sources.tables import RawTables

# Subtotals: flag of each column in a choice, and the column itself.

LEVELS = {"by_region": "region_name", "by_country": "country_code", "by_type": "office_type"}


def choices_of(place: Column) -> Column:
    """For one (region, country, type), its group in each of the eight choices of columns."""
    groups = []
    for size in range(len(LEVELS) + 1):
        for chosen in combinations(LEVELS, size):
            flags = [F.lit(flag in chosen).alias(flag) for flag in LEVELS]
            values = [F.when(F.lit(flag in chosen), place[column]).alias(column) for flag, column in LEVELS.items()]
            groups.append(F.struct(*flags, *values))
    return F.array(*groups)


def office_subtotals(office_extract: DataFrame) -> DataFrame:
    """Office rows, clean links and distinct URLs for every choice among region, country and type.

    Rows are summed per (region, country, type) first; only these sums are laid
    out over the choices. A URL brings the few places that list it, so it counts
    once in each group it belongs to, and no row is copied for a distinct count.
    """
    place = F.struct(
        F.col("region_geografica").alias("region_name"), fixed_code().alias("country_code"), F.col("sede_tipo").alias("office_type")
    )
    kept = F.filter(L.terminated_pieces(F.col("redes_sociales")), lambda url: L.starts_with_any(url))
    rows = office_extract.select(place.alias("place"), F.when(F.col("sede_id").isNotNull(), kept).alias("urls"))
    sums = rows.groupBy("place").agg(F.count("*").alias("n_offices"), F.sum(F.coalesce(F.array_size("urls"), F.lit(0))).alias("n_links"))
    sums = sums.select(F.explode(choices_of(F.col("place"))).alias("group"), "n_offices", "n_links", F.lit(0).alias("n_urls"))
    places = rows.select("place", F.explode("urls").alias("url")).groupBy("url").agg(F.collect_set("place").alias("places"))
    groups = F.array_distinct(F.flatten(F.transform("places", choices_of)))
    urls = places.select(F.explode(groups).alias("group"), F.lit(0).alias("n_offices"), F.lit(0).alias("n_links"), F.lit(1).alias("n_urls"))
    totals = sums.unionByName(urls).groupBy("group").agg(*[F.sum(c).cast("long").alias(c) for c in ("n_offices", "n_links", "n_urls")])
    return totals.select("group.*", "n_offices", "n_links", "n_urls")


def office_subtotals_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """All subtotals of the office extract in ``source_dir``."""
    return office_subtotals(RawTables(spark, source_dir).office_extract)


# Documents.


def office_profiles(office_extract: DataFrame, section_extract: DataFrame) -> DataFrame:
    """One document per distinct office row, with the section names and links of its id in byte order.

    Sections and links are distinct before they are gathered; a document holds
    all of its office's, so its size is that of the office.
    """
    documents = office_extract.select(
        F.col("sede_id").alias("office_id"),
        F.col("sede_desc_castellano").alias("office_name"),
        F.col("sede_tipo").alias("office_type"),
        F.col("estado").alias("status"),
        fixed_code().alias("country_code"),
        F.col("pais_castellano").alias("country_name"),
        F.col("ciudad_castellano").alias("city"),
        F.col("direccion").alias("address"),
        F.col("telefono").alias("phone"),
    ).distinct()
    named = sections(section_extract).where("office_id IS NOT NULL AND section_name IS NOT NULL")
    links = with_platform(social_links(office_extract).distinct())
    lists = {
        "sections": named.groupBy("office_id").agg(F.sort_array(F.collect_list("section_name")).alias("sections")),
        "links": links.groupBy("office_id").agg(F.sort_array(F.collect_list(F.struct("platform", "url"))).alias("links")),
    }
    for name, listed in lists.items():
        empty = F.array().cast(listed.schema[name].dataType)
        documents = documents.join(listed, "office_id", "left").withColumn(name, F.coalesce(name, empty))
    return documents


def export_office_profiles(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the profiles of the offices in ``source_dir`` as JSON, one document per line; returns them as read back.

    Fields without a value are written as null. A run replaces the published
    documents wholesale, and only once all of its own are written.
    """
    raw = RawTables(spark, source_dir)
    outputs = OutputSet(spark, output_dir or default_root(spark, "office_profiles"))
    profiles = office_profiles(raw.office_extract, raw.section_extract)
    outputs.write("office_profiles", profiles, "json", encoding="UTF-8", ignoreNullFields="false")
    outputs.commit()
    return spark.read.schema(profiles.schema).json(outputs.path("office_profiles"), encoding="UTF-8")


# Dependencies between columns.

DEFAULT_MAX_ERROR = 0.01
ROWS_AT_ONCE = 250_000
EVEN_SHARE = 100


def dependency_errors(table: DataFrame, column_sets: list[tuple[str, ...]]) -> DataFrame:
    """For every column of every set: how far the set's other columns determine it.

    ``(left, right_column, n_rows, n_tested, n_exceptions)``. The rows of a set are
    counted once per combination of values, and these counts serve each of its
    columns as the right side: within equal left values all rows but those of
    the most frequent right value are exceptions.
    """
    values = F.array(*table.columns)
    places = F.lit([[table.columns.index(c) for c in names] for names in column_sets])
    found = F.transform(places, lambda own: F.transform(own, lambda place: F.get(values, place)))
    rows = table.select(F.posexplode(found).alias("number", "found")).where(~F.exists("found", F.isnull))
    counted = rows.groupBy("number", "found").agg(F.count("*").alias("n"))
    size = len(column_sets[0])
    sides = F.array(*[
        F.struct(
            F.lit(at).alias("at"),
            F.array(*[F.col("found")[i] for i in range(size) if i != at]).alias("left_values"),
        )
        for at in range(size)
    ])
    sided = counted.select("number", "n", F.explode(sides).alias("side")).select("number", "n", "side.*")
    alike = sided.groupBy("number", "at", "left_values").agg(F.sum("n").alias("n"), F.max("n").alias("most"))
    totals = alike.groupBy("number", "at").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("n_tested"),
        F.sum(F.col("n") - F.col("most")).alias("n_exceptions"),
    )
    names = [(i, at, [c for c in s if c != right], right) for i, s in enumerate(column_sets) for at, right in enumerate(s)]
    named = table.sparkSession.createDataFrame(names, "number int, at int, left array<string>, right_column string")
    return totals.join(named, ["number", "at"]).drop("number", "at")


def even_columns(ids: DataFrame) -> tuple[list[int], int]:
    """The columns whose rows can be dealt by value, as no value has over a hundredth of them, and the number of rows."""
    values = ids.select(F.posexplode(F.array(*ids.columns)).alias("place", "value"))
    counted = values.groupBy("place", "value").agg(F.count("*").alias("n")).groupBy("place")
    found = counted.agg(F.sum("n").alias("n"), F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("most")).collect()
    n_rows = max((row["n"] for row in found), default=0)
    return sorted(row["place"] for row in found if row["most"] and row["most"] <= min(n_rows / EVEN_SHARE, ROWS_AT_ONCE)), n_rows


def grouped_errors(ids: DataFrame, choices: list[tuple[tuple[int, ...], int]], even: list[int], n_rows: int) -> DataFrame:
    """``(choice, n_rows, n_tested, n_exceptions)`` of choices ``(left, right)`` that have an even column each.

    The rows are dealt once by each even column. Rows that agree on the left side
    then meet in one group if it has such a column, and only their sums leave it.
    If just the right column is even, every combination of values is counted
    whole in one group, and each left side's counts are put together afterwards.
    """
    dealt_by: dict[int, list[int]] = {place: [] for place in even}
    for number, (left, right) in enumerate(choices):
        dealt_by[next((c for c in left if c in dealt_by), right)].append(number)

    def errors(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        own, results = key[0].as_py(), [pa.table([pa.array([], pa.int64())] * len(names), names=names)]
        columns = [rows.column(name) for name in sources]
        known = [column.is_valid().to_numpy() for column in columns]
        values, codes = zip(*[np.unique(column.fill_null(0).to_numpy(), return_inverse=True) for column in columns], strict=True)
        for number in dealt_by[own]:
            left, right = choices[number]
            code = codes[left[0]] if len(left) == 1 else codes[left[0]] * len(values[left[1]]) + codes[left[1]]
            kept = np.logical_and.reduce([known[c] for c in (*left, right)])
            found, n = np.unique((code * len(values[right]) + codes[right])[kept], return_counts=True)
            if not len(found):
                continue
            sides = found // len(values[right])
            first = np.flatnonzero(np.r_[True, sides[1:] != sides[:-1]])
            sizes, most = np.add.reduceat(n, first), np.maximum.reduceat(n, first)
            if own in left:
                sums = [sizes.sum(), sizes[sizes > 1].sum(), (sizes - most).sum()]
                result = [[number], [None], [None], [sums[0]], [None], [sums[1]], [sums[2]]]
            else:
                places = [sides[first]] if len(left) == 1 else np.divmod(sides[first], len(values[left[1]]))
                named = [values[c][place] for c, place in zip(left, places, strict=True)]
                nothing = [None] * len(first)
                result = [np.full(len(first), number), named[0], named[1] if len(left) == 2 else nothing, sizes, most, nothing, nothing]
            results.append(pa.table([pa.array(c, pa.int64()) for c in result], names=names))
        return pa.concat_tables(results)

    sources, names = ids.columns, ["choice", "left_1", "left_2", "n", "most", "n_tested", "n_exceptions"]
    dealt = ids.withColumn("own", F.explode(F.array(*map(F.lit, even))))
    value = F.get(F.array(*ids.columns), F.col("own"))
    dealt = dealt.withColumn("part", F.pmod(value, F.lit(1 + n_rows // ROWS_AT_ONCE))).where("part IS NOT NULL")
    found = dealt.groupBy("own", "part").applyInArrow(errors, ", ".join(f"{name} long" for name in names))
    sums = [F.sum("n").alias("n"), F.max("most").alias("most"), F.sum("n_tested").alias("n_tested"), F.sum("n_exceptions").alias("n_exceptions")]
    sides = found.groupBy("choice", "left_1", "left_2").agg(*sums)
    tested = F.coalesce("n_tested", F.when(F.col("n") > 1, F.col("n")).otherwise(0))
    return sides.groupBy("choice").agg(
        F.sum("n").alias("n_rows"),
        F.sum(tested).alias("n_tested"),
        F.sum(F.coalesce("n_exceptions", F.col("n") - F.col("most"))).alias("n_exceptions"),
    )


def column_dependencies(table: DataFrame, max_error: float = DEFAULT_MAX_ERROR) -> DataFrame:
    """The smallest left sides of one or two columns that determine another column, but for a part of the rows.

    Choices with a column of many values are counted where rows with equal values
    meet, known by 64-bit hashes. The others have few combinations of values, which
    are counted as they are. The driver holds one row per choice of columns.
    """
    columns, spark = sorted(table.columns), table.sparkSession
    schema = "left array<string>, right_column string, n_rows long, n_tested long, n_exceptions long, error double"
    ids = table.select(*[F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(f"c{i}") for i, c in enumerate(columns)])
    even, n_rows = even_columns(ids)
    found: dict[tuple[tuple[str, ...], str], tuple] = {}

    def keep(left: tuple[str, ...], right: str, row: Row) -> None:
        error = row["n_exceptions"] / row["n_rows"]
        if error <= max_error:
            found[left, right] = (row["n_rows"], row["n_tested"], row["n_exceptions"], error)

    def open_choice(left: tuple[str, ...], right: str) -> bool:
        return len(left) == 1 or not any(((one,), right) in found for one in left)

    places = range(len(columns))
    choices = [(left, right) for size in (1, 2) for left in combinations(places, size) for right in places if right not in left]
    choices = [(left, right) for left, right in choices if {*left, right} & {*even}]
    if choices:
        for row in grouped_errors(ids, choices, even, n_rows).collect():
            left, right = choices[row["choice"]]
            keep(tuple(columns[c] for c in left), columns[right], row)
    others = [c for i, c in enumerate(columns) if i not in even]
    for size in (2, 3):
        sets = [s for s in combinations(others, size) if any(open_choice(tuple(c for c in s if c != right), right) for right in s)]
        for row in dependency_errors(table, sets).collect() if sets else []:
            keep(tuple(row["left"]), row["right_column"], row)
    rows = [([*left], right, *figures) for (left, right), figures in found.items() if open_choice(left, right)]
    rows = spark.createDataFrame(rows, schema)
    return rows.select(F.col("left")[0].alias("left_1"), F.get("left", F.lit(1)).alias("left_2"), *rows.columns[1:])


def office_column_dependencies(spark: SparkSession, source_dir: str, max_error: float = DEFAULT_MAX_ERROR) -> DataFrame:
    """Dependencies between the columns of the office extract in ``source_dir``."""
    return column_dependencies(RawTables(spark, source_dir).office_extract.select(*schemas.OFFICE_EXTRACT.names), max_error)
