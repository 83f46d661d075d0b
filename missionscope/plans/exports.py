"""Jobs over the series of dated exports: repairs, GDP known at each date, accounts over any span of dates.

An export date is one of at most a few thousand values, so dates are numbered in
one small window; offices and accounts are only ever grouped by their own keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from missionscope import schemas
from missionscope.operators.dimensions import guard_unique
from missionscope.plans.history import account_of
from missionscope.plans.model import fixed_code, social_links, with_platform
from missionscope.sources.outputs import OutputSet, default_root
from missionscope.sources.tables import RawTables


def numbered_dates(office_snapshots: DataFrame) -> DataFrame:
    """``(extract_date, place)``: the distinct export dates numbered from 0."""
    dates = office_snapshots.select("extract_date").distinct()
    return dates.select("extract_date", (F.row_number().over(Window.orderBy("extract_date")) - 1).alias("place"))


# Repairs.


def repaired_exports(office_snapshots: DataFrame, office_extract: DataFrame) -> DataFrame:
    """All export rows, and those of offices that exactly one export left out, with ``restored`` telling them apart.

    An office is put back with its distinct rows of the export before. The
    current extract counts as the newest export but gives and gets no rows.
    """
    dates = numbered_dates(office_snapshots)
    seen = office_snapshots.select("sede_id", "extract_date").distinct().join(dates, "extract_date").select("sede_id", "place")
    newest = dates.agg(F.count("*").cast("int")).scalar()
    current = office_extract.select("sede_id").distinct().select("sede_id", newest.alias("place"))
    following = F.lead("place").over(Window.partitionBy("sede_id").orderBy("place"))
    gaps = seen.unionByName(current).withColumn("_next", following).where(F.col("_next") == F.col("place") + 2)
    missed = dates.select(F.col("extract_date").alias("_missed"), (F.col("place") - 1).alias("place"))
    gaps = gaps.join(dates, "place").join(missed, "place").select("sede_id", "extract_date", "_missed")
    restored = office_snapshots.join(gaps, ["sede_id", "extract_date"]).distinct()
    restored = restored.withColumn("extract_date", F.col("_missed")).withColumn("restored", F.lit(True))
    kept = office_snapshots.withColumn("restored", F.lit(False))
    return kept.unionByName(restored.select(*kept.columns))


def repair_office_exports(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the repaired exports of ``source_dir`` as a table of their own and return it."""
    raw = RawTables(spark, source_dir)
    outputs = OutputSet(spark, output_dir or default_root(spark, "repaired_exports"))
    outputs.write("office_snapshots", repaired_exports(raw.office_snapshots, raw.office_extract))
    outputs.commit()
    return spark.read.parquet(outputs.path("office_snapshots"))


# The latest GDP known at each date.


def country_gdp_at_exports(office_snapshots: DataFrame, indicator: DataFrame) -> DataFrame:
    """Offices per export date and country code, with the last yearly GDP value known on that day.

    A year's value is known from its 31 December on. Each country's values form
    one array in order of years, so the lookup needs no join per year.
    """
    counts = office_snapshots.select("extract_date", fixed_code().alias("country_code")).where("country_code IS NOT NULL")
    counts = counts.groupBy("extract_date", "country_code").agg(F.count("*").alias("n_offices"))
    values = F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"y{y}").alias("gdp")) for y in schemas.YEARS])
    series = guard_unique(indicator, "country_code", "indicator").select(
        "country_code", F.filter(values, lambda v: v["gdp"].isNotNull()).alias("_values")
    )
    last_known = F.year(F.date_add("extract_date", 1)) - 1
    known = F.filter("_values", lambda v: v["year"] <= last_known)
    found = counts.join(series, "country_code", "left").withColumn("_last", F.try_element_at(known, F.lit(-1)))
    return found.select("extract_date", "country_code", "n_offices", F.col("_last.year").alias("gdp_year"), F.col("_last.gdp").alias("gdp"))


def country_gdp_at_exports_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offices and known GDP per country at each dated export in ``source_dir``."""
    raw = RawTables(spark, source_dir)
    return country_gdp_at_exports(raw.office_snapshots, raw.gdp_indicator)


# Distinct accounts over any span of dates.

# Sketches of 2^16 registers: 64 KB each, with a standard error of 0.4 %.
REGISTERS_LOG2 = 16


def merged(name: str = "sketch") -> Column:
    return F.hll_union_agg(name).alias(name)


def account_sketches(office_snapshots: DataFrame) -> DataFrame:
    """``(platform, place, extract_date, sketch)``: one summary of distinct accounts per platform and export."""
    links = social_links(office_snapshots, "extract_date").select("extract_date", account_of(F.col("url")).alias("account"))
    own = with_platform(links, "account").groupBy("platform", "extract_date")
    return own.agg(F.hll_sketch_agg("account", REGISTERS_LOG2).alias("sketch")).join(numbered_dates(office_snapshots), "extract_date")


def write_account_summaries(outputs: OutputSet, office_snapshots: DataFrame) -> list[DataFrame]:
    """Store the summaries of single exports, then of 2, 4, 8, ... successive ones; returns them by size.

    Merging a summary twice changes nothing. So any span is covered by two
    stored summaries, which may overlap, however many exports it has.
    """
    spark = office_snapshots.sparkSession
    outputs.write("dates", numbered_dates(office_snapshots))
    n_dates = spark.read.parquet(outputs.path("dates")).count()
    outputs.write("accounts_1", account_sketches(office_snapshots).select("platform", "place", "sketch"))
    levels, size = [spark.read.parquet(outputs.path("accounts_1"))], 1
    while 2 * size <= n_dates:
        halves = levels[-1].withColumn("place", F.explode(F.array("place", F.col("place") - size)))
        size *= 2
        whole = halves.where(F.col("place").between(0, n_dates - size)).groupBy("platform", "place").agg(merged())
        outputs.write(f"accounts_{size}", whole)
        levels.append(spark.read.parquet(outputs.path(f"accounts_{size}")))
    return levels


def accounts_by_span(levels: list[DataFrame], dates: DataFrame) -> DataFrame:
    """About how many distinct accounts each platform has over every span of dates, from stored summaries alone.

    A span of 2^k to 2^(k+1) - 1 exports is the union of the 2^k first and the 2^k last ones.
    """
    covering = []
    last_place = dates.agg(F.max("place")).scalar()
    for level, summaries in enumerate(levels):
        size = 2**level
        start, stop = F.col("place"), F.col("place") + size - 1
        longer = F.sequence(F.lit(0), F.lit(size - 1))
        ahead = F.transform(longer, lambda more: F.struct(start.alias("first"), (stop + more).alias("last")))
        back = F.transform(longer, lambda more: F.struct((start - more).alias("first"), stop.alias("last")))
        covering.append(summaries.select("platform", "sketch", F.explode(F.array_distinct(F.concat(ahead, back))).alias("span")))
    spans = covering[0]
    for more in covering[1:]:
        spans = spans.unionByName(more)
    spans = spans.where((F.col("span.first") >= 0) & (F.col("span.last") <= last_place))
    counted = spans.groupBy("platform", "span.first", "span.last").agg(merged())
    first, last = (dates.select(F.col("place").alias(c), F.col("extract_date").alias(f"{c}_date")) for c in ("first", "last"))
    estimate = F.hll_sketch_estimate("sketch").cast("double")
    return counted.join(first, "first").join(last, "last").select("platform", "first_date", "last_date", estimate.alias("n_accounts"))


def accounts_by_period(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Summarise the accounts of every dated export in ``source_dir`` and answer every span of dates from that."""
    outputs = OutputSet(spark, output_dir or default_root(spark, "account_summaries"))
    levels = write_account_summaries(outputs, RawTables(spark, source_dir).office_snapshots)
    outputs.commit()
    return accounts_by_span(levels, spark.read.parquet(outputs.path("dates")))
