"""The country summary kept up to date from the changes between two exports of the offices.

Beside the summary, its additive parts are saved: office rows and their sections
per country code. Rows that only one of two exports holds change these parts by
plus or minus one office and its sections, so sections are read for changed
offices alone, and a country without changes keeps its saved figures. All parts
are whole numbers; an updated summary equals a full run exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionscope import schemas
from missionscope.functions.text import round_half_away
from missionscope.plans.model import DEFAULT_YEAR, country_triples, labelled_countries, offices, sections
from missionscope.plans.reports import section_counts
from missionscope.sources.outputs import OutputSet, default_root, read_latest
from missionscope.sources.tables import RawTables

FIGURES = ("n_offices", "avg_sections")


def office_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(office_id, country_code, n)``: how many rows more (or fewer) ``after`` has of each, where it differs."""
    signed = offices(after).withColumn("n", F.lit(1)).unionByName(offices(before).withColumn("n", F.lit(-1)))
    return signed.groupBy("office_id", "country_code").agg(F.sum("n").alias("n")).where("n <> 0")


def country_parts(office_rows: DataFrame, section_extract: DataFrame) -> DataFrame:
    """``(country_code, n_offices, n_sections)`` summed over ``(office_id, country_code, n)``."""
    coded = office_rows.where("country_code IS NOT NULL")
    own = sections(section_extract).join(coded.select("office_id").distinct(), "office_id", "left_semi")
    counted = coded.join(section_counts(own), "office_id", "left")
    return counted.groupBy("country_code").agg(
        F.sum("n").alias("n_offices"), F.sum(F.col("n") * F.coalesce("n_sections", F.lit(0))).alias("n_sections")
    )


def summary_of(parts: DataFrame, office_extract: DataFrame, indicator: DataFrame, year: int) -> DataFrame:
    """The country summary of an export from the additive parts of its countries."""
    named = labelled_countries(country_triples(office_extract), indicator, year)
    mean = round_half_away(F.col("n_sections") / F.col("n_offices"), 1)
    return named.join(parts, "country_code").select("country_code", "country_name", "n_offices", mean.alias("avg_sections"), "gdp").distinct()


def save_country_summary(raw: RawTables, root: str, year: int = DEFAULT_YEAR) -> None:
    """Compute the summary of an export in full and save it with its parts under ``root``."""
    rows = offices(raw.office_extract).groupBy("office_id", "country_code").agg(F.count("*").alias("n"))
    outputs = OutputSet(raw.spark, root)
    outputs.write("parts", country_parts(rows, raw.section_extract))
    parts = raw.spark.read.schema(schemas.COUNTRY_PARTS).parquet(outputs.path("parts"))
    outputs.write("country_summary", summary_of(parts, raw.office_extract, raw.gdp_indicator, year))
    outputs.commit()


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Both summaries side by side, with what happened to each country."""
    figures = F.struct(*FIGURES)
    none = F.lit(None).cast(before.select(figures.alias("f")).schema["f"].dataType)
    both = before.select("country_code", "country_name", "gdp", figures.alias("old"), none.alias("new")).unionByName(
        after.select("country_code", "country_name", "gdp", none.alias("old"), figures.alias("new"))
    )
    sides = both.groupBy("country_code", "country_name").agg(F.max("old").alias("old"), F.max("new").alias("new"), F.max("gdp").alias("gdp"))
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old").eqNullSafe(F.col("new")), "same")
        .otherwise("changed")
    )
    return sides.select(
        "country_code",
        "country_name",
        change.alias("change"),
        *[F.col(f"old.{name}").alias(f"{name}_before") for name in FIGURES],
        *[F.col(f"new.{name}").alias(name) for name in FIGURES],
        "gdp",
    )


def refresh_country_summary(before: DataFrame, raw: RawTables, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Bring the summary saved under ``root`` from the export ``before`` up to that of ``raw``; returns its changes.

    The new summary, its parts and the changes become current together, so a
    stopped run leaves the old ones, from which it can start again.
    """
    spark = raw.spark
    saved = read_latest(spark, root, "parts", schema=schemas.COUNTRY_PARTS)
    old = read_latest(spark, root, "country_summary", schema=schemas.COUNTRY_SUMMARY)
    delta = country_parts(office_differences(before, raw.office_extract), raw.section_extract)
    parts = saved.unionByName(delta).groupBy("country_code").agg(*[F.sum(c).alias(c) for c in ("n_offices", "n_sections")])
    outputs = OutputSet(spark, root)
    outputs.write("parts", parts.where("n_offices > 0"))
    parts = spark.read.schema(schemas.COUNTRY_PARTS).parquet(outputs.path("parts"))
    outputs.write("country_summary", summary_of(parts, raw.office_extract, raw.gdp_indicator, year))
    new = spark.read.schema(schemas.COUNTRY_SUMMARY).parquet(outputs.path("country_summary"))
    outputs.write("changes", summary_changes(old, new))
    outputs.commit()
    return spark.read.parquet(outputs.path("changes"))


def update_country_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Save the summary of the latest dated export in ``source_dir``, then bring it up to the current extract."""
    raw = RawTables(spark, source_dir)
    root = output_dir or default_root(spark, "country_summary")
    latest = raw.office_snapshots.agg(F.max("extract_date")).first()[0]
    before = raw.office_snapshots.where(F.col("extract_date") == F.lit(latest))
    save_country_summary(raw.replacing(office_extract=before), root, year)
    return refresh_country_summary(before, raw, root, year)
