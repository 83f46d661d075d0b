"""Checks and headline counts that show how raw rows flow into the clean model.

Measures that read the same rows are computed together in one global
aggregate and turned into rows afterwards, so each input is scanned once per
kind of work (plain counts, whole-row grouping, a join) rather than once per
measure. Global aggregates always return their row, so every check or
measure is present even when nothing fails.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionscope.functions import links as L
from missionscope.plans.model import CleanModel, link_candidates
from missionscope.sources.tables import RawTables


def _as_rows(totals: DataFrame, labels: dict[str, dict[str, str]], value_name: str) -> DataFrame:
    """Turn a one-row aggregate into one row per column, labelled by ``labels``.

    ``labels`` maps each column of ``totals`` to the label columns of its row.
    """
    label_names = list(next(iter(labels.values())))
    entries = [
        F.struct(
            *[F.lit(tag[name]).alias(name) for name in label_names],
            F.coalesce(F.col(column), F.lit(0)).cast("long").alias(value_name),
        )
        for column, tag in labels.items()
    ]
    return totals.select(F.explode(F.array(*entries)).alias("_m")).select("_m.*")


def _repeated_copies(df: DataFrame) -> DataFrame:
    """One row: copies beyond the first of each distinct whole row, summed."""
    per_row = df.groupBy(*df.columns).agg((F.count("*") - 1).alias("_extra"))
    return per_row.agg(F.sum("_extra").alias("repeated_row"))


def validate_raw_inputs(office_extract: DataFrame, section_extract: DataFrame, indicator: DataFrame) -> DataFrame:
    """Rows failing each of eight named checks on the three raw inputs, all checks present."""
    oe, se = office_extract, section_extract
    code = F.col("pais_iso_3")
    office_counts = oe.agg(
        F.count(F.when(F.col("sede_id").isNull(), 1)).alias("null_sede_id"),
        F.count(F.when(code == "GRB", 1)).alias("miscoded_country"),
        F.count(
            F.when(code.isNull() | F.col("pais_castellano").isNull() | F.col("region_geografica").isNull(), 1)
        ).alias("null_country_field"),
    )
    known = oe.select("sede_id").where(F.col("sede_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    # Counted per office first: one office may hold a large share of all sections.
    per_office = se.groupBy("sede_id").agg(F.count("*").alias("_n")).join(known, on="sede_id", how="left")
    section_counts = per_office.agg(
        F.sum(F.when(F.col("sede_id").isNull(), F.col("_n"))).alias("null_sede_id"),
        F.sum(F.when(F.col("sede_id").isNotNull() & F.col("_known").isNull(), F.col("_n"))).alias("unknown_office"),
    )
    dup_codes = (
        indicator.groupBy("country_code").agg(F.count("*").alias("n")).where(F.col("n") > 1).agg(F.sum("n").alias("duplicate_code"))
    )

    def tags(table: str, *checks: str) -> dict[str, dict[str, str]]:
        return {c: {"table": table, "check": c} for c in checks}

    parts = [
        _as_rows(office_counts, tags("office_extract", "null_sede_id", "miscoded_country", "null_country_field"), "n_failing"),
        _as_rows(_repeated_copies(oe), tags("office_extract", "repeated_row"), "n_failing"),
        _as_rows(section_counts, tags("section_extract", "null_sede_id", "unknown_office"), "n_failing"),
        _as_rows(_repeated_copies(se), tags("section_extract", "repeated_row"), "n_failing"),
        _as_rows(dup_codes, tags("gdp_indicator", "duplicate_code"), "n_failing"),
    ]
    return reduce(DataFrame.unionByName, parts)


def coverage_counts(model: CleanModel) -> DataFrame:
    """Nine headline counts from raw rows to clean tables and link labels, all present."""
    raw = model.raw
    in_countries = model.labelled_countries.select("country_code").distinct().withColumn("_in_countries", F.lit(True))
    # Sections are read once: counted per office and name, then per office.
    pairs = raw.section_extract.groupBy(F.col("sede_id").alias("office_id"), "sede_desc_castellano").agg(F.count("*").alias("_raw"))
    sections = pairs.groupBy("office_id").agg(F.sum("_raw").alias("_raw"), F.count("*").alias("_clean"))
    offices = model.offices.join(in_countries, on="country_code", how="left").groupBy("office_id")
    offices = offices.agg(F.count("*").alias("_offices"), F.count("_in_countries").alias("_inside"))
    # Null ids match nothing, so both sides keep a row of their own for them.
    totals = offices.join(sections, on="office_id", how="full").agg(
        F.sum("_offices").alias("offices"),
        F.sum("_inside").alias("offices_in_countries"),
        F.sum(F.when(F.col("_clean").isNull(), F.col("_offices"))).alias("offices_without_sections"),
        F.sum("_raw").alias("raw_sections"),
        F.sum("_clean").alias("clean_sections"),
    )
    candidates = link_candidates(raw.office_extract)
    kept = L.starts_with_any(F.col("url"))
    link_totals = candidates.agg(
        F.count("*").alias("link_pieces_before_filter"),
        F.count(F.when(kept, 1)).alias("clean_links"),
        F.count(F.when(kept & (L.platform_of(F.col("url")) == L.NO_PLATFORM), 1)).alias("links_empty_label"),
    )

    def tags(*measures: str) -> dict[str, dict[str, str]]:
        return {m: {"measure": m} for m in measures}

    parts = [
        _as_rows(totals, tags("offices", "offices_in_countries", "offices_without_sections", "raw_sections", "clean_sections"), "value"),
        _as_rows(model.labelled_countries.agg(F.count("*").alias("countries")), tags("countries"), "value"),
        _as_rows(link_totals, tags("link_pieces_before_filter", "clean_links", "links_empty_label"), "value"),
    ]
    return reduce(DataFrame.unionByName, parts)


def validate_raw_inputs_of(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return validate_raw_inputs(raw.office_extract, raw.section_extract, raw.gdp_indicator)


def coverage_counts_of(spark: SparkSession, source_dir: str, year: int = 2022) -> DataFrame:
    return coverage_counts(CleanModel(RawTables(spark, source_dir), year))
