"""The clean model: regions, countries, offices, sections and social links.

A snowflake ``regions 1-n countries 1-n offices 1-n {sections, social_links}``
derived from three raw extracts. Text is kept exactly as read: no trimming
and no case folding, so comparisons and deduplication are exact.

Every step is a lazy DataFrame transformation. The only eager work is the
uniqueness check of the indicator, a fixed-size lookup table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionscope.functions import links as L
from missionscope.functions.text import CODE_FIXES, recode
from missionscope.operators.dimensions import dense_ids, indicator_year
from missionscope.sources.tables import RawTables

DEFAULT_YEAR = 2022

CLEAN_TABLE_NAMES = ("regions", "countries", "offices", "sections", "social_links")


def fixed_code(column: str = "pais_iso_3"):
    """The extract's host-country code with miscoded values replaced."""
    return recode(F.col(column), CODE_FIXES)


def country_triples(office_extract: DataFrame) -> DataFrame:
    """Distinct (fixed code, country name, region label) of all office rows.

    Every region label of the extract occurs in some triple, so the region
    dimension and the country dimension are both defined from this one
    aggregation (the optimizer may still prune the region branch to a scan
    of the single label column, which is cheaper).
    """
    return office_extract.select(
        fixed_code().alias("country_code"),
        F.col("pais_castellano").alias("country_name"),
        F.col("region_geografica").alias("region_name"),
    ).distinct()


def regions(office_extract: DataFrame, triples: DataFrame | None = None) -> DataFrame:
    """Region dimension: distinct region labels of every office row, numbered in byte order."""
    triples = country_triples(office_extract) if triples is None else triples
    return dense_ids(triples, "region_name", "region_id").select("region_id", "region_name")


def labelled_countries(triples: DataFrame, indicator: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Complete countries with the GDP of ``year`` and the label of their region.

    The triples are distinct before the lookup, so the join runs at country grain.
    """
    found = triples.join(indicator_year(indicator, year), on="country_code", how="inner").where(
        F.col("country_name").isNotNull() & F.col("region_name").isNotNull() & F.col("gdp").isNotNull()
    )
    return found.select("country_code", "country_name", "region_name", "gdp")


def countries(complete: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Country dimension: labelled countries with the region label replaced by its id."""
    # Every label has an id, since both come from the same column; a miss
    # would mean the dimension is out of step with the extract, so it fails.
    encoded = complete.join(regions_df, on="region_name", how="left")
    region_id = F.when(F.col("region_id").isNull(), F.raise_error(F.lit("region label without id"))).otherwise(
        F.col("region_id")
    )
    return encoded.select("country_code", "country_name", region_id.alias("region_id"), "gdp")


def offices(office_extract: DataFrame) -> DataFrame:
    """Every office row projected to id, name and fixed code; nothing removed."""
    return office_extract.select(
        F.col("sede_id").alias("office_id"),
        F.col("sede_desc_castellano").alias("office_name"),
        fixed_code().alias("country_code"),
    )


def sections(section_extract: DataFrame) -> DataFrame:
    """Distinct (office, section name) pairs; null and unknown offices are kept."""
    return section_extract.select(
        F.col("sede_id").alias("office_id"),
        F.col("sede_desc_castellano").alias("section_name"),
    ).distinct()


def link_candidates(office_extract: DataFrame, *extra: str) -> DataFrame:
    """One row per piece before the last of each non-null cell of a row with an id.

    Columns: office_id, url, plus any ``extra`` columns of the office row.
    """
    rows = office_extract.where(F.col("sede_id").isNotNull() & F.col("redes_sociales").isNotNull())
    return rows.select(
        F.col("sede_id").alias("office_id"),
        *extra,
        F.explode(L.terminated_pieces(F.col("redes_sociales"))).alias("url"),
    )


def social_links(office_extract: DataFrame, *extra: str) -> DataFrame:
    """Social links in first normal form: URL-like pieces of every link cell."""
    candidates = link_candidates(office_extract, *extra)
    return candidates.where(L.starts_with_any(F.col("url"))).select("office_id", "url", *extra)


def link_pieces(office_extract: DataFrame) -> DataFrame:
    """Every piece of every cell with its position and whether it is kept."""
    rows = office_extract.where(F.col("sede_id").isNotNull() & F.col("redes_sociales").isNotNull())
    pieces = L.split_cell(F.col("redes_sociales"))
    exploded = rows.select(
        F.col("sede_id").alias("office_id"),
        F.size(pieces).alias("_n"),
        F.posexplode(pieces).alias("_pos", "piece"),
    )
    is_last = (F.col("_pos") + 1) == F.col("_n")
    return exploded.select(
        "office_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "piece",
        is_last.alias("is_last"),
        (~is_last & L.starts_with_any(F.col("piece"))).alias("kept"),
    )


def with_platform(links_df: DataFrame, url: str = "url") -> DataFrame:
    """Add the platform label of each URL (first matching rule, else the empty label)."""
    return links_df.withColumn("platform", L.platform_of(F.col(url)))


class CleanModel:
    """The five clean tables as lazy DataFrames over one set of raw extracts.

    Each table is planned on first use, so a report that needs no country
    dimension never touches the indicator.
    """

    def __init__(self, raw: RawTables, year: int = DEFAULT_YEAR):
        self.raw = raw
        self.year = year

    @classmethod
    def build(cls, raw: RawTables, year: int = DEFAULT_YEAR) -> "CleanModel":
        return cls(raw, year)

    @classmethod
    def from_tables(cls, raw: RawTables, tables: dict[str, DataFrame], year: int = DEFAULT_YEAR) -> "CleanModel":
        """A model whose clean tables are given, e.g. read back from a written run."""
        model = cls(raw, year)
        for name, df in tables.items():
            if name not in CLEAN_TABLE_NAMES:
                raise ValueError(f"not a clean table: {name}")
            model.__dict__[name] = df
        if "countries" in tables and "regions" in tables:
            labelled = tables["countries"].join(tables["regions"], on="region_id", how="inner")
            model.__dict__["labelled_countries"] = labelled.select("country_code", "country_name", "region_name", "gdp")
        return model

    @cached_property
    def triples(self) -> DataFrame:
        return country_triples(self.raw.office_extract)

    @cached_property
    def regions(self) -> DataFrame:
        return regions(self.raw.office_extract, self.triples)

    @cached_property
    def labelled_countries(self) -> DataFrame:
        """The countries with their region's label, for reports that show it and need no id."""
        return labelled_countries(self.triples, self.raw.gdp_indicator, self.year)

    @cached_property
    def countries(self) -> DataFrame:
        return countries(self.labelled_countries, self.regions)

    @cached_property
    def offices(self) -> DataFrame:
        return offices(self.raw.office_extract)

    @cached_property
    def sections(self) -> DataFrame:
        return sections(self.raw.section_extract)

    @cached_property
    def social_links(self) -> DataFrame:
        return social_links(self.raw.office_extract)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "regions": self.regions,
            "countries": self.countries,
            "offices": self.offices,
            "sections": self.sections,
            "social_links": self.social_links,
        }


# Entry points over a folder of raw extracts.


def build_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The region dimension of the extracts in ``source_dir``."""
    return regions(RawTables(spark, source_dir).office_extract)


def build_countries(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The country dimension of the extracts in ``source_dir`` for ``year``.

    Planned in one piece from the raw scans: the dimension is the whole
    result here, so materialising it first would only add a pass.
    """
    raw = RawTables(spark, source_dir)
    triples = country_triples(raw.office_extract)
    return countries(labelled_countries(triples, raw.gdp_indicator, year), regions(raw.office_extract, triples))


def build_offices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The office table of the extracts in ``source_dir``."""
    return offices(RawTables(spark, source_dir).office_extract)


def build_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """The section table of the extracts in ``source_dir``."""
    return sections(RawTables(spark, source_dir).section_extract)


def build_social_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """The social-link table of the extracts in ``source_dir``."""
    return social_links(RawTables(spark, source_dir).office_extract)


def link_pieces_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return link_pieces(RawTables(spark, source_dir).office_extract)


def lookup_indicator_year(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """GDP of ``year`` for each distinct fixed host-country code; misses give null."""
    raw = RawTables(spark, source_dir)
    codes = raw.office_extract.select(fixed_code().alias("country_code")).where(F.col("country_code").isNotNull()).distinct()
    return codes.join(indicator_year(raw.gdp_indicator, year), on="country_code", how="left").select(
        "country_code", "gdp"
    )
