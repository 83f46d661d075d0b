"""Analytics over the social-link cells: rejects, losses, platforms and sharing.

All of these work from the exploded link pieces or from per-row array
expressions (``filter``/``size`` over the split cell), so the heavy lifting
is a scan plus one aggregation with map-side partial aggregation; an office
or region that holds a large share of the rows only adds partial rows per
partition, never a single oversized group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from missionscope.functions import links as L
from missionscope.plans.model import fixed_code, link_candidates, social_links, with_platform
from missionscope.sources.tables import RawTables


def _with_cell(office_extract: DataFrame) -> DataFrame:
    return office_extract.where(F.col("sede_id").isNotNull() & F.col("redes_sociales").isNotNull())


def _kept_count(cell: F.Column) -> F.Column:
    """Number of pieces of a cell that the clean link table keeps."""
    kept = F.filter(L.terminated_pieces(cell), lambda p: L.starts_with_any(p))
    return F.size(kept)


def rejected_links(office_extract: DataFrame) -> DataFrame:
    """Candidate pieces failing the prefix test, with a reason (empty, leading space, handle, other)."""
    candidates = link_candidates(office_extract)
    return candidates.where(~L.starts_with_any(F.col("url"))).select(
        "office_id", "url", L.rejection_reason(F.col("url")).alias("reason")
    )


def unterminated_link_cells(office_extract: DataFrame) -> DataFrame:
    """Rows whose non-empty cell lacks the final separator: the lost piece and the links kept."""
    cell = F.col("redes_sociales")
    rows = _with_cell(office_extract).where((cell != "") & ~L.ends_with_separator(cell))
    return rows.select(
        F.col("sede_id").alias("office_id"),
        F.element_at(L.split_cell(cell), -1).alias("lost_piece"),
        _kept_count(cell).cast("long").alias("n_kept"),
    )


def link_quality_by_region(office_extract: DataFrame) -> DataFrame:
    """Per region label: rows, cells, pieces before the last, kept, rejected and unterminated cells."""
    cell = F.col("redes_sociales")
    has_cell = F.col("sede_id").isNotNull() & cell.isNotNull()
    n_pieces = F.size(L.terminated_pieces(cell))
    return office_extract.groupBy("region_geografica").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(has_cell, F.lit(1))).alias("n_cells"),
        F.coalesce(F.sum(F.when(has_cell, n_pieces)), F.lit(0)).cast("long").alias("n_pieces"),
        F.coalesce(F.sum(F.when(has_cell, _kept_count(cell))), F.lit(0)).cast("long").alias("n_kept"),
        F.count(F.when(has_cell & (cell != "") & ~L.ends_with_separator(cell), F.lit(1))).alias("n_lost"),
    ).select(
        "region_geografica",
        "n_rows",
        "n_cells",
        "n_pieces",
        "n_kept",
        (F.col("n_pieces") - F.col("n_kept")).alias("n_rejected"),
        "n_lost",
    )


def platform_counts(office_extract: DataFrame) -> DataFrame:
    """Per platform label: clean links, distinct offices and distinct URLs."""
    links = with_platform(social_links(office_extract))
    return links.groupBy("platform").agg(
        F.count("*").alias("n_links"),
        F.count_distinct("office_id").alias("n_offices"),
        F.count_distinct("url").alias("n_distinct_urls"),
    )


def platform_counts_by_office_type(office_extract: DataFrame) -> DataFrame:
    """Clean links and distinct offices per (office type, platform); a null type is its own group.

    The type is that of the extract row carrying the link cell, so an office
    listed under two types counts under both.
    """
    links = with_platform(social_links(office_extract, "sede_tipo"))
    return links.groupBy(F.col("sede_tipo").alias("office_type"), "platform").agg(
        F.count("*").alias("n_links"),
        F.count_distinct("office_id").alias("n_offices"),
    )


def platform_counts_by_region(office_extract: DataFrame) -> DataFrame:
    """Clean links and distinct offices per (region label, platform)."""
    links = with_platform(social_links(office_extract, "region_geografica"))
    return links.groupBy("region_geografica", "platform").agg(
        F.count("*").alias("n_links"),
        F.count_distinct("office_id").alias("n_offices"),
    )


def platform_share_by_country(office_extract: DataFrame) -> DataFrame:
    """Clean links per (fixed country code, platform) and their share of the country's links."""
    rows = office_extract.withColumn("country_code", fixed_code())
    links = with_platform(social_links(rows, "country_code"))
    counts = links.groupBy("country_code", "platform").agg(F.count("*").alias("n_links"))
    per_country = Window.partitionBy("country_code")
    return counts.select(
        "country_code",
        "platform",
        "n_links",
        (F.col("n_links") / F.sum("n_links").over(per_country)).alias("share"),
    )


def links_per_office(office_extract: DataFrame) -> DataFrame:
    """Link statistics of every office id, counted per URL first; offices without links get zeros."""
    pieces = office_extract.select(
        "sede_id",
        F.explode_outer(
            F.when(
                F.col("sede_id").isNotNull() & F.col("redes_sociales").isNotNull(),
                F.filter(L.terminated_pieces(F.col("redes_sociales")), lambda p: L.starts_with_any(p)),
            )
        ).alias("url"),
    )
    platform = F.when(F.col("url").isNotNull(), L.platform_of(F.col("url")))
    per_url = pieces.groupBy(F.col("sede_id").alias("office_id"), "url").agg(F.count("url").alias("_n"))
    return per_url.groupBy("office_id").agg(
        F.sum("_n").alias("n_links"),
        F.count("url").alias("n_distinct_urls"),
        F.count_distinct(platform).alias("n_platforms"),
    )


def offices_without_links(office_extract: DataFrame) -> DataFrame:
    """Offices with no clean link, classified from per-row cell statistics in one aggregation."""
    cell = F.col("redes_sociales")
    usable = F.col("sede_id").isNotNull() & cell.isNotNull()
    per_office = office_extract.groupBy(F.col("sede_id").alias("office_id")).agg(
        F.coalesce(F.sum(F.when(usable, _kept_count(cell))), F.lit(0)).alias("_kept"),
        F.max(F.when(usable & (cell != ""), F.lit(1)).otherwise(F.lit(0))).alias("_has_cell"),
        F.max(F.when(usable, F.size(L.terminated_pieces(cell))).otherwise(F.lit(0))).alias("_max_before_last"),
    )
    reason = (
        F.when(F.col("_has_cell") == 0, F.lit("no_cell"))
        .when(F.col("_max_before_last") > 0, F.lit("all_rejected"))
        .otherwise(F.lit("only_last_piece"))
    )
    return per_office.where(F.col("_kept") == 0).select("office_id", reason.alias("reason"))


def shared_link_urls(office_extract: DataFrame) -> DataFrame:
    """URLs used by two or more offices, with the sorted list of those offices."""
    pairs = social_links(office_extract).select("url", "office_id").distinct()
    return (
        pairs.groupBy("url")
        .agg(F.count("*").alias("n_offices"), F.sort_array(F.collect_list("office_id")).alias("offices"))
        .where(F.col("n_offices") >= 2)
    )


def inactive_offices_with_links(office_list: DataFrame, office_extract: DataFrame) -> DataFrame:
    """Offices the master list marks inactive that still have clean social links in the extract.

    Accounts to review or retire. Links are counted per (office, url) first,
    so an office with a large share of all links collapses in the partial
    aggregation before the join with the (unique) master-list ids.
    """
    per_url = with_platform(social_links(office_extract)).groupBy("office_id", "url", "platform").agg(
        F.count("*").alias("_n")
    )
    per_office = per_url.groupBy("office_id").agg(
        F.sum("_n").cast("long").alias("n_links"),
        F.count("*").alias("n_urls"),
        F.count_distinct("platform").alias("n_platforms"),
    )
    inactive = office_list.where(F.col("estado") == "Inactivo").select(
        F.col("sede_id").alias("office_id"), F.col("sede_desc_castellano").alias("office_name")
    )
    return (
        inactive.join(per_office, on="office_id", how="inner")
        .select("office_id", "office_name", "n_links", "n_urls", "n_platforms")
        .orderBy(F.col("n_links").desc(), F.col("office_id").asc())
    )


# Entry points over a folder of raw extracts.


def _extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return RawTables(spark, source_dir).office_extract


def rejected_links_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return rejected_links(_extract(spark, source_dir))


def unterminated_link_cells_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return unterminated_link_cells(_extract(spark, source_dir))


def link_quality_by_region_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return link_quality_by_region(_extract(spark, source_dir))


def platform_counts_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return platform_counts(_extract(spark, source_dir))


def platform_counts_by_region_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return platform_counts_by_region(_extract(spark, source_dir))


def platform_share_by_country_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return platform_share_by_country(_extract(spark, source_dir))


def links_per_office_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return links_per_office(_extract(spark, source_dir))


def offices_without_links_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return offices_without_links(_extract(spark, source_dir))


def shared_link_urls_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_link_urls(_extract(spark, source_dir))


def inactive_offices_with_links_of(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return inactive_offices_with_links(raw.office_list, raw.office_extract)


def platform_counts_by_office_type_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return platform_counts_by_office_type(RawTables(spark, source_dir).office_extract)
