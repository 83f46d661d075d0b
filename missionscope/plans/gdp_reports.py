"""GDP-per-capita analytics that relate the indicator to the offices.

The indicator and the country metadata are fixed-size lookup tables (one row
per country or aggregate); everything here joins them at country grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from missionscope.functions import links as L
from missionscope.functions.text import round_half_away, year_column
from missionscope.operators.dimensions import guard_unique, indicator_year
from missionscope.operators.stats import average_ranks, box_stats
from missionscope.plans.model import DEFAULT_YEAR, CleanModel, fixed_code, with_platform
from missionscope.plans.reports import country_detail, gdp_vs_offices
from missionscope.schemas import YEARS
from missionscope.sources.tables import RawTables


def _real_countries(indicator: DataFrame, meta: DataFrame) -> DataFrame:
    """Indicator rows of real countries: their code has metadata with a region."""
    countries_meta = meta.where(F.col("region").isNotNull()).select("country_code", "income_group")
    return indicator.join(countries_meta, on="country_code", how="inner")


def indicator_countries_only(indicator: DataFrame, meta: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One year of the indicator for real countries (metadata with a region), aggregates removed."""
    return _real_countries(indicator, meta).select(
        "country_code", "country_name", "income_group", F.col(year_column(year)).alias("gdp")
    )


def countries_without_offices(
    indicator: DataFrame, meta: DataFrame, office_extract: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Real countries of the indicator that host no office, richest first."""
    hosts = office_extract.select(fixed_code().alias("country_code")).where(F.col("country_code").isNotNull()).distinct()
    return (
        _real_countries(indicator, meta)
        .join(hosts, on="country_code", how="left_anti")
        .select("country_code", "country_name", F.col(year_column(year)).alias("gdp"))
        .orderBy(F.col("gdp").desc_nulls_last(), F.col("country_code").asc())
    )


def office_presence_by_gdp_quintile(
    indicator: DataFrame, meta: DataFrame, office_extract: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """How the office network spreads over GDP-per-capita quintiles of all real countries.

    Real countries with a value for ``year`` are split into five groups of
    near-equal size by ascending GDP (ties broken by country code, so the split
    is deterministic); quintile 1 is the poorest. Per quintile: countries, the
    GDP range, countries hosting at least one office row of the extract, those
    office rows, and the share of countries hosting. Office rows are counted
    per fixed code before the join, so a country with a large share of all
    offices collapses in the partial aggregation. The quintile window has no
    partition key; it runs over one row per real country.
    """
    per_code = (
        office_extract.select(fixed_code().alias("country_code"))
        .where(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.count("*").alias("_n_offices"))
    )
    valued = (
        _real_countries(guard_unique(indicator, "country_code", "indicator"), meta)
        .select("country_code", F.col(year_column(year)).alias("gdp"))
        .where(F.col("gdp").isNotNull())
    )
    quintile = F.ntile(5).over(Window.orderBy(F.col("gdp").asc(), F.col("country_code").asc()))
    placed = valued.select("country_code", "gdp", quintile.alias("gdp_quintile")).join(
        per_code, on="country_code", how="left"
    )
    per_quintile = placed.groupBy("gdp_quintile").agg(
        F.count("*").alias("n_countries"),
        F.min("gdp").alias("min_gdp"),
        F.max("gdp").alias("max_gdp"),
        F.count("_n_offices").alias("n_host_countries"),
        F.coalesce(F.sum("_n_offices"), F.lit(0)).cast("long").alias("n_offices"),
    )
    return per_quintile.select(
        F.col("gdp_quintile").cast("int").alias("gdp_quintile"),
        "n_countries",
        "min_gdp",
        "max_gdp",
        "n_host_countries",
        "n_offices",
        (F.col("n_host_countries") / F.col("n_countries")).alias("share_hosting"),
    ).orderBy("gdp_quintile")


def countries_without_gdp(office_extract: DataFrame, indicator: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Host-country codes that drop out of the GDP reports, with the cause and office rows lost."""
    rows = office_extract.select(fixed_code().alias("country_code")).where(F.col("country_code").isNotNull())
    per_code = rows.groupBy("country_code").agg(F.count("*").alias("n_offices"))
    gdp = indicator_year(indicator, year).withColumn("_listed", F.lit(True))
    joined = per_code.join(gdp, on="country_code", how="left")
    reason = F.when(F.col("_listed").isNull(), F.lit("no_indicator_row")).when(F.col("gdp").isNull(), F.lit("null_value"))
    return joined.select("country_code", reason.alias("reason"), "n_offices").where(F.col("reason").isNotNull())


def _long_series(indicator: DataFrame) -> DataFrame:
    """The wide indicator as (country_code, year, gdp) rows, null cells dropped."""
    years = [f"y{y}" for y in YEARS]
    long = indicator.select("country_code", *years).unpivot("country_code", years, "year_column", "gdp")
    return long.where(F.col("gdp").isNotNull()).select(
        "country_code", F.substring("year_column", 2, 4).cast("int").alias("year"), "gdp"
    )


def gdp_series_for_office_countries(model: CleanModel) -> DataFrame:
    """Long-form (code, year, gdp) history of the clean countries' codes, null cells dropped."""
    codes = model.countries.select("country_code").distinct()
    indicator = guard_unique(model.raw.gdp_indicator, "country_code", "indicator")
    return _long_series(indicator.join(codes, on="country_code", how="left_semi"))


def gdp_series_coverage(model: CleanModel) -> DataFrame:
    """How complete each clean country's GDP history is: span, years with a value, gaps inside.

    Growth and trend figures silently skip missing years; this shows where
    they do. One aggregation per country code over the long-form series.
    """
    per_code = gdp_series_for_office_countries(model).groupBy("country_code").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count("*").alias("n_years")
    )
    gaps = (F.col("last_year") - F.col("first_year") + F.lit(1)).cast("long") - F.col("n_years")
    return per_code.select("country_code", "first_year", "last_year", "n_years", gaps.alias("n_gaps")).orderBy(
        "country_code"
    )


def gdp_growth_office_countries(model: CleanModel) -> DataFrame:
    """Value of the model's year, the year before and their growth for each clean country code."""
    year = model.year
    if year <= 1960:
        raise ValueError("growth needs a previous year; year must lie between 1961 and 2023")
    codes = model.countries.select("country_code").distinct()
    values = guard_unique(model.raw.gdp_indicator, "country_code", "indicator").select(
        "country_code", F.col(year_column(year)).alias("gdp"), F.col(year_column(year - 1)).alias("gdp_prev")
    )
    growth = F.when(F.col("gdp_prev").isNull() | (F.col("gdp_prev") == 0), F.lit(None)).otherwise(
        F.col("gdp") / F.col("gdp_prev") - F.lit(1.0)
    )
    return codes.join(values, on="country_code", how="inner").select(
        "country_code", "gdp", "gdp_prev", growth.cast("double").alias("growth")
    )


def country_gdp_rank_in_region(model: CleanModel) -> DataFrame:
    """Rank by GDP within each region; the window runs per region at country grain."""
    region = Window.partitionBy("region_name")
    return model.labelled_countries.select(
        "region_name",
        "country_code",
        "country_name",
        "gdp",
        F.rank().over(region.orderBy(F.col("gdp").desc())).cast("int").alias("rank_in_region"),
        F.count("*").over(region).alias("n_in_region"),
    )


def offices_by_income_group(model: CleanModel) -> DataFrame:
    """Country-summary rows per income group: countries, offices and unrounded mean GDP."""
    groups = model.raw.country_meta.select("country_code", "income_group")
    detail = country_detail(model).join(groups, on="country_code", how="left")
    return detail.groupBy("income_group").agg(
        F.count("*").alias("n_countries"),
        F.sum("n_offices").cast("long").alias("n_offices"),
        F.avg("gdp").alias("avg_gdp"),
    )


def region_gdp_weighted_by_offices(model: CleanModel) -> DataFrame:
    """Per region: offices, mean GDP over countries and mean GDP over offices."""
    detail = country_detail(model)
    per_region = detail.groupBy("region_name").agg(
        F.sum("n_offices").cast("long").alias("n_offices"),
        F.avg("gdp").alias("avg_gdp_by_country"),
        F.sum(F.col("gdp") * F.col("n_offices")).alias("_weighted"),
    )
    by_office = F.when(F.col("n_offices") == 0, F.lit(None)).otherwise(F.col("_weighted") / F.col("n_offices"))
    return per_region.select(
        "region_name", "n_offices", "avg_gdp_by_country", by_office.cast("double").alias("avg_gdp_by_office")
    )


def gdp_offices_correlation(model: CleanModel) -> DataFrame:
    """Pearson and Spearman correlation of GDP and office count over the scatter data."""
    points = gdp_vs_offices(model).select(
        "country_code", "country_name", "gdp", F.col("n_offices").cast("double").alias("n")
    )
    ranked = average_ranks(average_ranks(points, "gdp", "_rank_gdp"), "n", "_rank_n")

    def guarded(x: str, y: str) -> F.Column:
        ok = (F.count("*") >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0)
        return F.when(ok, F.corr(x, y))

    return ranked.agg(
        F.count("*").alias("n_countries"),
        guarded("gdp", "n").alias("pearson_r"),
        guarded("_rank_gdp", "_rank_n").alias("spearman_r"),
    )


def gdp_by_sections_band(model: CleanModel) -> DataFrame:
    """GDP per capita of the clean countries by how many sections their offices have on average.

    The band is the whole part of the country's unrounded mean sections per
    office (a country with no office has a null band). Per band: countries and
    their mean, minimum and maximum GDP; this tests whether richer host
    countries get offices with more sections. One aggregation at country grain
    over the country detail, whose sections are counted per office first.
    """
    band = F.floor(F.col("avg_sections")).cast("int").alias("sections_band")
    per_band = country_detail(model).groupBy(band).agg(
        F.count("*").alias("n_countries"),
        F.avg("gdp").alias("avg_gdp"),
        F.min("gdp").alias("min_gdp"),
        F.max("gdp").alias("max_gdp"),
    )
    return per_band.orderBy(F.col("sections_band").asc_nulls_last())


def region_gdp_trend(model: CleanModel) -> DataFrame:
    """Per region and year: count, mean, minimum and maximum GDP of the clean countries."""
    countries = model.labelled_countries.select("country_code", "region_name")
    indicator = guard_unique(model.raw.gdp_indicator, "country_code", "indicator")
    series = _long_series(indicator.join(countries.select("country_code").distinct(), on="country_code", how="left_semi"))
    rows = countries.join(series, on="country_code", how="inner")
    return rows.groupBy("region_name", "year").agg(
        F.count("gdp").alias("n_countries"),
        F.avg("gdp").alias("avg_gdp"),
        F.min("gdp").alias("min_gdp"),
        F.max("gdp").alias("max_gdp"),
    )


def gdp_box_stats_by_income_group(model: CleanModel) -> DataFrame:
    """Box statistics of clean-country GDP by income group (missing group is null), by median."""
    groups = model.raw.country_meta.select("country_code", "income_group")
    values = model.countries.join(groups, on="country_code", how="left").select("income_group", "gdp")
    stats = box_stats(values, ["income_group"], "gdp")
    return stats.select(
        "income_group",
        F.col("n_values").alias("n_countries"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "outliers",
    ).orderBy(F.col("median").asc(), F.col("income_group").asc_nulls_last())


def country_summary_with_links(model: CleanModel) -> DataFrame:
    """Country summary plus clean links of the country's offices and their platform count."""
    pairs = model.offices.select("office_id", "country_code").where(F.col("country_code").isNotNull()).distinct()
    links = with_platform(model.social_links).join(pairs, on="office_id", how="inner")
    per_country = links.groupBy("country_code").agg(
        F.count("*").alias("n_links"), F.count_distinct("platform").alias("n_platforms")
    )
    detail = country_detail(model).join(per_country, on="country_code", how="left")
    return detail.select(
        "country_code",
        "country_name",
        "n_offices",
        round_half_away(F.col("avg_sections"), 1).alias("avg_sections"),
        "gdp",
        F.coalesce(F.col("n_links"), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col("n_platforms"), F.lit(0)).cast("long").alias("n_platforms"),
    )


def _row_link_counts(office_extract: DataFrame, *extra: str) -> DataFrame:
    """Per office row: its fixed country code, any ``extra`` columns and its number of clean links."""
    cell = F.col("redes_sociales")
    kept = F.size(F.filter(L.terminated_pieces(cell), lambda p: L.starts_with_any(p)))
    usable = F.col("sede_id").isNotNull() & cell.isNotNull()
    return office_extract.select(
        fixed_code().alias("country_code"), *extra, F.when(usable, kept).otherwise(F.lit(0)).alias("n_links")
    )


def _presence(rows: DataFrame, group: str) -> DataFrame:
    per_group = rows.groupBy(group).agg(
        F.count("*").alias("n_offices"),
        F.count(F.when(F.col("n_links") > 0, F.lit(1))).alias("n_offices_with_links"),
        F.sum("n_links").cast("long").alias("n_links"),
    )
    return per_group.select(
        group,
        "n_offices",
        "n_offices_with_links",
        "n_links",
        (F.col("n_offices_with_links") / F.col("n_offices")).alias("share_with_links"),
    )


def links_by_income_group(model: CleanModel) -> DataFrame:
    """Digital presence of the offices by the income group of their host country.

    One scan of the office extract with per-row link counts (array functions,
    no explode), the fixed-size metadata joined at row level, one aggregation.
    """
    groups = model.raw.country_meta.select("country_code", "income_group")
    rows = _row_link_counts(model.raw.office_extract).join(groups, on="country_code", how="left")
    return _presence(rows, "income_group")


def links_by_office_type(office_extract: DataFrame) -> DataFrame:
    """Digital presence by office type (embassy, consulate, ...), from one scan and one aggregation."""
    return _presence(_row_link_counts(office_extract, "sede_tipo"), "sede_tipo")


def country_digital_presence(model: CleanModel) -> DataFrame:
    """Per clean country: GDP, office rows, their clean links and links per office, by GDP."""
    per_code = (
        _row_link_counts(model.raw.office_extract)
        .where(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.count("*").alias("n_offices"), F.sum("n_links").cast("long").alias("n_links"))
    )
    joined = model.countries.join(per_code, on="country_code", how="left")
    n_offices = F.coalesce(F.col("n_offices"), F.lit(0)).cast("long")
    n_links = F.coalesce(F.col("n_links"), F.lit(0)).cast("long")
    return joined.select(
        "country_code",
        "country_name",
        "gdp",
        n_offices.alias("n_offices"),
        n_links.alias("n_links"),
        F.when(n_offices > 0, n_links / n_offices).alias("links_per_office"),
    ).orderBy(F.col("gdp").asc(), F.col("country_name").asc_nulls_last(), F.col("country_code").asc_nulls_last())


# Entry points over a folder of raw extracts.


def _model(spark: SparkSession, source_dir: str, year: int) -> CleanModel:
    return CleanModel(RawTables(spark, source_dir), year)


def indicator_countries_only_of(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return indicator_countries_only(raw.gdp_indicator, raw.country_meta, year)


def countries_without_offices_of(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return countries_without_offices(raw.gdp_indicator, raw.country_meta, raw.office_extract, year)


def countries_without_gdp_of(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return countries_without_gdp(raw.office_extract, raw.gdp_indicator, year)


def gdp_series_for_office_countries_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return gdp_series_for_office_countries(_model(spark, source_dir, DEFAULT_YEAR))


def gdp_growth_office_countries_of(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return gdp_growth_office_countries(_model(spark, source_dir, year))


def country_gdp_rank_in_region_of(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return country_gdp_rank_in_region(_model(spark, source_dir, year))


def offices_by_income_group_of(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return offices_by_income_group(_model(spark, source_dir, year))


def region_gdp_weighted_by_offices_of(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return region_gdp_weighted_by_offices(_model(spark, source_dir, year))


def gdp_offices_correlation_of(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return gdp_offices_correlation(_model(spark, source_dir, year))


def region_gdp_trend_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return region_gdp_trend(_model(spark, source_dir, DEFAULT_YEAR))


def gdp_box_stats_by_income_group_of(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return gdp_box_stats_by_income_group(_model(spark, source_dir, year))


def country_summary_with_links_of(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return country_summary_with_links(_model(spark, source_dir, year))



def links_by_income_group_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return links_by_income_group(_model(spark, source_dir, DEFAULT_YEAR))


def country_digital_presence_of(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return country_digital_presence(_model(spark, source_dir, year))


def links_by_office_type_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return links_by_office_type(RawTables(spark, source_dir).office_extract)


def office_presence_by_gdp_quintile_of(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return office_presence_by_gdp_quintile(raw.gdp_indicator, raw.country_meta, raw.office_extract, year)


def gdp_series_coverage_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return gdp_series_coverage(_model(spark, source_dir, DEFAULT_YEAR))


def gdp_by_sections_band_of(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return gdp_by_sections_band(_model(spark, source_dir, year))
