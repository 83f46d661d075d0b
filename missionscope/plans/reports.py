"""The four reports and the three chart tables over the clean model.

Aggregations run before joins wherever the result allows it: sections are
counted per office before they meet the offices, and offices per country
before they meet the country dimension, so no join runs at section grain.
Small derived dimensions (countries, regions) are left to adaptive query
execution, which broadcasts them at run time only when their measured size
is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionscope.functions.text import round_half_away
from missionscope.operators.stats import box_stats
from missionscope.plans.model import DEFAULT_YEAR, CleanModel, with_platform
from missionscope.sources.tables import RawTables


def section_counts(sections_df: DataFrame) -> DataFrame:
    """(office_id, n_sections) for offices with at least one clean section."""
    return sections_df.where(F.col("office_id").isNotNull()).groupBy("office_id").agg(
        F.count("*").alias("n_sections")
    )


def office_counts(offices_df: DataFrame) -> DataFrame:
    """(country_code, n_offices): office rows per fixed code, repeated rows counted."""
    return offices_df.where(F.col("country_code").isNotNull()).groupBy("country_code").agg(
        F.count("*").alias("n_offices")
    )


def country_detail(model: CleanModel) -> DataFrame:
    """Country summary with the region label kept for the regional reports.

    Columns: country_code, country_name, region_name, gdp, n_offices,
    avg_sections (unrounded mean; offices without sections count 0).
    """
    per_office = model.offices.where(F.col("country_code").isNotNull()).join(
        section_counts(model.sections), on="office_id", how="left"
    )
    per_country = per_office.groupBy("country_code").agg(
        F.count("*").alias("n_offices"),
        F.avg(F.coalesce(F.col("n_sections"), F.lit(0))).alias("avg_sections"),
    )
    return model.labelled_countries.join(per_country, on="country_code", how="left").select(
        "country_code",
        "country_name",
        "region_name",
        "gdp",
        F.coalesce(F.col("n_offices"), F.lit(0)).cast("long").alias("n_offices"),
        "avg_sections",
    )


def country_summary(model: CleanModel, detail: DataFrame | None = None) -> DataFrame:
    """Per country with GDP: offices, mean sections per office (1 place) and GDP."""
    detail = country_detail(model) if detail is None else detail
    return detail.select(
        "country_code",
        "country_name",
        "n_offices",
        round_half_away(F.col("avg_sections"), 1).alias("avg_sections"),
        "gdp",
    ).orderBy(F.col("n_offices").desc(), F.col("country_name").asc_nulls_last(), F.col("country_code").asc_nulls_last())


def region_summary(model: CleanModel, detail: DataFrame | None = None) -> DataFrame:
    """Per region: countries with offices and GDP, and their unweighted mean GDP (2 places).

    Written in Spark SQL over the DataFrame passed as a named argument; it
    compiles to the same plan as the DataFrame form.
    """
    detail = country_detail(model) if detail is None else detail
    spark = detail.sparkSession
    return spark.sql(
        """
        SELECT region_name,
               CAST(count(*) AS BIGINT) AS n_countries,
               round(avg(gdp) * 100D, 0) / 100D AS avg_gdp
        FROM {detail}
        GROUP BY region_name
        ORDER BY avg_gdp DESC NULLS LAST, region_name ASC NULLS LAST
        """,
        detail=detail,
    )


def social_directory(model: CleanModel, office_extract: DataFrame) -> DataFrame:
    """Each clean link with its platform, paired with every raw row of its office.

    An office present k times in the extract has k copies of each link, and
    each copy meets all k rows, so it appears k*k times; the country name is
    the raw row's, so countries without GDP are included.
    """
    office_rows = office_extract.select(
        F.col("sede_id").alias("office_id"), F.col("pais_castellano").alias("country_name")
    )
    linked = with_platform(model.social_links).join(office_rows, on="office_id", how="inner")
    return linked.select("country_name", "office_id", "platform", "url").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("country_name", "office_id", "platform", "url")]
    )


def platform_variety(model: CleanModel, office_extract: DataFrame) -> DataFrame:
    """Distinct platforms per raw country name among the social directory's rows.

    Distinct pairs are taken on both sides before the join, which gives the
    same pairs as the directory without its k*k fan-out.
    """
    office_platforms = with_platform(model.social_links).select("office_id", "platform").distinct()
    office_names = office_extract.select(
        F.col("sede_id").alias("office_id"), F.col("pais_castellano").alias("country_name")
    ).distinct()
    pairs = office_platforms.join(office_names, on="office_id", how="inner").select("country_name", "platform").distinct()
    return (
        pairs.groupBy("country_name")
        .agg(F.count(F.when(F.col("country_name").isNotNull(), F.lit(1))).cast("long").alias("n_platforms"))
        .orderBy(F.col("country_name").asc_nulls_last())
    )


def offices_by_region(model: CleanModel, detail: DataFrame | None = None) -> DataFrame:
    """Bar-chart data: offices of countries in the country summary, per region (Spark SQL)."""
    detail = country_detail(model) if detail is None else detail
    spark = detail.sparkSession
    return spark.sql(
        """
        SELECT region_name, CAST(sum(n_offices) AS BIGINT) AS n_offices
        FROM {detail}
        GROUP BY region_name
        ORDER BY n_offices DESC, region_name ASC NULLS LAST
        """,
        detail=detail,
    )


def gdp_box_stats(model: CleanModel) -> DataFrame:
    """Box-plot data: GDP distribution of the clean countries per region, by median."""
    stats = box_stats(model.labelled_countries, ["region_name"], "gdp")
    return stats.select("region_name", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers").orderBy(
        F.col("median").asc(), F.col("region_name").asc_nulls_last()
    )


def gdp_vs_offices(model: CleanModel) -> DataFrame:
    """Scatter data: GDP and office count of each clean country, by GDP."""
    return (
        model.countries.join(office_counts(model.offices), on="country_code", how="left")
        .select(
            "country_code",
            "country_name",
            "gdp",
            F.coalesce(F.col("n_offices"), F.lit(0)).cast("long").alias("n_offices"),
        )
        .orderBy(F.col("gdp").asc(), F.col("country_name").asc_nulls_last(), F.col("country_code").asc_nulls_last())
    )


# Entry points over a folder of raw extracts.


def _model(spark: SparkSession, source_dir: str, year: int) -> tuple[CleanModel, RawTables]:
    raw = RawTables(spark, source_dir)
    return CleanModel.build(raw, year), raw


def report_country_summary(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The country summary of the extracts in ``source_dir`` for ``year``."""
    return country_summary(_model(spark, source_dir, year)[0])


def report_region_summary(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The region summary of the extracts in ``source_dir`` for ``year``."""
    return region_summary(_model(spark, source_dir, year)[0])


def report_social_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """The social directory of the office extract in ``source_dir``."""
    model, raw = _model(spark, source_dir, DEFAULT_YEAR)
    return social_directory(model, raw.office_extract)


def report_platform_variety(spark: SparkSession, source_dir: str) -> DataFrame:
    """Platform variety per country name of the office extract in ``source_dir``."""
    model, raw = _model(spark, source_dir, DEFAULT_YEAR)
    return platform_variety(model, raw.office_extract)


def chart_offices_by_region(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Bar-chart data of the extracts in ``source_dir`` for ``year``."""
    return offices_by_region(_model(spark, source_dir, year)[0])


def chart_gdp_box_stats(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Box-plot data of the extracts in ``source_dir`` for ``year``."""
    return gdp_box_stats(_model(spark, source_dir, year)[0])


def chart_gdp_vs_offices(spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Scatter data of the extracts in ``source_dir`` for ``year``."""
    return gdp_vs_offices(_model(spark, source_dir, year)[0])
