"""Offices and their links over the dated exports, and the accounts behind the links.

An export date is one of a few dozen values, so the set of dates may be held in
one row; offices, states and links are only ever grouped by their own keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from missionscope.functions import links as L
from missionscope.plans.model import fixed_code, social_links, with_platform
from missionscope.sources.tables import RawTables

STATE = ("office_id", "office_name", "country_code", "status", "office_type")


def office_states(office_snapshots: DataFrame) -> DataFrame:
    """Each row's state (id, name, fixed country code, status, type) and export date; works on streams too."""
    return office_snapshots.select(
        F.col("sede_id").alias("office_id"),
        F.col("sede_desc_castellano").alias("office_name"),
        fixed_code().alias("country_code"),
        F.col("estado").alias("status"),
        F.col("sede_tipo").alias("office_type"),
        "extract_date",
    )


def office_history(office_snapshots: DataFrame) -> DataFrame:
    """One row per office state and unbroken run of exports that hold it.

    Export dates are numbered; within a run, the number less the row's position
    stays the same. The numbering window runs over the distinct dates alone.
    """
    by_date = Window.orderBy("extract_date")
    dates = office_snapshots.select("extract_date").distinct()
    dates = dates.select("extract_date", F.row_number().over(by_date).alias("_n"), F.lead("extract_date").over(by_date).isNull().alias("_latest"))
    held = office_states(office_snapshots).distinct().join(dates, "extract_date")
    run = F.col("_n") - F.row_number().over(Window.partitionBy(*STATE).orderBy("_n"))
    return (
        held.withColumn("_run", run)
        .groupBy(*STATE, "_run")
        .agg(
            F.min("extract_date").alias("first_seen"),
            F.max("extract_date").alias("last_seen"),
            F.bool_or("_latest").alias("is_current"),
        )
        .drop("_run")
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Of ``(state, last_seen)`` rows, each office's distinct states on its own latest date."""
    latest = F.max("last_seen").over(Window.partitionBy("office_id"))
    return states.distinct().withColumn("_latest", latest).where(F.col("last_seen") == F.col("_latest")).drop("_latest")


def office_link_changes(office_snapshots: DataFrame, office_extract: DataFrame) -> DataFrame:
    """Clean links of earlier exports that no cell of the office's current rows holds any more.

    Every piece of a current cell counts as still there, the unterminated last one included.
    """
    earlier = social_links(office_snapshots, "extract_date").groupBy("office_id", "url").agg(
        F.min("extract_date").alias("first_seen"), F.max("extract_date").alias("last_seen")
    )
    current = office_extract.select(
        F.col("sede_id").alias("office_id"), F.explode(L.split_cell(F.col("redes_sociales"))).alias("url")
    )
    known = office_extract.select(F.col("sede_id").alias("office_id")).distinct().withColumn("_known", F.lit(True))
    gone = earlier.join(current, ["office_id", "url"], "left_anti").join(known, "office_id", "left")
    return with_platform(gone).select(
        "office_id", "url", "platform", "first_seen", "last_seen", F.col("_known").isNull().alias("office_gone")
    )


def region_platform_trend(office_snapshots: DataFrame) -> DataFrame:
    """Clean links and their offices per region and platform at every export date, zeros included.

    Links are counted per office first, so repeated links and large regions
    shrink before the shuffle. Each (region, platform) then holds one entry per
    date, and is laid out over all dates of the table.
    """
    pair = ["region_geografica", "platform"]
    links = with_platform(social_links(office_snapshots, "extract_date", "region_geografica"))
    per_office = links.groupBy("extract_date", *pair, "office_id").agg(F.count("*").alias("n"))
    per_date = per_office.groupBy("extract_date", *pair).agg(F.sum("n").alias("n_links"), F.count("*").alias("n_offices"))
    entry = F.struct("extract_date", F.struct("n_links", "n_offices"))
    per_pair = per_date.groupBy(*pair).agg(F.map_from_entries(F.collect_list(entry)).alias("_counts"))
    dates = office_snapshots.agg(F.sort_array(F.collect_set("extract_date"))).scalar()
    laid_out = per_pair.withColumn("_dates", dates).select("*", F.posexplode("_dates").alias("_place", "extract_date"))

    def count(date: Column, name: str) -> Column:
        return F.coalesce(F.try_element_at("_counts", date)[name], F.lit(0)).cast("long")

    before = F.get("_dates", F.col("_place") - 1)
    n_links = count(F.col("extract_date"), "n_links")
    return laid_out.select(
        "extract_date",
        *pair,
        n_links.alias("n_links"),
        count(F.col("extract_date"), "n_offices").alias("n_offices"),
        F.when(F.col("_place") > 0, n_links - count(before, "n_links")).alias("change"),
    )


def account_of(url: Column) -> Column:
    """The account a URL names: no query, final slashes, scheme or ``www.``, and the host in lower case."""
    plain = F.regexp_replace(F.regexp_replace(url, r"(?s)[?#].*", ""), r"[ /]+\z", "")
    plain = F.regexp_replace(F.regexp_replace(plain, r"(?i)\Ahttps?://", ""), r"(?i)\Awww\.", "")
    host = F.substring_index(plain, "/", 1)
    return F.concat(F.lower(host), F.substr(plain, F.length(host) + 1))


def social_accounts(office_extract: DataFrame) -> DataFrame:
    """Per account and office: platform, links and spellings, and how many offices list the account.

    Offices per account are counted apart and joined, since a join can split an
    account that very many offices list.
    """
    links = social_links(office_extract).withColumn("account", account_of(F.col("url")))
    spellings = links.groupBy("account", "office_id", "url").agg(F.count("*").alias("n"))
    per_office = spellings.groupBy("account", "office_id").agg(F.sum("n").alias("n_links"), F.count("*").alias("n_spellings"))
    per_account = per_office.groupBy("account").agg(F.count("*").alias("n_offices"))
    return with_platform(per_office, "account").join(per_account, "account").select(
        "account", "office_id", "platform", "n_links", "n_spellings", "n_offices"
    )


# Entry points over a folder of raw extracts.


def build_office_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The office history of the dated exports in ``source_dir``."""
    return office_history(RawTables(spark, source_dir).office_snapshots)


def office_link_changes_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links removed since the dated exports in ``source_dir``."""
    raw = RawTables(spark, source_dir)
    return office_link_changes(raw.office_snapshots, raw.office_extract)


def region_platform_trend_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links per region and platform over the dated exports in ``source_dir``."""
    return region_platform_trend(RawTables(spark, source_dir).office_snapshots)


def build_social_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The account register of the office extract in ``source_dir``."""
    return social_accounts(RawTables(spark, source_dir).office_extract)
