"""Analytics over offices and sections: coverage gaps, duplicates, directories.

Exact text comparison throughout; nulls form their own groups where a
grouping is asked for. Anti and semi joins express "has no" and "has some"
relations, so no report materialises pairs it does not return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from missionscope.functions.text import normal_name, recode, round_half_away
from missionscope.plans.model import CleanModel, fixed_code, offices, sections
from missionscope.plans.reports import section_counts
from missionscope.sources.tables import RawTables


def _office_ids(office_extract: DataFrame) -> DataFrame:
    return office_extract.select(F.col("sede_id").alias("office_id")).where(F.col("office_id").isNotNull()).distinct()


def offices_without_sections(office_extract: DataFrame, section_extract: DataFrame) -> DataFrame:
    """Distinct office rows whose id has no row in the section extract."""
    # Distinct ids first: an office holding a large share of all sections
    # collapses to one row before the anti join.
    with_sections = (
        section_extract.select(F.col("sede_id").alias("office_id")).where(F.col("office_id").isNotNull()).distinct()
    )
    return offices(office_extract).distinct().join(with_sections, on="office_id", how="left_anti")


def orphan_sections(office_extract: DataFrame, section_extract: DataFrame) -> DataFrame:
    """Clean sections whose office id is null or unknown to the office extract, with the reason."""
    # A null id matches no office, so one anti join keeps both kinds.
    orphans = sections(section_extract).join(_office_ids(office_extract), on="office_id", how="left_anti")
    reason = F.when(F.col("office_id").isNull(), "null_office").otherwise("unknown_office")
    return orphans.select("office_id", "section_name", reason.alias("reason"))


def sections_per_office(office_extract: DataFrame, section_extract: DataFrame) -> DataFrame:
    """Clean sections per distinct (office id, fixed country code), zero included."""
    pairs = offices(office_extract).select("office_id", "country_code").distinct()
    return pairs.join(section_counts(sections(section_extract)), on="office_id", how="left").select(
        "office_id",
        "country_code",
        F.coalesce(F.col("n_sections"), F.lit(0)).cast("long").alias("n_sections"),
    )


def _sections_by_office_id(office_extract: DataFrame, section_extract: DataFrame) -> DataFrame:
    """(office_id, n_sections) for every distinct office id of the extract, zero included."""
    return _office_ids(office_extract).join(
        section_counts(sections(section_extract)), on="office_id", how="left"
    ).select("office_id", F.coalesce(F.col("n_sections"), F.lit(0)).cast("long").alias("n_sections"))


def sections_per_office_histogram(office_extract: DataFrame, section_extract: DataFrame) -> DataFrame:
    """Number of distinct office ids per clean-section count, zero included."""
    per_office = _sections_by_office_id(office_extract, section_extract)
    return per_office.groupBy("n_sections").agg(F.count("*").alias("n_offices"))


def section_name_frequency(office_extract: DataFrame, section_extract: DataFrame) -> DataFrame:
    """Share of known offices having each exact section name.

    The denominator is one number (distinct office ids), a scalar subquery of
    the same plan.
    """
    known = _office_ids(office_extract)
    total = known.agg(F.count("*")).scalar()
    named = sections(section_extract).where(F.col("section_name").isNotNull()).join(known, on="office_id", how="left_semi")
    per_name = named.groupBy("section_name").agg(F.count("*").alias("n_offices"))
    return per_name.select("section_name", "n_offices", (F.col("n_offices") / total).alias("share_of_offices"))


def top_offices_by_sections(office_extract: DataFrame, section_extract: DataFrame, k: int = 20) -> DataFrame:
    """The k offices with most clean sections; a top-k report, so the limit is the feature.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of at most k rows per partition.
    """
    names = office_extract.where(F.col("sede_id").isNotNull()).groupBy(F.col("sede_id").alias("office_id")).agg(
        F.min("sede_desc_castellano").alias("office_name")
    )
    counted = names.join(section_counts(sections(section_extract)), on="office_id", how="left").select(
        "office_id", "office_name", F.coalesce(F.col("n_sections"), F.lit(0)).cast("long").alias("n_sections")
    )
    top = counted.orderBy(F.col("n_sections").desc(), F.col("office_id").asc()).limit(int(k))
    rank = F.row_number().over(Window.orderBy(F.col("n_sections").desc(), F.col("office_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "office_id", "office_name", "n_sections")


def offices_by_type_and_status(office_list: DataFrame) -> DataFrame:
    """Master-list offices per (office type, status), nulls as their own groups."""
    return office_list.groupBy("sede_tipo", "estado").agg(F.count("*").alias("n_offices"))


def offices_per_city(office_list: DataFrame) -> DataFrame:
    """Master-list offices and active offices per (fixed country code, city)."""
    return office_list.groupBy(
        recode(F.col("pais_iso_3")).alias("country_code"), F.col("ciudad_castellano").alias("city")
    ).agg(
        F.count("*").alias("n_offices"),
        F.count(F.when(F.col("estado") == "Activo", F.lit(1))).alias("n_active"),
    )


def city_concentration_by_country(office_list: DataFrame) -> DataFrame:
    """Per fixed country code of the master list: how concentrated its offices are in one city.

    Offices are counted per (country, city) first, then summarised per
    country: offices, distinct named cities, the largest city's offices and
    its share of the country's offices. Offices without a city count in the
    total but name no city. A null code is its own group.
    """
    per_city = offices_per_city(office_list)
    named = F.col("city").isNotNull()
    return per_city.groupBy("country_code").agg(
        F.sum("n_offices").cast("long").alias("n_offices"),
        F.count(F.when(named, F.lit(1))).alias("n_cities"),
        F.max(F.when(named, F.col("n_offices"))).alias("max_city_offices"),
    ).select(
        "country_code",
        "n_offices",
        "n_cities",
        "max_city_offices",
        (F.col("max_city_offices") / F.col("n_offices")).alias("top_city_share"),
    )


def active_offices_by_country(office_list: DataFrame) -> DataFrame:
    """Master-list offices per fixed country code: active, inactive and other status."""
    status = F.col("estado")
    return office_list.groupBy(recode(F.col("pais_iso_3")).alias("country_code")).agg(
        F.count(F.when(status == "Activo", F.lit(1))).alias("n_active"),
        F.count(F.when(status == "Inactivo", F.lit(1))).alias("n_inactive"),
        F.count(F.when(status.isNull() | ~status.isin("Activo", "Inactivo"), F.lit(1))).alias("n_other"),
    )


# Columns compared between the master list and the extract, in report order.
RECONCILED_COLUMNS = ("sede_desc_castellano", "pais_iso_3", "pais_castellano", "estado", "sede_tipo")


def office_list_reconciliation(office_list: DataFrame, office_extract: DataFrame) -> DataFrame:
    """Offices only in the master list, only in the extract, or differing in compared columns.

    Both tables are stacked and aggregated once per office id: no join. The
    master list has one row per id, so an id's extract rows all equal the list
    row in a column exactly when, over those rows, the column has no null and
    its minimum and maximum both equal the list value (or, for a null list
    value, has no non-null value). Every aggregate combines map-side, so an
    office repeated on many extract rows collapses before the single shuffle.
    A null id never matches: its list and extract rows stay in separate groups.
    """
    from_list = F.col("_from_list")
    stacked = office_list.select(
        F.col("sede_id").alias("office_id"), F.lit(True).alias("_from_list"), *RECONCILED_COLUMNS
    ).unionByName(
        office_extract.select(F.col("sede_id").alias("office_id"), F.lit(False).alias("_from_list"), *RECONCILED_COLUMNS)
    )
    side = F.when(F.col("office_id").isNull(), from_list).alias("_null_side")
    per_column = []
    for c in RECONCILED_COLUMNS:
        per_column += [
            F.max(F.when(from_list, F.col(c))).alias(f"_list_{c}"),
            F.min(F.when(~from_list, F.col(c))).alias(f"_min_{c}"),
            F.max(F.when(~from_list, F.col(c))).alias(f"_max_{c}"),
            F.max(~from_list & F.col(c).isNull()).alias(f"_nulls_{c}"),
        ]
    per_id = stacked.groupBy("office_id", side).agg(
        F.max(from_list).alias("_in_list"), F.max(~from_list).alias("_in_extract"), *per_column
    )

    def differs(c: str) -> F.Column:
        listed, low, high = F.col(f"_list_{c}"), F.col(f"_min_{c}"), F.col(f"_max_{c}")
        same = F.when(listed.isNull(), high.isNull()).otherwise(~F.col(f"_nulls_{c}") & (low == listed) & (high == listed))
        return ~same

    changed_list = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in RECONCILED_COLUMNS]))
    empty = F.array().cast("array<string>")
    status = (
        F.when(~F.col("_in_extract"), F.lit("list_only"))
        .when(~F.col("_in_list"), F.lit("extract_only"))
        .when(F.size(changed_list) > 0, F.lit("changed"))
    )
    return per_id.select(
        "office_id",
        status.alias("status"),
        F.when(status == "changed", changed_list).otherwise(empty).alias("changed_columns"),
    ).where(F.col("status").isNotNull())


def country_code_conflicts(office_extract: DataFrame) -> DataFrame:
    """Codes with several names or regions, and names under several codes, with the variants."""
    rows = office_extract.select(
        fixed_code().alias("code"), F.col("pais_castellano").alias("name"), F.col("region_geografica").alias("region")
    )

    def conflicts(kind: str, key: str, other: str) -> DataFrame:
        pairs = rows.where(F.col(key).isNotNull() & F.col(other).isNotNull()).select(key, other).distinct()
        return (
            pairs.groupBy(key)
            .agg(F.count("*").alias("n_distinct"), F.sort_array(F.collect_list(other)).alias("variants"))
            .where(F.col("n_distinct") >= 2)
            .select(F.lit(kind).alias("kind"), F.col(key).alias("value"), "n_distinct", "variants")
        )

    return (
        conflicts("code_names", "code", "name")
        .unionByName(conflicts("code_regions", "code", "region"))
        .unionByName(conflicts("name_codes", "name", "code"))
    )


def section_directory(office_extract: DataFrame, section_extract: DataFrame) -> DataFrame:
    """Clean sections of known offices with each distinct version of the office's name and place.

    A hot office with a large share of the sections is handled by adaptive
    skew-join splitting rather than by one oversized task.
    """
    versions = office_extract.where(F.col("sede_id").isNotNull()).select(
        F.col("sede_id").alias("office_id"),
        F.col("sede_desc_castellano").alias("office_name"),
        F.col("ciudad_castellano").alias("city"),
        F.col("pais_castellano").alias("country_name"),
    ).distinct()
    clean = sections(section_extract).where(F.col("office_id").isNotNull())
    return (
        clean.join(versions, on="office_id", how="inner")
        .select("office_id", "section_name", "office_name", "city", "country_name")
        .orderBy(*[F.col(c).asc_nulls_last() for c in ("country_name", "office_id", "section_name", "office_name", "city")])
    )


def duplicate_office_rows(office_extract: DataFrame) -> DataFrame:
    """Office ids with several rows; versions are counted by grouping whole rows first."""
    versions = office_extract.groupBy(*office_extract.columns).agg(F.count("*").alias("_copies"))
    per_id = versions.groupBy(F.col("sede_id").alias("office_id")).agg(
        F.sum("_copies").cast("long").alias("n_rows"), F.count("*").alias("n_versions")
    )
    return per_id.where(F.col("n_rows") >= 2)


def duplicate_section_pairs(section_extract: DataFrame) -> DataFrame:
    """Pairs on several raw rows, with distinct heads and exact copies.

    Three grouping steps, each over the previous one's output: whole rows,
    then (pair, head), then pair. Every step is a plain partial aggregation,
    so no distinct-count expansion doubles the rows and a pair listed very
    often is pre-aggregated on every partition before it is shuffled.
    """
    versions = section_extract.groupBy(*section_extract.columns).agg(F.count("*").alias("_copies"))
    per_head = versions.groupBy("sede_id", "sede_desc_castellano", "titular").agg(
        F.sum("_copies").alias("_rows"), F.count("*").alias("_versions")
    )
    per_pair = per_head.groupBy(
        F.col("sede_id").alias("office_id"), F.col("sede_desc_castellano").alias("section_name")
    ).agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count("titular").alias("n_heads"),
        F.sum("_versions").alias("_versions"),
    )
    return per_pair.where(F.col("n_rows") >= 2).select(
        "office_id", "section_name", "n_rows", "n_heads", (F.col("n_rows") - F.col("_versions")).alias("n_exact_copies")
    )


def section_name_variants(section_extract: DataFrame) -> DataFrame:
    """Spellings of a section name that differ only in spacing or case.

    The most common spelling is the minimum of (-rows, spelling), so the
    choice is one aggregate, not a sort of each group.
    """
    spellings = (
        section_extract.where(F.col("sede_desc_castellano").isNotNull())
        .groupBy(F.col("sede_desc_castellano").alias("raw"))
        .agg(F.count("*").alias("n"))
        .withColumn("normal_name", normal_name(F.col("raw")))
    )
    per_form = spellings.groupBy("normal_name").agg(
        F.count("*").alias("n_variants"),
        F.sum("n").cast("long").alias("n_rows"),
        F.min(F.struct((-F.col("n")).alias("neg_rows"), F.col("raw").alias("raw"))).alias("_best"),
    )
    return per_form.where(F.col("n_variants") >= 2).select(
        "normal_name", "n_variants", "n_rows", F.col("_best.raw").alias("most_common")
    )


def sections_by_region(model: CleanModel) -> DataFrame:
    """Per region: office rows of clean countries, their clean sections and the mean per office."""
    country_regions = model.labelled_countries.select("country_code", "region_name").distinct()
    office_rows = model.offices.join(country_regions, on="country_code", how="inner")
    counted = office_rows.join(section_counts(model.sections), on="office_id", how="left")
    per_region = counted.groupBy("region_name").agg(
        F.count("*").alias("n_offices"),
        F.coalesce(F.sum("n_sections"), F.lit(0)).cast("long").alias("n_sections"),
    )
    return per_region.select(
        "region_name",
        "n_offices",
        "n_sections",
        round_half_away(F.col("n_sections") / F.col("n_offices"), 1).alias("avg_sections"),
    )


CONTACT_FIELDS = {"head": "titular", "email": "correo", "phone": "telefono", "hours": "horario"}


def _given(column: str) -> F.Column:
    """A contact value counts when it is not null and not blank after trimming spaces; never null."""
    return F.coalesce(F.length(F.trim(F.col(column))) > 0, F.lit(False))


def section_contact_completeness(office_extract: DataFrame, section_extract: DataFrame) -> DataFrame:
    """Per geographic region: named sections of its offices and how many give each contact field.

    A section is a distinct (office id, section name) pair with both set; it
    gives a field when any of its rows has that field non-blank. The flags are
    aggregated per pair before the join (a partial aggregation, so an office
    with a large share of all rows is spread over its many pairs), then each
    pair counts under every region its office is listed in.
    """
    named = section_extract.where(F.col("sede_id").isNotNull() & F.col("sede_desc_castellano").isNotNull())
    per_pair = named.groupBy(F.col("sede_id").alias("office_id"), "sede_desc_castellano").agg(
        *[F.max(_given(column).cast("int")).alias(f"_{field}") for field, column in CONTACT_FIELDS.items()]
    )
    office_regions = (
        office_extract.where(F.col("sede_id").isNotNull() & F.col("region_geografica").isNotNull())
        .select(F.col("sede_id").alias("office_id"), F.col("region_geografica").alias("region_name"))
        .distinct()
    )
    placed = per_pair.join(office_regions, on="office_id", how="inner")
    complete = F.least(*[F.col(f"_{field}") for field in CONTACT_FIELDS])
    per_region = placed.groupBy("region_name").agg(
        F.count("*").alias("n_sections"),
        *[F.sum(f"_{field}").cast("long").alias(f"n_with_{field}") for field in CONTACT_FIELDS],
        F.sum(complete).cast("long").alias("n_complete"),
    )
    return per_region.select(
        "region_name",
        "n_sections",
        *[f"n_with_{field}" for field in CONTACT_FIELDS],
        (F.col("n_complete") / F.col("n_sections")).alias("share_complete"),
    ).orderBy("region_name")


def office_status_conflicts(office_list: DataFrame, office_extract: DataFrame) -> DataFrame:
    """Extract rows whose status disagrees with the master list, per office and extract status.

    Statuses are compared null-safely, so a status missing on one side only
    is a conflict. The extract is counted per (office, status) before the
    join with the master list's unique ids, so an office repeated on many
    rows collapses in the partial aggregation.
    """
    per_status = (
        office_extract.where(F.col("sede_id").isNotNull())
        .groupBy(F.col("sede_id").alias("office_id"), F.col("estado").alias("extract_status"))
        .agg(F.count("*").alias("n_rows"))
    )
    listed = office_list.select(F.col("sede_id").alias("office_id"), F.col("estado").alias("list_status"))
    return (
        per_status.join(listed, on="office_id", how="inner")
        .where(~F.col("extract_status").eqNullSafe(F.col("list_status")))
        .select("office_id", "list_status", "extract_status", "n_rows")
    )


# Entry points over a folder of raw extracts.


def offices_without_sections_of(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return offices_without_sections(raw.office_extract, raw.section_extract)


def orphan_sections_of(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return orphan_sections(raw.office_extract, raw.section_extract)


def sections_per_office_of(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return sections_per_office(raw.office_extract, raw.section_extract)


def sections_per_office_histogram_of(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return sections_per_office_histogram(raw.office_extract, raw.section_extract)


def section_name_frequency_of(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return section_name_frequency(raw.office_extract, raw.section_extract)


def top_offices_by_sections_of(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return top_offices_by_sections(raw.office_extract, raw.section_extract, k)


def offices_by_type_and_status_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return offices_by_type_and_status(RawTables(spark, source_dir).office_list)


def offices_per_city_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return offices_per_city(RawTables(spark, source_dir).office_list)


def active_offices_by_country_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return active_offices_by_country(RawTables(spark, source_dir).office_list)


def office_list_reconciliation_of(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return office_list_reconciliation(raw.office_list, raw.office_extract)


def country_code_conflicts_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_code_conflicts(RawTables(spark, source_dir).office_extract)


def section_directory_of(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return section_directory(raw.office_extract, raw.section_extract)


def duplicate_office_rows_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_office_rows(RawTables(spark, source_dir).office_extract)


def duplicate_section_pairs_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_section_pairs(RawTables(spark, source_dir).section_extract)


def section_name_variants_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return section_name_variants(RawTables(spark, source_dir).section_extract)


def sections_by_region_of(spark: SparkSession, source_dir: str, year: int = 2022) -> DataFrame:
    return sections_by_region(CleanModel(RawTables(spark, source_dir), year))


def section_contact_completeness_of(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return section_contact_completeness(raw.office_extract, raw.section_extract)


def office_status_conflicts_of(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return office_status_conflicts(raw.office_list, raw.office_extract)


def city_concentration_by_country_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return city_concentration_by_country(RawTables(spark, source_dir).office_list)
