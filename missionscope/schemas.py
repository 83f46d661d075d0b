"""Declared schemas of the raw extracts, the clean model and the reports."""

from __future__ import annotations

from pyspark.sql import types as T

FIRST_YEAR = 1960
LAST_YEAR = 2023
YEARS = tuple(range(FIRST_YEAR, LAST_YEAR + 1))


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


OFFICE_EXTRACT = _text(
    "sede_id",
    "sede_desc_castellano",
    "sede_desc_ingles",
    "pais_iso_2",
    "pais_iso_3",
    "pais_castellano",
    "pais_ingles",
    "region_geografica",
    "ciudad_castellano",
    "ciudad_ingles",
    "estado",
    "sede_tipo",
    "direccion",
    "telefono",
    "redes_sociales",
)

# Earlier exports of the offices; a row's links and labels are those of its date.
OFFICE_SNAPSHOTS = T.StructType(
    [
        T.StructField("sede_id", T.StringType(), True),
        T.StructField("extract_date", T.DateType(), True),
        *_text(
            "sede_desc_castellano",
            "pais_iso_3",
            "pais_castellano",
            "region_geografica",
            "estado",
            "sede_tipo",
            "redes_sociales",
        ).fields,
    ]
)

OFFICE_LIST = _text(
    "sede_id",
    "sede_desc_castellano",
    "sede_desc_ingles",
    "pais_iso_2",
    "pais_iso_3",
    "pais_castellano",
    "pais_ingles",
    "ciudad_castellano",
    "ciudad_ingles",
    "estado",
    "sede_tipo",
)

SECTION_EXTRACT = _text(
    "sede_id",
    "sede_desc_castellano",
    "titular",
    "correo",
    "telefono",
    "horario",
    "observaciones",
)

GDP_INDICATOR = T.StructType(
    [
        T.StructField("country_name", T.StringType(), True),
        T.StructField("country_code", T.StringType(), True),
        T.StructField("indicator_name", T.StringType(), True),
        T.StructField("indicator_code", T.StringType(), True),
    ]
    + [T.StructField(f"y{y}", T.DoubleType(), True) for y in YEARS]
)

COUNTRY_META = _text("country_code", "region", "income_group", "special_notes", "table_name")

# Clean model.
REGIONS = T.StructType(
    [T.StructField("region_id", T.LongType(), True), T.StructField("region_name", T.StringType(), True)]
)
COUNTRIES = T.StructType(
    [
        T.StructField("country_code", T.StringType(), True),
        T.StructField("country_name", T.StringType(), True),
        T.StructField("region_id", T.LongType(), True),
        T.StructField("gdp", T.DoubleType(), True),
    ]
)
OFFICES = _text("office_id", "office_name", "country_code")
SECTIONS = _text("office_id", "section_name")
SOCIAL_LINKS = _text("office_id", "url")
COUNTRY_PARTS = T.StructType(
    [
        T.StructField("country_code", T.StringType(), True),
        T.StructField("n_offices", T.LongType(), True),
        T.StructField("n_sections", T.LongType(), True),
    ]
)
COUNTRY_SUMMARY = T.StructType(
    [
        *_text("country_code", "country_name").fields,
        T.StructField("n_offices", T.LongType(), True),
        T.StructField("avg_sections", T.DoubleType(), True),
        T.StructField("gdp", T.DoubleType(), True),
    ]
)
CURRENT_OFFICES = T.StructType(
    [
        *_text("office_id", "office_name", "country_code", "status", "office_type").fields,
        T.StructField("last_seen", T.DateType(), True),
    ]
)

RAW_TABLES = {
    "office_extract": OFFICE_EXTRACT,
    "office_snapshots": OFFICE_SNAPSHOTS,
    "office_list": OFFICE_LIST,
    "section_extract": SECTION_EXTRACT,
    "gdp_indicator": GDP_INDICATOR,
    "country_meta": COUNTRY_META,
}
