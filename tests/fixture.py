"""A small hand-made set of raw extracts covering the cleaning rules' edge cases.

All names, codes and links are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from missionscope import schemas

SEP = "  //  "

# (sede_id, pais_iso_3, pais_castellano, region_geografica, redes_sociales)
OFFICES = [
    ("A1", "AAA", "Alfa", "NORTE", f"https://twitter.com/a{SEP}www.facebook.com/a{SEP}"),
    ("A2", "AAA", "Alfa", "NORTE", f"https://www.facebook.com/twitter{SEP}@a{SEP}"),
    ("A3", "AAA", "Alfa", "NORTE", f"https://site.example/a{SEP}youtube.com/a{SEP}"),
    ("A4", "AAA", "Alfa", "NORTE", None),
    ("G1", "GRB", "Gama", "NORTE", f"Instagram.com/g  {SEP}https://www.flickr.com/g"),
    ("B1", "BBB", "Beta", "ÁREA", "https://twitter.com/b"),
    ("N1", "NNN", "Nula", "ÁREA", f"linkedin.com/in/n{SEP}"),
    ("M1", "MMM", "Muda", "SUR", None),
]

# (sede_id, sede_desc_castellano): A1 has nine sections and one repeat, so
# Alfa's four offices hold 9 + 3 + 1 + 0 = 13 sections, a mean of 3.25.
SECTIONS = (
    [("A1", f"s{i}") for i in range(1, 10)]
    + [("A1", "s1"), ("A2", "x"), ("A2", "x  "), ("A2", "X"), ("A3", None), ("G1", 'a, "b"'), (None, "y"), ("ZZ", "y")]
)

# country_code -> 2022 value; NNN has a row without a value, MMM has no row.
GDP_2022 = {"AAA": 100.0, "GBR": 300.0, "BBB": 50.0, "NNN": None, "XXX": 7.0}


def office_rows():
    rows = []
    for sede_id, code, country, region, links in OFFICES:
        values = {f.name: None for f in schemas.OFFICE_EXTRACT.fields}
        values.update(
            sede_id=sede_id,
            sede_desc_castellano=f"Sede {sede_id}",
            pais_iso_3=code,
            pais_castellano=country,
            region_geografica=region,
            estado="Activo",
            redes_sociales=links,
        )
        rows.append(tuple(values[f.name] for f in schemas.OFFICE_EXTRACT.fields))
    return rows


def section_rows():
    return [(sede_id, name, "Titular", None, None, None, None) for sede_id, name in SECTIONS]


def indicator_rows(gdp=GDP_2022):
    rows = []
    for code, value in gdp.items():
        years = [value if y == 2022 else None for y in schemas.YEARS]
        rows.append((f"Country {code}", code, "GDP per capita (current US$)", "NY.GDP.PCAP.CD", *years))
    return rows


def write_fixture(spark: SparkSession, folder: str, gdp=GDP_2022, extra_offices=()) -> str:
    """Write the fixture tables as Parquet under ``folder`` and return it."""
    tables = {
        "office_extract": (office_rows() + list(extra_offices), schemas.OFFICE_EXTRACT),
        "section_extract": (section_rows(), schemas.SECTION_EXTRACT),
        "gdp_indicator": (indicator_rows(gdp), schemas.GDP_INDICATOR),
        "office_list": ([], schemas.OFFICE_LIST),
        "country_meta": (
            [("AAA", "North", "High income", None, "Alfa"), ("GBR", "North", None, None, "Gama"),
             ("BBB", "Area", "Low income", None, "Beta"), ("XXX", None, None, None, "Aggregate")],
            schemas.COUNTRY_META,
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
