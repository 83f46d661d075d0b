"""Every report over the made-up fixture and a few made-up rows, with values worked out by hand."""

from __future__ import annotations

import pytest
from comparison import assert_same_rows
from fixture import SEP, indicator_rows, write_fixture

from missionscope import schemas
from missionscope.plans import audits, gdp_reports, link_reports, model, office_reports
from missionscope.sources.tables import RawTables

# Six clean links: A1 has one of Twitter and one of Facebook, A2 one of Twitter, A3 one without a
# platform, G1 one of Instagram and N1 one of Linkedin. The last piece of a cell never counts.
LINKS = {
    link_reports.link_quality_by_region_of: [
        ("NORTE", 5, 4, 7, 5, 2, 1),  # "@a" and "youtube.com/a" rejected, the link after Instagram lost
        ("ÁREA", 2, 2, 1, 1, 0, 1),
        ("SUR", 1, 0, 0, 0, 0, 0),
    ],
    link_reports.platform_counts_of: [
        ("", 1, 1, 1), ("Facebook", 1, 1, 1), ("Instagram", 1, 1, 1), ("Linkedin", 1, 1, 1), ("Twitter", 2, 2, 2),
    ],
    link_reports.platform_counts_by_region_of: [
        ("NORTE", "", 1, 1), ("NORTE", "Facebook", 1, 1), ("NORTE", "Instagram", 1, 1), ("NORTE", "Twitter", 2, 2),
        ("ÁREA", "Linkedin", 1, 1),
    ],
    link_reports.platform_counts_by_office_type_of: [
        (None, "", 1, 1), (None, "Facebook", 1, 1), (None, "Instagram", 1, 1), (None, "Linkedin", 1, 1), (None, "Twitter", 2, 2),
    ],
    link_reports.platform_share_by_country_of: [
        ("AAA", "", 1, 0.25), ("AAA", "Facebook", 1, 0.25), ("AAA", "Twitter", 2, 0.5),
        ("GBR", "Instagram", 1, 1.0), ("NNN", "Linkedin", 1, 1.0),
    ],
    link_reports.links_per_office_of: [
        ("A1", 2, 2, 2), ("A2", 1, 1, 1), ("A3", 1, 1, 1), ("A4", 0, 0, 0),
        ("B1", 0, 0, 0), ("G1", 1, 1, 1), ("M1", 0, 0, 0), ("N1", 1, 1, 1),
    ],
    link_reports.shared_link_urls_of: [],
    gdp_reports.links_by_income_group_of: [
        ("High income", 4, 3, 4, 0.75), ("Low income", 1, 0, 0, 0.0), (None, 3, 2, 2, 2 / 3),  # Gama, Nula and Muda
    ],
    gdp_reports.links_by_office_type_of: [(None, 8, 5, 6, 5 / 8)],
    gdp_reports.country_digital_presence_of: [
        ("BBB", "Beta", 50.0, 1, 0, 0.0), ("AAA", "Alfa", 100.0, 4, 4, 1.0), ("GBR", "Gama", 300.0, 1, 1, 1.0),
    ],
    gdp_reports.country_summary_with_links_of: [
        ("GBR", "Gama", 1, 1.0, 300.0, 1, 1), ("AAA", "Alfa", 4, 3.3, 100.0, 4, 3), ("BBB", "Beta", 1, 0.0, 50.0, 0, 0),
    ],
}

# Distinct sections: nine of A1, three spellings of one name in A2, one without a name in A3 and one of G1.
NAMED = [*(("A1", f"s{i}") for i in range(1, 10)), ("A2", "x"), ("A2", "x  "), ("A2", "X"), ("G1", 'a, "b"')]
SECTIONS = {
    office_reports.offices_without_sections_of: [
        ("A4", "Sede A4", "AAA"), ("B1", "Sede B1", "BBB"), ("M1", "Sede M1", "MMM"), ("N1", "Sede N1", "NNN"),
    ],
    office_reports.sections_per_office_of: [
        ("A1", "AAA", 9), ("A2", "AAA", 3), ("A3", "AAA", 1), ("A4", "AAA", 0),
        ("B1", "BBB", 0), ("G1", "GBR", 1), ("M1", "MMM", 0), ("N1", "NNN", 0),
    ],
    office_reports.sections_per_office_histogram_of: [(0, 4), (1, 2), (3, 1), (9, 1)],
    office_reports.section_name_frequency_of: [(name, 1, 1 / 8) for _, name in NAMED],
    office_reports.section_name_variants_of: [("x", 3, 3, "X")],
    office_reports.section_directory_of: [
        *((office, name, f"Sede {office}", None, "Gama" if office == "G1" else "Alfa") for office, name in NAMED),
        ("A3", None, "Sede A3", None, "Alfa"),
    ],
    office_reports.sections_by_region_of: [("NORTE", 5, 14, 2.8), ("ÁREA", 1, 0, 0.0)],
    office_reports.top_offices_by_sections_of: [
        (place, office, f"Sede {office}", n)
        for place, (office, n) in enumerate([("A1", 9), ("A2", 3), ("A3", 1), ("G1", 1), ("A4", 0), ("B1", 0), ("M1", 0), ("N1", 0)], 1)
    ],
    office_reports.duplicate_section_pairs_of: [("A1", "s1", 2, 1, 1)],
}

GDP = {
    model.lookup_indicator_year: [("AAA", 100.0), ("BBB", 50.0), ("GBR", 300.0), ("MMM", None), ("NNN", None)],
    gdp_reports.indicator_countries_only_of: [
        ("AAA", "Country AAA", "High income", 100.0), ("BBB", "Country BBB", "Low income", 50.0), ("GBR", "Country GBR", None, 300.0),
    ],
    gdp_reports.countries_without_gdp_of: [("MMM", "no_indicator_row", 1), ("NNN", "null_value", 1)],
    gdp_reports.country_gdp_rank_in_region_of: [
        ("NORTE", "GBR", "Gama", 300.0, 1, 2), ("NORTE", "AAA", "Alfa", 100.0, 2, 2), ("ÁREA", "BBB", "Beta", 50.0, 1, 1),
    ],
    gdp_reports.offices_by_income_group_of: [("High income", 1, 4, 100.0), ("Low income", 1, 1, 50.0), (None, 1, 1, 300.0)],
    gdp_reports.region_gdp_weighted_by_offices_of: [("NORTE", 5, 200.0, 140.0), ("ÁREA", 1, 50.0, 50.0)],  # 140 = (4 * 100 + 300) / 5
    gdp_reports.gdp_offices_correlation_of: [(3, -150 / (6 * 35000) ** 0.5, 0.0)],  # offices 4, 1, 1; GDP 100, 300, 50
    gdp_reports.gdp_box_stats_by_income_group_of: [
        ("High income", 1, *[100.0] * 5, []), ("Low income", 1, *[50.0] * 5, []), (None, 1, *[300.0] * 5, []),
    ],
    gdp_reports.gdp_by_sections_band_of: [(0, 1, *[50.0] * 3), (1, 1, *[300.0] * 3), (3, 1, *[100.0] * 3)],
}

AUDITS = {
    audits.validate_raw_inputs_of: [
        ("office_extract", "null_sede_id", 0), ("office_extract", "miscoded_country", 1), ("office_extract", "null_country_field", 0),
        ("office_extract", "repeated_row", 0), ("section_extract", "null_sede_id", 1), ("section_extract", "unknown_office", 1),
        ("section_extract", "repeated_row", 1), ("gdp_indicator", "duplicate_code", 0),
    ],
    audits.coverage_counts_of: [
        ("offices", 8), ("offices_in_countries", 6), ("offices_without_sections", 4), ("raw_sections", 17), ("clean_sections", 16),
        ("countries", 3), ("link_pieces_before_filter", 8), ("clean_links", 6), ("links_empty_label", 1),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


@pytest.mark.parametrize(("report", "expected"), (LINKS | SECTIONS | GDP | AUDITS).items(), ids=lambda v: getattr(v, "__name__", ""))
def test_report_over_the_fixture(spark, folder, report, expected):
    assert_same_rows(report(spark, folder).collect(), expected)


def test_link_pieces_keep_their_positions(spark, folder):
    got = model.link_pieces_of(spark, folder).where("office_id IN ('A2', 'B1', 'G1')")
    assert_same_rows(got.collect(), [
        ("A2", 1, "https://www.facebook.com/twitter", False, True), ("A2", 2, "@a", False, False), ("A2", 3, "", True, False),
        ("B1", 1, "https://twitter.com/b", True, False),
        ("G1", 1, "Instagram.com/g  ", False, True), ("G1", 2, "https://www.flickr.com/g", True, False),
    ])


def rows_of(spark, schema, *rows):
    """Rows from the named columns, the others null."""
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def listed(office, code="AAA", city="Norte", status="Activo", kind="Embajada"):
    return {"sede_id": office, "sede_desc_castellano": f"Sede {office}", "pais_iso_3": code, "ciudad_castellano": city, "estado": status, "sede_tipo": kind}


def test_reports_of_the_master_list(spark):
    offices = rows_of(
        spark, schemas.OFFICE_LIST,
        listed("1"), listed("2", status="Inactivo"), listed("3", status="Cerrada", kind=None), listed("4", city=None, status=None),
        listed("5", "GRB", "Sur"), listed("6", "GBR", "Sur", "Inactivo"),
    )
    assert_same_rows(office_reports.offices_by_type_and_status(offices).collect(), [
        ("Embajada", "Activo", 2), ("Embajada", "Inactivo", 2), (None, "Cerrada", 1), ("Embajada", None, 1),
    ])
    assert_same_rows(office_reports.offices_per_city(offices).collect(), [("AAA", "Norte", 3, 1), ("AAA", None, 1, 0), ("GBR", "Sur", 2, 1)])
    assert_same_rows(office_reports.active_offices_by_country(offices).collect(), [("AAA", 1, 1, 2), ("GBR", 1, 1, 0)])


def test_shared_and_inactive_links(spark):
    url, other = "https://twitter.com/a", "www.b.example"
    extract = rows_of(
        spark, schemas.OFFICE_EXTRACT,
        {"sede_id": "1", "redes_sociales": f"{url}{SEP}{url}{SEP}{other}{SEP}"}, {"sede_id": "2", "redes_sociales": f"{url}{SEP}"},
        {"sede_id": "3", "redes_sociales": other},
    )
    assert_same_rows(link_reports.shared_link_urls(extract).collect(), [(url, 2, ["1", "2"])])
    offices = rows_of(spark, schemas.OFFICE_LIST, *(listed(i, status=s) for i, s in (("1", "Inactivo"), ("2", "Activo"), ("3", "Inactivo"))))
    assert_same_rows(link_reports.inactive_offices_with_links(offices, extract).collect(), [("1", "Sede 1", 3, 2, 2)])


def test_repeated_offices_and_conflicting_codes(spark):
    def row(office, code, name, region="NORTE"):
        return {"sede_id": office, "pais_iso_3": code, "pais_castellano": name, "region_geografica": region}

    extract = rows_of(spark, schemas.OFFICE_EXTRACT, row("1", "AAA", "Alfa"), row("1", "AAA", "Alfa"), row("1", "AAA", "Alfa", "SUR"), row("2", "BBB", "Alfa"))
    assert_same_rows(office_reports.duplicate_office_rows(extract).collect(), [("1", 3, 2)])
    found = {(r["value"], tuple(r["variants"])) for r in office_reports.country_code_conflicts(extract).collect()}
    assert found == {("AAA", ("NORTE", "SUR")), ("Alfa", ("AAA", "BBB"))}


def test_countries_without_offices_are_real_ones(spark, folder):
    indicator = spark.createDataFrame(indicator_rows({"AAA": 1.0, "CCC": 5.0, "DDD": None, "EEE": 9.0, "XXX": 7.0}), schemas.GDP_INDICATOR)
    meta = spark.createDataFrame([(code, region, None, None, code) for code, region in
                                  (("AAA", "North"), ("CCC", "North"), ("DDD", "North"), ("EEE", "North"), ("XXX", None))], schemas.COUNTRY_META)
    got = gdp_reports.countries_without_offices(indicator, meta, RawTables(spark, folder).office_extract).collect()
    assert_same_rows(got, [("EEE", "Country EEE", 9.0), ("CCC", "Country CCC", 5.0), ("DDD", "Country DDD", None)], ordered=True)


def test_reports_over_several_years(spark, tmp_path):
    source = write_fixture(spark, str(tmp_path))
    before, place = {"AAA": 80.0, "GBR": 0.0}, 4 + list(schemas.YEARS).index(2021)
    rows = [(*row[:place], before.get(row[1]), *row[place + 1 :]) for row in indicator_rows()]
    spark.createDataFrame(rows, schemas.GDP_INDICATOR).write.mode("overwrite").parquet(f"{source}/gdp_indicator.parquet")
    assert_same_rows(gdp_reports.gdp_growth_office_countries_of(spark, source).collect(), [
        ("AAA", 100.0, 80.0, 0.25), ("BBB", 50.0, None, None), ("GBR", 300.0, 0.0, None),
    ])
    assert_same_rows(gdp_reports.gdp_series_for_office_countries_of(spark, source).collect(), [
        ("AAA", 2021, 80.0), ("AAA", 2022, 100.0), ("BBB", 2022, 50.0), ("GBR", 2021, 0.0), ("GBR", 2022, 300.0),
    ])
    assert_same_rows(gdp_reports.region_gdp_trend_of(spark, source).collect(), [
        ("NORTE", 2021, 2, 40.0, 0.0, 80.0), ("NORTE", 2022, 2, 200.0, 100.0, 300.0), ("ÁREA", 2022, 1, 50.0, 50.0, 50.0),
    ])
