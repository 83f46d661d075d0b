"""The cleaning and reporting rules on a small made-up fixture, worked out by hand."""

from __future__ import annotations

import pytest
from fixture import GDP_2022, indicator_rows, office_rows, write_fixture
from pyspark.sql import functions as F

from missionscope import schemas
from missionscope.functions.text import round_half_away
from missionscope.operators.stats import average_ranks, box_stats
from missionscope.plans import gdp_reports, link_reports, model, office_reports, reports


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_regions_in_byte_order(spark, folder):
    assert sorted(rows(model.build_regions(spark, folder))) == [(1, "NORTE"), (2, "SUR"), (3, "ÁREA")]


def test_countries_fix_code_and_drop_incomplete(spark, folder):
    got = sorted(rows(model.build_countries(spark, folder)))
    assert got == [("AAA", "Alfa", 1, 100.0), ("BBB", "Beta", 3, 50.0), ("GBR", "Gama", 1, 300.0)]


def test_offices_keep_everything(spark, folder):
    got = rows(model.build_offices(spark, folder))
    assert len(got) == 8
    assert ("G1", "Sede G1", "GBR") in got


def test_sections_exact_dedup(spark, folder):
    got = rows(model.build_sections(spark, folder))
    assert len(got) == 16
    assert {("A2", "x"), ("A2", "x  "), ("A2", "X"), ("A3", None), (None, "y"), ("ZZ", "y")} <= set(got)


def test_social_links_terminator_and_prefixes(spark, folder):
    got = sorted(rows(model.build_social_links(spark, folder)))
    assert got == [
        ("A1", "https://twitter.com/a"),
        ("A1", "www.facebook.com/a"),
        ("A2", "https://www.facebook.com/twitter"),
        ("A3", "https://site.example/a"),
        ("G1", "Instagram.com/g  "),
        ("N1", "linkedin.com/in/n"),
    ]


def test_country_summary_rounds_ties_up_and_counts_empty_offices(spark, folder):
    got = rows(reports.report_country_summary(spark, folder))
    assert got == [
        ("AAA", "Alfa", 4, 3.3, 100.0),
        ("BBB", "Beta", 1, 0.0, 50.0),
        ("GBR", "Gama", 1, 1.0, 300.0),
    ]


def test_region_summary(spark, folder):
    assert rows(reports.report_region_summary(spark, folder)) == [("NORTE", 2, 200.0), ("ÁREA", 1, 50.0)]


def test_platform_variety_counts_empty_label(spark, folder):
    assert rows(reports.report_platform_variety(spark, folder)) == [("Alfa", 3), ("Gama", 1), ("Nula", 1)]


def test_social_directory_first_rule_wins_and_sorts(spark, folder):
    got = [(c, o, p) for c, o, p, _ in rows(reports.report_social_directory(spark, folder))]
    assert got == [
        ("Alfa", "A1", "Facebook"),
        ("Alfa", "A1", "Twitter"),
        ("Alfa", "A2", "Twitter"),
        ("Alfa", "A3", ""),
        ("Gama", "G1", "Instagram"),
        ("Nula", "N1", "Linkedin"),
    ]


def test_repeated_office_row_squares_its_links(spark, tmp_path):
    repeated = [r for r in office_rows() if r[0] == "A1"]
    folder = write_fixture(spark, str(tmp_path), extra_offices=repeated)
    got = [r for r in rows(reports.report_social_directory(spark, folder)) if r[1] == "A1"]
    assert len(got) == 2 * 2 * 2


def test_charts(spark, folder):
    assert rows(reports.chart_offices_by_region(spark, folder)) == [("NORTE", 5), ("ÁREA", 1)]
    assert rows(reports.chart_gdp_box_stats(spark, folder)) == [
        ("ÁREA", 50.0, 50.0, 50.0, 50.0, 50.0, []),
        ("NORTE", 150.0, 200.0, 250.0, 100.0, 300.0, []),
    ]
    assert rows(reports.chart_gdp_vs_offices(spark, folder)) == [
        ("BBB", "Beta", 50.0, 1),
        ("AAA", "Alfa", 100.0, 4),
        ("GBR", "Gama", 300.0, 1),
    ]


def test_box_stats_whiskers_and_outliers(spark):
    values = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4, 100)], "g string, v double")
    got = rows(box_stats(values, ["g"], "v"))
    assert got == [("g", 5, 2.0, 3.0, 4.0, 1.0, 4.0, [100.0])]


def test_average_ranks_share_ties_and_keep_null(spark):
    values = [3.0, 1.0, 3.0, 2.0, 3.0, 1.0, 5.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)] + [(99, None)], "id int, v double")
    got = dict(rows(average_ranks(df, "v", "r").select("id", "r")))

    def plain_rank(v):
        smaller = sum(1 for x in values if x < v)
        tied = sum(1 for x in values if x == v)
        return smaller + (tied + 1) / 2

    assert got == {**{i: plain_rank(v) for i, v in enumerate(values)}, 99: None}


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(3.25, 1), (-3.25, 1), (1.005, 2), (0.285, 2)], "x double, d int")
    got = [
        r[0]
        for r in df.select(
            F.when(F.col("d") == 1, round_half_away(F.col("x"), 1)).otherwise(round_half_away(F.col("x"), 2))
        ).collect()
    ]
    assert got == [3.3, -3.3, 1.0, 0.28]


def test_duplicate_indicator_code_fails(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path))
    # Made-up indicator rows: the same code twice.
    twice = indicator_rows(GDP_2022) + indicator_rows({"AAA": 1.0})
    spark.createDataFrame(twice, schemas.GDP_INDICATOR).write.mode("overwrite").parquet(f"{folder}/gdp_indicator.parquet")
    for query in (model.build_countries, model.lookup_indicator_year, reports.report_country_summary):
        with pytest.raises(Exception, match="occurs more than once"):
            query(spark, folder).collect()


def test_link_audits(spark, folder):
    assert sorted(rows(link_reports.rejected_links_of(spark, folder))) == [
        ("A2", "@a", "handle"),
        ("A3", "youtube.com/a", "unknown_prefix"),
    ]
    assert sorted(rows(link_reports.unterminated_link_cells_of(spark, folder))) == [
        ("B1", "https://twitter.com/b", 0),
        ("G1", "https://www.flickr.com/g", 1),
    ]
    assert sorted(rows(link_reports.offices_without_links_of(spark, folder))) == [
        ("A4", "no_cell"),
        ("B1", "only_last_piece"),
        ("M1", "no_cell"),
    ]


def test_orphan_sections(spark, folder):
    assert sorted(rows(office_reports.orphan_sections_of(spark, folder)), key=repr) == sorted(
        [(None, "y", "null_office"), ("ZZ", "y", "unknown_office")], key=repr
    )


def test_section_contact_completeness(spark):
    # Made-up offices and section contacts for the test.
    def office(office_id, region):
        row = dict.fromkeys(schemas.OFFICE_EXTRACT.fieldNames())
        row.update(sede_id=office_id, region_geografica=region)
        return tuple(row.values())

    def section(office_id, name, head, email, phone, hours):
        row = dict.fromkeys(schemas.SECTION_EXTRACT.fieldNames())
        row.update(sede_id=office_id, sede_desc_castellano=name, titular=head, correo=email, telefono=phone, horario=hours)
        return tuple(row.values())

    offices_df = spark.createDataFrame(
        [office("A", "NORTE"), office("A", "NORTE"), office("B", "SUR"), office("B", "NORTE"), office("C", None)],
        schemas.OFFICE_EXTRACT,
    )
    sections_df = spark.createDataFrame(
        [
            section("A", "Consular", "Ana", "a@x", "1", "9-13"),  # complete
            section("A", "Consular", "Ana", "a@x", "1", "9-13"),  # repeated row: still one section
            section("A", "Prensa", "  ", None, "2", ""),  # blank head and hours do not count
            section("A", "Prensa", None, "p@x", None, None),  # a second row adds the e-mail
            section("B", "Comercial", "Bea", "b@x", "3", "10-14"),  # complete, office in two regions
            section("B", None, "Bea", "b@x", "3", "10-14"),  # no name: not a section
            section(None, "Consular", "X", "x@x", "4", "8-12"),  # no office
            section("C", "Cultura", "Cy", "c@x", "5", "9-17"),  # office without a region
            section("Z", "Cultura", "Zo", "z@x", "6", "9-17"),  # unknown office
        ],
        schemas.SECTION_EXTRACT,
    )
    got = rows(office_reports.section_contact_completeness(offices_df, sections_df))
    assert got == [
        ("NORTE", 3, 2, 3, 3, 2, 2 / 3),
        ("SUR", 1, 1, 1, 1, 1, 1.0),
    ]


def test_office_list_reconciliation_rules(spark):
    # Made-up master list and extract rows for the test.
    def row(schema, office_id, name, code="AAA", country="Alfa", status="Activo", kind="Embajada"):
        values = dict.fromkeys(schema.fieldNames())
        values.update(
            sede_id=office_id, sede_desc_castellano=name, pais_iso_3=code, pais_castellano=country, estado=status, sede_tipo=kind
        )
        return tuple(values.values())

    listed = spark.createDataFrame(
        [
            row(schemas.OFFICE_LIST, "SAME", "Sede"),
            row(schemas.OFFICE_LIST, "TWO", "Sede"),
            row(schemas.OFFICE_LIST, "NULLS", None, status=None),
            row(schemas.OFFICE_LIST, "GAIN", None),
            row(schemas.OFFICE_LIST, "LOST", "Sede", kind="Consulado"),
            row(schemas.OFFICE_LIST, "LISTED", "Sede"),
            row(schemas.OFFICE_LIST, None, "Sin id"),
        ],
        schemas.OFFICE_LIST,
    )
    extracted = spark.createDataFrame(
        [
            row(schemas.OFFICE_EXTRACT, "SAME", "Sede"),
            row(schemas.OFFICE_EXTRACT, "SAME", "Sede"),  # repeated and equal: not reported
            row(schemas.OFFICE_EXTRACT, "TWO", "Sede"),
            row(schemas.OFFICE_EXTRACT, "TWO", "Sede", code="BBB", status="Inactivo"),  # one version differs
            row(schemas.OFFICE_EXTRACT, "NULLS", None, status=None),  # null equals null
            row(schemas.OFFICE_EXTRACT, "GAIN", "Sede"),  # value where the list has null
            row(schemas.OFFICE_EXTRACT, "LOST", "Sede", kind=None),  # null where the list has a value
            row(schemas.OFFICE_EXTRACT, "EXTRA", "Sede"),
            row(schemas.OFFICE_EXTRACT, None, "Sin id"),  # a null id matches nothing
        ],
        schemas.OFFICE_EXTRACT,
    )
    got = sorted(
        rows(office_reports.office_list_reconciliation(listed, extracted)), key=lambda r: (r[0] is None, r[0] or "", r[1])
    )
    assert got == [
        ("EXTRA", "extract_only", []),
        ("GAIN", "changed", ["sede_desc_castellano"]),
        ("LISTED", "list_only", []),
        ("LOST", "changed", ["sede_tipo"]),
        ("TWO", "changed", ["pais_iso_3", "estado"]),
        (None, "extract_only", []),
        (None, "list_only", []),
    ]


def test_office_presence_by_gdp_quintile_ties_and_exclusions(spark):
    # Made-up indicator, metadata and office codes for the test.
    gdp = {"AAA": 10.0, "BBB": 10.0, "CCC": 20.0, "DDD": 30.0, "GBR": 40.0, "FFF": 50.0, "HHH": None, "WLD": 99.0}
    indicator = spark.createDataFrame(indicator_rows(gdp), schemas.GDP_INDICATOR)
    meta = spark.createDataFrame(
        [(code, None if code == "WLD" else "Somewhere", "High income", None, f"Country {code}") for code in gdp],
        schemas.COUNTRY_META,
    )

    def office(code):
        row = dict.fromkeys(schemas.OFFICE_EXTRACT.fieldNames())
        row.update(sede_id=f"O{code}", pais_iso_3=code)
        return tuple(row.values())

    codes = ["BBB", "BBB", "GRB", "GRB", "GRB", "WLD", "ZZZ", None]
    offices_df = spark.createDataFrame([office(c) for c in codes], schemas.OFFICE_EXTRACT)
    got = rows(gdp_reports.office_presence_by_gdp_quintile(indicator, meta, offices_df))
    # Six real countries with a value, ordered by GDP and then code: AAA and BBB share quintile 1.
    assert got == [
        (1, 2, 10.0, 10.0, 1, 2, 0.5),
        (2, 1, 20.0, 20.0, 0, 0, 0.0),
        (3, 1, 30.0, 30.0, 0, 0, 0.0),
        (4, 1, 40.0, 40.0, 1, 3, 1.0),
        (5, 1, 50.0, 50.0, 0, 0, 0.0),
    ]


def test_city_concentration_by_country(spark):
    # Made-up master-list rows for the test.
    def listed(office_id, code, city):
        row = dict.fromkeys(schemas.OFFICE_LIST.fieldNames())
        row.update(sede_id=office_id, pais_iso_3=code, ciudad_castellano=city)
        return tuple(row.values())

    office_list = spark.createDataFrame(
        [
            listed("1", "AAA", "Uno"),
            listed("2", "AAA", "Uno"),
            listed("3", "AAA", "Dos"),
            listed("4", "AAA", None),  # counts as an office, names no city
            listed("5", "GRB", "Londres"),
            listed("6", "GBR", "Edimburgo"),  # same country once the code is fixed
            listed("7", None, "Nada"),
            listed("8", "CCC", None),
        ],
        schemas.OFFICE_LIST,
    )
    got = sorted(rows(office_reports.city_concentration_by_country(office_list)), key=repr)
    assert got == sorted(
        [
            ("AAA", 4, 2, 2, 0.5),
            ("GBR", 2, 2, 1, 0.5),
            (None, 1, 1, 1, 1.0),
            ("CCC", 1, 0, None, None),
        ],
        key=repr,
    )


def test_gdp_series_coverage_counts_gaps(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path))
    # Made-up histories: AAA has three years with a value, BBB only 2022, GBR every year.
    history = {"AAA": {2000: 1.0, 2002: 2.0, 2022: 100.0}, "BBB": {2022: 50.0}, "GBR": {y: 300.0 for y in schemas.YEARS}}
    indicator = [
        (f"Country {code}", code, "GDP per capita (current US$)", "NY.GDP.PCAP.CD", *[values.get(y) for y in schemas.YEARS])
        for code, values in history.items()
    ]
    spark.createDataFrame(indicator, schemas.GDP_INDICATOR).write.mode("overwrite").parquet(f"{folder}/gdp_indicator.parquet")
    got = rows(gdp_reports.gdp_series_coverage_of(spark, folder))
    assert got == [
        ("AAA", 2000, 2022, 3, 20),
        ("BBB", 2022, 2022, 1, 0),
        ("GBR", schemas.FIRST_YEAR, schemas.LAST_YEAR, len(schemas.YEARS), 0),
    ]


def test_office_status_conflicts(spark):
    # Made-up statuses for the test.
    def with_status(schema, office_id, status):
        row = dict.fromkeys(schema.fieldNames())
        row.update(sede_id=office_id, estado=status)
        return tuple(row.values())

    office_list = spark.createDataFrame(
        [with_status(schemas.OFFICE_LIST, i, s) for i, s in [("A", "Activo"), ("B", "Activo"), ("C", None), ("D", None)]],
        schemas.OFFICE_LIST,
    )
    extract = spark.createDataFrame(
        [
            with_status(schemas.OFFICE_EXTRACT, i, s)
            for i, s in [
                ("A", "Activo"),
                ("A", "Activo"),  # agrees twice
                ("B", "Inactivo"),
                ("B", "Inactivo"),
                ("B", None),  # missing on one side only
                ("B", "Activo"),
                ("C", "Activo"),  # a value where the list has none
                ("D", None),  # null equals null
                ("E", "Inactivo"),  # not in the master list
            ]
        ],
        schemas.OFFICE_EXTRACT,
    )
    got = sorted(rows(office_reports.office_status_conflicts(office_list, extract)), key=repr)
    assert got == sorted(
        [("B", "Activo", "Inactivo", 2), ("B", "Activo", None, 1), ("C", None, "Activo", 1)], key=repr
    )
