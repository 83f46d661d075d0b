"""Sorted outputs arrive in their stated order when collected (row equality is checked elsewhere)."""

from __future__ import annotations

import pytest
from comparison import data_dir

from missionscope.plans import gdp_reports, link_reports, office_reports, reports

# Sort keys per query as (column, descending); nulls sort last in every key.
ORDERS = {
    "report_country_summary": (reports.report_country_summary, [("n_offices", True), ("country_name", False)]),
    "report_region_summary": (reports.report_region_summary, [("avg_gdp", True), ("region_name", False)]),
    "report_platform_variety": (reports.report_platform_variety, [("country_name", False)]),
    "report_social_directory": (
        reports.report_social_directory,
        [("country_name", False), ("office_id", False), ("platform", False), ("url", False)],
    ),
    "chart_offices_by_region": (reports.chart_offices_by_region, [("n_offices", True), ("region_name", False)]),
    "chart_gdp_box_stats": (reports.chart_gdp_box_stats, [("median", False), ("region_name", False)]),
    "chart_gdp_vs_offices": (reports.chart_gdp_vs_offices, [("gdp", False), ("country_name", False)]),
    "gdp_box_stats_by_income_group": (
        gdp_reports.gdp_box_stats_by_income_group_of,
        [("median", False), ("income_group", False)],
    ),
    "countries_without_offices": (gdp_reports.countries_without_offices_of, [("gdp", True), ("country_code", False)]),
    "section_directory": (
        office_reports.section_directory_of,
        [("country_name", False), ("office_id", False), ("section_name", False)],
    ),
    "office_presence_by_gdp_quintile": (gdp_reports.office_presence_by_gdp_quintile_of, [("gdp_quintile", False)]),
    "section_contact_completeness": (office_reports.section_contact_completeness_of, [("region_name", False)]),
    "inactive_offices_with_links": (
        link_reports.inactive_offices_with_links_of,
        [("n_links", True), ("office_id", False)],
    ),
    "gdp_series_coverage": (gdp_reports.gdp_series_coverage_of, [("country_code", False)]),
    "gdp_by_sections_band": (gdp_reports.gdp_by_sections_band_of, [("sections_band", False)]),
}


def _compare(a, b, descending: bool) -> int:
    """-1, 0 or 1 for how ``a`` sorts against ``b``; null last either way."""
    if a is None or b is None:
        return (a is None) - (b is None)
    if a == b:
        return 0
    smaller = a < b
    return (1 if smaller else -1) if descending else (-1 if smaller else 1)


def first_disorder(rows, keys):
    for i in range(1, len(rows)):
        for column, descending in keys:
            c = _compare(rows[i - 1][column], rows[i][column], descending)
            if c < 0:
                break
            if c > 0:
                return i
    return None


@pytest.mark.parametrize("dataset", ("sf0.01", "odd"))
@pytest.mark.parametrize("name", sorted(ORDERS))
def test_collected_order(spark, name, dataset):
    query, keys = ORDERS[name]
    rows = query(spark, data_dir(dataset)).collect()
    assert rows, "an empty result says nothing about order"
    bad = first_disorder(rows, keys)
    assert bad is None, f"rows {bad - 1} and {bad} out of order: {rows[bad - 1]} then {rows[bad]}"


def test_checker_catches_disorder():
    keys = [("n", True), ("name", False)]
    assert first_disorder([{"n": 3, "name": "b"}, {"n": 3, "name": "c"}, {"n": 1, "name": None}], keys) is None
    assert first_disorder([{"n": 3, "name": "c"}, {"n": 3, "name": "b"}], keys) == 1
    assert first_disorder([{"n": None, "name": "a"}, {"n": 1, "name": "a"}], keys) == 1
    assert first_disorder([{"n": 1, "name": "Ñ"}, {"n": 1, "name": "Z"}], keys) == 1
