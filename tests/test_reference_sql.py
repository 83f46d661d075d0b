"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest
from comparison import assert_same_rows, data_dir, duck_for

from missionscope.plans import audits, exports, gdp_reports, history, link_reports, model, office_reports, overviews, reports
from missionscope.plans.reference_sql import names, reference_sql
from missionscope.streaming import incremental, missed_exports

QUERIES = {
    "build_regions": model.build_regions,
    "build_countries": model.build_countries,
    "build_offices": model.build_offices,
    "build_sections": model.build_sections,
    "build_social_links": model.build_social_links,
    "link_pieces": model.link_pieces_of,
    "lookup_indicator_year": model.lookup_indicator_year,
    "report_country_summary": reports.report_country_summary,
    "report_region_summary": reports.report_region_summary,
    "report_social_directory": reports.report_social_directory,
    "report_platform_variety": reports.report_platform_variety,
    "chart_offices_by_region": reports.chart_offices_by_region,
    "chart_gdp_box_stats": reports.chart_gdp_box_stats,
    "chart_gdp_vs_offices": reports.chart_gdp_vs_offices,
    "rejected_links": link_reports.rejected_links_of,
    "unterminated_link_cells": link_reports.unterminated_link_cells_of,
    "link_quality_by_region": link_reports.link_quality_by_region_of,
    "platform_counts": link_reports.platform_counts_of,
    "platform_counts_by_region": link_reports.platform_counts_by_region_of,
    "platform_share_by_country": link_reports.platform_share_by_country_of,
    "links_per_office": link_reports.links_per_office_of,
    "offices_without_links": link_reports.offices_without_links_of,
    "shared_link_urls": link_reports.shared_link_urls_of,
    "offices_without_sections": office_reports.offices_without_sections_of,
    "orphan_sections": office_reports.orphan_sections_of,
    "sections_per_office": office_reports.sections_per_office_of,
    "sections_per_office_histogram": office_reports.sections_per_office_histogram_of,
    "section_name_frequency": office_reports.section_name_frequency_of,
    "top_offices_by_sections": office_reports.top_offices_by_sections_of,
    "offices_by_type_and_status": office_reports.offices_by_type_and_status_of,
    "offices_per_city": office_reports.offices_per_city_of,
    "active_offices_by_country": office_reports.active_offices_by_country_of,
    "office_list_reconciliation": office_reports.office_list_reconciliation_of,
    "country_code_conflicts": office_reports.country_code_conflicts_of,
    "section_directory": office_reports.section_directory_of,
    "duplicate_office_rows": office_reports.duplicate_office_rows_of,
    "duplicate_section_pairs": office_reports.duplicate_section_pairs_of,
    "section_name_variants": office_reports.section_name_variants_of,
    "sections_by_region": office_reports.sections_by_region_of,
    "indicator_countries_only": gdp_reports.indicator_countries_only_of,
    "countries_without_offices": gdp_reports.countries_without_offices_of,
    "countries_without_gdp": gdp_reports.countries_without_gdp_of,
    "gdp_series_for_office_countries": gdp_reports.gdp_series_for_office_countries_of,
    "gdp_growth_office_countries": gdp_reports.gdp_growth_office_countries_of,
    "country_gdp_rank_in_region": gdp_reports.country_gdp_rank_in_region_of,
    "offices_by_income_group": gdp_reports.offices_by_income_group_of,
    "region_gdp_weighted_by_offices": gdp_reports.region_gdp_weighted_by_offices_of,
    "gdp_offices_correlation": gdp_reports.gdp_offices_correlation_of,
    "region_gdp_trend": gdp_reports.region_gdp_trend_of,
    "gdp_box_stats_by_income_group": gdp_reports.gdp_box_stats_by_income_group_of,
    "country_summary_with_links": gdp_reports.country_summary_with_links_of,
    "links_by_income_group": gdp_reports.links_by_income_group_of,
    "country_digital_presence": gdp_reports.country_digital_presence_of,
    "links_by_office_type": gdp_reports.links_by_office_type_of,
    "office_presence_by_gdp_quintile": gdp_reports.office_presence_by_gdp_quintile_of,
    "section_contact_completeness": office_reports.section_contact_completeness_of,
    "inactive_offices_with_links": link_reports.inactive_offices_with_links_of,
    "office_status_conflicts": office_reports.office_status_conflicts_of,
    "gdp_series_coverage": gdp_reports.gdp_series_coverage_of,
    "platform_counts_by_office_type": link_reports.platform_counts_by_office_type_of,
    "city_concentration_by_country": office_reports.city_concentration_by_country_of,
    "gdp_by_sections_band": gdp_reports.gdp_by_sections_band_of,
    "validate_raw_inputs": audits.validate_raw_inputs_of,
    "coverage_counts": audits.coverage_counts_of,
    "build_office_history": history.build_office_history,
    "office_link_changes": history.office_link_changes_of,
    "region_platform_trend": history.region_platform_trend_of,
    "build_social_accounts": history.build_social_accounts,
    "stream_current_offices": incremental.stream_current_offices,
    "country_gdp_at_exports": exports.country_gdp_at_exports_of,
    "repair_office_exports": exports.repair_office_exports,
    "office_subtotals": overviews.office_subtotals_of,
    "stream_missed_exports": missed_exports.stream_missed_exports,
}

DATASETS = ("sf0.001", "odd")


def test_every_sql_file_has_a_query():
    assert set(names()) <= set(QUERIES)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, name, dataset):
    if name not in names():
        pytest.skip("no reference SQL")
    folder = data_dir(dataset)
    df = QUERIES[name](spark, folder)
    expected = duck_for(folder).execute(reference_sql(name))
    assert [c[0] for c in expected.description] == df.columns
    assert_same_rows(df.collect(), expected.fetchall())
