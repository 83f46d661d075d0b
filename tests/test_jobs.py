"""Writing jobs: committed output sets, reruns, failures before writing, CSV round trips."""

from __future__ import annotations

import pytest
from comparison import assert_same_rows, data_dir
from fixture import GDP_2022, indicator_rows, write_fixture

from missionscope import schemas
from missionscope.operators.dimensions import DuplicateKeyError
from missionscope.operators.verify import blank_as_null
from missionscope.plans import jobs, model, reports
from missionscope.sources import outputs
from missionscope.sources.outputs import OutputSet, default_root, latest_version
from missionscope.sources.tables import RawTables

OUTPUTS = [
    "regions", "countries", "offices", "sections", "social_links",
    "country_summary", "region_summary", "platform_variety", "social_directory",
    "offices_by_region", "gdp_box_stats", "gdp_vs_offices",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


def test_full_refresh_writes_twelve_outputs_and_reruns_replace_them(spark, folder, tmp_path):
    out = str(tmp_path / "refresh")
    first = jobs.run_full_refresh(spark, folder, out).collect()
    assert [r["output"] for r in first] == OUTPUTS
    counts = {r["output"]: r["n_rows"] for r in first}
    assert counts["offices"] == 8 and counts["social_links"] == 6 and counts["country_summary"] == 3
    v1 = latest_version(spark, out)
    second = jobs.run_full_refresh(spark, folder, out).collect()
    assert second == first
    assert latest_version(spark, out) > v1
    written = jobs.read_output(spark, out, "country_summary")
    assert_same_rows(written.collect(), reports.report_country_summary(spark, folder).collect())


def test_duplicate_indicator_code_fails_before_writing(spark, tmp_path):
    src = write_fixture(spark, str(tmp_path / "src"))
    # Made-up indicator rows: the same code twice.
    twice = indicator_rows(GDP_2022) + indicator_rows({"AAA": 1.0})
    spark.createDataFrame(twice, schemas.GDP_INDICATOR).write.mode("overwrite").parquet(f"{src}/gdp_indicator.parquet")
    out = str(tmp_path / "refresh")
    with pytest.raises(DuplicateKeyError):
        jobs.run_full_refresh(spark, src, out)
    assert latest_version(spark, out) is None


def test_uncommitted_run_stays_invisible(spark, folder, tmp_path):
    out = str(tmp_path / "refresh")
    jobs.build_clean_model(spark, folder, out)
    committed = latest_version(spark, out)
    stopped = OutputSet(spark, out)
    stopped.write("regions", model.build_regions(spark, folder).limit(1))
    assert latest_version(spark, out) == committed
    assert jobs.read_output(spark, out, "regions").count() == 3


def test_indicator_download_round_trip(spark):
    src = data_dir("sf0.001")
    got = jobs.load_indicator_csv(spark, src).collect()
    want = RawTables(spark, src).gdp_indicator.select("country_code", "y2022").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_sections_csv_round_trip(spark, folder):
    got = jobs.export_sections_csv(spark, folder).collect()
    want = blank_as_null(model.build_sections(spark, folder)).collect()
    assert_same_rows(got, want)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_extract_csv_round_trips(spark, dataset):
    src = data_dir(dataset)
    raw = RawTables(spark, src)
    assert_same_rows(jobs.load_office_extract_csv(spark, src).collect(), blank_as_null(raw.office_extract).collect())
    assert_same_rows(jobs.load_section_extract_csv(spark, src).collect(), blank_as_null(raw.section_extract).collect())


def test_report_csv_export_reads_back_identical(spark):
    got = {r["report"]: (r["n_rows"], r["identical"]) for r in jobs.export_reports_csv(spark, data_dir("odd")).collect()}
    assert set(got) == {"country_summary", "region_summary", "platform_variety", "social_directory"}
    assert all(identical for _, identical in got.values())


WRITTEN_AS = {
    "regions": model.build_regions,
    "countries": model.build_countries,
    "offices": model.build_offices,
    "sections": model.build_sections,
    "social_links": model.build_social_links,
    "country_summary": reports.report_country_summary,
    "region_summary": reports.report_region_summary,
    "platform_variety": reports.report_platform_variety,
    "social_directory": reports.report_social_directory,
    "offices_by_region": reports.chart_offices_by_region,
    "gdp_box_stats": reports.chart_gdp_box_stats,
    "gdp_vs_offices": reports.chart_gdp_vs_offices,
}


@pytest.mark.parametrize(
    "job, names",
    [
        (jobs.build_clean_model, OUTPUTS[:5]),
        (jobs.build_report_tables, OUTPUTS[5:9]),
        (jobs.build_chart_tables, OUTPUTS[9:]),
    ],
)
def test_each_written_output_equals_its_query(spark, tmp_path, job, names):
    src = data_dir("odd")
    out = str(tmp_path / "out")
    counts = {r["output"]: r["n_rows"] for r in job(spark, src, out).collect()}
    assert list(counts) == names
    for name in names:
        written = jobs.read_output(spark, out, name).collect()
        assert counts[name] == len(written)
        assert_same_rows(written, WRITTEN_AS[name](spark, src).collect())


def test_charts_never_read_sections(spark, tmp_path):
    """The charts are the same when the section extract has no rows."""
    folder = data_dir("sf0.001")
    for name in ("office_extract", "gdp_indicator"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{folder}/{name}.parquet")
    RawTables(spark, folder).section_extract.limit(0).write.parquet(str(tmp_path / "section_extract.parquet"))
    own = jobs.build_chart_tables(spark, str(tmp_path), output_dir=str(tmp_path / "own"))
    all_tables = jobs.build_chart_tables(spark, folder, output_dir=str(tmp_path / "all"))
    assert own.collect() == all_tables.collect()


def test_default_output_folder_outlives_the_session(spark, tmp_path, monkeypatch):
    """The place depends on the configured folder, not on the session's own part of it."""
    monkeypatch.setattr(outputs, "configured_dir", lambda session: str(tmp_path))
    assert default_root(spark, "charts") == f"{tmp_path}/missionscope/charts"
