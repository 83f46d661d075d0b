"""Hand-worked cases over dated exports, account spellings and CSV exports with null tokens. All rows are made up."""

from __future__ import annotations

from datetime import date

import pytest
from comparison import assert_same_rows
from fixture import SEP, write_fixture

from missionscope import schemas
from missionscope.plans import history, jobs, reports
from missionscope.sources import csv as C
from missionscope.sources.outputs import OutputSet, latest_version
from missionscope.sources.tables import RawTables
from missionscope.streaming import incremental

D1, D2, D3 = date(2023, 1, 1), date(2023, 4, 1), date(2023, 7, 1)


def snapshot(office, day, status="Activo", links=None, region="NORTE", code="AAA"):
    return (office, day, f"Sede {office}", code, "Alfa", region, status, "Embajada", links)


def snapshots(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.OFFICE_SNAPSHOTS)


def test_history_starts_a_new_run_after_a_gap_or_a_change(spark):
    rows = snapshots(
        spark,
        snapshot("A", D1), snapshot("A", D3), snapshot("A", D3, links="x"),  # missing on D2, repeated on D3
        snapshot("B", D1, code="GRB"), snapshot("B", D2, code="GBR"), snapshot("B", D3, None),
    )
    got = history.office_history(rows).select("office_id", "country_code", "status", "first_seen", "last_seen", "is_current")
    assert_same_rows(got.collect(), [
        ("A", "AAA", "Activo", D1, D1, False),
        ("A", "AAA", "Activo", D3, D3, True),
        ("B", "GBR", "Activo", D1, D2, False),
        ("B", "AAA", None, D3, D3, True),
    ])


def test_removed_links_leave_out_those_that_any_current_piece_holds(spark, tmp_path):
    raw = RawTables(spark, write_fixture(spark, str(tmp_path)))
    cell = f"https://old.example/a{SEP}www.facebook.com/a{SEP}@a{SEP}"
    rows = snapshots(
        spark,
        snapshot("A1", D1, links=cell), snapshot("A1", D2, links=cell),
        snapshot("B1", D1, links=f"https://twitter.com/b{SEP}"),  # unterminated in the current extract, yet there
        snapshot("Z9", D1, links=f"www.youtube.com/z{SEP}www.lost.example"),
    )
    assert_same_rows(history.office_link_changes(rows, raw.office_extract).collect(), [
        ("A1", "https://old.example/a", "", D1, D2, False),
        ("Z9", "www.youtube.com/z", "Youtube", D1, D1, True),
    ])


def test_trend_gives_zeros_for_dates_without_links(spark):
    link = f"https://twitter.com/a{SEP}"
    rows = snapshots(
        spark,
        snapshot("A", D1, links=link), snapshot("A", D1, links=link), snapshot("B", D1, links=link), snapshot("A", D2),
        snapshot("A", D3, links=link), snapshot("C", D3, links=f"www.c.example{SEP}", region=None),
    )
    assert_same_rows(history.region_platform_trend(rows).collect(), [
        (D1, "NORTE", "Twitter", 3, 2, None), (D2, "NORTE", "Twitter", 0, 0, -3), (D3, "NORTE", "Twitter", 1, 1, 1),
        (D1, None, "", 0, 0, None), (D2, None, "", 0, 0, 0), (D3, None, "", 1, 1, 1),
    ])


@pytest.mark.parametrize(("url", "account"), [
    ("HTTPS://WWW.Facebook.com/Ab/?x=1#y", "facebook.com/Ab"),
    ("http://www.www.site.example// ", "www.site.example"),
    ("Twitter.com/Ab /", "twitter.com/Ab"),
    ("http://", "http:"),
    ("www.ÑANDÚ.example?a/b", "ñandú.example"),
])
def test_account_of_a_url(spark, url, account):
    df = spark.createDataFrame([(url,)], "url string")
    assert df.select(history.account_of(df["url"])).first()[0] == account


def test_register_ignores_late_exports_and_repeated_batches(spark, tmp_path):
    source, register = tmp_path / "source", str(tmp_path / "register")
    first = [snapshot("A", D2, "Inactivo"), snapshot("B", D1), snapshot("B", D1, "Inactivo")]
    late = [snapshot("A", D1), snapshot("C", D1), snapshot("B", D1)]
    expected = [("A", "Inactivo", D2), ("B", "Activo", D1), ("B", "Inactivo", D1), ("C", "Activo", D1)]
    for number, rows in enumerate([first, late]):
        snapshots(spark, *rows).coalesce(1).write.parquet(str(source / f"part{number}"))
        got = incremental.stream_current_offices_from(spark, f"{source}/*", register, str(tmp_path / "progress"))
    assert_same_rows(got.select("office_id", "status", "last_seen").collect(), expected)
    # Progress lost after the register was written: every row arrives again.
    again = incremental.stream_current_offices_from(spark, f"{source}/*", register, str(tmp_path / "other"))
    assert_same_rows(again.select("office_id", "status", "last_seen").collect(), expected)


def test_backfill_replaces_chosen_dates_only(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path / "source"))
    link = f"https://twitter.com/a{SEP}"
    rows = snapshots(spark, snapshot("A", D1, links=link), snapshot("A", D2), snapshot("B", D2, region="SUR"))
    rows.write.parquet(f"{folder}/office_snapshots.parquet")
    out = str(tmp_path / "out")
    counts = {(r[0], r[1]): r[2] for r in jobs.backfill_snapshot_reports(spark, folder, out).collect()}
    assert len(counts) == 20
    assert (counts[D1, "regions"], counts[D1, "social_directory"], counts[D1, "gdp_vs_offices"]) == (1, 1, 1)
    assert (counts[D2, "regions"], counts[D2, "social_directory"], counts[D2, "offices"]) == (2, 0, 2)
    before = [latest_version(spark, f"{out}/{day}") for day in (D1, D2)]
    assert jobs.backfill_snapshot_reports(spark, folder, out, dates=[D2]).count() == 10
    after = [latest_version(spark, f"{out}/{day}") for day in (D1, D2)]
    assert after[0] == before[0] and after[1] > before[1]
    with pytest.raises(ValueError, match="no export"):
        jobs.backfill_snapshot_reports(spark, folder, out, dates=[D3])


def write_exports(spark, source, folder, gdp_edit=lambda line: line):
    raw = RawTables(spark, source)
    C.write_csv(raw.office_extract, f"{folder}/office_extract.csv", nullValue="NA")
    C.write_csv(raw.section_extract, f"{folder}/section_extract.csv", nullValue="N/A")
    lines = [C.BOM + C.INDICATOR_PREAMBLE[0], *C.INDICATOR_PREAMBLE[1:], "header"]
    lines += [gdp_edit(r[0]) for r in C.indicator_lines(raw.gdp_indicator).collect()]
    (folder / "gdp_indicator.csv").write_text("\n".join(lines), encoding="utf-8")
    return str(folder)


def test_refresh_from_csv_equals_the_tables(spark, tmp_path):
    source = write_fixture(spark, str(tmp_path / "source"))
    exports = write_exports(spark, source, tmp_path, lambda line: line.replace(",,", ",NULL,").replace(",,", ',"nan",'))
    out = str(tmp_path / "out")
    got = jobs.refresh_from_csv(spark, exports, out)
    assert_same_rows(got.collect(), reports.report_country_summary(spark, source).collect(), ordered=True)
    version = latest_version(spark, out)
    sections = C.read_csv(spark, f"{out}/v={version}/sections", schemas.SECTIONS)
    assert (None, "y") in [tuple(r) for r in sections.collect()]


def test_refresh_from_csv_fails_on_a_damaged_number(spark, tmp_path):
    source = write_fixture(spark, str(tmp_path / "source"))
    exports = write_exports(spark, source, tmp_path, lambda line: line.replace("100.0", "1oo.0"))  # damaged for this test
    with pytest.raises(Exception, match="malformed number"):
        jobs.refresh_from_csv(spark, exports, str(tmp_path / "out"))
    assert latest_version(spark, str(tmp_path / "out")) is None


def test_refresh_stopped_partway_leaves_the_last_run_current(spark, tmp_path, monkeypatch):
    source, out = write_fixture(spark, str(tmp_path / "source")), str(tmp_path / "out")
    first = jobs.run_full_refresh(spark, source, out).collect()
    committed = latest_version(spark, out)
    write = OutputSet.write

    def failing(self, name, *args, **options):
        if name == "social_directory":
            raise OSError("storage lost")
        return write(self, name, *args, **options)

    monkeypatch.setattr(OutputSet, "write", failing)
    with pytest.raises(OSError, match="storage lost"):
        jobs.run_full_refresh(spark, source, out)
    assert latest_version(spark, out) == committed
    monkeypatch.undo()
    assert jobs.run_full_refresh(spark, source, out).collect() == first
    assert latest_version(spark, out) > committed
