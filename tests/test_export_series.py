"""Jobs over dated exports against hand-worked cases and plain Python over whole small tables. All rows are made up."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest
from comparison import assert_same_rows, data_dir
from test_history import D1, D2, D3, SEP, snapshot, snapshots

from missionscope import schemas
from missionscope.functions.links import PLATFORMS
from missionscope.plans import exports, reports, summary_updates
from missionscope.plans.history import account_of
from missionscope.plans.model import social_links
from missionscope.sources.outputs import OutputSet, read_latest
from missionscope.sources.tables import RawTables
from missionscope.streaming import missed_exports

D4 = date(2023, 12, 31)


def extract(spark, *offices):
    rows = [tuple(office if f == "sede_id" else None for f in schemas.OFFICE_EXTRACT.names) for office in offices]
    return spark.createDataFrame(rows, schemas.OFFICE_EXTRACT)


def test_only_single_gaps_are_repaired_and_only_once(spark):
    rows = snapshots(
        spark,
        snapshot("A", D1), snapshot("A", D1), snapshot("A", D1, "Inactivo"), snapshot("A", D3), snapshot("A", D4),  # misses D2
        snapshot("B", D1), snapshot("B", D4),  # misses two in a row
        snapshot("C", D2), snapshot("C", D3),  # misses D4, but the current extract has it
        snapshot("D", D3),  # gone for good
    )
    fixed = exports.repaired_exports(rows, extract(spark, "A", "B", "C"))
    assert fixed.where("NOT restored").count() == rows.count()
    got = fixed.where("restored").select("sede_id", "extract_date", "estado").collect()
    assert_same_rows(got, [("A", D2, "Activo"), ("A", D2, "Inactivo"), ("C", D4, "Activo")])
    assert exports.repaired_exports(fixed.drop("restored"), extract(spark, "A", "B", "C")).where("restored").count() == 0


def test_gdp_is_the_latest_value_known_on_the_day(spark):
    values = {"y2021": 1.0, "y2022": None, "y2023": 3.0}
    indicator = spark.createDataFrame([("Alfa", "AAA", "", "", *[values.get(f"y{y}") for y in schemas.YEARS])], schemas.GDP_INDICATOR)
    rows = snapshots(spark, snapshot("A", D1), snapshot("B", D1), snapshot("A", D4), snapshot("A", D4, code="ZZZ"), snapshot("A", D4, code=None))
    assert_same_rows(exports.country_gdp_at_exports(rows, indicator).collect(), [
        (D1, "AAA", 2, 2021, 1.0), (D4, "AAA", 1, 2023, 3.0), (D4, "ZZZ", 1, None, None),
    ])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_accounts_of_every_span_are_close_to_the_exact_number(spark, tmp_path, dataset):
    folder = data_dir(dataset)
    rows = RawTables(spark, folder).office_snapshots
    held = defaultdict(lambda: defaultdict(set))
    links = social_links(rows, "extract_date")
    for day, account in links.select("extract_date", account_of(links["url"])).distinct().collect():
        platform = next((p for p in PLATFORMS if p in account or p.lower() in account), "")
        held[platform][day].add(account)
    dates = sorted(r[0] for r in rows.select("extract_date").distinct().collect())
    exact = {}
    for platform, by_day in held.items():
        for i, first in enumerate(dates):
            for last in dates[i:]:
                found = set().union(*(by_day[d] for d in dates if first <= d <= last))
                if found:
                    exact[platform, first, last] = len(found)
    got = {tuple(r[:3]): r[3] for r in exports.accounts_by_period(spark, folder, str(tmp_path)).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 0.02 * n for k, n in exact.items())


def test_spans_of_more_dates_than_platforms_have(spark, tmp_path):
    days = [date(2023, m, 1) for m in range(1, 12)]
    rows = snapshots(spark, *[snapshot("A", d, links=f"https://twitter.com/{d.month // 2}{SEP}" if d.month != 5 else None) for d in days])
    outputs = OutputSet(spark, str(tmp_path))
    levels = exports.write_account_summaries(outputs, rows)
    got = {tuple(r[1:3]): r[3] for r in exports.accounts_by_span(levels, spark.read.parquet(outputs.path("dates"))).collect()}
    expected = {}
    for i, first in enumerate(days):
        for last in days[i:]:
            expected[first, last] = len({d.month // 2 for d in days if first <= d <= last and d.month != 5})
    assert got == {span: n for span, n in expected.items() if n}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_an_updated_summary_equals_full_runs(spark, tmp_path, dataset):
    raw = RawTables(spark, data_dir(dataset))
    latest = raw.office_snapshots.selectExpr("max(extract_date)").first()[0]
    previous = raw.replacing(office_extract=raw.office_snapshots.where(raw.office_snapshots["extract_date"] == latest))
    new, old = (
        {tuple(r[:2]): r for r in reports.country_summary(reports.CleanModel(tables)).collect()} for tables in (raw, previous)
    )
    got = summary_updates.update_country_summary(spark, data_dir(dataset), str(tmp_path))
    expected = []
    for key in new.keys() | old.keys():
        before, after = old.get(key), new.get(key)
        change = "added" if not before else "removed" if not after else "same" if before[2:4] == after[2:4] else "changed"
        expected.append((*key, change, *(before[2:4] if before else (None, None)), *(after[2:4] if after else (None, None)), (after or before)[4]))
    assert_same_rows(got.collect(), expected)
    saved = read_latest(spark, str(tmp_path), "country_summary", schema=schemas.COUNTRY_SUMMARY)
    assert_same_rows(saved.collect(), {tuple(r) for r in new.values()})
    again = summary_updates.refresh_country_summary(raw.office_extract, raw, str(tmp_path))
    assert {r["change"] for r in again.collect()} == {"same"}


def alarms(frame):
    return sorted(tuple(r) for r in frame.select("office_id", "last_seen", "n_missed", "back_on").collect())


def test_late_exports_end_split_and_withdraw_alarms(spark, tmp_path):
    source, out, progress = tmp_path / "source", str(tmp_path / "out"), str(tmp_path / "progress")

    def arrive(name, *rows):
        snapshots(spark, *rows).coalesce(1).write.parquet(str(source / name))
        return alarms(missed_exports.stream_missed_exports_from(spark, f"{source}/*", out, progress))

    everywhere = [snapshot("Z", d) for d in (D1, D2, D3, D4)]
    assert arrive("a", *everywhere, snapshot("A", D1), snapshot("B", D1), snapshot("B", D1)) == [("A", D1, 3, None), ("B", D1, 3, None)]
    assert arrive("b", snapshot("A", D4), snapshot("B", D3)) == [("A", D1, 2, D4)]
    assert arrive("c", snapshot("A", D2)) == []
    assert alarms(read_latest(spark, out, "changes").where("NOT raised")) == [("A", D1, 2, D4)]
    # Progress lost after the alarms were written: every row arrives again and changes nothing.
    again = missed_exports.stream_missed_exports_from(spark, f"{source}/*", out, str(tmp_path / "other"))
    assert alarms(again) == [] and read_latest(spark, out, "changes").count() == 0


def test_a_stream_stopped_inside_a_batch_goes_on_where_it_was(spark, tmp_path, monkeypatch):
    source, out, progress = tmp_path / "source", str(tmp_path / "out"), str(tmp_path / "progress")
    rows = [snapshot("Z", d) for d in (D1, D2, D3)] + [snapshot("A", D1)]
    snapshots(spark, *rows).write.parquet(str(source / "a"))
    commit = OutputSet.commit

    def failing(self):
        raise OSError("storage lost")

    monkeypatch.setattr(OutputSet, "commit", failing)
    with pytest.raises(Exception, match="storage lost"):
        missed_exports.stream_missed_exports_from(spark, f"{source}/*", out, progress)
    monkeypatch.setattr(OutputSet, "commit", commit)
    got = missed_exports.stream_missed_exports_from(spark, f"{source}/*", out, progress)
    assert alarms(got) == [("A", D1, 2, None)]
