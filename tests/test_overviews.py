"""Similar section names, subtotals, documents and column dependencies against plain Python. All rows are made up."""

from __future__ import annotations

import json
import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest
import regex
from comparison import assert_same_rows, data_dir
from fixture import SEP, write_fixture

from missionscope import schemas
from missionscope.plans import overviews, section_names
from missionscope.sources.outputs import latest_version
from missionscope.sources.tables import RawTables


def words(name):
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return frozenset(regex.findall(r"[\p{L}\p{Nd}]+", plain.lower()))


def similar_pairs(rows):
    """Every two names of each office compared."""
    names, found = defaultdict(set), []
    for office, name in rows:
        if office is not None and name is not None and words(name):
            names[office].add(name)
    for office, own in names.items():
        for a, b in combinations(sorted(own, key=str.encode), 2):
            one, other = words(a), words(b)
            digits = [{w for w in s if any(c.isdecimal() for c in w)} for s in (one, other)]
            if digits[0] == digits[1] and 4 * len(one & other) >= 3 * len(one | other):
                found.append((office, a, b, len(one & other) / len(one | other)))
    return found


def section_rows(spark, rows):
    return spark.createDataFrame([(*row, *[None] * 5) for row in rows], schemas.SECTION_EXTRACT)


def test_similar_names_of_a_desk(spark):
    rows = [("A", n) for n in (
        "Sección  Económica", "seccion economica", "Económica, Sección", "Ventanilla 5", "Ventanilla 6", "Ventanilla  5 ",
        "Asuntos de Prensa y Cultura", "Asuntos de Prensa, Cultura", "5 6 7", "5 6 7 a", "Ångström", "ÅNGSTRÖM", "- -", "", None,
    )] + [("B", "Ventanilla 5"), (None, "Ventanilla 5")]
    got = section_names.similar_section_names(section_rows(spark, rows)).collect()
    assert_same_rows(got, similar_pairs(rows))
    assert ("A", "5 6 7", "5 6 7 a", 0.75) in [tuple(r) for r in got]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_similar_names_equal_a_comparison_of_all_pairs(spark, dataset):
    table = RawTables(spark, data_dir(dataset)).section_extract
    rows = table.select("sede_id", "sede_desc_castellano").distinct().collect()
    assert_same_rows(section_names.similar_section_names(table).collect(), similar_pairs(rows))


def test_similar_names_over_all_small_word_sets(spark):
    letters = [" ".join(c) for size in range(1, 7) for c in combinations("abcdef", size)]
    rows = [("A", name) for name in letters] + [("B", f"{name} {n}") for name in letters[:40] for n in (1, 2)]
    assert_same_rows(section_names.similar_section_names(section_rows(spark, rows)).collect(), similar_pairs(rows))


def test_subtotals_count_a_shared_url_once_per_group(spark, tmp_path):
    columns = schemas.OFFICE_EXTRACT.names
    given = [("A", "N", "GRB", "E"), ("B", "N", "GBR", "C"), ("B", None, "GBR", "C")]
    cell = f"https://a.example{SEP}@x{SEP}https://a.example{SEP}https://lost.example"
    rows = []
    for office, region, code, kind in given:
        values = {"sede_id": office, "region_geografica": region, "pais_iso_3": code, "sede_tipo": kind, "redes_sociales": cell}
        rows.append(tuple(values.get(c) for c in columns))
    got = {tuple(r[:6]): tuple(r[6:]) for r in overviews.office_subtotals(spark.createDataFrame(rows, schemas.OFFICE_EXTRACT)).collect()}
    assert got[False, False, False, None, None, None] == (3, 6, 1)
    assert got[True, False, False, None, None, None] == (1, 2, 1)
    assert got[True, False, False, "N", None, None] == (2, 4, 1)
    assert got[False, True, False, None, "GBR", None] == (3, 6, 1)
    assert len(got) == 1 + 2 + 1 + 2 + 2 + 3 + 2 + 3
    assert overviews.office_subtotals(spark.createDataFrame([], schemas.OFFICE_EXTRACT)).count() == 0


def test_profiles_are_published_one_per_line(spark, tmp_path):
    source, out = write_fixture(spark, str(tmp_path / "source")), str(tmp_path / "out")
    found = {r["office_id"]: r for r in overviews.export_office_profiles(spark, source, out).collect()}
    assert found["A2"]["sections"] == ["X", "x", "x  "] and found["A2"]["city"] is None
    assert [tuple(link) for link in found["A1"]["links"]] == [("Facebook", "www.facebook.com/a"), ("Twitter", "https://twitter.com/a")]
    assert found["M1"]["sections"] == [] and found["M1"]["links"] == []
    assert found["G1"]["country_code"] == "GBR"
    files = Path(out, f"v={latest_version(spark, out)}", "office_profiles").glob("part-*")
    lines = [json.loads(line) for file in files for line in file.read_text(encoding="utf-8").splitlines()]
    assert {line["office_id"] for line in lines} == found.keys() and all(len(line) == 11 for line in lines)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_profiles_read_back_unchanged(spark, tmp_path, dataset):
    raw = RawTables(spark, data_dir(dataset))
    expected = overviews.office_profiles(raw.office_extract, raw.section_extract).collect()
    assert_same_rows(overviews.export_office_profiles(spark, data_dir(dataset), str(tmp_path)).collect(), expected)


def dependencies(rows, columns, max_error):
    """Every left side of one or two columns, grouped in turn."""
    found = {}
    for size in (1, 2):
        for left in combinations(sorted(columns), size):
            for right in set(columns) - set(left):
                if any(((one,), right) in found for one in left if size == 2):
                    continue
                groups = defaultdict(Counter)
                for row in rows:
                    if row[right] is not None and all(row[c] is not None for c in left):
                        groups[tuple(row[c] for c in left)][row[right]] += 1
                sizes = [sum(g.values()) for g in groups.values()]
                wrong = sum(sum(g.values()) - max(g.values()) for g in groups.values())
                if sizes and wrong / sum(sizes) <= max_error:
                    found[left, right] = (sum(sizes), sum(n for n in sizes if n > 1), wrong, wrong / sum(sizes))
    return [(left[0], left[1] if len(left) == 2 else None, right, *figures) for (left, right), figures in found.items()]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_dependencies_equal_those_of_plain_groups(spark, dataset):
    table = RawTables(spark, data_dir(dataset)).office_extract
    rows = [r.asDict() for r in table.collect()]
    got = overviews.office_column_dependencies(spark, data_dir(dataset)).collect()
    assert_same_rows(got, dependencies(rows, table.columns, overviews.DEFAULT_MAX_ERROR))


def test_two_columns_determine_what_neither_does_alone(spark):
    table = spark.createDataFrame([(str(a), str(b), str(a ^ b)) for a in (0, 1) for b in (0, 1)] * 2, "c string, a string, b string")
    got = [tuple(r) for r in overviews.column_dependencies(table, 0.0).collect()]
    assert sorted(got) == [("a", "b", "c", 8, 8, 0, 0.0), ("a", "c", "b", 8, 8, 0, 0.0), ("b", "c", "a", 8, 8, 0, 0.0)]
    assert overviews.column_dependencies(table.limit(0)).count() == 0


def test_dependencies_write_few_rows_per_row_of_the_table(spark, monkeypatch):
    draw = random.Random(5)
    names = ["a", "b", "c", "d", "e", "f"]
    rows = [(str(i // 2), str(i // 3), str(draw.randrange(400)), draw.choice("xyz"), draw.choice(["u", "v", None]), str(i // 2 % 5)) for i in range(1500)]
    table = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in names))
    monkeypatch.setattr(overviews, "ROWS_AT_ONCE", 200)  # several groups per column
    counted = []
    plain = overviews.dependency_errors
    monkeypatch.setattr(overviews, "dependency_errors", lambda table, sets: counted.extend(sets) or plain(table, sets))
    got = overviews.column_dependencies(table, 0.7).collect()
    assert_same_rows(got, dependencies([dict(zip(names, row, strict=True)) for row in rows], names, 0.7))
    assert {c for s in counted for c in s} <= {"d", "e", "f"}  # only columns of few values are written once per set
