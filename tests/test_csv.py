"""CSV dialect and the indicator download format across files and input splits."""

from __future__ import annotations

import pytest
from comparison import assert_same_rows, data_dir
from pyspark.sql import types as T

from missionscope import schemas
from missionscope.sources import csv as C
from missionscope.sources.tables import RawTables


def test_download_format_over_several_files_and_splits(spark, tmp_path):
    indicator = RawTables(spark, data_dir("sf0.001")).gdp_indicator
    folder = tmp_path / "downloads"
    C.write_indicator_download(spark, indicator, str(folder / "a"))
    C.write_indicator_download(spark, indicator, str(folder / "b"))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        parts = spark.read.text(f"{folder}/*").rdd.getNumPartitions()
        back = C.read_indicator_download(spark, f"{folder}/*").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert parts > 2
    assert_same_rows(back, indicator.collect() + indicator.collect())


def test_preamble_with_blank_lines_is_counted_by_lines(spark, tmp_path):
    path = tmp_path / "table.csv"
    # A made-up file: BOM, two preamble lines (one blank), a header and two rows, trailing commas.
    path.write_text('\ufeff"title",\n\n"a","b",\n"x",1.5,\n"y",,\n', encoding="utf-8")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.DoubleType()), T.StructField("rest", T.StringType())])
    got = [tuple(r) for r in C.read_csv_skipping_lines(spark, str(path), schema, skip_lines=2).collect()]
    assert sorted(got, key=repr) == [("x", 1.5, None), ("y", None, None)]


def test_dialect_keeps_spaces_quotes_commas_and_line_breaks(spark, tmp_path):
    # Made-up values covering the dialect's edge cases.
    rows = [(" lead", "trail  "), ('a "quoted", b', "line\nbreak"), ("Ñandú 北京", None)]
    df = spark.createDataFrame(rows, "x string, y string")
    C.write_csv(df, str(tmp_path / "out"))
    assert sorted(map(tuple, C.read_csv(spark, str(tmp_path / "out"), df.schema).collect()), key=repr) == sorted(rows, key=repr)


@pytest.mark.parametrize("damage", ["number", "truncated"])
def test_damaged_indicator_lines_are_errors(spark, tmp_path, damage):
    """A value or line deliberately damaged for this test must not turn into nulls."""
    years = ",".join('"1.5"' for _ in schemas.YEARS)
    line = f'"Testland","TST","GDP","NY",{years},'
    damaged = line.replace('"1.5"', '"1.x5"', 1) if damage == "number" else line[: len(line) // 2]
    (tmp_path / "in.csv").write_text("\n".join([*C.INDICATOR_PREAMBLE, "header", line, damaged]), encoding="utf-8")
    with pytest.raises(Exception, match="(?i)malformed"):
        C.read_indicator_download(spark, str(tmp_path / "in.csv")).collect()
