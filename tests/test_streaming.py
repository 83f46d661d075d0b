"""Streaming jobs: parts arriving over several runs give the batch result exactly once."""

from __future__ import annotations

from comparison import assert_same_rows, data_dir
from pyspark.sql import functions as F

from missionscope.plans import model
from missionscope.sources.tables import RawTables
from missionscope.streaming import incremental


def _parts(df, n_parts):
    """Split a table into ``n_parts`` parts by a hash of all columns."""
    bucket = F.abs(F.xxhash64(*df.columns)) % n_parts
    tagged = df.withColumn("_part", bucket)
    return [tagged.where(F.col("_part") == i).drop("_part") for i in range(n_parts)]


def test_social_links_stream_survives_restarts(spark, tmp_path):
    raw = RawTables(spark, data_dir("odd"))
    source = tmp_path / "source"
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    parts = _parts(raw.office_extract, 3)
    for i, part in enumerate(parts):
        part.write.parquet(str(source / f"part{i}"), mode="errorifexists")
        got = incremental.stream_social_links_from(spark, f"{source}/*", out, cp, max_files_per_trigger=2)
    again = incremental.stream_social_links_from(spark, f"{source}/*", out, cp)
    expected = model.social_links(raw.office_extract).collect()
    assert_same_rows(got.collect(), expected)
    assert_same_rows(again.collect(), expected)


def test_clean_sections_stream_emits_each_pair_once(spark, tmp_path):
    raw = RawTables(spark, data_dir("odd"))
    source = tmp_path / "source"
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    # The same rows arrive twice, in different runs: nothing may be emitted twice.
    for i, part in enumerate(_parts(raw.section_extract, 2) + [raw.section_extract]):
        part.write.parquet(str(source / f"part{i}"), mode="errorifexists")
        got = incremental.stream_clean_sections_from(spark, f"{source}/*", out, cp)
    assert_same_rows(got.collect(), model.sections(raw.section_extract).collect())


def test_continuous_query_picks_up_new_files(spark, tmp_path):
    raw = RawTables(spark, data_dir("sf0.001"))
    source = tmp_path / "source"
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    first, second = _parts(raw.office_extract, 2)
    first.write.parquet(str(source / "part0"))
    query = incremental.start_social_links_stream(spark, f"{source}/*", out, cp, processing_time="1 second")
    try:
        query.processAllAvailable()
        second.write.parquet(str(source / "part1"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(spark.read.parquet(out).collect(), model.social_links(raw.office_extract).collect())
