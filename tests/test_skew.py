"""Results stay exact when one office holds most of the rows and skewed partitions are split.

The small tables are rewritten so that a single office owns more than half of
all section rows and appears on many repeated extract rows. Adaptive execution
is then told to treat every partition as skewed (tiny thresholds, no
broadcast), so joins run as sort-merge joins whose hot partitions are split;
every query with reference SQL must still return exactly the SQL's rows.
"""

from __future__ import annotations

import pytest
from comparison import RAW_TABLES, assert_same_rows, data_dir, duck_for
from pyspark.sql import functions as F
from test_reference_sql import QUERIES

from missionscope.plans.reference_sql import names, reference_sql
from missionscope.sources.tables import read_table, table_path

REPEATS = 12

FORCE_SPLITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """A copy of the smallest tables with one hot office; returns its folder."""
    source = data_dir("sf0.001")
    folder = str(tmp_path_factory.mktemp("skewed"))
    tables = {name: read_table(spark, source, name) for name in RAW_TABLES}
    offices = tables["office_extract"]
    hot = offices.where(F.col("redes_sociales").isNotNull()).agg(F.min("sede_id")).first()[0]

    # Every section row is copied to the hot office under a derived name, so
    # that office owns over half of all section rows.
    sections = tables["section_extract"]
    moved = sections.withColumn(
        "sede_desc_castellano", F.concat_ws(" / ", "sede_desc_castellano", "sede_id")
    ).withColumn("sede_id", F.lit(hot))
    tables["section_extract"] = sections.unionByName(moved)

    # The hot office's extract row repeats, links and all.
    copies = (
        offices.where(F.col("sede_id") == hot)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))
        .drop("_copy")
    )
    tables["office_extract"] = offices.unionByName(copies)

    for name, df in tables.items():
        df.write.parquet(table_path(folder, name))
    return folder


@pytest.fixture
def forced_splits(spark):
    previous = {key: spark.conf.get(key, None) for key in FORCE_SPLITS}
    for key, value in FORCE_SPLITS.items():
        spark.conf.set(key, value)
    yield
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def test_hot_office_holds_most_sections(spark, skewed):
    sections = read_table(spark, skewed, "section_extract")
    top = sections.groupBy("sede_id").count().agg(F.max("count")).first()[0]
    assert top * 2 > sections.count()


@pytest.mark.parametrize("name", sorted(set(QUERIES) & set(names())))
def test_query_exact_under_skew(spark, skewed, forced_splits, name):
    df = QUERIES[name](spark, skewed)
    expected = duck_for(skewed).execute(reference_sql(name))
    assert [c[0] for c in expected.description] == df.columns
    assert_same_rows(df.collect(), expected.fetchall())
