"""Invariants of the clean model and reports on the sample tables, odd rows included."""

from __future__ import annotations

import pytest
from comparison import data_dir
from pyspark.sql import functions as F

from missionscope.plans import model, reports
from missionscope.sources.tables import RawTables

DATASETS = ("sf0.01", "odd")


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("dataset", DATASETS)
def test_section_dedup_is_idempotent(spark, dataset):
    clean = model.build_sections(spark, data_dir(dataset))
    again = model.sections(
        clean.select(F.col("office_id").alias("sede_id"), F.col("section_name").alias("sede_desc_castellano"))
    )
    assert clean.count() == clean.distinct().count()
    assert multiset(again) == multiset(clean)


@pytest.mark.parametrize("dataset", DATASETS)
def test_region_ids_are_dense_and_independent_of_partitioning(spark, dataset):
    raw = RawTables(spark, data_dir(dataset)).office_extract
    one = multiset(model.regions(raw.coalesce(1)))
    many = multiset(model.regions(raw.repartition(7, F.rand(seed=3))))
    assert one == many
    assert sorted(r[0] for r in one) == list(range(1, len(one) + 1))
    labels = raw.select("region_geografica").distinct().count()
    assert len(one) == labels


@pytest.mark.parametrize("dataset", DATASETS)
def test_office_totals_of_summary_and_bar_chart_agree(spark, dataset):
    folder = data_dir(dataset)
    summary_total = reports.report_country_summary(spark, folder).agg(F.sum("n_offices")).first()[0] or 0
    chart_total = reports.chart_offices_by_region(spark, folder).agg(F.sum("n_offices")).first()[0] or 0
    assert summary_total == chart_total


@pytest.mark.parametrize("dataset", DATASETS)
def test_platform_variety_between_one_and_seven(spark, dataset):
    variety = reports.report_platform_variety(spark, data_dir(dataset))
    named = variety.where(F.col("country_name").isNotNull())
    low, high = named.agg(F.min("n_platforms"), F.max("n_platforms")).first()
    assert named.count() > 0
    assert 1 <= low <= high <= 7
    # The null country name scores 0: the count is taken over the name itself.
    assert [r[0] for r in variety.where(F.col("country_name").isNull()).select("n_platforms").collect()] in ([], [0])
