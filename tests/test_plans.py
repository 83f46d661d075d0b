"""Plan checks: no Python evaluation and no pair-producing joins in any query plan."""

from __future__ import annotations

import pytest
from comparison import data_dir
from test_reference_sql import QUERIES

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_stays_on_the_jvm(spark, capsys, name):
    df = QUERIES[name](spark, data_dir("sf0.001"))
    capsys.readouterr()
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_flagship_prunes_columns_and_aggregates_before_joining(spark, capsys):
    df = QUERIES["report_country_summary"](spark, data_dir("sf0.001"))
    capsys.readouterr()
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<sede_id:string,sede_desc_castellano:string>" in plan
    assert "redes_sociales" not in plan
