"""Growth periods against every possible cut of short series, and on series made up for the tests."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from comparison import assert_same_rows, data_dir
from hypothesis import given
from hypothesis import strategies as st

from missionscope.plans.gdp_periods import gdp_growth_periods, gdp_growth_periods_of, steady_runs
from missionscope.plans.gdp_reports import gdp_series_for_office_countries_of


def cost_of(values, runs, price):
    return sum(float(((values[a:b] - values[a:b].mean()) ** 2).sum()) + price for a, b in runs)


@given(st.lists(st.integers(-5, 5), min_size=1, max_size=8), st.sampled_from([0.1, 1.0, 7.5]))
def test_no_other_cut_costs_less(numbers, price):
    values, n = np.array(numbers, dtype=float), len(numbers)
    runs = steady_runs(values, price)
    assert [a for a, _ in runs] == [0, *(b for _, b in runs[:-1])] and runs[-1][1] == n
    cuts = [(0, *inner, n) for k in range(n) for inner in combinations(range(1, n), k)]
    least = min(cost_of(values, zip(c, c[1:]), price) for c in cuts)
    assert cost_of(values, runs, price) == pytest.approx(least, abs=1e-9)


def test_growth_that_turns_once(spark):
    up = [("AAA", 2000 + i, 100 * 1.1**i) for i in range(11)]
    down = [("AAA", 2010 + i, up[-1][2] * 0.95**i) for i in range(1, 9) if i != 4]  # no value in 2014
    odd = [("BBB", 2000, 5.0), ("CCC", 2000, 0.0), ("CCC", 2001, 4.0), ("CCC", 2003, 4.0), ("CCC", 2004, None)]
    series = spark.createDataFrame(up + down + odd, "country_code string, year int, gdp double")
    assert_same_rows(gdp_growth_periods(series).collect(), [
        ("AAA", 1, 2000, 2010, 10, 0.1), ("AAA", 2, 2010, 2018, 7, -0.05), ("CCC", 1, 2001, 2003, 1, 0.0),
    ])
    assert gdp_growth_periods(series.limit(0)).count() == 0


def test_periods_cover_each_series_without_gaps(spark):
    folder = data_dir("sf0.001")
    years: dict[str, list[int]] = {}
    for code, year, _ in gdp_series_for_office_countries_of(spark, folder).collect():
        years.setdefault(code, []).append(year)
    periods: dict[str, list[tuple]] = {}
    for row in gdp_growth_periods_of(spark, folder).orderBy("country_code", "period").collect():
        periods.setdefault(row.country_code, []).append((row.first_year, row.last_year))
    assert set(periods) == {code for code, own in years.items() if len(own) > 1}
    for code, own in periods.items():
        assert (own[0][0], own[-1][1]) == (min(years[code]), max(years[code]))
        assert all(a[1] == b[0] for a, b in zip(own, own[1:]))
    assert max(map(len, periods.values())) > 1
