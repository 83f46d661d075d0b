"""Periods of steady growth in each host country's GDP per capita, and so the years in which growth changed.

A country's yearly growth is cut into the runs that lie closest to their own
means, where every further run has to pay for itself. The best cut of a
series follows from the best cuts of its beginnings. A series has one value a
year, so a group is never larger than the indicator has years.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from missionscope.plans.gdp_reports import gdp_series_for_office_countries_of

PERIODS = "country_code string, period int, first_year int, last_year int, n_values int, yearly_growth double"


def run_price(values: np.ndarray) -> float:
    """What one more run costs: twice the noise, taken from neighbouring values, times the logarithm of the length."""
    noise = np.mean(np.diff(values) ** 2) / 2 if len(values) > 1 else 0.0
    return float(2 * noise * np.log(len(values)))


def steady_runs(values: np.ndarray, price: float) -> list[tuple[int, int]]:
    """``(start, end)`` of the runs with the least squared distance from their means, plus ``price`` for each run.

    Of equally good cuts, the one with the longest last run is taken.
    """
    total, squares = np.r_[0.0, np.cumsum(values)], np.r_[0.0, np.cumsum(values**2)]
    cost, start = np.zeros(len(values) + 1), np.zeros(len(values) + 1, dtype=int)
    for end in range(1, len(values) + 1):
        distance = squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / (end - np.arange(end))
        costs = cost[:end] + np.maximum(distance, 0) + price
        start[end] = int(np.argmax(costs <= costs.min() + 1e-12))
        cost[end] = costs[start[end]]
    runs, end = [], len(values)
    while end:
        runs.append((int(start[end]), end))
        end = int(start[end])
    return runs[::-1]


def country_periods(series: pd.DataFrame) -> pd.DataFrame:
    """The periods of one country from its ``(country_code, year, gdp)`` rows."""
    series = series[series["gdp"] > 0].sort_values("year")
    years, level = series["year"].to_numpy(), np.log(series["gdp"].to_numpy(dtype=float))
    growth = np.diff(level) / np.diff(years)  # over missing years, the mean growth of a year
    rows = [
        (series["country_code"].iloc[0], number, years[start], years[end], end - start, np.expm1((level[end] - level[start]) / (years[end] - years[start])))
        for number, (start, end) in enumerate(steady_runs(growth, run_price(growth)) if len(growth) else [], 1)
    ]
    return pd.DataFrame(rows, columns=["country_code", "period", "first_year", "last_year", "n_values", "yearly_growth"])


def gdp_growth_periods(series: DataFrame) -> DataFrame:
    """Periods of steady growth, one after the other, of every country in ``(country_code, year, gdp)`` rows.

    A period begins in the year in which the one before ends. ``yearly_growth`` is
    the rate that leads from its first value to its last. Values that are missing
    or not positive are passed over; a country with fewer than two others has no row.
    """
    return series.groupBy("country_code").applyInPandas(country_periods, PERIODS)


def gdp_growth_periods_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Growth periods of the countries that host an office of the extract in ``source_dir``."""
    return gdp_growth_periods(gdp_series_for_office_countries_of(spark, source_dir))
