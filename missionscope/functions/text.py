"""Scalar column helpers shared by the clean model and the reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country-code fixes applied to the office extract: one country is exported
# with a miscoded ISO-3 code.
CODE_FIXES = {"GRB": "GBR"}


def recode(value: Column, mapping: Mapping[str, str] = CODE_FIXES) -> Column:
    """Replace whole values exactly equal to a key; other values, nulls included, pass."""
    out = value
    for old, new in mapping.items():
        out = F.when(value == F.lit(old), F.lit(new)).otherwise(out)
    return out


def round_half_away(value: Column, places: int) -> Column:
    """Round to ``places`` decimals with ties away from zero (3.25 -> 3.3).

    Scaling first rounds the double actually computed, so 1.005 (stored as
    1.00499...) gives 1.0, as exact arithmetic on the stored value does.
    """
    scale = float(10**places)
    return F.round(value * F.lit(scale), 0) / F.lit(scale)


def normal_name(value: Column) -> Column:
    """Trim, collapse runs of white space to one space and lower-case."""
    trimmed = F.regexp_replace(value, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def year_column(year: int) -> str:
    """Name of the indicator column holding ``year``."""
    if not 1960 <= int(year) <= 2023:
        raise ValueError(f"year must lie between 1960 and 2023, got {year}")
    return f"y{int(year)}"

