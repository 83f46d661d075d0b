"""Reference SQL for the queries, written independently for DuckDB.

Each query may have a ``sql/<name>.sql`` file that states the same result in
plain SQL over the raw tables registered as views under their own names
(office_extract, office_list, section_extract, gdp_indicator, country_meta),
with the year fixed at its default. The tests run these on DuckDB and compare
them with the Spark plans. Files marked ``-- using: clean_model`` continue the
common table expressions of ``sql/_clean_model.sql``.
"""

from __future__ import annotations

from importlib import resources

_MARK = "-- using: clean_model"


def _read(name: str) -> str:
    return resources.files("missionscope.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Names of the queries that have a reference SQL file."""
    folder = resources.files("missionscope.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def reference_sql(name: str) -> str:
    """The complete SQL text for one query, shared definitions included."""
    text = _read(name)
    if _MARK in text:
        text = _read("_clean_model") + "\n" + text
    return text


def all_reference_sql() -> dict[str, str]:
    """Reference SQL of every query that has it, by query name."""
    return {name: reference_sql(name) for name in names()}
