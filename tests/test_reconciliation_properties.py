"""Office-list reconciliation against a plain-Python statement of its rule, on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from missionscope import schemas
from missionscope.plans.office_reports import RECONCILED_COLUMNS, office_list_reconciliation

# Small value sets, null included, so that equal, differing and missing values all occur.
IDS = ["A", "B", "C", "D", None]
VALUES = ["x", "y", "", None]

values = st.fixed_dictionaries({c: st.sampled_from(VALUES) for c in RECONCILED_COLUMNS})
list_rows = st.dictionaries(st.sampled_from(IDS), values, max_size=5)
extract_rows = st.lists(st.tuples(st.sampled_from(IDS), values), max_size=12)


def as_row(schema, office_id, fields):
    row = dict.fromkeys(schema.fieldNames())
    row.update(fields, sede_id=office_id)
    return tuple(row.values())


def expected(listed: dict, extracted: list) -> list[tuple]:
    out = []
    by_id: dict = {}
    for office_id, fields in extracted:
        by_id.setdefault(office_id, []).append(fields)
    for office_id in set(listed) | set(by_id):
        if office_id is None:
            # A null id matches nothing: each side reports its own null id.
            if None in listed:
                out.append((None, "list_only", ()))
            if None in by_id:
                out.append((None, "extract_only", ()))
        elif office_id not in by_id:
            out.append((office_id, "list_only", ()))
        elif office_id not in listed:
            out.append((office_id, "extract_only", ()))
        else:
            changed = tuple(c for c in RECONCILED_COLUMNS if any(f[c] != listed[office_id][c] for f in by_id[office_id]))
            if changed:
                out.append((office_id, "changed", changed))
    return sorted(out, key=repr)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(list_rows, extract_rows)
def test_reconciliation_matches_plain_python(spark, listed, extracted):
    list_df = spark.createDataFrame(
        [as_row(schemas.OFFICE_LIST, i, f) for i, f in listed.items()], schemas.OFFICE_LIST
    )
    extract_df = spark.createDataFrame(
        [as_row(schemas.OFFICE_EXTRACT, i, f) for i, f in extracted], schemas.OFFICE_EXTRACT
    )
    got = sorted(
        ((r["office_id"], r["status"], tuple(r["changed_columns"])) for r in office_list_reconciliation(list_df, extract_df).collect()),
        key=repr,
    )
    assert got == expected(listed, extracted)
