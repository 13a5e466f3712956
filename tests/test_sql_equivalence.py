"""Each report equals the SQL that states it, run by DuckDB over the same Parquet tables.

The SQL lives beside each operator as a ``<REPORT>_SQL`` constant; the report of
the same name in ``promolens.runs`` must return the same multiset of rows, on the
regular tables and on the small tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

import oracle
from promolens import runs
from promolens.operators import audiences, checks, core, daily, kpis, measurement, products
from promolens.plans import jobs, stores

MODULES = (audiences, checks, core, daily, kpis, measurement, products, jobs, stores)

CASES = sorted(
    (k[: -len("_SQL")].lower(), getattr(m, k))
    for m in MODULES
    for k in vars(m)
    if k.endswith("_SQL") and not k.startswith("_")
)


def test_every_statement_has_a_report():
    assert CASES
    missing = [name for name, _ in CASES if not hasattr(runs, name)]
    assert not missing


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, folder, name, sql):
    path = oracle.sf_dir(folder)
    df = getattr(runs, name)(spark, path)
    assert oracle.mismatches(df, path, sql) == []
