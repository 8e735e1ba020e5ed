"""Every batch job with reference SQL returns exactly the SQL's rows, on clean and on odd tables.

The odd tables hold nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

from collections import Counter

import pytest

from cardsentry.plans import tables
from cardsentry.plans.reference_sql import _BY_NAME, reference_sql
from tests.conftest import duckdb_over

FOLDERS = ("sf0.01", "odd")


def _norm(value):
    return round(value, 6) if isinstance(value, float) else value


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name", sorted(_BY_NAME))
def test_job_matches_reference_sql(spark, data_root, scratch, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    job = getattr(tables, name)
    kwargs = {"output": f"{scratch}/out"} if "output" in job.__code__.co_varnames else {}
    df = job(spark, folder, **kwargs)
    got = Counter(tuple(_norm(r[c]) for c in df.columns) for r in df.collect())
    con = duckdb_over(folder)
    ref = con.execute(reference_sql(name))
    ref_cols = [d[0] for d in ref.description]
    expected = Counter(tuple(_norm(v) for v in row) for row in ref.fetchall())
    assert df.columns == ref_cols
    assert got == expected
