"""Every query that reference SQL can state is compared with DuckDB running
that SQL over the same tables: the small data set and the odd one (NULLs,
repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from hestia.plans import jobs, streams
from hestia.plans.oracles import ORACLE_SQL
from tests.conftest import duck_rows, duck_tables, rows_of

FOLDERS = ["sf0.01", "odd"]


def job(name: str):
    return getattr(streams if name.startswith("stream_") else jobs, name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    got = rows_of(job(name)(spark, base))
    want = duck_rows(duck_tables(base), ORACLE_SQL[name])
    assert len(got) == len(want)
    assert got == want
