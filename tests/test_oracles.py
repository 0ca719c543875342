"""Every query with a DuckDB statement of its result matches it on the sf0.01
tables and on the small table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from sprintscope import catalog
from tests.conftest import data_dir
from tests.oracle import compare, oracle_files

ORACLES = oracle_files()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql_statement(spark, name, folder_name):
    folder = data_dir(folder_name)
    df = getattr(catalog, name)(spark, folder)
    ok, message = compare(df, folder, ORACLES[name].read_text())
    assert ok, f"{name} on {folder_name}: {message}"
