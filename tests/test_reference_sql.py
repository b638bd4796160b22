"""Every catalog query with reference SQL returns the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir
from tripmart.plans import catalog, reference_sql, reference_sql_names

NAMES = reference_sql_names()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, scale):
    root = os.path.join(data_dir(), scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} data")
    df = getattr(catalog, name)(spark, root)
    expected_rel = duck(root).execute(reference_sql(name))
    expected_cols = [d[0] for d in expected_rel.description]
    expected = expected_rel.fetchall()
    assert df.columns == expected_cols
    assert_same_rows(df.collect(), expected, f"{name}@{scale}")
