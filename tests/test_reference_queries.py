"""Every job that has a DuckDB reference query returns exactly what it states.

The Spark jobs parse JSON with Spark's VARIANT functions; the reference
queries use DuckDB's JSON functions over the same stored tables, so the two
share no parsing code.
"""

from __future__ import annotations

import pytest

from compare import assert_matches
from tidewater.operators.sql import available
from tidewater.plans import queries as q

NAMES = [n for n in available() if hasattr(q, n)]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    assert_matches(getattr(q, name)(spark, odd_dir), odd_dir, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_small_tables(spark, small_dir, name):
    assert_matches(getattr(q, name)(spark, small_dir), small_dir, name)
