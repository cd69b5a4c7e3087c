"""Test that named queries without reference SQL return rows if and only if the input has rows."""

import pytest
from tillwatch.catalog import QUERIES
from tillwatch.definitions import has_sql

pytestmark = pytest.mark.prepared


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_sql(name)])
@pytest.mark.parametrize("snapshot", ["awkward", "empty"])
def test_query_without_sql_is_empty_iff_input_is_empty(results, name, snapshot):
    assert (results(name, snapshot).num_rows == 0) == (snapshot == "empty")
