"""Every query with a reference SQL statement matches its rows, columns and types."""

import pytest

from clickloom.cli import get_named_queries
from clickloom.plans import (
    holdout_sql,
    ledger_sql,
    logs_sql,
    models_sql,
    profiles_sql,
    streams_sql,
)
from tests.helpers import assert_same_rows, run_sql

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        holdout_sql,
        ledger_sql,
        logs_sql,
        models_sql,
        profiles_sql,
        streams_sql,
    )
    for name in get_named_queries()
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("data_dir", ["medium", "awkward", "empty"], indirect=True)
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, name, data_dir):
    expected = run_sql(SQL_STATEMENTS[name], data_dir)
    assert_same_rows(get_named_queries()[name](spark, data_dir), expected)
