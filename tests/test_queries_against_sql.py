import pytest

from lakescope.plans import catalog, equivalent_sql
from tests.helpers import assert_same_rows, run_sql

SQL_CASES = [
    pytest.param(sql, id=name, marks=pytest.mark.query(name))
    for name, query in catalog().items()
    if (sql := equivalent_sql(query))
]


@pytest.mark.parametrize("sql", SQL_CASES)
def test_query_matches_equivalent_sql(result, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert expected
    assert result.columns == list(expected[0])
    assert_same_rows(result, expected)
