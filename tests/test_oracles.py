"""Each job against its DuckDB statement, on the sf0.01 tables and on the odd tables."""

import pytest

from tests.conftest import duck_for
from tests.frames import assert_same_rows, duck_rows, spark_rows
from tests.oracle_cases import CASES


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_statement(spark, request, tables, name):
    root = request.getfixturevalue(tables)
    job, sql = CASES[name]
    got = spark_rows(job(spark, root))
    want = duck_rows(duck_for(root), sql)
    assert_same_rows(got, want)
