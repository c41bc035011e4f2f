"""Compare queries with their reference SQL, where available, on sample, edge-case and empty tables."""

import re

import pytest

from hitmill.errors import RequiredFieldError
from hitmill.plans.catalog import discover_queries, get_reference_sql
from tests.statements import assert_matches_sql
from tests.support import get_physical_plan

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}
QUERIES_WITH_VALIDATION = "stage_access_log access_log_job stage_with_date_converter publish_staged_table".split()
UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|EvalPython"


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, empty_dir, name):
    query = QUERIES_WITH_SQL[name]
    if name in QUERIES_WITH_VALIDATION and data_dir == empty_dir:
        with pytest.raises(RequiredFieldError, match="c0 .too_few_values"):
            query(spark, data_dir)
    else:
        result = query(spark, data_dir)
        assert_matches_sql(result, data_dir, get_reference_sql(query))
        assert not re.search(UNSCALABLE_OPERATOR_PATTERN, get_physical_plan(result))
