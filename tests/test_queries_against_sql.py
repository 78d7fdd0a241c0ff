"""Check that every query expressible in SQL returns the same rows as its reference SQL."""

import importlib

import pytest

from earlywarn.cli import all_queries
from tests.building import make_block_config, run_queries_concurrently
from tests.comparing import assert_same_rows, run_sql

# These sizes give the edge-case tables both short and long series, and their larger CSV files several input splits.
SCENARIOS = {
    "data_dir": {},
    "odd_dir": make_block_config(600) | {"spark.sql.files.maxPartitionBytes": "20000"},
    "empty_dir": {},
}


def collect_sql_statements() -> dict[str, str]:
    statements = {}
    for name, query in all_queries().items():
        constants = vars(
            importlib.import_module(
                f"{query.__module__.rpartition('.')[0]}.results_sql"
            )
        )
        statements[name] = constants.get(name.upper()) or constants.get(
            f"{name.upper()}_WITHOUT_MESSAGE"
        )
    return {name: sql for name, sql in statements.items() if sql}


SQL_STATEMENTS = collect_sql_statements()


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request, spark):
    input_dir = request.getfixturevalue(request.param)
    queries = {name: all_queries()[name] for name in reversed(SQL_STATEMENTS)}
    return input_dir, run_queries_concurrently(
        spark, queries, input_dir, SCENARIOS[request.param]
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(scenario, name):
    input_dir, futures = scenario
    actual = futures[name].result()
    ignored_columns = ["message"] if "message" in actual.column_names else []
    assert_same_rows(
        actual.drop_columns(ignored_columns), run_sql(SQL_STATEMENTS[name], input_dir)
    )
