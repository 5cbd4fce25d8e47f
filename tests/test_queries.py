"""Tests comparing every exact query with its independent DuckDB SQL oracle."""

import pytest

from crestline.plans.catalog import QUERIES
from crestline.plans.oracles import load_oracle_statements
from tests.support import collect_result, expected_result, paths_for_large_data

EXACT_QUERIES = list(load_oracle_statements())


def make_query_runner(data_dir):
    return lambda session, name: collect_result(QUERIES[name](session, data_dir))


@pytest.fixture(scope="module")
def on_typical_rows(request, for_each_name, small_tables):
    return for_each_name(request, make_query_runner(small_tables))


@pytest.fixture(scope="module")
def on_awkward_rows(request, for_each_name, awkward_tables):
    with paths_for_large_data():
        return for_each_name(request, make_query_runner(awkward_tables))


@pytest.fixture(scope="module")
def on_unusable_rows(request, for_each_name, barren_tables):
    return for_each_name(request, make_query_runner(barren_tables))


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_oracle_on_typical_rows(on_typical_rows, small_tables, name):
    columns, rows = on_typical_rows[name].result()
    assert rows and (columns, rows) == expected_result(small_tables, name)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_large_data_code_paths_match_oracle_on_edge_cases(
    on_awkward_rows, awkward_tables, name
):
    columns, rows = on_awkward_rows[name].result()
    assert rows and (columns, rows) == expected_result(awkward_tables, name)
